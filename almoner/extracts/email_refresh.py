"""Incrementally refresh the stored email rollup without rebuilding all three years."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.extracts.emails import (
    EMAIL_COUNTS,
    EMAIL_MONTH_KEY,
    SENT_MONTH,
    email_months,
    in_history_window,
)
from almoner.functions.dates import utc_midnight
from almoner.functions.sql import sql_literals
from almoner.operators.frames import summarize, union_all
from almoner.sources.folders import checkpoint
from almoner.sources.tables import PartitionedTable


def get_email_rollup_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "email_sent_month")


def write_email_rollup(
    table: PartitionedTable, emails: DataFrame, persons: DataFrame, run_date: date
) -> None:
    """Rebuild the full rollup from the rows loaded before `run_date`."""
    loaded_emails = emails.filter(f"loaded_at < {utc_midnight(run_date)}")
    months = _collect_distinct_months(
        loaded_emails.filter(in_history_window(run_date)), SENT_MONTH
    )
    table.replace_periods(
        email_months(loaded_emails, persons, run_date),
        {*months, *table.periods()},
        run_date=str(run_date),
    )


def refresh_email_rollup(
    table: PartitionedTable, emails: DataFrame, persons: DataFrame, run_date: date
) -> DataFrame:
    """Merge changes since the last run into the table and return every key with its change type.

    Distinct counts are not additive, so each month with a new or expired row is recomputed and
    compared with the stored rows by key. Only changed partitions are rewritten, in a single
    commit, so the merge is atomic and idempotent.
    """
    last_run_date = date.fromisoformat(table.current()["notes"]["run_date"])
    was_in_window = in_history_window(last_run_date)
    is_in_window = in_history_window(run_date)
    is_new = f"(loaded_at IS NULL OR loaded_at >= {utc_midnight(last_run_date)})"
    affected_emails = emails.filter(
        f"({is_in_window} AND ({is_new} OR NOT {was_in_window})) OR ({was_in_window} AND NOT {is_in_window})"
    )
    affected_months = _collect_distinct_months(affected_emails, SENT_MONTH)

    recomputed = email_months(
        _filter_by_sent_months(emails, affected_months), persons, run_date
    )
    diff = checkpoint(_diff_rollups(table.read_periods(affected_months), recomputed))
    unaffected_rows = table.read_periods(
        set(table.periods()) - set(affected_months)
    ).selectExpr("*", "'unchanged' AS change")

    changed_months = _collect_distinct_months(
        diff.filter("change <> 'unchanged'"), "email_sent_month"
    )
    rows_to_write = (
        diff.filter(diff.email_sent_month.isin(changed_months))
        .filter("change <> 'deleted'")
        .drop("change")
    )
    table.replace_periods(rows_to_write, changed_months, run_date=str(run_date))
    return diff.unionByName(unaffected_rows)


def _collect_distinct_months(df: DataFrame, month_expr: str) -> list[str]:
    return sorted(row[0] for row in df.selectExpr(month_expr).distinct().collect())


def _filter_by_sent_months(emails: DataFrame, months: list[str]) -> DataFrame:
    if not months:
        return emails.filter("false")
    # Local months start later than UTC months, so the UTC start is a safe bound for predicate pushdown.
    lower_bound = utc_midnight(date.fromisoformat(f"{months[0]}-01"))
    return emails.filter(
        f"sent_at >= {lower_bound} AND {SENT_MONTH} IN ({sql_literals(months)})"
    )


def _diff_rollups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each key with its change type, using a union and group-by for null-safe key matching."""
    combined = union_all(
        [
            before.withColumnsRenamed({name: f"old_{name}" for name in EMAIL_COUNTS}),
            after,
        ]
    )
    paired_counts = summarize(
        combined,
        EMAIL_MONTH_KEY,
        {
            name: f"max({name})"
            for name in combined.columns
            if name not in EMAIL_MONTH_KEY
        },
    )
    change_expr = f"""CASE
        WHEN old_email_sent_count IS NULL THEN 'inserted'
        WHEN email_sent_count IS NULL THEN 'deleted'
        WHEN {" OR ".join(f"{name} <> old_{name}" for name in EMAIL_COUNTS)} THEN 'updated'
        ELSE 'unchanged' END"""
    return paired_counts.selectExpr(
        *EMAIL_MONTH_KEY, f"{change_expr} AS change", *EMAIL_COUNTS
    )
