"""Point-in-time donor snapshots for backtesting models."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import ELIGIBILITY_MONTHS
from almoner.features.timeline import (
    SPINE_KEY,
    GiftTimeline,
    months_before,
    in_next_days,
)
from almoner.functions.aggregates import flag_any, filtered_agg, sum_where
from almoner.functions.sql import literal
from almoner.operators.frames import left_join_all, summarize
from almoner.operators.hot_keys import median
from almoner.sources.folders import join_path, resolve_output_folder
from almoner.sources.tables import PartitionedTable
from almoner.sources.warehouse import Source, Warehouse

MONTH_STARTS = tuple(
    date(year, month, 1) for year in (2023, 2024) for month in range(1, 13)
)
LABEL_DAYS = 90


def build_snapshots(timeline: GiftTimeline) -> DataFrame:
    """Build basic features and a 90-day giving label for each as-of date and recent donor.

    The window boundaries of all dates divide the timeline into a few dozen periods. Gifts are
    pre-aggregated to one row per donor and period, then rolled up per date. Individual gifts are
    replicated per date only for the median, and only within its one-year lookback window.
    """
    dates, is_past = timeline.dates, "days_ahead < 0"
    in_last_year = f"{is_past} AND payment_date >= {months_before(dates, 12)}"
    measures = {
        "lifetime_gift_count": sum_where("gifts", is_past),
        "lifetime_amount": sum_where("dollars", is_past),
        "days_since_last_gift": f"-{filtered_agg('max(days_ahead)', is_past)}",
        "gift_count_12m": sum_where("gifts", in_last_year),
        "gift_amount_12m": sum_where("dollars", in_last_year),
    }
    median_agg = {"median_gift_amount_12m": median("payment_amount")}
    label_agg = {
        f"label_will_give_next_{LABEL_DAYS}d": f"double({flag_any(in_next_days(LABEL_DAYS))})"
    }

    periods_df = timeline.ahead(
        _aggregate_by_period(timeline).repartition("donor_id")
    ).filter(f"days_ahead < {LABEL_DAYS}")
    is_recent = f"date_sub(as_of, days_since_last_gift) >= {months_before(dates, ELIGIBILITY_MONTHS)}"
    donors_df = summarize(periods_df, SPINE_KEY, measures | label_agg).filter(is_recent)
    medians_df = timeline.summarize(
        lambda gifts_df: timeline.since(gifts_df, days_back=366).filter(in_last_year),
        median_agg,
    )
    return left_join_all(donors_df, SPINE_KEY, medians_df).selectExpr(
        "as_of", "donor_id", *measures, *median_agg, *label_agg
    )


def _aggregate_by_period(timeline: GiftTimeline) -> DataFrame:
    """Aggregate each donor's `gifts` and `dollars` between window boundaries, keeping the latest payment date."""
    date_literals = [literal(day) for day in sorted(timeline.dates)]
    boundaries = [
        boundary
        for day in date_literals
        for boundary in (
            f"add_months({day}, -12)",
            day,
            f"date_add({day}, {LABEL_DAYS})",
        )
    ]
    period_expr = " + ".join(
        f"int(payment_date >= {boundary})" for boundary in boundaries
    )
    gifts_df = timeline.gifts.filter(f"payment_date < {boundaries[-1]}").selectExpr(
        "*", f"{period_expr} AS period"
    )
    aggregations = {
        "gifts": "count(1)",
        "dollars": "sum(payment_amount)",
        "payment_date": "max(payment_date)",
    }
    return summarize(gifts_df, ["donor_id", "period"], aggregations)


def snapshot_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    dates: Sequence[date] = MONTH_STARTS,
    rebuild: bool = False,
    dates_per_pass: int = 12,
) -> DataFrame:
    """Return the snapshots for `dates`, backfilling missing ones or overwriting them all if `rebuild` is set.

    Each batch of dates is committed separately, so an interrupted backfill keeps its completed batches.
    """
    table = PartitionedTable(
        spark, join_path(resolve_output_folder(spark, output), "snapshots"), "as_of"
    )
    existing_partitions = table.periods()
    pending_dates = sorted(
        {day for day in dates if rebuild or str(day) not in existing_partitions}
    )
    for batch in batched(pending_dates, dates_per_pass):
        table.replace_periods(
            build_snapshots(GiftTimeline(Warehouse.at(spark, source)["gifts"], batch)),
            batch,
        )
    return table.read_periods(dates)
