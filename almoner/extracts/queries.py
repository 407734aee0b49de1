"""Entry points for warehouse extract jobs.

Jobs that accept an `output` directory write a table there, overwrite it on rerun, and return
the stored rows. If `output` is omitted, they use a new directory under the cluster's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import RUN_DATE
from almoner.extracts import donors, matches, payments, site
from almoner.extracts.catalog import get_extract_builders
from almoner.extracts.email_refresh import (
    get_email_rollup_table,
    refresh_email_rollup,
    write_email_rollup,
)
from almoner.sources.folders import join_path, resolve_output_folder
from almoner.sources.tables import publish
from almoner.sources.warehouse import Source, Warehouse

FIRST_ROLLUP_DATE = date(2025, 12, 1)


def extract_eligible_donors(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return loyal and mid-level donors, whose three-year cash giving meets a tier's count and amount thresholds."""
    return donors.select_eligible_donors(
        *Warehouse.at(spark, source).read("payments", "persons", "projects"), run_date
    )


def extract_donor_aggregates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export one aggregate row per recent cash donor, with project and monthly totals."""
    return _export_extract(spark, source, output, "donor_aggregates", run_date)


def extract_gift_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export the payment history of eligible donors, with donor, project, school, teacher and match details."""
    return _export_extract(spark, source, output, "gift_records", run_date)


def extract_email_months(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export three years of email send, open and click counts per recipient, type and local month."""
    return _export_extract(spark, source, output, "email_months", run_date)


def extract_subscription_charges(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export each monthly donor's net daily charges, with membership dates and longest streak."""
    return _export_extract(spark, source, output, "subscription_charges")


def extract_project_dates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the local posted, funded and expiration dates of standard classroom projects."""
    return _export_extract(spark, source, output, "project_dates")


def extract_share_months(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export project share event counts per person and local month."""
    return _export_extract(spark, source, output, "share_months")


def extract_site_days(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export site engagement, channel mix, device, location and page intent per identified user and day."""
    return _export_extract(spark, source, output, "site_days")


def donor_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's marketing consent, donor flags, postal code and coordinates."""
    return donors.build_donor_attributes(
        *Warehouse.at(spark, source).read("persons", "zip_areas")
    )


def payment_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment's local date, fund type, thank-you status, referral channel and method."""
    return payments.build_payment_attributes(Warehouse.at(spark, source)["payments"])


def payment_recipients(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each payment's project, school and teacher using fallback join keys."""
    return payments.resolve_recipients(
        *Warehouse.at(spark, source).read("payments", "projects", "persons")
    )


def session_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the marketing channel and device for each web session of an identified user."""
    session_events = site.session_rows(
        *Warehouse.at(spark, source).read("web_sessions", "web_users", "persons")
    )
    return site.attribute_sessions(session_events)


def matched_giving_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return giving totals per sponsor match offer, counting each payment and balance once."""
    return matches.compute_offer_totals(
        *Warehouse.at(spark, source).read("match_events", "payments", "persons")
    )


def merge_email_months(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_ROLLUP_DATE,
) -> DataFrame:
    """Update the stored rollup for late-arriving and expired emails and return the change for each key.

    If the rollup does not exist, it is first initialized as of `first_run_date`.
    """
    emails, persons = Warehouse.at(spark, source).read("emails", "persons")
    table = get_email_rollup_table(
        spark, join_path(resolve_output_folder(spark, output), "email_rollup")
    )
    if not table.exists():
        write_email_rollup(table, emails, persons, first_run_date)
    return refresh_email_rollup(table, emails, persons, run_date)


def _export_extract(
    spark: SparkSession,
    source: Source,
    output: str | None,
    name: str,
    run_date: date = RUN_DATE,
) -> DataFrame:
    return publish(
        get_extract_builders(Warehouse.at(spark, source), run_date)[name](),
        output,
        name,
    )
