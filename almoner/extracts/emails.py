"""Email counts per recipient, type and local month.

The warehouse reloads an email whenever it is opened or clicked, so emails are deduplicated by ID.
"""

from datetime import date

from pyspark.sql import DataFrame

from almoner.functions.dates import local_date, format_month, utc_midnight
from almoner.operators.frames import summarize
from almoner.operators.salting import Salting

HISTORY_YEARS = 3
EMAIL_MONTH_KEY = ("donor_id", "email_type", "email_sent_month")
SENT_MONTH = format_month(local_date("sent_at"))

EMAIL_COUNTS = {
    "email_sent_count": "count(1)",
    "email_open_count": "count_if(opened)",
    "email_click_count": "count_if(clicked)",
}


def in_history_window(run_date: date) -> str:
    """Return a SQL predicate for emails recent enough to be included in the rollup for `run_date`."""
    return f"(sent_at >= {utc_midnight(run_date, HISTORY_YEARS)})"


def build_email_versions(
    emails: DataFrame, persons: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Return every loaded version of each sent email. Unknown and missing recipients get a null `donor_id`.

    Streaming callers must pass `salting` because hot keys cannot be detected on a stream.
    """
    known_recipients = persons.selectExpr(
        "person_id AS user_id", "person_id AS donor_id"
    )
    salting = salting or Salting.of(emails, ["user_id"], "email_id")
    return salting.join(
        _select_email_engagement(emails), known_recipients, "user_id", "left"
    ).drop("user_id")


def email_months(emails: DataFrame, persons: DataFrame, run_date: date) -> DataFrame:
    """Count sent, opened and clicked emails per month, from three years before `run_date` onward."""
    return _aggregate_email_counts(
        build_email_versions(emails.filter(in_history_window(run_date)), persons)
    )


def aggregate_known_recipient_months(
    emails: DataFrame, persons: DataFrame
) -> DataFrame:
    """Compute monthly email counts over the full history for known recipients.

    Excluding unknown recipients allows aggregating before the join.
    """
    monthly_counts = _aggregate_email_counts(
        _select_email_engagement(emails).withColumnRenamed("user_id", "donor_id")
    )
    return monthly_counts.join(persons.selectExpr("person_id AS donor_id"), "donor_id")


def _select_email_engagement(emails: DataFrame) -> DataFrame:
    return emails.filter("sent_at IS NOT NULL").selectExpr(
        "user_id",
        "email_type",
        f"{SENT_MONTH} AS email_sent_month",
        "email_id",
        "last_opened_at IS NOT NULL AS opened",
        "last_clicked_at IS NOT NULL AS clicked",
    )


def _aggregate_email_counts(versions: DataFrame) -> DataFrame:
    emails = summarize(
        versions,
        [*EMAIL_MONTH_KEY, "email_id"],
        {"opened": "max(opened)", "clicked": "max(clicked)"},
    )
    return summarize(emails, EMAIL_MONTH_KEY, EMAIL_COUNTS)
