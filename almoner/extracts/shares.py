"""Monthly counts of project share events."""

from pyspark.sql import DataFrame

from almoner.functions.dates import local_date, format_month
from almoner.operators.frames import summarize

SHARE_MONTH_KEY = ("donor_id", "share_sent_month")


def select_share_events(share_events: DataFrame) -> DataFrame:
    """Select each event's donor ID (null if signed out), local month and event ID."""
    month_expr = format_month(local_date("event_at"))
    return share_events.selectExpr(
        "user_id AS donor_id", f"{month_expr} AS share_sent_month", "event_id"
    )


def share_months(share_events: DataFrame) -> DataFrame:
    """Count share events per person and local month. Redelivered events are not deduplicated."""
    return summarize(
        select_share_events(share_events),
        SHARE_MONTH_KEY,
        {"share_event_count": "count(1)"},
    )
