"""Labels for future email engagement and site activity."""

from pyspark.sql import DataFrame

from almoner.features.timeline import (
    SPINE_KEY,
    Dates,
    with_days_ahead,
    in_next_days,
    per_date_expr,
)
from almoner.functions.aggregates import flag_any, first_value, filtered_agg, sum_where
from almoner.functions.dates import local_date, local_midnight, parse_month
from almoner.functions.sql import safe_divide
from almoner.operators.frames import summarize, union_all

_QUARTER = in_next_days(90)
_MONTH = in_next_days(30)

# Aggregates over either event rows (one per email or unsubscribe) or monthly rollup counts.
EMAIL_LABELS = {
    "label_email_open_rate_next_90d": safe_divide(
        sum_where("opened", _QUARTER), sum_where("sent", _QUARTER)
    ),
    "label_email_click_rate_next_90d": safe_divide(
        sum_where("clicked", _QUARTER), sum_where("sent", _QUARTER)
    ),
    "label_will_open_next_campaign_email": first_value(
        "opened", "sent_at, email_id", "is_later_campaign"
    ),
    "label_will_click_next_campaign_email": first_value(
        "clicked", "sent_at, email_id", "is_later_campaign"
    ),
    "label_will_unsubscribe_next_90d": flag_any("unsubscribes"),
}

SITE_LABELS = {
    "label_will_visit_site_next_30d": flag_any(_MONTH),
    "label_num_sessions_next_90d": f"count(DISTINCT IF({_QUARTER}, session_id, NULL))",
    "label_project_page_views_next_90d": filtered_agg(
        "sum(project_page_visits_day)", _QUARTER
    ),
    "label_will_login_next_30d": flag_any(f"{_MONTH} AND is_login_event = 1"),
}


def build_email_labels(
    emails: DataFrame, persons: DataFrame, dates: Dates
) -> DataFrame:
    """Compute `EMAIL_LABELS` for each recipient in `persons`. Opens and clicks count regardless of when they occur."""
    email_versions = emails.withColumnRenamed("user_id", "donor_id")
    deduplicated_emails = summarize(
        email_versions.filter(f"sent_at >= {local_midnight(min(dates))}"),
        ["donor_id", "email_id", "sent_at"],
        {
            "day": local_date("sent_at"),
            "sent": "1",
            "opened": flag_any("last_opened_at IS NOT NULL"),
            "clicked": flag_any("last_clicked_at IS NOT NULL"),
            "is_campaign": "max(is_campaign_email)",
        },
    )
    relevant_emails = (
        with_days_ahead(deduplicated_emails, "day", dates)
        .selectExpr(
            "*",
            f"is_campaign AND sent_at > {per_date_expr(dates, local_midnight)} AS is_later_campaign",
        )
        .filter(f"{_QUARTER} OR is_later_campaign")
    )
    # Keep null unsubscribe dates so that recipients who never unsubscribed still get a row.
    unsubscribe_dates = email_versions.selectExpr(
        "donor_id", f"{local_date('unsubscribed_at')} AS day"
    ).distinct()
    recipients = with_days_ahead(unsubscribe_dates, "day", dates).selectExpr(
        *SPINE_KEY, f"{_QUARTER} AS unsubscribes"
    )
    known_donor_ids = persons.selectExpr("person_id AS donor_id")
    return summarize(
        union_all([relevant_emails, recipients]), SPINE_KEY, EMAIL_LABELS
    ).join(known_donor_ids, "donor_id", "left_semi")


def build_email_labels_from_rollup(email_months: DataFrame, dates: Dates) -> DataFrame:
    """Compute `EMAIL_LABELS` from a hand-off rollup, using the start of the month where `send_datetime` is null."""
    normalized_rollup = email_months.selectExpr(
        "*",
        f"coalesce(send_datetime, CAST({parse_month('email_sent_month')} AS TIMESTAMP_NTZ)) AS sent_at",
        "email_sent_count AS sent",
        "email_open_count AS opened",
        "email_click_count AS clicked",
    )
    is_later_campaign = (
        "is_campaign_email = 1 AND sent_at > CAST(as_of AS TIMESTAMP_NTZ)"
    )
    order_by = "sent_at, opened_flag, clicked_flag"
    unsubscribed_at = "IF(event_type = 'unsubscribe', sent_at, unsubscribe_datetime)"
    label_overrides = {
        "label_will_open_next_campaign_email": first_value(
            "opened_flag", order_by, is_later_campaign
        ),
        "label_will_click_next_campaign_email": first_value(
            "clicked_flag", order_by, is_later_campaign
        ),
        "label_will_unsubscribe_next_90d": flag_any(
            f"datediff({unsubscribed_at}, as_of) BETWEEN 0 AND 89"
        ),
    }
    return summarize(
        with_days_ahead(normalized_rollup, "sent_at", dates),
        SPINE_KEY,
        EMAIL_LABELS | label_overrides,
    )


def build_site_labels(session_rows: DataFrame, dates: Dates) -> DataFrame:
    """Compute `SITE_LABELS` for each donor with tracked site activity."""
    return summarize(
        with_days_ahead(session_rows, "activity_date", dates), SPINE_KEY, SITE_LABELS
    )


def build_site_labels_from_rollup(site_days: DataFrame, dates: Dates) -> DataFrame:
    """Compute `SITE_LABELS` from a hand-off rollup.

    Without session IDs, a session that crosses midnight is counted on both days.
    """
    sessions_without_id = sum_where(
        "coalesce(sessions_day, 1)", f"{_QUARTER} AND session_id IS NULL"
    )
    label_overrides = {
        "label_num_sessions_next_90d": f"{SITE_LABELS['label_num_sessions_next_90d']} + coalesce({sessions_without_id}, 0)"
    }
    return summarize(
        with_days_ahead(site_days, "activity_date", dates),
        SPINE_KEY,
        SITE_LABELS | label_overrides,
    )
