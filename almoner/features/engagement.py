"""Engagement features for email, site activity and project sharing.

Emails and shares are aggregated monthly and dated by the first day of the month. The month
containing the as-of date is therefore included in full, unless the as-of date is the first.
"""

from pyspark.sql import DataFrame

from almoner.extracts.site import DEVICES
from almoner.features.timeline import SPINE_KEY, Dates, with_lookback_windows
from almoner.functions.aggregates import (
    SMOOTHING,
    mean_gap_days,
    gap_days_cv,
    filtered_agg,
    fraction_where,
    count_where,
    sum_where,
)
from almoner.functions.dates import parse_month, calendar_months_between
from almoner.functions.sql import safe_divide
from almoner.operators.frames import summarize


def _email_window_measures(months: int) -> dict[str, str]:
    sent, opened, clicked = (
        sum_where(f"email_{event_type}_count", f"in_{months}m")
        for event_type in ("sent", "open", "click")
    )
    return {
        f"emails_sent_{months}m": sent,
        f"emails_opened_{months}m": opened,
        f"emails_clicked_{months}m": clicked,
        f"email_open_rate_{months}m": safe_divide(opened, sent, SMOOTHING),
        f"email_click_rate_{months}m": safe_divide(clicked, sent, SMOOTHING),
    }


EMAIL = _email_window_measures(3) | _email_window_measures(12)
EMAIL |= {
    "email_open_rate_velocity_3m_vs_12m": f"{EMAIL['email_open_rate_3m']} - {EMAIL['email_open_rate_12m']}",
    "days_since_last_email_sent": "min(days_ago)",
}

_SESSIONS = sum_where("sessions_day", "in_3m")
_VISITS = {
    "project": sum_where("project_page_visits_day", "in_3m"),
    "teacher": sum_where("teacher_page_visits_day", "in_3m"),
    "search": sum_where("search_visits_day", "in_3m"),
}

SITE_MEASURES = {
    "days_with_any_site_activity_3m": count_where("in_3m"),
    "avg_sessions_per_active_day_3m": safe_divide(
        _SESSIONS, count_where("in_3m"), SMOOTHING
    ),
    "avg_session_duration_min_3m": safe_divide(
        sum_where("duration_sum_min", "in_3m"), _SESSIONS
    ),
    "checkout_intent_min_per_session_3m": safe_divide(
        sum_where("cart_visits_day", "in_3m"), _SESSIONS, SMOOTHING
    ),
    "campaign_session_share_3m": filtered_agg("avg(came_from_campaign)", "in_3m"),
    **{
        f"share_{page}_page_session_pct_3m": safe_divide(
            visits, " + ".join(_VISITS.values()), SMOOTHING
        )
        for page, visits in _VISITS.items()
    },
    **{
        f"device_share_{device}_3m": fraction_where(
            "1", f"lower(device_type) = '{device}'", "in_3m"
        )
        for device in map(str.lower, DEVICES)
    },
    "days_since_last_cart_visit": filtered_agg("min(days_ago)", "cart_visits_day > 0"),
}

_SHARING_SPAN_MONTHS = (
    f"greatest(1, {calendar_months_between('min(month)', 'max(month)')})"
)

SHARING_MEASURES = {
    "share_events_lifetime": sum_where("share_event_count"),
    "share_events_12m": sum_where("share_event_count", "in_12m"),
    "share_active_months_12m": count_where("in_12m"),
    "share_gap_mean_days": mean_gap_days("month"),
    "share_gap_cv_days": gap_days_cv("month", SMOOTHING),
    "share_month_coverage_ratio": safe_divide(
        count_where("in_12m"), _SHARING_SPAN_MONTHS, SMOOTHING
    ),
}


def build_email_features(email_months: DataFrame, dates: Dates) -> DataFrame:
    """Compute email volume, open and click rates, trend and recency."""
    monthly_emails = email_months.selectExpr(
        "*", f"{parse_month('email_sent_month')} AS month"
    )
    return summarize(
        with_lookback_windows(monthly_emails, "month", dates), SPINE_KEY, EMAIL
    )


def build_site_features(site_days: DataFrame, dates: Dates) -> DataFrame:
    """Compute recent browsing activity, page mix, device mix and cart visit recency."""
    return summarize(
        with_lookback_windows(site_days, "activity_date", dates),
        SPINE_KEY,
        SITE_MEASURES,
    )


def build_sharing_features(share_months: DataFrame, dates: Dates) -> DataFrame:
    """Compute sharing volume, cadence and consistency, and collect active months in `months_with_shares`."""
    monthly_shares = share_months.selectExpr(
        "*", f"{parse_month('share_sent_month')} AS month"
    )
    return summarize(
        with_lookback_windows(monthly_shares, "month", dates),
        SPINE_KEY,
        SHARING_MEASURES | {"months_with_shares": "collect_set(month)"},
    )
