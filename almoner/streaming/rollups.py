"""Rollups implemented as streaming aggregations.

No watermark is used: rows can arrive weeks late and duplicates far apart, and each must be counted
exactly once. Distinct counts keep one small state entry per id, distributed across all partitions,
rather than a per-donor set that could grow too large for a hot donor. The `salting` argument
identifies hot join keys; it affects neither the result nor the state.
"""

from pyspark.sql import DataFrame

from almoner.extracts.emails import EMAIL_MONTH_KEY, build_email_versions
from almoner.extracts.shares import SHARE_MONTH_KEY, select_share_events
from almoner.extracts.site import DAY_KEY, SESSION_KEY, session_rows
from almoner.features.assembly import get_gift_measures
from almoner.operators.frames import summarize, union_all
from almoner.operators.hot_keys import deduplicate_locally
from almoner.operators.salting import Salting


def running_share_months(share_events: DataFrame) -> DataFrame:
    """Count total and distinct share events per person and local month."""
    events_df = select_share_events(share_events)
    return summarize(
        union_all([events_df, _deduplicate_stream(events_df)]),
        SHARE_MONTH_KEY,
        {
            "share_event_count": "count(1) - count(first_sighting)",
            "distinct_event_count": "count(first_sighting)",
        },
    )


def running_email_months(
    emails: DataFrame, persons: DataFrame, salting: Salting
) -> DataFrame:
    """Count sent, opened and clicked emails. Each status counts once across versions and is never retracted."""
    facts_expr = "array('sent', IF(opened, 'open', NULL), IF(clicked, 'click', NULL))"
    versions_df = build_email_versions(emails, persons, salting)
    facts_df = versions_df.selectExpr(
        *EMAIL_MONTH_KEY, "email_id", f"explode({facts_expr}) AS fact"
    )
    count_exprs = {
        f"email_{fact}_count": f"count_if(fact = '{fact}')"
        for fact in ("sent", "open", "click")
    }
    return summarize(
        _deduplicate_stream(facts_df.filter("fact IS NOT NULL")),
        EMAIL_MONTH_KEY,
        count_exprs,
    )


def running_site_days(
    web_sessions: DataFrame, web_users: DataFrame, persons: DataFrame, salting: Salting
) -> DataFrame:
    """Aggregate distinct sessions, minutes, project and cart visits, and a campaign flag per known person and day."""
    sessions_df = session_rows(web_sessions, web_users, persons, salting=salting)
    return summarize(
        union_all([sessions_df, _deduplicate_stream(sessions_df.select(*SESSION_KEY))]),
        DAY_KEY,
        {
            "sessions_day": "count(first_sighting)",
            **{
                name: f"sum({name})"
                for name in (
                    "duration_sum_min",
                    "project_page_visits_day",
                    "cart_visits_day",
                )
            },
            "came_from_campaign": "max(came_from_campaign)",
        },
    )


def running_lifetime_giving(gifts: DataFrame) -> DataFrame:
    """Aggregate lifetime metrics per donor using the feature store definitions, regardless of arrival order."""
    measures = get_gift_measures(
        "first_donation_date",
        "last_donation_date",
        "lifetime_gift_count",
        "lifetime_amount",
        "lifetime_max_gift_amount",
        "lifetime_cv_gift_amount",
        "latest_project_category",
    )
    return summarize(gifts, ["donor_id"], measures)


def _deduplicate_stream(keys_df: DataFrame) -> DataFrame:
    """Emit the first occurrence of each row in the stream, flagged as `first_sighting`.

    Streaming deduplication shuffles all duplicates of a row to one task, so deduplicate locally first.
    """
    return (
        deduplicate_locally(keys_df)
        .dropDuplicates()
        .selectExpr("*", "true AS first_sighting")
    )
