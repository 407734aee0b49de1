"""Session-level and daily rollups of raw web tracking events for identified users."""

from datetime import date

from pyspark.sql import DataFrame

from almoner.extracts.payments import SHARE_TOOLS_SOURCE
from almoner.functions.parsing import readable_number, readable_time
from almoner.functions.sql import flag, literal, sql_literals, alias_expressions
from almoner.operators.frames import summarize
from almoner.operators.salting import Salting

FIRST_TRACKED_DAY = date(2024, 7, 1)
DAY_KEY = ("donor_id", "activity_date")
SESSION_KEY = (*DAY_KEY, "session_id")

CHANNELS = ("unattributed", "sharetools", "email", "ad", "other")

# Devices in order of precedence.
DEVICES = ("Mobile", "Desktop", "Tablet")

# Landing page URL substrings that indicate visitor intent.
PAGE_PATHS = {
    "project_page_visits_day": "/project/",
    "teacher_page_visits_day": "/classroom/",
    "search_visits_day": "/donors/search.html",
    "cart_visits_day": "/donors/givingCart.html",
}

_ADDITIVE_COLUMNS = ("duration_sum_min", "time_to_checkout_sum_min", *PAGE_PATHS)
_DEVICE_LIST = f"array({sql_literals(DEVICES)})"

SESSION_ATTRIBUTION = {
    "session_channel": f"""CASE
        WHEN count_if(utm_source <> '') = 0 THEN 'unattributed'
        WHEN bool_or(lower(utm_source) = '{SHARE_TOOLS_SOURCE}') THEN 'sharetools'
        WHEN bool_or(lower(utm_medium) = 'email') THEN 'email'
        WHEN bool_or(lower(utm_medium) = 'ad') THEN 'ad'
        ELSE 'other' END""",
    "session_device_type": f"get({_DEVICE_LIST}, min(device_rank))",
}


def session_rows(
    web_sessions: DataFrame,
    web_users: DataFrame,
    persons: DataFrame,
    first_day: date | None = None,
    before: date | None = None,
    salting: Salting | None = None,
) -> DataFrame:
    """Parse tracking events for identified users, reducing long URLs to flags before any shuffle.

    Streaming callers must pass `salting`, since hot `web_user_id` keys cannot be detected on a stream.
    """
    # Valid timestamp strings sort chronologically, so these filters are exact and push down to the scan.
    if first_day:
        web_sessions = web_sessions.filter(f"start_time >= '{first_day.isoformat()}'")
    if before:
        web_sessions = web_sessions.filter(f"start_time < '{before.isoformat()}'")
    device_rank_cases = " ".join(
        f"WHEN {literal(device)} THEN {rank}" for rank, device in enumerate(DEVICES)
    )
    derived_columns = {
        "activity_date": "CAST(started_at AS DATE)",
        "duration_sum_min": f"coalesce({readable_number('duration_in_minutes')}, 0D)",
        "time_to_checkout_sum_min": f"coalesce({readable_number('time_to_checkout_in_minutes')}, 0D)",
        "came_from_campaign": flag("utm_campaign <> ''"),
        "device_rank": f"CASE device_type {device_rank_cases} END",
        **{
            name: flag(f"contains(page, {literal(path.lower())})")
            for name, path in PAGE_PATHS.items()
        },
    }
    passthrough_columns = (
        "web_user_id",
        "session_id",
        "started_at",
        "utm_source",
        "utm_medium",
        "region",
        "city",
        "is_login_event",
    )
    parsed_events = (
        web_sessions.selectExpr(
            "*",
            f"{readable_time('start_time')} AS started_at",
            "lower(landing_page) AS page",
        )
        .filter("started_at IS NOT NULL")
        .selectExpr(*passthrough_columns, *alias_expressions(derived_columns))
    )
    salting = salting or Salting.of(web_sessions, ["web_user_id"], "session_id")
    return salting.join(
        parsed_events,
        _get_identified_web_users(web_users, persons),
        "web_user_id",
        "inner",
    )


def _get_identified_web_users(web_users: DataFrame, persons: DataFrame) -> DataFrame:
    salting = Salting.of(web_users, ["person_id"], "web_user_id")
    return salting.join(web_users, persons, "person_id", "left_semi").selectExpr(
        "web_user_id",
        "person_id AS donor_id",
        f"CAST({readable_time('joined_at')} AS DATE) AS first_seen",
    )


def attribute_sessions(session_events: DataFrame) -> DataFrame:
    """Assign one channel and one device per session and day from the output of `session_rows`."""
    return summarize(session_events, SESSION_KEY, SESSION_ATTRIBUTION)


def site_days(session_events: DataFrame) -> DataFrame:
    """Aggregate `session_rows` output per person and day: engagement, channels, device, location and intent."""
    sessions = summarize(
        session_events,
        SESSION_KEY,
        {
            **SESSION_ATTRIBUTION,
            **{name: f"sum({name})" for name in _ADDITIVE_COLUMNS},
            # Prefer a non-empty location; break ties by latest start time, then by greatest string value.
            **{
                col: f"max(struct(coalesce({col} <> '', false) AS filled, started_at, {col}))"
                for col in ("region", "city")
            },
            "first_seen": "min(first_seen)",
            "came_from_campaign": "max(came_from_campaign)",
        },
    )
    device_counts = [
        f"count_if(session_device_type = {literal(device)})" for device in DEVICES
    ]
    top_device_cases = " ".join(
        f"WHEN {count} THEN {literal(device)}"
        for count, device in zip(device_counts, DEVICES, strict=True)
    )
    return summarize(
        sessions,
        DAY_KEY,
        {
            "tenure_days": "datediff(activity_date, min(first_seen))",
            "region": "max(region).region",
            "city": "max(city).city",
            "sessions_day": "count(1)",
            "duration_sum_min": "sum(duration_sum_min)",
            "time_to_checkout_sum_min": "sum(time_to_checkout_sum_min)",
            **{
                f"share_{channel}": f"count_if(session_channel = '{channel}') / count(1)"
                for channel in CHANNELS
            },
            "device_type": f"CASE greatest({', '.join(device_counts)}) {top_device_cases} END",
            **{name: f"sum({name})" for name in PAGE_PATHS},
            "came_from_campaign": "max(came_from_campaign)",
        },
    )
