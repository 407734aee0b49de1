"""Local dates, month arithmetic and the fundraising calendar.

Warehouse timestamps are timezone-naive UTC, so nothing here depends on the session time zone.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from almoner.functions.sql import literal, sql_literals

LOCAL_ZONE = "America/New_York"

# Giving Tuesday for each campaign year. A campaign also covers the day before and the day after.
GIVING_TUESDAYS = (
    date(2021, 11, 30),
    date(2022, 11, 29),
    date(2023, 11, 28),
    date(2024, 12, 3),
    date(2025, 12, 2),
)

_UNIX_EPOCH_DAYS = (date(1970, 1, 1) - date.min).days


def local_date(utc_time: str) -> str:
    """Convert a UTC warehouse timestamp to a local date.

    `convert_timezone` resolves both zones for every row and is six times slower than converting
    via Unix seconds. Seconds are first counted from year 1 so that truncation always rounds down.
    """
    epoch_seconds = f"CAST({utc_time} - {literal(datetime.min)} AS BIGINT) - {_UNIX_EPOCH_DAYS}L * 86400"
    local_seconds = f"unix_seconds(from_utc_timestamp(timestamp_seconds({epoch_seconds}), '{LOCAL_ZONE}'))"
    return f"date_from_unix_date(int(floor({local_seconds} / 86400)))"


def format_month(day: str) -> str:
    """Format a date as `yyyy-MM`."""
    return f"left(CAST({day} AS STRING), 7)"


def parse_month(text: str) -> str:
    """Parse a `yyyy-MM` string as the first day of that month."""
    return f"try_cast(concat({text}, '-01') AS DATE)"


def utc_midnight(day: date, years_back: int = 0) -> str:
    """Return the start of a UTC day as a constant suitable for predicate pushdown."""
    return f"({literal(datetime.combine(day, time.min))} - INTERVAL {years_back} YEARS)"


def local_midnight(day: date, years_back: int = 0) -> str:
    """Return the start of a local day as a UTC constant suitable for predicate pushdown."""
    return f"convert_timezone('{LOCAL_ZONE}', 'UTC', {utc_midnight(day, years_back)})"


def in_months_starting_before(utc_time: str, day: date) -> str:
    """Build a pushdown predicate for UTC timestamps whose local month starts before `day`."""
    next_month = (
        (day - timedelta(days=1)).replace(day=1) + timedelta(days=31)
    ).replace(day=1)
    return f"{utc_time} < {local_midnight(next_month)}"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return f"((year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date}))"


def is_back_to_school(day: str) -> str:
    return f"month({day}) IN (8, 9)"


def is_year_end(day: str) -> str:
    return f"(month({day}) = 12 AND day({day}) >= 24)"


def is_weekend(day: str) -> str:
    return f"weekday({day}) >= 5"


def get_campaign_days(giving_tuesdays: Sequence[date]) -> list[date]:
    return [
        tuesday + timedelta(days=offset)
        for tuesday in giving_tuesdays
        for offset in (-1, 0, 1)
    ]


def is_giving_tuesday(
    day: str, giving_tuesdays: Sequence[date] = GIVING_TUESDAYS
) -> str:
    return (
        f"{day} IN ({sql_literals(get_campaign_days(giving_tuesdays))})"
        if giving_tuesdays
        else "false"
    )
