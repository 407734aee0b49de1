"""Labels for sign-ups, churn and amount changes in the monthly giving program."""

from pyspark.sql import DataFrame

from almoner.features.monthly import prepare_membership_charges
from almoner.features.timeline import SPINE_KEY, Dates, in_last_days, in_next_days
from almoner.functions.aggregates import flag_any, filtered_agg, sum_where
from almoner.functions.sql import flag
from almoner.operators.frames import summarize

HALF_YEAR_DAYS = 180
MONTHLY_REVENUE_LABEL = "label_monthly_revenue_next_365d"

_ACTIVE = "(joined <= as_of AND (retired IS NULL OR retired > as_of))"
_CHANGE_IN_MEDIAN = "round({} - {}, 6)".format(
    filtered_agg("median(charge)", in_next_days(HALF_YEAR_DAYS)),
    filtered_agg("median(charge)", in_last_days(HALF_YEAR_DAYS)),
)


def _in_horizon(date_column: str, days: int) -> str:
    return f"{date_column} >= as_of AND {date_column} < date_add(as_of, {days})"


MEMBERSHIP_LABELS = {
    "label_will_start_monthly_next_90d": flag_any(
        f"NOT {_ACTIVE} AND {_in_horizon('joined', 90)}"
    ),
    "label_will_start_monthly_next_365d": flag_any(
        f"NOT {_ACTIVE} AND {_in_horizon('joined', 365)}"
    ),
    "label_will_churn_monthly_next_6m": flag_any(
        f"{_ACTIVE} AND {_in_horizon('retired', HALF_YEAR_DAYS)}"
    ),
    "label_monthly_amt_next_6m": sum_where("charge", in_next_days(HALF_YEAR_DAYS)),
    "label_will_upgrade_monthly_next_6m": flag(f"{_CHANGE_IN_MEDIAN} > 0"),
    "label_will_downgrade_monthly_next_6m": flag(f"{_CHANGE_IN_MEDIAN} < 0"),
}


def build_membership_labels(charges: DataFrame, dates: Dates) -> DataFrame:
    """Compute `MEMBERSHIP_LABELS` and next year's monthly revenue per as-of date for each donor with any charge."""
    revenue = {MONTHLY_REVENUE_LABEL: sum_where("charge", in_next_days(365))}
    return summarize(
        prepare_membership_charges(charges, dates),
        SPINE_KEY,
        MEMBERSHIP_LABELS | revenue,
    )
