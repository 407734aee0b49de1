"""Features aggregated directly from a donor's gift history.

Each family maps feature names to aggregates over `GiftTimeline.past`. Families can be merged
with `|` and computed together by `GiftTimeline.profile`.
"""

from almoner.features.timeline import LOOKBACK_MONTHS
from almoner.functions.aggregates import (
    FINE_SMOOTHING,
    SMOOTHING,
    flag_any,
    entropy_term,
    mean_gap_days,
    gap_days_cv,
    filtered_agg,
    fraction_where,
    count_where,
    sum_where,
    coefficient_of_variation,
)
from almoner.functions.dates import is_back_to_school, is_weekend, is_year_end
from almoner.functions.sql import flag, safe_divide
from almoner.operators.hot_keys import Measures, OrderStatistic, median

AMOUNT = "payment_amount"
EARLY_GIFTS = 3
NEARBY_MILES = 15
LOCAL_DONOR_SHARE = 0.75

_TENURE_YEARS = "max(days_ago) / 365.25D"
_LAST_TWO_YEARS = "days_ago <= 730"

# Tenure, volume, gift amount distribution and cadence.
LIFETIME_MEASURES: Measures = {
    "first_donation_date": "min(payment_date)",
    "last_donation_date": "max(payment_date)",
    "tenure_days": "max(days_ago)",
    "tenure_years": _TENURE_YEARS,
    "tenure_bucket": f"""CASE
        WHEN {_TENURE_YEARS} < 1 THEN 0D
        WHEN {_TENURE_YEARS} < 3 THEN 1D
        WHEN {_TENURE_YEARS} < 5 THEN 3D
        WHEN {_TENURE_YEARS} < 100 THEN 5D END""",
    "lifetime_gift_count": count_where(),
    "lifetime_amount": sum_where(AMOUNT),
    "lifetime_median_gift_amount": median(AMOUNT),
    "lifetime_max_gift_amount": f"max({AMOUNT})",
    "lifetime_cv_gift_amount": coefficient_of_variation(AMOUNT),
    "mean_gap_between_gifts_days_last2yr": mean_gap_days(
        "payment_date", _LAST_TWO_YEARS
    ),
    "cv_gap_between_gifts_days_last2yr": gap_days_cv(
        "payment_date", FINE_SMOOTHING, _LAST_TWO_YEARS
    ),
    "max_donation_sequence_number": "max(donation_n)",
    "pct_early_gifts_in_lifetime": safe_divide(
        f"count_if(donation_n <= {EARLY_GIFTS})", count_where()
    ),
}


def _window_measures(months: int) -> Measures:
    in_window = f"in_{months}m"
    measures = {
        f"gift_count_{months}m": count_where(in_window),
        f"gift_amount_{months}m": sum_where(AMOUNT, in_window),
        f"median_gift_amount_{months}m": median(AMOUNT, in_window),
    }
    for payment_type, condition in (
        ("green", "is_green_payment"),
        ("nongreen", "NOT is_green_payment"),
    ):
        measures[f"gift_count_{payment_type}_{months}m"] = count_where(
            f"{in_window} AND {condition}"
        )
        measures[f"gift_amount_{payment_type}_{months}m"] = sum_where(
            AMOUNT, f"{in_window} AND {condition}"
        )
    return measures


def _velocity(value: str, short_window: str, long_window: str) -> str:
    return safe_divide(
        sum_where(value, short_window),
        sum_where(value, f"{long_window} AND NOT {short_window}"),
        SMOOTHING,
    )


# Recency, frequency, monetary value and velocity. Windows with no gifts yield null, even for counts.
WINDOWED_MEASURES: Measures = {
    **{
        name: measure
        for months in LOOKBACK_MONTHS
        for name, measure in _window_measures(months).items()
    },
    "days_since_last_gift": "min(days_ago)",
    "days_since_second_to_last_gift": OrderStatistic(
        "days_ago", position="1", kind="int"
    ),
    "amount_velocity_0to3_vs_3to12": _velocity(AMOUNT, "in_3m", "in_12m"),
    "amount_velocity_0to12_vs_12to36": _velocity(AMOUNT, "in_12m", "in_36m"),
    "count_velocity_0to12_vs_12to36": _velocity("1", "in_12m", "in_36m"),
}


def _green_share(condition: str | None = None) -> str:
    return safe_divide(
        sum_where("green_payment_amount", condition),
        sum_where(AMOUNT, condition),
        SMOOTHING,
    )


# Giving channel mix, as fractions of the donor's gift count or amount.
CHANNEL_MIX_MEASURES: Measures = {
    "pct_amount_daf_lifetime": fraction_where(AMOUNT, "daf_payment = 1"),
    "pct_count_daf_lifetime": fraction_where("1", "daf_payment = 1"),
    "pct_amount_daf_12m": fraction_where(AMOUNT, "daf_payment = 1", "in_12m"),
    "pct_count_daf_12m": fraction_where("1", "daf_payment = 1", "in_12m"),
    "pct_amount_green_lifetime": _green_share(),
    "pct_amount_green_12m": _green_share("in_12m"),
    "pct_count_green_lifetime": fraction_where("1", "is_green_payment"),
    "pct_count_green_12m": fraction_where("1", "is_green_payment", "in_12m"),
    "pct_gifts_gift_card_lifetime": fraction_where("1", "gift_card_purchase = 1"),
    "pct_amount_gift_card_lifetime": fraction_where(AMOUNT, "gift_card_purchase = 1"),
    "pct_gifts_gift_card_12m": fraction_where("1", "gift_card_purchase = 1", "in_12m"),
    "pct_amount_gift_card_12m": fraction_where(
        AMOUNT, "gift_card_purchase = 1", "in_12m"
    ),
    "pct_amount_big_event_lifetime": fraction_where(AMOUNT, "payment_on_big_event = 1"),
    "pct_count_big_event_lifetime": fraction_where("1", "payment_on_big_event = 1"),
    "pct_amount_big_event_12m": fraction_where(
        AMOUNT, "payment_on_big_event = 1", "in_12m"
    ),
    "pct_count_big_event_12m": fraction_where(
        "1", "payment_on_big_event = 1", "in_12m"
    ),
    "avg_optional_donation_rate_lifetime": "avg(optional_donation_rate)",
    "avg_optional_donation_rate_12m": filtered_agg(
        "avg(optional_donation_rate)", "in_12m"
    ),
    "pct_gifts_anonymous_lifetime": fraction_where("1", "donation_is_anonymous = 1"),
    "pct_gifts_anonymous_12m": fraction_where(
        "1", "donation_is_anonymous = 1", "in_12m"
    ),
    "pct_amount_classroom_essentials_lifetime": fraction_where(
        AMOUNT, "is_classroom_essentials_list = 1"
    ),
    "pct_amount_classroom_essentials_12m": fraction_where(
        AMOUNT, "is_classroom_essentials_list = 1", "in_12m"
    ),
}

_MONTH_CONDITIONS = [f"gift_month = {month}" for month in range(1, 13)]
_QUARTER_CONDITIONS = [
    f"gift_month IN ({month}, {month + 1}, {month + 2})" for month in (1, 4, 7, 10)
]
_FIRST_WEEKDAY_ANGLE = "2 * pi() * weekday(min(payment_date)) / 7"
_MONTH_ENTROPY = " + ".join(
    f"coalesce({entropy_term(count_where(condition), count_where())}, 0)"
    for condition in _MONTH_CONDITIONS
)


def _top_period_share(periods: list[str]) -> str:
    return safe_divide(
        f"greatest({', '.join(sum_where(AMOUNT, period) for period in periods)})",
        sum_where(AMOUNT),
        FINE_SMOOTHING,
    )


# Weekly and annual giving seasonality, aggregated across all years.
SEASONALITY_MEASURES: Measures = {
    "first_donation_month": "month(min(payment_date))",
    "first_donation_quarter": "quarter(min(payment_date))",
    "first_donation_dow_sin": f"sin({_FIRST_WEEKDAY_ANGLE})",
    "first_donation_dow_cos": f"cos({_FIRST_WEEKDAY_ANGLE})",
    "pct_amount_in_back_to_school": fraction_where(
        AMOUNT, is_back_to_school("payment_date")
    ),
    "pct_amount_in_final_week_of_year": fraction_where(
        AMOUNT, is_year_end("payment_date")
    ),
    "has_given_during_giving_tuesday_before": flag_any("on_giving_tuesday"),
    "pct_amount_on_weekends": fraction_where(AMOUNT, is_weekend("payment_date")),
    "pct_amount_in_top_month": _top_period_share(_MONTH_CONDITIONS),
    "pct_amount_in_top_quarter": _top_period_share(_QUARTER_CONDITIONS),
    "entropy_gift_month": f"IF({count_where()} > 1, {_MONTH_ENTROPY}, NULL)",
}

_NEARBY_SHARE = safe_divide(f"count_if(distance_mi <= {NEARBY_MILES})", count_where())

# Gift outcomes and context: funding success, sponsor matches, project cost and donor-to-project distance.
OUTCOME_MEASURES: Measures = {
    "pct_projects_fully_funded": "avg(project_got_fully_funded)",
    "mean_match_multiplier": filtered_agg(
        "avg(coalesce(match_xyi_multiplier - 1, 0))",
        "optional_donation_rate IS NOT NULL",
    ),
    "pct_gifts_with_match": safe_divide(
        "count_if(match_xyi_multiplier > 1)", count_where()
    ),
    "mean_project_total_cost": "avg(project_total_cost)",
    "median_project_total_cost": median("project_total_cost"),
    "median_donor_to_project_distance_mi": median("distance_mi"),
    "pct_gifts_within_15mi": _NEARBY_SHARE,
    "is_local_donor": flag(f"{_NEARBY_SHARE} > {LOCAL_DONOR_SHARE}"),
}
