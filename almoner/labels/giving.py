"""Labels for future gifts, defined as aggregate expressions over `GiftTimeline.ahead`.

An aggregate over no gifts may be null; `impute_label` replaces the null with the label's default.
"""

from pyspark.sql import DataFrame

from almoner.features.timeline import (
    GIFT_ORDER,
    SPINE_KEY,
    GiftTimeline,
    in_last_days,
    in_next_days,
)
from almoner.functions.aggregates import (
    flag_any,
    first_value,
    filtered_agg,
    count_where,
    sum_where,
)
from almoner.functions.dates import is_back_to_school, is_year_end
from almoner.functions.sql import round_to_cents, flag, safe_divide
from almoner.labels.imputation import NO_RETURN_DAYS
from almoner.operators.diversity import unpivot_dimensions
from almoner.operators.frames import summarize
from almoner.operators.hot_keys import median

# Thresholds: annual giving for mid-level and top donors, large gift amount, and maximum distance to a local school.
MIDLEVEL_DOLLARS = 1_000
TOP_DOLLARS = 10_000
LARGE_GIFT_DOLLARS = 500
LOCAL_MILES = 25

# Days of history before the as-of date used by the simple aggregates below.
LOOKBACK_DAYS = 365

AMOUNT = "payment_amount"
IN_NEXT_YEAR = in_next_days(365)
_ON_OR_AFTER_AS_OF = "days_ahead >= 0"
_REVENUE = sum_where(AMOUNT, IN_NEXT_YEAR)
_DAF_REVENUE = sum_where(AMOUNT, f"{IN_NEXT_YEAR} AND daf_payment = 1")
_EVENT_GIFT_COUNT = count_where(f"{IN_NEXT_YEAR} AND payment_on_big_event = 1")


def _next_gift_value(column: str) -> str:
    return first_value(column, GIFT_ORDER, _ON_OR_AFTER_AS_OF)


def _null_if_zero(amount: str) -> str:
    """Replace a sum with null if refunds net it to zero, within floating-point tolerance."""
    return f"IF(abs({amount}) < 1e-7, NULL, {amount})"


_DAYS_TO_NEXT_GIFT = filtered_agg("min(days_ahead)", _ON_OR_AFTER_AS_OF)
_PRIOR_YEAR_REVENUE = _null_if_zero(sum_where(AMOUNT, in_last_days(LOOKBACK_DAYS)))

LAPSE_LABELS = {
    f"label_will_not_give_next_{days}d": f"1 - {flag_any(in_next_days(days))}"
    for days in (30, 90, 365)
}

# Whether, how often and how soon a donor gives again.
PROPENSITY_LABELS = {
    **{
        f"label_will_give_next_{days}d": flag_any(in_next_days(days))
        for days in (30, 90, 365)
    },
    **LAPSE_LABELS,
    "label_num_gifts_next_365d": count_where(IN_NEXT_YEAR),
    "label_num_green_gifts_next_365d": count_where(
        f"{IN_NEXT_YEAR} AND is_green_payment"
    ),
    "label_will_give_2plus_times_next_365d": flag(f"{count_where(IN_NEXT_YEAR)} >= 2"),
    "label_time_to_next_gift_days": _DAYS_TO_NEXT_GIFT,
    "label_will_make_big_event_gift_next_365d": flag(f"{_EVENT_GIFT_COUNT} >= 1"),
}

PROJECT_REVENUE_LABELS = {
    "label_green_revenue_next_365d": sum_where("green_payment_amount", IN_NEXT_YEAR),
    "label_project_revenue_next_365d": _REVENUE,
    "label_max_single_gift_next_365d": filtered_agg(f"max({AMOUNT})", IN_NEXT_YEAR),
    "label_revenue_growth_ratio_next_year": safe_divide(_REVENUE, _PRIOR_YEAR_REVENUE),
}

# Stricter definitions: cap time to next gift at NO_RETURN_DAYS, and set a lapsed donor's growth ratio to 0, not 1.
LABEL_CORRECTIONS = {
    "label_time_to_next_gift_days": f"least({_DAYS_TO_NEXT_GIFT}, {NO_RETURN_DAYS})",
    "label_revenue_growth_ratio_next_year": safe_divide(
        f"coalesce({_REVENUE}, 0)", _PRIOR_YEAR_REVENUE
    ),
}

_GRAND_REVENUE = "(coalesce(label_project_revenue_next_365d, 0) + coalesce(label_monthly_revenue_next_365d, 0))"

# Row-level expressions that require both the project and monthly revenue columns.
GRAND_REVENUE_LABELS = {
    "label_grand_revenue_next_365d": _GRAND_REVENUE,
    "label_will_cross_midlevel_threshold_next_12m": flag(
        f"{round_to_cents(_GRAND_REVENUE)} >= {MIDLEVEL_DOLLARS}"
    ),
    "label_will_cross_tiptop_threshold_next_12m": flag(
        f"{round_to_cents(_GRAND_REVENUE)} >= {TOP_DOLLARS}"
    ),
}

REVENUE_LABELS = (
    "label_green_revenue_next_365d",
    "label_project_revenue_next_365d",
    "label_monthly_revenue_next_365d",
    "label_grand_revenue_next_365d",
    "label_max_single_gift_next_365d",
    "label_revenue_growth_ratio_next_year",
    "label_will_cross_midlevel_threshold_next_12m",
    "label_will_cross_tiptop_threshold_next_12m",
)

# Donor-advised fund (DAF) giving, mid-level status and large gifts. Monthly charges are excluded.
MAJOR_GIVING_LABELS = {
    "label_daf_revenue_next_365d": _DAF_REVENUE,
    "label_will_make_daf_gift_next_365d": flag_any(
        f"{IN_NEXT_YEAR} AND daf_payment = 1"
    ),
    "label_will_shift_to_daf_heavy_next_12m": flag(
        f"{safe_divide(round_to_cents(_DAF_REVENUE), round_to_cents(_REVENUE))} >= 0.5"
    ),
    "label_will_be_midlevel_grand_next_12m": flag(
        f"{round_to_cents(_REVENUE)} >= {MIDLEVEL_DOLLARS}"
    ),
    "label_will_make_large_single_gift_next_365d": flag_any(
        f"{IN_NEXT_YEAR} AND {AMOUNT} >= {LARGE_GIFT_DOLLARS}"
    ),
}

# Rolling quarters as half-open ranges [start, end) of days after the as-of date.
QUARTER_DAYS = {"Q1": (0, 90), "Q2": (90, 180), "Q3": (180, 270), "Q4": (270, 365)}

_QUARTER_TOTALS = {
    name: round_to_cents(
        f"coalesce({sum_where(AMOUNT, f'days_ahead >= {start} AND days_ahead < {end}')}, 0)"
    )
    for name, (start, end) in QUARTER_DAYS.items()
}
_PEAK_QUARTER = "CASE greatest({}) {} END".format(
    ", ".join(_QUARTER_TOTALS.values()),
    " ".join(f"WHEN {total} THEN '{name}'" for name, total in _QUARTER_TOTALS.items()),
)

SEASONALITY_LABELS = {
    "label_will_give_in_back_to_school_season": flag_any(
        f"{IN_NEXT_YEAR} AND {is_back_to_school('payment_date')}"
    ),
    "label_will_give_during_eoy": flag_any(
        f"{IN_NEXT_YEAR} AND {is_year_end('payment_date')}"
    ),
    "label_will_give_during_giving_tuesday": flag_any(
        f"{IN_NEXT_YEAR} AND on_giving_tuesday"
    ),
    "label_will_be_event_responsive_next_12m": flag(f"{_EVENT_GIFT_COUNT} >= 2"),
    "label_quarter_of_max_future_giving_next_12m": f"IF({count_where(IN_NEXT_YEAR)} > 0, {_PEAK_QUARTER}, NULL)",
}

# Future payment behavior.
PAYMENT_MECHANISM_LABELS = {
    "label_will_use_account_credit_next_90d": flag_any(
        f"{in_next_days(90)} AND account_credit_amount > 0"
    ),
    "label_optional_donation_rate_on_next_gift": _next_gift_value(
        "optional_donation_rate"
    ),
    "label_will_make_gift_card_purchase_next_12m": flag_any(
        f"{IN_NEXT_YEAR} AND gift_card_purchase = 1"
    ),
}

# Attributes of the projects a donor funds next.
NEXT_PROJECT_LABELS = {
    "label_next_gift_category": _next_gift_value("project_category"),
    "label_next_gift_grade_band": _next_gift_value("project_grade"),
    "label_will_give_local_next_365d": flag_any(
        f"{IN_NEXT_YEAR} AND distance_mi <= {LOCAL_MILES}"
    ),
}

_DIMENSIONS = ("project_category", "teacher_id", "school_id")
_CATEGORY, _TEACHER, _SCHOOL = (
    f"dimension = {index}" for index in range(len(_DIMENSIONS))
)

# Aggregates over one row per donor and category, teacher or school; see `build_loyalty_labels`.
LOYALTY_LABELS = {
    "label_pct_future_dollars_to_top_category_next_365d": safe_divide(
        filtered_agg("max(dollars)", f"{_CATEGORY} AND text IS NOT NULL"),
        _null_if_zero(sum_where("dollars", _CATEGORY)),
    ),
    "label_will_give_to_teacher_previously_supported_next_365d": flag_any(
        f"{_TEACHER} AND id IS NOT NULL AND gives AND gave_before"
    ),
    "label_will_give_to_new_schools_next_365d": flag_any(
        f"{_SCHOOL} AND id IS NOT NULL AND gives AND NOT gave_before"
    ),
}


def build_loyalty_labels(timeline: GiftTimeline) -> DataFrame:
    """Compute `LOYALTY_LABELS`, comparing past and future gifts in a group-by to avoid collecting sets."""

    def aggregate_loyalty(gifts: DataFrame) -> DataFrame:
        dimension_stats = summarize(
            unpivot_dimensions(
                timeline.ahead(gifts).filter("days_ahead < 365"),
                [*SPINE_KEY, "days_ahead", AMOUNT],
                _DIMENSIONS,
            ),
            [*SPINE_KEY, "dimension", "id", "text"],
            {
                "dollars": _REVENUE,
                "gives": "max(days_ahead) >= 0",
                "gave_before": "min(days_ahead) < 0",
            },
        )
        return summarize(dimension_stats, SPINE_KEY, LOYALTY_LABELS)

    return timeline.by_donor_size(aggregate_loyalty, aggregate_loyalty)


# Giving within a configurable horizon; see `build_horizon_labels`.
HORIZON_LABELS = {
    "label_gave_any_in_h": "1",
    "label_gift_count_in_h": "count(1)",
    "label_gift_amount_in_h": sum_where(AMOUNT),
    "label_median_gift_amount_in_h": median(AMOUNT),
}


def build_horizon_labels(timeline: GiftTimeline, horizon_days: int) -> DataFrame:
    """Compute `HORIZON_LABELS` for donors who gave in the next `horizon_days` days."""
    return timeline.summarize(
        lambda gifts: timeline.since(gifts).filter(in_next_days(horizon_days)),
        HORIZON_LABELS,
    )
