"""Default label values for donors with no activity."""

from almoner.functions.sql import literal

LABEL_PREFIX = "label_"

# Sentinel time to next gift for a donor who never gives again.
NO_RETURN_DAYS = 366

# Labels whose default for an inactive donor is not 0.
LABEL_DEFAULTS = {
    "label_will_not_give_next_30d": 1.0,
    "label_will_not_give_next_90d": 1.0,
    "label_will_not_give_next_365d": 1.0,
    "label_time_to_next_gift_days": float(NO_RETURN_DAYS),
    "label_revenue_growth_ratio_next_year": 1.0,
    "label_next_gift_category": "NONE",
    "label_next_gift_grade_band": "NONE",
    "label_quarter_of_max_future_giving_next_12m": "NONE",
}


def impute_label(name: str, expression: str | None = None) -> str:
    """Return SQL that fills nulls in the label column, or in `expression` if given, with the label's default."""
    return f"coalesce({expression or name}, {literal(LABEL_DEFAULTS.get(name, 0.0))})"
