"""Status, value and tenure features for the monthly giving program."""

from pyspark.sql import DataFrame

from almoner.features.timeline import SPINE_KEY, Dates, with_days_ahead, months_before
from almoner.functions.aggregates import SMOOTHING, flag_any, filtered_agg, sum_where
from almoner.functions.dates import calendar_months_between
from almoner.functions.sql import flag, safe_divide
from almoner.operators.frames import summarize

# Requires donor rows with the output of `build_membership_features` and the gift features referenced here.
MONTHLY_VS_PROJECT_FEATURES = {
    "pct_amount_monthly_lifetime": safe_divide(
        "monthly_lifetime_amount", "lifetime_amount", SMOOTHING
    ),
    "pct_amount_monthly_12m": safe_divide(
        "monthly_amount_12m", "gift_amount_12m", SMOOTHING
    ),
    "monthly_joined_before_first_project_gift": (
        f"IF(member_since IS NULL, NULL, {flag('member_since < first_donation_date')})"
    ),
}

MONTHLY_FEATURES = (
    "is_monthly_donor_current",
    "monthly_lifetime_amount",
    "monthly_median_gift_amount",
    "monthly_amount_12m",
    "pct_amount_monthly_lifetime",
    "pct_amount_monthly_12m",
    "months_on_program",
    "months_since_last_monthly_charge",
    "monthly_longest_streak_months",
    "monthly_joined_before_first_project_gift",
)


def prepare_membership_charges(charges: DataFrame, dates: Dates) -> DataFrame:
    """Shorten the charge extract's column names and expand its rows across the as-of dates.

    The extract has at most one row per donor and day, so group sizes are bounded and
    Spark's built-in exact `median` is safe to use.
    """
    renamed_charges = charges.selectExpr(
        "donor_id",
        "monthly_subscription_payment_date AS charged",
        "monthly_subscription_payment_amount AS charge",
        "monthly_subscription_joined_date AS joined",
        "monthly_subscription_retired_date AS retired",
        "monthly_subscription_longest_streak AS streak",
    )
    return with_days_ahead(renamed_charges, "charged", dates)


def build_membership_features(charges: DataFrame, dates: Dates) -> DataFrame:
    """Build one feature row per as-of date and member who joined before that date."""
    before_as_of = "charged < as_of"
    return summarize(
        prepare_membership_charges(charges, dates).filter("joined < as_of"),
        SPINE_KEY,
        {
            "member_since": "min(joined)",
            "is_monthly_donor_current": flag_any("retired IS NULL OR retired > as_of"),
            "monthly_lifetime_amount": sum_where("charge", before_as_of),
            "monthly_median_gift_amount": filtered_agg("median(charge)", before_as_of),
            "monthly_amount_12m": sum_where(
                "charge", f"{before_as_of} AND charged >= {months_before(dates, 12)}"
            ),
            "months_on_program": calendar_months_between(
                "min(joined)", "least(min(retired), as_of)"
            ),
            "months_since_last_monthly_charge": calendar_months_between(
                filtered_agg("max(charged)", before_as_of), "as_of"
            ),
            "monthly_longest_streak_months": "max(streak)",
        },
    )
