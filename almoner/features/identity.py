"""The donor spine for each as-of date, plus donor status and type features."""

from pyspark.sql import DataFrame

from almoner.features.monthly import prepare_membership_charges
from almoner.features.timeline import (
    GIFT_ORDER,
    SPINE_KEY,
    Dates,
    expand_as_of_dates,
    months_before,
)
from almoner.functions.aggregates import flag_any, last_non_null
from almoner.functions.sql import flag, literal
from almoner.operators.frames import summarize, union_all

# Aggregates over prior gifts. The flags and balance reflect the donor's state at export time.
STATUS_MEASURES = {
    "is_teacher": "max(is_teacher)",
    "is_teacher_referred": "max(is_teacher_referred)",
    "is_marketing_subscribed": "max(subscribed_to_marketing_emails)",
    "is_major_gift_donor": "max(major_gift_donor)",
    "ever_used_account_credit": flag_any("account_credit_balance > 0"),
    "current_account_credit_balance": last_non_null(
        "account_credit_balance", GIFT_ORDER
    ),
}

_GAVE = "first_donation_date IS NOT NULL"
_JOINED = "member_since IS NOT NULL"

# Requires donor rows with `first_donation_date`, plus `member_since` from `build_membership_features`.
DONOR_TYPE_FEATURES = {
    "has_project_history": flag(_GAVE),
    "has_monthly_history": flag(_JOINED),
    "is_monthly_only_donor": flag(f"{_JOINED} AND NOT {_GAVE}"),
    "is_project_only_donor": flag(f"{_GAVE} AND NOT {_JOINED}"),
    "is_hybrid_donor": flag(f"{_GAVE} AND {_JOINED}"),
}


def build_donor_spine(
    gifts: DataFrame, charges: DataFrame, dates: Dates, lookback_months: int | None
) -> DataFrame:
    """Build the spine of donors who gave or were monthly members in the lookback window before each as-of date.

    If `lookback_months` is None, include every donor in either table, regardless of when they were active.
    """
    if lookback_months is None:
        gift_donors = expand_as_of_dates(gifts, dates)
        members = expand_as_of_dates(charges, dates)
    else:
        window_start = months_before(dates, lookback_months)
        date_filter = f"payment_date >= add_months({literal(min(dates))}, {-lookback_months}) AND payment_date < {literal(max(dates))}"
        gift_donors = expand_as_of_dates(gifts.filter(date_filter), dates).filter(
            f"payment_date >= {window_start} AND payment_date < as_of"
        )
        members = prepare_membership_charges(charges, dates).filter(
            f"joined < as_of AND (retired IS NULL OR retired >= {window_start})"
        )
    donor_activity = union_all(
        [
            gift_donors.selectExpr(*SPINE_KEY, "true AS gave"),
            members.selectExpr(*SPINE_KEY, "false AS gave"),
        ]
    )
    return summarize(
        donor_activity,
        SPINE_KEY,
        {"by_gift": flag_any("gave"), "by_subscription": flag_any("NOT gave")},
    )
