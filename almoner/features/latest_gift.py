"""Features from each donor's most recent gift."""

from collections.abc import Callable

from almoner.extracts.payments import SHARE_TOOLS_SOURCE
from almoner.features.timeline import GIFT_ORDER
from almoner.functions.aggregates import ComplexAggregate, last_non_null, last_value
from almoner.functions.sql import flag, sql_literals

# Referral tags that map to their own channel; all others are grouped as "Oth".
CHANNEL_MEDIUMS = (
    "email",
    "directlink",
    "facebook",
    "nextdoor",
    "sharetray",
    "mobilesharetray",
    "page",
    "ig",
    "sendfriend",
)
CHANNEL_SOURCES = (SHARE_TOOLS_SOURCE, "google")


def _latest_gift_measures(latest: Callable[[str], str]) -> dict[str, ComplexAggregate]:
    """Build the latest-gift measures, using `latest` to aggregate each column to its most recent value."""
    is_green = latest("is_green_payment")
    amount = latest("payment_amount")
    medium = latest("referral_medium")
    source = latest("referral_source")
    features = {
        "latest_gift_amount_green": f"IF({is_green}, {amount}, 0D)",
        "latest_gift_amount_nongreen": f"IF({is_green}, 0D, {amount})",
        "latest_match_xyi_multiplier": latest("match_xyi_multiplier"),
        "latest_project_total_cost": latest("project_total_cost"),
        "latest_project_got_fully_funded": latest("project_got_fully_funded"),
        "latest_teacher_lifetime_projects_fully_funded": latest(
            "teacher_lifetime_projects_fully_funded"
        ),
        "latest_donation_is_projects_first": latest("gift_is_projects_first"),
        "latest_donation_is_projects_last": latest("gift_is_projects_last"),
        "latest_payment_type_is_green": flag(is_green),
        "latest_optional_donation_percent": latest("optional_donation_rate"),
        "latest_is_giftcard_purchase": latest("gift_card_purchase"),
        "latest_project_grade": latest("project_grade"),
        "latest_project_category": latest("project_category"),
        "latest_referral_channel": f"""CASE
            WHEN {medium} IN ({sql_literals(CHANNEL_MEDIUMS)}) THEN {medium}
            WHEN {source} IN ({sql_literals(CHANNEL_SOURCES)}) THEN {source}
            ELSE 'Oth' END""",
        "latest_distance_mi": latest("distance_mi"),
    }
    return {name: ComplexAggregate(aggregate) for name, aggregate in features.items()}


# Each column uses its last non-null value, so nulls in the latest gift are forward-filled from earlier gifts.
LATEST_GIFT_MEASURES = _latest_gift_measures(
    lambda column: last_non_null(column, GIFT_ORDER)
)

# The same features from the latest gift only, without filling nulls.
LATEST_ROW_MEASURES = _latest_gift_measures(
    lambda column: last_value(column, GIFT_ORDER)
)

# Requires donor rows with `last_donation_date`, plus `months_with_shares` from `build_sharing_features`.
LATEST_GIFT_SHARING_FEATURES = {
    "latest_shared_any": f"""IF(
        last_donation_date IS NULL, NULL,
        {flag("array_contains(months_with_shares, trunc(last_donation_date, 'MM'))")})"""
}
