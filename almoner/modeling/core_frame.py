"""A compact modeling table of recency, frequency and monetary value (RFM) features, built from gifts alone."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from almoner.defaults import ELIGIBILITY_MONTHS, SPLITS
from almoner.features.assembly import get_gift_measures
from almoner.features.timeline import GiftTimeline, months_before, with_split
from almoner.labels.assembly import with_gift_labels

WILL_GIVE_LABEL = "label_will_give_next_365d"
REVENUE_LABEL = "label_project_revenue_next_365d"

CORE_FEATURES = (
    "is_teacher",
    "tenure_days",
    "tenure_years",
    "days_since_last_gift",
    "lifetime_gift_count",
    "lifetime_amount",
    "lifetime_max_gift_amount",
    "gift_count_12m",
    "gift_amount_12m",
    "gift_amount_green_12m",
    "pct_count_big_event_lifetime",
    "avg_optional_donation_rate_lifetime",
    "latest_project_category",
)


def build_core_features(
    timeline: GiftTimeline, lookback_months: int = ELIGIBILITY_MONTHS
) -> DataFrame:
    """Compute `CORE_FEATURES` for donors with a gift in the `lookback_months` before each as-of date."""
    profile_df = timeline.profile(
        get_gift_measures(*CORE_FEATURES, "last_donation_date")
    )
    return profile_df.filter(
        f"last_donation_date >= {months_before(timeline.dates, lookback_months)}"
    ).drop("last_donation_date")


def build_core_frame(
    gifts: DataFrame, splits: Mapping[str, date] = SPLITS
) -> DataFrame:
    """Build one row per split and recent donor, with the core features and next-year giving and revenue labels."""
    timeline = GiftTimeline(gifts, list(splits.values()))
    return with_split(
        with_gift_labels(
            build_core_features(timeline), timeline, WILL_GIVE_LABEL, REVENUE_LABEL
        ),
        splits,
    ).drop("as_of")
