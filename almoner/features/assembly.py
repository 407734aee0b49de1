"""Assemble all feature families into one wide table."""

from pyspark.sql import DataFrame

from almoner.features.engagement import (
    EMAIL,
    SHARING_MEASURES,
    SITE_MEASURES,
    build_email_features,
    build_sharing_features,
    build_site_features,
)
from almoner.features.events import DonorEvents
from almoner.features.giving import (
    CHANNEL_MIX_MEASURES,
    LIFETIME_MEASURES,
    OUTCOME_MEASURES,
    SEASONALITY_MEASURES,
    WINDOWED_MEASURES,
)
from almoner.features.identity import DONOR_TYPE_FEATURES, STATUS_MEASURES
from almoner.features.latest_gift import (
    LATEST_GIFT_MEASURES,
    LATEST_GIFT_SHARING_FEATURES,
)
from almoner.features.monthly import (
    MONTHLY_VS_PROJECT_FEATURES,
    MONTHLY_FEATURES,
    build_membership_features,
)
from almoner.features.neighbourhood import (
    AREA_FEATURES,
    FIRST_POSTAL_CODE,
    get_postal_codes_from_charges,
    get_member_postal_codes,
    with_area_features,
)
from almoner.features.preferences import (
    AVAILABILITY_FEATURES,
    PROJECT_CHOICE_MEASURES,
    DIVERSITY_FEATURES,
    diversity_profile,
    with_availability,
)
from almoner.features.timeline import SPINE_KEY, GiftTimeline
from almoner.functions.sql import alias_expressions
from almoner.operators.frames import left_join_all, left_join_wide
from almoner.operators.hot_keys import Measures, split_measures_by_state_size

GIFT_MEASURES: Measures = {
    **STATUS_MEASURES,
    **FIRST_POSTAL_CODE,
    **LIFETIME_MEASURES,
    **WINDOWED_MEASURES,
    **CHANNEL_MIX_MEASURES,
    **PROJECT_CHOICE_MEASURES,
    **SEASONALITY_MEASURES,
    **OUTCOME_MEASURES,
    **LATEST_GIFT_MEASURES,
}

# Features derived from the aggregates of multiple sources.
DERIVED_FEATURES = (
    DONOR_TYPE_FEATURES
    | MONTHLY_VS_PROJECT_FEATURES
    | DIVERSITY_FEATURES
    | LATEST_GIFT_SHARING_FEATURES
)

FEATURES = (
    *DONOR_TYPE_FEATURES,
    *STATUS_MEASURES,
    *AREA_FEATURES,
    *LIFETIME_MEASURES,
    *WINDOWED_MEASURES,
    *CHANNEL_MIX_MEASURES,
    *MONTHLY_FEATURES,
    *DIVERSITY_FEATURES,
    *PROJECT_CHOICE_MEASURES,
    *SEASONALITY_MEASURES,
    *EMAIL,
    *SITE_MEASURES,
    *SHARING_MEASURES,
    *OUTCOME_MEASURES,
    *AVAILABILITY_FEATURES,
    *LATEST_GIFT_MEASURES,
    *LATEST_GIFT_SHARING_FEATURES,
)


def get_gift_measures(*names: str) -> Measures:
    return {name: GIFT_MEASURES[name] for name in names}


def select_features(aggregates: DataFrame, *names: str) -> DataFrame:
    """Select the spine key and the named features from joined aggregates, computing any derived features."""
    return aggregates.selectExpr(
        *SPINE_KEY,
        *alias_expressions({name: DERIVED_FEATURES.get(name, name) for name in names})
    )


def build_features(
    spine: DataFrame, timeline: GiftTimeline, events: DonorEvents, horizon_days: int
) -> DataFrame:
    """Build all features per as-of date and donor in the spine, with nulls where a source has no history.

    Each source is aggregated to one row per donor before joining to avoid join skew.
    """
    dates = timeline.dates
    donors = spine.select(*SPINE_KEY)
    if events.persons is None:
        donors = left_join_all(
            donors,
            SPINE_KEY,
            get_postal_codes_from_charges(events.subscription_charges, dates),
        )
    else:
        donors = left_join_all(
            donors, SPINE_KEY, get_member_postal_codes(events.persons, dates)
        )
    small_state_measures, large_state_measures = split_measures_by_state_size(
        GIFT_MEASURES
    )
    aggregates = left_join_wide(
        with_area_features(
            left_join_all(donors, SPINE_KEY, timeline.profile(large_state_measures)),
            events.zip_areas,
        ).drop("donor_zip5"),
        SPINE_KEY,
        build_sharing_features(events.share_months, dates),
        build_membership_features(events.subscription_charges, dates),
        build_email_features(events.email_months, dates),
        build_site_features(events.site_days, dates),
        with_availability(
            diversity_profile(timeline), timeline, events.project_dates, horizon_days
        ),
        timeline.profile(small_state_measures),
    )
    return select_features(aggregates, *FEATURES)
