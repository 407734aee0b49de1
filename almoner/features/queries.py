"""Queries for individual feature families at one as-of date, with one row per donor in the source data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import AS_OF, ELIGIBILITY_MONTHS, HORIZON_DAYS
from almoner.extracts.emails import aggregate_known_recipient_months
from almoner.extracts.projects import project_dates
from almoner.extracts.shares import share_months
from almoner.extracts.site import session_rows, site_days
from almoner.extracts.subscriptions import subscription_charges
from almoner.features.approximate import (
    estimate_gift_medians,
    estimate_recipient_counts,
)
from almoner.features.assembly import get_gift_measures, select_features
from almoner.features.engagement import (
    SHARING_MEASURES,
    build_email_features,
    build_sharing_features,
    build_site_features,
)
from almoner.features.giving import (
    CHANNEL_MIX_MEASURES,
    LIFETIME_MEASURES,
    OUTCOME_MEASURES,
    SEASONALITY_MEASURES,
    WINDOWED_MEASURES,
)
from almoner.features.identity import (
    DONOR_TYPE_FEATURES,
    STATUS_MEASURES,
    build_donor_spine,
)
from almoner.features.latest_gift import (
    LATEST_GIFT_MEASURES,
    LATEST_ROW_MEASURES,
    LATEST_GIFT_SHARING_FEATURES,
)
from almoner.features.monthly import MONTHLY_FEATURES, build_membership_features
from almoner.features.neighbourhood import (
    AREA_FEATURES,
    FIRST_POSTAL_CODE,
    get_member_postal_codes,
    with_area_features,
)
from almoner.features.preferences import (
    AVAILABILITY_FEATURES,
    PROJECT_CHOICE_MEASURES,
    RECIPIENTS,
    DIVERSITY_FEATURES,
    diversity_profile,
    with_availability,
)
from almoner.features.timeline import SPINE_KEY, Dates, GiftTimeline, with_distance
from almoner.functions.dates import GIVING_TUESDAYS, in_months_starting_before
from almoner.operators.frames import left_join_all
from almoner.sources.warehouse import Source, Warehouse


def donor_spine(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    months: int | None = ELIGIBILITY_MONTHS,
) -> DataFrame:
    """Return the donors eligible for modeling: recent donors and recently active monthly members."""
    gifts = Warehouse.at(spark, source)["gifts"]
    return build_donor_spine(gifts, _load_charges(spark, source), [as_of], months).drop(
        "as_of"
    )


def gift_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the donor-to-school distance in miles for each gift."""
    return with_distance(Warehouse.at(spark, source)["gifts"]).select(
        "gift_id", "donor_id", "distance_mi"
    )


def features_identity(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute donor type, status flags and account credit across project gifts and the monthly program."""
    gift_profile = _load_timeline(spark, source, as_of).profile(
        get_gift_measures("first_donation_date", *STATUS_MEASURES)
    )
    members = build_membership_features(_load_charges(spark, source), [as_of])
    return _select_output_features(
        gift_profile.join(members, list(SPINE_KEY), "full"),
        *DONOR_TYPE_FEATURES,
        *STATUS_MEASURES
    )


def features_zip(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Look up neighbourhood demographics by each donor's first known postal code."""
    persons, zip_areas = Warehouse.at(spark, source).read("persons", "zip_areas")
    gift_profile = _load_timeline(spark, source, as_of).profile(FIRST_POSTAL_CODE)
    donors = gift_profile.join(
        get_member_postal_codes(persons, [as_of]), list(SPINE_KEY), "full"
    )
    return _select_output_features(
        with_area_features(donors, zip_areas), "donor_zip5", *AREA_FEATURES
    )


def features_lifetime(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute tenure, volume, gift size distribution and giving cadence."""
    return _load_timeline(spark, source, as_of).profile(LIFETIME_MEASURES).drop("as_of")


def features_windowed(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute recency, frequency, monetary value and velocity of giving over 3, 12 and 36 months."""
    return _load_timeline(spark, source, as_of).profile(WINDOWED_MEASURES).drop("as_of")


def features_channel_mix(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute the shares of donor-advised fund, cash, gift card, big event, anonymous and essentials gifts."""
    return (
        _load_timeline(spark, source, as_of).profile(CHANNEL_MIX_MEASURES).drop("as_of")
    )


def features_preferences(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute distinct counts, entropy and top share across teachers, schools, categories, grades and postal codes."""
    timeline = _load_timeline(spark, source, as_of)
    totals = timeline.profile(
        get_gift_measures(
            "lifetime_gift_count", "lifetime_amount", *PROJECT_CHOICE_MEASURES
        )
    )
    return _select_output_features(
        left_join_all(totals, SPINE_KEY, diversity_profile(timeline)),
        *DIVERSITY_FEATURES,
        *PROJECT_CHOICE_MEASURES
    )


def features_seasonality(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    giving_tuesdays: Dates = GIVING_TUESDAYS,
) -> DataFrame:
    """Compute first gift timing, seasonal shares, peak periods and the distribution of gifts over the year."""
    timeline = GiftTimeline(
        Warehouse.at(spark, source)["gifts"], [as_of], giving_tuesdays
    )
    return timeline.profile(SEASONALITY_MEASURES).drop("as_of")


def features_outcomes(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute funding success, sponsor match, project size and donor-to-school distance features."""
    return _load_timeline(spark, source, as_of).profile(OUTCOME_MEASURES).drop("as_of")


def features_latest_gift(
    spark: SparkSession, source: Source, as_of: date = AS_OF, whole_row: bool = False
) -> DataFrame:
    """Return each donor's attributes as of their most recent gift.

    Nulls in that gift are forward-filled from earlier gifts, unless `whole_row` is set.
    """
    measures = {
        **get_gift_measures("last_donation_date"),
        **(LATEST_ROW_MEASURES if whole_row else LATEST_GIFT_MEASURES),
    }
    gift_profile = _load_timeline(spark, source, as_of).profile(measures)
    return _select_output_features(
        left_join_all(
            gift_profile, SPINE_KEY, _load_sharing_features(spark, source, as_of)
        ),
        *LATEST_GIFT_MEASURES,
        *LATEST_GIFT_SHARING_FEATURES
    )


def features_monthly(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute status, value and tenure for monthly members, including comparisons with their project giving."""
    members = build_membership_features(_load_charges(spark, source), [as_of])
    measures = get_gift_measures(
        "first_donation_date", "lifetime_amount", "gift_amount_12m"
    )
    return _select_output_features(
        left_join_all(
            members, SPINE_KEY, _load_timeline(spark, source, as_of).profile(measures)
        ),
        *MONTHLY_FEATURES
    )


def features_email(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute email volume, open and click rates, trend and recency."""
    emails, persons = Warehouse.at(spark, source).read("emails", "persons")
    email_months = aggregate_known_recipient_months(
        emails.filter(in_months_starting_before("sent_at", as_of)), persons
    )
    return build_email_features(email_months, [as_of]).drop("as_of")


def features_site(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute recent browsing activity, page mix, device usage and cart recency."""
    sessions = session_rows(
        *Warehouse.at(spark, source).read("web_sessions", "web_users", "persons"),
        before=as_of
    )
    return build_site_features(site_days(sessions), [as_of]).drop("as_of")


def features_share(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute the volume, cadence and consistency of project sharing."""
    return _select_output_features(
        _load_sharing_features(spark, source, as_of), *SHARING_MEASURES
    )


def features_availability(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Flag whether each donor's most-funded school and teacher have an open project in the horizon."""
    timeline = _load_timeline(spark, source, as_of)
    recipient_profile = diversity_profile(timeline, RECIPIENTS)
    projects = project_dates(*Warehouse.at(spark, source).read("projects", "persons"))
    return _select_output_features(
        with_availability(recipient_profile, timeline, projects, horizon_days),
        *AVAILABILITY_FEATURES
    )


def approx_gift_medians(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each donor's lifetime and recent median gift amount using a sketch."""
    return estimate_gift_medians(_load_timeline(spark, source, as_of)).drop("as_of")


def approx_recipient_counts(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each donor's distinct counts of supported teachers, schools and school postal codes using sketches."""
    return estimate_recipient_counts(_load_timeline(spark, source, as_of)).drop("as_of")


def _load_timeline(spark: SparkSession, source: Source, as_of: date) -> GiftTimeline:
    return GiftTimeline(Warehouse.at(spark, source)["gifts"], [as_of])


def _load_charges(spark: SparkSession, source: Source) -> DataFrame:
    return subscription_charges(
        *Warehouse.at(spark, source).read("recurring_payments", "persons")
    )


def _load_sharing_features(
    spark: SparkSession, source: Source, as_of: date
) -> DataFrame:
    events = Warehouse.at(spark, source)["share_events"].filter(
        in_months_starting_before("event_at", as_of)
    )
    return build_sharing_features(share_months(events), [as_of])


def _select_output_features(summaries: DataFrame, *names: str) -> DataFrame:
    return select_features(summaries, *names).drop("as_of")
