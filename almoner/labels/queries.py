"""Queries that each compute one label family for one as-of date, with one row per donor in the source data."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import AS_OF, CAMPAIGN_AS_OF, CAMPAIGN_DAYS
from almoner.extracts.site import session_rows
from almoner.extracts.subscriptions import subscription_charges
from almoner.features.timeline import SPINE_KEY, Dates, GiftTimeline
from almoner.functions.dates import GIVING_TUESDAYS
from almoner.labels import engagement, giving
from almoner.labels.assembly import final_label_exprs
from almoner.labels.monthly import MEMBERSHIP_LABELS, build_membership_labels
from almoner.operators.frames import left_join_all
from almoner.sources.warehouse import Source, Warehouse


def labels_propensity(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute labels for whether, how often and how soon a donor gives again."""
    return _build_gift_labels(spark, source, as_of, giving.PROPENSITY_LABELS)


def labels_revenue(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute labels for next year's revenue by type, revenue growth, and reaching the mid-level and top thresholds."""
    timeline = _load_timeline(spark, source, as_of)
    project_revenue = timeline.summarize(timeline.ahead, giving.PROJECT_REVENUE_LABELS)
    return _select_output_labels(
        left_join_all(
            project_revenue, SPINE_KEY, _load_membership_labels(spark, source, as_of)
        ),
        giving.REVENUE_LABELS,
    )


def labels_monthly(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute labels for monthly program sign-ups, churn, upgrades and downgrades."""
    return _select_output_labels(
        _load_membership_labels(spark, source, as_of), MEMBERSHIP_LABELS
    )


def labels_major_giving(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute labels for donor-advised fund giving, mid-level status and large single gifts in the next year."""
    return _build_gift_labels(spark, source, as_of, giving.MAJOR_GIVING_LABELS)


def labels_email(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Compute labels for future email opens and clicks, the response to the next campaign, and unsubscribes."""
    email_labels = engagement.build_email_labels(
        *Warehouse.at(spark, source).read("emails", "persons"), [as_of]
    )
    return _select_output_labels(email_labels, engagement.EMAIL_LABELS)


def labels_site(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Compute labels for future site visits, sessions, project page views and logins."""
    sessions = session_rows(
        *Warehouse.at(spark, source).read("web_sessions", "web_users", "persons")
    )
    return _select_output_labels(
        engagement.build_site_labels(sessions, [as_of]), engagement.SITE_LABELS
    )


def labels_preference(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute funding preference labels: category, grade, local schools, previously supported teachers and new schools."""
    timeline = _load_timeline(spark, source, as_of)
    joined = left_join_all(
        timeline.summarize(timeline.ahead, giving.NEXT_PROJECT_LABELS),
        SPINE_KEY,
        giving.build_loyalty_labels(timeline),
    )
    return _select_output_labels(
        joined, [*giving.NEXT_PROJECT_LABELS, *giving.LOYALTY_LABELS]
    )


def labels_seasonality(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    giving_tuesdays: Dates = GIVING_TUESDAYS,
) -> DataFrame:
    """Compute labels for giving in campaign seasons and on event days, and the quarter of peak future giving."""
    timeline = GiftTimeline(
        Warehouse.at(spark, source)["gifts"], [as_of], giving_tuesdays
    )
    return _select_output_labels(
        timeline.summarize(timeline.ahead, giving.SEASONALITY_LABELS),
        giving.SEASONALITY_LABELS,
    )


def labels_mechanism(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute labels for future payment behavior: account credit, optional tip and gift cards."""
    return _build_gift_labels(spark, source, as_of, giving.PAYMENT_MECHANISM_LABELS)


def horizon_labels(
    spark: SparkSession,
    source: Source,
    as_of: date = CAMPAIGN_AS_OF,
    horizon_days: int = CAMPAIGN_DAYS,
) -> DataFrame:
    """Compute the count, sum and median of gifts within a configurable horizon, for donors who gave during it."""
    return giving.build_horizon_labels(
        _load_timeline(spark, source, as_of), horizon_days
    ).drop("as_of")


def _load_timeline(spark: SparkSession, source: Source, as_of: date) -> GiftTimeline:
    return GiftTimeline(Warehouse.at(spark, source)["gifts"], [as_of])


def _load_membership_labels(
    spark: SparkSession, source: Source, as_of: date
) -> DataFrame:
    charges = subscription_charges(
        *Warehouse.at(spark, source).read("recurring_payments", "persons")
    )
    return build_membership_labels(charges, [as_of])


def _build_gift_labels(
    spark: SparkSession, source: Source, as_of: date, family: Mapping[str, str]
) -> DataFrame:
    timeline = _load_timeline(spark, source, as_of)
    return _select_output_labels(timeline.summarize(timeline.ahead, family), family)


def _select_output_labels(summaries: DataFrame, names: Iterable[str]) -> DataFrame:
    return summaries.selectExpr("donor_id", *final_label_exprs(names))
