"""Join all label families into one wide table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from almoner.features.events import DonorEvents
from almoner.features.timeline import SPINE_KEY, GiftTimeline
from almoner.functions.dates import get_campaign_days
from almoner.functions.sql import alias_expressions
from almoner.labels import engagement, giving
from almoner.labels.imputation import impute_label
from almoner.labels.monthly import MEMBERSHIP_LABELS, build_membership_labels
from almoner.operators.frames import (
    left_join_all,
    left_join_wide,
    with_expressions,
    has_values,
)

GIFT_LABELS = {
    **giving.PROPENSITY_LABELS,
    **giving.PROJECT_REVENUE_LABELS,
    **giving.MAJOR_GIVING_LABELS,
    **giving.NEXT_PROJECT_LABELS,
    **giving.SEASONALITY_LABELS,
    **giving.PAYMENT_MECHANISM_LABELS,
}

LABELS = (
    *giving.PROPENSITY_LABELS,
    *giving.REVENUE_LABELS,
    *MEMBERSHIP_LABELS,
    *giving.MAJOR_GIVING_LABELS,
    *engagement.EMAIL_LABELS,
    *engagement.SITE_LABELS,
    *giving.NEXT_PROJECT_LABELS,
    *giving.LOYALTY_LABELS,
    *giving.SEASONALITY_LABELS,
    *giving.PAYMENT_MECHANISM_LABELS,
)


def final_label_exprs(names: Iterable[str]) -> list[str]:
    """Build select expressions for the named labels over joined summaries, with nulls imputed and numbers as doubles."""
    return alias_expressions(
        {
            name: impute_label(name, giving.GRAND_REVENUE_LABELS.get(name))
            for name in names
        }
    )


def with_gift_labels(
    donors: DataFrame, timeline: GiftTimeline, *names: str
) -> DataFrame:
    """Add the named `GIFT_LABELS` to a DataFrame keyed by donor and as-of date."""
    labels = _aggregate_recent_gifts(
        timeline, {name: GIFT_LABELS[name] for name in names}
    )
    return with_expressions(
        left_join_all(donors, SPINE_KEY, labels),
        {name: impute_label(name) for name in names},
    )


def with_labels(
    donors: DataFrame,
    timeline: GiftTimeline,
    events: DonorEvents,
    apply_corrections: bool = False,
) -> DataFrame:
    """Add all labels to a DataFrame keyed by donor and as-of date, imputing defaults where there is no activity.

    Labels returned by `find_unavailable_labels` are omitted so that models cannot train on them.
    Set `apply_corrections` to apply `LABEL_CORRECTIONS`.
    """
    dates = timeline.dates
    if events.emails is None or events.persons is None:
        email_labels = engagement.build_email_labels_from_rollup(
            events.email_months, dates
        )
    else:
        email_labels = engagement.build_email_labels(
            events.emails, events.persons, dates
        )
    if events.session_rows is None:
        site_labels = engagement.build_site_labels_from_rollup(events.site_days, dates)
    else:
        site_labels = engagement.build_site_labels(events.session_rows, dates)
    summaries = left_join_wide(
        donors,
        SPINE_KEY,
        giving.build_loyalty_labels(timeline),
        site_labels,
        email_labels,
        build_membership_labels(events.subscription_charges, dates),
        _aggregate_recent_gifts(
            timeline,
            (
                GIFT_LABELS | giving.LABEL_CORRECTIONS
                if apply_corrections
                else GIFT_LABELS
            ),
        ),
    )
    unavailable_labels = find_unavailable_labels(timeline, events)
    return summaries.selectExpr(
        *donors.columns,
        *final_label_exprs(name for name in LABELS if name not in unavailable_labels)
    )


def find_unavailable_labels(timeline: GiftTimeline, events: DonorEvents) -> set[str]:
    """Return labels that would be 0 only because a hand-off column or a campaign calendar year is missing."""
    campaign_days = get_campaign_days(timeline.giving_tuesdays)
    has_campaigns = all(
        any(0 <= (day - as_of).days < 365 for day in campaign_days)
        for as_of in timeline.dates
    )
    unavailable_labels = (
        set() if has_campaigns else {"label_will_give_during_giving_tuesday"}
    )
    if events.emails is not None:
        return unavailable_labels
    label_sources = {
        "label_green_revenue_next_365d": (events.gifts, "green_payment_amount"),
        "label_num_green_gifts_next_365d": (events.gifts, "is_green_payment"),
        "label_will_use_account_credit_next_90d": (
            events.gifts,
            "account_credit_amount",
        ),
        "label_will_open_next_campaign_email": (events.email_months, "opened_flag"),
        "label_will_click_next_campaign_email": (events.email_months, "clicked_flag"),
        "label_will_unsubscribe_next_90d": (
            events.email_months,
            "event_type",
            "unsubscribe_datetime",
        ),
        "label_will_login_next_30d": (events.site_days, "is_login_event"),
    }
    return unavailable_labels | {
        label
        for label, (df, *columns) in label_sources.items()
        if not any(has_values(df, name) for name in columns)
    }


def _aggregate_recent_gifts(
    timeline: GiftTimeline, labels: Mapping[str, str]
) -> DataFrame:
    return timeline.summarize(
        lambda gifts: timeline.since(gifts, giving.LOOKBACK_DAYS), labels
    )
