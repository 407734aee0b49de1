"""Point-in-time views of events for one or more as-of dates.

Features use only events strictly before the as-of date; labels use those on or after it. The date
is a column so that multiple dates share one scan, and every aggregation is keyed by date and donor.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from almoner.functions.dates import GIVING_TUESDAYS, is_giving_tuesday
from almoner.functions.geo import haversine_miles
from almoner.functions.parsing import parse_point
from almoner.functions.sql import literal, sql_literals, alias_expressions
from almoner.operators.frames import left_join_all, enable_shuffle_reuse, summarize
from almoner.operators.hot_keys import (
    HotKeys,
    Measures,
    Transform,
    find_hot_keys,
    select_order_statistics,
    split_measures_by_state_size,
    summarize_large_groups,
    summarize_small_groups,
)

# donor_id comes first because Spark sorts fastest when the leading key has high cardinality.
SPINE_KEY = ("donor_id", "as_of")
LOOKBACK_MONTHS = (3, 12, 36)

# Ties between same-day gifts are broken by their position in the source delivery.
GIFT_ORDER = "payment_date, gift_id"

# With this many simple measures or more, aggregation state exceeds the input size, so they run in a separate pass.
WIDE_SUMMARY_THRESHOLD = 25

# Gift columns that no feature or label reads once the distance has been computed.
UNUSED_COLUMNS = (
    "donor_lat_long",
    "school_lat_long",
    "sty_status",
    "payment_type",
    "is_monthly_donor",
)

Dates = Sequence[date]


def expand_as_of_dates(events: DataFrame, dates: Dates) -> DataFrame:
    """Replicate each event once per `as_of` date, dropping events with a null `donor_id`."""
    dates = sorted(set(dates))
    as_of = (
        literal(dates[0])
        if len(dates) == 1
        else f"explode(array({sql_literals(dates)}))"
    )
    return events.filter("donor_id IS NOT NULL").selectExpr(f"{as_of} AS as_of", "*")


def with_split(df: DataFrame, splits: Mapping[str, date]) -> DataFrame:
    """Add the `split` name for each row's as-of date, with `split` and `as_of` as the leading columns."""
    if len(set(splits.values())) < len(splits):
        raise ValueError("every split needs a date of its own")
    split_by_date = {day: literal(name) for name, day in splits.items()}
    return df.selectExpr(
        f"{per_date_expr(list(split_by_date), split_by_date.get)} AS split",
        "as_of",
        "* EXCEPT (as_of)",
    )


def per_date_expr(dates: Dates, build_expr: Callable[[date], str]) -> str:
    """Build a CASE expression that maps `as_of` to a constant evaluated once per date instead of once per row."""
    return f"CASE as_of {' '.join(f'WHEN {literal(day)} THEN {build_expr(day)}' for day in sorted(set(dates)))} END"


def months_before(dates: Dates, months: int) -> str:
    """Subtract the given number of calendar months from `as_of`."""
    return per_date_expr(dates, lambda day: f"add_months({literal(day)}, {-months})")


def with_lookback_windows(events: DataFrame, date_col: str, dates: Dates) -> DataFrame:
    """Return events before each as-of date, with `days_ago` and the window flags `in_3m`, `in_12m` and `in_36m`."""
    past_events = expand_as_of_dates(
        events.filter(f"{date_col} < {literal(max(dates))}"), dates
    ).filter(f"{date_col} < as_of")
    window_flags = {
        f"in_{months}m": f"{date_col} >= {months_before(dates, months)}"
        for months in LOOKBACK_MONTHS
    }
    return past_events.selectExpr(
        "*",
        f"datediff(as_of, {date_col}) AS days_ago",
        *alias_expressions(window_flags),
    )


def with_days_ahead(events: DataFrame, date_col: str, dates: Dates) -> DataFrame:
    """Replicate events per as-of date and add `days_ahead`, which is 0 on that date and negative before it."""
    return expand_as_of_dates(events, dates).selectExpr(
        "*", f"datediff({date_col}, as_of) AS days_ahead"
    )


def in_next_days(days: int) -> str:
    """Build a predicate for `with_days_ahead` rows in the window starting on the as-of date."""
    return f"(days_ahead >= 0 AND days_ahead < {days})"


def in_last_days(days: int) -> str:
    """Build a predicate for `with_days_ahead` rows in the window ending the day before the as-of date."""
    return f"(days_ahead >= {-days} AND days_ahead < 0)"


def with_distance(gifts: DataFrame) -> DataFrame:
    """Add `distance_mi` between donor and school; null if either point cannot be parsed."""
    points = {
        "_home": parse_point("donor_lat_long"),
        "_school": parse_point("school_lat_long"),
    }
    return (
        gifts.selectExpr("*", *alias_expressions(points))
        .selectExpr("*", f"{haversine_miles('_home', '_school')} AS distance_mi")
        .drop(*points)
    )


@dataclass(frozen=True)
class GiftTimeline:
    """Point-in-time views of the gift table. Hot donor keys are detected lazily, at most once.

    `past`, `ahead` and `since` are views: transforms that replicate gifts per as-of date and keep the relevant rows.

    When `donors` is set, their gifts are scanned, enriched and shuffled once, and every
    aggregation reuses the result.
    """

    gifts: DataFrame
    dates: Dates
    giving_tuesdays: Dates = GIVING_TUESDAYS
    donors: DataFrame | None = None

    def past(self, gifts: DataFrame) -> DataFrame:
        return with_lookback_windows(gifts, "payment_date", self.dates)

    def ahead(self, gifts: DataFrame) -> DataFrame:
        return with_days_ahead(gifts, "payment_date", self.dates)

    def since(self, gifts: DataFrame, days_back: int = 0) -> DataFrame:
        """Return `ahead` rows starting `days_back` days before each as-of date, pushing a lower bound to the scan."""
        recent_gifts = gifts.filter(
            f"payment_date >= date_sub({literal(min(self.dates))}, {days_back})"
        )
        return self.ahead(recent_gifts).filter(f"days_ahead >= {-days_back}")

    def profile(self, measures: Measures) -> DataFrame:
        """Aggregate past gifts by donor and as-of date, omitting donors with no past gifts."""
        return self.summarize(self.past, measures)

    def summarize(self, view: Transform, measures: Measures) -> DataFrame:
        """Compute simple aggregates and exact order statistics over the view, by donor and as-of date."""
        simple_measures, complex_measures = split_measures_by_state_size(measures)
        if len(simple_measures) >= WIDE_SUMMARY_THRESHOLD:
            simple_summary = summarize(view(self._gathered), SPINE_KEY, simple_measures)
            return (
                left_join_all(
                    simple_summary, SPINE_KEY, self.summarize(view, complex_measures)
                ).selectExpr(*SPINE_KEY, *measures)
                if complex_measures
                else simple_summary
            )
        if select_order_statistics(measures):
            return self.by_donor_size(
                lambda gifts: summarize_small_groups(view(gifts), SPINE_KEY, measures),
                lambda gifts: summarize_large_groups(view(gifts), SPINE_KEY, measures),
            )
        return summarize(
            view(self._described if self.donors is None else self._gathered),
            SPINE_KEY,
            measures,
        )

    def by_donor_size(
        self, regular_transform: Transform, hot_transform: Transform
    ) -> DataFrame:
        """Apply separate transforms to the gifts of regular and hot-key donors, then union the results.

        Gifts are shuffled before a view replicates them, so additional as-of dates add no shuffle cost.
        """
        regular_gifts, hot_gifts = self._parts
        return (
            regular_transform(regular_gifts)
            if hot_gifts is None
            else regular_transform(regular_gifts).unionByName(hot_transform(hot_gifts))
        )

    @cached_property
    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        if self.donors is None:
            return self._hot_donors.split(self._described)
        regular_gifts, hot_gifts = self._hot_donors.split(
            self._described.drop(*UNUSED_COLUMNS)
        )
        # Hot-key donors are rarely filtered out, so skip the semi join for their gifts.
        repartitioned_hot_gifts = (
            None
            if hot_gifts is None
            else enable_shuffle_reuse(
                hot_gifts.repartition("donor_id", *GIFT_ORDER.split(", "))
            )
        )
        return (
            enable_shuffle_reuse(
                regular_gifts.join(self.donors, "donor_id", "left_semi")
            ),
            repartitioned_hot_gifts,
        )

    @cached_property
    def _gathered(self) -> DataFrame:
        if self.donors is None:
            return self._hot_donors.gather(self._described, GIFT_ORDER)
        return self.by_donor_size(
            lambda regular_gifts: regular_gifts, lambda hot_gifts: hot_gifts
        )

    @cached_property
    def _described(self) -> DataFrame:
        calendar_exprs = {
            "gift_month": "month(payment_date)",
            "on_giving_tuesday": is_giving_tuesday(
                "payment_date", self.giving_tuesdays
            ),
        }
        return with_distance(
            self.gifts.selectExpr("*", *alias_expressions(calendar_exprs))
        )

    @cached_property
    def _hot_donors(self) -> HotKeys:
        return find_hot_keys(self.gifts, "donor_id")
