"""Feature store containing all features and labels for eligible donors at multiple as-of dates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import AS_OF, ELIGIBILITY_MONTHS, HORIZON_DAYS, RUN_DATE, SPLITS
from almoner.extracts.queries import extract_gift_records
from almoner.features.assembly import build_features, get_gift_measures
from almoner.features.events import DonorEvents, conform_to_gift_schema
from almoner.features.identity import build_donor_spine
from almoner.features.timeline import SPINE_KEY, Dates, GiftTimeline, with_split
from almoner.functions.dates import GIVING_TUESDAYS
from almoner.functions.sql import round_to_cents, quoted
from almoner.labels.assembly import with_gift_labels, with_labels
from almoner.labels.giving import HORIZON_LABELS, build_horizon_labels
from almoner.modeling.columns import (
    EMAIL_VOLUME_FEATURES,
    column_roles,
    feature_columns,
)
from almoner.modeling.core_frame import WILL_GIVE_LABEL, REVENUE_LABEL
from almoner.modeling.selection import SelectionConfig, select_in_stages
from almoner.modeling.tasks import profile_labels, require_label
from almoner.operators.frames import (
    left_join_all,
    with_expressions,
    require_columns,
    materialize_lookup,
    create_small_frame,
)
from almoner.sources.csv_files import REQUIRED_GIFT_COLUMNS
from almoner.sources.folders import checkpoint, join_path, resolve_output_folder
from almoner.sources.tables import Table, publish, publish_all
from almoner.sources.warehouse import Source, Warehouse

GIVING_TUESDAY_LABEL = "label_will_give_during_giving_tuesday"


@dataclass(frozen=True)
class StoreConfig:
    """Feature store settings: each split's as-of date, the donor eligibility window and the campaign horizon.

    `horizon_labels` adds the `build_horizon_labels` labels for that horizon. See `with_labels` for `corrected_labels`.
    `giving_tuesdays` is the campaign calendar; it must extend into the year after every split.
    """

    splits: Mapping[str, date] = field(default_factory=SPLITS.copy)
    eligibility_months: int | None = ELIGIBILITY_MONTHS
    horizon_days: int = HORIZON_DAYS
    horizon_labels: bool = False
    corrected_labels: bool = False
    giving_tuesdays: Dates = GIVING_TUESDAYS

    @property
    def dates(self) -> list[date]:
        return list(self.splits.values())

    def events(self, spark: SparkSession, source: Source) -> DonorEvents:
        return DonorEvents.from_warehouse(Warehouse.at(spark, source), self.dates)


@dataclass(frozen=True)
class Population:
    """The eligible donors for every split, computed once, and their events."""

    config: StoreConfig
    spine: DataFrame
    timeline: GiftTimeline
    events: DonorEvents

    @classmethod
    def of(cls, events: DonorEvents, config: StoreConfig) -> "Population":
        eligible_df = build_donor_spine(
            events.gifts,
            events.subscription_charges,
            config.dates,
            config.eligibility_months,
        )
        spine_df = checkpoint(eligible_df.select(*SPINE_KEY))
        donor_ids_df = materialize_lookup(spine_df.select("donor_id").distinct())
        timeline = GiftTimeline(
            events.gifts, config.dates, config.giving_tuesdays, donor_ids_df
        )
        return cls(config, spine_df, timeline, events.of_donors(donor_ids_df))

    def features(self) -> DataFrame:
        return build_features(
            self.spine, self.timeline, self.events, self.config.horizon_days
        )

    def with_labels(self, donors_df: DataFrame) -> DataFrame:
        return with_labels(
            donors_df, self.timeline, self.events, self.config.corrected_labels
        )

    def with_horizon_labels(self, donors_df: DataFrame) -> DataFrame:
        return left_join_all(
            donors_df,
            SPINE_KEY,
            build_horizon_labels(self.timeline, self.config.horizon_days),
        )


def build_feature_store(
    events: DonorEvents, config: StoreConfig = StoreConfig()
) -> DataFrame:
    """Build one row per split and eligible donor: `split`, `as_of`, `donor_id`, all features and available labels."""
    population = Population.of(events, config)
    store_df = population.with_labels(population.features())
    if config.horizon_labels:
        store_df = population.with_horizon_labels(store_df).fillna(
            0, list(HORIZON_LABELS)
        )
    return with_split(store_df, config.splits)


def get_store_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, join_path(output, "feature_store"))


def feature_store_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    config: StoreConfig = StoreConfig(),
) -> DataFrame:
    """Build and store all features and labels at the training date and the out-of-time date."""
    store_df = build_feature_store(config.events(spark, source), config)
    metadata = {
        "source": Warehouse.at(spark, source).identity,
        "settings": repr(config),
    }
    return get_store_table(spark, resolve_output_folder(spark, output)).replace(
        store_df, ["split"], **metadata
    )


def load_feature_store(
    spark: SparkSession, source: Source | None, output: str
) -> DataFrame | None:
    """Load the feature store from the output folder.

    With a `source`, return None if no store exists and raise ValueError if it was built from another source.
    Without one, the store must exist but may have any origin, including an import.
    """
    table = get_store_table(spark, output)
    if source is None:
        return table.read()
    if not table.exists():
        return None
    stored_source = table.current()["notes"].get("source")
    expected_source = Warehouse.at(spark, source).identity
    if stored_source != expected_source:
        raise ValueError(
            f"{table.folder} was built from {stored_source}, not from {expected_source}; rebuild it, or name no source"
        )
    return table.read()


def load_or_build_feature_store(
    spark: SparkSession, source: Source | None, output: str
) -> DataFrame:
    """Load the store with `load_feature_store`, or build it with the default dates if it does not exist."""
    store_df = load_feature_store(spark, source, output)
    return feature_store_build(spark, source, output) if store_df is None else store_df


def label_task_types(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the task type and matching tuning grid for each label in the training split."""
    config = StoreConfig({"train": as_of})
    population = Population.of(config.events(spark, source), config)
    return profile_labels(population.with_labels(population.spine))


def staged_feature_selection(
    spark: SparkSession,
    source: Source | None = None,
    output: str | None = None,
    label: str = GIVING_TUESDAY_LABEL,
    excluded: Sequence[str] = EMAIL_VOLUME_FEATURES,
    config: SelectionConfig = SelectionConfig(),
) -> DataFrame:
    """Select features by correlation, importance and variance, and return one row per column with its outcome.

    If the output folder has no feature store, only the required columns of the training split are built.
    """
    output = resolve_output_folder(spark, output)
    existing_df = load_feature_store(spark, source, output)
    train_config = StoreConfig({"train": AS_OF})
    is_stored = existing_df is not None
    store_df = (
        existing_df
        if is_stored
        else build_feature_store(train_config.events(spark, source), train_config)
    )
    require_label(store_df, label)
    features = feature_columns(store_df, excluded)
    train_df = store_df.filter("split = 'train'").selectExpr(
        *map(quoted, ["donor_id", label, *features])
    )
    selection = select_in_stages(
        train_df if is_stored else checkpoint(train_df), features, label, config
    )
    publish_all(spark, selection.tables(spark), join_path(output, label, "selection"))
    column_outcomes = (
        (name, role, selection.dropped_at.get(name), name in selection.kept)
        for name, role in column_roles(store_df, excluded).items()
    )
    return create_small_frame(
        spark,
        column_outcomes,
        "column_name string, role string, dropped_at string, is_kept boolean",
    )


def warehouse_to_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build a compact table of donor features and labels from raw payments, via the stored gift extract."""
    output = resolve_output_folder(spark, output)
    gifts_df = extract_gift_records(spark, source, output, run_date)
    require_columns(gifts_df.columns, REQUIRED_GIFT_COLUMNS, "the gift extract")
    timeline = GiftTimeline(conform_to_gift_schema(gifts_df), [as_of])
    measures = get_gift_measures(
        "lifetime_gift_count",
        "lifetime_amount",
        "tenure_days",
        "days_since_last_gift",
        "gift_count_12m",
        "gift_amount_12m",
    )
    donors_df = with_gift_labels(
        timeline.profile(measures), timeline, WILL_GIVE_LABEL, REVENUE_LABEL
    ).drop("as_of")
    rounded_amounts = {
        name: round_to_cents(name)
        for name in ("lifetime_amount", "gift_amount_12m", REVENUE_LABEL)
    }
    return publish(
        with_expressions(donors_df, rounded_amounts), output, "donor_features"
    )
