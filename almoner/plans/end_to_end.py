"""End-to-end pipeline from raw payments to saved scores, with each stage's output persisted for the next."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from almoner.defaults import RUN_DATE
from almoner.features.events import ROLLUPS, DonorEvents, conform_to_gift_schema
from almoner.functions.sql import literal
from almoner.modeling.cohorts import membership, pick_cohorts
from almoner.modeling.core_frame import WILL_GIVE_LABEL
from almoner.modeling.models import FittedModel
from almoner.operators.concurrency import map_concurrently
from almoner.operators.frames import union_all
from almoner.plans.best_model_run import RunConfig, best_model_folder, train_best_models
from almoner.plans.export import export_extracts
from almoner.plans.feature_store import (
    Population,
    StoreConfig,
    build_feature_store,
    get_store_table,
)
from almoner.sources.folders import as_parquet, join_path, resolve_output_folder
from almoner.sources.tables import Table
from almoner.sources.warehouse import Source, Warehouse

EventsLoader = Callable[[], DonorEvents]


def feature_store_from_extracts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    config: StoreConfig = StoreConfig(),
) -> DataFrame:
    """Export the extracts as CSV and build the feature store from those files, skipping completed stages.

    The extracts are unabridged, so each split's donors are selected using only data from before its
    as-of date. The store omits labels that cannot be derived from the extracts: campaign response,
    unsubscribes, logins and account credit usage.
    """
    output = resolve_output_folder(spark, output)
    return _build_store(
        spark,
        *_export_and_reload_events(spark, source, output, run_date),
        output,
        config,
    ).read()


def warehouse_to_scores_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    store_config: StoreConfig = StoreConfig(),
    config: RunConfig = RunConfig(label=WILL_GIVE_LABEL),
) -> DataFrame:
    """Export the extracts, build the feature store, train the best models and score donors as of the run date.

    Each stage records its settings and input versions, and is skipped if they are unchanged. An
    interrupted run therefore resumes at the incomplete stage, and changing a setting reruns only
    that stage and those downstream. Returns `cohort`, `model`, `donor_id`, `as_of` and `predicted`;
    `model` and `predicted` are null for cohorts too small to model.
    """
    output = resolve_output_folder(spark, output)
    load_events, origin = _export_and_reload_events(spark, source, output, run_date)
    store_table = _build_store(spark, load_events, origin, output, store_config)

    summary_table = Table(spark, join_path(output, config.label, "summary"))
    summary_table.build_once(
        lambda: train_best_models(store_table.read(), output, config),
        settings=repr(config),
        inputs=_format_versions(store_table),
    )
    # Outcomes after the run date are not yet known, so build features without labels.
    scoring_config = replace(store_config, splits={"today": run_date})
    features_table = Table(spark, join_path(output, "scoring_features"))
    features_table.build_once(
        lambda: Population.of(load_events(), scoring_config).features(),
        settings=repr(scoring_config),
        source=origin,
    )

    scores_table = Table(spark, join_path(output, config.label, "scores"))
    scores_table.build_once(
        lambda: _score(features_table.read(), summary_table.read(), output, config),
        inputs=_format_versions(summary_table, features_table),
    )
    return scores_table.read()


def _export_and_reload_events(
    spark: SparkSession, source: Source, output: str, run_date: date
) -> tuple[EventsLoader, str]:
    """Export the extracts and return a lazy events loader and a string identifying the extract versions.

    Feature building scans the events many times, so the CSV is converted to Parquet once, on first use.
    Gift IDs are assigned in the same pass. Extracts that are not event sources are not parsed.
    """
    warehouse = Warehouse.at(spark, source)
    extracts = export_extracts(
        warehouse, join_path(output, "extracts"), run_date, unabridged=True
    )

    @cache
    def load_events() -> DonorEvents:
        csv_dfs = {name: table.read() for name, table in extracts.items()}
        other_names = (*ROLLUPS, "project_dates")
        gifts_df, *parquet_dfs = map_concurrently(
            spark,
            as_parquet,
            [
                conform_to_gift_schema(csv_dfs["gift_records"]),
                *map(csv_dfs.get, other_names),
            ],
        )
        extract_dfs = csv_dfs | dict(zip(other_names, parquet_dfs, strict=True))
        return replace(
            DonorEvents.from_extracts(extract_dfs, warehouse["zip_areas"]),
            gifts=gifts_df,
        )

    return load_events, f"the extracts {_format_versions(*extracts.values())}"


def _build_store(
    spark: SparkSession,
    events: EventsLoader,
    origin: str,
    output: str,
    config: StoreConfig,
) -> Table:
    store_table = get_store_table(spark, output)
    store_table.build_once(
        lambda: build_feature_store(events(), config),
        ["split"],
        settings=repr(config),
        source=origin,
    )
    return store_table


def _format_versions(*tables: Table) -> str:
    return " ".join(table.current()["version"] for table in tables)


def _score(
    donors: DataFrame, summary_df: DataFrame, output: str, config: RunConfig
) -> DataFrame:
    best_models = {
        row.cohort: row.model for row in summary_df.filter("is_best").collect()
    }
    scored_dfs = []
    for name, cohort in pick_cohorts(config.cohorts, config.definitions).items():
        model_folder = join_path(best_model_folder(output, config.label, name), "model")
        model = (
            FittedModel.load(donors.sparkSession, model_folder)
            if name in best_models
            else FittedModel([])
        )
        metadata_exprs = (
            f"{literal(name)} AS cohort",
            f"string({literal(best_models.get(name))}) AS model",
        )
        scored_dfs.append(
            model.score(
                donors.filter(membership(donors, cohort)),
                *metadata_exprs,
                "donor_id",
                "as_of",
            )
        )
    return union_all(scored_dfs)
