"""Training data, checkpointed once for all folds and models. Each fold's preprocessing is applied on read."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from almoner.defaults import SEED
from almoner.functions.sql import quoted
from almoner.modeling.preparation import (
    PREPARED_COLUMNS,
    Preparation,
    fit_preprocessors,
)
from almoner.operators.concurrency import map_concurrently, run_concurrently
from almoner.operators.frames import summarize
from almoner.sources.folders import checkpoint

# A fit scans the data hundreds of times, so partitions should amortise task overhead but still fit in memory.
MIN_VALUES_PER_TASK = 200_000
MAX_VALUES_PER_TASK = 4_000_000

# For larger classes, random assignment already balances fold sizes to within a few percent.
EXACT_STRATIFICATION_ROWS = 20_000


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training and holdout rows, both with `donor_id` and `actual`.

    `side_by_side` is the number of training sets that are fitted concurrently and share the cluster.
    """

    rows: DataFrame
    held_out: DataFrame
    preparation: Preparation
    size: int
    positives: int
    positive_total: float | None
    side_by_side: int = 1


@dataclass(frozen=True)
class TrainingData:
    """The full training set, plus one set per fold with that fold held out. Each has its own preprocessor."""

    features: Sequence[str]
    whole: TrainingSet
    folds: Sequence[TrainingSet]


def actual(label: str) -> str:
    """Return SQL that selects the label as `actual`. A null label means no event occurred, so it becomes zero."""
    return f"coalesce(double({quoted(label)}), 0D) AS actual"


def with_folds(rows: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add a `fold` column by hashing `donor_id` into evenly sized folds, stratified by whether `actual` is positive.

    Each fold covers a hash range. A rare class could miss a range by chance, so its boundaries are
    taken from its observed hashes, which balances the folds to within one row.
    """
    hash_expr, num_assigned, fold_exprs = f"xxhash64(donor_id, {seed})", 0, {}
    for in_class in ("actual > 0", "actual <= 0"):
        hashes = sorted(
            row[0]
            for row in rows.filter(in_class)
            .selectExpr(hash_expr)
            .take(EXACT_STRATIFICATION_ROWS + 1)
        )
        if len(hashes) > EXACT_STRATIFICATION_ROWS:
            bounds = [fold * 2**64 // folds - 2**63 for fold in range(1, folds)]
        else:
            sizes = (
                len(range((fold - num_assigned) % folds, len(hashes), folds))
                for fold in range(folds)
            )
            bounds, num_assigned = [
                hashes[start] for start in accumulate(sizes) if start < len(hashes)
            ], len(hashes)
        fold_exprs[in_class] = " + ".join(
            ["0", *(f"int({hash_expr} >= {bound})" for bound in bounds)]
        )
    return rows.selectExpr(
        "*", f"IF(actual > 0, {', '.join(fold_exprs.values())}) AS fold"
    )


def repartition_for_training(
    donors: DataFrame, values: int, fits: int = 1
) -> DataFrame:
    """Repartition donors into the fewest partitions that let `fits` concurrent fits saturate the cluster.

    `values` is the total number of feature values and bounds the partition size. MLlib's trees sample
    rows by position, so sorting within partitions makes a seeded fit reproducible.
    """
    cores = donors.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(
            1,
            values / MAX_VALUES_PER_TASK,
            min(cores / fits, values / MIN_VALUES_PER_TASK),
        )
    )
    return donors.repartition(num_partitions, "donor_id").sortWithinPartitions(
        "donor_id"
    )


def prepare_training(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    folds: int = 0,
    seed: int = SEED,
) -> TrainingData:
    """Checkpoint the training rows and fit a preprocessor for the full set and for each fold."""
    spark = train.sparkSession
    df = train.selectExpr("donor_id", actual(label), *map(quoted, features))
    num_values = df.count() * len(features)
    df = checkpoint(
        repartition_for_training(
            with_folds(df, folds, seed) if folds else df, num_values, fits=max(folds, 1)
        )
    )
    predicates = ["true", *(f"fold <> {fold}" for fold in range(folds))]
    stats_exprs = {
        f"subset_{index}": _label_stats_expr(predicate)
        for index, predicate in enumerate(predicates)
    }
    preprocessors, label_stats = run_concurrently(
        spark,
        lambda: fit_preprocessors(df, features, predicates),
        summarize(df, [], stats_exprs).first,
    )

    def build_training_set(index: int) -> TrainingSet:
        vector_df = preprocessors[index].with_vector(df)
        prepared = vector_df.selectExpr(
            "donor_id",
            "actual",
            *PREPARED_COLUMNS,
            f"{predicates[index]} AS learned_from",
        )
        splits = prepared.filter("learned_from"), prepared.filter("NOT learned_from")
        return TrainingSet(
            *splits,
            preprocessors[index],
            *label_stats[index],
            side_by_side=folds if index else 1,
        )

    full_set, *fold_sets = map_concurrently(
        spark, build_training_set, range(len(predicates))
    )
    return TrainingData(list(features), full_set, fold_sets)


def _label_stats_expr(predicate: str) -> str:
    """Return a single aggregate expression for the row count and label statistics of a `TrainingSet`."""
    return f"""struct(
        count_if({predicate}) AS size,
        count_if({predicate} AND actual > 0) AS positives,
        sum(IF({predicate} AND actual > 0, actual, 0)) AS positive_total)"""
