"""Several boosted models in the same passes over the training rows.

MLlib runs a job for every level of every tree of every model, which makes tens of thousands for
one search. Here the rows are binned once and stay on the executors. In each pass the tasks sum
their rows for the next level of all models, and Spark adds up the tasks. The trees are those that
MLlib grows, except where rounding decides, and become MLlib's models for scoring and saving.
"""

import gc
import json
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from almoner.modeling import tree_bins, tree_draws, tree_growth
from almoner.modeling.training_data import TrainingSet
from almoner.modeling.tree_bins import (
    BINS,
    Binning,
    Block,
    build_binning,
    encode,
    iter_input_columns,
    compute_thresholds,
)
from almoner.modeling.tree_growth import (
    Node,
    Recipe,
    HistogramRequest,
    Step,
    grow_trees,
    compute_node_histograms,
    apply_steps,
)
from almoner.operators.concurrency import map_concurrently
from almoner.operators.frames import create_small_frame
from almoner.sources.folders import join_path, create_scratch_folder

# Their functions travel with the tasks, so that executors need only numpy and not this package.
for module in (tree_bins, tree_draws, tree_growth):
    cloudpickle.register_pickle_by_value(module)

# Thresholds are the quantiles of about so many rows, as in MLlib. Every row is binned and learned from.
THRESHOLD_SAMPLE_ROWS = 10_000

# A binned value takes a byte at most, so a task can hold more of them than of raw ones.
# Summing fewer than the least takes less time than starting the task.
MIN_BINNED_VALUES_PER_TASK = 4_000_000
MAX_BINNED_VALUES_PER_TASK = 32_000_000
BATCHES_PER_BLOCK = 5

# The job of a pass takes longer to start and collect than summing so many of the smallest tasks in turn.
PASS_COST_IN_TASKS = 3

# The rows' outputs are stored every so many passes; in between, tasks apply the newest trees again.
# Every so many times they are worked out from the first tree on, which keeps their lineage short.
STORE_EVERY = 16
RESTART_EVERY = 24

# A Python worker collects its garbage after every task, and walking the loaded libraries takes longer than a pass's
# sums. So many objects mean that it still does; they are then exempted, and freed by reference counts alone.
MAX_COLLECTED_OBJECTS = 30_000

# Up to so many tasks send their sums straight to the driver.
MAX_DIRECT_REDUCE_TASKS = 32

NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# From a task's binned batches to runs of rows, each as a list of one `Block` per view.
Assembler = Callable[[Iterator[Row]], Iterator[list[Block]]]


@dataclass(frozen=True)
class Growth:
    """How to grow one model of at most `trees` trees.

    Rows that meet the SQL condition `held_out` are not learned from, and growth stops when their
    loss stops falling. With `as_many_as`, the model gets as many trees as the one at that place.
    `class_weights` are those of a donor without and with a positive outcome.
    """

    trees: int
    depth: int
    learning_rate: float
    min_leaf_rows: int
    feature_share: float
    seed: int
    class_weights: tuple[float, float]
    held_out: str | None = None
    as_many_as: int | None = None

    def __post_init__(self):
        if min(self.trees, self.depth + 1, self.min_leaf_rows, self.feature_share) <= 0:
            raise ValueError(f"boosted trees cannot be grown with {self}")
        if not 0 < self.learning_rate <= 1:
            raise ValueError("boosted trees need a learning rate above 0 and at most 1")

    @property
    def view(self) -> tuple:
        """Models that agree in this can share their binned rows."""
        return self.held_out or "false", self.class_weights, self.seed


@dataclass(frozen=True)
class Ensemble:
    """Grown trees, both as nodes and as steps over the codes of their binning."""

    growth: Growth
    is_binary: bool
    binning: Binning
    trees: Sequence[list[Node]]
    steps: Sequence[Step]


def row_weight(class_weights: Sequence[float]) -> str:
    return f"IF(actual > 0, {class_weights[1]!r}D, {class_weights[0]!r}D)"


def fit_ensembles(
    data: TrainingSet, growths: Sequence[Growth], is_binary: bool
) -> list[Ensemble]:
    """One ensemble per growth, for the log loss or the squared error."""
    spark = data.rows.sparkSession
    views = list(dict.fromkeys(growth.view for growth in growths))
    binnings = map_concurrently(spark, lambda view: _fit_binning(data, *view), views)
    recipes = [
        Recipe(
            **asdict(one), part=views.index(one.view), stops_early=bool(one.held_out)
        )
        for one in growths
    ]
    assemble = _make_assembler(views, binnings, is_binary)
    tasks = _choose_num_tasks(data, binnings[0])
    batches = _build_binned_batches(data.rows, views, binnings, is_binary)
    if min(tasks, data.rows.rdd.getNumPartitions()) == 1:
        grown = _train_in_single_tasks(batches, assemble, recipes, binnings)
    else:
        grown = _grow_in_passes(
            batches.coalesce(tasks).rdd.mapPartitions(assemble), recipes, binnings
        )
    return [
        Ensemble(one, is_binary, binnings[views.index(one.view)], *both)
        for one, both in zip(growths, grown)
    ]


def predictions(ensembles: Sequence[Ensemble], rows: DataFrame) -> DataFrame:
    """For each prepared row and ensemble, numbered as `trial`, `actual` and `predicted`; all in one scan."""
    views = {one.growth.view: one.binning for one in ensembles}
    scorers = [(one.growth.view, one.steps, one.is_binary) for one in ensembles]

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks = {
                view: Block(codes=encode(pa.table(batch), binning))
                for view, binning in views.items()
            }
            for trial, (view, steps, is_binary) in enumerate(scorers):
                outputs = apply_steps(blocks[view], None, steps)
                predicted = 1 / (1 + np.exp(-2 * outputs)) if is_binary else outputs
                columns = [
                    np.full(len(batch), trial, np.int32),
                    batch["actual"],
                    predicted,
                ]
                yield pa.record_batch(columns, names=["trial", "actual", "predicted"])

    needed = rows.select("actual", "input_numbers", "input_places")
    return needed.mapInArrow(of_partition, "trial int, actual double, predicted double")


def _fit_binning(
    data: TrainingSet, held_out: str, class_weights: Sequence[float], seed: int
) -> Binning:
    spark = data.rows.sparkSession
    weighted = f"{row_weight(class_weights)} AS weight"
    rows = data.rows.filter(f"NOT ({held_out})").selectExpr(
        weighted, "input_numbers", "input_places"
    )
    size, weight = rows.selectExpr("count(1)", "sum(weight)").first()
    if (share := min(THRESHOLD_SAMPLE_ROWS / size, 1.0)) < 1:
        # Only the JVM's sampler draws the rows that MLlib draws for this seed.
        drawn = rows._jdf.rdd().sample(False, share, tree_draws.sample_seed(seed))
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(drawn, rows._jdf.schema()), spark
        )
    sample = rows.toArrow()
    weights = sample["weight"].to_numpy()
    columns = iter_input_columns(sample, len(data.preparation.inputs))
    return build_binning(
        [
            compute_thresholds(values, weights, share * weight, min(BINS, size))
            for values in columns
        ]
    )


def _choose_num_tasks(data: TrainingSet, binning: Binning) -> int:
    """Over how many tasks a model's rows are spread: one while that is faster, else enough to keep the cluster busy."""
    values = data.size * 2 * binning.columns
    cores = max(
        2, data.rows.sparkSession.sparkContext.defaultParallelism // data.side_by_side
    )
    smallest = values / MIN_BINNED_VALUES_PER_TASK
    wanted = min(cores, smallest) if smallest > PASS_COST_IN_TASKS else 1
    return math.ceil(max(values / MAX_BINNED_VALUES_PER_TASK, wanted))


def _build_binned_batches(
    rows: DataFrame,
    views: Sequence[tuple],
    binnings: Sequence[Binning],
    is_binary: bool,
) -> DataFrame:
    """Prepared rows binned where they lie: per `batch`, its labels, who is held out, and the codes of each view."""
    flags = [f"held_out_{part}" for part in range(len(views))]

    def binned(batch: pa.RecordBatch) -> list[np.ndarray]:
        rows = pa.table(batch)
        actual = batch["actual"].to_numpy()
        if not (np.isin(actual, (0, 1)) if is_binary else np.isfinite(actual)).all():
            raise ValueError(
                f"boosted trees need labels that are {'0 or 1' if is_binary else 'finite'}"
            )
        held_out = np.stack([rows[flag].to_numpy() for flag in flags])
        labels = (2 * actual - 1).astype(np.int8) if is_binary else actual
        return [labels, held_out, *(encode(rows, one) for one in binnings)]

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch([[pickle.dumps(binned(batch))]], names=["batch"])

    marks = (f"{held_out} AS {flag}" for (held_out, _, _), flag in zip(views, flags))
    return rows.selectExpr(
        "actual", "input_numbers", "input_places", *marks
    ).mapInArrow(of_partition, "batch binary")


def _make_assembler(
    views: Sequence[tuple], binnings: Sequence[Binning], is_binary: bool
) -> Assembler:
    def assemble(batches: Iterator[Row]) -> Iterator[list[Block]]:
        for run in batched(
            (pickle.loads(row.batch) for row in batches), BATCHES_PER_BLOCK
        ):
            labels, held_outs, *encoded = (
                np.concatenate(pieces, axis=-1) for pieces in zip(*run)
            )
            parts = []
            for (_, class_weights, _), binning, held_out, codes in zip(
                views, binnings, held_outs, encoded
            ):
                order = np.argsort(held_out, kind="stable")
                part = Block(
                    codes=codes.take(order, axis=1),
                    labels=labels[order],
                    learned=int((~held_out).sum()),
                )
                part.class_weights, part.span, part.is_binary = (
                    np.array(class_weights),
                    binning.span,
                    is_binary,
                )
                parts.append(part)
            yield parts

    return assemble


def _train_in_single_tasks(
    batches: DataFrame,
    assemble: Assembler,
    recipes: Sequence[Recipe],
    binnings: Sequence[Binning],
) -> list:
    """Rows too few for a second task have no sums to merge, so their task need not report after each level.

    Models that do not wait for each other grow side by side, each on a copy of the binned rows.
    """
    are_linked = any(recipe.as_many_as is not None for recipe in recipes)
    teams = [recipes] if are_linked else [[recipe] for recipe in recipes]

    def of_team(number: int, received: Iterator[Row]) -> list:
        team = teams[number]
        runs = [(parts, {}) for parts in assemble(received)]
        applied = [0] * len(team)

        def measure(
            steps: Sequence[list[Step]], requests: Mapping[int, HistogramRequest]
        ) -> dict[int, np.ndarray]:
            sums = dict.fromkeys(requests, 0)
            for fit, request in requests.items():
                for parts, outputs in runs:
                    block = parts[team[fit].part]
                    outputs[fit] = apply_steps(
                        block, outputs.get(fit), steps[fit][applied[fit] :]
                    )
                    sums[fit] += compute_node_histograms(block, outputs[fit], request)
                applied[fit] = len(steps[fit])
            return sums

        return grow_trees(team, binnings, measure)

    return (
        _replicate_batches(batches, len(teams))
        .mapPartitionsWithIndex(of_team)
        .collect()
    )


def _replicate_batches(batches: DataFrame, count: int) -> RDD:
    """So many partitions that each hold the batches in their order, which makes the sums repeatable."""
    numbered = batches.selectExpr("monotonically_increasing_id() AS place", "batch")
    repeated = numbered.selectExpr("*", f"explode(sequence(0, {count - 1})) AS copy")
    return repeated.repartitionById(count, "copy").sortWithinPartitions("place").rdd


def _grow_in_passes(
    blocks: RDD, recipes: Sequence[Recipe], binnings: Sequence[Binning]
) -> list:
    passes = _Passes(blocks, [recipe.part for recipe in recipes])
    try:
        return grow_trees(recipes, binnings, passes.measure)
    finally:
        passes.release()


class _Passes:
    """Blocks kept on the executors, each with every model's outputs after its first `applied` trees."""

    def __init__(self, blocks: RDD, part_of: Sequence[int]):
        self.part_of = part_of
        self.applied = [0] * len(part_of)
        self.count = 0
        self.kept = []
        self.start = self.latest = self._keep(blocks.map(lambda parts: (parts, {})))

    def measure(
        self, steps: Sequence[list[Step]], requests: Mapping[int, HistogramRequest]
    ) -> dict[int, np.ndarray]:
        self.count += 1
        if self.count % STORE_EVERY == 0:
            self._store(steps, list(requests))
        work = [
            (fit, self.part_of[fit], steps[fit][self.applied[fit] :], asked)
            for fit, asked in requests.items()
        ]

        def sums_of(run: tuple) -> dict[int, np.ndarray]:
            parts, outputs = run
            if len(gc.get_objects()) > MAX_COLLECTED_OBJECTS:
                gc.freeze()
            return {
                fit: compute_node_histograms(
                    parts[part],
                    apply_steps(parts[part], outputs.get(fit), newest),
                    asked,
                )
                for fit, part, newest, asked in work
            }

        sums = self.latest.map(sums_of)
        add_up = (
            sums.reduce
            if self.start.getNumPartitions() <= MAX_DIRECT_REDUCE_TASKS
            else sums.treeReduce
        )
        totals = add_up(
            lambda first, second: {fit: first[fit] + second[fit] for fit in first}
        )
        self.release(self.start, self.latest)
        return totals

    def release(self, *needed: RDD) -> None:
        for runs in set(self.kept) - set(needed):
            runs.unpersist()
        self.kept = list(needed)

    def _store(self, steps: Sequence[list[Step]], fits: Sequence[int]) -> None:
        if self.count % (STORE_EVERY * RESTART_EVERY) == 0:
            self.latest, self.applied = self.start, [0] * len(steps)
        work = self.start.context.broadcast(
            [(fit, self.part_of[fit], steps[fit][self.applied[fit] :]) for fit in fits]
        )

        def advanced(run: tuple) -> tuple:
            parts, outputs = run
            return parts, {
                fit: apply_steps(parts[part], outputs.get(fit), newest)
                for fit, part, newest in work.value
            }

        self.latest, self.applied = self._keep(self.latest.map(advanced)), list(
            map(len, steps)
        )

    def _keep(self, runs: RDD) -> RDD:
        self.kept.append(runs.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return runs


def to_mllib_model(spark: SparkSession, ensemble: Ensemble) -> Model:
    """Hand the trees to MLlib in its saved form, the only way in from Python. Nodes get no impurity."""
    trees = ensemble.trees
    growth = ensemble.growth
    is_binary = ensemble.is_binary

    def about(kind: str, settings: Mapping, **more: int) -> str:
        head = {
            "class": f"org.apache.spark.ml.{kind}",
            "uid": "boosted",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            head
            | {"paramMap": settings, "defaultParamMap": {"impurity": "variance"}}
            | more
        )

    def saved(number: int, node: Node) -> tuple:
        figures = (
            number,
            node.mean,
            0.0,
            [node.weight * node.mean**power for power in range(3)],
            int(node.rows),
        )
        if node.left is None:
            return *figures, -1.0, -1, -1, (-1, [], -1)
        return (
            *figures,
            node.gain,
            node.left,
            node.left + 1,
            (node.input, [node.threshold], -1),
        )

    package, kind = (
        ("classification", GBTClassificationModel)
        if is_binary
        else ("regression", GBTRegressionModel)
    )
    settings = dict(
        labelCol="actual",
        maxIter=len(trees),
        maxDepth=growth.depth,
        stepSize=float(growth.learning_rate),
    )
    model = about(
        f"{package}.{kind.__name__}",
        settings,
        numFeatures=len(ensemble.binning.fields),
        numTrees=len(trees),
    )
    member = about("regression.DecisionTreeRegressionModel", {})
    members = (
        (tree, member, growth.learning_rate if tree else 1.0)
        for tree in range(len(trees))
    )
    nodes = (
        (tree, saved(*entry))
        for tree, grown in enumerate(trees)
        for entry in enumerate(grown)
    )
    folder = create_scratch_folder(spark)
    for name, rows, schema, form in (
        ("metadata", [(model,)], "value string", "text"),
        (
            "treesMetadata",
            members,
            "treeID int, metadata string, weights double",
            "parquet",
        ),
        ("data", nodes, NODE_SCHEMA, "parquet"),
    ):
        create_small_frame(spark, rows, schema).coalesce(1).write.save(
            join_path(folder, name), form
        )
    return kind.load(folder)
