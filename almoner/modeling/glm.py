"""L2-regularised linear, logistic and Tweedie regression using Newton's method with step halving.

In donation data, a pooled account can be an outlier by hundreds of standard deviations. MLlib's
solvers then take hundreds of passes and still stop short of the minimum. Newton's method with
step halving converges in ten to twenty, and a whole grid of penalties can share those passes. In
each pass, derivatives are summed within each partition and then aggregated across partitions.

The Hessian is stored in sparse form: a category only has entries for the numeric features and
for the categories it co-occurs with.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from almoner.functions.sql import literal, sql_literals
from almoner.operators.frames import summarize

MAX_PASSES = 100

# A fit has converged when the next step's predicted improvement is below this fraction of the loss.
TOLERANCE = 1e-11

# Far above any realistic log amount or log odds, but exp(MAX_LOG) can still be squared without overflow.
MAX_LOG = 300

# Models with more weights than this use conjugate gradient to avoid building a dense Hessian.
MAX_DENSE_WIDTH = 1_000

INVERSE_LINKS = {
    "identity": "{}",
    "logit": f"1 / (1 + exp(least(-{{}}, {MAX_LOG})))",
    "log": f"exp(least({{}}, {MAX_LOG}))",
}

# Maps labels and linear predictors to the per-row loss and its first and second derivatives.
RowLoss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Objective:
    """Mean row loss plus `penalty / 2` times the sum of squared coefficients, with an initial intercept.

    `row_loss` is always a nested function, so executors can deserialise it without this package installed.
    """

    link: str
    row_loss: RowLoss
    penalty: float
    intercept: float


def ridge_objective(penalty: float) -> Objective:
    def half_squared_error(
        actual: np.ndarray, predicted: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return (
            (predicted - actual) ** 2 / 2,
            predicted - actual,
            np.ones_like(predicted),
        )

    return Objective("identity", half_squared_error, penalty, 0.0)


def logistic_objective(penalty: float, event_rate: float) -> Objective:
    def log_loss(actual: np.ndarray, log_odds: np.ndarray) -> tuple[np.ndarray, ...]:
        prob = (1 + np.tanh(log_odds / 2)) / 2
        return (
            np.logaddexp(0, log_odds) - actual * log_odds,
            prob - actual,
            prob * (1 - prob),
        )

    return Objective(
        "logit", log_loss, penalty, math.log(event_rate / (1 - event_rate))
    )


def tweedie_objective(penalty: float, power: float, mean_amount: float) -> Objective:
    def half_deviance(
        actual: np.ndarray, log_amount: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        log_amount = np.clip(log_amount, -MAX_LOG, MAX_LOG)
        observed = np.maximum(actual, 0) * np.exp((1 - power) * log_amount)
        expected = np.exp((2 - power) * log_amount)
        loss = observed / (power - 1) + expected / (2 - power)
        return (
            loss,
            expected - observed,
            (power - 1) * observed + (2 - power) * expected,
        )

    return Objective("log", half_deviance, penalty, math.log(mean_amount))


class GlmModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted GLM that adds the probability or expected amount to preprocessed rows as `prediction`."""

    link = Param(
        Params._dummy(), "link", "identity, logit or log", TypeConverters.toString
    )
    weights = Param(
        Params._dummy(),
        "weights",
        "the intercept, then the coefficients",
        TypeConverters.toListFloat,
    )

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.weights)[0]

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.weights)[1:])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients = f"array({sql_literals(self.coefficients.toArray().tolist())})"
        numeric = (
            f"transform(input_numbers, (value, place) -> value * {coefficients}[place])"
        )
        categorical = f"transform(input_places, place -> IF(place < 0, 0D, {coefficients}[place]))"
        linear = f"aggregate({numeric} || {categorical}, {literal(self.intercept)}, (sum, term) -> sum + term)"
        prediction = INVERSE_LINKS[self.getOrDefault(self.link)].format(linear)
        # Reference the inputs twice so Spark does not inline their codegen preprocessing into the interpreted lambdas.
        has_inputs = "size(input_numbers) + size(input_places) > 0"
        return dataset.selectExpr(
            "*", f"IF({has_inputs}, {prediction}, NULL) AS prediction"
        )


def solve(
    df: DataFrame, inputs: int, objectives: Sequence[Objective]
) -> list[GlmModel]:
    """Fit one model per objective on preprocessed rows labelled by `actual`. `inputs` is the encoded feature count."""
    df = df.select("actual", "input_numbers", "input_places").persist()
    states = [_OptimizerState(objective, inputs) for objective in objectives]
    try:
        for _ in range(MAX_PASSES):
            active_states = [state for state in states if not state.is_done]
            if not active_states:
                return [state.model() for state in states]
            trials = [
                (state.problem.row_loss, state.weights) for state in active_states
            ]
            for state, derivatives in zip(
                active_states, _mean_derivatives(df, inputs, trials), strict=True
            ):
                state.advance(*derivatives)
    finally:
        df.unpersist()
    raise ArithmeticError(f"the fit did not converge in {MAX_PASSES} passes")


def predictions(models: Sequence[GlmModel], df: DataFrame) -> DataFrame:
    """Score preprocessed rows with all models in one scan. Return `trial` (model index), `actual` and `predicted`."""
    (link,) = {model.getOrDefault(model.link) for model in models}
    weights = np.array([model.getOrDefault(model.weights) for model in models])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            numeric, indices = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1).T.copy()
                for name in batch.schema.names[1:]
            )
            for trial, (intercept, coefficients) in enumerate(
                zip(weights[:, 0], weights[:, 1:])
            ):
                # Sum the terms in the same order as GlmModel so that identical rows get exactly the same score.
                linear = np.full(len(batch), intercept)
                for values, coefficient in zip(numeric, coefficients):
                    linear += values * coefficient
                for index in indices:
                    linear += np.where(index < 0, 0.0, coefficients[index])
                columns = [
                    np.full(len(batch), trial, np.int32),
                    batch["actual"],
                    linear,
                ]
                yield pa.record_batch(columns, names=["trial", "actual", "linear"])

    input_df = df.select("actual", "input_numbers", "input_places")
    linear_df = input_df.mapInArrow(
        score_partition, "trial int, actual double, linear double"
    )
    return linear_df.selectExpr(
        "trial", "actual", f"{INVERSE_LINKS[link].format('linear')} AS predicted"
    )


@dataclass(frozen=True)
class _SparseHessian:
    """The non-zero entries of a symmetric matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def solve(self, added_diagonal: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        width = len(rhs)
        if width <= MAX_DENSE_WIDTH:
            matrix = np.diag(added_diagonal)
            matrix[self.rows, self.columns] += self.values
            return np.linalg.solve(matrix, rhs)
        diagonal = added_diagonal + np.bincount(
            self.rows, self.values * (self.rows == self.columns), width
        )
        solution = np.zeros(width)
        residual = rhs
        direction = rhs / diagonal
        error = initial_error = residual @ direction
        for _ in range(width):
            if error <= TOLERANCE**2 * initial_error:
                break
            matvec = added_diagonal * direction + np.bincount(
                self.rows, self.values * direction[self.columns], width
            )
            step_size = error / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            error, previous_error = residual @ (residual / diagonal), error
            direction = residual / diagonal + error / previous_error * direction
        return solution


class _OptimizerState:
    """The best weights so far and the candidate Newton step for one objective."""

    def __init__(self, objective: Objective, inputs: int):
        self.problem = objective
        self.penalties = np.array([0.0] + [objective.penalty] * inputs)
        self.best = np.array([objective.intercept] + [0.0] * inputs)
        self.least_loss = math.inf
        self.step = np.zeros_like(self.best)
        self.is_done = False

    @property
    def weights(self) -> np.ndarray:
        return self.best - self.step

    def advance(
        self, loss: float, gradient: np.ndarray, hessian: _SparseHessian
    ) -> None:
        loss += self.penalties @ self.weights**2 / 2
        if not loss <= self.least_loss:
            self.step = self.step / 2
            return
        self.best, self.least_loss = self.weights, loss
        gradient = gradient + self.penalties * self.best
        self.step = hessian.solve(self.penalties, gradient)
        # Squared error converges in a single Newton step.
        self.is_done = (
            self.problem.link == "identity" or gradient @ self.step <= TOLERANCE * loss
        )

    def model(self) -> GlmModel:
        model = GlmModel()
        model.set(model.link, self.problem.link)
        model.set(model.weights, self.weights.tolist())
        return model


def _mean_derivatives(
    df: DataFrame, inputs: int, trials: Sequence[tuple[RowLoss, np.ndarray]]
) -> list[tuple[float, np.ndarray, _SparseHessian]]:
    """Compute the mean loss, gradient and Hessian at each trial's weights in one pass.

    Values are summed by integer key, ordered as Hessian entries, gradient entries, loss and row count.
    """
    width = 1 + inputs
    trial_cols = [f"trial_{index}" for index in range(len(trials))]
    gradient_offset = width * width
    loss_offset = width * width + width

    def compute_batch_terms(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aggregation keys and their contributions, with one row per key and one column per trial."""
        numeric, indices = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in batch.schema.names[1:]
        )
        dense, known, indices = (
            np.column_stack([np.ones(len(batch)), numeric]),
            indices >= 0,
            indices + np.int64(1),
        )
        dense_idx = np.arange(dense.shape[1])
        loss_terms = (
            row_loss(
                batch["actual"].to_numpy(),
                dense @ weights[dense_idx] + (weights[indices] * known).sum(axis=1),
            )
            for row_loss, weights in trials
        )
        losses, gradients, hessians = map(np.column_stack, zip(*loss_terms))
        yield loss_offset + np.arange(2), np.vstack(
            [losses.sum(axis=0), np.full(len(trials), len(batch))]
        )
        yield gradient_offset + dense_idx, dense.T @ gradients
        dense_blocks = np.column_stack(
            [((dense.T * hessian) @ dense).ravel() for hessian in hessians.T]
        )
        yield np.add.outer(dense_idx * width, dense_idx).ravel(), dense_blocks
        for index, is_known in zip(indices.T, known.T):
            if not is_known.any():
                continue
            order = np.flatnonzero(is_known)[np.argsort(index[is_known])]
            categories, starts = np.unique(index[order], return_index=True)
            yield gradient_offset + categories, np.add.reduceat(
                gradients[order], starts
            )
            cross_terms = np.concatenate(
                [
                    dense[group].T @ hessians[group]
                    for group in np.split(order, starts[1:])
                ]
            )
            yield np.add.outer(categories * width, dense_idx).ravel(), cross_terms
            yield np.add.outer(categories, dense_idx * width).ravel(), cross_terms
            for other_index, other_known in zip(indices.T, known.T):
                yield (index * width + other_index)[is_known & other_known], hessians[
                    is_known & other_known
                ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        totals = np.empty((0, len(trials)))
        for batch in batches:
            all_keys, terms = map(
                np.concatenate, zip((keys, totals), *compute_batch_terms(batch))
            )
            keys, inverse = np.unique(all_keys, return_inverse=True)
            totals = np.column_stack(
                [np.bincount(inverse, trial_terms) for trial_terms in terms.T]
            )
        yield pa.record_batch([keys, *totals.T], names=["cell", *trial_cols])

    partials = df.mapInArrow(
        aggregate_partition,
        ", ".join(["cell bigint", *(f"{col} double" for col in trial_cols)]),
    )
    table = (
        summarize(partials, ["cell"], {col: f"sum({col})" for col in trial_cols})
        .toArrow()
        .sort_by("cell")
    )
    keys, *sums = (column.to_numpy() for column in table.columns)
    hessian_end = np.searchsorted(keys, gradient_offset)
    return [
        (
            means[-2],
            np.bincount(
                keys[hessian_end:-2] - gradient_offset, means[hessian_end:-2], width
            ),
            _SparseHessian(*np.divmod(keys[:hessian_end], width), means[:hessian_end]),
        )
        for means in (totals / totals[-1] for totals in sums)
    ]
