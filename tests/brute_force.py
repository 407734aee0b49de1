"""Brute-force reference implementations for verifying the library's distributed computations."""

import itertools
import math

import numpy as np
import pandas as pd

from almoner.plain_sql import load_sql
from tests.support import connect_duckdb


def load_core_inputs(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load the core modelling table and its preprocessed features via reference SQL, indexed by split and donor."""
    index_columns = ["split", "donor_id"]
    with connect_duckdb(folder) as connection:
        model_df = (
            connection.sql(load_sql("model_frame"))
            .df()
            .set_index(index_columns)
            .sort_index()
        )
        feature_values_df = connection.sql(load_sql("preprocess_features")).df()
    inputs = feature_values_df.pivot(
        index=index_columns, columns="feature", values="value"
    )
    return model_df, inputs.loc[model_df.index]


def with_intercept(inputs) -> np.ndarray:
    return np.column_stack([np.ones(len(inputs)), inputs])


def ridge(inputs, labels, alpha: float = 1.0) -> np.ndarray:
    """Fit ridge regression using the normal equations and return the intercept and coefficients."""
    design = with_intercept(inputs)
    return np.linalg.solve(
        design.T @ design + _penalty_matrix(design, alpha),
        design.T @ np.asarray(labels),
    )


def logistic(inputs, labels, c: float = 1.0) -> np.ndarray:
    """Fit logistic regression using Newton's method and return the intercept and coefficients."""
    design = with_intercept(inputs)
    labels = np.asarray(labels)
    penalty = _penalty_matrix(design, 1 / c)
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = sigmoid(design @ weights)
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        np.mean(
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
        )
        / 2
    )


def isotonic(scores, labels) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression using the max-min formula and return the distinct scores and their fitted values."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    sums = np.append(0, np.bincount(knot_indices, labels).cumsum())
    counts = np.append(0, np.bincount(knot_indices).cumsum())
    fitted = [
        max(
            ((sums[i + 1 :] - sums[start]) / (counts[i + 1 :] - counts[start])).min()
            for start in range(i + 1)
        )
        for i in range(len(knots))
    ]
    return knots, np.array(fitted)


def tweedie_deviance(labels, means, power: float) -> float:
    labels = np.maximum(labels, 0)
    return 2 * np.mean(
        labels ** (2 - power) / ((1 - power) * (2 - power))
        - labels * means ** (1 - power) / (1 - power)
        + means ** (2 - power) / (2 - power)
    )


def shapley_values(value_fn, n_players: int) -> np.ndarray:
    """Average each player's marginal contribution over all permutations. `value_fn` takes a set of players."""
    values = np.zeros(n_players)
    for permutation in itertools.permutations(range(n_players)):
        for position, player in enumerate(permutation):
            values[player] += value_fn({*permutation[: position + 1]}) - value_fn(
                {*permutation[:position]}
            )
    return values / math.factorial(n_players)


def _penalty_matrix(design: np.ndarray, strength: float) -> np.ndarray:
    return np.diag([0.0] + [strength] * (design.shape[1] - 1))
