"""Histogram-based boosting: build per-node histograms for each block, then choose splits from the totals.

A node's histogram has three rows: weighted residual sums, non-positive donor counts and positive donor counts, each
indexed by code half and value. The last column holds the weighted squared residuals, validation loss and validation weight.
Only the smaller child of a split is aggregated; its sibling is derived from the parent by histogram subtraction.
"""

from collections.abc import Callable, Generator, Mapping, Sequence
from types import SimpleNamespace

import numpy as np

from almoner.modeling.tree_bins import Binning, Block, unpack_histograms, locate
from almoner.modeling.tree_draws import sample_feature_subsets

# Stop early when a tree improves the validation loss by less than this fraction.
MIN_TREE_GAIN = 1e-5

# Relative differences below this are floating-point error caused by summation order.
ROUNDING_TOLERANCE = 1e-11

# Count multiplier for positive donors. It exceeds a block's row count, so one sum encodes both class counts.
POSITIVE = 2.0**26

Recipe = Node = SimpleNamespace

# (node, column, mask, highest code that goes left). The children of split k are nodes 2k + 1 and 2k + 2.
Split = tuple[int, int, int, int]
# A fitted tree as sent to tasks: its splits and each node's contribution to the raw prediction.
Step = tuple[list[Split], np.ndarray]
# The splits of a partially grown tree, and the nodes whose histograms are needed next.
HistogramRequest = tuple[list[Split], list[int]]
HistogramFn = Callable[
    [Sequence[list[Step]], Mapping[int, HistogramRequest]], Mapping[int, np.ndarray]
]


def apply_steps(
    block: Block, predictions: np.ndarray | None, steps: Sequence[Step]
) -> np.ndarray | None:
    """Add the given trees' contributions to a block's raw predictions, which are None before the first tree."""
    for splits, values in steps:
        update = values.take(_assign_nodes(block.codes, splits))
        predictions = (
            update if predictions is None else np.add(predictions, update, out=update)
        )
    return predictions


def compute_node_histograms(
    block: Block, predictions: np.ndarray | None, request: HistogramRequest
) -> np.ndarray:
    """Compute the requested nodes' histograms over the block's first `learned` rows; the rest are validation rows."""
    (splits, nodes), span, stride = (
        request,
        block.span,
        2 ** (block.span - 1).bit_length(),
    )
    codes = block.codes[:, : block.learned]
    node_ids = _assign_nodes(codes, splits)
    histograms = np.zeros((len(nodes), 3, 2 * len(codes) * span + 1))
    for node, histogram in zip(nodes, histograms):
        rows = np.flatnonzero(node_ids == node) if splits else slice(block.learned)
        labels, weights = _labels_and_weights(block, rows)
        residuals = (
            labels
            if predictions is None
            else _residuals(labels, predictions[rows], block.is_binary)
        )
        row_stats, by_code = np.empty(len(labels), complex), np.zeros(
            (len(codes), span, stride), complex
        )
        row_stats.real, row_stats.imag = (
            weights * residuals,
            (labels > 0) * (POSITIVE - 1) + 1,
        )
        for column, cells in zip(codes, by_code.reshape(len(codes), -1)):
            np.add.at(
                cells,
                (column.take(rows) if splits else column).astype(np.intp),
                row_stats,
            )
        by_half = np.stack(
            [by_code[:, :, :span].sum(axis=axis) for axis in (1, 2)], axis=1
        ).ravel()
        histogram[0, :-1], (histogram[2, :-1], histogram[1, :-1]) = (
            by_half.real,
            np.divmod(by_half.imag, POSITIVE),
        )
        histogram[0, -1] = (row_stats.real * residuals).sum()
    if predictions is not None and not splits:
        (labels, weights), predictions = (
            _labels_and_weights(block, slice(block.learned, None)),
            predictions[block.learned :],
        )
        losses = (
            2 * np.logaddexp(0, -2 * labels * predictions)
            if block.is_binary
            else (labels - predictions) ** 2
        )
        histograms[0, 1:, -1] = (weights * losses).sum(), weights.sum()
    return histograms


def grow_trees(
    recipes: Sequence[Recipe], binnings: Sequence[Binning], histogram_fn: HistogramFn
) -> list[tuple[list, list[Step]]]:
    """Fit each recipe and return its trees and steps. Each `histogram_fn` call grows all unfinished fits by one level."""
    trees = [[] for _ in recipes]
    steps = [[] for _ in recipes]
    boosters = [
        _boost(recipe, binnings[recipe.part], *outputs)
        for recipe, *outputs in zip(recipes, trees, steps)
    ]
    requests = dict(enumerate(map(next, boosters)))
    while requests:
        histograms = histogram_fn(steps, requests)
        requests = {
            fit_id: request
            for fit_id in requests
            if (request := boosters[fit_id].send(histograms[fit_id]))
        }
        for fit_id, reference_id in enumerate(recipe.as_many_as for recipe in recipes):
            if (
                reference_id is not None
                and reference_id not in requests
                and len(trees[fit_id]) >= len(trees[reference_id])
            ):
                del trees[fit_id][len(trees[reference_id]) :]
                requests.pop(fit_id, None)
    return [
        (model_trees, model_steps[: len(model_trees)])
        for model_trees, model_steps in zip(trees, steps)
    ]


def _labels_and_weights(
    block: Block, rows: np.ndarray | slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return float labels and weights for the selected rows.

    Blocks are sent to a Python worker on every pass, so they store binary labels in one byte and omit per-row weights.
    """
    labels = block.labels[rows]
    return labels.astype(float, copy=False), block.class_weights.take(
        (labels > 0).view(np.uint8)
    )


def _residuals(
    labels: np.ndarray, predictions: np.ndarray, is_binary: bool
) -> np.ndarray:
    """Compute the negative gradient of the loss. Binary labels are -1 and 1, and their predictions are half the log odds."""
    with np.errstate(over="ignore"):
        return (
            4 * labels / (1 + np.exp(2 * labels * predictions))
            if is_binary
            else 2 * (labels - predictions)
        )


def _assign_nodes(codes: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    """Return the leaf node ID of each row."""
    node_ids = np.zeros(codes.shape[1], np.min_scalar_type(2 * len(splits)))
    for split_index, (node, column, mask, threshold) in enumerate(splits):
        goes_right = ((codes[column] & mask) > threshold).view(np.uint8)
        node_ids += (node_ids == node).view(np.uint8) * (
            goes_right + node_ids.dtype.type(2 * split_index + 1 - node)
        )
    return node_ids


def _boost(
    recipe: Recipe, binning: Binning, trees: list, steps: list
) -> Generator[HistogramRequest | None, np.ndarray, None]:
    """Run the boosting loop, appending to `trees` and `steps`. Yield histogram requests, then None when finished."""
    best_loss = np.inf
    while recipe.stops_early or len(trees) < recipe.trees:
        (root,) = yield [], [0]
        if recipe.stops_early and trees:
            loss = root[1, -1] / root[2, -1]
            if best_loss - loss < MIN_TREE_GAIN * max(loss, 0.01):
                trees.pop()
                break
            if len(trees) >= recipe.trees:
                break
            best_loss = loss
        nodes, splits = yield from _grow_tree(
            recipe, binning, root, recipe.seed + len(trees)
        )
        steps.append(
            (
                splits,
                np.array([node.mean for node in nodes])
                * (recipe.learning_rate if trees else 1.0),
            )
        )
        trees.append(nodes)
    yield None


def _grow_tree(
    recipe: Recipe, binning: Binning, root: np.ndarray, seed: int
) -> Generator[HistogramRequest, np.ndarray, tuple]:
    subsets = sample_feature_subsets(seed, len(binning.fields), recipe.feature_share)
    nodes, splits, level = (
        [_make_leaf(root[:, : binning.span].sum(axis=1), recipe)],
        [],
        {0: root},
    )
    for depth in range(1, recipe.depth + 1):
        siblings = []
        for node_id, histogram in sorted(level.items(), reverse=True):
            node = nodes[node_id]
            if (
                histogram[0, -1] - node.weight * node.mean**2
                <= ROUNDING_TOLERANCE * histogram[0, -1]
            ):
                continue
            if best_split := _find_best_split(
                histogram, next(subsets), recipe, binning
            ):
                node.gain, node.input, split_bin, left, right = best_split
                node.threshold, node.left = binning.thresholds[node.input][
                    split_bin
                ], len(nodes)
                column, shift, mask = locate(binning, node.input)
                splits.append((node_id, column, mask, split_bin << shift))
                nodes += [left, right]
                siblings.append(
                    (
                        *sorted(
                            [node.left, node.left + 1],
                            key=lambda child: nodes[child].rows,
                        ),
                        histogram,
                    )
                )
        if depth == recipe.depth or not siblings:
            break
        child_histograms = yield splits, [smaller for smaller, _, _ in siblings]
        level = {}
        for (smaller, larger, parent_histogram), histogram in zip(
            siblings, child_histograms
        ):
            level |= {smaller: histogram, larger: parent_histogram - histogram}
    return nodes, splits


def _make_leaf(totals: np.ndarray, recipe: Recipe) -> Node:
    """Build a leaf from its residual sum and two class counts. Also accepts arrays to evaluate many leaves at once."""
    residual_sum, negatives, positives = totals
    weight = negatives * recipe.class_weights[0] + positives * recipe.class_weights[1]
    return Node(
        mean=residual_sum / weight, weight=weight, rows=negatives + positives, left=None
    )


def _find_best_split(
    histogram: np.ndarray, inputs: Sequence[int], recipe: Recipe, binning: Binning
) -> tuple | None:
    """Return the gain, feature, bin and children of the first split that maximizes variance reduction, or None."""
    left_sums = np.stack([unpack_histograms(row, binning) for row in histogram])[
        :, inputs
    ].cumsum(axis=2)
    right_sums = left_sums[:, :, -1:] - left_sums
    with np.errstate(divide="ignore", invalid="ignore"):
        left = _make_leaf(left_sums, recipe)
        right = _make_leaf(right_sums, recipe)
        weight = left.weight[0, -1]
        gains = left.weight * right.weight * ((left.mean - right.mean) / weight) ** 2
    gains[np.minimum(left.rows, right.rows) < recipe.min_leaf_rows] = 0
    if (gain := gains.max()) <= ROUNDING_TOLERANCE**2 * abs(histogram[0, -1]) / weight:
        return None
    index, split_bin = divmod(
        int((gains >= gain * (1 - ROUNDING_TOLERANCE)).argmax()), binning.span
    )
    return (
        gain,
        inputs[index],
        split_bin,
        _make_leaf(left_sums[:, index, split_bin], recipe),
        _make_leaf(right_sums[:, index, split_bin], recipe),
    )
