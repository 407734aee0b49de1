"""Feature binning for boosted trees: discretize training rows and bit-pack the bin indices into compact blocks.

Each packed code has two halves. A half stores one feature, or several whose bin indices fit in five bits in total.
"""

from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

SHARED_BITS = 5

# A feature can get slightly more than `BINS` bins when its sample weight exceeds the expected weight.
BINS = 32
MAX_BINS = 256

Binning = Block = SimpleNamespace


def iter_input_columns(rows: pa.Table, inputs: int) -> Iterator[np.ndarray]:
    """Yield each feature column of the prepared rows: numeric features first, then one-hot indicators."""
    numeric_values, one_hot_indices = (
        rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T.copy()
        for name in ("input_numbers", "input_places")
    )
    if not np.isfinite(numeric_values).all():
        raise ValueError("boosted trees need finite inputs")
    yield from numeric_values
    for index in range(len(numeric_values), inputs):
        yield (one_hot_indices == index).any(axis=0).astype(float)


def compute_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Compute thresholds that split a sample into bins of roughly equal weight. Zero gets the remaining expected weight."""
    distinct, inverse = np.unique(values[values != 0], return_inverse=True)
    value_weights = np.bincount(inverse, weights[values != 0])
    if (zero_weight := expected_weight - value_weights.sum()) > np.finfo(
        float
    ).eps * len(inverse) * 100:
        zero_index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_index, 0)
        value_weights = np.insert(value_weights, zero_index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cumulative_weights = np.cumsum(value_weights)
    selected = []
    start = 0
    target = 0.0
    while len(selected) < MAX_BINS - 1:
        target += expected_weight / num_bins
        gaps = np.abs(cumulative_weights[start:] - target)
        if not (gap_increases := gaps[:-1] < gaps[1:]).any():
            break
        selected.append(start + gap_increases.argmax())
        start = selected[-1] + 1
    return midpoints[selected]


def build_binning(thresholds: Sequence[np.ndarray]) -> Binning:
    """Assign each feature a bit field (half, shift, mask) for its bin index. The value of a half is less than `span`."""
    fields = [None] * len(thresholds)
    half = 0
    used_bits = 0
    for index in sorted(
        range(len(thresholds)), key=lambda index: len(thresholds[index])
    ):
        bits = len(thresholds[index]).bit_length()
        if used_bits and used_bits + bits > SHARED_BITS:
            half, used_bits = half + 1, 0
        fields[index], used_bits = (half, used_bits, 2**bits - 1), used_bits + bits
    halves, shifts, masks = np.array(fields).T[:, :, None]
    span = max(2**SHARED_BITS, 1 + max(map(len, thresholds)))
    values = np.arange(span)
    return Binning(
        thresholds=thresholds,
        fields=fields,
        columns=half // 2 + 1,
        span=span,
        half_cells=(halves * span + values).ravel(),
        input_cells=(
            np.arange(len(fields))[:, None] * span + (values >> shifts & masks)
        ).ravel(),
    )


def locate(binning: Binning, index: int) -> tuple[int, int, int]:
    """Return the code column that stores a feature, and the feature's shift and mask within the full code."""
    half, shift, mask = binning.fields[index]
    shift += half % 2 * (binning.span - 1).bit_length()
    return half // 2, shift, mask << shift


def encode(rows: pa.Table, binning: Binning) -> np.ndarray:
    """Encode prepared rows as packed bin codes with shape (columns, rows)."""
    codes = np.zeros((binning.columns, len(rows)), np.uint16)
    for index, values in enumerate(iter_input_columns(rows, len(binning.fields))):
        column, shift, _ = locate(binning, index)
        codes[column] |= (values > binning.thresholds[index][:, None]).sum(
            axis=0, dtype=np.uint16
        ) << shift
    return codes


def unpack_histograms(packed_histogram: np.ndarray, binning: Binning) -> np.ndarray:
    """Convert a histogram indexed by code half and value to one indexed by feature and bin."""
    cells = binning.input_cells
    return np.bincount(cells, packed_histogram[binning.half_cells], len(cells)).reshape(
        -1, binning.span
    )
