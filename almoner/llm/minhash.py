"""Word shingles, MinHash signatures, and the sequential Bayesian test that compares signatures.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures use b-bit MinHash with one
byte per minimum (Li and König, 2010), so two sets with Jaccard similarity `s` agree in a byte with
probability `s + (1 - s) / 256`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from almoner.llm.batches import sorted_unique, lengths_to_offsets, split_words

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
POSTERIOR_GRID_SIZE = 20_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A text's shingle set is its distinct n-grams of `shingle_words` words, with A-Z lower-cased. A
    shorter text is one shingle, and a text without words has an empty set. With the defaults, a
    pair exactly at the threshold shares no band with probability 3e-6; at similarity 0.85, 2e-9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_rows: int = 6
    batch_rows: int = 36
    miss_probability: float = 1e-6
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def signature_rows(self) -> int:
        return self.bands * self.band_rows

    def required_matches(self) -> list[tuple[int, int]]:
        """Return the pruning schedule: per batch, the rows compared so far and the minimum matches required.

        With fewer matches, the posterior probability of reaching the threshold, under a uniform prior,
        is below that batch's share of `miss_probability`.
        """
        similarity = (np.arange(POSTERIOR_GRID_SIZE) + 0.5) / POSTERIOR_GRID_SIZE
        match_probability = similarity + (1 - similarity) / 256
        meets_threshold = similarity >= self.threshold - 1 / POSTERIOR_GRID_SIZE
        batch_ends = [
            *range(self.batch_rows, self.signature_rows, self.batch_rows),
            self.signature_rows,
        ]

        def posterior_probability(matches: int, rows: int) -> float:
            log_likelihood = matches * np.log(match_probability) + (
                rows - matches
            ) * np.log1p(-match_probability)
            posterior = np.exp(log_likelihood - log_likelihood.max())
            return posterior[meets_threshold].sum() / posterior.sum()

        schedule, matches = [], 0
        for rows in batch_ends:
            while matches < rows and posterior_probability(
                matches, rows
            ) < self.miss_probability / len(batch_ends):
                matches += 1
            schedule.append((rows, matches))
        return schedule

    def exact_threshold(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()


def hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted 64-bit hashes that are consistent across tasks."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    columns, shingle_offsets = _build_shingle_columns(
        hashes[encoded.indices.to_numpy()], offsets, shingle_words
    )
    shingles = np.zeros(shingle_offsets[-1], np.uint64)
    for column in columns:
        shingles = (shingles ^ (shingles >> np.uint64(29))) * GOLDEN_RATIO_64 + column
    return [
        sorted_unique(shingles[start:stop]) for start, stop in pairwise(shingle_offsets)
    ]


def encode_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingles as dense, collision-free integer ids. No hashing is involved."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    columns, shingle_offsets = _build_shingle_columns(
        encoded.indices.to_numpy() + 1, offsets, shingle_words
    )
    shingles, base = (
        np.zeros(shingle_offsets[-1], np.int64),
        len(encoded.dictionary) + 1,
    )
    for column in columns:
        if int(shingles.max(initial=0)) * base >= 2**62:
            shingles = np.unique(shingles, return_inverse=True)[1]
        shingles = shingles * base + column
    shingles = np.unique(shingles, return_inverse=True)[1]
    return [
        sorted_unique(shingles[start:stop]) for start, stop in pairwise(shingle_offsets)
    ]


def _build_shingle_columns(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one column per word position in a shingle, zero-padded past a text's end, and each text's offsets."""
    lengths = np.diff(offsets)
    shingle_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    shifts = offsets[:-1] + np.arange(len(lengths)) * (width - 1) - shingle_offsets[:-1]
    starts = np.arange(shingle_offsets[-1]) + np.repeat(shifts, shingle_counts)
    return (padded[position:][starts] for position in range(width)), shingle_offsets


def signatures(shingle_sets: list[np.ndarray], config: SimilarityConfig) -> np.ndarray:
    """Return each set's MinHash signature as a row of bytes, all zeros for an empty set."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    hashes = ((np.concatenate(shingle_sets) * GOLDEN_RATIO_64) >> np.uint64(32)).astype(
        np.uint32
    )
    minima = np.empty((config.signature_rows, len(starts)), np.uint32)
    permuted = np.empty_like(hashes)
    for row in range(config.signature_rows):
        multiplier = np.uint32(xxhash.xxh32_intdigest(row.to_bytes(4), config.seed) | 1)
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=minima[row]
        )
    result = np.zeros((len(shingle_sets), config.signature_rows), np.uint8)
    result[non_empty] = (minima.T.astype(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(56)
    return result


def prune_candidate_pairs(
    signature_matrix: np.ndarray, pairs: np.ndarray, schedule: list[tuple[int, int]]
) -> np.ndarray:
    """Compare signatures batch by batch, dropping a pair as soon as it has fewer matches than `schedule` requires."""
    matches, start = np.zeros(len(pairs), np.int32), 0
    for stop, min_matches in schedule:
        if not len(pairs):
            break
        matches += (
            signature_matrix[pairs[:, 0], start:stop]
            == signature_matrix[pairs[:, 1], start:stop]
        ).sum(axis=1)
        keep_mask = matches >= min_matches
        pairs = pairs[keep_mask]
        matches = matches[keep_mask]
        start = stop
    return pairs


def filter_first_shared_band(
    signature_matrix: np.ndarray,
    pairs: np.ndarray,
    band: int,
    band_rows: int,
    postponed: np.ndarray,
) -> np.ndarray:
    """Return the pairs that share no earlier band, so that each pair is tested in only one bucket.

    `postponed` is a per-signature bitmask of bands whose buckets will be searched later. Those bands are ignored.
    """
    earlier_bands = signature_matrix[:, : band * band_rows]
    band_matches = (
        (earlier_bands[pairs[:, 0]] == earlier_bands[pairs[:, 1]])
        .reshape(len(pairs), band, band_rows)
        .all(axis=2)
    )
    pair_indices, shared_bands = np.nonzero(band_matches)
    is_searched = (postponed[pairs[pair_indices, 0]] >> (shared_bands % 64)) & 1 == 0
    return np.delete(pairs, pair_indices[is_searched], axis=0)
