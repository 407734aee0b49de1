"""Seeded random sampling for boosting. Mirrors MLlib's generators so that the same seed produces the same model."""

import math
import struct
from collections.abc import Iterator


def sample_seed(seed: int) -> int:
    """Derive the seed for the row sample used to compute bin thresholds."""
    return (next(_xorshift(seed)) + 2**31) % 2**32 - 2**31


def sample_feature_subsets(
    seed: int, inputs: int, fraction: float
) -> Iterator[list[int]]:
    """Yield the candidate split features for each successive tree node, using reservoir sampling."""
    subset_size = min(math.ceil(fraction * inputs), inputs)
    seed_rng = _linear_congruential(seed)
    while True:
        reservoir = list(range(subset_size))
        node_rng = _xorshift((next(seed_rng) << 32) + next(seed_rng))
        for index in range(subset_size, inputs):
            uniform = ((next(node_rng) % 2**26 << 27) + next(node_rng) % 2**27) / 2**53
            if (slot := int(uniform * (index + 1))) < subset_size:
                reservoir[slot] = index
        yield reservoir


def _linear_congruential(seed: int) -> Iterator[int]:
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) % 2**48
        yield ((state >> 16) + 2**31) % 2**32 - 2**31


def _xorshift(seed: int) -> Iterator[int]:
    words = struct.unpack("<II", struct.pack(">Q", seed % 2**64))
    low_bits = _murmur_hash(words, 0x3C074A61)
    state = _murmur_hash(words, low_bits) << 32 | low_bits
    while True:
        state ^= (state << 21) % 2**64
        state ^= state >> 35
        state ^= (state << 4) % 2**64
        yield state


def _murmur_hash(words: tuple[int, ...], state: int) -> int:
    for word in words:
        word = word * 0xCC9E2D51 % 2**32
        state ^= (word << 15 | word >> 17) * 0x1B873593 % 2**32
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) % 2**32
    state ^= 4 * len(words)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return state ^ state >> 16
