"""A run-length Burrows-Wheeler index sampled at run boundaries: the r-index of Gagie, Navarro and Prezza (2018).

The index stores a few integers per run of equal symbols in the Burrows-Wheeler transform (BWT), so
more repetitive texts give a smaller index. The full suffix array exists only during construction.
"""

from collections.abc import Sequence

import numpy as np

from almoner.llm.batches import lengths_to_offsets

# Byte `b` maps to symbol `b + 2`, so the end-of-text and end-of-input sentinels sort first. Seven symbols fit in an int64.
END_OF_TEXT = 1
SYMBOL_BITS = 9
PACKED_SYMBOLS = 7


class RunIndex:
    """An r-index of `texts` with multiplicities `copies`. Copies only lengthen runs, so each text is sorted once."""

    def __init__(self, texts: Sequence[bytes], copies: Sequence[int]):
        self.lengths = np.array([len(text) for text in texts])
        self.starts = lengths_to_offsets(self.lengths + 1)
        symbols = np.frombuffer(b"".join(texts), np.uint8) + np.int16(2)
        symbols = np.insert(symbols, np.cumsum(self.lengths), END_OF_TEXT)
        packed = _pack_symbols(symbols)
        suffix_array = _build_suffix_array(packed)
        bwt = symbols[suffix_array - 1]
        row_offsets = lengths_to_offsets(
            np.repeat(copies, self.lengths + 1)[suffix_array]
        )
        # Suffixes starting with an end-of-text sentinel sort first.
        self.end_rows = row_offsets[np.argsort(suffix_array[: len(texts)])]

        run_starts = np.flatnonzero(np.diff(bwt, prepend=np.int16(0)))
        run_stops = np.append(run_starts[1:], len(bwt))
        run_heads = bwt[run_starts]
        self.first_rows = row_offsets[run_starts]
        self.last_rows = row_offsets[run_stops] - 1
        first_samples = suffix_array[run_starts]
        last_samples = suffix_array[run_stops - 1]

        # The LF mapping (one step back in the text) sends each run to consecutive rows, with runs ordered by symbol.
        runs_by_symbol = np.argsort(run_heads, kind="stable")
        self.shifts = np.empty_like(self.first_rows)
        self.shifts[runs_by_symbol] = lengths_to_offsets(
            (self.last_rows - self.first_rows + 1)[runs_by_symbol]
        )[:-1]
        self.shifts -= self.first_rows

        # So only a run's first and last rows get a new neighbour. Compute their longest common prefix (LCP) with it from the samples.
        prev_runs = runs_by_symbol[:-1]
        next_runs = runs_by_symbol[1:]
        is_same_byte = (run_heads[prev_runs] == run_heads[next_runs]) & (
            run_heads[prev_runs] != END_OF_TEXT
        )
        prev_runs = prev_runs[is_same_byte]
        next_runs = next_runs[is_same_byte]
        self.shared_above, self.shared_below = np.zeros((2, len(run_heads)), np.int32)
        lcp = _common_prefix_lengths(
            packed, last_samples[prev_runs] - 1, first_samples[next_runs] - 1
        )
        self.shared_below[prev_runs] = self.shared_above[next_runs] = lcp

    def matching_statistics(self) -> np.ndarray:
        """Return, at index `starts[t] + i`, the length of the longest repeated substring starting at offset `i` of text `t`.

        All texts are traversed backwards in lockstep using the LF mapping. Within a run, the LCPs
        with the rows above and below grow by one; at run boundaries they come from the samples.
        """
        match_lengths = np.zeros(self.starts[-1], np.int32)
        text_indices = np.argsort(-self.lengths, kind="stable")
        rows = self.end_rows[text_indices]
        ends = self.starts[text_indices + 1] - 1
        lengths = self.lengths[text_indices]
        row_to_run = np.repeat(
            np.arange(len(self.shifts), dtype=np.int32),
            self.last_rows - self.first_rows + 1,
        )
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        steps = np.arange(1, lengths[0] + 1)
        for step, num_active in zip(
            steps, np.searchsorted(-lengths, -steps, "right"), strict=True
        ):
            rows = rows[:num_active]
            runs = row_to_run[rows].astype(np.intp)
            lcp_above = np.where(
                rows == self.first_rows[runs],
                self.shared_above[runs],
                lcp_above[:num_active] + 1,
            )
            lcp_below = np.where(
                rows == self.last_rows[runs],
                self.shared_below[runs],
                lcp_below[:num_active] + 1,
            )
            rows = rows + self.shifts[runs]
            match_lengths[ends[:num_active] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), step
            )
        return match_lengths

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, starts and stops of the ranges covered by repeats of at least `min_length`."""
        bounds = np.flatnonzero(
            np.diff(self.matching_statistics() >= min_length, prepend=False)
        )
        match_starts = bounds[::2]
        match_stops = bounds[1::2] - 1 + min_length
        text_indices = np.searchsorted(self.starts, match_starts, "right") - 1
        return (
            text_indices,
            match_starts - self.starts[text_indices],
            match_stops - self.starts[text_indices],
        )


def _pack_symbols(symbols: np.ndarray) -> np.ndarray:
    """Pack the `PACKED_SYMBOLS` symbols starting at each position into one integer, zero-padding past the end."""
    keys = symbols.astype(np.int64)
    for offset in range(1, PACKED_SYMBOLS):
        keys <<= SYMBOL_BITS
        keys[:-offset] |= symbols[offset:]
    return keys


def _build_suffix_array(keys: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, packing as many ranks as fit into each key. Only tied suffixes are re-sorted."""
    size = len(keys)
    rank_bits = len(keys).bit_length()
    depth = PACKED_SYMBOLS
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    pending = suffix_array
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = pending = pending[order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[pending] = np.maximum.accumulate(tied * is_group_start[:-1]) + 1
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        pending = pending[still_tied]
        keys = ranks[pending]
        for offset in range(depth, depth * (63 // rank_bits), depth):
            keys = (keys << rank_bits) | ranks[np.minimum(pending + offset, size)]
        depth *= 63 // rank_bits
    return suffix_array


def _common_prefix_lengths(
    packed: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of the suffixes at each pair of positions. A match may extend past the end of a text."""
    lengths = np.zeros(len(left), np.int32)
    pending = np.arange(len(left))
    depth = 0
    while len(pending):
        diff_bits = packed[left] ^ packed[right]
        leading_matches = sum(
            (diff_bits < 1 << SYMBOL_BITS * num_trailing).view(np.int8)
            for num_trailing in range(PACKED_SYMBOLS)
        )
        lengths[pending] = np.int32(depth) + leading_matches
        still_matching = np.flatnonzero(
            (diff_bits == 0) & (np.maximum(left, right) + PACKED_SYMBOLS < len(packed))
        )
        pending = pending[still_matching]
        left = left[still_matching] + PACKED_SYMBOLS
        right = right[still_matching] + PACKED_SYMBOLS
        depth += PACKED_SYMBOLS
    return lengths
