"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded run-length indexes.

An index of the whole corpus would not fit on one machine, so the corpus is sharded in a way that
preserves all matches. Each window of `min_bytes` has an *anchor* (minimizer), its substring with
the smallest hash, so identical windows have identical anchors. A *segment* is the text covered by
consecutive windows that share an anchor. Segments whose anchor occurs more than once are sharded
by anchor, indexed, and matched against their index.

Identical segments are deduplicated and shuffled once, with a count. A skewed anchor that still has
too many segments, such as a common phrase, is split by processing its segments recursively with
longer anchors. At the last level an anchor is a whole window and has a single segment.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from almoner.llm.batches import (
    Batches,
    as_columns,
    map_batches,
    lengths_to_offsets,
    chunk_by_size,
    rebatch_by_bytes,
)
from almoner.llm.run_index import RunIndex
from almoner.llm.staging import stage
from almoner.operators.frames import summarize
from almoner.operators.salting import join_lookup

MIN_BYTES = 200
# Anchor length at each recursion level, as a fraction of the window size.
ANCHOR_FRACTIONS = (0.24, 0.64, 0.9, 1.0)
SEGMENTS_PER_ANCHOR = 1_024
INDEX_BATCH_BYTES = 1 << 16
HASH_CHUNK_BYTES = 1 << 16
BATCH_BYTES = 4 << 20
TEXT_KEY_COLUMNS = ("owner", "variant")
SEGMENT_KEY_COLUMNS = ("digest", "anchor")


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each `(doc_id, text)` row.

    A byte of the UTF-8 text is removed if it is part of a substring of `min_bytes` that also
    occurs at another position, in the same or another document. All occurrences are removed,
    including the first. `spans` holds the maximal removed ranges `[start, stop)` in order; they
    may split a multi-byte character.

    A null text is treated as empty, and a text shorter than `min_bytes` is unchanged. Every row
    is a document, even if its id is null or duplicated, so duplicate rows match each other. Empty
    input returns no rows, and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(string(text), '')) AS data"
    ).selectExpr(
        "*",
        "coalesce(doc_id, xxhash64(data)) AS owner",
        "bigint(hash(data)) AS variant",
        "1L AS copies",
    )
    anchor_lengths = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in ANCHOR_FRACTIONS}
    )
    matches = _find_repeated_ranges(
        texts, min_bytes, anchor_lengths, segments_per_anchor
    )
    matches_by_text = summarize(
        matches,
        TEXT_KEY_COLUMNS,
        {"matches": "sort_array(collect_set(array(start, stop)))"},
    )
    return map_batches(
        texts.join(matches_by_text, list(TEXT_KEY_COLUMNS), "left").select(
            "doc_id", "data", "matches"
        ),
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start long, stop long>>, kept binary",
    )


def _find_repeated_ranges(
    texts: DataFrame,
    window_bytes: int,
    anchor_lengths: Sequence[int],
    segments_per_anchor: int,
) -> DataFrame:
    """Find the ranges `[start, stop)` covered by repeated windows, counting each text `copies` times."""
    occurrences = stage(
        _find_segment_occurrences(texts, window_bytes, anchor_lengths[0])
    )
    repeated_anchors = stage(
        summarize(occurrences, ["anchor"], {"n": "sum(copies)"})
        .filter("n > 1")
        .select("anchor")
    )
    occurrences = stage(
        join_lookup(
            occurrences, repeated_anchors, ["anchor"], "semi", "hash(owner, offset)"
        )
    )
    segments = stage(_deduplicate_segments(occurrences, texts))
    skewed_anchors = stage(
        segments.groupBy("anchor")
        .count()
        .filter(f"count > {segments_per_anchor}")
        .select("anchor")
    )
    if len(anchor_lengths) == 1 or skewed_anchors.isEmpty():
        matches = _find_indexed_matches(segments, window_bytes)
    else:
        unskewed, skewed = (
            join_lookup(segments, skewed_anchors, ["anchor"], how, "digest")
            for how in ("anti", "semi")
        )
        skewed_matches = _find_repeated_ranges(
            skewed.withColumnsRenamed(dict(zip(SEGMENT_KEY_COLUMNS, TEXT_KEY_COLUMNS))),
            window_bytes,
            anchor_lengths[1:],
            segments_per_anchor,
        )
        matches = _find_indexed_matches(unskewed, window_bytes).union(skewed_matches)
    matched_occurrences = join_lookup(
        occurrences.select(*SEGMENT_KEY_COLUMNS, *TEXT_KEY_COLUMNS, "offset"),
        stage(matches),
        SEGMENT_KEY_COLUMNS,
        "inner",
        "hash(owner, offset)",
    )
    return matched_occurrences.selectExpr(
        *TEXT_KEY_COLUMNS, "offset + start AS start", "offset + stop AS stop"
    )


def _find_segment_occurrences(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each segment's position, anchor hash and content hash, without its bytes."""

    def split_texts(batches: Batches):
        for batch in rebatch_by_bytes(batches, "data", BATCH_BYTES):
            row_indices, offsets, lengths, anchor_hashes, digests = [], [], [], [], []
            for row_index, data in enumerate(batch["data"].to_pylist()):
                for start, stop, anchor_offset in _split_by_anchor(
                    data, window_bytes, anchor_bytes
                ):
                    row_indices.append(row_index)
                    offsets.append(start)
                    lengths.append(stop - start)
                    anchor_hashes.append(
                        xxhash.xxh3_64_digest(
                            data[anchor_offset : anchor_offset + anchor_bytes]
                        )
                    )
                    digests.append(xxhash.xxh3_64_digest(data[start:stop]))
            hashes = (
                np.frombuffer(b"".join(column), np.int64)
                for column in (anchor_hashes, digests)
            )
            yield *batch.select([*TEXT_KEY_COLUMNS, "copies"]).take(
                row_indices
            ).columns, offsets, lengths, *hashes

    return map_batches(
        texts.select(*TEXT_KEY_COLUMNS, "copies", "data").filter(
            f"length(data) >= {window_bytes}"
        ),
        split_texts,
        "owner long, variant long, copies long, offset int, length int, anchor long, digest long",
    )


def _split_by_anchor(
    data: bytes, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, stop, anchor_offset)` for each segment of a text. Hash ties go to the leftmost anchor."""
    for base in range(0, len(data) - window_bytes + 1, HASH_CHUNK_BYTES):
        hashes = np.frombuffer(
            data[base : base + HASH_CHUNK_BYTES + window_bytes - 1], np.uint8
        ).astype(np.uint32)
        for step in _doubling_steps(anchor_bytes):
            hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * np.uint32(
                0x9E3779B1
            ) + hashes[step:]
        minimizers = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
        for step in _doubling_steps(window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        anchor_offsets = (minimizers[run_starts] & (2**31 - 1)).tolist()
        for run_start, run_stop, anchor_offset in zip(
            run_starts, [*run_starts[1:], len(minimizers)], anchor_offsets, strict=True
        ):
            yield base + run_start, base + run_stop - 1 + window_bytes, base + anchor_offset


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one value to `width` values by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _deduplicate_segments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its total `copies` and its bytes, read from a single occurrence."""
    distinct_segments = summarize(
        occurrences,
        SEGMENT_KEY_COLUMNS,
        {
            "copies": "sum(copies)",
            "first": "min(struct(owner, variant, offset, length))",
        },
    )
    segments_by_text = summarize(
        distinct_segments.select(*SEGMENT_KEY_COLUMNS, "copies", "first.*"),
        TEXT_KEY_COLUMNS,
        {"orders": "collect_list(struct(digest, anchor, copies, offset, length))"},
    )

    def extract_segments(batches: Batches):
        for batch in rebatch_by_bytes(batches, "data", BATCH_BYTES):
            source_texts = batch["data"].to_pylist()
            *metadata_columns, offsets, lengths = batch["orders"].flatten().flatten()
            locations = zip(
                *(
                    array.to_numpy().tolist()
                    for array in (
                        batch["orders"].value_parent_indices(),
                        offsets,
                        lengths,
                    )
                )
            )
            yield *metadata_columns, [
                source_texts[row_index][offset : offset + length]
                for row_index, offset, length in locations
            ]

    texts_with_segments = texts.join(segments_by_text, list(TEXT_KEY_COLUMNS)).select(
        "data", "orders"
    )
    return map_batches(
        texts_with_segments,
        extract_segments,
        "digest long, anchor long, copies long, data binary",
    )


def _find_indexed_matches(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Index segments in batches of anchors and return the ranges covered by repeats of at least `window_bytes`."""

    def find_matches(batches: Batches):
        for batch in batches:
            digests, anchors, copies, data = batch["pieces"].flatten().flatten()
            bounds = lengths_to_offsets(batch["pieces"].value_lengths().to_numpy())
            sizes = np.diff(
                lengths_to_offsets(pc.binary_length(data).to_numpy())[bounds]
            )
            # Two copies are enough to detect a repeat; more would only lengthen the runs.
            capped_copies = np.minimum(copies.to_numpy(), 2).astype(np.int8)
            for shard in chunk_by_size(sizes, INDEX_BATCH_BYTES):
                shard_slice = slice(bounds[shard.start], bounds[shard.stop])
                matched_indices, starts, stops = RunIndex(
                    data[shard_slice].to_pylist(), capped_copies[shard_slice]
                ).long_matches(window_bytes)
                yield digests[shard_slice].take(matched_indices), anchors[
                    shard_slice
                ].take(matched_indices), starts, stops

    segments_by_anchor = summarize(
        segments,
        ["anchor"],
        {"pieces": "collect_set(struct(digest, anchor, copies, data))"},
    )
    return map_batches(
        segments_by_anchor.select("pieces"),
        find_matches,
        "digest long, anchor long, start int, stop int",
    )


def _remove_spans(batches: Batches):
    def clean_document(
        doc_id: int | None, data: bytes, matches: list[list[int]] | None
    ) -> tuple:
        spans: list[tuple[int, int]] = []
        for start, stop in matches or []:
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], stop)
            else:
                spans.append((start, stop))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        return (
            doc_id,
            len(data),
            spans,
            b"".join(
                data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ),
        )

    for batch in rebatch_by_bytes(batches, "data", BATCH_BYTES):
        yield as_columns(
            map(clean_document, *(column.to_pylist() for column in batch.columns))
        )
