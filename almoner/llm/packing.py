"""Pack documents into training sequences with bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Each task keeps a fixed number of windows (bins) open. A chunk goes to the window with the tightest
fit; if it fits in none, the fullest window is closed to open a new one. Only the windows still
open at the end of a partition are shuffled, and they are repacked in groups of bounded size.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import batched, count
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.llm.batches import Batches, as_columns, map_batches
from almoner.llm.staging import stage
from almoner.llm.tokens import Vocabulary

SEQUENCE_TOKENS = 4_096
MAX_OPEN_WINDOWS = 64
MERGED_WINDOWS = 256
SEQUENCES_PER_BATCH = 256
TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "doc_tokens", "offset", "length"), pa.int64())
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(CHUNK_TYPE),
        "closed": pa.bool_(),
    }
)


class Chunk(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
    open_windows: int = MAX_OPEN_WINDOWS,
) -> DataFrame:
    """Pack `(doc_id, text)` into rows of `sequence_id`, `ids`, `pieces`, `length` and `padding`.

    `ids` holds the tokens as little-endian unsigned 32-bit integers, without padding. Each
    document ends with `eos_token_id`, and is split only if it is longer than `capacity`. `pieces`
    describes each chunk: `doc_id`, `start` in the document, `doc_tokens`, `offset` in the
    sequence, and `length`. `padding` is the number of tokens needed to reach `capacity`, or 0 if
    the length is a power of two, since such sequences can be batched with others of equal length.

    A null or empty text yields only `eos_token_id`. Every row is packed, even if its id is null
    or duplicated. Ties between windows go to the least recently updated one. Empty input returns
    no rows, and other columns are ignored.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be at least 1")

    def iter_chunks(batches: Batches) -> Iterator[Chunk]:
        for batch, encoded in vocabulary.encode(batches):
            offsets = encoded.offsets.to_numpy()
            ids_with_eos = np.insert(
                encoded.values.to_numpy(), offsets[1:], eos_token_id
            ).astype(TOKEN_ID_DTYPE, copy=False)
            bounds = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, doc_start, doc_end in zip(
                batch["doc_id"].to_pylist(), bounds, bounds[1:]
            ):
                for start in range(doc_start, doc_end, capacity):
                    # Copy the slice so that an open window does not keep the whole batch in memory.
                    yield Chunk(
                        doc_id,
                        start - doc_start,
                        doc_end - doc_start,
                        ids_with_eos[start : min(start + capacity, doc_end)].copy(),
                    )

    def pack_partition(batches: Batches):
        windows = pack_best_fit(iter_chunks(batches), capacity, open_windows)
        return map(
            as_columns,
            batched(
                _windows_to_rows(windows, 2 * TaskContext.get().partitionId()),
                SEQUENCES_PER_BATCH,
            ),
        )

    def repack_group(group_key: tuple[pa.Scalar], open_sequences: pa.Table) -> pa.Table:
        longest_first = sorted(
            _unpack_sequences(open_sequences.sort_by("sequence_id")),
            key=lambda chunk: -len(chunk.ids),
        )
        windows = pack_best_fit(longest_first, capacity, len(longest_first))
        return pa.table(
            as_columns(_windows_to_rows(windows, 2 * group_key[0].as_py() + 1)),
            schema=SEQUENCE_SCHEMA,
        )

    schema = from_arrow_schema(SEQUENCE_SCHEMA).toDDL()
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    packed = stage(map_batches(texts, pack_partition, schema), split_by=["closed"])
    open_sequences = packed.where("NOT closed")
    num_groups = max(1, math.ceil(open_sequences.count() / MERGED_WINDOWS))
    with_merge_group = open_sequences.selectExpr(
        "*", f"pmod(xxhash64(sequence_id), {num_groups}) AS merge_group"
    )
    sequences = packed.where("closed").unionByName(
        with_merge_group.groupBy("merge_group").applyInArrow(repack_group, schema)
    )
    with_length = sequences.selectExpr(
        "sequence_id",
        "ids",
        "pieces",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
    )
    return with_length.selectExpr(
        "*", f"IF(bit_count(length) = 1, 0, {capacity} - length) AS padding"
    )


def pack_best_fit(
    chunks: Iterable[Chunk], capacity: int, open_windows: int
) -> Iterator[tuple[list[Chunk], bool]]:
    """Pack chunks into windows and yield `(chunks, closed)` for each; `closed` is false if it was still open at the end."""
    get_free_space = itemgetter(0)
    windows: list[tuple[int, list[Chunk]]] = []
    for chunk in chunks:
        best_fit_index = bisect_left(windows, len(chunk.ids), key=get_free_space)
        free_space, window_chunks = (
            windows.pop(best_fit_index)
            if best_fit_index < len(windows)
            else (capacity, [])
        )
        window_chunks.append(chunk)
        if free_space == len(chunk.ids):
            yield window_chunks, True
            continue
        if len(windows) == open_windows:
            yield windows.pop(0)[1], True
        insort(
            windows, (free_space - len(chunk.ids), window_chunks), key=get_free_space
        )
    yield from ((window_chunks, False) for _free_space, window_chunks in windows)


def _windows_to_rows(
    windows: Iterable[tuple[list[Chunk], bool]], packer_id: int
) -> Iterator[tuple]:
    """Convert windows to rows. Each packer has a unique `packer_id`, which forms the upper 32 bits of its sequence ids."""
    for sequence_id, (chunks, closed) in zip(count(packer_id << 32), windows):
        chunk_metadata, offset = [], 0
        for chunk in chunks:
            chunk_metadata.append(
                (chunk.doc_id, chunk.start, chunk.doc_tokens, offset, len(chunk.ids))
            )
            offset += len(chunk.ids)
        yield sequence_id, b"".join(
            chunk.ids for chunk in chunks
        ), chunk_metadata, closed


def _unpack_sequences(sequences: pa.Table) -> Iterator[Chunk]:
    for sequence in sequences.to_pylist():
        ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE)
        for metadata in sequence["pieces"]:
            yield Chunk(
                metadata["doc_id"],
                metadata["start"],
                metadata["doc_tokens"],
                ids[metadata["offset"] :][: metadata["length"]],
            )
