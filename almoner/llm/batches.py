"""Helpers for processing Arrow record batches in Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few MB, unless the session already configures a size.

    Each task holds several copies of a batch outside the JVM heap, where no memory setting limits them.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`. It must yield each batch's columns as lists or arrays, in `schema` order."""
    set_default_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if columns and len(columns[0]):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def as_columns(rows: Iterable[Sequence]) -> list[tuple]:
    return list(zip(*rows, strict=True))


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose item sizes sum to about `target_size`. Items are never split."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    )


def rebatch_by_bytes(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches so that each holds about `target_bytes` of `column`, which bounds a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_by_size(sizes, target_bytes))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat array of words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = word_lists.offsets.to_numpy()
    return (
        words.filter(is_word) if len(empty_indices) else words
    ), offsets - np.searchsorted(empty_indices, offsets)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. This is several times faster than `np.unique` on wide integers."""
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )
