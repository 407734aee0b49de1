"""Read WARC archives in parallel splits, ignoring records embedded in other records' payloads.

A task that starts mid-file cannot distinguish a real record from an embedded one, so it only emits
*candidates*: each offset where a record appears to start, and the offset of its successor.
The real records are those reachable from offset 0. Pointer jumping finds them in a logarithmic
number of steps, first within each split and then across splits. Payloads are never shuffled.

Archives may be uncompressed or gzipped per record. Tasks fetch their byte ranges with `pyarrow.fs`.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from almoner.llm.batches import Batches, as_columns, map_batches
from almoner.llm.staging import stage
from almoner.operators.frames import summarize, union_all
from almoner.operators.salting import salted_join
from almoner.settings import shuffle_partitions

SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/"
HEADER_PATTERN = re.compile(
    rb"WARC/\d+\.\d+\r\n((?:[^\s:]+:[^\r\n]*(?:\r\n[ \t][^\r\n]*)*\r\n)++)\r\n"
)
CONTENT_LENGTH_PATTERN = re.compile(rb"(?mi)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r$")
RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, refers_to string,"
    " headers map<string, string>, http_head binary, payload binary"
)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the archives at `path` into a DataFrame with `RECORD_SCHEMA`, one row per record.

    Names in `headers` are lowercased, and duplicate headers keep the last value. For HTTP records,
    `payload` is the body after `http_head`; otherwise it is the whole content block. Missing headers
    are null, and an empty file or directory yields no rows. A malformed record raises a `ValueError`
    with its file and offset if `strict` is set; otherwise the rest of that file is skipped.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .selectExpr("path AS file", "length AS size")
    )
    total_bytes, max_file_bytes = files_df.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 1)"
    ).first()
    num_tasks = max(shuffle_partitions(spark), total_bytes // (8 * split_bytes))
    splits_df = files_df.selectExpr(
        "file", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS offset"
    )

    def scan_candidates(batches: Batches):
        for split in _iter_splits(batches, split_bytes):
            offsets, exits = split.candidates()
            yield [split.file] * len(offsets), offsets, exits

    def read_records(batches: Batches):
        for split in _iter_splits(batches, split_bytes):
            yield from map(as_columns, _batch_records(split.records(strict)))

    candidates_df = stage(
        map_batches(
            splits_df.repartition(num_tasks),
            scan_candidates,
            "file string, offset long, exit long",
        )
    )
    entry_offsets_df = _find_reachable_offsets(
        candidates_df,
        files_df.selectExpr("file", "0L AS offset"),
        (max_file_bytes - 1) // split_bytes,
    )
    return map_batches(
        entry_offsets_df.repartition(num_tasks), read_records, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct holding `columns` from the record each revisit refers to, if it exists."""
    originals_df = records.filter("record_type != 'revisit'").selectExpr(
        "record_id AS refers_to", f"struct({', '.join(columns)}) AS original"
    )
    revisits_df = records.filter("record_type = 'revisit'")
    resolved_df = salted_join(
        revisits_df,
        originals_df.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
        "record_id",
    )
    return union_all(
        [resolved_df, records.filter("record_type IS DISTINCT FROM 'revisit'")]
    )


def _find_reachable_offsets(
    candidates_df: DataFrame, starts_df: DataFrame, max_hops: int
) -> DataFrame:
    """Return the split entry offsets reachable from `starts_df`, assuming at most `max_hops` hops between splits."""
    join_keys = ["file", "offset"]
    exits_df = candidates_df.selectExpr("file", "exit AS offset", "false AS reached")
    entry_offsets_df = summarize(
        exits_df.union(starts_df.selectExpr("*", "true")),
        join_keys,
        {"reached": "bool_or(reached)"},
    )
    # Force a sort-merge join: offsets compress so well that Spark would underestimate the candidates and broadcast them.
    chain_df = stage(
        entry_offsets_df.join(candidates_df.hint("merge"), join_keys, "left")
    )
    for _ in range(max_hops.bit_length()):
        reached_df = chain_df.filter("reached").selectExpr(
            "file", "exit AS offset", "true AS arrived"
        )
        next_hop_df = chain_df.selectExpr("file", "offset AS exit", "exit AS further")
        joined_df = chain_df.join(reached_df, join_keys, "left").join(
            next_hop_df, ["file", "exit"], "left"
        )
        chain_df = stage(
            joined_df.selectExpr(
                *join_keys,
                "further AS exit",
                "reached OR arrived IS NOT NULL AS reached",
            )
        )
    return chain_df.filter("reached").select(*join_keys)


def _iter_splits(batches: Batches, split_bytes: int) -> Iterator["_Split"]:
    """Yield a `_Split` for each `(file, offset)`, spanning from the offset to the end of its split."""
    for batch in batches:
        for file, offset in zip(
            batch["file"].to_pylist(), batch["offset"].to_pylist(), strict=True
        ):
            filesystem, path = FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", file), safe=":/@")
            )
            with filesystem.open_input_file(path) as source:
                yield _Split(
                    file,
                    source,
                    offset,
                    min(source.size(), (offset // split_bytes + 1) * split_bytes),
                )


def _batch_records(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        if (size := size + len(record[-1])) >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    yield batch


class _Split:
    """Reader for the records that start within a byte range of a file. Records may extend past the range."""

    def __init__(self, file: str, source, start: int, stop: int):
        self.file = file
        self.source = source
        self.start = start
        self.stop = stop
        self.gzipped = source.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self.data = source.read_at(stop - start + READ_BYTES, start)
        # Any header that starts in the range must be fully buffered.
        while (
            not self.gzipped
            and self.data.rfind(WARC_MAGIC, 0, stop - start + len(WARC_MAGIC))
            > self.data.rfind(RECORD_END)
            and (chunk := source.read_at(len(self.data), start + len(self.data)))
        ):
            self.data += chunk

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate record offsets and where each one's chain exits the range, dropping broken chains."""
        magic = re.compile(re.escape(GZIP_MAGIC if self.gzipped else WARC_MAGIC))
        magic_offsets = (
            self.start + match.start() for match in magic.finditer(self.data)
        )
        links = [
            (offset, next_offset)
            for offset in magic_offsets
            if offset < self.stop and (next_offset := self._successor(offset))
        ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        tails = np.where(
            np.isin(successors, offsets),
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        for _ in range(len(offsets).bit_length()):
            tails = tails[tails]
        exits_range = successors[tails] >= self.stop
        return offsets[exits_range], successors[tails][exits_range]

    def records(self, strict: bool) -> Iterator[tuple]:
        """Yield parsed records from the start of the range, which must be a record boundary."""
        offset = self.start
        while offset < self.stop:
            next_offset, record = (
                self._member(offset)
                if self.gzipped
                else (self._successor(offset), None)
            )
            if not next_offset:
                if strict:
                    raise ValueError(
                        f"no WARC record at offset {offset} of {self.file}"
                    )
                return
            yield self.file, offset, *_parse_record(
                record or self._read(offset, next_offset - offset)
            )
            offset = next_offset

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length <= self.start + len(self.data):
            return self.data[offset - self.start : offset - self.start + length]
        return (
            self.source.read_at(length, offset) if offset < self.source.size() else b""
        )

    def _successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no well-formed record starts at `offset`."""
        if self.gzipped:
            return self._member(offset)[0]
        end = _find_block_end(self.data, offset - self.start)
        is_terminated = (
            end and self._read(self.start + end, len(RECORD_END)) == RECORD_END
        )
        return self.start + end + len(RECORD_END) if is_terminated else None

    def _member(self, offset: int) -> tuple[int | None, bytes | None]:
        """Return the end offset and content of the gzip member at `offset`, if it holds exactly one record."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        try:
            while not decompressor.eof and (chunk := self._read(offset, READ_BYTES)):
                parts.append(decompressor.decompress(chunk))
                offset += len(chunk)
        except zlib.error:
            return None, None
        record = b"".join(parts)
        if (
            decompressor.eof
            and (end := _find_block_end(record, 0))
            and record[end:] == RECORD_END
        ):
            return offset - len(decompressor.unused_data), record
        return None, None


def _find_block_end(data: bytes, start: int) -> int | None:
    header_match = HEADER_PATTERN.match(data, start)
    length_match = header_match and CONTENT_LENGTH_PATTERN.search(header_match[1])
    return header_match.end() + int(length_match[1]) if length_match else None


def _parse_record(record: bytes) -> tuple:
    header_match = HEADER_PATTERN.match(record)
    lines = re.sub(r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    headers = {
        name.lower(): value.strip(" \t")
        for name, value in (line.split(":", 1) for line in lines)
    }
    http_head = None
    payload = record[header_match.end() : -len(RECORD_END)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(RECORD_END)
    warc_fields = map(
        headers.get,
        ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"),
    )
    return *warc_fields, list(headers.items()), http_head, payload
