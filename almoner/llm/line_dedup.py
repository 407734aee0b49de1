"""Remove lines shared by many documents, using an index that supports incremental inserts and deletes.

A line's key is the line with ASCII whitespace trimmed and A-Z lower-cased, stored as a 128-bit
hash in two columns. Blank lines have no key and are never removed.

The index tracks the exact document frequency of each key. Keys at or above the threshold are
*frequent* and are stored in sharded cuckoo filters. Cleaning probes the filters and checks only
their hits against the exact table. Cuckoo filters support deletion, so after documents are
deleted the index behaves as if they had never been inserted.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from almoner.llm.batches import Batches, map_batches, rebatch_by_bytes
from almoner.llm.cuckoo import CuckooFilter, ShardedFilter
from almoner.llm.staging import stage
from almoner.operators.frames import (
    fits_broadcast,
    create_small_frame,
    summarize,
    union_all,
)
from almoner.operators.salting import join_lookup
from almoner.settings import shuffle_partitions
from almoner.sources.folders import FileSystem, join_path

MIN_DOCUMENTS = 10
BROADCAST_BYTES = 256 << 20
SPLIT_BYTES = 8 << 20
KEY_COLUMNS = ("key", "key_rest")
TABLE_SCHEMAS = {
    "references": "doc_id long, key long, key_rest long",
    "counts": "key long, key_rest long, documents long",
    "frequent": "key long, key_rest long",
    "filters": "shard int, filter binary",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable index snapshot. Inserts and deletes return a new snapshot and leave this one usable.

    `references` maps documents to their keys. `counts` is a log of signed deltas, so an update
    appends to it and shuffles only the affected keys; `save` compacts it.
    """

    min_documents: int
    shards: int
    references: DataFrame
    counts: DataFrame
    frequent: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = MIN_DOCUMENTS,
        shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index, by default with one shard per shuffle partition."""
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = {
            name: create_small_frame(spark, [], schema)
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(min_documents, shards or shuffle_partitions(spark), **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        tables = {
            name: spark.read.schema(schema).parquet(join_path(path, name))
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(
            **FileSystem(spark).read_json(join_path(path, "index.json")), **tables
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write cannot be loaded."""
        compacted = replace(self, counts=self.document_counts())
        for name in TABLE_SCHEMAS:
            getattr(compacted, name).write.parquet(join_path(path, name))
        settings = {"min_documents": self.min_documents, "shards": self.shards}
        FileSystem(self.counts.sparkSession).write_json(
            join_path(path, "index.json"), settings
        )

    def document_counts(self) -> DataFrame:
        """Return the number of `documents` that contain each key."""
        return summarize(
            self.counts, KEY_COLUMNS, {"documents": "sum(documents)"}
        ).filter("documents > 0")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Index the lines of `(doc_id, text)` rows.

        Rows with the same id count as one document, even across calls, so inserts are
        idempotent. Rows with a null id are skipped.
        """
        lines = (
            _extract_line_keys(docs)
            .filter("doc_id IS NOT NULL")
            .select("doc_id", *KEY_COLUMNS)
        )
        added = stage(
            lines.distinct().join(self.references, ["doc_id", *KEY_COLUMNS], "anti")
        )
        return self._changed_by(added, +1, self.references.unionByName(added))

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove the documents in column `doc_id` from the index. Unknown, null and duplicate ids are harmless."""
        deleted_ids = stage(doc_ids.selectExpr("bigint(doc_id) AS doc_id").distinct())
        removed, remaining = (
            join_lookup(self.references, deleted_ids, ["doc_id"], how, "key")
            for how in ("semi", "anti")
        )
        return self._changed_by(removed, -1, remaining)

    def clean(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return every row of `docs` with frequent lines removed from `text`, adding `n_lines` and `n_dropped`.

        Lines are split on `\\n`. A null or empty text counts as one blank line and is unchanged; a
        text that loses every line becomes empty. Rows with a null or duplicate id are cleaned like
        any other, empty input returns no rows, and other columns pass through unless their names
        collide with the two new ones. The filters are broadcast if their total size is at most
        `broadcast_bytes`; otherwise the line keys are shuffled by shard.
        """
        filter_bytes = self.filters.selectExpr(
            "coalesce(sum(length(filter)), 0)"
        ).first()[0]
        candidates = stage(
            self._probe_in_place(docs)
            if filter_bytes <= broadcast_bytes
            else self._probe_by_shard(docs)
        )
        confirmed = join_lookup(
            candidates, self.frequent, KEY_COLUMNS, "semi", "hash(doc_id, line)"
        )
        join_keys = ["id_hash", "text_hash"]
        confirmed = confirmed.selectExpr(
            "xxhash64(doc_id) AS id_hash", "text_hash", "line"
        )
        dropped_lines = summarize(
            confirmed, join_keys, {"dropped": "collect_set(line)"}
        )
        rows = docs.selectExpr(
            "xxhash64(bigint(doc_id)) AS id_hash",
            "xxhash64(string(text)) AS text_hash",
            "struct(*) AS row",
        )
        joined = rows.join(
            broadcast(dropped_lines) if fits_broadcast(candidates) else dropped_lines,
            join_keys,
            "left",
        )
        with_lines = joined.selectExpr(
            "row", "dropped", r"split(coalesce(string(row.text), ''), '\n') AS lines"
        )
        cleaned_text_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\n')"
        cleaned_row = (
            col("row")
            .withField(
                "text", expr(f"IF(dropped IS NULL, row.text, {cleaned_text_expr})")
            )
            .withField("n_lines", expr("bigint(size(lines))"))
            .withField("n_dropped", expr("coalesce(array_size(dropped), 0L)"))
        )
        return with_lines.select(cleaned_row.alias("row")).select("row.*")

    def _probe_in_place(self, docs: DataFrame) -> DataFrame:
        stored = {shard: bytes(data) for shard, data in self.filters.collect()}
        broadcast_filters = self.filters.sparkSession.sparkContext.broadcast(stored)
        shards = self.shards
        return _extract_line_keys(
            docs, lambda: ShardedFilter(broadcast_filters.value, shards)
        )

    def _probe_by_shard(self, docs: DataFrame) -> DataFrame:
        lines = stage(_extract_line_keys(docs))
        keys = (
            lines.select("key")
            .distinct()
            .selectExpr(self._shard, "key")
            .groupBy("shard")
        )
        hits = stage(
            self.filters.groupBy("shard")
            .cogroup(keys)
            .applyInArrow(_probe_filter, "key long")
        )
        return join_lookup(lines, hits, ["key"], "semi", "hash(doc_id, line)")

    @property
    def _shard(self) -> str:
        return f"int(pmod(key, {self.shards})) AS shard"

    def _changed_by(
        self, changed_references: DataFrame, sign: int, references: DataFrame
    ) -> "LineIndex":
        deltas = stage(
            summarize(
                changed_references, KEY_COLUMNS, {"documents": f"{sign} * count(1)"}
            )
        )
        previous_counts = join_lookup(
            self.counts, deltas.select(*KEY_COLUMNS), KEY_COLUMNS, "semi", "documents"
        )
        totals = summarize(
            union_all(
                [
                    previous_counts.selectExpr(
                        *KEY_COLUMNS, "documents", "documents AS before"
                    ),
                    deltas,
                ]
            ),
            KEY_COLUMNS,
            {
                "was_frequent": f"coalesce(sum(before), 0) >= {self.min_documents}",
                "is_frequent": f"sum(documents) >= {self.min_documents}",
            },
        )
        transitions = stage(
            totals.filter("was_frequent != is_frequent").select(
                *KEY_COLUMNS, "is_frequent"
            )
        )
        still_frequent = self.frequent.join(transitions, list(KEY_COLUMNS), "anti")
        frequent = stage(
            still_frequent.unionByName(
                transitions.filter("is_frequent").select(*KEY_COLUMNS)
            )
        )
        return replace(
            self,
            references=references,
            counts=self.counts.unionByName(deltas),
            frequent=frequent,
            filters=self._updated_filters(transitions, frequent),
        )

    def _updated_filters(
        self, transitions: DataFrame, frequent: DataFrame
    ) -> DataFrame:
        """Insert and delete the keys that crossed the threshold. Full filters are rebuilt from the exact table."""
        changes = transitions.selectExpr(self._shard, "key", "is_frequent").groupBy(
            "shard"
        )
        updated = stage(
            self.filters.groupBy("shard")
            .cogroup(changes)
            .applyInArrow(_update_filter, TABLE_SCHEMAS["filters"])
        )
        full_shards = updated.filter("filter IS NULL").select("shard")
        keys = frequent.selectExpr(self._shard, "key").join(
            broadcast(full_shards), "shard", "semi"
        )
        rebuilt = keys.groupBy("shard").applyInArrow(
            _build_filter, TABLE_SCHEMAS["filters"]
        )
        return (
            updated
            if full_shards.isEmpty()
            else stage(updated.filter("filter IS NOT NULL").union(rebuilt))
        )


def remove_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Index a corpus and remove every line whose key appears in at least `min_documents` documents.

    See `LineIndex.insert` and `LineIndex.clean` for how nulls, duplicates and other columns are handled.
    """
    return LineIndex.empty(docs.sparkSession, min_documents).insert(docs).clean(docs)


def _extract_line_keys(
    docs: DataFrame, load_filters: Callable[[], ShardedFilter] | None = None
) -> DataFrame:
    """Return the line number and key of each non-blank line. With `load_filters`, return only filter hits."""

    def hash_lines(batches: Batches):
        filters = load_filters and load_filters()
        for batch in rebatch_by_bytes(batches, "data", SPLIT_BYTES):
            positions, digests = [], []
            for row, data in enumerate(batch["data"].to_pylist()):
                for line_number, line in enumerate(data.lower().split(b"\n")):
                    if key := line.strip():
                        positions.append((row, line_number))
                        digests.append(xxhash.xxh3_128_digest(key))
            keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            selection = filters.may_hold(keys[:, 0]) if filters else slice(None)
            rows, line_numbers = (
                np.array(positions, np.int32).reshape(-1, 2)[selection].T
            )
            yield batch["doc_id"].take(rows), batch["text_hash"].take(
                rows
            ), line_numbers, *keys[selection].T

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text").filter(
        "text IS NOT NULL"
    )
    texts = texts.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "binary(text) AS data"
    )
    return map_batches(
        texts,
        hash_lines,
        "doc_id long, text_hash long, line int, key long, key_rest long",
    )


def _probe_filter(stored: pa.Table, keys: pa.Table) -> pa.Table:
    shard_filter = ShardedFilter(dict(enumerate(stored["filter"].to_pylist())), 1)
    return keys.select(["key"]).filter(shard_filter.may_hold(keys["key"].to_numpy()))


def _update_filter(
    shard: tuple[pa.Scalar], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    keys = changes["key"].to_numpy()
    is_frequent = changes["is_frequent"].to_numpy().astype(bool)
    keys_to_insert = keys[is_frequent].tolist()
    keys_to_delete = keys[~is_frequent].tolist()
    if not len(stored):
        return _serialize_filter(shard, CuckooFilter.holding(keys_to_insert))
    cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
    for key in keys_to_delete:
        cuckoo_filter.delete(key)
    return _serialize_filter(
        shard, cuckoo_filter if all(map(cuckoo_filter.insert, keys_to_insert)) else None
    )


def _build_filter(shard: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
    return _serialize_filter(shard, CuckooFilter.holding(keys["key"].to_pylist()))


def _serialize_filter(
    shard: tuple[pa.Scalar], cuckoo_filter: CuckooFilter | None
) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array(shard),
            "filter": pa.array(
                [cuckoo_filter and cuckoo_filter.to_bytes()], pa.binary()
            ),
        }
    )
