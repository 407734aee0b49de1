"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Items and queries are sparse integer vectors: an `id` and equal-length `terms` and `weights` arrays.
Weights may be negative. Items are hash-partitioned into shards and queries into blocks. Each task
indexes one shard, runs one block of queries against it, and emits only its top `k` per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SHARD_ITEMS = 16_384
BLOCK_QUERIES = 2_048
# Number of items to fully score per requested result to initialize the pruning threshold.
SEEDS_PER_RESULT = 16


def quantize(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize dense vectors for search: component `i` becomes term `i` with weight `floor(scale * x)`.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vectors_df = df.select(
        df[id_column].alias("id"),
        df[vector_column].cast("array<double>").alias("vector"),
    )
    finite_df = vectors_df.filter(
        "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    )
    return finite_df.selectExpr(
        "id",
        "transform(vector, (x, i) -> i) AS terms",
        f"transform(vector, x -> floor({scale} * x)) AS weights",
    )


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_items: int = SHARD_ITEMS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top `k` items per query as `(query_id, rank, item_id, score)`, breaking ties by lowest id.

    All items are candidates, including those that share no term with the query and score 0.
    `exclude_own` excludes the item with the same id as the query. Rows with a null in `id`, `terms`
    or `weights`, or with mismatched array lengths, are dropped. Weights of duplicate terms are
    summed. With duplicate ids, each query-item pair appears once, with its highest score. Empty input
    returns no rows, extra columns are ignored, and scores exceeding 64 bits raise an `OverflowError`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    items = _filter_valid_vectors(items)
    num_shards = max(1, math.ceil(items.count() / shard_items))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(shard) and len(block):
            index = Shard(shard)
            for query in block.to_pylist():
                excluded_id = query["id"] if exclude_own else None
                ids, scores = index.search(
                    query["terms"], query["weights"], k, excluded_id
                )
                results.append(np.stack([np.full(len(ids), query["id"]), ids, scores]))
        return pa.table(
            list(np.hstack(results)), names=["query_id", "item_id", "score"]
        )

    tiles = _group_by_tile(items, "shard", num_shards, "block", num_blocks).cogroup(
        _group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    candidates_df = tiles.applyInArrow(
        search_tile, "query_id long, item_id long, score long"
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id)"
    return candidates_df.selectExpr(
        "query_id", f"{rank_expr} AS rank", "item_id", "score"
    ).filter(f"rank <= {k}")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(id) AS id",
        *(f"CAST({c} AS array<bigint>) AS {c}" for c in ("terms", "weights")),
    )
    valid_condition = "size(terms) = size(weights) AND forall(concat(terms, weights), x -> x IS NOT NULL)"
    return typed_df.filter(f"id IS NOT NULL AND {valid_condition}")


def _group_by_tile(
    df: DataFrame,
    hash_axis: str,
    num_buckets: int,
    replica_axis: str,
    num_replicas: int,
):
    """Group rows by (shard, block) tile, hashing them along one axis and replicating them along the other."""
    tiled_df = df.distinct().selectExpr(
        "*",
        f"int(pmod(xxhash64(id), {num_buckets})) AS {hash_axis}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_axis}",
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce partitions by size.
    num_tasks = min(
        num_buckets * num_replicas, df.sparkSession.sparkContext.defaultParallelism * 16
    )
    return tiled_df.repartition(2 * num_tasks, "shard", "block").groupBy(
        "shard", "block"
    )


class Shard:
    """An inverted index storing each term's posting list, sorted by item id, and its min and max weights."""

    def __init__(self, items: pa.Table):
        items = items.sort_by("id")
        self.ids = items["id"].to_numpy()
        self.repeats = len(self.ids) - len(np.unique(self.ids))
        item_indices = np.repeat(
            np.arange(len(items)), pc.list_value_length(items["terms"]).to_numpy()
        )
        self.terms, term_indices = np.unique(
            pc.list_flatten(items["terms"]).to_numpy(), return_inverse=True
        )
        # Posting keys sort by term, then by item.
        self.keys, posting_indices = np.unique(
            term_indices * len(items) + item_indices, return_inverse=True
        )
        self.items = self.keys % len(items)
        self.weights = np.zeros(len(self.keys), np.int64)
        np.add.at(
            self.weights, posting_indices, pc.list_flatten(items["weights"]).to_numpy()
        )
        self.starts = np.searchsorted(
            self.keys, np.arange(len(self.terms) + 1) * len(items)
        )
        self.highest = np.maximum.reduceat(self.weights, self.starts[:-1])
        self.lowest = np.minimum.reduceat(self.weights, self.starts[:-1])
        self.magnitude = np.maximum(
            self.highest.astype(float), -self.lowest.astype(float)
        )

    def search(
        self, terms: list[int], weights: list[int], k: int, excluded_id: int | None
    ):
        """Return the ids and scores of the top `k` items."""
        term_indices, weights, bounds = self._by_rising_bound(
            np.array(terms, np.int64), np.array(weights, np.int64)
        )
        eligible = (
            np.arange(len(self.ids))
            if excluded_id is None
            else np.flatnonzero(self.ids != excluded_id)
        )
        num_results = k + self.repeats
        threshold = self._kth_score(
            term_indices,
            weights,
            eligible[: num_results * SEEDS_PER_RESULT],
            num_results,
        )

        # Terms whose bounds sum to less than the threshold are non-essential: alone, they cannot reach the top k.
        cumulative_bounds = np.concatenate([[0], np.cumsum(bounds)])
        num_nonessential = int(np.searchsorted(cumulative_bounds[1:], threshold))
        items = eligible
        scores = self._traverse(
            term_indices[num_nonessential:], weights[num_nonessential:]
        )[eligible]
        if len(items) > num_results:
            top_candidates = items[np.argpartition(scores, -num_results)[-num_results:]]
            threshold = max(
                threshold,
                self._kth_score(term_indices, weights, top_candidates, num_results),
            )

        for i in range(num_nonessential, -1, -1):
            competitive = np.flatnonzero(scores + cumulative_bounds[i] >= threshold)
            items = items[competitive]
            scores = scores[competitive]
            if i:
                scores += weights[i - 1] * self._probe(term_indices[i - 1], items)

        order = np.lexsort((items, -scores))
        top_indices = order[
            np.sort(np.unique(self.ids[items[order]], return_index=True)[1])[:k]
        ]
        return self.ids[items[top_indices]], scores[top_indices]

    def _by_rising_bound(self, terms: np.ndarray, weights: np.ndarray):
        """Return the query's term indices, weights and score upper bounds, sorted by ascending bound."""
        is_indexed = np.isin(terms, self.terms)
        term_indices = np.searchsorted(self.terms, terms[is_indexed])
        weights = weights[is_indexed]
        if np.abs(weights.astype(float)) @ self.magnitude[term_indices] >= 2.0**63:
            raise OverflowError("scores do not fit in 64 bits; scale the weights down")
        bounds = np.maximum(
            np.maximum(
                weights * self.highest[term_indices],
                weights * self.lowest[term_indices],
            ),
            0,
        )
        order = np.argsort(bounds)
        return term_indices[order], weights[order], bounds[order]

    def _kth_score(
        self, term_indices: np.ndarray, weights: np.ndarray, items: np.ndarray, k: int
    ) -> int:
        """Return the k-th highest full score among `items`, a lower bound on the shard's k-th highest."""
        if len(items) < k or not len(term_indices):
            return np.iinfo(np.int64).min
        return np.sort(
            weights @ self._weights_at(term_indices[:, None] * len(self.ids) + items)
        )[-k]

    def _traverse(self, term_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(self.ids), np.int64)
        for start, stop, weight in zip(
            self.starts[term_indices],
            self.starts[term_indices + 1],
            weights,
            strict=True,
        ):
            item_indices = (
                slice(None) if stop - start == len(scores) else self.items[start:stop]
            )
            scores[item_indices] += weight * self.weights[start:stop]
        return scores

    def _probe(self, term: int, items: np.ndarray) -> np.ndarray:
        if self.starts[term + 1] - self.starts[term] == len(self.ids):
            return self.weights[self.starts[term] + items]
        return self._weights_at(term * len(self.ids) + items)

    def _weights_at(self, keys: np.ndarray) -> np.ndarray:
        positions = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[positions] == keys, self.weights[positions], 0)
