import random
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.top_k import Shard, quantize, top_k
from almoner.operators.frames import create_small_frame
from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"
POSTINGS = st.lists(st.tuples(st.integers(0, 6), st.integers(-4, 9)), max_size=7)


def brute_force_top_k(query, items, k, excluded=None):
    """Score every item and return the top `k` `(id, score)` pairs."""
    best_scores = {}
    for item_id, terms, weights in items:
        score = sum(
            a * b for s, a in zip(*query) for t, b in zip(terms, weights) if s == t
        )
        best_scores[item_id] = max(score, best_scores.get(item_id, score))
    best_scores.pop(excluded, None)
    return sorted(best_scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def make_shard(items):
    schema = pa.schema(
        {
            "id": pa.int64(),
            "terms": pa.list_(pa.int64()),
            "weights": pa.list_(pa.int64()),
        }
    )
    return Shard(pa.table(list(zip(*items)), schema=schema))


def to_sparse_vector(postings):
    return [term for term, _ in postings], [weight for _, weight in postings]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), POSTINGS), min_size=1, max_size=50),
    POSTINGS,
    st.integers(1, 4),
)
def test_pruned_shard_search_matches_brute_force(rows, query, k):
    items = [(item_id, *to_sparse_vector(postings)) for item_id, postings in rows]
    ids, scores = make_shard(items).search(*to_sparse_vector(query), k, 3)
    assert list(zip(ids, scores)) == brute_force_top_k(
        to_sparse_vector(query), items, k, excluded=3
    )


def test_frequent_low_weight_term_is_probed_not_traversed():
    shard = make_shard(
        [(i, [0, 1], [1, 100 + i]) if i < 5 else (i, [0], [1]) for i in range(1000)]
    )
    with (
        mock.patch.object(shard, "_traverse", wraps=shard._traverse) as traverse_spy,
        mock.patch.object(shard, "_probe", wraps=shard._probe) as probe_spy,
    ):
        assert shard.search([0, 1], [1, 1], 2, None)[0].tolist() == [4, 3]
    assert traverse_spy.call_args.args[0].tolist() == [1]
    assert len(probe_spy.call_args.args[1]) == 2


def test_top_k_across_shards_and_query_blocks_matches_brute_force(spark):
    rng = random.Random(1)
    items = [
        (i, rng.sample(range(12), 5), [rng.randint(-9, 9) for _ in range(5)])
        for i in range(200)
    ]
    items += [(i, *items[0][1:]) for i in range(200, 300)] + [items[7], (300, [], [])]
    invalid_items = [
        (None, [1], [99]),
        (400, None, None),
        (401, [1, None], [99, 99]),
        (402, [1, 2], [99]),
    ]
    items_df = with_conflicting_columns(
        create_small_frame(spark, items + invalid_items, SPARSE_VECTOR_SCHEMA)
    )
    result_df = top_k(
        items_df.filter("id % 20 = 0"),
        items_df,
        5,
        exclude_own=True,
        shard_items=64,
        block_queries=6,
    )
    expected = [
        (query_id, rank, *pair)
        for query_id, *query in items
        if query_id % 20 == 0
        for rank, pair in enumerate(brute_force_top_k(query, items, 5, query_id), 1)
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_fewer_than_k_items_or_empty_input(spark):
    items_df = create_small_frame(
        spark, [(1, [0], [2]), (2, [0], [-3])], SPARSE_VECTOR_SCHEMA
    )
    assert to_sorted_tuples(
        top_k(items_df, items_df, 5, exclude_own=True).collect()
    ) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert top_k(items_df, items_df.limit(0), 5).isEmpty()
    assert top_k(items_df.limit(0), items_df, 5).isEmpty()


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [[0.5, -0.001], None, [None, 1.0], [float("nan")], [float("-inf")], []]
    vectors_df = create_small_frame(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    assert to_sorted_tuples(quantize(vectors_df, "vec_id", "embedding").collect()) == [
        (0, [0, 1], [128, -1]),
        (5, [], []),
    ]


def test_search_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        make_shard([(1, [0], [2**40])]).search([0], [2**40], 1, None)
