import random
import re
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import minhash
from almoner.llm.components import connected_components
from almoner.llm.crowds import possible_partners
from almoner.llm.minhash import SimilarityConfig
from almoner.llm.near_duplicates import (
    _LshSearch,
    drop_near_duplicates,
    near_duplicates,
)
from almoner.operators.frames import create_small_frame
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    words,
)


def shingles(text, width=5):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def find_connected_components(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def brute_force_near_duplicates(rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    eligible_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    pairs = combinations(eligible_docs, 2)
    find_root = find_connected_components(
        (i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)
    )
    return to_sorted_tuples(
        (doc_id, len(shingle_set), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


def apply_random_edits(base_words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for word in words(("edit", seed), num_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


def test_clusters_match_brute_force(spark, either_plan, monkeypatch):
    if either_plan == "broadcast":
        monkeypatch.setattr("almoner.llm.near_duplicates.SEATS_PER_MEMBER", 0)
    tight_base = words("tight", 200)
    loose_base = words("loose", 120)
    sliding_base = words("drift", 300)
    boundary_base = words("edge", 104)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text("copy", 50)] * 30,
        generate_text("copy", 50).upper().replace(" ", "\t "),
        *(apply_random_edits(tight_base, seed, 1) for seed in range(40)),
        *(apply_random_edits(loose_base, seed, 1 + seed % 4) for seed in range(50)),
        *(" ".join(sliding_base[start : start + 100]) for start in range(0, 200, 8)),
        # Jaccard similarity to the full text: exactly at the threshold, then just below it.
        *(
            " ".join(part)
            for part in (boundary_base, boundary_base[:84], boundary_base[21:])
        ),
        *(generate_text(seed, 60) for seed in range(20)),
        generate_text("long", 30_000),
        apply_random_edits(words("long", 30_000), 1, 200),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, generate_text("copy", 50)),
        (900, generate_text(1, 60)),
        (900, generate_text(1, 60)),
        (900, generate_text(2, 60)),
    ]
    result_df = near_duplicates(
        documents(spark, rows), block_weight=8 if either_plan == "broadcast" else 256
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force_near_duplicates(rows)


def make_text_with_shared_passage(seed, num_extra_words):
    """Return a shared 76-shingle passage followed by extra words that each add one shingle."""
    return f"{generate_text('passage', 80)} {generate_text(seed, num_extra_words)}"


def test_pruning_hot_buckets_with_shared_passage_preserves_matches(spark):
    base_texts = [make_text_with_shared_passage(seed, 20) for seed in range(200)]
    near_duplicate_texts = [
        make_text_with_shared_passage(seed, 19) for seed in range(20)
    ]
    passage_only_matches = [
        make_text_with_shared_passage(("short", seed), 9) for seed in range(4)
    ]
    rows = list(enumerate([*passage_only_matches, *base_texts, *near_duplicate_texts]))
    original_around_pivots = _LshSearch._around_pivots
    candidate_dfs = []

    def capture_candidates(*args):
        candidate_dfs.append(possible_partners(*args))
        return candidate_dfs[-1]

    # With pivots disabled, pairs that match on the passage alone can only be found in the hot buckets.
    no_pivots_patch = mock.patch.object(
        _LshSearch,
        "_around_pivots",
        lambda _, members: original_around_pivots(members).filter("false"),
    )
    with no_pivots_patch, mock.patch(
        "almoner.llm.near_duplicates.possible_partners", capture_candidates
    ):
        result_df = near_duplicates(documents(spark, rows), block_weight=1)
    assert to_sorted_tuples(result_df.collect()) == brute_force_near_duplicates(rows)
    assert {row.doc_id for row in candidate_dfs[0].collect()} == {0, 1, 2, 3}


def test_shingle_count_filter_prunes_only_documents_that_cannot_reach_threshold(
    spark, either_plan
):
    # Doc 0 is the passage alone; 1 just meets the threshold against it and 2 just misses. 3 and 4 match but already share a component.
    extra_word_counts = [0, 19, 20, 40, 40]
    components = [0, 1, 2, 3, 3]
    rows = [
        (doc_id, component, make_text_with_shared_passage(component, num_extra))
        for doc_id, (component, num_extra) in enumerate(
            zip(components, extra_word_counts)
        )
    ]
    texts_df = create_small_frame(
        spark, rows + rows, "doc_id long, component long, text string"
    )
    buckets = [
        *((1, doc_id) for doc_id in range(5)),
        *((2, doc_id) for doc_id in range(1, 5)),
    ]
    candidates_df = possible_partners(
        create_small_frame(spark, buckets, "bucket long, doc_id long"),
        texts_df,
        SimilarityConfig(),
    )
    assert to_sorted_tuples(candidates_df.collect()) == [(1, 0), (1, 1)]


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [(3, "a b"), (2, "A  b"), (2, "A  b"), (None, "a b"), (4, None), (5, None)]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(rows[2:])


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("shared", "least", "most"), [(160, 1.0, 1.0), (100, 0.0, 0.01)]
)
def test_bayesian_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    config = SimilarityConfig(shingle_words=1)
    num_unshared = (200 - shared) // 2
    unions = [[f"{pair}-{i}" for i in range(200)] for pair in range(1000)]
    texts = pa.array(
        " ".join(part)
        for union in unions
        for part in (union[num_unshared:], union[:-num_unshared])
    )
    signatures = minhash.signatures(minhash.hash_shingles(texts, 1), config)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    expected = shared / 200 + (1 - shared / 200) / 256
    assert match_rates.mean() == pytest.approx(expected, abs=0.005)
    assert match_rates.std() == pytest.approx(
        np.sqrt(expected * (1 - expected) / config.signature_rows), rel=0.1
    )
    retained_pairs = minhash.prune_candidate_pairs(
        signatures, np.arange(2000).reshape(-1, 2), config.required_matches()
    )
    assert least <= len(retained_pairs) / 1000 <= most


def test_higher_miss_probability_prunes_more_aggressively():
    conservative, aggressive = (
        dict(SimilarityConfig(miss_probability=probability).required_matches())
        for probability in (1e-9, 0.05)
    )
    assert all(
        conservative[num_rows] < aggressive[num_rows] < 0.8 * num_rows
        for num_rows in conservative
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    find_root = find_connected_components(edges)
    expected = {
        (node, find_root(node))
        for edge in edges
        for node in edge
        if find_root(node) != node
    }
    assert to_sorted_tuples(
        connected_components(
            create_small_frame(spark, edges, "a long, b long")
        ).collect()
    ) == to_sorted_tuples(expected)
