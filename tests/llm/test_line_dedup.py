from collections import Counter

import numpy as np
import pytest

from almoner.llm.cuckoo import CuckooFilter, ShardedFilter
from almoner.llm.line_dedup import LineIndex, remove_frequent_lines
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows, indexed_rows, min_documents):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    doc_line_pairs = {
        (i, normalize(line))
        for i, text in indexed_rows
        if i is not None
        for line in (text or "").split("\n")
    }
    doc_counts = Counter(line for _, line in doc_line_pairs if line)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_removes_only_frequent_lines(spark, either_plan):
    texts = [
        f"{generate_text(i, 9)}\n Accept COOKIES\r\n\n{'twice' if i < 2 else i}\naccept cookies"
        for i in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "accept cookies",
        "own\nown\nown\nown",
        "É",
        "é",
        "é",
        "thrice",
        "thrice\n",
        "THRICE",
    ]
    texts += ["\n".join(f"{n}x\naccept cookies" for n in range(20_000))]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "other\naccept cookies"),
        (None, "twice\naccept cookies"),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_frequent_lines(docs_df, min_documents=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    assert to_sorted_tuples(
        cleaned_df.select(*RESULT_COLUMNS).collect()
    ) == to_sorted_tuples(brute_force_line_dedup(rows, rows, 3))


def test_saved_index_supports_insert_and_delete(spark, tmp_path):
    old_rows = [(1, "menu\nfooter\na"), (2, "menu\nb")]
    # These documents add enough frequent lines to overflow the cuckoo filters.
    new_rows = [
        (i, "footer\n" + "\n".join(f"line {n}" for n in range(300))) for i in (3, 4)
    ]
    docs_df = documents(spark, old_rows + new_rows)

    def assert_matches_brute_force(index, indexed_rows, **clean_kwargs):
        expected = brute_force_line_dedup(old_rows + new_rows, indexed_rows, 2)
        assert to_sorted_tuples(
            index.clean(docs_df, **clean_kwargs).select(*RESULT_COLUMNS).collect()
        ) == to_sorted_tuples(expected)

    initial_index = LineIndex.empty(spark, min_documents=2, shards=2).insert(
        documents(spark, old_rows)
    )
    initial_index.insert(docs_df).save(str(tmp_path / "index"))
    loaded_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert_matches_brute_force(loaded_index, old_rows + new_rows)
    assert_matches_brute_force(loaded_index, old_rows + new_rows, broadcast_bytes=0)
    index_after_delete = loaded_index.delete(
        documents(spark, [*new_rows, *new_rows, (99, None), (None, None)])
    )
    assert_matches_brute_force(index_after_delete, old_rows)
    assert to_sorted_tuples(
        index_after_delete.document_counts().collect()
    ) == to_sorted_tuples(initial_index.document_counts().collect())
    assert (
        sum(
            np.count_nonzero(CuckooFilter(row["filter"]).table)
            for row in index_after_delete.filters.collect()
        )
        == 1
    )
    assert_matches_brute_force(
        index_after_delete.insert(documents(spark, new_rows[:1])),
        old_rows + new_rows[:1],
    )


def test_empty_input(spark):
    assert remove_frequent_lines(documents(spark, [])).isEmpty()


def test_cuckoo_filter_has_no_false_negatives_and_supports_delete():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 110_000)
    present_keys = keys[:5_000]
    deleted_keys = keys[5_000:7_500]
    unseen_keys = keys[10_000:]
    cuckoo = CuckooFilter(bytes(2 * 8_192))
    assert all(map(cuckoo.insert, keys[:7_500].tolist()))
    for key in deleted_keys.tolist():
        cuckoo.delete(key)
    might_contain = ShardedFilter({0: cuckoo.to_bytes()}, 1).may_hold
    assert might_contain(present_keys).all()
    assert might_contain(deleted_keys).mean() < 0.002
    assert might_contain(unseen_keys).mean() < 0.0005
    with pytest.raises(KeyError):
        CuckooFilter.holding([]).delete(5)
