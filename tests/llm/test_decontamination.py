import random
import re

import pytest

from almoner.llm.decontamination import (
    BLOCK_WORDS,
    detect_contamination,
    decontaminate,
    find_shared_spans,
)
from almoner.operators.frames import create_small_frame
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    words,
)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_contamination(rows, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize_words(text)
        for i in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(tuple(tokens[i : i + window]), set()).add(
                item_id
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for i in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[i : i + size])) in item_ids_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_frame(spark, items, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def planted():
    """Build documents and benchmark items with overlaps near the window size and at each offset around a block boundary."""
    question = words("question", 40)
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (2, " ".join(question[5:20])),
        (None, generate_text("free", 12)),
    ]
    items += [
        (10 + n, generate_text(("short", n), n) + "x") for n in range(1, 10)
    ] + list(enumerate(EDGE_CASE_TEXTS, 30))
    texts = [
        f"{generate_text(n, 7)}, {'; '.join(question[n : 2 * n]).upper()}. {generate_text(-n, 7)}"
        for n in range(7, 14)
    ]
    texts += [
        f"{generate_text('before', BLOCK_WORDS + n)} {' '.join(question[n + 12 :][:10])}"
        for n in range(-12, 3)
    ]
    texts += [
        f"{generate_text(n, n % 3)} {text}" for n, (_, text) in enumerate(items)
    ] + [text for _, text in items]
    texts += [
        generate_text(("short", 9), 8),
        f"{generate_text('long', 60_000)} {items[0][1]}",
        "éé É é İ Σ. 😀\x00x",
    ]
    return [
        *enumerate(texts),
        (None, items[0][1]),
        (None, "clean"),
        (5, texts[5]),
        (5, "clean"),
    ], items


def test_detects_injected_passages_exactly(spark, planted):
    rows, items = planted
    result_df = detect_contamination(documents(spark, rows), benchmark(spark, items))
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_contamination(rows, items)
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("window", [1, 4, 10])
def test_matches_brute_force_with_tied_hashes(spark, window):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(150)
    ] + [(200, "a " * 1200)]
    items = [
        (i, " ".join(rng.choices("ab", k=rng.randint(7, 18)))) for i in range(8)
    ] + [(9, "a " * 15)]
    result_df = detect_contamination(
        documents(spark, rows), benchmark(spark, items), window
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_contamination(rows, items, window)
    )


def test_shared_spans_match_with_and_without_broadcast(spark, planted, either_plan):
    tables = documents(spark, planted[0]), benchmark(spark, planted[1])
    assert set(find_shared_spans(*tables, broadcast_bytes=0).collect()) == set(
        find_shared_spans(*tables).collect()
    )


def test_drops_only_contaminated_rows(spark, planted):
    rows, items = planted
    docs = documents(spark, rows)
    result_df = decontaminate(docs, benchmark(spark, items))
    expected_rows = [
        row
        for row, contamination in zip(rows, brute_force_contamination(rows, items))
        if not contamination[-1]
    ]
    assert result_df.columns == docs.columns
    assert to_sorted_tuples(
        result_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected_rows)


def test_handles_empty_tables(spark):
    assert detect_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    unmatched_df = detect_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    )
    assert unmatched_df.collect() == [(1, 1, 0, [], False)]
