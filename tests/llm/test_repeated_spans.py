import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.queries import read_table, repeated_span_removal
from almoner.llm.repeated_spans import remove_repeated_spans
from almoner.llm.run_index import RunIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
)

SHORT_BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes)


def brute_force_span_dedup(rows, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + width] for _, data in encoded for i in range(len(data) - width + 1)
    )
    for doc_id, data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), boundaries[::2], boundaries[1::2], np.frombuffer(
            data, np.uint8
        )[~removal_mask].tobytes()


def run_spark_span_dedup(spark, rows, *args):
    result_df = remove_repeated_spans(documents(spark, rows), *args)
    return to_sorted_tuples(
        result_df.select(
            "doc_id", "n_bytes", "spans.start", "spans.stop", "kept"
        ).collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(SHORT_BYTE_STRINGS, st.integers(1, 3)), min_size=1, max_size=5),
    st.booleans(),
)
def test_matching_statistics_give_longest_repeat_at_each_position(
    entries, duplicate_entries
):
    texts, copy_counts = zip(*entries * (1 + duplicate_entries))
    corpus = [text for text, count in zip(texts, copy_counts) for _ in range(count)]
    counts = Counter(
        text[i:j]
        for text in corpus
        for i in range(len(text))
        for j in range(i + 1, len(text) + 1)
    )
    expected = [
        max(
            (j - i for j in range(i + 1, len(text) + 1) if counts[text[i:j]] > 1),
            default=0,
        )
        for text in texts
        for i in range(len(text) + 1)
    ]
    assert RunIndex(texts, copy_counts).matching_statistics().tolist() == expected


def test_duplicate_texts_do_not_increase_run_count():
    text = generate_text("runs", 200).encode()
    assert len(RunIndex([text] * 50, [3] * 50).first_rows) == len(
        RunIndex([text], [1]).first_rows
    )


def test_span_removal_matches_brute_force(spark, either_plan):
    passage = generate_text("passage", 90)
    phrase = generate_text("phrase", 35)[:170]
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(i, 50)}{passage[i % 5 :]}{generate_text(-i, i)}"
            for i in range(30)
        ),
        *(
            f"{generate_text(('a', i % 23), 20)}{phrase}{generate_text(('b', i // 2), 20)}"
            for i in range(30)
        ),
        *(
            f"{delimiter}{generate_text(size, 60)[:size]}{delimiter}"
            for size in (199, 200, 201)
            for delimiter in "<>"
        ),
        *[generate_text("copy", 80)] * 20,
        *(letter * size for letter, size in (("x", 200), ("y", 201), ("é", 400))),
        # A match that crosses a document boundary does not count as a repeat.
        *(
            generate_text("whole", 60)[start:stop]
            for start, stop in ((0, 250), (0, 125), (125, 250))
        ),
        long_text,
        long_text[65_400:65_900] + "|" + long_text[-200:],
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, generate_text("alone", 90)),
        (7, generate_text("other", 90)),
    ]
    rows += [(500, generate_text("twice", 90))] * 2
    segments_per_anchor = 3 if either_plan == "broadcast" else 1_000
    assert run_spark_span_dedup(
        spark, rows, 200, segments_per_anchor
    ) == to_sorted_tuples(brute_force_span_dedup(rows, 200))


@pytest.mark.parametrize("width", [1, 14])
def test_handles_anchor_ties_and_skew_with_two_letter_alphabet(spark, width):
    rng = random.Random(width)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(100)
    ] + [(100, "c")]
    assert run_spark_span_dedup(spark, rows, width, 20) == to_sorted_tuples(
        brute_force_span_dedup(rows, width)
    )


def test_job_report_matches_brute_force(spark, tiny):
    rows = read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    assert to_sorted_tuples(
        repeated_span_removal(spark, tiny).collect()
    ) == to_sorted_tuples(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(starts),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, retained_bytes in brute_force_span_dedup(rows, 200)
    )


def test_empty_input(spark):
    assert run_spark_span_dedup(spark, []) == []
