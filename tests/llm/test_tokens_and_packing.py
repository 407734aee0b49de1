import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from almoner.llm import tokens
from almoner.llm.packing import Chunk, pack_best_fit, pack_sequences
from almoner.llm.queries import packed_pieces, read_table, tokens_by_context_limit
from almoner.llm.token_lengths import context_limits, length_histogram, length_quantiles
from almoner.llm.tokens import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\x85 ~.,!'sJÉßİΣ7̌́😀",
    "don't",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
    "née",
]


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_tokenizer(tokenizer, texts):
    encoded = tokens._WordEncoder(tokenizer).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_batch_encoding_matches_reference_tokenizer(
    tokenizer_folder, monkeypatch, name, wordwise
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "ENCODED_BYTES", 300)
    path = str(tokenizer_folder / name)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(i % 7, 40).title() for i in range(30))]
    encoded = Vocabulary.from_file(path).encode(
        iter([pa.record_batch({"text": texts})])
    )
    reference_tokenizer = Tokenizer.from_file(path)
    assert tokens._is_wordwise(reference_tokenizer) == wordwise
    assert [row for _, ids in encoded for row in ids.to_pylist()] == [
        encode_token_ids(reference_tokenizer, text) for text in texts
    ]


def test_best_fit_selects_tightest_window_and_closes_fullest():
    chunks = [
        Chunk(i, 0, size, np.zeros(size))
        for i, size in enumerate([5, 7, 2, 6, 4, 10, 5, 3])
    ]
    windows = [
        ([len(chunk.ids) for chunk in window_chunks], is_closed)
        for window_chunks, is_closed in pack_best_fit(chunks, 10, open_windows=2)
    ]
    assert windows == [
        ([7, 2], True),
        ([6, 4], True),
        ([10], True),
        ([5, 5], True),
        ([3], False),
    ]


def test_packed_sequences_contain_each_token_exactly_once(spark, vocabulary, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 5_000),
        *(generate_text(i, i % 23) for i in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20])]
    sequences = pack_sequences(
        documents(spark, rows), vocabulary, 2, capacity=64, open_windows=4
    ).collect()
    chunk_counts = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            chunk_counts[
                chunk.doc_id,
                chunk.start,
                chunk.doc_tokens,
                *ids[offset : offset + chunk.length],
            ] += 1
            offset += chunk.length
        assert offset == len(ids) == sequence.length <= 64
        assert sequence.padding == (0 if offset.bit_count() == 1 else 64 - offset)
    tokenized_docs = [
        (doc_id, [*encode_token_ids(tokenizer, text), 2]) for doc_id, text in rows
    ]
    assert chunk_counts == Counter(
        (i, start, len(ids), *ids[start : start + 64])
        for i, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packing_job_has_high_utilization_and_valid_checksums(spark, small, tokenizer):
    chunks = packed_pieces(spark, small).collect()
    token_ids_by_doc = {
        row.doc_id: [*encode_token_ids(tokenizer, row.text), 2]
        for row in read_table(spark, small, "documents").collect()
    }
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
            )
        )
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert sum(chunk.length for chunk in chunks) > 0.985 * 4096 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_histogram_gives_exact_context_limit_stats_and_quantiles(
    spark, vocabulary, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 1023,
        "a " * 1024,
        "a " * 4500,
        *["a b c"] * 20,
        *(generate_text(i, i) for i in range(70)),
    ]
    lengths = np.sort([len(encode_token_ids(tokenizer, text)) for text in texts])
    histogram = length_histogram(
        documents(spark, [(None, text) for text in texts]), vocabulary
    )

    def compute_expected_row(limit):
        retained_tokens = np.minimum(lengths, limit).sum()
        total_tokens = lengths.sum()
        doc_counts = (lengths == limit).sum(), (lengths > limit).sum()
        return (
            limit,
            *doc_counts,
            retained_tokens,
            total_tokens - retained_tokens,
            (lengths <= limit).sum() / 100,
            100,
            total_tokens,
        )

    assert sorted(map(tuple, context_limits(histogram).collect())) == [
        compute_expected_row(limit) for limit in range(4501)
    ]
    quantiles = dict(length_quantiles(histogram, [0, 0.07, 0.5, 0.985, 1]).collect())
    assert quantiles == {
        percentile / 100: lengths[max(math.ceil(percentile) - 1, 0)]
        for percentile in (0, 7, 50, 98.5, 100)
    }


def test_token_report_covers_entire_corpus(spark, tiny, tokenizer):
    texts = [row.text for row in read_table(spark, tiny, "documents").collect()]
    max_limit_row = max(tokens_by_context_limit(spark, tiny).collect())
    assert (max_limit_row.tokens_kept, max_limit_row.total_documents) == (
        sum(len(encode_token_ids(tokenizer, text)) for text in texts),
        len(texts),
    )


def test_empty_input(spark, vocabulary):
    assert pack_sequences(documents(spark, []), vocabulary, 2).isEmpty()
    assert context_limits(length_histogram(documents(spark, []), vocabulary)).isEmpty()
