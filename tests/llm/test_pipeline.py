import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from almoner.llm.staging import stage
from almoner.operators.frames import create_small_frame
from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns
from tests.llm.test_language import generate_text

BENCHMARK_QUESTION = generate_text("aa", "question", 15)


def make_corpus_df(spark, rows):
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(create_small_frame(spark, full_rows, schema))


@pytest.fixture
def folder(spark, tmp_path):
    create_small_frame(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_packs_clean_documents(
    spark, folder, vocabulary
):
    clean_texts = {
        i: generate_text("aa" if i % 2 else "bb", i, 20_000 if i == 20 else 150)
        for i in range(30)
    }
    rows = [
        (i, text + "\nkalo minu" * (i < 12), "aa" if i % 2 else "bb")
        for i, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        (40, None, None),
        (41, "", "aa"),
        (42, "123 456", "aa"),
        (43, clean_texts[3], None),
    ]
    rows += [
        (44, clean_texts[5] + " kalomi", "aa"),
        (45, f"{generate_text('aa', 45)} {BENCHMARK_QUESTION}", "aa"),
    ]
    make_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4")
        )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert token_ids_by_doc == {
        i: [*tokenizer.encode(text).ids, 2] for i, text in clean_texts.items()
    }


def test_intermediate_stages_preserve_edge_case_rows_and_schema(spark, folder):
    edge_case_rows = [(None, None, None), (None, "no id", "aa"), (20, "", None)]
    docs_df = make_corpus_df(
        spark, [*edge_case_rows, *((i, f"own {i}\nshared", "aa") for i in range(10))]
    )
    expected_df = make_corpus_df(
        spark, [*edge_case_rows, *((i, f"own {i}", "aa") for i in range(10))]
    )
    for _, transform in corpus_pipeline.STAGES[1:-1]:
        docs_df = stage(transform(spark, docs_df, folder))
        assert docs_df.dtypes == expected_df.dtypes
    assert to_sorted_tuples(docs_df.collect()) == to_sorted_tuples(
        expected_df.collect()
    )


def test_empty_input(spark, folder):
    make_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
