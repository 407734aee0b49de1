import random

import pytest

from almoner.llm.language import fit_language_model, identify_languages
from almoner.llm.queries import document_languages, read_table
from almoner.llm.sampling import sample_passages
from almoner.operators.frames import create_small_frame
from tests.llm.corpora import documents
from tests.support import index_by_key

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu sa te ri po".split(),
    "bb": "zhe grü wyn döx qua fic brö vel".split(),
}


def generate_text(language, seed, count=80):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(count)
    )


def model_of(spark, *languages):
    rows = [
        (language, generate_text(language, seed))
        for language in languages
        for seed in range(40)
    ]
    invalid_rows = [(None, "unlabelled words"), ("cc", None), ("cc", "")]
    return fit_language_model(
        create_small_frame(
            spark, rows + rows + invalid_rows, "lang string, text string"
        )
    )


def predictions(spark, model, texts):
    rows_by_id = index_by_key(
        identify_languages(documents(spark, enumerate(texts)), model), "doc_id"
    )
    return [
        (rows_by_id[i].lang_pred, rows_by_id[i].score, rows_by_id[i].rejected)
        for i in range(len(texts))
    ]


def test_identifies_language_of_held_out_documents(spark, small):
    predictions_df = (
        document_languages(spark, small)
        .join(read_table(spark, small, "documents"), "doc_id")
        .toPandas()
    )
    held_out_df = predictions_df[predictions_df.held_out]
    assert len(held_out_df) / len(predictions_df) == pytest.approx(0.25, abs=0.03)
    assert (held_out_df.lang_pred == held_out_df.lang).mean() > 0.96
    assert held_out_df.rejected.mean() < 0.02
    assert predictions_df.score.between(0, 1).all()


def test_prediction_uses_full_text(spark):
    texts = [
        generate_text("aa", 100),
        generate_text("bb", 100).upper(),
        generate_text("aa", 101, 2_000) + generate_text("bb", 102, 60_000),
    ]
    results = predictions(spark, model_of(spark, "aa", "bb"), texts)
    assert [(language, rejected) for language, _, rejected in results] == [
        ("aa", False),
        ("bb", False),
        ("bb", False),
    ]


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(spark):
    results = predictions(
        spark, model_of(spark, "aa", "bb"), [None, "", "12 € !!", "漢字"]
    )
    assert results == [("und", 0.0, True)] * 3 + [("aa", 0.0, True)]


def test_handles_single_language_and_empty_models(spark):
    known, unknown = predictions(
        spark,
        model_of(spark, "aa"),
        [generate_text("aa", 100), generate_text("bb", 100)],
    )
    assert (known[0], known[2], unknown[0], unknown[2]) == ("aa", False, "aa", True)
    assert predictions(spark, model_of(spark), ["words"]) == [("und", 0.0, True)]
    assert predictions(spark, model_of(spark), []) == []


def test_sample_is_bounded_and_invariant_to_duplicates_and_order(spark):
    texts_df = spark.range(3_000).selectExpr(
        "IF(id < 5, 'rare', 'common') AS label", "repeat(md5(string(id)), 9) AS text"
    )
    sample = sample_passages(texts_df, 100, 40)
    assert (
        len(sample["common"]),
        len(sample["rare"]),
        {len(text) for text in sample["common"]},
    ) == (100, 5, {40})
    assert sample_passages(texts_df.union(texts_df).repartition(5), 100, 40) == sample
