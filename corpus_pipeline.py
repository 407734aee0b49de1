"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.cli import main
from almoner.functions.sql import alias_expressions, quoted
from almoner.llm.decontamination import decontaminate
from almoner.llm.language import drop_rejected, fit_language_model
from almoner.llm.line_dedup import remove_frequent_lines
from almoner.llm.near_duplicates import drop_near_duplicates
from almoner.llm.packing import pack_sequences
from almoner.llm.queries import EOS_TOKEN_ID, explode_chunks, read_table
from almoner.llm.staging import stage
from almoner.llm.tokens import Vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop the documents it rejects.

    A text is rejected if it is null, has no letters, or scores about equally for two languages.
    Unlabelled documents can pass, but with no labels at all the model is empty and rejects everything.
    """
    return drop_rejected(docs, fit_language_model(docs))


def cut_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and recompute `n_chars` for the affected documents.

    All documents are retained, including those with null text or no remaining lines.
    """
    cleaned_df = remove_frequent_lines(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")
    )
    column_exprs = {name: f"rest.{quoted(name)}" for name in docs.columns}
    column_exprs |= {
        "text": "text",
        "n_chars": "IF(n_dropped > 0, length(text), rest.n_chars)",
    }
    return cleaned_df.selectExpr(*alias_expressions(column_exprs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (similarity threshold 0.8 on five-word shingles).

    Documents with no words or a null id are never matched and are always retained.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full.

    Null and empty texts are retained. Duplicate rows are either all retained or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. A null text contributes only its EOS token.

    Returns one row per chunk. To rebuild a sequence, concatenate its chunks' `ids` in `offset` order.
    """
    return explode_chunks(pack_sequences(docs, Vocabulary.from_file(), EOS_TOKEN_ID))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_frequent_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging intermediate results as Parquet in the shared folder."""
    *cleaning_stages, (_, final_transform) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in cleaning_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)


def packed_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Clean the documents and pack them into training sequences."""
    return run(spark, source)


if __name__ == "__main__":
    main(jobs={"packed_corpus": packed_corpus})
