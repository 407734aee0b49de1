"""Jobs that each run one corpus operator on a folder of `<table>.parquet` tables and return per-row results."""

from pyspark.sql import DataFrame, SparkSession

from almoner.llm.decontamination import detect_contamination
from almoner.llm.language import fit_language_model, identify_languages
from almoner.llm.licenses import fit_licenses, scan_licenses
from almoner.llm.line_dedup import remove_frequent_lines
from almoner.llm.minhash import SimilarityConfig
from almoner.llm.near_duplicates import near_duplicates
from almoner.llm.packing import pack_sequences
from almoner.llm.repeated_spans import remove_repeated_spans
from almoner.llm.staging import stage
from almoner.llm.token_lengths import context_limits, length_histogram
from almoner.llm.tokens import Vocabulary
from almoner.llm.top_k import quantize, top_k
from almoner.llm.warc_reader import read_warc, resolve_revisits
from almoner.llm.warc_writer import PAGE_ID_HEADER, base32_sha1, write_warc
from almoner.sources.folders import join_path, create_scratch_folder

NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=4, threshold=0.8)
EOS_TOKEN_ID = 2
# Hold out a quarter of the documents from training so that the language model's accuracy can be measured.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 4 <=> 2"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(source, f"{name}.parquet"))


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` other vectors by inner product for every `query_every`-th id, after quantising to steps of 1/256."""
    vectors = quantize(read_table(spark, source, "embeddings"), "vec_id", "embedding")
    neighbours = top_k(
        vectors.filter(f"id % {query_every} = 0"), vectors, k, exclude_own=True
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(
        read_table(spark, source, "documents"), NEAR_DUPLICATE_CONFIG
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, source, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matched benchmark items."""
    return detect_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def frequent_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines found in ten or more documents; return per-document line counts and a digest of the remaining text."""
    cleaned = remove_frequent_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, source, "documents")
    return explode_chunks(
        pack_sequences(docs, Vocabulary.from_file(tokenizer), EOS_TOKEN_ID)
    ).drop("ids")


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its token ids and their checksum."""
    chunks = sequences.selectExpr("sequence_id", "ids AS all_ids", "inline(pieces)")
    return chunks.selectExpr(
        "*", "substring(all_ids, 4 * offset + 1, 4 * length) AS ids"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's confirmed licence families, or `unknown`, and the number of paragraphs classified as notices."""
    docs = read_table(spark, source, "documents")
    return scan_licenses(docs, fit_licenses(docs)).selectExpr(
        "doc_id",
        "IF(size(licenses) = 0, 'unknown', array_join(licenses, ',')) AS licenses",
        "n_paragraphs",
        "bigint(size(findings)) AS n_predicted",
        "bigint(size(filter(findings, f -> f.confirmed))) AS n_confirmed",
        "array_max(findings.probability) AS probability",
    )


def tokens_by_context_limit(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """For every context limit, report how many documents fit and how many tokens truncation keeps and drops."""
    return context_limits(
        length_histogram(
            read_table(spark, source, "documents"), Vocabulary.from_file(tokenizer)
        )
    )


def repeated_span_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicated 200-byte substrings; return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_spans(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def warc_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, by default in a scratch folder, then read them back and summarise each page."""
    warc_path = output or join_path(create_scratch_folder(spark), "warc")
    write_warc(read_table(spark, source, "pages"), warc_path)
    records = read_warc(spark, warc_path).selectExpr(
        f"bigint(headers['{PAGE_ID_HEADER.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        f"{base32_sha1('payload')} AS payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        stage(records), ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "IF(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "IF(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )
