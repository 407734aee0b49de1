"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each run of `span` words, the k-gram with the smallest hash is selected as a fingerprint.
The selection depends only on that run, so two texts that share `span` consecutive words share a fingerprint.
Documents and benchmark items are joined on fingerprints, and each match is extended word by word.
No shared window is missed and hash collisions cause no false positives. Everything here runs as Spark SQL.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
lowercased. An item's windows are its runs of `window` words; a shorter item is a single window.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    expr,
    lit,
    size,
    split,
    translate,
)

from almoner.functions.sql import alias_expressions
from almoner.llm.staging import stage
from almoner.operators.frames import summarize
from almoner.operators.salting import join_lookup, salted_join

WINDOW_WORDS = 10
BROADCAST_THRESHOLD_BYTES = 64 << 20
INDEX_ROW_BYTES = 64
# Texts are winnowed in overlapping blocks, so that a k-gram's position fits in the low bits of its hash.
BLOCK_WORDS = 512
POSITION_BITS = 12
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
DOCUMENT_KEY = ("doc_id", "text_hash")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and `contaminated` for each `(doc_id, text)` row.

    A word counts as a hit if it lies in any occurrence of a window from `benchmark`, which has `item_id`
    and `text`. Null and empty texts have no words in either input. Each row is evaluated independently
    on its full text, even if its id is null or duplicated. Items that share an id are listed once, and
    items with a null id count toward hits but are not listed. An empty benchmark produces no hits,
    empty `docs` produces no rows, and other columns are ignored.
    """
    hit_positions = "array_distinct(flatten(transform(collect_set(struct(start, stop)), s -> sequence(s.start, s.stop - 1))))"
    hits = summarize(
        find_shared_spans(docs, benchmark, window),
        DOCUMENT_KEY,
        {
            "n_hit": f"size({hit_positions})",
            "item_ids": "sort_array(collect_set(item_id))",
        },
    ).withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    word_counts = _prepare_documents(docs).select(
        *DOCUMENT_KEY, size(_tokenize()).cast("long").alias("n_words")
    )
    return word_counts.join(
        hits, expr("doc_id <=> hit_id AND text_hash = hit_hash"), "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    key_exprs = ("xxhash64(doc_id, text_hash) AS row_hash", "text_hash")
    contaminated_keys = stage(
        find_shared_spans(docs, benchmark, window).selectExpr(*key_exprs).distinct()
    )
    keyed_docs = docs.selectExpr(
        "doc_id", "xxhash64(string(text)) AS text_hash", "struct(*) AS row"
    ).selectExpr(*key_exprs, "row")
    return join_lookup(
        keyed_docs, contaminated_keys, ["row_hash", "text_hash"], "anti", "row_hash"
    ).select("row.*")


def find_shared_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the word ranges `[start, stop)` that documents share with items, covering every matching window.

    Ranges may overlap or repeat. A document is identified by `doc_id` and `text_hash`, the `xxhash64`
    of its text. The benchmark index is broadcast if its estimated size is at most `broadcast_bytes`.
    Otherwise, a semi join on fingerprints alone first selects the candidate documents.
    """
    if not 1 <= window <= BLOCK_WORDS:
        raise ValueError(f"window must be from 1 to {BLOCK_WORDS} words")
    index = stage(_build_benchmark_index(benchmark, window))
    size_expr = (
        f"sum({INDEX_ROW_BYTES} + octet_length(concat_ws('', item_context, item_id)))"
    )
    spans, index_bytes = index.selectExpr(
        "sort_array(collect_set(span))", f"coalesce({size_expr}, 0)"
    ).first()

    def compute_fingerprints(texts: DataFrame) -> DataFrame:
        tokenized = texts.select(*DOCUMENT_KEY, _tokenize().alias("words"))
        return _winnow(
            tokenized, dict.fromkeys(spans or [window], "true"), window, filler="<"
        )

    docs = _prepare_documents(docs)
    index = index.drop("span")
    if index_bytes <= broadcast_bytes:
        return _extend_matches(
            compute_fingerprints(docs).join(broadcast(index), "fingerprint"), window
        )
    doc_fingerprints = compute_fingerprints(docs).select("fingerprint", *DOCUMENT_KEY)
    candidates = join_lookup(
        doc_fingerprints, index.select("fingerprint"), ["fingerprint"], "semi", "doc_id"
    )
    docs = stage(
        join_lookup(
            docs,
            stage(candidates.select("text_hash").distinct()),
            ["text_hash"],
            "semi",
            "doc_id",
        )
    )
    return _extend_matches(
        salted_join(
            compute_fingerprints(docs),
            index,
            ["fingerprint"],
            "inner",
            "hash(doc_id, place)",
        ),
        window,
    )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "doc_id", "xxhash64(string(text)) AS text_hash", "string(text) AS text"
    )


def _tokenize() -> Column:
    source_chars = string.ascii_uppercase + SEPARATORS
    target_chars = string.ascii_lowercase + " " * len(SEPARATORS)
    return array_remove(
        split(translate(coalesce("text", lit("")), source_chars, target_chars), " "), ""
    )


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's fingerprints and its minimum match length in words (`needs`).

    Short items require denser winnowing of the documents. Their `span` is rounded down to a power
    of two to limit the number of winnowing passes, however much item lengths vary.
    """
    spans = [*(1 << power for power in range((window - 1).bit_length())), window]
    items = benchmark.selectExpr("item_id", "string(text) AS text").select(
        "item_id", _tokenize().alias("words")
    )
    items = items.selectExpr(
        "*",
        f"least(size(words), {window}) AS needs",
        f"CASE {' '.join(f'WHEN size(words) >= {span} THEN {span}' for span in reversed(spans))} END AS span",
    )
    fingerprints = _winnow(
        items, {span: f"span = {span}" for span in spans}, window, filler=">"
    )
    return fingerprints.selectExpr(
        "fingerprint", "item_id", "needs", "span", "context AS item_context"
    ).distinct()


def _winnow(
    texts: DataFrame, span_conditions: Mapping[int, str], window: int, filler: str
) -> DataFrame:
    """Return one row per fingerprint of `words`, with its `place` and `context`, for each span whose condition holds.

    The context is the word at position `place` plus `window - 1` words on each side. Both ends of the
    text are padded with `filler`, which must not be a valid word.
    """
    passthrough_columns = [name for name in texts.columns if name != "words"]
    margin = window - 1
    mask = (1 << POSITION_BITS) - 1
    padding = f"array_repeat('{filler}', {margin})"
    padded = texts.selectExpr(
        *passthrough_columns,
        f"concat({padding}, words, {padding}) AS words",
        "size(words) AS length",
    )
    # Use explode_outer: for a plain explode, Spark infers a filter that evaluates the array a second time.
    block_starts = f"explode_outer(IF(length > 0, sequence(0, length - 1, {BLOCK_WORDS}), NULL)) AS first"
    blocks = padded.selectExpr("*", block_starts).filter("first IS NOT NULL")
    blocks = blocks.selectExpr(
        *passthrough_columns,
        "first",
        f"slice(words, first + 1, {BLOCK_WORDS + 3 * margin}) AS words",
    )

    gram_exprs, minima_exprs = {}, []
    for span, condition in span_conditions.items():
        gram_size, scan_length = (
            span + 1
        ) // 2, f"least(size(words) - {2 * margin}, {BLOCK_WORDS + span - 1})"
        gram_hash = f"xxhash64({span}, {', '.join(f'words[i + {margin + offset}]' for offset in range(gram_size))})"
        positions = f"IF({condition} AND {scan_length} >= {span}, sequence(0, {scan_length} - {gram_size}), NULL)"
        gram_exprs[f"grams_{span}"] = (
            f"transform({positions}, i -> {gram_hash} & {~mask} | i)"
        )
        span_hashes = [
            f"grams_{span}[i + {offset}]" for offset in range(span - gram_size + 1)
        ]
        min_hash = (
            f"least({', '.join(span_hashes)})"
            if len(span_hashes) > 1
            else span_hashes[0]
        )
        span_starts = f"sequence(0, array_size(grams_{span}) - {len(span_hashes)})"
        minima_exprs.append(
            f"coalesce(array_distinct(transform({span_starts}, i -> {min_hash})), array())"
        )
    hashed = blocks.selectExpr("*", *alias_expressions(gram_exprs))
    block_minima = hashed.selectExpr(
        *passthrough_columns, "first", "words", f"{' || '.join(minima_exprs)} AS minima"
    )
    return block_minima.selectExpr("*", "explode_outer(minima) AS minimum").selectExpr(
        *passthrough_columns,
        f"shiftright(minimum, {POSITION_BITS}) AS fingerprint",
        f"first + (minimum & {mask}) AS place",
        f"array_join(slice(words, int(minimum & {mask}) + 1, {2 * margin + 1}), ' ') AS context",
    )


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    """Extend each match in both directions while the words are equal, and keep those that cover a full window."""
    compared = matches.selectExpr(
        "*",
        "zip_with(split(context, ' '), split(item_context, ' '), (a, b) -> a = b) AS same",
    )
    before = f"reverse(slice(same, 1, {window - 1}))"
    after = f"slice(same, {window}, {window})"
    left, right = (
        f"(array_position(array_append({side}, false), false) - 1)"
        for side in (before, after)
    )
    spans = compared.selectExpr(
        *DOCUMENT_KEY,
        "item_id",
        "needs",
        f"place - {left} AS start",
        f"place + {right} AS stop",
    )
    return spans.filter("stop - start >= needs").drop("needs")
