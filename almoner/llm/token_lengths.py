"""Exact token statistics for a corpus, derived from a single histogram of document lengths.

The corpus is tokenized once, and tasks output only the histogram. Histograms for several corpora
or days can be combined with `union` before computing statistics.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame

from almoner.llm.batches import Batches, map_batches
from almoner.llm.staging import stage
from almoner.llm.tokens import Vocabulary
from almoner.operators.frames import summarize, union_all

# Suffix sums are computed within ranges of this many lengths, then offset by the totals of all higher ranges.
LENGTHS_PER_RANGE = 1_024


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the `documents` of each token `length`, tokenizing the `text` column without truncation.

    Every row is counted, including duplicates. A null or empty text has length 0, empty input
    returns no rows, and other columns are ignored.
    """

    def count_lengths(batches: Batches):
        for _batch, ids in vocabulary.encode(batches):
            yield np.unique(ids.value_lengths().to_numpy(), return_counts=True)

    counts = map_batches(
        docs.selectExpr("string(text) AS text"),
        count_lengths,
        "length long, documents long",
    )
    return stage(summarize(counts, ["length"], {"documents": "sum(documents)"}))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Return truncation statistics for every `context_limit` from 0 to the maximum document length.

    `documents` counts documents of exactly that length, and `documents_truncated` counts longer
    ones. `tokens_kept` and `tokens_lost` are how many of the `total_tokens` are kept and dropped
    by truncating every document at the limit. `share_whole` is the fraction of `total_documents`
    that fit without truncation.
    """
    counts = histogram.selectExpr(
        f"length DIV {LENGTHS_PER_RANGE} AS range",
        "length",
        "documents",
        "length * documents AS tokens",
    )
    sum_aggs = {"documents": "sum(documents)", "tokens": "sum(tokens)"}
    higher_ranges_window = (
        "ORDER BY range DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # One row per non-empty range: only a few thousand rows, even if the longest document has millions of tokens.
    range_totals = summarize(
        counts, ["range"], sum_aggs | {"longest": "max(length)"}
    ).selectExpr(
        "*",
        "lag(range, 1, -1) OVER (ORDER BY range) AS previous",
        "max(longest) OVER () AS greatest",
        *(
            f"coalesce(sum({name}) OVER ({higher_ranges_window}), 0) AS {name}_above"
            for name in sum_aggs
        ),
        *(f"sum({name}) OVER () AS total_{name}" for name in sum_aggs),
    )
    dense_ranges = range_totals.selectExpr(
        "*", "explode(sequence(previous + 1, range)) AS filled"
    ).selectExpr(
        "filled AS range",
        "greatest",
        *(
            f"{name}_above + IF(filled < range, {name}, 0) AS {name}_above"
            for name in sum_aggs
        ),
        *(f"total_{name}" for name in sum_aggs),
    )
    lengths_expr = f"sequence(range * {LENGTHS_PER_RANGE}, least((range + 1) * {LENGTHS_PER_RANGE} - 1, greatest))"
    limits = dense_ranges.repartition("range").selectExpr(
        "*", f"explode({lengths_expr}) AS length"
    )
    passthrough_aggs = {
        name: f"max({name})"
        for name in (
            "documents_above",
            "tokens_above",
            "total_documents",
            "total_tokens",
        )
    }
    dense_histogram = summarize(
        union_all([limits, counts]), ["range", "length"], sum_aggs | passthrough_aggs
    )
    longer_docs_window = "PARTITION BY range ORDER BY length DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    suffix_sums = dense_histogram.selectExpr(
        "*",
        *(
            f"{name}_above + coalesce(sum({name}) OVER ({longer_docs_window}), 0) AS {name}_longer"
            for name in sum_aggs
        ),
    )
    tokens_lost_expr = "tokens_longer - length * documents_longer"
    return suffix_sums.selectExpr(
        "length AS context_limit",
        "coalesce(documents, 0) AS documents",
        "documents_longer AS documents_truncated",
        f"total_tokens - ({tokens_lost_expr}) AS tokens_kept",
        f"{tokens_lost_expr} AS tokens_lost",
        "(total_documents - documents_longer) / total_documents AS share_whole",
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return exact quantiles: for each probability (`share`), the smallest document `length` whose cumulative fraction reaches it."""
    probability_literals = ", ".join(
        f"{Decimal(str(probability)):f}BD" for probability in probabilities
    )
    lengths = (
        context_limits(histogram)
        .filter("documents > 0")
        .selectExpr("*", f"explode(array({probability_literals})) AS wanted")
    )
    candidates = lengths.filter(
        "total_documents - documents_truncated >= wanted * total_documents"
    )
    return summarize(
        candidates.selectExpr("double(wanted) AS share", "*"),
        ["share"],
        {"length": "min(context_limit)"},
    )
