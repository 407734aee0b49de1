"""Deterministic, bounded-size text sampling for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from almoner.operators.frames import create_small_frame, summarize

MAX_LABELS = 1_000
# Oversample slightly, since the distinct text count is approximate.
OVERSAMPLING_FACTOR = 1.25


def sample_passages(
    texts: DataFrame, max_per_label: int, passage_chars: int
) -> dict[str, list[str]]:
    """Take a stratified sample of `(label, text)`: up to `max_per_label` distinct texts per label, one passage from each.

    Texts and passage offsets are chosen by hashing the text, so duplicates count once and the
    sample does not depend on row order. Null labels and null or empty texts are skipped.
    """
    hashed_texts = texts.filter("label IS NOT NULL AND text != ''").selectExpr(
        "label", "text", f"shiftrightunsigned(xxhash64(text), 11) / {2**53} AS draw"
    )
    label_counts = summarize(
        hashed_texts, ["label"], {"texts": "approx_count_distinct(draw)"}
    ).take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
    fractions = [
        (label, OVERSAMPLING_FACTOR * max_per_label / max(count, 1))
        for label, count in label_counts
    ]
    fractions = broadcast(
        create_small_frame(texts.sparkSession, fractions, "label string, share double")
    )
    start_expr = (
        f"1 + pmod(hash(text), greatest(length(text) - {passage_chars}, 0) + 1)"
    )
    sampled_texts = hashed_texts.join(fractions, "label").filter("draw < share")
    passages = sampled_texts.selectExpr(
        "label", "draw", f"substring(text, {start_expr}, {passage_chars})"
    ).distinct()
    passages_by_label: dict[str, list[str]] = {}
    for label, _draw, passage in sorted(passages.collect()):
        passages_by_label.setdefault(label, []).append(passage)
    return {
        label: passages[:max_per_label] for label, passages in passages_by_label.items()
    }
