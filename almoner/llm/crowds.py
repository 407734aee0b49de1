"""Prune candidates from oversized MinHash buckets whose texts overlap but fall below the similarity threshold.

Documents that quote a common passage hash to the same buckets, where pairwise comparison would take
quadratic time. Counting shingles prunes most of them in linear time with no false negatives: a shingle
unique to one component adds to the union of every cross-component pair, never to its intersection.
"""

import numpy as np
from pyspark.sql import DataFrame

from almoner.llm.batches import Batches, map_batches, rebatch_by_bytes
from almoner.llm.minhash import SimilarityConfig, hash_shingles
from almoner.llm.staging import stage
from almoner.operators.frames import summarize
from almoner.operators.salting import join_lookup

SHINGLE_BATCH_BYTES = 1 << 20
TEXT_KEY = ("doc_id", "variant")


def possible_partners(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `(bucket, doc_id, ...)` rows whose document could still match another component in that bucket.

    `texts` holds each member's `doc_id`, `text` and current `component`.
    """
    numerator, denominator = config.exact_threshold()
    shingles = _generate_shingles(texts, config)
    shingle_flags = summarize(
        shingles, ["shingle"], {"is_shared": "min(component) != max(component)"}
    )
    shared_shingles = join_lookup(
        shingles,
        stage(shingle_flags.filter("is_shared").select("shingle")),
        ["shingle"],
        "semi",
        "doc_id",
    )
    shared_counts = summarize(
        shared_shingles, [*TEXT_KEY, "n_shingles"], {"n_shared": "count(1)"}
    )
    candidates = stage(
        members.join(
            shared_counts.filter(
                f"{denominator} * n_shared >= {numerator} * n_shingles"
            ),
            "doc_id",
        )
    )
    # Tighten the Jaccard upper bound: the other document's unshared shingles also add to the union.
    min_unshared = stage(
        summarize(candidates, ["bucket"], {"fewest_own": "min(n_shingles - n_shared)"})
    )
    with_bounds = join_lookup(candidates, min_unshared, ["bucket"], "inner", "doc_id")
    filtered_candidates = with_bounds.filter(
        f"{denominator} * n_shared >= {numerator} * (n_shingles + fewest_own)"
    )
    return stage(filtered_candidates.select(members.columns).distinct())


def _generate_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per shingle for each distinct text of a document."""

    def shingle_batches(batches: Batches):
        for batch in rebatch_by_bytes(batches, "text", SHINGLE_BATCH_BYTES):
            shingle_sets = [
                hashes.view(np.int64)
                for hashes in hash_shingles(batch["text"], config.shingle_words)
            ]
            yield *batch.select([*TEXT_KEY, "component"]).columns, [
                len(hashes) for hashes in shingle_sets
            ], shingle_sets

    shingled_texts = map_batches(
        texts.selectExpr(
            "doc_id", "xxhash64(text) AS variant", "component", "text"
        ).distinct(),
        shingle_batches,
        "doc_id long, variant long, component long, n_shingles long, shingles array<long>",
    )
    return shingled_texts.selectExpr(
        *TEXT_KEY, "component", "n_shingles", "explode(shingles) AS shingle"
    )
