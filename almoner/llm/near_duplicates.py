"""Cluster near-duplicates using MinHash LSH with sequential Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated before the search. Those that share a band
share a bucket, and buckets are compared in *tiles* of bounded size. A tile is first pruned on
signatures alone, and texts are joined only for members of the remaining pairs. Each tile returns
a spanning forest rather than all matching pairs.

A bucket with a large cluster of near-duplicates would need many tiles, so its members are first
compared with a single pivot, which merges most of them at linear cost. The tiles that follow
cover every pair in the bucket that is not yet in the same connected component.

A bucket that is still hot after that contains texts that merely share a passage. It is searched
last, and only among the members that `crowds` cannot rule out.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from almoner.llm import minhash
from almoner.llm.batches import Batches, as_columns, map_batches, rebatch_by_bytes
from almoner.llm.components import connected_components, with_roots
from almoner.llm.crowds import possible_partners
from almoner.llm.minhash import SimilarityConfig
from almoner.llm.staging import stage
from almoner.operators.frames import summarize
from almoner.operators.salting import Salting, join_lookup

# A document's weight is ceil(n_shingles / SHINGLES_PER_WEIGHT). A tile holds two blocks of about BLOCK_WEIGHT each.
BLOCK_WEIGHT = 256
SHINGLES_PER_WEIGHT = 2_048
# Pivot rounds repeat while tile assignments per member exceed this and each round at least halves their total.
SEATS_PER_MEMBER = 4
# Above this many open blocks, counting a member's shingles is cheaper than comparing it with every block.
HOT_BUCKET_BLOCKS = 16
SKETCH_BATCH_BYTES = 1 << 20
# A tile compares the members on its left side with those on its right; a member may be on both.
LEFT, RIGHT, BOTH = 1, 2, 3
TILE_COLUMNS = ("bucket", "band", "left_block", "right_block")
MEMBER_COLUMNS = ("doc_id", "component", "side")
MEMBER_SIGNATURE_COLUMNS = (*MEMBER_COLUMNS, "signature", "postponed")


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each `(doc_id, text)` row.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the smallest id in the connected component, and only that document is `kept`.
    Null texts and texts without words are never linked. Rows with a null id are never linked and
    always kept. Rows with the same id count as one document with the links of all its texts. Texts
    are not truncated, empty input returns no rows, and other columns are ignored.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sketches = stage(_compute_signatures(docs, config))
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = stage(
        summarize(
            linkable, ["digest", "n_shingles", "signature"], {"doc_id": "min(doc_id)"}
        )
    )
    exact_matches = join_lookup(
        linkable.selectExpr("digest", "doc_id AS a"),
        distinct_sets.selectExpr("digest", "doc_id AS b"),
        ["digest"],
        "inner",
        "a",
    )
    roots = connected_components(
        exact_matches.select("a", "b").union(
            _LshSearch(docs, distinct_sets, config, block_weight).links()
        )
    )
    clustered = with_roots(
        sketches.select("doc_id", "n_shingles"), roots, "doc_id", "component_id"
    )
    return clustered.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `near_duplicates` keeps, with all their columns and one row per non-null id."""
    clustered = near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    row_counts = summarize(clustered, ["doc_id", "kept"], {"rows": "count(1)"})
    duplicate_ids = stage(
        row_counts.filter("NOT kept OR rows > 1").select("doc_id", "kept")
    )
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    unique_rows = join_lookup(
        rows, duplicate_ids, ["doc_id"], "anti", "row.text"
    ).select("row.*")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_rows
    repeated_id_rows = join_lookup(
        rows, duplicate_ids.filter("kept"), ["doc_id"], "semi", "row.text"
    )
    longest_rows = summarize(
        repeated_id_rows,
        ["doc_id"],
        {"row": "max_by(row, struct(length(row.text), row.text))"},
    )
    return unique_rows.union(longest_rows.select("row.*"))


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches):
        for batch in rebatch_by_bytes(batches, "text", SKETCH_BATCH_BYTES):
            shingle_sets = minhash.hash_shingles(batch["text"], config.shingle_words)
            digests = [xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets]
            signatures = [
                row.tobytes() for row in minhash.signatures(shingle_sets, config)
            ]
            yield batch["doc_id"], [
                len(shingles) for shingles in shingle_sets
            ], digests, signatures

    return map_batches(
        docs,
        sketch_batches,
        "doc_id long, n_shingles long, digest string, signature binary",
    )


class _LshSearch:
    """LSH search for similar pairs among distinct shingle sets, each represented by one document."""

    def __init__(
        self,
        docs: DataFrame,
        distinct_sets: DataFrame,
        config: SimilarityConfig,
        block_weight: int,
    ):
        self.rule = config
        self.test = _TileMatcher(config)
        self.block_weight = block_weight
        self.members = stage(_find_shared_buckets(distinct_sets, config))
        candidates = stage(self.members.select("doc_id").distinct())
        self.signatures = join_lookup(
            distinct_sets.select("doc_id", "signature"),
            candidates,
            ["doc_id"],
            "semi",
            "signature",
        )
        self.texts = stage(join_lookup(docs, candidates, ["doc_id"], "semi", "text"))

    def links(self) -> DataFrame:
        """Return edges `(a, b)` that give the same connected components as all similar candidate pairs would."""
        roots = self.members.selectExpr("doc_id AS a", "doc_id AS b").filter("false")
        members = self._unsettled(self.members, roots)
        n_assignments = math.inf
        while True:
            roots = _merge_components(
                roots, self._verified(self._around_pivots(members))
            )
            members = self._unsettled(self.members, roots)
            prev_n_assignments = n_assignments
            n_members, n_assignments, max_open_blocks = members.selectExpr(
                "count(1)", "sum(tiles)", "max(open_blocks)"
            ).first()
            if not n_members:
                return roots
            if (
                n_assignments <= SEATS_PER_MEMBER * n_members
                or n_assignments > prev_n_assignments / 2
            ):
                break
        if max_open_blocks > HOT_BUCKET_BLOCKS:
            members, roots = self._thin_crowds(members, roots)
        return roots.union(self._verified(self._all_tiles(members)))

    def _thin_crowds(
        self, members: DataFrame, roots: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Search all but the hot buckets. Return the hot-bucket members still to be compared, and the new roots."""
        is_hot = f"open_blocks > {HOT_BUCKET_BLOCKS}"
        hot_members = members.filter(is_hot).select(self.members.columns)
        postponed = stage(
            summarize(
                hot_members, ["doc_id"], {"postponed": "bit_or(shiftleft(1L, band))"}
            )
        )
        roots = _merge_components(
            roots,
            self._verified(self._all_tiles(members.filter(f"NOT {is_hot}")), postponed),
        )
        components = with_roots(
            postponed.select("doc_id"), roots, "doc_id", "component"
        )
        texts = join_lookup(self.texts, stage(components), ["doc_id"], "inner", "text")
        return (
            self._unsettled(possible_partners(hot_members, texts, self.rule), roots),
            roots,
        )

    def _unsettled(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components. Those outside the largest are *open*."""
        members = with_roots(members, roots, "doc_id", "component")
        component_weights = summarize(
            members, ["bucket", "component"], {"weight": "sum(weight)"}
        )
        bucket_stats = summarize(
            component_weights,
            ["bucket"],
            {
                "groups": "count(1)",
                "largest": "max_by(component, struct(weight, component))",
                "open_blocks": f"int(ceil((sum(weight) - max(weight)) / {self.block_weight}))",
                "settled_blocks": f"int(ceil(max(weight) / {self.block_weight}))",
            },
        )
        unresolved = join_lookup(
            members,
            stage(bucket_stats.filter("groups > 1")),
            ["bucket"],
            "inner",
            "doc_id",
        )
        return stage(
            unresolved.selectExpr(
                "*",
                "open_blocks + IF(component != largest, settled_blocks, 0) AS tiles",
            )
        )

    @staticmethod
    def _around_pivots(members: DataFrame) -> DataFrame:
        """Pair each document with one pivot: the best-connected member of its bucket with the most components."""
        members = members.filter("groups > 2")
        primary_buckets = stage(
            summarize(
                members,
                ["doc_id", "component"],
                {
                    "reach": "sum(groups)",
                    "home": "max(struct(groups, bucket, open_blocks + settled_blocks AS blocks))",
                },
            )
        )
        pivot_candidates = members.select("bucket", "doc_id", "largest").join(
            primary_buckets.drop("home"), "doc_id"
        )
        # Deprioritize documents already merged into the largest component, since an earlier round covered it.
        sort_key = "struct(component != largest OR component = doc_id AS fresh, reach, doc_id, component)"
        pivots = stage(
            summarize(pivot_candidates, ["bucket"], {"pivot": f"max({sort_key})"})
        )
        doc_blocks = primary_buckets.selectExpr(
            "doc_id",
            "component",
            "home.bucket",
            "pmod(hash(doc_id), home.blocks) AS block",
        )
        paired = join_lookup(doc_blocks, pivots, ["bucket"], "inner", "doc_id").filter(
            "component != pivot.component"
        )
        members_expr = f"stack(2, pivot.doc_id, pivot.component, {LEFT}, doc_id, component, {RIGHT})"
        return paired.selectExpr("pivot.doc_id", "0", "0", "block", members_expr).toDF(
            *TILE_COLUMNS, *MEMBER_COLUMNS
        )

    @staticmethod
    def _all_tiles(members: DataFrame) -> DataFrame:
        """Assign members to tiles that pair each open block with itself and every other block in its bucket."""
        is_open = "component != largest"
        hash_expr = "hash(doc_id, bucket)"
        blocks = members.selectExpr(
            "*",
            f"IF({is_open}, pmod({hash_expr}, open_blocks), open_blocks + pmod({hash_expr}, settled_blocks)) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        side_expr = f"CASE WHEN own < other THEN {LEFT} WHEN own > other THEN {RIGHT} ELSE {BOTH} END"
        tile_exprs = ("bucket", "band", "least(own, other)", "greatest(own, other)")
        return blocks.selectExpr(*tile_exprs, "doc_id", "component", side_expr).toDF(
            *TILE_COLUMNS, *MEMBER_COLUMNS
        )

    def _verified(
        self, assignments: DataFrame, postponed: DataFrame | None = None
    ) -> DataFrame:
        """Prune the tiles on signatures, then join the remaining members' texts and return verified edges.

        `postponed` has a per-document bitmask of the bands whose buckets are excluded from these tiles.
        """
        if postponed is None:
            signatures = self.signatures.selectExpr("*", "0L AS postponed")
        else:
            signatures = self.signatures.join(postponed, "doc_id", "left").fillna(
                {"postponed": 0}
            )
        salting = Salting.of(
            assignments, ["doc_id"], f"hash({', '.join(TILE_COLUMNS)})"
        )
        member_fields = ", ".join(MEMBER_SIGNATURE_COLUMNS)
        with_signatures = salting.join(assignments, signatures, "doc_id", "inner")
        tiles = summarize(
            with_signatures,
            TILE_COLUMNS,
            {"seats": f"collect_set(struct({member_fields}))"},
        )
        candidates = stage(
            tiles.mapInArrow(self.test.prune, tiles.schema).selectExpr(
                *TILE_COLUMNS, "inline(seats)"
            )
        )
        with_texts = salting.join(candidates, self.texts, "doc_id", "inner")
        tiles = summarize(
            with_texts,
            TILE_COLUMNS,
            {"seats": f"collect_set(struct({member_fields}, text))"},
        )
        return map_batches(tiles, self.test.link, "a long, b long")


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(roots.union(edges)).toDF("a", "b")


def _find_shared_buckets(
    distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per document and band whose LSH bucket also contains another document."""
    bands = distinct_sets.selectExpr(
        "*", f"explode(sequence(0, {config.bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {config.band_rows} + 1, {config.band_rows})) AS bucket",
        "band",
        "doc_id",
        f"int(ceil(n_shingles / {SHINGLES_PER_WEIGHT})) AS weight",
    )
    shared_buckets = stage(
        bands.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return join_lookup(bands, shared_buckets, ["bucket"], "semi", "doc_id")


class _TileMatcher:
    """Executor-side pruning and verification for batches of tiles."""

    def __init__(self, config: SimilarityConfig):
        self.rule = config
        self.schedule = config.required_matches()
        self.numerator, self.denominator = config.exact_threshold()

    def prune(self, batches: Batches) -> Batches:
        """Yield the same tiles, keeping only the members of pairs that pass the signature test."""
        for batch in batches:
            members = batch["seats"]
            keep_mask = np.zeros(len(members.values), bool)
            for pairs in self._plausible_pairs(batch):
                keep_mask[pairs] = True
            offsets = np.concatenate([[0], np.cumsum(keep_mask)])[
                members.offsets.to_numpy()
            ]
            remaining = pa.ListArray.from_arrays(
                offsets, members.values.filter(keep_mask), members.type
            )
            yield pa.record_batch(
                [*batch.select(TILE_COLUMNS).columns, remaining], schema=batch.schema
            )

    def link(self, batches: Batches):
        for batch in batches:
            members = batch["seats"].values
            yield as_columns(
                edge
                for pairs in self._plausible_pairs(batch)
                for edge in self._forest(members, pairs)
            )

    def _plausible_pairs(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield, per tile, the index pairs of members in different components that pass the Bayesian test."""
        members = batch["seats"].values
        signature_matrix = np.frombuffer(
            b"".join(members.field("signature").to_pylist()), np.uint8
        )
        signature_matrix = signature_matrix.reshape(
            len(members), self.rule.signature_rows
        )
        components, sides, postponed = (
            members.field(name).to_numpy()
            for name in ("component", "side", "postponed")
        )
        for band, (start, stop) in zip(
            batch["band"].to_pylist(), pairwise(batch["seats"].offsets.to_pylist())
        ):
            left, right = (
                start + np.flatnonzero(sides[start:stop] & side)
                for side in (LEFT, RIGHT)
            )
            compare = np.less if sides[start] == BOTH else np.not_equal
            left_indices, right_indices = np.nonzero(
                compare.outer(components[left], components[right])
            )
            pairs = np.column_stack([left[left_indices], right[right_indices]])
            pairs = minhash.filter_first_shared_band(
                signature_matrix, pairs, band, self.rule.band_rows, postponed
            )
            pairs = minhash.prune_candidate_pairs(
                signature_matrix, pairs, self.schedule
            )
            if len(pairs):
                yield pairs

    def _forest(
        self, members: pa.StructArray, pairs: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Verify pairs by exact Jaccard similarity, skipping those already connected by earlier edges."""
        member_indices, pairs = np.unique(pairs, return_inverse=True)
        members = members.take(member_indices)
        shingle_sets = minhash.encode_shingles(
            members.field("text"), self.rule.shingle_words
        )
        doc_ids = members.field("doc_id").to_pylist()
        components = members.field("component").to_numpy().copy()
        marked_by = np.full(
            max(shingles[-1] for shingles in shingle_sets) + 1, -1, np.int32
        )
        last_marked = None
        for left, right in pairs.reshape(-1, 2).tolist():
            if components[left] == components[right]:
                continue
            if last_marked != left:
                marked_by[shingle_sets[left]] = last_marked = left
            overlap = np.count_nonzero(marked_by[shingle_sets[right]] == left)
            if self.denominator * overlap >= self.numerator * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            ):
                components[components == components[right]] = components[left]
                yield doc_ids[left], doc_ids[right]
