"""Distributed isotonic regression for many groups of any size in a single job."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.operators.frames import materialize_lookup, summarize

# Number of equal-width bins between 0 and 1 used to range-join scores to calibration segments.
LOOKUP_BINS = 256


def fit_isotonic(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the non-decreasing least-squares fit of `actual` on `predicted`, as constant-value blocks.

    A block covers the scores from `low` to `high`; its value is `events / n`. The pool adjacent violators
    algorithm (PAVA) gives the same result in any merge order, so each task pools one score range and
    only the resulting blocks are merged per group. With 0/1 outcomes the block values are distinct
    fractions, so a task's N rows produce at most about N ** (2/3) blocks, and usually a few dozen.
    """
    score_counts_df = summarize(
        scores_df, [*keys, "predicted"], {"n": "count(1)", "events": "sum(actual)"}
    )
    blocks_df = score_counts_df.selectExpr(
        *keys, "predicted AS low", "predicted AS high", "n", "events"
    )
    pava = _make_pava_function(list(keys))

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if pooled_batches := list(map(pava, batches)):
            yield pava(pd.concat(pooled_batches))

    return (
        blocks_df.repartitionByRange(*keys, "low")
        .sortWithinPartitions(*keys, "low")
        .mapInPandas(pool_partition, blocks_df.schema)
        .groupBy(*keys)
        .applyInPandas(lambda blocks: pava(blocks.sort_values("low")), blocks_df.schema)
    )


def apply_isotonic(
    scores_df: DataFrame, blocks_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `calibrated`: linearly interpolated between blocks, clamped at both ends, and null for groups without blocks."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY low)"
    segments_df = blocks_df.selectExpr(
        *(f"{name} AS piece_{name}" for name in keys),
        f"IF(lag(low) {window} IS NULL, double('-inf'), low) AS start",
        "high",
        f"coalesce(lead(low) {window}, double('inf')) AS stop",
        "events / n AS level",
        f"coalesce(lead(events / n) {window}, events / n) AS next_level",
    ).selectExpr(
        "*", f"explode(sequence({_bin_expr('start')}, {_bin_expr('stop')})) AS bin"
    )
    same_group = " AND ".join(f"{name} = piece_{name}" for name in keys)
    join_condition = expr(
        f"{same_group} AND bin = {_bin_expr('predicted')} AND predicted >= start AND predicted < stop"
    )
    increment = "(next_level - level) * greatest(predicted - high, 0) / (stop - high)"
    return scores_df.join(
        materialize_lookup(segments_df), join_condition, "left"
    ).selectExpr(
        *scores_df.columns, f"least(level + {increment}, next_level) AS calibrated"
    )


def _bin_expr(score: str) -> str:
    return f"int(least(greatest({score}, 0D), 1D) * {LOOKUP_BINS})"


def _make_pava_function(keys: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a self-contained PAVA closure so that executors need only pandas, not this package."""

    def pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
        group_ids = blocks.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
        offsets = np.arange(len(blocks))
        sizes = blocks["n"].to_numpy()
        events = blocks["events"].to_numpy()
        while True:
            # Merge every run of non-increasing blocks in one step.
            is_increasing = events[:-1] * sizes[1:] < events[1:] * sizes[:-1]
            starts = np.flatnonzero(
                np.concatenate(
                    [[True], is_increasing | (np.diff(group_ids[offsets]) != 0)]
                )
            )
            if len(starts) == len(offsets):
                break
            offsets = offsets[starts]
            sizes = np.add.reduceat(sizes, starts)
            events = np.add.reduceat(events, starts)
        upper_bounds = np.maximum.reduceat(blocks["high"].to_numpy(), offsets)
        return blocks.iloc[offsets].assign(high=upper_bounds, n=sizes, events=events)

    return pool_adjacent_violators
