"""Exact per-key aggregation that keeps tasks balanced under heavy key skew.

Nearly every donor has a handful of gifts, while a pooled account may have billions, so the two need
different plans. Small keys gain nothing from map-side aggregation, so their narrow rows are shuffled
once and later aggregations reuse that partitioning. A hot key must never be shuffled to a single
task: its rows are aggregated map-side, and its medians come from a range-partitioned sort.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.functions.aggregates import ComplexAggregate
from almoner.functions.sql import sql_literals, alias_expressions
from almoner.operators.frames import left_join_all, melt, summarize
from almoner.operators.ordering import (
    distribution,
    interpolate,
    quantile_position,
    value_at,
)
from almoner.operators.salting import join_lookup
from almoner.settings import hot_key_rows
from almoner.sources.folders import checkpoint

MAX_INLINE_KEYS = 10_000
HOT_FLAG_COLUMN = "_is_hot"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderStatistic:
    """The value at `position` in a group's sorted non-null values; `{n}` is a placeholder for their count."""

    value: str
    position: str
    kind: str = "double"


Measures = Mapping[str, str | OrderStatistic]


def median(value: str, where: str | None = None) -> OrderStatistic:
    return OrderStatistic(
        f"IF({where}, {value}, NULL)" if where else value, quantile_position(0.5)
    )


@dataclass(frozen=True)
class HotKeys:
    """A key column and a SQL condition matching its hot values. The condition is None if there are no hot keys.

    If there are too many hot keys to inline, they are stored in `table` and the condition checks a flag joined from it.
    """

    key: str
    condition: str | None
    table: DataFrame | None = None

    def gather(self, df: DataFrame, salt: str) -> DataFrame:
        """Repartition by key, colocating each small key's rows and spreading hot keys across partitions by `salt`.

        A later aggregation by the key then shuffles only one row per small key. This helps when
        the aggregation buffer is much wider than the input rows.
        """
        salt_columns = (
            [expr(f"IF({self.condition}, xxhash64({salt}), 0)")]
            if self.condition
            else []
        )
        return (
            self._marked(df).repartition(self.key, *salt_columns).drop(HOT_FLAG_COLUMN)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into small-key rows, repartitioned by key, and hot-key rows, not repartitioned (None if no key is hot)."""
        if self.condition is None:
            return df.repartition(self.key), None
        flagged_df = self._marked(df)
        small_df = flagged_df.filter(
            f"NOT {self.condition} OR {self.key} IS NULL"
        ).drop(HOT_FLAG_COLUMN)
        return small_df.repartition(self.key), flagged_df.filter(self.condition).drop(
            HOT_FLAG_COLUMN
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.table is None
            else join_lookup(df, self.table, [self.key], "left", self.key)
        )


def find_hot_keys(
    df: DataFrame, key: str, max_inline_keys: int = MAX_INLINE_KEYS
) -> HotKeys:
    """Find non-null hot keys by exact row count. A short list is inlined as a filter that can be pushed down to the scan."""
    hot_df = (
        df.groupBy(key)
        .count()
        .filter(f"count > {hot_key_rows(df.sparkSession)} AND {key} IS NOT NULL")
    )
    hot_values = [row[key] for row in hot_df.orderBy(key).take(max_inline_keys + 1)]
    if len(hot_values) > max_inline_keys:
        return HotKeys(
            key,
            f"({HOT_FLAG_COLUMN} IS NOT NULL)",
            checkpoint(hot_df.selectExpr(key, f"true AS {HOT_FLAG_COLUMN}")),
        )
    return HotKeys(
        key, f"({key} IN ({sql_literals(hot_values)}))" if hot_values else None
    )


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def select_order_statistics(measures: Measures) -> dict[str, OrderStatistic]:
    return {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, OrderStatistic)
    }


def split_measures_by_state_size(measures: Measures) -> tuple[Measures, Measures]:
    """Split measures into those with small aggregation state and those with large state."""
    large_state = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, ComplexAggregate | OrderStatistic)
    }
    return {
        name: measure for name, measure in measures.items() if name not in large_state
    }, large_state


def summarize_small_groups(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate measures, sorting each group's values in memory. Use only for groups that `find_hot_keys` found to be small."""
    array_exprs, statistic_exprs = {}, {}
    for name, statistic in select_order_statistics(measures).items():
        array_exprs[name] = f"sort_array(collect_list(double({statistic.value})))"
        position = statistic.position.format(n=f"size({name})")
        lower, upper = (
            f"get({name}, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        statistic_exprs[name] = (
            f"CAST({interpolate(lower, upper, position)} AS {statistic.kind})"
        )
    columns = {name: statistic_exprs.get(name, name) for name in measures}
    return summarize(df, keys, {**measures, **array_exprs}).selectExpr(
        *keys, *alias_expressions(columns)
    )


def summarize_large_groups(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate like `summarize_small_groups` for groups of any size, without moving a whole group to one task."""
    statistics = select_order_statistics(measures)
    aggregates = {
        name: measure for name, measure in measures.items() if name not in statistics
    }
    result = summarize(df, keys, {**aggregates, "_rows": "count(1)"})
    if statistics:
        values_df = melt(
            df,
            keys,
            {name: statistic.value for name, statistic in statistics.items()},
            "measure",
        )
        position_cases = " ".join(
            f"WHEN '{name}' THEN {statistic.position}"
            for name, statistic in statistics.items()
        )
        group_keys = [*keys, "measure"]
        statistics_df = summarize(
            distribution(values_df, group_keys),
            group_keys,
            {"picked": value_at(f"CASE measure {position_cases} END")},
        )
        columns = {
            name: f"CAST(max(IF(measure = '{name}', picked, NULL)) AS {statistic.kind})"
            for name, statistic in statistics.items()
        }
        result = left_join_all(result, keys, summarize(statistics_df, keys, columns))
    return result.selectExpr(*keys, *measures)
