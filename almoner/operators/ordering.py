"""Exact ranks, running totals and quantiles for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.functions.sql import alias_expressions
from almoner.operators.frames import with_expressions, summarize, union_all
from almoner.sources.folders import checkpoint


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum `<weight>_upto` and the group total `<weight>_total` for each weight.

    A window over a whole group would move that group to one task. Instead, the rows are range-partitioned
    into partitions of similar size. Each partition gets one offset row per group with the sums of all
    preceding partitions, and is then summed independently. Spark samples the range boundaries,
    so the data is checkpointed: a retried task must see the same partitions.

    `order_by` lists ascending sort expressions, which should uniquely identify rows within a group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*map(expr, [*keys, *order_by])).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    group_window = f"PARTITION BY {', '.join(keys)}"
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = summarize(
        partitioned_df, [*keys, "_slice"], {w: f"sum({w})" for w in weights}
    ).selectExpr(
        *keys,
        "_slice",
        "true AS _opening",
        *alias_expressions({w: f"sum({w}) OVER ({preceding_window})" for w in weights}),
        *alias_expressions(
            {f"{w}_total": f"sum({w}) OVER ({group_window})" for w in weights}
        ),
    )
    running_window = f"{group_window}, _slice ORDER BY _opening NULLS LAST, {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    running_sums = {f"{w}_upto": f"sum({w}) OVER ({running_window})" for w in weights}
    totals = {f"{w}_total": f"max({w}_total) OVER ({running_window})" for w in weights}
    combined_df = union_all([partitioned_df, offsets_df])
    if (num_partitions := partitioned_df.rdd.getNumPartitions()) > 1:
        # Assign one range per task; hash partitioning would give some tasks several and leave others idle.
        combined_df = combined_df.repartitionById(num_partitions, "_slice")
    return (
        with_expressions(combined_df, running_sums | totals)
        .filter("_opening IS NULL")
        .drop("_slice", "_opening")
    )


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    counted_df = with_running_totals(
        df.selectExpr("*", "1L AS _row"), keys, order_by, ["_row"]
    )
    numbered_df = with_expressions(
        counted_df, {"position": "_row_upto - 1", "group_size": "_row_total"}
    )
    return numbered_df.drop("_row", "_row_upto", "_row_total")


def distribution(
    df: DataFrame, keys: Sequence[str], counts: Mapping[str, str] | None = None
) -> DataFrame:
    """Return counts and cumulative counts for each group and distinct non-null `value`.

    `counts` maps column names to count aggregates and defaults to the row count `n`. Pass several
    to compute the distributions of multiple row subsets with a single sort.
    """
    counts = counts or {"n": "count(1)"}
    histogram_df = summarize(df.filter("value IS NOT NULL"), [*keys, "value"], counts)
    return with_running_totals(histogram_df, keys, ["value"], list(counts))


def value_at(position: str, count_column: str = "n") -> str:
    """Build an aggregate expression that returns the value at a zero-based position in a `distribution`.

    `position` is an expression in which `{n}` is a placeholder for the number of values. Fractional
    positions are interpolated linearly, and positions past the end return null.
    """
    position_expr = position.format(n=f"{count_column}_total")
    lower, upper = (
        f"min(IF({count_column}_upto > {round_fn}({position_expr}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"IF(max({count_column}_total) > 0, {interpolate(lower, upper, f'max({position_expr})')}, NULL)"


def quantile_position(quantile: float) -> str:
    return f"{quantile!r}D * ({{n}} - 1)"


def interpolate(lower: str, upper: str, position: str) -> str:
    return f"({lower} + ({upper} - {lower}) * (({position}) - floor({position})))"
