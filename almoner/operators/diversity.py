"""Per-group diversity metrics, computed over several dimensions at once.

Both implementations return these columns for each key and named dimension:

    <name>_values      the number of distinct values
    <name>_entropy     the entropy of the value distribution
    <name>_top_amount  the largest total amount for a single value
    <name>_top_id      the id with the largest total in cents, with ties broken by smallest id

Nulls are ignored. If all values are null, the count is 0 and the other metrics are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from almoner.functions.aggregates import (
    FINE_SMOOTHING,
    entropy_term,
    filtered_agg,
    sum_where,
)
from almoner.functions.sql import round_to_cents, literal
from almoner.operators.frames import summarize

_RANK_KEY = f"struct(0 - {round_to_cents('amount')} AS shortfall, id)"


def unpivot_dimensions(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` to long format, with the column index in `dimension` and the value in `id` or `text`."""
    dtypes = dict(df.dtypes)
    entries = (
        (
            f"{index}, CAST(NULL AS BIGINT), {column}"
            if dtypes[column] == "string"
            else f"{index}, CAST({column} AS BIGINT), CAST(NULL AS STRING)"
        )
        for index, column in enumerate(columns)
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(columns)}, {', '.join(entries)}) AS (dimension, id, text)",
    )


def small_group_diversity(
    rows: DataFrame, keys: Sequence[str], dimensions: Mapping[str, str], amount: str
) -> DataFrame:
    """Compute diversity metrics from simple sums, for groups of up to about a million rows.

    Every proportion `p` in such a group is much larger than the smoothing term `e`, so `p * ln(p + e)` equals
    `p * ln(p) + e - e * e / (2 * p)` to ten digits. That form can be aggregated before the group size is known.
    """
    smoothing = literal(FINE_SMOOTHING)
    aggregates = {}
    for index, name in enumerate(dimensions):
        condition = f"known AND dimension = {index}"
        size = sum_where("frequency", condition)
        distinct_count = f"count_if({condition})"
        unsmoothed = f"({size} * ln({size}) - {sum_where('frequency * ln(frequency)', condition)}) / {size}"
        correction = f"{smoothing} * ({distinct_count} - {smoothing} * {size} * {sum_where('0.5D / frequency', condition)})"
        aggregates |= {
            f"{name}_values": distinct_count,
            f"{name}_entropy": f"{unsmoothed} - {correction}",
            f"{name}_top_amount": filtered_agg("max(amount)", condition),
            f"{name}_top_id": filtered_agg(f"min({_RANK_KEY})", condition) + ".id",
        }
    return summarize(
        _aggregate_by_value(rows, keys, dimensions, amount), keys, aggregates
    )


def large_group_diversity(
    rows: DataFrame, keys: Sequence[str], dimensions: Mapping[str, str], amount: str
) -> DataFrame:
    """Compute diversity metrics for groups of any size.

    Entropy depends only on how many values occur at each frequency. A group of N rows has fewer
    than sqrt(2N) distinct frequencies, so the collected list stays small even for a hot key.
    """
    per_frequency = summarize(
        _aggregate_by_value(rows, keys, dimensions, amount),
        [*keys, "dimension", "known", "frequency"],
        {
            "value_count": "count(1)",
            "top_amount": "max(amount)",
            "top": f"min({_RANK_KEY})",
        },
    )
    aggregates = {}
    for index, name in enumerate(dimensions):
        condition = f"known AND dimension = {index}"
        size = sum_where("frequency * value_count", condition)
        frequencies = filtered_agg(
            "collect_list(struct(frequency, value_count))", condition
        )
        aggregates |= {
            f"{name}_values": f"coalesce({sum_where('value_count', condition)}, 0)",
            f"{name}_entropy": f"""aggregate(
                IF({size} > 0, sort_array({frequencies}), NULL), 0D,
                (entropy, entry) -> entropy + entry.value_count * {entropy_term("entry.frequency", size)})""",
            f"{name}_top_amount": filtered_agg("max(top_amount)", condition),
            f"{name}_top_id": filtered_agg("min(top)", condition) + ".id",
        }
    return summarize(per_frequency, keys, aggregates)


def _aggregate_by_value(
    rows: DataFrame, keys: Sequence[str], dimensions: Mapping[str, str], amount: str
) -> DataFrame:
    return summarize(
        unpivot_dimensions(rows, [*keys, amount], list(dimensions.values())),
        [*keys, "dimension", "id", "text"],
        {
            "frequency": "count(1)",
            "amount": sum_where(amount),
            "known": "id IS NOT NULL OR text IS NOT NULL",
        },
    )
