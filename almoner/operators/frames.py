"""Common DataFrame transformations, driven by `{name: SQL expression}` mappings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.functions.sql import literal, sql_literals, alias_expressions, quoted
from almoner.settings import broadcast_rows
from almoner.sources.folders import checkpoint

# Above this many rows, Spark skips codegen for `stack` and falls back to interpreted evaluation.
MAX_STACKED = 50


def summarize(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(aggregates)))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Mapping[str | int, str],
    var_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of `values`, with its key in `var_name` and its `value` as a double."""
    value_exprs = [f"CAST({value} AS DOUBLE)" for value in values.values()]
    if len(values) <= MAX_STACKED:
        pairs = ", ".join(
            f"{literal(label)}, {expr}"
            for label, expr in zip(values, value_exprs, strict=True)
        )
        return df.selectExpr(
            *id_columns, f"stack({len(values)}, {pairs}) AS ({var_name}, value)"
        )
    # The array is never empty; `posexplode_outer` stops Spark from building it again for an emptiness check.
    packed_df = df.selectExpr(
        *id_columns, f"array({', '.join(value_exprs)}) AS _values"
    )
    exploded_df = packed_df.selectExpr(
        *id_columns, "posexplode_outer(_values) AS (_place, value)"
    )
    return exploded_df.selectExpr(
        *id_columns, f"array({sql_literals(values)})[_place] AS {var_name}", "value"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def left_join_all(
    base_df: DataFrame, keys: Sequence[str], *others: DataFrame
) -> DataFrame:
    """Left-join DataFrames that have one row per key. Inputs already aggregated by the join key need no extra shuffle."""
    return reduce(
        lambda left, right: left.join(right, list(keys), "left"), others, base_df
    )


def left_join_wide(
    base_df: DataFrame, keys: Sequence[str], *others: DataFrame
) -> DataFrame:
    """Left-join like `left_join_all`, optimized for hundreds of columns.

    A join copies rows field by field but copies a struct in one operation. Each DataFrame's non-key
    columns are therefore packed into a struct for the joins and unpacked once at the end.
    """

    def pack_columns(index: int, df: DataFrame) -> DataFrame:
        fields = ", ".join(quoted(name) for name in df.columns if name not in keys)
        return df.selectExpr(*keys, f"struct({fields}) AS _part_{index}")

    first, *rest = (
        pack_columns(index, df) for index, df in enumerate([base_df, *others])
    )
    return left_join_all(first, keys, *rest).selectExpr(
        *keys, *(f"_part_{index}.*" for index in range(1 + len(rest)))
    )


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Let all consumers of a shuffled DataFrame reuse its scan and shuffle.

    Spark reuses an exchange only if every consumer reads the same rows and columns. This always-true
    filter blocks column pruning by referencing every column, and also blocks predicate pushdown.
    """
    return df.where(
        f"spark_partition_id() >= 0 OR hash({', '.join(map(quoted, df.columns))}) = 0"
    )


def has_values(df: DataFrame, column: str) -> bool:
    """Return whether the column exists and has at least one non-null value."""
    return (
        column in df.columns and not df.where(f"{quoted(column)} IS NOT NULL").isEmpty()
    )


def add_missing_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any missing `columns` as typed nulls."""
    return with_expressions(
        df,
        {
            name: f"CAST(NULL AS {dtype})"
            for name, dtype in columns.items()
            if name not in df.columns
        },
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is within the broadcast row limit. Triggers a count."""
    return df.count() <= broadcast_rows(df.sparkSession)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if its row count is within the limit."""
    df = checkpoint(df)
    return broadcast(df) if fits_broadcast(df) else df


def require_columns(
    present: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    present = set(present)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing)}")


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per feature or trial, without using Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
