"""Test helpers for building small warehouses and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from almoner.sources.schemas import WAREHOUSE_SCHEMAS
from almoner.sources.tables import VersionedFolder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}

# Disable AQE partition coalescing so that groups in small test data still span multiple partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Default values for the non-null gift columns; tests can override them.
DEFAULT_GIFT = {
    name: 0
    for name, dtype in WAREHOUSE_SCHEMAS["gifts"].items()
    if dtype == "int" and name != "donation_n"
} | {
    "green_payment_amount": 0.0,
    "account_credit_balance": 0.0,
    "payment_type": "credit",
    "referral_source": "other",
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    def to_arrow_type(dtype):
        return ARROW_TYPES.get(dtype) or pa.decimal128(
            *map(int, re.findall(r"\d+", dtype))
        )

    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: to_arrow_type(dtype)
                for column, dtype in WAREHOUSE_SCHEMAS[table_name].items()
            }
        ),
    )


def write_warehouse(folder: Path, **tables: list[dict]) -> str:
    """Write every warehouse table as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name in WAREHOUSE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_gift_rows(*gifts: tuple) -> list[dict]:
    """Build gift rows from `(donor_id, payment_date, payment_amount)` tuples, each with an optional dict of column overrides."""
    return [
        DEFAULT_GIFT
        | {
            "gift_id": gift_id,
            "donor_id": donor_id,
            "payment_date": payment_date,
            "payment_amount": amount,
        }
        | dict(*overrides)
        for gift_id, (donor_id, payment_date, amount, *overrides) in enumerate(gifts)
    ]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in WAREHOUSE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result_df, query: str, folder: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result in column names, column order, types and rows."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within `tolerance`."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        column_names = getattr(actual_row, "__fields__", range(len(actual_row)))
        cells = zip(column_names, actual_row, expected_row, strict=True)
        differences = {
            name: (a, b) for name, a, b in cells if not _values_match(a, b, tolerance)
        }
        assert (
            not differences
        ), f"in the row starting {tuple(actual_row)[:4]}: {differences}"


def index_by_key(df, *keys: str) -> dict:
    """Collect the DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def settings(spark, changes: dict[str, object]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopping_before_commit(folder_name: str, after: int = 0):
    """Simulate a job failure between writing and committing the named table, letting its first `after` commits succeed."""
    original_commit = VersionedFolder.commit
    allowed_commits = iter(range(after))

    def commit_or_fail(table, name, **kwargs):
        if (
            table.folder.endswith(f"/{folder_name}")
            and next(allowed_commits, None) is None
        ):
            raise InterruptedError("stopped by the test")
        original_commit(table, name, **kwargs)

    with mock.patch.object(VersionedFolder, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )
