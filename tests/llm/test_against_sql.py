import duckdb
import pytest

from almoner.llm import queries
from almoner.plain_sql import load_sql
from tests.support import SPARK_TYPES, assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "near_duplicate_groups",
        "benchmark_contamination",
        "frequent_line_removal",
    ],
)
def test_job_matches_reference_sql(spark, small, name):
    result_df = getattr(queries, name)(spark, small)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql(name))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(result_df.collect(), expected.fetchall())
