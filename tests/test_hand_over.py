"""Tests for reloading exported extracts as inputs to the feature pipeline."""

from unittest import mock

from almoner.defaults import RUN_DATE
from almoner.features.events import conform_to_gift_schema
from almoner.operators.frames import create_small_frame, add_missing_columns
from almoner.plans import end_to_end
from almoner.sources.schemas import EXTRACT_SCHEMAS
from tests.support import assert_same_rows


def test_reload_parses_only_event_extracts_and_persists_gift_ids(spark, empty):
    base_df = create_small_frame(
        spark,
        [(1, RUN_DATE), (2, RUN_DATE), (3, None)],
        "donor_id bigint, payment_date date",
    )
    extracts = {
        name: add_missing_columns(base_df, columns).select(*columns)
        for name, columns in EXTRACT_SCHEMAS.items()
    }
    extracts["donor_aggregates"] = base_df.selectExpr(
        "string(raise_error('parsed in vain')) AS donor_id"
    )
    mock_tables = {
        name: mock.Mock(
            read=mock.Mock(return_value=df), current=lambda: {"version": "v1"}
        )
        for name, df in extracts.items()
    }
    with mock.patch.object(end_to_end, "export_extracts", return_value=mock_tables):
        load_events, _ = end_to_end._export_and_reload_events(
            spark, empty, "out", RUN_DATE
        )
    stored_gifts = spark.read.parquet(*load_events().gifts.inputFiles()).collect()
    assert len({gift.gift_id for gift in stored_gifts}) == 2
    assert_same_rows(
        stored_gifts,
        conform_to_gift_schema(extracts["gift_records"]).collect(),
        tolerance=0,
    )
