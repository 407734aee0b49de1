"""Check physical plans for the properties that keep jobs efficient on a large cluster."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from almoner.cli import JOBS
from almoner.defaults import RUN_DATE
from almoner.extracts.catalog import get_extract_builders
from almoner.features.giving import WINDOWED_MEASURES
from almoner.features.preferences import diversity_profile
from almoner.features.timeline import GiftTimeline
from almoner.operators.frames import melt
from almoner.plans.feature_store import StoreConfig, build_feature_store
from almoner.plans.snapshots import MONTH_STARTS, build_snapshots
from almoner.settings import BROADCAST_ROWS_SETTING, HOT_ROWS_SETTING
from almoner.sources.warehouse import Warehouse
from tests.support import settings

# Simulate tables too large to broadcast, and print plans without truncation.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_ROWS_SETTING: -1,
    "spark.sql.maxMetadataStringLength": 10_000,
}

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


def plan_of(rows) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def test_extracts_and_feature_store_broadcast_only_postal_areas(spark, awkward):
    warehouse = Warehouse(spark, awkward)
    with settings(spark, {HOT_ROWS_SETTING: 20}):
        dfs = [build() for build in get_extract_builders(warehouse, RUN_DATE).values()]
        dfs.append(build_feature_store(StoreConfig().events(spark, warehouse)))
    for plan in map(plan_of, dfs):
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
        assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) <= {
            "donor_zip",
            "donor_zip5",
        }


def test_feature_store_prepares_eligible_donor_gifts_once(spark, awkward):
    # Disable AQE so that reused exchanges appear in the plan before execution.
    with settings(spark, {HOT_ROWS_SETTING: 20, "spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(build_feature_store(StoreConfig().events(spark, awkward)))
    assert plan.count("gifts.parquet") == 2
    assert (
        len(re.findall(r"Join \[donor_id#\w+\], \[donor_id#\w+\], LeftSemi", plan)) >= 5
    )
    for upper_bound in (
        "sent_at,2024-12-01T05:00",
        "event_at,2024-12-01T05:00",
        "start_time,2024-11-25",
    ):
        assert f"LessThan({upper_bound})" in plan


def test_snapshots_explode_individual_gifts_only_for_median(spark, awkward):
    plan = plan_of(
        build_snapshots(
            GiftTimeline(Warehouse(spark, awkward)["gifts"], MONTH_STARTS[:12])
        )
    )
    assert sorted(
        "payment_amount" in line for line in plan.splitlines() if "Generate" in line
    ) == [False, True]


@pytest.mark.parametrize("years", [[2024], [2022, 2023, 2024]])
def test_gifts_are_shuffled_once_before_exploding_by_date(spark, awkward, years):
    timeline = GiftTimeline(
        Warehouse(spark, awkward)["gifts"], [date(year, 1, 1) for year in years]
    )
    for profile_df in (
        timeline.profile(WINDOWED_MEASURES),
        diversity_profile(timeline),
    ):
        _post_shuffle, pre_shuffle = plan_of(profile_df).split("Exchange")
        assert "Generate" not in pre_shuffle


@pytest.mark.parametrize(
    ("name", "pushed_filter", "unread_column"),
    [
        ("features_windowed", "LessThan(payment_date,2023-11-26)", "donor_lat_long"),
        (
            "horizon_labels",
            "GreaterThanOrEqual(payment_date,2024-07-01)",
            "project_category",
        ),
        (
            "extract_eligible_donors",
            "GreaterThanOrEqual(received_at,2023-01-01T00:00)",
            "batch_name",
        ),
        ("labels_email", "GreaterThanOrEqual(sent_at,2023-11-26T05:00)", "email_type"),
        ("features_email", "LessThan(sent_at,2023-12-01T05:00)", "unsubscribed_at"),
        ("features_share", "LessThan(event_at,2023-12-01T05:00)", "project_id"),
        ("features_site", "LessThan(start_time,2023-11-26)", "referrer"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward, name, pushed_filter, unread_column
):
    plan = plan_of(JOBS[name](spark, awkward))
    assert pushed_filter in plan
    assert unread_column not in plan


def test_melt_uses_whole_stage_codegen_for_wide_tables(spark):
    melted_df = melt(
        spark.range(2),
        ["id"],
        {f"c{n}": f"nullif(id * {n}, 7)" for n in range(60)},
        "name",
    )
    assert re.search(r"\*\(\d+\) Generate", plan_of(melted_df))
    expected = [
        (row_id, f"c{n}", None if row_id * n == 7 else row_id * n)
        for row_id in range(2)
        for n in range(60)
    ]
    assert (melted_df.columns, melted_df.collect()) == (
        ["id", "name", "value"],
        expected,
    )
