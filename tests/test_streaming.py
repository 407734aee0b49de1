"""Test that streaming results match batch results regardless of file boundaries or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from almoner.extracts.emails import EMAIL_MONTH_KEY, email_months
from almoner.extracts.shares import SHARE_MONTH_KEY, share_months
from almoner.extracts.site import session_rows, site_days
from almoner.features.assembly import GIFT_MEASURES
from almoner.features.timeline import GiftTimeline
from almoner.settings import HOT_ROWS_SETTING
from almoner.sources.tables import KeyedTable
from almoner.sources.warehouse import Warehouse
from almoner.streaming import jobs, rollups
from almoner.streaming.lookups import StreamSalting
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    settings,
    stopping_before_commit,
)


def batch_share_months(warehouse):
    events_df = warehouse["share_events"]
    distinct_counts_df = share_months(events_df.distinct()).withColumnRenamed(
        "share_event_count", "distinct_event_count"
    )
    combined_df = share_months(events_df).unionByName(
        distinct_counts_df, allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*SHARE_MONTH_KEY)
        .sum("share_event_count", "distinct_event_count")
        .toDF(*combined_df.columns)
    )


STREAMS = {
    "live_share_months": (
        "share_events",
        lambda spark, source, stream_source, output_dir: jobs.follow_share_months(
            spark, stream_source, output_dir
        ),
        batch_share_months,
    ),
    "live_email_months": (
        "emails",
        jobs.follow_email_months,
        lambda warehouse: email_months(
            *warehouse.read("emails", "persons"), date(2000, 1, 1)
        ),
    ),
    "live_site_days": (
        "web_sessions",
        jobs.follow_site_days,
        lambda warehouse: site_days(
            session_rows(*warehouse.read("web_sessions", "web_users", "persons"))
        ),
    ),
    "live_lifetime_giving": (
        "gifts",
        lambda spark, source, stream_source, output_dir: jobs.follow_lifetime_giving(
            spark, stream_source, output_dir
        ),
        lambda warehouse: GiftTimeline(warehouse["gifts"], [date(2100, 1, 1)]).profile(
            GIFT_MEASURES
        ),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_restart_and_late_files(
    spark, awkward, tmp_path, name
):
    table_name, run_stream, run_batch = STREAMS[name]
    arrow_table = pq.read_table(f"{awkward}/{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    (input_dir := tmp_path / "arrivals").mkdir()
    stream_source = jobs.FileStreamSource(
        str(input_dir), files_per_batch=1, state_partitions=3
    )

    def write_part_file(part):
        pq.write_table(
            arrow_table.take(shuffled_indices[part::3]),
            input_dir / f"part-{part}.parquet",
        )

    write_part_file(0)
    write_part_file(1)
    with stopping_before_commit(name, after=1):
        run_stream(spark, awkward, stream_source, str(tmp_path))
    write_part_file(2)
    # Treat every repeated key as a hot key on restart. State must be restored even though the query plan changes.
    with settings(spark, {HOT_ROWS_SETTING: 0}):
        result_df = run_stream(spark, awkward, stream_source, str(tmp_path))
    assert_same_rows(
        result_df.collect(),
        run_batch(Warehouse(spark, awkward)).select(result_df.columns).collect(),
    )
    assert (
        len(
            list((tmp_path / name / "stream_checkpoint" / "state" / "0").glob("[0-9]*"))
        )
        == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_initially_empty_stream_salts_new_hot_key(spark, awkward, tmp_path):
    (input_dir := tmp_path / "arrivals").mkdir()
    stream_source = jobs.FileStreamSource(
        str(input_dir), interval="1 second", state_partitions=2, watch_seconds=0.5
    )
    table = KeyedTable(spark, str(tmp_path / "live_email_months"), EMAIL_MONTH_KEY)
    emails = [
        {"email_id": email_id, "user_id": 1, "sent_at": datetime(2024, 5, 5)}
        for email_id in range(6_000)
    ]

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    rollup_patch = mock.patch.object(
        rollups, "running_email_months", wraps=rollups.running_email_months
    )
    with rollup_patch as rollup_spy, ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            jobs.follow_email_months, spark, awkward, stream_source, str(tmp_path)
        )
        try:
            wait_for(lambda: spark.streams.active)
            pq.write_table(
                make_arrow_table("emails", emails), tmp_path / "emails.parquet"
            )
            (tmp_path / "emails.parquet").rename(input_dir / "emails.parquet")
            wait_for(
                lambda: rollup_spy.call_count == 2
                and spark.streams.active
                and table.exists()
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [
        list(call.args[2].salts["user_id"]) for call in rollup_spy.call_args_list
    ] == [[], [1]]
    assert [row.email_sent_count for row in job_future.result().collect()] == [6_000]


@pytest.mark.parametrize(
    ("rollup", "tables", "key", "row_id"),
    [
        (rollups.running_email_months, ("emails", "persons"), "user_id", "email_id"),
        (
            rollups.running_site_days,
            ("web_sessions", "web_users", "persons"),
            "web_user_id",
            "session_id",
        ),
    ],
)
def test_micro_batch_does_not_shuffle_or_sort_static_table(
    spark, awkward, tmp_path, rollup, tables, key, row_id
):
    stream_table, *static_tables = tables
    (input_dir := tmp_path / "arrivals").mkdir()
    pq.write_table(
        pq.read_table(f"{awkward}/{stream_table}.parquet"), input_dir / "rows.parquet"
    )
    salting = StreamSalting({key: {1: 4}}, row_id)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lookup_dfs = Warehouse(spark, awkward).read(*static_tables)
        totals_df = rollup(
            jobs.FileStreamSource(str(input_dir)).read(spark, stream_table),
            *lookup_dfs,
            salting,
        )
        writer = (
            totals_df.writeStream.outputMode("update")
            .format("noop")
            .trigger(availableNow=True)
        )
        with settings(spark, {"spark.sql.shuffle.partitions": 2}):
            query = writer.start(checkpointLocation=str(tmp_path / "state"))
        query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    salting.release()
    _join_line, left_child_line, *remaining_lines = plan[
        plan.index("SortMergeJoin") : plan.index("InMemoryRelation")
    ].splitlines()
    # The explain output marks a join's left subtree with a column of colons.
    static_side = [
        line for line in remaining_lines if line[left_child_line.index(":-")] != ":"
    ]
    assert "InMemoryTableScan" in "".join(static_side)
    assert not [line for line in static_side if "Exchange" in line or "Sort" in line]


@pytest.mark.parametrize(
    "follow", [jobs.follow_lifetime_giving, jobs.follow_share_months]
)
def test_empty_stream_source_produces_empty_table(spark, tmp_path, follow):
    result_df = follow(spark, jobs.FileStreamSource(str(tmp_path)))
    assert (result_df.collect(), result_df.columns[0]) == ([], "donor_id")
