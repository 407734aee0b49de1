"""Streaming jobs that read Parquet files as they arrive in a folder and upsert aggregates by key.

Each job resumes from its checkpoint. Writes are idempotent: a micro-batch replayed after a
restart upserts the same aggregates, leaving the table unchanged.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from almoner.extracts.emails import EMAIL_MONTH_KEY
from almoner.extracts.shares import SHARE_MONTH_KEY
from almoner.extracts.site import DAY_KEY
from almoner.operators.frames import create_small_frame
from almoner.operators.salting import Salting
from almoner.settings import SHUFFLE_PARTITIONS_SETTING, overridden, shuffle_partitions
from almoner.sources.folders import join_path, resolve_output_folder
from almoner.sources.schemas import WAREHOUSE_SCHEMAS, to_ddl
from almoner.sources.tables import KeyedTable
from almoner.sources.warehouse import Source, Warehouse
from almoner.streaming import rollups
from almoner.streaming.lookups import StreamSalting

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source backed by a folder of Parquet files for one warehouse table.

    Without a trigger `interval`, such as "5 minutes", a job processes the available files and stops.
    `state_partitions` is fixed when the stream first starts and defaults to the session's shuffle partitions.
    Jobs with a join scan new files for hot keys every `watch_seconds`.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None
    watch_seconds: float = 60

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(WAREHOUSE_SCHEMAS[table]))
        # By default, Spark ignores files more than a week older than the newest file.
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        ).parquet(self.folder)


class HotKeyMonitor:
    """Track hot join key values across all files received by a streaming source."""

    def __init__(
        self,
        spark: SparkSession,
        feed: FileStreamSource,
        table: str,
        key: str,
        row_id: str,
    ):
        self._reader = spark.read.schema(to_ddl(WAREHOUSE_SCHEMAS[table]))
        self._folder = feed.folder
        self._key, self._row_id = key, row_id
        self._seen: set[str] = set()
        self._salts: dict[object, int] = {}
        self.finds_more()

    def finds_more(self) -> bool:
        """Update salt counts from the key column of new files and return whether any count increased."""
        new_files = sorted(
            set(self._reader.parquet(self._folder).inputFiles()) - self._seen
        )
        if not new_files:
            return False
        self._seen.update(new_files)
        detected = Salting.of(
            self._reader.parquet(*map(unquote, new_files)), [self._key], self._row_id
        )
        increased = {
            value: salts
            for value, salts in detected.salts[self._key].items()
            if salts > self._salts.get(value, 1)
        }
        self._salts |= increased
        return bool(increased)

    def salting(self) -> StreamSalting:
        """Return a salting strategy for the hot keys detected so far."""
        return StreamSalting({self._key: dict(self._salts)}, self._row_id)


def follow_share_months(
    spark: SparkSession, feed: FileStreamSource, output: str | None = None
) -> DataFrame:
    """Incrementally update monthly share counts, handling late and duplicate share events."""
    aggregated_df = rollups.running_share_months(feed.read(spark, "share_events"))
    return upsert_stream(
        _get_sink_table(spark, output, "live_share_months", SHARE_MONTH_KEY),
        feed,
        aggregated_df,
    )


def follow_email_months(
    spark: SparkSession,
    source: Source,
    feed: FileStreamSource,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly email rollup as later versions of an email add opens and clicks."""
    persons = Warehouse.at(spark, source)["persons"]
    return upsert_joined_stream(
        _get_sink_table(spark, output, "live_email_months", EMAIL_MONTH_KEY),
        feed,
        lambda salting: rollups.running_email_months(
            feed.read(spark, "emails"), persons, salting
        ),
        HotKeyMonitor(spark, feed, "emails", "user_id", "email_id"),
    )


def follow_site_days(
    spark: SparkSession,
    source: Source,
    feed: FileStreamSource,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update daily site activity per known person from raw session rows."""
    lookups = Warehouse.at(spark, source).read("web_users", "persons")
    return upsert_joined_stream(
        _get_sink_table(spark, output, "live_site_days", DAY_KEY),
        feed,
        lambda salting: rollups.running_site_days(
            feed.read(spark, "web_sessions"), *lookups, salting
        ),
        HotKeyMonitor(spark, feed, "web_sessions", "web_user_id", "session_id"),
    )


def follow_lifetime_giving(
    spark: SparkSession, feed: FileStreamSource, output: str | None = None
) -> DataFrame:
    """Incrementally update lifetime giving metrics per donor, handling out-of-order gifts."""
    aggregated_df = rollups.running_lifetime_giving(feed.read(spark, "gifts"))
    return upsert_stream(
        _get_sink_table(spark, output, "live_lifetime_giving", ["donor_id"]),
        feed,
        aggregated_df,
    )


def upsert_stream(
    table: KeyedTable, feed: FileStreamSource, aggregated_df: DataFrame
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation and return the table once the query terminates."""
    _run_stream(table, feed, aggregated_df, is_outdated=lambda: False)
    return _read_or_empty(table, aggregated_df)


def upsert_joined_stream(
    table: KeyedTable,
    feed: FileStreamSource,
    build_aggregation: Callable[[Salting], DataFrame],
    monitor: HotKeyMonitor,
) -> DataFrame:
    """Like `upsert_stream`, but for an aggregation over a stream-static join.

    A running query cannot change its plan, so when a key becomes hot, the query is stopped and
    restarted from its checkpoint with updated salting.
    """
    while True:
        salting = monitor.salting()
        try:
            aggregated_df = build_aggregation(salting)
            if _run_stream(table, feed, aggregated_df, monitor.finds_more):
                return _read_or_empty(table, aggregated_df)
        finally:
            salting.release()
        log.info("restarting the stream into %s with a new plan", table.folder)


def _run_stream(
    table: KeyedTable,
    feed: FileStreamSource,
    aggregated_df: DataFrame,
    is_outdated: Callable[[], bool],
) -> bool:
    """Run a streaming query, returning True if it terminates or False if stopped because its plan `is_outdated`."""
    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        aggregated_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _batch_id: table.upsert(batch_df))
        .option("checkpointLocation", join_path(table.folder, "stream_checkpoint"))
        .trigger(**trigger)
    )
    # A query copies the session config on startup, so the override is only needed around start().
    with overridden(
        table.spark,
        SHUFFLE_PARTITIONS_SETTING,
        feed.state_partitions or shuffle_partitions(table.spark),
    ):
        query = writer.start()
    try:
        while (
            not (terminated := query.awaitTermination(feed.watch_seconds))
            and not is_outdated()
        ):
            continue
    finally:
        query.stop()
    return terminated


def _read_or_empty(table: KeyedTable, aggregated_df: DataFrame) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else create_small_frame(table.spark, [], to_ddl(dict(aggregated_df.dtypes)))
    )


def _get_sink_table(
    spark: SparkSession, output: str | None, name: str, keys: Sequence[str]
) -> KeyedTable:
    return KeyedTable(
        spark, join_path(resolve_output_folder(spark, output), name), keys
    )
