"""Versioned result tables with atomic commits.

Overwriting a folder in place deletes the old rows before the new ones are written, so a merge
cannot read them. Instead, each write goes to a new numbered subfolder and becomes visible only
once its `_commit.json` manifest lists the folders that make up the table. An interrupted job leaves
the table unchanged. Old versions are never deleted, and concurrent writers are not supported.
"""

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.sql import quoted
from almoner.operators.concurrency import map_concurrently
from almoner.operators.frames import create_small_frame, summarize, union_all
from almoner.sources.csv_files import read_csv, write_csv
from almoner.sources.folders import FileSystem, join_path, resolve_output_folder
from almoner.sources.schemas import to_ddl

log = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"


class VersionedFolder:
    """A folder with one numbered subfolder per version. The latest committed version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.files = FileSystem(spark)

    def exists(self) -> bool:
        return self._current_name() is not None

    def current(self) -> dict:
        """Return the current commit manifest, with the version name under `version`."""
        version = self._current_name()
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self.files.read_json(join_path(self.folder, version, COMMIT_FILE)) | {
            "version": version
        }

    def next_name(self) -> str:
        """Return the next version name, skipping those used by committed or interrupted writes."""
        return f"v{max((int(version[1:]) for version in self._names()), default=0) + 1:08d}"

    def commit(self, name: str, **content) -> None:
        self.files.write_json(join_path(self.folder, name, COMMIT_FILE), content)
        log.info("wrote %s", join_path(self.folder, name))

    def superseded(self) -> list[str]:
        """Return the paths of older versions that are no longer referenced, for a retention job to delete."""
        manifest = self.current()
        referenced = {folder.split("/")[0] for folder in manifest.get("folders", [])}
        return [
            join_path(self.folder, version)
            for version in self._names()
            if version < manifest["version"] and version not in referenced
        ]

    def _names(self) -> list[str]:
        return [
            name
            for name in self.files.names(self.folder)
            if re.fullmatch(r"v\d{8}", name)
        ]

    def _current_name(self) -> str | None:
        committed = (
            v
            for v in reversed(self._names())
            if self.files.exists(join_path(self.folder, v, COMMIT_FILE))
        )
        return next(committed, None)


class Table(VersionedFolder):
    """A versioned Parquet table that is fully replaced on each write."""

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: str
    ) -> DataFrame:
        """Replace the table's contents with `rows` and read them back. `notes` are saved as commit metadata."""
        version = self.next_name()
        columns = dict(rows.dtypes)
        self._write(rows, join_path(self.folder, version), partition_by)
        self.commit(version, columns=columns, folders=[version], notes=notes)
        return self._load([version], columns)

    def read(self) -> DataFrame:
        manifest = self.current()
        return self._load(manifest["folders"], manifest["columns"])

    def build_once(
        self,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        **notes: str,
    ) -> None:
        """Build and replace the table, unless the current version was committed with the same `notes`."""
        if self.exists() and self.current()["notes"] == notes:
            log.info("%s is up to date", self.folder)
        else:
            self.replace(build(), partition_by, **notes)

    def _write(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        rows.write.partitionBy(*partition_by).parquet(path)

    def _load(self, folders: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        if not folders:
            return create_small_frame(self.spark, [], to_ddl(columns))
        df = self.spark.read.schema(to_ddl(columns)).parquet(
            *(join_path(self.folder, name) for name in folders)
        )
        return (
            df if df.columns == list(columns) else df.selectExpr(*map(quoted, columns))
        )


class CsvTable(Table):
    """A table stored as CSV files with headers, for consumers outside Spark."""

    def _write(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        write_csv(rows, path)

    def _load(self, folders: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        return read_csv(
            self.spark, [join_path(self.folder, name) for name in folders], columns
        )


class PartitionedTable(Table):
    """A table partitioned by day or month. Overwriting a partition leaves the others untouched."""

    def __init__(self, spark: SparkSession, folder: str, period_column: str):
        super().__init__(spark, folder)
        self.period_column = period_column

    def periods(self) -> dict[str, str | None]:
        """Map each written period to its partition folder, or to None if the partition is empty."""
        return self.current()["periods"] if self.exists() else {}

    def replace_periods(
        self, rows: DataFrame, periods: Iterable[object], **notes: str
    ) -> None:
        """Overwrite the partitions for `periods` with `rows`. Periods with no matching rows become empty."""
        version = self.next_name()
        path = join_path(self.folder, version)
        self._write(
            rows.selectExpr("*", f"CAST({self.period_column} AS STRING) AS period"),
            path,
            ["period"],
        )
        written_partitions = self.files.names(path)
        partition_folders = self.periods() | {
            str(period): (
                f"{version}/period={period}"
                if f"period={period}" in written_partitions
                else None
            )
            for period in periods
        }
        folders = sorted(filter(None, partition_folders.values()))
        self.commit(
            version,
            columns=dict(rows.dtypes),
            folders=folders,
            periods=partition_folders,
            notes=notes,
        )

    def read_periods(self, periods: Iterable[object]) -> DataFrame:
        manifest = self.current()
        return self._load(
            sorted(
                {manifest["periods"].get(str(period)) for period in periods} - {None}
            ),
            manifest["columns"],
        )


class KeyedTable(Table):
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key.

    Once a generation accumulates `compact_after` folders, they are compacted into one folder of the
    next generation. This keeps reads cheap while rewriting older rows progressively less often.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.compact_after = compact_after

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace one row per key. This operation is idempotent."""
        version = self.next_name()
        manifest = self.current() if self.exists() else {"folders": []}
        generations = dict.fromkeys(manifest["folders"], 0) | manifest.get(
            "generations", {}
        )
        rows, target_generation = rows.selectExpr("*", f"'{version}' AS _version"), 0
        while list(generations.values()).count(target_generation) >= self.compact_after:
            target_generation += 1
        if folders_to_compact := [
            folder
            for folder, generation in generations.items()
            if generation < target_generation
        ]:
            rows = self._newest(
                union_all([rows, self._load(folders_to_compact, manifest["columns"])])
            )
        self._write(rows, join_path(self.folder, version))
        updated_generations = {
            folder: generation
            for folder, generation in generations.items()
            if generation >= target_generation
        } | {version: target_generation}
        self.commit(
            version,
            columns=dict(rows.dtypes),
            folders=list(updated_generations),
            generations=updated_generations,
            notes={},
        )

    def read(self) -> DataFrame:
        return self._newest(super().read()).drop("_version")

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in changes_df.columns if name not in self.keys]
        return summarize(
            changes_df,
            self.keys,
            {name: f"max_by({quoted(name)}, _version)" for name in value_columns},
        )


def publish(rows: DataFrame, output: str | None, name: str) -> DataFrame:
    """Replace the table `name` in the output folder and return its stored rows."""
    spark = rows.sparkSession
    return Table(spark, join_path(resolve_output_folder(spark, output), name)).replace(
        rows
    )


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Publish multiple tables concurrently."""
    published_dfs = map_concurrently(
        spark, lambda name: publish(tables[name], output, name), tables
    )
    return dict(zip(tables, published_dfs, strict=True))
