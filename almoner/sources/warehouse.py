"""Read source tables by name using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.sql import alias_expressions
from almoner.operators.concurrency import map_concurrently
from almoner.operators.frames import require_columns
from almoner.sources.folders import FileSystem, join_path
from almoner.sources.schemas import WAREHOUSE_SCHEMAS, to_ddl


class Warehouse:
    """Source table reader: `warehouse["payments"]` reads `<folder>/payments.parquet`.

    `bindings` overrides individual tables by mapping a name to a DataFrame or to the name of a
    catalog table or view. A missing table or column raises an error that names it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        bindings: Mapping[str, DataFrame | str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.bindings = dict(bindings or {})
        self._checked: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, source: "Source") -> "Warehouse":
        """Resolve a job's `source` argument to a Warehouse."""
        return source if isinstance(source, Warehouse) else cls(spark, str(source))

    @property
    def identity(self) -> str:
        """Source identifier for lineage metadata. Bound DataFrames are identified by their plan's semantic hash."""
        binding_ids = (
            f"{name}={table if isinstance(table, str) else f'plan {table.semanticHash()}'}"
            for name, table in sorted(self.bindings.items())
        )
        return ", ".join([str(self.folder).rstrip("/"), *binding_ids])

    def __getitem__(self, name: str) -> DataFrame:
        columns = WAREHOUSE_SCHEMAS[name]
        if name not in self.bindings:
            self._check_files(name)
            return self.spark.read.schema(to_ddl(columns)).parquet(self._path(name))
        binding = self.bindings[name]
        df = self.spark.table(binding) if isinstance(binding, str) else binding
        require_columns(df.columns, columns, f"source table {name}")
        return df.selectExpr(
            *alias_expressions(
                {
                    column: f"CAST({column} AS {dtype})"
                    for column, dtype in columns.items()
                }
            )
        )

    def read(self, *names: str) -> list[DataFrame]:
        return map_concurrently(self.spark, self.__getitem__, names)

    def check(self, *names: str) -> None:
        """Fail fast if any of the tables is missing or lacks a required column."""
        self.read(*names)

    def _check_files(self, name: str) -> None:
        """Validate that the table and its columns exist, since an explicit schema reads missing columns as null."""
        if name not in self._checked:
            if not FileSystem(self.spark).exists(self._path(name)):
                raise FileNotFoundError(
                    f"source table {name} is missing from {self.folder}"
                )
            require_columns(
                self.spark.read.parquet(self._path(name)).columns,
                WAREHOUSE_SCHEMAS[name],
                f"source table {name}",
            )
            self._checked.add(name)

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise FileNotFoundError(
                f"source table {name} is not bound and no folder was given"
            )
        return join_path(self.folder, f"{name}.parquet")


Source = str | Warehouse
