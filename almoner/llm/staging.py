"""Intermediate staging tables that persist for the lifetime of the Spark application."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from almoner.settings import overridden
from almoner.sources.folders import join_path, create_scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared scratch folder, where it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning. The upstream shuffle
    files are no longer needed after the write, so Spark may delete them immediately.
    """
    spark = df.sparkSession
    path = join_path(create_scratch_folder(spark), "rows")
    with overridden(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path, partitionBy=list(split_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
