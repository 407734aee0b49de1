"""Utilities for shared cluster storage and small-file I/O on any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A Parquet file can be split across tasks only at row group boundaries.
ROW_GROUP_BYTES = 8 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="almoner-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def generate_run_name() -> str:
    """Generate a unique run folder name that sorts chronologically."""
    return f"run_{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a new run path under the shared folder."""
    return output or join_path(get_shared_folder(spark), "almoner", generate_run_name())


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = join_path(
        get_shared_folder(spark), "almoner", f"scratch_{uuid.uuid4().hex}"
    )
    fs, hadoop_path = FileSystem(spark).locate(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files, which are splittable and support column pruning."""
    folder = join_path(create_scratch_folder(rows.sparkSession), "rows")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


class FileSystem:
    """Hadoop FileSystem wrapper for file and folder operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession):
        self._java = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._java, "org.apache.hadoop.fs.Path")

    def locate(self, path: str):
        """Return the Hadoop FileSystem and Path objects for `path`."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def write_json(self, path: str, content: object) -> None:
        """Atomically create a JSON file. Raises FileExistsError if it already exists."""
        fs, hadoop_path = self.locate(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def read_json(self, path: str):
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
