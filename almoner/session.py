"""Spark session setup with recommended settings for these jobs. The settings never affect results."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Only the hottest join keys are salted; let adaptive query execution handle the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state for every key ever seen, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Feature tables have hundreds of columns; reduce planning and code generation overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "almoner",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `settings` override `spark-submit` options, which override `RECOMMENDED_SETTINGS`."""
    overrides = {
        "spark.app.name": app_name,
        **({"spark.master": master} if master else {}),
        **(settings or {}),
    }
    # spark-submit options are held in the JVM, so SparkConf sees them only after the Py4J gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submit_conf = SparkConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if not submit_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults | overrides).getOrCreate()
