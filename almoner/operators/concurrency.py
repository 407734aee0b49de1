"""Submit independent Spark jobs concurrently so that short jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS_SETTING = "spark.almoner.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map `func` over `items`, preserving order, in threads that inherit the caller's job group and scheduler pool."""
    max_workers = int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        # One wrapper per item: each thread needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run the tasks in a thread pool and return their results in order."""
    return map_concurrently(spark, lambda task: task(), tasks)
