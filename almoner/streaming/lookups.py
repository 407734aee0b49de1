"""Stream-static joins where the static table is too large to broadcast."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from almoner.operators.salting import SALT_COLUMN, Salting
from almoner.settings import shuffle_partitions


@dataclass(frozen=True)
class StreamSalting(Salting):
    """A salting strategy that repartitions and sorts lookup tables once, then caches them on the executors.

    Spark would otherwise re-read and shuffle the static table for every micro-batch. With caching,
    only the micro-batch is shuffled. Partitions lost to an executor failure are recomputed.
    """

    _resident: list[DataFrame] = field(
        default_factory=list, init=False, compare=False, repr=False
    )

    def copies(self, lookup: DataFrame, key: str) -> DataFrame:
        partitioned_df = (
            super()
            .copies(lookup, key)
            .repartition(shuffle_partitions(lookup.sparkSession), key, SALT_COLUMN)
        )
        cached_df = partitioned_df.sortWithinPartitions(key, SALT_COLUMN).persist()
        self._resident.append(cached_df)
        # Spark only uses a cached table's partitioning and sort order once the cache is materialized.
        cached_df.count()
        return cached_df

    def release(self) -> None:
        """Unpersist the lookup tables. Call this after the query that uses them has stopped."""
        while self._resident:
            self._resident.pop().unpersist()
