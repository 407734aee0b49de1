"""Salted lookup joins for tables skewed by hot or null join keys.

Adaptive query execution (AQE) can also split skewed joins, but it detects skew by compressed size,
and similar rows compress well. Hot keys are therefore salted here, and milder skew is left to Spark.
The join result never depends on which keys were salted.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from almoner.functions.sql import sql_literals, quoted
from almoner.operators.frames import fits_broadcast
from almoner.settings import hot_key_rows, shuffle_partitions

# Expected sample count for a key at the hot-key threshold. Very low counts may be sampling noise.
HOT_KEY_SAMPLE_COUNT = 100
SAMPLE_NOISE_COUNT = 7
# Only the most frequent keys are salted. Any other key accounts for less than 1/50,000 of the table.
MAX_SALTED_KEYS = 50_000
SALTS_PER_PARTITION = 4
SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each hot value of each join column, and a mostly unique row ID expression."""

    salts: Mapping[str, Mapping[object, int]]
    row_id: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_id: str) -> "Salting":
        """Build a salting plan by estimating key frequencies in one pass over the key columns.

        A key is hot if its row count exceeds `spark.almoner.hotKeyRows` or the average partition size,
        even if that is a tiny fraction of the table. Salt buckets are allocated in proportion to row count.
        """
        num_partitions = shuffle_partitions(df.sparkSession)
        hot_threshold = hot_key_rows(df.sparkSession)
        sample_rate = min(1.0, HOT_KEY_SAMPLE_COUNT / max(hot_threshold, 1))
        groupings = (
            df.select(*keys)
            .sample(sample_rate, seed=0)
            .groupingSets([[], *([key] for key in keys)], *keys)
        )
        counts_df = groupings.agg(F.count("*").alias("_seen")).filter(
            f"_seen > {SAMPLE_NOISE_COUNT}"
        )
        top_counts = counts_df.orderBy(desc("_seen")).take(MAX_SALTED_KEYS * len(keys))
        salts = {key: {} for key in keys}
        for *values, sample_count in top_counts:
            # The first row is the grand total.
            rows_per_partition = top_counts[0]["_seen"] / num_partitions
            num_salts = sample_count / min(
                hot_threshold * sample_rate or 1,
                rows_per_partition / SALTS_PER_PARTITION,
            )
            for key, value in zip(keys, values, strict=True):
                if value is not None and sample_count > min(
                    hot_threshold * sample_rate, rows_per_partition
                ):
                    salts[key][value] = min(
                        2 ** math.ceil(math.log2(num_salts)),
                        SALTS_PER_PARTITION * num_partitions,
                    )
        return cls(salts, row_id)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str,
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join on `key`.

        A hot key's rows are spread across salt buckets, and its lookup rows are replicated to each
        bucket. Rows with a null key are spread across all partitions and need no replication.
        """
        num_salts_expr = self._shares(key)
        num_null_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        # Hashing the partition ID spreads even exact duplicate rows, and is stable across task retries.
        salt = f"pmod(hash({self.row_id}, spark_partition_id()), IF({key} IS NULL, {num_null_salts}, {num_salts_expr}))"
        joined_df = df.selectExpr("*", f"{salt} AS {SALT_COLUMN}").join(
            self.copies(lookup_df, key), [key, *also_on, SALT_COLUMN], how
        )
        lookup_columns = [
            name for name in joined_df.columns if name not in (*df.columns, SALT_COLUMN)
        ]
        return joined_df.selectExpr(*map(quoted, [*df.columns, *lookup_columns]))

    def copies(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate each lookup row once per salt bucket of its key."""
        return lookup_df.selectExpr(
            "*", f"explode(sequence(0, {self._shares(key)} - 1)) AS {SALT_COLUMN}"
        )

    def _shares(self, key: str) -> str:
        """Build an expression for the salt count of a row's key. Counts are powers of two, so a few `IN` checks suffice."""
        values_by_count = defaultdict(list)
        for value, count in self.salts[key].items():
            values_by_count[count].append(value)
        cases = " ".join(
            f"WHEN {key} IN ({sql_literals(values)}) THEN {count}"
            for count, values in values_by_count.items()
        )
        return f"CASE {cases} ELSE 1 END" if cases else "1"


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot values of the first join key by `row_id`."""
    return Salting.of(df, keys[:1], row_id).join(df, lookup_df, keys[0], how, keys[1:])


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Join a narrow, materialized lookup table, using a broadcast join if its row count allows and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, row_id)
