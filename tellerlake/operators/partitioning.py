"""Partition sizing and skew detection for tables and groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Hard limit on the bucket count, which also bounds the size of per-bucket metadata under any configuration.
MAX_BUCKETS = 65_536
_BUCKETS_PER_PARTITION = 4
ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 100


def get_bucket_count(rows: DataFrame) -> int:
    """Return the bucket count: several per shuffle partition, so that hashing fills the partitions evenly."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(_BUCKETS_PER_PARTITION * shuffle_partitions, MAX_BUCKETS)


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `keys`, using the estimated `row_count` to target `ROWS_PER_TASK` rows per partition.

    An aggregation or window whose keys include these needs no further shuffle, and its per-task memory
    does not grow with the table.
    """
    if row_count <= ROWS_PER_TASK:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = -(-row_count // (ROWS_PER_TASK * cores))
    return rows.repartition(min(tasks_per_core * cores, MAX_BUCKETS), *keys)


def has_skewed_key(rows: DataFrame, keys: Sequence[str], row_count: int) -> bool:
    """Estimate from a sample whether any non-null key has more than `ROWS_PER_TASK` rows.

    `row_count` is an upper bound on the number of input rows.
    """
    if row_count <= ROWS_PER_TASK:
        return False
    fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    counts = rows.select(*keys).dropna().sample(fraction, seed=0).groupBy(*keys).count()
    return not counts.filter(col("count") > fraction * ROWS_PER_TASK).isEmpty()
