"""Helpers for tuning partition counts for very small and very large inputs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from firstlook.functions.columns import columns

SMALL_BYTES_PER_CORE = 64 * 2**20
MAX_PARTIAL_RESULTS = 20_000
# Source data is compressed, so it takes several times this much memory within a task.
SOURCE_BYTES_PER_TASK = 8 * 2**20
_UNKNOWN_BYTES = 2**63 - 1


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame, bytes_per_core: int | None = None) -> bool:
    """Return whether Spark's size estimate suggests too few partitions to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes < cores * (bytes_per_core or SMALL_BYTES_PER_CORE)


def spread(df: DataFrame, *by: str, bytes_per_core: int | None = None) -> DataFrame:
    """Repartition a small table by key across all cores, before expensive per-row work.

    A large table already has enough partitions and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *columns(by)) if is_small(df, bytes_per_core) else df


def _source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df``, ignoring those of unknown size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def partition_by_size(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a table by key, before work that holds a whole partition in memory.

    The partition count scales with the size of the source tables. If they are small or of
    unknown size, the session default is used.
    """
    num_partitions = math.ceil(_source_bytes(df) / SOURCE_BYTES_PER_TASK)
    if num_partitions <= min(
        df.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(df)
    ):
        return df.repartition(*columns(by))
    return df.repartition(max(num_partitions, shuffle_partitions(df)), *columns(by))


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count before a top-k or sketch to bound the input of the final merge."""
    return df.coalesce(MAX_PARTIAL_RESULTS)
