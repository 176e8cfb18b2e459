"""Top-N rows and global row numbers, without shuffling a table or group to a single task."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import (
    quoted_col,
    columns,
    array_literal,
    make_unique_name,
)
from firstlook.partitioning import limit_partitions
from firstlook.scratch import materialize

PREVIEW_ROWS = 20


def top_n_rows(df: DataFrame, order: Sequence[Column], n: int, rank: str) -> DataFrame:
    """Return the ``n`` lowest rows by ``order``, with a one-based rank as the first column."""
    keyed_df = df.select(
        F.struct(*order).alias("place"), F.struct(*columns(df.columns)).alias("row")
    )
    top_df = limit_partitions(keyed_df).orderBy("place").limit(n)
    sorted_rows_sql = """array_sort(collect_list(struct(place, row)),
                             (a, b) -> int(a.place > b.place) - int(a.place < b.place))"""
    numbered_df = top_df.selectExpr(f"posexplode({sorted_rows_sql})")
    return numbered_df.select((F.col("pos") + 1).alias(rank), "col.row.*")


def head_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest values of a unique ``key``, in no particular order.

    Only the key column is read in full; filtering on its cutoff skips nearly all other data.
    """
    lowest_keys = (
        limit_partitions(df.select(quoted_col(key))).orderBy(quoted_col(key)).limit(n)
    )
    return df.filter(
        quoted_col(key) <= lowest_keys.select(F.max(quoted_col(key))).scalar()
    )


def preview(df: DataFrame, key: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows in source order, with ``position`` as the first column."""
    return preview_from_head(head_by_key(df, key, n), key, n)


def preview_from_head(head: DataFrame, key: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Build the ``preview`` from ``n`` or more rows returned by ``head_by_key``."""
    return top_n_rows(
        head, [quoted_col(key)], n, make_unique_name("position", head.columns)
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per group under a total ``order``, with a one-based rank.

    Spark applies the limit within each input partition before the shuffle, so a skewed group
    shuffles ``k`` rows per partition rather than all of its rows.
    """
    window = Window.partitionBy(*columns(by)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(
        quoted_col(rank) <= k
    )


def with_global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    work_dir: str | None = None,
) -> DataFrame:
    """Add consecutive one-based row numbers under a total ``order``.

    Rows are range-partitioned, numbered within each partition and offset by the row counts of the
    preceding partitions. The sorted data is materialized first, because Spark resamples the
    partition boundaries every time it runs a sort.
    """
    numbered_df = df.orderBy(*order).withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    numbered_df = materialize(numbered_df, work_dir)
    partition_stats = (
        numbered_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_position = {}, 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_position - first_id
        next_position += row_count
    partition_offsets = array_literal(
        map(offsets.get, range(max(offsets, default=0) + 1)), "bigint"
    )
    position = F.col("_serial") + partition_offsets[F.col("_range")]
    return numbered_df.select(position.alias(name), *columns(df.columns))


def with_offsets(
    df: DataFrame,
    order: Sequence[str],
    size_col: str,
    name: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Add column ``name``: the exclusive prefix sum of ``size_col`` under a total ``order``."""
    sorted_df = df.orderBy(*columns(order)).withColumn("_range", F.spark_partition_id())
    sorted_df = materialize(sorted_df, work_dir)
    partition_totals = dict(
        sorted_df.groupBy("_range").agg(F.sum(quoted_col(size_col))).collect()
    )
    sizes = (
        partition_totals.get(partition_id, 0)
        for partition_id in range(max(partition_totals, default=0))
    )
    partition_offsets = array_literal(itertools.accumulate(sizes, initial=0), "bigint")
    running_total = F.sum(quoted_col(size_col)).over(
        Window.partitionBy("_range").orderBy(*columns(order))
    )
    offset = partition_offsets[F.col("_range")] + running_total - quoted_col(size_col)
    return sorted_df.withColumn(name, offset).drop("_range")


def search_sorted(value: Column, boundaries: Column, max_length: int) -> Column:
    """Count the sorted ``boundaries`` (up to ``max_length``) <= ``value``, by binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(max_length.bit_length()))]
    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)
