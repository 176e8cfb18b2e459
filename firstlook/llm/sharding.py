"""Split a corpus into contiguous shards of nearly equal size in bytes.

Rows are range-partitioned by key. A prefix sum of the partitions' byte totals gives each
partition's offset in the corpus, and a running sum within the partition gives each row's offset.
Shard boundaries are evenly spaced along those offsets. The range bounds are fixed before any
offset is computed, so row placement is deterministic across task retries.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from firstlook.functions.columns import quoted_col, columns, array_literal
from firstlook.functions.randomness import uniform
from firstlook.llm.batches import get_passthrough_columns
from firstlook.operators.ranking import search_sorted
from firstlook.partitioning import shuffle_partitions
from firstlook.scratch import materialize

_SAMPLE_PER_RANGE = 32


def stored_bytes(text: Column) -> Column:
    """Return a text's UTF-8 byte length plus one separator byte, or 1 for null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _range_partition_id(sort_keys_df: DataFrame, ranges: int) -> Column:
    """Return each row's range partition id by binary search for ``order`` in sampled bounds."""
    fraction = ranges * _SAMPLE_PER_RANGE / max(sort_keys_df.count(), 1)
    sample = sort_keys_df.filter(uniform(F.col("order"), 0, "ranges") < fraction)
    sample = sample.agg(F.sort_array(F.collect_set("order")).alias("sample"))
    quantiles = F.transform(
        array_literal(range(1, ranges), "int"),
        lambda i: F.get("sample", (i / ranges * F.size("sample")).cast("int")),
    )
    bounds_json = sample.select(F.to_json(F.array_compact(quantiles))).first()[0]
    bounds = F.from_json(
        F.lit(bounds_json), ArrayType(sort_keys_df.schema["order"].dataType)
    )
    return search_sorted(F.col("order"), bounds, ranges)


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", size: Column | None = None
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based ``slot`` within the shard.

    Ordering by shard and slot yields the rows in ``key`` order. A row is assigned to the shard
    containing its middle byte, so a shard deviates from the mean size by less than the largest
    row; it can be empty if rows are few or very large. ``size`` defaults to the ``stored_bytes``
    of ``text`` and is clamped to at least 1. Null keys sort first. Ties are broken by size and
    row hash, so a hot key is split like any other key range; duplicate rows get adjacent slots.
    Existing ``size``, ``shard`` and ``slot`` columns are replaced. Empty input returns an empty
    DataFrame.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    size = F.greatest(
        stored_bytes(F.col("text")) if size is None else size, F.lit(1)
    ).cast("long")
    row_hash = F.xxhash64(
        *columns(name for name, dtype in docs.dtypes if "map<" not in dtype)
    )
    sort_key = F.struct(
        quoted_col(key).alias("key"), size.alias("size"), row_hash.alias("content")
    )
    keyed_df = docs.select(
        sort_key.alias("order"),
        F.struct(
            *columns(get_passthrough_columns(docs, None, ["size", "shard", "slot"]))
        ).alias("row"),
    )
    sort_keys_df = materialize(keyed_df.select("order"))
    num_ranges = shuffle_partitions(docs)
    range_id = _range_partition_id(sort_keys_df, num_ranges)

    range_bytes = [0] * num_ranges
    range_rows = [0] * num_ranges
    by_range = sort_keys_df.withColumn("range", range_id).groupBy("range")
    for i, byte_count, row_count in by_range.agg(
        F.sum("order.size"), F.count("*")
    ).collect():
        range_bytes[i], range_rows[i] = byte_count, row_count
    byte_offset, row_offset = (
        array_literal(itertools.accumulate(counts, initial=0), "long")[F.col("range")]
        for counts in (range_bytes, range_rows)
    )

    def add_shard_columns(df: DataFrame) -> DataFrame:
        running_window = Window.partitionBy("range").orderBy("order")
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        end_offset = byte_offset + F.sum("size").over(running_window)
        twice_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20, 0)")
        shard = F.call_function(
            "div", twice_midpoint * shards, F.lit(2 * max(sum(range_bytes), 1))
        )
        position = row_offset + F.row_number().over(running_window)
        partitioned_df = df.withColumns(
            {"range": range_id, "size": F.col("order.size")}
        )
        partitioned_df = partitioned_df.repartitionById(num_ranges, F.col("range"))
        return partitioned_df.withColumns(
            {"shard": shard.cast("int"), "position": position}
        )

    shard_starts = dict(
        add_shard_columns(sort_keys_df)
        .groupBy("shard")
        .agg(F.min("position"))
        .collect()
    )
    shard_start = array_literal(map(shard_starts.get, range(shards)), "long")[
        F.col("shard")
    ]
    return add_shard_columns(keyed_df).select(
        "row.*", "size", "shard", (F.col("position") - shard_start).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of ``assign_shards`` to a new ``path`` as Parquet, partitioned by shard.

    Returns the manifest ``(shard, rows, bytes)``, computed from the written files.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    by_shard = (
        sharded.sparkSession.read.schema(sharded.schema).parquet(path).groupBy("shard")
    )
    return by_shard.agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
