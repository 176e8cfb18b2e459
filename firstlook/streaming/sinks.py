"""Streaming sinks for plain Parquet directories with exactly-once semantics across restarts.

Spark replays an uncommitted micro-batch with the same batch ID and rows. Each sink is idempotent:
it produces the same table regardless of any earlier full or partial attempts at a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from firstlook import filesystem
from firstlook.observing import write_with_metrics
from firstlook.operators.ranking import top_per_group
from firstlook.sources.sinks import claim_output_path

Transform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, int], None]

# Partition columns: BATCH identifies the batch that appended a row; PART is the unit of overwrite.
BATCH, PART = "batch", "part"


def start(writer: DataStreamWriter, table: str, interval: str | None) -> StreamingQuery:
    """Start the streaming query that writes ``table``, resuming from its checkpoint.

    ``interval`` sets a processing-time trigger, such as ``"1 minute"``. Without one, the query
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{table}_checkpoint")
        .trigger(**trigger)
        .start()
    )


def read_result(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a result table. The result is empty before the first batch."""
    if not filesystem.exists(spark, table):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .parquet(table)
        .select(*StructType.fromDDL(schema).names)
    )


def _replace_partitions(
    df: DataFrame, table: str, partition_cols: Sequence[str] = (PART,)
) -> None:
    """Overwrite only the partitions present in ``df``. Old data remains until the write commits."""
    claim_output_path(df.sparkSession, table)
    writer = df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(table)


def make_overwrite_writer(
    table: str, transform: Transform = lambda df: df
) -> BatchWriter:
    """Return a writer that overwrites the table on each batch, for bounded complete-mode aggregates."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        _replace_partitions(transform(batch_df).withColumn(PART, F.lit(0)), table)

    return write_batch


def make_append_writer(table: str, transform: Transform) -> BatchWriter:
    """Return a writer that transforms each batch and appends it as a separate partition."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        claim_output_path(batch_df.sparkSession, table)
        transform(batch_df).write.mode("overwrite").parquet(
            f"{table}/{BATCH}={batch_id}"
        )

    return write_batch


def batch_timestamp() -> Column:
    """Return the batch timestamp, stable across replays. A key's earliest timestamp is its ``PART``."""
    return F.unix_millis(F.current_timestamp())


def make_upsert_writer(table: str, keys: Sequence[str]) -> BatchWriter:
    """Return a writer that upserts update-mode aggregates, keeping the latest row per key.

    Rows hold cumulative totals, so writes are idempotent. A key stays in the ``PART`` partition of
    the batch where it first appeared, so new keys only add a partition and a late row rewrites just
    one, regardless of history length. Partitions are rebuilt from the change log, so an interrupted
    write cannot lose one.
    """
    changelog_path = f"{table}_changes"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.withColumn(BATCH, F.lit(batch_id))
        _, metrics = write_with_metrics(
            changes_df,
            lambda df: _replace_partitions(df, changelog_path, [PART, BATCH]),
            {PART: F.collect_set(PART)},
        )
        if changed_paths := [
            f"{changelog_path}/{PART}={partition}" for partition in metrics[PART]
        ]:
            history_df = batch_df.sparkSession.read.load(
                changed_paths, "parquet", changes_df.schema, basePath=changelog_path
            )
            _replace_partitions(
                top_per_group(history_df, keys, [F.desc(BATCH)], 1).select(
                    batch_df.columns
                ),
                table,
            )

    return write_batch
