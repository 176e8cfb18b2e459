"""Batch and streaming table readers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstlook import filesystem
from firstlook.functions.columns import (
    quoted_col,
    columns,
    require_columns,
    make_unique_name,
)
from firstlook.operators.ranking import with_offsets
from firstlook.partitioning import is_small
from firstlook.scratch import materialize_lookup_table, materialize
from firstlook.sources.csv_folders import CsvInput, read_csv
from firstlook.sources.csv_records import CSV_SUFFIX
from firstlook.sources.files import create_stream_reader
from firstlook.sources.sinks import write_parquet_table

FILES_SCHEMA = "file_name string, modified_at timestamp_ntz, content binary"
LISTING_SCHEMA = "file_name string, modified_at timestamp_ntz, size_bytes bigint"
RASTERS_SCHEMA = "file_name string, width int, height int, channels int, pixels binary"
SAMPLES_SCHEMA = "recording string, idx bigint, amplitude double"

DEFAULT_KEY = "row_id"
# Below this many rows per core, the cost of copying a table is negligible.
SMALL_TABLE_ROWS_PER_CORE = 100_000


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema unless one is provided."""
    filesystem.require_path(spark, path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _is_csv(spark: SparkSession, source: DataFrame | str) -> bool:
    return isinstance(source, str) and (
        source.lower().endswith(CSV_SUFFIX)
        or filesystem.has_glob_match(spark, source, f"*{CSV_SUFFIX}")
    )


def _quarantine_rejected_records(csv: CsvInput, rejected_path: str | None) -> DataFrame:
    if rejected_path:
        write_parquet_table(csv.rejected, rejected_path)
    elif bad_record := csv.rejected.first():
        raise ValueError(
            f"record {bad_record.record_no} of {bad_record.file_name} has too many fields"
        )
    return csv.table.drop(csv.file_column)


def read_csv_table(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    rejected_path: str | None = None,
) -> DataFrame:
    """Read CSV with ``read_csv`` and return only the data columns.

    Records with too many fields are written to ``rejected_path``, or raise an error if it is unset.
    """
    csv = read_csv(spark, path, types)
    return _quarantine_rejected_records(csv, rejected_path).drop(csv.key)


def read_table(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a CSV (with header) or Parquet path. A DataFrame source is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    return (
        read_csv_table(spark, source)
        if _is_csv(spark, source)
        else read_parquet(spark, source)
    )


def _is_unique_key(df: DataFrame, col_name: str) -> bool:
    return (
        col_name in df.columns
        and df.agg(F.count_distinct(col_name) == F.count("*")).first()[0]
    )


def _max_partition_rows(df: DataFrame) -> int:
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )


def _add_row_numbers(df: DataFrame, key: str, work_dir: str | None) -> DataFrame:
    """Number rows from 1, by file path and row index for a plain Parquet scan, else in partition order."""
    plan = df._jdf.queryExecution().analyzed()
    row = F.struct(*columns(df.columns)).alias("row")
    is_parquet_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    if is_parquet_scan:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(
            metadata["file_path"].alias("run"), metadata["row_index"].alias("at"), row
        )
    else:
        row_index = F.monotonically_increasing_id() % 2**33
        indexed_df = df.select(
            F.spark_partition_id().alias("run"), row_index.alias("at"), row
        )
        indexed_df = materialize(indexed_df, work_dir)
    offsets_df = with_offsets(
        indexed_df.groupBy("run").count(), ["run"], "count", "before", work_dir
    )
    offsets_df = materialize_lookup_table(offsets_df)
    row_number = (F.col("before") + F.col("at") + 1).alias(key)
    numbered_df = indexed_df.join(offsets_df, "run").select(row_number, "row.*")
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_core = math.ceil(
        (offsets_df.agg(F.sum("count")).first()[0] or 1) / num_cores
    )
    # Repartitioning has no benefit when the scan already produces balanced partitions.
    if is_small(df) and (
        rows_per_core < SMALL_TABLE_ROWS_PER_CORE
        or _max_partition_rows(indexed_df) > 3 * rows_per_core
    ):
        numbered_df = numbered_df.repartitionById(
            num_cores, ((quoted_col(key) - 1) / rows_per_core).cast("int")
        )
    elif not offsets_df.inputFiles():
        # The offsets are broadcast, so renumbering on each scan is cheaper than materializing a large copy.
        return numbered_df
    return materialize(numbered_df, work_dir)


def read_keyed_table(
    spark: SparkSession,
    source: DataFrame | str,
    key: str | None = None,
    work_dir: str | None = None,
    required_cols: Sequence[str] = (),
    rejected_path: str | None = None,
) -> tuple[DataFrame, str]:
    """Read a job's input for repeated scans and return it with the name of its unique key column.

    If ``key`` is omitted, ``row_id`` is used when it is unique and non-null. Otherwise rows are
    numbered in source order, regardless of partitioning. CSV is materialized after parsing; see
    ``read_csv_table`` for ``rejected_path``. Raises if any of ``required_cols`` is missing.
    """
    csv = None
    if _is_csv(spark, source):
        csv = read_csv(spark, source, key=DEFAULT_KEY, work_dir=work_dir)
        numbered_df = materialize(
            _quarantine_rejected_records(csv, rejected_path), work_dir
        )
        df = numbered_df.drop(quoted_col(csv.key))
    else:
        df = read_table(spark, source)
    require_columns(df, [*required_cols, key] if key else required_cols)
    if key or _is_unique_key(df, DEFAULT_KEY):
        return df, key or DEFAULT_KEY
    if csv:
        return numbered_df, csv.key
    key = make_unique_name(DEFAULT_KEY, df.columns)
    return _add_row_numbers(df, key, work_dir), key


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file as a stream."""
    filesystem.require_path(spark, path)
    if not filesystem.is_directory(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_stream_reader(spark, schema).parquet(path)
