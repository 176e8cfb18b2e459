"""Scratch storage for intermediate results that must survive executor loss.

Tables that are read more than once are written to the shared directory set by
``spark.checkpoint.dir``. Results verified to be small are embedded in the query plan instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstlook import filesystem

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20

_PROCESS_ID = uuid.uuid4().hex


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, or else a warehouse subdirectory if executors share it."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir}/firstlook-scratch"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/firstlook-{purpose}-{uuid.uuid4().hex}"


def get_session_dir(spark: SparkSession) -> str:
    """Return the directory for files backing lazy results. It is deleted on application exit."""
    session_dir = f"{get_scratch_root(spark)}/firstlook-session-{_PROCESS_ID}"
    fs, hadoop_path = filesystem.resolve_path(spark, session_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return session_dir


@contextmanager
def temp_workspace(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory for one job's intermediate tables and delete it on exit."""
    work_dir = new_scratch_path(spark, "work")
    fs, hadoop_path = filesystem.resolve_path(spark, work_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield work_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet once and return a DataFrame that reads it back.

    Unlike a checkpoint, this allows column pruning and predicate pushdown in later passes.
    """
    spark = df.sparkSession
    path = f"{work_dir or get_session_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds the broadcast limits."""
    row = F.struct("*")
    size_bytes = F.coalesce(F.sum(F.octet_length(row.cast("string"))), F.lit(0))
    within_limits = (F.count("*") <= BROADCAST_ROWS) & (size_bytes <= BROADCAST_BYTES)
    # Check the size on an executor, so an oversized table never reaches the driver.
    collected = (
        df.limit(BROADCAST_ROWS + 1)
        .select(F.when(within_limits, F.collect_list(row)))
        .toArrow()[0][0]
    )
    return pa.Table.from_struct_array(collected.values) if collected.is_valid else None


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Eagerly compute a typically small lookup table for joining to a large table.

    It gets a broadcast hint only if it is within the row and byte limits. Otherwise it is written
    to scratch storage and joined with a shuffle, with Spark splitting skewed partitions.
    """
    rows = collect_if_small(df)
    if rows is None:
        return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of constants via Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
