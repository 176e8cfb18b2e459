"""Block nested-loop comparison of a set of queries against every row of a table.

Small query sets are broadcast, so the rows are not shuffled. Otherwise both sides are
hash-partitioned into size-bounded blocks, and each pair of a query block and a row block forms a
tile. A task holds only the query block in memory and streams the rows. This runs as one job
regardless of the number of queries, and no query passes through the driver. Blocks are assigned by
the hash of a unique key, so frequent values and duplicates cannot cause skew.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstlook.observing import write_with_metrics
from firstlook.partitioning import shuffle_partitions
from firstlook.row_pieces import reassemble_chunks, split_into_chunks
from firstlook.scratch import collect_if_small, materialize
from firstlook.session import run_concurrently

BLOCK_BYTES = 32 * 2**20
# Rows are streamed, so their blocks can be larger by this factor, which reduces query replication.
_ROW_BLOCK_FACTOR = 4
_SIDES = ("query", "row")

# Takes a non-empty block of queries and an iterable of row batches.
CompareFn = Callable[
    [pa.RecordBatch, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def _compare_block(
    compare: CompareFn, queries: pa.Table, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if queries.num_rows:
        yield from compare(queries.combine_chunks().to_batches()[0], rows)


def _wrap_chunked_compare(compare: CompareFn) -> CompareFn:
    return lambda queries, chunks: compare(queries, reassemble_chunks(chunks))


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches by ``part``, which is ``2 * tile`` for queries, ``2 * tile + 1`` for rows."""
    for batch in batches:
        parts = batch["part"].to_numpy()
        starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
        for start, stop in itertools.pairwise([*starts, len(parts)]):
            part = int(parts[start])
            yield part, pa.RecordBatch.from_struct_array(
                batch[_SIDES[part % 2]][start:stop]
            )


def _compare_tiles(
    compare: CompareFn, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare tiles sorted by ``part``, buffering only one tile's queries at a time."""
    queries, expected_row_part = None, None
    for part, runs in itertools.groupby(_runs(batches), lambda run: run[0]):
        part_batches = (batch for _, batch in runs)
        if part % 2 == 0:
            queries, expected_row_part = pa.concat_batches(list(part_batches)), part + 1
        elif part == expected_row_part:
            yield from (batch.cast(schema) for batch in compare(queries, part_batches))
            queries = None


def _materialize_and_count_blocks(
    df: DataFrame, row_bytes: Column, work_dir: str | None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of blocks it needs."""
    metric_exprs = {"bytes": F.coalesce(F.sum(row_bytes), F.lit(0))}
    materialized_df, metrics = write_with_metrics(
        df, lambda rows: materialize(rows, work_dir), metric_exprs
    )
    return materialized_df, max(1, math.ceil(metrics["bytes"] / BLOCK_BYTES))


def compare_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    compare: CompareFn,
    schema: StructType,
    query_bytes: Column,
    row_bytes: Column,
    work_dir: str | None = None,
    array_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to every query-row pair exactly once and return its combined output.

    Both tables need a unique ``key``. ``query_bytes`` and ``row_bytes`` estimate their row sizes.
    ``array_cols`` names equal-length array columns of ``rows`` to send to Python in chunks.
    """

    def chunk_arrays(df: DataFrame) -> DataFrame:
        return split_into_chunks(df, "row", array_cols) if array_cols else df

    compare = _wrap_chunked_compare(compare) if array_cols else compare
    sc = rows.sparkSession.sparkContext
    schema = schema.toNullable()
    if (collected_queries := collect_if_small(queries)) is not None:
        broadcast_queries = sc.broadcast(collected_queries)
        if array_cols:
            rows = chunk_arrays(rows.select(F.struct("*").alias("row"))).select("row.*")
        return rows.mapInArrow(
            lambda batches: _compare_block(compare, broadcast_queries.value, batches),
            schema,
        )

    (queries, num_query_blocks), (rows, num_row_blocks) = run_concurrently(
        rows.sparkSession,
        lambda: _materialize_and_count_blocks(queries, query_bytes, work_dir),
        lambda: _materialize_and_count_blocks(rows, row_bytes, work_dir),
    )
    num_row_blocks = math.ceil(num_row_blocks / _ROW_BLOCK_FACTOR)
    num_query_blocks = max(
        num_query_blocks, math.ceil(sc.defaultParallelism / num_row_blocks)
    )
    num_tasks = min(
        num_query_blocks * num_row_blocks,
        max(shuffle_partitions(rows), num_query_blocks, num_row_blocks),
    )

    def replicate_to_tiles(
        df: DataFrame,
        side: str,
        num_blocks: int,
        stride: int,
        num_other_blocks: int,
        other_stride: int,
    ):
        first_tile = F.pmod(F.xxhash64("key"), F.lit(num_blocks)) * stride
        tiles = F.sequence(
            first_tile,
            first_tile + (num_other_blocks - 1) * other_stride,
            F.lit(other_stride),
        )
        return df.select(F.struct("*").alias(side), F.explode(tiles).alias("tile"))

    tiled_queries = replicate_to_tiles(
        queries, "query", num_query_blocks, 1, num_row_blocks, num_query_blocks
    )
    tiled_rows = replicate_to_tiles(
        rows, "row", num_row_blocks, num_query_blocks, num_query_blocks, 1
    )
    return (
        tiled_queries.unionByName(tiled_rows, allowMissingColumns=True)
        .repartitionById(num_tasks, (F.col("tile") % num_tasks).cast("int"))
        .select(
            (2 * F.col("tile") + F.isnull("query").cast("int")).alias("part"), *_SIDES
        )
        .sortWithinPartitions("part")
        .transform(chunk_arrays)
        .mapInArrow(partial(_compare_tiles, compare, to_arrow_schema(schema)), schema)
    )
