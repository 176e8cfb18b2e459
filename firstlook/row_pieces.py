"""Split rows with long arrays into chunks for transfer to Python, and reassemble them there.

Spark puts thousands of rows in each Arrow batch, so rows must be small to keep batches small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_SIZE = 32


def split_into_chunks(
    df: DataFrame, struct_col: str, array_fields: Sequence[str]
) -> DataFrame:
    """Explode ``struct_col`` into one row per chunk, in order.

    Each chunk holds a slice of every field in ``array_fields``, which must have equal lengths.
    The last chunk also carries the remaining fields in ``rest``.
    """
    struct, start = F.col(struct_col), F.col("_start")
    length = F.greatest(F.size(struct[array_fields[0]]), F.lit(1))
    starts = F.explode(F.sequence(F.lit(1), length, F.lit(CHUNK_SIZE)))
    slices = [
        F.slice(struct[name], start, CHUNK_SIZE).alias(name) for name in array_fields
    ]
    other_fields = F.when(start + CHUNK_SIZE > length, struct.dropFields(*array_fields))
    chunk = F.struct(other_fields.alias("rest"), *slices)
    return df.withColumn("_start", starts).withColumn(struct_col, chunk).drop("_start")


def _merge_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    last_chunk_indices = np.flatnonzero(chunks["rest"].is_valid())
    rows = pa.RecordBatch.from_struct_array(chunks["rest"].take(last_chunk_indices))
    for name in chunks.schema.names[1:]:
        offsets = chunks[name].offsets.take(np.r_[0, last_chunk_indices + 1])
        rows = rows.append_column(
            name, pa.ListArray.from_arrays(offsets, chunks[name].values)
        )
    return rows


def reassemble_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild rows from chunks, which must still be in order. Array columns come last."""
    pending = []
    for batch in batches:
        if complete_end := np.flatnonzero(batch["rest"].is_valid()).max(initial=-1) + 1:
            yield _merge_chunks(pa.concat_batches([*pending, batch[:complete_end]]))
            pending = []
        if complete_end < len(batch):
            # Copy the trailing chunks, since a slice would keep the whole batch in memory.
            pending.append(batch.take(np.arange(complete_end, len(batch))))
