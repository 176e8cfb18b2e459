"""Helpers for running vectorised Python over a text column in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstlook.functions.columns import quoted_col
from firstlook.scratch import materialize

SLICE_BYTES = 2 * 2**20

# Maps an array of input values to one array or list per output column.
Kernel = Callable[[pa.Array], Sequence]


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def get_passthrough_columns(
    df: DataFrame, keep_cols: Sequence[str] | None, added_cols: Iterable[str]
) -> list[str]:
    """Return ``keep_cols`` (all columns if ``None``), minus those replaced by ``added_cols``."""
    replaced = {name.casefold() for name in added_cols}
    names = df.columns if keep_cols is None else keep_cols
    return [name for name in names if name.casefold() not in replaced]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger item gets its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(int(np.searchsorted(ends, max_end, side="right")), start + 1)
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``; only the last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch[: batch_size - buffered_rows])
            batch = batch[batch_size - buffered_rows :]
            buffered_rows += buffer[-1].num_rows
            if buffered_rows == batch_size:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def get_text_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array with no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def _alias_by_position(names: Sequence[str]) -> list[Column]:
    return [quoted_col(name).alias(f"_{index}") for index, name in enumerate(names)]


def map_column(
    df: DataFrame,
    values: Column,
    keep_cols: Sequence[str] | None,
    added_ddl: str,
    make_kernel: Callable[[], Kernel],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` plus the columns declared in ``added_ddl``, computed from ``values``.

    Each task creates one kernel and calls it on whole texts or lists, about ``slice_size`` bytes
    or elements at a time, so its working memory does not depend on the Arrow batch size.
    """
    added_schema = StructType.fromDDL(added_ddl)
    added_types = to_arrow_schema(added_schema).types
    passthrough_cols = get_passthrough_columns(df, keep_cols, added_schema.names)
    schema = StructType(
        [df.schema[name] for name in passthrough_cols] + added_schema.fields
    ).toNullable()

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            *passthrough, inputs = batch.columns
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(inputs.type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(length_fn(inputs).to_numpy(), slice_size):
                results = map(pa.array, kernel(inputs[row_slice]), added_types)
                yield pa.record_batch(
                    [*(col[row_slice] for col in passthrough), *results], schema.names
                )

    return df.select(
        *_alias_by_position(passthrough_cols), values.alias("values")
    ).mapInArrow(apply_kernel, schema)


def split_oversized_texts(
    docs: DataFrame, text_col: str, keep_cols: Sequence[str], max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows with texts up to ``max_bytes`` and oversized rows.

    Oversized rows have the columns ``(*keep_cols, giant, text)``, where ``giant`` is a unique id.
    They are materialized so the ids are stable across task retries. Their ``keep_cols`` are
    aliased by position, ready for a union with the regular rows.
    """
    is_oversized = (
        F.coalesce(F.octet_length(quoted_col(text_col)), F.lit(0)) > max_bytes
    )
    id_and_text = F.monotonically_increasing_id().alias("giant"), sanitize_text(
        text_col
    ).alias("text")
    oversized_df = docs.where(is_oversized).select(
        *_alias_by_position(keep_cols), *id_and_text
    )
    return docs.where(~is_oversized), materialize(oversized_df)
