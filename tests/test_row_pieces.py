"""Tests for chunking long vectors into small batches and reassembling them for search."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstlook import row_pieces, scratch
from tests.support import rows


def test_rows_are_reassembled_across_batch_boundaries(spark):
    size = row_pieces.CHUNK_SIZE
    lengths = [0, 1, size - 1, size, size + 1, 0, 9 * size, 2 * size + 5, 0]
    records = [
        (n or None, list(range(n, n + length)), [idx / 4 for idx in range(length)])
        for n, length in enumerate(lengths)
    ]
    df = scratch.create_literal_table(
        spark, records, "key long, places array<int>, weights array<double>"
    )
    chunked_df = row_pieces.split_into_chunks(
        df.select(F.struct("*").alias("row")), "row", ["places", "weights"]
    )
    chunks = chunked_df.select("row.*").toArrow().combine_chunks()
    for batch_rows in (1, 2, 5, 100):
        reassembled = row_pieces.reassemble_chunks(chunks.to_batches(batch_rows))
        assert rows(pa.Table.from_batches(reassembled)) == records
