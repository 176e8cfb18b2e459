"""Tests that search task memory stays bounded regardless of document and query counts."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstlook import query_blocks, scratch
from tests.support import rows
from tests.test_search import make_vector_batch, l2_normalize


def generate_random_vectors(
    count: int, num_terms: int, rate: float = 0.5
) -> tuple[np.ndarray, pa.RecordBatch]:
    matrix = l2_normalize(
        np.random.default_rng(count).poisson(rate, (count, num_terms))
    )
    return matrix, make_vector_batch(matrix, np.arange(count))


def measure_peak_memory(results: Iterator[pa.RecordBatch]) -> int:
    """Return peak Python and NumPy memory usage, in bytes, while consuming the results."""
    tracemalloc.start()
    try:
        assert sum(map(len, results))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tile_rows_are_read_lazily():
    def make_batch(part: int, key: int) -> pa.RecordBatch:
        keys_read.append(key)
        return pa.record_batch(
            {"part": [part], "query": [{"key": key}], "row": [{"key": key}]}
        )

    keys_read = []
    schema = pa.schema({"key": pa.int64()})
    batches = (
        make_batch(part, key) for key, part in enumerate([0, 1, 1, 1, 2, 5, 6, 7])
    )
    results = query_blocks._compare_tiles(
        lambda _, row_batches: row_batches, schema, batches
    )
    assert next(results)["key"].to_pylist() == [1] and keys_read == [0, 1]
    assert [batch["key"][0].as_py() for batch in results] == [2, 3, 7]


def test_each_query_row_pair_is_compared_once_despite_empty_blocks(spark, monkeypatch):
    def cross_join(queries, batches):
        for key in (key for batch in batches for key in batch["key"].to_pylist()):
            yield pa.record_batch(
                {"query": queries["key"], "row": [key] * len(queries)}
            )

    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(query_blocks, "BLOCK_BYTES", 1)
    queries_df, docs_df = (spark.range(count).toDF("key") for count in (5, 9))
    schema = StructType.fromDDL("query long, row long")
    pairs_df = query_blocks.compare_in_blocks(
        queries_df, docs_df, cross_join, schema, F.lit(2), F.lit(4)
    )
    assert sorted(rows(pairs_df)) == [
        (query, row) for query in range(5) for row in range(9)
    ]
