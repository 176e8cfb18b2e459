"""Pairwise-complete Pearson correlations across many columns, using masked matrix products.

Each task reduces its rows to one set of centred moments per column pair. These are merged with the
formulas of Chan, Golub and LeVeque (1979). Input rows are never exploded into one row per pair.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import array_literal, quote_identifier
from firstlook.functions.numbers import clip
from firstlook.scratch import create_literal_table

_BLOCK_CELLS = 2**20
# A ratio of centred to raw sum of squares below this indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4
_MOMENTS_SCHEMA = (
    "a int, b int, n double, x double, y double, xx double, yy double, xy double"
)


class _Moments(NamedTuple):
    """Pairwise moments: entry (a, b) describes column a over rows where a and b are both finite."""

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _block_moments(values: np.ndarray) -> _Moments:
    """Compute moments of a (columns, rows) block; ``squares`` is exactly 0 for constant columns."""
    is_finite = np.isfinite(values)
    mask = is_finite.astype(float)
    shifts = values[np.arange(len(values)), is_finite.argmax(axis=1)][:, None]
    shifts = np.where(np.isfinite(shifts), shifts, 0.0)
    shifted = np.where(is_finite, values, shifts) - shifts
    counts = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = shifted**2 @ mask.T
    offsets = sums / np.maximum(counts, 1)
    means = shifts + offsets
    squares = raw_squares - offsets * sums
    products = shifted @ shifted.T - offsets * sums.T

    def centre_rows(
        rows: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shift = np.take_along_axis(rows, pair_mask.argmax(axis=1)[:, None], 1)
        mean = (
            shift
            + np.where(pair_mask, rows - shift, 0.0).sum(1, keepdims=True)
            / pair_mask.sum(1)[:, None]
        )
        return mean[:, 0], np.where(pair_mask, rows - mean, 0.0)

    # Pairs whose values are far from the column's shift lose precision; recentre them separately.
    is_unstable = squares < _CANCELLATION_THRESHOLD * raw_squares
    for a in np.flatnonzero(is_unstable.any(axis=1)):
        other_cols = np.flatnonzero(is_unstable[a])
        pair_mask = is_finite[a] & is_finite[other_cols]
        means[a, other_cols], x = centre_rows(values[[a]], pair_mask)
        squares[a, other_cols] = (x * x).sum(axis=1)
        _, y = centre_rows(values[other_cols], pair_mask)
        products[a, other_cols] = products[other_cols, a] = (x * y).sum(axis=1)
    return _Moments(counts, np.where(counts > 0, means, 0.0), squares, products)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    counts = left.counts + right.counts
    delta = right.means - left.means
    right_weight = right.counts / np.maximum(counts, 1)
    weighted_delta = delta * left.counts * right_weight
    return _Moments(
        counts,
        left.means + delta * right_weight,
        left.squares + right.squares + weighted_delta * delta,
        left.products + right.products + weighted_delta * delta.T,
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_block_moments() -> Iterator[_Moments]:
        for batch in batches:
            block_size = max(_BLOCK_CELLS // batch.num_columns, 256)
            for start in range(0, batch.num_rows, block_size):
                block = batch[start : start + block_size].to_tensor(
                    null_to_nan=True, row_major=False
                )
                yield _block_moments(block.to_numpy().T)

    partials = iter_block_moments()
    if first := next(partials, None):
        counts, means, squares, products = functools.reduce(
            _merge_moments, partials, first
        )
        a, b = np.array(np.triu_indices(len(counts)), np.int32)
        pair_moments = [
            matrix[a, b]
            for matrix in (counts, means, means.T, squares, squares.T, products)
        ]
        yield pa.record_batch(
            [a, b, *pair_moments], ["a", "b", "n", "x", "y", "xx", "yy", "xy"]
        )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over rows where both are finite.

    The result is null if there are fewer than two such rows or either column is constant on them.
    """
    spark, n = df.sparkSession, F.col("n")
    if not cols:
        return create_literal_table(
            spark, [], "column_a string, column_b string, n long, correlation double"
        )
    numeric_df = df.selectExpr(
        *[f"double({quote_identifier(name)}) AS _{i}" for i, name in enumerate(cols)]
    )
    # Zero-count placeholders ensure every pair appears, even for an empty table.
    placeholders = spark.range(len(cols), numPartitions=1).selectExpr(
        "int(id) AS a", f"explode(sequence(int(id), {len(cols) - 1})) AS b", "0D AS n"
    )
    partials = numeric_df.mapInArrow(_partition_moments, _MOMENTS_SCHEMA).filter(n > 0)
    partials = partials.unionByName(placeholders, allowMissingColumns=True)
    pair_window = Window.partitionBy("a", "b")
    for side in "xy":
        global_mean = F.try_divide(
            F.sum(n * F.col(side)).over(pair_window), F.sum(n).over(pair_window)
        )
        partials = partials.withColumn(f"d{side}", F.col(side) - global_mean)

    def merge_comoments(left: str, right: str) -> Column:
        return F.sum(F.col(left + right) + n * F.col(f"d{left}") * F.col(f"d{right}"))

    def has_variance(side: str) -> Column:
        return (F.max(side * 2) > 0) | (F.min(side) < F.max(side))

    coefficient = F.try_divide(
        merge_comoments("x", "y"),
        F.sqrt(merge_comoments("x", "x")) * F.sqrt(merge_comoments("y", "y")),
    )
    coefficient = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        clip(coefficient, -1.0, 1.0)
    )
    upper_triangle = partials.groupBy("a", "b").agg(
        F.sum(n).cast("bigint").alias("n"),
        F.when(has_variance("x") & has_variance("y"), coefficient).alias("correlation"),
    )
    names = array_literal(cols)
    return upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS first"
    ).select(
        names[F.col("first")].alias("column_a"),
        names[F.expr("a + b - first")].alias("column_b"),
        "n",
        "correlation",
    )
