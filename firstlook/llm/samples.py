"""Bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sample_bottom_k(
    df: DataFrame, random_key: Column, row_count: int, k: int
) -> DataFrame:
    """Return up to ``k`` rows with the lowest ``random_key``, which must be uniform from 0 to 1.

    ``row_count`` is the number of rows in ``df``. Rows that are very unlikely to be in the bottom k
    are filtered out first. Otherwise every task would send ``k`` rows to the final merge task.
    """
    return (
        df.filter(random_key < (2 * k + 50) / max(row_count, 1))
        .orderBy(random_key)
        .limit(k)
    )
