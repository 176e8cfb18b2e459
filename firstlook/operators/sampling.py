"""Fixed-size sampling that is reproducible regardless of input order or partitioning.

Rows are ranked by a seeded hash of their unique ``key``, and the lowest hashes are selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, columns
from firstlook.functions.randomness import random_bits
from firstlook.operators.ranking import top_n_rows, top_per_group


def sample_n(df: DataFrame, key: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Sample ``n`` rows without replacement (all rows if fewer), numbered by ``draw``."""
    return top_n_rows(
        df, [random_bits(quoted_col(key), seed), quoted_col(key)], n, "draw"
    )


def sample_per_class(
    df: DataFrame, by: str, key: str, n: int = 6, seed: int = 0
) -> DataFrame:
    """Sample up to ``n`` rows without replacement from each class independently."""
    return top_per_group(
        df, [by], [random_bits(quoted_col(key), seed), quoted_col(key)], n, rank="draw"
    )


def sample_with_replacement(
    df: DataFrame, by: str, key: str, draws: int = 6, seed: int = 0
) -> DataFrame:
    """Sample ``draws`` rows per class with replacement, so a row may appear more than once."""
    other_cols = [name for name in df.columns if name != by]
    draw_aggs = [
        F.min_by("_row", random_bits(quoted_col(key), seed, str(draw)))
        for draw in range(1, draws + 1)
    ]
    return (
        df.withColumn("_row", F.struct(*columns(other_cols)))
        .groupBy(quoted_col(by))
        .agg(F.array(*draw_aggs).alias("_winners"))
        .select(quoted_col(by), F.posexplode("_winners").alias("_place", "_row"))
        .select(quoted_col(by), "_row.*", (F.col("_place") + 1).alias("draw"))
        .select(*columns(df.columns), "draw")
    )
