"""Tables of vectors, and their form as matrices inside tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col


def is_finite(vector: Column) -> Column:
    """Whether a vector is present and has no null, NaN or infinite component."""
    # NaN sorts above infinity.
    finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return F.coalesce(finite, F.lit(False))


def deduplicate_vectors(df: DataFrame, key: str, vector: Column) -> DataFrame:
    """``(id, vector)`` with one row per key; of several vectors, the one that sorts last."""
    narrow = df.select(quoted_col(key).cast("long").alias("id"), vector.alias("vector"))
    return narrow.groupBy("id").agg(F.max("vector").alias("vector"))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Vectors without nulls as the rows of a matrix, padded with zeros to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
