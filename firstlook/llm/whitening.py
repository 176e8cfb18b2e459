"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Covariance is computed in two passes, first the mean and then the products of the centred vectors,
to avoid losing precision when the mean is much larger than the spread. Each task reduces its rows
to one matrix, and Spark sums these element-wise. Only the covariance matrix is collected to the
driver and only the components are broadcast. Both sizes depend only on the number of dimensions,
which is validated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.llm.batches import Kernel, map_column, rebatch
from firstlook.llm.eigenpairs import leading_eigenpairs
from firstlook.llm.vectors import as_matrix, is_finite
from firstlook.partitioning import limit_partitions

MAX_DIMENSIONS = 4096
_BLOCK_CELLS = 2**20


@dataclass(frozen=True)
class Moments:
    """Count, per-dimension sums and population covariance of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA model. Rows of ``components`` are unit eigenvectors by descending eigenvalue."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.moments.covariance.trace()


def _as_double_array(vector: str) -> Column:
    return quoted_col(vector).cast("array<double>")


def _scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the mean-centred ``vectors``."""
    width = len(mean)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in rebatch(batches, _BLOCK_CELLS // width):
            centred = as_matrix(batch["vector"], width, np.float64) - mean
            products += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.flat[flat_indices]}
        )

    partial_sums = limit_partitions(vectors).mapInArrow(
        sum_outer_products, "cell long, product double"
    )
    flat_indices, totals = partial_sums.groupBy("cell").sum("product").toArrow().columns
    upper = np.zeros((width, width))
    upper.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return upper + np.triu(upper, 1).T


def compute_vector_moments(df: DataFrame, vector: str = "embedding") -> Moments:
    """Compute the moments of all non-null, finite vectors. Shorter vectors are zero-padded."""
    vectors = df.filter(is_finite(quoted_col(vector))).select(
        _as_double_array(vector).alias("vector")
    )
    # Prepend 1 so that the sum at position 0 is the vector count.
    entries = vectors.select(F.posexplode(F.array_prepend("vector", F.lit(1.0))))
    sums = (
        entries.groupBy("pos")
        .sum("col")
        .orderBy("pos")
        .limit(MAX_DIMENSIONS + 2)
        .collect()
    )
    count, *sums = [total for _, total in sums] or [0]
    if len(sums) > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have {MAX_DIMENSIONS} dimensions at most")
    if not sums:
        return Moments(int(count), np.zeros(0), np.zeros((0, 0)))
    covariance = _scatter_matrix(vectors, np.array(sums) / count) / count
    if not np.isfinite(covariance).all():
        raise OverflowError("the covariance of these vectors does not fit a double")
    return Moments(int(count), np.array(sums), covariance)


def fit_whitening(
    df: DataFrame, components: int, vector: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model with the top ``components`` of all non-null, finite vectors.

    Rows are not deduplicated. Zero-variance directions cannot be scaled to unit variance and are
    dropped, so too few or identical vectors yield fewer components, and empty input yields none.
    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("components must be positive")
    moments = compute_vector_moments(df, vector)
    eigvals, eigvecs = leading_eigenpairs(moments.covariance, components)
    # Bound the spurious variance caused by rounding errors in the covariance matrix and the mean.
    precision = 16 * len(moments.sums) * np.finfo(float).eps
    tolerance = (
        precision * moments.covariance.trace()
        + (precision * np.linalg.norm(moments.mean)) ** 2
    )
    return WhiteningModel(
        moments, eigvals[eigvals > tolerance], eigvecs[eigvals > tolerance]
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector: str = "embedding",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``model`` and return the ``keep`` columns (default: all) plus a ``whitened`` column.

    Rows whose vector is null or has a null, NaN or infinite entry are dropped. All other rows are
    kept, including duplicates. Vectors shorter than the model's input are zero-padded; extra
    dimensions had no variance during fitting and are ignored. An existing ``whitened`` column is
    replaced. Empty input produces an empty result.
    """
    weights = model.components.T / np.sqrt(model.eigenvalues)
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, weights)
    )

    def make_kernel() -> Kernel:
        mean, projection = model_broadcast.value

        def project(vectors: pa.Array) -> list[pa.Array]:
            whitened = (as_matrix(vectors, len(mean), np.float64) - mean) @ projection
            offsets = np.arange(len(whitened) + 1) * whitened.shape[1]
            return [pa.ListArray.from_arrays(offsets, whitened.ravel())]

        return project

    valid_df = df.filter(is_finite(quoted_col(vector)))
    truncated = F.slice(_as_double_array(vector), 1, len(weights))
    return map_column(
        valid_df, truncated, keep, "whitened array<double>", make_kernel, _BLOCK_CELLS
    )


def identity_error(whitened_df: DataFrame, vector: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    covariance = compute_vector_moments(whitened_df, vector).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
