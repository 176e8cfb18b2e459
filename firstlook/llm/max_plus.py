"""Best paths through chains of transfer matrices, using a parallel scan in the max-plus semiring.

Entry (s, t) of a chunk's matrix is the best score for crossing the chunk from state s to state t.
The max-plus product of two adjacent matrices is the matrix of the combined chunk. The product is
associative, so a long chain is reduced span by span in separate tasks, and the best states are
then recovered by backtracking from the spans to their chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 64
MATRIX_TYPE = "array<array<double>>"


def max_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the max-plus product of a chain of matrices."""
    if len(matrices) == 1:
        return matrices[0]
    mid = len(matrices) // 2
    return (
        max_plus_product(matrices[:mid])[:, :, None] + max_plus_product(matrices[mid:])
    ).max(axis=1)


def backtrack_inner_states(
    matrices: Sequence[np.ndarray], entry_state: int, exit_state: int
) -> list[int]:
    """Return the intermediate states on the best path from ``entry_state`` to ``exit_state``."""
    if len(matrices) == 1:
        return []
    mid = len(matrices) // 2
    left, right = matrices[:mid], matrices[mid:]
    mid_state = int(
        np.argmax(
            max_plus_product(left)[entry_state] + max_plus_product(right)[:, exit_state]
        )
    )
    return [
        *backtrack_inner_states(left, entry_state, mid_state),
        mid_state,
        *backtrack_inner_states(right, mid_state, exit_state),
    ]


def _read_matrices(span: pa.Table) -> list[np.ndarray]:
    return [np.array(matrix.as_py()) for matrix in span["matrix"]]


def _multiply_span(span: pa.Table) -> pa.Table:
    matrix = max_plus_product(_read_matrices(span.sort_by("chunk"))).tolist()
    return pa.table(
        {"chain": span["chain"][:1], "chunk": span["span"][:1], "matrix": [matrix]}
    )


def _backtrack_span(span: pa.Table) -> pa.Table:
    span = span.sort_by("chunk")
    entry_state = span["entry"][0].as_py()
    exit_state = span["exit"][0].as_py()
    inner_states = backtrack_inner_states(_read_matrices(span), entry_state, exit_state)
    states = {
        "entry": [entry_state, *inner_states],
        "exit": [*inner_states, exit_state],
    }
    return pa.table({"chain": span["chain"], "chunk": span["chunk"], **states})


def find_best_states(chunks: DataFrame, max_chain_length: int) -> DataFrame:
    """Return ``(chain, chunk, entry, exit)`` for the best path through each chain's matrices.

    Chunks are numbered from 0 and have a ``matrix`` column. A chain starts and ends in state 0.
    No task holds more than ``FAN_IN`` matrices at a time, regardless of chain length.
    """
    span = F.floor(F.col("chunk") / FAN_IN).alias("span")
    spans = chunks.select("chain", "chunk", "matrix", span)
    if max_chain_length <= FAN_IN:
        spans = spans.withColumns({"entry": F.lit(0), "exit": F.lit(0)})
    else:
        products = spans.groupBy("chain", "span").applyInArrow(
            _multiply_span, f"chain long, chunk long, matrix {MATRIX_TYPE}"
        )
        boundary_states = find_best_states(products, -(-max_chain_length // FAN_IN))
        spans = spans.join(
            boundary_states.withColumnRenamed("chunk", "span"), ["chain", "span"]
        )
    schema = "chain long, chunk long, entry long, exit long"
    return spans.groupBy("chain", "span").applyInArrow(_backtrack_span, schema)
