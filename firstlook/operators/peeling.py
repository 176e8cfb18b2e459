"""Iterative IQR outlier trimming, repeated until convergence to expose masked outliers.

Running every round against the table would take dozens of scans. The remaining values of a column
are always a contiguous range in sort order, so all rounds can be computed from one histogram, the
output of ``bucket_values``. The table is rescanned only when a quartile or fence falls inside a
cell (histogram bucket) with multiple distinct values; those cells are split and trimming is rerun.
Cells far from any quartile or fence are merged, so the histogram does not grow with the row count.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firstlook.operators.outliers import IQR_MULTIPLIER, iqr_fences
from firstlook.operators.quantiles import bucket_values, split_buckets
from firstlook.operators.reshape import melt_measures, column_numbers_to_names
from firstlook.scratch import materialize_lookup_table, materialize

# Splitting a cell shifts later quartiles and fences slightly, so its neighbours are split too.
_NEIGHBOUR_CELLS = 4
# Number of cells kept per column beyond those needed for rank lookups. A pass adds about as many.
CELL_BUDGET = 16_384

_ROUND_LOG_SCHEMA = pa.schema(
    {
        "column_no": pa.int32(),
        "round_no": pa.int32(),
        "n": pa.int64(),
        "lower_fence": pa.float64(),
        "upper_fence": pa.float64(),
        "removed": pa.int64(),
    }
)


def trim_outliers_iteratively(
    df: DataFrame, cols: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the remaining count ``n``, fences and ``removed`` count per column and ``round_no``.

    Each column stops at the first round that removes nothing. All statistics are exact.
    """
    by = ["column_no"]
    values = melt_measures(df, cols)
    cells = bucket_values(values, by)
    while True:
        schema = f"{cells.schema.toNullable().toDDL()}, _split boolean"
        cells = materialize(
            cells.groupBy(*by).applyInArrow(
                lambda rows: _plan_cell_refinement(rows, k), schema
            )
        )
        cells_to_split = materialize_lookup_table(
            cells.where("_split").select(*by, "_low", "_high")
        )
        max_splits = cells_to_split.groupBy(*by).count().agg(F.max("count")).first()[0]
        if not max_splits:
            round_log = cells.groupBy(*by).applyInArrow(
                lambda rows: _build_round_log(rows, k),
                from_arrow_schema(_ROUND_LOG_SCHEMA),
            )
            return column_numbers_to_names(round_log, cols)
        refined_cells = split_buckets(
            values, cells_to_split, by, parts=max(CELL_BUDGET // max_splits, 4)
        )
        cells = cells.where("NOT _split").drop("_split").unionByName(refined_cells)


class _SortedCells:
    """Rank lookups on one column's cells. Tracks which were accessed and which gave estimates."""

    def __init__(self, cells: pa.Table) -> None:
        cells = cells.sort_by("_low")
        self.low = cells["_low"].to_numpy()
        self.high = cells["_high"].to_numpy()
        self.starts = np.concatenate([[0], cells["_size"].to_numpy().cumsum()])
        self.used: set[int] = set()
        self.guessed: set[int] = set()

    def value_at(self, rank: int) -> float:
        cell_idx = self.starts.searchsorted(rank, "right") - 1
        self.used.add(cell_idx)
        if rank == self.starts[cell_idx + 1] - 1:
            return self.high[cell_idx]
        if rank > self.starts[cell_idx] and self.low[cell_idx] < self.high[cell_idx]:
            self.guessed.add(cell_idx)
        return self.low[cell_idx]

    def quantile(self, first: int, n: int, probability: float) -> float:
        """Return the quantile of the ``n`` values starting at rank ``first``."""
        rank = (n - 1) * probability
        lower, upper = (
            self.value_at(first + round_fn(rank))
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (rank - math.floor(rank))

    def rank_of(self, value: float, side: str) -> int:
        """Count the values below ``value``, including equal values if ``side`` is ``right``."""
        cell_idx = self.high.searchsorted(value, side)
        self.used.add(cell_idx)
        if cell_idx != self.low.searchsorted(value, side):
            self.guessed.add(cell_idx)
        return int(self.starts[cell_idx])

    def near(self, cell_indices: set[int]) -> np.ndarray:
        """Return a boolean mask of the given cells and their neighbours."""
        neighbour_indices = np.add.outer(
            np.array(list(cell_indices), int),
            np.arange(-_NEIGHBOUR_CELLS, _NEIGHBOUR_CELLS + 1),
        )
        return np.isin(np.arange(len(self.low)), neighbour_indices)


def _run_trim_rounds(cells: _SortedCells, k: float) -> list[tuple]:
    start, end = 0, int(cells.starts[-1])
    round_log = []
    for round_no in itertools.count(1):
        n = end - start
        lower, upper = iqr_fences(
            cells.quantile(start, n, 0.25), cells.quantile(start, n, 0.75), k
        )
        start = max(start, cells.rank_of(lower, "left"))
        end = min(end, cells.rank_of(upper, "right"))
        round_log.append((round_no, n, lower, upper, n - (end - start)))
        if not 0 < end - start < n:
            break
    return round_log


def _build_round_log(rows: pa.Table, k: float) -> pa.Table:
    column_no = rows["column_no"][0].as_py()
    round_log = [
        dict(zip(_ROUND_LOG_SCHEMA.names, (column_no, *stats)))
        for stats in _run_trim_rounds(_SortedCells(rows), k)
    ]
    return pa.Table.from_pylist(round_log, _ROUND_LOG_SCHEMA)


def _plan_cell_refinement(rows: pa.Table, k: float) -> pa.Table:
    """Set ``_split`` on a column's cells that need refinement and merge excess unused cells."""
    cells = _SortedCells(rows)
    _run_trim_rounds(cells, k)
    indices = np.arange(len(rows))
    used_mask = cells.near(cells.used)
    starts = indices[
        used_mask
        | np.roll(used_mask, 1)
        | (indices % math.ceil(len(rows) / CELL_BUDGET) == 0)
    ]
    ends = np.append(starts[1:], len(rows))
    merged = {
        "column_no": rows["column_no"].take(starts),
        "_low": cells.low[starts],
        "_high": cells.high[ends - 1],
        "_size": cells.starts[ends] - cells.starts[starts],
        "_split": (cells.near(cells.guessed) & (cells.low < cells.high))[starts],
    }
    return pa.table(merged)
