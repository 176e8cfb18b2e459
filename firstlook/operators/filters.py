"""Row filters with data-derived thresholds, and cohort selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.functions.numbers import double, finite_or_null, row_total
from firstlook.operators.quantiles import column_medians, column_quantiles


def total_quantile(df: DataFrame, cols: Sequence[str], q: float = 0.75) -> float | None:
    """Return the ``q`` quantile of the row totals over ``cols``, or ``None`` if ``df`` is empty."""
    totals_df = df.select(row_total(cols).alias("total"))
    (threshold,) = column_quantiles(totals_df, ["total"], [q]).get("total", [None])
    return threshold


def total_meets_threshold(cols: Sequence[str], threshold: float | None) -> Column:
    """Return whether a row's total over ``cols`` is at or above ``threshold``."""
    return row_total(cols) >= double(threshold)


def filter_total_quantile(
    df: DataFrame, cols: Sequence[str], q: float = 0.75
) -> DataFrame:
    """Keep rows whose total is at or above the ``q`` quantile, which is added as ``threshold``."""
    threshold = total_quantile(df, cols, q)
    return df.filter(total_meets_threshold(cols, threshold)).withColumn(
        "threshold", double(threshold)
    )


def meets_all_medians(cols: Sequence[str], medians: Mapping[str, float]) -> Column:
    """Return whether all ``cols`` are at or above their medians; false if any value is missing."""
    condition = F.lit(True)
    for name in cols:
        condition &= finite_or_null(name) >= double(medians.get(name))
    return F.coalesce(condition, F.lit(False))


def filter_all_medians(
    df: DataFrame, cols: Sequence[str], medians: Mapping[str, float] | None = None
) -> DataFrame:
    """Keep rows at or above the global median in every one of ``cols``."""
    if medians is None:
        medians = column_medians(df, cols)
    return df.filter(meets_all_medians(cols, medians))


def filter_median(df: DataFrame, col: str) -> DataFrame:
    """Keep rows at or above the median of ``col``."""
    return filter_all_medians(df, [col])


def filter_cohort(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    between: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Keep rows that match the ``equals`` values and the exclusive ``between`` ranges."""
    for name, value in (equals or {}).items():
        df = df.filter(quoted_col(name) == value)
    for name, (low, high) in (between or {}).items():
        df = df.filter((quoted_col(name) > low) & (quoted_col(name) < high))
    return df
