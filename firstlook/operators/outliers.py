"""Outlier detection, counting and clipping with interquartile range (IQR) fences.

Operators compute the standard fences by default. Pass the result of ``iqr_bounds`` as
``bounds`` to use custom fences, or to reuse the quantile computation across operators.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import columns, array_literal
from firstlook.functions.numbers import clip, finite_or_null, percent
from firstlook.operators.quantiles import quantile_table
from firstlook.operators.reshape import (
    alias_reserved_columns,
    join_group_stats,
    melt_measures,
    column_numbers_to_names,
    column_names_to_numbers,
)

IQR_MULTIPLIER = 1.5
SUMMARY_QUANTILES = {
    "minimum": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "maximum": 1.0,
}

Number = TypeVar("Number", float, Column)

_FENCE_COLUMNS = ("lower_fence", "upper_fence")
_IS_OUTLIER_SQL = "value < lower_fence OR value > upper_fence"


def iqr_fences(
    q1: Number, q3: Number, k: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the fences ``k`` interquartile ranges below ``q1`` and above ``q3``."""
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


@alias_reserved_columns
def iqr_bounds(
    df: DataFrame,
    cols: Sequence[str],
    k: float = IQR_MULTIPLIER,
    by: Sequence[str] = (),
    rank_error: float = 0.0,
) -> DataFrame:
    """Return ``(*by, column_name, n, *SUMMARY_QUANTILES, lower_fence, upper_fence)``.

    Only finite values are used. Quartiles are exact unless ``rank_error`` allows approximation.
    """
    values_df = melt_measures(df, cols, keep=by)
    return _with_fences(
        quantile_table(values_df, [*by, "column_no"], SUMMARY_QUANTILES, rank_error),
        cols,
        k,
    )


def iqr_bounds_from_counts(
    counts_df: DataFrame, cols: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute ``iqr_bounds`` from the ``measures`` of a ``ValueCounts``."""
    return _with_fences(
        quantile_table(counts_df, ["column_no"], SUMMARY_QUANTILES, weight="weight"),
        cols,
        k,
    )


def _with_fences(quartiles_df: DataFrame, cols: Sequence[str], k: float) -> DataFrame:
    fences = dict(zip(_FENCE_COLUMNS, iqr_fences(F.col("q1"), F.col("q3"), k)))
    return column_numbers_to_names(quartiles_df, cols).withColumns(fences)


def melt_with_bounds(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    bounds: DataFrame | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``cols`` and join each value to the ``iqr_bounds`` of its column and group."""
    if bounds is None:
        bounds = iqr_bounds(df, cols, by=by)
    values_df = melt_measures(df, cols, keep=[*keep, *by])
    return join_group_stats(
        values_df, column_names_to_numbers(bounds, cols), [*by, "column_no"], "left"
    )


@alias_reserved_columns
def outlier_summary(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Return the quartiles, fences, row count, and outlier count and percentage per column.

    Outliers lie strictly outside the fences. A column without finite values has ``n`` 0, null
    fences and no outliers.
    """
    outlier_count = F.count_if(F.expr(_IS_OUTLIER_SQL))
    summary_df = (
        melt_with_bounds(df, cols, by, bounds)
        .groupBy(*columns(by), "column_no")
        .agg(
            F.count("*").alias("rows"),
            F.count("value").alias("n"),
            *[F.first(name).alias(name) for name in ("q1", "q3", *_FENCE_COLUMNS)],
            outlier_count.alias("outliers"),
            percent(outlier_count, F.count("*")).alias("outlier_pct"),
        )
    )
    return column_numbers_to_names(summary_df, cols)


@alias_reserved_columns
def box_stats(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Return the box plot quartiles, whiskers and outlier count for each column that has values.

    A whisker ends at the most extreme value inside the fences, and never inside the box.
    """
    group_cols = [*by, "column_no"]
    values_df = melt_with_bounds(df, cols, by, bounds).filter("n > 0")
    return column_numbers_to_names(
        values_df.groupBy(*columns(group_cols)).agg(*box_stats_aggs()), cols
    )


def box_stats_aggs(weight: Column | int = 1) -> list[Column]:
    """Build ``box_stats`` aggregates over ``melt_with_bounds`` rows, weighted by ``weight``."""
    is_outlier = F.expr(_IS_OUTLIER_SQL)
    inlier_value = F.when(~is_outlier, F.col("value"))
    return [
        *[F.first(name).alias(name) for name in ("n", "q1", "median", "q3")],
        F.least(F.min(inlier_value), F.first("q1")).alias("whisker_low"),
        F.greatest(F.max(inlier_value), F.first("q3")).alias("whisker_high"),
        F.sum(F.when(is_outlier, weight).otherwise(0)).alias("outliers"),
    ]


@alias_reserved_columns
def outlier_points(
    df: DataFrame,
    cols: Sequence[str],
    key: str,
    by: Sequence[str] = (),
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Return ``(key, *by, column_name, value)`` for each value outside the fences."""
    outliers_df = melt_with_bounds(df, cols, by, bounds, keep=[key]).filter(
        _IS_OUTLIER_SQL
    )
    return column_numbers_to_names(
        outliers_df.select(*columns([key, *by, "column_no", "value"])), cols
    )


def _fences_by_column(
    bounds: DataFrame, cols: Sequence[str]
) -> dict[str, Sequence[float]]:
    fences = {
        name: pair
        for name, *pair in bounds.select("column_name", *_FENCE_COLUMNS).collect()
    }
    return {name: fences.get(name, (-math.inf, math.inf)) for name in cols}


def outlier_counts_agg(cols: Sequence[str], bounds: DataFrame) -> Column:
    """Build one aggregate of per-column ``(below, above)`` outlier counts, usable in ``observe``."""
    counts = [
        F.struct(
            F.count_if(finite_or_null(name) < lower),
            F.count_if(finite_or_null(name) > upper),
        )
        for name, (lower, upper) in _fences_by_column(bounds, cols).items()
    ]
    return F.array(*counts).cast("array<struct<below: bigint, above: bigint>>")


def outlier_summary_from_counts(
    cols: Sequence[str],
    bounds: DataFrame,
    row_count: int,
    counts: Sequence[tuple[int, int]],
) -> DataFrame:
    """Build ``outlier_summary`` from ``outlier_counts_agg`` results, for columns with values."""
    total_rows = F.lit(row_count).cast("bigint")
    outlier_count = array_literal(map(sum, counts), "bigint")[F.col("column_no")]
    summary_df = column_names_to_numbers(bounds, cols).select(
        "column_no",
        total_rows.alias("rows"),
        *columns(["n", "q1", "q3", *_FENCE_COLUMNS]),
        outlier_count.alias("outliers"),
        percent(outlier_count, total_rows).alias("outlier_pct"),
    )
    return column_numbers_to_names(summary_df, cols)


def winsorize(
    df: DataFrame, cols: Sequence[str], bounds: DataFrame | None = None
) -> DataFrame:
    """Clip each column to its fences. Missing and infinite values become null."""
    if bounds is None:
        bounds = iqr_bounds(df, cols)
    fences = _fences_by_column(bounds, cols)
    return df.withColumns(
        {name: clip(finite_or_null(name), *fences[name]) for name in cols}
    )
