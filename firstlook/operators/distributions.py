"""Summary statistics, histograms and chart data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, columns
from firstlook.functions.numbers import finite_or_null, nan_as_null
from firstlook.operators.categories import collect_low_cardinality_levels
from firstlook.operators.outliers import box_stats_aggs
from firstlook.operators.quantiles import quantile_table
from firstlook.operators.ranking import with_global_row_number
from firstlook.operators.reshape import (
    alias_reserved_columns,
    join_group_stats,
    melt_measures,
    column_numbers_to_names,
    column_names_to_numbers,
)
from firstlook.scratch import materialize_lookup_table

# Scatter plot limits: measure pairs to show, and distinct entities to colour by.
MAX_PAIRS, MAX_GROUPS = 3, 12


@alias_reserved_columns
def column_summary(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, exact median and range of finite values per group."""
    group_cols = [*by, "column_no"]
    values = melt_measures(df, cols, keep=by)
    moments = values.groupBy(*columns(group_cols)).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    quantiles = quantile_table(
        values, group_cols, {"median": 0.5, "minimum": 0.0, "maximum": 1.0}
    )
    is_constant = (F.col("n") > 1) & (F.col("minimum") == F.col("maximum"))
    summary = column_numbers_to_names(
        join_group_stats(moments, quantiles.drop("n"), group_cols, "left"), cols
    )
    return summary.withColumn("std", F.when(is_constant, 0.0).otherwise(F.col("std")))


@alias_reserved_columns
def value_ranges(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build a ``(*by, column_name, minimum, maximum, mean)`` lookup table from finite values."""
    ranges = (
        melt_measures(df, cols, keep=by)
        .groupBy(*columns(by), "column_no")
        .agg(*min_max_aggs(F.col("value")), F.avg("value").alias("mean"))
    )
    return materialize_lookup_table(column_numbers_to_names(ranges, cols))


def min_max_aggs(value: Column) -> list[Column]:
    """Return the ``minimum`` and ``maximum`` aggregate expressions."""
    return [F.min(value).alias("minimum"), F.max(value).alias("maximum")]


@alias_reserved_columns
def histogram(
    df: DataFrame,
    cols: Sequence[str],
    bins: int = 30,
    by: Sequence[str] = (),
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Count finite values in equal-width bins over each column's range within each group.

    Returns ``(*by, column_name, bin, bin_low, bin_high, n, density)``. The input is read twice,
    unless ``ranges`` from ``value_ranges`` or ``iqr_bounds`` are passed in.
    """
    if ranges is None:
        ranges = value_ranges(df, cols, by)
    group_cols = [*by, "column_no"]
    values = melt_measures(df, cols, keep=by).filter("value IS NOT NULL")
    bin_ranges = with_bin_range(column_names_to_numbers(ranges, cols)).select(
        *columns(group_cols), "_low", "_high"
    )
    return column_numbers_to_names(
        count_bins(join_group_stats(values, bin_ranges, group_cols), group_cols, bins),
        cols,
    )


def with_bin_range(ranges: DataFrame) -> DataFrame:
    """Add outer edges ``_low`` and ``_high`` to ``min_max_aggs`` output; constants get width 1."""
    margin = F.expr("if(minimum = maximum, 0.5D, 0D)")
    return ranges.withColumns(
        {"_low": F.col("minimum") - margin, "_high": F.col("maximum") + margin}
    )


def count_bins(values: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Count ``value`` per bin over each group's range from ``with_bin_range``, keeping empty bins.

    Bins include their lower edge; the last one includes its upper edge too.
    """
    return _fill_empty_bins(_with_bin(values, bins, "bin"), by, bins, F.count("*"))


def _bin_edge_sql(number: str, bins: int) -> str:
    return f"_low + ({number}) * ((_high - _low) / {bins})"


def _bin_range_aggs() -> list[Column]:
    return [F.first(name).alias(name) for name in ("_low", "_high")]


def _with_bin(values: DataFrame, bins: int, output_col: str) -> DataFrame:
    if bins < 1:
        raise ValueError("bins must be positive")
    # Binary search on the bin edges, because dividing by the bin width could round a value
    # into the neighbouring bin.
    steps, current_bin = {}, "0"
    for power in reversed(range(bins.bit_length())):
        candidate = f"{current_bin} + {2**power}"
        step = f"if({candidate} < {bins} AND {_bin_edge_sql(candidate, bins)} <= value, {candidate}, {current_bin})"
        current_bin = f"_bin_{power}"
        steps[current_bin] = f"{step} AS {current_bin}"
    return values.selectExpr(
        "*", *steps.values(), f"{current_bin} AS {output_col}"
    ).drop(*steps)


def _fill_empty_bins(
    binned: DataFrame, by: Sequence[str], bins: int, count_agg: Column
) -> DataFrame:
    keys = columns(by)
    range_aggs = _bin_range_aggs()
    edge_sql = partial(_bin_edge_sql, bins=bins)
    per_group = (
        binned.groupBy(*keys, "bin")
        .agg(count_agg.alias("n"), *range_aggs)
        .groupBy(*keys)
        .agg(
            *range_aggs,
            F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_counts"),
            F.sum("n").alias("_total"),
        )
    )
    low = F.expr(edge_sql("bin"))
    high = F.expr(f"if(bin = {bins - 1}, _high, {edge_sql('bin + 1')})")
    count = F.expr("coalesce(try_element_at(_counts, bin), 0)")
    return per_group.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin").select(
        *keys,
        "bin",
        low.alias("bin_low"),
        high.alias("bin_high"),
        count.alias("n"),
        F.try_divide(count / F.col("_total"), high - low).alias("density"),
    )


def compute_chart_stats(
    value_counts: DataFrame,
    cols: Sequence[str],
    bounds: DataFrame,
    bin_counts: Sequence[int],
) -> tuple[DataFrame, list[DataFrame]]:
    """Compute ``box_stats`` and one ``histogram`` per bin count from ``ValueTally.measures``.

    Values are pre-aggregated over the intervals formed by the union of all histograms' bin edges.
    """
    values = join_group_stats(
        value_counts,
        with_bin_range(column_names_to_numbers(bounds, cols)),
        ["column_no"],
    )
    bin_columns = {f"_bin_of_{bins}": bins for bins in bin_counts}
    for name, bins in bin_columns.items():
        values = _with_bin(values, bins, name)
    aggs = [
        F.sum("weight").alias("_size"),
        *_bin_range_aggs(),
        *box_stats_aggs(F.col("weight")),
    ]
    interval_stats = materialize_lookup_table(
        values.groupBy("column_no", *bin_columns).agg(*aggs)
    )
    box_stats = interval_stats.groupBy("column_no", "n", "q1", "median", "q3").agg(
        F.min("whisker_low").alias("whisker_low"),
        F.max("whisker_high").alias("whisker_high"),
        F.sum("outliers").alias("outliers"),
    )
    histograms = [
        _fill_empty_bins(
            interval_stats.withColumnRenamed(name, "bin"),
            ["column_no"],
            bins,
            F.sum("_size"),
        )
        for name, bins in bin_columns.items()
    ]
    return column_numbers_to_names(box_stats, cols), [
        column_numbers_to_names(hist, cols) for hist in histograms
    ]


def feature_pairs(
    df: DataFrame,
    cols: Sequence[str],
    key: str,
    entity: str | None = None,
    max_pairs: int = MAX_PAIRS,
    max_groups: int = MAX_GROUPS,
    entities: int | None = None,
) -> DataFrame:
    """Return scatter plot points for the first ``max_pairs`` adjacent pairs of ``cols``.

    ``entity_group`` is populated for colouring only if there are at most ``max_groups`` entities.
    Pass a known distinct count as ``entities`` to avoid recomputing it.
    """
    if entities is None:
        is_grouped = entity is not None and entity in collect_low_cardinality_levels(
            df, [entity], max_groups
        )
    else:
        is_grouped = entities <= max_groups
    group = (quoted_col(entity) if is_grouped else F.lit(None)).cast("string")
    points = [
        F.struct(F.lit(x), F.lit(y), finite_or_null(x), finite_or_null(y))
        for x, y in pairwise(cols[: max_pairs + 1])
    ]
    point_type = "struct<x_column: string, y_column: string, x: double, y: double>"
    return df.select(
        quoted_col(key),
        F.inline(F.array(*points).cast(f"array<{point_type}>")),
        group.alias("entity_group"),
    ).filter("x IS NOT NULL AND y IS NOT NULL")


def sorted_series(
    df: DataFrame,
    x: str,
    y: str,
    key: str,
    entity: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Return line chart points ``(position, key, entity, x, y)`` by ascending ``x``, nulls last."""
    points = df.select(
        quoted_col(key),
        (quoted_col(entity) if entity else F.lit(None).cast("string")).alias("entity"),
        nan_as_null(df.schema[x]).alias("x"),
        nan_as_null(df.schema[y]).alias("y"),
    )
    return with_global_row_number(
        points, [F.asc_nulls_last("x"), quoted_col(key)], work_dir=work_dir
    )
