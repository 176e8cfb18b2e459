"""Per-column distribution drift between a baseline table and new data.

Each table is read once and reduced to value counts. Cumulative counts are computed within range
partitions and offset by the totals of preceding partitions, so no task holds an entire column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.functions.numbers import double, finite_or_null, percent
from firstlook.operators.reshape import melt
from firstlook.scratch import (
    create_literal_table,
    materialize_lookup_table,
    materialize,
)

_DATASETS = ("base", "new")


def _value_counts(
    base: DataFrame,
    new: DataFrame,
    measures: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return ``(column_no, number, text, base, new)``; missing values have null number and text."""
    value_exprs = [(finite_or_null(name), F.lit(None)) for name in measures]
    value_exprs += [(double(None), quoted_col(name)) for name in categorical_cols]
    value_exprs = [
        F.struct(x.alias("number"), text.cast("string").alias("text"))
        for x, text in value_exprs
    ]
    base, new = (
        melt(df, value_exprs).select("column_no", "value.*", F.lit(i).alias("side"))
        for i, df in enumerate([base, new])
    )
    counts = [
        F.count_if(F.col("side") == i).alias(name) for i, name in enumerate(_DATASETS)
    ]
    return base.union(new).groupBy("column_no", "number", "text").agg(*counts)


def _with_cumulative_counts(counts: DataFrame, work_dir: str | None) -> DataFrame:
    """Add total (``rows``), non-missing (``n``) and cumulative (``so_far``) counts per dataset."""
    partitioned = counts.repartitionByRange("column_no", "number", "text")
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), work_dir
    )
    has_value = F.isnotnull("number") | F.isnotnull("text")
    non_null_counts = {
        dataset: F.when(has_value, F.col(dataset)).otherwise(0) for dataset in _DATASETS
    }
    column_window = Window.partitionBy("column_no")
    offset_window = column_window.orderBy("range")
    partition_window = Window.partitionBy("column_no", "range").orderBy(
        "number", "text"
    )
    totals, cumulative_counts = [], {}
    for dataset, count in non_null_counts.items():
        totals += [
            F.sum(F.sum(dataset)).over(column_window).alias(f"{dataset}_rows"),
            F.sum(F.sum(count)).over(column_window).alias(f"{dataset}_n"),
            (F.sum(F.sum(count)).over(offset_window) - F.sum(count)).alias(
                f"{dataset}_before"
            ),
        ]
        cumulative_counts[f"{dataset}_so_far"] = F.col(f"{dataset}_before") + F.sum(
            count
        ).over(partition_window)
    partition_stats = materialize_lookup_table(
        partitioned.groupBy("column_no", "range").agg(*totals)
    )
    return partitioned.join(partition_stats, ["column_no", "range"]).withColumns(
        cumulative_counts
    )


def _cdf_difference(count_suffix: str = "") -> Column:
    base, new = (
        F.try_divide(f"{dataset}{count_suffix}", f"{dataset}_n")
        for dataset in _DATASETS
    )
    return F.abs(base - new)


def column_drift(
    base: DataFrame,
    new: DataFrame,
    measures: Sequence[str],
    categorical_cols: Sequence[str],
    work_dir: str | None = None,
) -> DataFrame:
    """Return each column's per-dataset count and missing percentage, ``distance`` and ``unseen``.

    For measures, ``distance`` is the Kolmogorov-Smirnov statistic and ``unseen`` counts new values
    outside the baseline range. For categorical columns, ``distance`` is the total variation
    distance and ``unseen`` counts new values absent from the baseline. Both metrics are exact,
    ignore null, NaN and infinite values, and are null if either dataset has no valid values.
    """
    counts = materialize(_value_counts(base, new, measures, categorical_cols), work_dir)
    is_number = F.isnotnull("number")
    is_text = F.isnotnull("text")
    is_out_of_range = (F.col("base_so_far") == 0) | (
        F.col("base_so_far") == F.col("base_n")
    )
    is_unseen = (F.col("base") == 0) & (is_text | is_number & is_out_of_range)
    distance = F.coalesce(
        F.max(F.when(is_number, _cdf_difference("_so_far"))),
        F.sum(F.when(is_text, _cdf_difference())) / 2,
    )
    sizes = {
        dataset: (F.max(f"{dataset}_n"), F.max(f"{dataset}_rows"))
        for dataset in _DATASETS
    }
    is_comparable = F.least(*[n for n, _ in sizes.values()]) > 0
    metrics = (
        _with_cumulative_counts(counts, work_dir)
        .groupBy("column_no")
        .agg(
            *[n.alias(f"{dataset}_n") for dataset, (n, _) in sizes.items()],
            *[
                percent(total - n, total).alias(f"{dataset}_missing_pct")
                for dataset, (n, total) in sizes.items()
            ],
            distance.alias("distance"),
            F.when(
                is_comparable, F.sum(F.when(is_unseen, F.col("new")).otherwise(0))
            ).alias("unseen"),
        )
    )
    indexed_names = enumerate([*measures, *categorical_cols])
    all_columns = create_literal_table(
        base.sparkSession, indexed_names, "column_no int, column_name string"
    )
    joined = all_columns.join(F.broadcast(metrics), "column_no", "left")
    return joined.drop("column_no").fillna(0, ["base_n", "new_n"])
