"""Small export jobs that each write one derived table and return a DataFrame describing it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.operators import encoding, outliers, roles
from firstlook.operators.categories import collect_low_cardinality_levels
from firstlook.operators.distributions import column_summary
from firstlook.sources.sinks import write_json_report, write_parquet_table

_REPORT_STATS = ("n", "mean", "median", "minimum", "maximum")


def export_retyped(df: DataFrame, key: str, output_dir: str) -> DataFrame:
    """Parse numeric string columns, write ``retyped`` and return an audit of the converted cells."""
    numeric_text_cols = roles.numeric_text_columns(df.drop(key))
    write_parquet_table(
        roles.parse_numeric_columns(df, numeric_text_cols), f"{output_dir}/retyped"
    )
    return roles.coercion_audit(df, numeric_text_cols, key)


def export_one_hot(
    df: DataFrame, cols: Sequence[str], key: str, output_dir: str
) -> DataFrame:
    """Write the wide ``one_hot`` table and return its indicators in long format."""
    levels = collect_low_cardinality_levels(df, cols, encoding.MAX_INDICATORS)
    encoded_df = write_parquet_table(
        encoding.one_hot_encode_levels(df, levels), f"{output_dir}/one_hot"
    )
    return encoding.melt_indicators(
        encoded_df, encoding.plan_indicators(df, levels), key
    )


def export_box_plots(
    df: DataFrame, cols: Sequence[str], key: str, output_dir: str
) -> DataFrame:
    """Write the outliers to ``box_points`` and return the box plot statistics."""
    bounds = outliers.iqr_bounds(df, cols)
    points = outliers.outlier_points(df, cols, key, bounds=bounds)
    write_parquet_table(points, f"{output_dir}/box_points")
    return outliers.box_stats(df, cols, bounds=bounds)


def export_group_report(
    df: DataFrame, cols: Sequence[str], group_col: str, output_dir: str
) -> DataFrame:
    """Write ``report`` as one JSON object per group, with nested per-column statistics.

    Returns the report as read back, with one row per group and column.
    """
    map_entry = F.struct("column_name", F.struct(*_REPORT_STATS))
    report_df = (
        column_summary(df, cols, by=[group_col])
        .groupBy(quoted_col(group_col))
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list(map_entry))).alias("columns")
        )
    )
    return (
        write_json_report(report_df, f"{output_dir}/report")
        .select(
            quoted_col(group_col), F.explode("columns").alias("column_name", "figures")
        )
        .select(quoted_col(group_col), "column_name", "figures.*")
    )
