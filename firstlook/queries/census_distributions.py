"""Distribution statistics and chart data for the census age groups."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators import distributions, outliers
from firstlook.operators.correlation import correlation_matrix
from firstlook.operators.peeling import trim_outliers_iteratively
from firstlook.plans.table_exports import export_box_plots
from firstlook.queries import sql_parts as sql
from firstlook.queries.datasets import AGE_COLUMNS, ROW_KEY, load
from firstlook.scratch import new_scratch_path


def population_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each age group."""
    histogram_df = distributions.histogram(
        load(spark, data_dir, "population"), AGE_COLUMNS
    )
    return histogram_df.select("column_name", "bin", "bin_low", "bin_high", "n")


HISTOGRAMS_SQL = sql.histogram(sql.AGE_VALUES, "column_name", 30)


def population_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics per age group and write the outliers to a new directory."""
    df = load(spark, data_dir, "population")
    return export_box_plots(
        df, AGE_COLUMNS, ROW_KEY, new_scratch_path(spark, "box-plots")
    )


BOX_STATS_SQL = sql.box_stats(sql.AGE_VALUES, "column_name")


def population_outlying_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside their column's IQR bounds, with row keys for tracing typos."""
    return outliers.outlier_points(
        load(spark, data_dir, "population"), AGE_COLUMNS, ROW_KEY
    )


_AGES_WITH_FENCES = sql.with_fences(sql.AGE_VALUES, "column_name")
OUTLYING_POINTS_SQL = (
    f"SELECT row_id, column_name, value FROM ({_AGES_WITH_FENCES}) WHERE outside"
)


def population_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR bounds and the outlier count and percentage for each age group."""
    summary_df = outliers.outlier_summary(
        load(spark, data_dir, "population"), AGE_COLUMNS
    )
    return summary_df.filter("n > 0").select(
        "column_name", "lower_fence", "upper_fence", "outliers", "outlier_pct"
    )


OUTLIER_SUMMARY_SQL = f"""
SELECT column_name, lower_fence, upper_fence, count(*) FILTER (outside) AS outliers,
       100 * count(*) FILTER (outside) / (SELECT count(*) FROM population) AS outlier_pct
FROM ({_AGES_WITH_FENCES}) GROUP BY column_name, lower_fence, upper_fence"""


def population_outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers iteratively until none remain, which exposes masked outliers."""
    return trim_outliers_iteratively(load(spark, data_dir, "population"), AGE_COLUMNS)


OUTLIER_PEELING_SQL = f"""
WITH RECURSIVE peeled(column_name, round_no, n, lower_fence, upper_fence, kept) AS (
    SELECT column_name, 0, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, list(value)
    FROM ({sql.AGE_VALUES}) GROUP BY column_name
    UNION ALL
    SELECT column_name, round_no + 1, len(kept), low, high,
           list_filter(kept, lambda x: x BETWEEN low AND high)
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                 list_aggregate(kept, 'quantile_cont', 0.75) AS q3,
                 q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
          FROM peeled WHERE n IS DISTINCT FROM len(kept)))
SELECT * EXCLUDE (kept), n - len(kept) AS removed FROM peeled WHERE round_no > 0"""


def population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of age groups."""
    return correlation_matrix(load(spark, data_dir, "population"), AGE_COLUMNS)


CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM {sql.FINITE_AGES} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in AGE_COLUMNS
    for b in AGE_COLUMNS
)


def population_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scatter plot points for each pair of adjacent age groups."""
    df = load(spark, data_dir, "population")
    return distributions.feature_pairs(df, AGE_COLUMNS, ROW_KEY, "location")


FEATURE_PAIRS_SQL = " UNION ALL ".join(
    f"""SELECT row_id, '{x}' AS x_column, '{y}' AS y_column, {x} AS x, {y} AS y,
               if((SELECT count(DISTINCT location) FROM population) <= 12, location, NULL)
                   AS entity_group
        FROM {sql.FINITE_AGES} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in pairwise(AGE_COLUMNS)
)


def population_sorted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for ``age_25_44`` across all rows, ordered by ``age_0_14``."""
    df = load(spark, data_dir, "population")
    series_df = distributions.sorted_series(
        df, "age_0_14", "age_25_44", ROW_KEY, "location"
    )
    return series_df.withColumnRenamed("entity", "location")


SORTED_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY age_0_14 NULLS LAST, row_id) AS position, row_id, location,
       age_0_14 AS x, if(isnan(age_25_44), NULL, age_25_44) AS y
FROM population"""
