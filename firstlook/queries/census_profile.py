"""Profiling queries on the census table before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators import categories, cleaning, profile
from firstlook.operators.ranking import preview
from firstlook.queries import sql_parts as sql
from firstlook.queries.datasets import CENSUS_CATEGORIES, ROW_KEY, load


def population_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the census table."""
    return preview(load(spark, data_dir, "population"), ROW_KEY)


PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, *
FROM population ORDER BY row_id LIMIT 20"""


def population_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify columns as numeric or categorical and identify the entity (location) column."""
    return profile.column_roles(load(spark, data_dir, "population").drop(ROW_KEY))


_STORED_ROLE = f"""
SELECT '{{c}}' AS column_name, {{i}} AS position,
       if(typeof(any_value({{c}})) = 'VARCHAR', 'categorical', 'numeric') AS stored_role,
       count({sql.PARSE_NUMBER.format(c="{c}::VARCHAR")}) / nullif(count(*), 0) AS share
FROM population"""
COLUMN_ROLES_SQL = f"""
SELECT column_name, position, stored_role,
       if(stored_role = 'categorical', share, NULL) AS number_share,
       if(share >= 0.8 AND count(*) FILTER (stored_role = 'numeric') OVER () < 5,
          'numeric', stored_role) AS role,
       column_name = 'location' AS is_entity
FROM ({sql.union_per_column(_STORED_ROLE, sql.CENSUS_COLUMNS)})"""


def population_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table's shape and each column's data type and missing value count."""
    return profile.missing_report(load(spark, data_dir, "population").drop(ROW_KEY))


_DATA_TYPE = "replace(lower(typeof(any_value({c}))), 'varchar', 'string') AS data_type"
MISSING_REPORT_SQL = sql.union_per_column(
    f"""SELECT '{{c}}' AS column_name, {{i}} AS position, {_DATA_TYPE}, count(*) AS total_rows,
               9 AS total_columns, count(*) - count({sql.NAN_AS_NULL}) AS missing,
               100 * missing / nullif(total_rows, 0) AS missing_pct
        FROM population""",
    sql.CENSUS_COLUMNS,
)


def population_missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a boolean mask of missing values, for plotting a missingness heatmap."""
    return profile.missing_mask(load(spark, data_dir, "population"), ROW_KEY)


MISSING_MASK_SQL = f"""
SELECT row_id, {sql.format_per_column(sql.NAN_AS_NULL + " IS NULL AS {c}", sql.CENSUS_COLUMNS)} FROM population"""


def population_feature_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, distinct count and first three values."""
    return profile.feature_description(load(spark, data_dir, "population"), ROW_KEY)


FEATURE_DESCRIPTION_SQL = sql.union_per_column(
    f"""SELECT '{{c}}' AS column_name, {_DATA_TYPE}, count(DISTINCT {{c}}) AS distinct_values,
               coalesce(array_to_string(min_by({{c}}::VARCHAR, row_id, 3), '; '), '') AS examples
        FROM population WHERE {sql.NAN_AS_NULL} IS NOT NULL""",
    sql.CENSUS_COLUMNS,
)


def population_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for all columns in a single scan."""
    return profile.approximate_profile(
        load(spark, data_dir, "population").drop(ROW_KEY)
    )


def population_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate row count and the table's shape after deduplication."""
    return cleaning.duplicate_report(load(spark, data_dir, "population"), ROW_KEY)


DUPLICATE_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM population) AS total_rows,
       (SELECT count(*) FROM population) - count(*) AS duplicate_rows,
       count(*) AS rows_after, 9 AS total_columns
FROM (SELECT DISTINCT {sql.format_per_column(sql.NAN_AS_NULL, sql.CENSUS_COLUMNS)} FROM population)"""


def population_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent values of each categorical column."""
    df = load(spark, data_dir, "population")
    return categories.top_categories(categories.category_counts(df, CENSUS_CATEGORIES))


_RANKED_CATEGORIES = sql.union_per_column(
    """SELECT '{c}' AS column_name, coalesce({c}, 'nan') AS category, count(*) AS n,
              count({c}) AS filled, (row_number() OVER (ORDER BY n DESC, category))::INT AS rank
       FROM population GROUP BY category""",
    CENSUS_CATEGORIES,
)
TOP_CATEGORIES_SQL = f"""
SELECT column_name, rank, category, n FROM ({_RANKED_CATEGORIES}) WHERE rank <= 15"""


def population_category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's distinct count and its 30 most frequent values."""
    df = load(spark, data_dir, "population")
    return categories.summarize_categories(
        categories.category_counts(df, CENSUS_CATEGORIES)
    )


CATEGORY_LIST_SQL = f"""
SELECT column_name, count(*) FILTER (filled > 0) AS distinct_values,
       string_agg(category, ', ' ORDER BY rank) FILTER (rank <= 30) AS categories
FROM ({_RANKED_CATEGORIES}) GROUP BY column_name"""


def population_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories that occur in fewer than 3% of rows, as candidates for merging."""
    df = load(spark, data_dir, "population")
    counts_df = categories.category_counts(df, CENSUS_CATEGORIES)
    return categories.rare_categories(counts_df, df.count())


RARE_CATEGORIES_SQL = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY c.rank))::INT AS rank,
       category, n, threshold, count(*) OVER (PARTITION BY column_name) AS rare_categories
FROM (SELECT *, (SELECT greatest(2, count(*) * 3 // 100) FROM population) AS threshold
      FROM ({_RANKED_CATEGORIES})) c
WHERE n < threshold
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY c.rank) <= 20"""
