"""Individual cleaning, filtering and encoding steps on the census table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstlook.functions.numbers import row_total
from firstlook.operators import cleaning, encoding, features, filters, outliers
from firstlook.operators.quantiles import column_medians
from firstlook.plans.table_exports import export_one_hot, export_retyped
from firstlook.plans.table_preparation import cleaning_effect
from firstlook.queries import sql_parts as sql
from firstlook.queries.datasets import (
    AGE_COLUMNS,
    CENSUS_CATEGORIES,
    CENSUS_NAMES,
    ROW_KEY,
    load,
)
from firstlook.scratch import new_scratch_path

_TEXT_COLUMNS = [*CENSUS_CATEGORIES, "age_65_up"]


def population_numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast mostly numeric text columns, write the table, and return original and parsed values."""
    df = load(spark, data_dir, "population")
    return export_retyped(df, ROW_KEY, new_scratch_path(spark, "retyped"))


NUMERIC_COERCION_SQL = sql.union_per_column(
    f"""(SELECT row_id, '{{c}}' AS column_name, {{c}} AS original, {sql.PARSE_NUMBER} AS parsed
         FROM population QUALIFY 5 * count(parsed) OVER () >= 4 * count(*) OVER ())""",
    _TEXT_COLUMNS,
)


def population_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the median and categorical values with the mode."""
    df = load(spark, data_dir, "population").select(
        ROW_KEY, *CENSUS_CATEGORIES, *AGE_COLUMNS
    )
    return cleaning.impute(df, AGE_COLUMNS, CENSUS_CATEGORIES)


_IMPUTED_AGES_SQL = sql.format_per_column(
    "coalesce({c}, median({c}) OVER ()) AS {c}", AGE_COLUMNS
)
_IMPUTED_TEXT_SQL = f"coalesce({{c}}, {sql.MODE}) AS {{c}}"
IMPUTE_SQL = f"""
SELECT row_id, {sql.format_per_column(_IMPUTED_TEXT_SQL, CENSUS_CATEGORIES)}, {_IMPUTED_AGES_SQL} FROM {sql.FINITE_AGES}"""


def population_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate rows, keeping the first occurrence."""
    return cleaning.drop_duplicate_rows(load(spark, data_dir, "population"), ROW_KEY)


DEDUPLICATE_SQL = f"""
SELECT min(row_id) AS row_id, {sql.format_per_column(sql.NAN_AS_NULL + " AS {c}", sql.CENSUS_COLUMNS)}
FROM population GROUP BY ALL"""


def population_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the age group columns to their IQR bounds."""
    df = load(spark, data_dir, "population").select(ROW_KEY, *AGE_COLUMNS)
    return outliers.winsorize(df, AGE_COLUMNS)


_CLIPPED_AGES_SQL = sql.format_per_column(sql.CLIPPED + " AS {c}", AGE_COLUMNS)
WINSORIZE_SQL = f"SELECT row_id, {_CLIPPED_AGES_SQL} FROM {sql.FINITE_AGES}"


def population_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how imputation, deduplication and clipping each shift age group distributions."""
    return cleaning_effect(load(spark, data_dir, "population"), ROW_KEY)


_STAGE_SUMMARIES_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{age}' AS column_name, count({age}) AS n, avg({age}) AS mean,
               stddev_samp({age}) AS std, median({age}) AS median, min({age}) AS minimum,
               max({age}) AS maximum
        FROM {stage}"""
    for stage in ("raw", "filled", "deduplicated", "clipped")
    for age in AGE_COLUMNS
)
CLEANING_EFFECT_SQL = f"""
WITH raw AS {sql.FINITE_AGES},
filled AS (SELECT {sql.format_per_column(_IMPUTED_TEXT_SQL, _TEXT_COLUMNS)}, {_IMPUTED_AGES_SQL} FROM raw),
deduplicated AS (SELECT DISTINCT * FROM filled),
clipped AS (SELECT {_CLIPPED_AGES_SQL} FROM deduplicated)
{_STAGE_SUMMARIES_SQL}"""


def population_add_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two age groups alongside copies with 3% deterministic Gaussian noise."""
    df = load(spark, data_dir, "population").select(ROW_KEY, *AGE_COLUMNS[:2])
    return features.add_noise(df, AGE_COLUMNS[:2], ROW_KEY)


def population_derived_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the row total, size band, dominant age group and a profile combining the last two."""
    names = CENSUS_NAMES
    derived_df = features.derive_categories(
        load(spark, data_dir, "population"), AGE_COLUMNS, names
    )
    combined_df = features.combine_categories(
        derived_df, [names.band, names.dominant], names.profile
    )
    return combined_df.select(
        ROW_KEY, names.total, names.band, names.dominant, names.profile
    )


DERIVED_CATEGORIES_SQL = f"""
SELECT *, population_band || ' / ' || dominant_age_group AS demographic_profile
FROM (SELECT row_id, total_population,
             {sql.quartile_band("total_population", "mixed")} AS population_band,
             {sql.dominant(AGE_COLUMNS)} AS dominant_age_group
      FROM (SELECT *, {sql.AGE_TOTAL} AS total_population FROM {sql.FINITE_AGES}))"""


def population_filter_high_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the top quartile of total population, including ties."""
    filtered_df = filters.filter_total_quantile(
        load(spark, data_dir, "population"), AGE_COLUMNS
    )
    total = row_total(AGE_COLUMNS).alias(CENSUS_NAMES.total)
    return filtered_df.select(ROW_KEY, "location", total, "threshold")


FILTER_HIGH_TOTAL_SQL = f"""
SELECT row_id, location, {sql.AGE_TOTAL} AS total_population,
       quantile_cont(total_population, 0.75) OVER () AS threshold
FROM {sql.FINITE_AGES} QUALIFY total_population >= threshold"""


def population_filter_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows at or above the first age group's median; flag those also meeting the second's."""
    age_cols = AGE_COLUMNS[:2]
    df = load(spark, data_dir, "population").select(ROW_KEY, "location", *age_cols)
    medians = column_medians(df, age_cols)
    filtered_df = filters.filter_all_medians(df, age_cols[:1], medians)
    return filtered_df.withColumn(
        "both_medians", filters.meets_all_medians(age_cols, medians)
    )


FILTER_MEDIANS_SQL = """
SELECT row_id, location, age_0_14, age_15_24,
       coalesce(age_15_24 >= median(age_15_24) OVER (), false) AS both_medians
FROM population QUALIFY age_0_14 >= median(age_0_14) OVER ()"""


def population_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each categorical column in order of first appearance."""
    df = load(spark, data_dir, "population").select(ROW_KEY, *CENSUS_CATEGORIES)
    return encoding.label_encode(df, CENSUS_CATEGORIES, ROW_KEY).drop(
        *CENSUS_CATEGORIES
    )


_FIRST_ROW_ID_SQL = "min(row_id) OVER (PARTITION BY coalesce({c}, 'nan')) AS {c}"
LABEL_ENCODE_SQL = f"""
SELECT row_id, {sql.format_per_column("dense_rank() OVER (ORDER BY {c}) - 1 AS {c}_label", CENSUS_CATEGORIES)}
FROM (SELECT row_id, {sql.format_per_column(_FIRST_ROW_ID_SQL, CENSUS_CATEGORIES)} FROM population)"""


def population_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode columns with at most 15 distinct values.

    Writes the result in wide format and returns it in long format.
    """
    df = load(spark, data_dir, "population")
    return export_one_hot(
        df, CENSUS_CATEGORIES, ROW_KEY, new_scratch_path(spark, "one-hot")
    )


ONE_HOT_SQL = sql.union_per_column(
    """SELECT row_id, '{c}' AS column_name, category, {c} IS NOT DISTINCT FROM category AS is_set
       FROM (SELECT *, unnest((SELECT list_distinct(list({c})) FROM population
                               HAVING count(DISTINCT {c}) <= 15)) AS category
             FROM population)""",
    CENSUS_CATEGORIES,
)
