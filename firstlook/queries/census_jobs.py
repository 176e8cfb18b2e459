"""End-to-end census jobs. Each writes to a new directory and returns one of its outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstlook.plans.delivery_check import check_delivery_drift
from firstlook.plans.ingest import infer_csv_schema, ingest_csv
from firstlook.plans.learned_preparation import fit_preparation, prepare_delivery
from firstlook.plans.table_analysis import analyse_table
from firstlook.plans.table_exports import export_group_report
from firstlook.plans.table_preparation import CHANGES_SCHEMA, prepare_table
from firstlook.queries import sql_parts as sql
from firstlook.queries.datasets import (
    AGE_COLUMNS,
    ALL_AGE_COLUMNS,
    CENSUS_CATEGORIES,
    CENSUS_NAMES,
    ROW_KEY,
    load,
)
from firstlook.scratch import new_scratch_path
from firstlook.sources.sinks import write_csv_table
from firstlook.sources.tables import read_parquet

CENSUS_CSV_TYPES = {
    **dict.fromkeys(CENSUS_CATEGORIES, "string"),
    **dict.fromkeys(ALL_AGE_COLUMNS, "double"),
}


def population_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw census files into one typed table, quarantining records with too many fields."""
    files_df = load(spark, data_dir, "population_files")
    return ingest_csv(
        spark, files_df, new_scratch_path(spark, "census-ingest"), CENSUS_CSV_TYPES
    )


def population_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the raw census files."""
    files_df = load(spark, data_dir, "population_files")
    return infer_csv_schema(spark, files_df, list(CENSUS_CSV_TYPES))


def population_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the census table as CSV and read it back."""
    df = load(spark, data_dir, "population")
    return write_csv_table(df, f"{new_scratch_path(spark, 'census-export')}/population")


CSV_EXPORT_SQL = f"""
SELECT * REPLACE ({sql.format_per_column("nullif({c}, '') AS {c}", [*CENSUS_CATEGORIES, "age_65_up"])},
                  {sql.format_per_column(sql.NAN_AS_NULL + " AS {c}", AGE_COLUMNS)})
FROM population"""


def population_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write age group statistics per territory as nested JSON and read them back."""
    df = load(spark, data_dir, "population")
    return export_group_report(
        df, AGE_COLUMNS, "territory", new_scratch_path(spark, "territories")
    )


TERRITORY_REPORT_SQL = sql.union_per_column(
    f"""SELECT territory, '{{c}}' AS column_name, count({{c}}) AS n, avg({{c}}) AS mean,
               median({{c}}) AS median, min({{c}}) AS minimum, max({{c}}) AS maximum
        FROM {sql.FINITE_AGES} GROUP BY territory""",
    AGE_COLUMNS,
)


def population_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the census table for modelling."""
    df = load(spark, data_dir, "population")
    output_dir = new_scratch_path(spark, "census-preparation")
    return prepare_table(spark, df, output_dir, ROW_KEY, ALL_AGE_COLUMNS, CENSUS_NAMES)


def population_preparation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-column change log: imputed and clipped counts, fill values and bounds."""
    df = load(spark, data_dir, "population")
    output_dir = new_scratch_path(spark, "census-preparation")
    prepare_table(spark, df, output_dir, ROW_KEY, ALL_AGE_COLUMNS, CENSUS_NAMES)
    return read_parquet(spark, f"{output_dir}/changes", CHANGES_SCHEMA)


def population_apply_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and encode the raw census files using parameters fitted on the census table."""
    output_dir = new_scratch_path(spark, "census-delivery")
    reference_df, files_df = (
        load(spark, data_dir, name) for name in ("population", "population_files")
    )
    fit_preparation(spark, reference_df, output_dir, ROW_KEY, ALL_AGE_COLUMNS)
    return prepare_delivery(spark, files_df, output_dir, output_dir)


def population_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift of the raw census files relative to the census table."""
    reference_df, files_df = (
        load(spark, data_dir, name) for name in ("population", "population_files")
    )
    output_dir = new_scratch_path(spark, "census-drift")
    return check_delivery_drift(
        spark, files_df, output_dir, reference_df, ROW_KEY, ALL_AGE_COLUMNS
    )


def population_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the census table and return its one-row summary."""
    df = load(spark, data_dir, "population")
    output_dir = new_scratch_path(spark, "census-analysis")
    return analyse_table(spark, df, output_dir, ROW_KEY, ALL_AGE_COLUMNS, CENSUS_NAMES)


_NUMERIC = [*ALL_AGE_COLUMNS, "total_population"]
_DEDUPLICATED = f"""
WITH parsed AS (
    SELECT * REPLACE ({sql.PARSE_NUMBER.format(c="age_65_up")} AS age_65_up) FROM {sql.FINITE_AGES}),
enriched AS (
    SELECT *, {sql.quartile_band("total_population", "mixed")} AS population_band,
           {sql.dominant(ALL_AGE_COLUMNS)} AS dominant_age_group
    FROM (SELECT *, {sql.format_per_column("coalesce({c}, 0)", ALL_AGE_COLUMNS, " + ")} AS total_population
          FROM parsed)),
filled AS (
    SELECT * REPLACE ({sql.format_per_column("coalesce({c}, median({c}) OVER ()) AS {c}", ALL_AGE_COLUMNS)},
                      {sql.format_per_column("coalesce({c}, " + sql.MODE + ") AS {c}", CENSUS_CATEGORIES)})
    FROM enriched),
deduplicated AS (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM filled GROUP BY ALL)"""

PREPARED_WITHOUT_NOISE_SQL = f"""{_DEDUPLICATED},
clipped AS (SELECT * REPLACE ({sql.format_per_column(sql.CLIPPED + " AS {c}", _NUMERIC)}) FROM deduplicated)
SELECT *, {sql.quartile_band("age_0_14", "undefined")} AS age_0_14_band,
       population_band || ' / ' || dominant_age_group AS demographic_profile
FROM clipped"""

_NUMERIC_IMPUTATION_STATS = """SELECT '{c}' AS column_name, if(count({c}) > 0, count(*) - count({c}), 0)
    AS filled, median({c}) AS fill_number, NULL::VARCHAR AS fill_text FROM enriched"""
_CATEGORICAL_IMPUTATION_STATS = (
    f"SELECT '{{c}}', count(*) - count({{c}}), NULL, {sql.MODE} FROM population"
)
_DEDUPLICATED_VALUES = sql.union_per_column(
    "SELECT '{c}' AS column_name, {c} AS value FROM deduplicated", _NUMERIC
)
PREPARATION_CHANGES_SQL = f"""{_DEDUPLICATED},
filling AS (
    {sql.union_per_column(_NUMERIC_IMPUTATION_STATS, ALL_AGE_COLUMNS)}
    UNION ALL SELECT 'total_population', 0, NULL, NULL
    UNION ALL {sql.union_per_column(_CATEGORICAL_IMPUTATION_STATS, CENSUS_CATEGORIES)})
SELECT column_name, (SELECT count(*) FROM population) AS rows_before, filling.filled, fill_number,
       fill_text, (SELECT count(*) FROM deduplicated) AS rows_after, lower_fence, upper_fence,
       count(*) FILTER (value < lower_fence) AS raised,
       count(*) FILTER (value > upper_fence) AS lowered
FROM filling LEFT JOIN ({sql.with_fences(_DEDUPLICATED_VALUES, "column_name")}) USING (column_name)
GROUP BY column_name, filling.filled, fill_number, fill_text, lower_fence, upper_fence"""

ANALYSIS_SUMMARY_SQL = f"""
WITH prepared AS (
    SELECT *, {sql.format_per_column("coalesce({c}, 0)", _NUMERIC, " + ")} AS feature_sum
    FROM ({PREPARED_WITHOUT_NOISE_SQL})),
tested AS (
    SELECT feature_sum >= quantile_cont(feature_sum, 0.75) OVER () AS high,
           age_0_14 >= median(age_0_14) OVER () AS young,
           age_15_24 >= median(age_15_24) OVER () AS older
    FROM prepared)
SELECT (SELECT count(*) FROM population) AS rows_before, 9 AS columns_before,
       (SELECT {sql.format_per_column("count(*) - count(" + sql.NAN_AS_NULL + ")", sql.CENSUS_COLUMNS, " + ")}
        FROM population) AS missing_cells,
       'location' AS entity_column,
       (SELECT count(*) FROM population) - count(*) AS duplicates_removed, count(*) AS rows_after,
       6 AS numeric_features, 7 AS categorical_features,
       count(*) FILTER (high) AS high_total_rows, count(*) FILTER (young) AS first_median_rows,
       count(*) FILTER (young AND older) AS both_medians_rows
FROM tested"""
