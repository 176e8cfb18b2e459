"""Schema-agnostic profiling, preparation and analysis queries on business tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.operators.profile import table_profile
from firstlook.plans.table_analysis import analyse_table
from firstlook.plans.table_preparation import prepare_table
from firstlook.queries import sql_parts as sql
from firstlook.queries.datasets import load
from firstlook.scratch import new_scratch_path
from firstlook.session import run_concurrently

PROFILED_TABLES = ("customer", "orders", "lineitem", "events")


def any_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column roles, missing and distinct counts, and flag each table's entity column."""

    def build_profile(table_name: str) -> DataFrame:
        profile_df = table_profile(load(spark, data_dir, table_name)).drop("data_type")
        return profile_df.select(F.lit(table_name).alias("table_name"), "*")

    profiles = run_concurrently(
        spark, *[partial(build_profile, name) for name in PROFILED_TABLES]
    )
    return reduce(DataFrame.union, profiles)


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS position,
               CASE WHEN type = 'VARCHAR' THEN 'categorical'
                    WHEN type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
                    ELSE 'other' END AS role,
               (SELECT count(*) FROM {table}) AS total_rows,
               (SELECT count(*) FROM {table}) - count(cell) AS missing,
               count(DISTINCT if(type = 'DOUBLE' AND cell = '-0.0', '0.0', cell))
                   AS distinct_values,
               type = 'VARCHAR' AND row_number() OVER (
                   PARTITION BY type ORDER BY count(DISTINCT cell) DESC, cid) = 1 AS is_entity
        FROM pragma_table_info('{table}')
        LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*)
                   INTO NAME field VALUE cell)
            ON field = name AND NOT (type = 'DOUBLE' AND cell LIKE '%nan')
        GROUP BY name, cid, type""" for table in PROFILED_TABLES
)


def any_table_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row IDs to ``lineitem``, infer its key and measure columns, then clean and enrich it."""
    df = load(spark, data_dir, "lineitem")
    return prepare_table(spark, df, new_scratch_path(spark, "table-preparation"))


# The two reference queries hardcode the measures that the jobs must infer. They assume that
# lineitem has no missing values.
_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
_NUMERIC = [*_MEASURES, "row_total"]
PREPARED_VALUES_SQL = f"""
WITH enriched AS (
    SELECT DISTINCT *, {sql.quartile_band("row_total", "mixed")} AS total_band,
           {sql.dominant(_MEASURES)} AS dominant_measure
    FROM (SELECT *, {" + ".join(_MEASURES)} AS row_total FROM lineitem)),
clipped AS (SELECT * REPLACE ({sql.format_per_column(sql.CLIPPED + " AS {c}", _NUMERIC)}) FROM enriched)
SELECT *, {sql.quartile_band("l_quantity", "undefined")} AS l_quantity_band,
       total_band || ' / ' || dominant_measure AS profile
FROM clipped"""


def any_table_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on ``lineitem``, which has no row key, and return the summary."""
    df = load(spark, data_dir, "lineitem")
    return analyse_table(spark, df, new_scratch_path(spark, "table-analysis"))


ANALYSIS_SUMMARY_SQL = f"""
WITH tested AS (
    SELECT feature_sum >= quantile_cont(feature_sum, 0.75) OVER () AS high,
           l_quantity >= median(l_quantity) OVER () AS many,
           l_extendedprice >= median(l_extendedprice) OVER () AS dear
    FROM (SELECT *, {" + ".join(_NUMERIC)} AS feature_sum FROM ({PREPARED_VALUES_SQL})))
SELECT (SELECT count(*) FROM lineitem) AS rows_before, 11 AS columns_before,
       0::BIGINT AS missing_cells, 'l_returnflag' AS entity_column,
       (SELECT count(*) FROM lineitem) - count(*) AS duplicates_removed, count(*) AS rows_after,
       5 AS numeric_features, 5 AS categorical_features,
       count(*) FILTER (high) AS high_total_rows, count(*) FILTER (many) AS first_median_rows,
       count(*) FILTER (many AND dear) AS both_medians_rows
FROM tested"""
