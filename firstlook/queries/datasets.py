"""Schemas and loaders for input tables, each stored as a ``NAME.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators.features import DerivedColumnNames
from firstlook.partitioning import spread
from firstlook.sources import tables

# Column names of the census table.
ROW_KEY = "row_id"
CENSUS_CATEGORIES = ["location", "territory", "settlement", "area_code"]
AGE_COLUMNS = ["age_0_14", "age_15_24", "age_25_44", "age_45_64"]
ALL_AGE_COLUMNS = [*AGE_COLUMNS, "age_65_up"]
CENSUS_NAMES = DerivedColumnNames(
    total="total_population",
    band="population_band",
    dominant="dominant_age_group",
    profile="demographic_profile",
)

# Fixed schemas are declared here; other tables use the schema stored in their Parquet files.
SCHEMAS = {
    "population_files": tables.FILES_SCHEMA,
    "recording_files": tables.FILES_SCHEMA,
    "image_files": tables.FILES_SCHEMA,
    "image_listing": tables.LISTING_SCHEMA,
    "image_rasters": tables.RASTERS_SCHEMA,
    "signal_samples": tables.SAMPLES_SCHEMA,
    "search_queries": "query_id bigint, query_text string",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "role string, text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load(
    spark: SparkSession, data_dir: str, table_name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table, optionally repartitioning by ``spread_by`` for expensive per-row work."""
    df = tables.read_parquet(
        spark, table_path(data_dir, table_name), SCHEMAS.get(table_name)
    )
    return spread(df, spread_by) if spread_by else df
