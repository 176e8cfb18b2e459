"""Drift check between incoming CSV files and the base table they are meant to extend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators import roles
from firstlook.operators.drift import column_drift
from firstlook.plans.ingest import ingest_csv
from firstlook.scratch import temp_workspace
from firstlook.sources.sinks import write_csv_table
from firstlook.sources.tables import DEFAULT_KEY, read_table


def check_delivery_drift(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    base: DataFrame | str,
    key: str = DEFAULT_KEY,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Compare incoming CSV files with a base table, then write and return the ``drift`` table.

    The files must have the base table's columns in order, excluding ``key``. They are ingested
    into ``records`` and ``rejected``. Neither side is imputed, clipped or deduplicated. See
    ``infer_features`` for ``measures``, and ``column_drift`` for the result.
    """
    base = read_table(spark, base).drop(key)
    features = roles.infer_features(base, measures)
    dtypes = {
        name: "double" if name in features.measures else "string"
        for name in base.columns
    }
    records = ingest_csv(spark, source, output_dir, dtypes)
    with temp_workspace(spark) as work_dir:
        base = roles.parse_numeric_columns(base, features.parsed)
        drift = column_drift(base, records, features.measures, features.texts, work_dir)
        return write_csv_table(drift.coalesce(1), f"{output_dir}/drift")
