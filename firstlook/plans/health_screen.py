"""Detect when, and for how long, recordings are outside the healthy range or have dropouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators import health
from firstlook.operators.dropouts import find_sample_runs
from firstlook.plans.publishing import publish
from firstlook.scratch import materialize, temp_workspace
from firstlook.sources.sinks import write_parquet_table
from firstlook.sources.tables import read_table


def screen_health(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Screen samples ``(recording, idx, amplitude)`` and return the written ``recordings`` table.

    The ranges are fitted on recordings whose names mark them as healthy, then applied to all
    recordings. Also writes ``healthy_ranges`` and ``alarm_windows``. The samples are read once.
    """
    with temp_workspace(spark) as work_dir:
        windows = materialize(
            health.window_metrics(read_table(spark, source)), work_dir
        )
        ranges = health.healthy_ranges(windows)
        screened = health.with_alarms(windows, ranges)
        builders = {
            "recordings": lambda: health.alarm_summary(screened),
            "alarm_windows": lambda: screened.filter("size(alarms) > 0"),
        }
        return publish(spark, output_dir, {"healthy_ranges": lambda: ranges}, builders)[
            "recordings"
        ]


def detect_dropouts(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Write each recording's runs of valid, missing, invalid and stuck samples to ``stretches``."""
    with temp_workspace(spark) as work_dir:
        sample_runs = find_sample_runs(read_table(spark, source), work_dir=work_dir)
        return write_parquet_table(sample_runs, f"{output_dir}/stretches")
