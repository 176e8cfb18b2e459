"""Write a job's independent result tables concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstlook.session import run_concurrently
from firstlook.sources.sinks import write_csv_table, write_parquet_table

# Results are passed as callables because building one may itself run jobs to compute statistics.
ResultBuilders = Mapping[str, Callable[[], DataFrame]]


def publish(
    spark: SparkSession,
    output_dir: str,
    csv: ResultBuilders | None = None,
    parquet: ResultBuilders | None = None,
) -> dict[str, DataFrame]:
    """Write each result to ``output_dir/name`` and return lazy scans of them, keyed by name."""

    def build_and_write(
        writer: Callable, name: str, builder: Callable[[], DataFrame]
    ) -> DataFrame:
        spark.sparkContext.setJobDescription(f"write {name}")
        return writer(builder(), f"{output_dir}/{name}")

    actions = {
        name: partial(build_and_write, writer, name, builder)
        for writer, builders in ((write_parquet_table, parquet), (write_csv_table, csv))
        for name, builder in (builders or {}).items()
    }
    return dict(zip(actions, run_concurrently(spark, *actions.values())))
