"""Streaming jobs that monitor image intake and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firstlook.operators.image_quality import (
    QualityThresholds,
    image_metrics,
    with_quality_flags,
)
from firstlook.operators.portraits import label_summary_aggs, parse_image_names
from firstlook.sources.sinks import claim_output_path
from firstlook.streaming import sinks

INTAKE_SCHEMA = """day date, files bigint, images bigint, rejected bigint, male bigint,
    female bigint, age_min bigint, age_max bigint"""
ROUTED_SCHEMA = "file_name string, outcome string, brightness double, contrast double"


def aggregate_daily_intake(listing: DataFrame) -> DataFrame:
    """Compute file, invalid-name and gender counts and the age range per ``modified_at`` date."""
    return (
        parse_image_names(listing)
        .groupBy(F.to_date("modified_at").alias("day"))
        .agg(
            F.count("*").alias("files"),
            F.count("age").alias("images"),
            F.count_if(F.isnull("age")).alias("rejected"),
            *label_summary_aggs(),
        )
    )


def track_intake(
    listing: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the output of ``aggregate_daily_intake`` in ``table``.

    State is only one row per day, so no watermark is needed and late files are always counted.
    """
    writer = aggregate_daily_intake(listing).writeStream.outputMode("complete")
    return sinks.start(
        writer.foreachBatch(sinks.make_overwrite_writer(table)), table, interval
    )


def route_by_quality(
    rasters: DataFrame,
    table: str,
    interval: str | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> StreamingQuery:
    """Route each image to the accepted, rejected or unreadable partition of ``table``."""
    passed = F.col("ok_all")
    outcome = (
        F.when(passed, "accepted").when(~passed, "rejected").otherwise("unreadable")
    )
    routed_df = with_quality_flags(image_metrics(rasters), limits).withColumn(
        "outcome", outcome
    )
    claim_output_path(rasters.sparkSession, table)
    writer = (
        routed_df.writeStream.format("parquet")
        .option("path", table)
        .partitionBy("outcome")
    )
    return sinks.start(writer, table, interval)
