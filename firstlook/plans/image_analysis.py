"""Exploratory analysis of labelled portraits: label balance, quality, samples and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.numbers import percent
from firstlook.lookups import LookupTable
from firstlook.operators import image_quality, portraits
from firstlook.plans.ingest import ingest_images
from firstlook.plans.publishing import publish
from firstlook.scratch import materialize_lookup_table, materialize, temp_workspace
from firstlook.session import run_concurrently
from firstlook.sources.files import read_files
from firstlook.sources.pictures import decode_pictures, measure_pictures
from firstlook.sources.sinks import (
    write_csv_table,
    write_json_report,
    write_parquet_table,
)

# Images are downsampled by averaging to at most this many pixels per side before thumbnailing.
_MAX_DECODED_SIDE = 2048


def analyse_images(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Analyse a directory or DataFrame of portraits and return the written one-row summary.

    Each image is decoded and measured once to build ``catalog``; all statistics come from that
    table. Thumbnails are written as Parquet, the rest as CSV, and the JSON ``report`` last.
    """
    files = read_files(spark, source, portraits.IMAGE_SUFFIX)
    catalog = portraits.label_images(ingest_images(spark, files, output_dir))
    quality_flags = image_quality.with_quality_flags(catalog)
    readable_df = catalog.filter("readable")
    builders = {
        "summary": lambda: image_summary(quality_flags),
        "age_histograms": lambda: portraits.age_histogram(catalog),
        "quality_histograms": lambda: image_quality.quality_histograms(readable_df),
        "label_balance": lambda: portraits.label_balance(catalog),
        "age_by_gender": lambda: portraits.age_gender_table(catalog),
        "resolutions": lambda: image_quality.resolution_profile(readable_df),
        "quality_tests": lambda: image_quality.quality_report(quality_flags),
    }
    outputs, _ = run_concurrently(
        spark,
        lambda: publish(spark, output_dir, csv=builders),
        lambda: _write_thumbnails(readable_df, files, output_dir),
    )
    rounded_cols = {
        name: F.bround(name, 1) for name in ("avg_brightness", "ok_quality_pct")
    }
    write_json_report(
        outputs["summary"].withColumns(rounded_cols), f"{output_dir}/report"
    )
    return outputs["summary"]


def image_summary(quality_flags: DataFrame) -> DataFrame:
    """Return one row of label statistics (all images) and quality statistics (measured images)."""
    return quality_flags.select(
        F.count("*").alias("total_images"),
        *portraits.label_summary_aggs(),
        F.count("brightness").alias("measured"),
        F.avg("brightness").alias("avg_brightness"),
        percent(F.count_if("ok_all"), F.count("brightness")).alias("ok_quality_pct"),
    )


def _write_thumbnails(
    readable_df: DataFrame, files: DataFrame, output_dir: str
) -> None:
    """Write thumbnails of the example and audit samples, decoding only those files in one scan."""
    spark = readable_df.sparkSession
    example_sample, audit_sample = run_concurrently(
        spark,
        lambda: materialize_lookup_table(portraits.sample_example_images(readable_df)),
        lambda: materialize_lookup_table(portraits.sample_audit_images(readable_df)),
    )
    is_sampled = F.col("file_name").isin(
        [row.file_name for row in example_sample.union(audit_sample).collect()]
    )
    rasters = decode_pictures(
        files.filter(is_sampled).select("file_name", "content"), _MAX_DECODED_SIDE
    )
    source_sizes = readable_df.filter(is_sampled).selectExpr(
        "file_name", "width AS source_width", "height AS source_height"
    )
    thumbnails = image_quality.image_thumbnails(rasters).select(
        "file_name", "thumbnail"
    )
    thumbnails = materialize_lookup_table(
        F.broadcast(source_sizes).join(thumbnails, "file_name")
    )
    builders = {
        "example_thumbnails": lambda: thumbnails.join(example_sample, "file_name"),
        "audit_thumbnails": lambda: thumbnails.join(audit_sample, "file_name"),
    }
    publish(spark, output_dir, parquet=builders)


def audit_labels(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Find duplicate portraits and flag conflicts between the labels in their file names.

    Readable images are grouped by content hash. Writes and returns the ``copies`` table, with one
    row per readable image: its group's ``first_file``, number of ``copies`` and a conflict flag
    per label. Rows with a conflict are also written to the CSV ``review_list``.
    """
    images = portraits.label_images(read_files(spark, source, portraits.IMAGE_SUFFIX))
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    metadata_cols = ["file_name", *portraits.LABEL_COLUMNS]
    metrics_df = measure_pictures(images.select(*metadata_cols, digest, "content"))
    conflict_aggs = {
        f"{label}_conflict": F.min(label) < F.max(label)
        for label in portraits.LABEL_COLUMNS
    }
    with temp_workspace(spark) as work_dir:
        readable_df = materialize(
            metrics_df.dropna(subset="width").select(*metadata_cols, "digest"), work_dir
        )
        groups = readable_df.groupBy("digest").agg(
            F.min("file_name").alias("first_file"),
            F.count("*").alias("copies"),
            *[has_conflict.alias(name) for name, has_conflict in conflict_aggs.items()],
        )
        groups = LookupTable(groups, ["digest"], F.col("copies"), work_dir)
        audit_df = groups.attach(readable_df, F.col("file_name")).drop("digest")
        audit_df = write_parquet_table(audit_df, f"{output_dir}/copies")
    write_csv_table(
        audit_df.filter(" OR ".join(conflict_aggs)), f"{output_dir}/review_list"
    )
    return audit_df
