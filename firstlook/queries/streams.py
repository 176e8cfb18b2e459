"""Queries that run a streaming job over all available input and return its result table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firstlook.queries.datasets import SCHEMAS, table_path
from firstlook.queries.emails import CELLS_SQL
from firstlook.queries.images import CATALOG_SQL, QUALITY_GATE_SQL
from firstlook.queries.vibration import LABELLED_SAMPLES_SQL
from firstlook.scratch import new_scratch_path
from firstlook.sources.tables import stream_parquet
from firstlook.streaming import emails, images, vibration
from firstlook.streaming.sinks import read_result


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def _run_stream_to_completion(
    start_query: Callable[[DataFrame, str], StreamingQuery],
    stream_df: DataFrame,
    schema: str,
) -> DataFrame:
    spark = stream_df.sparkSession
    output_path = f"{new_scratch_path(spark, 'stream')}/result"
    start_query(stream_df, output_path).awaitTermination()
    return read_result(spark, output_path, schema)


def stream_recording_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally from a stream of test rig recording files."""
    files = _read_table_stream(spark, data_dir, "recording_files")
    return _run_stream_to_completion(
        vibration.track_recording_features, files, vibration.FEATURES_SCHEMA
    )


def stream_signal_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amplitude statistics and non-finite sample counts per recording and second."""
    samples = _read_table_stream(spark, data_dir, "signal_samples")
    return _run_stream_to_completion(
        vibration.track_signal_seconds, samples, vibration.SECONDS_SCHEMA
    )


SIGNAL_SECONDS_SQL = f"""
SELECT recording, idx // 12000 AS second_no, fault_class, count(*) AS samples,
       samples - count(value) AS nonfinite, sqrt(avg(value ** 2)) AS rms, max(abs(value)) AS peak,
       peak / (rms + 1e-9) AS crest_factor
FROM ({LABELLED_SAMPLES_SQL}) GROUP BY recording, second_no, fault_class"""


def stream_image_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily file counts, invalid file name counts and gender balance for incoming images."""
    listing = _read_table_stream(spark, data_dir, "image_listing")
    return _run_stream_to_completion(images.track_intake, listing, images.INTAKE_SCHEMA)


IMAGE_INTAKE_SQL = f"""
SELECT modified_at::DATE AS day, count(*) AS files, count(age) AS images,
       files - images AS rejected, count(*) FILTER (gender = 0) AS male,
       count(*) FILTER (gender = 1) AS female, min(age) AS age_min, max(age) AS age_max
FROM image_listing LEFT JOIN ({CATALOG_SQL}) USING (file_name) GROUP BY day"""


def stream_image_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming images as accepted, rejected or unreadable."""
    rasters = _read_table_stream(spark, data_dir, "image_rasters")
    return _run_stream_to_completion(
        images.route_by_quality, rasters, images.ROUTED_SCHEMA
    )


IMAGE_ROUTING_SQL = f"""
SELECT file_name,
       CASE ok_all WHEN true THEN 'accepted' WHEN false THEN 'rejected' ELSE 'unreadable' END
           AS outcome,
       brightness, contrast
FROM image_rasters LEFT JOIN ({QUALITY_GATE_SQL}) USING (file_name)"""


def stream_email_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative term statistics for spam and ham from the email stream."""
    email_stream = emails.stream_emails(spark, table_path(data_dir, "emails"))
    return _run_stream_to_completion(
        emails.track_term_totals, email_stream, emails.TERM_TOTALS_SCHEMA
    )


EMAIL_TERM_TOTALS_SQL = f"""
SELECT label, term, count(*) AS class_emails, sum(n)::BIGINT AS total,
       count(*) FILTER (n > 0) AS emails_with_term, avg(n) AS mean_count
FROM ({CELLS_SQL}) WHERE label IS NOT NULL GROUP BY label, term"""
