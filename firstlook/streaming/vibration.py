"""Streaming jobs that monitor bearing vibration from recordings and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firstlook.functions.numbers import finite_or_null
from firstlook.functions.recordings import fault_class
from firstlook.operators import signals
from firstlook.sources.recordings import explode_blocks, decode_recordings
from firstlook.streaming import sinks

FEATURES_SCHEMA = """recording string, fault_class string, samples bigint, rms double,
    peak double, crest_factor double, kurtosis double"""
SECONDS_SCHEMA = """recording string, second_no bigint, fault_class string, samples bigint,
    nonfinite bigint, rms double, peak double, crest_factor double"""

_SECOND_KEY_COLUMNS = ("recording", "second_no")


def recording_features(files: DataFrame) -> DataFrame:
    """Compute the sample count and analysis-segment features of each readable recording."""
    segments_df = explode_blocks(decode_recordings(files), signals.SEGMENT_SAMPLES)
    return signals.moment_features(segments_df, ["recording", "length"]).selectExpr(
        "recording",
        "fault_class",
        "length AS samples",
        "rms",
        "peak",
        "crest_factor",
        "kurtosis",
    )


def track_recording_features(
    files: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append a ``FEATURES_SCHEMA`` row to ``table`` for each readable MAT recording in a file stream."""
    writer = files.writeStream.foreachBatch(
        sinks.make_append_writer(table, recording_features)
    )
    return sinks.start(writer, table, interval)


def aggregate_by_second(samples: DataFrame) -> DataFrame:
    """Compute amplitude statistics and the earliest arrival time per recording and second."""
    amplitude = finite_or_null("amplitude")
    rms = F.sqrt(F.avg(amplitude * amplitude))
    peak = F.max(F.abs(amplitude))
    return (
        signals.filter_classified(samples)
        .withColumn("arrival", sinks.batch_timestamp())
        .groupBy(
            "recording",
            signals.window_number(signals.SAMPLE_RATE_HZ).alias("second_no"),
        )
        .agg(
            fault_class(F.col("recording")).alias("fault_class"),
            F.count("*").alias("samples"),
            F.count_if(amplitude.isNull()).alias("nonfinite"),
            rms.alias("rms"),
            peak.alias("peak"),
            signals.crest_factor(peak, rms).alias("crest_factor"),
            F.min("arrival").alias(sinks.PART),
        )
    )


def track_signal_seconds(
    samples: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert one ``SECONDS_SCHEMA`` row per recording and second, including all late samples.

    Per-second aggregates are never evicted from the state store, so long-running streams should
    use the RocksDB provider, which keeps state on disk.
    """
    writer = aggregate_by_second(samples).writeStream.outputMode("update")
    return sinks.start(
        writer.foreachBatch(sinks.make_upsert_writer(table, _SECOND_KEY_COLUMNS)),
        table,
        interval,
    )
