"""Anomaly detection on full vibration recordings, using healthy bearings as the baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.numbers import finite_or_null
from firstlook.functions.recordings import HEALTHY_CLASS, fault_class
from firstlook.operators.outliers import iqr_bounds
from firstlook.operators.signals import (
    SAMPLE_RATE_HZ,
    SEGMENT_SAMPLES,
    crest_factor,
    window_number,
)

METRICS = ("rms", "peak", "crest_factor", "kurtosis")
# Margin around the healthy range, so rounding errors do not trigger alarms.
TOLERANCE = 1e-9
STRETCH_WINDOWS = 100_000


def window_metrics(samples: DataFrame, size: int = SEGMENT_SAMPLES) -> DataFrame:
    """Return ``(recording, window_no, *METRICS, healthy)`` for each window of each recording.

    Metrics are null if a window has no finite amplitudes. Kurtosis is also null if it is constant.
    """
    x = F.col("x")
    rms = F.sqrt(F.avg(x * x))
    peak = F.greatest(F.abs(F.min(x)), F.abs(F.max(x)))
    metrics = [
        rms,
        peak,
        crest_factor(peak, rms),
        F.when(F.min(x) < F.max(x), F.kurtosis(x)),
    ]
    return (
        samples.withColumn("x", finite_or_null("amplitude"))
        .groupBy("recording", window_number(size).alias("window_no"))
        .agg(*[metric.alias(name) for name, metric in zip(METRICS, metrics)])
        .withColumn(
            "healthy", fault_class(F.col("recording")).eqNullSafe(HEALTHY_CLASS)
        )
    )


def healthy_ranges(windows: DataFrame, k: float = 3.0) -> DataFrame:
    """Compute quartiles and IQR fences over healthy windows, for each ``metric`` with values."""
    return iqr_bounds(windows.filter("healthy"), METRICS, k).selectExpr(
        "column_name AS metric",
        "n AS windows",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
    )


def with_alarms(windows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``alarms``: the names of the metrics that lie outside their healthy range."""
    fences = sorted(ranges.select("metric", "lower_fence", "upper_fence").collect())
    alarm_exprs = [
        F.when(~F.col(metric).between(lower - TOLERANCE, upper + TOLERANCE), metric)
        for metric, lower, upper in fences
    ]
    return windows.withColumn(
        "alarms", F.array_compact(F.array(*alarm_exprs).cast("array<string>"))
    )


def _merge_adjacent_runs(runs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge contiguous ``(first, length)`` runs within each group (gaps and islands)."""
    cumulative_length = F.sum("length").over(Window.partitionBy(*by).orderBy("first"))
    islands = runs_df.withColumn(
        "gaps", F.col("first") + F.col("length") - cumulative_length
    ).groupBy(*by, "gaps")
    return islands.agg(F.min("first").alias("first"), F.sum("length").alias("length"))


def alarm_runs(alarms_df: DataFrame) -> DataFrame:
    """Return ``(recording, first, length)`` for each run of consecutive windows.

    Runs are first found within chunks of ``STRETCH_WINDOWS`` windows. Only runs that touch a chunk
    boundary are merged across chunks, so a very long recording is never sorted in a single task.
    """
    offset = F.pmod("first", F.lit(STRETCH_WINDOWS))
    runs_df = alarms_df.selectExpr("recording", "window_no AS first", "1 AS length")
    runs_df = runs_df.withColumn("stretch", F.col("first") - offset)
    runs_df = _merge_adjacent_runs(runs_df, ["recording", "stretch"]).select(
        "recording", "first", "length"
    )
    at_boundary = (offset == 0) | (offset + F.col("length") == STRETCH_WINDOWS)
    boundary_runs_df = _merge_adjacent_runs(
        runs_df.filter(at_boundary), ["recording"]
    ).drop("gaps")
    return runs_df.filter(~at_boundary).union(boundary_runs_df)


def alarm_summary(
    flagged_df: DataFrame, size: int = SEGMENT_SAMPLES, fs: float = SAMPLE_RATE_HZ
) -> DataFrame:
    """Summarize ``with_alarms`` per recording: window counts, first alarm and longest alarm run."""
    has_alarm = F.size("alarms") > 0
    runs_by_recording = alarm_runs(flagged_df.filter(has_alarm)).groupBy("recording")
    return (
        flagged_df.groupBy("recording", "healthy")
        .agg(
            F.count("*").alias("windows"),
            F.count("rms").alias("usable_windows"),
            F.count_if(has_alarm).alias("alarm_windows"),
            (F.min(F.when(has_alarm, F.col("window_no"))) * size / fs).alias(
                "first_alarm_s"
            ),
        )
        .join(
            runs_by_recording.agg(F.max("length").alias("longest_alarm_run")),
            "recording",
            "left",
        )
        .fillna(0, ["longest_alarm_run"])
    )
