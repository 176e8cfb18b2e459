"""Time-domain statistics of vibration samples ``(recording, idx, amplitude)``.

Recordings without a fault class are ignored. Statistics are mergeable aggregates, so a very
long recording is aggregated map-side and only its partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.numbers import is_finite, finite_or_null, percent
from firstlook.functions.recordings import (
    HEALTHY_CLASS,
    RECORDING_SUFFIX,
    fault_class,
    has_fault_prefix,
    parse_load_hp,
)
from firstlook.operators.categories import pivot_mean
from firstlook.operators.classifiers import nearest_centroid
from firstlook.operators.distributions import count_bins, min_max_aggs, with_bin_range
from firstlook.operators.outliers import box_stats, iqr_bounds, outlier_summary
from firstlook.scratch import materialize_lookup_table

SAMPLE_RATE_HZ = 12_000
SEGMENT_SAMPLES = 4096
# Added to denominators to avoid division by zero for a silent signal.
EPSILON = 1e-9

FEATURES = ("mean", "std", "rms", "peak", "kurtosis", "skewness", "crest_factor")
BOX_PLOT_FEATURES = ("rms", "kurtosis", "crest_factor", "peak")


def filter_classified(samples: DataFrame) -> DataFrame:
    """Keep only rows from recordings that have a fault class."""
    return samples.filter(has_fault_prefix(F.col("recording")))


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``fault_class`` and ``load_hp`` columns parsed from the recording name."""
    recording = F.col("recording")
    return df.withColumns(
        {"fault_class": fault_class(recording), "load_hp": parse_load_hp(recording)}
    )


def signal_segment(
    samples: DataFrame, n: int = SEGMENT_SAMPLES, fs: float = SAMPLE_RATE_HZ
) -> DataFrame:
    """Return each recording's analysis segment (its first ``n`` indices), with time ``t_ms``."""
    segment_df = filter_classified(samples).filter(F.col("idx").between(0, n - 1))
    return segment_df.withColumn("t_ms", F.col("idx") / fs * 1000)


def window_number(size: int) -> Column:
    """Return the index of the tumbling window of length ``size`` that contains a sample."""
    return F.expr(f"(idx - pmod(idx, {size})) div {size}")


def crest_factor(peak: Column, rms: Column) -> Column:
    """Return the ratio of a signal's peak to its RMS."""
    return peak / (rms + EPSILON)


def moment_features(
    samples: DataFrame, by: Sequence[str] = ("recording",)
) -> DataFrame:
    """Compute the count ``n`` and the seven ``FEATURES`` over each group's finite amplitudes.

    Uses population moments and excess kurtosis.
    """
    amplitude = F.col("amplitude")
    # Rounding error can give a constant signal a tiny variance, so compare min and max instead.
    is_nonconstant = F.min(amplitude) < F.max(amplitude)
    rms = F.sqrt(F.avg(amplitude * amplitude))
    peak = F.greatest(F.abs(F.min(amplitude)), F.abs(F.max(amplitude)))
    features = (
        samples.filter(is_finite(amplitude))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.avg(amplitude).alias("mean"),
            F.when(is_nonconstant, F.stddev_pop(amplitude)).otherwise(0.0).alias("std"),
            rms.alias("rms"),
            peak.alias("peak"),
            F.when(is_nonconstant, F.kurtosis(amplitude)).alias("kurtosis"),
            F.when(is_nonconstant, F.skewness(amplitude)).alias("skewness"),
            crest_factor(peak, rms).alias("crest_factor"),
        )
    )
    return with_labels(features).select(*by, "fault_class", "load_hp", "n", *FEATURES)


def signal_features(samples: DataFrame, n: int = SEGMENT_SAMPLES) -> DataFrame:
    """Compute ``moment_features`` for each recording's analysis segment."""
    return moment_features(signal_segment(samples, n))


def window_features(
    samples: DataFrame, size: int = SEGMENT_SAMPLES, fs: float = SAMPLE_RATE_HZ
) -> DataFrame:
    """Compute ``moment_features`` per window over full recordings, with start times in seconds."""
    windowed_df = filter_classified(samples).withColumn(
        "window_no", window_number(size)
    )
    features = moment_features(windowed_df, ["recording", "window_no"])
    return features.withColumn("start_s", F.col("window_no") * size / fs)


def signal_inventory(samples: DataFrame, fs: float = SAMPLE_RATE_HZ) -> DataFrame:
    """Summarise recordings, samples, duration and null, NaN or infinite samples per class."""
    recording_counts = (
        filter_classified(samples)
        .groupBy("recording")
        .agg(
            F.count("*").alias("length"),
            F.count(finite_or_null("amplitude")).alias("finite"),
        )
    )
    total = F.sum("length")
    nonfinite = F.sum("length") - F.sum("finite")
    return (
        with_labels(recording_counts)
        .groupBy("fault_class")
        .agg(
            F.count("*").alias("recordings"),
            total.alias("samples"),
            (total / fs).alias("duration_s"),
            nonfinite.alias("nonfinite"),
            percent(nonfinite, total).alias("nonfinite_pct"),
        )
    )


def pooled_outlier_share(
    samples: DataFrame, k: float = 3.0, rank_error: float = 0.0
) -> DataFrame:
    """Compute IQR bounds and the share of outlier amplitudes over all samples of each class.

    A non-zero ``rank_error`` uses approximate quartiles, which usually saves a pass; outliers
    are still counted exactly against the resulting bounds.
    """
    labelled_df = with_labels(filter_classified(samples))
    bounds = iqr_bounds(labelled_df, ["amplitude"], k, ["fault_class"], rank_error)
    summary = outlier_summary(labelled_df, ["amplitude"], ["fault_class"], bounds)
    return summary.drop("column_name").withColumnRenamed("rows", "samples")


def select_representative_recordings(samples: DataFrame, load: int = 0) -> DataFrame:
    """Return the samples of each class's first recording (by file name) at ``load``."""
    file_name = F.concat("recording", F.lit(RECORDING_SUFFIX))
    first_recording = F.min_by("recording", F.when(F.col("load_hp") == load, file_name))
    recordings = with_labels(filter_classified(samples).select("recording").distinct())
    name_by_class = dict(
        recordings.groupBy("fault_class").agg(first_recording).collect()
    )
    # Filter on literal names so predicate pushdown can skip all other recordings.
    return samples.filter(
        F.col("recording").isin([name for name in name_by_class.values() if name])
    )


def waveforms(
    samples: DataFrame, n: int = SEGMENT_SAMPLES, fs: float = SAMPLE_RATE_HZ
) -> DataFrame:
    """Return the analysis segments as time series, with non-finite amplitudes set to null."""
    return with_labels(signal_segment(samples, n, fs)).select(
        "fault_class",
        "recording",
        "idx",
        "t_ms",
        finite_or_null("amplitude").alias("amplitude"),
    )


def with_segment_range(blocks: DataFrame, n: int = SEGMENT_SAMPLES) -> DataFrame:
    """Return each analysis segment's decoded blocks with its finite ``minimum`` and ``maximum``.

    Single-block segments compute their range locally. A lookup table is only needed for
    multi-block segments, for example when two files have the same name.
    """
    start = F.col("start")
    finite_values = F.filter(
        F.slice("amplitudes", 1, (n - start).cast("int")), is_finite
    )
    block_range = {
        "_min": F.array_min(finite_values),
        "_max": F.array_max(finite_values),
    }
    segment_df = blocks.filter(start < n).withColumns(block_range)
    multi_block_df = materialize_lookup_table(
        segment_df.groupBy("recording").count().filter("count > 1")
    )
    range_lookup = materialize_lookup_table(
        segment_df.join(multi_block_df, "recording", "left_semi")
        .select("recording", F.explode(F.array(*block_range)).alias("extreme"))
        .groupBy("recording")
        .agg(*min_max_aggs(F.col("extreme")))
    )
    ranges = {
        "minimum": F.coalesce("minimum", "_min"),
        "maximum": F.coalesce("maximum", "_max"),
    }
    return (
        segment_df.join(range_lookup, "recording", "left")
        .withColumns(ranges)
        .drop(*block_range)
    )


def amplitude_density(
    samples: DataFrame, n: int = SEGMENT_SAMPLES, bins: int = 60, ranged: bool = False
) -> DataFrame:
    """Compute a density histogram (area 1) for each analysis segment over its own range.

    If ``ranged`` is true, the samples must have the columns added by ``with_segment_range`` and
    are counted map-side. Otherwise they are first grouped by recording.
    """
    amplitude = F.col("amplitude")
    finite_df = signal_segment(samples, n).filter(is_finite(amplitude))
    if ranged:
        values = with_bin_range(finite_df).withColumn("value", amplitude)
    else:
        # A segment has at most n values, so collect_list is safe and avoids a second scan.
        values_agg = F.collect_list(amplitude).alias("value")
        segments = finite_df.groupBy("recording").agg(
            *min_max_aggs(amplitude), values_agg
        )
        values = with_bin_range(segments).withColumn("value", F.explode("value"))
    return with_labels(count_bins(values, ["recording"], bins)).select(
        "recording", "bin", "fault_class", "bin_low", "bin_high", "n", "density"
    )


def feature_box_stats(
    features: DataFrame, metrics: Sequence[str] = BOX_PLOT_FEATURES
) -> DataFrame:
    """Compute box plot statistics per class and metric from a table with one row per recording."""
    stats = box_stats(features, metrics, by=["fault_class"])
    return stats.withColumnRenamed("column_name", "metric")


def rms_by_load(features: DataFrame) -> DataFrame:
    """Compute the mean RMS for each class and known load from ``signal_features`` output."""
    return pivot_mean(features, "load_hp", "fault_class", "rms").selectExpr(
        "fault_class", "load_hp", "n AS recordings", "mean AS mean_rms"
    )


def signal_snr(features: DataFrame, baseline: str = HEALTHY_CLASS) -> DataFrame:
    """Compute each recording's SNR in dB: its variance over the baseline class's mean variance."""
    variances = features.selectExpr("recording", "fault_class", "std * std AS variance")
    variance = F.col("variance")
    noise = variances.select(
        F.avg(F.when(F.col("fault_class") == baseline, variance))
    ).scalar()
    ratio = variance / (F.col("noise_variance") + EPSILON)
    return variances.withColumn("noise_variance", noise).withColumn(
        "snr_db", F.when(variance > 0, 10 * F.log10(ratio))
    )


def classify_faults(features: DataFrame, test_load: int = 3) -> DataFrame:
    """Predict each recording's class from its RMS and kurtosis, holding out ``test_load``."""
    split = F.when(F.col("load_hp") == test_load, "test").otherwise("train")
    recordings = features.fillna(0.0, ["kurtosis"]).withColumn("split", split)
    train_df = recordings.filter("split = 'train'")
    predicted = nearest_centroid(train_df, ["rms", "kurtosis"], "fault_class").alias(
        "predicted"
    )
    return recordings.select("recording", "fault_class", "load_hp", "split", predicted)
