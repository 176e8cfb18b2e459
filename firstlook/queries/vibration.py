"""Queries on bearing vibration recordings: ingestion, statistics, spectra and fault classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators import dropouts, signals, spectra
from firstlook.plans.health_screen import screen_health
from firstlook.plans.ingest import ingest_recordings
from firstlook.plans.vibration_analysis import analyse_vibration
from firstlook.queries import sql_parts as sql
from firstlook.queries.datasets import load
from firstlook.scratch import materialize, new_scratch_path
from firstlook.sources.recordings import label_recordings

# Maximum rank error for approximate quartiles, as a fraction of the samples in a class.
QUARTILE_RANK_ERROR = 0.001

_LABELS = r"""
CASE left(recording, 2) WHEN 'No' THEN 'Normal' WHEN 'IR' THEN 'IR' WHEN 'OR' THEN 'OR'
                        WHEN 'B0' THEN 'B' END AS fault_class,
try_cast(regexp_extract(recording, '_([+-]?\d{1,9})$', 1) AS INT) AS load_hp"""
LABELLED_SAMPLES_SQL = f"""
SELECT *, if(isfinite(amplitude), amplitude, NULL) AS value, {_LABELS}
FROM signal_samples WHERE fault_class IS NOT NULL"""
_SEGMENTS = (
    f"SELECT * FROM ({LABELLED_SAMPLES_SQL}) WHERE idx < 4096 AND value IS NOT NULL"
)


def recording_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recordings with the fault class and motor load parsed from their file names."""
    return label_recordings(load(spark, data_dir, "recording_files")).selectExpr(
        "file_name",
        "recording",
        "fault_class",
        "load_hp",
        "bigint(length(content)) AS size_bytes",
    )


RECORDING_CATALOG_SQL = f"""
SELECT file_name, file_name[:-5] AS recording, {_LABELS}, octet_length(content) AS size_bytes
FROM recording_files WHERE ends_with(file_name, '.mat') AND fault_class IS NOT NULL"""


def recording_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest MAT files into one table of labelled samples, listing unreadable files separately."""
    files = load(spark, data_dir, "recording_files")
    return ingest_recordings(spark, files, new_scratch_path(spark, "recording-ingest"))


def vibration_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full vibration analysis on the MAT files and return a summary per fault class."""
    files = load(spark, data_dir, "recording_files")
    return analyse_vibration(
        spark, files, new_scratch_path(spark, "vibration-analysis")
    )


def signal_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recording and sample counts, duration and non-finite samples per fault class."""
    return signals.signal_inventory(load(spark, data_dir, "signal_samples"))


INVENTORY_SQL = f"""
SELECT fault_class, count(DISTINCT recording) AS recordings, count(*) AS samples,
       samples / 12000 AS duration_s, samples - count(value) AS nonfinite,
       100 * nonfinite / samples AS nonfinite_pct
FROM ({LABELLED_SAMPLES_SQL}) GROUP BY fault_class"""


def signal_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven vibration features for every 4096-sample window of each recording."""
    windows = signals.window_features(load(spark, data_dir, "signal_samples"))
    return windows.select(
        "recording", "window_no", "fault_class", "start_s", "n", *signals.FEATURES
    )


_WINDOWS = f"""
SELECT recording, window_no, fault_class, load_hp, window_no * 4096 / 12000 AS start_s,
       count(*) AS n, avg(value) AS mean, if(min(value) < max(value), sqrt(avg(d ** 2)), 0) AS std,
       sqrt(avg(value ** 2)) AS rms, max(abs(value)) AS peak,
       avg(d ** 4) / nullif(std, 0) ** 4 - 3 AS kurtosis,
       avg(d ** 3) / nullif(std, 0) ** 3 AS skewness, peak / (rms + 1e-9) AS crest_factor
FROM (SELECT *, idx // 4096 AS window_no,
             value - avg(value) OVER (PARTITION BY recording, idx // 4096) AS d
      FROM ({LABELLED_SAMPLES_SQL}) WHERE value IS NOT NULL)
GROUP BY recording, window_no, fault_class, load_hp"""
WINDOW_FEATURES_SQL = f"SELECT * EXCLUDE (load_hp) FROM ({_WINDOWS})"


def signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven vibration features for each recording's analysis segment."""
    return signals.signal_features(load(spark, data_dir, "signal_samples"))


FEATURES_SQL = (
    f"SELECT * EXCLUDE (window_no, start_s) FROM ({_WINDOWS}) WHERE window_no = 0"
)


def signal_feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for RMS, kurtosis, crest factor and peak per fault class."""
    return signals.feature_box_stats(materialize(signal_features(spark, data_dir)))


FEATURE_BOX_STATS_SQL = sql.box_stats(
    f"UNPIVOT ({FEATURES_SQL}) ON rms, kurtosis, crest_factor, peak INTO NAME metric VALUE value",
    "fault_class, metric",
)


def signal_rms_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean RMS amplitude by fault class and motor load."""
    return signals.rms_by_load(signal_features(spark, data_dir))


RMS_BY_LOAD_SQL = f"""
WITH f AS (SELECT * FROM ({FEATURES_SQL}) WHERE load_hp IS NOT NULL),
grid AS (SELECT DISTINCT load_hp, unnest((SELECT list(DISTINCT fault_class) FROM f)) AS fault_class
         FROM f)
SELECT fault_class, load_hp, count(rms) AS recordings, avg(rms) AS mean_rms
FROM grid LEFT JOIN f USING (fault_class, load_hp) GROUP BY fault_class, load_hp"""


def signal_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's SNR in decibels, using healthy bearings as the noise baseline."""
    return signals.signal_snr(signal_features(spark, data_dir))


SNR_SQL = f"""
SELECT *, 10 * log10(nullif(variance, 0) / (noise_variance + 1e-9)) AS snr_db
FROM (SELECT recording, fault_class, std ** 2 AS variance,
             avg(std ** 2) FILTER (fault_class = 'Normal') OVER () AS noise_variance
      FROM ({FEATURES_SQL}))"""


def signal_snr_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SNR box plot statistics per fault class to assess fault detectability."""
    snr_df = materialize(signal_snr(spark, data_dir))
    return signals.feature_box_stats(snr_df, ["snr_db"]).drop("metric")


SNR_BOX_STATS_SQL = sql.box_stats(
    f"SELECT fault_class, snr_db AS value FROM ({SNR_SQL})", "fault_class"
)


def signal_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentage of amplitude outliers across all samples of each fault class."""
    return signals.pooled_outlier_share(load(spark, data_dir, "signal_samples")).drop(
        "n"
    )


OUTLIER_SHARE_SQL = f"""
SELECT fault_class, count(*) AS samples, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (outside) AS outliers, 100 * outliers / samples AS outlier_pct
FROM ({sql.with_fences(LABELLED_SAMPLES_SQL, "fault_class", 3)})
GROUP BY fault_class, q1, q3, lower_fence, upper_fence"""


def signal_outlier_share_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier percentage using approximate quartiles to skip the refinement passes."""
    samples = load(spark, data_dir, "signal_samples")
    outlier_stats = signals.pooled_outlier_share(
        samples, rank_error=QUARTILE_RANK_ERROR
    )
    return outlier_stats.drop("lower_fence", "upper_fence")


def signal_representative_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial waveform segment of the first 0 hp recording in each fault class."""
    samples = load(spark, data_dir, "signal_samples")
    return signals.waveforms(signals.select_representative_recordings(samples))


REPRESENTATIVE_SEGMENTS_SQL = f"""
WITH s AS ({LABELLED_SAMPLES_SQL})
SELECT fault_class, recording, idx, idx / 12000 * 1000 AS t_ms, value AS amplitude
FROM s
WHERE idx < 4096 AND recording || '.mat' IN (
    SELECT min(recording || '.mat') FROM s WHERE load_hp = 0 GROUP BY fault_class)"""


def signal_amplitude_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin amplitude density histogram per recording."""
    return signals.amplitude_density(load(spark, data_dir, "signal_samples"))


AMPLITUDE_DENSITY_SQL = f"""
SELECT recording, bin, fault_class, bin_low, bin_high, n,
       n / sum(n) OVER (PARTITION BY recording) / (bin_high - bin_low) AS density
FROM ({sql.histogram(_SEGMENTS, "recording, fault_class", 60)})"""


def signal_power_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of each recording's 16,384-sample analysis segment."""
    return spectra.power_spectrum(load(spark, data_dir, "signal_samples"))


def signal_class_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean spectrum per fault class over all windows of its recordings."""
    return spectra.class_spectrum(load(spark, data_dir, "signal_samples"))


def signal_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recording's fault class, holding out the 3 hp recordings from training."""
    samples = signals.filter_classified(load(spark, data_dir, "signal_samples"))
    features = signals.moment_features(samples).drop("mean", "std", "skewness")
    return signals.classify_faults(materialize(features))


def signal_health_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the onset and duration of deviations from the healthy baseline per recording."""
    samples = load(spark, data_dir, "signal_samples")
    return screen_health(spark, samples, new_scratch_path(spark, "health-screen"))


HEALTH_SCREEN_SQL = """
WITH windows AS (
    SELECT recording, floor(idx / 4096)::BIGINT AS window_no, sqrt(avg(x * x)) AS rms,
           max(abs(x)) AS peak, peak / (rms + 1e-9) AS crest_factor,
           if(min(x) < max(x), kurtosis_pop(x), NULL) AS kurtosis
    FROM (SELECT *, if(isfinite(amplitude), amplitude, NULL) AS x FROM signal_samples)
    GROUP BY recording, window_no),
metrics AS (UNPIVOT windows ON rms, peak, crest_factor, kurtosis INTO NAME metric VALUE value),
ranges AS (
    SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM metrics WHERE starts_with(recording, 'No') GROUP BY metric),
alarms AS (
    SELECT DISTINCT recording, window_no FROM metrics JOIN ranges USING (metric)
    WHERE value < q1 - 3 * (q3 - q1) - 1e-9 OR value > q3 + 3 * (q3 - q1) + 1e-9),
runs AS (
    SELECT recording, window_no, count(*) OVER (PARTITION BY recording, gaps) AS length
    FROM (SELECT *, window_no - row_number() OVER (PARTITION BY recording ORDER BY window_no)
                    AS gaps FROM alarms))
SELECT recording, starts_with(recording, 'No') AS healthy, count(*) AS windows,
       count(rms) AS usable_windows, count(length) AS alarm_windows,
       min(window_no) FILTER (length > 0) * 4096 / 12000 AS first_alarm_s,
       coalesce(max(length), 0) AS longest_alarm_run
FROM windows LEFT JOIN runs USING (recording, window_no) GROUP BY recording"""


def signal_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recording into runs of valid (``sound``), absent, invalid and stuck samples."""
    return dropouts.find_sample_runs(load(spark, data_dir, "signal_samples"))


DROPOUTS_SQL = """
WITH positions AS (
    SELECT recording, idx, present, if(isfinite(amplitude), amplitude + 0.0, NULL) AS value
    FROM (SELECT recording, unnest(range(max(idx) + 1)) AS idx FROM signal_samples GROUP BY 1)
    LEFT JOIN (SELECT *, true AS present FROM signal_samples) USING (recording, idx)),
runs AS (
    SELECT *, idx - row_number() OVER (PARTITION BY recording, value ORDER BY idx) AS run
    FROM positions),
kinds AS (
    SELECT recording, idx,
           CASE WHEN present IS NULL THEN 'absent' WHEN value IS NULL THEN 'invalid'
                WHEN count(*) OVER (PARTITION BY recording, value, run) >= 12 THEN 'stuck'
                ELSE 'sound' END AS kind
    FROM runs)
SELECT recording, min(idx) AS start_idx, max(idx) AS end_idx, kind, count(*) AS positions,
       count(*) / 12000 AS duration_s
FROM (SELECT *, idx - row_number() OVER (PARTITION BY recording, kind ORDER BY idx) AS stretch
      FROM kinds)
GROUP BY recording, kind, stretch"""
