"""End-to-end exploratory analysis of bearing recordings, from MAT files to features and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.numbers import percent
from firstlook.functions.recordings import RECORDING_SUFFIX
from firstlook.operators import signals
from firstlook.operators.spectra import SPECTRUM_SAMPLES, power_spectrum
from firstlook.plans.publishing import publish
from firstlook.scratch import materialize, temp_workspace
from firstlook.session import run_concurrently
from firstlook.sources.files import read_files
from firstlook.sources.recordings import (
    explode_blocks,
    decode_recordings,
    get_unreadable_recordings,
)
from firstlook.sources.sinks import write_json_report, write_parquet_table


def analyse_vibration(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Analyse a directory or DataFrame of MAT files and return the written summary per fault class.

    Each file is decoded once. Recording-level tables are written as Parquet and the others as
    CSV. The JSON ``report`` is written last.
    """
    files_df = read_files(spark, source, RECORDING_SUFFIX)
    with temp_workspace(spark) as work_dir:
        decoded_df = materialize(decode_recordings(files_df), work_dir)
        blocks_df = decoded_df.filter("problem IS NULL")
        catalog_df = signals.with_labels(
            blocks_df.filter("start = 0").select("recording")
        )
        segments_df = explode_blocks(blocks_df, signals.SEGMENT_SAMPLES)
        examples_df, features_df = run_concurrently(
            spark,
            lambda: explode_blocks(
                signals.select_representative_recordings(blocks_df), SPECTRUM_SAMPLES
            ),
            lambda: write_parquet_table(
                signals.signal_features(segments_df), f"{output_dir}/features"
            ),
        )
        snr_df = signals.signal_snr(features_df)
        outputs = publish(
            spark,
            output_dir,
            csv={
                "summary": lambda: signal_summary(
                    catalog_df, explode_blocks(blocks_df), features_df
                ),
                "feature_box_stats": lambda: signals.feature_box_stats(features_df),
                "snr_box_stats": lambda: signals.feature_box_stats(snr_df, ["snr_db"]),
                "example_spectra": lambda: power_spectrum(examples_df),
                "example_segments": lambda: signals.waveforms(examples_df),
                "rms_by_load": lambda: signals.rms_by_load(features_df),
                "unreadable": lambda: get_unreadable_recordings(decoded_df),
            },
            parquet={
                "amplitude_density": lambda: _amplitude_densities(blocks_df),
                "snr": lambda: snr_df,
            },
        )
        write_json_report(
            _build_report(outputs["summary"], catalog_df), f"{output_dir}/report"
        )
    return outputs["summary"]


def _amplitude_densities(blocks_df: DataFrame) -> DataFrame:
    segments_df = explode_blocks(
        signals.with_segment_range(blocks_df), signals.SEGMENT_SAMPLES
    )
    return signals.amplitude_density(segments_df, ranged=True)


def signal_summary(
    catalog_df: DataFrame, samples_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return counts, non-finite and outlier percentages, and feature means per fault class."""
    file_counts_df = catalog_df.groupBy("fault_class").agg(F.count("*").alias("files"))
    outlier_stats_df = signals.pooled_outlier_share(samples_df)
    means_df = features_df.groupBy("fault_class").agg(
        F.avg("rms").alias("mean_rms"), F.avg("kurtosis").alias("mean_kurtosis")
    )
    sample_count = F.coalesce("samples", F.lit(0))
    # Safe to broadcast: all three tables have at most one row per fault class.
    return (
        file_counts_df.join(F.broadcast(outlier_stats_df), "fault_class", "left")
        .join(F.broadcast(means_df), "fault_class", "left")
        .select(
            "fault_class",
            "files",
            sample_count.alias("samples"),
            (sample_count / signals.SAMPLE_RATE_HZ).alias("duration_s"),
            percent(sample_count - F.col("n"), sample_count).alias("nonfinite_pct"),
            "outlier_pct",
            "mean_rms",
            "mean_kurtosis",
        )
    )


def _build_report(summary_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    metrics = F.struct(
        "files",
        F.bround("mean_rms", 4).alias("rms"),
        F.bround("mean_kurtosis", 2).alias("kurtosis"),
    )
    metrics_by_class = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("fault_class", metrics)))
    )
    loads = catalog_df.select(F.sort_array(F.collect_set("load_hp"))).scalar()
    return summary_df.select(
        F.coalesce(F.sum("files"), F.lit(0)).alias("total_files"),
        F.lit(signals.SAMPLE_RATE_HZ).alias("sampling_rate_hz"),
        metrics_by_class.alias("classes"),
    ).withColumn("loads_hp", loads)
