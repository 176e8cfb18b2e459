"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firstlook import lookups, partitioning, scratch
from firstlook.operators.image_quality import estimate_quality
from firstlook.plans.image_analysis import analyse_images
from firstlook.plans.ingest import ingest_csv, ingest_recordings
from firstlook.plans.table_analysis import analyse_table
from firstlook.queries import (
    census_cleaning,
    census_distributions,
    census_profile,
    emails,
    images,
    vibration,
)
from firstlook.queries.datasets import load
from tests.support import with_read_counter, rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    """Run the query and return its executed plan without the AQE initial plan sections."""
    df.collect()
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", get_physical_plan(df)
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(partitioning, "SMALL_BYTES_PER_CORE", 0)


@pytest.mark.parametrize(
    "query",
    [
        census_cleaning.population_impute,
        census_cleaning.population_winsorize,
        emails.email_cosine_scores,
        emails.email_lengths,
        emails.email_tfidf_weights,
        images.image_catalog,
        images.image_quality_gate,
        images.image_thumbnails,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, awkward_dir, as_if_large, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query",
    [
        census_profile.population_top_categories,
        images.image_sample_per_gender,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, awkward_dir))
    )


def test_audit_sampling_uses_partial_aggregation(spark, awkward_dir):
    assert "partial_min_by" in get_physical_plan(
        images.image_audit_draws(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        census_distributions.population_correlation,
        census_profile.population_category_list,
        census_profile.population_rare_categories,
        emails.email_frequent_terms,
        images.image_age_gender_crosstab,
        images.image_resolution_profile,
        vibration.signal_amplitude_density,
        vibration.signal_rms_by_load,
        vibration.signal_snr,
    ],
)
def test_reports_use_single_scan_and_no_cross_join(spark, awkward_dir, query):
    plan = get_final_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_segment_and_class_filters_are_pushed_down(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(vibration.signal_features(session, awkward_dir))
    assert (
        "LessThanOrEqual(idx,4095)" in plan and "StringStartsWith(recording,IR)" in plan
    )


def test_image_quality_report_computes_exposures_once(spark, awkward_dir):
    assert (
        get_physical_plan(images.image_quality_report(spark, awkward_dir)).count(
            "exposures("
        )
        == 1
    )


@pytest.mark.parametrize(
    "table, job, scans",
    [
        ("image_rasters", lambda df, _: estimate_quality(df).collect(), 1),
        ("image_files", lambda df, out: analyse_images(df.sparkSession, df, out), 2),
        (
            "recording_files",
            lambda df, out: ingest_recordings(df.sparkSession, df, out),
            1,
        ),
        (
            "population_files",
            lambda df, out: ingest_csv(df.sparkSession, df, out, {}),
            1,
        ),
        (
            "population",
            lambda df, out: analyse_table(df.sparkSession, df, out, "row_id"),
            7,
        ),
    ],
)
def test_jobs_read_their_input_a_bounded_number_of_times(
    spark, data_dir, tmp_path, table, job, scans
):
    source_df = load(spark, data_dir, table)
    tracked_df, read_counter = with_read_counter(source_df)
    job(tracked_df, str(tmp_path))
    assert 0 < read_counter.value / source_df.count() <= scans


def test_queries_do_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    original_conf = session.conf.getAll
    emails.email_lengths(session, awkward_dir)
    assert session.conf.getAll == original_conf


def test_broadcasts_only_tables_within_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 1000)
    small_df = spark.range(10)
    long_df = spark.range(11)
    wide_df = small_df.withColumn("text", F.repeat(F.lit("x"), 200))
    for df, is_written in ((small_df, False), (long_df, True), (wide_df, True)):
        lookup_df = scratch.materialize_lookup_table(df)
        assert bool(lookup_df.inputFiles()) == is_written
        assert lookup_df.count() == df.count()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_root_uses_checkpoint_dir_or_falls_back_to_warehouse():
    def resolve_root(master="yarn", **overrides):
        context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
        conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse/", **overrides}
        return scratch.get_scratch_root(
            SimpleNamespace(conf=conf, sparkContext=context)
        )

    assert (
        resolve_root(**{"spark.checkpoint.dir": "hdfs:///scratch/"})
        == "hdfs:///scratch"
    )
    assert resolve_root() == "hdfs:///warehouse/firstlook-scratch"
    local_conf = {"spark.sql.warehouse.dir": "file:/home/warehouse"}
    assert (
        resolve_root("local[2]", **local_conf)
        == "file:/home/warehouse/firstlook-scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_root(**local_conf)


def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    df = spark.range(3000).withColumn("key", F.when(F.col("id") < 1000, F.col("id")))
    lookup = lookups.LookupTable(df.groupBy("key").count(), ["key"], F.col("count"))
    joined_df = lookup.attach(df.hint("merge"), F.col("id"))
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        actual = rows(joined_df.select("count", F.spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert Counter(count for count, _ in actual) == {1: 1000, 2000: 2000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1500
