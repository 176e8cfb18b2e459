"""Tests for packing values into lists before a shuffle, and for the class spectrum that uses it."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firstlook import partitioning
from firstlook.operators.spectra import class_spectrum
from firstlook.sources.tables import SAMPLES_SCHEMA
from firstlook.value_lists import BATCHES_PER_GROUP, group_into_lists
from tests.support import assert_rows, rows


@pytest.fixture
def short_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    return session


def make_interleaved_samples_df(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "concat('IR_', id % 3) AS recording", "id div 3 AS idx", "sin(id) AS amplitude"
    )


def test_lists_are_bounded_and_preserve_nulls_and_duplicates(short_batches):
    samples = [("a", n, float(n)) for n in range(200)] + [
        (None, 1, None),
        ("a", None, 2.0),
    ] * 2
    df = short_batches.createDataFrame(samples, SAMPLES_SCHEMA).coalesce(1)
    packed = rows(group_into_lists(df, "recording"))
    assert max(len(indices) for _, indices, _ in packed) == 3 * BATCHES_PER_GROUP
    unpacked = [
        (name, *pair) for name, *lists in packed for pair in zip(*lists, strict=True)
    ]
    assert Counter(unpacked) == Counter(samples)


def test_class_spectrum_has_no_map_side_aggregate_or_sort(spark):
    plan = (
        class_spectrum(make_interleaved_samples_df(spark, 9))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    _, shuffle, map_side_plan = plan.partition("Exchange hashpartitioning(recording")
    assert shuffle and "Aggregate" not in map_side_plan and "Sort" not in map_side_plan


def test_partition_count_scales_with_source_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SOURCE_BYTES_PER_TASK", 800)

    def count_partitions(df) -> int:
        return partitioning.partition_by_size(df, "id").rdd.getNumPartitions()

    assert [count_partitions(spark.range(num_rows)) for num_rows in (2000, 4000)] == [
        20,
        40,
    ]
    unknown_size_df = spark.sparkContext.parallelize([(1,)], 1).toDF("id long")
    assert count_partitions(unknown_size_df) <= partitioning.shuffle_partitions(
        unknown_size_df
    )


def test_class_spectrum_is_independent_of_batch_boundaries(spark, short_batches):
    assert_rows(
        class_spectrum(make_interleaved_samples_df(short_batches, 1000), size=64),
        class_spectrum(make_interleaved_samples_df(spark, 1000).coalesce(1), size=64),
    )


def test_class_spectrum_handles_duplicate_and_invalid_samples(spark):
    samples = [("IR_0", 0, 2.0), ("IR_0", 0, 2.0), ("IR_0", -1, 1.0), ("IR_0", 9, None)]
    ignored_samples = [(None, 0, 1.0), ("", 0, 1.0), ("OR_0", 0, math.nan)]
    df = spark.createDataFrame(samples + ignored_samples, SAMPLES_SCHEMA)
    assert_rows(
        class_spectrum(df, size=4), [("IR", k, 2, k * 3000.0, 5 / 3) for k in range(3)]
    )
    assert_rows(class_spectrum(df.filter("idx > 9")), [])


@pytest.mark.parametrize("size", [2**15, 2**15 + 2])
def test_class_spectrum_handles_last_index_of_large_window(spark, size):
    df = spark.createDataFrame([("IR_0", size - 1, 3.0)], SAMPLES_SCHEMA)
    assert_rows(
        class_spectrum(df, size).agg(F.min("power"), F.max("power")), [(9.0, 9.0)]
    )
