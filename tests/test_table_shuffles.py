"""Tests that the table jobs shuffle full rows only when necessary."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firstlook.operators import cleaning
from firstlook.plans.table_preparation import prepare_table
from firstlook.sources import tables
from tests.support import rows


def test_evenly_partitioned_table_gets_row_keys_without_materialization(
    spark, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "table")
    spark.range(0, 100_000 * parallelism, 1, parallelism).write.parquet(path)
    df, key = tables.read_keyed_table(spark, path)
    assert all(path in file for file in df.inputFiles())
    assert df.filter(F.col(key) == F.col("id") + 1).count() == 100_000 * parallelism


@pytest.mark.parametrize("bits", [1, 130, 2**25])
def test_materialize_distinct_rows_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(cleaning, "REPEAT_BITS", bits)
    edge_cases = [
        (-0.0, "a"),
        (0.0, "a"),
        (math.nan, None),
        (None, None),
        (math.nan, "b"),
        (-0.0, "c"),
    ]
    data = [*edge_cases, *[(float(n % 150), "d") for n in range(200)]]
    records = [(x, n, text, [x == 1]) for n, (x, text) in enumerate(data)]
    records += [records[-1], (0.5, None, "no key", None), (0.25, 0, "same key", None)]
    df = spark.createDataFrame(
        records, "`a.b` double, id long, bit string, word array<boolean>"
    )
    actual_df = cleaning.materialize_distinct_rows(df, "id")
    expected_df = cleaning.drop_duplicate_rows(df, "id")
    assert actual_df.columns == df.columns and actual_df.count() == 156
    assert sorted(map(repr, rows(actual_df))) == sorted(map(repr, rows(expected_df)))


def test_deduplication_respects_string_collation(spark):
    df = spark.createDataFrame([(0, "a"), (1, "A"), (2, "b")], "id long, text string")
    df = df.withColumn("text", F.collate("text", "UTF8_LCASE"))
    assert sorted(rows(cleaning.materialize_distinct_rows(df, "id").select("id"))) == [
        (0,),
        (2,),
    ]


def test_prepare_table_groups_only_duplicate_rows(spark, tmp_path, monkeypatch):
    def spy_drop_duplicate_rows(df, key):
        input_row_counts.append(df.count())
        return drop_duplicate_rows(df, key)

    input_row_counts = []
    drop_duplicate_rows = cleaning.drop_duplicate_rows
    monkeypatch.setattr(cleaning, "drop_duplicate_rows", spy_drop_duplicate_rows)
    df = spark.range(1000).selectExpr(
        "id", "id % 990 / 7 AS weight", "id % 990 % 9 / 2 AS price"
    )
    prepared_df = prepare_table(spark, df, str(tmp_path), "id")
    assert sorted(rows(prepared_df.select("id"))) == [(n,) for n in range(990)]
    assert input_row_counts == [20]


@pytest.fixture
def fullest_tasks(monkeypatch) -> list[int]:
    """Record the largest partition's row count for each grouping, targeting 1,000 rows per task."""

    def spy_repartition(*args):
        df = original_repartition(*args)
        max_partition_sizes.append(
            max(Counter(rows(df.select(F.spark_partition_id()))).values(), default=0)
        )
        return df

    max_partition_sizes = []
    original_repartition = cleaning._dealt
    monkeypatch.setattr(cleaning, "_dealt", spy_repartition)
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1000)
    return max_partition_sizes


def test_deduplication_keeps_partition_size_bounded_for_large_input(
    spark, fullest_tasks
):
    distinct_count = 2000 * spark.sparkContext.defaultParallelism
    df = spark.range(0, 2 * distinct_count, 1, 1).withColumn(
        "x", F.col("id") % distinct_count / 2
    )
    actual_df = cleaning.materialize_distinct_rows(df, "id")
    assert sorted(rows(actual_df)) == [(n, n / 2) for n in range(distinct_count)]
    assert len(fullest_tasks) == 2 and max(fullest_tasks) < 1300


@pytest.mark.parametrize("bits", [1, 130, 2**25])
def test_heavily_duplicated_rows_do_not_cause_partition_skew(
    spark, monkeypatch, fullest_tasks, bits
):
    monkeypatch.setattr(cleaning, "REPEAT_BITS", bits)
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id", "if(id < 600, id % 400, -1) AS x"
    )
    actual_df = cleaning.materialize_distinct_rows(df, "id")
    assert sorted(rows(actual_df)) == [*((n, n) for n in range(400)), (600, -1)]
    assert max(fullest_tasks) < 1000
