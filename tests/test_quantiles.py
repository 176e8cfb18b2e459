"""Tests for exact quantiles, iterative outlier trimming and global ranking against NumPy."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firstlook import scratch
from firstlook.operators import peeling
from firstlook.operators.peeling import trim_outliers_iteratively
from firstlook.operators.quantiles import column_quantiles, quantile_table
from firstlook.operators.ranking import preview, with_global_row_number
from tests.support import assert_rows, rows

PROBABILITIES = [0.0, 0.25, 0.5, 0.7, 1.0]


def make_edge_case_columns(size: int = 20_000) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    return {
        "continuous": rng.normal(size=size),
        "heavy tail": rng.pareto(0.8, size),
        "one.hot.value": np.where(rng.random(size) < 0.4, 0.3, rng.random(size)),
        "far from zero": 1e15 + rng.standard_t(2, size) * 100,
        "few values": rng.integers(3, size=size).astype(float),
    }


def test_quantiles_are_exact_on_edge_case_distributions(spark):
    data = make_edge_case_columns()
    actual = column_quantiles(
        spark.createDataFrame(pa.table(data)), list(data), PROBABILITIES
    )
    for name, values in data.items():
        expected = np.quantile(values, PROBABILITIES)
        np.testing.assert_array_max_ulp(np.array(actual[name]), expected, 2)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats() | st.none(), min_size=30, max_size=60))
def test_quantiles_match_order_statistics_for_arbitrary_doubles(spark, values):
    finite = sorted(
        value for value in values if value is not None and np.isfinite(value)
    )
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    actual = column_quantiles(df, ["x"], [0.0, 0.5, 1.0])
    if not finite:
        assert actual == {}
        return
    minimum, median, maximum = actual["x"]
    assert (minimum, maximum) == (finite[0], finite[-1])
    assert finite[(len(finite) - 1) // 2] <= median <= finite[len(finite) // 2]


def test_quantiles_distinguish_extreme_magnitudes(spark):
    data = {
        "huge": [1e300, 1.5e308, 1e299, 1e305, 1e306],
        "tiny": [5e-324 * n for n in range(5)],
    }
    actual = column_quantiles(spark.createDataFrame(pa.table(data)), list(data), [0.5])
    assert actual == {"huge": (1e305,), "tiny": (1e-323,)}


def test_grouped_quantiles_are_exact_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 5)
    rng = np.random.default_rng(8)
    groups = np.where(rng.random(4000) < 0.34, 0, rng.integers(200, size=4000))
    values = 1000 + rng.random(4000)
    table = pa.table({"group": pa.array(groups, mask=groups == 0), "value": values})
    actual = quantile_table(spark.createDataFrame(table), ["group"], {"median": 0.5})
    expected = [
        (
            int(group) or None,
            int(sum(groups == group)),
            float(np.median(values[groups == group])),
        )
        for group in set(groups)
    ]
    assert actual.inputFiles()
    assert_rows(actual, expected)


def test_approximate_quantiles_are_within_rank_error(spark):
    values = np.sort(make_edge_case_columns()["far from zero"] - 9.99e14)
    df = spark.createDataFrame(pa.table({"value": values})).withColumn(
        "group", F.lit(1)
    )
    estimate = quantile_table(df, ["group"], {"q": 0.25}, rank_error=0.001).first().q
    assert np.searchsorted(values, estimate, "left") <= 0.251 * len(values) + 1
    assert np.searchsorted(values, estimate, "right") >= 0.249 * len(values) - 1


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(spark.range(3), ["id"], [75])


def test_iterative_outlier_trimming_matches_numpy(spark):
    data = make_edge_case_columns()
    expected = []
    for name, values in data.items():
        for iteration in itertools.count(1):
            q1, q3 = map(float, np.quantile(values, [0.25, 0.75]))
            lower = q1 - 1.5 * (q3 - q1)
            upper = q3 + 1.5 * (q3 - q1)
            inliers = values[(values >= lower) & (values <= upper)]
            expected.append(
                (name, iteration, len(values), lower, upper, len(values) - len(inliers))
            )
            if len(inliers) == len(values):
                break
            values = inliers
    assert_rows(
        trim_outliers_iteratively(spark.createDataFrame(pa.table(data)), list(data)),
        expected,
    )


def test_outlier_trimming_summary_size_is_bounded(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = scratch.materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(peeling, "CELL_BUDGET", 500)
    monkeypatch.setattr(peeling, "materialize", materialize_spy)
    values = 1e6 + np.random.default_rng(1).normal(size=200_000)
    first_iteration = min(
        rows(
            trim_outliers_iteratively(
                spark.createDataFrame(pa.table({"x": values})), ["x"]
            )
        )
    )
    q1, q3 = np.quantile(values, [0.25, 0.75])
    assert first_iteration[-1] == np.sum(np.abs(values - (q1 + q3) / 2) > 2 * (q3 - q1))
    assert len(row_counts) > 1 and max(row_counts) < 1000


def test_global_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(5000).withColumn("x", F.expr("if(id % 3 = 0, 7, id * 37 % 101)"))
    numbered = sorted(rows(with_global_row_number(df, [F.desc("x"), F.col("id")])))
    assert [position for position, _, _ in numbered] == list(range(1, 5001))
    assert numbered == sorted(numbered, key=lambda row: (-row[2], row[1]))


def test_preview_preserves_unsortable_columns_and_existing_position_column(spark):
    df = spark.range(30, 0, -1).selectExpr(
        "id", "map(id, 1) AS tags", "'x' AS position"
    )
    preview_df = preview(df, "id", 2)
    assert preview_df.columns == ["position_2", "id", "tags", "position"]
    assert [tuple(row) for row in preview_df.collect()] == [
        (1, 1, {1: 1}, "x"),
        (2, 2, {2: 1}, "x"),
    ]
