"""Tests for reports on small tables with hand-computed expected values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from firstlook.operators import (
    categories,
    cleaning,
    distributions,
    encoding,
    features,
    image_quality,
    outliers,
    profile,
    signals,
    vocabulary,
    word_matrix,
)
from firstlook.operators.tallies import ValueCounts
from firstlook.plans.table_preparation import cleaning_effect
from firstlook.queries import vibration
from firstlook.scratch import create_literal_table
from firstlook.sources.tables import SAMPLES_SCHEMA
from tests.support import assert_rows, rows

WORDS = ["win", "cash", "memo"]


@pytest.fixture(scope="module")
def sheet(spark):
    data = [
        (1, "a", 1.0, 10),
        (2, "b", 2.0, None),
        (3, "a", math.nan, 30),
        (4, "a", None, 30),
        (5, None, 3.0, 50),
        (6, "c", 4.0, 60),
        (7, "b", 100.0, 70),
    ]
    return create_literal_table(spark, data, "id int, kind string, x double, y bigint")


def test_missing_value_and_duplicate_reports(sheet):
    expected_mask = [(n, n == 5, n in (3, 4), n == 2) for n in range(1, 8)]
    assert_rows(profile.missing_mask(sheet, "id"), expected_mask)
    assert_rows(
        profile.missing_report(sheet.drop("id")),
        [
            ("kind", 1, "string", 7, 3, 1, 100 / 7),
            ("x", 2, "double", 7, 3, 2, 200 / 7),
            ("y", 3, "bigint", 7, 3, 1, 100 / 7),
        ],
    )
    assert rows(cleaning.duplicate_report(sheet, "id")) == [(7, 1, 6, 3)]


def test_examples_use_shortest_decimal_representation(spark):
    data = [(1, 2e23, 0.1), (2, -1.5e-7, 1e10), (3, 12.0, -math.inf)]
    df = create_literal_table(spark, data, "value int, x double, y float")
    examples_df = profile.feature_description(df, "value").select(
        "column_name", "examples"
    )
    assert_rows(
        examples_df, [("x", "2.0E23; -1.5E-7; 12.0"), ("y", "0.1; 1.0E10; -inf")]
    )


def test_category_reports(sheet):
    counts_df = categories.category_counts(sheet, ["kind"])
    assert_rows(
        categories.top_categories(counts_df, 2),
        [("kind", 1, "a", 3), ("kind", 2, "b", 2)],
    )
    assert rows(categories.summarize_categories(counts_df)) == [
        ("kind", 3, "a, b, c, nan")
    ]
    expected_balance = [("a", 3, 50.0, 1), ("b", 2, 100 / 3, 2), ("c", 1, 100 / 6, 3)]
    assert_rows(
        categories.class_balance(sheet, ["kind"]).drop("column_name"), expected_balance
    )


def test_chart_points(sheet):
    pairs_df = distributions.feature_pairs(sheet, ["x", "y"], "id", "kind").drop(
        "x_column", "y_column"
    )
    assert_rows(
        pairs_df,
        [
            (1, 1.0, 10.0, "a"),
            (5, 3.0, 50.0, None),
            (6, 4.0, 60.0, "c"),
            (7, 100.0, 70.0, "b"),
        ],
    )
    series = sorted(rows(distributions.sorted_series(sheet, "x", "y", "id", "kind")))
    assert [row[:2] for row in series] == list(
        enumerate([1, 2, 5, 6, 7, 3, 4], start=1)
    )
    assert series[5] == (6, 3, "a", None, 30)
    assert rows(outliers.outlier_points(sheet, ["x", "y"], "id")) == [(7, "x", 100.0)]


def test_summaries_before_and_after_each_cleaning_step(sheet):
    summary_df = distributions.column_summary(sheet, ["x"])
    assert_rows(summary_df, [("x", 5, 22.0, math.sqrt(7610 / 4), 3.0, 1.0, 100.0)])
    stage_stats_df = cleaning_effect(sheet, "id").filter("column_name = 'x'")
    assert_rows(
        stage_stats_df.select("stage", "n", "mean", "maximum"),
        [
            ("raw", 5, 22.0, 100.0),
            ("filled", 7, 116 / 7, 100.0),
            ("deduplicated", 6, 113 / 6, 100.0),
            ("clipped", 6, 19 / 6, 6.0),
        ],
    )


def test_compute_chart_stats_returns_box_stats_and_multiple_histograms(sheet):
    bounds = outliers.iqr_bounds(sheet, ["x", "y"])
    value_counts = ValueCounts(sheet).measures(["x", "y"])
    box_stats_df, (two_bin_df, three_bin_df) = distributions.compute_chart_stats(
        value_counts, ["x", "y"], bounds, [2, 3]
    )
    assert_rows(
        box_stats_df,
        [
            ("x", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            ("y", 6, 30.0, 40.0, 57.5, 10.0, 70.0, 0),
        ],
    )
    bins = [
        rows(df.filter("column_name = 'y'").select("bin_low", "n"))
        for df in (two_bin_df, three_bin_df)
    ]
    assert list(map(sorted, bins)) == [[(10, 3), (40, 3)], [(10, 1), (30, 2), (50, 3)]]


def test_group_and_key_columns_may_share_names_with_internal_columns(sheet):
    df = sheet.withColumn("kind", F.lit("all")).toDF("n", "value", "x", "y")
    summary_df = outliers.outlier_summary(df, ["x"], by=["value"])
    assert rows(summary_df.select("value", "n", "outliers")) == [("all", 5, 1)]
    bounds = outliers.iqr_bounds(df, ["x"], by=["value"])
    points_df = outliers.outlier_points(df, ["x"], "n", ["value"], bounds)
    assert points_df.columns == ["n", "value_2", "column_name", "value"]
    assert rows(points_df) == [(7, "all", "x", 100.0)]
    histogram_df = distributions.histogram(df, ["x"], 2, by=["value"]).select(
        "value", "bin", "n"
    )
    assert_rows(histogram_df, [("all", 0, 4), ("all", 1, 1)])


def test_derived_columns_do_not_overwrite_existing_columns(sheet):
    df = sheet.withColumns({"x_noisy": F.lit("own"), "kind_label": F.lit("own")})
    result = encoding.label_encode(features.add_noise(df, ["x"], "id"), ["kind"], "id")
    result = result.filter("id = 1").first()
    assert (result.x_noisy, result.kind_label, result.kind_label_2) == ("own", "own", 0)
    assert result.x_noisy_2 == pytest.approx(1, abs=6)


@pytest.fixture(scope="module")
def mails(spark):
    data = [
        (1, "spam", 3, 1, 0),
        (2, "spam", 1, None, 0),
        (3, "ham", 0, 2, 5),
        (4, None, 0, 0, 0),
    ]
    return create_literal_table(
        spark, data, "id int, class string, win int, cash int, memo int"
    )


def test_word_counts_lengths_and_sparsity(mails):
    assert_rows(
        word_matrix.term_counts(mails, WORDS, "id"),
        [
            (1, "win", 1, 3),
            (1, "cash", 2, 1),
            (2, "win", 1, 1),
            (3, "cash", 2, 2),
            (3, "memo", 3, 5),
        ],
    )
    lengths_df = word_matrix.doc_lengths(mails, WORDS, [F.col("id")])
    assert_rows(
        lengths_df, [(1, 4, 2, 0, 1), (2, 1, 1, 1, 1), (3, 7, 2, 0, 1), (4, 0, 0, 0, 3)]
    )
    assert rows(word_matrix.sparsity(lengths_df, 3)) == [(12, 1, 6, 6, 50.0)]


def test_class_totals_means_and_merged_top_terms(mails):
    totals_df = word_matrix.class_term_totals(mails, WORDS, F.col("class"))
    expected_spam = [
        ("spam", word, total, total / 2) for word, total in zip(WORDS, [4, 1, 0])
    ]
    expected_ham = [
        ("ham", word, total, total / 1) for word, total in zip(WORDS, [0, 2, 5])
    ]
    assert_rows(
        totals_df.select("label", "term", "total", "mean"), expected_spam + expected_ham
    )
    top_terms_df = vocabulary.merged_top_terms(totals_df, ["spam", "ham"], k=2)
    assert_rows(
        top_terms_df,
        [(1, "win", 2.0, 0.0), (2, "cash", 0.5, 2.0), (3, "memo", 0.0, 5.0)],
    )


@pytest.fixture(scope="module")
def samples(spark):
    recordings = {
        "Normal_0": [1.0, -1.0, 1.0, -1.0],
        "IR2_0": [10.0, -10.0, math.nan, None],
        "IR10_0": [100.0, -100.0, 100.0, -100.0],
        "IR1_1": [0.0, 0.0, 0.0, 4.0],
        "Calib_0": [7.0],
    }
    data = [
        (name, *sample)
        for name, values in recordings.items()
        for sample in enumerate(values)
    ]
    return create_literal_table(spark, data, SAMPLES_SCHEMA)


def test_signal_inventory_representatives_density_and_windows(samples):
    inventory_df = signals.signal_inventory(samples, fs=4)
    assert_rows(
        inventory_df, [("Normal", 1, 4, 1.0, 0, 0.0), ("IR", 3, 12, 3.0, 2, 100 / 6)]
    )
    representatives_df = (
        signals.select_representative_recordings(samples).groupBy("recording").count()
    )
    assert_rows(representatives_df, [("Normal_0", 4), ("IR10_0", 4)])
    spike_df = samples.filter("recording = 'IR1_1'")
    density_df = signals.amplitude_density(spike_df, bins=2).select(
        "bin_low", "bin_high", "n", "density"
    )
    assert_rows(density_df, [(0.0, 2.0, 3, 0.375), (2.0, 4.0, 1, 0.125)])
    windows_df = signals.window_features(spike_df, size=2, fs=4)
    assert_rows(
        windows_df.select(
            "window_no", "start_s", "mean", "std", "rms", "peak", "kurtosis"
        ),
        [
            (0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
            (1, 0.5, 2.0, 2.0, math.sqrt(8), 4.0, -2.0),
        ],
    )


def test_signal_to_noise_ratio_box_stats(spark, samples, tmp_path):
    samples.filter("recording != 'IR1_1'").write.parquet(
        f"{tmp_path}/signal_samples.parquet"
    )
    box_stats_df = vibration.signal_snr_box_stats(spark, str(tmp_path)).filter(
        "fault_class = 'IR'"
    )
    (stats,) = rows(
        box_stats_df.select("n", "whisker_low", "q1", "median", "q3", "whisker_high")
    )
    assert stats == pytest.approx((2, 20, 25, 30, 35, 40))


def test_image_quality_reports(spark):
    data = [
        (0, 50, 50, 30.0, 10.0),
        (0, 50, 50, 231.0, 20.0),
        (1, 49, 80, 99.0, 9.0),
        (1, 64, 64, None, None),
    ]
    schema = "gender int, width int, height int, brightness double, contrast double"
    metrics_df = create_literal_table(spark, data, schema)
    flagged_df = image_quality.with_quality_flags(metrics_df)
    assert_rows(image_quality.quality_report(flagged_df), [(3, 1, 2, 2, 2, 1, 100 / 3)])
    assert_rows(
        image_quality.pass_rates(flagged_df, ["gender"]),
        [(0, 2, 2, 1, 50.0), (1, 2, 1, 0, 0.0)],
    )
    expected_resolutions = [(50, 50, 2, 50.0), (49, 80, 1, 25.0), (64, 64, 1, 25.0)]
    assert_rows(image_quality.resolution_profile(metrics_df), expected_resolutions)
    assert_rows(
        image_quality.quality_histograms(metrics_df, bins=2),
        [
            ("brightness", 0, 30.0, 130.5, 2, 120.0),
            ("brightness", 1, 130.5, 231.0, 1, 120.0),
            ("contrast", 0, 9.0, 14.5, 2, 13.0),
            ("contrast", 1, 14.5, 20.0, 1, 13.0),
        ],
    )
