"""Tests for feature inference and for parity between shared scans and standalone operators."""

from __future__ import annotations

import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from firstlook import observing
from firstlook.observing import write_with_metrics
from firstlook.operators import (
    cleaning,
    distributions,
    features,
    outliers,
    profile,
    roles,
)
from firstlook.operators.chart_points import ChartPoints
from firstlook.operators.identifiers import is_identifier_name
from firstlook.operators.tallies import ValueCounts
from firstlook.plans.table_analysis import analyse_table
from firstlook.plans.table_preparation import (
    PostDedupTransform,
    run_cleaning_stages,
    prepare_table,
)
from firstlook.queries.datasets import (
    AGE_COLUMNS,
    ALL_AGE_COLUMNS,
    CENSUS_CATEGORIES,
    load,
)
from firstlook.scratch import create_literal_table, materialize
from firstlook.session import run_concurrently
from firstlook.sources.sinks import read_written_csv, write_csv_table
from tests.support import (
    assert_rows,
    with_read_counter,
    read_csv_records,
    read_json_records,
    rows,
)

COLUMN_NAME_CASES = {
    True: """id user_id userId userID postCode l_orderkey c_custkey l_linenumber zipcode Email_No.
        order_number api_key ID_NUMBER""",
    False: """Turkey turkey hockey WHISKEY ice_hockey total_number totalNumber totalnumber paid
        Madrid valid casino episode key_presses number_of_orders lines_of_code cost_per_key 2019
        население""",
    None: "votes_no visits_number number warehousekey Mickey",
}


@pytest.mark.parametrize("verdict", COLUMN_NAME_CASES)
def test_is_identifier_name_classifies_column_names(verdict):
    assert [
        name
        for name in COLUMN_NAME_CASES[verdict].split()
        if is_identifier_name(name) != verdict
    ] == []


@pytest.fixture(scope="module")
def trade(spark):
    return spark.range(600).selectExpr(
        "id AS Turkey",
        "id % 7 AS hockey",
        "id * id AS whiskey",
        "id + 5 AS total_number",
        "bigint(600 / (id + 1)) AS visits_number",
        "id div 4 AS l_orderkey",
        "id % 100 + 7000 AS warehousekey",
        "id + 1 AS `No.`",
        "string(id) AS zip_code",
        "id > 5 AS flag",
    )


def test_ambiguously_named_columns_are_classified_by_values(trade):
    features_df = roles.feature_table(trade, roles.infer_features(trade))
    assert [row[2:] for row in rows(features_df)] == [
        *[("measure", "type")] * 5,
        ("identifier", "name"),
        *[("identifier", "values")] * 2,
        ("category", "type"),
        ("other", "type"),
    ]


def test_decimal_and_float_identifiers_require_integer_values(spark):
    df = spark.range(600).selectExpr(
        "CAST(id * id AS decimal(38, 0)) AS account_id",
        "CASE id % 9 WHEN 0 THEN double('nan') WHEN 1 THEN NULL ELSE id * id END AS user_id",
        "float(id + 1) AS `No.`",
        "id + 4000000000000000000 AS warehousekey",
        "if(id = 599, 0.5D, id) AS pipe_id",
        "CAST(id / 4 AS decimal(9, 2)) AS mach_number",
        "1e300 * id AS avogadro_number",
        "double(id) AS Turkey",
    )
    inferred = roles.infer_features(df)
    assert (
        inferred.identifiers == df.columns[:4] and inferred.measures == df.columns[4:]
    )
    assert list(inferred.reasons.values()) == ["name", "name", "values", "values"]


def test_change_log_records_imputed_and_clipped_values(spark, tmp_path):
    sizes = [-500.0, 10.0, 11.0, None, 12.0, 13.0, 14.0, float("inf"), 900.0, 10.0]
    towns = ["a", "b", None, "a", "c", "a", None, "d", "a", "b"]
    schema = "row_id long, size double, town string, blank double"
    df = create_literal_table(spark, zip(range(10), sizes, towns, [None] * 10), schema)
    prepared_df = prepare_table(spark, df, str(tmp_path)).orderBy("row_id")
    assert [row.size for row in prepared_df.collect()] == [
        8,
        10,
        11,
        11.5,
        12,
        13,
        14,
        11.5,
        16,
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/changes")) == [
        ("size", 10, 2, 11.5, None, 9, 8.0, 16.0, 1, 1),
        ("blank", 10, 0, None, None, 9, None, None, 0, 0),
        ("row_total", 10, 0, None, None, 9, -19.5, 32.5, 1, 1),
        ("town", 10, 2, None, "a", 9, None, None, 0, 0),
    ]
    column_uses = [row["used_as"] for row in read_csv_records(tmp_path / "column_uses")]
    assert column_uses == ["measure", "category", "measure"]


def test_clipped_values_are_counted_during_write(spark, data_dir, tmp_path):
    stages = run_cleaning_stages(
        load(spark, data_dir, "population"), "row_id", AGE_COLUMNS
    )
    tracked_df, rows_read = with_read_counter(stages.deduplicated)
    transform = PostDedupTransform(replace(stages, deduplicated=tracked_df), "row_id")
    rows_read_before = rows_read.value
    changes_df = (
        transform.write(f"{tmp_path}/prepared").changes().dropna(subset="lower_fence")
    )
    expected_df = outliers.outlier_summary(stages.deduplicated, stages.numeric)
    clipped_counts_df = changes_df.selectExpr("column_name", "raised + lowered")
    assert_rows(clipped_counts_df, expected_df.select("column_name", "outliers"))
    assert rows_read.value - rows_read_before == stages.rows


def test_numeric_strings_become_measures_unless_named_like_identifiers(spark):
    df = spark.range(9).selectExpr(
        "string(id) AS zip_code", "string(id) AS size", "id AS area"
    )
    inferred = roles.infer_features(df)
    assert (inferred.measures, inferred.parsed, inferred.texts) == (
        ["size", "area"],
        ["size"],
        ["zip_code"],
    )
    overridden = roles.infer_features(df, ["zip_code"])
    assert overridden.identifiers == ["area"] and overridden.reasons.keys() == {
        "zip_code",
        "area",
    }
    with pytest.raises(ValueError, match="absent"):
        roles.infer_features(df, ["absent"])


def test_unambiguous_column_names_require_no_scan(spark, data_dir):
    tracked_df, rows_read = with_read_counter(load(spark, data_dir, "lineitem"))
    keys = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"]
    assert roles.infer_features(tracked_df).identifiers == keys and rows_read.value == 0


def test_measures_named_like_keys_appear_in_totals_histograms_and_correlations(
    spark, trade, tmp_path
):
    analyse_table(spark, trade, str(tmp_path))
    numeric_cols = [*trade.columns[:5], "row_total"]
    (report,) = read_json_records(tmp_path / "report")
    assert report["numeric_columns"] == numeric_cols
    assert report["identifier_columns"] == trade.columns[5:8]
    assert {
        row["column_name"] for row in read_csv_records(tmp_path / "histograms")
    } == set(numeric_cols)
    assert {
        row["column_a"] for row in read_csv_records(tmp_path / "correlations")
    } == set(numeric_cols)
    assert len(read_csv_records(tmp_path / "column_uses")) == len(trade.columns)
    prepared_row = (
        prepare_table(spark, trade, str(tmp_path)).filter("Turkey = 299").first()
    )
    assert (prepared_row.row_total, prepared_row.l_orderkey) == (
        299 + 5 + 299**2 + 304 + 2,
        74,
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_single_scan_value_counts_match_standalone_operators(spark, request, tables):
    df = load(spark, request.getfixturevalue(tables), "population")
    tracked_df, rows_read = with_read_counter(df)
    value_counts = ValueCounts(tracked_df)
    assert_rows(value_counts.column_counts(), profile.column_counts(df))
    assert value_counts.modes(CENSUS_CATEGORIES) == cleaning.column_modes(
        df, CENSUS_CATEGORIES
    )
    bounds = outliers.iqr_bounds_from_counts(
        value_counts.measures(AGE_COLUMNS), AGE_COLUMNS
    )
    assert_rows(bounds, outliers.iqr_bounds(df, AGE_COLUMNS))
    assert rows_read.value == df.count()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_shared_scan_outputs_match_standalone_operators(
    spark, request, tmp_path, tables
):
    df = load(spark, request.getfixturevalue(tables), "population")
    key = "row_id"
    analyse_table(spark, df, str(tmp_path), key, ALL_AGE_COLUMNS)
    parsed_df = roles.parse_numeric_columns(df, ["age_65_up"])
    enriched_df = features.derive_categories(parsed_df, ALL_AGE_COLUMNS)
    numeric_cols = [*ALL_AGE_COLUMNS, "row_total"]
    prepared_df = spark.read.parquet(f"{tmp_path}/prepared")
    histogram_cols = [*numeric_cols, "age_0_14_noisy", "age_15_24_noisy"]
    imputed_df = cleaning.impute(enriched_df, ALL_AGE_COLUMNS, CENSUS_CATEGORIES)
    deduplicated_df = materialize(cleaning.drop_duplicate_rows(imputed_df, key))
    report_builders = {
        "outliers": lambda: outliers.outlier_summary(
            deduplicated_df, numeric_cols
        ).filter("n > 0"),
        "column_types": lambda: profile.missing_report(df.drop(key)),
        "missing_values": lambda: profile.missing_report(enriched_df.drop(key)),
        "feature_description": lambda: profile.feature_description(enriched_df, key),
        "box_stats": lambda: outliers.box_stats(enriched_df, numeric_cols),
        "histograms": lambda: distributions.histogram(enriched_df, numeric_cols),
        "histograms_cleaned": lambda: distributions.histogram(
            prepared_df, histogram_cols, 25
        ),
    }

    def assert_report_matches(name: str) -> None:
        expected_df = write_csv_table(
            report_builders[name](), f"{tmp_path}/expected_{name}"
        )
        assert_rows(
            read_written_csv(spark, f"{tmp_path}/{name}", expected_df.schema),
            expected_df,
        )

    run_concurrently(
        spark,
        *[lambda name=name: assert_report_matches(name) for name in report_builders],
    )
    chart_points = ChartPoints(spark.read.parquet(f"{tmp_path}/chart_points"))
    for actual_df, expected_df in [
        (chart_points.missing_mask(), profile.missing_mask(enriched_df, key)),
        (
            chart_points.box_points(),
            outliers.outlier_points(enriched_df, numeric_cols, key),
        ),
        (
            chart_points.scatter_points(),
            distributions.feature_pairs(enriched_df, numeric_cols, key, "location"),
        ),
        (
            spark.read.parquet(f"{tmp_path}/line_series"),
            distributions.sorted_series(
                enriched_df, numeric_cols[0], numeric_cols[2], key, "location"
            ),
        ),
    ]:
        assert actual_df.columns == expected_df.columns
        assert_rows(actual_df, expected_df)


def test_analyse_table_handles_empty_input(spark, awkward_dir, tmp_path):
    df = (
        load(spark, awkward_dir, "population")
        .limit(0)
        .withColumnRenamed("row_id", "missing")
    )
    summary_df = analyse_table(spark, df, str(tmp_path), "missing")
    assert rows(summary_df) == [(0, 9, 0, "location", 0, 0, 5, 8, 0, 0, 0)]


def test_observed_metrics_require_no_extra_scan(spark):
    tracked_df, rows_read = with_read_counter(spark.range(100).repartition(3))
    metric_exprs = {"rows": F.count("*"), "even.ones": F.count_if(F.col("id") % 2 == 0)}
    written_df, metrics = write_with_metrics(tracked_df, materialize, metric_exprs)
    assert (
        metrics == {"rows": 100, "even.ones": 50}
        and written_df.count() == rows_read.value == 100
    )
    assert write_with_metrics(written_df.limit(0), materialize, metric_exprs)[
        1
    ] == dict.fromkeys(metric_exprs, 0)


def test_metrics_are_recomputed_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(observing, "PATIENCE_SECONDS", 0.01)
    monkeypatch.setattr(
        observing.Observation, "get", property(lambda _: threading.Event().wait())
    )
    assert write_with_metrics(spark.range(5), materialize, {"sum": F.sum("id")})[1] == {
        "sum": 10
    }
