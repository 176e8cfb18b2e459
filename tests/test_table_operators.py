"""Tests for the tabular operators against hand-computed results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstlook import scratch
from firstlook.functions.categories import bin_by_edges, map_codes
from firstlook.functions.numbers import parse_number, row_argmax, row_total
from firstlook.operators import (
    categories,
    cleaning,
    correlation,
    distributions,
    encoding,
    features,
    filters,
    outliers,
    profile,
    roles,
)
from firstlook.queries import census_cleaning, census_profile
from tests.support import assert_rows, rows, read_table_rows


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from columns, prepending an ``id`` key."""

    def make_df(**columns):
        num_rows = len(next(iter(columns.values())))
        return spark.createDataFrame(pa.table({"id": range(num_rows), **columns}))

    return make_df


def values(df, expression) -> list:
    return [value for _, value in sorted(rows(df.select("id", expression)))]


def test_parse_number_accepts_only_ascii_decimals(table):
    cases = {
        " 57": 57,
        "057": 57,
        "-.5": -0.5,
        "5.": 5,
        "57e0 ": 57,
        "57d": None,
        "1_000": None,
    }
    cases |= dict.fromkeys(
        ["", "NaN", "Infinity", "0x1p3", "1e999", "\t5", "5\n", ".", "1e"]
    )
    assert values(table(text=list(cases)), parse_number(F.col("text"))) == list(
        cases.values()
    )


def test_coerce_numeric_requires_eighty_percent_of_all_rows_to_parse(table):
    df = table(mostly=["1", "2", "3", "4", "x"], gappy=["1", "2", "3", None, None])
    coerced_df = roles.coerce_numeric(df, exclude=["id"])
    assert coerced_df.dtypes == [
        ("id", "bigint"),
        ("mostly", "double"),
        ("gappy", "string"),
    ]
    assert values(coerced_df, "mostly") == [1, 2, 3, 4, None]


def test_coerce_numeric_is_noop_with_enough_numeric_columns(table):
    df = table(a=[1], b=[1], c=[1], d=[1], e=[1], text=["1"])
    assert roles.coerce_numeric(df, exclude=["id"]).dtypes == df.dtypes


def test_column_roles_are_inferred_from_data_types(spark):
    df = spark.sql(
        "SELECT 1 AS id, 1.5 AS price, 'a' AS kind, true AS flag, current_date() AS day"
    )
    assert roles.select_by_role(df, roles.NUMERIC, exclude=["id"]).columns == ["price"]
    assert roles.columns_by_role(df, roles.OTHER) == ["flag", "day"]


def test_entity_column_prefers_known_name_then_highest_cardinality_string(table):
    assert profile.detect_entity_column(table(Location=["a"], Name=["a"])) == "Name"
    assert (
        profile.detect_entity_column(table(NAME=["a", "a"], y=["a", "b"], z=["a", "b"]))
        == "y"
    )
    assert profile.detect_entity_column(table(x=[1])) is None


def test_describe_features_finds_examples_in_sparse_columns(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id IN (5, 900, 2500, 2999), id / 2, NULL) AS late"
    )
    assert rows(profile.feature_description(df, "id")) == [
        ("late", "double", 4, "2.5; 450.0; 1250.0")
    ]


def test_row_total_and_row_argmax_skip_missing_values(table):
    df = table(a=[5.0, None, -1.0], b=[5.0, math.nan, math.inf], c=[None, None, 0.0])
    assert values(df, row_total(["a", "b", "c"])) == [10, 0, -1]
    assert values(df, row_argmax(["a", "b", "c"])) == ["a", None, "c"]


def test_row_total_handles_hundreds_of_columns(table):
    columns = {f"c{i}": [i] for i in range(300)}
    assert values(table(**columns), row_total(list(columns))) == [sum(range(300))]


def test_quantile_bins_are_right_closed_or_all_undefined_on_duplicate_edges(table):
    df = table(even=[1, 2, 3, 4, 5, None], tied=[1, 1, 1, 1, 5, None])
    bin_labels = values(features.with_quantile_bin(df, "even", "band"), "band")
    assert bin_labels == ["low", "low", "mid_low", "mid_high", "high", None]
    assert (
        values(features.with_quantile_bin(df, "tied", "band"), "band")
        == ["undefined"] * 6
    )


def test_bin_by_edges_and_map_codes_assign_labels(table):
    df = table(x=[0, 12, 13, 100, 101, None])
    bin_expr = bin_by_edges(F.col("x"), [0, 12, 100], ["child", "older"])
    assert values(df, bin_expr) == [None, "child", "older", "older", None, None]
    assert (
        values(df, map_codes(F.col("x"), {0: "zero"}, "other"))
        == ["zero"] + ["other"] * 5
    )


def test_combine_categories_falls_back_when_a_column_is_missing(table):
    df = table(a=["x", None], b=["y", "y"])
    assert values(features.combine_categories(df, ["a", "b"], "c"), "c") == [
        "x / y",
        "nan / y",
    ]
    assert (
        values(features.combine_categories(df, ["a", "absent"], "c"), "c")
        == ["basic"] * 2
    )


def test_imputation_uses_interpolated_median_and_smallest_mode(table):
    df = table(x=[1, 2, None, 1, 2], text=["b", "a", None, "b", "a"])
    assert values(cleaning.impute_median(df, ["x"]), "x")[2] == 1.5
    assert values(cleaning.impute_mode(df, ["text"]), "text")[2] == "a"


def test_deduplication_keeps_first_row_unchanged(table):
    df = table(x=[-0.0, 0.0, math.nan, None], text=["a", "a", None, None])
    assert repr(sorted(rows(cleaning.drop_duplicate_rows(df, "id")))) == repr(
        [(0, -0.0, "a"), (2, None, None)]
    )


def test_iqr_outliers_are_counted_and_clipped_preserving_nulls(table):
    df = table(x=[1, 2, 3, 4, 100, None])
    summary_df = outliers.outlier_summary(df, ["x"])
    assert_rows(summary_df, [("x", 6, 5, 2.0, 4.0, -1.0, 7.0, 1, 100 / 6)])
    assert rows(outliers.box_stats(df, ["x"])) == [("x", 5, 2, 3, 4, 1, 4, 1)]
    assert values(outliers.winsorize(df, ["x"]), "x") == [1, 2, 3, 4, 7, None]


def test_median_and_cohort_filters(table):
    df = table(age=[10, 11, 69, 70, None], code=[1, 1, 2, 1, 1])
    assert values(filters.filter_median(df, "age"), "age") == [69, 70]
    assert values(filters.filter_cohort(df, {"code": 1}, {"age": (10, 70)}), "age") == [
        11
    ]


@pytest.mark.parametrize("bins", [1, 7, 32])
def test_histograms_match_numpy_including_values_on_bin_edges(table, bins):
    data = {"tenths": np.arange(225) / 10, "constant": np.full(225, 7.0)}
    expected = []
    for name, column_values in data.items():
        counts, edges = np.histogram(column_values, bins)
        expected += zip([name] * bins, range(bins), edges.tolist(), counts.tolist())
    actual_df = distributions.histogram(table(**data), list(data), bins)
    assert_rows(actual_df.select("column_name", "bin", "bin_low", "n"), expected)


def test_correlations_match_pandas_with_missing_values_and_large_offset(table):
    rng = np.random.default_rng(4)
    base = rng.normal(size=200)
    pdf = pd.DataFrame(
        {"a": base + 1e6, "b.c": rng.normal(size=200) - base, "flat": 0.1}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    expected = pdf.corr()
    actual_df = correlation.correlation_matrix(table(**pdf), list(pdf))
    for a, b, n, coefficient in rows(actual_df):
        assert n == (pdf[a].notna() & pdf[b].notna()).sum()
        assert coefficient == (
            None if "flat" in (a, b) else pytest.approx(expected[a][b])
        )


def test_rare_category_threshold_is_exclusive(table):
    counts_df = categories.category_counts(
        table(x=["a"] * 95 + ["b"] * 3 + ["c"] * 2), ["x"]
    )
    assert rows(categories.rare_categories(counts_df, 100)) == [("x", 1, "c", 2, 3, 1)]


def test_pivot_and_crosstab_fill_missing_combinations_and_drop_null_keys(table):
    df = table(
        row=["a", "a", "b", None], col=["x", "x", "y", "z"], v=[1.0, 2.0, 5.0, 9.0]
    )
    assert_rows(
        categories.pivot_mean(df, "row", "col", "v"),
        [
            ("a", "x", 2, 1.5),
            ("a", "y", 0, None),
            ("b", "x", 0, None),
            ("b", "y", 1, 5.0),
        ],
    )
    assert_rows(
        categories.crosstab(df, "row", "col"),
        [
            ("a", "x", 2, 100.0),
            ("a", "y", 0, 0.0),
            ("b", "x", 0, 0.0),
            ("b", "y", 1, 100.0),
        ],
    )


def test_label_encode_matches_pandas_when_dictionary_exceeds_broadcast_limit(
    table, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(encoding, "HOT_CATEGORIES", 10)
    rng = np.random.default_rng(5)
    # The non-null categories deliberately resemble the row keys used to salt hot categories.
    column_values = [
        None if rng.random() < 0.4 else str(rng.integers(600)) for _ in range(900)
    ]
    encoded_df = encoding.label_encode(table(x=column_values), ["x"], "id")
    assert (
        values(encoded_df, "x_label")
        == pd.factorize(np.array(column_values, str))[0].tolist()
    )


def test_one_hot_expands_up_to_fifteen_levels(table):
    df = table(
        few=[f"{n % 15:02}" for n in range(16)], many=[str(n) for n in range(16)]
    )
    encoded_df = encoding.one_hot(df, ["few", "many"])
    assert encoded_df.columns == ["id", "many", *[f"few_{n:02}" for n in range(15)]]


def test_one_hot_avoids_column_name_collisions(table):
    df = table(
        x=["a", "A", None, "b.c"],
        x_a_2=[0] * 4,
        blank=pa.array([None] * 4, pa.string()),
    )
    encoded_df = encoding.one_hot(df, ["x", "blank"])
    assert encoded_df.columns == ["id", "x_a_2", "x_A", "x_a_3", "x_b.c"]
    assert [row[2:] for row in sorted(rows(encoded_df))] == [
        (0, 1, 0),
        (1, 0, 0),
        (0, 0, 0),
        (0, 0, 1),
    ]


def test_noise_is_gaussian_and_independent(spark, data_dir):
    pdf = census_cleaning.population_add_noise(spark, data_dir).toArrow().to_pandas()
    z_scores = {}
    for name in ("age_0_14", "age_15_24"):
        assert pdf[name].isna().equals(pdf[f"{name}_noisy"].isna())
        z = ((pdf[f"{name}_noisy"] - pdf[name]) / (0.03 * pdf[name].std())).dropna()
        tolerance = 3 / math.sqrt(len(z))
        assert (
            abs(z.mean()) < tolerance
            and abs(z.std() - 1) < tolerance
            and abs(z.autocorr()) < tolerance
        )
        assert abs((z.abs() < 1).mean() - 0.6827) < tolerance / 2
        z_scores[name] = z
    assert abs(z_scores["age_0_14"].corr(z_scores["age_15_24"])) < tolerance


def test_noise_is_deterministic_regardless_of_partitioning(spark):
    df = spark.range(2000).selectExpr("id", "sqrt(id) AS x", "0.1D AS flat")
    first, second = (
        sorted(rows(features.add_noise(partitioned_df, ["x", "flat"], "id")))
        for partitioned_df in (df.coalesce(1), df.repartition(7, "x"))
    )
    assert first == second
    assert {row[-1] for row in first} == {None}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approximate_profile_is_within_error_bounds(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    census_rows = read_table_rows(input_dir, "population")
    estimates = rows(census_profile.population_profile_approx(spark, input_dir))
    assert len(estimates) == 9
    for name, n, distinct_count, *quartiles in estimates:
        valid_values = [row[name] for row in census_rows if row[name] is not None]
        valid_values = [
            value
            for value in valid_values
            if isinstance(value, str) or math.isfinite(value)
        ]
        assert n == len(valid_values)
        assert distinct_count == pytest.approx(len(set(valid_values)), rel=0.03)
        if not valid_values or isinstance(valid_values[0], str):
            assert quartiles == [None] * 3
            continue
        for q, estimate in zip([0.25, 0.5, 0.75], quartiles):
            assert (
                sum(value < estimate for value in valid_values) <= (q + 0.001) * n + 1
            )
            assert (
                sum(value <= estimate for value in valid_values) >= (q - 0.001) * n - 1
            )


def test_correlations_handle_missing_values_extreme_outliers_and_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "_BLOCK_CELLS", 1)
    rng = np.random.default_rng(4)
    data = rng.normal(size=(3000, 5)) @ rng.normal(size=(5, 5)) + [0, 1e5, 0, 0, 0]
    data[rng.random(data.shape) < 0.2] = np.nan
    # Column 2 is constant and column 3 is small only in rows where column 0 is not missing.
    data[:, 2] = np.where(np.isnan(data[:, 0]), data[:, 2], 0.1)
    data[np.isnan(data[:, 0]), 3] = 1e12
    expected = []
    for a, b in np.ndindex(5, 5):
        x, y = data[~np.isnan(data[:, [a, b]]).any(axis=1)][:, [a, b]].T
        coefficient = (
            float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None
        )
        expected.append((str(a), str(b), len(x), coefficient))
    df = spark.createDataFrame(pa.table(list(data.T), list("01234"))).repartition(3)
    assert_rows(correlation.correlation_matrix(df, df.columns), expected)
