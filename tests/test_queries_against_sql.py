"""Tests comparing each built-in query that has a SQL equivalent against DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from firstlook.queries import (
    any_table,
    census_jobs,
)
from tests.support import assert_rows, run_sql

# These queries reference columns that are missing from the edge-case tables.
ORDER_LINE_QUERIES = [(any_table.any_table_analysis, any_table.ANALYSIS_SUMMARY_SQL)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently as one leaves most cores idle."""

    def run_query(query, input_dir):
        return query(spark, input_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if "results" in item.fixturenames and item.module is request.module:
            query, tables = (
                item.callspec.params["query"],
                item.callspec.params["tables"],
            )
            futures[query, tables] = pool.submit(
                run_query, query, request.getfixturevalue(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_prepared_table_matches_sql_except_noisy_columns(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(input_dir, census_jobs.PREPARED_WITHOUT_NOISE_SQL)
    actual = census_jobs.population_prepare(spark, input_dir)
    assert set(actual.columns) - set(expected.schema.names) == {
        "age_0_14_noisy",
        "age_15_24_noisy",
    }
    assert_rows(actual.select(expected.schema.names), expected)


@pytest.mark.parametrize(
    "query, statement",
    [*ORDER_LINE_QUERIES, (any_table.any_table_prepare, any_table.PREPARED_VALUES_SQL)],
    ids=["analysis", "preparation"],
)
def test_order_line_queries_match_sql_without_column_hints(
    spark, data_dir, query, statement
):
    expected = run_sql(data_dir, statement)
    actual = query(spark, data_dir)
    extra_cols = set(actual.columns) - set(expected.schema.names)
    assert extra_cols <= {"row_id", "l_quantity_noisy", "l_extendedprice_noisy"}
    assert_rows(actual.select(expected.schema.names), expected)
