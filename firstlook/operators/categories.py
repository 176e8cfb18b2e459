"""Category frequencies and contingency tables.

The per-column reports are all derived from ``category_counts``, so they can share a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.categories import as_category
from firstlook.functions.columns import quoted_col, columns, quote_identifier
from firstlook.functions.numbers import finite_or_null, percent
from firstlook.operators.ranking import top_per_group
from firstlook.operators.reshape import melt_columns, column_numbers_to_names


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``(column_name, category, n, nulls)`` for each distinct value, cast to string.

    Nulls are counted under the missing-category label; ``nulls`` is their contribution to ``n``.
    """
    counts = (
        melt_columns(df, cols, "string")
        .groupBy("column_no", as_category(F.col("value")).alias("category"))
        .agg(F.count("*").alias("n"), F.count_if(F.isnull("value")).alias("nulls"))
    )
    return column_numbers_to_names(counts, cols)


def collect_low_cardinality_levels(
    df: DataFrame, cols: Sequence[str], max_levels: int
) -> dict[str, list[str]]:
    """Collect the sorted non-null levels, as strings, of columns with at most ``max_levels``.

    Values are first hashed into a small number of buckets. A column that occupies more than
    ``max_levels`` buckets must exceed the limit, so it is excluded without shuffling its values.
    """
    num_buckets = 64 * (max_levels + 1)
    bucket = F.when(
        F.isnotnull("value"), F.pmod(F.xxhash64("value"), F.lit(num_buckets))
    )
    bucket_counts = (
        melt_columns(df, cols, "string")
        .groupBy("column_no")
        .agg(F.count_distinct(bucket))
    )
    high_cardinality_cols = {
        cols[i] for i, count in bucket_counts.collect() if count > max_levels
    }
    candidates = [name for name in cols if name not in high_cardinality_cols]
    return (
        collect_levels_from_counts(
            category_counts(df, candidates), candidates, max_levels
        )
        if candidates
        else {}
    )


def collect_levels_from_counts(
    counts: DataFrame, cols: Sequence[str], max_levels: int
) -> dict[str, list[str]]:
    """Like ``collect_low_cardinality_levels``, using the ``category_counts`` of ``cols``."""
    top = top_categories(exclude_null_counts(counts), max_levels + 1)
    categories_by_col = dict(
        top.groupBy("column_name").agg(F.collect_list("category")).collect()
    )
    levels = {name: sorted(categories_by_col.get(name, ())) for name in cols}
    return {
        name: values for name, values in levels.items() if len(values) <= max_levels
    }


def exclude_null_counts(counts: DataFrame) -> DataFrame:
    """Restrict ``category_counts`` output to non-null values."""
    return counts.selectExpr("column_name", "category", "n - nulls AS n").filter(
        "n > 0"
    )


def top_categories(counts: DataFrame, k: int = 15) -> DataFrame:
    """Return each column's ``k`` most frequent categories, breaking ties by ascending category."""
    top = top_per_group(counts, ["column_name"], [F.desc("n"), F.col("category")], k)
    return top.select("column_name", "rank", "category", "n")


def summarize_categories(counts: DataFrame, limit: int = 30) -> DataFrame:
    """Return each column's non-null distinct count and its top categories, comma-separated."""
    distinct_counts = counts.groupBy("column_name").agg(
        F.expr("count_if(n > nulls) AS distinct_values")
    )
    ranked_categories = F.sort_array(F.collect_list(F.struct("rank", "category")))[
        "category"
    ]
    # This no-op filter makes both branches require the same aggregates, so they share a scan.
    category_lists = (
        top_categories(counts.filter("n >= nulls"), limit)
        .groupBy("column_name")
        .agg(F.array_join(ranked_categories, ", ").alias("categories"))
    )
    return _broadcast_join_on_column_name(category_lists, distinct_counts).select(
        "column_name", "distinct_values", "categories"
    )


def rare_categories(
    counts: DataFrame,
    total_rows: int,
    min_fraction: float = 0.03,
    min_count: int = 2,
    limit: int = 20,
) -> DataFrame:
    """Return the most frequent rare categories in each column, as candidates for merging.

    A category is rare if its count is below ``min_fraction * total_rows``, rounded down, or below
    ``min_count``. The ``rare_categories`` column counts all of them, even those beyond ``limit``.
    """
    threshold = max(min_count, int(min_fraction * total_rows))
    rare = counts.filter(F.col("n") < threshold)
    rare_totals = rare.groupBy("column_name").agg(
        F.lit(threshold).cast("bigint").alias("threshold"),
        F.count("*").alias("rare_categories"),
    )
    return _broadcast_join_on_column_name(top_categories(rare, limit), rare_totals)


def _broadcast_join_on_column_name(df: DataFrame, column_stats: DataFrame) -> DataFrame:
    return df.join(F.broadcast(column_stats), "column_name")


def class_balance(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return count, percentage and rank per non-null class in low-cardinality label columns."""
    column_window = Window.partitionBy("column_name")
    return exclude_null_counts(category_counts(df, cols)).select(
        "*",
        percent(F.col("n"), F.sum("n").over(column_window)).alias("pct"),
        F.row_number()
        .over(column_window.orderBy(F.desc("n"), "category"))
        .alias("rank"),
    )


def combination_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and percentage ``pct`` of each observed combination of values."""
    counts = df.groupBy(*columns(cols)).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "pct", percent(F.col("n"), counts.select(F.sum("n")).scalar())
    )


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Build a long-format contingency table with ``n`` and ``row_pct``, excluding null keys.

    Every ``row`` value is paired with every class in ``col``, so ``col`` must be low-cardinality.
    """
    keys = [quote_identifier(row), quote_identifier(col)]
    cells = df.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("n"))
    row_total = F.sum("n").over(Window.partitionBy(quoted_col(row)))
    return _fill_missing_cells(cells, row, col).withColumn(
        "row_pct", percent(F.col("n"), row_total)
    )


def pivot_mean(df: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Like ``crosstab``, with the ``mean`` of ``value`` per cell; null for an empty cell."""
    keys = [quote_identifier(row), quote_identifier(col)]
    cells = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.avg(finite_or_null(value)).alias("mean"))
    )
    return _fill_missing_cells(cells, row, col)


def _fill_missing_cells(cells: DataFrame, row: str, col: str) -> DataFrame:
    """Add the missing classes to each row of a contingency table, with ``n`` set to 0."""
    metric_cols = cells.columns[2:]
    # Referencing the metric columns keeps the aggregation identical, so Spark runs it only once.
    classes = (
        cells.dropna("all", subset=metric_cols)
        .select(F.collect_set(quoted_col(col)))
        .scalar()
    )
    metrics_by_class = F.map_from_entries(
        F.collect_list(F.struct(quoted_col(col), F.struct(*metric_cols)))
    )
    cell = F.try_element_at("_cells", quoted_col(col))
    return (
        cells.groupBy(quoted_col(row))
        .agg(metrics_by_class.alias("_cells"))
        .withColumn("_classes", classes)
        .withColumn(col, F.explode_outer("_classes"))
        .select(
            quoted_col(row),
            quoted_col(col),
            *[cell[name].alias(name) for name in metric_cols],
        )
        .fillna(0, ["n"])
    )
