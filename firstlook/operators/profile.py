"""Column-level profiling for tables of any schema.

These functions profile every input column, so drop the row key first unless
the function takes it as an argument.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from firstlook.functions.columns import quoted_col, columns, array_literal
from firstlook.functions.numbers import (
    is_floating,
    finite_or_null,
    nan_as_null,
    percent,
)
from firstlook.operators import roles
from firstlook.operators.ranking import head_by_key, top_per_group
from firstlook.operators.reshape import melt
from firstlook.partitioning import limit_partitions
from firstlook.scratch import create_literal_table

# Candidate names for the entity column, in order of preference.
ENTITY_COLUMN_CANDIDATES = (
    "country",
    "Country",
    "name",
    "Name",
    "location",
    "Location",
    "country_name",
    "Country Name",
)

# Number of leading rows to search for example values before falling back to a full scan.
EXAMPLE_SCAN_ROWS = 200
_COUNTS_SCHEMA = """column_name string, position int, data_type string, role string,
    total_rows bigint, missing bigint, distinct_values bigint"""


def join_column_metadata(
    df: DataFrame, stats: DataFrame, counts: Sequence[str] = ()
) -> DataFrame:
    """Join each column's name, position, type and role to its row in ``stats``.

    ``stats`` is keyed by ``column_no``. An empty table has no stats, so ``counts`` default to 0.
    """
    metadata_df = create_literal_table(
        df.sparkSession,
        [
            (
                field.name,
                position,
                field.dataType.simpleString(),
                roles.infer_role_from_type(field),
            )
            for position, field in enumerate(df.schema, start=1)
        ],
        "column_name string, position int, data_type string, role string",
    )
    joined_df = metadata_df.join(
        F.broadcast(stats), F.expr("position = column_no + 1"), "left"
    )
    filled_counts = {name: F.coalesce(name, F.lit(0)) for name in counts}
    return joined_df.drop("column_no").withColumns(filled_counts)


def missing_mask(df: DataFrame, key: str) -> DataFrame:
    """Return the key and, for every other column, a flag marking null or NaN values."""
    flags = [nan_as_null(f).isNull().alias(f.name) for f in df.schema if f.name != key]
    return df.select(quoted_col(key), *flags)


def missing_report(df: DataFrame) -> DataFrame:
    """Report the table's shape, and each column's type and count of null or NaN values."""
    non_null_counts = F.array(*[F.count(nan_as_null(field)) for field in df.schema])
    stats = (
        df.select(F.count("*").alias("total_rows"), non_null_counts.alias("counts"))
        .selectExpr("total_rows", "posexplode_outer(counts) AS (column_no, present)")
        .selectExpr("column_no", "total_rows", "total_rows - present AS missing")
    )
    return missing_report_from_counts(join_column_metadata(df, stats), len(df.columns))


def missing_report_from_counts(counts: DataFrame, total_columns: int) -> DataFrame:
    """Build the ``missing_report`` from precomputed ``column_counts``."""
    return counts.select(
        "column_name",
        "position",
        "data_type",
        "total_rows",
        F.lit(total_columns).alias("total_columns"),
        "missing",
        percent(F.col("missing"), F.col("total_rows")).alias("missing_pct"),
    )


def column_counts(df: DataFrame) -> DataFrame:
    """Return each column's position, type, role and exact row, missing and distinct counts.

    Columns of the same type share an aggregation, so values are compared without casting to
    string and every column is read once.
    """
    exprs_by_type = defaultdict(dict)
    for column_no, field in enumerate(df.schema):
        exprs_by_type[field.dataType][column_no] = nan_as_null(field)
    value_counts = [
        melt(df, list(exprs.values()))
        .groupBy("column_no", "value")
        .count()
        .withColumn("column_no", array_literal(exprs, "int")[F.col("column_no")])
        .selectExpr("column_no", "value IS NULL AS absent", "count")
        for exprs in exprs_by_type.values()
    ]
    stats = (
        functools.reduce(DataFrame.union, value_counts)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(F.col("absent"), F.col("count"))).alias("missing"),
            F.count_if(~F.col("absent")).alias("distinct_values"),
        )
    )
    return join_column_metadata(df, stats, ["total_rows", "missing", "distinct_values"])


def build_column_counts(
    df: DataFrame, row_count: int, stats: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Build ``column_counts`` from a row count and per-column missing and distinct counts."""
    rows = [
        (
            f.name,
            position,
            f.dataType.simpleString(),
            roles.infer_role_from_type(f),
            row_count,
            *stats[f.name],
        )
        for position, f in enumerate(df.schema, start=1)
    ]
    return create_literal_table(df.sparkSession, rows, _COUNTS_SCHEMA).coalesce(1)


def _find_entity_by_name(df: DataFrame, candidates: Sequence[str]) -> str | None:
    return next((name for name in candidates if name in df.columns), None)


def detect_entity_column(
    df: DataFrame,
    candidates: Sequence[str] = ENTITY_COLUMN_CANDIDATES,
    counts: DataFrame | None = None,
) -> str | None:
    """Return the name of the entity column, or ``None``; see ``table_profile`` for the rule.

    Pass precomputed ``column_counts`` as ``counts`` to avoid a scan.
    """
    name_match = _find_entity_by_name(df, candidates)
    text_df = roles.select_by_role(df, roles.CATEGORICAL)
    if name_match or not text_df.columns:
        return name_match
    counts = column_counts(text_df) if counts is None else counts
    text_counts = counts.filter(F.col("role") == roles.CATEGORICAL).collect()
    return min(
        text_counts, key=lambda row: (-row.distinct_values, row.position)
    ).column_name


def table_profile(
    df: DataFrame, candidates: Sequence[str] = ENTITY_COLUMN_CANDIDATES
) -> DataFrame:
    """Return ``column_counts`` with the entity column flagged.

    The entity column is the first of ``candidates`` present, or else the text column with the
    highest cardinality. Ties go to the leftmost column.
    """
    name_match = _find_entity_by_name(df, candidates)
    if name_match:
        is_entity = F.col("column_name") == name_match
    else:
        cardinality_window = Window.partitionBy("role").orderBy(
            F.desc("distinct_values"), "position"
        )
        is_entity = (F.col("role") == roles.CATEGORICAL) & (
            F.row_number().over(cardinality_window) == 1
        )
    return column_counts(df).withColumn("is_entity", is_entity)


def column_roles(df: DataFrame) -> DataFrame:
    """Return each column's role before and after numeric coercion, and flag the entity column."""
    ratios = roles.numeric_ratios(df, roles.columns_by_role(df, roles.CATEGORICAL))
    coerced_cols = roles.numeric_text_columns(df, shares=ratios)
    stats = create_literal_table(
        df.sparkSession,
        enumerate(map(ratios.get, df.columns)),
        "column_no int, share double",
    )
    name = F.col("column_name")
    return join_column_metadata(df, stats).select(
        name,
        "position",
        F.col("role").alias("stored_role"),
        F.col("share").alias("number_share"),
        F.when(name.isin(coerced_cols), roles.NUMERIC)
        .otherwise(F.col("role"))
        .alias("role"),
        name.eqNullSafe(detect_entity_column(df)).alias("is_entity"),
    )


def _format_value(text: str, field: StructField) -> str:
    """Format a value, using the shortest form for floats, which the JVM does not always produce."""
    if not is_floating(field):
        return text
    number = (
        np.float64(text) if isinstance(field.dataType, DoubleType) else np.float32(text)
    )
    formatter = (
        np.format_float_scientific if "E" in text else np.format_float_positional
    )
    return re.sub(r"e\+?(-?)0*", r"E\1", formatter(number, trim="0"))


def _first_values(df: DataFrame, key: str, n: int) -> dict[str, list[str]]:
    """Return up to ``n`` values per non-empty column, as strings in key order."""
    fields = [field for field in df.schema if field.name != key]
    string_exprs = [nan_as_null(field).cast("string") for field in fields]
    non_null_df = melt(
        df.withColumn("_key", quoted_col(key)), string_exprs, ["_key"]
    ).filter("value IS NOT NULL")
    first_n_df = top_per_group(
        non_null_df, ["column_no"], [F.col("_key")], n, rank="_rank"
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("_rank", "value")))["value"]
    return {
        fields[column_no].name: [
            _format_value(text, fields[column_no]) for text in values
        ]
        for column_no, values in first_n_df.groupBy("column_no")
        .agg(ordered_values)
        .collect()
    }


def feature_description(
    df: DataFrame,
    key: str,
    examples: int = 3,
    counts: DataFrame | None = None,
    head: DataFrame | None = None,
) -> DataFrame:
    """Return each column's type, distinct count and first values in source order.

    Passing precomputed ``column_counts`` for the non-key columns avoids the most expensive pass.
    Passing the output of ``head_by_key`` as ``head`` usually avoids all the others.
    """
    features = df.drop(key)
    if head is None:
        head = head_by_key(df, key, EXAMPLE_SCAN_ROWS)
    values_by_column = _first_values(head, key, examples)
    sparse_cols = [
        name
        for name in features.columns
        if len(values_by_column.get(name, ())) < examples
    ]
    if sparse_cols:
        values_by_column |= _first_values(
            df.select(*columns([key, *sparse_cols])), key, examples
        )
    example_strings = array_literal(
        "; ".join(values_by_column.get(name, ())) for name in features.columns
    )
    return (column_counts(features) if counts is None else counts).select(
        "column_name",
        "data_type",
        "distinct_values",
        example_strings[F.col("position") - 1].alias("examples"),
    )


def approximate_profile(
    df: DataFrame, sketch_bits: int = 14, accuracy: int = 4000
) -> DataFrame:
    """Compute each column's value count and approximate distinct count and quartiles in one pass.

    The distinct count has a standard error of about ``2 ** (-sketch_bits / 2)``, and the
    quartiles have a relative rank error of at most ``1 / accuracy``.
    """

    def build_sketch(field: StructField) -> Column:
        is_numeric = roles.infer_role_from_type(field) == roles.NUMERIC
        value = finite_or_null(field.name) if is_numeric else quoted_col(field.name)
        value_hash = F.when(value.isNotNull(), F.xxhash64(quoted_col(field.name)))
        distinct_estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg(value_hash, sketch_bits)
        )
        quartiles = F.lit(None).cast("array<double>")
        if is_numeric:
            quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(value).alias("n"),
            F.least(distinct_estimate, F.count(value)).alias("distinct_estimate"),
            *[
                quartiles[i].alias(name)
                for i, name in enumerate(["q1", "median", "q3"])
            ],
        )

    sketches = limit_partitions(df).select(
        F.array(*map(build_sketch, df.schema)).alias("sketches")
    )
    return sketches.select(F.inline_outer("sketches"))
