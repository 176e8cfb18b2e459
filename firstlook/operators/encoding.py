"""Label encoding and one-hot encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook import scratch
from firstlook.functions.categories import as_category
from firstlook.functions.columns import (
    quoted_col,
    columns,
    array_literal,
    make_unique_name,
)
from firstlook.operators.categories import collect_low_cardinality_levels
from firstlook.operators.ranking import with_global_row_number
from firstlook.operators.reshape import (
    join_group_stats,
    melt_columns,
    column_numbers_to_names,
)

MAX_INDICATORS = 15
# A hot category covers at least 1 / HOT_CATEGORIES of the rows, so at most this many are hot.
HOT_CATEGORIES = 10_000
# Estimated size in bytes of a broadcast hash table entry, excluding the category string.
_ENTRY_OVERHEAD_BYTES = 48


class Indicator(NamedTuple):
    """A one-hot indicator column's name, and the source column and category it encodes."""

    name: str
    source: str
    category: str


def category_codes(
    df: DataFrame, cols: Sequence[str], key: str, work_dir: str | None = None
) -> DataFrame:
    """Materialize ``(column_name, category, code, n)``, with 0-based codes in first-seen order."""
    first_seen_df = (
        melt_columns(
            df.withColumn("_key", quoted_col(key)), cols, "string", keep=["_key"]
        )
        .groupBy("column_no", as_category(F.col("value")).alias("category"))
        .agg(F.min("_key").alias("first_key"), F.count("*").alias("n"))
    )
    ranked_df = with_global_row_number(
        first_seen_df, columns(["column_no", "first_key"]), work_dir=work_dir
    )
    offsets = dict(ranked_df.groupBy("column_no").agg(F.min("position")).collect())
    offset = array_literal(map(offsets.get, range(len(cols))), "bigint")[
        F.col("column_no")
    ]
    code = (F.col("position") - offset).alias("code")
    return column_numbers_to_names(
        ranked_df.select("column_no", "category", code, "n"), cols
    )


def label_encode(
    df: DataFrame, cols: Sequence[str], key: str, work_dir: str | None = None
) -> DataFrame:
    """Add ``{column}_label``, a 0-based category code assigned in order of first appearance.

    Null is treated as a category. High-cardinality columns are supported: a dictionary is
    broadcast only if it fits the size limit. Conflicting column names get a numeric suffix.
    """
    dictionaries_df = category_codes(df, cols, key, work_dir)
    stats_df = dictionaries_df.groupBy("column_name").agg(
        F.sum("n"), F.sum(F.octet_length("category") + _ENTRY_OVERHEAD_BYTES)
    )
    stats_by_column = {name: stats for name, *stats in stats_df.collect()}

    for name in cols:
        row_count, size_bytes = stats_by_column.get(name, (0, 0))
        codes = dictionaries_df.filter(F.col("column_name") == name).selectExpr(
            "category AS _category", "code AS _code", "n"
        )
        df = df.withColumn("_category", as_category(quoted_col(name)))
        if size_bytes <= scratch.BROADCAST_BYTES:
            df = join_group_stats(
                df, F.broadcast(codes.drop("n")), ["_category"], "left"
            )
        else:
            df = _join_large_dictionary(df, codes, key, row_count)
        label_col = make_unique_name(f"{name}_label", df.columns)
        df = df.withColumnRenamed("_code", label_col).drop("_category")
    return df


def _join_large_dictionary(
    df: DataFrame, codes: DataFrame, key: str, rows: int
) -> DataFrame:
    """Look up hot categories with a broadcast join and the rest with a sort-merge join.

    To avoid skew, rows matched by the broadcast join use their unique row key as the shuffle
    join key. Any accidental matches on that key are ignored.
    """
    hot_codes_df = codes.filter(F.col("n") * HOT_CATEGORIES >= rows).selectExpr(
        "_category", "_code AS _hot"
    )
    all_codes_df = codes.selectExpr("_category AS _entry", "_code").hint("merge")
    shuffle_key = F.when(F.isnull("_hot"), F.col("_category")).otherwise(
        quoted_col(key).cast("string")
    )
    return (
        join_group_stats(df, F.broadcast(hot_codes_df), ["_category"], "left")
        .join(all_codes_df, shuffle_key == F.col("_entry"), "left")
        .withColumn("_code", F.coalesce("_hot", "_code"))
        .drop("_hot", "_entry")
    )


def plan_indicators(
    df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> list[Indicator]:
    """Define one ``{column}_{category}`` indicator per level, in table order.

    Column names are case-insensitive in Spark and Parquet, so conflicts get a numeric suffix.
    """
    indicators, used_names = [], list(df.columns)
    for source in df.columns:
        for category in levels.get(source, ()):
            used_names.append(make_unique_name(f"{source}_{category}", used_names))
            indicators.append(Indicator(used_names[-1], source, category))
    return indicators


def one_hot_encode_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the unencoded columns, then one indicator per level. Nulls encode as all false."""
    return df.select(
        *columns(name for name in df.columns if name not in levels),
        *[
            quoted_col(source).cast("string").eqNullSafe(category).alias(name)
            for name, source, category in plan_indicators(df, levels)
        ],
    )


def one_hot(
    df: DataFrame, cols: Sequence[str], max_unique: int = MAX_INDICATORS
) -> DataFrame:
    """One-hot encode each of ``cols`` that has at most ``max_unique`` categories."""
    return one_hot_encode_levels(
        df, collect_low_cardinality_levels(df, cols, max_unique)
    )


def melt_indicators(
    wide: DataFrame, indicators: Sequence[Indicator], key: str
) -> DataFrame:
    """Unpivot indicator columns into ``(key, column_name, category, is_set)`` rows."""
    flags = F.array(*columns(indicator.name for indicator in indicators)).cast(
        "array<boolean>"
    )
    index = F.col("_place")
    return wide.select(
        quoted_col(key), F.posexplode(flags).alias("_place", "is_set")
    ).select(
        quoted_col(key),
        array_literal(indicator.source for indicator in indicators)[index].alias(
            "column_name"
        ),
        array_literal(indicator.category for indicator in indicators)[index].alias(
            "category"
        ),
        "is_set",
    )
