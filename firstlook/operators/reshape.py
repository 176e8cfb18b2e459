"""Wide-to-long reshaping, so that one grouped aggregation handles any number of columns.

Each long-format row has a ``column_no``, the zero-based index of the melted column. Grouping and
joining on it is twice as fast as on a name, so names are only added to final results.
"""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import (
    quoted_col,
    columns,
    array_literal,
    quote_identifier,
    make_unique_name,
)
from firstlook.functions.numbers import finite_or_null

# Names used by long-format tables and their statistics. Names starting with "_" are also reserved.
RESERVED_COLUMN_NAMES = frozenset(
    """bin bin_high bin_low column_name column_no density lower_fence maximum mean median minimum n
    outlier_pct outliers q1 q3 rows std upper_fence value whisker_high whisker_low""".split()
)


def alias_reserved_columns(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a ``(df, cols)`` operator to accept reserved column names in ``by`` or ``key``.

    Such columns are aliased inside the operator. Their names are restored in the result, with a
    numeric suffix if they collide with another column. Any statistics DataFrames passed in must
    start with their ``by`` columns.
    """
    signature = inspect.signature(operator)

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        bound_args = signature.bind(*args, **kwargs).arguments
        by = list(bound_args.get("by", ()))
        names = [*by, bound_args["key"]] if "key" in bound_args else by
        aliases = {
            name: make_unique_name(f"own {name}", bound_args["df"].columns)
            for name in names
            if name.casefold() in RESERVED_COLUMN_NAMES or name.startswith("_")
        }
        if not aliases:
            return operator(*args, **kwargs)
        bound_args["by"] = [aliases.get(name, name) for name in by]
        for parameter, value in bound_args.items():
            if parameter == "df":
                bound_args["df"] = value.withColumns(
                    {new: quoted_col(old) for old, new in aliases.items()}
                )
            elif parameter == "key":
                bound_args["key"] = aliases.get(value, value)
            elif isinstance(value, DataFrame):
                bound_args[parameter] = value.toDF(
                    *bound_args["by"], *value.columns[len(by) :]
                )
        result = operator(**bound_args)
        return result.withColumnsRenamed(
            {
                alias: make_unique_name(name, result.columns)
                for name, alias in aliases.items()
            }
        )

    return wrapper


def melt(df: DataFrame, exprs: Sequence[Column], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``exprs``, which must share a type, into ``(*keep, column_no, value)`` rows."""
    return df.select(
        *columns(keep), F.posexplode(F.array(*exprs)).alias("column_no", "value")
    )


def melt_columns(
    df: DataFrame, cols: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns like ``melt``, casting each to ``value_type``."""
    casts_sql = ", ".join(
        f"CAST({quote_identifier(name)} AS {value_type})" for name in cols
    )
    array_sql = f"CAST(array({casts_sql}) AS array<{value_type}>)"
    return df.selectExpr(
        *map(quote_identifier, keep), f"posexplode({array_sql}) AS (column_no, value)"
    )


def melt_measures(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns; ``value`` is null where the input is null, NaN or infinite."""
    return melt_columns(df, cols, "double", keep).withColumn(
        "value", finite_or_null("value")
    )


def column_numbers_to_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with the corresponding ``column_name`` from ``cols``."""
    named_df = df.withColumn("column_no", array_literal(cols)[F.col("column_no")])
    return named_df.withColumnRenamed("column_no", "column_name")


def column_names_to_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ``column_name`` with ``column_no``; the inverse of ``column_numbers_to_names``."""
    column_no = (
        F.array_position(array_literal(cols), F.col("column_name")).cast("int") - 1
    )
    return df.withColumn("column_name", column_no).withColumnRenamed(
        "column_name", "column_no"
    )


def join_group_stats(
    df: DataFrame, group_stats: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each group's statistics to its rows, using null-safe equality.

    Spark probes a broadcast table several times faster with one integer than with string or
    nullable keys, so the join key is a hash of the group columns, which are compared afterwards.
    """
    aliases = {name: f"_group_{i}" for i, name in enumerate(by)}
    conditions = [F.xxhash64(*columns(by)) == F.xxhash64(*aliases.values())]
    for left, right in zip(map(quote_identifier, by), aliases.values()):
        # Avoid "<=>", which Spark would turn back into a join key.
        conditions.append(
            F.expr(f"coalesce({left} = {right}, {left} IS NULL AND {right} IS NULL)")
        )
    return df.join(group_stats.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
