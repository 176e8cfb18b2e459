"""Heuristics for distinguishing numeric identifier columns from measures.

Misclassifying a measure as a key would drop it from every analysis, so a column is classified by
name only when the name is unambiguous. Otherwise its values are inspected.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from firstlook.functions.columns import quoted_col
from firstlook.functions.numbers import finite_or_null
from firstlook.operators.reshape import melt

# Trailing name tokens that always indicate an identifier, and those that may also be a quantity.
ID_TOKENS = frozenset("code id key".split())
NUMBER_TOKENS = frozenset("no nr num number".split())
# Entities that commonly have a key or a number, and their usual abbreviations.
ENTITY_TOKENS = frozenset(
    """account area bar batch card case client country cust customer doc document email employee
    event flight house id invoice item line nation order part patient phone policy post postal
    product record region room row sequence serial session store supp supplier ticket transaction
    user vendor zip""".split()
)
MEASURE_TOKENS = frozenset("average avg count max mean median min sum total".split())
WORDS_ENDING_IN_KEY = frozenset(
    "donkey hockey jockey lackey monkey turkey whiskey".split()
)

# Thresholds for detecting serial IDs: minimum distinct count, minimum fraction of the value range
# covered, and maximum relative deviation from the variance of a uniform distribution.
MIN_SERIAL_VALUES = 50
MIN_SERIAL_DENSITY = 0.5
SERIAL_EVENNESS = 0.15

_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[^\W\d_][^\W\d_A-Z]*|\d+")


def is_identifier_name(name: str) -> bool | None:
    """Return whether a column name indicates a key or code, or ``None`` if it is ambiguous."""
    *leading_tokens, last_token = [
        "",
        "",
        *map(str.lower, _TOKEN_PATTERN.findall(name)),
    ]
    if last_token in ID_TOKENS:
        return "of" not in leading_tokens and "per" not in leading_tokens
    if last_token in WORDS_ENDING_IN_KEY or not MEASURE_TOKENS.isdisjoint(
        leading_tokens
    ):
        return False
    if last_token in NUMBER_TOKENS:
        return True if leading_tokens[-1] in ENTITY_TOKENS else None
    stems = {
        last_token.removesuffix(suffix) for suffix in ID_TOKENS | NUMBER_TOKENS
    } - {last_token}
    if stems & (ENTITY_TOKENS | MEASURE_TOKENS):
        return bool(stems & ENTITY_TOKENS)
    return None if last_token.endswith(("key", "number")) else False


def _check_identifier_values(
    df: DataFrame, cols: Sequence[str]
) -> dict[str, tuple[bool, bool]]:
    """Check whether each column's values are all integers and whether they resemble serial IDs."""
    if not cols:
        return {}
    # Keep a bigint copy, since large keys lose precision as doubles.
    value_structs = [
        F.struct(
            finite_or_null(name).alias("x"),
            quoted_col(name).try_cast("bigint").alias("whole"),
        )
        for name in cols
    ]
    values_df = (
        melt(df, value_structs).select("column_no", "value.*").dropna(subset="x")
    )
    distinct_count = F.approx_count_distinct("whole")
    span = F.max("whole").cast("decimal(20, 0)") - F.min("whole") + 1
    variance = F.var_pop(F.col("whole") % 2**52)
    uniformity_error = F.abs(F.try_divide(12 * variance, F.pow(span, 2) - 1) - 1)
    is_dense = distinct_count >= F.greatest(
        F.lit(MIN_SERIAL_VALUES), MIN_SERIAL_DENSITY * span
    )
    checks_df = values_df.groupBy("column_no").agg(
        F.every(F.col("x") == F.rint("x")),
        is_dense & (uniformity_error <= SERIAL_EVENNESS),
    )
    return {
        cols[i]: (is_integer, bool(is_serial))
        for i, is_integer, is_serial in checks_df.collect()
    }


def _is_integer_type(dtype: DataType) -> bool:
    return isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    )


def identifier_columns(df: DataFrame) -> dict[str, str]:
    """Map each numeric key or code column to how it was detected: by ``name`` or by ``values``.

    Databases export keys as decimals, and dataframes convert them to floats if any are missing,
    so no numeric type is excluded. A single fractional value does disqualify a column. Only
    columns that cannot be classified from the schema are scanned.
    """
    dtypes = {
        f.name: f.dataType for f in df.schema if isinstance(f.dataType, NumericType)
    }
    name_matches = {name: is_identifier_name(name) for name in dtypes}
    candidates = [
        name for name, is_match in name_matches.items() if is_match is not False
    ]
    ambiguous_cols = [
        name
        for name in candidates
        if not (name_matches[name] and _is_integer_type(dtypes[name]))
    ]
    value_checks = dict.fromkeys(candidates, (True, False)) | _check_identifier_values(
        df, ambiguous_cols
    )
    return {
        name: "name" if name_matches[name] else "values"
        for name, (is_integer, is_serial) in value_checks.items()
        if is_integer and (name_matches[name] or is_serial)
    }
