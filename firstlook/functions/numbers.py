"""Column expressions for missing values, number parsing and row-wise arithmetic."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from firstlook.functions.columns import array_literal, quote_identifier

# Spark's cast also accepts "57d", "NaN" and hexadecimal, so validate strings with a regex first.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"

_TERMS_PER_SUM = 32


def double(value: float | None) -> Column:
    """Return a literal that is typed as double even when it is null."""
    return F.lit(value).cast("double")


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def _finite_sql(name: str, otherwise: str = "NULL") -> str:
    cast_sql = f"double({quote_identifier(name)})"
    return f"if(abs({cast_sql}) < double('inf'), {cast_sql}, {otherwise})"


def finite_or_null(name: str) -> Column:
    """Cast the named column to double, replacing NaN and infinities with null."""
    return F.expr(_finite_sql(name))


def finite_or_null_array(cols: Sequence[str]) -> Column:
    """Return an array with ``finite_or_null`` applied to each of ``cols``."""
    return F.expr(f"CAST(array({', '.join(map(_finite_sql, cols))}) AS array<double>)")


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type, and so can hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_as_null_sql(field: StructField) -> str:
    """Return ``nan_as_null`` as SQL, which is far cheaper to pass to Spark for wide tables."""
    quoted_name = quote_identifier(field.name)
    return (
        f"if(isnan({quoted_name}), NULL, {quoted_name})"
        if is_floating(field)
        else quoted_name
    )


def nan_as_null(field: StructField) -> Column:
    """Replace NaN with null; columns that are not floating-point are returned unchanged."""
    return F.expr(nan_as_null_sql(field))


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, ignoring surrounding spaces; return null if invalid."""
    parsed = text.try_cast("double")
    # A failed cast throws internally, which is slow, so only cast strings that match the pattern.
    return F.when(text.rlike(DECIMAL_PATTERN), F.when(is_finite(parsed), parsed))


def parse_integer(text: Column) -> Column:
    """Parse an ASCII integer as bigint; return null if it is invalid or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``. Unlike ``least``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def row_total(cols: Sequence[str]) -> Column:
    """Return the row-wise sum of the finite values in ``cols``, or 0 if there are none."""
    terms = [_finite_sql(name, otherwise="0D") for name in cols] or ["0D"]
    # Sum in groups to keep the expression tree shallow for tables with hundreds of columns.
    while len(terms) > 1:
        starts = range(0, len(terms), _TERMS_PER_SUM)
        terms = [
            f"({' + '.join(terms[start : start + _TERMS_PER_SUM])})" for start in starts
        ]
    return F.expr(terms[0])


def row_argmax(cols: Sequence[str]) -> Column:
    """Return the name of the leftmost column with the row's largest finite value, else null."""
    values = finite_or_null_array(cols)
    max_position = F.array_position(values, F.array_max(values)).cast("int")
    return F.get(array_literal(cols), max_position - 1)
