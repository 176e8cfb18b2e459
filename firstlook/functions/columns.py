"""Helpers for quoting data-derived column names and building array literals of any length."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier so dots, spaces and backticks are literal."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return a column reference, treating special characters in ``name`` literally."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return a quoted column reference for each name."""
    return [quoted_col(name) for name in names]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing from ``df``."""
    missing = sorted(set(names).difference(df.columns))
    if missing:
        raise ValueError(f"the table lacks the columns {missing}")


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal, passing it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so later filters cannot inline it."""
    return F.explode(F.array(value))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return ``name``, adding a numeric suffix if needed to avoid a case-insensitive collision."""
    casefolded_names = {existing.casefold() for existing in existing_names}
    candidate, suffix = name, 1
    while candidate.casefold() in casefolded_names:
        suffix += 1
        candidate = f"{name}_{suffix}"
    return candidate
