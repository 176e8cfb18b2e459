"""Column expressions that map numbers and codes to categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_CATEGORY = "nan"


def as_category(value: Column) -> Column:
    """Cast a value to string, mapping null to ``MISSING_CATEGORY``."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_CATEGORY))


def map_codes(code: Column, mapping: Mapping, default: str | None = None) -> Column:
    """Map each code to its label, or to ``default`` if it is not in ``mapping``."""
    cases = [F.when(code == key, label) for key, label in mapping.items()]
    return F.coalesce(*cases, F.lit(default))


def bin_by_edges(
    value: Column,
    edges: Sequence[float],
    labels: Sequence,
    include_lowest: bool = False,
) -> Column:
    """Return the label of a value's right-closed bin, or null outside the ascending ``edges``."""
    cases = [
        F.when((value > low) & (value <= high), label)
        for (low, high), label in zip(pairwise(edges), labels, strict=True)
    ]
    if include_lowest:
        cases.append(F.when(value == edges[0], labels[0]))
    return F.coalesce(*cases)
