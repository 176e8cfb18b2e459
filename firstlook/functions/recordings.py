"""Expressions that parse labels from bearing recording names, such as ``IR012_run7_2``."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDING_SUFFIX = ".mat"

# Maps name prefix to fault class: healthy, inner race, outer race, ball.
FAULT_CLASSES = {"No": "Normal", "IR": "IR", "OR": "OR", "B0": "B"}
HEALTHY_CLASS = "Normal"


def has_fault_prefix(name: Column) -> Column:
    """Return whether the name has a fault class prefix; supports Parquet predicate pushdown."""
    return functools.reduce(
        operator.or_, [name.startswith(prefix) for prefix in FAULT_CLASSES]
    )


def fault_class(name: Column) -> Column:
    """Return the fault class for the name's case-sensitive prefix, or null if none matches."""
    return F.coalesce(
        *[
            F.when(name.startswith(prefix), label)
            for prefix, label in FAULT_CLASSES.items()
        ]
    )


def parse_load_hp(recording: Column) -> Column:
    """Parse the motor load in horsepower from the name's suffix; null if it is not an integer."""
    suffix = F.substring_index(recording, "_", -1)
    return F.when(suffix.rlike(r"\A[+-]?[0-9]{1,9}\z"), suffix.try_cast("int"))
