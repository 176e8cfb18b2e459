"""Collect metrics while writing a DataFrame, avoiding a separate scan."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation

Written = TypeVar("Written")

# Metrics arrive in a listener event, which a busy driver may drop. Recompute after this timeout.
PATIENCE_SECONDS = 120


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], Written], figures: Mapping[str, Column]
) -> tuple[Written, dict[str, Any]]:
    """Return the result of ``write(df)`` and the ``figures`` aggregates over the written rows.

    ``write`` must write every row without a shuffle. Spark counts metrics from a job's final stage
    once per partition regardless of task retries, but double-counts those from an earlier stage
    if it is recomputed after executor loss.
    """
    if not figures:
        return write(df), {}
    observation = Observation()
    metric_exprs = [metric.alias(f"_{i}") for i, metric in enumerate(figures.values())]
    write_result = write(df.observe(observation, *metric_exprs))
    observed: dict[str, Any] = {}
    fetch_thread = threading.Thread(
        target=lambda: observed.update(observation.get), daemon=True
    )
    fetch_thread.start()
    fetch_thread.join(PATIENCE_SECONDS)
    metric_values = dict(observed) or df.agg(*metric_exprs).first()
    return write_result, {
        name: metric_values[f"_{i}"] for i, name in enumerate(figures)
    }
