"""Detect runs of missing, invalid, stuck and valid samples in recordings.

A position's classification depends only on nearby samples, so recordings are split into slightly
overlapping blocks and transitions are detected within each block. Only the first and last
transitions of each block are shuffled by recording, so no task sorts an entire recording,
regardless of its length or number of dropouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.numbers import finite_or_null
from firstlook.operators.signals import SAMPLE_RATE_HZ
from firstlook.scratch import materialize

# Minimum number of consecutive equal samples (one millisecond) to consider a sensor stuck.
MIN_STUCK_SAMPLES = 12
BLOCK_POSITIONS = 2**16

_BLOCK_KEYS = ("recording", "block")


def _block_index(position: Column) -> Column:
    return F.call_function("div", position, F.lit(BLOCK_POSITIONS))


def _boundary_samples(samples: DataFrame, overlap: int) -> DataFrame:
    """Return samples adjacent to a gap or at either end of a run of equal or invalid values."""
    idx, x = F.col("idx"), F.col("x")
    blocks = F.sequence(
        _block_index(F.greatest(idx - overlap, F.lit(0))), _block_index(idx + overlap)
    )
    block_samples = samples.filter(idx >= 0).select(
        "recording",
        idx,
        finite_or_null("amplitude").alias("x"),
        F.explode(blocks).alias("block"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(idx)

    def compare_to_neighbour(offset: int) -> Column:
        """Classify how a sample relates to the previous (-1) or next (1) sample."""
        neighbour_idx, neighbour_value = (
            F.lead(col, offset).over(block_window) for col in (idx, x)
        )
        return (
            F.when(neighbour_idx.isNull() | (F.abs(neighbour_idx - idx) > 1), "gap")
            .when(neighbour_value.eqNullSafe(x), "same")
            .when(neighbour_value != x, "other")
            .otherwise("validity")
        )

    compared = block_samples.withColumns(
        {"before": compare_to_neighbour(-1), "after": compare_to_neighbour(1)}
    )
    return compared.filter("before != after OR before IN ('gap', 'validity')")


def _changes(edges: DataFrame, min_stuck_samples: int) -> DataFrame:
    """Return ``(recording, block, start_idx, kind)`` for each position where ``kind`` changes."""
    idx = F.col("idx")
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("idx")
    prev_idx, next_idx = (F.lead(idx, offset).over(block_window) for offset in (-1, 1))
    starts_stuck_run = (F.col("after") == "same") & (
        next_idx - idx + 1 >= min_stuck_samples
    )
    ends_stuck_run = (F.col("before") == "same") & (
        idx - prev_idx + 1 >= min_stuck_samples
    )

    def classify_sample(is_stuck: Column) -> Column:
        return (
            F.when(F.isnull("x"), "invalid").when(is_stuck, "stuck").otherwise("sound")
        )

    def make_marker(position: Column, kind: Column) -> Column:
        return F.struct(position.alias("start_idx"), kind.alias("kind"))

    # All positions between two consecutive boundary samples have the same kind.
    interior_kind = F.when(F.col("after") == "gap", "absent").otherwise(
        classify_sample(starts_stuck_run)
    )
    has_interior = next_idx.isNull() | (next_idx > idx + 1)
    sample_marker = make_marker(idx, classify_sample(starts_stuck_run | ends_stuck_run))
    markers = F.array(
        sample_marker, F.when(has_interior, make_marker(idx + 1, interior_kind))
    )
    markers = edges.withColumn("marks", markers).select(
        *_BLOCK_KEYS, F.inline(F.array_compact("marks"))
    )
    prev_kind = F.lag("kind").over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("start_idx")
    )
    return (
        markers.withColumn("changes", ~prev_kind.eqNullSafe(F.col("kind")))
        .filter(F.col("changes") & (_block_index(F.col("start_idx")) == F.col("block")))
        .drop("changes")
    )


def find_sample_runs(
    samples: DataFrame,
    min_stuck_samples: int = MIN_STUCK_SAMPLES,
    fs: float = SAMPLE_RATE_HZ,
    work_dir: str | None = None,
) -> DataFrame:
    """Return ``(recording, start_idx, end_idx, kind, positions, duration_s)`` per maximal run.

    A recording's runs cover each position from 0 to its highest ``idx`` exactly once. A position is
    ``absent`` if it has no row, ``invalid`` if its amplitude is null, NaN or infinite, ``stuck`` if
    it is among at least ``min_stuck_samples`` consecutive equal values, and ``sound`` otherwise.
    Recordings are checked regardless of name, and negative positions are ignored.
    """
    if min_stuck_samples < 2:
        raise ValueError("a sensor cannot be stuck for fewer than two samples")
    start = F.col("start_idx")
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("start_idx")
    transitions = _changes(
        _boundary_samples(samples, min_stuck_samples + 1), min_stuck_samples
    ).select(
        "recording",
        start,
        "kind",
        F.lead(start).over(block_window).alias("next_start"),
        F.lag(start).over(block_window).isNull().alias("opens_block"),
    )
    transitions = materialize(transitions, work_dir)
    is_block_boundary = F.col("opens_block") | F.isnull("next_start")
    recording_window = Window.partitionBy("recording").orderBy(start)
    next_start = F.coalesce("next_start", F.lead(start).over(recording_window)).alias(
        "next_start"
    )
    current_run = F.struct(start, "kind", next_start)
    leading_gap = F.expr(
        "struct(0L AS start_idx, 'absent' AS kind, start_idx AS next_start)"
    )
    leading_gap = F.when(F.lag(start).over(recording_window).isNull(), leading_gap)
    boundary_runs = transitions.filter(is_block_boundary).withColumn(
        "both", F.array(leading_gap, current_run)
    )
    runs = transitions.filter(~is_block_boundary).drop("opens_block")
    runs = runs.union(boundary_runs.select("recording", F.inline("both")))
    # The gap after a recording's last sample is unbounded, so it is filtered out.
    run_length = F.col("next_start") - start
    return runs.filter(run_length > 0).select(
        "recording",
        start,
        (F.col("next_start") - 1).alias("end_idx"),
        "kind",
        run_length.alias("positions"),
        (run_length / fs).alias("duration_s"),
    )
