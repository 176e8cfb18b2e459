"""Exact quantiles without sorting the data or collecting a group in a single task.

Spark's ``percentile`` keeps all of a group's distinct values in one aggregation buffer. Here each
pass only counts values in narrow buckets, with map-side aggregation, and finds the buckets that
contain the target ranks. A rank is resolved if it is the first or last in its bucket, or if all the
bucket's values are equal. Otherwise the next pass splits just those buckets, resolving 17 more of a
double's 53 significant bits. Counts and quantised sensor readings take one or two passes, and
arbitrary data about four. Ties and skewed groups cost nothing extra, since they are reduced to
counts before the shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quote_identifier
from firstlook.operators.reshape import join_group_stats, melt_measures
from firstlook.scratch import materialize_lookup_table

# Significant bits of the initial buckets. Larger numbers get more, so every integer up to 16,384
# has its own bucket, while fractions, which need a second pass anyway, use few buckets.
CELL_BITS, LARGE_CELL_BITS = 11, 14
SPLIT_PARTS = 2**17


def bucket_values(
    values: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Aggregate each group's non-null ``value`` into disjoint buckets ``(_low, _high, _size)``.

    A bucket holds the values that round to the same significant bits. The value range need not be
    known in advance, and the number of buckets does not grow with the row count.
    """
    # Round using Veltkamp splitting. Clamping keeps the product from overflowing.
    coarse_factor, fine_factor = (
        f"{2 ** (53 - bits) + 1}D" for bits in (CELL_BITS, LARGE_CELL_BITS)
    )
    clamped = "least(greatest(value, -1e290), 1e290)"
    scaled = f"({clamped} * if(abs(value) < {2 ** (CELL_BITS - 1)}, {coarse_factor}, {fine_factor}))"
    rounded = f"{scaled} - ({scaled} - {clamped})"
    return _aggregate_buckets(values.filter("value IS NOT NULL"), by, rounded, weight)


def split_buckets(
    values: DataFrame,
    buckets: DataFrame,
    by: Sequence[str],
    parts: int = SPLIT_PARTS,
    weight: str | None = None,
) -> DataFrame:
    """Split a few ``buckets`` per group into narrower ones, which inherit any extra columns."""
    inherited_cols = [name for name in buckets.columns if name not in ("_low", "_high")]
    in_range_df = join_group_stats(values, buckets, by).filter(
        "value BETWEEN _low AND _high"
    )
    bucket_sql = f"floor(try_divide(value - _low, _high - _low) * {parts})"
    in_range_df = in_range_df.withColumn("_parent", F.col("_low"))
    return _aggregate_buckets(
        in_range_df, [*inherited_cols, "_parent"], bucket_sql, weight
    ).drop("_parent")


def _aggregate_buckets(
    values: DataFrame, by: Sequence[str], bucket_sql: str, weight: str | None
) -> DataFrame:
    size = F.sum(weight) if weight else F.count("*")
    # This hash is collision-free for a single 64-bit value. Rounded doubles have trailing zero
    # bits and would otherwise cluster in a few slots of Spark's aggregation hash table.
    buckets = values.groupBy(
        *map(quote_identifier, by), F.expr(f"xxhash64({bucket_sql}) AS _cell")
    ).agg(
        F.expr("min(value) AS _low"), F.expr("max(value) AS _high"), size.alias("_size")
    )
    return buckets.drop("_cell")


def quantile_table(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.0,
    weight: str | None = None,
) -> DataFrame:
    """Compute per-group quantiles of ``value``, a finite double or null as from ``melt_measures``.

    Returns ``(*by, n, *probabilities)`` for each group with a non-null value, materialized and
    ready to join back. Quantiles are interpolated linearly at rank ``(n - 1) * p``. A positive
    ``rank_error`` saves passes by tolerating a rank error of that fraction of ``n``.
    ``weight`` names a column of frequency weights: the number of occurrences each row represents.
    """
    if not all(0 <= probability <= 1 for probability in probabilities.values()):
        raise ValueError("probabilities must lie between 0 and 1")
    partition_sql = ", ".join(map(quote_identifier, by))
    # _first is the zero-based rank of a bucket's lowest value.
    buckets = bucket_values(values, by, weight).selectExpr(
        "*",
        f"{_count_below_sql(partition_sql)} AS _first",
        f"sum(_size) OVER (PARTITION BY {partition_sql}) AS n",
    )
    while True:
        rank_results = materialize_lookup_table(
            _resolve_ranks(buckets, by, probabilities, rank_error)
        )
        if rank_results.filter("size(_unsettled) > 0").isEmpty():
            return rank_results.drop("_cells", "_unsettled")
        buckets = _refine_buckets(values, rank_results, by, weight)


def _count_below_sql(partition_sql: str) -> str:
    window = f"PARTITION BY {partition_sql} ORDER BY _low ROWS UNBOUNDED PRECEDING"
    return f"sum(_size) OVER ({window}) - _size"


def _resolve_ranks(
    buckets: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each group's quantiles, target buckets (``_cells``) and ``_unsettled`` ranks."""
    group_cols = [quote_identifier(name) for name in by]
    ranks = [
        f"(n - 1) * {float(probability)!r}D" for probability in probabilities.values()
    ]
    has_target_rank = " OR ".join(
        f"{rank} > _first - 1 AND {rank} < _first + _size" for rank in ranks
    )
    # Each fractional rank lies between two integer ranks, whose values are null until resolved.
    integer_ranks = (
        f"flatten(transform(array({', '.join(ranks)}), r -> array(floor(r), ceil(r))))"
    )
    rank_values = f"""transform(_ranks, r -> array_max(transform(_cells, c -> CASE
        WHEN r < c._first OR r >= c._first + c._size THEN NULL
        WHEN r = c._first + c._size - 1 THEN c._high
        WHEN r = c._first OR c._low = c._high OR c._size <= {float(rank_error)!r}D * n THEN c._low
        END)))"""
    quantiles = [
        f"_values[{i}] + (_values[{i + 1}] - _values[{i}]) * ({rank} % 1) AS {quote_identifier(name)}"
        for i, rank, name in zip(itertools.count(0, 2), ranks, probabilities)
    ]
    return (
        buckets.filter(has_target_rank)
        .groupBy(*group_cols, "n")
        .agg(F.expr("collect_list(struct(_low, _high, _size, _first)) AS _cells"))
        .selectExpr("*", f"{integer_ranks} AS _ranks")
        .selectExpr("*", f"{rank_values} AS _values")
        .selectExpr(
            *group_cols,
            "n",
            *quantiles,
            "_cells",
            "filter(_ranks, (r, at) -> _values[at] IS NULL) AS _unsettled",
        )
    )


def _refine_buckets(
    values: DataFrame, rank_results: DataFrame, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Return the target buckets, splitting those that contain an unresolved rank."""
    group_cols = [quote_identifier(name) for name in by]
    target_buckets = rank_results.selectExpr(
        *group_cols, "n", "_unsettled", "inline(_cells)"
    )
    needs_split = F.expr("exists(_unsettled, r -> r >= _first AND r < _first + _size)")
    buckets_to_split = target_buckets.filter(needs_split).drop("_unsettled", "_size")
    refined_buckets = split_buckets(values, buckets_to_split, by, weight=weight)
    buckets = refined_buckets.unionByName(
        target_buckets.filter(~needs_split).drop("_unsettled")
    )
    first_rank = F.expr(
        f"_first + {_count_below_sql(', '.join([*group_cols, '_first']))}"
    )
    # Repartition by group so this window and the following aggregation share one shuffle.
    return buckets.repartition(*group_cols).withColumn("_first", first_rank)


def column_quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[float, ...]]:
    """Compute exact quantiles by column name in shared passes, omitting columns with no values."""
    if not cols:
        return {}
    named_probabilities = {
        f"quantile_{i}": probability for i, probability in enumerate(probabilities)
    }
    quantiles_df = quantile_table(
        melt_measures(df, cols), ["column_no"], named_probabilities
    )
    return {
        cols[row.column_no]: tuple(row[name] for name in named_probabilities)
        for row in quantiles_df.collect()
    }


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Return the median of each column that has a finite value."""
    return {
        name: median for name, (median,) in column_quantiles(df, cols, [0.5]).items()
    }
