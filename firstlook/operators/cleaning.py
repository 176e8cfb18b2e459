"""Missing-value imputation and row deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from firstlook.functions.columns import quoted_col, columns, make_unique_name
from firstlook.functions.numbers import double, is_floating, finite_or_null, nan_as_null
from firstlook.lookups import LookupTable
from firstlook.operators.categories import category_counts
from firstlook.operators.quantiles import column_medians
from firstlook.scratch import materialize
from firstlook.session import run_concurrently

UNKNOWN_CATEGORY = "unknown"
# Size in bits of the broadcast bitmap that flags duplicate hashes, independent of table size.
REPEAT_BITS = 2**25
# Target number of hashes or rows per aggregation task, so task size stays bounded as tables grow.
ROWS_PER_TASK = 400_000


def get_modes_and_null_counts(
    df: DataFrame, cols: Sequence[str]
) -> tuple[dict[str, str], dict[str, int]]:
    """Compute the ``column_modes`` and null counts of string columns in a single scan."""
    non_null_count = F.col("n") - F.col("nulls")
    mode = F.min(F.when(non_null_count > 0, F.struct(-non_null_count, "category")))[
        "category"
    ]
    stats = (
        category_counts(df, cols)
        .groupBy("column_name")
        .agg(mode, F.sum("nulls"))
        .collect()
    )
    null_counts = dict.fromkeys(cols, 0) | {name: nulls for name, _, nulls in stats}
    return {name: value for name, value, _ in stats if value is not None}, null_counts


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column that has one, choosing the smallest value on ties."""
    return get_modes_and_null_counts(df, cols)[0]


def impute_median(
    df: DataFrame, cols: Sequence[str], medians: Mapping[str, float] | None = None
) -> DataFrame:
    """Replace null, NaN and infinite values with the column's median, if it has one."""
    if medians is None:
        medians = column_medians(df, cols)
    return df.withColumns(
        {
            name: F.coalesce(finite_or_null(name), double(medians.get(name)))
            for name in cols
        }
    )


def impute_mode(
    df: DataFrame,
    cols: Sequence[str],
    modes: Mapping[str, str] | None = None,
    default: str = UNKNOWN_CATEGORY,
) -> DataFrame:
    """Replace null strings with the column's mode, or ``default`` if it has none."""
    if modes is None:
        modes = column_modes(df, cols)
    return df.withColumns(
        {
            name: F.coalesce(quoted_col(name), F.lit(modes.get(name, default)))
            for name in cols
        }
    )


def impute(
    df: DataFrame, measures: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Impute ``measures`` with their medians and ``categorical_cols`` with their modes."""
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: column_medians(df, measures),
        lambda: column_modes(df, categorical_cols),
    )
    return impute_mode(impute_median(df, measures, medians), categorical_cols, modes)


def _non_key_columns(df: DataFrame, key: str) -> list[Column]:
    return [
        nan_as_null(field).alias(field.name) for field in df.schema if field.name != key
    ]


def drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the row with the lowest key.

    Comparison is null-safe, and NaN is treated as null. Partial aggregation combines duplicates
    before the shuffle, so heavily duplicated rows do not cause skew.
    """
    # Grouping normalizes -0.0 to 0.0, so take floating-point values from the retained row.
    original_floats = {
        field.name: F.min_by(nan_as_null(field), quoted_col(key))
        for field in df.schema
        if is_floating(field) and field.name != key
    }
    deduplicated = df.groupBy(*_non_key_columns(df, key)).agg(
        F.min(quoted_col(key)).alias(key),
        F.struct(*[value.alias(name) for name, value in original_floats.items()]).alias(
            "_own"
        ),
    )
    restored = deduplicated.withColumns(
        {name: F.col("_own")[name] for name in original_floats}
    )
    return restored.select(*columns(df.columns))


def _row_hash(df: DataFrame, key: str) -> Column:
    """Hash non-key columns, except nested or collated ones, where equal values can hash unequal."""
    hashable_cols = [
        nan_as_null(field)
        for field in df.schema
        if field.name != key
        and isinstance(field.dataType, AtomicType)
        and (
            not isinstance(field.dataType, StringType) or field.dataType == StringType()
        )
    ]
    return F.xxhash64(F.lit(0), *hashable_cols)


def _sum_hash_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``n`` by ``hash`` within each batch, so frequent hashes do not skew the shuffle."""
    for batch in batches:
        hashes, inverse_indices = np.unique(
            batch["hash"].to_numpy(), return_inverse=True
        )
        counts = np.bincount(inverse_indices, batch["n"].to_numpy()).astype(np.int64)
        yield pa.record_batch({"hash": hashes, "n": counts})


def _dealt(df: DataFrame, by: str, rows: int) -> DataFrame:
    """Repartition on ``by`` to bound aggregation task size, given at most ``rows`` input rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(rows / ROWS_PER_TASK), parallelism), quoted_col(by)
    )


def _build_duplicate_bitmap(rows: DataFrame, key: str, row_hash: Column) -> DataFrame:
    """Build sparse bitmaps of duplicate (``bits``) and hot (``crowds``) hashes, by ``word``."""
    # Count null-key rows twice so they never bypass deduplication.
    weight = F.when(quoted_col(key).isNull(), 2).otherwise(1)
    hashes = rows.select(row_hash.alias("hash"), weight.alias("n"))
    # A groupBy before the shuffle would hold every distinct hash a task reads in memory.
    hashes = _dealt(
        hashes.mapInArrow(_sum_hash_counts, "hash long, n long"), "hash", rows.count()
    )
    duplicate_hashes = hashes.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1")
    bit_mask = F.expr("shiftleft(1L, int(bit % 64))")
    hot_mask = F.when(F.col("n") > ROWS_PER_TASK, bit_mask).otherwise(0)
    return (
        duplicate_hashes.select(F.pmod("hash", REPEAT_BITS).alias("bit"), "n")
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"), F.bit_or(hot_mask).alias("crowds"))
    )


def materialize_distinct_rows(
    df: DataFrame, key: str, work_dir: str | None = None
) -> DataFrame:
    """Materialize the result of ``drop_duplicate_rows``, shuffling only candidate duplicates.

    ``df`` is read once. Rows with a unique hash skip the shuffle. The rest, along with bitmap false
    positives, are compared by value in tasks of about ``ROWS_PER_TASK`` rows. Hot hashes with more
    rows than that are partially aggregated before the shuffle.
    """
    row_hash = _row_hash(df, key)
    bit_col = make_unique_name("bit", df.columns)
    rows = df.select(quoted_col(key), *_non_key_columns(df, key)).select(
        *columns(df.columns)
    )
    rows = materialize(
        rows.withColumn(bit_col, F.pmod(row_hash, REPEAT_BITS).cast("int")), work_dir
    )
    bitmap = F.broadcast(
        materialize(_build_duplicate_bitmap(rows, key, row_hash), work_dir)
    )
    if bitmap.isEmpty():
        return rows.drop(bit_col)

    def join_bitmap(bits: Column, how: str) -> DataFrame:
        word_matches = F.shiftright(rows[bit_col], 6) == bitmap["word"]
        return rows.join(
            bitmap, word_matches & (F.getbit(bits, rows[bit_col] % 64) == 1), how
        )

    candidates = join_bitmap(bitmap["bits"].bitwiseXOR(bitmap["crowds"]), "semi")
    deduplicated = drop_duplicate_rows(
        _dealt(candidates, bit_col, candidates.count()), key
    )
    if not bitmap.filter("crowds != 0").isEmpty():
        deduplicated = deduplicated.union(
            drop_duplicate_rows(join_bitmap(bitmap["crowds"], "semi"), key)
        )
    return (
        join_bitmap(bitmap["bits"], "anti")
        .drop(bit_col)
        .union(materialize(deduplicated.drop(bit_col), work_dir))
    )


def with_first_duplicate_key(
    df: DataFrame, key: str, cols: Sequence[str], work_dir: str | None = None
) -> DataFrame:
    """Add ``first_{key}``: the lowest key among rows with the same values in ``cols``.

    Comparison is null-safe. Only digests are grouped, so full rows are not shuffled unless there
    are very many.
    """
    # Adding zero normalizes -0.0 to 0.0.
    values = (
        quoted_col(name) + 0.0 if is_floating(df.schema[name]) else quoted_col(name)
        for name in cols
    )
    digest = F.unhex(
        F.sha2(F.to_json(F.array(*[value.cast("string") for value in values])), 256)
    )
    rows = df.select(
        digest.alias("digest"), quoted_col(key).alias("key"), F.struct("*").alias("row")
    )
    groups = rows.groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    )
    duplicate_lookup = LookupTable(
        groups.filter("copies > 1"), ["digest"], F.col("copies"), work_dir
    )
    first_key = F.coalesce("first", "key").alias(
        make_unique_name(f"first_{key}", df.columns)
    )
    return duplicate_lookup.attach(rows, F.col("key")).select("row.*", first_key)


def duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the duplicate count and the table's shape after deduplication."""
    group_counts = df.groupBy(*_non_key_columns(df, key)).agg(
        F.count("*").alias("_copies")
    )
    total = F.coalesce(F.sum("_copies"), F.lit(0))
    return group_counts.select(
        total.alias("total_rows"),
        (total - F.count("*")).alias("duplicate_rows"),
        F.count("*").alias("rows_after"),
        F.lit(len(df.columns) - 1).alias("total_columns"),
    )
