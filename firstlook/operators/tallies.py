"""Per-column value counts, computed in one scan and reused for all univariate statistics.

Exact distinct counts already require shuffling every distinct value. Once the counts are
materialized, null counts, modes, quantiles, histograms and box plots need no further scan of the
table, and are very cheap for low-cardinality columns regardless of row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import array_literal
from firstlook.functions.numbers import double, finite_or_null, nan_as_null_sql
from firstlook.operators.profile import join_column_metadata
from firstlook.scratch import materialize


class ValueCounts:
    """Materialized value counts for every column of a table. NaN is treated as null."""

    def __init__(self, df: DataFrame, work_dir: str | None = None) -> None:
        self._table = df
        # Use one value column (slot) per data type, so values are compared without a string cast.
        dtypes = dict.fromkeys(field.dataType for field in df.schema)
        self._slots = {dtype: f"_{index}" for index, dtype in enumerate(dtypes)}
        struct_fields = (
            ", ".join(
                f"{nan_as_null_sql(field) if dtype == field.dataType else 'NULL'} AS {slot}"
                for dtype, slot in self._slots.items()
            )
            for field in df.schema
        )
        structs_sql = ", ".join(f"struct({fields_sql})" for fields_sql in struct_fields)
        long_df = df.selectExpr(
            f"posexplode(array({structs_sql})) AS (column_no, cell)"
        )
        long_df = long_df.select("column_no", "cell.*")
        counts = long_df.groupBy(long_df.columns).agg(F.count("*").alias("weight"))
        self._counted = materialize(counts, work_dir)

    def _of(self, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
        """Return the counts and slot names for ``cols``, with ``column_no`` indexing ``cols``."""
        col_indices = {name: index for index, name in enumerate(cols)}
        index = array_literal(map(col_indices.get, self._table.columns), "int")[
            F.col("column_no")
        ]
        slots = {
            self._slots[f.dataType] for f in self._table.schema if f.name in col_indices
        }
        reindexed_df = self._counted.withColumn("column_no", index)
        return reindexed_df.dropna(subset="column_no"), sorted(slots)

    def column_counts(self) -> DataFrame:
        """Return the total, missing and distinct value counts for each column."""
        is_missing = F.expr(
            " AND ".join(f"{slot} IS NULL" for slot in self._slots.values())
        )
        stats = self._counted.groupBy("column_no").agg(
            F.sum("weight").alias("total_rows"),
            F.sum(F.when(is_missing, F.col("weight"))).alias("missing"),
            F.count_if(~is_missing).alias("distinct_values"),
        )
        return join_column_metadata(
            self._table, stats, ["total_rows", "missing", "distinct_values"]
        )

    def modes(self, cols: Sequence[str]) -> dict[str, str]:
        """Return the mode of each string column in ``cols``, as ``column_modes`` does."""
        if not cols:
            return {}
        counts, slots = self._of(cols)
        texts = counts.select(
            "column_no", "weight", F.coalesce(*slots).alias("text")
        ).dropna()
        modes = texts.groupBy("column_no").agg(
            F.min(F.struct(-F.col("weight"), "text"))["text"]
        )
        return {cols[index]: mode for index, mode in modes.collect()}

    def measures(self, cols: Sequence[str]) -> DataFrame:
        """Return one ``melt_measures`` row per distinct finite value, with its count ``weight``."""
        counts, slots = self._of(cols)
        value = F.coalesce(*map(finite_or_null, slots), double(None)).alias("value")
        return counts.select("column_no", value, "weight").dropna()
