"""Data for all row-level charts, combined into one table that is written in a single scan.

Each input row produces one output row, so its key is stored once. Each chart has its own columns,
so rendering it can prune the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import (
    quoted_col,
    array_literal,
    quote_identifier,
    make_unique_name,
)
from firstlook.functions.numbers import (
    finite_or_null_array,
    nan_as_null,
    nan_as_null_sql,
)
from firstlook.operators.distributions import (
    MAX_GROUPS,
    MAX_PAIRS,
    feature_pairs,
    sorted_series,
)

_CHART_COLUMNS = ("entity", "entity_group", "missing", "scatter", "outlying")


def _outlier_points(cols: Sequence[str], bounds: DataFrame) -> Column:
    fences = {row.column_name: row for row in bounds.collect()}
    lower, upper = (
        array_literal(
            [fences[name][fence_col] if name in fences else None for name in cols],
            "double",
        )
        for fence_col in ("lower_fence", "upper_fence")
    )

    def outlier_or_null(value: Column, index: Column) -> Column:
        point = F.struct(
            array_literal(cols)[index].alias("column_name"), value.alias("value")
        )
        return F.when((value < lower[index]) | (value > upper[index]), point)

    return F.array_compact(F.transform(finite_or_null_array(cols), outlier_or_null))


def build_chart_rows(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    bounds: DataFrame,
    entity: str | None = None,
    entities: int = 0,
) -> DataFrame:
    """Build the ``ChartPoints`` table for the measures ``cols``, given their ``iqr_bounds``.

    ``entities`` is the distinct count of the ``entity`` column.
    """
    null_string = F.lit(None).cast("string")
    entity_expr = quoted_col(entity) if entity else null_string
    null_flags = (
        f"{nan_as_null_sql(f)} IS NULL AS {quote_identifier(f.name)}"
        for f in df.schema
        if f.name != key
    )
    scatter_cols = [
        nan_as_null(df.schema[name]).alias(name) for name in cols[: MAX_PAIRS + 1]
    ]
    chart_exprs = [
        entity_expr,
        entity_expr.cast("string") if entities <= MAX_GROUPS else null_string,
        F.expr(f"struct({', '.join(null_flags)})"),
        # Parquet cannot store a struct without fields.
        F.struct(*scatter_cols or [null_string.alias("none")]),
        _outlier_points(cols, bounds),
    ]
    key_expr = quoted_col(key).alias(make_unique_name(key, _CHART_COLUMNS))
    return df.select(
        key_expr, *[expr.alias(name) for name, expr in zip(_CHART_COLUMNS, chart_exprs)]
    )


@dataclass(frozen=True)
class ChartPoints:
    """Per-chart views of a ``(key, entity, entity_group, missing, scatter, outlying)`` table.

    ``missing`` holds a null flag per column. ``scatter`` holds the first few measures, each plotted
    against the next. ``outlying`` lists the row's values outside their IQR fences.
    ``entity_group`` holds the entity if its cardinality is low enough to colour by.
    """

    table: DataFrame

    @property
    def _key(self) -> str:
        return self.table.columns[0]

    @property
    def _plotted(self) -> list[str]:
        return self.table.schema["scatter"].dataType.names

    def missing_mask(self) -> DataFrame:
        """Return the same rows as ``profile.missing_mask``."""
        return self.table.select(quoted_col(self._key), "missing.*")

    def box_points(self) -> DataFrame:
        """Return the same rows as ``outliers.outlier_points``."""
        return self.table.select(quoted_col(self._key), F.inline("outlying"))

    def scatter_points(self) -> DataFrame:
        """Return the same rows as ``distributions.feature_pairs``."""
        group_col = make_unique_name("group", [self._key, *self._plotted])
        flattened = self.table.select(
            quoted_col(self._key), F.col("entity_group").alias(group_col), "scatter.*"
        )
        return feature_pairs(
            flattened, self._plotted, self._key, group_col, entities=MAX_GROUPS
        )

    def line_series(self, work_dir: str | None = None) -> DataFrame:
        """Return the third measure's ``sorted_series`` by the first; empty if fewer than three."""
        if len(self._plotted) < 3:
            return self.table.select(quoted_col(self._key)).limit(0)
        entity_col = make_unique_name("entity", [self._key, *self._plotted])
        flattened = self.table.select(
            quoted_col(self._key), F.col("entity").alias(entity_col), "scatter.*"
        )
        return sorted_series(
            flattened,
            self._plotted[0],
            self._plotted[2],
            self._key,
            entity_col,
            work_dir,
        )
