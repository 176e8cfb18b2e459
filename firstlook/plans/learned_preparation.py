"""Fit preprocessing on a table once, then apply it to prepare later batches for a model.

The fitted state is stored in two Parquet tables. ``figures`` has one row per column: the imputation
median, outlier fences, mean and standard deviation for a numeric column, or the fill value for a
categorical column. ``codes`` maps categories to integer labels.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, columns, require_columns
from firstlook.functions.numbers import clip, double, finite_or_null
from firstlook.lookups import LookupTable
from firstlook.operators.encoding import category_codes
from firstlook.operators.reshape import melt_measures, column_numbers_to_names
from firstlook.operators.roles import CATEGORICAL, NUMERIC
from firstlook.plans.ingest import ingest_csv
from firstlook.plans.publishing import publish
from firstlook.plans.table_preparation import run_cleaning_stages
from firstlook.scratch import create_literal_table, temp_workspace
from firstlook.session import run_concurrently
from firstlook.sources.sinks import write_parquet_table
from firstlook.sources.tables import read_keyed_table, read_parquet

_FILL_VALUES_SCHEMA = (
    "column_name string, position int, role string, median double, commonest string"
)


def fit_preparation(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    key: str | None = None,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Fit imputation and clipping as in ``prepare_table``, then scaling and label encoding.

    Returns the written ``figures`` table. The standard deviation is null for a numeric column with
    fewer than two distinct values.
    """
    with temp_workspace(spark) as work_dir:
        rejected_path = f"{output_dir}/rejected_in_learning"
        df, key = read_keyed_table(
            spark, source, key, work_dir, rejected_path=rejected_path
        )
        cleaned = run_cleaning_stages(df, key, measures, work_dir=work_dir)
        fill_values = cleaned.enrichment.fillers
        fill_rows = []
        for position, name in enumerate(
            name for name in df.columns if name in fill_values
        ):
            fill_value = fill_values[name]
            role_fields = (
                (NUMERIC, fill_value, None)
                if name in cleaned.numeric
                else (CATEGORICAL, None, fill_value)
            )
            fill_rows.append((name, position, *role_fields))
        categorical_cols = [name for name in fill_values if name not in cleaned.numeric]

        def build_stats() -> DataFrame:
            stddev = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
            scaling_stats = melt_measures(cleaned.clipped, cleaned.numeric).groupBy(
                "column_no"
            )
            scaling_stats = scaling_stats.agg(
                F.avg("value").alias("mean"), stddev.alias("deviation")
            )
            fences = cleaned.clip_bounds.select(
                "column_name", "lower_fence", "upper_fence"
            )
            return (
                create_literal_table(spark, fill_rows, _FILL_VALUES_SCHEMA)
                .join(fences, "column_name", "left")
                .join(
                    F.broadcast(
                        column_numbers_to_names(scaling_stats, cleaned.numeric)
                    ),
                    "column_name",
                    "left",
                )
            )

        build_codes = functools.partial(
            category_codes, cleaned.clipped, categorical_cols, key, work_dir
        )
        return publish(
            spark, output_dir, parquet={"figures": build_stats, "codes": build_codes}
        )["figures"]


def _load_fitted_stats(spark: SparkSession, learned_dir: str) -> list:
    rows = read_parquet(spark, f"{learned_dir}/figures").collect()
    return sorted(rows, key=lambda row: row.position)


def _count_true(conditions: Iterable[Column]) -> Column:
    indicators = (F.when(condition, 1).otherwise(0) for condition in conditions)
    return functools.reduce(operator.add, indicators, F.lit(0))


def apply_preparation(df: DataFrame, learned_dir: str) -> DataFrame:
    """Replace each fitted column with ``{name}_scaled`` or ``{name}_label``.

    Numeric columns are imputed, clipped and standardised. Categorical columns are imputed and
    label-encoded, with unseen categories encoded as null. ``missing_cells`` and ``clipped_cells``
    count the missing and clipped values per row. Each row's result depends only on that row and on
    the tables written by ``fit_preparation``.
    """
    spark = df.sparkSession
    fitted_stats = {
        stats.column_name: stats for stats in _load_fitted_stats(spark, learned_dir)
    }
    require_columns(df, fitted_stats)
    numeric_stats = {
        name: stats for name, stats in fitted_stats.items() if stats.role == NUMERIC
    }
    categorical_cols = [name for name in fitted_stats if name not in numeric_stats]
    passthrough_cols = columns(name for name in df.columns if name not in fitted_stats)
    codes = read_parquet(spark, f"{learned_dir}/codes")

    def build_code_lookup(index: int, name: str) -> LookupTable:
        column_codes = codes.filter(F.col("column_name") == name)
        column_codes = column_codes.selectExpr(
            "category AS _category", f"code AS _code_{index}", "n AS _n"
        )
        return LookupTable(column_codes, ["_category"], F.col("_n"))

    lookups = run_concurrently(
        spark,
        *[
            functools.partial(build_code_lookup, *args)
            for args in enumerate(categorical_cols)
        ],
    )
    row_hash = F.xxhash64(*columns(fitted_stats), *passthrough_cols)
    for name, lookup in zip(categorical_cols, lookups):
        imputed = F.coalesce(quoted_col(name), F.lit(fitted_stats[name].commonest))
        df = lookup.attach(df.withColumn("_category", imputed), row_hash).drop("_n")

    scaled_cols, outlier_flags = [], []
    for name, stats in numeric_stats.items():
        fences = double(stats.lower_fence), double(stats.upper_fence)
        clipped = clip(F.coalesce(finite_or_null(name), double(stats.median)), *fences)
        z_score = F.try_divide(clipped - double(stats.mean), double(stats.deviation))
        scaled_cols.append(z_score.alias(f"{name}_scaled"))
        outlier_flags.append(~finite_or_null(name).between(*fences))
    missing_flags = map(
        F.isnull, [*map(finite_or_null, numeric_stats), *columns(categorical_cols)]
    )
    return df.select(
        *passthrough_cols,
        *scaled_cols,
        *[
            F.col(f"_code_{index}").alias(f"{name}_label")
            for index, name in enumerate(categorical_cols)
        ],
        _count_true(missing_flags).alias("missing_cells"),
        _count_true(outlier_flags).alias("clipped_cells"),
    )


def prepare_delivery(
    spark: SparkSession, source: DataFrame | str, output_dir: str, learned_dir: str
) -> DataFrame:
    """Ingest CSV files, apply the fitted preprocessing and write the result to ``transformed``.

    The files must contain the fitted columns in the same order.
    """
    column_types = {
        stats.column_name: "double" if stats.role == NUMERIC else "string"
        for stats in _load_fitted_stats(spark, learned_dir)
    }
    records = ingest_csv(spark, source, output_dir, column_types)
    return write_parquet_table(
        apply_preparation(records, learned_dir), f"{output_dir}/transformed"
    )
