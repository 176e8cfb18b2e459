"""Transform a raw table into a cleaned, enriched table ready for modelling.

Precomputed statistics parameterize two sets of row-level transforms, ``EnrichmentTransform`` and
``PostDedupTransform``. The deduplication between them shuffles only candidate duplicates. Change
metrics are collected during the statistics passes and observed on the writes, so the change log
needs no extra scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import columns, make_unique_name
from firstlook.functions.numbers import row_total
from firstlook.observing import write_with_metrics
from firstlook.operators import cleaning, features, roles
from firstlook.operators.distributions import column_summary
from firstlook.operators.features import DerivedColumnNames
from firstlook.operators.outliers import (
    SUMMARY_QUANTILES,
    outlier_counts_agg,
    iqr_bounds,
    winsorize,
)
from firstlook.operators.quantiles import column_quantiles
from firstlook.plans.publishing import publish
from firstlook.scratch import create_literal_table, materialize, temp_workspace
from firstlook.session import run_concurrently
from firstlook.sources.sinks import write_parquet_table
from firstlook.sources.tables import read_keyed_table

NUM_NOISY_COLUMNS = 2
CHANGES_SCHEMA = """column_name string, rows_before bigint, filled bigint, fill_number double,
    fill_text string, rows_after bigint, lower_fence double, upper_fence double, raised bigint,
    lowered bigint"""


@dataclass(frozen=True)
class FeatureLayout:
    """A table's feature columns and the names of the columns derived from them."""

    features: roles.Features
    names: DerivedColumnNames

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        measures: Sequence[str] | None,
        names: DerivedColumnNames,
    ) -> FeatureLayout:
        """Infer the layout, adding a numeric suffix to derived names that already exist.

        See ``infer_features`` for ``measures``.
        """
        return cls(
            roles.infer_features(df.drop(key), measures), names.apart_from(df.columns)
        )

    @property
    def has_total(self) -> bool:
        return len(self.features.measures) >= 2

    @property
    def numeric(self) -> list[str]:
        """The measure columns, plus the total column if there are at least two measures."""
        return self.features.measures + [self.names.total] * self.has_total

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Parse numeric strings and add the row total, if any, to get all ``numeric`` columns."""
        df = roles.parse_numeric_columns(df, self.features.parsed)
        total = row_total(self.features.measures)
        return df.withColumn(self.names.total, total) if self.has_total else df


class EnrichmentTransform:
    """Row-level transforms applied before deduplication, using full-table statistics.

    ``rows`` is the input row count and ``bounds`` holds the ``iqr_bounds`` of the numeric columns.
    ``modes`` and ``null_counts`` come from ``get_modes_and_null_counts`` on the text columns.
    ``fillers`` maps each column to its imputation value.
    """

    def __init__(
        self,
        layout: FeatureLayout,
        rows: int,
        bounds: DataFrame,
        modes: Mapping[str, str],
        null_counts: Mapping[str, int],
    ) -> None:
        self.layout = layout
        self.rows = rows
        self.bounds = bounds
        quartiles = {row.column_name: row for row in bounds.collect()}
        total_stats = quartiles.get(layout.names.total)
        self._band_edges = (
            [total_stats[stat] for stat in SUMMARY_QUANTILES] if total_stats else []
        )
        medians = {name: row.median for name, row in quartiles.items()}
        self.fillers = {
            name: medians.get(name) for name in layout.features.measures
        } | {
            name: modes.get(name, cleaning.UNKNOWN_CATEGORY)
            for name in layout.features.texts
        }
        self.filled_cells = {
            name: rows - row.n for name, row in quartiles.items()
        } | dict(null_counts)

    def enriched(self, df: DataFrame) -> DataFrame:
        """Add the row total, its quantile band and the dominant measure to raw rows."""
        layout = self.layout
        df = layout.with_numbers(df)
        if not layout.has_total:
            return df
        measures = layout.features.measures
        return features.derive_categories(df, measures, layout.names, self._band_edges)

    def filled(self, df: DataFrame) -> DataFrame:
        """Enrich raw rows, then impute missing values."""
        feature_cols = self.layout.features
        imputed_df = cleaning.impute_median(
            self.enriched(df), feature_cols.measures, self.fillers
        )
        return cleaning.impute_mode(imputed_df, feature_cols.texts, self.fillers)


@dataclass(frozen=True)
class CleaningResult:
    """An imputed, deduplicated table with its row count and the ``iqr_bounds`` for clipping."""

    enrichment: EnrichmentTransform
    rows: int
    deduplicated: DataFrame
    clip_bounds: DataFrame

    @property
    def numeric(self) -> list[str]:
        return self.enrichment.layout.numeric

    @property
    def clipped(self) -> DataFrame:
        return winsorize(self.deduplicated, self.numeric, self.clip_bounds)


class PreparationStages(NamedTuple):
    """The same rows after each post-deduplication step."""

    clipped: DataFrame
    noisy: DataFrame
    banded: DataFrame
    final: DataFrame

    def read_from(self, final_df: DataFrame) -> PreparationStages:
        """Rebuild each stage as a projection of materialized rows from the ``final`` stage."""
        cols_to_drop = (
            set(self.final.columns).difference(stage.columns) for stage in self
        )
        return PreparationStages(*(final_df.drop(*names) for names in cols_to_drop))


class PostDedupTransform:
    """Row-level transforms applied after deduplication, using statistics of the clipped rows.

    ``quartiles`` holds the ``SUMMARY_QUANTILES`` of the clipped first measure, used as its bin
    edges, followed by those of ``extra_quantile_cols``, which are computed in the same passes.
    """

    def __init__(
        self,
        cleaned: CleaningResult,
        key: str,
        extra_quantile_cols: Sequence[Column] = (),
    ) -> None:
        self.cleaned, self.key = cleaned, key
        clipped_df = cleaned.clipped
        exprs = [*columns(cleaned.numeric[:1]), *extra_quantile_cols]
        values_df = clipped_df.select(
            *[expr.alias(f"_{i}") for i, expr in enumerate(exprs)]
        )
        self._deviations, quantiles = run_concurrently(
            clipped_df.sparkSession,
            lambda: features.column_stddevs(
                clipped_df, cleaned.numeric[:NUM_NOISY_COLUMNS]
            ),
            lambda: column_quantiles(
                values_df, values_df.columns, list(SUMMARY_QUANTILES.values())
            ),
        )
        self.quartiles = [
            dict(zip(SUMMARY_QUANTILES, quantiles.get(name, ())))
            for name in values_df.columns
        ]

    def stages(self, df: DataFrame) -> PreparationStages:
        """Clip outliers and add derived columns, returning the result of each step.

        Adds noisy copies of the leading measures, the first measure's band and the profile.
        """
        numeric_cols = self.cleaned.numeric
        names = self.cleaned.enrichment.layout.names
        clipped_df = winsorize(df, numeric_cols, self.cleaned.clip_bounds)
        noise_cols = numeric_cols[:NUM_NOISY_COLUMNS]
        banded_df = noisy_df = features.add_noise(
            clipped_df, noise_cols, self.key, deviations=self._deviations
        )
        for first_col in numeric_cols[:1]:
            band_col = make_unique_name(f"{first_col}_band", noisy_df.columns)
            edges = self.quartiles[0].values()
            banded_df = features.with_quantile_bin(
                noisy_df, first_col, band_col, edges=list(edges)
            )
        final_df = features.combine_categories(
            banded_df, [names.band, names.dominant], names.profile
        )
        return PreparationStages(clipped_df, noisy_df, banded_df, final_df)

    def write(
        self, path: str, metrics: Mapping[str, Column] | None = None
    ) -> PreparationResult:
        """Write the final table, observing clipped-value counts and any extra ``metrics``."""
        cleaned = self.cleaned
        writer = partial(write_parquet_table, path=path)

        def transform_and_write(
            rows: DataFrame,
        ) -> tuple[PreparationStages, dict[str, Any]]:
            stages = self.stages(rows)
            final_df, metric_values = write_with_metrics(
                stages.final, writer, metrics or {}
            )
            return stages.read_from(final_df), metric_values

        clip_metrics = {
            "clipped": outlier_counts_agg(cleaned.numeric, cleaned.clip_bounds)
        }
        (stages, metric_values), clip_metrics = write_with_metrics(
            cleaned.deduplicated, transform_and_write, clip_metrics
        )
        return PreparationResult(
            cleaned, stages, clip_metrics["clipped"], metric_values
        )


@dataclass(frozen=True)
class PreparationResult:
    """A written table's stages, ``outlier_counts_agg`` result and extra metrics (``figures``)."""

    cleaned: CleaningResult
    stages: PreparationStages
    clipped_cells: list[tuple[int, int]]
    figures: dict[str, Any]

    def changes(self) -> DataFrame:
        """Return the change log (``CHANGES_SCHEMA``) for the measure, total and text columns.

        ``filled`` counts the values imputed with ``fill_number`` or ``fill_text``, out of
        ``rows_before``. ``raised`` and ``lowered`` count the values clipped to an IQR bound, out of
        the ``rows_after`` deduplicated rows. An all-null measure is neither imputed nor clipped.
        """
        cleaned = self.cleaned
        enrichment = self.cleaned.enrichment
        bounds = cleaned.clip_bounds.select(
            "column_name", "lower_fence", "upper_fence"
        ).collect()
        bounds = {name: pair for name, *pair in bounds}
        clip_counts = dict(zip(cleaned.numeric, self.clipped_cells))

        def build_log_row(name: str) -> tuple:
            fill_value = enrichment.fillers.get(name)
            return (
                name,
                enrichment.rows,
                enrichment.filled_cells.get(name, 0),
                *((fill_value, None) if name in clip_counts else (None, fill_value)),
                cleaned.rows,
                *bounds.get(name, (None, None)),
                *clip_counts.get(name, (0, 0)),
            )

        rows = map(build_log_row, [*cleaned.numeric, *enrichment.layout.features.texts])
        return create_literal_table(
            self.stages.final.sparkSession, rows, CHANGES_SCHEMA
        ).coalesce(1)


def deduplicate(
    df: DataFrame,
    key: str,
    enrichment: EnrichmentTransform,
    work_dir: str | None = None,
) -> CleaningResult:
    """Enrich, impute and deduplicate raw rows, keeping the first occurrence.

    Materializes the result, then computes its row count and IQR bounds.
    """
    deduplicated_df = cleaning.materialize_distinct_rows(
        enrichment.filled(df), key, work_dir
    )
    row_count, bounds = run_concurrently(
        df.sparkSession,
        deduplicated_df.count,
        lambda: iqr_bounds(deduplicated_df, enrichment.layout.numeric),
    )
    return CleaningResult(enrichment, row_count, deduplicated_df, bounds)


def run_cleaning_stages(
    df: DataFrame,
    key: str,
    measures: Sequence[str] | None = None,
    names: DerivedColumnNames = DerivedColumnNames(),
    work_dir: str | None = None,
) -> CleaningResult:
    """Enrich, impute, deduplicate and clip, in that order; see ``FeatureLayout.of`` for options."""
    layout = FeatureLayout.of(df, key, measures, names)
    row_count, bounds, text_stats = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: iqr_bounds(layout.with_numbers(df), layout.numeric),
        lambda: cleaning.get_modes_and_null_counts(df, layout.features.texts),
    )
    return deduplicate(
        df, key, EnrichmentTransform(layout, row_count, bounds, *text_stats), work_dir
    )


def prepare_table(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    key: str | None = None,
    measures: Sequence[str] | None = None,
    names: DerivedColumnNames = DerivedColumnNames(),
) -> DataFrame:
    """Clean and enrich a DataFrame or a CSV or Parquet path, and write it to ``prepared``.

    Also writes each column's inferred role to ``column_uses`` and the change log to ``changes``.
    """
    with temp_workspace(spark) as work_dir:
        rejected_path = f"{output_dir}/rejected"
        df, key = read_keyed_table(
            spark, source, key, work_dir, rejected_path=rejected_path
        )
        cleaned = run_cleaning_stages(df, key, measures, names, work_dir)
        prepared = PostDedupTransform(cleaned, key).write(f"{output_dir}/prepared")
    build_column_uses = partial(
        roles.feature_table, df.drop(key), cleaned.enrichment.layout.features
    )
    publish(
        spark,
        output_dir,
        csv={"column_uses": build_column_uses},
        parquet={"changes": prepared.changes},
    )
    return prepared.stages.final


def cleaning_effect(df: DataFrame, key: str) -> DataFrame:
    """Summarize the numeric columns at the raw, filled, deduplicated and clipped stages."""
    measures = roles.columns_by_role(df, roles.NUMERIC, [key])
    imputed_df = cleaning.impute(
        df, measures, roles.columns_by_role(df, roles.CATEGORICAL, [key])
    )
    deduplicated_df = materialize(
        cleaning.drop_duplicate_rows(imputed_df, key).select(*columns(measures))
    )
    stages = {
        "raw": df,
        "filled": imputed_df,
        "deduplicated": deduplicated_df,
        "clipped": winsorize(deduplicated_df, measures),
    }
    # Add one placeholder row per stage so that every stage appears, even for an empty table.
    combined_df = create_literal_table(
        df.sparkSession, [[name] for name in stages], "stage string"
    )
    for name, stage_df in stages.items():
        tagged_df = stage_df.select(F.lit(name).alias("stage"), *columns(measures))
        combined_df = combined_df.unionByName(tagged_df, allowMissingColumns=True)
    return column_summary(combined_df, measures, by=["stage"])
