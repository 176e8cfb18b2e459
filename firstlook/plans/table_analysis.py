"""Exploratory analysis of a table with any schema: profile, clean, filter, encode and report.

Three passes read all input columns: one computes value counts, one writes the chart points, and one
deduplicates. Per-column statistics come from the value counts. Row and outlier counts are collected
as observed metrics on existing writes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import (
    quoted_col,
    columns,
    array_literal,
    make_unique_name,
)
from firstlook.functions.numbers import finite_or_null, row_total
from firstlook.observing import write_with_metrics
from firstlook.operators import (
    categories,
    distributions,
    encoding,
    filters,
    outliers,
    profile,
)
from firstlook.operators.chart_points import ChartPoints, build_chart_rows
from firstlook.operators.correlation import correlation_matrix
from firstlook.operators.features import DerivedColumnNames
from firstlook.operators.ranking import head_by_key, preview, preview_from_head
from firstlook.operators.roles import CATEGORICAL, columns_by_role, feature_table
from firstlook.operators.tallies import ValueCounts
from firstlook.plans.publishing import ResultBuilders, publish
from firstlook.plans.table_preparation import (
    CleaningResult,
    EnrichmentTransform,
    PostDedupTransform,
    FeatureLayout,
    PreparationResult,
    PreparationStages,
    deduplicate,
)
from firstlook.scratch import create_literal_table, materialize, temp_workspace
from firstlook.session import run_concurrently
from firstlook.sources.sinks import (
    write_csv_table,
    write_json_report,
    write_parquet_table,
)
from firstlook.sources.tables import read_keyed_table

BINS, OVERVIEW_BINS = 30, 25

SUMMARY_SCHEMA = """rows_before bigint, columns_before int, missing_cells bigint,
    entity_column string, duplicates_removed bigint, rows_after bigint, numeric_features int,
    categorical_features int, high_total_rows bigint, first_median_rows bigint,
    both_medians_rows bigint"""
THRESHOLDS_SCHEMA = (
    "filter string, column_name string, threshold double, selected_rows bigint"
)
FILTERS = ("filter_high_total", "filter_first_median", "filter_both_medians")
_RANGES_SCHEMA = "column_name string, minimum double, maximum double"


@dataclass(frozen=True)
class _ProfiledInput:
    """The input ``table``, its first rows (``head``), and statistics from its value counts.

    ``figures`` maps each column to its missing and distinct counts. ``as_numbers`` does the same
    for the numeric columns after parsing, and ``measures`` holds their value counts.
    """

    table: DataFrame
    key: str
    head: DataFrame
    figures: dict[str, tuple[int, int]]
    as_numbers: dict[str, tuple[int, int]]
    measures: DataFrame
    enrichment: EnrichmentTransform

    @property
    def rows(self) -> int:
        return self.enrichment.rows

    @property
    def counts(self) -> DataFrame:
        return profile.build_column_counts(
            self.table.drop(self.key), self.rows, self.figures
        )


def analyse_table(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    key: str | None = None,
    measures: list[str] | None = None,
    names: DerivedColumnNames = DerivedColumnNames(),
) -> DataFrame:
    """Analyse a DataFrame, or a CSV or Parquet path, and return the written one-row summary.

    ``key`` is a unique column that defines the row order; see ``read_keyed_table`` for its default
    and ``infer_features`` for the default ``measures``. Reports and filtered rows are written as
    CSV, other row-level data as Parquet; use ``ChartPoints`` to read the ``chart_points`` table.
    The JSON ``report`` is written last.
    """
    with temp_workspace(spark) as work_dir:
        rejected_path = f"{output_dir}/rejected"
        df, key = read_keyed_table(
            spark, source, key, work_dir, rejected_path=rejected_path
        )
        layout = FeatureLayout.of(df, key, measures, names)
        profiled = _profile_input(df, key, layout, work_dir)
        entity_col = profile.detect_entity_column(df.drop(key), counts=profiled.counts)
        prepared, *_ = run_concurrently(
            spark,
            lambda: _write_prepared_reports(profiled, output_dir, work_dir),
            lambda: _write_row_reports(profiled, entity_col, output_dir, work_dir),
            lambda: _write_column_reports(profiled, output_dir),
        )

    categorical_cols = columns_by_role(prepared.stages.banded, CATEGORICAL, [key])
    summary_row = (
        profiled.rows,
        len(profiled.figures),
        sum(missing for missing, _ in profiled.figures.values()),
        entity_col,
        profiled.rows - prepared.cleaned.rows,
        prepared.cleaned.rows,
        len(layout.numeric),
        len(categorical_cols),
        *[prepared.figures[name] for name in FILTERS],
    )
    summary = create_literal_table(spark, [summary_row], SUMMARY_SCHEMA)
    written_summary = write_csv_table(summary, f"{output_dir}/summary")
    report = _build_report(summary, prepared.stages, layout, categorical_cols)
    write_json_report(report, f"{output_dir}/report")
    return written_summary


def _profile_input(
    df: DataFrame, key: str, layout: FeatureLayout, work_dir: str
) -> _ProfiledInput:
    """Compute value counts in one scan, profiling numeric string columns both raw and parsed."""
    spark = df.sparkSession
    reserved_names = [*df.columns, *layout.numeric]
    raw_aliases = {
        name: make_unique_name(f"{name} as text", reserved_names)
        for name in layout.features.parsed
    }
    with_raw_df = df.withColumns(
        {alias: quoted_col(name) for name, alias in raw_aliases.items()}
    )
    value_counts, head = run_concurrently(
        spark,
        lambda: ValueCounts(layout.with_numbers(with_raw_df).drop(key), work_dir),
        lambda: materialize(head_by_key(df, key, profile.EXAMPLE_SCAN_ROWS), work_dir),
    )
    numeric_counts = value_counts.measures(layout.numeric)
    bounds, modes, column_counts = run_concurrently(
        spark,
        lambda: outliers.iqr_bounds_from_counts(numeric_counts, layout.numeric),
        lambda: value_counts.modes(layout.features.texts),
        lambda: value_counts.column_counts().collect(),
    )
    column_stats = {
        row.column_name: (row.missing, row.distinct_values) for row in column_counts
    }
    missing_counts = {name: column_stats[name][0] for name in layout.features.texts}
    return _ProfiledInput(
        table=df,
        key=key,
        head=head.coalesce(1),
        figures={
            name: column_stats[raw_aliases.get(name, name)]
            for name in df.columns
            if name != key
        },
        as_numbers={name: column_stats[name] for name in layout.numeric},
        measures=numeric_counts,
        enrichment=EnrichmentTransform(
            layout, column_counts[0].total_rows, bounds, modes, missing_counts
        ),
    )


def _write_column_reports(profiled: _ProfiledInput, output_dir: str) -> None:
    """Write the column types, roles, distributions and correlations, plus row previews."""
    df = profiled.table
    key = profiled.key
    enrichment = profiled.enrichment
    numeric_cols = enrichment.layout.numeric
    box_stats, histograms = distributions.compute_chart_stats(
        profiled.measures, numeric_cols, enrichment.bounds, [BINS, OVERVIEW_BINS]
    )
    builders = {
        "correlations": lambda: correlation_matrix(enrichment.filled(df), numeric_cols),
        "column_types": lambda: profile.missing_report_from_counts(
            profiled.counts, len(profiled.figures)
        ),
        "column_uses": lambda: feature_table(df.drop(key), enrichment.layout.features),
        "preview_raw": lambda: preview_from_head(profiled.head, key),
        "preview_filled": lambda: preview_from_head(
            enrichment.filled(profiled.head), key
        ),
        "box_stats": lambda: box_stats,
        "histograms": lambda: histograms[0],
        "histograms_overview": lambda: histograms[1],
    }
    publish(df.sparkSession, output_dir, csv=builders)


def _write_row_reports(
    profiled: _ProfiledInput, entity_col: str | None, output_dir: str, work_dir: str
) -> None:
    """Write the chart points and the descriptions of the enriched columns.

    Derived categorical columns have low cardinality and no nulls, so their distinct counts are
    collected as observed metrics during the write.
    """
    key, enrichment, column_stats = (
        profiled.key,
        profiled.enrichment,
        profiled.figures | profiled.as_numbers,
    )
    enriched_df = enrichment.enriched(profiled.table)
    numeric_cols = enrichment.layout.numeric

    def write_chart_points(df: DataFrame) -> DataFrame:
        entity_count = column_stats[entity_col][1] if entity_col else 0
        points = build_chart_rows(
            df, key, numeric_cols, enrichment.bounds, entity_col, entity_count
        )
        return write_parquet_table(points, f"{output_dir}/chart_points")

    derived_cols = [
        name for name in enriched_df.columns if name != key and name not in column_stats
    ]
    distinct_counts = {
        name: F.size(F.collect_set(quoted_col(name))) for name in derived_cols
    }
    points, distinct_counts = write_with_metrics(
        enriched_df, write_chart_points, distinct_counts
    )
    column_stats |= {name: (0, count) for name, count in distinct_counts.items()}
    column_counts = profile.build_column_counts(
        enriched_df.drop(key), profiled.rows, column_stats
    )
    head = enrichment.enriched(profiled.head)
    publish(
        enriched_df.sparkSession,
        output_dir,
        parquet={"line_series": lambda: ChartPoints(points).line_series(work_dir)},
        csv={
            "feature_description": lambda: profile.feature_description(
                enriched_df, key, counts=column_counts, head=head
            ),
            "missing_values": lambda: profile.missing_report_from_counts(
                column_counts, len(column_stats)
            ),
        },
    )


def _build_filters(
    post_dedup: PostDedupTransform,
) -> tuple[dict[str, Column], list[tuple]]:
    """Return the ``FILTERS`` predicates and their ``(filter, column, threshold)`` tuples.

    The predicates apply to the clipped rows. The high-total filter sums every numeric feature,
    including the row total. A filter matches no rows if there are too few numeric columns for it.
    """
    numeric_cols = post_dedup.cleaned.numeric
    quartiles = post_dedup.quartiles
    total_threshold = quartiles[-1].get("q3")
    medians = {
        name: stats.get("median") for name, stats in zip(numeric_cols[:2], quartiles)
    }
    has_first_col = len(numeric_cols) >= 1
    has_second_col = len(numeric_cols) >= 2
    total_filter, first_median_filter, both_medians_filter = FILTERS
    predicates = {
        total_filter: filters.total_meets_threshold(numeric_cols, total_threshold)
        & has_second_col,
        first_median_filter: filters.meets_all_medians(numeric_cols[:1], medians)
        & has_first_col,
        both_medians_filter: filters.meets_all_medians(numeric_cols[:2], medians)
        & has_second_col,
    }
    thresholds = [
        (first_median_filter, name, medians.get(name)) for name in numeric_cols[:1]
    ]
    if has_second_col:
        thresholds += [
            (both_medians_filter, name, medians.get(name)) for name in numeric_cols[:2]
        ]
        thresholds.append((total_filter, None, total_threshold))
    return predicates, thresholds


def _write_prepared_reports(
    profiled: _ProfiledInput, output_dir: str, work_dir: str
) -> PreparationResult:
    """Write the prepared table and the reports derived from it.

    Outlier counts, filter row counts and histogram ranges are collected as observed metrics while
    the table is written.
    """
    spark = profiled.table.sparkSession
    key = profiled.key
    cleaned = deduplicate(profiled.table, key, profiled.enrichment, work_dir)
    numeric_cols = cleaned.numeric
    post_dedup = PostDedupTransform(
        cleaned, key, [*columns(numeric_cols[1:2]), row_total(numeric_cols)]
    )
    predicates, thresholds = _build_filters(post_dedup)
    planned_stages = post_dedup.stages(cleaned.deduplicated)
    histogram_cols = [
        *numeric_cols,
        *planned_stages.noisy.columns[len(planned_stages.clipped.columns) :],
    ]
    range_aggs = [
        F.struct(*distributions.min_max_aggs(finite_or_null(name)))
        for name in histogram_cols
    ]
    metrics = {name: F.count_if(predicate) for name, predicate in predicates.items()}
    prepared = post_dedup.write(
        f"{output_dir}/prepared", metrics | {"ranges": F.array(*range_aggs)}
    )

    stages, metrics = prepared.stages, prepared.figures
    thresholds = [(*row, metrics[row[0]]) for row in thresholds]
    ranges = [
        (name, *min_max) for name, min_max in zip(histogram_cols, metrics["ranges"])
    ]
    ranges = F.broadcast(create_literal_table(spark, ranges, _RANGES_SCHEMA))
    builders = {
        **{
            name: partial(stages.clipped.where, predicate)
            for name, predicate in predicates.items()
        },
        "filter_thresholds": lambda: create_literal_table(
            spark, thresholds, THRESHOLDS_SCHEMA
        ).coalesce(1),
        "outliers": lambda: outliers.outlier_summary_from_counts(
            numeric_cols, cleaned.clip_bounds, cleaned.rows, prepared.clipped_cells
        ).coalesce(1),
        "histograms_cleaned": lambda: distributions.histogram(
            stages.noisy, histogram_cols, OVERVIEW_BINS, ranges=ranges
        ),
    }
    run_concurrently(
        spark,
        lambda: publish(
            spark, output_dir, csv=_category_reports(cleaned, stages, key, work_dir)
        ),
        lambda: publish(
            spark, output_dir, csv=builders, parquet={"changes": prepared.changes}
        ),
    )
    return prepared


def _category_reports(
    cleaned: CleaningResult, stages: PreparationStages, key: str, work_dir: str
) -> ResultBuilders:
    """Return builders for category reports and for previews of both encodings and later stages."""
    categorical_cols = columns_by_role(stages.banded, CATEGORICAL, [key])
    category_counts, previews = run_concurrently(
        stages.final.sparkSession,
        lambda: materialize(
            categories.category_counts(stages.banded, categorical_cols), work_dir
        ),
        lambda: stages.read_from(materialize(preview(stages.final, key), work_dir)),
    )

    def build_label_encoded_preview() -> DataFrame:
        # Codes are assigned in order of first appearance, so later rows cannot affect the preview.
        encoded_df = encoding.label_encode(
            previews.banded, categorical_cols, key, work_dir
        )
        return encoded_df.sortWithinPartitions(quoted_col(key))

    def build_one_hot_preview() -> DataFrame:
        levels = categories.collect_levels_from_counts(
            category_counts, categorical_cols, encoding.MAX_INDICATORS
        )
        return encoding.one_hot_encode_levels(previews.banded, levels)

    return {
        "preview_label_encoded": build_label_encoded_preview,
        "preview_one_hot": build_one_hot_preview,
        "category_list": lambda: categories.summarize_categories(category_counts),
        "top_categories": lambda: categories.top_categories(category_counts),
        "rare_categories": lambda: categories.rare_categories(
            category_counts, cleaned.rows
        ),
        "preview_clipped": lambda: previews.clipped,
        "preview_noisy": lambda: previews.noisy,
        "preview_banded": lambda: previews.banded,
        "preview_final": lambda: previews.final,
    }


def _build_report(
    summary: DataFrame,
    stages: PreparationStages,
    layout: FeatureLayout,
    categorical_cols: list[str],
) -> DataFrame:
    columns_after = len(stages.final.columns) - 1
    return summary.select(
        F.expr(
            "struct(rows_before AS rows, columns_before AS columns) AS shape_before"
        ),
        F.expr(
            f"struct(rows_after AS rows, {columns_after} AS columns) AS shape_after"
        ),
        *columns(["missing_cells", "duplicates_removed", "entity_column"]),
        array_literal(layout.numeric).alias("numeric_columns"),
        array_literal(categorical_cols).alias("categorical_columns"),
        array_literal(layout.features.identifiers).alias("identifier_columns"),
    )
