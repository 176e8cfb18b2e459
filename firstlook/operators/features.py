"""Feature engineering: quantile bins, combined categories and noise injection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.categories import as_category, bin_by_edges
from firstlook.functions.columns import quoted_col, make_unique_name
from firstlook.functions.numbers import double, finite_or_null, row_argmax, row_total
from firstlook.functions.randomness import gaussian
from firstlook.operators.quantiles import column_quantiles
from firstlook.operators.reshape import melt_measures

QUARTILE_LABELS = ("low", "mid_low", "mid_high", "high")


@dataclass(frozen=True)
class DerivedColumnNames:
    """Output names for the columns that summarize a row's measures."""

    total: str = "row_total"
    band: str = "total_band"
    dominant: str = "dominant_measure"
    profile: str = "profile"

    def apart_from(self, existing_names: Sequence[str]) -> DerivedColumnNames:
        """Return a copy with a numeric suffix on names that conflict with ``existing_names``."""
        return DerivedColumnNames(
            *[make_unique_name(name, existing_names) for name in astuple(self)]
        )


def quantile_bin_edges(
    df: DataFrame, col: str, num_bins: int = len(QUARTILE_LABELS)
) -> Sequence[float]:
    """Return a column's equal-frequency bin edges, from minimum to maximum."""
    return column_quantiles(df, [col], [i / num_bins for i in range(num_bins + 1)]).get(
        col, ()
    )


def with_quantile_bin(
    df: DataFrame,
    col: str,
    output_col: str,
    labels: Sequence[str] = QUARTILE_LABELS,
    fallback: str = "undefined",
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Bin ``col`` into ``len(labels)`` equal-frequency bins and add the label as ``output_col``.

    Bins are right-closed, so ties share a bin. Duplicate edges make the bins degenerate, in which
    case every row gets ``fallback``. Pass precomputed ``edges`` to skip the quantile passes.
    """
    if edges is None:
        edges = quantile_bin_edges(df, col, len(labels))
    if len(set(edges)) <= len(labels):
        return df.withColumn(output_col, F.lit(fallback))
    return df.withColumn(
        output_col,
        bin_by_edges(finite_or_null(col), edges, labels, include_lowest=True),
    )


def derive_categories(
    df: DataFrame,
    measures: Sequence[str],
    names: DerivedColumnNames = DerivedColumnNames(),
    total_edges: Sequence[float] | None = None,
) -> DataFrame:
    """Add each row's total, the total's quartile bin and the name of the row's largest measure."""
    totals_df = df.withColumn(names.total, row_total(measures))
    binned_df = with_quantile_bin(
        totals_df, names.total, names.band, fallback="mixed", edges=total_edges
    )
    return binned_df.withColumn(names.dominant, as_category(row_argmax(measures)))


def combine_categories(
    df: DataFrame,
    cols: Sequence[str],
    output_col: str,
    fallback: str = "basic",
    separator: str = " / ",
) -> DataFrame:
    """Concatenate ``cols`` into ``output_col``, or use ``fallback`` if any column is missing."""
    if not set(cols) <= set(df.columns):
        return df.withColumn(output_col, F.lit(fallback))
    return df.withColumn(
        output_col, F.concat_ws(separator, *[as_category(quoted_col(c)) for c in cols])
    )


def column_stddevs(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Return the sample standard deviation of each column with at least two distinct finite values.

    Results are rounded to eight significant digits, as the trailing digits depend on partitioning.
    """
    stddevs_df = (
        melt_measures(df, cols)
        .groupBy("column_no")
        .agg(F.when(F.min("value") < F.max("value"), F.stddev_samp("value")))
    )
    return {
        cols[column_no]: float(f"{std:.7e}")
        for column_no, std in stddevs_df.collect()
        if std
    }


def add_noise(
    df: DataFrame,
    cols: Sequence[str],
    key: str,
    noise_level: float = 0.03,
    seed: int = 42,
    deviations: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``{column}_noisy``, a copy with Gaussian noise of ``noise_level`` times its stddev.

    Each random draw depends only on the seed, the column and the row's unique ``key``. Constant
    columns produce all nulls. Conflicting column names get a numeric suffix. Pass precomputed
    ``deviations`` to skip a scan.
    """
    if deviations is None:
        deviations = column_stddevs(df, cols)
    return df.withColumns(
        {
            make_unique_name(f"{name}_noisy", df.columns): finite_or_null(name)
            + noise_level
            * double(deviations.get(name))
            * gaussian(quoted_col(key), seed, name)
            for name in cols
        }
    )
