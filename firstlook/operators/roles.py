"""Classify columns as measures or categories, and detect numbers stored as text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from firstlook.functions.columns import quoted_col, columns, require_columns
from firstlook.functions.numbers import parse_number
from firstlook.operators.identifiers import identifier_columns, is_identifier_name
from firstlook.operators.reshape import melt_columns, column_numbers_to_names
from firstlook.scratch import create_literal_table

NUMERIC = "numeric"
CATEGORICAL = "categorical"
OTHER = "other"

# A text column is coerced to numeric only if the table has fewer than MIN_NUMERIC_COLUMNS numeric
# columns and at least MIN_NUMERIC_RATIO of all its rows parse as numbers.
MIN_NUMERIC_COLUMNS = 5
MIN_NUMERIC_RATIO = 0.8


@dataclass(frozen=True)
class Features:
    """Column names grouped by how they are analysed, in table order unless set by the caller.

    ``parsed`` lists the measures stored as text, and ``identifiers`` the numeric columns passed
    through without analysis. ``reasons`` records what overrode a column's type-based role: its
    ``name``, its ``values`` or the caller's ``choice``.
    """

    measures: list[str]
    parsed: list[str]
    texts: list[str]
    identifiers: list[str]
    reasons: dict[str, str]


def infer_role_from_type(field: StructField) -> str:
    """Return the role implied by a column's data type."""
    if isinstance(field.dataType, NumericType):
        return NUMERIC
    return CATEGORICAL if isinstance(field.dataType, StringType) else OTHER


def columns_by_role(df: DataFrame, role: str, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the columns whose data type implies ``role``, in table order."""
    return [
        f.name
        for f in df.schema
        if infer_role_from_type(f) == role and f.name not in exclude
    ]


def select_by_role(df: DataFrame, role: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the columns whose data type implies ``role``."""
    return df.select(*columns(columns_by_role(df, role, exclude)))


def numeric_ratios(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Return each text column's ratio of parseable numbers to total rows, including null rows."""
    numeric_count = F.count(parse_number(F.col("value")))
    ratios = (
        melt_columns(df, cols, "string")
        .groupBy("column_no")
        .agg(numeric_count / F.count("*"))
    )
    return {cols[column_no]: ratio for column_no, ratio in ratios.collect()}


def numeric_text_columns(
    df: DataFrame,
    min_ratio: float = MIN_NUMERIC_RATIO,
    min_numeric_cols: int = MIN_NUMERIC_COLUMNS,
    shares: Mapping[str, float] | None = None,
) -> list[str]:
    """Return the text columns to coerce. Pass ``numeric_ratios`` as ``shares`` to avoid a scan."""
    if len(columns_by_role(df, NUMERIC)) >= min_numeric_cols:
        return []
    text_cols = columns_by_role(df, CATEGORICAL)
    if shares is None:
        shares = numeric_ratios(df, text_cols)
    return [name for name in text_cols if name in shares and shares[name] >= min_ratio]


def parse_numeric_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse text columns as doubles; unparseable values become null."""
    return df.withColumns({name: parse_number(quoted_col(name)) for name in cols})


def coerce_numeric(
    df: DataFrame,
    exclude: Sequence[str] = (),
    min_ratio: float = MIN_NUMERIC_RATIO,
    min_numeric_cols: int = MIN_NUMERIC_COLUMNS,
) -> DataFrame:
    """Parse numbers stored as text if there are too few numeric columns outside ``exclude``."""
    return parse_numeric_columns(
        df, numeric_text_columns(df.drop(*exclude), min_ratio, min_numeric_cols)
    )


def infer_features(df: DataFrame, measures: Sequence[str] | None = None) -> Features:
    """Classify the columns of a table without its key; ``measures`` may include text columns.

    By default, the measures are all numeric columns except the ``identifier_columns``, plus the
    ``numeric_text_columns`` that are not named like identifiers.
    """
    numeric_cols = columns_by_role(df, NUMERIC)
    text_cols = columns_by_role(df, CATEGORICAL)
    if measures is None:
        parsed_cols = numeric_text_columns(
            df.drop(*filter(is_identifier_name, text_cols))
        )
        identifiers = identifier_columns(df)
        reasons = identifiers | dict.fromkeys(parsed_cols, "values")
        measure_cols = {*numeric_cols, *parsed_cols} - set(identifiers)
        measures = [name for name in df.columns if name in measure_cols]
    else:
        require_columns(df, measures)
        reasons = dict.fromkeys(
            set(measures).symmetric_difference(numeric_cols), "choice"
        )
    return Features(
        measures=list(measures),
        parsed=[name for name in text_cols if name in measures],
        texts=[name for name in text_cols if name not in measures],
        identifiers=[name for name in numeric_cols if name not in measures],
        reasons=reasons,
    )


def feature_table(df: DataFrame, features: Features) -> DataFrame:
    """Return ``(column_name, position, used_as, decided_by)`` for every column."""
    usage_by_column = {
        **dict.fromkeys(features.measures, "measure"),
        **dict.fromkeys(features.texts, "category"),
        **dict.fromkeys(features.identifiers, "identifier"),
    }
    rows = [
        (
            name,
            position,
            usage_by_column.get(name, OTHER),
            features.reasons.get(name, "type"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    schema = "column_name string, position int, used_as string, decided_by string"
    return create_literal_table(df.sparkSession, rows, schema).coalesce(1)


def coercion_audit(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Return every original value in the text columns ``cols`` alongside its parsed number."""
    long_df = column_numbers_to_names(
        melt_columns(df, cols, "string", keep=[key]), cols
    )
    return long_df.withColumn("parsed", parse_number(F.col("value"))).withColumnRenamed(
        "value", "original"
    )
