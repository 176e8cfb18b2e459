"""Convert CSV records to columns: null handling, rejected records and type inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.functions.numbers import parse_integer, parse_number
from firstlook.operators.profile import join_column_metadata
from firstlook.operators.reshape import melt_columns
from firstlook.operators.roles import MIN_NUMERIC_COLUMNS, MIN_NUMERIC_RATIO
from firstlook.sources.csv_records import with_cells

# Field values that are treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)


def cell_text(index: Column | int) -> Column:
    """Return ``cells[index]``, or null for a null token or an out-of-range index."""
    text = F.get("cells", index)
    return F.when(~text.isin(*NULL_TOKENS), text)


def get_accepted_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse ``read_records`` data rows with no extra fields into the string columns ``names``."""
    valid_records = records.filter(
        (F.col("record_no") > 0) & (F.col("fields") <= len(names))
    )
    string_cols = [cell_text(i).alias(name) for i, name in enumerate(names)]
    return with_cells(valid_records, len(names)).select(
        "file_name", "record_no", *string_cols
    )


def get_rejected_records(records: DataFrame, max_fields: Column | int) -> DataFrame:
    """Return the raw data records that have more than ``max_fields`` fields."""
    rejected = records.filter((F.col("record_no") > 0) & (F.col("fields") > max_fields))
    return rejected.select("file_name", "record_no", "fields", "record")


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the type of each string column from all of its rows.

    ``inferred_type`` is the narrowest of bigint, double and string that holds every non-null value.
    ``final_type`` also treats mostly numeric strings as double if there are few numeric columns.
    """
    value = F.col("value")
    column_stats = (
        melt_columns(df, df.columns, "string")
        .groupBy("column_no")
        .agg(
            F.count("*").alias("records"),
            F.count(value).alias("filled"),
            F.count(parse_number(value)).alias("numbers"),
            F.count(parse_integer(value)).alias("integers"),
        )
    )
    inferred_type = """CASE WHEN filled > 0 AND integers = filled THEN 'bigint'
                       WHEN numbers = filled THEN 'double' ELSE 'string' END AS inferred_type"""
    same_type_count = F.count("*").over(Window.partitionBy("inferred_type"))
    coerce_to_double = (
        (F.col("inferred_type") == "string")
        & (len(df.columns) - same_type_count < MIN_NUMERIC_COLUMNS)
        & (F.try_divide("numbers", "records") >= MIN_NUMERIC_RATIO)
    )
    return (
        join_column_metadata(
            df, column_stats, ["records", "filled", "numbers", "integers"]
        )
        .selectExpr(
            "column_name", "position", "records", "filled", "numbers", inferred_type
        )
        .withColumn(
            "final_type",
            F.when(coerce_to_double, "double").otherwise(F.col("inferred_type")),
        )
    )


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``bigint`` or ``double``; values that fail to parse become null."""
    parsers = {"bigint": parse_integer, "double": parse_number}
    return df.withColumns(
        {
            name: parsers[dtype](quoted_col(name))
            for name, dtype in types.items()
            if dtype != "string"
        }
    )
