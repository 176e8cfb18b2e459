"""Writers for result tables and reports.

Each output is a directory of part files that executors write in parallel. Reruns overwrite it,
including after an interrupted run. Directories not created by this library are never overwritten.
Every writer returns a lazy scan of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from firstlook import filesystem
from firstlook.functions.columns import quote_identifier
from firstlook.functions.numbers import nan_as_null_sql

# Embedded quotes are escaped by doubling. An explicit line separator preserves CR in quoted fields.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_UNSUPPORTED_TYPES = ("array", "map", "struct", "binary")


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Create an ownership marker for ``path``, or raise if the path already exists without one.

    The marker is created before the write and outside the directory, so it survives an interruption.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}_firstlook/{name}"
    if filesystem.exists(spark, path) and not filesystem.exists(spark, marker_path):
        raise FileExistsError(
            f"{path} exists and is not an earlier result; choose another folder"
        )
    filesystem.touch(spark, marker_path)


def write_parquet_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet."""
    claim_output_path(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _as_csv_field(field: StructField) -> str:
    name = quote_identifier(field.name)
    is_unsupported = field.dataType.typeName() in _CSV_UNSUPPORTED_TYPES
    return (
        f"string({name}) AS {name}"
        if is_unsupported
        else f"{nan_as_null_sql(field)} AS {name}"
    )


def write_csv_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as UTF-8 CSV with a header in each part file.

    Nulls, NaNs and empty strings become empty fields. Other numbers and strings round-trip
    unchanged; nested and binary values are cast to strings.
    """
    claim_output_path(df.sparkSession, path)
    csv_df = df.selectExpr(*map(_as_csv_field, df.schema))
    csv_df.write.mode("overwrite").options(
        **_CSV_DIALECT,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)
    return read_written_csv(df.sparkSession, path, csv_df.schema)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv_table``. Only empty fields are null; "NA" stays a string."""
    return spark.read.schema(schema).options(**_CSV_DIALECT, multiLine=True).csv(path)


def write_json_report(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row, keeping nulls and leaving non-ASCII text unescaped."""
    claim_output_path(df.sparkSession, path)
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)
