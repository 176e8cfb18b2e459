"""Ingest raw files into typed tables. Bad files and records are reported without failing the job.

``source`` is a directory, or a DataFrame of files with ``file_name`` and ``content`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col
from firstlook.functions.recordings import RECORDING_SUFFIX
from firstlook.operators.cleaning import with_first_duplicate_key
from firstlook.operators.portraits import LABEL_COLUMNS, IMAGE_SUFFIX, label_images
from firstlook.operators.signals import with_labels
from firstlook.plans.publishing import publish
from firstlook.scratch import materialize, temp_workspace
from firstlook.sources import csv_tables, recordings
from firstlook.sources.csv_folders import CsvInput, read_csv
from firstlook.sources.csv_records import read_records
from firstlook.sources.files import list_files, read_files
from firstlook.sources.pictures import measure_pictures
from firstlook.sources.sinks import write_parquet_table

_CELL_SCHEMA = "struct<column_name: string, data_type: string, text_value: string, number_value: double>"


def write_listing(
    spark: SparkSession, source: str, output_dir: str, glob: str = "*"
) -> DataFrame:
    """Write a directory ``listing``: each file, its size, and whether its name matches ``glob``."""
    return write_parquet_table(list_files(spark, source, glob), f"{output_dir}/listing")


def infer_csv_schema(
    spark: SparkSession, source: DataFrame | str, column_names: Sequence[str]
) -> DataFrame:
    """Infer the types of ``column_names`` from all well-formed records."""
    records = read_records(spark, source)
    raw_df = csv_tables.get_accepted_records(records, column_names).drop(
        "file_name", "record_no"
    )
    return csv_tables.infer_types(raw_df)


def ingest_csv(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    types: Mapping[str, str],
) -> DataFrame:
    """Ingest CSV files into the typed ``records`` table, writing overlong records to ``rejected``.

    ``types`` maps the columns, in field order, to ``string``, ``bigint`` or ``double``. Returns
    ``records``, which is keyed by ``(file_name, record_no)``.
    """
    with temp_workspace(spark) as work_dir:
        records = read_records(spark, source, work_dir)
        raw_df = csv_tables.get_accepted_records(records, list(types))
        builders = {
            "records": lambda: csv_tables.apply_types(raw_df, types),
            "rejected": lambda: csv_tables.get_rejected_records(records, len(types)),
        }
        return publish(spark, output_dir, parquet=builders)["records"]


def load_any_csv(spark: SparkSession, source: str, output_dir: str) -> CsvInput:
    """Ingest CSV like ``ingest_any_csv``, but return both written tables and the column names."""
    with temp_workspace(spark) as work_dir:
        csv_input = read_csv(spark, source, work_dir=work_dir)
        annotated_df = with_first_duplicate_key(
            csv_input.table, csv_input.key, list(csv_input.names), work_dir
        )
        builders = {
            "table": lambda: annotated_df,
            "rejected": lambda: csv_input.rejected,
        }
        return replace(csv_input, **publish(spark, output_dir, parquet=builders))


def ingest_any_csv(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Ingest a CSV file or directory with schema inference, writing ``table`` and ``rejected``.

    ``row_no`` numbers the rows in source order and ``file_name`` identifies the source file. The
    last column, ``first_row_no``, is the lowest ``row_no`` among rows with identical values.
    """
    return load_any_csv(spark, source, output_dir).table


def melt_csv_cells(csv_input: CsvInput) -> DataFrame:
    """Unpivot a ``load_any_csv`` result to one row per cell, with a string or numeric value."""
    dtypes = dict(csv_input.table.dtypes)
    first_row_col = csv_input.table.columns[-1]
    null_literal = F.lit(None)
    cells = [
        F.struct(
            F.lit(name),
            F.lit(dtypes[stored_name]),
            (
                quoted_col(stored_name)
                if dtypes[stored_name] == "string"
                else null_literal
            ).cast("string"),
            (
                null_literal
                if dtypes[stored_name] == "string"
                else quoted_col(stored_name)
            ).cast("double"),
        ).cast(_CELL_SCHEMA)
        for stored_name, name in csv_input.names.items()
    ]
    return csv_input.table.select(
        quoted_col(csv_input.key).alias("row_no"),
        quoted_col(csv_input.file_column).alias("file_name"),
        quoted_col(first_row_col).alias("first_row_no"),
        F.inline(F.array(*cells).cast(f"array<{_CELL_SCHEMA}>")),
    ).select(
        "row_no",
        "column_name",
        "file_name",
        "first_row_no",
        "data_type",
        "text_value",
        "number_value",
    )


def ingest_recordings(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Ingest MAT files into the labelled ``samples`` table, listing bad files in ``unreadable``."""
    files = read_files(spark, source, RECORDING_SUFFIX)
    with temp_workspace(spark) as work_dir:
        blocks = materialize(recordings.decode_recordings(files), work_dir)
        samples = recordings.explode_blocks(with_labels(blocks)).select(
            "recording", "idx", "fault_class", "load_hp", "amplitude"
        )
        builders = {
            "samples": lambda: samples,
            "unreadable": lambda: recordings.get_unreadable_recordings(blocks),
        }
        return publish(spark, output_dir, parquet=builders)["samples"]


def ingest_images(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Ingest portraits into ``catalog``: label codes, dimensions, brightness and contrast."""
    images = label_images(read_files(spark, source, IMAGE_SUFFIX))
    catalog = measure_pictures(
        images.select("file_name", *LABEL_COLUMNS, "content")
    ).select(
        "file_name",
        *LABEL_COLUMNS,
        F.isnotnull("brightness").alias("readable"),
        "width",
        "height",
        "brightness",
        "contrast",
    )
    return write_parquet_table(catalog, f"{output_dir}/catalog")
