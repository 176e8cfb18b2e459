"""Read CSV files with headers and unknown schemas into one typed table, numbered in source order.

Each file is parsed using its own header, so one file cannot affect how another is parsed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import array_literal, make_unique_name
from firstlook.operators.ranking import search_sorted, with_offsets
from firstlook.scratch import materialize_lookup_table
from firstlook.session import run_concurrently
from firstlook.sources import csv_tables
from firstlook.sources.csv_records import parse_fields_lenient, read_records, with_cells

# Rows are numbered in segments of this many records. Each segment tracks its rejected records.
STRETCH_RECORDS = 2**14


@dataclass(frozen=True)
class CsvInput:
    """Parsed CSV rows, plus the records ``rejected`` for having more fields than their header.

    ``table`` has the ``key`` and ``file_column`` columns, then the data columns. ``names`` maps
    each data column to its header name; they differ only where names would be ambiguous in Spark.
    """

    table: DataFrame
    key: str
    file_column: str
    names: dict[str, str]
    rejected: DataFrame


def _deduplicate_header_names(fields: Column) -> Column:
    """Add a suffix to duplicate header names: the second ``a`` becomes ``a.1``, and so on."""

    def suffix_if_duplicate(name: Column, index: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(fields, 1, index), lambda other: other == name)
        )
        return F.when(prior_count == 0, name).otherwise(
            F.concat_ws(".", name, prior_count)
        )

    all_unique = F.size(F.array_distinct(fields)) == F.size(fields)
    return F.when(all_unique, fields).otherwise(
        F.transform(fields, suffix_if_duplicate)
    )


def _resolve_header_layouts(records: DataFrame) -> tuple[list[str], DataFrame]:
    """Return column names in first-seen order and their indices (``places``) by ``header_hash``."""
    headers = records.filter("record_no = 0").groupBy("header_hash", "record")
    headers = headers.agg(F.min("file_name").alias("file_name"))
    headers = headers.withColumn("names", parse_fields_lenient(F.col("record"))).drop(
        "record"
    )
    headers = materialize_lookup_table(
        headers.withColumn("names", _deduplicate_header_names(F.col("names")))
    )
    header_names = headers.select(
        "file_name", F.posexplode("names").alias("place", "name")
    )
    first_seen = (
        header_names.groupBy("name")
        .agg(F.min(F.struct("file_name", "place")))
        .collect()
    )
    names = [name for name, _ in sorted(first_seen, key=lambda row: tuple(row[1]))]
    field_indices = F.transform(
        array_literal(names),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    return names, materialize_lookup_table(
        headers.select("header_hash", field_indices.alias("places"))
    )


def _compute_segment_offsets(records: DataFrame, work_dir: str | None) -> DataFrame:
    """Compute each segment's ``rejected`` record numbers and record-to-row-number ``shift``."""
    is_valid = F.col("fields") <= F.col("header_fields")
    record_no = F.col("record_no")
    segments = records.groupBy("file_name", "stretch").agg(
        F.min(record_no).alias("first"),
        F.count_if(is_valid).alias("rows"),
        F.sort_array(F.collect_list(F.when(~is_valid, record_no))).alias("rejected"),
    )
    segments = with_offsets(
        segments, ["file_name", "stretch"], "rows", "before", work_dir
    )
    return materialize_lookup_table(
        segments.selectExpr("*", "before + 1 - first AS shift")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    key: str = "row_no",
    work_dir: str | None = None,
) -> CsvInput:
    """Read a CSV file with a header row, or all ``*.csv`` files in a directory.

    Columns are matched across files by exact name and are null where a file or a short record
    lacks them. Types are inferred from all rows unless ``types`` is given. The ``key`` column
    numbers rows from 1 by file name and position in the file, regardless of partitioning.
    """
    records = read_records(spark, path, work_dir)
    segment_id = F.expr(f"record_no div {STRETCH_RECORDS}")
    data_records = records.filter("record_no > 0").withColumn("stretch", segment_id)
    (names, layouts), segments = run_concurrently(
        spark,
        lambda: _resolve_header_layouts(records),
        lambda: _compute_segment_offsets(data_records, work_dir),
    )
    name_mapping: dict[str, str] = {}
    for name in names:
        name_mapping[make_unique_name(name or "unnamed", name_mapping)] = name
    valid_records = data_records.filter("fields <= header_fields")
    field_indices = F.col("places")
    rows = with_cells(valid_records.join(layouts, "header_hash"), len(names))
    string_cols = [
        csv_tables.cell_text(field_indices[i]).alias(name)
        for i, name in enumerate(name_mapping)
    ]
    if types is None:
        inferred = csv_tables.infer_types(rows.select(*string_cols))
        types = dict(inferred.select("column_name", "inferred_type").collect())

    key = make_unique_name(key, name_mapping)
    file_column = make_unique_name("file_name", name_mapping)
    rejected_before = search_sorted(
        F.col("record_no"), F.col("rejected"), STRETCH_RECORDS
    )
    row_no = F.expr("record_no + shift") - F.when(
        F.size("rejected") > 0, rejected_before
    ).otherwise(0)
    table = rows.join(segments, ["file_name", "stretch"]).select(
        row_no.alias(key), F.col("file_name").alias(file_column), *string_cols
    )
    rejected = csv_tables.get_rejected_records(records, F.col("header_fields"))
    return CsvInput(
        csv_tables.apply_types(table, types), key, file_column, name_mapping, rejected
    )
