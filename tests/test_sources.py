"""Tests for directory scans, CSV and MAT file readers, and output sinks."""

from __future__ import annotations

import csv
import io
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from firstlook.plans.ingest import ingest_csv, ingest_recordings
from firstlook.queries import census_jobs
from firstlook.sources import csv_tables, sinks
from firstlook.sources.csv_records import read_records, with_cells
from firstlook.sources.files import scan_files
from firstlook.sources.mat_files import read_signal
from firstlook.sources.recordings import BLOCK_SAMPLES, read_signals
from firstlook.sources.tables import read_table
from tests.awkward_tables import make_file_table
from tests.support import (
    assert_rows,
    read_csv_records,
    read_json_records,
    build_mat_file,
    parse_number,
    parse_census_csv,
    rows,
)

SPECIAL_CHAR_TEXT = st.text(alphabet='ab ,"\\\r\n#\té\U00010330', max_size=8)
HYPOTHESIS_SETTINGS = settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)


def test_scan_files_is_non_recursive_and_includes_empty_files(spark, tmp_path):
    input_dir = tmp_path / "in box [1]"
    for name in (
        "a 1%+.csv",
        "é.csv",
        "b.CSV",
        "sub/c.csv",
        "day=1/d.csv",
        "e.csv/f.csv",
    ):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(name.encode())
    (input_dir / "empty 2.csv").touch()
    (input_dir / "sub" / "empty.csv").touch()
    files_df = scan_files(spark, str(input_dir), "*.csv").select("file_name", "content")
    assert_rows(
        files_df,
        [
            ("a 1%+.csv", b"a 1%+.csv"),
            ("é.csv", "é.csv".encode()),
            ("empty 2.csv", b""),
        ],
    )
    assert scan_files(spark, str(input_dir), "*.mat").count() == 0


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_csv(
            spark, str(tmp_path / "absent"), str(tmp_path / "out"), {"a": "string"}
        )
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent.csv"))


def test_census_ingest_matches_python_parser(spark, data_dir):
    expected = [
        (*record[:6], *map(parse_number, record[6:]))
        for record in parse_census_csv(data_dir)
    ]
    assert_rows(census_jobs.population_csv_ingest(spark, data_dir), expected)


def test_census_schema_counts_match_python_parser(spark, data_dir):
    columns = list(zip(*parse_census_csv(data_dir)))[2:]
    for row in census_jobs.population_csv_schema(spark, data_dir).collect():
        cells = columns[row.position - 1]
        numeric_count = sum(parse_number(cell) is not None for cell in cells)
        assert (row.records, row.numbers) == (len(cells), numeric_count)
        assert row.filled == sum(cell is not None for cell in cells)
        assert (row.final_type == "string") == (numeric_count < 0.8 * len(cells))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(SPECIAL_CHAR_TEXT, min_size=1, max_size=4), min_size=40, max_size=60
    )
)
@example(
    [['"' * 50_000, "x" * 200_000], ["\uffff", ",\uffff"], ["\0", ",\0", '""', " "]]
)
def test_parses_arbitrary_csv_writer_output(spark, records):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([["header"], *records])
    files_df = spark.createDataFrame(
        make_file_table({"a.csv": buffer.getvalue().encode()})
    )
    parsed = rows(
        with_cells(read_records(spark, files_df), 4).select(
            "record_no", "fields", "cells"
        )
    )
    actual = [
        (idx, [cell or "" for cell in cells[:num_fields]])
        for idx, num_fields, cells in parsed
    ]
    assert sorted(actual) == list(enumerate([["header"], *records]))


def test_csv_ingest_numbers_records_pads_short_rows_and_rejects_long_rows(
    spark, tmp_path
):
    # A synthetic, deliberately malformed CSV file.
    content = b'\xef\xbb\xbf\r\nname,n\r\n\r\n5" nail,1\na,2,3\nshort\n\xff,NA\n"open,4'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(content)
    column_types = {"name": "string", "n": "bigint"}
    for _ in range(2):
        df = ingest_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), column_types
        )
    assert_rows(
        df.drop("file_name"),
        [(1, '5" nail', 1), (3, "short", None), (4, "�", None), (5, "open,4", None)],
    )
    assert rows(spark.read.parquet(str(tmp_path / "out/rejected"))) == [
        ("a.csv", 2, 3, "a,2,3")
    ]


def test_infers_narrowest_type_that_fits_all_values(spark):
    raw_columns = {
        "whole": [" -1", "+2", None, "007", str(2**63 - 1)],
        "wide": ["1", "2", "3", "4", str(2**63)],
        "blank": pa.array([None] * 5, pa.string()),
        "mostly": ["1", "2.5", "3e1", "4", "x"],
        "words": ["1", "2", "3", None, "x"],
    }
    types_df = csv_tables.infer_types(
        spark.createDataFrame(pa.table(raw_columns))
    ).orderBy("position")
    assert rows(types_df.select("inferred_type", "final_type")) == [
        ("bigint", "bigint"),
        ("double", "double"),
        ("double", "double"),
        ("string", "double"),
        ("string", "string"),
    ]


def test_infers_schema_of_csv_with_header_and_null_markers(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_bytes(
        b'\xef\xbb\xbfEmail No.,n,x\r\n"a\nb, ""c""",1,NA\r\nn/a,NULL,2.5\r\n'
    )
    df = read_table(spark, str(path))
    assert df.dtypes == [("Email No.", "string"), ("n", "bigint"), ("x", "double")]
    assert rows(df) == [('a\nb, "c"', 1, None), (None, None, 2.5)]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, st.floats(), SPECIAL_CHAR_TEXT),
        min_size=40,
        max_size=60,
    )
)
@example(
    [
        (text, 0.1, text)
        for text in ["\r", "a\r\nb", " ", '"', '""', "#", "NA", "\\", "\0"]
    ]
)
def test_csv_round_trip_is_lossless_for_spark_and_for_other_readers(
    spark, tmp_path_factory, data
):
    output_dir = tmp_path_factory.mktemp("export") / "table"
    table = pa.table([*zip(*data)], names=["first", "x", "last"]).add_column(
        1, "id", [range(len(data))]
    )
    round_trip_df = sinks.write_csv_table(spark.createDataFrame(table), str(output_dir))
    assert sorted(rows(round_trip_df), key=lambda row: row[1]) == [
        (first or None, key, None if math.isnan(x) else x, last or None)
        for key, (first, x, last) in enumerate(data)
    ]
    python_rows = {
        int(row["id"]): (row["first"], row["last"])
        for row in read_csv_records(output_dir)
    }
    assert python_rows == {
        key: (first, last) for key, (first, _, last) in enumerate(data)
    }


def test_csv_preserves_microseconds(spark, tmp_path):
    ts_literal = "'2024-02-29 23:59:59.123456'"
    df = spark.sql(
        f"SELECT timestamp {ts_literal} AS zoned, timestamp_ntz {ts_literal} AS plain"
    )
    assert rows(sinks.write_csv_table(df, f"{tmp_path}/times")) == rows(df)


def test_json_report_preserves_nulls_and_unescaped_unicode(spark, tmp_path):
    report_df = spark.sql(
        "SELECT 'Жë\U00010330' AS place, struct(double(NULL) AS mean) AS figures"
    )
    sinks.write_json_report(report_df, str(tmp_path / "report"))
    (record,) = read_json_records(tmp_path / "report")
    assert record == {"place": "Жë\U00010330", "figures": {"mean": None}}
    assert b"\\u" not in b"".join(
        part.read_bytes() for part in tmp_path.glob("report/*.json")
    )


def test_rerun_overwrites_partial_output(spark, tmp_path):
    path = str(tmp_path / "result")
    sinks.write_parquet_table(spark.range(100), path)
    (tmp_path / "result" / "_SUCCESS").unlink()
    (tmp_path / "result" / "part-99999.parquet").write_bytes(b"half written")
    assert rows(sinks.write_parquet_table(spark.range(1), path)) == [(0,)]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        sinks.write_json_report(spark.range(1), str(tmp_path / "report"))
    assert (tmp_path / "report" / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("order", ["<", ">"])
def test_first_drive_end_variable_is_flattened_in_row_major_order(compressed, order):
    variables = {
        "X_FE_time": [9.0],
        "RPM": np.array([1797], np.uint16),
        "X_DE_time": np.array([[1, 2], [3, 4], [5, 6.5]], np.float32),
        "Y_DE_time": [8.0],
    }
    content = build_mat_file(variables, compressed, order)
    assert read_signal(content, "DE_time").tolist() == [1, 2, 3, 4, 5, 6.5]
    assert read_signal(content, "RPM").tolist() == [1797]
    assert read_signal(content, "absent").tolist() == [9]


@pytest.mark.parametrize("compressed", [False, True])
def test_mat_file_truncated_mid_variable_raises_value_error(compressed):
    signal = {"X_DE_time": [1.0, 2.0]}
    content = build_mat_file({**signal, "X_FE_time": [3.0]}, compressed)
    for length in set(range(len(content))) - {len(build_mat_file(signal, compressed))}:
        with pytest.raises(ValueError):
            read_signal(content[:length], "DE_time")


@settings(derandomize=True, database=None)
@given(st.integers(124, 207), st.integers(0, 255))
def test_corrupt_byte_raises_only_value_error(offset, byte):
    content = bytearray(build_mat_file({"X_DE_time": [1.0, 2.0]}))
    content[offset] = byte
    try:
        assert read_signal(bytes(content), "DE_time").dtype == np.float64
    except ValueError as error:
        assert str(error)


def test_ingest_recordings_preserves_every_sample(spark, tmp_path):
    long_signal = np.random.default_rng(6).normal(size=2 * BLOCK_SAMPLES + 5)
    files = {
        "IR007_2.mat": build_mat_file({"X_DE_time": long_signal}, compressed=True),
        "Noise_x.mat": build_mat_file({"other": [math.nan, -math.inf]}),
        "B112_1.mat": build_mat_file({"X_DE_time": [1.0]}),
        "OR1_0.mat": b"",
        "OR2_0.mat.tmp": b"",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    samples_df = ingest_recordings(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = [
        ("IR007_2", idx, "IR", 2, value)
        for idx, value in enumerate(long_signal.tolist())
    ]
    expected += [
        ("Noise_x", idx, "Normal", None, x)
        for idx, x in enumerate([math.nan, -math.inf])
    ]
    assert_rows(samples_df, expected)
    unreadable_df = spark.read.parquet(str(tmp_path / "out/unreadable"))
    assert rows(unreadable_df) == [("OR1_0.mat", "not a Level 5 MAT-file")]
    assert read_signals(spark, str(tmp_path / "in")).count() == len(expected)
