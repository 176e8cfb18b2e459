"""Test reading directories of CSV files with headers. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from firstlook import cli
from firstlook.plans.ingest import melt_csv_cells, ingest_csv, load_any_csv
from firstlook.sources import csv_folders, csv_tables
from firstlook.sources.files import list_files, read_lines, scan_files
from firstlook.sources.tables import read_csv_table
from tests.support import assert_rows, write_files, rows


def test_regular_files_use_native_spark_data_sources(spark, tmp_path):
    contents = {f"{n}.csv": b"x" * n for n in range(300)}
    input_dir = write_files(tmp_path / "in", contents)
    (tmp_path / "in" / "inner").mkdir()
    listing_df = list_files(spark, input_dir)
    files_df = scan_files(spark, input_dir)
    sizes = [(name, len(content)) for name, content in contents.items()]
    assert_rows(listing_df.select("file_name", "size_bytes"), sizes)
    assert_rows(files_df.select("file_name", "content"), list(contents.items()))
    assert rows(list_files(spark, f"{input_dir}/inner")) == []
    lines_df = read_lines(spark, input_dir, ".csv")
    for df, source in [
        (listing_df, "binaryFile"),
        (files_df, "binaryFile"),
        (lines_df, "text"),
    ]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert (
            f"FileScan {source}" in plan
            and "Generate" not in plan
            and "Exchange" not in plan
        )


def test_lists_and_reads_hidden_and_special_character_file_names(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c.csv", "d: e [1].csv.csv", "f.CSV", ".a.csv.crc"]
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys(names, b"n\n1\n") | {"empty.csv": b""}
    )
    cli.main(["list-files", input_dir, str(tmp_path), "--glob", "*.csv"])
    listing_df = spark.read.parquet(f"{tmp_path}/listing").drop("modified_at")
    expected_matches = [(name, 4, True, name[:-4]) for name in names[:4]] + [
        ("empty.csv", 0, True, "empty")
    ]
    assert_rows(
        listing_df, expected_matches + [(name, 4, False, None) for name in names[4:]]
    )
    records_df = ingest_csv(spark, input_dir, str(tmp_path), {"n": "bigint"})
    assert_rows(records_df, [(name, 1, 1) for name in names[:4]])


def test_headers_and_quotes_are_parsed_per_file(spark, tmp_path):
    files = {
        "a.csv": b"name,n\r\nA,1\r\nB,2\nC,3,EXTRA\nD,4\r\n",
        "b.csv": b'n,name,Name,name\n9,5" pipe,x,y\n01,A\n',
        "B.csv": b'\xef\xbb\xbf\nrow_no,name\n-0.0,"two\nlines"\n0,"two\nlines"',
        "c.csv": b"unused\n",
        "d.csv": b"",
    }
    input_dir = write_files(tmp_path / "in", files)
    for _ in range(2):
        result = load_any_csv(spark, input_dir, str(tmp_path))
    data_columns = ["row_no", "name", "n", "Name_2", "name.1", "unused"]
    assert result.table.columns == [
        "row_no_2",
        "file_name",
        *data_columns,
        "first_row_no_2",
    ]
    assert_rows(
        result.table.drop("unused"),
        [
            (1, "B.csv", 0.0, "two\nlines", None, None, None, 1),
            (2, "B.csv", 0.0, "two\nlines", None, None, None, 1),
            (3, "a.csv", None, "A", 1, None, None, 3),
            (4, "a.csv", None, "B", 2, None, None, 4),
            (5, "a.csv", None, "D", 4, None, None, 5),
            (6, "b.csv", None, '5" pipe', 9, "x", "y", 6),
            (7, "b.csv", None, "A", 1, None, None, 3),
        ],
    )
    assert rows(result.rejected) == [("a.csv", 3, 3, "C,3,EXTRA")]
    cells = rows(melt_csv_cells(result))
    assert len(cells) == 7 * 6
    assert (6, "Name", "b.csv", 6, "string", "x", None) in cells
    assert (7, "n", "b.csv", 3, "bigint", None, 1.0) in cells
    with pytest.raises(ValueError, match="record 3 of a.csv"):
        read_csv_table(spark, f"{input_dir}/a.csv")


@pytest.mark.parametrize("block_bytes", [17, 64, 2**20])
def test_splitting_files_into_partitions_preserves_records(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(csv_folders, "STRETCH_RECORDS", block_bytes)
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    rng = random.Random(block_bytes)
    fragments = ["a", "é", " ", ",", ",", '"', '""', "\n", "\n", "\r\n"]
    texts = {
        f"{n}.csv": '\n"x\n",y\n' + "".join(rng.choices(fragments, k=400))
        for n in range(4)
    }
    texts["plain.csv"] = '"x",y\n' + "".join(
        rng.choices(["a", ",", "\n", "\r\n"], k=400)
    )
    texts = {name: f"{text}end" for name, text in texts.items()}
    input_dir = write_files(
        tmp_path, {name: text.encode() for name, text in texts.items()}
    )
    expected_valid, expected_rejected = [], []
    for name, text in texts.items():
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        for record_no, fields in enumerate(records, start=1):
            values = [
                None if field in csv_tables.NULL_TOKENS else field
                for field in [*fields, ""]
            ]
            if len(fields) > 2:
                expected_rejected.append((name, record_no, len(fields)))
            else:
                expected_valid.append((len(expected_valid) + 1, name, *values[:2]))
    result = csv_folders.read_csv(spark, input_dir, types={})
    assert_rows(
        result.table.selectExpr("row_no", "file_name", "coalesce(`x\n`, x)", "y"),
        expected_valid,
    )
    assert_rows(result.rejected.drop("record"), expected_rejected)
    num_splits = (
        read_lines(spark, input_dir, ".csv")
        .select("file_name", "part")
        .distinct()
        .count()
    )
    assert (num_splits > 20) == (block_bytes < 100)


def test_directory_without_csv_files_returns_empty_table(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"notes.txt": b"a\n1"})
    assert rows(melt_csv_cells(load_any_csv(spark, input_dir, str(tmp_path)))) == []
