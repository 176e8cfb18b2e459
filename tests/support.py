"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import struct
import zlib
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from firstlook.sources.csv_tables import NULL_TOKENS


def rows(result) -> list[tuple]:
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(result if isinstance(result, list) else rows(result), key=_sort_key)
        for result in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_census_csv(data_dir: str) -> list[list]:
    """Parse the well-formed census records with Python's CSV parser, keeping fields as strings."""
    records = []
    for file in read_table_rows(data_dir, "population_files"):
        if file["file_name"].endswith(".csv"):
            lines = io.StringIO(file["content"].decode("utf-8-sig"), newline="")
            for row_no, fields in enumerate(filter(None, csv.reader(lines))):
                values = [None if field in NULL_TOKENS else field for field in fields]
                if row_no and len(values) <= 9:
                    records.append(
                        [
                            file["file_name"],
                            row_no,
                            *values,
                            *[None] * (9 - len(values)),
                        ]
                    )
    return records


def parse_number(text: str | None) -> float | None:
    is_number = text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if is_number else None


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    """Write files to a directory and return its path."""
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def capture_physical_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each query in the block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max((run.executionId() for run in list_executions()), default=-1)
    plans = []
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    ]


def read_csv_records(directory: Path) -> list[dict]:
    """Read records from the CSV part files in a directory using Python's CSV parser."""
    records = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as lines:
            records += csv.DictReader(lines)
    return records


def read_json_records(directory: Path) -> list[dict]:
    """Read records from the JSON Lines part files in a directory."""
    part_files = sorted(directory.glob("*.json"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def build_mat_file(
    variables: dict, compressed: bool = False, byte_order: str = "<"
) -> bytes:
    """Build a Level 5 MAT-file, storing one-dimensional values as column vectors."""

    def pack_element(data_type: int, payload: bytes) -> bytes:
        if 0 < len(payload) <= 4:
            return struct.pack(
                f"{byte_order}I", len(payload) << 16 | data_type
            ) + payload.ljust(4, b"\0")
        return (
            struct.pack(f"{byte_order}II", data_type, len(payload))
            + payload
            + bytes(-len(payload) % 8)
        )

    content = b"MATLAB 5.0 MAT-file".ljust(124) + struct.pack(
        f"{byte_order}HH", 0x100, 0x4D49
    )
    for name, value in variables.items():
        array = np.asarray(value)
        array = array.reshape(-1, 1) if array.ndim < 2 else array
        data_type = {"float64": 9, "float32": 7, "uint16": 4, "int64": 12}[
            array.dtype.name
        ]
        matrix = pack_element(
            14,
            pack_element(6, struct.pack(f"{byte_order}II", 6, 0))
            + pack_element(5, struct.pack(f"{byte_order}ii", *array.shape))
            + pack_element(1, name.encode())
            + pack_element(
                data_type,
                array.astype(array.dtype.newbyteorder(byte_order)).tobytes("F"),
            ),
        )
        deflated = zlib.compress(matrix)
        content += (
            struct.pack(f"{byte_order}II", 15, len(deflated)) + deflated
            if compressed
            else matrix
        )
    return content


def encode_png(image: np.ndarray, palette: bytes | None = None) -> bytes:
    """Encode a height x width x channels array as an 8-bit PNG."""

    def pack_chunk(chunk_type: bytes, payload: bytes) -> bytes:
        body = chunk_type + payload
        return (
            struct.pack(">I", len(payload)) + body + struct.pack(">I", zlib.crc32(body))
        )

    height, width, channels = image.shape
    colour_type = 3 if palette else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    scanlines = b"".join(b"\0" + line.astype(np.uint8).tobytes() for line in image)
    return (
        b"\x89PNG\r\n\x1a\n"
        + pack_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
        )
        + (pack_chunk(b"PLTE", palette) if palette else b"")
        + pack_chunk(b"IDAT", zlib.compress(scanlines))
        + pack_chunk(b"IEND", b"")
    )


def make_raster_row(name: str, image: np.ndarray) -> tuple:
    """Build a raster table row from a height x width x channels array."""
    height, width, channels = image.shape
    return name, width, height, channels, image.astype(np.uint8).tobytes()


def make_two_tone_image(
    dark: int, light: int, width: int = 50, height: int = 50
) -> np.ndarray:
    """Build an RGB image with one grey level in the top half and another in the bottom half."""
    image = np.full((height, width, 3), dark)
    image[height // 2 :] = light
    return image


def compute_brightness_and_contrast(image: np.ndarray) -> tuple[float, float]:
    """Compute brightness (mean) and contrast (standard deviation) averaged over colour channels."""
    colours = image[:, :, :3] if image.shape[2] >= 3 else image[:, :, :1]
    return float(colours.mean(axis=(0, 1)).mean()), float(
        colours.std(axis=(0, 1)).mean()
    )
