"""A small edge-case dataset for tests. All data, including the corrupt files, is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    build_mat_file,
    encode_png,
    make_raster_row,
    make_two_tone_image,
)

CENSUS_HEADER = "location,territory,settlement,area_code,age_0_14,age_15_24,age_25_44,age_45_64,age_65_up"


def _make_timestamps(count: int) -> list[datetime]:
    return [
        datetime(2024, 3, 1, 23, 59, 59) - timedelta(hours=9 * i) for i in range(count)
    ]


def make_file_table(files: dict[str, bytes]) -> pa.Table:
    """Build an Arrow table of files from a mapping of file name to content."""
    return pa.table(
        {
            "file_name": list(files),
            "modified_at": _make_timestamps(len(files)),
            "content": [*files.values()],
        }
    )


def _population() -> pa.Table:
    """Build a table with few locations, all-null and constant columns, ties, signed zeros and infinities."""
    return pa.table(
        {
            "row_id": [70, -3, 12, 5, 40, 41, 8, 9, 100, 2**40],
            "location": [
                "b",
                "a",
                None,
                "nan",
                "b",
                "b",
                "",
                "～",
                "\U00010330",
                ' "x",\r\n',
            ],
            "territory": pa.array([None] * 10, pa.string()),
            "settlement": [
                "urban",
                "Urban",
                "urban ",
                None,
                "a.b",
                "a.b",
                "`",
                "",
                "NA",
                "\\",
            ],
            "area_code": [
                "007",
                "1e3",
                " 5",
                "K-1",
                "+.5",
                "+.5",
                "2.",
                "-4",
                "9 ",
                None,
            ],
            "age_0_14": [1, 2, 3, 4, 100, 100, None, -9999, 2, 3],
            "age_15_24": [7, 7, 7, None, 7, 7, None, 7, 7, 7],
            "age_25_44": [inf, -inf, nan, 2.5, 0.0, -0.0, None, 0.1, 7.0, 1234.5],
            "age_45_64": [None, nan, None, inf, nan, None, None, None, None, None],
            "age_65_up": [
                "57d",
                "1_000",
                "1,5",
                "NaN",
                "3",
                "3",
                None,
                "1e999",
                "5\n",
                "٥",
            ],
        }
    )


def _signal_samples() -> pa.Table:
    """Build samples with no healthy class, constant and invalid recordings, gaps and a late start."""
    noise = np.random.default_rng(1).normal(size=300).round(2).tolist()
    recordings = {
        "IR1_0": dict(enumerate(noise)),
        "IR1_0 _0": {0: 1.0, 1: -1.0, 4095: nan, 4096: 50.0, 12000: None},
        "IR2_+3": dict.fromkeys(range(7), 0.1),
        "OR1_00": {5000: 1.0, 5001: 2.0, 20000: -inf},
        "OR2_2hp": {0: 3.0},
        "OR3_1234567890": {0: 1.0, 2: 0.0, 9: -1.0, 11: 0.0},
        "B01_-1": {0: nan, 1: None, 2: inf},
        "B11_0": {0: 1.0},
        "ir1_0": {0: 1.0},
    }
    samples = [
        (name, *sample)
        for name, signal in recordings.items()
        for sample in signal.items()
    ]
    return pa.table(
        list(zip(*reversed(samples))), names=["recording", "idx", "amplitude"]
    )


def _image_listing() -> pa.Table:
    names = [
        *[f"{age}_0_1_2023.jpg" for age in (-1, 0, 1, 12, 13, 100, 101)],
        *[
            "30_1_4_a.jpg.chip.jpg",
            "+30_7_9.jpg",
            "030_1_2023.jpg",
            "3.chip0_1_0.chip.jpg",
        ],
        *[
            "25_0_2023.jpg.chip.jpg",
            "25__1_2.jpg",
            "5.5_0_1_2.jpg",
            "25_0_1_2.JPG",
            ".jpg",
        ],
        *[
            "1234567890123456789_0_0_1.jpg",
            "٥_0_0_1.jpg",
            "5_0_0\n.jpg",
            " 5_0_0_1.jpg",
        ],
    ]
    sizes = pa.array([None] * len(names), pa.int64())
    return pa.table(
        {
            "file_name": names,
            "modified_at": _make_timestamps(len(names)),
            "size_bytes": sizes,
        }
    )


def make_raster_table(rasters: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``(file_name, width, height, channels, pixels)`` tuples."""
    dimension_types = dict.fromkeys(["width", "height", "channels"], pa.int32())
    schema = pa.schema(
        {"file_name": pa.string(), **dimension_types, "pixels": pa.binary()}
    )
    return pa.table(list(zip(*rasters)), schema)


def _image_rasters() -> pa.Table:
    rng = np.random.default_rng(2)
    return make_raster_table(
        [
            make_raster_row("20_0_0_darkest.jpg", make_two_tone_image(20, 40)),
            make_raster_row(
                "20_0_0_lightest.jpg", make_two_tone_image(220, 240, 51, 70)
            ),
            make_raster_row("20_1_0_narrow.jpg", make_two_tone_image(0, 255, 49)),
            make_raster_row("0_1_0_dull.jpg", make_two_tone_image(100, 119)),
            make_raster_row("red.png", np.full((1, 1, 3), (255, 0, 0))),
            make_raster_row("grey.png", rng.integers(256, size=(3, 7, 1))),
            make_raster_row("alpha.png", rng.integers(256, size=(7, 3, 4))),
            ("70_0_0_short.jpg", 60, 60, 3, b"\1"),
            ("two_channels", 1, 1, 2, b"\1\2"),
            ("negative", -1, -1, 1, b"\1"),
            ("huge", 2**31 - 1, 2**30, 4, b""),
            ("no_size", None, 1, 1, b"\1"),
            ("no_pixels", 1, 1, 1, None),
        ]
    )


def _emails() -> pa.Table:
    """Build word counts with no spam, empty emails, a negative count and words that never occur."""
    rng = np.random.default_rng(3)
    words = [
        "e",
        "free",
        "money",
        "text",
        "label",
        "value",
        "n",
        *[f"w{c}" for c in "abcdefghij"],
    ]
    counts = rng.integers(6, size=(len(words), 24)) * (
        rng.random((len(words), 24)) < 0.6
    )
    counts[:, :6], counts[-2:], counts[0, 5], counts[1, 7] = 0, 0, 2, -2
    word_cols = {
        word: pa.array(row, mask=rng.random(24) < 0.1)
        for word, row in zip(words, counts)
    }
    return pa.table(
        {
            "row_id": rng.permutation(24) * 3,
            "email_no": ["Mail 1", None] * 12,
            **word_cols,
            "prediction": pa.array([0, 0, None, 0, 2, 0] * 4, pa.int32()),
        }
    )


def _documents() -> pa.Table:
    texts = ["Aa bb aa", "aa x", None, "", "?!", "ÉTÉ été l'eau_2 aa-BB"] * 5
    return pa.table({"doc_id": range(60, 0, -2), "text": texts})


def write_edge_case_tables(output_dir: Path) -> None:
    """Write an edge-case version of every table that the built-in queries read."""
    sine_wave = np.sin(np.arange(50.0))
    business_table = pa.table(
        {
            "id": [1, 1, None, 2],
            "value": [0.0, -0.0, nan, inf],
            "kind": ["a", "A", "a", None],
            "note": ["x", "y", "x", "y"],
            "at": _make_timestamps(4),
        }
    )
    tables = {
        "population": _population(),
        "population_files": make_file_table(
            {
                "a.csv": f"{CENSUS_HEADER}\nx,NA\n{',' * 9}\n".encode(),
                "b.csv": b"",
                "c.CSV": b"h\n1",
            }
        ),
        "signal_samples": _signal_samples(),
        "recording_files": make_file_table(
            {
                "Noise_1.mat": build_mat_file({"X_DE_time": sine_wave}),
                "IR1_x.mat": build_mat_file({"X_DE_time": [nan, inf]}),
                "B01_0.mat": build_mat_file({"X_DE_time": np.zeros(0)}),
                "OR1_0.mat": build_mat_file({"X_DE_time": sine_wave})[:-9],
                "OR2_0.MAT": build_mat_file({"X_DE_time": sine_wave}),
                "B112_1.mat": b"",
            }
        ),
        "image_listing": _image_listing(),
        "image_files": make_file_table(
            {
                "30_0_0_a.jpg": encode_png(make_two_tone_image(20, 40)),
                "9_2_0_b.jpg": b"",
                "c.jpg": b"<html>",
            }
        ),
        "image_rasters": _image_rasters(),
        "emails": _emails(),
        "search_queries": pa.table(
            {
                "query_id": [4, 1, 2, 3],
                "query_text": ["FREE,\tmoney money", None, "e", "empty"],
            }
        ),
        "documents": _documents(),
        "labels": pa.table(
            {
                "doc_id": [60, 58, 56, 54, 7],
                "toxic": pa.array([0, None, 1, 0, 2], pa.int32()),
            }
        ),
        "benchmark": pa.table({"item_id": [1, 2, 3], "text": ["bb BB aa", None, "zz"]}),
        "conversations": pa.table(
            {
                "role": [*["user"] * 7, "User", None],
                "text": ["bb aa", "bb aa", "BB aa ", "", None, "zz", "ÉTÉ", "aa", "aa"],
            }
        ),
        **dict.fromkeys(["customer", "orders", "lineitem", "events"], business_table),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
