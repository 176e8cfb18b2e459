"""Tests for signal dropout detection and data drift against pure Python references."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from firstlook import cli
from firstlook.operators import dropouts
from firstlook.operators.drift import column_drift
from firstlook.queries import census_jobs
from firstlook.scratch import create_literal_table
from firstlook.sources.tables import SAMPLES_SCHEMA
from tests.support import (
    assert_rows,
    read_csv_records,
    write_files,
    parse_number,
    parse_census_csv,
    rows,
    read_table_rows,
)

MISSING_ROW = "no row"


def reference_dropouts(name: str, signal: list) -> list[tuple]:
    kinds, runs, start = [], [], 0
    for value, run in itertools.groupby(signal):
        length = len(list(run))
        if value == MISSING_ROW:
            kinds += ["absent"] * length
        elif value is None or not math.isfinite(value):
            kinds += ["invalid"] * length
        else:
            kinds += ["stuck" if length >= 12 else "sound"] * length
    for kind, run in itertools.groupby(kinds):
        length = len(list(run))
        runs.append((name, start, start + length - 1, kind, length, length / 12000))
        start += length
    return runs


@pytest.mark.parametrize("block", [5, 32, 2**16])
def test_sample_runs_are_independent_of_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(dropouts, "BLOCK_POSITIONS", block)
    rng = random.Random(block)
    samples = [("only before", -1, 1.0)]
    expected = []
    values = [MISSING_ROW, None, math.nan, math.inf, 0.0, -0.0, 1.0, 2.0, 3.0, 4.0]
    for name in map(str, range(40)):
        runs = (
            [rng.choice(values)] * n
            for n in rng.choices([1, 1, 2, 6, 11, 12, 70], k=30)
        )
        signal = [*itertools.chain(*runs), 1.0]
        samples += [
            (name, idx, value)
            for idx, value in enumerate(signal)
            if value != MISSING_ROW
        ]
        samples += [(name, -idx, 1.0) for idx in range(1, 12)]
        expected += reference_dropouts(name, signal)
    rng.shuffle(samples)
    assert_rows(
        dropouts.find_sample_runs(create_literal_table(spark, samples, SAMPLES_SCHEMA)),
        expected,
    )


def test_large_gap_is_reported_as_one_row_without_expansion(spark, tmp_path):
    samples = create_literal_table(
        spark, [("a", 10**15, 1.0), ("a", 10**17, None)], SAMPLES_SCHEMA
    )
    samples.write.parquet(f"{tmp_path}/in")
    cli.main(["dropouts", f"{tmp_path}/in", str(tmp_path)])
    runs_df = spark.read.parquet(f"{tmp_path}/stretches").orderBy("start_idx")
    expected = [
        ("absent", 10**15),
        ("sound", 1),
        ("absent", 10**17 - 10**15 - 1),
        ("invalid", 1),
    ]
    assert rows(runs_df.select("kind", "positions")) == expected
    assert rows(dropouts.find_sample_runs(samples.limit(0))) == []


def reference_drift(name: str, base: list, new: list) -> tuple:
    def is_valid(value) -> bool:
        return isinstance(value, str) or value is not None and math.isfinite(value)

    base_valid, new_valid = (sorted(filter(is_valid, sample)) for sample in (base, new))
    samples = ((base_valid, base), (new_valid, new))
    missing_pcts = [
        100 - 100 * len(valid) / len(raw) if raw else None for valid, raw in samples
    ]
    if not base_valid or not new_valid:
        distance = unseen = None
    elif isinstance(base_valid[0], str):
        a, b = Counter(base_valid), Counter(new_valid)
        distance = (
            sum(
                abs(a[key] / len(base_valid) - b[key] / len(new_valid)) for key in a | b
            )
            / 2
        )
        unseen = sum(key not in a for key in new_valid)
    else:
        a, b = (
            np.searchsorted(sample, base_valid + new_valid, "right") / len(sample)
            for sample in (base_valid, new_valid)
        )
        distance = float(abs(a - b).max())
        unseen = sum(not base_valid[0] <= x <= base_valid[-1] for x in new_valid)
    return name, len(base_valid), len(new_valid), *missing_pcts, distance, unseen


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_census_drift_matches_python_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    base_rows = read_table_rows(input_dir, "population")
    new_records = parse_census_csv(input_dir)
    for col_idx, (name, dtype) in enumerate(
        census_jobs.CENSUS_CSV_TYPES.items(), start=2
    ):
        samples = [row[name] for row in base_rows], [
            record[col_idx] for record in new_records
        ]
        if dtype == "double":
            samples = (
                [parse_number(x) if isinstance(x, str) else x for x in sample]
                for sample in samples
            )
        expected.append(reference_drift(name, *samples))
    # Disable AQE partition coalescing so that each column spans several range partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows(census_jobs.population_delivery_drift(session, input_dir), expected)


def test_empty_input_has_null_missing_pct_and_distance(spark):
    df = create_literal_table(
        spark, [(-0.0, "a"), (math.nan, None)], "x double, side string"
    )
    drift = column_drift(df, df.limit(0), ["x"], ["side"])
    assert_rows(drift, [(name, 1, 0, 50.0, None, None, None) for name in df.columns])
    drift = column_drift(df.limit(0), df.limit(0), ["x"], [])
    assert rows(drift) == [("x", 0, 0, None, None, None, None)]


def test_check_delivery_rejects_malformed_records_and_is_idempotent(spark, tmp_path):
    (tmp_path / "base.csv").write_text("row_id,place,people\n1,a,0\n2,b,10\n")
    input_dir = write_files(
        tmp_path / "new", {"x.csv": b"place,people\na,-0.0\nc,11\na,1,EXTRA\n"}
    )
    args = ["check-delivery", input_dir, f"{tmp_path}/out", "--base"]
    for _ in range(2):
        cli.main([*args, f"{tmp_path}/base.csv"])
    drift = read_csv_records(tmp_path / "out" / "drift")
    assert [(row["distance"], row["unseen"]) for row in drift] == [("0.5", "1")] * 2
    assert rows(spark.read.parquet(f"{tmp_path}/out/rejected")) == [
        ("x.csv", 3, 3, "a,1,EXTRA")
    ]
    with pytest.raises(FileNotFoundError):
        cli.main([*args, f"{tmp_path}/absent"])
