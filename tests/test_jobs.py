"""End-to-end tests that run the jobs through the CLI on small input directories."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstlook import cli, partitioning, scratch
from firstlook.operators.chart_points import ChartPoints
from firstlook.operators.ranking import preview
from firstlook.plans.email_analysis import analyse_emails
from firstlook.plans.table_analysis import analyse_table
from firstlook.plans.table_preparation import prepare_table
from firstlook.queries import images, streams, vibration
from firstlook.sources.mat_files import read_signal
from firstlook.sources.tables import read_keyed_table
from tests.support import (
    assert_rows,
    read_csv_records,
    read_json_records,
    build_mat_file,
    encode_png,
    rows,
    read_table_rows,
    make_two_tone_image,
)


def test_table_analysis_of_csv_writes_consistent_outputs(spark, tmp_path):
    lines = ["Country Name,young,a.b,old,kind"]
    for n in range(40):
        lines.append(
            f"place {n},{n},{n * n % 17},{n % 7 if n % 9 else '...'},{'xy'[n % 2]}"
        )
    (tmp_path / "in.csv").write_text("\n".join([*lines, lines[5], "far,9000,NA,1,"]))
    out = tmp_path / "out"
    cli.main(["table", str(tmp_path / "in.csv"), str(out)])

    numeric_cols = ["young", "a.b", "old", "row_total"]
    assert read_json_records(out / "report") == [
        {
            "shape_before": {"rows": 42, "columns": 5},
            "shape_after": {"rows": 41, "columns": 12},
            "missing_cells": 2,
            "duplicates_removed": 1,
            "entity_column": "Country Name",
            "numeric_columns": numeric_cols,
            "categorical_columns": [
                *["Country Name", "kind"],
                *["total_band", "dominant_measure", "young_band"],
            ],
            "identifier_columns": [],
        }
    ]
    (summary,) = read_csv_records(out / "summary")
    for name in ("high_total", "first_median", "both_medians"):
        assert (
            len(read_csv_records(out / f"filter_{name}"))
            == int(summary[f"{name}_rows"])
            > 0
        )
    preview_dirs = sorted(out.glob("preview_*"))
    assert len(preview_dirs) == 8
    for preview_dir in preview_dirs:
        countries = [record["Country Name"] for record in read_csv_records(preview_dir)]
        assert countries == [f"place {n}" for n in range(20)], preview_dir.name
    codes = [
        record["kind_label"]
        for record in read_csv_records(out / "preview_label_encoded")
    ]
    assert codes == ["0", "1"] * 10
    assert read_csv_records(out / "preview_one_hot")[0]["kind_x"] == "true"
    assert len(read_csv_records(out / "correlations")) == 16
    assert len(read_csv_records(out / "histograms")) == 4 * 30
    assert len(read_csv_records(out / "histograms_cleaned")) == (4 + 2) * 25
    assert sorted(
        box["column_name"] for box in read_csv_records(out / "box_stats")
    ) == sorted(numeric_cols)
    points = ChartPoints(spark.read.parquet(str(out / "chart_points"))).box_points()
    assert_rows(points, [(42, "young", 9000.0), (42, "row_total", 9001.0)])
    thresholds = [
        list(record.values()) for record in read_csv_records(out / "filter_thresholds")
    ]
    assert (
        len(thresholds) == 4
        and ["filter_first_median", "young", "20.0", "21"] in thresholds
    )
    assert spark.read.parquet(str(out / "line_series")).count() == 42
    assert not list(Path(scratch.get_scratch_root(spark)).glob("firstlook-work-*"))


def test_ingested_csv_files_can_be_prepared(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("place,people\nx,1\ny,n/a\n,3\n")
    out = tmp_path / "out"
    cli.main(
        [
            "ingest-csv",
            str(tmp_path / "in"),
            str(out),
            "--types",
            "place:string,n:double",
        ]
    )
    cli.main(
        [
            "prepare",
            str(out / "records"),
            str(out),
            "--key",
            "record_no",
            "--measures",
            "n",
        ]
    )
    prepared = spark.read.parquet(str(out / "prepared")).select(
        "record_no", "place", "n"
    )
    assert_rows(prepared, [(1, "x", 1.0), (2, "y", 2.0), (3, "x", 3.0)])


def test_rerun_without_numeric_columns_overwrites_all_outputs(spark, tmp_path):
    numeric_df = spark.createDataFrame(
        pa.table({"value": [1, 2, 3, 3], "tags": [[1]] * 4})
    )
    text_df = spark.createDataFrame(pa.table({"row_id": ["a", None, "b"]}))
    assert rows(analyse_table(spark, numeric_df, str(tmp_path))) == [
        (4, 2, 0, None, 1, 3, 1, 1, 0, 2, 0)
    ]
    assert rows(analyse_table(spark, text_df, str(tmp_path))) == [
        (3, 1, 1, "row_id", 1, 2, 0, 1, 0, 0, 0)
    ]
    assert read_csv_records(tmp_path / "histograms") == []
    assert read_csv_records(tmp_path / "filter_first_median") == []


def test_table_analysis_handles_wide_sparse_table_with_mixed_types(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "CAST(id / 3 AS decimal(9, 2)) AS value",
        *[f"int(id = {n}) AS mostly_zero_{n}" for n in range(40)],
        "string(id % 3) AS profile",
        "id % 2 = 0 AS flag",
        "timestamp_seconds(id) AS `the time`",
        "map(id, named_struct('a b', binary(string(id)))) AS nested",
    )
    assert rows(analyse_table(spark, df, str(tmp_path))) == [
        (40, 45, 0, "profile", 0, 40, 42, 4, 10, 20, 20)
    ]
    assert {"profile", "profile_2"} < set(
        read_csv_records(tmp_path / "preview_final")[0]
    )


def test_preparation_preserves_identifiers_and_existing_columns(spark, tmp_path):
    df = spark.range(9).selectExpr(
        "id * id * id AS userId", "id AS age", "'own' AS age_band"
    )
    prepared = prepare_table(spark, df, str(tmp_path))
    assert prepared.columns == [
        "row_id",
        *df.columns,
        "age_noisy",
        "age_band_2",
        "profile",
    ]
    assert_rows(
        prepared.select("row_id", "userId", "age_band"),
        [(n + 1, n**3, "own") for n in range(9)],
    )


@pytest.mark.parametrize(
    "job, table", [(prepare_table, "population"), (analyse_emails, "emails")]
)
def test_key_defaults_to_existing_row_id(spark, awkward_dir, tmp_path, job, table):
    source = f"{awkward_dir}/{table}.parquet"
    assert_rows(
        job(spark, source, f"{tmp_path}/a"),
        job(spark, source, f"{tmp_path}/b", key="row_id"),
    )


@pytest.mark.parametrize("split_bytes", [500, 2**27])
@pytest.mark.parametrize("is_large", [False, True])
def test_surrogate_keys_follow_file_and_row_order(
    spark, tmp_path, monkeypatch, split_bytes, is_large
):
    if is_large:
        monkeypatch.setattr(partitioning, "SMALL_BYTES_PER_CORE", 0)
    for name, values in {"a": range(10), "b": range(10, 900)}.items():
        pq.write_table(
            pa.table({"x": values}), tmp_path / f"{name}.parquet", row_group_size=100
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    df, _ = read_keyed_table(session, str(tmp_path))
    assert_rows(df, [(n + 1, n) for n in range(900)])
    assert all(str(tmp_path) in file for file in df.inputFiles()) == is_large
    assert rows(preview(df, "row_id", 2)) == [(1, 1, 0), (2, 2, 1)]


def test_vibration_analysis_of_directory(spark, tmp_path):
    square_wave = np.tile([1.0, -1.0], 3000)
    files = {
        "Normal_0.mat": build_mat_file({"X_DE_time": square_wave / 3}),
        "IR1_0.mat": build_mat_file({"X_DE_time": square_wave}),
        "IR2_0.mat": build_mat_file({"X_DE_time": square_wave * 2}),
        "IR3_2.mat": build_mat_file({"X_DE_time": [math.nan]}),
        "OR1_1.mat": b"not a recording",
        "Calib_1.mat": b"",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    out = tmp_path / "out"
    cli.main(["vibration", str(tmp_path / "in"), str(out)])

    assert read_json_records(out / "report") == [
        {
            "total_files": 4,
            "sampling_rate_hz": 12000,
            "classes": {
                "IR": {"files": 3, "rms": 1.5, "kurtosis": -2.0},
                "Normal": {"files": 1, "rms": 0.3333, "kurtosis": -2.0},
            },
            "loads_hp": [0, 2],
        }
    ]
    segments = read_csv_records(out / "example_segments")
    assert len(segments) == 2 * 4096
    assert {row["recording"] for row in segments} == {"Normal_0", "IR1_0"}
    assert len(read_csv_records(out / "example_spectra")) == 2 * 3001
    assert len(read_csv_records(out / "feature_box_stats")) == 2 * 4
    assert spark.read.parquet(str(out / "amplitude_density")).count() == 3 * 60
    assert [record["file_name"] for record in read_csv_records(out / "unreadable")] == [
        "OR1_1.mat"
    ]


def load_recording_features(data_dir: str):
    """Yield name, class, signal, segment RMS and kurtosis per readable, classified recording."""
    class_by_prefix = {"No": "Normal", "IR": "IR", "OR": "OR", "B0": "B"}
    for file in read_table_rows(data_dir, "recording_files"):
        name = file["file_name"]
        if not name.endswith(".mat") or name[:2] not in class_by_prefix:
            continue
        try:
            signal = read_signal(file["content"], "DE_time")
        except ValueError:
            continue
        x = signal[:4096][np.isfinite(signal[:4096])]
        rms = float(np.sqrt(np.mean(x**2))) if len(x) else None
        has_variance = len(set(x)) > 1
        kurtosis = (
            float(np.mean((x - x.mean()) ** 4) / x.var() ** 2 - 3)
            if has_variance
            else None
        )
        yield name[:-4], class_by_prefix[name[:2]], signal, rms, kurtosis


def test_vibration_summary_matches_numpy(spark, data_dir):
    recordings = list(load_recording_features(data_dir))
    expected = []
    for fault_class in {recording[1] for recording in recordings}:
        _, _, signals, *features = zip(
            *[rec for rec in recordings if rec[1] == fault_class]
        )
        pooled = np.concatenate(signals)
        x = pooled[np.isfinite(pooled)]
        q1, q3 = np.quantile(x, [0.25, 0.75])
        outlier_count = int(np.sum((x < q1 - 3 * (q3 - q1)) | (x > q3 + 3 * (q3 - q1))))
        size = len(pooled)
        percentages = [100 * (size - len(x)) / size, 100 * outlier_count / size]
        means = [float(np.nanmean(np.array(values, float))) for values in features]
        expected.append(
            (fault_class, len(signals), size, size / 12000, *percentages, *means)
        )
    assert_rows(vibration.vibration_analysis(spark, data_dir), expected)
    assert vibration.recording_ingest(spark, data_dir).count() == sum(
        row[2] for row in expected
    )


def test_streamed_recording_features_match_numpy(spark, data_dir):
    expected = [
        (name, fault_class, len(signal), rms, kurtosis)
        for name, fault_class, signal, rms, kurtosis in load_recording_features(
            data_dir
        )
        if rms is not None
    ]
    features = streams.stream_recording_features(spark, data_dir)
    assert_rows(features.drop("peak", "crest_factor"), expected)


def test_image_analysis_of_directory(spark, tmp_path):
    files = {
        f"{20 + n}_0_1_{n}.jpg.chip.jpg": encode_png(make_two_tone_image(100, 141))
        for n in range(8)
    }
    files |= {
        "30_1_2_a b.jpg": encode_png(make_two_tone_image(9, 9)),
        "95_1_0_b.jpg": b"",
        "IMG_1.jpg": b"x",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    out = tmp_path / "out"
    cli.main(["images", str(tmp_path / "in"), str(out)])

    assert read_json_records(out / "report") == [
        {
            "total_images": 10,
            "male": 8,
            "female": 2,
            "age_min": 20,
            "age_max": 95,
            "measured": 9,
            "avg_brightness": 108.1,
            "ok_quality_pct": 88.9,
        }
    ]
    assert spark.read.parquet(str(out / "example_thumbnails")).count() == 6 + 1
    audit = spark.read.parquet(str(out / "audit_thumbnails")).collect()
    assert len(audit) == 12
    assert [row.thumbnail for row in audit if row.gender == 1] == [
        bytes([9]) * 30_000
    ] * 6
    assert read_csv_records(out / "quality_tests")[0]["ok_size"] == "9"


def test_image_summary_matches_catalog(spark, data_dir):
    catalog = images.image_ingest(spark, data_dir).toArrow().to_pandas()
    measured = catalog[catalog.readable]
    passed = measured.query(
        "30 <= brightness <= 230 and contrast >= 10 and width >= 50 <= height"
    )
    summary = images.image_analysis(spark, data_dir).first()
    assert (summary.total_images, summary.measured) == (len(catalog), len(measured))
    assert summary.avg_brightness == pytest.approx(measured.brightness.mean())
    assert summary.ok_quality_pct == pytest.approx(100 * len(passed) / len(measured))


def test_email_analysis_of_csv(spark, tmp_path):
    lines = ["Email No.,free,text,meeting,e,Prediction"]
    lines += [f"Email {n},{n % 2 * 5},1,{1 - n % 2},,{n % 2}" for n in range(12)]
    lines[1] = lines[1].replace(",0,", ",?,")
    (tmp_path / "emails.csv").write_text("\n".join(lines))
    out = tmp_path / "out"
    column_args = ["--name", "Email No.", "--label", "Prediction"]
    cli.main(["emails", str(tmp_path / "emails.csv"), str(out), *column_args])

    (report,) = read_json_records(out / "report")
    assert (report["spam"], report["ham"], report["missing_cells"]) == (6, 6, 12)
    assert (report["avg_words"], report["tfidf_shape"]) == (4.0, [12, 3])
    hits = sorted(
        read_csv_records(out / "search"), key=lambda hit: (hit["query_no"], hit["rank"])
    )
    email_ids = [int(hit["Email No."].split()[1]) for hit in hits]
    assert email_ids == [1, 3, 5, 7, 9, 0, 2, 4, 6, 8, 0, 1, 2, 3, 4]
    assert len(read_csv_records(out / "length_histograms")) == 3 * 2 * 40
    top_term = {"label": "spam", "rank": "1", "term": "free", "total": "30"}
    assert top_term in read_csv_records(out / "top_terms")


@pytest.mark.parametrize("absent", ["row_id", "email_no", "prediction"])
def test_email_analysis_requires_key_name_and_label_columns(spark, tmp_path, absent):
    df = spark.sql("SELECT 1 AS row_id, 'a' AS email_no, 2 AS win, 1 AS prediction")
    with pytest.raises(ValueError, match=absent):
        analyse_emails(spark, df.drop(absent), str(tmp_path), key="row_id")
