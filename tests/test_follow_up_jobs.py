"""Tests for follow-up jobs: delivery preparation, health screens, label audits, corpus analysis."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pytest

from firstlook import cli, lookups
from firstlook.operators import health
from firstlook.plans.document_analysis import analyse_documents
from firstlook.plans.health_screen import screen_health
from firstlook.queries import census_jobs, images
from firstlook.queries.datasets import ALL_AGE_COLUMNS, CENSUS_CATEGORIES
from firstlook.scratch import create_literal_table
from firstlook.sources.tables import SAMPLES_SCHEMA
from tests.support import (
    assert_rows,
    read_csv_records,
    write_files,
    read_json_records,
    parse_number,
    parse_census_csv,
    encode_png,
    rows,
    run_sql,
    read_table_rows,
    make_two_tone_image,
)


def test_apply_transforms_delivery_using_saved_parameters(spark, tmp_path, monkeypatch):
    training_csv = b"place,people,flat\nb,1,5\na,2,5\na,2,5\n,3,5\nc,4,5\na,100,5\n"
    training_dir = write_files(tmp_path / "sheet", {"sheet.csv": training_csv})
    cli.main(["learn", training_dir, f"{tmp_path}/learned"])
    (tmp_path / "sheet" / "sheet.csv").unlink()

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    input_dir = write_files(
        tmp_path / "in", {"new.csv": b"h\nc,7,5\nz,-9,6\n,x\nb,1,5,surplus\n"}
    )
    cli.main(
        ["apply", input_dir, f"{tmp_path}/out", "--learned-dir", f"{tmp_path}/learned"]
    )

    def standardize(value: float) -> float:
        return (value - 3.4) / statistics.stdev([1, 2, 3, 4, 7])

    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/transformed").drop("file_name"),
        [
            (1, standardize(7), None, 2, 0, 0),
            (2, standardize(-1), None, None, 0, 2),
            (3, standardize(2.5), None, 1, 3, 0),
        ],
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/rejected").select("record_no")) == [
        (4,)
    ]


def test_prepared_census_delivery_matches_pandas(spark, data_dir):
    age_cols = ALL_AGE_COLUMNS
    category_cols = CENSUS_CATEGORIES
    base = pd.DataFrame(read_table_rows(data_dir, "population")).set_index("row_id")
    base[age_cols] = (
        base[age_cols].assign(age_65_up=base.age_65_up.map(parse_number)).astype(float)
    )
    prepared = (
        run_sql(data_dir, census_jobs.PREPARED_WITHOUT_NOISE_SQL)
        .sort_by("row_id")
        .to_pandas()
    )
    medians = base[age_cols].median()
    q1, q3 = map(
        base.loc[prepared.row_id, age_cols].fillna(medians).quantile, (0.25, 0.75)
    )

    new = pd.DataFrame(
        parse_census_csv(data_dir),
        columns=["file_name", "record_no", *category_cols, *age_cols],
    )
    new[age_cols] = new[age_cols].map(parse_number).astype(float)
    clipped = (
        new[age_cols]
        .fillna(medians)
        .clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), axis=1)
    )
    expected = new.iloc[:, :2].join(
        (clipped - prepared[age_cols].mean()) / prepared[age_cols].std()
    )
    for name in category_cols:
        codes = {value: code for code, value in enumerate(prepared[name].unique())}
        expected[name] = (
            new[name].fillna(base[name].mode()[0]).map(codes).astype("Int64")
        )
    expected["missing"] = new.isna().sum(axis=1)
    expected["clipped"] = (new[age_cols].notna() & (new[age_cols] != clipped)).sum(
        axis=1
    )
    assert_rows(
        census_jobs.population_apply_preparation(spark, data_dir), pa.table(expected)
    )


def test_alarm_runs_merge_across_blocks_and_split_at_gaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(health, "STRETCH_WINDOWS", 3)
    amplitudes = {
        "Normal_1": dict(enumerate([1.0, 1.1, 1.2, 1.3, 1.4])),
        "Calib": {
            0: 1.0,
            1: 5.0,
            2: 5.0,
            3: 5.0,
            4: 5.0,
            5: 5.0,
            6: 5.0,
            8: 5.0,
            9: None,
            10: 5.0,
        },
        "IR_1": {7: None},
    }
    samples = [
        (name, 4096 * window + offset, amplitude and sign * amplitude)
        for name, windows in amplitudes.items()
        for window, amplitude in windows.items()
        for offset, sign in enumerate([1, -1])
    ]
    summary = screen_health(
        spark, create_literal_table(spark, samples, SAMPLES_SCHEMA), str(tmp_path)
    )
    assert_rows(
        summary,
        [
            ("Normal_1", True, 5, 5, 0, None, 0),
            ("Calib", False, 10, 9, 8, 4096 / 12000, 6),
            ("IR_1", False, 1, 0, 0, None, 0),
        ],
    )
    alarms = spark.read.parquet(f"{tmp_path}/alarm_windows").select("alarms")
    assert rows(alarms) == [(["peak", "rms"],)] * 8
    ranges = {
        record["metric"]: record
        for record in read_csv_records(tmp_path / "healthy_ranges")
    }
    assert (
        float(ranges["rms"]["upper_fence"]) == pytest.approx(1.9) and len(ranges) == 4
    )


def test_duplicates_with_conflicting_labels_are_listed_for_review(spark, tmp_path):
    png = encode_png(make_two_tone_image(0, 9))
    other_png = encode_png(make_two_tone_image(1, 9))
    files = {
        "28_0_1_b.jpg": png,
        "028_1_1_a.jpg": png,
        "5_0_0_c.jpg": other_png,
        "IMG.jpg": png,
    }
    input_dir = write_files(
        tmp_path / "in", files | {"1_0_0_d.jpg": b"", "2_0_0_e.jpg": b""}
    )
    cli.main(["audit-labels", input_dir, str(tmp_path)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/copies"),
        [
            ("28_0_1_b.jpg", 28, 0, 1, "028_1_1_a.jpg", 2, False, True, False),
            ("028_1_1_a.jpg", 28, 1, 1, "028_1_1_a.jpg", 2, False, True, False),
            ("5_0_0_c.jpg", 5, 0, 0, "5_0_0_c.jpg", 1, False, False, False),
        ],
    )
    assert len(read_csv_records(tmp_path / "review_list")) == 2


def test_label_conflicts_group_images_by_content(spark, data_dir):
    contents = {
        file["file_name"]: file["content"]
        for file in read_table_rows(data_dir, "image_files")
    }
    groups = defaultdict(list)
    for row in images.image_ingest(spark, data_dir).where("readable").collect():
        groups[contents[row.file_name]].append(tuple(row[:4]))
    expected = [
        (
            *image,
            min(group)[0],
            len(group),
            *(len(set(labels)) > 1 for labels in [*zip(*group)][1:]),
        )
        for group in groups.values()
        for image in group
    ]
    assert_rows(images.image_label_conflicts(spark, data_dir), expected)


def test_document_analysis_outputs_match_summary(spark, tmp_path):
    texts = ["bad bad bad the", "the the good", "the", "the one", "The two", None]
    docs = create_literal_table(spark, enumerate(texts), "doc_id long, text string")
    labels = create_literal_table(
        spark, [(0, 1), (1, 0), (2, 7), (5, 0), (99, 1)], "doc_id long, toxic int"
    )
    queries = create_literal_table(spark, [(1, "the")], "item_id long, text string")
    summary = analyse_documents(spark, docs, str(tmp_path), labels, queries)

    assert_rows(summary, [(6, 1, 2, 5, 2.0, 2.0, 70.0, 1, 1, 1, 1)])
    assert read_json_records(tmp_path / "report")[0]["zero_pct"] == 70
    memberships = {
        record["term"]: record["membership"]
        for record in read_csv_records(tmp_path / "frequent_terms")
    }
    assert memberships == {
        "bad": "only_positive",
        "good": "only_negative",
        "the": "shared",
    }
    top_term = {
        "position": "1",
        "term": "bad",
        "positive_mean": "3.0",
        "negative_mean": "0.0",
    }
    assert top_term in read_csv_records(tmp_path / "top_term_means")
    assert len(read_csv_records(tmp_path / "length_histograms")) == 3 * 2 * 40
    assert sorted(
        hit["doc_id"] for hit in read_csv_records(tmp_path / "search")
    ) == list("01234")

    empty_summary = analyse_documents(
        spark, docs.limit(0), str(tmp_path), labels, queries
    )
    assert rows(empty_summary) == [(0, 0, 0, 0, None, None, None, 0, 0, 0, 0)]
    with pytest.raises(FileNotFoundError):
        analyse_documents(spark, f"{tmp_path}/absent", str(tmp_path), labels, queries)
