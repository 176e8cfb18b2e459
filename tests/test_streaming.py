"""Tests for streaming jobs with out-of-order batches, failures and checkpoint recovery."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstlook import cli
from firstlook.queries import streams
from firstlook.streaming import emails, images, sinks, vibration
from tests.support import assert_rows, build_mat_file, rows, run_sql

STREAM_CASES = {
    "signal-seconds": (
        "signal_samples",
        vibration.SECONDS_SCHEMA,
        streams.SIGNAL_SECONDS_SQL,
    ),
    "image-intake": ("image_listing", images.INTAKE_SCHEMA, streams.IMAGE_INTAKE_SQL),
    "image-quality": ("image_rasters", images.ROUTED_SCHEMA, streams.IMAGE_ROUTING_SQL),
    "email-terms": ("emails", emails.TERM_TOTALS_SCHEMA, streams.EMAIL_TERM_TOTALS_SQL),
}


def delete_last_commit(table_path: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    commits_dir = Path(f"{table_path}_checkpoint") / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("kind", STREAM_CASES)
def test_restarted_stream_counts_each_row_exactly_once(
    spark, awkward_dir, tmp_path, kind
):
    source_name, schema, expected_sql = STREAM_CASES[kind]
    source = pq.read_table(f"{awkward_dir}/{source_name}.parquet")
    batch_indices = np.array_split(
        np.random.default_rng(1).permutation(source.num_rows), 2
    )
    input_dir = tmp_path / "inbox"
    table_path = tmp_path / kind.replace("-", "_")
    input_dir.mkdir()

    pq.write_table(source.take(batch_indices[0]), input_dir / "first.parquet")
    cli.run_stream(spark, str(input_dir), str(tmp_path), kind)
    delete_last_commit(table_path)
    pq.write_table(source.take(batch_indices[1]), input_dir / "late.parquet")
    os.utime(input_dir / "late.parquet", (1e9, 1e9))
    cli.run_stream(spark, str(input_dir), str(tmp_path), kind)

    assert_rows(
        sinks.read_result(spark, str(table_path), schema),
        run_sql(awkward_dir, expected_sql),
    )


def test_each_new_recording_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_path = tmp_path / "recording_features"
    (input_dir / "drafts").mkdir(parents=True)
    (input_dir / "IR1_0.mat").write_bytes(
        build_mat_file({"X_DE_time": [2.0, -2.0] * 2500})
    )
    (input_dir / "IR2_0.mat").write_bytes(b"not a recording")
    (input_dir / "drafts" / "IR3_0.mat").write_bytes(
        build_mat_file({"X_DE_time": [1.0]})
    )
    cli.run_stream(spark, str(input_dir), str(tmp_path), "recording-features")
    delete_last_commit(table_path)
    (input_dir / "OR1_0.mat").write_bytes(build_mat_file({"X_DE_time": [3.0]}))
    cli.run_stream(spark, str(input_dir), str(tmp_path), "recording-features")

    assert_rows(
        sinks.read_result(spark, str(table_path), vibration.FEATURES_SCHEMA),
        [
            ("IR1_0", "IR", 5000, 2.0, 2.0, 1.0, -2.0),
            ("OR1_0", "OR", 1, 3.0, 3.0, 1.0, None),
        ],
    )


def test_email_stream_starts_on_empty_input_and_persists_vocabulary(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    cli.run_stream(
        spark, str(input_dir), str(tmp_path), "email-terms", words=["win", "memo"]
    )
    email = {"row_id": [1], "email_no": ["a"], "memo": [2], "win": [5]}
    pq.write_table(
        pa.table({**email, "prediction": pa.array([1], pa.int32())}),
        input_dir / "a.parquet",
    )
    cli.run_stream(spark, str(input_dir), str(tmp_path), "email-terms")

    totals_df = sinks.read_result(
        spark, f"{tmp_path}/email_terms", "term string, total bigint"
    )
    assert_rows(totals_df, [("win", 5), ("memo", 2)])
    with pytest.raises(ValueError, match="other words"):
        cli.run_stream(
            spark, str(input_dir), str(tmp_path), "email-terms", words=["memo", "win"]
        )


def test_failed_batch_leaves_previous_result_readable(spark, tmp_path):
    write_batch = sinks.make_overwrite_writer(f"{tmp_path}/table")
    write_batch(spark.range(1), 0)
    with pytest.raises(Exception, match="lost"):
        write_batch(spark.range(1).selectExpr("bigint(raise_error('lost')) AS id"), 1)
    assert rows(sinks.read_result(spark, f"{tmp_path}/table", "id bigint")) == [(0,)]


@pytest.fixture
def feed(spark, tmp_path):
    """Return helpers to stream one sample per given recording name and read the sample counts."""
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "signal_seconds")
    input_dir.mkdir()

    def run_batch(names: str) -> None:
        samples = [
            {"recording": f"IR{name}", "idx": 0, "amplitude": 1.0} for name in names
        ]
        samples.append({"recording": "no class", "idx": 0, "amplitude": 1.0})
        pq.write_table(
            pa.Table.from_pylist(samples),
            input_dir / f"{len(os.listdir(input_dir))}.parquet",
        )
        cli.run_stream(spark, str(input_dir), str(tmp_path), "signal-seconds")

    def read_counts() -> list[tuple[str, int]]:
        counts = rows(
            sinks.read_result(spark, table_path, "recording string, samples bigint")
        )
        return sorted((name[2:], sample_count) for name, sample_count in counts)

    return run_batch, read_counts


def test_late_sample_reads_and_rewrites_only_its_partition(feed, tmp_path):
    run_batch, read_counts = feed
    run_batch("")
    assert read_counts() == []
    run_batch("ab")
    # Corrupt the data files for the initial keys to verify that later batches never touch them.
    files = tmp_path.glob("signal_seconds*/part=*/**/*.parquet")
    backups = {path: path.read_bytes() for path in files}
    for path in backups:
        path.write_bytes(b"unreadable")
    run_batch("cdd")
    run_batch("ce")
    for path, content in backups.items():
        assert path.read_bytes() == b"unreadable"
        path.write_bytes(content)
    assert backups and read_counts() == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
        ("d", 2),
        ("e", 1),
    ]


def test_crash_during_partition_overwrite_loses_no_data(feed, tmp_path):
    run_batch, read_counts = feed
    run_batch("ab")
    run_batch("ac")
    delete_last_commit(tmp_path / "signal_seconds")
    for path in tmp_path.glob("signal_seconds/part=*/*"):
        path.unlink()
    run_batch("")
    assert read_counts() == [("a", 2), ("b", 1), ("c", 1)]
