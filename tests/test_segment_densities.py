"""Tests that the vibration analysis aggregates densities map-side from the decoded blocks."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from firstlook.operators import signals
from firstlook.plans.vibration_analysis import analyse_vibration
from firstlook.sources.recordings import explode_blocks, read_signals
from tests.support import assert_rows, build_mat_file, capture_physical_plans, rows


@pytest.fixture(scope="module")
def files(spark):
    # These recordings and the corrupt file are synthetic test data.
    recordings = [
        ("IR_long_0.mat", np.r_[np.sin(np.arange(4096)), np.full(20_000, 9.0)]),
        ("IR_flat_1.mat", [2.0, 2.0]),
        ("OR_holes_0.mat", [math.nan, 1.0, math.inf, -3.0, -math.inf]),
        ("OR_invalid_1.mat", [math.nan]),
        ("OR_empty_2.mat", []),
        ("No_twice_0.mat", [0.0, 1.0]),
        ("No_twice_0.mat", [0.0, 1.0]),
        ("B0_shared_0.mat", [0.0, 1.0]),
        ("B0_shared_0.mat", [5.0, 6.0]),
        ("B0_shared_0.mat", [math.nan]),
        ("unclassified.mat", [1.0]),
        (None, [1.0]),
    ]
    mat_files = [
        (name, build_mat_file({"DE_time": signal})) for name, signal in recordings
    ]
    return spark.createDataFrame(
        [*mat_files, ("IR_damaged_2.mat", b"?")], "file_name string, content binary"
    )


@pytest.fixture(scope="module")
def analysis(spark, files, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("vibration")
    with capture_physical_plans(spark) as plans:
        analyse_vibration(spark, files, str(output_dir))
    return output_dir, plans


def test_density_does_not_collect_or_shuffle_samples(analysis):
    (plan,) = (plan for plan in analysis[1] if "/amplitude_density" in plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "collect_list(amplitude" not in plan
    assert shuffle_inputs and not any(
        re.search(r"\b(amplitudes?|value)#", cols) for cols in shuffle_inputs
    )


def test_edge_case_and_duplicate_files_match_sample_level_densities(
    spark, files, analysis
):
    density_df = spark.read.parquet(str(analysis[0] / "amplitude_density"))
    assert density_df.count() == 5 * 60
    assert set(rows(density_df)) == set(
        rows(signals.amplitude_density(read_signals(spark, files)))
    )


def test_multi_block_segment_has_single_amplitude_range(spark):
    blocks_df = spark.createDataFrame(
        [("IR_0", 0, [1.0, None]), ("IR_0", 2, [3.0, 8.0]), ("IR_0", 4, [-7.0])],
        "recording string, start long, amplitudes array<double>",
    )
    samples_df = explode_blocks(signals.with_segment_range(blocks_df, 3), 3)
    density_df = signals.amplitude_density(samples_df, 3, bins=2, ranged=True)
    assert_rows(
        density_df.select("bin_low", "bin_high", "n"), [(1.0, 2.0, 1), (2.0, 3.0, 1)]
    )
