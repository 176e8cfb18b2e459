"""Tests for signal features, spectra and the fault classifier against their definitions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from firstlook.operators import signals, spectra
from firstlook.queries import vibration
from tests.support import assert_rows, rows, run_sql


def make_samples_df(spark, recordings: dict):
    """Build a randomly ordered DataFrame from recordings given as lists or ``{idx: amplitude}``."""
    samples = [
        (name, idx, amplitude if amplitude is None else float(amplitude))
        for name, signal in recordings.items()
        for idx, amplitude in (
            signal.items() if isinstance(signal, dict) else enumerate(signal)
        )
    ]
    table = pa.table([*zip(*samples)], names=["recording", "idx", "amplitude"])
    return spark.createDataFrame(
        table.take(np.random.default_rng(0).permutation(len(samples)))
    )


def reference_power_spectrum(signal) -> list[float]:
    """Return the squared magnitudes of the one-sided DFT, computed by direct summation."""
    n = len(signal)
    cycles = np.outer(np.arange(n // 2 + 1), np.arange(n)) / n
    return (
        np.abs(np.exp(-2j * np.pi * cycles) @ np.asarray(signal, float)) ** 2
    ).tolist()


def test_features_of_square_wave_and_constant_signal(spark):
    samples_df = make_samples_df(
        spark, {"IR_1": [1, -1, math.nan, 1, -1], "B0_x": [0.1] * 999}
    )
    assert_rows(
        signals.signal_features(samples_df),
        [
            ("IR_1", "IR", 1, 4, 0.0, 1.0, 1.0, 1.0, -2.0, 0.0, 1 / (1 + 1e-9)),
            (
                "B0_x",
                "B",
                None,
                999,
                0.1,
                0.0,
                0.1,
                0.1,
                None,
                None,
                0.1 / (0.1 + 1e-9),
            ),
        ],
    )


def test_snr_noise_uses_mean_healthy_variance_not_combined_variance(spark):
    sqrt = math.sqrt
    recordings = {
        "No_0": [1, -1] * 9,
        "No_1": [9 + sqrt(3), 9 - sqrt(3)],
        "OR_0": [0, sqrt(80)],
    }
    snr_df = signals.signal_snr(
        signals.signal_features(make_samples_df(spark, recordings))
    )
    assert snr_df.where("recording = 'OR_0'").first().snr_db == pytest.approx(10)


def test_power_spectrum_matches_reference_dft(spark):
    noise = np.random.default_rng(1).normal(size=80).tolist()
    recordings = {
        "IR_long": noise,
        "IR_odd": noise[:7],
        "IR_gaps": {9: -1, 0: 1, 2: 0, 63: 0},
        "IR_single": [3],
        "IR_late": {64: 1},
    }
    leading_segments = {**recordings, "IR_long": noise[:64], "IR_gaps": [1, 0, -1, 0]}
    del leading_segments["IR_late"]
    expected = [
        (name, k, "IR", k * 12000 / len(signal), energy / len(signal))
        for name, signal in leading_segments.items()
        for k, energy in enumerate(reference_power_spectrum(signal))
    ]
    assert_rows(
        spectra.power_spectrum(make_samples_df(spark, recordings), n=64), expected
    )


def test_invalid_sample_yields_null_power_spectrum(spark):
    samples_df = make_samples_df(spark, {"OR_a": [1, None, 2, 3], "OR_b": [math.inf]})
    spectrum_df = spectra.power_spectrum(samples_df, fs=4, max_hz=1).drop("fault_class")
    assert_rows(
        spectrum_df,
        [("OR_a", 0, 0.0, None), ("OR_a", 1, 1.0, None), ("OR_b", 0, 0.0, None)],
    )


def test_class_spectrum_sums_zero_padded_windows(spark):
    noise = np.random.default_rng(2).normal(size=8 * 30 + 3).tolist()
    recordings = {
        "No_0": noise,
        "No_1": {17: 2, 18: math.nan, 40: None},
        "OR_0": [math.inf],
    }
    windows = [*np.reshape(noise + [0] * 5, (-1, 8)), [0, 2, 0, 0, 0, 0, 0, 0]]
    power = np.sum([reference_power_spectrum(window) for window in windows], axis=0) / (
        len(noise) + 1
    )
    assert_rows(
        spectra.class_spectrum(make_samples_df(spark, recordings), size=8),
        [
            ("Normal", k, len(windows), k * 1500.0, value)
            for k, value in enumerate(power.tolist())
        ],
    )


def test_spectra_of_stored_recordings_conserve_energy(spark, data_dir):
    two_sided_sum = "sum(if(frequency_hz IN (0, 6000), 1, 2) * power)"
    spectrum_df = vibration.signal_power_spectrum(spark, data_dir)
    assert_rows(
        spark.sql(
            f"SELECT recording, {two_sided_sum} FROM {{s}} GROUP BY 1", s=spectrum_df
        ),
        run_sql(
            data_dir,
            f"""SELECT recording, if(count(value) = count(*), sum(value ** 2), NULL)
                FROM ({vibration.LABELLED_SAMPLES_SQL}) WHERE idx < 16384 GROUP BY 1""",
        ),
    )
    spectrum_df = vibration.signal_class_spectrum(spark, data_dir)
    assert_rows(
        spark.sql(
            f"SELECT fault_class, {two_sided_sum} / 4096 FROM {{s}} GROUP BY 1",
            s=spectrum_df,
        ),
        run_sql(
            data_dir,
            f"""SELECT fault_class, avg(value ** 2)
                FROM ({vibration.LABELLED_SAMPLES_SQL}) GROUP BY 1""",
        ),
    )


def test_approx_quartiles_are_within_tolerance_and_outlier_counts_are_exact(
    spark, data_dir
):
    samples = run_sql(data_dir, vibration.LABELLED_SAMPLES_SQL).to_pandas()
    estimates = vibration.signal_outlier_share_approx(spark, data_dir).collect()
    assert len(estimates) == 4
    for row in estimates:
        x = samples.value[samples.fault_class == row.fault_class].dropna()
        for q, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert (x < estimate).sum() <= (q + 0.001) * len(x) + 1
            assert (x <= estimate).sum() >= (q - 0.001) * len(x) - 1
        margin = 3 * (row.q3 - row.q1)
        assert (row.n, row.outliers) == (
            len(x),
            sum(~x.between(row.q1 - margin, row.q3 + margin)),
        )


def test_classifies_faults_at_held_out_load(spark):
    rng = np.random.default_rng(3)
    spikes = np.where(np.arange(500) % 100 == 0, 2.0, 0.0)
    signal_params = {"Normal": (0.1, 0), "OR": (1.0, 0), "IR": (0.1, spikes)}
    recordings = {
        f"{name}_{load}": scale * rng.normal(size=500) + impulses
        for name, (scale, impulses) in signal_params.items()
        for load in ("0", "1", "x", "3")
    }
    recordings["B0_mislabelled_3"] = recordings["OR_3"]
    features_df = signals.moment_features(make_samples_df(spark, recordings))
    predictions_df = signals.classify_faults(features_df).where("split = 'test'")
    assert dict(rows(predictions_df.select("recording", "predicted"))) == {
        "Normal_3": "Normal",
        "OR_3": "OR",
        "IR_3": "IR",
        "B0_mislabelled_3": "OR",
    }


@pytest.mark.parametrize(("trained_on", "predicted"), [("IR_3", None), ("IR_0", "IR")])
def test_classifier_handles_zero_or_one_training_recording(
    spark, trained_on, predicted
):
    features_df = signals.moment_features(
        make_samples_df(spark, {trained_on: [0], "OR_3": [1, 5]})
    )
    assert {
        row.predicted for row in signals.classify_faults(features_df).collect()
    } == {predicted}
