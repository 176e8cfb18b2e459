"""Power spectra of vibration samples.

Spark groups samples into fixed-size segments, and NumPy computes their FFTs on the executors.
Segment size is bounded regardless of recording length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.numbers import is_finite
from firstlook.operators.signals import (
    SAMPLE_RATE_HZ,
    SEGMENT_SAMPLES,
    filter_classified,
    signal_segment,
    window_number,
    with_labels,
)
from firstlook.value_lists import group_into_lists

SPECTRUM_SAMPLES = 16_384


def _collect_segment_agg(position: Column) -> Column:
    """Aggregate a segment into parallel arrays, the fastest layout for Arrow transfer."""
    pairs = F.collect_list(F.struct(position.alias("place"), "amplitude"))
    return F.struct(
        pairs["place"].alias("places"), pairs["amplitude"].alias("amplitudes")
    )


def _iter_segments(gathered: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and amplitudes of each segment, converting null amplitudes to NaN."""
    positions, amplitudes = gathered.flatten()
    end_offsets = np.cumsum(positions.value_lengths().to_numpy())
    positions = positions.flatten().to_numpy()
    amplitudes = amplitudes.flatten().to_numpy(zero_copy_only=False)
    for start, end in pairwise([0, *end_offsets]):
        yield positions[start:end], amplitudes[start:end]


def _spectral_energy(signal: np.ndarray) -> np.ndarray:
    coefficients = np.fft.rfft(signal)
    return coefficients.real**2 + coefficients.imag**2


def _periodograms(gathered: pa.Array) -> pa.Array:
    spectra = [
        (
            _spectral_energy(amplitudes[positions.argsort(kind="stable")])
            / len(amplitudes)
            if np.isfinite(amplitudes).all()
            else np.full(len(amplitudes) // 2 + 1, np.nan)
        )
        for positions, amplitudes in _iter_segments(gathered)
    ]
    return pa.array(spectra, pa.list_(pa.float64()))


def power_spectrum(
    samples: DataFrame,
    n: int = SPECTRUM_SAMPLES,
    fs: float = SAMPLE_RATE_HZ,
    max_hz: float | None = None,
) -> DataFrame:
    """Compute the untapered periodogram of each recording's first ``n`` indices, skipping gaps.

    A segment with a null, NaN or infinite sample keeps its bins, with null power.
    """
    segments = (
        signal_segment(samples, n)
        .groupBy("recording")
        .agg(
            F.count("*").alias("length"),
            _collect_segment_agg(F.col("idx").cast("int")).alias("stretch"),
        )
    )
    periodogram_udf = F.arrow_udf(_periodograms, "array<double>")
    bins = F.posexplode(periodogram_udf("stretch")).alias("bin", "power")
    spectrum = (
        with_labels(segments)
        .select("recording", "fault_class", "length", bins)
        .select(
            "recording",
            "bin",
            "fault_class",
            (F.col("bin") * float(fs) / F.col("length")).alias("frequency_hz"),
            F.nanvl("power", F.lit(None)).alias("power"),
        )
    )
    return (
        spectrum if max_hz is None else spectrum.filter(F.col("frequency_hz") <= max_hz)
    )


def class_spectrum(
    samples: DataFrame, size: int = SEGMENT_SAMPLES, fs: float = SAMPLE_RATE_HZ
) -> DataFrame:
    """Compute each class's power spectrum: total window energy divided by finite sample count.

    Missing and non-finite samples are zero-filled. Samples are packed with ``group_into_lists``
    before the shuffle. Each task sums its windows' spectra and emits one partial sum per class.
    """

    def sum_partition_spectra(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals_by_class: dict[str, dict] = {}
        for batch in batches:
            labels = batch["fault_class"].to_pylist()
            for label, (positions, amplitudes) in zip(
                labels, _iter_segments(batch["stretch"])
            ):
                window = np.zeros(size)
                window[positions] = amplitudes
                acc = totals_by_class.setdefault(
                    label, {"windows": 0, "samples": 0, "energy": 0.0}
                )
                acc["windows"] += 1
                acc["samples"] += len(positions)
                acc["energy"] += _spectral_energy(window)
        if totals_by_class:
            yield pa.RecordBatch.from_pylist(
                [
                    {"fault_class": label, **acc}
                    for label, acc in totals_by_class.items()
                ]
            )

    offset = F.pmod("idx", F.lit(size)).cast("smallint" if size <= 2**15 else "int")
    finite_df = (
        filter_classified(samples)
        .filter(is_finite(F.col("amplitude")))
        .select(
            "recording",
            window_number(size).alias("window"),
            offset.alias("place"),
            "amplitude",
        )
    )
    windows = (
        group_into_lists(finite_df, "recording", "window")
        .groupBy("recording", "window")
        .agg(_collect_segment_agg(F.col("place")).alias("lists"))
    )
    segment = F.struct(F.flatten("lists.places"), F.flatten("lists.amplitudes"))
    partial_sums = (
        with_labels(windows)
        .select("fault_class", segment.alias("stretch"))
        .mapInArrow(
            sum_partition_spectra,
            "fault_class string, windows long, samples long, energy array<double>",
        )
    )
    return (
        partial_sums.select("*", F.posexplode("energy").alias("bin", "bin_energy"))
        .groupBy("fault_class", "bin")
        .agg(
            F.sum("windows").alias("windows"),
            (F.col("bin") * float(fs) / size).alias("frequency_hz"),
            (F.sum("bin_energy") / F.sum("samples")).alias("power"),
        )
    )
