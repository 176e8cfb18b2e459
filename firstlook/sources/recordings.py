"""Decode MAT recordings into signal samples on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firstlook.functions.recordings import (
    RECORDING_SUFFIX,
    fault_class,
    has_fault_prefix,
    parse_load_hp,
)
from firstlook.sources.files import read_files
from firstlook.sources.mat_files import read_signal

# Substring of the MAT variable name that identifies the drive-end accelerometer signal.
DRIVE_END_CHANNEL = "DE_time"
# Split long signals into blocks to bound the row size regardless of recording length.
BLOCK_SAMPLES = 16_384
_BLOCKS_PER_BATCH = 128

_BLOCK = pa.schema(
    {
        "recording": pa.string(),
        "length": pa.int64(),
        "start": pa.int64(),
        "amplitudes": pa.list_(pa.float64()),
        "problem": pa.string(),
    }
)


def label_recordings(files: DataFrame) -> DataFrame:
    """Filter to MAT files of a known fault class and add ``recording``, ``fault_class`` and ``load_hp``."""
    file_name = F.col("file_name")
    recording = F.left(file_name, F.length(file_name) - len(RECORDING_SUFFIX))
    return files.where(
        file_name.endswith(RECORDING_SUFFIX) & has_fault_prefix(file_name)
    ).withColumns(
        {
            "recording": recording,
            "fault_class": fault_class(file_name),
            "load_hp": parse_load_hp(recording),
        }
    )


def decode_recordings(
    files: DataFrame,
    channel: str = DRIVE_END_CHANNEL,
    decode: Callable[[bytes, str], np.ndarray] = read_signal,
) -> DataFrame:
    """Decode classified MAT files into ``(recording, length, start, amplitudes, problem)`` blocks.

    Each file produces exactly one row with ``start`` 0. If ``decode`` raises ``ValueError``, that
    row has the error message in ``problem`` and null ``amplitudes``.
    """

    def decode_to_blocks(recording: str, content: bytes) -> list[tuple]:
        try:
            signal = decode(content, channel)
        except ValueError as error:
            return [(recording, None, 0, None, str(error))]
        return [
            (recording, len(signal), start, signal[start : start + BLOCK_SAMPLES], None)
            for start in range(0, max(len(signal), 1), BLOCK_SAMPLES)
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            block
            for batch in batches
            for recording, content in zip(batch["recording"], batch["content"])
            for block in decode_to_blocks(recording.as_py(), content.as_py())
        )
        while chunk := list(islice(rows, _BLOCKS_PER_BATCH)):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*chunk), _BLOCK.types)
            ]
            yield pa.record_batch(arrays, schema=_BLOCK)

    labelled_df = label_recordings(files).select("recording", "content")
    return labelled_df.mapInArrow(decode_batches, from_arrow_schema(_BLOCK))


def explode_blocks(blocks: DataFrame, max_samples: int | None = None) -> DataFrame:
    """Explode blocks into ``idx``/``amplitude`` rows, optionally the first ``max_samples`` per recording."""
    if max_samples is not None:
        blocks = blocks.where(F.col("start") < max_samples).withColumn(
            "amplitudes",
            F.slice("amplitudes", 1, (max_samples - F.col("start")).cast("int")),
        )
    passthrough_cols = [
        name
        for name in blocks.columns
        if name not in ("start", "amplitudes", "problem")
    ]
    exploded_df = blocks.select(
        "*", F.posexplode("amplitudes").alias("offset", "amplitude")
    )
    return exploded_df.selectExpr(
        *passthrough_cols, "start + offset AS idx", "amplitude"
    )


def get_unreadable_recordings(blocks: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``problem`` of every file that failed to decode."""
    file_name = F.concat("recording", F.lit(RECORDING_SUFFIX))
    return blocks.where("problem IS NOT NULL").select(
        file_name.alias("file_name"), "problem"
    )


def read_signals(
    spark: SparkSession, source: DataFrame | str, channel: str = DRIVE_END_CHANNEL
) -> DataFrame:
    """Read the samples of all decodable, classified recordings in a directory or DataFrame of files."""
    blocks = decode_recordings(read_files(spark, source, RECORDING_SUFFIX), channel)
    return explode_blocks(blocks).select("recording", "idx", "amplitude")
