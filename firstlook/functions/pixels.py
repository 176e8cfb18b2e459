"""Exposure statistics and resizing for rasters, computed with NumPy per Arrow batch.

A raster is ``width`` x ``height`` x ``channels`` bytes in row-major order from the top left.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RASTER_COLUMNS = ("width", "height", "channels", "pixels")
EXPOSURE_FIELDS = "brightness double, contrast double"

_BICUBIC_COEFFICIENT = -0.5
PIXEL_CHUNK_BYTES = 1024


def is_valid_raster() -> Column:
    """Return whether a row holds a valid greyscale, RGB or RGBA image; never null."""
    return F.expr("""coalesce(width > 0 AND height > 0 AND channels IN (1, 3, 4)
                    AND length(pixels) = double(width) * height * channels, false)""")


def _to_planes(data: bytes | pa.Buffer, shape: tuple[int, int, int]) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(shape).transpose(2, 0, 1)[:3]


def decode_rasters(
    width: pa.Array, height: pa.Array, channels: pa.Array, pixels: pa.Array
) -> Iterator[np.ndarray | None]:
    """Yield each valid raster as one greyscale or three RGB planes; ``None`` for null pixels."""
    shapes = zip(height.to_pylist(), width.to_pylist(), channels.to_pylist())
    for shape, data in zip(shapes, pixels):
        yield _to_planes(data.as_buffer(), shape) if data.is_valid else None


def split_pixel_chunks(rasters: DataFrame) -> DataFrame:
    """Explode valid rasters into one row per pixel chunk (the ``piece`` column), in order.

    Spark sends thousands of rows per Arrow batch, so rows must be small to keep batches small.
    """
    # Binding the pixels to a lambda variable reads them once per row instead of once per chunk.
    chunks_sql = f"""flatten(transform(array(pixels), whole -> transform(
        sequence(1, length(whole), {PIXEL_CHUNK_BYTES}), at -> substring(whole, at, {PIXEL_CHUNK_BYTES}))))"""
    shape_cols = "width", "height", "channels"
    return rasters.selectExpr(
        "file_name", *shape_cols, f"explode_outer({chunks_sql}) AS piece"
    )


def assemble_images(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield ``(file_name, planes)`` per image in a partition of ``split_pixel_chunks`` output."""
    buffer = bytearray()
    for batch in batches:
        chunk_lengths, row = pc.binary_length(batch["piece"]).to_numpy(), 0
        chunk_ends = np.cumsum(chunk_lengths)
        while row < len(batch):
            shape = tuple(
                batch[name][row].as_py() for name in ("height", "width", "channels")
            )
            image_end = (
                chunk_ends[row] - chunk_lengths[row] + math.prod(shape) - len(buffer)
            )
            stop = int(np.searchsorted(chunk_ends, image_end)) + 1
            buffer += b"".join(batch["piece"][row:stop].to_pylist())
            if stop <= len(batch):
                yield batch["file_name"][row].as_py(), _to_planes(buffer, shape)
                buffer = bytearray()
            row = stop


def _compute_exposure(planes: np.ndarray) -> tuple[float, float]:
    # Sums and sums of squares of bytes are exact, so an image exactly at a threshold still passes.
    values = planes.astype(np.float64, order="C").reshape(len(planes), -1)
    num_pixels = values.shape[1]
    sums = [int(total) for total in values.sum(axis=1)]
    stddevs = [
        math.sqrt((num_pixels * int(plane @ plane) - total * total) / num_pixels**2)
        for plane, total in zip(values, sums)
    ]
    return sum(sums) / values.size, sum(stddevs) / len(stddevs)


def compute_exposure_batch(
    width: pa.Array, height: pa.Array, channels: pa.Array, pixels: pa.Array
) -> pa.Array:
    """Compute ``exposure_stats`` for each raster in an Arrow batch."""
    stats = [
        (None, None) if planes is None else _compute_exposure(planes)
        for planes in decode_rasters(width, height, channels, pixels)
    ]
    return pa.array(
        stats, pa.struct({"brightness": pa.float64(), "contrast": pa.float64()})
    )


def exposure_stats() -> Column:
    """Return a struct of ``brightness`` and ``contrast``, both null for an invalid raster.

    Brightness is the mean and contrast the population standard deviation, each computed per
    colour channel and then averaged.
    """
    exposure_udf = F.arrow_udf(compute_exposure_batch, EXPOSURE_FIELDS)
    return exposure_udf(
        "width", "height", "channels", F.when(is_valid_raster(), F.col("pixels"))
    )


def bicubic_weights(source: int, target: int) -> np.ndarray:
    """Return the ``target`` x ``source`` matrix for one axis; the kernel widens to downsample."""
    scale = source / target
    centres = (np.arange(target)[:, None] + 0.5) * scale
    x = np.abs(np.arange(source) + 0.5 - centres) / max(scale, 1.0)
    a = _BICUBIC_COEFFICIENT
    near = ((a + 2) * x - (a + 3)) * x * x + 1
    far = a * (((x - 5) * x + 8) * x - 4)
    weights = np.select([x < 1, x < 2], [near, far])
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def resize(planes: np.ndarray, x_weights: np.ndarray, y_weights: np.ndarray) -> bytes:
    """Resample an image horizontally, then vertically, and return its RGB bytes."""
    resized_x = np.rint(planes.astype(np.float32, order="C") @ x_weights.T).clip(0, 255)
    resized = np.rint(y_weights @ resized_x).clip(0, 255).astype(np.uint8)
    return np.stack(
        [resized[channel % len(resized)] for channel in range(3)], axis=2
    ).tobytes()
