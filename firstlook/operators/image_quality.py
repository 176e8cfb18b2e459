"""Image quality metrics and checks for rasters ``(file_name, width, height, channels, pixels)``.

Metrics are computed map-side, so pixel data is never shuffled.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstlook.functions import pixels
from firstlook.functions.numbers import percent
from firstlook.functions.randomness import random_bits
from firstlook.operators.categories import combination_frequencies
from firstlook.operators.distributions import histogram, value_ranges
from firstlook.partitioning import limit_partitions
from firstlook.scratch import materialize_lookup_table

QUALITY_CHECKS = ("ok_brightness", "ok_contrast", "ok_size", "ok_all")

_THUMBNAILS_PER_BATCH = 256
_THUMBNAIL_SCHEMA = (
    "file_name string, source_width int, source_height int, thumbnail binary"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds that an image must meet to pass the quality checks."""

    min_brightness: float = 30
    max_brightness: float = 230
    min_contrast: float = 10
    min_side: int = 50


def filter_valid_rasters(rasters_df: DataFrame) -> DataFrame:
    """Keep rows whose pixel data is consistent with their dimensions."""
    return rasters_df.where(pixels.is_valid_raster())


def image_metrics(rasters_df: DataFrame) -> DataFrame:
    """Replace channels and pixels with ``brightness`` and ``contrast`` (null if invalid)."""
    exposure_df = rasters_df.withColumn("_exposure", pixels.exposure_stats())
    return exposure_df.select("*", "_exposure.*").drop(
        "channels", "pixels", "_exposure"
    )


def with_quality_flags(
    metrics_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add a boolean column for each of ``QUALITY_CHECKS``, null for images without metrics."""
    brightness = F.col("brightness")
    checks = [
        brightness.between(thresholds.min_brightness, thresholds.max_brightness),
        F.col("contrast") >= thresholds.min_contrast,
        F.when(
            brightness.isNotNull(), F.least("width", "height") >= thresholds.min_side
        ),
    ]
    return metrics_df.withColumns(
        dict(zip(QUALITY_CHECKS, [*checks, checks[0] & checks[1] & checks[2]]))
    )


def quality_report(flags_df: DataFrame) -> DataFrame:
    """Return one row with measured and skipped counts, passes per check and overall pass rate."""
    return flags_df.select(
        F.count("ok_all").alias("measured"),
        F.count_if(F.isnull("ok_all")).alias("skipped"),
        *[F.count_if(check).alias(check) for check in QUALITY_CHECKS],
        percent(F.count_if("ok_all"), F.count("ok_all")).alias("ok_quality_pct"),
    )


def pass_rates(flags_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the pass rate per group, to show whether quality filtering would introduce bias."""
    return flags_df.groupBy(*by).agg(
        F.count("*").alias("images"),
        F.count("ok_all").alias("measured"),
        F.count_if("ok_all").alias("passed"),
        percent(F.count_if("ok_all"), F.count("ok_all")).alias("pass_pct"),
    )


def quality_histograms(metrics_df: DataFrame, bins: int = 25) -> DataFrame:
    """Compute brightness and contrast histograms and means from materialized ``image_metrics``."""
    metric_cols = ["brightness", "contrast"]
    ranges_df = value_ranges(metrics_df, metric_cols)
    histogram_df = histogram(metrics_df, metric_cols, bins, ranges=ranges_df)
    return histogram_df.join(ranges_df, "column_name").selectExpr(
        "column_name AS metric",
        "bin",
        "bin_low",
        "bin_high",
        "n",
        "mean AS metric_mean",
    )


def resolution_profile(images_df: DataFrame) -> DataFrame:
    """Return the count and percentage of images for each ``(width, height)``."""
    return combination_frequencies(images_df, ["width", "height"])


def estimate_quality(
    rasters_df: DataFrame,
    n: int = 500,
    seed: int = 42,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row with the mean brightness and pass rate of ``n`` randomly sampled valid images.

    Valid images are counted and sampled in a single pass. Each task retains and measures at most
    the ``n`` images with the lowest random sort keys, so pixel data is never shuffled.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir, row_count = [], 0
        for batch in batches:
            combined = pa.concat_batches([*reservoir, batch])
            order = pc.sort_indices(
                combined, [("ticket", "ascending"), ("file_name", "ascending")]
            )
            reservoir = [combined.take(order[:n])]
            row_count = row_count + len(batch)
        for sample in reservoir:
            exposure = pixels.compute_exposure_batch(
                *sample.select(pixels.RASTER_COLUMNS).columns
            )
            row_counts = pa.array([row_count] + [0] * (len(sample) - 1))
            sample = sample.select(["ticket", "file_name", "width", "height"])
            yield sample.append_column("exposure", exposure).append_column(
                "seen", row_counts
            )

    sort_key = random_bits(F.col("file_name"), seed).alias("ticket")
    valid_df = filter_valid_rasters(rasters_df).select(
        sort_key, "file_name", *pixels.RASTER_COLUMNS
    )
    schema = f"""ticket bigint, file_name string, width int, height int,
                 exposure struct<{pixels.EXPOSURE_FIELDS}>, seen bigint"""
    candidates_df = materialize_lookup_table(
        valid_df.mapInArrow(sample_partition, schema)
    )
    sample_df = limit_partitions(candidates_df).orderBy("ticket", "file_name").limit(n)
    estimate_df = with_quality_flags(
        sample_df.select("*", "exposure.*"), thresholds
    ).select(
        F.count("*").alias("sampled"),
        F.avg("brightness").alias("avg_brightness"),
        percent(F.count_if("ok_all"), F.count("*")).alias("ok_quality_pct"),
    )
    valid_count = candidates_df.select(F.coalesce(F.sum("seen"), F.lit(0))).scalar()
    return estimate_df.select(valid_count.alias("usable"), "*")


def image_thumbnails(
    rasters_df: DataFrame, width: int = 100, height: int = 100
) -> DataFrame:
    """Resize each valid image to fixed-size RGB bytes (bicubic, ignoring aspect ratio)."""
    schema = StructType.fromDDL(_THUMBNAIL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def resize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_weights = functools.lru_cache(512)(pixels.bicubic_weights)

        def resize_image(file_name: str, planes: np.ndarray) -> tuple:
            _, src_height, src_width = planes.shape
            thumbnail = pixels.resize(
                planes, get_weights(src_width, width), get_weights(src_height, height)
            )
            return file_name, src_width, src_height, thumbnail

        thumbnails = itertools.starmap(resize_image, pixels.assemble_images(batches))
        while rows := list(itertools.islice(thumbnails, _THUMBNAILS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return pixels.split_pixel_chunks(filter_valid_rasters(rasters_df)).mapInArrow(
        resize_batches, schema
    )
