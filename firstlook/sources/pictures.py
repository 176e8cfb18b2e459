"""Decode and measure JPEG and PNG images in the executor JVMs.

Spark's image source uses the JVM's built-in codecs but only reads individual files.
``PictureDecoder`` applies the same codecs to a binary column, so packed tables of files need no
unpacking and the cluster needs no imaging library. The format is detected by content, not by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import with_pushdown_barrier
from firstlook.sources.files import read_files
from firstlook.sources.jvm_functions import call_java

_FULL_SIZE = 2**31 - 1


def _replace_content(
    files: DataFrame, class_name: str, schema: str, *args: Column
) -> DataFrame:
    decoded = call_java(files.sparkSession, class_name, schema, F.col("content"), *args)
    decoded = files.withColumn("_picture", with_pushdown_barrier(decoded))
    return decoded.select("*", "_picture.*").drop("content", "_picture")


def measure_pictures(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``width``, ``height``, ``brightness`` and ``contrast``.

    All four are null for an unreadable file. Images are processed in strips to support any size.
    """
    schema = "width int, height int, brightness double, contrast double"
    return _replace_content(files, "PictureDecoder$Exposure", schema)


def decode_pictures(files: DataFrame, max_side: int = _FULL_SIZE) -> DataFrame:
    """Replace ``content`` with ``width``, ``height``, ``channels`` and ``pixels``.

    All four are null for an unreadable file. A decoded image must fit in task memory; images
    larger than ``max_side`` are downsampled by area averaging.
    """
    schema = "width int, height int, channels int, pixels binary"
    return _replace_content(files, "PictureDecoder$Raster", schema, F.lit(max_side))


def read_images(
    spark: SparkSession, source: DataFrame | str, suffix: str = ""
) -> DataFrame:
    """Read and decode images from a directory or a table of files, dropping unreadable ones."""
    return decode_pictures(read_files(spark, source, suffix)).filter(
        "pixels IS NOT NULL"
    )
