"""Tests for image decoding, quality metrics, resizing and sampling."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstlook.functions.pixels import assemble_images, split_pixel_chunks
from firstlook.operators import image_quality, sampling
from firstlook.queries import images
from firstlook.sources.pictures import decode_pictures, measure_pictures, read_images
from tests.awkward_tables import make_file_table, make_raster_table
from tests.support import (
    assert_rows,
    compute_brightness_and_contrast,
    encode_png,
    make_raster_row,
    rows,
    run_sql,
    read_table_rows,
    make_two_tone_image,
)


def transcode(spark, png: bytes, image_format: str) -> bytes:
    """Convert PNG bytes to another image format using the JVM's ImageIO."""
    jvm = spark._jvm
    output = jvm.java.io.ByteArrayOutputStream()
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(png))
    jvm.javax.imageio.ImageIO.write(image, image_format, output)
    return bytes(output.toByteArray())


def test_png_pixels_are_decoded_exactly_without_alpha(spark, tmp_path):
    rng = np.random.default_rng(1)
    arrays = {f"{n}.jpg": rng.integers(256, size=(5, 9, n)) for n in (1, 2, 3, 4)}
    expected = [
        make_raster_row(name, image[:, :, : 3 if image.shape[2] > 2 else 1])
        for name, image in arrays.items()
    ]
    for name, image in arrays.items():
        (tmp_path / name).write_bytes(encode_png(image))
    (tmp_path / "palette").write_bytes(
        encode_png(np.array([[[1], [0]]]), palette=b"abcdef")
    )
    (tmp_path / "empty").touch()
    decoded = read_images(spark, str(tmp_path)).drop("modified_at")
    assert_rows(decoded, [*expected, ("palette", 2, 1, 3, b"defabc")])


def test_jpeg_metrics_use_stored_pixel_values(spark):
    colour = make_two_tone_image(60, 180, 64, 64)
    grey = make_two_tone_image(60, 180, 64, 64)[:, :, :1]
    jpeg = transcode(spark, encode_png(colour), "jpeg")
    linear_rgb = spark._jvm.java.awt.color.ICC_Profile.getInstance(1004).getData()
    icc_profile = b"ICC_PROFILE\0\1\1" + bytes(linear_rgb)
    app2_segment = b"\xff\xe2" + (len(icc_profile) + 2).to_bytes(2, "big") + icc_profile
    files = {
        "colour": jpeg,
        "grey": transcode(spark, encode_png(grey), "jpeg"),
        "profiled": jpeg[:20] + app2_segment + jpeg[20:],
        "trailing": jpeg + b"\0\0",
        "scan marker in the trailer": jpeg + b"\xff\xda\0\0",
    }
    metrics = image_quality.image_metrics(
        decode_pictures(spark.createDataFrame(make_file_table(files)))
    )
    for row in metrics.collect():
        assert (row.brightness, row.contrast) == pytest.approx(
            (120, 60), abs=0.5
        ), row.file_name


def test_large_image_is_measured_at_full_size_and_can_be_downsampled(spark):
    image = np.broadcast_to(
        np.repeat(np.uint8([40, 100]), 6150)[:, None, None], (12_300, 12_300, 1)
    )
    files = spark.createDataFrame(make_file_table({"huge": encode_png(image)})).select(
        "content"
    )
    assert rows(measure_pictures(files)) == [(12_300, 12_300, 70.0, 30.0)]
    assert rows(decode_pictures(files, max_side=2)) == [
        (2, 2, 1, bytes([40, 40, 100, 100]))
    ]


def test_downsampling_uses_area_averaging(spark):
    stripes = np.tile([0, 200], (8, 4))[:, :, None]
    noise = np.random.default_rng(3).integers(256, size=(7, 11, 3))
    means = noise.repeat(4, 0).repeat(4, 1).reshape(4, 7, 4, 11, 3).mean((1, 3))
    files = make_file_table(
        {"stripes": encode_png(stripes), "noise": encode_png(noise)}
    )
    downsampled = decode_pictures(spark.createDataFrame(files), max_side=4).drop(
        "modified_at"
    )
    expected = [
        make_raster_row("stripes", np.full((4, 4, 1), 100)),
        make_raster_row("noise", means.round()),
    ]
    assert_rows(downsampled, expected)


def test_decode_time_metrics_match_reference(spark):
    arrays = {
        str(n): np.random.default_rng(n).integers(256, size=(7, 9, n))
        for n in (1, 3, 4)
    }
    files = spark.createDataFrame(
        make_file_table({name: encode_png(image) for name, image in arrays.items()})
    )
    expected = [
        (name, 9, 7, *compute_brightness_and_contrast(image))
        for name, image in arrays.items()
    ]
    assert_rows(measure_pictures(files).drop("modified_at"), expected)


def test_corrupt_and_unsupported_files_are_unreadable(spark):
    # Synthetic files, deliberately corrupted for this test.
    png = encode_png(np.random.default_rng(2).integers(256, size=(64, 64, 3)))
    jpeg = transcode(spark, png, "jpeg")
    size_offset = jpeg.index(b"\xff\xc0") + 5
    files = {
        "absurd size": jpeg[:size_offset]
        + b"\x60\x00\x60\x00"
        + jpeg[size_offset + 4 :],
        "cut header": jpeg[:40],
        "cut scan": jpeg[:-300],
        "no picture": b"\xff\xd8\xff\xd9",
        "cut png": png[:-12],
        "hollow png": png[:60] + png[-12:],
        "gif": transcode(spark, png, "gif"),
        "page": b"<html>not found</html>",
        "empty": b"",
    }
    decoded = decode_pictures(spark.createDataFrame(make_file_table(files)))
    assert_rows(
        decoded.drop("modified_at"), [(name, None, None, None, None) for name in files]
    )


def test_stored_images_are_readable_iff_complete(spark, data_dir):
    contents = {
        file["file_name"]: file["content"]
        for file in read_table_rows(data_dir, "image_files")
    }
    brightness_by_content = {}
    for row in images.image_ingest(spark, data_dir).collect():
        content = contents[row.file_name]
        assert row.readable == content.endswith((b"\xff\xd9", b"IEND\xaeB`\x82"))
        assert (row.width is not None) == (row.contrast is not None) == row.readable
        assert (
            brightness_by_content.setdefault(content, row.brightness) == row.brightness
        )
    assert len(brightness_by_content) > 50


def test_contrast_is_computed_per_channel(spark):
    noise = np.random.default_rng(3).integers(256, size=(30, 20, 4))
    arrays = {
        "red": np.full((2, 2, 3), (255, 0, 0)),
        "card": make_two_tone_image(0, 255),
        "noise": noise,
    }
    rasters = spark.createDataFrame(
        make_raster_table([make_raster_row(*item) for item in arrays.items()])
    )
    assert_rows(
        image_quality.image_metrics(rasters).drop("width", "height"),
        [
            ("red", 85.0, 0.0),
            ("card", 127.5, 127.5),
            ("noise", *compute_brightness_and_contrast(noise)),
        ],
    )


def resample_line(line, size: int) -> list[int]:
    """Resample one row or column to ``size`` pixels using bicubic interpolation."""

    def kernel(x: float) -> float:
        if x < 1:
            return 1.5 * x**3 - 2.5 * x**2 + 1
        return -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0

    scale, resampled = len(line) / size, []
    for i in range(size):
        centre = (i + 0.5) * scale
        weights = [
            kernel(abs(j + 0.5 - centre) / max(scale, 1)) for j in range(len(line))
        ]
        resampled.append(min(255, max(0, round(np.dot(weights, line) / sum(weights)))))
    return resampled


@pytest.mark.parametrize("shape", [(7, 31, 3), (40, 5, 1), (1, 1, 4)])
def test_thumbnails_match_pixelwise_bicubic_resampling(spark, shape):
    image = np.random.default_rng(4).integers(256, size=shape)
    resampled_rows = np.apply_along_axis(resample_line, 1, image[:, :, :3], 12)
    expected = np.apply_along_axis(resample_line, 0, resampled_rows, 10)
    rasters = spark.createDataFrame(
        make_raster_table([make_raster_row("a", image), ("b", 2, 2, 3, b"")])
    )
    ((_, width, height, thumbnail),) = rows(
        image_quality.image_thumbnails(rasters, 12, 10)
    )
    assert (height, width) == shape[:2]
    assert (
        np.abs(np.frombuffer(thumbnail, np.uint8).reshape(10, 12, 3) - expected).max()
        <= 1
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_images_round_trip_through_bounded_pixel_chunks(spark, batch_rows):
    rng = np.random.default_rng(5)
    shapes = [(90, 70, 3), (32, 32, 1), (1, 1, 4), (32, 64, 4)]
    arrays = [rng.integers(256, size=shape) for shape in shapes]
    rasters = spark.createDataFrame(
        make_raster_table([make_raster_row("a", image) for image in arrays])
    )
    chunks = split_pixel_chunks(rasters).toArrow()
    assert max(map(len, chunks["piece"].to_pylist())) <= 1024
    reassembled = assemble_images(chunks.combine_chunks().to_batches(batch_rows))
    for (name, planes), image in zip(reassembled, arrays, strict=True):
        assert name == "a" and np.array_equal(planes, image.transpose(2, 0, 1)[:3])


def test_thumbnail_preserves_solid_colour(spark):
    rasters = make_raster_table(
        [make_raster_row("a", np.full((173, 33, 4), (1, 128, 255, 9)))]
    )
    thumbnail = (
        image_quality.image_thumbnails(spark.createDataFrame(rasters)).first().thumbnail
    )
    assert thumbnail == bytes([1, 128, 255]) * 10_000


def test_thumbnails_preserve_brightness_of_all_stored_rasters(spark, data_dir):
    statement = f"SELECT file_name, brightness FROM ({images.QUALITY_GATE_SQL})"
    thumbnails = rows(images.image_thumbnails(spark, data_dir))
    actual = {row[0]: np.frombuffer(row[-1], np.uint8).mean() for row in thumbnails}
    assert actual == pytest.approx(dict(rows(run_sql(data_dir, statement))), abs=1)


def test_quality_estimate_is_exact_for_small_dataset(spark, data_dir):
    statement = f"""SELECT count(*), count(*), avg(brightness), 100 * avg(ok_all::INT)
                    FROM ({images.QUALITY_GATE_SQL})"""
    assert_rows(
        images.image_quality_estimate(spark, data_dir), run_sql(data_dir, statement)
    )


def test_quality_estimate_measures_only_sampled_images(spark):
    pixel_rows = [(f"{i}.jpg", 1, 1, 1, bytes([i // 10])) for i in range(2560)]
    rasters = spark.createDataFrame(
        make_raster_table([*pixel_rows, ("broken", 1, 1, 1, None)])
    )
    estimate = image_quality.estimate_quality(rasters).first()
    assert (estimate.usable, estimate.sampled) == (2560, 500)
    assert estimate.avg_brightness == pytest.approx(127.5, abs=10)


def test_sampled_rows_match_catalog(spark, data_dir):
    catalog = {row[0]: row[1:4] for row in rows(run_sql(data_dir, images.CATALOG_SQL))}
    sample, examples, audit = (
        query(spark, data_dir).collect()
        for query in (
            images.image_sample,
            images.image_sample_per_gender,
            images.image_audit_draws,
        )
    )
    for row in [*sample, *examples, *audit]:
        assert catalog[row.file_name] == (row.age, row.gender, row.race)
    assert sorted(row.draw for row in sample) == list(range(1, 501))
    assert len({row.file_name for row in sample}) == 500
    assert len({row.file_name for row in examples}) == 12
    expected_draws = [(gender, draw) for gender in (0, 1) for draw in range(1, 7)]
    assert (
        sorted(row[:2] for row in examples)
        == sorted(row[:2] for row in audit)
        == expected_draws
    )
    assert all(10 < row.age < 70 for row in audit)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_n(df, "id", 20, seed),
        lambda df, seed: sampling.sample_per_class(df, "kind", "id", 5, seed),
        lambda df, seed: sampling.sample_with_replacement(df, "kind", "id", 5, seed),
    ],
)
def test_sample_depends_on_seed_but_not_partitioning(spark, draw):
    df = spark.range(1000).withColumn("kind", F.col("id") % 2)
    baseline = sorted(rows(draw(df, 1)))
    assert baseline == sorted(
        rows(draw(df.repartition(5).sortWithinPartitions(F.desc("id")), 1))
    )
    assert baseline != sorted(rows(draw(df, 2)))


def test_sampling_with_replacement_is_uniform_and_allows_repeats(spark):
    df = spark.range(4000).selectExpr("id", "id div 4 AS pool", "id % 4 AS member")
    sampled_df = sampling.sample_with_replacement(df, "pool", "id", draws=2)
    members = {(pool, draw): member for _, pool, member, draw in rows(sampled_df)}
    pair_counts = Counter((members[pool, 1], members[pool, 2]) for pool in range(1000))
    assert len(pair_counts) == 16 and all(
        35 < count < 95 for count in pair_counts.values()
    )
