"""Queries on labelled portraits: label balance, audit sampling and image quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstlook.operators import image_quality, portraits
from firstlook.operators.filters import filter_cohort
from firstlook.operators.sampling import sample_n
from firstlook.plans.image_analysis import analyse_images, audit_labels
from firstlook.plans.ingest import ingest_images
from firstlook.queries import sql_parts as sql
from firstlook.queries.datasets import load
from firstlook.scratch import materialize, new_scratch_path


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed images with labels parsed from their file names."""
    return portraits.label_images(
        load(spark, data_dir, "image_listing").select("file_name")
    )


CATALOG_SQL = r"""
SELECT file_name, try_cast(pieces[1] AS BIGINT) AS age, try_cast(pieces[2] AS BIGINT) AS gender,
       try_cast(pieces[3] AS BIGINT) AS race, if(gender = 0, 'male', 'female') AS gender_label,
       CASE race WHEN 0 THEN 'white' WHEN 1 THEN 'black' WHEN 2 THEN 'asian' WHEN 3 THEN 'indian'
                 WHEN 4 THEN 'other' END AS race_label,
       CASE WHEN age < 1 THEN NULL WHEN age <= 12 THEN '0-12' WHEN age <= 18 THEN '13-18'
            WHEN age <= 30 THEN '19-30' WHEN age <= 45 THEN '31-45' WHEN age <= 60 THEN '46-60'
            WHEN age <= 100 THEN '61+' END AS age_band
FROM (SELECT file_name, split(replace(file_name[:-5], '.chip', ''), '_')[:3] AS pieces
      FROM image_listing WHERE ends_with(file_name, '.jpg'))
WHERE len(list_filter(pieces, lambda p: regexp_full_match(p, '[+-]?\d{1,18}'))) = 3"""


def image_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of gender and race labels."""
    return portraits.label_balance(image_catalog(spark, data_dir))


LABEL_BALANCE_SQL = f"""
SELECT attribute, label, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY attribute) AS pct,
       (row_number() OVER (PARTITION BY attribute ORDER BY n DESC, label))::INT AS rank
FROM (UNPIVOT (SELECT gender_label AS gender, race_label AS race FROM ({CATALOG_SQL}))
      ON gender, race INTO NAME attribute VALUE label)
GROUP BY attribute, label"""


def image_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin age histogram per gender label."""
    return portraits.age_histogram(image_catalog(spark, data_dir))


AGE_HISTOGRAM_SQL = sql.histogram(
    f"SELECT gender_label, age::DOUBLE AS value FROM ({CATALOG_SQL})",
    "gender_label",
    30,
)


def image_age_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate age band and gender label, with counts and percentages within each band."""
    return portraits.age_gender_table(image_catalog(spark, data_dir))


AGE_GENDER_CROSSTAB_SQL = f"""
WITH c AS (SELECT * FROM ({CATALOG_SQL}) WHERE age_band IS NOT NULL),
grid AS (
    SELECT DISTINCT age_band, unnest((SELECT list(DISTINCT gender_label) FROM c)) AS gender_label
    FROM c)
SELECT age_band,
       list_position(['0-12', '13-18', '19-30', '31-45', '46-60', '61+'], age_band) AS band_no,
       gender_label, count(file_name) AS n, 100 * n / sum(n) OVER (PARTITION BY age_band) AS row_pct
FROM grid LEFT JOIN c USING (age_band, gender_label) GROUP BY age_band, gender_label"""


def image_audit_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label audit cohort: images labelled female and aged 11 to 69."""
    catalog = image_catalog(spark, data_dir).select(
        "file_name", *portraits.LABEL_COLUMNS
    )
    return filter_cohort(
        catalog, {"gender": portraits.FEMALE}, {"age": portraits.AUDIT_AGE_RANGE}
    )


AUDIT_COHORT_SQL = f"""
SELECT file_name, age, gender, race FROM ({CATALOG_SQL})
WHERE gender = 1 AND age > 10 AND age < 70"""


def image_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 500 images."""
    catalog = image_catalog(spark, data_dir).select(
        "file_name", *portraits.LABEL_COLUMNS
    )
    return sample_n(catalog, "file_name")


def image_sample_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample six example images per gender code."""
    return portraits.sample_example_images(image_catalog(spark, data_dir))


def image_audit_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw six images independently per gender code for manual label review."""
    return portraits.sample_audit_images(image_catalog(spark, data_dir))


def image_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brightness, contrast and quality check flags for each valid image."""
    rasters = image_quality.filter_valid_rasters(load(spark, data_dir, "image_rasters"))
    return image_quality.with_quality_flags(image_quality.image_metrics(rasters))


_VALID_RASTERS = """
SELECT * FROM image_rasters
WHERE width > 0 AND height > 0 AND channels IN (1, 3, 4)
  AND octet_length(pixels) = width::BIGINT * height * channels"""
QUALITY_GATE_SQL = f"""
WITH bytes AS (
    SELECT file_name, width, height, unnest(range(octet_length(pixels))) % channels AS channel,
           ('0x' || unnest(regexp_extract_all(hex(pixels), '..')))::BIGINT AS level
    FROM ({_VALID_RASTERS})),
planes AS (
    SELECT file_name, width, height, sum(level) AS total, count(*) AS size,
           sqrt((size * sum(level * level) - total * total) / (size * size)) AS deviation
    FROM bytes WHERE channel < 3 GROUP BY file_name, width, height, channel)
SELECT file_name, width, height, sum(total) / sum(size) AS brightness, avg(deviation) AS contrast,
       brightness BETWEEN 30 AND 230 AS ok_brightness, contrast >= 10 AS ok_contrast,
       least(width, height) >= 50 AS ok_size, ok_brightness AND ok_contrast AND ok_size AS ok_all
FROM planes GROUP BY file_name, width, height"""


def image_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images that pass each quality check across the full dataset."""
    metrics = image_quality.image_metrics(load(spark, data_dir, "image_rasters"))
    return image_quality.quality_report(image_quality.with_quality_flags(metrics))


QUALITY_REPORT_SQL = f"""
SELECT count(*) AS measured, (SELECT count(*) FROM image_rasters) - count(*) AS skipped,
       {sql.format_per_column("count(*) FILTER (g.{c}) AS {c}", image_quality.QUALITY_CHECKS)},
       100 * avg(g.ok_all::INT) AS ok_quality_pct
FROM ({QUALITY_GATE_SQL}) g"""


def image_quality_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by age band and gender label to reveal bias in the quality gate."""
    metrics = image_quality.image_metrics(
        portraits.label_images(load(spark, data_dir, "image_rasters"))
    )
    flags = image_quality.with_quality_flags(metrics)
    return image_quality.pass_rates(flags, ["age_band", "gender_label"])


QUALITY_BY_COHORT_SQL = f"""
WITH image_listing AS (SELECT file_name FROM image_rasters)
SELECT age_band, gender_label, count(*) AS images, count(ok_all) AS measured,
       count(*) FILTER (ok_all) AS passed, 100 * avg(ok_all::INT) AS pass_pct
FROM ({CATALOG_SQL}) LEFT JOIN ({QUALITY_GATE_SQL}) USING (file_name)
GROUP BY age_band, gender_label"""


def image_quality_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and means of brightness and contrast across the dataset."""
    metrics = image_quality.image_metrics(load(spark, data_dir, "image_rasters"))
    return image_quality.quality_histograms(
        materialize(metrics.select("brightness", "contrast"))
    )


_METRIC_VALUES = f"""
SELECT *, avg(value) OVER (PARTITION BY metric) AS metric_mean
FROM (UNPIVOT ({QUALITY_GATE_SQL}) ON brightness, contrast INTO NAME metric VALUE value)"""
QUALITY_HISTOGRAMS_SQL = f"""
SELECT metric, bin, bin_low, bin_high, n, metric_mean
FROM ({sql.histogram(_METRIC_VALUES, "metric, metric_mean", 25)})"""


def image_quality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dataset's mean brightness and pass rate from a random sample of 500 images."""
    return image_quality.estimate_quality(load(spark, data_dir, "image_rasters"))


def image_resolution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of valid images at each resolution."""
    rasters = image_quality.filter_valid_rasters(load(spark, data_dir, "image_rasters"))
    return image_quality.resolution_profile(rasters)


RESOLUTION_PROFILE_SQL = f"""
SELECT width, height, count(*) AS n, 100 * n / sum(n) OVER () AS pct
FROM ({_VALID_RASTERS}) GROUP BY width, height"""


def image_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 100x100 colour thumbnail for each valid image."""
    rasters = load(spark, data_dir, "image_rasters", spread_by="file_name")
    return image_quality.image_thumbnails(rasters)


def image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest images into a catalog of label codes, sizes and exposure, flagging unreadable files."""
    files = load(spark, data_dir, "image_files")
    return ingest_images(spark, files, new_scratch_path(spark, "image-ingest"))


def image_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full image analysis and return its one-row summary."""
    files = load(spark, data_dir, "image_files")
    return analyse_images(spark, files, new_scratch_path(spark, "image-analysis"))


def image_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each readable portrait's duplicates under other file names and flag label conflicts."""
    files = load(spark, data_dir, "image_files")
    return audit_labels(spark, files, new_scratch_path(spark, "label-audit"))
