"""Parse and summarise the labels in portrait file names: ``AGE_GENDER_RACE_STAMP.jpg``.

The codes are assigned by annotators; nothing here infers them from image content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.categories import bin_by_edges, map_codes
from firstlook.functions.columns import with_pushdown_barrier, array_literal
from firstlook.operators.categories import class_balance, crosstab
from firstlook.operators.distributions import histogram
from firstlook.operators.filters import filter_cohort
from firstlook.operators.sampling import sample_with_replacement, sample_per_class

IMAGE_SUFFIX = ".jpg"
LABEL_COLUMNS = ("age", "gender", "race")

# The annotation codes and their labels.
MALE, FEMALE = 0, 1
RACE_LABELS = {0: "white", 1: "black", 2: "asian", 3: "indian", 4: "other"}

# Right-closed age bands. Ages outside this range are implausible and get no band.
AGE_EDGES = (0, 12, 18, 30, 45, 60, 100)
AGE_BANDS = ("0-12", "13-18", "19-30", "31-45", "46-60", "61+")

# Exclusive age bounds for the label audit sample.
AUDIT_AGE_RANGE = (10, 70)

_FILE_NAME_PATTERN = (
    r"\A([+-]?[0-9]{1,18}_[+-]?[0-9]{1,18}_[+-]?[0-9]{1,18})(?:_|\.jpg\z)"
)


def parse_image_names(files: DataFrame) -> DataFrame:
    """Add ``age``, ``gender`` and ``race``; all are null if the file name cannot be parsed."""
    file_name = F.col("file_name")
    extracted_codes = F.regexp_extract(
        F.replace(file_name, F.lit(".chip")), _FILE_NAME_PATTERN, 1
    )
    label_exprs = {
        name: F.substring_index(
            F.substring_index("_codes", "_", position), "_", -1
        ).try_cast("bigint")
        for position, name in enumerate(LABEL_COLUMNS, start=1)
    }
    parsed_df = files.withColumn(
        "_codes",
        with_pushdown_barrier(
            F.when(file_name.endswith(IMAGE_SUFFIX), extracted_codes)
        ),
    )
    return parsed_df.withColumns(label_exprs).drop("_codes")


def label_images(files: DataFrame) -> DataFrame:
    """Build the image catalog: files with parseable names, plus their codes, labels and age band.

    Codes are not range-checked: any non-zero gender code is labelled female, and an unknown race
    code has no label.
    """
    labels = {
        "gender_label": map_codes(F.col("gender"), {MALE: "male"}, default="female"),
        "race_label": map_codes(F.col("race"), RACE_LABELS),
        "age_band": bin_by_edges(F.col("age"), AGE_EDGES, AGE_BANDS),
    }
    return parse_image_names(files).filter("age IS NOT NULL").withColumns(labels)


def label_summary_aggs() -> list[Column]:
    """Return aggregate expressions for the count of each valid gender code and the age range."""
    return [
        F.count_if(F.col("gender") == MALE).alias("male"),
        F.count_if(F.col("gender") == FEMALE).alias("female"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
    ]


def label_balance(catalog: DataFrame) -> DataFrame:
    """Return the count, percentage and rank of each gender and race label."""
    labels = catalog.selectExpr("gender_label AS gender", "race_label AS race")
    return class_balance(labels, ["gender", "race"]).withColumnsRenamed(
        {"column_name": "attribute", "category": "label"}
    )


def age_histogram(catalog: DataFrame, bins: int = 30) -> DataFrame:
    """Compute an age histogram per gender label, binned over that group's age range."""
    return histogram(catalog, ["age"], bins, by=["gender_label"]).select(
        "gender_label", "bin", "bin_low", "bin_high", "n"
    )


def age_gender_table(catalog: DataFrame) -> DataFrame:
    """Cross-tabulate images by age band and gender label, with percentages within each band."""
    band_no = F.array_position(array_literal(AGE_BANDS), F.col("age_band")).cast("int")
    return crosstab(catalog, "age_band", "gender_label").select(
        "age_band", band_no.alias("band_no"), "gender_label", "n", "row_pct"
    )


def _filter_valid_genders(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("gender").isin(MALE, FEMALE)).select(
        "file_name", *LABEL_COLUMNS
    )


def sample_example_images(catalog: DataFrame, n: int = 6, seed: int = 0) -> DataFrame:
    """Sample ``n`` images per valid gender code, without replacement."""
    sample_df = sample_per_class(
        _filter_valid_genders(catalog), "gender", "file_name", n, seed
    )
    return sample_df.select("gender", "draw", "file_name", "age", "race")


def sample_audit_images(catalog: DataFrame, draws: int = 6, seed: int = 0) -> DataFrame:
    """Sample images per valid gender code, with replacement, for manual label review."""
    eligible_df = filter_cohort(
        _filter_valid_genders(catalog), between={"age": AUDIT_AGE_RANGE}
    )
    sample_df = sample_with_replacement(eligible_df, "gender", "file_name", draws, seed)
    return sample_df.select("gender", "draw", "file_name", "age", "race")
