"""Tests for tokenization, TF-IDF, search and the spam classifier against their definitions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from firstlook.operators import vocabulary, word_matrix
from firstlook.operators.emails import EmailMatrix, classify_spam
from firstlook.queries import emails
from tests.support import assert_rows, rows


def make_corpus_df(spark, texts, key="doc"):
    return spark.createDataFrame(pa.table({key: range(len(texts)), "text": texts}))


def test_reconstruct_text_caps_repeats_and_marks_empty_rows(spark):
    matrix = pa.table(
        {"it's": [5, 0], "b.b": [0, None], "c`c": [1, -1], "late": [1, 1]}
    )
    text_expr = word_matrix.reconstruct_text(matrix.column_names, first=3)
    assert rows(spark.createDataFrame(matrix).select(text_expr)) == [
        ("it's it's it's c`c",),
        ("empty",),
    ]


def test_frequent_terms_split_into_class_exclusive_and_shared_sets(spark):
    totals = {"a": [9, 8, 0, 0, 0, 0], "b": [9, 0, 8, 0, 0, 0]}
    table = pa.table(
        {
            "label": ["a"] * 6 + ["b"] * 6,
            "term": [*"uvwxyz"] * 2,
            "total": sum(totals.values(), []),
        }
    )
    flagged_df = vocabulary.frequent_terms(spark.createDataFrame(table))
    exclusive_df = vocabulary.class_exclusive_terms(flagged_df, "a", "b").select(
        "term", "membership"
    )
    assert_rows(exclusive_df, [("v", "only_a"), ("w", "only_b")])
    assert rows(vocabulary.shared_terms(flagged_df, "a", "b").select("term")) == [
        ("u",)
    ]
    assert rows(vocabulary.vocabulary_overlap(flagged_df, "a", "b")) == [(1, 1, 1)]


def test_spam_scores_match_naive_bayes_and_generalize_to_test_split(spark, data_dir):
    emails_pdf = (
        pq.read_table(f"{data_dir}/emails.parquet").to_pandas().set_index("row_id")
    )
    labels = emails_pdf.pop("prediction")
    counts = emails_pdf.drop(columns="email_no").fillna(0).clip(lower=0)
    log_odds = 0
    for label, sign in ((1, 1), (0, -1)):
        train_counts = counts[(labels == label) & (counts.index % 5 != 0)]
        smoothed = train_counts.sum() + 1
        log_odds += sign * (
            counts @ np.log(smoothed / smoothed.sum()) + math.log(len(train_counts) + 1)
        )

    scored_pdf = (
        emails.email_spam_classifier(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
    )
    expected = np.exp(-np.logaddexp(0, -log_odds))[scored_pdf.index]
    np.testing.assert_allclose(scored_pdf.spam_score, expected, atol=1e-9)
    held_out = scored_pdf[scored_pdf.split == "test"]
    assert (
        len(held_out) > 100
        and (held_out.predicted == held_out.prediction).mean() > 0.85
    )
    assert (
        (scored_pdf.split == "unlabelled") == ~scored_pdf.prediction.isin([0, 1])
    ).all()


@pytest.mark.parametrize("label", [None, 1])
def test_spam_scores_are_valid_when_classes_are_missing(spark, label):
    table = pa.table(
        {
            "row_id": [1, 2],
            "email_no": ["a", "b"],
            "win": [10**6, None],
            "memo": [0, 3],
            "prediction": pa.array([label] * 2, pa.int32()),
        }
    )
    scored_rows = classify_spam(
        EmailMatrix(spark.createDataFrame(table)), F.lit(False)
    ).collect()
    assert all(
        0 <= row.spam_score <= 1 and row.predicted in (0, 1) for row in scored_rows
    )
