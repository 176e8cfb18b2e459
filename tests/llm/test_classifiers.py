"""Tests for the quality and license classifiers on synthetic held-out examples."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstlook.llm import licenses, quality, queries
from firstlook.llm.batches import get_text_buffers
from firstlook.llm.logistic import fit_calibration, sigmoid
from firstlook.llm.ngrams import WordSpans
from firstlook.scratch import create_literal_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    prose,
)
from tests.support import assert_rows, rows, read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    words = prose(60, seed).split()
    variants = [" ~ ".join(words), "?! ".join(words).upper(), f"{words[0]} " * 40]
    return variants[seed % 3]


def test_ngram_hashes_are_equal_iff_words_are_equal():
    texts = ["a b a b", "", "b a " + "x" * 30, "x" * 29 + "y abcdefgh abcdefghi a", "a"]
    data, offsets = get_text_buffers(pa.array(["skipped", *texts])[1:])
    spans = WordSpans.find(np.frombuffer(data, np.uint8) != 32, offsets)
    for n, (text_indices, hashes) in enumerate(spans.ngrams(spans.hashes(data), 3), 1):
        tokenized = [text.split() for text in texts]
        ngrams = [
            (t, tuple(w[i : i + n]))
            for t, w in enumerate(tokenized)
            for i in range(len(w) - n + 1)
        ]
        assert text_indices.tolist() == [text_index for text_index, _ in ngrams]
        pairs = {
            (ngram, ngram_hash)
            for (_, ngram), ngram_hash in zip(ngrams, hashes.tolist())
        }
        assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("stretch_bytes", [1, 7, 100])
def test_large_text_features_are_independent_of_slice_size(monkeypatch, stretch_bytes):
    text = pa.array(
        [" \n ".join([prose(50, 1), *map(make_corrupted_text, range(3)), "x" * 300])]
    )
    expected = quality.extract_text_features(text)
    monkeypatch.setattr(quality, "SLICE_BYTES", stretch_bytes)
    np.testing.assert_array_equal(quality.extract_text_features(text), expected)


def test_calibration_recovers_known_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = rng.random(20_000) < sigmoid(3 * scores - 1)
    assert fit_calibration(scores, labels) == pytest.approx([3, -1], abs=0.15)


def test_coordinate_descent_finds_maximum_margin():
    points = np.array([[1, 1], [3, 2], [-1, -1], [-2, -4]], np.float32)
    labels = np.array([True, True, False, False])
    weights, bias = quality.dual_coordinate_descent(
        [np.arange(2)] * 4, points, labels, cost=100
    )
    assert [*weights[:2], bias] == pytest.approx([0.5, 0.5, 0], abs=0.05)


def test_ratios_weights_and_scores_match_reference_nbsvm(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-4)
    monkeypatch.setattr(quality, "_MAX_PASSES", 2000)
    texts = [
        make_corrupted_text(n) if n % 3 == 0 else prose(10 + n, n) for n in range(60)
    ]
    labels = np.arange(60) % 3 > 0
    text_indices, features = quality.extract_text_features(pa.array(texts))
    feature_ids, column_indices = np.unique(features, return_inverse=True)
    presence = np.zeros((60, len(feature_ids)))
    presence[text_indices, column_indices] = 1
    ratios = np.log(
        (presence[labels].mean(axis=0) + 1 / 20)
        / (presence[~labels].mean(axis=0) + 1 / 20)
    )
    ratios *= np.array(quality.BLOCK_WEIGHTS)[feature_ids * 3 // quality.NUM_FEATURES]
    squared_norms = ((presence * ratios) ** 2).sum(axis=1)
    inputs = np.c_[presence * ratios / np.sqrt(squared_norms + 1)[:, None], np.ones(60)]
    signed_inputs = inputs * np.where(labels, 1, -1)[:, None]
    duals = np.zeros(60)
    gram_matrix = signed_inputs @ signed_inputs.T
    for _ in range(20_000):
        duals = np.clip(duals + (1 - gram_matrix @ duals) / gram_matrix.trace(), 0, 10)

    model = quality._fit_nbsvm(
        [features[text_indices == n] for n in range(60)], labels, cost=10
    )
    assert model.ratios[feature_ids] == pytest.approx(ratios, abs=1e-5)
    assert model.weights[feature_ids] == pytest.approx(
        (duals @ signed_inputs)[:-1], abs=0.005
    )
    log_odds = (
        model.slope * inputs[:, :-1] @ model.weights[feature_ids] + model.intercept
    )
    expected = 1 / (1 + np.exp(-log_odds * (1 - np.exp(-squared_norms))))
    assert model.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-5)
    assert model.scores(pa.array(["", "asdf", "@@@@"])).max() < 0.7


def test_quality_model_trains_only_on_valid_labels_and_text(spark):
    texts = [
        make_corrupted_text(n) if n % 4 == 0 else prose(20 + n, n) for n in range(300)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)]
    label_rows += [label_rows[5], (6, 0), (None, 1), (201, None), (202, 7), (9999, 0)]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(100_000, 1),
        f"{prose(40, 2)} {make_corrupted_text(3) * 50}",
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"score": F.lit("own"), "values": F.lit(0)}
    )
    labels_df = create_literal_table(spark, label_rows, LABEL_SCHEMA)
    model = quality.fit_quality_model(
        docs_df.union(docs_df), labels_df, max_examples=150
    )

    scored_df = quality.score_quality(docs_df, model, keep=["doc_id"])
    assert "Exchange" not in get_physical_plan(scored_df)
    _, scores, predictions = zip(*sorted(rows(scored_df)))
    assert all(
        0 <= s <= 1 and prediction == (s >= 0.3)
        for s, prediction in zip(scores, predictions)
    )
    assert predictions[200:300] == tuple(int(n % 4 > 0) for n in range(200, 300))
    assert scores[300] == scores[301] == scores[302] == 0.5 and predictions[-2:] == (
        1,
        0,
    )
    expected = [
        (n, text, "web", "own", 0) for n, text in enumerate(texts) if predictions[n]
    ]
    assert_rows(quality.filter_quality_documents(docs_df, model), expected)


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, marks, score):
    docs_df = make_documents_df(spark, ["one", None])
    model = quality.fit_quality_model(
        docs_df, create_literal_table(spark, marks, LABEL_SCHEMA)
    )
    assert_rows(quality.score_quality(docs_df, model, keep=[]), [(score, 1)] * 2)


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scored_rows = rows(queries.quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, held_out, *_ in scored_rows
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    is_correct = [
        labels[n] == prediction
        for n, held_out, _, prediction in scored_rows
        if held_out and n in labels
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scored_rows)


LICENSE_NOTICES = {
    "This project is made available under the MIT licence.": ["MIT"],
    "# SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "You may share it under the GNU Lesser\nGeneral Public License, version 2.1.": [
        "LGPL"
    ],
    "Code: GNU Affero General Public License.": ["AGPL"],
    "It is offered under the terms of the GNU General Public License.": ["GPL"],
    "Photos are CC BY-SA 4.0 unless noted.": ["CC-BY-SA"],
    "Licensed under CC BY-NC-ND 3.0.": ["CC-BY-NC-ND"],
    "See https://creativecommons.org/licenses/by/4.0/ for details.": ["CC-BY"],
    "Use either the MIT License or the Apache License, Version 2.0.": ["Apache", "MIT"],
    "© 2020 Kalomi Ltd. ALL RIGHTS RESERVED.": ["Proprietary"],
    "Shared under the “MIT License”.": ["MIT"],
    "Maps are CC BY‑SA 4.0.": ["CC-BY-SA"],
    "©2021 Kalomi—All rights reserved…": ["Proprietary"],
    "See the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License.": [
        "CC-BY-NC-ND"
    ],
    "Photo by Kalomi (CC BY-NC)": ["CC-BY-NC"],
    "Fonts: GNU General Public Licence v3": ["GPL"],
    "The game is GPLv3.": ["GPL"],
    "Distributed under the Boost Software License, Version 1.0.": ["Boost"],
    "Please send a cc by mail.": [],
    "Released under the Quivel Research License 7.": ["Unknown"],
    "The pilot's license was renewed in general public view.": [],
    "She read the apache chapter mit Freude.": [],
    "This work is not in the public domain.": [],
    "The manual is not released under the Apache License.": [],
    "Unlike the GNU General Public License, it is easy to read.": [],
    "MIT licensed.": ["MIT"],
    "For non-commercial research use only. Redistribution is prohibited.": [
        "Non-Commercial"
    ],
    "Anyone is granted permission to copy and distribute this table without fee.": [
        "Unknown"
    ],
}


def test_detects_unseen_license_wordings_at_any_offset(spark):
    texts = [
        f"{prose(40 * n, n)}.\n{notice}\n\n{prose(30, n)}"
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{prose(100_000, 1)}.\nReleased under the MIT License.\nAll rights reserved.",
    ]
    docs_df = make_documents_df(spark, texts).withColumn("terms", F.lit("replaced"))
    scanned_df = licenses.scan_licenses(docs_df, licenses.fit_license_model(docs_df))
    assert "Exchange" not in get_physical_plan(scanned_df)
    actual = scanned_df.orderBy("doc_id").collect()
    assert [row.licenses for row in actual[:-1]] == [
        *LICENSE_NOTICES.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    for row, notice in zip(actual, LICENSE_NOTICES):
        assert all(
            row.text[finding.start : finding.stop].strip() == notice
            for finding in row.findings
        )
    assert (actual[-1].licenses, actual[-1].terms) == (["MIT"], "permissive")
    assert [finding.overridden for finding in actual[-1].findings] == [False, True]
    assert (actual[0].terms, actual[-2].terms) == ("permissive", None)


@pytest.fixture(scope="module")
def licences_of(spark, data_dir):
    model = licenses.fit_license_model(queries.read(spark, data_dir, "documents"))

    def scan_texts(*texts: str) -> list[tuple]:
        scanned_df = licenses.scan_licenses(
            make_documents_df(spark, texts), model
        ).orderBy("doc_id")
        return rows(scanned_df.select("licenses", "terms"))

    return scan_texts


def test_reserved_rights_are_overridden_only_within_same_notice(licences_of):
    reserved = "© 2020 Kalomi. All rights reserved."
    grant = "Released under the BSD License."
    assert licences_of(
        f"{reserved}\n{grant}", f"{reserved}\n{prose(300, 1)}.\n{grant}"
    ) == [
        (["BSD"], "permissive"),
        (["BSD", "Proprietary"], "reserved"),
    ]


def test_full_license_texts_match_only_their_own_family(licences_of):
    license_dir = Path("/usr/share/common-licenses")
    names = "Apache-2.0 Artistic BSD GFDL-1.3 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0"
    names = [name for name in names.split() if (license_dir / name).exists()]
    if not names:
        pytest.skip("this system has no folder of common licences")
    actual = licences_of(*[(license_dir / name).read_text() for name in names])
    expected = [
        [name.split("-")[0].replace("Artistic", licenses.UNKNOWN)] for name in names
    ]
    assert [families for families, _ in actual] == expected


def test_license_query_returns_exactly_the_declared_licenses(spark, data_dir):
    phrase_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC 4.0",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "Proprietary": "All rights reserved",
    }
    expected = [
        (
            row["doc_id"],
            [
                family
                for family, phrase in phrase_by_family.items()
                if phrase.lower() in row["text"].lower()
            ],
        )
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        queries.license_scan(spark, data_dir).select("doc_id", "licenses"), expected
    )


def test_model_fitted_on_empty_corpus_handles_duplicate_rows_and_null_ids(spark):
    empty_df = make_documents_df(spark, [])
    model = licenses.fit_license_model(empty_df)
    assert rows(licenses.scan_licenses(empty_df, model)) == []
    duplicates_df = create_literal_table(
        spark, [(None, "All rights reserved.", None)] * 2, DOCUMENT_SCHEMA
    )
    scanned_df = licenses.scan_licenses(duplicates_df, model).select(
        "doc_id", "licenses"
    )
    assert rows(scanned_df) == [(None, ["Proprietary"])] * 2
