"""Test document analysis scans and shuffles, and its output for edge-case corpora."""

from __future__ import annotations

import math
import re

import pytest

from firstlook import partitioning
from firstlook.plans.document_analysis import SHORTLIST_TERMS, analyse_documents
from tests.support import assert_rows, read_csv_records, capture_physical_plans


def run_document_analysis(spark, output_dir, docs: list[tuple], labels: list[tuple]):
    return analyse_documents(
        spark,
        spark.createDataFrame(docs, "doc_id long, text string"),
        str(output_dir),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        spark.createDataFrame([(1, "aa")], "item_id long, text string"),
    )


def read_sorted_rows(output_dir, table_name: str) -> list[tuple]:
    return sorted(
        tuple(record.values()) for record in read_csv_records(output_dir / table_name)
    )


@pytest.fixture(scope="module")
def plans(spark, tmp_path_factory) -> list[str]:
    docs = [(doc_id, f"aa bb w{doc_id}") for doc_id in range(12)]
    with pytest.MonkeyPatch.context() as patch, capture_physical_plans(
        spark
    ) as captured_plans:
        patch.setattr(partitioning, "SMALL_BYTES_PER_CORE", 0)
        run_document_analysis(
            spark, tmp_path_factory.mktemp("analysis"), docs, [(0, 0), (1, 1)]
        )
    return captured_plans


def count_vocabulary_scans(plans: list[str]) -> int:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", "\n".join(plans))
    term_schemas = [
        schema for schema in schemas if re.search(r"\b(positive|df):", schema)
    ]
    return len([schema for schema in term_schemas if "total_documents" not in schema])


def test_vocabulary_too_small_for_shortlists_is_scanned_four_times(plans):
    assert count_vocabulary_scans(plans) == 4


def test_avoids_count_only_document_scans(plans):
    assert "ReadSchema: struct<>" not in "\n".join(plans)


@pytest.mark.parametrize(
    ("common", "scans"), [(600, 2), (499, 3), (SHORTLIST_TERMS + 9, 4)]
)
def test_shortlists_skip_scans_only_when_sufficient_for_ranking(
    spark, tmp_path, common, scans
):
    common_terms = [f"w{n:04}" for n in range(common)]
    tied_terms = [f"t{n:04}" for n in range(SHORTLIST_TERMS)]
    docs = [
        (doc_id, " ".join(common_terms * 2 + tied_terms))
        for doc_id in (1, 2, 2, 3, None)
    ]
    docs += [(4, "burst " * 99), (5, None)]
    with capture_physical_plans(spark) as captured_plans:
        run_document_analysis(spark, tmp_path, docs, [(1, 1), (2, 0), (4, 0)])
    term_counts = [(term, 10) for term in common_terms] + [
        (term, 5) for term in tied_terms
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "tfidf_model")),
        [(term, total, 5, math.log(8 / 6) + 1) for term, total in term_counts[:500]],
    )
    top_terms = {
        "positive": [(term, "2") for term in common_terms[:15]],
        "negative": [("burst", "99"), *[(term, "4") for term in common_terms[:14]]],
    }
    assert read_sorted_rows(tmp_path, "top_terms") == sorted(
        (label, str(rank), *entry)
        for label, ranked_terms in top_terms.items()
        for rank, entry in enumerate(ranked_terms, start=1)
    )
    assert count_vocabulary_scans(captured_plans) == scans


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (3, 0)]])
def test_top_terms_for_classes_without_documents_or_terms(spark, tmp_path, labels):
    words = [f"w{n:02}" for n in range(20)]
    run_document_analysis(
        spark, tmp_path, [(1, " ".join(words)), (2, "aa"), (3, None)], labels
    )
    top_terms = {1: ("positive", words, "1"), 0: ("negative", ["aa", *words], "0")}
    assert read_sorted_rows(tmp_path, "top_terms") == sorted(
        (label, str(rank), term, total)
        for label, terms, total in (top_terms[class_id] for _, class_id in labels)
        for rank, term in enumerate(terms[:15], start=1)
    )


def test_bags_of_words_are_never_shuffled(plans):
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    assert shuffle_inputs and not any("bag#" in columns for columns in shuffle_inputs)


def test_top_term_means_include_both_classes(spark, tmp_path):
    positive, negative = ([f"{prefix}{n:02}" for n in range(20)] for prefix in "pn")
    docs = [
        (1, " ".join(positive * 2 + ["n00"])),
        (2, " ".join(negative * 3 + ["p01"])),
    ]
    run_document_analysis(spark, tmp_path, docs, [(1, 1), (2, 0)])
    assert read_sorted_rows(tmp_path, "top_terms") == sorted(
        (label, str(rank), term, total)
        for label, terms, total in (
            ("positive", positive, "2"),
            ("negative", negative, "3"),
        )
        for rank, term in enumerate(terms[:15], start=1)
    )
    means = {
        term: tuple(pair)
        for _, term, *pair in read_sorted_rows(tmp_path, "top_term_means")
    }
    assert means == {
        **dict.fromkeys(positive[:10], ("2.0", "0.0")),
        **dict.fromkeys(negative[:5], ("0.0", "3.0")),
        "p01": ("2.0", "1.0"),
        "n00": ("1.0", "3.0"),
    }


def test_null_and_duplicate_ids_follow_label_join_semantics(spark, tmp_path):
    docs = [(1, "aa aa bb"), (1, "aa cc"), (2, "dd"), (None, "bb"), (3, None), (4, "")]
    labels = [(1, 1), (2, 0), (2, 0), (None, 1), (3, None), (9, 0)]
    summary_df = run_document_analysis(spark, tmp_path, docs, labels)
    assert_rows(summary_df, [(7, 2, 2, 4, 8 / 7, 1.0, 75.0, 1, 1, 0, 0)])
    assert read_sorted_rows(tmp_path, "sparsity") == [("4", "28", "7", "75.0")]
    assert read_sorted_rows(tmp_path, "frequent_terms") == [
        ("aa", "only_positive", "3", "0"),
        ("dd", "only_negative", "0", "2"),
    ]


@pytest.mark.parametrize(
    ("docs", "expected"),
    [
        ([], (0, 0, 0, 0, None, None, None, 0, 0, 0, 0)),
        ([(1, None), (2, "?")], (2, 1, 0, 0, 0.0, 0.0, None, 0, 0, 0, 0)),
    ],
)
def test_handles_corpus_with_empty_vocabulary(spark, tmp_path, docs, expected):
    assert_rows(run_document_analysis(spark, tmp_path, docs, [(1, 1)]), [expected])
    assert (
        read_sorted_rows(tmp_path, "top_terms")
        == read_sorted_rows(tmp_path, "frequent_terms")
        == []
    )
