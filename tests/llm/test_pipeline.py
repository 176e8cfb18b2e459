"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firstlook.llm import queries
from firstlook.scratch import create_literal_table, materialize
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import rows, read_table_rows


def test_each_stage_transforms_corpus_with_edge_case_rows(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    high_quality_texts = [
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if labels.get(row["doc_id"])
    ]
    large_text = "\n".join(high_quality_texts[:60])
    edge_cases = [(-1 - n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    edge_cases += [
        (9000, large_text, "new"),
        (9000, large_text, "new"),
        (9001, f"{large_text} End.", "new"),
    ]
    edge_cases += [(None, high_quality_texts[0], None), (None, None, "new")]
    edge_cases = create_literal_table(
        spark, edge_cases, "doc_id long, text string, source string"
    )
    docs_df = queries.read(spark, data_dir, "documents").unionByName(
        edge_cases, allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("score", "shard", "fingerprint")}
    )

    id_counts_by_stage, schemas = [], [docs_df.dtypes]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in rows(docs_df.select("doc_id")))
        )
        schemas.append(docs_df.dtypes)
    filtered, deduped, mixed, tokenized = id_counts_by_stage

    assert schemas[1:4] == [schemas[0]] * 3
    assert sum(
        (n in filtered) == bool(label) for n, label in labels.items()
    ) > 0.98 * len(labels)
    assert deduped < filtered and (filtered[9000], deduped[9000], deduped[9001]) == (
        2,
        1,
        0,
    )
    assert set(mixed) < set(deduped) and 1 < max(mixed.values()) <= 3
    assert tokenized == mixed and rows(docs_df.select("round_trip").distinct()) == [
        (True,)
    ]


@pytest.mark.parametrize("number", [1, 2, 3])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, data_dir, number):
    edge_cases = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "web")
    ] * 2
    docs_df = create_literal_table(
        spark, edge_cases, "doc_id long, text string, source string"
    )
    output_ids = {
        row[0]
        for row in rows(corpus_pipeline.STAGES[number][1](spark, docs_df, data_dir))
    }
    assert None in output_ids and output_ids <= {row[0] for row in edge_cases}


def test_empty_corpus_produces_empty_output(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "round_trip"]
        and rows(result_df) == []
    )
