"""Tests for cosine scores, top-k search and score summaries against dense matrix products."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook import cli, query_blocks, scratch
from firstlook.operators import posting_join
from firstlook.queries.datasets import load
from tests.support import assert_rows, rows


@dataclass
class SearchCase:
    """Query and document term-count vectors with their pairwise scores."""

    queries: DataFrame
    docs: DataFrame
    scores: np.ndarray


def l2_normalize(weights: np.ndarray) -> np.ndarray:
    return weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-9)


def reference_top_k(scores: np.ndarray, k: int = 5) -> list[tuple]:
    return [
        (query, rank, int(doc), float(row[doc]))
        for query, row in enumerate(scores)
        for rank, doc in enumerate(
            np.argsort(-row.round(9), kind="stable")[:k], start=1
        )
    ]


@pytest.fixture(params=["broadcast", "blocks"])
def however_cut(request, monkeypatch):
    if request.param == "blocks":
        monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(query_blocks, "BLOCK_BYTES", 12_000)


def make_vector_batch(matrix: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    indices = [np.flatnonzero(matrix[key]) for key in keys]
    weights = [matrix[key, term_indices] for key, term_indices in zip(keys, indices)]
    return pa.record_batch(
        {"key": keys, "doc": keys, "places": indices, "weights": weights}
    )


@pytest.mark.parametrize("asked, listed", [(300, 300), (2, 3000), (3000, 2)])
def test_common_term_products_are_spread_across_partitions(spark, asked, listed):
    queries_df, docs_df = (
        spark.range(count).selectExpr(
            "id AS key",
            "array(0, int(id) + 1) AS places",
            "array(0.6D, 0.8D) AS weights",
        )
        for count in (asked, listed)
    )
    products_df = posting_join.term_products(queries_df, docs_df)
    partition_sizes = Counter(
        pid for (pid,) in rows(products_df.select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == asked * listed + min(asked, listed)
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def reference_similar_pairs(scores: np.ndarray, min_score: float) -> list[tuple]:
    pairs = np.argwhere(scores.round(9) >= min_score).tolist()
    return [(query, doc, float(scores[query, doc])) for query, doc in pairs]


def test_query_log_job_writes_consistent_scores_and_hits(spark, awkward_dir, tmp_path):
    docs_path, log_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("documents", "conversations")
    )
    cli.main(
        [
            "query-log",
            docs_path,
            str(tmp_path),
            "--log",
            log_path,
            "-k",
            "2",
            "--min-score",
            "0.5",
        ]
    )
    scores_df = spark.read.parquet(f"{tmp_path}/query_scores")
    hits_df = spark.read.parquet(f"{tmp_path}/best_documents")
    query_counts = {"bb aa": 2, "BB aa ": 1, "": 1, "zz": 1, "ÉTÉ": 1, "aa": 2}
    assert (
        dict(rows(scores_df.select("query_text", "asked"))) == query_counts
        and hits_df.count() == 12
    )
    top_hits_df = hits_df.filter("rank = 1").select("query_text", "score")
    assert_rows(scores_df.select("query_text", "best_score"), top_hits_df)
    match_counts_df = (
        spark.read.parquet(f"{tmp_path}/matches").groupBy("query_text").count()
    )
    assert_rows(
        scores_df.filter("close_matches > 0").select("query_text", "close_matches"),
        match_counts_df,
    )
