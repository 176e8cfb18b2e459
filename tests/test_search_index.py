"""Tests for the persisted open-vocabulary index against reference TF-IDF, on synthetic texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firstlook import cli, scratch
from firstlook.operators import open_vocabulary
from firstlook.plans.search_index import build_index, search_index
from firstlook.queries.datasets import load
from tests.support import assert_rows, with_read_counter, rows


def generate_texts(count: int, words: int) -> list[str | None]:
    """Generate texts of Pareto-distributed terms, a third of them identical, plus edge cases."""
    rng = random.Random(count)
    tokens = (f"w{int(rng.paretovariate(0.4))}" for _ in range(count * words))
    texts = [
        " ".join(next(tokens) for _ in range(rng.randint(1, words)))
        for _ in range(count)
    ]
    texts[::3] = [texts[1]] * len(texts[::3])
    return [*texts, None, "", "? x", "ÉTÉ été"]


def make_text_df(spark, texts, schema="doc_id long, text string"):
    return scratch.create_literal_table(spark, enumerate(texts), schema)


def reference_search_hits(queries, docs, k: int = 5) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(r"\w\w+", (text or "").lower()))

    doc_freqs = Counter(term for text in docs for term in count_terms(text))
    idf = {
        term: math.log((1 + len(docs)) / (1 + freq)) + 1
        for term, freq in doc_freqs.items()
    }

    def vectorize(text: str | None) -> dict[str, float]:
        weights = {
            term: n * idf[term] for term, n in count_terms(text).items() if term in idf
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    doc_vecs = [vectorize(text) for text in docs]
    hits = []
    for query, query_vec in enumerate(map(vectorize, queries)):
        scores = [
            math.fsum(w * vec.get(term, 0) for term, w in query_vec.items())
            for vec in doc_vecs
        ]
        top_docs = sorted(range(len(docs)), key=lambda doc: -round(scores[doc], 9))[:k]
        hits += [
            (query, rank, doc, scores[doc])
            for rank, doc in enumerate(top_docs, start=1)
        ]
    return hits


@pytest.mark.parametrize("common_terms", [0, 12])
def test_hits_match_reference_tfidf_regardless_of_broadcast_term_count(
    spark, tmp_path, monkeypatch, common_terms
):
    monkeypatch.setattr(open_vocabulary, "COMMON_TERMS", common_terms)
    docs = generate_texts(300, 40)
    queries = generate_texts(40, 6)
    index_dir = str(tmp_path)
    tracked_df, read_counter = with_read_counter(
        make_text_df(spark, docs, "term long, n string")
    )
    build_index(spark, tracked_df, index_dir, key="term", text="n")
    reads_after_build = read_counter.value
    queries_df = make_text_df(spark, queries)
    hits_df = search_index(
        spark, queries_df, index_dir, index_dir, key="doc_id", text="text"
    )
    assert hits_df.columns == ["query_id", "rank", "doc_id", "score"]
    assert_rows(hits_df, reference_search_hits(queries, docs))
    assert read_counter.value == reads_after_build


def test_term_in_every_document_does_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(open_vocabulary, "COMMON_TERMS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    texts_df = session.range(0, 4000, 1, 8).selectExpr(
        "id AS key", "'the w' || id AS text"
    )
    counts_df = open_vocabulary.count_terms(texts_df).repartition(8)
    vocabulary_df = scratch.materialize(open_vocabulary.fit_vocabulary(counts_df, 4000))
    weighted_df = open_vocabulary.weighted_terms(counts_df, vocabulary_df)
    partition_sizes = Counter(
        pid for (pid,) in rows(weighted_df.select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 1600


def test_empty_corpus_has_no_hits_and_incomplete_index_is_rejected(
    spark, tmp_path, monkeypatch
):
    index_dir = str(tmp_path)
    queries_df = make_text_df(spark, ["aa"], "query_id long, query_text string")
    assert rows(build_index(spark, make_text_df(spark, []), index_dir)) == []
    assert rows(search_index(spark, queries_df, index_dir, index_dir)) == []

    def interrupt_build(*_) -> None:
        raise InterruptedError

    monkeypatch.setattr(open_vocabulary, "corpus_vectors", interrupt_build)
    with pytest.raises(InterruptedError):
        build_index(spark, make_text_df(spark, ["aa"]), index_dir)
    with pytest.raises(ValueError, match="did not finish"):
        search_index(spark, queries_df, index_dir, index_dir)


def test_cli_indexes_and_searches_documents_with_string_keys(spark, tmp_path):
    docs_path = f"{tmp_path}/docs"
    index_dir = f"{tmp_path}/index"
    pages = [("b", "red fox"), ("a", "red hen"), ("c", "red")]
    scratch.create_literal_table(spark, pages, "url string, body string").write.parquet(
        docs_path
    )
    column_args = ["--key", "url", "--text", "body"]
    cli.main(["index", docs_path, index_dir, *column_args])
    cli.main(
        [
            "search",
            docs_path,
            str(tmp_path),
            "--index-dir",
            index_dir,
            *column_args,
            "-k",
            "1",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/hits"), [(url, 1, url, 1.0) for url in "abc"]
    )
