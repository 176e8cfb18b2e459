"""Build and query a reusable search index over the full vocabulary of a corpus."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from firstlook.functions.columns import quoted_col, require_columns
from firstlook.operators import open_vocabulary
from firstlook.operators.search import search_top_k
from firstlook.partitioning import spread
from firstlook.scratch import temp_workspace
from firstlook.session import run_concurrently
from firstlook.sources.sinks import write_parquet_table
from firstlook.sources.tables import read_parquet, read_table


def _read_keyed_texts(
    spark: SparkSession, source: DataFrame | str, key: str, text: str
) -> DataFrame:
    df = read_table(spark, source)
    require_columns(df, [key, text])
    return df.select(
        quoted_col(key).alias("key"), quoted_col(text).cast("string").alias("text")
    )


def build_index(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the full ``vocabulary`` of a corpus and the TF-IDF ``vectors`` of its documents.

    ``key`` must be unique. Null text is treated as empty. Returns the vocabulary.
    """
    docs = _read_keyed_texts(spark, source, key, text)
    # Store a build ID in both schemas so that a failure between the two writes can be detected.
    build_metadata = {"build": uuid.uuid4().hex}
    with temp_workspace(spark) as work_dir:
        doc_count, term_counts = run_concurrently(
            spark,
            docs.count,
            lambda: open_vocabulary.count_terms(spread(docs, "key"), work_dir),
        )
        fitted_vocabulary = open_vocabulary.fit_vocabulary(
            term_counts, doc_count
        ).withMetadata("place", build_metadata)
        vocabulary = write_parquet_table(fitted_vocabulary, f"{output_dir}/vocabulary")
        vectors = open_vocabulary.corpus_vectors(docs, term_counts, vocabulary)
        vectors = vectors.withColumnRenamed("key", "doc_id").withMetadata(
            "places", build_metadata
        )
        write_parquet_table(vectors, f"{output_dir}/vectors")
    return vocabulary


def read_index(spark: SparkSession, index_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the vocabulary and vectors ``(doc_id, places, weights)`` written by ``build_index``."""
    vocabulary, vectors = (
        read_parquet(spark, f"{index_dir}/{name}") for name in ("vocabulary", "vectors")
    )
    if vocabulary.schema["place"].metadata != vectors.schema["places"].metadata:
        raise ValueError(
            f"the last build of {index_dir} did not finish; build it again"
        )
    return vocabulary, vectors


def search_index(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    index_dir: str,
    key: str = "query_id",
    text: str = "query_text",
    k: int = 5,
) -> DataFrame:
    """Write the ``k`` most similar indexed documents for each query to ``hits``.

    The columns are ``(query_id, rank, doc_id, score)``; see ``search_top_k`` for ties. ``key`` must
    be unique. Any number of queries is supported, and the source corpus is not read again.
    """
    vocabulary, vectors = read_index(spark, index_dir)
    query_texts = _read_keyed_texts(spark, source, key, text)
    with temp_workspace(spark) as work_dir:
        query_vectors = open_vocabulary.vectorize_texts(
            query_texts, vocabulary, work_dir
        )
        query_vectors = query_vectors.withColumnRenamed("key", "query_id")
        hits = search_top_k(
            query_vectors, vectors, "query_id", "doc_id", k=k, work_dir=work_dir
        )
        return write_parquet_table(hits, f"{output_dir}/hits")
