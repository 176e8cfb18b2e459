"""Dot products between two tables of sparse vectors, computed by joining their posting lists.

A term with q postings on one side and d on the other produces q * d products, so a plain join would
be heavily skewed by a few frequent terms. Those terms are salted on both sides: each posting is
hashed to one salt value (``lane``) on its own side and replicated across all salts of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.observing import write_with_metrics
from firstlook.partitioning import shuffle_partitions
from firstlook.scratch import materialize
from firstlook.session import run_concurrently

_SIDES = ("query", "doc")
SALTED_JOIN_KEYS = ["place", "query_lane", "doc_lane"]


def _explode_postings(vectors: DataFrame) -> DataFrame:
    entries = F.inline_outer(F.arrays_zip("places", "weights")).alias("place", "weight")
    return vectors.select("key", entries).dropna(subset="place")


def _find_skewed_terms(
    queries: DataFrame, docs: DataFrame, work_dir: str | None
) -> DataFrame:
    """Return the salt counts of skewed terms as ``(place, query_lanes, doc_lanes)``.

    A term is skewed if it produces over a quarter of an average task's products, so there are fewer
    such terms than four times the shuffle partition count. Salt grid cells are as square as the two
    posting lists allow, which minimises replication.
    """
    postings = queries.selectExpr("place", "true AS asked").union(
        docs.selectExpr("place", "false")
    )
    posting_counts = postings.groupBy("place").agg(
        F.count_if("asked").cast("double").alias("queries"),
        F.count_if(~F.col("asked")).cast("double").alias("docs"),
    )
    num_products = F.col("queries") * F.col("docs")
    posting_counts, metrics = write_with_metrics(
        posting_counts,
        lambda df: materialize(df, work_dir),
        {"products": F.sum(num_products)},
    )
    num_cells = F.ceil(
        num_products
        / max((metrics["products"] or 0) / (4 * shuffle_partitions(docs)), 1)
    )
    num_query_salts = F.least(
        F.ceil(F.sqrt(num_cells * F.col("queries") / F.col("docs"))), num_cells
    )
    return posting_counts.filter(num_cells > 1).select(
        "place",
        num_query_salts.alias("query_lanes"),
        F.ceil(num_cells / num_query_salts).alias("doc_lanes"),
    )


def _salt_postings(
    postings: DataFrame, skewed_terms: DataFrame, side: str, other_side: str
) -> DataFrame:
    with_salt_counts = postings.join(F.broadcast(skewed_terms), "place", "left").fillna(
        1, skewed_terms.columns[1:]
    )
    return with_salt_counts.select(
        F.col("key").alias(side),
        F.col("weight").alias(f"{side}_weight"),
        "place",
        F.pmod(F.xxhash64("key"), f"{side}_lanes").alias(f"{side}_lane"),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_lanes") - 1)).alias(
            f"{other_side}_lane"
        ),
    )


def term_products(
    queries: DataFrame, docs: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Return ``(query, doc, product)`` per term shared by two ``(key, places, weights)`` rows."""
    queries, docs = run_concurrently(
        docs.sparkSession,
        lambda: materialize(_explode_postings(queries), work_dir),
        lambda: materialize(_explode_postings(docs), work_dir),
    )
    skewed_terms = _find_skewed_terms(queries, docs, work_dir)
    # The join outputs far more than it reads, so partitions must not be coalesced by input size.
    salted_queries, salted_docs = (
        _salt_postings(postings, skewed_terms, *sides).repartition(
            shuffle_partitions(docs), *SALTED_JOIN_KEYS
        )
        for postings, sides in ((queries, _SIDES), (docs, _SIDES[::-1]))
    )
    product = (F.col("query_weight") * F.col("doc_weight")).alias("product")
    return salted_docs.join(salted_queries.hint("merge"), SALTED_JOIN_KEYS).select(
        *_SIDES, product
    )


def dot_products(
    queries: DataFrame, docs: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Return ``(query, doc, score)`` for all pairs that share a term."""
    products = term_products(queries, docs, work_dir)
    return products.groupBy(*_SIDES).agg(F.sum("product").alias("score"))
