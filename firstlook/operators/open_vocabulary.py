"""TF-IDF vectors over every term in a corpus, with an unbounded vocabulary held in a DataFrame.

A few hundred common terms summarize a corpus, but rare terms are what distinguish its documents.
The vocabulary lookup is therefore split in two. The most frequent terms, which make up most of any
text, use a broadcast join. Only the rest use a shuffle join, and since each of those is rarer than
a hundred thousand other terms, none can cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.operators.tfidf import smoothed_idf, token_counts, unit_length
from firstlook.scratch import BROADCAST_ROWS, materialize_lookup_table, materialize

COMMON_TERMS = BROADCAST_ROWS
# Resolution of the log2 document-frequency buckets used to classify terms as common or rare.
_BUCKETS_PER_DOUBLING = 8


def count_terms(texts: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Materialize the ``token_counts`` of a ``(key, text)`` table. Keys must be unique."""
    return materialize(token_counts(texts, "text", "key"), work_dir)


def fit_vocabulary(counts: DataFrame, documents: int) -> DataFrame:
    """Build ``(term, df, idf, place)`` from ``count_terms``; ``documents`` is the corpus size.

    The unique term ID ``place`` is nondeterministic, so materialize the result before using it.
    """
    frequencies_df = counts.groupBy("term").agg(F.count("*").alias("df"))
    idf = smoothed_idf(F.col("df"), F.lit(documents).cast("long"))
    return frequencies_df.withColumns(
        {"idf": idf, "place": F.monotonically_increasing_id()}
    )


def _is_common_term(terms: DataFrame) -> Column:
    """Return a document-frequency predicate that matches at most the top ``COMMON_TERMS`` terms."""
    frequency_bucket = F.floor(F.log2("df") * _BUCKETS_PER_DOUBLING)
    remaining = COMMON_TERMS
    for bucket, term_count in sorted(
        terms.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - term_count) < 0:
            return frequency_bucket > bucket
    return F.lit(True)


def weighted_terms(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return TF-IDF ``(key, place, weight)``. ``terms`` must be materialized and cover ``counts``."""
    is_common = _is_common_term(terms)
    common_terms_df = materialize_lookup_table(terms.filter(is_common))
    rare_counts_df = counts.join(common_terms_df, "term", "left_anti").join(
        terms.filter(~is_common), "term"
    )
    weight = (F.col("n") * F.col("idf")).alias("weight")
    return (
        counts.join(common_terms_df, "term")
        .union(rare_counts_df)
        .select("key", "place", weight)
    )


def corpus_vectors(
    texts: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return L2-normalized ``(key, places, weights)`` for the texts ``vocabulary`` was fitted on.

    A text with no terms gets an empty vector. Entries are sorted by ``place``, so identical texts
    produce bit-identical vectors.
    """
    entries_df = weighted_terms(counts, vocabulary)
    entries_df = entries_df.unionByName(texts.select("key"), allowMissingColumns=True)
    entry = F.when(F.isnotnull("place"), F.struct("place", "weight"))
    vectors_df = entries_df.groupBy("key").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    weights = unit_length(F.col("entries.weight")).alias("weights")
    return vectors_df.select("key", F.col("entries.place").alias("places"), weights)


def vectorize_texts(
    texts: DataFrame, vocabulary: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Compute ``corpus_vectors`` for any ``(key, text)`` table, ignoring out-of-vocabulary terms.

    The vocabulary is scanned but not shuffled, unless the texts have very many distinct terms.
    """
    counts = count_terms(texts, work_dir)
    # Recompute document frequencies: terms common here may be rare in, or absent from, the corpus.
    frequencies_df = counts.groupBy("term").agg(F.count("*").alias("df"))
    known_terms_df = vocabulary.drop("df").join(
        materialize_lookup_table(frequencies_df.select("term")), "term"
    )
    return corpus_vectors(
        texts,
        counts,
        materialize(frequencies_df.join(known_terms_df, "term", "left"), work_dir),
    )
