"""End-to-end exploratory analysis of a partly labelled raw text corpus with an open vocabulary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.categories import map_codes
from firstlook.functions.columns import quoted_col, columns, require_columns
from firstlook.functions.numbers import double, percent
from firstlook.observing import write_with_metrics
from firstlook.operators import emails, tfidf, vocabulary
from firstlook.operators.quantiles import column_quantiles
from firstlook.operators.ranking import top_per_group
from firstlook.operators.reshape import melt
from firstlook.operators.search import search_top_k
from firstlook.partitioning import spread
from firstlook.plans.email_analysis import save_model
from firstlook.plans.publishing import publish
from firstlook.scratch import (
    create_literal_table,
    materialize_lookup_table,
    materialize,
    temp_workspace,
)
from firstlook.session import run_concurrently
from firstlook.sources.sinks import write_csv_table, write_json_report
from firstlook.sources.tables import read_table

CLASS_NAMES = {1: "positive", 0: "negative"}
CLASSES = tuple(CLASS_NAMES.values())
FREQUENT_SETS = ("only_positive", "only_negative", "shared")
# The count columns used to rank terms, and the maximum size of each ranking's shortlist.
RANKINGS = ("occurrences", *CLASSES)
SHORTLIST_TERMS = 4 * tfidf.MAX_FEATURES


def _compute_term_stats(bags: DataFrame) -> DataFrame:
    """Compute each term's ``occurrences``, document frequency ``df`` and per-class counts."""
    entries = bags.select("label", F.inline("bag"))
    class_aggs = [
        F.sum(F.when(F.col("label") == name, F.col("n"))).alias(name)
        for name in CLASSES
    ]
    stats = entries.groupBy("term").agg(
        F.sum("n").alias("occurrences"), F.count("*").alias("df"), *class_aggs
    )
    return stats.fillna(0, CLASSES)


def _materialize_term_stats(
    terms: DataFrame, work_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the term stats and return them with ``features`` and ``nonzero_cells`` counts."""
    metrics = {
        "features": F.count("*"),
        "nonzero_cells": F.coalesce(F.sum("df"), F.lit(0)),
    }
    return write_with_metrics(terms, partial(materialize, work_dir=work_dir), metrics)


def _compute_term_thresholds(
    terms: DataFrame, features: int
) -> tuple[dict[str, float], dict[str, float]]:
    """Return the frequent-term thresholds and shortlist cutoffs (exclusive) for ``RANKINGS``."""
    cutoff_quantile = 1 - SHORTLIST_TERMS / max(features, SHORTLIST_TERMS)
    quantiles = column_quantiles(
        terms, RANKINGS, [vocabulary.FREQUENT_QUANTILE, cutoff_quantile]
    )
    thresholds = {name: threshold for name, (threshold, _) in quantiles.items()}
    return thresholds, {name: cutoff for name, (_, cutoff) in quantiles.items()}


def _top_k_candidates(
    terms: DataFrame, shortlists: list[list[Row]], k: int
) -> DataFrame:
    """Return rows of ``terms`` guaranteed to include the top ``k`` of each shortlist's ranking.

    Shortlisted terms outrank all others, so a shortlist of at least ``k`` contains the top ``k``.
    If any shortlist is shorter, for example because of many ties, fall back to all terms.
    """
    if any(len(shortlist) < k for shortlist in shortlists):
        return terms
    return create_literal_table(
        terms.sparkSession, set().union(*shortlists), terms.schema.toDDL()
    )


def _top_class_terms(terms: DataFrame) -> DataFrame:
    """Return the ``top_terms`` of either class, with their counts in both classes."""
    totals = melt(terms, columns(CLASSES), keep=["term", *CLASSES])
    order = [F.desc("value"), F.col("term")]
    ranked_df = top_per_group(totals, ["column_no"], order, vocabulary.TOP_TERMS)
    return ranked_df.select("term", *CLASSES).distinct()


def _class_totals(terms: DataFrame, class_sizes: dict[str, int]) -> DataFrame:
    """Return ``(term, label, total, mean)`` for the non-empty classes."""
    totals = terms.unpivot("term", list(CLASSES), "label", "total")
    totals = totals.filter(F.col("label").isin(list(class_sizes)))
    class_size = map_codes(
        F.col("label"), {name: class_sizes.get(name, 0) for name in CLASSES}
    )
    return totals.withColumn("mean", F.try_divide("total", class_size))


def _frequent_terms(terms: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Return the terms above either class's threshold, with their ``membership``."""
    in_positive, in_negative = (
        F.col(name) > double(thresholds.get(name, 0)) for name in CLASSES
    )
    membership = F.when(in_positive & in_negative, "shared").when(
        in_positive, "only_positive"
    )
    return terms.filter(in_positive | in_negative).select(
        "term", membership.otherwise("only_negative").alias("membership"), *CLASSES
    )


def _write_frequent_terms(frequent_df: DataFrame, output_dir: str) -> dict[str, int]:
    """Write the output of ``_frequent_terms`` and return the size of each of ``FREQUENT_SETS``."""
    metrics = {
        f"{name}_words": F.count_if(F.col("membership") == name)
        for name in FREQUENT_SETS
    }
    write = partial(write_csv_table, path=f"{output_dir}/frequent_terms")
    return write_with_metrics(frequent_df, write, metrics)[1]


def _write_and_shortlist_terms(
    terms: DataFrame, features: int, output_dir: str
) -> tuple[dict[str, int], dict[str, list[Row]]]:
    """Run ``_write_frequent_terms`` and collect a shortlist for each ranking in the same scan."""
    thresholds, cutoffs = _compute_term_thresholds(terms, features)
    row = F.struct(*terms.columns)
    shortlist_aggs = {
        name: F.collect_list(F.when(F.col(name) > double(cutoffs.get(name, 0)), row))
        for name in RANKINGS
    }

    def write(observed_df: DataFrame) -> dict[str, int]:
        return _write_frequent_terms(
            _frequent_terms(observed_df, thresholds), output_dir
        )

    return write_with_metrics(terms, write, shortlist_aggs)


def analyse_documents(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    labels: DataFrame | str,
    searches: DataFrame | str,
    label: str = "toxic",
) -> DataFrame:
    """Analyse documents ``(doc_id, text)``, write the results and return the one-row summary.

    ``labels`` assigns a ``label`` to a subset of the documents: 1 is positive and 0 is negative.
    ``searches`` holds similarity search queries ``(item_id, text)``. The corpus is read and
    tokenised once, and no step needs to collect the full vocabulary. The JSON ``report`` is
    written last.
    """
    docs, labels, searches = (
        read_table(spark, table) for table in (source, labels, searches)
    )
    require_columns(docs, ["doc_id", "text"])
    require_columns(labels, ["doc_id", label])
    require_columns(searches, ["item_id", "text"])
    doc_labels = labels.select(
        "doc_id", map_codes(quoted_col(label), CLASS_NAMES).alias("label")
    )
    with temp_workspace(spark) as work_dir:
        # Join before tokenising: if the join shuffles, text is much smaller than its bag of words.
        texts = (
            spread(docs, "doc_id")
            .select("doc_id", "text")
            .join(doc_labels, "doc_id", "left")
        )
        bags = materialize(tfidf.token_bags(texts, "text", "doc_id", "label"), work_dir)
        label_groups = emails.explode_label_groups(bags, F.col("label"))
        (terms, matrix_stats), class_balance = run_concurrently(
            spark,
            lambda: _materialize_term_stats(_compute_term_stats(bags), work_dir),
            lambda: materialize_lookup_table(emails.class_summary(label_groups)),
        )
        class_stats = {row.label: row.asDict() for row in class_balance.collect()}
        class_sizes = {name: stats["n"] for name, stats in class_stats.items()}
        num_docs = class_sizes.get(emails.ALL_EMAILS, 0)
        set_sizes, shortlists = _write_and_shortlist_terms(
            terms, matrix_stats["features"], output_dir
        )
        eligible_terms = [
            row for row in shortlists["occurrences"] if row.df >= tfidf.MIN_DOCUMENTS
        ]
        vocab_candidates = _top_k_candidates(
            terms, [eligible_terms], tfidf.MAX_FEATURES
        ).drop(*CLASSES)
        class_shortlists = [shortlists[name] for name in CLASSES if name in class_sizes]
        top_term_candidates = _top_k_candidates(
            terms, class_shortlists, vocabulary.TOP_TERMS
        )
        model, top_terms = run_concurrently(
            spark,
            lambda: save_model(
                tfidf.choose_vocabulary(vocab_candidates, num_docs), output_dir
            ),
            lambda: materialize_lookup_table(_top_class_terms(top_term_candidates)),
        )
        totals = _class_totals(top_terms, class_sizes)
        sparsity = _sparsity(spark, num_docs, **matrix_stats)
        vectors = tfidf.tfidf_transform_bags(
            bags.select("doc_id", "label", "bag"), model
        )
        queries = tfidf.tfidf_transform(
            searches.select("item_id", "text"), "text", model
        )
        results = {
            "search": lambda: search_top_k(queries, vectors, "item_id", "doc_id"),
            "top_tfidf_terms": lambda: vocabulary.top_tfidf_terms(
                tfidf.class_tfidf_means(vectors, F.col("label"), model)
            ),
            "length_histograms": lambda: emails.length_histograms(label_groups),
            "top_terms": lambda: vocabulary.top_terms(totals),
            "top_term_means": lambda: vocabulary.merged_top_terms(totals, CLASSES),
            "class_balance": lambda: class_balance,
            "sparsity": lambda: sparsity,
        }
        publish(spark, output_dir, csv=results)
    summary = write_csv_table(
        _build_summary(class_stats, sparsity, set_sizes, len(model.terms)),
        f"{output_dir}/summary",
    )
    write_json_report(
        summary.withColumn("avg_words", F.bround("avg_words", 1)),
        f"{output_dir}/report",
    )
    return summary


def _sparsity(
    spark: SparkSession, documents: int, features: int, nonzero_cells: int
) -> DataFrame:
    """Summarise document-term matrix sparsity in one row. The cell count can exceed 64 bits."""
    counts = create_literal_table(
        spark, [(features, nonzero_cells)], "features bigint, filled bigint"
    )
    total = F.col("features").cast("decimal(19, 0)") * documents
    nonzero = F.col("filled")
    return counts.select(
        "features",
        total.alias("total_cells"),
        nonzero.alias("nonzero_cells"),
        percent((total - nonzero).cast("double"), total.cast("double")).alias(
            "zero_pct"
        ),
    )


def _build_summary(
    class_stats: dict, sparsity: DataFrame, set_sizes: dict, tfidf_terms: int
) -> DataFrame:
    corpus_stats = class_stats.get(emails.ALL_EMAILS, {})
    groups = {
        "total_documents": corpus_stats,
        **{name: class_stats.get(name, {}) for name in CLASSES},
    }
    return sparsity.select(
        *[
            F.lit(stats.get("n", 0)).cast("bigint").alias(name)
            for name, stats in groups.items()
        ],
        "features",
        double(corpus_stats.get("mean_words")).alias("avg_words"),
        double(corpus_stats.get("median_words")).alias("median_words"),
        "zero_pct",
        *[F.lit(size).cast("bigint").alias(name) for name, size in set_sizes.items()],
        F.lit(tfidf_terms).alias("tfidf_terms"),
    )
