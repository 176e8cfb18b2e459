"""Operators for comparing the vocabularies of document classes.

After ``sum_by_class`` has aggregated the corpus, tables have one row per class and term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import array_literal
from firstlook.operators.ranking import top_n_rows, top_per_group
from firstlook.scratch import create_literal_table

SHARED_MEMBERSHIP = "both"
FREQUENT_QUANTILE = 0.7
TOP_TERMS = 15
# Round scores to this precision before ranking, so floating-point error cannot break a true tie.
RANKING_DECIMALS = 9


def sum_by_class(entries: DataFrame) -> DataFrame:
    """Aggregate sparse entries ``(label, place, value, opens_document)`` by class and term.

    ``place`` is the term's vocabulary index. Every document, even an empty one, has exactly one
    entry with ``opens_document`` set, so the same pass also computes the class sizes.
    """
    value = F.col("value")
    return entries.groupBy("label", "place").agg(
        F.sum(value).alias("total"),
        F.sum(F.when(value > 0, value)).alias("positive_total"),
        F.count_if(value > 0).alias("documents"),
        F.count_if("opens_document").alias("opened"),
    )


def densify_class_terms(
    sums: DataFrame, terms: Sequence[str], classes: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill the output of ``sum_by_class`` so every class has a row for every term.

    Returns ``(label, term, class_size, total, positive_total, documents, mean)``, where
    ``documents`` is the document frequency and ``mean`` is over all documents of the class.
    Labels in ``classes`` are included even if they have no documents, with null means.
    """
    if classes:
        labels_df = create_literal_table(
            sums.sparkSession, [[name] for name in classes], "label string"
        )
        sums = sums.unionByName(
            labels_df.withColumn("opened", F.lit(0)), allowMissingColumns=True
        )
    stat_cols = ["total", "positive_total", "documents"]
    entry = F.when(F.isnotnull("place"), F.struct("place", F.struct(*stat_cols)))
    class_stats = sums.groupBy("label").agg(
        F.sum("opened").alias("class_size"),
        F.map_from_entries(F.collect_list(entry)).alias("sums"),
    )
    term_stats = F.try_element_at("sums", "place")
    return (
        class_stats.select(
            "*", F.posexplode(array_literal(terms)).alias("place", "term")
        )
        .select(
            "label",
            "term",
            "class_size",
            *[term_stats[name].alias(name) for name in stat_cols],
        )
        .fillna(0, stat_cols)
        .withColumn("mean", F.try_divide("total", "class_size"))
    )


def top_terms(totals: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the ``k`` most frequent terms per class, breaking ties by term in ascending order."""
    ranked_df = top_per_group(totals, ["label"], [F.desc("total"), F.col("term")], k)
    return ranked_df.select("label", "rank", "term", "total")


def top_tfidf_terms(means: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` terms with the highest ``mean_weight`` per class."""
    order = [F.round("mean_weight", RANKING_DECIMALS).desc(), F.col("term")]
    return top_per_group(means, ["label"], order, k).select(
        "label", "rank", "term", "mean_weight"
    )


def _class_value_agg(label: str, value_col: str) -> Column:
    return F.max(F.when(F.col("label") == label, F.col(value_col)))


def frequent_terms(totals: DataFrame, q: float = FREQUENT_QUANTILE) -> DataFrame:
    """Flag terms as ``frequent`` if their total is strictly above their class's ``q`` quantile."""
    threshold = F.percentile("total", q).over(Window.partitionBy("label"))
    return totals.withColumn("frequent", F.col("total") > threshold)


def term_membership(flagged_df: DataFrame, a: str, b: str) -> DataFrame:
    """Assign each term that is frequent in class ``a`` or ``b`` to one of three sets.

    ``membership`` is ``only_{a}``, ``only_{b}`` or ``both``; ``set_size`` is that set's term count.
    """
    in_a = _class_value_agg(a, "frequent")
    in_b = _class_value_agg(b, "frequent")
    membership = (
        F.when(in_a & in_b, SHARED_MEMBERSHIP)
        .when(in_a, f"only_{a}")
        .when(in_b, f"only_{b}")
    )
    totals = [
        F.coalesce(_class_value_agg(c, "total"), F.lit(0)).alias(f"{c}_total")
        for c in (a, b)
    ]
    return (
        flagged_df.groupBy("term")
        .agg(membership.alias("membership"), *totals)
        .filter("membership IS NOT NULL")
        .withColumn(
            "set_size", F.count("*").over(Window.partitionBy("membership")).cast("int")
        )
    )


def class_exclusive_terms(flagged_df: DataFrame, a: str, b: str) -> DataFrame:
    """Return the terms that are frequent in exactly one of the two classes."""
    return term_membership(flagged_df, a, b).filter(
        F.col("membership") != SHARED_MEMBERSHIP
    )


def shared_terms(flagged_df: DataFrame, a: str, b: str) -> DataFrame:
    """Return the terms that are frequent in both classes."""
    return term_membership(flagged_df, a, b).filter(
        F.col("membership") == SHARED_MEMBERSHIP
    )


def vocabulary_overlap(flagged_df: DataFrame, a: str, b: str) -> DataFrame:
    """Return one row of set sizes: ``only_{a}_words``, ``only_{b}_words`` and ``shared_words``."""
    sets = {
        f"only_{a}_words": f"only_{a}",
        f"only_{b}_words": f"only_{b}",
        "shared_words": SHARED_MEMBERSHIP,
    }
    membership = F.col("membership")
    return term_membership(flagged_df, a, b).select(
        *[
            F.count_if(membership == value).cast("int").alias(name)
            for name, value in sets.items()
        ]
    )


def merged_top_terms(
    totals: DataFrame, class_order: Sequence[str], k: int = 10, limit: int = 15
) -> DataFrame:
    """Merge and deduplicate the top ``k`` terms in ``class_order``, with each ``{class}_mean``."""
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("total"), "term")
    )
    class_position = F.array_position(array_literal(class_order), F.col("label"))
    candidates = (
        totals.filter(class_position > 0)
        .withColumn("slot", F.when(rank <= k, class_position * k + rank))
        .groupBy("term")
        .agg(
            F.min("slot").alias("slot"),
            *[
                _class_value_agg(name, "mean").alias(f"{name}_mean")
                for name in class_order
            ],
        )
        .filter("slot IS NOT NULL")
    )
    return top_n_rows(candidates, [F.col("slot")], limit, "position").drop("slot")
