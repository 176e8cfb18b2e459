"""Baseline classifiers for checking whether the given labels are learnable.

Each model is fitted with one aggregation, has a few parameters per class and feature, and is
applied as a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, array_literal
from firstlook.operators.word_matrix import class_term_totals, word_count_array


def naive_bayes_score(
    train: DataFrame, words: Sequence[str], is_positive: Column
) -> Column:
    """Fit multinomial naive Bayes on a document-term matrix, with add-one smoothing.

    Returns an expression for each row's positive-class probability.
    """
    sign = F.when(F.col("label") == "true", 1.0).otherwise(-1.0)
    smoothed = F.col("positive_total") + 1
    log_likelihood = F.log(smoothed / F.sum(smoothed).over(Window.partitionBy("label")))
    term_stats = (
        class_term_totals(
            train, words, is_positive.cast("string"), classes=["true", "false"]
        )
        .withColumn("evidence", sign * log_likelihood)
        .groupBy("term")
        .agg(F.sum("evidence"), F.sum(sign * F.log1p("class_size")))
        .collect()
    )
    log_ratios = {term: log_ratio for term, log_ratio, _ in term_stats}
    prior_log_odds = next((log_odds for _, _, log_odds in term_stats), 0.0)
    weights = array_literal(map(log_ratios.get, words), "double")
    term_scores = F.zip_with(
        word_count_array(words), weights, lambda n, w: F.greatest(n, F.lit(0)) * w
    )
    log_odds = F.aggregate(term_scores, F.lit(prior_log_odds), lambda acc, x: acc + x)
    return 1 / (1 + F.exp(-log_odds))


def nearest_centroid(train: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit class centroids on standardized features and return a prediction expression.

    The expression is null if ``train`` is empty. Zero-variance features are ignored.
    """
    class_stats = (
        train.filter(quoted_col(label).isNotNull())
        .rollup(quoted_col(label))
        .agg(
            F.array(*[F.avg(quoted_col(name)) for name in features]),
            F.array(*[F.stddev_pop(quoted_col(name)) for name in features]),
        )
        .collect()
    )
    global_stddevs = next(
        (stddevs for class_label, _, stddevs in class_stats if class_label is None), []
    )
    candidates = []
    for class_label, centroid, _ in class_stats:
        if class_label is not None:
            diffs = [
                (quoted_col(f) - c) / (s or math.inf)
                for f, c, s in zip(features, centroid, global_stddevs)
            ]
            squared_distance = sum(diff * diff for diff in diffs)
            candidates.append(
                F.struct(
                    squared_distance.alias("distance"),
                    F.lit(class_label).alias("label"),
                )
            )
    if not candidates:
        return F.lit(None).cast(train.schema[label].dataType)
    return F.array_min(F.array(*candidates))["label"]
