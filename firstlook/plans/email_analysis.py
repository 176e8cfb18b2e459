"""Exploratory analysis of an email word-count matrix: lengths, vocabulary, search and report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, columns
from firstlook.operators import emails, tfidf, vocabulary
from firstlook.operators.emails import CLASSES, EmailMatrix
from firstlook.operators.search import search_top_k
from firstlook.operators.tfidf import TfidfModel
from firstlook.operators.word_matrix import sparsity, bag_of_words
from firstlook.plans.publishing import publish
from firstlook.scratch import materialize, temp_workspace
from firstlook.session import run_concurrently
from firstlook.sources.sinks import write_json_report, write_parquet_table
from firstlook.sources.tables import read_keyed_table


def save_model(model_df: DataFrame, output_dir: str) -> TfidfModel:
    """Save a fitted TF-IDF model as ``tfidf_model`` for reuse on new texts, and load it back."""
    return TfidfModel.from_table(
        write_parquet_table(model_df, f"{output_dir}/tfidf_model")
    )


def analyse_emails(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    key: str | None = None,
    name: str = "email_no",
    label: str = "prediction",
    searches: Sequence[str] = emails.DEFAULT_QUERIES,
) -> DataFrame:
    """Analyse a DataFrame, or a CSV or Parquet path, and return the written one-row summary.

    The ``name`` and ``label`` columns must exist. See ``read_keyed_table`` for the default ``key``.
    The wide table is scanned twice, to aggregate by row and by word; everything else is computed
    from those two narrow results. The JSON ``report`` is written last.
    """
    with temp_workspace(spark) as work_dir:
        rejected_path = f"{output_dir}/rejected"
        df, key = read_keyed_table(
            spark, source, key, work_dir, [name, label], rejected_path
        )
        matrix = EmailMatrix(df, key, name, label)
        terms, bag = bag_of_words(matrix.words)
        per_email, term_totals = run_concurrently(
            spark,
            lambda: materialize(matrix.lengths(bag.alias("bag")), work_dir),
            lambda: materialize(matrix.term_totals(both_classes=True), work_dir),
        )
        bags = per_email.select(*columns(matrix.identity), "bag")
        model = save_model(tfidf.tfidf_fit_counts(bags, "bag", terms), output_dir)
        vectors = tfidf.tfidf_transform_counts(bags, "bag", terms, model)
        queries = tfidf.tfidf_transform(
            emails.create_query_table(spark, searches), "query_text", model
        )
        label_groups = emails.explode_label_groups(per_email, matrix.class_name())
        builders = {
            "summary": lambda: corpus_summary(matrix, per_email, term_totals, model),
            "class_balance": lambda: emails.class_summary(label_groups),
            "length_histograms": lambda: emails.length_histograms(label_groups),
            "search": lambda: search_top_k(queries, vectors, "query_no", key),
            "top_tfidf_terms": lambda: vocabulary.top_tfidf_terms(
                tfidf.class_tfidf_means(vectors, matrix.class_name(), model)
            ),
            "top_terms": lambda: vocabulary.top_terms(
                term_totals.filter("class_size > 0")
            ),
            "top_term_means": lambda: vocabulary.merged_top_terms(term_totals, CLASSES),
            "sparsity": lambda: sparsity(per_email, len(matrix.words)),
        }
        summary = publish(spark, output_dir, csv=builders)["summary"]
    shape = F.array("total_emails", "tfidf_terms")
    report = summary.withColumns(
        {"avg_words": F.bround("avg_words", 1), "tfidf_shape": shape}
    )
    write_json_report(report, f"{output_dir}/report")
    return summary


def corpus_summary(
    matrix: EmailMatrix, lengths: DataFrame, term_totals: DataFrame, model: TfidfModel
) -> DataFrame:
    """Return a one-row summary of the corpus, class and vocabulary sizes."""
    overlap = vocabulary.vocabulary_overlap(
        vocabulary.frequent_terms(term_totals), *CLASSES
    )
    corpus_stats = lengths.select(
        F.count("*").alias("total_emails"),
        *[
            F.count_if(quoted_col(matrix.label) == code).alias(name)
            for code, name in emails.CLASS_NAMES.items()
        ],
        F.lit(len(matrix.words)).alias("features"),
        F.coalesce(F.sum("n_missing"), F.lit(0)).alias("missing_cells"),
        F.avg("n_words").alias("avg_words"),
    )
    return corpus_stats.withColumn(
        "overlap", overlap.select(F.struct("*")).scalar()
    ).select(
        *corpus_stats.columns, "overlap.*", F.lit(len(model.terms)).alias("tfidf_terms")
    )
