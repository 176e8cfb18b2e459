"""Streaming term statistics for spam and ham emails."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from firstlook import filesystem
from firstlook.operators.emails import EmailMatrix
from firstlook.operators.vocabulary import densify_class_terms
from firstlook.operators.word_matrix import class_cell_sums
from firstlook.sources.tables import read_parquet, stream_parquet
from firstlook.streaming import sinks

TERM_TOTALS_SCHEMA = """label string, term string, class_emails bigint, total bigint,
    emails_with_term bigint, mean_count double"""


def _vocabulary_path(table: str) -> str:
    return f"{table}_words.json"


def read_tracked_vocabulary(spark: SparkSession, table: str) -> list[str] | None:
    """Return the vocabulary saved for the stream writing ``table``, or ``None`` if it never started."""
    path = _vocabulary_path(table)
    if not filesystem.exists(spark, path):
        return None
    return json.loads(filesystem.read_bytes(spark, path))


def stream_emails(
    spark: SparkSession, path: str, words: Sequence[str] | None = None
) -> DataFrame:
    """Stream emails with a schema built from ``words``, defaulting to the existing files' vocabulary."""
    schema = StructType().add("row_id", "long").add("email_no", "string")
    for word in words or EmailMatrix(read_parquet(spark, path)).words:
        schema.add(word, "long")
    return stream_parquet(spark, path, schema.add("prediction", "integer"))


def track_term_totals(
    emails: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one ``TERM_TOTALS_SCHEMA`` row per class and word, which also bounds the state size.

    State is keyed by word index, so the vocabulary is saved alongside the checkpoint and
    restarting with a different vocabulary raises ``ValueError``.
    """
    spark = emails.sparkSession
    matrix = EmailMatrix(emails)
    words = matrix.words
    saved_words = read_tracked_vocabulary(spark, table)
    if saved_words is None:
        filesystem.write_bytes(
            spark, _vocabulary_path(table), json.dumps(words).encode()
        )
    elif saved_words != words:
        raise ValueError(
            f"{table} was started with other words; see {_vocabulary_path(table)}"
        )

    def build_term_totals(sums_df: DataFrame) -> DataFrame:
        return densify_class_terms(sums_df, words).selectExpr(
            "label",
            "term",
            "class_size AS class_emails",
            "total",
            "documents AS emails_with_term",
            "mean AS mean_count",
        )

    writer = class_cell_sums(emails, words, matrix.class_name()).writeStream.outputMode(
        "complete"
    )
    return sinks.start(
        writer.foreachBatch(sinks.make_overwrite_writer(table, build_term_totals)),
        table,
        interval,
    )
