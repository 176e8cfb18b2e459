"""From raw documents to token ids: filter by quality, drop near duplicates, mix, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Each result is materialized as Parquet in the shared
directory, so losing an executor only recomputes the current stage. Every stage returns an empty
result for empty input, and all but the last preserve the input columns exactly.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import columns
from firstlook.llm import mixing, quality, queries, simhash
from firstlook.scratch import materialize, temp_workspace
from firstlook.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text
    is treated as empty, and empty texts are kept. Long texts are scored without truncation.
    """
    model = queries.train_quality_model(spark, sf_dir)
    return quality.filter_quality_documents(
        queries.repartition_if_small(docs), model, queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows collapse to one, and rows without an id
    are kept. Long texts are fingerprinted without truncation.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, returning one row per copy, shuffled.

    A null source is treated as a separate source, null texts have size zero, and duplicate rows
    are sampled together. Long texts are never split or truncated.
    """
    nested_df = docs.select(
        "doc_id", "source", F.struct(*columns(docs.columns)).alias("document")
    )
    word_count = mixing.word_count(F.col("document.text"))
    weights = queries.build_cyclic_weights(docs)
    mixture = mixing.mix_sources(
        nested_df, weights, queries.MIX_SHARE, queries.MAX_REPEATS, size=word_count
    )
    return mixture.rows.select("document.*")


def encode_sentencepiece(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode every row, including duplicates, and check that the encoding round-trips.

    Null text is treated as empty. Very long texts are encoded in full, across several tasks.
    """
    return queries.encode_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece_encoding", encode_sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as workspaces:
        for stage in intermediate_stages:
            # Delete each stage's materialized input as soon as its output is written.
            with workspaces.pop_all():
                stage_dir = workspaces.enter_context(temp_workspace(spark))
                docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder that receives the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
