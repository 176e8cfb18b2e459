"""Exact token counts, with oversized documents counted in parallel across tasks.

An oversized text is chunked at fixed split points, and each chunk is tokenized, with offsets,
together with some overlap on both sides. Tokens near a chunk's edges can be wrong, so adjacent
chunks are merged at a shared stable boundary well away from either edge. A boundary is stable if
no token can span it: the start of a pre-token, which is encoded independently, or for
SentencePiece a pair of characters that no piece contains. Both chunks produce the same tokens
from there on. A split point with no such boundary is retried with a wider overlap, and as a last
resort its two chunks are combined into one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.llm.batches import (
    Kernel,
    get_passthrough_columns,
    map_column,
    rebatch,
    split_oversized_texts,
    sanitize_text,
)
from firstlook.llm.tokenizing import load_tokenizer
from firstlook.llm.vocabularies import broadcast_vocabulary
from firstlook.partitioning import shuffle_partitions
from firstlook.scratch import materialize

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128
_OVERLAP_GROWTH_FACTOR = 16
_COUNT_BATCH_BYTES = 8 * 2**20


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each document into overlapping chunks at the split points in its ``seams`` column."""
    for batch in rebatch(batches, 1):
        (doc,) = batch.to_pylist()
        splits = [
            {"at": 0, "overlap": 0},
            *doc["seams"],
            {"at": len(doc["text"]), "overlap": 0},
        ]
        for start, end in zip(splits, splits[1:]):
            window = doc["text"][
                start["at"] - start["overlap"] : end["at"] + end["overlap"]
            ]
            chunk = {"doc": doc["doc"], "before": start, "after": end, "window": window}
            yield pa.RecordBatch.from_pylist([chunk])


def _tokenize_chunk_boundaries(
    pending_df: DataFrame, tokenizer_broadcast: Broadcast
) -> DataFrame:
    """Tokenize each chunk and return the stable boundaries around its start and end split points.

    ``marks`` identifies each stable boundary in the overlap by its document offset and the next
    token id. ``counts`` holds the number of chunk tokens before each boundary, and ``total`` is
    the chunk's token count.
    """
    list_type = pa.list_(pa.int64())

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in rebatch(batches, 1):
            tokenizer = tokenizer or load_tokenizer(tokenizer_broadcast)
            (chunk,) = batch.to_pylist()
            ids, starts, is_stable = tokenizer.encode(chunk["window"])
            offsets = (
                np.array(starts, np.int64)
                + chunk["before"]["at"]
                - chunk["before"]["overlap"]
            )
            boundary_keys = offsets << 32 | np.array(ids, np.int64)
            is_stable = np.array(is_stable, bool)
            for is_chunk_end, split in (
                (False, chunk["before"]),
                (True, chunk["after"]),
            ):
                in_safe_range = (
                    np.abs(offsets - split["at"]) <= split["overlap"] - tokenizer.margin
                )
                counts = np.flatnonzero(is_stable & in_safe_range)
                row = {
                    "doc": chunk["doc"],
                    **split,
                    "ends_here": is_chunk_end,
                    "total": len(ids),
                }
                row = pa.RecordBatch.from_pylist([row])
                row = row.append_column(
                    "marks", pa.array([boundary_keys[counts]], list_type)
                )
                yield row.append_column("counts", pa.array([counts], list_type))

    split_type = "struct<at: long, overlap: long>"
    chunks = pending_df.mapInArrow(
        _split_into_chunks,
        f"doc long, before {split_type}, after {split_type}, window string",
    )
    return chunks.repartition(shuffle_partitions(chunks), "doc", "before").mapInArrow(
        tokenize_chunks,
        "doc long, at long, overlap long, ends_here boolean, total long,"
        " marks array<long>, counts array<long>",
    )


def _merge_chunk_counts(boundaries_df: DataFrame, max_overlap: int) -> DataFrame:
    """Merge chunk token counts into ``(doc, n_tokens, aligned, seams)``.

    ``seams`` holds the split points for the next attempt.
    """

    def get_boundary_stats(is_chunk_end: bool) -> Column:
        stats = F.struct("marks", "counts", "total")
        return F.first(
            F.when(F.col("ends_here") == is_chunk_end, stats), ignorenulls=True
        )

    def count_tokens_before(side: str) -> Column:
        position = F.array_position(F.col(f"{side}.marks"), F.col("common")).cast("int")
        return F.element_at(f"{side}.counts", position)

    splits = boundaries_df.groupBy("doc", "at", "overlap")
    splits = splits.agg(
        get_boundary_stats(True).alias("left"), get_boundary_stats(False).alias("right")
    )
    splits = splits.withColumn(
        "common", F.array_min(F.array_intersect("left.marks", "right.marks"))
    )
    overlap = F.col("overlap")
    # The start and end of a document are represented as split points with zero overlap.
    token_delta = F.when(overlap == 0, F.coalesce("left.total", F.lit(0)))
    token_delta = token_delta.otherwise(
        count_tokens_before("left") - count_tokens_before("right")
    )
    wider_overlap = F.when(
        overlap < max_overlap,
        F.least(overlap * _OVERLAP_GROWTH_FACTOR, F.lit(max_overlap)),
    )
    next_overlap = F.when(F.col("gained").isNotNull(), overlap).otherwise(wider_overlap)
    next_split = F.when(next_overlap > 0, F.struct("at", next_overlap.alias("overlap")))
    return (
        splits.withColumn("gained", token_delta)
        .groupBy("doc")
        .agg(
            F.sum("gained").alias("n_tokens"),
            F.bool_and(F.col("gained").isNotNull()).alias("aligned"),
            F.sort_array(F.collect_list(next_split)).alias("seams"),
        )
    )


def _count_oversized_texts(
    oversized_df: DataFrame,
    tokenizer_broadcast: Broadcast,
    chunk_chars: int,
    overlap: int,
) -> DataFrame:
    """Return ``(doc, n_tokens)`` for ``(doc, text)`` rows. Texts must be non-empty."""
    # Cap the overlap so adjacent overlap regions never intersect and merge points stay in order.
    max_overlap = chunk_chars // 2
    offsets = F.sequence(
        F.lit(0), F.length("text").cast("long") - 1, F.lit(chunk_chars)
    )
    initial_overlap = F.lit(min(overlap, max_overlap)).cast("long").alias("overlap")
    splits = F.transform(
        F.array_remove(offsets, 0),
        lambda offset: F.struct(offset.alias("at"), initial_overlap),
    )
    texts_df = oversized_df.select("doc", "text")
    count_dfs = []
    pending_df = texts_df.withColumn("seams", splits)
    while True:
        merged_df = materialize(
            _merge_chunk_counts(
                _tokenize_chunk_boundaries(pending_df, tokenizer_broadcast), max_overlap
            )
        )
        count_dfs.append(merged_df.filter("aligned").select("doc", "n_tokens"))
        unaligned_df = merged_df.filter(~F.col("aligned")).select("doc", "seams")
        if unaligned_df.isEmpty():
            return functools.reduce(DataFrame.union, count_dfs)
        pending_df = texts_df.join(unaligned_df, "doc")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Count tokens per text and return the ``keep`` columns (all by default) plus ``n_tokens``.

    The tokenizer is a tokenizers ``.json`` file or a sentencepiece ``.model`` file. Counts match
    that library's output without added special tokens, truncation or padding. Null text is treated
    as empty. Rows are counted independently, so duplicate rows and null or duplicate keys are
    preserved. An existing ``n_tokens`` column is replaced. Empty input returns an empty DataFrame.
    """
    if chunk_chars < 2 or overlap_chars < 1:
        raise ValueError("chunks need two characters and overlaps one")
    tokenizer_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def make_kernel() -> Kernel:
        tokenizer = load_tokenizer(tokenizer_broadcast)
        return lambda texts: [tokenizer.count(texts)]

    keep = get_passthrough_columns(docs, keep, ["n_tokens"])
    regular_df, oversized_df = split_oversized_texts(docs, text, keep, chunk_chars)
    oversized_counts = _count_oversized_texts(
        oversized_df.withColumnRenamed("giant", "doc"),
        tokenizer_broadcast,
        chunk_chars,
        overlap_chars,
    )
    oversized_counts = oversized_df.join(
        oversized_counts, F.col("giant") == F.col("doc")
    ).drop("giant", "text", "doc")
    regular_counts = map_column(
        regular_df,
        sanitize_text(text),
        keep,
        "n_tokens long",
        make_kernel,
        _COUNT_BATCH_BYTES,
    )
    return regular_counts.union(oversized_counts)
