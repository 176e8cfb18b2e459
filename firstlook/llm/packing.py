"""Bin-pack tokenised documents into training sequences, without splitting any that fit.

Documents are tokenised once and materialized as pieces. A full-length piece becomes its own
sequence and is never shuffled. The rest are counted by length, and ``best_two_fit`` plans the
sequences for the whole corpus from that histogram. The plan lists the slots for each length, and a
piece is assigned to a slot by its rank among pieces of that length. The packing therefore matches
a single pass over all documents, regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, array_literal
from firstlook.llm.batches import Kernel, map_column, sanitize_text
from firstlook.llm.tokenizing import load_tokenizer
from firstlook.llm.two_fit import BinLayout, best_two_fit
from firstlook.llm.vocabularies import broadcast_vocabulary
from firstlook.operators.ranking import search_sorted
from firstlook.partitioning import shuffle_partitions
from firstlook.scratch import materialize

# The plan has a few entries for each possible length, so this also bounds the plan's size.
MAX_CAPACITY = 2**17
# Short and full pieces are processed separately, so their token ids are stored in separate columns.
_PIECES_SCHEMA = "pieces array<struct<piece: int, start: long, length: long, ids: binary, full: binary>>"
_PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


@dataclass(frozen=True)
class PackingResult:
    """Packed ``sequences`` with the columns ``(sequence_id, n_tokens, ids, pieces)``.

    ``ids`` holds the raw bytes of an ``id_type`` array, readable with ``numpy.frombuffer``.
    ``pieces`` lists ``(offset, doc_id, piece, start, length)``: each piece's offset in the
    sequence, its source document and its token range in that document.
    """

    sequences: DataFrame
    id_type: np.dtype


def _split_documents(
    documents: pa.ListArray, end_id: np.ndarray, capacity: int
) -> list[list[tuple]]:
    """Append ``end_id`` to each document and split it into pieces; only the first may be short."""
    stops = documents.offsets.to_numpy()[1:]
    ids = np.insert(documents.values.to_numpy().astype(end_id.dtype), stops, end_id)

    def iter_pieces(tokens: np.ndarray) -> Iterator[tuple]:
        ends = range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)
        for index, (start, stop) in enumerate(zip([0, *ends], ends)):
            length = stop - start
            data = tokens[start:stop].tobytes()
            yield index, start, length, *(
                (data, None) if length < capacity else (None, data)
            )

    return [
        list(iter_pieces(tokens))
        for tokens in np.split(ids, stops + np.arange(len(stops)) + 1)[:-1]
    ]


def _rank_by_length(
    pieces: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` that orders the pieces by ascending length.

    Frequent lengths are salted across several buckets to avoid skew, so no bucket is much larger
    than an average partition.
    """
    rows_per_partition = (
        math.ceil(sum(counts.values()) / shuffle_partitions(pieces)) or 1
    )
    buckets_per_length = [
        math.ceil(counts.get(length, 0) / rows_per_partition)
        for length in range(capacity)
    ]
    num_buckets, first_bucket = (
        array_literal(values, "int")[F.col("length").cast("int")]
        for values in (buckets_per_length, np.cumsum([0, *buckets_per_length]).tolist())
    )
    salted = pieces.withColumn(
        "lane", first_bucket + F.pmod(F.hash("serial"), num_buckets)
    )
    bucket_sizes = dict(salted.groupBy("lane").count().collect())
    bucket_offsets = np.cumsum(
        [0, *(bucket_sizes.get(bucket, 0) for bucket in range(sum(buckets_per_length)))]
    ).tolist()
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("lane").orderBy("serial")) - 1
    )
    return salted.withColumn(
        "rank", array_literal(bucket_offsets, "long")[F.col("lane")] + rank_in_bucket
    )


def _assign_sequences(ranked: DataFrame, layouts: Iterable[BinLayout]) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, using a binary search on its rank."""
    plan_rows, first_sequence = [], 0
    for items, bins in layouts:
        offset = 0
        for length, count in sorted(items.items(), reverse=True):
            plan_rows.append((length, first_sequence, offset, count, bins * count))
            offset += length * count
        first_sequence += bins
    _, sequences, offsets, counts, slot_counts = (
        np.array(sorted(plan_rows), np.int64).reshape(-1, 5).T
    )
    sequences, offsets, counts, first_ranks = (
        array_literal(values.tolist(), "long")
        for values in (sequences, offsets, counts, np.cumsum(slot_counts) - slot_counts)
    )
    row = F.col("row")
    slot = F.col("rank") - first_ranks[row]
    matched = ranked.withColumn(
        "row", search_sorted(F.col("rank"), first_ranks, len(plan_rows)) - 1
    )
    return matched.withColumns(
        {
            "sequence_id": sequences[row] + F.call_function("div", slot, counts[row]),
            "offset": offsets[row] + slot % counts[row] * F.col("length"),
        }
    )


def _pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack materialized pieces into sequences. Each piece must have a unique ``serial``."""
    is_full = F.col("length") == capacity
    short_pieces = pieces.filter(~is_full)
    counts = dict(short_pieces.groupBy("length").count().collect())
    layouts = list(best_two_fit(counts, capacity))
    parts = F.sort_array(F.collect_list(F.struct("offset", *_PIECE_COLUMNS, "ids")))
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    packed_sequences = (
        _assign_sequences(_rank_by_length(short_pieces, counts, capacity), layouts)
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            ids.alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
    full_piece_sequences = pieces.filter(is_full).select(
        F.col("serial") + sum(layout.bins for layout in layouts),
        "length",
        "full",
        F.array(F.struct(F.lit(0).cast("long").alias("offset"), *_PIECE_COLUMNS)),
    )
    return packed_sequences.union(full_piece_sequences)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> PackingResult:
    """Pack documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only longer documents are split: the first piece holds the remainder and the rest are full.
    Sequence ids are unique but not consecutive. Pieces of equal length may swap positions between
    runs, but the number and lengths of the sequences are deterministic. A null or empty text yields
    only the end token, and a very large text is tokenised whole by one task. Every row is packed,
    including duplicate rows and rows with null or duplicate keys. Other columns are ignored,
    regardless of name. Empty input gives no sequences.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must lie between 1 and {MAX_CAPACITY}")
    broadcast_vocab = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    end_token = np.array(end_id, load_tokenizer(broadcast_vocab).id_type())

    def make_kernel() -> Kernel:
        tokenizer = load_tokenizer(broadcast_vocab)
        return lambda texts: [
            _split_documents(tokenizer.ids(texts), end_token, capacity)
        ]

    texts = docs.select(
        quoted_col(key).alias("doc_id"), sanitize_text(text).alias("text")
    )
    split_docs = map_column(
        texts, F.col("text"), ["doc_id"], _PIECES_SCHEMA, make_kernel
    )
    pieces = split_docs.select("doc_id", F.inline("pieces"))
    pieces = materialize(pieces.withColumn("serial", F.monotonically_increasing_id()))
    return PackingResult(_pack_pieces(pieces, capacity), end_token.dtype)
