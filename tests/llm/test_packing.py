"""Tests for sequence packing against an item-by-item reference. All texts are synthetic."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from firstlook.llm import packing, queries, tokenizing
from firstlook.llm.two_fit import best_two_fit
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import rows, read_table_rows


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Run best-two-fit bin packing one bin and one item at a time, trying every pair."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        items = []
        for length in list(remaining):
            if sum(items) + length <= capacity:
                items.append(length)
                remaining.remove(length)
        pair_capacity = capacity - sum(items[:-1])
        pairs = (
            pair
            for pair in itertools.combinations(remaining, 2)
            if sum(pair) <= pair_capacity
        )
        pair = max(pairs, key=lambda pair: (sum(pair), min(pair)), default=())
        if len(items) > 1 and sum(pair) > items[-1]:
            for length in pair:
                remaining.remove(length)
            remaining = sorted([*remaining, items.pop()], reverse=True)
            items += pair
        bins.append(sorted(items))
    return bins


def get_planned_bins(lengths, capacity: int) -> list[list[int]]:
    layouts = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(items.elements()) for items, num_bins in layouts for _ in range(num_bins)
    ]


def load_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_replacing_smallest_item_with_pair_uses_fewer_bins_than_greedy():
    assert get_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_histogram_plan_matches_item_by_item_packing():
    rng = random.Random(1)
    for _ in range(400):
        capacity = rng.randint(1, 60)
        length_choices = [
            rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(1, 9))
        ]
        lengths = rng.choices(length_choices, k=rng.randint(0, 70))
        assert get_planned_bins(lengths, capacity) == reference_best_two_fit(
            lengths, capacity
        )


def test_plan_for_trillion_items_is_compact_and_complete():
    rng = random.Random(2)
    counts = {length: rng.randint(10**9, 2 * 10**9) for length in range(1, 1024)}
    layouts = list(best_two_fit(counts, 1024))
    packed_counts = Counter()
    for items, num_bins in layouts:
        assert sum(items.elements()) <= 1024
        packed_counts.update(
            {length: count * num_bins for length, count in items.items()}
        )
    assert packed_counts == counts and len(layouts) < 4 * 1024


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_packed_sequences_round_trip_every_document(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a.. b's  c,\n\n d",
        *(prose(n, n) for n in range(40)),
        prose(20_000, 1),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"length": F.lit(1), "ids": F.lit("clash")}
    )
    packed = packing.pack_documents(docs_df.repartition(3), name, 64, 2)
    encode = load_encoder(name)
    sequences = packed.sequences.collect()
    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, packed.id_type).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            pieces_by_doc[piece.doc_id].append(
                (piece.piece, piece.start, ids[offset : offset + piece.length])
            )
            offset += piece.length
        assert offset == len(ids) == sequence.n_tokens <= 64
    for doc_id, text in enumerate(texts):
        piece_indices, starts, pieces = zip(*sorted(pieces_by_doc[doc_id]))
        assert [*itertools.chain(*pieces)] == [*encode(text or ""), 2]
        assert piece_indices == tuple(range(len(pieces))) and all(
            len(ids) == 64 for ids in pieces[1:]
        )
        assert starts == (0, *itertools.accumulate(map(len, pieces[:-1])))
    bins = [sorted(piece.length for piece in sequence.pieces) for sequence in sequences]
    assert sorted(bins) == sorted(get_planned_bins(itertools.chain(*bins), 64))
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_ranking_spreads_skewed_length_across_partitions(spark):
    duplicates_df = spark.range(4000).selectExpr(
        "bigint(NULL) AS doc_id", "'one two' AS text"
    )
    packed = packing.pack_documents(duplicates_df, queries.BYTE_TOKENIZER, 31, 2)
    assert rows(packed.sequences.groupBy("n_tokens").count()) == [(30, 400)]
    pieces_df = spark.range(4000).selectExpr("id AS serial", "3L AS length")
    ranked_df = packing._rank_by_length(pieces_df, {3: 4000}, 31)
    assert sorted(rank for (rank,) in rows(ranked_df.select("rank"))) == [*range(4000)]
    assert max(size for _, size in rows(ranked_df.groupBy("lane").count())) < 700


def test_word_by_word_encoding_matches_library_token_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER), "rb"
    ) as file:
        tokenizer = tokenizing.JsonTokenizer(file.read())
        encode = load_encoder(queries.BYTE_TOKENIZER)
    fragments = [
        *"astZ1 .,'!<|#\n\r\téöÿ÷×Я漢\xa0\x85\u2003",
        " ",
        "\n",
        "re",
        "ll",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ]
    for batch in (texts, [""], ["word"], ["?"]):
        assert tokenizer.ids(pa.array(batch)).to_pylist() == list(map(encode, batch))


def test_empty_input_returns_no_sequences(spark):
    packed = packing.pack_documents(
        make_documents_df(spark, []), queries.BYTE_TOKENIZER, 8, 2
    )
    assert rows(packed.sequences) == []


def test_packing_query_assigns_every_piece_with_high_utilization(spark, data_dir):
    encode = load_encoder(queries.BYTE_TOKENIZER)
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        ids = np.array([*encode(doc["text"] or ""), 2], "<u4")
        stops = sorted(range(len(ids), 0, -1024))
        for n, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc["doc_id"], n, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    actual = rows(queries.packed_pieces(spark, data_dir))
    sequence_lengths = Counter()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 1024)
