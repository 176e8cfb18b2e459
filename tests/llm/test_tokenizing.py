"""Test chunked encoding and token counts against the tokenizer libraries on unchunked text."""

from __future__ import annotations

import itertools
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from firstlook.llm import max_plus, queries, sentence_pieces
from firstlook.llm.token_counts import count_tokens
from firstlook.llm.tokenizing import JsonTokenizer
from firstlook.scratch import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_rows, rows, read_table_rows


def make_edge_case_text(seed: int, num_pieces: int) -> str:
    """Generate synthetic text that exercises tokenizer edge cases."""
    pieces = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        "'s",
        "'",
        "ll",
        "the",
        "a",
        "aaa",
        "é",
    ]
    pieces += [
        "é",
        "1",
        "234",
        "-",
        "--",
        ".",
        "😀",
        "𐍈",
        "漢",
        "<|endoftext|>",
        "<|end",
        "Ж",
    ]
    return "".join(random.Random(seed).choices(pieces, k=num_pieces))


TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    prose(900, 1),
    "a" * 1001,
    " " * 150 + "x",
    "=" * 333 + prose(60, 2) + "ab" * 200 + "\n" * 90,
    "<|endoftext|>" * 60,
    *(make_edge_case_text(seed, 10 + 12 * seed) for seed in range(40)),
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model with the given piece scores and no byte fallback."""
    entries = [
        (b"<unk>", 0.0, 2),
        *((piece.encode(), score, 1) for piece, score in scores.items()),
    ]
    fields = [
        bytes([0x0A, len(piece)])
        + piece
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
        for piece, score, piece_type in entries
    ]
    return b"".join(bytes([0x0A, len(field)]) + field for field in fields)


def test_max_plus_scan_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    sizes = [1, 3, 2, 4, 3, 1]
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def score_path(path):
        return sum(
            matrix[step] for matrix, step in zip(matrices, itertools.pairwise(path))
        )

    best_path = max(itertools.product(*map(range, sizes)), key=score_path)
    assert max_plus.backtrack_inner_states(matrices, 0, 0) == list(best_path[1:-1])
    assert max_plus.max_plus_product(matrices)[0, 0] == pytest.approx(
        score_path(best_path)
    )


def test_chunked_encoding_matches_unchunked(spark):
    texts = [*TOKENIZER_EDGE_CASES, "lost ▁ mark", "lost ▁ mark " * 20]
    df = make_documents_df(spark, texts).withColumns(
        {"chain": F.lit(1), "ids": F.lit("replaced")}
    )
    encoded_df = sentence_pieces.encode(
        df.union(df), queries.PIECE_MODEL, chunk_chars=50
    )
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "source",
        "chain",
        "ids",
        "round_trip",
    ]
    decoded_df = sentence_pieces.decode(encoded_df, queries.PIECE_MODEL, text="decoded")
    reference_encode = load_reference_encoder(vocabulary(queries.PIECE_MODEL))
    expected = [
        (n, reference_encode(text), "▁" not in text, text.replace("▁", " "))
        for n, text in enumerate(text or "" for text in texts)
    ]
    assert len(texts[len(EDGE_CASE_TEXTS)]) > 50 * max_plus.FAN_IN
    assert_rows(
        decoded_df.select("doc_id", "ids", "round_trip", "decoded"), expected * 2
    )


def test_unigram_encoding_finds_optimal_segmentation(spark, tmp_path):
    rng = random.Random(0)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "ba",
        "bc",
        "ca",
        "abc",
        "cab",
        "bab",
        "▁a",
        "acb",
    ]
    path = Path(tmp_path, "unigram.model")
    path.write_bytes(
        build_unigram_model({piece: -rng.uniform(2, 5) for piece in pieces})
    )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices(["a", "b", "c", "ab", " ", "zzz"], k=300))
        for _ in range(20)
    ]
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, texts), str(path), chunk_chars=10
    )
    for text, ids in rows(encoded_df.select("text", "ids")):
        assert model.decode(ids) == model.decode(model.encode(text))
        assert sum(model.get_score(ids)) == pytest.approx(
            sum(model.get_score(model.encode(text)))
        )


def test_invalid_token_ids_decode_as_unknown(spark):
    df = create_literal_table(
        spark, [(1, None), (2, []), (3, [None, -4, 10**6])], "n int, ids array<int>"
    )
    decoded_df = sentence_pieces.decode(df, queries.PIECE_MODEL, keep=["n"])
    assert_rows(decoded_df, [(1, ""), (2, ""), (3, " ⁇ " * 3)])


@pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json", queries.PIECE_MODEL]
)
def test_chunked_token_counts_match_unchunked(spark, name):
    df = make_documents_df(spark, TOKENIZER_EDGE_CASES).withColumns(
        {"doc": F.lit(1), "n_tokens": F.lit("replaced")}
    )
    counts_df = count_tokens(df.union(df), name, chunk_chars=200, overlap_chars=24)
    reference_encode = load_reference_encoder(vocabulary(name))
    expected = [
        (n, text, "web", 1, len(reference_encode(text or "")))
        for n, text in enumerate(TOKENIZER_EDGE_CASES)
    ]
    assert_rows(counts_df, expected * 2)


def test_word_deduplication_preserves_token_counts(spark):
    texts = [
        *TOKENIZER_EDGE_CASES,
        *(make_edge_case_text(seed, 12) for seed in range(3000)),
        prose(30_000, 3),
    ]
    reference_encode = load_reference_encoder(vocabulary(queries.BYTE_TOKENIZER))
    counts_df = count_tokens(
        make_documents_df(spark, texts), queries.BYTE_TOKENIZER, keep=["doc_id"]
    )
    assert_rows(
        counts_df,
        [(n, len(reference_encode(text or ""))) for n, text in enumerate(texts)],
    )


def test_queries_match_reference_tokenizers(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    byte_encode, piece_encode = map(
        load_reference_encoder,
        map(vocabulary, [queries.BYTE_TOKENIZER, queries.PIECE_MODEL]),
    )
    counts = [(n, len(text.encode()), len(byte_encode(text))) for n, text in docs]
    assert_rows(
        queries.document_token_counts(spark, data_dir),
        [(*c, c[2] > 512) for c in counts],
    )
    encodings = [(n, len(ids := piece_encode(text)), ids, True) for n, text in docs]
    assert_rows(queries.piece_encoding(spark, data_dir), encodings)


def test_empty_input_returns_no_counts(spark):
    assert (
        rows(count_tokens(make_documents_df(spark, []), queries.BYTE_TOKENIZER)) == []
    )


@pytest.mark.skipif(
    not os.path.exists("/proc/self/statm"), reason="needs Linux's memory figures"
)
def test_tokenizer_does_not_leak_memory_across_tasks():
    model_bytes = Path(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER).read_bytes()
    rng, rss_pages = random.Random(1), []
    words = ("".join(rng.choices("aeiklmnorstu", k=9)) for _ in range(80_000))
    texts = pa.array([" ".join(words)])
    for _ in range(8):
        JsonTokenizer(model_bytes).count(texts)
        rss_pages.append(int(Path("/proc/self/statm").read_text().split()[1]))
    assert (rss_pages[-1] - rss_pages[2]) * os.sysconf("SC_PAGE_SIZE") < 60 * 2**20
