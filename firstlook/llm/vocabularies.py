"""Helpers to broadcast tokenizer files to executors and inspect their vocabularies."""

from __future__ import annotations

import os
from pathlib import Path

import sentencepiece
from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 * 2**20


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes. A bare file name is resolved in ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    file = Path(
        path
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(file.read_bytes())


def get_text_piece_ids(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Map each text piece to its ID, excluding byte, control, unknown and unused pieces."""
    ids = list(range(model.get_piece_size()))
    predicates = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    special_mask = map(any, zip(*(predicate(ids) for predicate in predicates)))
    return {
        piece: i
        for piece, i, is_special in zip(model.id_to_piece(ids), ids, special_mask)
        if not is_special
    }


def get_joinable_pairs(pieces: dict[str, int]) -> set[str]:
    """Return the character bigrams within pieces. Any other bigram spans a token boundary."""
    return {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
