"""SentencePiece encoding and decoding, with oversized documents encoded in parallel across tasks.

An oversized text is split into fixed-size chunks, ignoring word boundaries. The state at a chunk
boundary is the piece that covers the next character. Each chunk scores every pair of entry and
exit states, a max-plus scan over these matrices selects the best states for the whole document,
and each chunk then encodes the text between its selected states. A single-chunk text has only one
state at each end, so it is encoded without a shuffle.

A path's score is the sum of its piece scores, which is what a unigram model maximises, minus a
prohibitive penalty for each adjacent pair that the model would encode differently. Under
byte-pair encoding exactly one path has no such pairs, and it is the model's encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The ids therefore match those
of the unchunked text, except that a unigram model may break ties between paths differently.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, quote_identifier
from firstlook.llm import max_plus
from firstlook.llm.batches import (
    Kernel,
    get_passthrough_columns,
    map_column,
    split_oversized_texts,
    sanitize_text,
)
from firstlook.llm.vocabularies import (
    get_joinable_pairs,
    broadcast_vocabulary,
    get_text_piece_ids,
)
from firstlook.partitioning import shuffle_partitions
from firstlook.scratch import materialize

CHUNK_CHARS = 32_768
_PENALTY = 1e30
_IDS_PER_BATCH = 2**19
# A serialised normaliser with no character map, added prefix or trimming. Appending it to a
# model file overrides the model's normaliser, for use on text that is already normalised.
_NO_NORMALISER = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

Span = tuple[int, int]


class _Lattice:
    """Segmentation lattice for one chunk of normalised text.

    A chunk is ``window[start:stop]``; the window extends it by the maximum piece length each way.
    """

    def __init__(self, model_file: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(
            model_proto=model_file + _NO_NORMALISER
        )
        self.pieces = get_text_piece_ids(self.model)
        self.joinable = get_joinable_pairs(self.pieces)
        self.lengths = {piece_id: len(piece) for piece, piece_id in self.pieces.items()}
        self.longest = max(self.lengths.values())
        self.scores = np.array(
            self.model.get_score(list(range(self.model.get_piece_size())))
        )

    def states(self, window: str, boundary: int) -> list[Span]:
        """Return piece spans covering ``window[boundary]``, or an empty span at the text's ends."""
        if boundary in (0, len(window)):
            return [(boundary, boundary)]
        return [
            (start, stop)
            for start in range(boundary - self.longest + 1, boundary + 1)
            for stop in range(boundary + 1, min(start + self.longest, len(window)) + 1)
            if stop - start == 1 or window[start:stop] in self.pieces
        ]

    def ids(self, piece: str) -> list[int]:
        """Return the id of a piece, or the fallback ids for an out-of-vocabulary character."""
        return (
            [self.pieces[piece]] if piece in self.pieces else self.model.encode(piece)
        )

    def _clash(self, left: str, right: str) -> bool:
        pair_ids = self.ids(left) + self.ids(right)
        return (
            self.model.encode(left + right) != pair_ids
            and pair_ids != [self.model.unk_id()] * 2
        )

    def _cross(self, text: str) -> tuple[float, str, str]:
        """Encode a text and return its score, first piece and last piece."""
        ids = self.model.encode(text, return_type="numpy")
        if not len(ids):
            return 0.0, "", ""
        first_len = self.lengths.get(ids[0], 1)
        last_len = self.lengths.get(ids[-1], 1)
        return self.scores[ids].sum(), text[:first_len], text[-last_len:]

    def _between(
        self, window: str, entries: list[Span], exits: list[Span]
    ) -> np.ndarray:
        score_text = functools.cache(self._cross)
        has_conflict = functools.cache(self._clash)
        scores = []
        for (entry_start, entry_stop), (exit_start, exit_stop) in itertools.product(
            entries, exits
        ):
            entry_piece = window[entry_start:entry_stop]
            exit_piece = window[exit_start:exit_stop]
            score, first, last = score_text(window[entry_stop:exit_start])
            conflicts = has_conflict(entry_piece, first or exit_piece) + has_conflict(
                last, exit_piece
            )
            scores.append(
                self.scores[self.ids(entry_piece)].sum() + score - _PENALTY * conflicts
            )
        return np.reshape(scores, (len(entries), len(exits)))

    def transfer_matrix(self, window: str, start: int, stop: int) -> np.ndarray:
        """Return the score from each entry state to each exit state, up to an additive constant."""
        entries = self.states(window, start)
        exits = self.states(window, stop)
        interior = range(start + self.longest, stop - self.longest)

        def find_breaks(positions: Iterator[int]) -> Iterator[Span]:
            return (
                (i, i) for i in positions if window[i - 1 : i + 1] not in self.joinable
            )

        first_break = next(find_breaks(iter(interior)), None)
        if first_break is None:
            return self._between(window, entries, exits)
        # All paths agree between two positions that no piece spans, so skip that segment.
        head_scores = self._between(window, entries, [first_break])
        return head_scores + self._between(
            window, [next(find_breaks(reversed(interior)))], exits
        )

    def backtrace(
        self, window: str, start: int, stop: int, entry_idx: int, exit_idx: int
    ) -> list[int]:
        """Return the ids from the given entry piece (inclusive) to the exit piece (exclusive)."""
        entry_span = self.states(window, start)[entry_idx]
        exit_span = self.states(window, stop)[exit_idx]
        body_ids = self.model.encode(window[entry_span[1] : exit_span[0]])
        return self.ids(window[slice(*entry_span)]) + body_ids


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(batch.num_rows))


def _get_row_values(row: pa.RecordBatch, *names: str) -> list:
    return [row[name][0].as_py() for name in names]


def _encode_oversized_texts(
    oversized_df: DataFrame, model_broadcast: Broadcast, chunk_chars: int
) -> DataFrame:
    """Encode ``(chain, text)`` rows as ``(chain, ids)`` using a max-plus scan over their chunks."""
    lattice = _Lattice(model_broadcast.value)
    margin = lattice.longest
    unk_id = lattice.model.unk_id()
    step = max(chunk_chars, 2 * margin)

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = None
        for row in _rows(batches):
            model = model or sentencepiece.SentencePieceProcessor(
                model_proto=model_broadcast.value
            )
            chain_id, text = _get_row_values(row, "chain", "text")
            text = model.normalize(text)
            for chunk_idx, offset in enumerate(range(0, max(len(text), 1), step)):
                start = min(offset, margin)
                window = text[offset - start : offset + step + margin]
                values = [
                    chain_id,
                    chunk_idx,
                    window,
                    start,
                    min(start + step, len(window)),
                ]
                names = ["chain", "chunk", "window", "start", "stop"]
                yield pa.record_batch([[value] for value in values], names)

    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None
        for row in _rows(batches):
            lattice = lattice or _Lattice(model_broadcast.value)
            matrix = lattice.transfer_matrix(
                *_get_row_values(row, "window", "start", "stop")
            )
            yield row.append_column("matrix", pa.array([matrix.tolist()]))

    def backtrace_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None
        for row in _rows(batches):
            lattice = lattice or _Lattice(model_broadcast.value)
            ids = lattice.backtrace(
                *_get_row_values(row, "window", "start", "stop", "entry", "exit")
            )
            ids = pa.array([ids], pa.list_(pa.int32()))
            yield row.select(["chain", "chunk"]).append_column("ids", ids)

    schema = "chain long, chunk long, window string, start long, stop long"
    chunks = oversized_df.select("chain", "text").mapInArrow(split_into_chunks, schema)
    chunks = chunks.repartition(shuffle_partitions(oversized_df), "chain", "chunk")
    chunks = materialize(
        chunks.mapInArrow(score_chunks, f"{schema}, matrix {max_plus.MATRIX_TYPE}")
    )
    max_chain_length = (chunks.agg(F.max("chunk")).first()[0] or 0) + 1
    states = max_plus.find_best_states(chunks, max_chain_length)
    traced_df = chunks.drop("matrix").join(states, ["chain", "chunk"])
    traced_df = traced_df.mapInArrow(
        backtrace_chunks, "chain long, chunk long, ids array<int>"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    encoded_df = traced_df.groupBy("chain").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids")
    )
    if any(map(lattice.model.is_byte, range(len(lattice.scores)))):
        return encoded_df
    # Without byte fallback, consecutive unknown characters collapse to one id, even across chunks.
    collapsed_ids = F.filter(
        "ids", lambda x, i: (x != unk_id) | ~x.eqNullSafe(F.get("ids", i - 1))
    )
    return encoded_df.withColumn("ids", collapsed_ids)


def _decode(
    df: DataFrame,
    model_broadcast: Broadcast,
    ids: str,
    text: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    def make_kernel() -> Kernel:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_broadcast.value)

        def decode_batch(id_lists: pa.Array) -> list[list[str]]:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            is_valid = (flat_ids >= 0) & (flat_ids < model.get_piece_size())
            flat_ids = np.where(is_valid, flat_ids, model.unk_id()).astype(np.int32)
            ends = np.cumsum(pc.list_value_length(id_lists).to_numpy())
            return [
                [
                    model.decode(row_ids) if len(row_ids) else ""
                    for row_ids in np.split(flat_ids, ends[:-1])
                ]
            ]

        return decode_batch

    values = F.coalesce(quoted_col(ids), F.array())
    return map_column(
        df,
        values,
        keep,
        f"{quote_identifier(text)} string",
        make_kernel,
        _IDS_PER_BATCH,
    )


def decode(
    df: DataFrame,
    model_path: str,
    ids: str = "ids",
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode ``ids`` and return the ``keep`` columns (all by default) plus ``text``.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode as
    the unknown piece.
    """
    return _decode(
        df, broadcast_vocabulary(df.sparkSession, model_path), ids, text, keep
    )


def encode(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Encode texts and return the ``keep`` columns (all by default), ``ids`` and ``round_trip``.

    No BOS or EOS ids are added. ``round_trip`` indicates whether decoding the ids reproduces the
    text; it is false when encoding is lossy, as with a literal U+2581, which the model reads as
    a space. Null text is treated as empty and has no ids. Rows are encoded independently, so
    duplicate rows and null or duplicate keys are preserved. Existing ``ids`` and ``round_trip``
    columns are replaced. Empty input returns an empty DataFrame.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    def make_kernel() -> Kernel:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_broadcast.value)

        def encode_batch(texts: pa.Array) -> tuple[list[np.ndarray], list[bool]]:
            texts = texts.to_pylist()
            ids = model.encode(texts, return_type="numpy", num_threads=1)
            decoded_texts = (
                model.decode(row_ids) if len(row_ids) else "" for row_ids in ids
            )
            return ids, [decoded == text for decoded, text in zip(decoded_texts, texts)]

        return encode_batch

    keep = get_passthrough_columns(docs, keep, ["ids", "round_trip"])
    regular_df, oversized_df = split_oversized_texts(docs, text, keep, chunk_chars)
    encoded_df = _encode_oversized_texts(
        oversized_df.withColumnRenamed("giant", "chain"), model_broadcast, chunk_chars
    )
    encoded_df = _decode(encoded_df, model_broadcast, "ids", "text", None).select(
        F.col("chain").alias("giant"), "ids", F.sha2("text", 256).alias("decoded")
    )
    checked_df = oversized_df.withColumn("text", F.sha2("text", 256)).join(
        encoded_df, "giant"
    )
    checked_df = checked_df.select(
        *oversized_df.columns[: len(keep)], "ids", F.col("decoded") == F.col("text")
    )
    added_schema = "ids array<int>, round_trip boolean"
    return map_column(
        regular_df, sanitize_text(text), keep, added_schema, make_kernel
    ).union(checked_df)
