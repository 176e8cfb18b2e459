"""The two tokenizer libraries behind one interface, for use inside tasks."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast

from firstlook.llm.batches import get_text_buffers
from firstlook.llm.vocabularies import get_joinable_pairs, get_text_piece_ids

# How far a pre-tokenizer's pattern may look beyond the end of a match.
_LOOKAHEAD = 4
# Latin letters after at most one space, which the byte-level pattern never splits.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
# Plain words are merged this many to a call. They are kept apart by the symbol for the byte FF,
# which no UTF-8 text holds and so no merge uses.
_WORDS_PER_CALL, _WORD_END = 8, "\xff"


def _token_id_dtype(highest_id: int) -> np.dtype:
    return np.dtype("<u2" if highest_id < 2**16 else "<u4")


def _byte_to_unicode_table() -> np.ndarray:
    """The code point that a byte-level model spells each byte with: its own, if that is visible."""
    codes = np.arange(256, dtype="<u2")
    invisible = np.array(
        [not chr(code).isprintable() or code == 32 for code in range(256)]
    )
    codes[invisible] = 256 + np.arange(invisible.sum())
    return codes


class JsonTokenizer:
    """A ``.json`` file of the tokenizers library."""

    def __init__(self, file: bytes) -> None:
        self.model = tokenizers.Tokenizer.from_buffer(file)
        self.model.no_truncation()
        self.model.no_padding()
        added = self.model.get_added_tokens_decoder().values()
        # A special string that the end of a chunk cuts through changes the tokens around it.
        self.margin = _LOOKAHEAD + max(
            (len(token.content) for token in added), default=0
        )
        splitter = self.model.pre_tokenizer
        splitter = json.loads(splitter.__getstate__()) if splitter else {}
        self.splits_at_spaces = (
            self.model.normalizer is None
            and splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
            and not any(
                token.lstrip or token.rstrip or token.single_word for token in added
            )
            and not any(re.search(r"\s|\A\w+\Z", token.content) for token in added)
        )
        in_special_strings = "".join(token.content for token in added)
        marks = set(string.punctuation).difference(in_special_strings)
        self._is_mark = bytes(chr(code) in marks for code in range(256))
        merges = self.model.model
        # The library never frees a model's word cache, so each task would leave some 30 MB behind.
        if hasattr(merges, "_resize_cache"):
            merges._resize_cache(0)
        self._merges_many = isinstance(merges, tokenizers.models.BPE) and not (
            merges.ignore_merges
            or merges.continuing_subword_prefix
            or merges.end_of_word_suffix
        )

    def id_type(self) -> np.dtype:
        """The little-endian integer type that holds every id."""
        return _token_id_dtype(max(self.model.get_vocab().values()))

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The texts cut into stretches that are encoded alone, and the offsets between texts.

        The byte-level pattern always breaks after a visible character if a space follows, around
        a single line break between two of them, and between a letter and a punctuation mark.
        """
        data, offsets = get_text_buffers(texts)
        codes = np.frombuffer(data, np.uint8)
        # The last byte of a visible ASCII character, or of any from U+00C0 to U+07FF.
        visible = (codes > 0x20) & (codes < 0x7F)
        two_bytes = (codes >= 0xC3) & (codes <= 0xDF)
        opens_visible = visible | two_bytes
        visible[1:] |= two_bytes[:-1]
        # The last byte of a small letter, from a to z or from à to ö.
        letter = (codes >= ord("a")) & (codes <= ord("z"))
        letter[1:] |= (codes[:-1] == 0xC3) & (codes[1:] >= 0xA0) & (codes[1:] <= 0xB6)
        is_mark = np.frombuffer(data.translate(self._is_mark), bool)
        is_line_break = codes == 0x0A
        is_break = np.zeros(len(codes) + 1, bool)
        is_break[1:-1] = visible[:-1] & ((codes[1:] == 0x20) | is_line_break[1:])
        is_break[1:-1] |= letter[:-1] & is_mark[1:]
        is_break[2:-1] |= visible[:-2] & is_line_break[1:-1] & opens_visible[2:]
        is_break[offsets] = True
        breaks = np.flatnonzero(is_break)
        buffers = pa.py_buffer(breaks), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(breaks) - 1, *buffers
        ).dictionary_encode()
        return words, np.searchsorted(breaks, offsets)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # One by one, because the library's batch call starts threads beyond the task's core.
        encoded = (
            self.model.encode(text.as_py(), add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(one.ids, np.uint32) for one in encoded], pa.list_(pa.uint32())
        )

    def _merge_plain(self, words: pa.Array) -> pa.ListArray:
        """``_encode_each`` for plain words, which go straight to the library's merge step."""
        data, offsets = get_text_buffers(words)
        ended = np.insert(np.frombuffer(data, np.uint8), offsets[1:], ord(_WORD_END))
        spelled = _byte_to_unicode_table()[ended].tobytes().decode("utf-16-le")
        starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL].tolist()
        calls = (
            spelled[start:stop] for start, stop in zip(starts, [*starts[1:], None])
        )
        merge = self.model.model.tokenize
        ids = np.fromiter(
            (token.id for call in calls for token in merge(call)), np.uint32
        )
        ends = np.flatnonzero(ids == self.model.token_to_id(_WORD_END))
        if len(ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.r_[0, ends - np.arange(len(ends))], np.delete(ids, ends)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), self._merges_many
        )
        others = self._encode_each(words.filter(pc.invert(is_plain)))
        if not is_plain.true_count:
            return others
        encoded = pa.concat_arrays([others, self._merge_plain(words.filter(is_plain))])
        return encoded.take(pc.sort_indices(pc.sort_indices(is_plain)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        return self.ids(texts).value_lengths().to_numpy()

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. Where that is safe, each different word is encoded only once."""
        if not self.splits_at_spaces:
            return self._encode_each(texts)
        words, offsets = self._words(texts)
        in_order = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(in_order.offsets.take(offsets), in_order.values)

    def encode(self, text: str) -> tuple[list[int], list[int], list[bool]]:
        """For each token: its id, its first character, and whether it starts at a stable place."""
        encoding = self.model.encode(text, add_special_tokens=False)
        words = encoding.word_ids
        stable = [word != before for before, word in zip([None, *words], words)]
        return encoding.ids, [start for start, _ in encoding.offsets], stable


class SentencePieceTokenizer:
    """A ``.model`` file of the sentencepiece library, with the methods of ``JsonTokenizer``."""

    def __init__(self, file: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.pieces = get_text_piece_ids(self.model)
        self.joinable = get_joinable_pairs(self.pieces)
        self.margin = _LOOKAHEAD + max(map(len, self.pieces))

    def id_type(self) -> np.dtype:
        return _token_id_dtype(self.model.get_piece_size() - 1)

    def count(self, texts: pa.Array) -> list[int]:
        return [
            len(self.model.encode(text.as_py(), return_type="numpy")) for text in texts
        ]

    def ids(self, texts: pa.Array) -> pa.ListArray:
        encoded = (
            self.model.encode(text.as_py(), return_type="numpy") for text in texts
        )
        return pa.array(
            [ids.astype(np.uint32) for ids in encoded], pa.list_(pa.uint32())
        )

    def encode(self, text: str) -> tuple[list[int], list[int], list[bool]]:
        encoding = self.model.encode(text, return_type="offset_mapping")
        pieces = encoding["pieces"]
        stable = [
            before in self.pieces
            and piece in self.pieces
            and before[-1] + piece[0] not in self.joinable
            for before, piece in zip(["", *pieces], pieces)
        ]
        return encoding["ids"], [start for start, _ in encoding["offsets"]], stable


def load_tokenizer(shared: Broadcast) -> JsonTokenizer | SentencePieceTokenizer:
    """The tokenizer in the result of ``share_vocabulary``."""
    is_json = shared.value.lstrip().startswith(b"{")
    return (JsonTokenizer if is_json else SentencePieceTokenizer)(shared.value)
