"""Vectorized word splitting and n-gram hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from firstlook.llm.arrays import concat_ranges, mix_hash64

# Two odd multipliers with well-distributed bits: the 64-bit golden ratio and a SplitMix64 constant.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def chunk_text(text: bytes, size: int) -> Iterator[bytes]:
    """Split a text into chunks of about ``size`` bytes, breaking after ASCII whitespace."""
    start, delimiter = 0, re.compile(rb"\s|\Z")
    while start < len(text):
        stop = delimiter.search(text, start + size).end()
        yield text[start:stop]
        start = stop


@dataclass(frozen=True)
class WordSpans:
    """The text index and byte range of each word in a batch of texts."""

    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def find(cls, word_mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
        """Find the maximal runs of bytes set in ``word_mask``, splitting at the text offsets."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        stops = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(np.repeat(np.arange(len(counts)), counts), starts, stops)

    def hashes(self, data: bytes) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
        block_counts = (self.stops - self.starts + 7) // 8
        block_indices = concat_ranges(block_counts)
        block_offsets = np.repeat(self.starts, block_counts) + 8 * block_indices
        excess_bits = 8 * np.maximum(
            block_offsets + 8 - np.repeat(self.stops, block_counts), 0
        )
        mixed = (blocks[block_offsets] << excess_bits.view(np.uint64)) + (
            block_indices + 1
        ).view(np.uint64) * _GOLDEN
        return np.add.reduceat(
            mix_hash64(mixed), np.cumsum(block_counts) - block_counts
        )

    def ngrams(
        self, tokens: np.ndarray, max_n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and hashes of all token n-grams, for n from 1 to ``max_n``."""
        hashes = tokens
        yield self.texts, hashes
        for lag in range(1, max_n):
            hashes = (hashes[:-1] * _SPREAD + tokens[lag:]) * _GOLDEN
            same_text = self.texts[lag:] == self.texts[:-lag]
            yield self.texts[lag:][same_text], hashes[same_text]
