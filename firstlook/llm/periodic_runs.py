"""Detect and collapse periodic runs of words, such as those from text generators stuck in a loop.

Runs never span documents, so detection is map-only and needs no shuffle. For n words, it takes
about O(n log n) time regardless of the periods, and O(n) memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.llm.arrays import concat_ranges
from firstlook.llm.batches import map_column, sanitize_text
from firstlook.llm.synchronising_sets import find_maximal_repetitions

MIN_RUN_WORDS = 12
_RUN_FIELDS = ["start", "length", "period"]
_OUTPUT_SCHEMA = """n_words long, n_dropped long, collapsed string,
    runs array<struct<start: long, length: long, period: long>>"""
_SLICE_BYTES = 2**20


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    # Splitting an empty string yields a single empty word.
    is_blank = pc.equal(pc.list_element(word_lists, 0), "")
    word_counts = word_lists.value_lengths().to_numpy() - is_blank.to_numpy(
        zero_copy_only=False
    )
    words = (
        word_lists.filter(pc.invert(is_blank)) if is_blank.true_count else word_lists
    )
    return words.flatten(), word_counts.astype(np.int64)


def _runs(words: pa.Array, word_counts: np.ndarray, min_words: int) -> np.ndarray:
    """Return runs as array rows (text index, start, length, period), sorted by text, start, period."""
    longest_first = np.argsort(-word_counts)
    lengths = word_counts[longest_first]
    offsets = np.cumsum(lengths + 1) - lengths
    # Word ids start at 0, so the remaining negative values act as separators between texts.
    symbols = -1 - np.arange(len(words) + len(word_counts) + 1, dtype=np.int32)
    positions = np.repeat(
        offsets[np.argsort(longest_first)], word_counts
    ) + concat_ranges(word_counts)
    symbols[positions] = words.dictionary_encode().indices.to_numpy()
    repetitions = find_maximal_repetitions(symbols, lengths)
    starts, stops, periods = repetitions[
        :, repetitions[1] - repetitions[0] >= min_words
    ]
    text_ranks = np.searchsorted(offsets, starts, side="right") - 1
    text_indices = longest_first[text_ranks]
    runs = np.stack(
        [text_indices, starts - offsets[text_ranks], stops - starts, periods]
    )
    return runs[:, np.lexsort((periods, starts, text_indices))]


def _scan_texts(min_words: int, texts: pa.Array) -> list:
    words, word_counts = _words(texts)
    text_indices, starts, lengths, periods = _runs(words, word_counts, min_words)
    offsets = np.concatenate([[0], np.cumsum(word_counts)])
    # For each word, find the maximum end offset of the repeats that start at or before it.
    repeat_ends = np.zeros(len(words), np.int32)
    np.maximum.at(
        repeat_ends,
        offsets[text_indices] + starts + periods,
        offsets[text_indices] + starts + lengths,
    )
    retained_indices = np.flatnonzero(
        np.maximum.accumulate(repeat_ends) <= np.arange(len(words), dtype=np.int32)
    )
    retained_offsets = np.searchsorted(retained_indices, offsets)
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(retained_offsets, words.take(retained_indices)), " "
    )
    runs = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS),
    )
    return [word_counts, word_counts - np.diff(retained_offsets), collapsed, runs]


def find_runs(
    docs: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    min_words: int = MIN_RUN_WORDS,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``(n_words, n_dropped, collapsed, runs)``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    periodic span of at least ``min_words`` words that contains its smallest period at least twice.
    ``runs`` lists every ``(start, length, period)``, including overlapping and nested runs, sorted
    by start and then period. ``collapsed`` joins the words with single spaces, dropping everything
    after the first period of each run.

    Null or blank text has no runs and collapses to an empty string. A very large document is
    processed in full by a single task, using about 100 bytes per word. Rows are processed
    independently, so duplicates are preserved. Output columns replace input columns of the same
    name. Empty input returns an empty DataFrame.
    """
    kernel = partial(_scan_texts, min_words)
    return map_column(
        docs,
        sanitize_text(text_col),
        keep,
        _OUTPUT_SCHEMA,
        lambda: kernel,
        _SLICE_BYTES,
    )


def longest_run(runs: Column) -> Column:
    """Return the longest run (the first in case of a tie), or null if ``runs`` is empty."""
    position = F.array_position(runs["length"], F.array_max(runs["length"]))
    return F.get(runs, position.cast("int") - 1)
