"""Best-two-fit bin packing (Friesen and Langston, 1991) over a histogram of item lengths.

Each bin is filled greedily with the longest item that still fits. Its smallest item is then
replaced if a pair of unpacked items fills the bin more tightly. Items of equal length are
interchangeable, so a bin layout is repeated while enough items remain. Running time and plan size
therefore depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class BinLayout(NamedTuple):
    """A layout shared by ``bins`` identical bins. ``items`` maps item length to count per bin."""

    items: Counter[int]
    bins: int


def _fill_greedily(unpacked: np.ndarray, free_space: int) -> tuple[Counter[int], int]:
    """Fill one bin, decrementing ``unpacked`` in place. Return its items and remaining space."""
    items: Counter[int] = Counter()
    while len(candidate_lengths := np.flatnonzero(unpacked[: free_space + 1])):
        length = int(candidate_lengths[-1])
        items[length] = min(int(unpacked[length]), free_space // length)
        unpacked[length] -= items[length]
        free_space -= items[length] * length
    return items, free_space


def _find_best_fit_pair(unpacked: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two unpacked lengths that best fill ``free_space``, or ``()`` if no pair fits.

    Ties go to the most balanced pair, which saves the smallest items for the final gaps.
    """
    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = lengths[lengths <= free_space // 2]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where((shorter < longer) | (unpacked[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(shorter[best_idx]), int(longer[best_idx])


def best_two_fit(counts: Mapping[int, int], capacity: int) -> Iterator[BinLayout]:
    """Yield bin layouts packing ``counts[length]`` items of each length from 1 to ``capacity``."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        unpacked = remaining.copy()
        items, free_space = _fill_greedily(unpacked, capacity)
        selected, smallest = items, min(items)
        if free_space and items.total() > 1:
            pair = _find_best_fit_pair(unpacked, free_space + smallest)
            if sum(pair) > smallest:
                selected = items + Counter(pair)
                items = selected - Counter([smallest])
        # The layout repeats while all selected items, including any swapped out, remain available.
        num_bins = 1 + min(
            int(remaining[n] - selected[n]) // count for n, count in items.items()
        )
        for length, count in items.items():
            remaining[length] -= num_bins * count
        yield BinLayout(items, num_bins)
