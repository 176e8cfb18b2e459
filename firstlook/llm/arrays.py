"""NumPy helpers shared by several operators."""

from __future__ import annotations

import numpy as np

# The two multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Return well-mixed 64-bit hashes of unsigned 64-bit integers."""
    for multiplier in _MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each count: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than ``np.unique`` on hashed keys."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
