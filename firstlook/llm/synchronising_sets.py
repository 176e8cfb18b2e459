"""Find all maximal repetitions in a sequence of symbols using string synchronising sets.

At scale s, a position is synchronising if the minimum hash among the s + 1 consecutive length-s
substrings starting there is the first or the last one (Kempa and Kociumaka, 2019). This depends
only on the next 2s symbols, the position's context, so selection is consistent across copies of a
period. Highly periodic substrings, with period at most s / 3, are excluded to keep the set sparse.
Any other substring of 3s - 1 symbols contains a synchronising position and its context.

Scale s therefore handles the periods from 3s - 1 up to the shortest period of scale 2s:

* The distance between two synchronising positions with equal contexts is a candidate period.
* A period with no synchronising position lies in a highly periodic region, and its copy lies in
  the next one. The distances at which adjacent regions are in phase are therefore candidates too.
* Periods too small for the first scale are found by comparing the sequence with its shifts. They
  give the initial highly periodic regions, and each scale adds regions for later scales.

Candidates are verified and extended by direct symbol comparison, so hash collisions can affect
running time but never the result.
"""

from __future__ import annotations

import numpy as np

from firstlook.llm.arrays import concat_ranges

FIRST_SCALE = 2
_HASH_SENTINEL = np.uint32(2**32 - 1)
# Odd multipliers from the MurmurHash3 finaliser.
_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
_COMPARISON_BATCH_SIZE = 2**21


def _shortest_period(scale: int) -> int:
    return 3 * scale - 1


def _joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIERS[0] + right
    mixed ^= mixed >> 15
    mixed *= _MULTIPLIERS[1]
    return mixed ^ (mixed >> 13)


def _count_matching_symbols(
    symbols: np.ndarray,
    places: np.ndarray,
    periods: np.ndarray,
    step: int,
    limit: np.ndarray | int,
) -> np.ndarray:
    """Count consecutive symbols from each position that recur one period later, up to ``limit``."""
    limit = np.broadcast_to(limit, places.shape)
    match_lengths = np.zeros(len(places), np.int64)
    active = np.arange(len(places))
    width = 2
    while len(active):
        width = max(2, min(2 * width, _COMPARISON_BATCH_SIZE // len(active)))
        indices = places[active, None] + step * (
            match_lengths[active, None] + np.arange(width)
        )
        shifted = symbols.take(indices + periods[active, None], mode="clip")
        mismatches = symbols.take(indices, mode="clip") != shifted
        has_mismatch = mismatches.any(axis=1)
        match_lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        active = active[~has_mismatch & (match_lengths[active] < limit[active])]
    return np.minimum(match_lengths, limit)


def _extend_repetitions(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Extend substrings known to recur one period later into maximal repetitions."""
    starts = starts - _count_matching_symbols(
        symbols, starts - 1, periods, -1, len(symbols)
    )
    stops = stops + _count_matching_symbols(symbols, stops, periods, 1, len(symbols))
    return np.stack([starts, stops + periods, periods])[:, stops - starts >= periods]


def _find_repetitions_by_shift(symbols: np.ndarray, period: int) -> np.ndarray:
    """Find repetitions of one small period by comparing the sequence with a shifted copy."""
    matches = symbols[:-period] == symbols[period:]
    starts, stops = (np.flatnonzero(matches[1:] != matches[:-1]) + 1).reshape(-1, 2).T
    candidates = np.stack([starts, stops + period, np.full_like(starts, period)])
    return candidates[:, stops - starts >= period]


def _deduplicate_repetitions(*run_arrays: np.ndarray) -> np.ndarray:
    """Deduplicate repetitions by span, keeping the smallest period, and sort them by start."""
    runs = np.hstack(run_arrays)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def select_synchronising_positions(
    hashes: np.ndarray, regions: np.ndarray, scale: int
) -> np.ndarray:
    """Return synchronising positions, given all substring hashes and highly periodic regions."""
    masked_hashes = hashes >> 1
    sizes = regions[1] - regions[0] - scale + 1
    masked_hashes[np.repeat(regions[0], sizes) + concat_ranges(sizes)] = _HASH_SENTINEL
    window_min, width = masked_hashes, 1
    while width < scale:
        window_min = np.minimum(window_min[:-width], window_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(masked_hashes[:-scale], masked_hashes[scale:])
    return np.flatnonzero(
        (endpoint_min <= window_min[:-1]) & (endpoint_min != _HASH_SENTINEL)
    )


def _find_repetitions_by_context(
    symbols: np.ndarray,
    sync_positions: np.ndarray,
    context_hashes: np.ndarray,
    scale: int,
) -> np.ndarray:
    """Find repetitions at this scale whose period contains a synchronising position."""
    # Sort by context hash, then position, so keys with equal contexts differ by their distance.
    keys = np.sort(
        context_hashes[sync_positions].astype(np.uint64) << 32
        | sync_positions.astype(np.uint64)
    )
    candidates = [keys[:0]]
    active = np.arange(len(keys) - 1)
    lag = 1
    # Equal contexts are more than scale / 3 apart, so this takes at most 18 iterations.
    while len(active):
        distances = keys[active + lag] - keys[active]
        in_range = distances < _shortest_period(2 * scale)
        active = active[in_range]
        distances = distances[in_range]
        new_candidates = distances << 32 | keys[active] & 0xFFFFFFFF
        candidates.append(new_candidates[distances >= _shortest_period(scale)])
        lag += 1
        active = active[active + lag < len(keys)]
    candidates = np.sort(np.concatenate(candidates)).astype(np.int64)
    periods = candidates >> 32
    positions = candidates & 0xFFFFFFFF
    # Extend each candidate only to the next with the same period, so a long run is scanned once.
    gaps = np.diff(candidates, append=np.iinfo(np.int64).max)
    match_lengths = _count_matching_symbols(symbols, positions, periods, 1, gaps)
    is_last = match_lengths < gaps
    starts = positions[np.roll(is_last, 1)]
    return _extend_repetitions(
        symbols, starts, (positions + match_lengths)[is_last], periods[is_last]
    )


def _find_repetitions_across_regions(
    symbols: np.ndarray, regions: np.ndarray, scale: int
) -> np.ndarray:
    """Find repetitions at this scale whose period and its copy lie in adjacent periodic regions."""
    min_period = _shortest_period(scale)
    regions = regions[:, regions[1] - regions[0] >= min_period]
    left, right = regions[:, :-1], regions[:, 1:]
    adjacent = np.flatnonzero((right[0] <= left[1]) & (right[2] == left[2]))
    counts = np.full(len(adjacent), _shortest_period(2 * scale) - min_period)
    pairs = np.repeat(adjacent, counts)
    periods = min_period + concat_ranges(counts)
    starts = np.maximum(left[0, pairs], right[0, pairs] - periods)
    stops = np.minimum(left[1, pairs], right[1, pairs] - periods)
    starts, stops, periods, region_periods = np.stack(
        [starts, stops, periods, left[2, pairs]]
    ).compress(stops - starts >= periods, axis=1)
    in_phase = (
        _count_matching_symbols(symbols, starts, periods, 1, region_periods)
        == region_periods
    )
    return _extend_repetitions(
        symbols, starts[in_phase], stops[in_phase], periods[in_phase]
    )


def find_maximal_repetitions(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all maximal repetitions as array rows ``start``, ``stop`` and smallest ``period``.

    ``symbols`` holds texts of the given ``lengths``, longest first, with a unique sentinel before,
    between and after them. Each repetition spans at least two periods and cannot be extended.
    Results are sorted by start.
    """
    scale = FIRST_SCALE
    shifts = range(1, _shortest_period(scale))
    runs = _deduplicate_repetitions(
        *(_find_repetitions_by_shift(symbols, period) for period in shifts)
    )
    hashes = symbols.astype(np.uint32)
    hashes = _joined_hashes(hashes[:-1], hashes[1:])
    while len(eligible_lengths := lengths[lengths >= 2 * _shortest_period(scale)]):
        hashes = hashes[: eligible_lengths.sum() + len(eligible_lengths)]
        context_hashes = _joined_hashes(hashes[:-scale], hashes[scale:])
        starts, stops, periods = runs
        is_highly_periodic = (3 * periods <= scale) & (stops - starts >= scale)
        regions = runs[:, is_highly_periodic & (starts < len(hashes))]
        sync_positions = select_synchronising_positions(hashes, regions, scale)
        runs = _deduplicate_repetitions(
            runs,
            _find_repetitions_by_context(
                symbols, sync_positions, context_hashes, scale
            ),
            _find_repetitions_across_regions(symbols, regions, scale),
        )
        hashes, scale = context_hashes, 2 * scale
    return runs
