"""Vantage-point trees with overlapping branches for 64-bit fingerprints.

Each node splits fingerprints by Hamming distance to its vantage point. By the triangle inequality,
these distances differ by at most ``slack`` for fingerprints within ``slack`` of each other. The
outer branch holds distances above a radius and the inner branch those up to ``radius + slack``,
so every close pair shares at least one branch.

Over all 64 bits, distances concentrate so tightly around 32 that an overlap of four would
duplicate 40% of the fingerprints at every level. A forest avoids this by having each tree measure
distance on a single band of bits. With four differing bits and three bands, some band differs in
at most one bit, so an overlap of one is enough to find every pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_VANTAGE_CANDIDATES = 4
# Reject a split if either branch would hold more than this fraction of the node's fingerprints.
_MAX_BRANCH_FRACTION = 0.9
_COMPARISON_BATCH_SIZE = 1024


@dataclass(frozen=True)
class _Node:
    vantage: np.uint64
    radius: int
    inner: _Node | int
    outer: _Node | int


class VantageForest:
    """A VP-tree forest in which any two fingerprints within ``max_distance`` bits share a leaf.

    The guarantee holds for all fingerprints; ``points`` only affects how balanced the leaves are.
    Nodes are split until they hold at most ``leaf_size`` points or no useful split is found.
    """

    def __init__(
        self, points: np.ndarray, max_distance: int, leaf_size: int, seed: int
    ) -> None:
        num_bands = max_distance // 2 + 1 if len(points) > leaf_size else 1
        self.slack = max_distance // num_bands
        self.leaf_size = leaf_size
        rng = np.random.default_rng(seed)
        leaf_ids = itertools.count()
        bits = np.uint64(1) << rng.permutation(64).astype(np.uint64)
        masks = [band.sum() for band in np.array_split(bits, num_bands)]
        self.trees = [
            (mask, self._grow(points & mask, rng, leaf_ids)) for mask in masks
        ]

    def _grow(
        self, points: np.ndarray, rng: np.random.Generator, leaf_ids: Iterator[int]
    ) -> _Node | int:
        if len(points) <= self.leaf_size:
            return next(leaf_ids)
        candidates = points[rng.integers(len(points), size=_NUM_VANTAGE_CANDIDATES)]
        distances = np.bitwise_count(candidates[:, None] ^ points)
        cum_counts = np.cumsum(
            [np.bincount(row, minlength=65 + self.slack) for row in distances], 1
        )
        max_branch_sizes = np.maximum(
            cum_counts[:, self.slack :], len(points) - cum_counts[:, :65]
        )
        best_idx, radius = divmod(int(max_branch_sizes.argmin()), 65)
        if max_branch_sizes[best_idx, radius] > _MAX_BRANCH_FRACTION * len(points):
            return next(leaf_ids)
        inner = self._grow(
            points[distances[best_idx] <= radius + self.slack], rng, leaf_ids
        )
        outer = self._grow(points[distances[best_idx] > radius], rng, leaf_ids)
        return _Node(candidates[best_idx], radius, inner, outer)

    def leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign ``points`` to leaves and yield each non-empty leaf's ID and point indices."""
        for mask, root in self.trees:
            band = points & mask
            stack = [(root, np.arange(len(points)))]
            while stack:
                node, indices = stack.pop()
                if not len(indices):
                    continue
                if isinstance(node, int):
                    yield node, indices
                    continue
                distances = np.bitwise_count(band[indices] ^ node.vantage)
                stack.append(
                    (node.inner, indices[distances <= node.radius + self.slack])
                )
                stack.append((node.outer, indices[distances > node.radius]))


def find_close_pairs(
    points: np.ndarray, max_distance: int, leaf_size: int = 384, seed: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs within ``max_distance`` bits in bounded batches. Pairs may repeat."""
    for _, indices in VantageForest(points, max_distance, leaf_size, seed).leaves(
        points
    ):
        blocks = np.split(
            indices, range(_COMPARISON_BATCH_SIZE, len(indices), _COMPARISON_BATCH_SIZE)
        )
        for left, right in itertools.combinations_with_replacement(blocks, 2):
            is_close = (
                np.bitwise_count(points[left][:, None] ^ points[right]) <= max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), len(right))
            is_ordered = left[rows] < right[columns]
            yield left[rows[is_ordered]], right[columns[is_ordered]]
