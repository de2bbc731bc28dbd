"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

Each node assigns points within its radius of the vantage point to its inner child, and the rest to its outer child.
By the triangle inequality, a query at distance d from the vantage point can have a neighbour within r in the inner
subtree only if d - r <= radius, and in the outer subtree only if d + r > radius. Trees are complete, and are built
and searched level by level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyward.llm.arrays import sizes_to_offsets

HASH_BITS = 64


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int16)


class VantagePointTree(NamedTuple):
    """A tree stored as per-level arrays of vantage points and radii. Node n has children 2n (inner) and 2n + 1."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> VantagePointTree:
        """Build a tree that partitions ``points`` roughly evenly into ``2 ** depth`` leaves."""
        levels = []
        nodes = np.zeros(len(points), np.int64)
        points = np.random.default_rng(0).permutation(np.sort(points))
        for level in range(depth):
            vantage_points = np.zeros(1 << level, np.int64)
            non_empty_nodes, first_indices = np.unique(nodes, return_index=True)
            vantage_points[non_empty_nodes] = points[first_indices]
            distances = hamming_distance(points, vantage_points[nodes])
            counts = np.bincount(
                nodes * (HASH_BITS + 1) + distances, minlength=(HASH_BITS + 1) << level
            )
            cumulative_counts = counts.reshape(-1, HASH_BITS + 1).cumsum(axis=1)
            radii = (
                np.abs(2 * cumulative_counts - cumulative_counts[:, -1:])
                .argmin(axis=1)
                .astype(np.int16)
            )
            levels.append((vantage_points, radii))
            nodes = 2 * nodes + (distances > radii[nodes])
        return cls(levels)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point belongs to."""
        nodes = np.zeros(len(points), np.int64)
        for vantage_points, radii in self.levels:
            nodes = 2 * nodes + (
                hamming_distance(points, vantage_points[nodes]) > radii[nodes]
            )
        return nodes

    def reach(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for every leaf that may contain a neighbour within ``max_distance``."""
        point_indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for vantage_points, radii in self.levels:
            margins = (
                hamming_distance(points[point_indices], vantage_points[nodes])
                - radii[nodes]
            )
            search_inner = margins <= max_distance
            search_outer = margins > -max_distance
            point_indices = np.concatenate(
                [point_indices[search_inner], point_indices[search_outer]]
            )
            nodes = np.concatenate(
                [2 * nodes[search_inner], 2 * nodes[search_outer] + 1]
            )
        return point_indices, nodes

    def sort_into_leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``points`` sorted by leaf, along with the leaf offsets."""
        leaves = self.home(points)
        return points[np.argsort(leaves)], sizes_to_offsets(
            np.bincount(leaves, minlength=1 << len(self.levels))
        )
