"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance.

Unrelated fingerprints are roughly equidistant, so a search with a 3-bit radius would follow both
branches at more than half of all nodes. Two fingerprints within that radius differ by at most 1 bit
in one of their halves. Searching one tree per half with half the radius therefore finds every pair,
and a search visits about ``leaves ** 0.35`` leaves instead of ``leaves ** 0.63``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tableferry.llm.batches import group_by_key

LOW_HALF, HIGH_HALF = HALVES = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32)

_VANTAGE_CANDIDATES = 4
_LEAF_SIZE = 256
_QUERY_BLOCK_SIZE = 1 << 15
_COMPARISON_BLOCK_SIZE = 1 << 20

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def hamming_distance(
    a: np.ndarray, b: np.ndarray, mask: np.uint64 | None = None
) -> np.ndarray:
    """Count the bits that differ between unsigned fingerprints, optionally only within ``mask``."""
    return np.bitwise_count(a ^ b if mask is None else (a ^ b) & mask).view(np.int8)


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the depth needed to split ``num_points`` points into leaves of ``leaf_size``."""
    return math.ceil(math.log2(max(num_points / leaf_size, 1)))


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in heap order, rooted at index 1, with distances masked by ``bits``.

    Points within ``limits[node]`` of ``vantages[node]`` belong to the node's left child.
    """

    vantages: np.ndarray
    limits: np.ndarray
    depth: int
    bits: np.uint64

    @classmethod
    def fit(cls, points: np.ndarray, depth: int, mask: np.uint64) -> "VantageTree":
        """Build a tree with ``2 ** depth`` leaves, splitting each node at the median distance."""
        vantages = np.zeros(1 << depth, np.uint64)
        limits = np.full(1 << depth, 64, np.int16)
        rng = np.random.default_rng(0)
        level = [(1, points)]
        for _ in range(depth):
            parents, level = level, []
            for node, node_points in parents:
                if len(node_points):
                    candidates = rng.choice(node_points, _VANTAGE_CANDIDATES)
                    splits = (
                        _find_balanced_split(node_points, vantage, mask)
                        for vantage in candidates
                    )
                    _, vantages[node], limits[node] = min(splits)
                    inside = (
                        hamming_distance(node_points, vantages[node], mask)
                        <= limits[node]
                    )
                    level += [
                        (2 * node, node_points[inside]),
                        (2 * node + 1, node_points[~inside]),
                    ]
        return cls(vantages, limits, depth, mask)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond_limit(points, nodes) > 0)
        return nodes

    def reach(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return every (point index, leaf) pair where the leaf may hold a neighbour of the point.

        By the triangle inequality, the distances of two neighbours from any vantage point differ
        by at most the radius, so branches beyond that margin can be pruned.
        """
        query_indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            margin = self._beyond_limit(points[query_indices], nodes)
            visit_inner = margin <= radius
            visit_outer = margin > -radius
            query_indices = np.concatenate(
                [query_indices[visit_inner], query_indices[visit_outer]]
            )
            nodes = np.concatenate([2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1])
        return query_indices, nodes

    def _beyond_limit(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            hamming_distance(points, self.vantages[nodes], self.bits)
            - self.limits[nodes]
        )


def neighbours(
    points: np.ndarray, residents: int, radius: int, half: np.uint64
) -> Pairs:
    """Yield blocks of index pairs ``a < b`` of points within ``radius``, where ``a < residents``.

    Each such pair is yielded for exactly one of the two ``HALVES``.
    """
    indexed_points = points[:residents]
    tree = VantageTree.fit(
        indexed_points, compute_tree_depth(residents, _LEAF_SIZE), half
    )
    leaves = dict(group_by_key(tree.home(indexed_points), np.arange(residents)))
    for start in range(0, len(points), _QUERY_BLOCK_SIZE):
        offsets, candidate_leaves = tree.reach(
            points[start : start + _QUERY_BLOCK_SIZE], radius // 2
        )
        for leaf, query_indices in group_by_key(candidate_leaves, offsets + start):
            for a, b in (
                _search_leaf(points, leaves[leaf], query_indices, radius)
                if leaf in leaves
                else ()
            ):
                close_in_low_half = (
                    hamming_distance(points[a], points[b], LOW_HALF) <= radius // 2
                )
                should_emit = (a < b) & (close_in_low_half == (half == LOW_HALF))
                if should_emit.any():
                    yield a[should_emit], b[should_emit]


def _search_leaf(
    points: np.ndarray,
    member_indices: np.ndarray,
    query_indices: np.ndarray,
    radius: int,
) -> Pairs:
    """Yield the (leaf member, query) index pairs within ``radius``, comparing all 64 bits."""
    block_size = max(_COMPARISON_BLOCK_SIZE // len(member_indices), 1)
    for start in range(0, len(query_indices), block_size):
        block = query_indices[start : start + block_size]
        matches = np.flatnonzero(
            hamming_distance(points[block, None], points[member_indices]) <= radius
        )
        yield member_indices[matches % len(member_indices)], block[
            matches // len(member_indices)
        ]


def _find_balanced_split(
    points: np.ndarray, vantage: np.uint64, mask: np.uint64
) -> tuple:
    """Return (imbalance, vantage point, distance limit) for the most even split of the points."""
    cumulative_counts = np.cumsum(np.bincount(hamming_distance(points, vantage, mask)))
    imbalance = np.abs(2 * cumulative_counts - len(points))
    return imbalance.min(), vantage, imbalance.argmin()
