"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for unit vectors under angular distance.

Each internal node has several *split points* and assigns every point to the subtree of the nearest one. Each split
point stores the *range* of its distances to each subtree. The triangle inequality bounds the distance from a split
point to any point in an annulus around a query, so subtrees whose range does not overlap those bounds are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from matinee.runtime.arrays import group_positions

MAX_DEGREE = 16
CANDIDATES_PER_SPLIT = 3
# Tolerance for rounding error in small angles, which is roughly the square root of the error in their cosines.
ANGLE_SLACK = 1e-6


@dataclass(frozen=True)
class Gnat:
    """A GNAT stored as split points and children per internal node. Node 0 is the root; child ``~n`` is leaf ``n``.

    ``ranges[node][:, i, j]`` holds ``(-min_distance, max_distance)`` from split point ``i`` to subtree ``j``. Negating
    the minimum lets ranges from two sets of points be merged with an element-wise maximum.
    """

    splits: list[np.ndarray]
    children: list[np.ndarray]
    n_leaves: int
    ranges: list[np.ndarray] | None = None

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> Gnat:
        """Build the tree, splitting until each leaf has at most ``leaf_size`` points or only identical points."""
        rng = np.random.default_rng(0)
        splits = []
        children = []
        n_leaves = 0
        indices_by_node = [np.arange(len(points))]
        for indices in indices_by_node:
            degree = min(MAX_DEGREE, math.ceil(2 * len(indices) / leaf_size))
            splits.append(_sample_farthest_points(points[indices], degree, rng))
            children.append(np.empty(degree, np.int64))
            for child_index, positions in enumerate(
                group_positions((points[indices] @ splits[-1].T).argmax(axis=1), degree)
            ):
                if leaf_size < len(positions) < len(indices):
                    children[-1][child_index] = len(indices_by_node)
                    indices_by_node.append(indices[positions])
                else:
                    children[-1][child_index], n_leaves = ~n_leaves, n_leaves + 1
        return cls(splits, children, n_leaves)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf ID by following the nearest split point at every node."""
        leaf_ids = np.empty(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaf_ids[indices] = ~node
            elif len(indices):
                groups = group_positions(
                    (points[indices] @ self.splits[node].T).argmax(axis=1),
                    len(self.splits[node]),
                )
                stack += [
                    (child, indices[positions])
                    for child, positions in zip(self.children[node], groups)
                ]
        return leaf_ids

    def measure(self, points: np.ndarray, leaf_ids: np.ndarray) -> list[np.ndarray]:
        """Compute ``ranges`` for points assigned to the given leaves. Empty subtrees get an empty range."""
        ranges = [
            np.full((2, len(splits), len(splits)), -np.inf) for splits in self.splits
        ]
        indices_by_node = {
            ~leaf_id: indices
            for leaf_id, indices in enumerate(group_positions(leaf_ids, self.n_leaves))
        }
        for node in reversed(range(len(self.splits))):
            groups = [
                indices_by_node.pop(child) for child in self.children[node].tolist()
            ]
            for child_index, indices in enumerate(groups):
                if len(indices):
                    cosines = points[indices] @ self.splits[node].T
                    ranges[node][:, :, child_index] = -angular_distances(
                        cosines.max(axis=0)
                    ), angular_distances(cosines.min(axis=0))
            indices_by_node[node] = np.concatenate(groups)
        return ranges

    def with_ranges(self, ranges: list[np.ndarray]) -> Gnat:
        return replace(self, ranges=ranges)

    def visits(
        self, queries: np.ndarray, inner_radii: np.ndarray, outer_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf ID with the indices of the queries whose annulus may intersect it.

        The caller may shrink ``outer_radii`` in place between iterations.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                yield ~node, indices
                continue
            distances = angular_distances(queries[indices] @ self.splits[node].T)
            lower_bounds = (
                np.maximum(
                    distances - outer_radii[indices, None],
                    inner_radii[indices, None] - distances,
                )
                - ANGLE_SLACK
            )
            upper_bounds = distances + outer_radii[indices, None] + ANGLE_SLACK
            negated_range_min, range_max = self.ranges[node]
            overlaps = (
                (lower_bounds[:, :, None] <= range_max)
                & (upper_bounds[:, :, None] >= -negated_range_min)
            ).all(axis=1)
            stack += [
                (child, indices[mask])
                for child, mask in zip(self.children[node].tolist(), overlaps.T)
                if mask.any()
            ]


def angular_distances(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _sample_farthest_points(
    points: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Select ``n_samples`` points by greedy farthest-point sampling from a small random candidate set."""
    candidates = points[
        rng.integers(len(points), size=CANDIDATES_PER_SPLIT * n_samples)
    ]
    # Always include the farthest point: if most points are duplicates, random sampling may miss the distinct ones.
    candidates[-1] = points[(points @ candidates[0]).argmin()]
    selected = [0]
    max_similarity = candidates @ candidates[0]
    while len(selected) < n_samples:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, candidates @ candidates[selected[-1]]
        )
    return candidates[selected]
