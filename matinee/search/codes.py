"""Product quantization (Jégou, Douze and Schmid, 2011) for computing upper bounds on dot products.

Vectors are rotated onto their principal axes. The leading components (the *head*) are split into 2D subspaces, each
encoded in one byte as the nearest of 256 centroids. Each code also stores two residual norms: that of the head's
quantization error and that of the remaining components (the *tail*). By the Cauchy-Schwarz inequality, the true score
exceeds the decoded head's score by at most these norms times the query's corresponding norms.
A poor codebook only loosens the bounds; it never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.runtime.arrays import (
    find_sorted,
    flatten,
    from_matrix,
    group_positions,
    chunk_slices,
    to_matrix,
)
from matinee.search.costs import SearchCosts
from matinee.search.selection import TILE_CELLS, get_probe_thresholds
from matinee.search.shards import build_shard_routing

CODE_SCHEMA = "code array<tinyint>, missed array<float>"
CODEBOOK_SAMPLE_SIZE = 2048
HEAD_ENERGY = 0.88
CENTROIDS_PER_SUBSPACE = 256
KMEANS_ITERATIONS = 3
MEMBERS_PER_STEP = 512
# Tolerances for float32 rounding error (relative to the vector's norm) and underflow in the bounds.
RELATIVE_SLACK, ABSOLUTE_SLACK = 2e-4, 1e-30


@dataclass(frozen=True)
class Codebook:
    """Product quantization codebook for vectors divided by ``scale``.

    ``axes`` holds the head's principal axes as columns, and ``points`` holds the centroids of each 2D subspace.
    """

    axes: np.ndarray
    points: np.ndarray
    scale: float

    @classmethod
    def fit(cls, sample: np.ndarray, max_width: int | None = None) -> Codebook | None:
        """Fit a codebook whose head captures ``HEAD_ENERGY`` of the sample's sum of squares.

        Return None if that requires more than ``max_width`` axes, or if there are fewer than two dimensions.
        """
        scale = float(np.linalg.norm(sample, axis=1).max()) or 1.0
        scaled = sample / scale
        eigenvalues, axes = (
            values[..., ::-1] for values in np.linalg.eigh(scaled.T @ scaled)
        )
        n_subspaces = min(
            np.searchsorted(np.cumsum(eigenvalues), HEAD_ENERGY * eigenvalues.sum())
            // 2
            + 1,
            len(axes) // 2,
        )
        if not n_subspaces or max_width is not None and 2 * n_subspaces > max_width:
            return None
        # Pair high-energy axes with low-energy ones so that each code byte carries a similar amount of information.
        axes = axes[
            :,
            np.column_stack(
                [np.arange(n_subspaces), 2 * n_subspaces - 1 - np.arange(n_subspaces)]
            ).ravel(),
        ]
        subspaces = _split_into_subspaces(scaled @ axes)
        centroids = subspaces[
            :,
            np.resize(
                np.random.default_rng(0).permutation(len(sample)),
                CENTROIDS_PER_SUBSPACE,
            ),
        ]
        for _ in range(KMEANS_ITERATIONS):
            for subvectors, subspace_centroids, labels in zip(
                subspaces, centroids, _nearest_centroids(subspaces, centroids)
            ):
                counts = np.bincount(labels, minlength=CENTROIDS_PER_SUBSPACE)
                sums = np.column_stack(
                    [
                        np.bincount(labels, values, CENTROIDS_PER_SUBSPACE)
                        for values in subvectors.T
                    ]
                )
                subspace_centroids[counts > 0] = (
                    sums[counts > 0] / counts[counts > 0, None]
                )
        return cls(axes, centroids, scale)

    def encode(self, vectors: np.ndarray) -> list[pa.Array]:
        """Quantize vectors and return their codes and residual norms as the columns of ``CODE_SCHEMA``."""
        scaled = vectors / self.scale
        heads, tail_norms = self._split(scaled)
        codes = np.ascontiguousarray(
            _nearest_centroids(_split_into_subspaces(heads), self.points).T
        )
        errors = np.linalg.norm(heads - self._heads(codes), axis=1)
        slack = (
            RELATIVE_SLACK * (np.linalg.norm(scaled, axis=1) + errors) + ABSOLUTE_SLACK
        )
        residual_norms = np.column_stack([errors + slack, tail_norms + slack]).astype(
            np.float32
        )
        return [from_matrix(codes.view(np.int8)), from_matrix(residual_norms)]

    def decode(self, codes: np.ndarray, residual_norms: np.ndarray) -> np.ndarray:
        """Decode codes into rows whose dot products with the output of ``queries`` are upper bounds on the scores."""
        return np.hstack([self._heads(codes.view(np.uint8)), residual_norms])

    def queries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return projected queries to multiply with decoded rows, and the factors that scale the products to scores."""
        norms = np.linalg.norm(vectors, axis=1)
        norms[norms == 0] = 1
        heads, tail_norms = self._split(vectors / norms[:, None])
        return (
            np.column_stack([heads, np.linalg.norm(heads, axis=1), tail_norms]).astype(
                np.float32
            ),
            norms * self.scale,
        )

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heads = vectors @ self.axes
        squared_tail_norms = np.einsum("ij,ij->i", vectors, vectors) - np.einsum(
            "ij,ij->i", heads, heads
        )
        return heads, np.sqrt(np.maximum(squared_tail_norms, 0))

    def _heads(self, codes: np.ndarray) -> np.ndarray:
        centroids = self.points.reshape(-1, 2).take(
            codes + CENTROIDS_PER_SUBSPACE * np.arange(len(self.points)), axis=0
        )
        return centroids.reshape(len(codes), 2 * len(self.points))


def may_reach_threshold(
    queries: np.ndarray, thresholds: np.ndarray, scales: np.ndarray, decoded: np.ndarray
) -> np.ndarray:
    """Return a mask of query-member pairs whose upper bound is not below the threshold. Overflow never prunes a pair."""
    with np.errstate(over="ignore", invalid="ignore"):
        return ~(
            queries @ decoded.T < (thresholds / scales).astype(np.float32)[:, None]
        )


class QuantizedShard:
    """The codes of several vector shards, at a fraction of their size. ``home`` identifies each row's vector shard."""

    def __init__(self, members: pa.Table, codebook: Codebook):
        self.codebook = codebook
        self.codes = to_matrix(members["code"])
        self.missed = to_matrix(members["missed"])
        self.shards, shard_indices = np.unique(
            members["home"].to_numpy(), return_inverse=True
        )
        self.members = group_positions(shard_indices, len(self.shards))

    def screen(
        self, probes: pa.RecordBatch, costs: SearchCosts
    ) -> Iterator[pa.RecordBatch]:
        """Filter each probe's ``candidates`` to the shards where some member's upper bound reaches its ``floor``."""
        queries = to_matrix(probes["head"])
        thresholds = get_probe_thresholds(probes)
        scales = probes["unit"].to_numpy()
        rows, candidates = flatten(probes["candidates"])
        is_local, shard_indices = find_sorted(self.shards, candidates.to_numpy())
        rows = rows[is_local]
        should_visit = np.zeros((probes.num_rows, len(self.shards)), bool)
        n_bounded = 0
        for shard_index, (members, probe_positions) in enumerate(
            zip(self.members, group_positions(shard_indices, len(self.shards)))
        ):
            pending = rows[probe_positions]
            for member_slice in chunk_slices(len(members), MEMBERS_PER_STEP):
                if not len(pending):
                    break
                decoded = self.codebook.decode(
                    self.codes[members[member_slice]],
                    self.missed[members[member_slice]],
                )
                for tile_rows in (
                    pending[chunk]
                    for chunk in chunk_slices(len(pending), TILE_CELLS // len(decoded))
                ):
                    should_visit[tile_rows, shard_index] = may_reach_threshold(
                        queries[tile_rows],
                        thresholds[tile_rows],
                        scales[tile_rows],
                        decoded,
                    ).any(axis=1)
                n_bounded += len(pending) * len(decoded)
                pending = pending[~should_visit[pending, shard_index]]
        costs.add(screenings=probes.num_rows, bounded=n_bounded)
        rows, shard_indices = np.nonzero(should_visit)
        yield build_shard_routing(probes, rows, self.shards[shard_indices])


def _split_into_subspaces(heads: np.ndarray) -> np.ndarray:
    return (
        heads.reshape(len(heads), heads.shape[1] // 2, 2)
        .transpose(1, 0, 2)
        .astype(np.float32, order="C")
    )


def _nearest_centroids(subspaces: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = np.empty(subspaces.shape[:2], np.uint8)
    for subvectors, subspace_centroids, subspace_labels in zip(
        subspaces, centroids, labels
    ):
        half_squared_norms = 0.5 * np.einsum(
            "ij,ij->i", subspace_centroids, subspace_centroids
        )
        for chunk in chunk_slices(len(subvectors), MEMBERS_PER_STEP):
            subspace_labels[chunk] = (
                subvectors[chunk] @ subspace_centroids.T - half_squared_norms
            ).argmax(axis=1)
    return labels
