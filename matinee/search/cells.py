"""Clustering of vectors into cells, with score upper bounds that let a search prune most of them.

Each item vector is decomposed into components parallel (``along``) and orthogonal (``across``) to its cell's
centroid. Items in a cell with similar relative orthogonal magnitudes form a *ring*. For a query decomposed the same
way, a ring's scores are bounded above by ``along * along + across * across``, evaluated at the ring's extremes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from matinee.runtime.arrays import (
    OrderedRows,
    find_sorted,
    group_positions,
    to_ordered_matrix,
    chunk_slices,
    to_matrix,
    l2_normalize_rows,
)
from matinee.search.bitmaps import set_bit_positions
from matinee.search.codes import Codebook, may_reach_threshold
from matinee.search.costs import SearchCosts
from matinee.search.selection import (
    EXCLUDED_SCORE,
    LOWEST_SCORE,
    TILE_CELLS,
    Hits,
    TopKTracker,
    select_by_threshold,
    select_top_k_candidates,
    get_probe_thresholds,
)
from matinee.search.shards import build_shard_routing

CELL_ASSIGNMENT_SCHEMA = "cell int, ring int, along double, across double"
RINGS_PER_CELL = 10
# Rings are scanned in pages of about this many items, since smaller matrix products are dominated by overhead.
MEMBERS_PER_PAGE = 256
KMEANS_ITERATIONS = 6
MIN_SAMPLES_PER_CELL = 3
AFFINITIES_PER_STEP = 1 << 23
# Screening decodes each page once per query chunk, so it uses larger chunks.
SCREENED_RINGS_PER_STEP = 1 << 26
MIN_TILE_ROWS = 64
# Covers rounding error in norms computed from a difference of squares, and in float32 bounds.
BOUND_TOLERANCE = 1e-5
# Scoring one pair individually costs about as much as scoring this many in a matrix product.
PAIR_COST = 16
# Tracking a pair that passes the quantized filter costs about as much as multiplying this many dimensions.
MIN_SAVED_DIMENSIONS = 32
# At this dimensionality or above, it is worth pruning individual pairs in float32, not just whole queries.
MIN_WIDE_DIMENSIONS = 128
UNPACK_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SearchConfig:
    """Top-k search options, with an optional ``unpack`` function for decoding compactly stored vectors."""

    k: int
    cosine: bool = False
    skip_self: bool = False
    unpack: Callable[[pa.Array], np.ndarray] | None = None

    def prepared(self, matrix: np.ndarray) -> np.ndarray:
        matrix = matrix.astype(np.float64, copy=False)
        return l2_normalize_rows(matrix) if self.cosine else matrix

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return self.prepared((self.unpack or to_matrix)(rows["vector"]))


@dataclass(frozen=True)
class Cells:
    """Cell centroids, ordered so that similar cells have nearby IDs and tend to share a page and a shard."""

    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, rules: SearchConfig) -> Cells:
        """Fit k-means on a sample. Poor centroids slow the search but never change an exact result."""
        cells = cls(sample[np.random.default_rng(0).permutation(len(sample))[:n_cells]])
        for _ in range(KMEANS_ITERATIONS):
            clusters = group_positions(cells.home(sample), len(cells))
            min_size = min(MIN_SAMPLES_PER_CELL, max(map(len, clusters)))
            means = [
                sample[rows].mean(axis=0) for rows in clusters if len(rows) >= min_size
            ]
            cells = cls(rules.prepared(np.stack(means)))
        return cells.in_order()

    def in_order(self) -> Cells:
        return Cells(_order_by_similarity(self.centres))

    def __len__(self) -> int:
        return len(self.centres)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of the nearest centroid for each vector."""
        half_sq_norms = 0.5 * np.einsum("ij,ij->i", self.centres, self.centres)
        tiles = _tiles(len(vectors), len(self))
        return np.concatenate(
            [
                (vectors[tile] @ self.centres.T - half_sq_norms).argmax(axis=1)
                for tile in tiles
            ]
        )

    def by_promise(self, queries: np.ndarray, n_cells: int) -> np.ndarray:
        """Return each query's top ``n_cells`` cells in descending order of centroid score."""
        top_cells = np.empty((len(queries), min(n_cells, len(self))), np.int64)
        for tile in _tiles(len(queries) if n_cells else 0, len(self)):
            distances = -(queries[tile] @ self.centres.T)
            nearest = np.argpartition(distances, top_cells.shape[1] - 1, axis=1)[
                :, :n_cells
            ]
            top_cells[tile] = np.take_along_axis(
                nearest,
                np.argsort(np.take_along_axis(distances, nearest, axis=1)),
                axis=1,
            )
        return top_cells

    def place(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Assign vectors to cells and rings, returning the columns of ``CELL_ASSIGNMENT_SCHEMA``."""
        cell = self.home(vectors)
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        parallel = np.einsum("ij,ij->i", vectors, l2_normalize_rows(self.centres)[cell])
        orthogonal = np.sqrt(np.maximum(sq_norms - parallel**2, 0))
        ring = (
            RINGS_PER_CELL * orthogonal / np.sqrt(np.where(sq_norms > 0, sq_norms, 1))
        )
        return [cell.astype(np.int32), ring.astype(np.int32), parallel, orthogonal]

    def reaches(
        self, queries: np.ndarray, thresholds: np.ndarray, rings: pa.Table
    ) -> np.ndarray:
        """Return a (ring, query) mask that is true where the ring's upper bound meets the query's threshold."""
        # Scale queries and rings to roughly unit norm so that float32 suffices at any magnitude.
        extremes = np.array(
            [rings[name] for name in ("along_min", "along_max", "across_max")]
        )
        max_abs = np.abs(extremes).max() or 1
        low, high, radius = (extremes / max_abs).astype(np.float32)[..., None]
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        scale = np.where(norms > 0, norms, 1) * max_abs
        scaled_thresholds = (
            thresholds.clip(-4 * scale, 4 * scale) / scale - BOUND_TOLERANCE
        ).astype(np.float32)

        cell_ids, ring_to_axis = np.unique(
            rings["cell"].to_numpy(), return_inverse=True
        )
        axes = l2_normalize_rows(self.centres[cell_ids])
        mask = np.empty((len(rings), len(queries)), bool)
        for tile in _tiles(len(queries), len(rings)):
            cosines = axes @ l2_normalize_rows(queries[tile]).T
            parallel = cosines.astype(np.float32)[ring_to_axis]
            orthogonal = np.sqrt(np.maximum(1 - cosines**2, 0)).astype(np.float32)[
                ring_to_axis
            ]
            mask[:, tile] = (
                np.maximum(parallel * low, parallel * high) + orthogonal * radius
                >= scaled_thresholds[tile]
            )
        return mask


class CellIndex:
    """Search index over one shard's items, grouped both by cell and by page of rings."""

    def __init__(
        self,
        items: pa.Table,
        cells: Cells,
        rules: SearchConfig,
        codebook: Codebook | None = None,
    ):
        order = np.argsort(items["item_id"].to_numpy(), kind="stable")
        if (
            codebook
            and len(codebook.axes) - codebook.axes.shape[1] < MIN_SAVED_DIMENSIONS
        ):
            codebook = None
        self.cells = cells
        self.rules = rules
        self.codebook = codebook
        self.codes = (
            [to_ordered_matrix(items[name], order) for name in ("code", "missed")]
            if codebook
            else None
        )
        column = items["vector"]
        self.vectors = (
            _unpack_vectors(column.take(order), rules.unpack)
            if rules.unpack
            else OrderedRows(column, order)
        )
        # Reorder only the scalar columns, since Arrow needs several times a list column's size to reorder it.
        items = items.select(["item_id", "cell", "ring", "along", "across"]).take(order)
        self.ids = items["item_id"].to_numpy()
        self.cell_of = items["cell"].to_numpy()
        self.rings, self.first_rings, self.page_of = _build_ring_pages(
            items, len(cells)
        )

    def search(
        self,
        probes: pa.RecordBatch,
        n_cells: int,
        complete_below: int,
        costs: SearchCosts,
    ) -> Iterator[pa.RecordBatch]:
        """Search each probe's top ``n_cells`` cells, falling back to exact search below ``complete_below`` hits."""
        for chunk in chunk_slices(
            probes.num_rows,
            AFFINITIES_PER_STEP // max(len(self.cells), len(self.rings)),
        ):
            batch = probes[chunk]
            queries = self.rules.vectors(batch)
            query_ids = batch["query_id"].to_numpy()
            scanner = _ShardScanner(
                self,
                queries,
                self._barred(batch, query_ids),
                TopKTracker(get_probe_thresholds(batch), self.rules.k),
            )
            visited = np.zeros((len(self.cells), len(queries)), bool)
            np.put_along_axis(
                visited, self.cells.by_promise(queries, n_cells).T, True, axis=0
            )
            hits = scanner.run(self.cell_of, visited)

            needs_exact_search = (
                np.bincount(hits.rows, minlength=len(queries)) < complete_below
            )
            if needs_exact_search.any():
                ring_mask = self.cells.reaches(
                    queries, scanner.leaders.floor, self.rings
                )
                ring_mask &= (
                    ~visited[self.rings["cell"].to_numpy()] & needs_exact_search
                )
                hits = scanner.run(
                    self.page_of,
                    np.logical_or.reduceat(ring_mask, self.first_rings),
                    visited,
                )
            costs.add(visits=len(queries), **scanner.spent)
            yield hits.to_batch(query_ids, self.ids)

    def _barred(
        self, batch: pa.RecordBatch, query_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and item positions of the pairs to exclude from the results."""
        rows, items = (
            set_bit_positions(batch["marked"])
            if "marked" in batch.schema.names
            else np.empty((2, 0), np.int64)
        )
        if self.rules.skip_self:
            in_shard, self_positions = find_sorted(self.ids, query_ids)
            rows = np.r_[rows, np.flatnonzero(in_shard)]
            items = np.r_[items, self_positions]
        return rows, items


class QuantizedRingIndex:
    """Like ``QuantizedShard``, but for probes that include their full vector, which enables ring pruning."""

    def __init__(self, items: pa.Table, cells: Cells, codebook: Codebook):
        self.cells, self.codebook = cells, codebook
        self.codes = [to_matrix(items[name]) for name in ("code", "missed")]
        self.shards, self.shard_of = np.unique(
            items["home"].to_numpy(), return_inverse=True
        )
        self.rings, self.first_rings, page_ids = _build_ring_pages(items, len(cells))
        self.pages = [
            page[np.argsort(self.shard_of[page])]
            for page in group_positions(page_ids, len(self.first_rings))
        ]

    def screen(
        self, probes: pa.RecordBatch, rules: SearchConfig, costs: SearchCosts
    ) -> Iterator[pa.RecordBatch]:
        """Route each probe to the shards where some item's upper bound meets its score threshold (``floor``)."""
        for batch in (
            probes[chunk]
            for chunk in chunk_slices(
                probes.num_rows, SCREENED_RINGS_PER_STEP // len(self.rings)
            )
        ):
            queries = rules.vectors(batch)
            thresholds = get_probe_thresholds(batch)
            projections, scales = self.codebook.queries(queries)
            ring_masks = np.split(
                self.cells.reaches(queries, thresholds, self.rings),
                self.first_rings[1:],
            )
            shard_mask = np.zeros((len(self.shards), len(queries)), bool)
            n_bounded = 0
            for items, ring_mask in zip(self.pages, ring_masks):
                page_shards, starts = np.unique(self.shard_of[items], return_index=True)
                active_rows = np.flatnonzero(
                    ring_mask.any(axis=0) & ~shard_mask[page_shards].all(axis=0)
                )
                if not len(active_rows):
                    continue
                decoded = self.codebook.decode(*(part[items] for part in self.codes))
                for rows in (
                    active_rows[tile] for tile in _tiles(len(active_rows), len(items))
                ):
                    is_candidate = may_reach_threshold(
                        projections[rows], thresholds[rows], scales[rows], decoded
                    )
                    shard_mask[np.ix_(page_shards, rows)] |= np.logical_or.reduceat(
                        is_candidate, starts, axis=1
                    ).T
                n_bounded += len(active_rows) * len(items)
            costs.add(screenings=batch.num_rows, bounded=n_bounded)
            rows, shard_indices = np.nonzero(shard_mask.T)
            yield build_shard_routing(batch, rows, self.shards[shard_indices])


class _MemberGroup:
    """A subset of a shard's items. Vectors are loaded lazily, since quantized bounds may prune the whole group."""

    def __init__(self, index: CellIndex, members: np.ndarray):
        self.index, self.members = index, members

    def __len__(self) -> int:
        return len(self.members)

    @cached_property
    def vectors(self) -> np.ndarray:
        return self.index.rules.prepared(self.index.vectors[self.members])

    @cached_property
    def extent(self) -> float:
        return np.linalg.norm(self.vectors, axis=1).max() or 1

    @cached_property
    def scaled(self) -> np.ndarray:
        return (self.vectors / self.extent).astype(np.float32)


class _ShardScanner:
    """Scores a batch of queries against groups of a shard's items and tracks the top-k hits."""

    def __init__(
        self,
        index: CellIndex,
        queries: np.ndarray,
        excluded: tuple[np.ndarray, np.ndarray],
        top_k: TopKTracker,
    ):
        self.index = index
        self.queries = queries
        self.barred = excluded
        self.leaders = top_k
        self.spent = Counter()
        self.lengths = np.linalg.norm(queries, axis=1)
        self.directions = l2_normalize_rows(queries).astype(np.float32)

    def run(
        self,
        group_ids: np.ndarray,
        scan_mask: np.ndarray,
        visited: np.ndarray | None = None,
    ) -> Hits:
        """Scan each group for the queries selected by ``scan_mask``.

        If ``visited`` is given, drop hits from those cells and prefilter with quantized codes when available.
        """
        index, (excluded_rows, excluded_items) = self.index, self.barred
        codebook = None if visited is None else index.codebook
        is_high_dim = self.queries.shape[1] >= MIN_WIDE_DIMENSIONS
        projections, scales = (
            codebook.queries(self.queries) if codebook else (None, None)
        )
        exclusions_by_group = group_positions(group_ids[excluded_items], len(scan_mask))
        for items, query_mask, exclusions in zip(
            group_positions(group_ids, len(scan_mask)), scan_mask, exclusions_by_group
        ):
            active_rows = np.flatnonzero(query_mask)
            if not len(items) or not len(active_rows):
                continue
            group = _MemberGroup(index, items)
            decoded = (
                codebook.decode(*(part[items] for part in index.codes))
                if codebook
                else None
            )
            if not codebook and not is_high_dim:
                active_rows = active_rows[self._may_gain(active_rows, group)]
            for rows in (
                active_rows[tile] for tile in _tiles(len(active_rows), len(items))
            ):
                in_tile, tile_rows = find_sorted(rows, excluded_rows[exclusions])
                excluded = tile_rows, np.searchsorted(
                    items, excluded_items[exclusions[in_tile]]
                )
                if codebook:
                    is_candidate = may_reach_threshold(
                        projections[rows],
                        self.leaders.floor[rows],
                        scales[rows],
                        decoded,
                    )
                    self.spent["bounded"] += is_candidate.size
                    tile_hits = self._open_pairs(rows, group, excluded, is_candidate)
                elif is_high_dim:
                    tile_hits = self._open_pairs(
                        rows, group, excluded, np.ones((len(rows), len(group)), bool)
                    )
                else:
                    tile_hits = self._all_pairs(rows, group.vectors, excluded)
                hits = Hits(
                    rows[tile_hits.rows], items[tile_hits.columns], tile_hits.scores
                )
                self.leaders.add(
                    hits
                    if visited is None
                    else hits.take(~visited[index.cell_of[hits.columns], hits.rows])
                )
        return self.leaders.settle()

    def _rough_floors(self, rows: np.ndarray, group: _MemberGroup) -> np.ndarray:
        """Return per-query thresholds below which a pair can safely be pruned on its float32 dot product.

        Both vectors are scaled to at most unit norm, so the error is less than one epsilon per dimension.
        """
        self.spent["products"] += len(rows) * len(group)
        tolerance = (self.queries.shape[1] + 3) * np.finfo(np.float32).eps
        with np.errstate(all="ignore"):
            return (
                self.leaders.floor[rows] / (self.lengths[rows] * group.extent)
                - tolerance
            ).astype(np.float32)

    def _may_gain(self, rows: np.ndarray, group: _MemberGroup) -> np.ndarray:
        """Return a mask of the queries for which some item in the group may meet the score threshold."""
        max_scores = [
            (group.scaled @ self.directions[rows[tile]].T).max(axis=0)
            for tile in _tiles(len(rows), len(group))
        ]
        return ~(np.concatenate(max_scores) < self._rough_floors(rows, group))

    def _all_pairs(
        self, rows: np.ndarray, vectors: np.ndarray, excluded: tuple | np.ndarray
    ) -> Hits:
        scores = self.queries[rows] @ vectors.T
        thresholds = self.leaders.floor[rows, None]
        scores[excluded] = EXCLUDED_SCORE
        return (
            select_by_threshold(scores, thresholds)
            if thresholds.min() > LOWEST_SCORE
            else select_top_k_candidates(scores, self.leaders.k, thresholds)
        )

    def _open_pairs(
        self,
        rows: np.ndarray,
        group: _MemberGroup,
        excluded: tuple,
        is_candidate: np.ndarray,
    ) -> Hits:
        """Score candidate pairs individually where they are sparse.

        Queries with many candidates are prefiltered in float32, then scored by matrix product if many remain.
        """
        is_candidate[excluded] = False
        active = np.flatnonzero(is_candidate.any(axis=1))
        if not len(active):
            return Hits.joined([])
        rows = rows[active]
        is_candidate = is_candidate[active]
        partial_hits = []
        if len(dense_rows := _find_dense_rows(is_candidate)):
            thresholds = self._rough_floors(rows[dense_rows], group)
            prunable_rows = dense_rows[thresholds > -1]
            thresholds = thresholds[thresholds > -1, None]
            is_candidate[prunable_rows] &= ~(
                self.directions[rows[prunable_rows]] @ group.scaled.T < thresholds
            )
        if len(dense_rows := dense_rows[_find_dense_rows(is_candidate[dense_rows])]):
            dense_hits = self._all_pairs(
                rows[dense_rows], group.vectors, ~is_candidate[dense_rows]
            )
            partial_hits.append(
                dense_hits._replace(rows=active[dense_rows[dense_hits.rows]])
            )
            is_candidate[dense_rows] = False
        pair_rows, pair_items = np.divmod(np.flatnonzero(is_candidate), len(group))
        self.spent["products"] += len(pair_rows)
        for tile in _tiles(len(pair_rows), 4 * self.queries.shape[1]):
            query_rows = rows[pair_rows[tile]]
            items = pair_items[tile]
            scores = np.einsum(
                "ij,ij->i",
                self.queries.take(query_rows, 0),
                group.vectors.take(items, 0),
            )
            partial_hits.append(
                Hits(active[pair_rows[tile]], items, scores).take(
                    scores >= self.leaders.floor[query_rows]
                )
            )
        return Hits.joined(partial_hits)


def _build_ring_pages(
    items: pa.Table, n_cells: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return per-ring min/max statistics, the first ring of each page, and each item's page ID."""
    aggregations = [("along", "min"), ("along", "max"), ("across", "max")]
    rings = items.group_by(["ring", "cell"], use_threads=False).aggregate(aggregations)
    _, item_to_ring, sizes = np.unique(
        items["ring"].to_numpy() * n_cells + items["cell"].to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    _, first_rings, ring_to_page = np.unique(
        (np.cumsum(sizes) - sizes) // MEMBERS_PER_PAGE, True, True
    )
    return (
        rings.sort_by([("ring", "ascending"), ("cell", "ascending")]),
        first_rings,
        ring_to_page[item_to_ring],
    )


def _find_dense_rows(is_candidate: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.count_nonzero(is_candidate, axis=1) * PAIR_COST > is_candidate.shape[1]
    )


def _unpack_vectors(
    column: pa.ChunkedArray, unpack: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    matrix = np.empty((len(column), unpack(column[:1]).shape[1]))
    for chunk in chunk_slices(len(column), UNPACK_BATCH_SIZE):
        matrix[chunk] = unpack(column[chunk])
    return matrix


def _tiles(n_rows: int, n_columns: int) -> Iterator[slice]:
    return chunk_slices(n_rows, max(MIN_TILE_ROWS, TILE_CELLS // n_columns))


def _order_by_similarity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursive bisection, grouping each with the nearer of two distant pivots."""
    if len(centroids) <= 2:
        return centroids
    pivot_a = centroids[np.linalg.norm(centroids - centroids[0], axis=1).argmax()]
    pivot_b = centroids[np.linalg.norm(centroids - pivot_a, axis=1).argmax()]
    projections = (centroids - (pivot_a + pivot_b) / 2) @ (pivot_a - pivot_b)
    split = np.clip(
        np.count_nonzero(projections < 0),
        1 + len(centroids) // 8,
        len(centroids) - 1 - len(centroids) // 8,
    )
    ordered = centroids[np.argsort(projections, kind="stable")]
    return np.concatenate(
        [_order_by_similarity(ordered[:split]), _order_by_similarity(ordered[split:])]
    )
