"""Exact maximum inner product search over labelled integer vectors, restricted to a score range (a *window*).

An extra coordinate maps all vectors onto a sphere (Bachrach et al., 2014), where a larger inner product means a smaller
angle. A score window then becomes an annulus around the query, which a ``Gnat`` can search. The top-level tree is
fitted on a sample, and its distance ranges are computed over all rows. Spark routes each query only to the leaves
(*cells*) that the ranges cannot prune. Each task builds a subtree over one shard of a cell and scores it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.gnat import ANGLE_SLACK, Gnat, angular_distances
from matinee.llm.spans import lengths_to_offsets
from matinee.llm.workspace import Workspace
from matinee.operators.ranking import top_k_per_key
from matinee.runtime.arrays import (
    concatenated_ranges,
    group_positions,
    chunk_slices,
    create_small_dataframe,
    to_lists,
    to_matrix,
    with_computed_columns,
)
from matinee.runtime.blocks import tree_aggregate
from matinee.runtime.tasks import shard_bytes, task_count
from matinee.search.shards import Probes, Shards, SizedTable

WINDOW_KEY = ["query_id", "window_id"]
HIT_SCHEMA = "query_id bigint, window_id bigint, item_id bigint, score bigint"
# Rows sampled per shard to fit the top-level tree. The total sample is capped at about ``MAX_SAMPLE_BYTES``.
SAMPLES_PER_SHARD = 32
MAX_SAMPLE_BYTES = 64 << 20
LEAF_SIZE = 256
WINDOWS_PER_STEP = 2048
VISITS_PER_STEP = 1 << 22


@dataclass(frozen=True)
class Sphere:
    """Maps vectors with a norm of at most ``radius`` onto the unit sphere by scaling and adding a coordinate."""

    radius: float

    def points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
        )

    def products(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using the much faster float64 when it can represent every sum exactly."""
        dtype = np.float64 if self.radius**2 < 2**52 else np.int64
        return (queries.astype(dtype) @ items.astype(dtype).T).astype(
            np.int64, copy=False
        )


class Annuli:
    """A batch of score windows, represented as annuli around the query points on the sphere."""

    def __init__(self, windows: pa.RecordBatch, sphere: Sphere):
        self.vectors = to_matrix(windows["vector"])
        self.low = np.array(windows["low"])
        self.high = np.array(windows["high"])
        norms = np.linalg.norm(self.vectors.astype(np.float64), axis=1)
        # The zero vector stays at the origin, orthogonal to every point, which is consistent with its scores of 0.
        self.points = np.column_stack(
            [self.vectors / np.maximum(norms, 1)[:, None], np.zeros(len(norms))]
        )
        self._greatest = np.maximum(norms, 1) * sphere.radius
        self.inner = angular_distances(self.high / self._greatest) - ANGLE_SLACK
        self.outer = np.empty(len(norms))
        self.raise_lows(np.arange(len(norms)), self.low)

    def raise_lows(self, rows: np.ndarray, scores: np.ndarray) -> None:
        self.low[rows], self.outer[rows] = (
            scores,
            angular_distances(scores / self._greatest[rows]) + ANGLE_SLACK,
        )

    def at_home(self, tree: Gnat) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries assigned to it. A query's best hits are most likely in its own leaf."""
        return enumerate(group_positions(tree.leaf_of(self.points), tree.n_leaves))

    def elsewhere(self, tree: Gnat) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries from other leaves that cannot prune it."""
        leaves = tree.leaf_of(self.points)
        return (
            (leaf, rows[leaves[rows] != leaf])
            for leaf, rows in tree.visits(self.points, self.inner, self.outer)
        )


class ShardTree:
    """Search tree over one shard, with columns ``item_id``, ``label`` and ``vector``."""

    def __init__(self, items: pa.Table, sphere: Sphere):
        items = items.sort_by("item_id")
        self.sphere = sphere
        self.vectors = to_matrix(items["vector"])
        self.ids = items["item_id"].to_numpy()
        self.labels = items["label"].to_numpy()
        points = sphere.points(self.vectors)
        tree = Gnat.fit(points, LEAF_SIZE)
        leaves = tree.leaf_of(points)
        self.tree = tree.with_ranges(tree.measure(points, leaves))
        self.leaves = group_positions(leaves, tree.n_leaves)

    def first(
        self, windows: pa.RecordBatch, k: int, same_label: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` items in each window as ``HIT_SCHEMA`` batches."""
        for batch in (
            windows[chunk] for chunk in chunk_slices(windows.num_rows, WINDOWS_PER_STEP)
        ):
            annuli = Annuli(batch, self.sphere)
            labels = batch["label"].to_numpy()
            ids = batch["query_id"].to_numpy()
            top_hits = _TopKHits(annuli, k)
            for get_visits in (annuli.at_home, annuli.elsewhere):
                for rows, items in self._tiles(get_visits(self.tree)):
                    scores = self.sphere.products(
                        annuli.vectors[rows], self.vectors[items]
                    )
                    is_hit = (scores >= annuli.low[rows, None]) & (
                        scores <= annuli.high[rows, None]
                    )
                    row_indices, item_indices = np.nonzero(is_hit)
                    rows = rows[row_indices]
                    items = items[item_indices]
                    is_eligible = (
                        (labels[rows] == self.labels[items]) == same_label
                    ) & (ids[rows] != self.ids[items])
                    top_hits.add(
                        np.stack([rows, items, scores[is_hit]])[:, is_eligible]
                    )
                rows, items, scores = top_hits.settle()
            keys = batch.select(WINDOW_KEY).take(rows)
            yield keys.append_column("item_id", self.ids[items]).append_column(
                "score", scores
            )

    def _tiles(
        self, visits: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split leaves into chunks for scoring, since a leaf of duplicate points can be arbitrarily large."""
        for leaf, rows in visits:
            if len(rows):
                yield from (
                    (rows, self.leaves[leaf][part])
                    for part in chunk_slices(len(self.leaves[leaf]), LEAF_SIZE)
                )


class _TopKHits:
    """Running top ``k`` (row, item, score) hits per window. The k-th score becomes the window's lower bound."""

    def __init__(self, annuli: Annuli, k: int):
        self.annuli = annuli
        self.k = k
        self._parts = [np.empty((3, 0), np.int64)]
        self._n_new = 0

    def add(self, hits: np.ndarray) -> None:
        self._parts.append(hits)
        self._n_new += hits.shape[1]
        if self._n_new > self.k * len(self.annuli.low):
            self.settle()

    def settle(self) -> np.ndarray:
        hits = np.concatenate(self._parts, axis=1)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        self.annuli.raise_lows(*hits[::2, ranks == self.k - 1])
        self._parts, self._n_new = [hits[:, ranks < self.k]], 0
        return self._parts[0]


@dataclass(frozen=True)
class WindowIndex:
    """Two-level index of a ``top`` tree and its ``shards``. The shards of cell ``n`` start at ``first_shards[n]``."""

    top: Broadcast[Gnat]
    sphere: Sphere
    shards: Shards
    first_shards: np.ndarray
    row_bytes: str
    workspace: Workspace

    @classmethod
    def build(
        cls, items: SizedTable, radius: float, workspace: Workspace
    ) -> WindowIndex:
        """Build an index over a non-empty table with a unique ``item_id``, a ``label`` and a ``vector``.

        A cell that is too large for one task, such as a cell of near-duplicates, is hash-partitioned into shards.
        """
        spark = items.rows.sparkSession
        sphere = Sphere(max(radius, 1))
        n_tasks = task_count(spark, items.n_bytes, shard_bytes(spark))
        max_sample_rows = max(
            SAMPLES_PER_SHARD, MAX_SAMPLE_BYTES * items.n_rows // items.n_bytes
        )
        sample = to_matrix(
            items.sample(min(SAMPLES_PER_SHARD * n_tasks, max_sample_rows))["vector"]
        )
        tree = Gnat.fit(sphere.points(sample), 2 * SAMPLES_PER_SHARD)
        tree_bc = spark.sparkContext.broadcast(tree)

        def assign_cells(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [tree_bc.value.leaf_of(sphere.points(to_matrix(batch["vector"])))]

        def compute_cell_stats(batch: pa.RecordBatch) -> list[tuple]:
            points = sphere.points(to_matrix(batch["vector"]))
            cells = batch["cell"].to_numpy()
            return [
                (
                    tree_bc.value.measure(points, cells),
                    np.bincount(cells, minlength=tree_bc.value.n_leaves),
                )
            ]

        def merge_cell_stats(left: tuple, right: tuple) -> tuple:
            return list(map(np.maximum, left[0], right[0])), left[1] + right[1]

        assigned_df = workspace.table(
            with_computed_columns(items.rows, assign_cells, "cell bigint")
        )
        ranges, sizes = tree_aggregate(
            assigned_df, n_tasks, compute_cell_stats, merge_cell_stats
        )
        shard_offsets = lengths_to_offsets(
            -(-sizes // max(1, shard_bytes(spark) * items.n_rows // items.n_bytes))
        )
        cell_shards = zip(
            range(len(sizes)), shard_offsets.tolist(), np.diff(shard_offsets).tolist()
        )
        lookup_df = F.broadcast(
            create_small_dataframe(
                spark, cell_shards, "cell bigint, first int, n_shards int"
            )
        )
        shard_sql = "int(first + pmod(xxhash64(item_id), n_shards)) AS shard"
        sharded_df = assigned_df.join(lookup_df, "cell").selectExpr(
            *items.rows.columns, shard_sql
        )
        shards = Shards(
            sharded_df, int(shard_offsets[-1]), partial(ShardTree, sphere=sphere)
        )
        top = spark.sparkContext.broadcast(tree.with_ranges(ranges))
        return cls(top, sphere, shards, shard_offsets, items.row_bytes, workspace)

    def first(self, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` hits per window (``HIT_SCHEMA`` plus ``rank``), by descending score and then by ID.

        A window has the ``WINDOW_KEY``, ``label``, ``vector`` and inclusive bounds ``low`` and ``high``. It matches
        items with its label if ``same_label``, otherwise those with any other label. Self-matches are excluded.
        The query's own cell is searched first; if that yields ``k`` hits, the k-th score becomes the lower bound.
        """

        def search(df: DataFrame, at_home: bool) -> DataFrame:
            route = partial(
                _shards_to_visit,
                top=self.top,
                sphere=self.sphere,
                firsts=self.first_shards,
            )
            routed_df = with_computed_columns(
                df, partial(route, at_home=at_home), "shards array<int>"
            )
            probes = Probes(routed_df.filter("size(shards) > 0"), self.row_bytes)
            return self.shards.search(
                probes, partial(ShardTree.first, k=k, same_label=same_label), HIT_SCHEMA
            )

        def select_top_k(hits_df: DataFrame) -> DataFrame:
            return self.workspace.table(
                top_k_per_key(hits_df, WINDOW_KEY, [F.desc("score"), "item_id"], k)
            )

        windows = windows.filter("low <= high")
        initial_hits_df = select_top_k(search(windows, at_home=True))
        thresholds_df = initial_hits_df.filter(F.col("rank") == k).select(
            *WINDOW_KEY, "score"
        )
        narrowed_df = windows.join(thresholds_df, WINDOW_KEY, "left").withColumn(
            "low", F.coalesce("score", "low")
        )
        return select_top_k(
            initial_hits_df.drop("rank").unionByName(
                search(narrowed_df.drop("score"), at_home=False)
            )
        )


def _shards_to_visit(
    windows: pa.RecordBatch,
    top: Broadcast[Gnat],
    sphere: Sphere,
    firsts: np.ndarray,
    at_home: bool,
) -> list[pa.Array]:
    def route_batch(batch: pa.RecordBatch) -> pa.Array:
        annuli = Annuli(batch, sphere)
        visited = np.zeros((batch.num_rows, top.value.n_leaves), bool)
        for cell, rows in (annuli.at_home if at_home else annuli.elsewhere)(top.value):
            visited[rows, cell] = True
        rows, cells = np.nonzero(visited)
        counts = np.diff(firsts)[cells]
        return to_lists(
            rows.repeat(counts),
            concatenated_ranges(firsts[cells], counts).astype(np.int32),
            len(visited),
        )

    chunks = chunk_slices(
        windows.num_rows, VISITS_PER_STEP // max(firsts[-1], len(firsts))
    )
    return [pa.concat_arrays([route_batch(windows[chunk]) for chunk in chunks])]
