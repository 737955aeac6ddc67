"""Top-k selection within a task, using the same ordering as ``functions.numbers.rank_key``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.functions.numbers import RANK_DECIMALS

HIT_SCHEMA = "query_id bigint, item_id bigint, score double, rank int"
# Number of scores per tile, chosen so that a tile fits in the CPU cache.
TILE_CELLS = 1 << 17
TIE_MARGIN = 2 * 10.0**-RANK_DECIMALS
# Sentinel score for a pair that must not be returned.
EXCLUDED_SCORE = -np.inf
# Threshold that accepts every pair except excluded ones.
LOWEST_SCORE = -1e300


class Hits(NamedTuple):
    """Scored query-item pairs. ``rows`` index into a query batch, and ``columns`` into a shard sorted by id."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: list[Hits]) -> Hits:
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*[np.concatenate(arrays) for arrays in zip(empty, *parts)])

    def take(self, positions: np.ndarray) -> Hits:
        return Hits(*[array[positions] for array in self])

    def best(self, k: int) -> Hits:
        """Return the top ``k`` hits for each row, in rank order."""
        # Sorting on a composite integer key of row, score and column is several times faster than on three keys.
        unique_scores, score_ranks = np.unique(
            -rank_keys(self.scores), return_inverse=True
        )
        sort_keys = (self.rows * len(unique_scores) + score_ranks) * (
            self.columns.max(initial=0) + 1
        ) + self.columns
        sorted_hits = self.take(np.argsort(sort_keys))
        return sorted_hits.take(sorted_hits.ranks() <= k)

    def ranks(self) -> np.ndarray:
        """Return the 1-based rank of each hit within its row. The hits must already be sorted."""
        counts = np.bincount(self.rows)
        return (
            np.arange(1, len(self.rows) + 1) - (np.cumsum(counts) - counts)[self.rows]
        ).astype(np.int32)

    def to_batch(self, query_ids: np.ndarray, item_ids: np.ndarray) -> pa.RecordBatch:
        columns = [
            query_ids[self.rows],
            item_ids[self.columns],
            self.scores,
            self.ranks(),
        ]
        return pa.record_batch(columns, names=["query_id", "item_id", "score", "rank"])


def rank_keys(scores: np.ndarray | float) -> np.ndarray:
    return np.floor(scores * 10.0**RANK_DECIMALS + 0.5)


def tie_threshold(scores: np.ndarray | float) -> np.ndarray:
    """Return a threshold just below each score, allowing for ties and for rounding error if it is recomputed."""
    return scores - TIE_MARGIN * np.maximum(1, np.abs(scores))


def get_probe_thresholds(probes: pa.RecordBatch) -> np.ndarray:
    """Return the minimum score a hit needs for each probe, based on the ``floor`` from an earlier search, if any."""
    if "floor" not in probes.schema.names:
        return np.full(probes.num_rows, LOWEST_SCORE)
    return tie_threshold(probes["floor"].fill_null(LOWEST_SCORE).to_numpy())


def select_top_k_candidates(
    scores: np.ndarray,
    k: int,
    threshold: np.ndarray | float = LOWEST_SCORE,
    margin: float = 0,
) -> Hits:
    """Return a small superset of each row's top ``k`` scores at or above ``threshold``.

    The result includes ties and all entries within ``margin`` of the ``k``-th highest score.
    """
    n_rows, n_columns = scores.shape
    candidate_scores = scores
    if n_columns >= 16 * k:
        # The k-th largest of the maxima of 8k disjoint column groups is a cheap, tight lower bound on the k-th score.
        candidate_scores = (
            scores[:, : n_columns - n_columns % (8 * k)]
            .reshape(n_rows, -1, 8 * k)
            .max(axis=1)
        )
    if n_columns > k:
        threshold = np.maximum(
            threshold,
            tie_threshold(
                np.partition(candidate_scores, -k, axis=1)[:, -k, None] - margin
            ),
        )
    return select_by_threshold(scores, threshold)


def select_by_threshold(scores: np.ndarray, threshold: np.ndarray | float) -> Hits:
    """Return the entries of a score tile at or above ``threshold``."""
    flat_indices = np.flatnonzero(scores >= threshold)
    return Hits(*np.divmod(flat_indices, scores.shape[1]), scores.ravel()[flat_indices])


class TopKTracker:
    """Tracks each query's running top ``k`` hits and the minimum score (``floor``) that a new hit must reach."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.floor, self.k = thresholds, k
        self._parts: list[Hits] = []
        self._unsettled = 0

    def add(self, hits: Hits) -> None:
        self._parts.append(hits)
        self._unsettled += len(hits.rows)
        if self._unsettled > self.k * len(self.floor):
            self.settle()

    def settle(self) -> Hits:
        """Prune the buffered hits to each query's top ``k``, raise the thresholds, and return the sorted hits."""
        top_hits = Hits.joined(self._parts).best(self.k)
        kth_hits = top_hits.take(top_hits.ranks() == self.k)
        self.floor[kth_hits.rows] = np.maximum(
            self.floor[kth_hits.rows], tie_threshold(kth_hits.scores)
        )
        self._parts, self._unsettled = [top_hits], 0
        return top_hits
