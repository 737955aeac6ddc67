"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds are a sum over lookup tables: one per feature and one per selected feature pair. The tables are
learned by cyclic boosting: each in turn receives a small update from a shallow tree fitted on its own features.
Ties in gain go to the lowest split point, and ties in interaction strength go to the first pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

SINGLE_BINS, PAIR_BINS = 64, 16
SINGLE_CYCLES, PAIR_CYCLES = 60, 20
TREE_DEPTH = 2
LEARNING_RATE = 0.05
# L2 regularization added to each leaf's Hessian sum, which shrinks leaves with few rows towards zero.
SHRINKAGE = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features. A value's bin is the number of ``edges`` below it."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> Term:
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def sums(self, cells: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
        """Sum the gradients and Hessians of the rows in each cell."""
        return np.stack(
            [
                np.bincount(cells, weights, self.table.size).reshape(self.table.shape)
                for weights in derivatives
            ]
        )


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, n_pairs: int) -> AdditiveModel:
        """Fit to labels in [0, 1], selecting the pairs whose first tree best explains the main-effect residuals."""
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        if not len(labels):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)
        main_edges, pair_edges = (
            [_compute_bin_edges(column, n_bins) for column in rows.T]
            for n_bins in (SINGLE_BINS, PAIR_BINS)
        )
        main_effects = [
            Term.flat((feature,), main_edges) for feature in range(rows.shape[1])
        ]
        _boost(main_effects, rows, labels, log_odds, SINGLE_CYCLES)

        derivatives = _derivatives(labels, log_odds)
        pairs = [
            Term.flat(pair, pair_edges)
            for pair in combinations(range(rows.shape[1]), 2)
        ]
        pairs = sorted(
            pairs,
            key=lambda term: -_interaction_strength(
                term.sums(term.cells(rows), derivatives)
            ),
        )[:n_pairs]
        _boost(pairs, rows, labels, log_odds, PAIR_CYCLES)
        return cls(intercept, (*main_effects, *pairs))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint between two adjacent observed values."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
    )
    lower_idx = np.unique(np.minimum(lower_idx, len(distinct) - 2))
    return (distinct[lower_idx] + distinct[lower_idx + 1])[lower_idx >= 0] / 2


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    all_cells = [term.cells(rows) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, all_cells):
            fit_tree = (
                _fit_single_feature_tree
                if len(term.features) == 1
                else _fit_interaction_tree
            )
            step = LEARNING_RATE * fit_tree(
                term.sums(cells, _derivatives(labels, log_odds))
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _fit_single_feature_tree(sums: np.ndarray, depth: int = TREE_DEPTH) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    left = sums.cumsum(axis=1)[:, :-1]
    if not depth or not left.size:
        return _newton_step(total).repeat(sums.shape[1])
    split_idx = (_gain(left) + _gain(total - left)).argmax() + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.split(sums, [split_idx], axis=1)
        ]
    )


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree with one split on each of two features and return the leaf value for each cell.

    The splits are chosen jointly because each may have no gain on its own.
    """
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    split_row, split_col = np.unravel_index(
        _gain(quadrants).sum(axis=0).argmax(), sums.shape[1:]
    )
    rows, columns = np.indices(sums.shape[1:])
    return _newton_step(quadrants[:, :, split_row, split_col])[
        2 * (rows > split_row) + (columns > split_col)
    ]


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + SHRINKAGE)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _interaction_strength(sums: np.ndarray) -> float:
    return float((sums[0] * _fit_interaction_tree(sums)).sum())


def _derivatives(labels: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    predicted = _sigmoid(log_odds)
    return np.stack([labels - predicted, predicted * (1 - predicted)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
