"""Explained variance of the principal components of standardized features."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.operators.scaling import CONSTANT_STD_TOLERANCE
from matinee.runtime.arrays import to_matrix
from matinee.runtime.blocks import tree_aggregate
from matinee.runtime.tasks import task_count


class ScatterStatistics(NamedTuple):
    """Row count, mean and centred cross-products, with a numerically stable merge (Chan et al., 1979)."""

    n_rows: int
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Iterator[ScatterStatistics]:
        matrix = to_matrix(batch[0])
        # Shift by the first row so that constant features have exactly zero variance.
        centred = matrix - matrix[0]
        offset = centred.mean(axis=0)
        centred -= offset
        yield cls(len(matrix), matrix[0] + offset, centred.T @ centred)

    def merge(self, other: ScatterStatistics) -> ScatterStatistics:
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n_rows * other.n_rows / n_rows)
        return ScatterStatistics(
            n_rows,
            self.mean + delta * (other.n_rows / n_rows),
            self.products + other.products + between_scatter,
        )


def explained_variance_ratios(vectors: DataFrame, n_components: int) -> list[float]:
    """Return the explained variance ratios of the top principal components of a single-column DataFrame of vectors.

    Executors reduce the rows to one features-by-features scatter matrix in a single pass. Constant features contribute
    no variance, and the result is empty if no feature varies.
    """
    scatter = tree_aggregate(
        vectors,
        2 * task_count(vectors.sparkSession),
        ScatterStatistics.of,
        ScatterStatistics.merge,
    )
    if scatter is None:
        return []
    scale = np.sqrt(np.diag(scatter.products))
    has_variance = (
        scale > np.abs(scatter.mean) * np.sqrt(scatter.n_rows) * CONSTANT_STD_TOLERANCE
    )
    if not has_variance.any():
        return []
    inverse_scale = np.where(has_variance, 1 / np.where(has_variance, scale, 1), 0)
    eigenvalues = np.linalg.eigvalsh(
        scatter.products * np.outer(inverse_scale, inverse_scale)
    )[::-1].clip(min=0)
    return (
        eigenvalues[: min(n_components, scatter.n_rows)] / eigenvalues.sum()
    ).tolist()
