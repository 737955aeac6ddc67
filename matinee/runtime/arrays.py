"""Array conversions between Spark, Arrow and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.runtime.session import ship_package


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``batch_fn`` to each non-empty Arrow batch of ``df``. It may yield any number of output batches."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from batch_fn(batch)

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], list],
    added_schema: str,
    drop: tuple = (),
) -> DataFrame:
    """Append the columns returned by ``batch_fn``, declared in ``added_schema``, and omit the ``drop`` columns."""
    retained_fields = [field for field in df.schema if field.name not in drop]
    schema = StructType([*retained_fields, *StructType.fromDDL(added_schema)])
    retained_cols = [field.name for field in retained_fields]
    output_cols = schema.names

    def append_columns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [*batch.select(retained_cols).columns, *batch_fn(batch)], names=output_cols
        )

    return map_batches(df, append_columns, schema)


def load_once_per_task(
    load_fn: Callable[[], Any], batch_fn: Callable[[Any, pa.RecordBatch], list]
) -> Callable:
    """Wrap ``batch_fn`` for ``with_computed_columns``, lazily calling ``load_fn`` once per task on the executor."""
    cache = []

    def process_batch(batch: pa.RecordBatch) -> list:
        if not cache:
            cache.append(load_fn())
        return batch_fn(cache[0], batch)

    return process_batch


def flatten(list_column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and values. Null lists are treated as empty."""
    if isinstance(list_column, pa.ChunkedArray):
        list_column = list_column.combine_chunks()
    lengths = list_column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(list_column)), lengths), list_column.flatten()


def to_lists(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group ``values`` into a list column, inverting ``flatten``. ``rows`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_ordered_matrix(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Return ``to_matrix(vectors)[order]`` for a permutation, filling it chunk by chunk to avoid an extra copy."""
    chunks = [to_matrix(chunk) for chunk in vectors.chunks if len(chunk)]
    target_rows = np.argsort(order)
    matrix = np.empty((len(order), chunks[0].shape[1]), chunks[0].dtype)
    for chunk, chunk_rows in zip(
        chunks, np.split(target_rows, np.cumsum(list(map(len, chunks))))
    ):
        matrix[chunk_rows] = chunk
    return matrix


class OrderedRows:
    """Row lookup into ``to_matrix(vectors)[order]`` that uses little more memory than the column itself.

    Chunks are concatenated on first access, after their source table is released, and each is freed once copied.
    """

    def __init__(self, vectors: pa.ChunkedArray, order: np.ndarray):
        self._parts = [to_matrix(chunk) for chunk in vectors.chunks if len(chunk)]
        self._order = order

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        return self._matrix.take(self._order[rows], axis=0)

    @cached_property
    def _matrix(self) -> np.ndarray:
        matrix = unfilled = np.empty(
            (len(self._order), self._parts[0].shape[1]), self._parts[0].dtype
        )
        while self._parts:
            unfilled, tail = np.split(unfilled, [-len(self._parts[-1])])
            tail[:] = self._parts.pop()
            release_freed_memory()
        return matrix


def release_freed_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in ``sorted_values``, and the positions of the matches."""
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    found = (
        sorted_values[positions] == keys
        if len(sorted_values)
        else np.zeros(len(keys), bool)
    )
    return found, positions[found]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def group_positions(labels: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Return the sorted positions of each label in ``range(n_groups)``."""
    order = np.argsort(labels.astype(np.min_scalar_type(n_groups)), kind="stable")
    return np.split(order, np.searchsorted(labels[order], np.arange(1, n_groups)))


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of up to ``chunk_size`` elements (at least one)."""
    chunk_size = max(1, chunk_size)
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )
