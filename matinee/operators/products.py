"""Dot products of vectors looked up by ID pairs.

With two joins, the second shuffle carries a copy of the left vector for every pair. When pairs far outnumber vectors,
both tables are instead hash-partitioned into groups, and each pair is routed to the grid cell holding its two groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import dot
from matinee.runtime.arrays import (
    find_sorted,
    from_matrix,
    to_ordered_matrix,
    to_matrix,
    with_computed_columns,
)
from matinee.runtime.blocks import Batches, probe_blocks
from matinee.runtime.tasks import shard_bytes, task_count

ROW_OVERHEAD_BYTES = 16

# Maps each row of a matrix to the embedding used in its place in the dot product.
Embedding = Callable[[np.ndarray], np.ndarray]


def with_dot_products(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    output_cols: tuple[str, str, str],
    embed_fns: Sequence[Embedding] = (),
) -> DataFrame:
    """Add three columns: whether the left vector exists, whether the right one does, and their dot product if both do.

    ``left`` and ``right`` are materialized tables with a unique integer ID, named as in ``pairs``, and a vector. All
    vectors must have the same dimension. The grid is used only if it shuffles less data than the joins would.

    If ``embed_fns`` gives an embedding function for each table, the dot product is computed on the embeddings, and the
    input vectors, which must be doubles, are added before the three columns. Embeddings are computed after the shuffle,
    and only they need to have the same dimension.
    """
    spark, tables = pairs.sparkSession, (left, right)
    join_keys, vector_cols = zip(*[table.columns for table in tables])
    row_bytes = (
        list(map(_estimate_row_bytes, tables))
        if embed_fns
        else 2 * [_estimate_row_bytes(left)]
    )
    n_pairs = pairs.count()
    if n_pairs * row_bytes[0] > shard_bytes(spark):
        table_bytes = [
            table.count() * n_bytes for table, n_bytes in zip(tables, row_bytes)
        ]
        n_groups = [
            max(1, math.ceil(2 * size / shard_bytes(spark))) for size in table_bytes
        ]
        # Split the larger table further to keep all cores busy; this replicates only the smaller table.
        larger_side = int(table_bytes[1] > table_bytes[0])
        n_groups[larger_side] = max(
            n_groups[larger_side],
            math.ceil(task_count(spark) / n_groups[1 - larger_side]),
        )
        if table_bytes[0] * n_groups[1] + table_bytes[1] * n_groups[
            0
        ] < n_pairs * row_bytes[0] + sum(table_bytes):
            return _grid_dot_products(pairs, tables, n_groups, output_cols, embed_fns)
    joined = pairs.join(left, join_keys[0], "left").join(right, join_keys[1], "left")
    if not embed_fns:
        return joined.select(
            *pairs.columns, *map(F.isnotnull, vector_cols), dot(*vector_cols)
        ).toDF(*pairs.columns, *output_cols)

    def compute_batch_products(batch: pa.RecordBatch) -> list:
        groups = [
            _VectorGroup.among(batch[key], batch[vector_col])
            for key, vector_col in zip(join_keys, vector_cols)
        ]
        return _compute_dot_products(
            groups, [batch[key] for key in join_keys], embed_fns
        )

    added_schema = _added_schema(tables, output_cols, embed_fns)
    return with_computed_columns(
        joined.select(*pairs.columns, *vector_cols),
        compute_batch_products,
        added_schema,
        drop=vector_cols,
    )


def _estimate_row_bytes(table: DataFrame) -> int:
    size_row = table.select(F.size(table.columns[1])).first()
    return ROW_OVERHEAD_BYTES + (4 if table.dtypes[1][1] == "array<float>" else 8) * (
        size_row[0] if size_row else 0
    )


class _VectorGroup(NamedTuple):
    """One table's vectors in a single grid cell, sorted by ID."""

    ids: np.ndarray
    vectors: np.ndarray | None

    @classmethod
    def of(cls, cell_rows: pa.Table, side: int) -> _VectorGroup:
        ids = cell_rows["id"].to_numpy()[cell_rows["side"].to_numpy() == side]
        sort_indices = np.argsort(ids)
        # A batch nearly always comes from a single table, in which case it is used without copying.
        masked_chunks = (
            (batch["vector"], batch["side"].to_numpy() == side)
            for batch in cell_rows.to_batches()
        )
        side_chunks = [
            chunk if mask.all() else chunk.filter(mask) for chunk, mask in masked_chunks
        ]
        return cls(
            ids[sort_indices],
            (
                to_ordered_matrix(pa.chunked_array(side_chunks), sort_indices)
                if len(ids)
                else None
            ),
        )

    @classmethod
    def among(cls, ids: pa.Array, vectors: pa.Array) -> _VectorGroup:
        """Build a group from joined ID and vector columns, dropping null vectors and deduplicating by ID."""
        valid_indices = np.flatnonzero(vectors.is_valid())
        unique_ids, first_indices = np.unique(
            ids.take(valid_indices).to_numpy(), return_index=True
        )
        return cls(
            unique_ids,
            (
                to_matrix(vectors.take(valid_indices[first_indices]))
                if len(valid_indices)
                else None
            ),
        )

    def places(self, ids: pa.Array) -> np.ndarray:
        """Return the row index of each ID, or -1 if the ID is null or not found."""
        found, positions = find_sorted(self.ids, ids.fill_null(0).to_numpy())
        row_indices = np.full(len(ids), -1)
        row_indices[found] = positions
        return np.where(ids.is_valid(), row_indices, -1)


def _added_schema(
    tables: Sequence[DataFrame], output_cols: tuple, embed_fns: Sequence[Embedding]
) -> str:
    columns = [
        *[table.dtypes[1] for table in tables if embed_fns],
        *zip(output_cols, ("boolean", "boolean", "double")),
    ]
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def _compute_dot_products(
    groups: list[_VectorGroup], ids: list[pa.Array], embed_fns: Sequence[Embedding]
) -> list:
    """Compute the columns described by ``_added_schema`` for the pairs in ``ids``."""
    row_indices = np.array(
        [group.places(side_ids) for group, side_ids in zip(groups, ids)]
    )
    products = np.zeros(row_indices.shape[1])
    is_matched = (row_indices >= 0).all(axis=0)

    def gather_operands(side: int) -> np.ndarray:
        if not embed_fns:
            return groups[side].vectors.take(row_indices[side, is_matched], 0)
        unique_indices, inverse_indices = np.unique(
            row_indices[side, is_matched], return_inverse=True
        )
        return embed_fns[side](groups[side].vectors.take(unique_indices, 0)).take(
            inverse_indices, 0
        )

    def build_vector_column(group: _VectorGroup, indices: np.ndarray) -> pa.Array:
        matrix = np.empty((0, 0)) if group.vectors is None else group.vectors
        return from_matrix(matrix).take(pa.array(indices, mask=indices < 0))

    if is_matched.any():
        products[is_matched] = np.einsum(
            "ij,ij->i",
            *[gather_operands(side).astype(np.float64) for side in range(len(groups))],
        )
    return [
        *(map(build_vector_column, groups, row_indices) if embed_fns else ()),
        *(row_indices >= 0),
        pa.array(products, mask=~is_matched),
    ]


def _grid_dot_products(
    pairs: DataFrame,
    tables: Sequence[DataFrame],
    n_groups: list[int],
    output_cols: tuple,
    embed_fns: Sequence[Embedding],
) -> DataFrame:
    join_keys, (n_rows, n_columns) = [table.columns[0] for table in tables], n_groups
    row_expr, column_expr = (
        f"int(pmod(xxhash64(bigint({key})), {count}))"
        for key, count in zip(join_keys, n_groups)
    )
    n_cells = n_rows * n_columns
    passthrough_cols = [table.columns[1] for table in tables if embed_fns]
    cell_exprs = [
        f"sequence({row_expr} * {n_columns}, ({row_expr} + 1) * {n_columns} - 1)",
        f"sequence({column_expr}, {n_cells - 1}, {n_columns})",
    ]
    # Seed each cell with a sentinel row (side -1) so that cells with no vectors still emit their pairs.
    sentinel_exprs = [
        "-1 AS side",
        "id",
        f"array()::{tables[0].dtypes[1][1]} AS vector",
        "int(id) AS block",
    ]
    build_df = pairs.sparkSession.range(n_cells, numPartitions=1).selectExpr(
        *sentinel_exprs
    )
    for side, (table, cell_expr) in enumerate(zip(tables, cell_exprs)):
        build_df = build_df.union(
            table.selectExpr(str(side), *table.columns, f"explode({cell_expr})")
        )

    def build_vector_groups(cell_rows: pa.Table) -> list[_VectorGroup]:
        return [_VectorGroup.of(cell_rows, side) for side in range(len(join_keys))]

    def compute_batch_products(
        groups: list[_VectorGroup], batch: pa.RecordBatch
    ) -> Batches:
        added_arrays = _compute_dot_products(
            groups, [batch[key] for key in join_keys], embed_fns
        )
        yield pa.record_batch(
            [*batch.columns, *added_arrays],
            names=[*batch.schema.names, *passthrough_cols, *output_cols],
        )

    probe_df = pairs.selectExpr(
        "*", f"{row_expr} * {n_columns} + {column_expr} AS block"
    )
    schema = ", ".join(
        [
            *[f"`{name}` {dtype}" for name, dtype in pairs.dtypes],
            _added_schema(tables, output_cols, embed_fns),
        ]
    )
    return probe_blocks(
        build_df, probe_df, n_cells, build_vector_groups, compute_batch_products, schema
    )
