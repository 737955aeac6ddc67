"""Test a search task's memory overhead beyond its input shard."""

import numpy as np
import pyarrow as pa

from matinee.runtime.arrays import from_matrix
from matinee.search.cells import CellIndex, Cells, SearchConfig
from tests.footprint import measure_peak_bytes


def make_batched_table(**columns) -> pa.Table:
    return pa.Table.from_batches(pa.table(columns).to_batches(1000))


def test_indexing_a_shard_copies_vectors_at_most_once():
    rng = np.random.default_rng(0)
    ids = rng.permutation(40_000)
    vectors = rng.normal(size=(40_000, 128)).astype(np.float32)
    cells = Cells(vectors[:20].astype(float))
    assignments = dict(zip(["cell", "ring", "along", "across"], cells.place(vectors)))
    shard = make_batched_table(item_id=ids, vector=from_matrix(vectors), **assignments)
    index = CellIndex(shard, cells, SearchConfig(3))
    assert np.array_equal(index.vectors[ids], vectors) and np.array_equal(
        index.cell_of[ids], assignments["cell"]
    )
    assert (
        measure_peak_bytes(lambda: CellIndex(shard, cells, SearchConfig(3)))
        < 1.5 * shard.nbytes
    )


def test_ring_bounds_are_checked_in_small_query_batches():
    rng = np.random.default_rng(1)
    cells = Cells(rng.normal(size=(800, 8)))
    queries = rng.normal(size=(10_000, 8))
    rings = pa.table(
        {
            "cell": range(800),
            **dict.fromkeys(["along_min", "along_max", "across_max"], np.ones(800)),
        }
    )
    assert measure_peak_bytes(
        lambda: cells.reaches(queries, np.ones(len(queries)), rings)
    ) < 3 * len(rings) * len(queries)


def documents(count: int) -> pa.Table:
    rng = np.random.default_rng(2)
    terms = from_matrix(
        rng.integers(100, size=(count, 50)) + 100 * np.arange(50) + 10**7
    )
    columns = {
        "terms": terms.cast(pa.list_(pa.string())),
        "weights": from_matrix(rng.random((count, 50))),
    }
    return make_batched_table(
        item_id=rng.permutation(count), **columns, shard=np.zeros(count, np.int32)
    )


def test_vectors_are_not_copied_while_source_table_is_referenced():
    vectors = np.random.default_rng(3).normal(size=(10_500, 384))
    cells = Cells(vectors[:5])
    assignments = dict(zip(["cell", "ring", "along", "across"], cells.place(vectors)))
    shard = make_batched_table(
        item_id=-np.arange(len(vectors)), vector=from_matrix(vectors), **assignments
    )
    assert (
        measure_peak_bytes(lambda: CellIndex(shard, cells, SearchConfig(3)))
        < 0.1 * shard.nbytes
    )
    assert np.array_equal(
        CellIndex(shard, cells, SearchConfig(3)).vectors[np.arange(len(vectors))],
        vectors[::-1],
    )
