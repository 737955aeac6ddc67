"""Test the compute cost of a search and how the work is distributed across tasks."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from matinee.runtime.arrays import from_matrix
from matinee.runtime.tasks import shard_bytes
from matinee.search import shards
from matinee.search.cells import CellIndex, Cells, SearchConfig, _ShardScanner
from matinee.search.selection import rank_keys


def assert_exact_in_one_task(queries: np.ndarray, items: np.ndarray, k: int) -> None:
    cells = Cells.fit(items[:500], 20, SearchConfig(k))
    assignments = dict(zip(["cell", "ring", "along", "across"], cells.place(items)))
    index = CellIndex(
        pa.table(
            {"item_id": range(len(items)), "vector": from_matrix(items), **assignments}
        ),
        cells,
        SearchConfig(k),
    )
    probes = pa.record_batch(
        {"query_id": range(len(queries)), "vector": from_matrix(queries)}
    )
    (hits,) = index.search(probes, 1, k + 1, SimpleNamespace(add=dict))
    expected = np.argsort(-rank_keys(queries @ items.T), axis=1, kind="stable")[:, :k]
    assert hits["item_id"].to_pylist() == expected.ravel().tolist()


def test_few_dot_products_use_double_precision(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    original_all_pairs = _ShardScanner._all_pairs

    def spy_all_pairs(scanner, rows, vectors, excluded):
        pair_counts.append(len(rows) * len(vectors))
        return original_all_pairs(scanner, rows, vectors, excluded)

    monkeypatch.setattr(_ShardScanner, "_all_pairs", spy_all_pairs)
    assert_exact_in_one_task(
        rng.normal(size=(50, 32)), rng.normal(size=(30_000, 32)), 1
    )
    assert sum(pair_counts) < 0.3 * 50 * 30_000


@pytest.mark.parametrize("scale", [1e-60, 1, 1e60])
def test_ranking_is_exact_for_scores_tied_in_single_precision(scale):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(30, 16))
    items = 1000 + 1e-5 * rng.normal(size=(3000, 16))
    assert_exact_in_one_task(queries * np.arange(30)[:, None] / scale, items * scale, 3)


@pytest.mark.parametrize("n_shards", [1, 2])
def test_queries_per_task_are_bounded_even_for_small_queries(
    spark, monkeypatch, n_shards
):
    for name in ("QUERIES_PER_TASK", "QUERIES_PER_TILE"):
        monkeypatch.setattr(shards, name, 1000, raising=False)

    def count_task_queries(_, probes: pa.RecordBatch):
        yield pa.record_batch(
            {"task": [TaskContext.get().taskAttemptId()], "n": [probes.num_rows]}
        )

    item_shards = shards.Shards.by_hash(
        spark.range(100).toDF("item_id"), n_shards * shard_bytes(spark), len
    )
    visits_df = item_shards.search(
        shards.SizedTable.stored(spark.range(16_000), "8").as_probes(),
        count_task_queries,
        "task long, n long",
    )
    query_counts = [n for _, n in visits_df.groupBy("task").sum("n").collect()]
    assert sum(query_counts) == 16_000 * n_shards and max(query_counts) < 1200
