"""Tests for batched search, used when replicated queries and excluded pairs do not all fit on disk at once."""

import numpy as np
import pytest

from matinee.runtime import tasks
from matinee.runtime.arrays import create_small_dataframe
from matinee.search import dense
from matinee.search.selection import EXCLUDED_SCORE
from tests.footprint import scratch_file_sizes, shuffle_bytes_since, shuffle_file_sizes
from tests.test_search import brute_force_top_k, collect_and_verify_hits
from tests.test_search_costs import make_vectors_df, make_unclustered_vectors


@pytest.mark.parametrize("n_shard_bytes", [60_000, 30_000])
def test_batched_queries_return_exact_top_k_and_clean_up_replicas(
    spark, set_shard_bytes, monkeypatch, n_shard_bytes
):
    set_shard_bytes(n_shard_bytes)
    monkeypatch.setattr(tasks, "MIN_TURN_BYTES", 1)
    monkeypatch.setattr(dense, "MAX_TURNS", 2, raising=False)
    queries = make_unclustered_vectors(1000, 1)
    items = make_unclustered_vectors(100, 2)
    scores = queries @ items.T
    excluded_pairs = np.argwhere(scores >= np.sort(scores)[:, -2:-1])
    scores[tuple(excluded_pairs.T)] = EXCLUDED_SCORE
    excluded_df = create_small_dataframe(
        spark, excluded_pairs.tolist(), "query int, item bigint"
    )
    shuffle_before = shuffle_file_sizes(spark)
    scratch_before = scratch_file_sizes(spark)
    hits_df = dense.top_k_by_dot_product(
        make_vectors_df(spark, queries), make_vectors_df(spark, items), 2, excluded_df
    )
    assert collect_and_verify_hits(hits_df, scores) == brute_force_top_k(scores, 2)
    new_scratch_bytes = sum(
        size
        for file, size in scratch_file_sizes(spark).items()
        if file not in scratch_before
    )
    assert (
        new_scratch_bytes + shuffle_bytes_since(spark, shuffle_before)
        < queries.nbytes / 2
    )
