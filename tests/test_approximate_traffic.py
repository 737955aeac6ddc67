"""Test how many candidates the shards return during approximate search."""

import numpy as np

from matinee.runtime.arrays import l2_normalize_rows
from matinee.search import dense
from matinee.search.shards import Shards
from tests.test_search_costs import (
    make_vectors_df,
    make_unclustered_vectors,
    mask_diagonal,
)


def test_secondary_shards_return_only_hits_that_improve_primary_top_k(
    spark, set_shard_bytes, monkeypatch
):
    set_shard_bytes(80_000)
    vectors = make_unclustered_vectors(900)
    hit_counts = []
    original_search = Shards.search

    def search_and_count(*args):
        hits = original_search(*args)
        hit_counts.append(hits.count())
        return hits

    monkeypatch.setattr(Shards, "search", search_and_count)
    hits = dense.nearest_neighbors(
        make_vectors_df(spark, vectors), 5, recall=0.96
    ).toArrow()
    scores = mask_diagonal(l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T)
    query_ids = hits["query_id"].to_numpy()
    item_ids = hits["item_id"].to_numpy()
    assert len(set(zip(query_ids, item_ids))) == len(hits) == 5 * len(vectors)
    np.testing.assert_allclose(hits["score"], scores[query_ids, item_ids], atol=1e-12)
    assert np.mean(scores[query_ids, item_ids] >= np.sort(scores)[query_ids, -5]) >= 0.9
    assert sum(hit_counts) < 4 * len(hits)
