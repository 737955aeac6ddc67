"""Tests comparing search results to brute force, with both broadcast and sharded candidates."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from matinee.plans import text
from matinee.runtime.arrays import create_small_dataframe, l2_normalize_rows
from matinee.runtime.tasks import DEFAULT_SHARD_BYTES
from matinee.search import clustering, dense
from matinee.search.cells import SearchConfig
from matinee.search.selection import EXCLUDED_SCORE, select_top_k_candidates
from matinee.search.shards import Shards, SizedTable

VECTOR_SCHEMA = "id bigint, vector array<double>"
SHARD_SIZES = pytest.mark.parametrize(
    "n_bytes", [DEFAULT_SHARD_BYTES, 40_000], ids=["broadcast", "sharded"]
)


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Generate clustered vectors with some outliers, skewed so that one cluster holds about a third of them."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(20, 12))
    labels = np.where(np.arange(count) % 3, rng.integers(0, 20, count), 0)
    noise = rng.normal(size=(count, 12)) * rng.choice(
        [0.1, 0.3, 2], (count, 1), p=[0.4, 0.55, 0.05]
    )
    return centroids[labels] + noise


def brute_force_top_k(scores: np.ndarray, k: int) -> list[tuple]:
    top_k_indices = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k]
    return [
        (query, rank, item)
        for query, items in enumerate(top_k_indices.tolist())
        for rank, item in enumerate(items, 1)
        if scores[query, item] > EXCLUDED_SCORE
    ]


def collect_and_verify_hits(hits_df, scores: np.ndarray) -> list[tuple]:
    rows = sorted(hits_df.select("query_id", "rank", "item_id", "score").collect())
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.item_id] for row in rows]
    )
    return [row[:3] for row in rows]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@given(
    arrays(
        float,
        (3, 70),
        elements=st.sampled_from([EXCLUDED_SCORE, -1.0, 0.0, 0.3, 0.1 + 0.2, 0.7]),
    ),
    st.integers(1, 80),
)
def test_selection_breaks_ties_by_position(scores, k):
    top_k = select_top_k_candidates(scores, k).best(k)
    assert list(zip(top_k.rows, top_k.ranks(), top_k.columns)) == brute_force_top_k(
        scores, k
    )


@SHARD_SIZES
@pytest.mark.parametrize("wanted", [1.0, 0.95])
def test_cosine_neighbors(spark, set_shard_bytes, n_bytes, wanted):
    set_shard_bytes(n_bytes)
    vectors = make_clustered_vectors(1500, 1)
    scores = l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T
    np.fill_diagonal(scores, EXCLUDED_SCORE)
    hits_df = dense.nearest_neighbors(
        create_small_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
        7,
        wanted,
    )
    actual = collect_and_verify_hits(hits_df, scores)
    expected = brute_force_top_k(scores, 7)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == expected if wanted == 1 else 0.92 < recall(actual, expected) < 1


@SHARD_SIZES
@pytest.mark.parametrize("wanted", [1.0, 0.95])
def test_top_k_by_dot_product_skips_excluded_pairs(
    spark, set_shard_bytes, n_bytes, wanted
):
    set_shard_bytes(n_bytes)
    queries = make_clustered_vectors(200, 2)
    items = make_clustered_vectors(1200, 3) * np.random.default_rng(4).uniform(
        0.2, 2, (1200, 1)
    )
    queries[3], items[5] = 0, 0
    scores = queries @ items.T
    excluded_mask = np.random.default_rng(5).random(scores.shape) < 0.01
    excluded_mask[0], excluded_mask[1, 3:], excluded_mask[2] = (
        True,
        True,
        scores[2] > np.quantile(scores[2], 0.1),
    )
    scores[excluded_mask] = EXCLUDED_SCORE
    excluded_df = create_small_dataframe(
        spark,
        [*np.argwhere(excluded_mask).tolist() * 2, (4, -1), (-1, 4)],
        "query bigint, item bigint",
    )
    vector_dfs = [
        create_small_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        for vectors in (queries, items)
    ]
    actual = collect_and_verify_hits(
        dense.top_k_by_dot_product(*vector_dfs, 5, excluded_df, wanted), scores
    )
    expected = brute_force_top_k(scores, 5)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == expected if wanted == 1 else recall(actual, expected) > 0.92


@pytest.fixture
def corpus(spark):
    """Return sparse vectors, most containing the most frequent term, and the scores of all pairs that share a term."""
    rng = np.random.default_rng(6)
    term_mask = rng.random((300, 150)) < 0.9 / np.arange(1, 151) ** 0.8
    vectors = l2_normalize_rows(term_mask * rng.uniform(0.2, 1, term_mask.shape))
    scores = np.where(
        (term_mask @ term_mask.T) & ~np.eye(300, dtype=bool),
        vectors @ vectors.T,
        EXCLUDED_SCORE,
    )
    rows = [
        (i, [f"t{term}" for term in np.flatnonzero(row)], row[row > 0].tolist())
        for i, row in enumerate(vectors)
    ]
    return (
        create_small_dataframe(
            spark, rows, "id bigint, terms array<string>, weights array<double>"
        ),
        scores,
    )


def test_hierarchical_clustering_matches_flat_clustering_quality(spark, monkeypatch):
    vectors = make_clustered_vectors(3600, 8)
    items = SizedTable.of(
        create_small_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA).toDF(
            "item_id", "vector"
        ),
        "1",
    )
    flat_cells = clustering.fit_cells(items, SearchConfig(5))
    monkeypatch.setattr(clustering, "CELLS_PER_FIT", 8)
    monkeypatch.setattr(clustering, "CELLS_PER_REGION", 4)
    hierarchical_cells = clustering.fit_cells(items, SearchConfig(5))
    losses = [
        np.square(vectors - cells.centres[cells.home(vectors)]).sum()
        for cells in (flat_cells, hierarchical_cells)
    ]
    assert (
        losses[1] < 1.1 * losses[0]
        and np.bincount(hierarchical_cells.home(vectors)).max() < 5 * 60
    )


@pytest.mark.parametrize(
    ("approximate", "exact"),
    [
        (text.approx_tfidf_neighbors, text.tfidf_similar_films),
        (text.approx_embedding_neighbors, text.embedding_similar_films),
    ],
)
@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_film_neighbors_reach_90_percent_recall(
    spark, request, tables, approximate, exact
):
    data_dir = request.getfixturevalue(tables)
    actual, expected = (
        job(spark, data_dir).toArrow().to_pandas() for job in (approximate, exact)
    )
    cutoff_scores = actual.meta_id.map(expected.groupby("meta_id").score.min())
    assert (actual.score >= cutoff_scores - 1e-9).sum() >= 0.9 * len(expected)
    matched = actual.merge(expected, on=["meta_id", "neighbor_id"])
    assert np.allclose(matched.score_x, matched.score_y, rtol=0, atol=1e-9)
    ordered = actual.sort_values(
        ["meta_id", "score", "neighbor_id"], ascending=[True, False, True]
    )
    assert (ordered["rank"] == ordered.groupby("meta_id").cumcount() + 1).all()
    assert (actual.meta_id != actual.neighbor_id).all() and not actual.duplicated(
        ["meta_id", "neighbor_id"]
    ).any()
