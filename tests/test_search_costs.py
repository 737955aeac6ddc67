"""Test that codes, topics and bitmaps reduce search cost without changing results. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.plans import text, text_sql
from matinee.runtime.arrays import (
    from_matrix,
    create_small_dataframe,
    to_matrix,
    l2_normalize_rows,
)
from matinee.search import bitmaps, clustering, dense
from matinee.search.cells import SearchConfig
from matinee.search.codes import Codebook, may_reach_threshold
from matinee.search.costs import SearchCosts
from matinee.search.selection import EXCLUDED_SCORE
from matinee.search.shards import Probes, Shards, SizedTable
from tests.comparison import run_sql
from tests.test_search import brute_force_top_k, collect_and_verify_hits


def make_unclustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    """Generate vectors with most variance in a few directions and no clusters, so no ring can be pruned."""
    rotation = np.linalg.qr(np.random.default_rng(9).normal(size=(64, 64)))[0]
    return (
        np.random.default_rng(seed).normal(size=(count, 64))
        * np.where(np.arange(64) < 14, 1, 0.1)
    ) @ rotation


def make_vectors_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": from_matrix(vectors)})
    )


def mask_diagonal(scores: np.ndarray) -> np.ndarray:
    np.fill_diagonal(scores, EXCLUDED_SCORE)
    return scores


@given(
    st.integers(0, 100),
    st.sampled_from([0, 1e-60, 1e-3, 1, 1e5]),
    st.sampled_from([1, 3, 300]),
)
def test_code_pruning_has_no_false_negatives(seed, scale, n_samples):
    codebook = Codebook.fit(make_unclustered_vectors(n_samples))
    queries = make_unclustered_vectors(20, seed) * np.arange(20)[:, None]
    item = (
        scale * np.random.default_rng(seed).normal(size=(1, 64))
        if seed % 2
        else scale * queries[7:8]
    )
    (heads, units), decoded = codebook.queries(queries), codebook.decode(
        *map(to_matrix, codebook.encode(item))
    )
    assert may_reach_threshold(heads, queries @ item[0], units, decoded).all()


def test_full_dot_product_fraction_decreases_with_4x_vectors(spark):
    fractions = []
    for count in (1100, 4400):
        vectors = make_unclustered_vectors(count)
        costs = SearchCosts(spark)
        scores = mask_diagonal(
            l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T
        )
        hits = dense.nearest_neighbors(make_vectors_df(spark, vectors), 5, costs=costs)
        assert collect_and_verify_hits(hits, scores) == brute_force_top_k(scores, 5)
        assert costs.totals["bounded"] > count**2 / 2
        fractions.append(costs.totals["products"] / count**2)
    assert fractions[1] < 0.7 * fractions[0] < 0.35


def test_code_pruning_skips_shards_without_candidates(
    spark, set_shard_bytes, monkeypatch
):
    set_shard_bytes(30_000)
    queries = make_unclustered_vectors(300, 1)
    items = make_unclustered_vectors(2000, 2)
    visits = []
    scores = queries @ items.T
    excluded_pairs = np.argwhere(scores >= np.sort(scores)[:, -1:])
    scores[tuple(excluded_pairs.T)] = EXCLUDED_SCORE
    for min_queries in (1, 10**9):
        monkeypatch.setattr(dense, "MIN_QUERIES_FOR_CODES", min_queries)
        costs = SearchCosts(spark)
        excluded_df = create_small_dataframe(
            spark, excluded_pairs.tolist(), "query bigint, item bigint"
        )
        hits = dense.top_k_by_dot_product(
            make_vectors_df(spark, queries),
            make_vectors_df(spark, items),
            2,
            excluded_df,
            costs=costs,
        )
        assert collect_and_verify_hits(hits, scores) == brute_force_top_k(scores, 2)
        visits.append(costs.totals["visits"] + costs.totals["screenings"])
    assert visits[0] < 0.7 * visits[1]


def test_cost_report_counts_neighbors_for_both_searches(spark, small_dir):
    report = text.search_cost_report(spark, small_dir).collect()
    for row, neighbors_sql in zip(
        report, (text_sql.OVERVIEW_NEIGHBORS, text_sql.EMBEDDING_NEIGHBORS), strict=True
    ):
        meta_ids = run_sql(small_dir, neighbors_sql)["meta_id"]
        assert (row.n_films, row.n_listed, row.n_screenings) == (
            len(meta_ids.unique()),
            len(meta_ids),
            0,
        )
    assert (
        report[1].n_visits == report[1].n_films
        and report[1].n_products >= report[1].n_listed
    )


def test_sampled_cost_report_searches_against_all_films(spark, small_dir):
    report = text.search_cost_report(spark, small_dir, id_divisor=20).collect()
    for row, neighbors_sql in zip(
        report, (text_sql.OVERVIEW_NEIGHBORS, text_sql.EMBEDDING_NEIGHBORS), strict=True
    ):
        meta_ids = [
            meta_id
            for meta_id in run_sql(small_dir, neighbors_sql)["meta_id"].to_pylist()
            if meta_id % 20 == 0
        ]
        assert (row.n_films, row.n_listed) == (len(set(meta_ids)), len(meta_ids))


def test_centroids_fit_within_shard_size(spark, set_shard_bytes, monkeypatch):
    monkeypatch.setattr(clustering, "CELLS_PER_FIT", 4)
    set_shard_bytes(4000)
    items = SizedTable.stored(
        make_vectors_df(spark, make_unclustered_vectors(900)).toDF("item_id", "vector"),
        "512",
    )
    assert len(clustering.fit_cells(items, SearchConfig(5))) <= 4


def test_full_shard_bitmap_uses_two_bits_per_item(spark):
    items_df = spark.range(200_000).selectExpr("7 * id - 500 AS item_id")
    sparse_pairs_df = create_small_dataframe(
        spark,
        [(2, -500), (2, -500), (2, -283), (2, 1)],
        "query_id bigint, item_id bigint",
    )

    def summarize_bitmaps(_, probes: pa.RecordBatch):
        rows, positions = bitmaps.set_bit_positions(probes["marked"])
        sums = [
            np.bincount(rows, weights, probes.num_rows).astype(np.int64)
            for weights in (None, positions)
        ]
        yield pa.record_batch(
            [probes["query_id"], probes["marked"].value_lengths(), *sums],
            names=list("abcd"),
        )

    probes = Probes(spark.range(1, 4).toDF("query_id"), "8")
    marked_df = sparse_pairs_df.union(items_df.selectExpr("1L", "item_id"))
    summary_df = Shards.by_hash(items_df, 1, len).search(
        probes, summarize_bitmaps, "a long, b int, c long, d long", marked_df
    )
    assert sorted(summary_df.collect()) == [
        (1, 200_000 // 32, 200_000, sum(range(200_000))),
        (2, 1, 2, 31),
        (3, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("limit", "sizes"), [(1, [1, 1, 1, 1]), (64, [2, 2]), (1000, [4])]
)
def test_dense_bitmaps_are_split_into_bounded_chunks(monkeypatch, limit, sizes):
    monkeypatch.setattr(bitmaps, "POSITIONS_PER_RUN", limit)
    batch = pa.record_batch({"marked": [[5 << 32 | 0xFFFFFFFF]] * 4})
    assert [
        chunk.num_rows for chunk in bitmaps.split_batch_by_bitmap_size(batch, "marked")
    ] == sizes
