"""Compare hard negative mining with brute force and test GNAT pruning. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import jobs, jobs_sql
from matinee.llm.gnat import Gnat, angular_distances
from matinee.llm.negatives import MiningRules, mine_hard_negatives
from matinee.runtime.arrays import create_small_dataframe, l2_normalize_rows
from tests.comparison import assert_same_rows, run_sql

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_triples(
    rows: list[tuple], anchor_stride: int, rules: MiningRules
) -> list[tuple]:
    valid_rows = [
        (vec_id, label, [math.floor(rules.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    by_id = {
        vec_id: (label, vector)
        for vec_id, label, vector in sorted(valid_rows, reverse=True)
    }
    triples = []
    for anchor, (label, vector) in by_id.items():
        if anchor % anchor_stride:
            continue
        scores = {
            vec_id: math.sumprod(vector[: len(other)], other[: len(vector)])
            for vec_id, (_, other) in by_id.items()
        }
        ranked = sorted(
            set(by_id) - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [vec_id for vec_id in ranked if by_id[vec_id][0] == label][
            : rules.n_positives
        ]:
            low, high = (
                rules.low_percent * scores[positive],
                rules.high_percent * scores[positive],
            )
            candidates = [
                vec_id
                for vec_id in ranked
                if by_id[vec_id][0] != label and low <= 100 * scores[vec_id] <= high
            ]
            ranked_negatives = enumerate(candidates[: rules.n_negatives], 1)
            triples += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in ranked_negatives
            ]
    return sorted(triples)


def assert_matches_reference(
    spark, rows: list[tuple], anchor_stride: int, rules: MiningRules = MiningRules()
) -> list[tuple]:
    conflicting_columns = [
        f"'mine' AS {name}"
        for name in ("vector", "item_id", "rank", "score", "cell", "is_anchor", "row")
    ]
    df = (
        create_small_dataframe(spark, rows, SCHEMA)
        .selectExpr("*", *conflicting_columns)
        .repartition(3)
    )
    expected = reference_triples(rows, anchor_stride, rules)
    assert (
        sorted(
            mine_hard_negatives(
                df, F.col("vec_id") % anchor_stride == 0, rules
            ).collect()
        )
        == expected
    )
    return expected


def make_clustered_vectors(
    n_points: int, width: int, spread: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(40, width))
    return centroids[rng.integers(40, size=n_points)] + spread * rng.normal(
        size=(n_points, width)
    )


def test_job_matches_reference_sql(spark, medium_dir):
    triples = jobs.hard_negatives(spark, medium_dir).toArrow()
    assert_same_rows(triples, run_sql(medium_dir, jobs_sql.HARD_NEGATIVE_TRIPLES_SQL))
    assert triples.num_rows


@pytest.mark.parametrize(
    "max_bytes", [None, 20_000], ids=["a shard per cell", "dealt cells"]
)
def test_handles_clustered_vectors_with_varying_norms_and_duplicates(
    spark, set_shard_bytes, max_bytes
):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(6000, 6, 0.3) * rng.uniform(0.2, 2, (6000, 1))
    vectors[::3] = vectors[0]
    if max_bytes:
        set_shard_bytes(max_bytes)
    assert assert_matches_reference(
        spark,
        list(zip(range(6000), vectors.tolist(), rng.integers(60, size=6000).tolist())),
        50,
    )


def test_ties_resolve_to_smaller_id_and_score_bounds_are_inclusive(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (900, 4)).astype(float)
    labels = rng.integers(3, size=900)
    rules = MiningRules(
        n_positives=3, n_negatives=400, low_percent=25, high_percent=50, scale=1
    )
    triples = assert_matches_reference(
        spark, list(zip(range(-450, 450), vectors.tolist(), labels.tolist())), 40, rules
    )
    assert {0.25, 0.5} <= {
        negative_score / positive_score
        for *_, positive_score, negative_score in triples
        if positive_score
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (vec_id, vector, vec_id % 3)
        for vec_id, vector in enumerate(make_clustered_vectors(40, 3, 1).tolist())
    ]
    rows += [
        (50, None, 1),
        (51, [1.0, None, 1.0], 1),
        (52, [math.nan] * 3, 0),
        (53, [-math.inf, 0.0, 0.0], 2),
    ]
    rows += [
        (54, [1.0] * 3, None),
        (None, [1.0] * 3, 1),
        (55, [], 0),
        (56, [0.0] * 3, 1),
        (57, [2.0], 2),
    ]
    rows += [
        rows[4],
        rows[4],
        (5, [9.0, 9.0, 9.0], 0),
        (2**63 - 1, [1.0, 2.0, 3.0, 4.0], 7),
        (-(2**63), [-1.0], 7),
    ]
    triples = assert_matches_reference(spark, rows, 1)
    assert {0} == {score for anchor, *_, score in triples if anchor in (55, 56)}


def test_scores_stay_exact_beyond_double_precision(spark):
    vectors = np.floor(make_clustered_vectors(300, 4, 1) * 2.0**27) + 1
    assert assert_matches_reference(
        spark,
        [
            (vec_id, vector, vec_id % 4)
            for vec_id, vector in enumerate(vectors.tolist())
        ],
        30,
        MiningRules(scale=1),
    )
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(
            create_small_dataframe(spark, [(0, [1e30], 0)], SCHEMA), F.lit(True)
        )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0], 0)], [(1, [1.0], 0), (3, [1.0], 0)], [(0, [], 0), (1, [], 0)]],
)
def test_returns_empty_result_when_no_triples_exist(spark, rows):
    assert assert_matches_reference(spark, rows, 2) == []


@pytest.mark.parametrize(("inner", "outer"), [(0, 0.2), (0.9, 1.0), (2.6, np.pi)])
def test_range_pruning_skips_most_leaves_without_missing_matches(inner, outer):
    points = l2_normalize_rows(make_clustered_vectors(20_000, 8, 0.05))
    tree = Gnat.fit(points[:4000], 20)
    leaves = tree.leaf_of(points)
    batches = (slice(0, 9000), slice(9000, None))
    tree = tree.with_ranges(
        list(
            map(
                np.maximum,
                *(tree.measure(points[batch], leaves[batch]) for batch in batches),
            )
        )
    )
    queries = points[:50]
    visited = np.zeros((50, tree.n_leaves), bool)
    for leaf, rows in tree.visits(queries, np.full(50, inner), np.full(50, outer)):
        visited[rows, leaf] = True
    distances = angular_distances(queries @ points.T)
    assert visited[:, leaves][(distances >= inner) & (distances <= outer)].all()
    assert visited[:, leaves].mean() < 0.2
