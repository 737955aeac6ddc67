import math
from collections import Counter

import pytest

from matinee.operators import ordering
from matinee.plans import sampling as jobs
from tests.comparison import run_sql

VALID_RATINGS_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 0.5 AND 5"


def to_tuples(table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_proportional_sample(
    rows: list[tuple], sample: list[tuple], fraction: float
) -> None:
    """Assert that each large group by movie, rating value or month is sampled at roughly the given fraction."""
    for key_fn in (
        lambda row: row[1],
        lambda row: row[2],
        lambda row: (row[3].year, row[3].month),
    ):
        counts = Counter(map(key_fn, sample))
        for group, size in Counter(map(key_fn, rows)).items():
            assert size < 200 or abs(counts[group] - fraction * size) <= 2 * math.sqrt(
                size
            )


def test_samples_half_of_ratings_uniformly(spark, medium_dir):
    rows = to_tuples(
        run_sql(medium_dir, "SELECT user_id, movie_id, rating, rated_at FROM ratings")
    )
    sample = to_tuples(jobs.ratings_sample_fraction(spark, medium_dir).toArrow())
    assert len(sample) == round(len(rows) / 2)
    assert Counter(sample) <= Counter(rows)
    assert_proportional_sample(rows, sample, 0.5)


def test_folds_are_balanced_and_cover_all_rows(spark, medium_dir):
    rows = to_tuples(run_sql(medium_dir, VALID_RATINGS_SQL))
    assignments = to_tuples(jobs.kfold_assign(spark, medium_dir).toArrow())
    assert Counter(row[:4] for row in assignments) == Counter(rows)
    for fold in (1, 2, 3):
        fold_rows = [row for row in assignments if row[4] == fold]
        assert len(fold_rows) == len(rows) // 3 + (fold <= len(rows) % 3)
        assert_proportional_sample(rows, fold_rows, 1 / 3)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_ordered_and_shuffled_splits_cover_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = to_tuples(
        run_sql(
            data_dir,
            f"{VALID_RATINGS_SQL} ORDER BY user_id, movie_id, rated_at, rating",
        )
    )
    split_rows = to_tuples(jobs.train_validation_split(spark, data_dir).toArrow())
    shuffled_validation = [row for row in split_rows if row[5] == "validation"]
    assert Counter(row[:4] for row in split_rows) == Counter(rows)
    assert Counter(row[:4] for row in split_rows if row[4] == "validation") == Counter(
        rows[: len(rows) // 5]
    )
    assert len(shuffled_validation) == len(rows) // 5
    assert_proportional_sample(rows, shuffled_validation, 0.2)


def test_samples_half_of_movies_per_user_regardless_of_group_splitting(
    spark, odd_dir, monkeypatch
):
    pairs = {row[:2] for row in to_tuples(run_sql(odd_dir, VALID_RATINGS_SQL))}
    movie_counts = Counter(user for user, _ in pairs)
    sample = sorted(jobs.ratings_sample_per_user(spark, odd_dir).collect())
    assert Counter(row.user_id for row in sample) == {
        user: math.ceil(count / 2) for user, count in movie_counts.items()
    }
    assert all(
        row[:2] in pairs and row.n_movies == movie_counts[row.user_id] for row in sample
    )
    monkeypatch.setattr(ordering, "MAX_UNSPLIT_GROUP", 5)
    assert sorted(jobs.ratings_sample_per_user(spark, odd_dir).collect()) == sample


def test_overview_sample_contains_latest_rows(spark, odd_dir):
    latest_sql = "SELECT DISTINCT ON (meta_id) meta_id, title, overview FROM movie_meta ORDER BY fetched_at DESC"
    latest_rows = {
        row for row in to_tuples(run_sql(odd_dir, latest_sql)) if row[2] is not None
    }
    sample = jobs.overview_sample(spark, odd_dir, size=50).collect()
    assert len(sample) == len(set(sample) & latest_rows) == 50
    assert sorted(jobs.overview_sample(spark, odd_dir).collect()) == sorted(latest_rows)
