"""Tests for batch scoring when pairs far outnumber users and movies."""

import pytest

from matinee.runtime.tasks import SHARD_BYTES_SETTING
from matinee.towers.serving import TowerEmbeddings
from tests.footprint import shuffle_bytes_since, shuffle_file_sizes


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_embeddings_df(session, tower: str, count: int, *extra_exprs: str):
    embedding_expr = f"transform(sequence(1, 32), n -> float(hash('{tower}', id, n) / 2e9)) AS {tower}_embedding"
    return session.range(count).selectExpr(
        f"id AS {tower}_id", *extra_exprs, embedding_expr
    )


def measure_join_and_grid_shuffle(session, embeddings: TowerEmbeddings) -> list[int]:
    """Return shuffle bytes for join and grid scoring, asserting equal rows even for null, unknown and duplicate IDs."""
    id_exprs = [
        "int(nullif(id % 4100, 7)) AS user_id",
        "nullif(pmod(xxhash64(id), 110), 3) AS movie_id",
    ]
    pairs_df = session.range(30_000).selectExpr(
        "id", *id_exprs, "timestamp_ntz'2020-01-02' AS at"
    )
    results = []
    shuffle_bytes = []
    for limit in (10**9, 400_000):
        session.conf.set(SHARD_BYTES_SETTING, limit)
        shuffle_before = shuffle_file_sizes(session)
        scored_df = embeddings.score(pairs_df)
        results.append(scored_df.toArrow().sort_by("id").to_pydict())
        shuffle_bytes.append(shuffle_bytes_since(session, shuffle_before))
    assert results[1].pop("score") == pytest.approx(results[0].pop("score"), abs=1e-12)
    assert list(results[1].items()) == list(results[0].items())
    return shuffle_bytes


def test_grid_scoring_matches_join_scoring_with_less_shuffle(session):
    embeddings = TowerEmbeddings(
        make_embeddings_df(session, "user", 4000),
        make_embeddings_df(session, "movie", 100),
    )
    join_bytes, grid_bytes = measure_join_and_grid_shuffle(session, embeddings)
    assert grid_bytes < join_bytes / 2


def test_grid_scoring_keeps_pairs_in_cells_without_embeddings(session):
    measure_join_and_grid_shuffle(
        session,
        TowerEmbeddings(
            make_embeddings_df(session, "user", 1),
            make_embeddings_df(session, "movie", 0),
        ),
    )


def test_grid_scoring_passes_through_input_vectors_with_less_shuffle(session):
    users_df = make_embeddings_df(
        session, "user", 4000, "array(double(id % 3)) AS user_vector"
    )
    movies_df = make_embeddings_df(
        session, "movie", 100, "array(double(id)) AS movie_vector"
    )
    join_bytes, grid_bytes = measure_join_and_grid_shuffle(
        session, TowerEmbeddings(users_df, movies_df)
    )
    assert grid_bytes < 0.7 * join_bytes
