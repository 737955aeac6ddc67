import pytest

from matinee.content import backtest
from matinee.runtime.arrays import create_small_dataframe
from matinee.runtime.scratch import materialize

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture
def movies(spark):
    genres = [
        "Space|Crime",
        "Space|Chase",
        "Space|Drama",
        "Space|Crime",
        "Chase|Space",
        "Drama",
        "Chase|Ghost",
        "Song",
    ]
    return create_small_dataframe(
        spark, enumerate(genres, 1), "movie_id bigint, genres string"
    )


def get_user_recommendations(recommendations_df, user_id: int = 1) -> list[tuple]:
    rows = recommendations_df.filter(f"user_id = {user_id}").orderBy("rank").collect()
    return [(row.movie_id, round(row.score, 6)) for row in rows]


def test_popular_unseen_recommendations_avoid_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    movies_df = materialize(session.range(30_000).toDF("movie_id"))
    seen_df = materialize(
        session.range(20_000).selectExpr("1L AS user_id", "id AS movie_id")
    )
    users_df = materialize(
        create_small_dataframe(session, [(1, 20_000)], "user_id bigint, n_seen bigint")
    )
    recommendations_df = backtest._recommend_popular_unseen(
        users_df, seen_df, seen_df, movies_df, 3
    )
    assert (
        "BroadcastExchange"
        not in recommendations_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [row.movie_id for row in recommendations_df.orderBy("rank").collect()] == [
        20_000,
        20_001,
        20_002,
    ]
