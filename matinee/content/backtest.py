"""Backtest recommendations built from historical ratings against the movies users later liked."""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.content.catalog import METHODS
from matinee.content.profiles import build_user_profiles
from matinee.content.recommend import Recommender
from matinee.operators.joins import skew_join
from matinee.operators.ordering import OrderedGroups
from matinee.operators.ranking import top_k_per_key
from matinee.runtime.scratch import materialize

PAIR_KEY = ["user_id", "movie_id"]
MIN_RELEVANT_RATING = 4
RANKS_PER_ROW = 4096


def backtest(
    ratings: DataFrame, movies: DataFrame, split_at: str, k: int = 10
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG per ``method`` for users with both a history and a target.

    The history consists of ratings of catalog movies before ``split_at``. A target is a movie that the user liked
    later and had not rated before the split. Users without recommendations count as having zero hits.
    """
    catalog_ratings = ratings.join(movies.select("movie_id"), "movie_id", "left_semi")
    history = materialize(
        catalog_ratings.filter(F.col("rated_at") < split_at).select(*PAIR_KEY, "rating")
    )
    seen = materialize(history.select(*PAIR_KEY).distinct())
    relevant = catalog_ratings.filter(
        (F.col("rated_at") >= split_at) & (F.col("rating") >= MIN_RELEVANT_RATING)
    )
    targets = materialize(
        relevant.select(*PAIR_KEY).distinct().join(seen, PAIR_KEY, "left_anti")
    )
    users = targets.groupBy("user_id").agg(F.expr("count(*) AS n_targets"))
    users = materialize(
        users.join(seen.groupBy("user_id").agg(F.expr("count(*) AS n_seen")), "user_id")
    )

    profiles = materialize(
        build_user_profiles(history, movies).join(users, "user_id", "left_semi")
    )
    recommender = Recommender.of(movies, k)
    recommendations = {
        method: recommender.lists(profiles, seen, method) for method in METHODS
    }
    recommendations["popular"] = _recommend_popular_unseen(
        users, history, seen, movies, k
    )
    metrics = [
        _compute_ranking_metrics(
            ranked.join(targets, PAIR_KEY, "left_semi"), users, k
        ).select(F.lit(method).alias("method"), "*")
        for method, ranked in recommendations.items()
    ]
    return reduce(DataFrame.unionByName, metrics)


def _recommend_popular_unseen(
    users: DataFrame, history: DataFrame, seen: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Recommend the ``k`` most popular unseen movies to each user.

    A user who has seen ``n`` movies needs only the top ``n + k`` candidates, so the cost is linear.
    """
    counts = (
        movies.select("movie_id")
        .join(history.groupBy("movie_id").count(), "movie_id", "left")
        .fillna(0)
    )
    popularity_ranks = (
        OrderedGroups.of(counts, [], [F.desc("count"), "movie_id"])
        .preceding(place=("sum", "1"))
        .rows
    )
    # Split the candidate ranks into chunks to spread highly active users across tasks.
    rank_chunks = users.selectExpr(
        "*", f"explode(sequence(0L, n_seen + {k - 1}, {RANKS_PER_ROW})) AS first"
    )
    candidate_ranks = rank_chunks.repartition("user_id", "first").selectExpr(
        "user_id",
        f"explode(sequence(first, least(first + {RANKS_PER_ROW}, n_seen + {k}) - 1)) AS place",
    )
    # Hint a sort-merge join: the planner estimates the exploded ranks at the size of the users table, and would
    # otherwise broadcast a row for every user-movie pair in the history.
    candidates = skew_join(candidate_ranks.hint("merge"), popularity_ranks, "place")
    return top_k_per_key(
        candidates.join(seen, PAIR_KEY, "left_anti"), ["user_id"], ["place"], k
    )


def _compute_ranking_metrics(hits: DataFrame, users: DataFrame, k: int) -> DataFrame:
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    hit_stats = hits.groupBy("user_id").agg(
        F.expr("count(*) AS n_hits"), F.expr("sum(1 / log2(rank + 1)) AS gain")
    )
    user_stats = users.join(hit_stats, "user_id", "left").fillna(0)
    return user_stats.withColumn(
        "best_gain", F.get(ideal_dcg, F.expr(f"int(least(n_targets, {k})) - 1"))
    ).selectExpr(
        "count(*) AS n_users",
        "avg(int(n_hits > 0)) AS hit_rate",
        f"avg(n_hits / {k}) AS precision_at_{k}",
        f"avg(n_hits / n_targets) AS recall_at_{k}",
        f"avg(gain / best_gain) AS ndcg_at_{k}",
    )
