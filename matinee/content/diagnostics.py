"""Catalog coverage and score granularity diagnostics for genre profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.content.catalog import UserTile, score_items, seen_per_set, set_shards
from matinee.content.profiles import aggregate_genre_totals, build_user_profiles
from matinee.functions.numbers import binomial
from matinee.operators.ranking import top_k_per_key
from matinee.runtime.scratch import materialize
from matinee.search.selection import EXCLUDED_SCORE, rank_keys
from matinee.sources.views import movie_genre_lists, movie_genres


def compute_genre_coverage(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count each user's rated and unrated genres, unseen movies, and unseen movies sharing a genre with the profile."""
    schema = "user_id bigint, n_rated bigint, n_matching bigint"
    shard_counts = score_items(
        set_shards(movies),
        build_user_profiles(ratings, movies),
        None,
        _count_matching,
        schema,
    )
    matching = shard_counts.groupBy("user_id").agg(
        F.expr("max(n_rated) AS n_rated"), F.expr("sum(n_matching) AS n_matching")
    )
    seen = (
        ratings.select("user_id", "movie_id")
        .distinct()
        .join(movie_genre_lists(movies), "movie_id", "left")
    )
    # The profile is built from seen movies, so every seen movie with a genre matches it.
    users = seen.groupBy("user_id").agg(
        F.expr("count(genres) AS n_seen"),
        F.expr("count_if(array_size(genres) > 0) AS n_seen_matching"),
    )
    counts = users.join(matching, "user_id", "left").fillna(0)
    return counts.select(
        "user_id",
        F.expr("int(n_rated) AS n_genres_rated"),
        (_count_genres(movies).scalar() - F.expr("int(n_rated)")).alias(
            "n_genres_unrated"
        ),
        (movies.selectExpr("count(*)").scalar() - F.col("n_seen")).alias("n_unseen"),
        F.expr("n_matching - n_seen_matching AS n_scorable"),
    ).withColumn("coverage", F.expr("try_divide(n_scorable, n_unseen)"))


def compute_score_concentration(
    ratings: DataFrame, movies: DataFrame, top: int = 10
) -> DataFrame:
    """Count each user's scored unseen movies and their distinct mean scores.

    ``top_share`` is the fraction of those movies that have one of the ``top`` most frequent scores.
    """
    shards = set_shards(movies)
    profiles = build_user_profiles(ratings, movies)
    seen = seen_per_set(ratings, movies)
    if shards.count == 1:
        schema = "user_id bigint, n_scored bigint, n_distinct bigint, n_top bigint"
        summary = score_items(
            shards, profiles, seen, lambda tile: _summarize_scores(tile, top), schema
        )
    else:
        # The same score can occur in multiple shards, so merge the counts before ranking.
        shard_counts = score_items(
            shards,
            profiles,
            seen,
            _count_scores,
            "user_id bigint, score double, n bigint",
        )
        counts = materialize(
            shard_counts.groupBy("user_id", "score").agg(F.expr("sum(n) AS n"))
        )
        most_frequent = top_k_per_key(counts, ["user_id"], [F.desc("n")], top).groupBy(
            "user_id"
        )
        summary = counts.groupBy("user_id").agg(
            F.expr("sum(n) AS n_scored"), F.expr("count(*) AS n_distinct")
        )
        summary = summary.join(most_frequent.agg(F.expr("sum(n) AS n_top")), "user_id")
    return summary.selectExpr(
        "user_id", "n_scored", "n_distinct", "n_top / n_scored AS top_share"
    )


def compute_score_capacity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compare the number of unseen movies with the number of possible scores, per user and movie genre count."""
    genre_lists = movie_genre_lists(movies)
    catalog_counts = genre_lists.groupBy(F.size("genres").alias("n_genres")).agg(
        F.expr("count(*) AS n_listed")
    )
    seen = (
        ratings.select("user_id", "movie_id")
        .distinct()
        .join(genre_lists, "movie_id", "left")
    )
    seen_counts = seen.groupBy(
        "user_id", F.expr("coalesce(array_size(genres), -1) AS n_genres")
    ).count()
    users = seen_counts.groupBy("user_id").agg(
        F.expr("map_from_entries(collect_list(struct(n_genres, count))) AS seen")
    )
    rated_genres = (
        aggregate_genre_totals(ratings, movies)
        .groupBy("user_id")
        .agg(F.expr("int(count(*)) AS n_rated"))
    )
    unseen_counts = (
        users.join(rated_genres, "user_id", "left")
        .withColumn(
            "sizes",
            catalog_counts.selectExpr(
                "collect_list(struct(n_genres, n_listed))"
            ).scalar(),
        )
        .selectExpr(
            "user_id", "seen", "coalesce(n_rated, 0) AS n_rated", "inline(sizes)"
        )
        .withColumn("n_movies", F.expr("n_listed - coalesce(seen[n_genres], 0)"))
        .filter("n_movies > 0")
    )
    return unseen_counts.select(
        "user_id",
        "n_genres",
        "n_movies",
        binomial("n_rated", "n_genres").alias("possible_scores"),
    ).withColumn("movies_per_score", F.expr("try_divide(n_movies, possible_scores)"))


def compute_genre_correlations(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute per-user Pearson correlations between rating count, sum and mean across all genres.

    Unrated genres count as 0. These rows are never materialized: the co-moments of the rated genres are adjusted
    using the fraction of unrated genres.
    """
    measures = aggregate_genre_totals(ratings, movies).selectExpr(
        "user_id",
        "double(n_ratings) AS count",
        "sum_rating AS sum",
        "sum_rating / n_ratings AS mean",
    )
    names = ["count", "sum", "mean"]
    moments = measures.groupBy("user_id").agg(
        F.expr("count(*) AS n_rated"),
        *[F.expr(f"avg({a}) AS avg_{a}") for a in names],
        *[
            F.expr(f"covar_pop({a}, {b}) AS {a}_{b}")
            for i, a in enumerate(names)
            for b in names[i:]
        ],
    )
    moments = moments.withColumn(
        "unrated_share", 1 - F.col("n_rated") / _count_genres(movies).scalar()
    )

    def comoment_sql(a: str, b: str) -> str:
        return f"({a}_{b} + unrated_share * avg_{a} * avg_{b})"

    def correlation_sql(a: str, b: str) -> str:
        return f"try_divide({comoment_sql(a, b)}, sqrt({comoment_sql(a, a)} * {comoment_sql(b, b)}))"

    return moments.selectExpr(
        "user_id",
        f"{correlation_sql('count', 'sum')} AS corr_count_sum",
        f"{correlation_sql('count', 'mean')} AS corr_count_mean",
        f"{correlation_sql('sum', 'mean')} AS corr_weight_mean",
    )


def _count_genres(movies: DataFrame) -> DataFrame:
    return movie_genres(movies).selectExpr("int(count(DISTINCT genre))")


def _count_matching(tile: UserTile) -> pa.RecordBatch:
    n_matching = (tile.n_known() > 0) @ tile.catalog.sizes
    return pa.record_batch(
        {"user_id": tile.user_ids, "n_rated": tile.n_rated, "n_matching": n_matching}
    )


def _score_frequencies(tile: UserTile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the user row index (ascending), rank key and unseen movie count for each distinct score per user."""
    keys = rank_keys(tile.scores("mean"))
    n_unseen = tile.n_unseen()
    is_excluded = keys == EXCLUDED_SCORE
    n_bits = int(tile.catalog.sizes.max()).bit_length()
    np.putmask(keys, is_excluded, 0)
    n_unseen *= ~is_excluded
    if max(keys.max(), -keys.min()) >= 2.0 ** (63 - n_bits):
        raise ValueError("mean ratings lie too far beyond the rating scale")
    # Bit-pack score and count into one integer: an in-place sort is several times faster than argsort and indexing.
    packed = keys.astype(np.int64)
    packed <<= n_bits
    packed |= n_unseen
    packed.sort(axis=1)
    np.bitwise_and(packed, (1 << n_bits) - 1, out=n_unseen)
    packed >>= n_bits
    is_run_end = np.ones(packed.shape, bool)
    is_run_end[:, :-1] = packed[:, 1:] != packed[:, :-1]
    run_ends = np.flatnonzero(is_run_end)
    frequencies = np.diff(n_unseen.cumsum()[run_ends], prepend=0)
    run_ends = run_ends[frequencies > 0]
    return (
        run_ends // packed.shape[1],
        packed.take(run_ends),
        frequencies[frequencies > 0],
    )


def _count_scores(tile: UserTile) -> pa.RecordBatch:
    user_indices, keys, frequencies = _score_frequencies(tile)
    return pa.record_batch(
        {
            "user_id": tile.user_ids[user_indices],
            "score": keys.astype(np.float64),
            "n": frequencies,
        }
    )


def _summarize_scores(tile: UserTile, top: int) -> pa.RecordBatch:
    user_indices, _, frequencies = _score_frequencies(tile)
    bounds = np.searchsorted(user_indices, np.arange(len(tile.user_ids) + 1))
    offsets = user_indices * (frequencies.max(initial=0) + 1)
    # Cumulative counts, ordered by user and then by descending score frequency.
    totals = np.r_[0, np.cumsum(offsets - np.sort(offsets - frequencies))]
    summary = {
        "user_id": tile.user_ids,
        "n_scored": np.diff(totals[bounds]),
        "n_distinct": np.diff(bounds),
        "n_top": totals[np.minimum(bounds[:-1] + top, bounds[1:])]
        - totals[bounds[:-1]],
    }
    return pa.record_batch(summary).filter(summary["n_scored"] > 0)
