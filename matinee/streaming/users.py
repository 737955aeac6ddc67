"""User profiles and features, updated incrementally from rating and tag streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matinee.content.profiles import (
    apply_profile_deltas,
    unpack_profiles,
    with_preferences,
)
from matinee.features.users import METRICS, STAT_NAMES, join_rating_metrics
from matinee.operators.moments import deviation_of, mean_of
from matinee.runtime.scratch import temporary_table
from matinee.sources.stored import KeyedTable, StoredTable
from matinee.sources.views import movie_genres, valid_ratings, watch_events
from matinee.streaming.runner import (
    append_idempotent,
    run_available_now,
    run_streaming_moments,
)

USER_MOVIE_KEY = ["user_id", "movie_id"]


def genre_profiles(ratings: DataFrame, movies: DataFrame, folder: str) -> DataFrame:
    """Build genre profiles from the latest rating per user and movie, breaking timestamp ties by highest rating.

    Each micro-batch applies only its deltas, so a user's rating history is never re-aggregated.
    """
    spark = ratings.sparkSession
    current_ratings = KeyedTable(spark, f"{folder}/current_ratings", USER_MOVIE_KEY)
    profiles = KeyedTable(spark, f"{folder}/profiles", ["user_id"])

    def compute_profile_updates(changes: DataFrame) -> DataFrame:
        deltas = changes.selectExpr(
            *USER_MOVIE_KEY, "1L AS n_ratings", "rating AS sum_rating"
        )
        if current_ratings.exists():
            replaced = current_ratings.lookup(changes.select(*USER_MOVIE_KEY))
            deltas = deltas.unionByName(
                replaced.selectExpr(
                    *USER_MOVIE_KEY, "-1L AS n_ratings", "-rating AS sum_rating"
                )
            )
        existing = (
            profiles.lookup(changes.select("user_id").distinct())
            if profiles.exists()
            else None
        )
        return apply_profile_deltas(
            existing, deltas.join(movie_genres(movies), "movie_id").drop("movie_id")
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Write the current ratings last so that a retried batch detects the same changes.
        with temporary_table(
            current_ratings.newer_rows(batch, ["rated_at", "rating"])
        ) as changes:
            append_idempotent(
                profiles, batch_id, lambda: compute_profile_updates(changes)
            )
            append_idempotent(current_ratings, batch_id, lambda: changes)

    run_available_now(
        valid_ratings(ratings).select(*USER_MOVIE_KEY, "rating", "rated_at"),
        folder,
        apply_batch,
    )
    return with_preferences(unpack_profiles(profiles.read()))


def genre_counts(
    ratings: DataFrame, tag_events: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    """Count the distinct catalog movies that each user has rated or tagged, per genre."""
    spark = ratings.sparkSession
    watched = StoredTable(spark, f"{folder}/watched", sorted_by="user_id")
    counts = KeyedTable(spark, f"{folder}/counts", ["user_id", "genre"])

    def compute_count_updates(new_pairs: DataFrame) -> DataFrame:
        deltas = (
            new_pairs.join(movie_genres(movies), "movie_id")
            .groupBy("user_id", "genre")
            .count()
        )
        if not counts.exists():
            return deltas.withColumnRenamed("count", "n_movies")
        merged = deltas.join(
            counts.lookup(new_pairs.select("user_id").distinct()), counts.keys, "left"
        )
        return merged.selectExpr(
            *counts.keys, "count + coalesce(n_movies, 0) AS n_movies"
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.distinct()
        pairs = (
            pairs.join(watched.read_near(batch), USER_MOVIE_KEY, "left_anti")
            if watched.exists()
            else pairs
        )
        # Write the watched pairs last so that a retried batch detects the same new pairs.
        with temporary_table(pairs) as new_pairs:
            append_idempotent(
                counts, batch_id, lambda: compute_count_updates(new_pairs)
            )
            append_idempotent(watched, batch_id, lambda: new_pairs)

    run_available_now(watch_events(ratings, tag_events), folder, apply_batch)
    return counts.read()


def metadata_stats(ratings: DataFrame, metrics: DataFrame, folder: str) -> DataFrame:
    """Compute each user's rating count and the mean and standard deviation of their rated movies' ``metrics``."""
    pairs = valid_ratings(ratings).select(*USER_MOVIE_KEY)
    moments = run_streaming_moments(
        pairs, lambda batch: join_rating_metrics(batch, metrics), "user_id", folder
    )
    statistics = [
        statistic(metric) for metric in METRICS for statistic in (mean_of, deviation_of)
    ]
    return moments.select("user_id", "n_rows", *statistics).toDF(
        "user_id", "n_ratings", *STAT_NAMES
    )
