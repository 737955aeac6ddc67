"""Build user genre profiles and use them to score user-movie pairs.

There are two scoring methods. The *mean* method averages the user's mean ratings for the movie's genres, ignoring
unrated genres. The *weighted* method sums the genre weights, so it favours genres the user watches often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.changes import COPIES, signed
from matinee.operators.joins import skew_join
from matinee.sources.views import movie_genre_lists, movie_genres


def aggregate_genre_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``sum_rating`` per user and genre. A rating counts fully toward each of its genres."""
    by_genre = ratings.join(movie_genres(movies), "movie_id").groupBy(
        "user_id", "genre"
    )
    return by_genre.agg(
        F.expr("count(*) AS n_ratings"), F.expr("sum(rating) AS sum_rating")
    )


def with_preferences(totals: DataFrame) -> DataFrame:
    """Add each genre's ``weight`` (its rating sum divided by the user's largest sum) and ``mean_rating``."""
    max_sum = F.max("sum_rating").over(Window.partitionBy("user_id"))
    return totals.withColumns(
        {
            "weight": F.col("sum_rating") / max_sum,
            "mean_rating": F.expr("sum_rating / n_ratings"),
        }
    )


def pack_profiles(totals: DataFrame) -> DataFrame:
    """Collect the totals of each rated genre into a ``profile`` array, with one row per user."""
    # Repartition first: there is only one row per user and genre, so map-side aggregation would not reduce the shuffle.
    by_user = totals.repartition("user_id").groupBy("user_id")
    return by_user.agg(
        F.expr("collect_list(struct(genre, n_ratings, sum_rating)) AS profile")
    )


def unpack_profiles(profiles: DataFrame) -> DataFrame:
    """Explode profiles into one row per user and genre. The inverse of ``pack_profiles``."""
    return profiles.selectExpr("user_id", "inline(profile)")


def build_user_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a packed profile for every user who has rated a movie with a genre."""
    return pack_profiles(aggregate_genre_totals(ratings, movies))


def compute_genre_deltas(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute deltas to ``aggregate_genre_totals`` from signed ratings or signed (``movie_id``, ``genre``) rows."""
    joined = signed(ratings).join(
        signed(genres).withColumnRenamed(COPIES, "genre_copies"), "movie_id"
    )
    multiplicity = F.col(COPIES) * F.col("genre_copies")
    by_genre = joined.groupBy("user_id", "genre")
    return by_genre.agg(
        F.sum(multiplicity).alias("n_ratings"),
        F.sum(multiplicity * F.col("rating")).alias("sum_rating"),
    )


def apply_profile_deltas(profiles: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add genre deltas to packed profiles, dropping genres with no remaining ratings."""
    if profiles is not None:
        deltas = deltas.unionByName(unpack_profiles(profiles))
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("n_ratings", "sum_rating")
    ]
    return pack_profiles(
        deltas.groupBy("user_id", "genre").agg(*sum_exprs).filter("n_ratings > 0")
    )


def score_pairs(pairs: DataFrame, profiles: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``n_known``, ``mean_score`` and ``weighted_score`` to user-movie pairs, dropping non-catalog movies."""
    joined = skew_join(
        pairs.join(movie_genre_lists(movies), "movie_id"), profiles, "user_id", "left"
    )
    with_known_genres = joined.withColumn(
        "known", F.expr("filter(profile, entry -> array_contains(genres, entry.genre))")
    )
    sum_of_means = "aggregate(known, 0D, (total, entry) -> total + entry.sum_rating / entry.n_ratings)"
    sum_of_sums = "aggregate(known, 0D, (total, entry) -> total + entry.sum_rating)"
    return with_known_genres.selectExpr(
        *pairs.columns,
        "coalesce(array_size(known), 0) AS n_known",
        f"try_divide({sum_of_means}, array_size(known)) AS mean_score",
        f"coalesce({sum_of_sums} / array_max(profile.sum_rating), 0D) AS weighted_score",
    )


def compute_rating_mass(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating sum per user and genre, divided by ``n_rated``, the user's total number of catalog ratings."""
    # Append a null genre to each list so the same aggregation also counts every rating exactly once.
    genre_ratings = ratings.join(movie_genre_lists(movies), "movie_id").selectExpr(
        "user_id", "rating", "explode(array_append(genres, NULL)) AS genre"
    )
    totals = genre_ratings.groupBy("user_id", "genre").agg(
        F.expr("count(*) AS n"), F.expr("sum(rating) AS total")
    )
    with_user_counts = totals.withColumn(
        "n_rated", F.max("n").over(Window.partitionBy("user_id"))
    )
    return with_user_counts.filter("genre IS NOT NULL").selectExpr(
        "user_id", "genre", "n_rated", "total / n_rated AS rating_mass"
    )
