"""User features from what each user has rated and tagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.features.movies import language_feature_names
from matinee.features.table import FeatureTable
from matinee.functions.numbers import finite_or_null
from matinee.functions.ratings import is_valid_rating
from matinee.operators.frequencies import OTHER, get_frequent_values
from matinee.operators.moments import ROWS_PER_TASK, repartition_by_key
from matinee.operators.wide import aggregate_by_slot, slot_index
from matinee.runtime.scratch import materialize
from matinee.sources.views import linked_films, valid_ratings, watch_events

METRICS = ["release_year", "budget", "runtime", "vote_average", "popularity"]
STAT_NAMES = [
    f"{statistic}_{metric}" for metric in METRICS for statistic in ("mean", "std")
]
USER_LANGUAGE_CONCENTRATION = 0.9

# The two readings of a user's rating of a genre: over their ratings in the genre, or over all their ratings.
GENRE_RATING_EXPRS = {
    "mean": "try_divide(sum(sum_rating), sum(n_ratings))",
    "mass": "sum(sum_rating)",
}


def aggregate_interactions(ratings: DataFrame, tag_events: DataFrame) -> DataFrame:
    """One row per user and movie in either log, with the count and sum of its valid ratings and its tag count."""
    rated = ratings.select(
        "user_id",
        "movie_id",
        F.when(is_valid_rating(), F.col("rating")).alias("rating"),
    )
    tagged = tag_events.selectExpr("user_id", "movie_id", "true AS is_tag")
    events = rated.unionByName(tagged, allowMissingColumns=True)
    totals = [
        "count(rating) AS n_ratings",
        "sum(rating) AS sum_rating",
        "count(is_tag) AS n_tags",
    ]
    return events.groupBy("user_id", "movie_id").agg(*map(F.expr, totals))


def compute_movie_metrics(movie_links: DataFrame, movie_meta: DataFrame) -> DataFrame:
    """The ``METRICS`` of every linked movie, null where missing or not finite; computed, and so of known size."""
    metrics = [finite_or_null(metric).alias(metric) for metric in METRICS]
    return materialize(
        linked_films(movie_links, movie_meta).select("movie_id", *metrics)
    )


def join_rating_metrics(ratings: DataFrame, metrics: DataFrame) -> DataFrame:
    """``user_id`` and the ``movie_metrics`` of every rating that has them, dealt for an aggregate by user."""
    n_ratings = ratings.count()
    if n_ratings > ROWS_PER_TASK:
        # A merge join would sort all ratings of a popular movie in one task's memory.
        metrics = metrics.hint("shuffle_hash")
    return repartition_by_key(
        ratings.join(metrics, "movie_id").select("user_id", *METRICS),
        "user_id",
        n_ratings,
    )


def get_movie_languages(movie_links: DataFrame, movie_meta: DataFrame) -> DataFrame:
    """The ``original_language`` of every linked movie; computed, and so of known size."""
    return materialize(
        linked_films(movie_links, movie_meta).select("movie_id", "original_language")
    )


def build_metric_aggregates() -> list[Column]:
    """The aggregates behind ``STAT_NAMES``: each metric's mean and sample standard deviation, skipping nulls."""
    return [
        F.expr(f"{function}(double({metric})) AS {statistic}_{metric}")
        for metric in METRICS
        for function, statistic in (("avg", "mean"), ("stddev_samp", "std"))
    ]


def get_user_languages(events: DataFrame, languages: DataFrame) -> DataFrame:
    """The distinct pairs of ``user_id`` and ``original_language`` behind watch events; null is a language too."""
    return materialize(
        events.join(languages, "movie_id")
        .select("user_id", "original_language")
        .distinct()
    )


def build_language_features(
    ratings: DataFrame,
    tag_events: DataFrame,
    movie_links: DataFrame,
    movie_meta: DataFrame,
    concentration: float = USER_LANGUAGE_CONCENTRATION,
) -> FeatureTable:
    """Per user, whether they have watched each common language, and how many others. Every linked movie counts."""
    pairs = get_user_languages(
        watch_events(ratings, tag_events), get_movie_languages(movie_links, movie_meta)
    )
    kept = get_frequent_values(pairs, "original_language", concentration)
    slotted = pairs.withColumn("slot", slot_index("original_language", kept))
    names = language_feature_names([*kept, OTHER])
    rows = materialize(
        aggregate_by_slot(
            slotted, "user_id", len(names), language_counts="int(count(*))"
        )
    )
    return FeatureTable(rows, "user_id", {"language_counts": names}, names)


def user_features(
    ratings: DataFrame,
    tag_events: DataFrame,
    movies: FeatureTable,
    languages: FeatureTable,
    genre_rating: str = "mean",
    drop_incomplete: bool = True,
) -> FeatureTable:
    """Genre counts, statistics of the rated movies, genre ratings and the ``language_features`` per user.

    Genres and statistics see only the movies that have features. A user with fewer than two ratings of those has no
    standard deviations and is dropped. Without ``drop_incomplete`` one rating is enough, and its deviations are 0.
    """
    genres = movies.blocks["genre_flags"]
    blocks = {
        "genre_counts": genres,
        "stats": STAT_NAMES,
        "genre_ratings": [f"avg_rating_{genre}" for genre in genres],
        **languages.blocks,
    }
    rows = _build_preference_features(
        ratings, tag_events, movies, genre_rating, drop_incomplete
    ).join(languages.rows, "user_id")
    return FeatureTable(
        rows, "user_id", blocks, [name for names in blocks.values() for name in names]
    )


def _build_preference_features(
    ratings: DataFrame,
    tag_events: DataFrame,
    movies: FeatureTable,
    genre_rating: str,
    drop_incomplete: bool,
) -> DataFrame:
    """``genre_counts``, ``stats`` and ``genre_ratings`` of the users who have enough ratings."""
    # Apart from its embeddings the movie table is small, and the planner can see that only in a table of its own.
    featured = materialize(movies.rows.select("movie_id", "genre_flags", *METRICS))
    flagged = featured.selectExpr(
        "movie_id", "posexplode(genre_flags) AS (slot, flag)"
    ).filter("flag = 1")
    width = len(movies.blocks["genre_flags"])
    watched = aggregate_interactions(ratings, tag_events).join(flagged, "movie_id")
    genres = aggregate_by_slot(
        watched,
        "user_id",
        width,
        counts="count(*)",
        ratings=GENRE_RATING_EXPRS[genre_rating],
    )
    rated = valid_ratings(ratings).join(featured, "movie_id")
    stats = rated.groupBy("user_id").agg(
        F.expr("count(*) AS n_rated"), *build_metric_aggregates()
    )
    stats = stats.dropna() if drop_incomplete else stats.fillna(0.0, STAT_NAMES)
    by_genre = (
        "transform(ratings, total -> total / n_rated)"
        if genre_rating == "mass"
        else "ratings"
    )
    return stats.join(genres, "user_id", "left").selectExpr(
        "user_id",
        f"coalesce(counts, array_repeat(0L, {width})) AS genre_counts",
        f"array({', '.join(STAT_NAMES)}) AS stats",
        f"coalesce({by_genre}, array_repeat(0D, {width})) AS genre_ratings",
    )
