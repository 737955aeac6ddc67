"""Cleaned views of the source tables, used as inputs by most jobs.

A *movie* (``movie_id``) is a catalog entry. A *film* (``meta_id``) is an entry in the external metadata source.
The two IDs overlap in value but are unrelated, so they must only be joined through the links table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.dates import parse_date
from matinee.functions.ratings import is_valid_rating
from matinee.functions.text import parse_genres
from matinee.operators.joins import skew_join
from matinee.operators.latest import get_latest_rows


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows whose rating is within the rating scale, without deduplicating."""
    return ratings.filter(is_valid_rating())


def watch_events(ratings: DataFrame, tag_events: DataFrame) -> DataFrame:
    """Union ``user_id`` and ``movie_id`` from both logs, treating every rating or tag as a watch event."""
    return ratings.select("user_id", "movie_id").unionByName(
        tag_events.select("user_id", "movie_id")
    )


def movie_genre_lists(movies: DataFrame) -> DataFrame:
    """Return one row per movie, with its ``genres`` as a sorted array."""
    return movies.select("movie_id", parse_genres("genres").alias("genres"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``genre``."""
    return movies.select("movie_id", F.explode(parse_genres("genres")).alias("genre"))


def latest_films(movie_meta: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each film."""
    return get_latest_rows(movie_meta, ["meta_id"], ["fetched_at"])


def with_release_date(films: DataFrame) -> DataFrame:
    """Add ``released`` and ``release_year``, both null unless the release date is valid."""
    return films.withColumn("released", parse_date("release_date")).withColumn(
        "release_year", F.year("released")
    )


def linked_films(movie_links: DataFrame, movie_meta: DataFrame) -> DataFrame:
    """Return one row per linked ``movie_id`` with its film's latest metadata and release year."""
    # Most films have no linked movie, so drop them early. Any number of movies may link to one film, skewing the join.
    films = latest_films(movie_meta).join(
        movie_links.select("meta_id").distinct(), "meta_id"
    )
    return skew_join(
        movie_links.select("movie_id", "meta_id"), with_release_date(films), "meta_id"
    )


def catalog_films(
    movies: DataFrame, movie_links: DataFrame, movie_meta: DataFrame
) -> DataFrame:
    """Join catalog movies and their raw ``genres`` to ``linked_films``. ``title`` comes from the film metadata."""
    return movies.select("movie_id", "genres").join(
        linked_films(movie_links, movie_meta), "movie_id"
    )
