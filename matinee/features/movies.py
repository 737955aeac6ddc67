"""Movie features from the catalog, the links and the film metadata."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.features.table import FeatureTable
from matinee.functions.dates import cyclical_parts
from matinee.functions.numbers import finite_or_null, is_finite
from matinee.functions.text import parse_genres
from matinee.operators.frequencies import OTHER, get_frequent_values
from matinee.operators.joins import skew_join
from matinee.operators.narrowing import downcast_columns, infer_downcast_types
from matinee.operators.wide import multi_hot, one_hot, slot_index, vocabulary
from matinee.runtime.scratch import materialize_with_metrics
from matinee.runtime.tasks import run_concurrently
from matinee.sources.views import (
    catalog_films,
    latest_films,
    movie_genre_lists,
    with_release_date,
)
from matinee.text.encoders import TextEncoder, repartition_for_encoding

NUMERIC_METADATA_COLUMNS = [
    "budget",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
    "popularity",
]
NUMERIC_COLUMNS = [*NUMERIC_METADATA_COLUMNS, "release_year"]
IMPUTED_COLUMNS = ["adult", *NUMERIC_COLUMNS]
MOVIE_LANGUAGE_CONCENTRATION = 0.93


def language_feature_names(languages: list[str]) -> list[str]:
    return [f"original_language_count_{language}" for language in languages]


def movie_features(
    movies: DataFrame,
    movie_links: DataFrame,
    movie_meta: DataFrame,
    encoder: TextEncoder,
    concentration: float = MOVIE_LANGUAGE_CONCENTRATION,
    drop_incomplete: bool = True,
) -> FeatureTable:
    """Build genre flags, numeric metadata, cyclical release date, language flags and two text embeddings per movie.

    Movies with incomplete metadata are dropped, but still count towards the genre and language vocabularies.
    ``find_dropped_movies`` reports why each movie was dropped.

    If ``drop_incomplete`` is false, missing values are imputed instead: the catalog mean for numeric columns, false
    for ``adult`` and 0 for cyclical date features. Additional ``missing_flags`` features mark the imputed values.
    """
    spark = movies.sparkSession
    (catalog, metrics), genres = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            catalog_films(movies, movie_links, movie_meta)
        ),
        lambda: vocabulary(
            movie_genre_lists(movies.join(movie_links, "movie_id", "left_semi")),
            "genres",
        ),
    )
    complete = (
        catalog.filter(F.col("released").isNotNull() & _has_all_values())
        if drop_incomplete
        else _impute_missing_values(catalog)
    )
    text_columns = {"title_emb": "title", "overview_emb": "overview"}
    languages, downcast_types, embedded = run_concurrently(
        spark,
        lambda: get_frequent_values(catalog, "original_language", concentration),
        # User statistics are computed from these columns, so downcasting must be lossless.
        lambda: infer_downcast_types(complete.select(*NUMERIC_COLUMNS), tolerance=0),
        lambda: encoder.embed(
            repartition_for_encoding(complete, "movie_id", metrics["rows"]),
            "movie_id",
            text_columns,
        ),
    )
    cyclical = {
        name: F.coalesce(part, F.lit(0.0))
        for name, part in cyclical_parts("released").items()
    }
    missing_flags = (
        {}
        if drop_incomplete
        else {"missing_flags": [f"missing_{name}" for name in IMPUTED_COLUMNS]}
    )
    encoded = embedded.withColumns(
        {
            "genres": parse_genres("genres"),
            "language": slot_index("original_language", languages),
        }
    )
    features = downcast_columns(encoded, downcast_types).select(
        "movie_id",
        multi_hot("genres", genres).cast("array<tinyint>").alias("genre_flags"),
        F.expr("tinyint(adult) AS adult"),
        *NUMERIC_COLUMNS,
        F.array(*cyclical.values()).cast("array<float>").alias("cyclical"),
        one_hot("language", len(languages) + 1)
        .cast("array<tinyint>")
        .alias("language_flags"),
        *text_columns,
        *missing_flags,
    )
    blocks = {
        "genre_flags": [f"genre_{genre}" for genre in genres],
        "adult": ["adult"],
        **{name: [name] for name in NUMERIC_COLUMNS},
        "cyclical": [f"release_{part}" for part in cyclical],
        "language_flags": language_feature_names([*languages, OTHER]),
        **{
            column: [f"{column}_{i}" for i in range(encoder.width)]
            for column in text_columns
        },
        **missing_flags,
    }
    standardize = [*blocks["genre_flags"], *NUMERIC_COLUMNS, *blocks["language_flags"]]
    return FeatureTable(features, "movie_id", blocks, standardize)


def find_dropped_movies(
    movies: DataFrame, movie_links: DataFrame, movie_meta: DataFrame
) -> DataFrame:
    """Return ``movie_id`` and the first applicable ``reason`` for each catalog movie excluded from the features."""
    with_links = movies.select("movie_id").join(movie_links, "movie_id", "left")
    # Exclude unlinked movies from the next join to avoid skew: their null keys would all go to one task.
    unlinked = with_links.filter("meta_id IS NULL").selectExpr(
        "movie_id", "'no_link' AS reason"
    )
    metadata = with_release_date(latest_films(movie_meta))
    linked = skew_join(
        with_links.filter("meta_id IS NOT NULL"), metadata, "meta_id", "left"
    )
    reason = (
        F.when(F.expr("fetched_at IS NULL"), "no_metadata")
        .when(F.expr("released IS NULL"), "no_date")
        .when(~_has_all_values(), "missing_value")
    )
    return unlinked.unionByName(
        linked.select("movie_id", reason.alias("reason")).filter("reason IS NOT NULL")
    )


def _impute_missing_values(catalog: DataFrame) -> DataFrame:
    """Impute and flag missing values. Numeric columns use their mean, or 0 if they have no finite values."""
    means = catalog.agg(
        *[F.avg(finite_or_null(name)) for name in NUMERIC_COLUMNS]
    ).first()
    imputed = {
        name: F.coalesce(finite_or_null(name), F.lit(mean or 0.0))
        for name, mean in zip(NUMERIC_COLUMNS, means)
    }
    missing_flags = F.array(*[~is_finite(name) for name in IMPUTED_COLUMNS]).cast(
        "array<tinyint>"
    )
    return catalog.withColumns(
        {
            "missing_flags": missing_flags,
            "adult": F.coalesce("adult", F.lit(False)),
            **imputed,
        }
    )


def _has_all_values() -> Column:
    return reduce(operator.and_, map(is_finite, ["adult", *NUMERIC_METADATA_COLUMNS]))
