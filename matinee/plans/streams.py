"""Streaming jobs. Each processes the files that have arrived since its last run on ``output_dir``, in micro-batches of
``files_per_batch`` files, and returns its updated output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.features.users import compute_movie_metrics
from matinee.runtime.scratch import output_folder
from matinee.sources.tables import SourceTables
from matinee.streaming import embeddings, ratings, users
from matinee.text.encoders import TextEncoder, TokenVectorEncoder
from matinee.towers.serving import ServedModel

FILES_PER_BATCH = 1_000


def stream_ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming ratings to a clean table exactly once, dropping duplicates and quarantining invalid ratings.

    Rows are deduplicated on user, movie, rating and timestamp, however far apart they arrive.
    """
    ratings_stream = SourceTables(spark, data_dir).stream("ratings", files_per_batch)
    return ratings.ingest_events(
        ratings_stream, f"{output_folder(spark, output_dir)}/rating_events"
    )


def stream_monthly_rating_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the monthly distribution of rating values, updating past months with late-arriving rows.

    ``n_late`` counts the ratings that were received after their month had ended.
    """
    ratings_stream = SourceTables(spark, data_dir).stream("ratings", files_per_batch)
    return ratings.monthly_counts(
        ratings_stream, f"{output_folder(spark, output_dir)}/monthly_rating_counts"
    )


def stream_two_tower_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Score incoming ratings with a saved two-tower model, and monitor its error by month.

    A rating is unscored if its user or movie has no embedding, so a growing ``n_unscored`` means the features need a
    refresh. The features in ``output_dir`` intentionally stay pinned as more ratings arrive.
    """
    output_path = output_folder(spark, output_dir)
    static_embeddings = ServedModel.prepared(
        spark, data_dir, output_path, model_dir, encoder, pinned=True
    ).embeddings()
    ratings_stream = SourceTables(spark, data_dir).stream("ratings", files_per_batch)
    return ratings.monthly_errors(
        ratings_stream, static_embeddings, f"{output_path}/monthly_errors"
    )


def stream_user_genre_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each user's genre profile from new and updated ratings.

    Only the latest rating per user-movie pair counts; superseded ratings are retracted from the profile.
    """
    tables = SourceTables(spark, data_dir)
    output_path = f"{output_folder(spark, output_dir)}/genre_profiles"
    profiles = users.genre_profiles(
        tables.stream("ratings", files_per_batch), tables["movies"], output_path
    )
    return profiles.selectExpr(
        "user_id",
        "genre",
        "n_ratings AS n_movies",
        "sum_rating",
        "mean_rating",
        "weight",
    )


def stream_user_genre_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each user's count of watched movies per genre from the rating and tag streams.

    Each movie counts once per user, regardless of repeated ratings, tags or duplicate deliveries.
    """
    tables = SourceTables(spark, data_dir)
    output_path = f"{output_folder(spark, output_dir)}/genre_counts"
    event_streams = [
        tables.stream(name, files_per_batch) for name in ("ratings", "tag_events")
    ]
    return users.genre_counts(*event_streams, tables["movies"], output_path)


def stream_user_metadata_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the per-user mean and standard deviation of each movie metric as ratings arrive."""
    tables = SourceTables(spark, data_dir)
    output_path = f"{output_folder(spark, output_dir)}/metadata_stats"
    metrics = compute_movie_metrics(tables["movie_links"], tables["movie_meta"])
    return users.metadata_stats(
        tables.stream("ratings", files_per_batch), metrics, output_path
    )


def stream_embedding_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Incrementally update the film embedding store as metadata is added, updated or cleared.

    Each film's latest fetch is used. A film that no longer has a title or an overview is deleted from the store.
    """
    tables = SourceTables(spark, data_dir)
    output_path = f"{output_folder(spark, output_dir)}/embedding_store"
    encoder = encoder or TokenVectorEncoder(tables["encoder_tokens"])
    return embeddings.update_embedding_store(
        tables.stream("movie_meta", files_per_batch), encoder, output_path
    )
