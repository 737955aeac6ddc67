"""Streaming ingestion of validated, deduplicated rating events, and monthly rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import is_valid_rating
from matinee.operators.moments import mean_of
from matinee.runtime.tasks import run_concurrently
from matinee.sources.stored import StoredTable
from matinee.sources.views import valid_ratings
from matinee.streaming.runner import (
    append_idempotent,
    run_available_now,
    run_streaming_aggregate,
    run_streaming_moments,
)
from matinee.towers.serving import TowerEmbeddings

MONTH_START_SQL = "trunc(date(rated_at), 'month') AS month_start"


def ingest_events(ratings: DataFrame, folder: str) -> DataFrame:
    """Append valid rating events, deduplicated across all batches, and quarantine invalid ones."""
    spark = ratings.sparkSession
    events = StoredTable(spark, f"{folder}/events")
    quarantine = StoredTable(spark, f"{folder}/quarantine")

    def get_new_events(batch: DataFrame) -> DataFrame:
        incoming_df = valid_ratings(batch).selectExpr(
            "user_id", "movie_id AS item_id", "rating", "rated_at"
        )
        new_events = incoming_df.distinct()
        if events.exists():
            # Duplicates share the original's event time, so Parquet statistics can be used to skip older stored rows.
            min_rated_at = incoming_df.selectExpr("string(min(rated_at))").first()[0]
            recent_events = events.read().filter(
                F.col("rated_at") >= F.lit(min_rated_at).cast("timestamp_ntz")
            )
            new_events = new_events.join(
                recent_events, incoming_df.columns, "left_anti"
            )
        return new_events

    def get_rejected_events(batch: DataFrame) -> DataFrame:
        invalid_df = batch.filter(~F.coalesce(is_valid_rating(), F.lit(False)))
        return invalid_df.selectExpr(
            "*", "if(rating IS NULL, 'missing_rating', 'rating_out_of_range') AS reason"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: append_idempotent(events, batch_id, lambda: get_new_events(batch)),
            lambda: append_idempotent(
                quarantine, batch_id, lambda: get_rejected_events(batch)
            ),
        )

    run_available_now(ratings, folder, process_batch)
    return events.read()


def monthly_counts(ratings: DataFrame, folder: str) -> DataFrame:
    """Return the count, share and number of late arrivals (after month end) per ``rated_at`` month and rating."""
    counts = (
        valid_ratings(ratings)
        .groupBy(F.expr(MONTH_START_SQL), "rating")
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count_if(received_on > last_day(date(rated_at))) AS n_late"),
        )
    )
    stored_counts = run_streaming_aggregate(counts, ["month_start", "rating"], folder)
    totals = stored_counts.groupBy("month_start").agg(
        F.expr("sum(n_ratings) AS n_month")
    )
    return stored_counts.join(totals, "month_start").selectExpr(
        "month_start", "rating", "n_ratings", "n_ratings / n_month AS share", "n_late"
    )


def monthly_errors(
    ratings: DataFrame, embeddings: TowerEmbeddings, folder: str
) -> DataFrame:
    """Return a fixed model's MSE, MAE and counts of scored and unscored ratings per ``rated_at`` month."""

    def compute_errors(batch: DataFrame) -> DataFrame:
        absolute_errors = embeddings.score(batch).selectExpr(
            MONTH_START_SQL, "abs(score - rating) AS absolute"
        )
        return absolute_errors.selectExpr("*", "absolute * absolute AS squared")

    return run_streaming_moments(
        valid_ratings(ratings), compute_errors, "month_start", folder
    ).select(
        "month_start",
        F.expr("absolute.n AS n_scored"),
        F.expr("n_rows - absolute.n AS n_unscored"),
        mean_of("squared").alias("mse"),
        mean_of("absolute").alias("mae"),
    )
