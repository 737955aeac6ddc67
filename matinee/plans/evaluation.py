"""Jobs that compare the recommender models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.evaluation.holdout import compare_models
from matinee.sources.tables import SourceTables
from matinee.towers.training import TrainSettings


def rating_model_comparison(
    spark: SparkSession, data_dir: str, settings: TrainSettings = TrainSettings()
) -> DataFrame:
    """Compare the errors of the mean, genre, factorization and two-tower models on the same held-out ratings.

    Held-out pairs are excluded from features, training and early stopping. ``n_covered`` counts the ratings that a
    model can predict; the rest fall back to the mean. ``settings`` configures the two-tower model.
    """
    return compare_models(SourceTables(spark, data_dir), towers=settings)
