"""Train the rating models on the same split and evaluate them on the same held-out ratings.

A hash-based split holds out 20% of the user-movie pairs. The models read a view of the source tables that excludes
those pairs' ratings and tags, which prevents leakage into fitting, feature scaling and early stopping.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.content.profiles import score_pairs, build_user_profiles
from matinee.factorization.als import fit_factors
from matinee.factorization.pairs import RatedPairs
from matinee.factorization.solver import FactorSettings
from matinee.features.dataset import TrainingSet
from matinee.features.store import FeatureStore
from matinee.functions.ratings import clip, is_valid_rating, pair_bucket
from matinee.runtime.arrays import create_small_dataframe
from matinee.runtime.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    scratch_path,
)
from matinee.runtime.tasks import run_concurrently
from matinee.sources.tables import SourceTables
from matinee.towers.fitting import fit
from matinee.towers.serving import TowerEmbeddings
from matinee.towers.training import TrainSettings

PAIR_KEY = ["user_id", "movie_id"]
ERROR_SCHEMA = "model string, n_test bigint, n_covered bigint, rmse double, mae double"


def compare_models(
    tables: SourceTables,
    factors: FactorSettings = FactorSettings(),
    towers: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Return one ``ERROR_SCHEMA`` row per model, or no rows if either split has no valid ratings.

    Metrics cover all held-out ratings. Missing predictions fall back to the training mean, and predictions are clipped.
    """
    spark = tables.spark
    is_held_out = pair_bucket(5) == 0
    train_tables = replace(
        tables,
        filters={
            "ratings": is_valid_rating() & ~is_held_out,
            "tag_events": ~is_held_out,
        },
    )
    ratings = train_tables["ratings"].select(*PAIR_KEY, "rating")
    test_counts = (
        tables["ratings"]
        .filter(is_valid_rating() & is_held_out)
        .groupBy(*PAIR_KEY, "rating")
        .count()
    )
    (held_out, metrics), mean = run_concurrently(
        spark,
        lambda: materialize_with_metrics(test_counts),
        lambda: ratings.agg(F.avg("rating")).first()[0],
    )
    if mean is None or not metrics["rows"]:
        return create_small_dataframe(spark, [], ERROR_SCHEMA)

    pairs = held_out.select(*PAIR_KEY).distinct()
    models = {
        "mean": lambda: pairs.withColumn("prediction", F.lit(mean)),
        "content": lambda: _predict_with_genres(pairs, ratings, tables["movies"]),
        "factorization": lambda: _predict_with_factors(pairs, ratings, factors),
    }
    predictions = dict(zip(models, run_concurrently(spark, *models.values())))
    # Both fits use many times the size of the ratings on disk, so train the towers after factorization has cleaned up.
    predictions["two_tower"] = _predict_with_towers(pairs, train_tables, towers)
    return reduce(
        DataFrame.union,
        [
            _compute_error_metrics(name, held_out, df, mean)
            for name, df in predictions.items()
        ],
    )


def _predict_with_genres(
    pairs: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    return score_pairs(
        pairs, build_user_profiles(ratings, movies), movies
    ).withColumnRenamed("mean_score", "prediction")


def _predict_with_factors(
    pairs: DataFrame, ratings: DataFrame, settings: FactorSettings
) -> DataFrame:
    with ExitStack() as stack, freeing_shuffles(pairs.sparkSession):
        predictions = fit_factors(RatedPairs.of(ratings), settings, stack).predict(
            pairs
        )
        return materialize(
            predictions.filter("user_known AND movie_known").select(
                *PAIR_KEY, "prediction"
            )
        )


def _predict_with_towers(
    pairs: DataFrame, train_tables: SourceTables, settings: TrainSettings
) -> DataFrame:
    store = FeatureStore(
        train_tables.spark, scratch_path(train_tables.spark, "features")
    )
    store.refresh(train_tables)
    dataset = TrainingSet.build(store, seed=settings.seed)
    if not dataset.n_train:
        return pairs.withColumn("prediction", F.lit(None).cast("double"))
    embeddings = TowerEmbeddings.of(fit(dataset, settings).best_model, dataset.inputs)
    return embeddings.score(pairs).withColumnRenamed("score", "prediction")


def _compute_error_metrics(
    model_name: str, held_out: DataFrame, predictions: DataFrame, mean: float
) -> DataFrame:
    joined = held_out.join(
        predictions.select(*PAIR_KEY, "prediction"), PAIR_KEY, "left"
    )
    error = clip(f"coalesce(prediction, {mean!r}D)") - F.col("rating")
    count = F.col("count")
    return joined.select(
        F.lit(model_name).alias("model"),
        F.sum(count).alias("n_test"),
        F.sum(F.when(F.isnotnull("prediction"), count).otherwise(0)).alias("n_covered"),
        F.sqrt(F.sum(count * error * error) / F.sum(count)).alias("rmse"),
        (F.sum(count * F.abs(error)) / F.sum(count)).alias("mae"),
    )
