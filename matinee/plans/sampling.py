"""Jobs that index, sample and split the data. Results are deterministic regardless of input row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.ratings import DEFAULT_SEED
from matinee.operators.joins import skew_join
from matinee.operators.ordering import with_dense_index
from matinee.operators.sampling import (
    Population,
    sample_fraction,
    sample_per_group,
    sample_size,
    with_folds,
)
from matinee.sources.tables import SourceTables
from matinee.sources.views import latest_films, valid_ratings

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sparse user and movie ids in the ratings to contiguous matrix indices, preserving id order."""
    ratings = SourceTables(spark, data_dir)["ratings"]
    users, movies = (
        ratings.select(f"{side}_id")
        .distinct()
        .selectExpr(f"'{side}' AS side", f"{side}_id AS entity_id")
        for side in ("user", "movie")
    )
    return with_dense_index(
        users.unionByName(movies), "entity_id", "entity_index", by=["side"]
    )


def ratings_sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact fraction of all rating rows, for cheaper experiments.

    The sample is not stratified, so it can omit a user entirely; ``ratings_sample_per_user`` retains every user.
    """
    return sample_fraction(
        SourceTables(spark, data_dir)["ratings"].select(*RATING_COLUMNS), fraction, seed
    )


def ratings_sample_per_user(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a fraction of each user's rated movies, rounding up so that every user is represented.

    ``n_movies`` is the number of distinct movies with a valid rating from the user.
    """
    pairs = (
        valid_ratings(SourceTables(spark, data_dir)["ratings"])
        .select("user_id", "movie_id")
        .distinct()
    )
    return sample_per_group(pairs, "user_id", fraction, "n_movies", seed)


def overview_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample films that have an overview, regardless of how many times each was fetched."""
    movie_meta = SourceTables(spark, data_dir)["movie_meta"]
    # Sample ids first so that text columns are shuffled only for the sampled films.
    films = latest_films(
        movie_meta.selectExpr(
            "meta_id", "fetched_at", "overview IS NOT NULL AS has_overview"
        )
    )
    sampled_ids = sample_size(
        films.filter("has_overview").select("meta_id"), size, ["meta_id"], seed
    )
    return latest_films(
        skew_join(movie_meta, sampled_ids, "meta_id", "left_semi")
    ).select("meta_id", "title", "overview")


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the valid ratings into training and validation sets of exact sizes, both in key order and shuffled.

    The validation set is the first rows by user, movie and time in ``ordered_split``, and a uniform random sample in
    ``shuffled_split``.
    """
    ratings = valid_ratings(SourceTables(spark, data_dir)["ratings"])
    population = Population.of(
        ratings.select("user_id", "movie_id", "rated_at", "rating")
    )
    with_ordered_split = population.split(
        validation_fraction, shuffle=False, name="ordered_split"
    )
    with_both_splits = with_ordered_split.split(
        validation_fraction, seed, name="shuffled_split"
    )
    return with_both_splits.rows.select(
        *RATING_COLUMNS, "ordered_split", "shuffled_split"
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign the valid ratings to equal-sized folds for cross-validation."""
    return with_folds(
        valid_ratings(SourceTables(spark, data_dir)["ratings"]).select(*RATING_COLUMNS),
        n_folds,
        seed,
    )
