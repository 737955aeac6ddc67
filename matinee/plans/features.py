"""Jobs that build features, model inputs and the training set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.features.dataset import TrainingSet, read_examples
from matinee.features.inputs import build_model_inputs
from matinee.features.movies import (
    NUMERIC_METADATA_COLUMNS,
    NUMERIC_COLUMNS,
    language_feature_names,
)
from matinee.features.store import FeatureSettings, FeatureStore
from matinee.features.table import FeatureTable
from matinee.features.users import (
    METRICS,
    STAT_NAMES,
    USER_LANGUAGE_CONCENTRATION,
    aggregate_interactions,
    build_metric_aggregates,
    get_movie_languages,
    compute_movie_metrics,
    join_rating_metrics,
)
from matinee.functions.dates import calendar_parts, cyclical_parts
from matinee.functions.ratings import DEFAULT_SEED
from matinee.operators.frequencies import OTHER, bucket_rare_values, get_frequent_values
from matinee.operators.scaling import Standardizer
from matinee.operators.spectrum import explained_variance_ratios
from matinee.operators.wide import (
    melt,
    multi_hot,
    aggregate_by_slot,
    slot_index,
    array_to_columns,
    vocabulary,
)
from matinee.runtime.arrays import create_small_dataframe
from matinee.runtime.scratch import materialize, output_folder
from matinee.runtime.tasks import run_concurrently
from matinee.sources.stored import StoredTable
from matinee.sources.tables import SourceTables
from matinee.sources.views import (
    latest_films,
    movie_genre_lists,
    valid_ratings,
    watch_events,
    with_release_date,
)


def movie_features_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings | None = None,
) -> DataFrame:
    """Write the movie feature table and its list of features to scale, and return the features upcast to wider types.

    Features are genre flags, ``adult``, seven numeric columns, the cyclically encoded release date, language flags, and
    title and overview embeddings. Movies without a valid date or with a missing numeric value are dropped. Values are
    stored unscaled.
    """
    movies = FeatureStore.prepared(
        spark, data_dir, output_dir, settings, until="movie_features"
    ).movies()
    return movies.rows.selectExpr(
        "movie_id",
        "genre_flags::array<int> AS genre_flags",
        "int(adult) AS adult",
        f"{movies.packed(NUMERIC_COLUMNS)} AS numerics",
        "cyclical::array<double> AS cyclical",
        "language_flags::array<int> AS language_flags",
        "title_emb::array<double> AS title_emb",
        "overview_emb::array<double> AS overview_emb",
    )


def user_features_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings | None = None,
) -> DataFrame:
    """Write the user feature table and its list of features to scale, building the upstream movie features first.

    Features are the watched movie count and mean rating per genre, the mean and standard deviation of five metrics of
    the rated movies, and the languages watched. A user needs at least two valid ratings of movies that have features.
    """
    return (
        FeatureStore.prepared(
            spark, data_dir, output_dir, settings, until="user_features"
        )
        .users()
        .rows
    )


def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: tuple[str, ...] = ("movie_features", "ratings", "ratings"),
    settings: FeatureSettings | None = None,
) -> DataFrame:
    """Refresh the feature store, and report the outputs that each run built or skipped with their row counts.

    ``runs`` names the output after which each run stops. The default demonstrates that a refresh is resumable: the
    first run stops early, the second resumes, and the third is a no-op.
    """
    tables = SourceTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    reports = []
    for run_no, until in enumerate(runs, 1):
        store = FeatureStore(spark, folder)
        for name, action in store.refresh(tables, settings, until).items():
            label_exprs = [
                f"{run_no} AS run_no",
                f"'{name}' AS output_name",
                f"'{action}' AS action",
            ]
            reports.append(
                store.outputs[name]
                .read()
                .selectExpr(*label_exprs, "count(*) AS n_rows")
            )
    return reduce(DataFrame.unionByName, reports)


def feature_table_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings | None = None,
) -> DataFrame:
    """Profile every stored user and movie feature: its name, whether it is standardized, its range and sparsity."""
    store = FeatureStore.prepared(
        spark, data_dir, output_dir, settings, until="user_features"
    )
    user_stats = store.users().describe().selectExpr("'user' AS side", "*")
    return user_stats.unionByName(
        store.movies().describe().selectExpr("'movie' AS side", "*")
    )


def feature_vectors_standardize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings | None = None,
) -> DataFrame:
    """Assemble a standardized model input vector for every user and movie that has both ratings and features.

    Only the features listed for scaling are standardized. ``entity_index`` is a zero-based index of each side's ids.
    """
    store = FeatureStore.prepared(
        spark, data_dir, output_dir, settings, until="user_features"
    )
    inputs = build_model_inputs(store, SourceTables(spark, data_dir)["ratings"])
    users, movies = run_concurrently(
        spark, inputs["user"].indexed, inputs["movie"].indexed
    )
    return users.selectExpr("'user' AS side", "*").unionByName(
        movies.selectExpr("'movie' AS side", "*")
    )


def training_dataset_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_fraction: float = 1.0,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    shuffle: bool = True,
    settings: FeatureSettings | None = None,
) -> DataFrame:
    """Build the two-tower training set, and return its examples with the index and norm of both vectors.

    Examples are the valid ratings whose user and movie both have a vector. Use ``read_examples`` to load the saved
    dataset with the vectors included.
    """
    store = FeatureStore.prepared(spark, data_dir, output_dir, settings)
    folder = f"{store.folder}/training_set"
    TrainingSet.build(store, sample_fraction, validation_fraction, seed, shuffle).save(
        folder
    )
    return read_examples(spark, folder).select(
        "user_id",
        "movie_id",
        "rating",
        "user_index",
        "movie_index",
        "user_norm",
        "movie_norm",
        "split",
    )


def feature_variance_spectrum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = 50,
    settings: FeatureSettings | None = None,
) -> DataFrame:
    """Return the explained variance ratios of the top principal components of both feature tables.

    All features are standardized first. A steep drop in the ratios means that many features are redundant.
    """
    store = FeatureStore.prepared(
        spark, data_dir, output_dir, settings, until="user_features"
    )

    def compute_spectrum(side: str, table: FeatureTable) -> list[tuple]:
        ratios = explained_variance_ratios(
            table.rows.selectExpr(f"{table.packed()} AS features"), n_components
        )
        return [(side, component, ratio) for component, ratio in enumerate(ratios, 1)]

    movie_rows, user_rows = run_concurrently(
        spark,
        lambda: compute_spectrum("movie", store.movies()),
        lambda: compute_spectrum("user", store.users()),
    )
    return create_small_dataframe(
        spark,
        movie_rows + user_rows,
        "side string, component int, variance_ratio double",
    )


def genre_multi_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "genre_",
    lower: bool = True,
) -> DataFrame:
    """Write a multi-hot table with one column per catalog genre, and return it in long format.

    Rows with a zero flag are included, so movies without genres are preserved.
    """
    feature_names = F.transform(
        "genres",
        lambda genre: F.concat(F.lit(prefix), F.lower(genre) if lower else genre),
    )
    movies = movie_genre_lists(SourceTables(spark, data_dir)["movies"]).select(
        "movie_id", feature_names.alias("features")
    )
    features = vocabulary(movies, "features")
    wide = array_to_columns(
        movies.withColumn("flags", multi_hot("features", features)),
        "movie_id",
        "flags",
        features,
    )
    stored = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/genre_flags"
    ).write(wide)
    return melt(stored, "movie_id", features, "feature", {"flag": "int"})


def release_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar and cyclical features from each film's release date; all are null without a valid date."""
    films = with_release_date(latest_films(SourceTables(spark, data_dir)["movie_meta"]))
    return films.select("meta_id", "released").withColumns(
        {**calendar_parts("released"), **cyclical_parts("released")}
    )


def user_language_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    concentration: float = USER_LANGUAGE_CONCENTRATION,
) -> DataFrame:
    """Write each user's watched movie count per language, and return the counts in long format.

    The most frequent languages whose cumulative share of watched movies is at most ``concentration`` are kept. Rare
    and unknown languages are bucketed as 'other'.
    """
    tables = SourceTables(spark, data_dir)
    watched = watch_events(tables["ratings"], tables["tag_events"]).distinct()
    languages = get_movie_languages(tables["movie_links"], tables["movie_meta"])
    pairs = materialize(
        watched.join(languages, "movie_id").select("user_id", "original_language")
    )
    top_languages = get_frequent_values(pairs, "original_language", concentration)
    bucketed = pairs.select(
        "user_id",
        bucket_rare_values("original_language", top_languages).alias("language_group"),
    )
    groups = [language for language in top_languages if language != OTHER]
    if not bucketed.filter(f"language_group = '{OTHER}'").isEmpty():
        groups.append(OTHER)
    indexed = bucketed.withColumn("slot", slot_index("language_group", groups))
    counts = aggregate_by_slot(indexed, "user_id", len(groups), counts="count(*)")
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/user_language_counts"
    )
    stored = table.write(
        array_to_columns(counts, "user_id", "counts", language_feature_names(groups))
    )
    return melt(stored, "user_id", groups, "language_group", {"n_movies": "bigint"})


def user_movie_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per watched user-movie pair, with flags for whether it has a valid rating and a tag."""
    tables = SourceTables(spark, data_dir)
    interactions = aggregate_interactions(tables["ratings"], tables["tag_events"])
    return interactions.selectExpr(
        "user_id", "movie_id", "n_ratings > 0 AS rated", "n_tags > 0 AS tagged"
    )


def user_metadata_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean and standard deviation of five metrics of each user's rated movies; return them in long format.

    The metrics are release year, budget, runtime, vote average and popularity. Missing values are ignored per metric,
    and unlike in the feature table, no users are dropped.
    """
    tables = SourceTables(spark, data_dir)
    metrics = compute_movie_metrics(tables["movie_links"], tables["movie_meta"])
    rating_metrics = join_rating_metrics(valid_ratings(tables["ratings"]), metrics)
    count_exprs = [F.expr(f"count({metric}) AS n_{metric}") for metric in METRICS]
    stats = materialize(
        rating_metrics.groupBy("user_id").agg(*count_exprs, *build_metric_aggregates())
    )
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/user_metadata_stats"
    )
    table.write(stats.select("user_id", *STAT_NAMES))
    wide_stats = stats.select(
        "user_id",
        *[f"{stat}_{metric}" for metric in METRICS for stat in ("n", "mean", "std")],
    )
    value_types = {"n_values": "bigint", "mean_value": "double", "std_value": "double"}
    return melt(wide_stats, "user_id", METRICS, "metric", value_types)


def scaler_fit_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a standardizer on the linked films, save it, then reload it and transform all films.

    Unlinked films do not affect the fitted statistics, which mirrors scaling new films for an existing model.
    """
    tables = SourceTables(spark, data_dir)
    linked_ids = (
        tables["movie_links"]
        .select("meta_id")
        .distinct()
        .selectExpr("meta_id", "true AS is_linked")
    )
    films = latest_films(tables["movie_meta"]).join(linked_ids, "meta_id", "left")
    films = films.selectExpr(
        "meta_id", "is_linked IS NOT NULL AS fitted", *NUMERIC_METADATA_COLUMNS
    )
    table = StoredTable(spark, f"{output_folder(spark, output_dir)}/film_scaler")
    Standardizer.fit(films.filter("fitted"), NUMERIC_METADATA_COLUMNS).save(table)
    return Standardizer.load(table).transform(films, NUMERIC_METADATA_COLUMNS)
