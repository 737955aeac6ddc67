"""Jobs that profile the source data and run data quality checks."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.features.movies import MOVIE_LANGUAGE_CONCENTRATION, find_dropped_movies
from matinee.features.users import (
    USER_LANGUAGE_CONCENTRATION,
    get_movie_languages,
    get_user_languages,
)
from matinee.functions.ratings import is_valid_rating
from matinee.operators.frequencies import (
    bucket_rare_values,
    get_frequent_values,
    histogram,
    value_counts,
    with_shares,
)
from matinee.operators.ordering import OrderedGroups
from matinee.operators.profiling import column_profile
from matinee.runtime.tasks import run_concurrently
from matinee.sources.tables import SourceTables
from matinee.sources.views import (
    catalog_films,
    movie_genres,
    valid_ratings,
    watch_events,
)

PROFILED_TABLES = ("ratings", "tag_events", "movies", "movie_links", "movie_meta")
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid ratings, duplicate keys and referential integrity violations before features are built.

    Returns one row per check, with the number of items checked and the number that failed.
    """
    tables = SourceTables(spark, data_dir)
    catalog_ids = tables["movies"].selectExpr("movie_id", "true AS is_listed")
    links = tables["movie_links"].filter("meta_id IS NOT NULL")
    fetch_counts = (
        tables["movie_meta"].groupBy("meta_id").agg(F.expr("count(*) AS n_fetches"))
    )

    def count_by_movie(name: str) -> DataFrame:
        return (
            tables[name]
            .groupBy("movie_id")
            .count()
            .join(catalog_ids, "movie_id", "left")
        )

    checks = [
        _summarize_checks(
            tables["ratings"].select(is_valid_rating().alias("valid")),
            "1",
            rating_off_scale="valid IS NOT true",
        ),
        _summarize_checks(
            tables["ratings"].groupBy("user_id", "movie_id").count(),
            "1",
            rating_pair_repeated="count > 1",
        ),
        _summarize_checks(
            count_by_movie("ratings"), "count", rating_unknown_movie="is_listed IS NULL"
        ),
        _summarize_checks(
            count_by_movie("tag_events"), "count", tag_unknown_movie="is_listed IS NULL"
        ),
        _summarize_checks(
            catalog_ids.join(links, "movie_id", "left"),
            "1",
            movie_unlinked="meta_id IS NULL",
        ),
        _summarize_checks(
            links.groupBy("meta_id").count().join(fetch_counts, "meta_id", "left"),
            "count",
            link_dangling="n_fetches IS NULL",
            link_shared="count > 1",
        ),
        _summarize_checks(fetch_counts, "1", meta_id_repeated="n_fetches > 1"),
    ]
    return reduce(DataFrame.unionByName, checks)


def dropped_movies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog movies dropped from the feature table, with the reason and the number of valid ratings lost.

    The reason is the first of 'no_link', 'no_metadata', 'no_date' and 'missing_value' that applies.
    """
    tables = SourceTables(spark, data_dir)
    dropped = find_dropped_movies(
        tables["movies"], tables["movie_links"], tables["movie_meta"]
    )
    counts = valid_ratings(tables["ratings"]).groupBy("movie_id").count()
    return dropped.join(counts, "movie_id", "left").selectExpr(
        "movie_id", "reason", "coalesce(count, 0) AS n_ratings"
    )


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's row count, and each column's type and number of non-missing values.

    Null and NaN count as missing; blank strings and zeros do not.
    """
    tables = SourceTables(spark, data_dir)

    def profile(name: str) -> DataFrame:
        # Read without the declared schema so that the profile reflects the actual Parquet schema.
        return column_profile(spark.read.parquet(tables.path(name))).selectExpr(
            f"'{name}' AS table_name", "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *[partial(profile, name) for name in PROFILED_TABLES]),
    )


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value, including out-of-range values.

    Each row includes the value's share of all ratings and its rank by descending frequency.
    """
    ratings = SourceTables(spark, data_dir)["ratings"].filter("NOT isnan(rating)")
    return with_shares(
        value_counts(ratings, "rating", "n_ratings"), "rating", "n_ratings"
    ).drop("cumulative_share")


def user_rating_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of each user's ratings over the range 0 to 5.

    Empty bins are included. Bins are left-closed and right-open, except the last, which also includes 5.
    """
    ratings = SourceTables(spark, data_dir)["ratings"]
    return histogram(ratings, "user_id", "rating", bins, 0.0, 5.0).withColumnRenamed(
        "count", "n_ratings"
    )


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalog's genres in code point order, and count the movies per genre."""
    counts = value_counts(
        movie_genres(SourceTables(spark, data_dir)["movies"]), "genre", "n_movies"
    )
    indexed = (
        OrderedGroups.of(counts, [], ["genre"])
        .preceding(genre_index=("sum", "1"))
        .total("n_genres", "1")
        .rows
    )
    return indexed.selectExpr(
        "genre",
        "int(genre_index) AS genre_index",
        "n_movies",
        "int(n_genres) AS n_genres",
    )


def language_long_tail(
    spark: SparkSession,
    data_dir: str,
    concentration: float = MOVIE_LANGUAGE_CONCENTRATION,
) -> DataFrame:
    """Report the catalog's language distribution, and flag the languages ``kept`` as movie features.

    Languages are kept in descending order of frequency while their cumulative share is at most ``concentration``.
    """
    tables = SourceTables(spark, data_dir)
    films = catalog_films(tables["movies"], tables["movie_links"], tables["movie_meta"])
    shares = with_shares(
        value_counts(films, "original_language", "n_movies"),
        "original_language",
        "n_movies",
    )
    return shares.selectExpr("*", f"cumulative_share <= {concentration}D AS kept")


def language_feature_density(
    spark: SparkSession,
    data_dir: str,
    concentration: float = USER_LANGUAGE_CONCENTRATION,
) -> DataFrame:
    """Report the distribution of non-zero values across the user language features.

    Sparse features add dimensionality but little signal, so use this report to tune ``concentration``.
    """
    tables = SourceTables(spark, data_dir)
    events = watch_events(tables["ratings"], tables["tag_events"])
    pairs = get_user_languages(
        events, get_movie_languages(tables["movie_links"], tables["movie_meta"])
    )
    group_col = bucket_rare_values(
        "original_language",
        get_frequent_values(pairs, "original_language", concentration),
    )
    bucketed = pairs.select("user_id", group_col.alias("language_group")).distinct()
    return with_shares(
        value_counts(bucketed, "language_group", "n_users"), "language_group", "n_users"
    ).drop("rank")


def approx_language_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users per language, shuffling small HyperLogLog sketches instead of user ids.

    ``n_events`` is exact, and ``n_users`` has a standard error of 0.8 percent.
    """
    tables = SourceTables(spark, data_dir)
    languages = get_movie_languages(tables["movie_links"], tables["movie_meta"]).filter(
        "original_language IS NOT NULL"
    )
    events = watch_events(tables["ratings"], tables["tag_events"]).join(
        languages, "movie_id"
    )
    return events.groupBy("original_language").agg(
        F.expr("count(*) AS n_events"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(user_id, {SKETCH_BITS})) AS n_users"
        ),
    )


def _summarize_checks(
    df: DataFrame, weight: str, **failure_predicates: str
) -> DataFrame:
    """Return checked and failed counts for each named check, counting each row of ``df`` as ``weight`` items."""
    check_exprs = [
        f"struct('{name}' AS check_name, coalesce(sum({weight}), 0) AS n_checked, "
        f"coalesce(sum({weight}) FILTER (WHERE {predicate}), 0) AS n_failed)"
        for name, predicate in failure_predicates.items()
    ]
    return df.selectExpr(f"array({', '.join(check_exprs)}) AS checks").selectExpr(
        "inline(checks)"
    )
