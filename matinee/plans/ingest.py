"""Jobs that ingest, upsert and export the source data."""

from __future__ import annotations

import hashlib
import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.features.store import select_training_ratings
from matinee.features.users import METRICS
from matinee.operators.narrowing import downcast_columns, infer_downcast_types
from matinee.runtime.arrays import create_small_dataframe
from matinee.runtime.scratch import materialize, output_folder
from matinee.runtime.tasks import run_concurrently
from matinee.sources.csv_feeds import (
    validate_files,
    validate_records,
    load_validated_records,
    rejected_records,
)
from matinee.sources.csv_inference import (
    CELL_SCHEMA,
    MISSING_MARKERS,
    InferredCsv,
    cells,
)
from matinee.sources.deliveries import cut_by_date, merge_deliveries
from matinee.sources.stored import KeyedTable, StoredTable
from matinee.sources.tables import SOURCE_SCHEMAS, SourceTables
from matinee.sources.views import catalog_films, valid_ratings

YEARLY_CUTOFFS = ("2023-01-01", "2024-01-01")

# Maps each dump file to its source table and the derived columns that the dump lacks. Films get a 1970 ``fetched_at``
# so that any real fetch is newer. It is derived from a row hash, which makes deduplication by id deterministic.
DUMP_TABLES = {
    "ratings": ("ratings", {"received_on": "date(rated_at)"}),
    "tags": ("tag_events", {"received_on": "date(tagged_at)"}),
    "movies": ("movies", {"genres": "array_join(genres, '|')"}),
    "links": ("movie_links", {}),
    "meta": (
        "movie_meta",
        {
            "fetched_at": "timestamp_ntz'1970' + pmod(xxhash64(*), 10000000) * INTERVAL 1 SECOND"
        },
    ),
}


def ratings_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load CSV ratings into a typed table, and quarantine invalid records with a rejection reason.

    Reads the ``csv_records`` source table, or the CSV files (with headers) at ``csv_path`` if given. Returns the
    accepted rows, including duplicates.
    """
    return _ingest_feed(spark, data_dir, output_dir, csv_path, "ratings")


def movies_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load CSV catalog records like ``ratings_csv_ingest``, parsing genres into sorted arrays."""
    return _ingest_feed(spark, data_dir, output_dir, csv_path, "movies")


def metadata_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load CSV film metadata like ``ratings_csv_ingest``, preserving free-text fields verbatim."""
    return _ingest_feed(spark, data_dir, output_dir, csv_path, "meta")


def csv_sources_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a rating service's CSV dump into the source tables, and return accepted and rejected record counts.

    ``data_dir`` contains ``ratings.csv``, ``tags.csv``, ``movies.csv``, ``links.csv`` and ``meta.csv``, each a file or
    a directory, with headers. ``output_dir`` must not already contain source tables; it serves as the ``data_dir`` of
    all other jobs.
    """
    tables = SourceTables(spark, output_folder(spark, output_dir))

    def import_feed(feed: str) -> DataFrame:
        name, derived = DUMP_TABLES[feed]
        oversized_table = StoredTable(spark, f"{tables.folder}/oversized_{feed}")
        validated = materialize(
            validate_files(spark, f"{data_dir}/{feed}.csv", feed, oversized_table)
        )
        accepted = validated.filter("reason IS NULL").withColumns(
            {col: F.expr(sql) for col, sql in derived.items()}
        )
        accepted.select(*StructType.fromDDL(SOURCE_SCHEMAS[name]).names).write.parquet(
            tables.path(name)
        )
        StoredTable(spark, f"{tables.folder}/rejected_{feed}").write(
            rejected_records(validated)
        )
        count_exprs = [
            "count_if(reason IS NULL) AS n_accepted",
            "count(reason) AS n_rejected",
        ]
        return validated.selectExpr(f"'{name}' AS table_name", *count_exprs)

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *[partial(import_feed, feed) for feed in DUMP_TABLES]),
    )


def csv_infer_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    columns: tuple[str, ...] | None = None,
    missing: tuple[str, ...] = MISSING_MARKERS,
) -> DataFrame:
    """Load CSV data with headers into typed tables using schema inference, and return one row per stored cell.

    Reads the file at ``csv_path`` if given, otherwise each feed in the ``csv_records`` source table. A column gets the
    first of bigint, double, boolean and string that fits all its values. If ``columns`` is given, only those are kept.
    The ``missing`` markers become null. Each file is written to ``inferred_<name>``; invalid records go to
    ``rejected_inferred``.
    """
    folder = output_folder(spark, output_dir)
    if csv_path:
        oversized_table = StoredTable(spark, f"{folder}/oversized_inferred")
        inferred = InferredCsv.of_files(
            spark, csv_path, columns, missing, oversized_table
        )
    else:
        inferred = InferredCsv.of(
            SourceTables(spark, data_dir)["csv_records"], columns, missing
        )

    def load_feed(feed: str) -> DataFrame:
        stored = StoredTable(
            spark, f"{folder}/inferred_{_safe_folder_name(feed)}"
        ).write(inferred.table(feed))
        return cells(stored).select(F.lit(feed).alias("feed"), "*")

    write_rejected = partial(
        StoredTable(spark, f"{folder}/rejected_inferred").write, inferred.rejected()
    )
    _, *cell_dfs = run_concurrently(
        spark, write_rejected, *[partial(load_feed, feed) for feed in inferred.columns]
    )
    return (
        reduce(DataFrame.union, cell_dfs)
        if cell_dfs
        else create_small_dataframe(spark, [], f"feed string, {CELL_SCHEMA}")
    )


def ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_dates: tuple[str, ...] = YEARLY_CUTOFFS,
) -> DataFrame:
    """Upsert the rating log in batches into a table of the current rating per user and movie.

    The latest valid rating is kept, with ties broken by highest rating, so late-arriving rows never overwrite newer
    ones. Batches are split by ``received_on`` at ``cut_dates``; the result does not depend on these boundaries.
    """
    table = KeyedTable(
        spark,
        f"{output_folder(spark, output_dir)}/current_ratings",
        ["user_id", "movie_id"],
    )
    batches = cut_by_date(
        valid_ratings(SourceTables(spark, data_dir)["ratings"]),
        "received_on",
        cut_dates,
    )
    return merge_deliveries(
        table, [batch.drop("received_on") for batch in batches], ["rated_at", "rating"]
    )


def metadata_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_dates: tuple[str, ...] = YEARLY_CUTOFFS,
) -> DataFrame:
    """Upsert the fetched metadata in batches into a table of the latest row per film.

    The whole row is replaced, so nulls overwrite earlier values. Batches are split by ``fetched_at``.
    """
    table = KeyedTable(
        spark, f"{output_folder(spark, output_dir)}/current_films", ["meta_id"]
    )
    batches = cut_by_date(
        SourceTables(spark, data_dir)["movie_meta"], "fetched_at", cut_dates
    )
    return merge_deliveries(table, batches, ["fetched_at"], check_key=True)


def ratings_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full rating log as the (user, item, rating) table used for training.

    Rows are not filtered or deduplicated, so the row count matches the source.
    """
    table = StoredTable(spark, f"{output_folder(spark, output_dir)}/ratings")
    return table.write(
        select_training_ratings(SourceTables(spark, data_dir)["ratings"])
    )


def numeric_downcast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ratings and metadata downcast to the narrowest numeric types, and report each column's chosen type.

    A double column is downcast to float if the maximum absolute error is at most 0.0005.
    """
    tables = SourceTables(spark, data_dir)
    folder = output_folder(spark, output_dir)

    def downcast_table(name: str) -> list[tuple]:
        column_types = infer_downcast_types(tables[name])
        StoredTable(spark, f"{folder}/narrow_{name}").write(
            downcast_columns(tables[name], column_types)
        )
        return [(name, *type_info) for type_info in column_types]

    ratings, films = run_concurrently(
        spark, lambda: downcast_table("ratings"), lambda: downcast_table("movie_meta")
    )
    schema = "table_name string, column_name string, min_value double, max_value double, stored_type string"
    return create_small_dataframe(spark, ratings + films, schema)


def enriched_ratings_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of valid ratings with genres and film metadata, sorted by user and movie.

    This saves consumers the joins on ``movie_id`` and ``meta_id``. Ratings of movies without film metadata are dropped.
    """
    tables = SourceTables(spark, data_dir)
    film_cols = ["meta_id", "genres", *METRICS, "original_language"]
    films = catalog_films(
        tables["movies"], tables["movie_links"], tables["movie_meta"]
    ).select("movie_id", *film_cols)
    # Use the source file row index as the last sort key, so that a skewed user-movie pair can span several files.
    ratings = valid_ratings(
        tables["ratings"].selectExpr("*", "_metadata.row_index AS place")
    )
    enriched = ratings.join(materialize(films), "movie_id").orderBy(
        "user_id", "movie_id", "place"
    )
    table = StoredTable(spark, f"{output_folder(spark, output_dir)}/enriched_ratings")
    return table.write(enriched.select("user_id", "movie_id", "rating", *film_cols))


def _ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    csv_path: str | None,
    feed: str,
) -> DataFrame:
    folder = output_folder(spark, output_dir)
    if csv_path:
        validated = validate_files(
            spark, csv_path, feed, StoredTable(spark, f"{folder}/oversized_{feed}")
        )
    else:
        validated = validate_records(
            SourceTables(spark, data_dir)["csv_records"].filter(f"feed = '{feed}'"),
            feed,
        )
    target = StoredTable(spark, f"{folder}/loaded_{feed}")
    quarantine = StoredTable(spark, f"{folder}/rejected_{feed}")
    return load_validated_records(validated, target, quarantine)


def _safe_folder_name(feed: str) -> str:
    """Return the feed name if it is filesystem-safe, otherwise its SHA-256 digest."""
    return (
        feed
        if re.fullmatch("[a-z0-9_-]{1,100}", feed)
        else hashlib.sha256(feed.encode()).hexdigest()
    )
