"""The source tables of the rating service, with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from matinee.runtime.files import Folder
from matinee.sources.lineage import listing_digests

SOURCE_SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, received_on date",
    "tag_events": "user_id bigint, movie_id bigint, tag string, tagged_at timestamp_ntz, received_on date",
    "movies": "movie_id bigint, title string, genres string",
    "movie_links": "movie_id bigint, external_id bigint, meta_id bigint",
    "movie_meta": (
        "meta_id bigint, adult boolean, release_date string, overview string, budget bigint, title string, "
        "original_language string, revenue bigint, runtime int, vote_average double, vote_count bigint, "
        "popularity double, fetched_at timestamp_ntz"
    ),
    "csv_records": "record_id bigint, feed string, csv_text string",
    "tuning_trials": (
        "trial_id bigint, study_id bigint, layer_units array<int>, dropout double, optimizer string, "
        "learning_rate double, trial_state string, started_at timestamp_ntz"
    ),
    "trial_checks": (
        "trial_id bigint, check_no int, train_mse double, val_mse double, val_mae double, logged_at timestamp_ntz"
    ),
    "stop_words": "word string",
    "encoder_tokens": "token string, token_vector array<float>",
    "tower_weights": "tower string, layer_no int, input_name string, weights array<float>",
    "text_models": "model_name string, tokenizer_json string, model_onnx binary",
    "embeddings": "vec_id bigint, embedding array<double>",
}


@dataclass(frozen=True)
class SourceTables:
    """Parquet tables at ``<folder>/<name>.parquet``, each a single file or a folder of files.

    ``paths`` overrides the location of individual tables. ``filters`` holds per-table row filters for batch reads.
    """

    spark: SparkSession
    folder: str
    paths: dict[str, str] = field(default_factory=dict)
    filters: dict[str, Column] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.folder}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))
        return df.filter(self.filters[name]) if name in self.filters else df

    def versions(self, names: Iterable[str]) -> dict[str, str]:
        """Return a version string for each existing table. It changes whenever the table's files or filter change."""
        digests = listing_digests(self.spark, {name: self.path(name) for name in names})
        return {
            name: f"{digest} {self.filters[name]}" if name in self.filters else digest
            for name, digest in digests.items()
        }

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, the file source ignores files modified more than a week before the newest file.
        reader = reader.option("maxFileAge", "36500d")
        parent, _, basename = self.path(name).rstrip("/").rpartition("/")
        # The file source only accepts directories and globs, so pass a single file as a glob that matches it.
        return reader.parquet(
            f"{parent}/{{{basename}}}"
            if Folder(self.spark, parent).is_file(basename)
            else self.path(name)
        )
