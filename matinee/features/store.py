"""Feature store for the training inputs: movie features, user features and the exported ratings.

Each output records its *lineage*: the settings, encoder and source table versions used to build it. An output is
reused only if its lineage matches, and a trained model keeps a copy of that lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matinee.features.movies import MOVIE_LANGUAGE_CONCENTRATION, movie_features
from matinee.features.table import FeatureTable
from matinee.features.users import (
    GENRE_RATING_EXPRS,
    USER_LANGUAGE_CONCENTRATION,
    build_language_features,
    user_features,
)
from matinee.runtime.files import Folder
from matinee.runtime.scratch import output_folder
from matinee.runtime.tasks import run_concurrently
from matinee.sources.stored import StoredTable
from matinee.sources.tables import SourceTables
from matinee.text.encoders import (
    TOKEN_VECTOR_ENCODER_NAME,
    TextEncoder,
    TokenVectorEncoder,
)
from matinee.text.models import sentence_encoder

logger = logging.getLogger(__name__)

FEATURE_TABLES = ("movie_features", "user_features")
OUTPUTS = (*FEATURE_TABLES, "ratings")
_CATALOG_TABLES = ("movies", "movie_links", "movie_meta")
# User features read the stored movie features, but not the columns that depend on the languages or the encoder.
SOURCES = {
    "movie_features": _CATALOG_TABLES,
    "user_features": ("ratings", "tag_events", *_CATALOG_TABLES),
    "ratings": ("ratings",),
}


def select_training_ratings(ratings: DataFrame) -> DataFrame:
    """Select the rating columns used for training, without filtering or deduplicating."""
    return ratings.selectExpr("user_id", "movie_id AS item_id", "rating")


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for building the feature tables.

    The concentrations are coverage thresholds that decide which languages get their own feature. ``genre_rating``
    selects how a user's genre ratings are aggregated ('mean' or 'mass'). ``encoder`` overrides the token vectors in
    the source tables. If ``drop_incomplete`` is false, movies with incomplete metadata and users with a single rating
    also get features.
    """

    movie_concentration: float = MOVIE_LANGUAGE_CONCENTRATION
    user_concentration: float = USER_LANGUAGE_CONCENTRATION
    genre_rating: str = "mean"
    encoder: TextEncoder | None = None
    drop_incomplete: bool = True

    def __post_init__(self):
        if self.genre_rating not in GENRE_RATING_EXPRS:
            raise ValueError(
                f"genre_rating must be one of {tuple(GENRE_RATING_EXPRS)}, not {self.genre_rating!r}"
            )

    @classmethod
    def recorded_in(
        cls,
        lineage: dict[str, dict[str, Any]],
        tables: SourceTables,
        encoder: TextEncoder | None = None,
    ) -> FeatureSettings:
        """Restore settings from ``lineage``. The recorded encoder must be passed in or available in ``tables``."""
        if not lineage.keys() >= set(FEATURE_TABLES):
            raise ValueError("the features did not come from a feature store")
        movie_lineage, user_lineage = (lineage[name] for name in FEATURE_TABLES)
        if encoder is None and movie_lineage["encoder"].startswith(
            TOKEN_VECTOR_ENCODER_NAME
        ):
            encoder = TokenVectorEncoder(tables["encoder_tokens"])
        elif encoder is None and tables.versions(["text_models"]):
            encoder = sentence_encoder(tables)
        if encoder is None or encoder.name != movie_lineage["encoder"]:
            raise ValueError(
                f"the features need another encoder, {movie_lineage['encoder']!r}; pass it as encoder"
            )
        drop_incomplete = not movie_lineage.get("fills_gaps")
        return cls(
            movie_lineage["concentration"],
            user_lineage["concentration"],
            user_lineage["genre_rating"],
            encoder,
            drop_incomplete,
        )


class FeatureStore:
    """Builds each output once and rebuilds it only when its settings, encoder or sources change."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.outputs = {
            name: StoredTable(spark, f"{folder}/{name}") for name in OUTPUTS
        }

    @classmethod
    def prepared(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: FeatureSettings | None = None,
        until: str = OUTPUTS[-1],
    ) -> FeatureStore:
        """Open the store in ``output_dir`` and refresh it from the source tables in ``data_dir``."""
        store = cls(spark, output_folder(spark, output_dir))
        store.refresh(SourceTables(spark, data_dir), settings, until)
        return store

    def refresh(
        self,
        tables: SourceTables,
        settings: FeatureSettings | None = None,
        until: str = OUTPUTS[-1],
        pinned: bool = False,
    ) -> dict[str, str]:
        """Build missing, partially written or stale outputs through ``until``; return 'built' or 'skipped' for each.

        Uses the default settings if none are given. With ``pinned``, source changes do not trigger a rebuild, as
        required for monitoring a deployed model. A deleted source never triggers a rebuild. Both cases are logged.
        """
        requested, settings = (
            OUTPUTS[: OUTPUTS.index(until) + 1],
            settings or FeatureSettings(),
        )
        encoder = settings.encoder or self._token_encoder(tables)
        versions, encoder_name = run_concurrently(
            self.spark,
            lambda: tables.versions(
                {source for name in requested for source in SOURCES[name]}
            ),
            lambda: encoder.name if encoder else self._stored_encoder_name(),
        )
        lineage = {
            name: _build_lineage(name, settings, encoder_name, versions)
            for name in requested
        }
        to_build = [
            name
            for name in requested
            if not self._is_current(name, lineage[name], pinned)
        ]

        def build_movies() -> None:
            if "movie_features" in to_build:
                resolved_encoder = encoder or TokenVectorEncoder(
                    tables["encoder_tokens"]
                )
                catalog = [tables[name] for name in _CATALOG_TABLES]
                movies = movie_features(
                    *catalog,
                    resolved_encoder,
                    settings.movie_concentration,
                    settings.drop_incomplete,
                )
                movies.save(self.outputs["movie_features"], lineage["movie_features"])

        if "user_features" in to_build:
            event_tables = (tables["ratings"], tables["tag_events"])
            movie_tables = (tables["movie_links"], tables["movie_meta"])
            # User language features do not depend on the movie features, so build both concurrently.
            _, languages = run_concurrently(
                self.spark,
                build_movies,
                lambda: build_language_features(
                    *event_tables, *movie_tables, settings.user_concentration
                ),
            )
            users = user_features(
                *event_tables,
                self.movies(),
                languages,
                settings.genre_rating,
                settings.drop_incomplete,
            )
            users.save(self.outputs["user_features"], lineage["user_features"])
        else:
            build_movies()
        if "ratings" in to_build:
            self.outputs["ratings"].write(
                select_training_ratings(tables["ratings"]), lineage["ratings"]
            )

        actions = {
            name: "built" if name in to_build else "skipped" for name in requested
        }
        logger.info("feature store %s: %s", self.folder, actions)
        return actions

    def lineage(self) -> dict[str, dict[str, Any]]:
        """Return the recorded lineage of each feature table."""
        return {name: self.outputs[name].notes() for name in FEATURE_TABLES}

    def movies(self) -> FeatureTable:
        return FeatureTable.load(self.outputs["movie_features"], "movie_id")

    def users(self) -> FeatureTable:
        return FeatureTable.load(self.outputs["user_features"], "user_id")

    def ratings(self) -> DataFrame:
        """Read the exported ratings, renaming ``item_id`` to ``movie_id`` to match the feature table."""
        return self.outputs["ratings"].read().withColumnRenamed("item_id", "movie_id")

    def _token_encoder(self, tables: SourceTables) -> TextEncoder | None:
        """Return the token vector encoder, or None if the stored features used it and its table no longer exists."""
        is_missing = not Folder(self.spark, tables.path("encoder_tokens")).exists()
        if is_missing and self._stored_encoder_name().startswith(
            TOKEN_VECTOR_ENCODER_NAME
        ):
            logger.warning(
                "the token vectors behind the features in %s have gone", self.folder
            )
            return None
        return TokenVectorEncoder(tables["encoder_tokens"])

    def _stored_encoder_name(self) -> str:
        return self.outputs["movie_features"].notes().get("encoder", "")

    def _is_current(self, name: str, lineage: dict[str, Any], pinned: bool) -> bool:
        recorded = self.outputs[name].notes()
        if "sources" not in recorded or {**recorded, "sources": None} != {
            **lineage,
            "sources": None,
        }:
            return False
        changed = {
            source: version
            for source, version in lineage["sources"].items()
            if version != recorded["sources"][source]
        }
        if any(changed.values()) and not pinned:
            return False
        if changed:
            logger.warning(
                "keeping %s in %s, although %s changed or went away",
                name,
                self.folder,
                sorted(changed),
            )
        return True


def _build_lineage(
    name: str, settings: FeatureSettings, encoder_name: str, versions: dict[str, str]
) -> dict[str, Any]:
    params_by_output = {
        "movie_features": {
            "concentration": settings.movie_concentration,
            "encoder": encoder_name,
        },
        "user_features": {
            "concentration": settings.user_concentration,
            "genre_rating": settings.genre_rating,
        },
    }
    imputation = (
        {"fills_gaps": True}
        if name in FEATURE_TABLES and not settings.drop_incomplete
        else {}
    )
    return {
        **params_by_output.get(name, {}),
        **imputation,
        "sources": {source: versions.get(source) for source in SOURCES[name]},
    }
