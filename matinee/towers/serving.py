"""Scoring with a saved model. Each stored user or movie embedding is reused across all of its pairs."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.features.inputs import ModelInputs, Moments
from matinee.features.store import FeatureStore
from matinee.functions.numbers import rank_key
from matinee.operators.products import Embedding, with_dot_products
from matinee.runtime.arrays import from_matrix, to_matrix, with_computed_columns
from matinee.runtime.scratch import materialize, output_folder
from matinee.runtime.tasks import run_concurrently
from matinee.search.dense import top_k_by_dot_product
from matinee.sources.stored import StoredTable
from matinee.sources.tables import SourceTables
from matinee.text.encoders import TextEncoder
from matinee.towers.network import TOWERS, TwoTowerModel, forward
from matinee.towers.saved import features_for, load_model

SCORE_COLUMNS = ("user_known", "movie_known", "score")


def compute_embeddings(
    model: TwoTowerModel, tower: str, df: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Embed rows of ``entity_id`` and ``features`` with one tower, aligning its weights to ``feature_names``."""
    embed = _embedding(model, tower, feature_names)
    vector_column = f"{tower}_vector"
    return with_computed_columns(
        df.selectExpr(f"entity_id AS {tower}_id", f"features AS {vector_column}"),
        lambda batch: [from_matrix(embed(to_matrix(batch[vector_column])))],
        f"{tower}_embedding array<float>",
        drop=(vector_column,),
    )


def _embedding(model: TwoTowerModel, tower: str, feature_names: list[str]) -> Embedding:
    layers = model.for_inputs({**model.inputs, tower: feature_names})[0].layers(tower)
    return lambda vectors: forward(layers, vectors)[0].astype(np.float32)


@dataclass(frozen=True)
class TowerEmbeddings:
    """Embedding tables for users (``user_id``, ``user_embedding``) and movies (``movie_id``, ``movie_embedding``).

    If ``towers`` is set, the tables hold input vectors instead, which ``score`` embeds as it joins them to the pairs.
    """

    users: DataFrame
    movies: DataFrame
    towers: tuple[Embedding, ...] = ()

    @classmethod
    def of(
        cls,
        model: TwoTowerModel,
        inputs: dict[str, ModelInputs],
        with_vectors: bool = False,
    ) -> TowerEmbeddings:
        """Build and materialize the user and movie tables.

        If ``with_vectors`` is set, only ``score`` is supported, and it also outputs ``user_vector`` and ``movie_vector``.
        """
        if with_vectors:
            tables = [
                inputs[tower].rows.toDF(f"{tower}_id", f"{tower}_vector")
                for tower in TOWERS
            ]
            towers = tuple(
                _embedding(model, tower, inputs[tower].names) for tower in TOWERS
            )
        else:
            tables, towers = [
                compute_embeddings(
                    model, tower, inputs[tower].rows, inputs[tower].names
                )
                for tower in TOWERS
            ], ()
        return cls(
            *run_concurrently(
                tables[0].sparkSession, *[partial(materialize, df) for df in tables]
            ),
            towers,
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_known``, ``movie_known`` and the unclipped ``score``, which is null unless both are known."""
        if self.towers:
            return with_dot_products(
                pairs, self.users, self.movies, SCORE_COLUMNS, self.towers
            )
        tables = dict(zip(TOWERS, (self.users, self.movies)))
        embeddings = [
            table.select(f"{tower}_id", f"{tower}_embedding")
            for tower, table in tables.items()
        ]
        scored = with_dot_products(pairs, *embeddings, SCORE_COLUMNS)
        for tower, table in tables.items():
            if len(table.columns) > 2:
                scored = scored.join(
                    table.drop(f"{tower}_embedding"), f"{tower}_id", "left"
                )
        return scored.select(
            *pairs.columns,
            *scored.drop(*pairs.columns, *SCORE_COLUMNS).columns,
            *SCORE_COLUMNS,
        )

    def recommend(self, seen: DataFrame, k: int = 10, recall: float = 1.0) -> DataFrame:
        """Return the top ``k`` movies for each user, excluding the user-movie pairs in ``seen``."""
        hits = top_k_by_dot_product(
            self.users, self.movies, k, seen.select("user_id", "movie_id"), recall
        )
        ranked = hits.selectExpr(
            "query_id AS user_id", "rank", "item_id AS movie_id", "score"
        )
        return ranked.withColumn("score", rank_key("score"))

    def audiences(self, movies: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` users for each row in a stored table of movie ids and embeddings."""
        hits = top_k_by_dot_product(movies, self.users, k)
        ranked = hits.selectExpr(
            "query_id AS movie_id", "rank", "item_id AS user_id", "score"
        )
        return ranked.withColumn("score", rank_key("score"))


@dataclass(frozen=True)
class ServedModel:
    """A trained model with its matching feature store and saved ``scaling`` statistics."""

    model: TwoTowerModel
    store: FeatureStore
    scaling: dict[str, Moments]
    tables: SourceTables

    @classmethod
    def prepared(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        model_dir: str | None = None,
        encoder: TextEncoder | None = None,
        until: str = "user_features",
        pinned: bool = False,
    ) -> ServedModel:
        """Load the model and prepare the feature store in ``output_dir`` from source tables; see ``saved.features_for``."""
        tables = SourceTables(spark, data_dir)
        (store, scaling), model = run_concurrently(
            spark,
            lambda: features_for(
                tables,
                output_folder(spark, output_dir),
                model_dir,
                encoder,
                until,
                pinned,
            ),
            lambda: load_model(spark, data_dir, model_dir),
        )
        return cls(model, store, scaling, tables)

    @cached_property
    def origin(self) -> str:
        """A fingerprint of the model and its features, used as the cache key for stored results."""
        lineage = repr((self.model.inputs, self.store.lineage(), self.scaling))
        return hashlib.sha256(
            self.model.parameters.tobytes() + lineage.encode()
        ).hexdigest()[:16]

    def inputs(self, tower: str) -> ModelInputs:
        features = self.store.users() if tower == "user" else self.store.movies()
        return ModelInputs.of(features, self.tables["ratings"], self.scaling.get(tower))

    def embeddings(self) -> TowerEmbeddings:
        """Return embeddings for the users and movies that have ratings, persisted once per ``origin``."""

        def load_or_compute(tower: str) -> DataFrame:
            table = StoredTable(
                self.store.spark,
                f"{self.store.folder}/embeddings/{self.origin}/{tower}",
            )
            if table.exists():
                return table.read()
            inputs = self.inputs(tower)
            return table.write(
                compute_embeddings(self.model, tower, inputs.rows, inputs.names)
            )

        return TowerEmbeddings(
            *run_concurrently(
                self.store.spark, *[partial(load_or_compute, tower) for tower in TOWERS]
            )
        )
