"""Load caller-supplied feature and rating files as model inputs. The files are never modified."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from matinee.features.inputs import SIDES, ModelInputs, Moments
from matinee.features.table import FeatureTable
from matinee.functions.numbers import is_finite
from matinee.runtime.files import Folder
from matinee.runtime.tasks import run_concurrently
from matinee.sources.lineage import listing_digests

KEY = "id"
# Prefix for caller-supplied feature names, to avoid collisions with the model's built-in names.
INPUT_PREFIX = "feature:"
# Maps each canonical ratings column to its accepted source column names.
RATING_COLUMNS = {
    "user_id": ("user_id", "userId"),
    "movie_id": ("item_id", "itemId"),
    "rating": ("rating",),
}


@dataclass(frozen=True)
class FeatureFiles:
    """Paths to three Parquet tables and two optional text files listing features to standardize, one per line.

    ``users`` and ``items`` have a unique integer ``id`` and any number of numeric or boolean features.
    ``ratings`` has ``user_id``, ``item_id`` and a ``rating`` on any scale.
    """

    spark: SparkSession
    users: str
    items: str
    ratings: str
    user_scaling: str | None = None
    item_scaling: str | None = None

    def rated_pairs(self) -> DataFrame:
        """Return pairs with finite ratings, with the item id renamed to ``movie_id`` to match the two-tower model."""
        return read_pairs(self.spark, self.ratings).filter(is_finite("rating"))

    def inputs(self) -> dict[str, ModelInputs]:
        """Build feature vectors for the entities in the ratings file, standardized over those entities."""
        ratings = read_pairs(self.spark, self.ratings)
        scaling_lists = (
            self._scaling_list(self.user_scaling),
            self._scaling_list(self.item_scaling),
        )
        tables = [
            self._table(side, cols_to_scale)
            for side, cols_to_scale in zip(SIDES, scaling_lists)
        ]
        side_inputs = run_concurrently(
            self.spark,
            *[partial(_build_validated_inputs, table, ratings) for table in tables],
        )
        return dict(zip(SIDES, side_inputs))

    def inputs_like(
        self, names: dict[str, list[str]], scaling: dict[str, Moments], pairs: DataFrame
    ) -> dict[str, ModelInputs]:
        """Build a saved model's input vectors for the entities in ``pairs``. The files must have all its features."""
        inputs = {}
        for side in SIDES:
            table = self._table(side, [])
            if missing := [
                name.removeprefix(INPUT_PREFIX)
                for name in names[side]
                if name not in table.names
            ]:
                raise ValueError(
                    f"the model was trained on {side} features that the file lacks: {missing}"
                )
            inputs[side] = _build_validated_inputs(table, pairs, scaling[side])
        return inputs

    def lineage(self) -> dict[str, dict[str, str]]:
        paths = {"users": self.users, "items": self.items, "ratings": self.ratings}
        return {"feature_files": listing_digests(self.spark, paths)}

    def _scaling_list(self, path: str | None) -> list[str]:
        folder, _, name = str(path).rpartition("/")
        lines = (
            Folder(self.spark, folder or ".")
            .read(name)
            .decode("utf-8-sig")
            .splitlines()
            if path
            else []
        )
        return list(filter(None, lines))

    def _table(self, side: str, cols_to_scale: list[str]) -> FeatureTable:
        path = self.users if side == "user" else self.items
        df = self.spark.read.parquet(path)
        if KEY not in df.columns or not isinstance(
            df.schema[KEY].dataType, IntegralType
        ):
            raise ValueError(f"{path} must have the single whole-number key {KEY}")
        feature_schema = df.drop(KEY).schema
        if not feature_schema or not all(
            isinstance(field.dataType, NumericType | BooleanType)
            for field in feature_schema
        ):
            raise ValueError(
                f"{path} must have numeric features, and nothing else but its key"
            )
        if missing := [
            name for name in cols_to_scale if name not in feature_schema.names
        ]:
            raise ValueError(f"{path} lacks the listed features {missing}")
        # Rename columns by position so caller-supplied names cannot be misparsed in SQL expressions.
        renamed = df.toDF(
            *[KEY if name == KEY else f"_{i}" for i, name in enumerate(df.columns)]
        )
        values_sql = ", ".join(f"double({name})" for name in renamed.drop(KEY).columns)
        vectors = renamed.selectExpr(
            f"bigint({KEY}) AS {side}_id", f"array({values_sql}) AS features"
        )
        names, standardize = (
            [INPUT_PREFIX + name for name in cols]
            for cols in (feature_schema.names, cols_to_scale)
        )
        return FeatureTable(vectors, f"{side}_id", {"features": names}, standardize)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of user-item pairs as ``user_id``, ``movie_id`` and ``rating`` (null if absent)."""
    df = spark.read.parquet(path)
    source_cols = {
        name: [alias for alias in aliases if alias in df.columns]
        for name, aliases in RATING_COLUMNS.items()
    }
    if not (source_cols["user_id"] and source_cols["movie_id"]):
        raise ValueError(f"{path} must have the columns user_id and item_id")
    rating = F.col(source_cols["rating"][0]) if source_cols["rating"] else F.lit(None)
    id_cols = [
        F.col(source_cols[name][0]).cast("long").alias(name)
        for name in ("user_id", "movie_id")
    ]
    return df.select(*id_cols, rating.cast("double").alias("rating"))


def _build_validated_inputs(
    table: FeatureTable, pairs: DataFrame, moments: Moments | None = None
) -> ModelInputs:
    invalid = table.rows.filter(
        "NOT coalesce(forall(features, x -> abs(x) < double('inf')), false)"
    )
    referenced_invalid = invalid.join(
        pairs.select(table.key).distinct(), table.key, "left_semi"
    )
    # Check for invalid rows first to avoid shuffling the pairs when there are none.
    if not invalid.isEmpty() and (invalid_row := referenced_invalid.first()):
        raise ValueError(
            f"{table.key} {invalid_row[0]} has a feature that is missing or not finite"
        )
    return ModelInputs.of(table, pairs, moments)
