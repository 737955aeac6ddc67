"""Model input vectors: standardized and assembled features for the entities that have ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.features.store import FeatureStore
from matinee.features.table import FeatureTable
from matinee.functions.vectors import shift_and_scale
from matinee.operators.ordering import with_dense_index
from matinee.operators.scaling import position_moments
from matinee.runtime.scratch import materialize_with_metrics
from matinee.runtime.tasks import run_concurrently

SIDES = ("user", "movie")
# Maps each standardized feature to its mean and standard deviation.
Moments = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class ModelInputs:
    """Standardized feature vectors for users or movies.

    ``rows`` has ``entity_id`` and ``features``, with the feature names in ``names``. ``ids`` has only the ids and is
    cheap to evaluate. ``unrated`` has the same schema as ``rows`` and holds the entities without ratings, which are
    scaled with the same statistics but excluded from computing them.
    """

    rows: DataFrame
    ids: DataFrame
    names: list[str]
    unrated: DataFrame
    moments: Moments

    @classmethod
    def of(
        cls, table: FeatureTable, ratings: DataFrame, moments: Moments | None = None
    ) -> ModelInputs:
        """Standardize the features in ``table.standardize`` using statistics fitted on the rated entities.

        Each entity counts once, regardless of its rating count. Pass a saved model's ``moments`` to skip fitting.
        """
        key = table.key
        rated_key_counts = (
            table.rows.groupBy(key)
            .count()
            .join(ratings.select(key).distinct(), key, "left_semi")
        )
        ids, metrics = materialize_with_metrics(
            rated_key_counts, repeated="count_if(count > 1)"
        )
        if metrics["repeated"]:
            raise ValueError(
                f"{metrics['repeated']} values of {key} have more than one row of features"
            )
        rated_df, unrated_df = (
            table.rows.join(ids, key, how) for how in ("left_semi", "left_anti")
        )
        entity_id = F.col(key).alias("entity_id")
        should_fit = moments is None
        moments = _compute_moments(table, rated_df) if should_fit else moments
        # A zero-variance feature becomes exactly 0 for the entities used in the fit and is only centered for the rest.
        rows = rated_df.select(
            entity_id,
            _standardize_features(
                table, moments, constant_factor=0 if should_fit else 1
            ),
        )
        unrated = unrated_df.select(
            entity_id, _standardize_features(table, moments, constant_factor=1)
        )
        return cls(rows, ids.select(entity_id), table.names, unrated, moments)

    def indexed(self) -> DataFrame:
        """Return ``rows`` with a contiguous, zero-based ``entity_index`` in ascending id order."""
        return with_dense_index(self.ids, "entity_id", "entity_index").join(
            self.rows, "entity_id"
        )


def build_model_inputs(
    store: FeatureStore, ratings: DataFrame, scaling: dict[str, Moments] | None = None
) -> dict[str, ModelInputs]:
    """Build the user and movie inputs from the stored feature tables, which remain unscaled."""
    scaling = scaling or {}
    inputs = run_concurrently(
        store.spark,
        lambda: ModelInputs.of(store.users(), ratings, scaling.get("user")),
        lambda: ModelInputs.of(store.movies(), ratings, scaling.get("movie")),
    )
    return dict(zip(SIDES, inputs))


def _compute_moments(table: FeatureTable, df: DataFrame) -> Moments:
    """Compute the mean and standard deviation of each feature to standardize. Empty input gives an empty dict."""
    to_standardize = set(table.standardize)
    columns = [
        column
        for column, names in table.blocks.items()
        if to_standardize.intersection(names)
    ]
    stats = (
        sorted(position_moments(df, table.packed(columns)).collect()) if columns else []
    )
    names = [name for column in columns for name in table.blocks[column]]
    return {
        name: (mean, stddev)
        for name, (_, mean, stddev) in zip(names, stats)
        if name in to_standardize
    }


def _standardize_features(
    table: FeatureTable, moments: Moments, constant_factor: float
) -> Column:
    block_exprs = []
    for column, names in table.blocks.items():
        if moments.keys().isdisjoint(names):
            block_exprs.append(F.expr(table.as_doubles(column)))
            continue
        means, stddevs = zip(*[moments.get(name, (0, 1)) for name in names])
        factors = [1 / stddev if stddev else constant_factor for stddev in stddevs]
        block_exprs.append(shift_and_scale(table.as_doubles(column), means, factors))
    return F.concat(*block_exprs).alias("features")
