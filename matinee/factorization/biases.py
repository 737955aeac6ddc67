"""Fit user and movie rating biases with alternating updates.

Biases start at 0. Each pass sets every movie's bias to its mean residual divided by ``1 + regularization``, then does
the same for every user. If the movie biases are small enough to broadcast, users are packed into blocks once and a
pass needs no shuffle. Otherwise the pairs are partitioned once by user and once by movie, and only the biases and
their partial sums are shuffled in each half of a pass.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.factorization.model import RatingModel
from matinee.factorization.pairs import OTHER_SIDE, RatedPairs
from matinee.runtime.arrays import map_batches
from matinee.runtime.blocks import (
    BLOCK_SCHEMA,
    Batches,
    map_blocks,
    serialize_blocks,
    tree_aggregate,
    unpack,
)
from matinee.runtime.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    temporary_table,
)
from matinee.runtime.tasks import shard_bytes, task_count

BIAS_SCHEMA = "model int, side string, entity_id bigint, n_ratings bigint, bias double"
PAIRS_PER_BLOCK = 2_000_000
MIN_PAIRS_PER_BLOCK = 100_000
BYTES_PER_MOVIE = 64
# Bytes collected per pass, movie and model (including overhead), and the limit across all passes, in shards.
COLLECTED_BYTES_PER_PASS = 13
MAX_COLLECTED_SHARDS = 2
RATINGS_PER_SALT_BUCKET = 100_000
PARTNER_JOIN_KEY = ["model", "partner_id", "part"]


def fit_biases(
    pairs: RatedPairs, passes: int = 20, regularization: float = 0.02
) -> RatingModel:
    """Fit a bias-only model as the baseline for matrix factorization."""
    if passes < 1:
        raise ValueError("at least one pass is needed")
    sum_exprs = [f"sum({name}) AS {name}" for name in pairs.rows.columns[2:]]
    movies, metrics = materialize_with_metrics(
        pairs.rows.groupBy("movie_id").agg(*map(F.expr, sum_exprs))
    )
    movie_bytes = max(
        BYTES_PER_MOVIE, passes * COLLECTED_BYTES_PER_PASS / MAX_COLLECTED_SHARDS
    )
    if (
        0
        < metrics["rows"] * pairs.n_models * movie_bytes
        <= shard_bytes(movies.sparkSession)
    ):
        biases = _fit_in_blocks(
            pairs, movies.toArrow().sort_by("movie_id"), passes, 1 + regularization
        )
    else:
        biases = _fit_by_joins(
            pairs, passes if metrics["rows"] else 1, 1 + regularization
        )
    return RatingModel(
        biases.selectExpr("*", f"{pairs.global_mean} AS global_mean"),
        pairs.means,
        rank=0,
    )


class _ResidualTotals(NamedTuple):
    """Rating counts and sums of residuals from the global mean, per model (row) and entity (column)."""

    ids: np.ndarray
    counts: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, key: str, means: list[float]) -> _ResidualTotals:
        counts, totals = (
            np.array([table[f"{name}_{i}"] for i in range(len(means))])
            for name in ("n", "total")
        )
        return cls(
            table[key].to_numpy(), counts, totals - counts * np.array(means)[:, None]
        )

    def biases(
        self, partner_bias_sums: np.ndarray | float, shrinkage: float
    ) -> np.ndarray:
        """Compute regularized biases, given the sum of the other side's biases over each entity's ratings."""
        return (self.excess - partner_bias_sums) / (
            shrinkage * np.maximum(self.counts, 1)
        )

    def to_batch(self, side: str, biases: np.ndarray) -> pa.RecordBatch:
        models, entities = rated_indices = np.nonzero(self.counts)
        columns = [
            models.astype(np.int32),
            pa.repeat(side, len(models)),
            self.ids[entities],
            self.counts[rated_indices],
        ]
        return pa.record_batch(
            [*columns, biases[rated_indices]],
            names=["model", "side", "entity_id", "n_ratings", "bias"],
        )


class _UserBlock(NamedTuple):
    """All pairs for a block of users, with each pair's user index, movie index and rating count per model."""

    users: _ResidualTotals
    user_of: np.ndarray
    movie_of: np.ndarray
    counts: np.ndarray

    def user_biases(self, movie_biases: np.ndarray, shrinkage: float) -> np.ndarray:
        return self.users.biases(
            _sum_by(self.user_of, self.counts * movie_biases[:, self.movie_of]),
            shrinkage,
        )

    def explained_per_movie(
        self, movie_biases: np.ndarray, shrinkage: float
    ) -> np.ndarray:
        user_biases = self.user_biases(movie_biases, shrinkage)
        return _sum_by(
            self.movie_of,
            self.counts * user_biases[:, self.user_of],
            movie_biases.shape[1],
        )


def _sum_by(labels: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.array([np.bincount(labels, row, size) for row in values])


def _fit_in_blocks(
    pairs: RatedPairs, movie_rows: pa.Table, passes: int, shrinkage: float
) -> DataFrame:
    """Fit biases over user blocks, broadcasting the movie biases on each pass.

    Skew is bounded: popular movies are spread across all blocks, and a user has at most one pair per movie in
    ``movie_rows``.
    """
    spark = pairs.rows.sparkSession
    means = pairs.means
    movies = _ResidualTotals.of(movie_rows, "movie_id", means)
    movie_totals_bc = spark.sparkContext.broadcast(movies)

    def build_user_block(block_id: int, batches: Batches) -> Batches:
        table = pa.Table.from_batches(batches)
        totals = _ResidualTotals.of(table, "user_id", means)
        ids, user_idx = np.unique(totals.ids, return_inverse=True)
        users = _ResidualTotals(
            ids,
            _sum_by(user_idx, totals.counts).astype(np.int64),
            _sum_by(user_idx, totals.excess),
        )
        movie_idx = np.searchsorted(
            movie_totals_bc.value.ids, table["movie_id"].to_numpy()
        )
        counts = totals.counts.astype(np.min_scalar_type(totals.counts.max()))
        yield serialize_blocks(
            [
                (
                    block_id,
                    _UserBlock(
                        users,
                        user_idx.astype(np.int32),
                        movie_idx.astype(np.int32),
                        counts,
                    ),
                )
            ]
        )

    n_blocks = min(
        task_count(spark, pairs.n_pairs, PAIRS_PER_BLOCK),
        math.ceil(pairs.n_pairs / MIN_PAIRS_PER_BLOCK),
    )
    with_block_ids = pairs.rows.selectExpr(
        "*", f"int(pmod(xxhash64(user_id), {n_blocks})) AS block"
    )
    blocks = materialize(
        map_blocks(with_block_ids, n_blocks, build_user_block, BLOCK_SCHEMA)
    )

    movie_biases_bc = spark.sparkContext.broadcast(movies.biases(0, shrinkage))

    def sum_user_biases(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            block.explained_per_movie(movie_biases_bc.value, shrinkage)
            for block in unpack(batch)
        )

    def compute_movie_biases(user_bias_sums: np.ndarray) -> np.ndarray:
        return movie_totals_bc.value.biases(user_bias_sums, shrinkage)

    def build_user_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            block.users.to_batch(
                "user", block.user_biases(movie_biases_bc.value, shrinkage)
            )
            for block in unpack(batch)
        )

    for _ in range(passes - 1):
        with freeing_shuffles(spark):
            next_biases = tree_aggregate(
                blocks,
                min(n_blocks, task_count(spark)),
                sum_user_biases,
                operator.add,
                compute_movie_biases,
            )
        movie_biases_bc.destroy()
        movie_biases_bc = spark.sparkContext.broadcast(next_biases)
    movie_biases_df = spark.createDataFrame(
        pa.table(movies.to_batch("movie", movie_biases_bc.value))
    )
    return map_batches(blocks, build_user_batches, BIAS_SCHEMA).unionByName(
        movie_biases_df
    )


def _fit_by_joins(pairs: RatedPairs, passes: int, shrinkage: float) -> DataFrame:
    with _partition_by_partner(pairs, "user") as user_pairs, _partition_by_partner(
        pairs, "movie"
    ) as movie_pairs, ExitStack() as stack:
        latest_biases = None
        for side_pairs in (movie_pairs, user_pairs) * (passes - 1):
            # Delete each step's temporary table as soon as the next one is written.
            with stack.pop_all():
                latest_biases = stack.enter_context(
                    temporary_table(_fit_side(side_pairs, latest_biases, shrinkage))
                )
        movie_biases = materialize(_fit_side(movie_pairs, latest_biases, shrinkage))
        user_biases = materialize(_fit_side(user_pairs, movie_biases, shrinkage))
    biases = user_biases.withColumn("side", F.lit("user")).union(
        movie_biases.withColumn("side", F.lit("movie"))
    )
    return biases.select("model", "side", "entity_id", "n_ratings", "bias")


@contextmanager
def _partition_by_partner(pairs: RatedPairs, side: str) -> Iterator[DataFrame]:
    """Yield the pairs with ``side`` as ``entity_id``, partitioned and sorted by ``PARTNER_JOIN_KEY``.

    Hot partner keys are salted. The result is persisted to executor disk because a written table would lose its
    partitioning. Lost partitions are recomputed from the materialized pairs.
    """
    side_pairs = pairs.by_model().withColumnsRenamed(
        {f"{side}_id": "entity_id", f"{OTHER_SIDE[side]}_id": "partner_id"}
    )
    partner_counts = side_pairs.groupBy("model", "partner_id").agg(
        F.expr("sum(n) AS n_ratings")
    )
    hot_keys = materialize(partner_counts.filter(_n_salt_buckets() > 1))
    salt = F.coalesce(
        F.pmod(F.xxhash64("entity_id"), _n_salt_buckets()), F.lit(0)
    ).alias("part")
    salted = side_pairs.join(hot_keys, ["model", "partner_id"], "left").select(
        *side_pairs.columns, salt
    )
    n_tasks = task_count(
        side_pairs.sparkSession, pairs.n_pairs * pairs.n_models, PAIRS_PER_BLOCK
    )
    persisted = (
        salted.repartition(n_tasks, *PARTNER_JOIN_KEY)
        .sortWithinPartitions(*PARTNER_JOIN_KEY)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # The planner only sees the partitioning once the cache is materialized.
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()


def _fit_side(
    side_pairs: DataFrame, partner_biases: DataFrame | None, shrinkage: float
) -> DataFrame:
    """Fit one side's biases given the other side's, which default to 0 if ``partner_biases`` is None."""
    with_biases = side_pairs.withColumn("bias", F.lit(0.0))
    if partner_biases is not None:
        salts = F.explode(F.sequence(F.lit(0), _n_salt_buckets() - 1))
        with_biases = side_pairs.join(
            partner_biases.select("model", "entity_id", salts, "bias").toDF(
                *PARTNER_JOIN_KEY, "bias"
            ),
            PARTNER_JOIN_KEY,
        )
    bias = F.expr(f"sum(excess - n * bias) / ({shrinkage}D * sum(n)) AS bias")
    return with_biases.groupBy("model", "entity_id").agg(
        F.expr("sum(n) AS n_ratings"), bias
    )


def _n_salt_buckets() -> Column:
    return F.ceil(F.col("n_ratings") / RATINGS_PER_SALT_BUCKET)
