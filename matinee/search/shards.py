"""Sharding of candidate tables and routing of queries to their shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numbers import rank_key
from matinee.operators.ranking import top_k_per_key
from matinee.runtime.arrays import (
    map_batches,
    chunk_slices,
    create_small_dataframe,
    to_lists,
)
from matinee.runtime.blocks import probe_blocks
from matinee.runtime.scratch import (
    materialize,
    materialize_sequentially,
    materialize_with_metrics,
)
from matinee.runtime.tasks import shard_bytes, task_count, shuffle_pass_count
from matinee.search.bitmaps import build_bitmap_words, split_batch_by_bitmap_size
from matinee.search.selection import HIT_SCHEMA

AUDIT_SAMPLE_SIZE = 256
# Query sets no larger than this fraction of a shard are broadcast to every task.
SMALL_QUERY_SET_RATIO = 1 / 64
# Each pass rescans all probes, so it processes several tiles per core.
TILES_PER_CORE = 2
# Task runtime scales with the query count, however small the queries are. A tile gets more queries than a regular
# task to amortize the cost of replicating its shard.
QUERIES_PER_TASK = 20_000
QUERIES_PER_TILE = 250_000
SHARD_ROUTING_SCHEMA = "query_id bigint, shards array<int>"

# Scores one batch of probes against the index of one shard.
Scorer = Callable[[Any, pa.RecordBatch], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Probes:
    """Queries to route to shards. Each row has a ``query_id``, a payload, and optionally the ``shards`` to search.

    ``row_bytes`` is a SQL expression for a row's in-memory size. Scoring costs far more than reading, so probes are
    repartitioned evenly across ``n_tasks`` if it is set. ``stored`` means the rows are cheap to reread and do not
    need to be materialized.
    """

    rows: DataFrame
    row_bytes: str
    n_tasks: int | None = None
    stored: bool = False

    def visiting(self, shards: Column) -> Probes:
        return replace(self, rows=self.rows.withColumn("shards", shards))

    def screened_by(self, routing: DataFrame) -> Probes:
        """Route probes to all shards listed for them in ``routing`` (``SHARD_ROUTING_SCHEMA``). Drop unmatched probes."""
        shards = routing.groupBy("query_id").agg(
            F.expr("array_distinct(flatten(collect_list(shards))) AS shards")
        )
        return replace(self, rows=self.rows.drop("shards").join(shards, "query_id"))


@dataclass(frozen=True)
class SizedTable:
    """A materialized table keyed by its first column, with a SQL expression for row size and total row and byte counts."""

    rows: DataFrame
    row_bytes: str
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, row_bytes: str) -> SizedTable:
        """Materialize a table and compute its size."""
        rows, metrics = materialize_with_metrics(
            df, n_bytes=f"sum(bigint({row_bytes}))"
        )
        return cls(rows, row_bytes, metrics["rows"], metrics["n_bytes"] or 0)

    @classmethod
    def stored(cls, df: DataFrame, row_bytes: str) -> SizedTable:
        """Compute the size of a table that is cheap to reread, without materializing it."""
        n_rows, n_bytes = df.selectExpr("count(*)", f"sum(bigint({row_bytes}))").first()
        return cls(df, row_bytes, n_rows, n_bytes or 0)

    def restricted_to(self, ids: DataFrame | None) -> SizedTable:
        """Filter to rows whose id is in the single-column table ``ids``. Return all rows if ``ids`` is None."""
        key = self.rows.columns[0]
        return (
            self
            if ids is None
            else SizedTable.of(
                self.rows.join(ids.toDF(key), key, "left_semi"), self.row_bytes
            )
        )

    def without_surplus_copies(self, keep: int) -> SizedTable:
        """If any payload is heavily duplicated, retain only the ``keep`` smallest ids for each distinct payload.

        Duplicates have equal scores and ties are broken by smallest id, so the rest cannot be in any query's top ``keep``.
        """
        key, *payload = self.rows.columns
        hashed = self.rows.withColumn(
            "_digest", F.array(F.xxhash64(*payload), F.xxhash64(F.lit(1), *payload))
        )
        if hashed.groupBy("_digest").count().filter(f"count > {4 * keep}").isEmpty():
            return self
        return SizedTable.of(
            top_k_per_key(hashed, ["_digest"], [key], keep).select(key, *payload),
            self.row_bytes,
        )

    def drawn(self, size: int) -> DataFrame:
        """Return a deterministic sample of about ``size`` rows, selected by hashing the id."""
        return self.rows.filter(
            f"pmod(xxhash64({self.rows.columns[0]}, {size}), {max(self.n_rows, 1)}L) < {size}"
        )

    def sample(self, size: int) -> pa.Table:
        """Collect the ``drawn`` sample as an Arrow table, capped at ``2 * size`` rows and sorted by id."""
        return (
            self.drawn(size)
            .limit(2 * size)
            .toArrow()
            .sort_by(self.rows.columns[0])
            .combine_chunks()
        )

    def as_probes(self) -> Probes:
        spark = self.rows.sparkSession
        queries = self.rows.withColumnRenamed(self.rows.columns[0], "query_id")
        n_tasks = max(
            task_count(spark, self.n_bytes, shard_bytes(spark)),
            math.ceil(self.n_rows / QUERIES_PER_TASK),
        )
        return Probes(queries, self.row_bytes, n_tasks)


@dataclass
class Shards:
    """Candidates assigned to ``count`` shards by a ``shard`` column, with a function that builds each shard's index.

    A single shard is indexed once and broadcast. Multiple shards are co-partitioned with the queries routed to them,
    and hot shards are replicated across as many tasks as their query load requires.
    """

    members: DataFrame
    count: int
    build_index: Callable[[pa.Table], Any] = field(repr=False)

    @classmethod
    def by_hash(
        cls, members: DataFrame, n_bytes: int, build_index: Callable[[pa.Table], Any]
    ) -> Shards:
        """Shard a table of ``n_bytes`` by hashing its first column."""
        n_shards = max(1, math.ceil(n_bytes / shard_bytes(members.sparkSession)))
        return cls(
            members.withColumn("shard", _hash_bucket(members[0], n_shards)),
            n_shards,
            build_index,
        )

    def search(
        self,
        probes: Probes,
        score: Scorer,
        schema: str,
        marked: DataFrame | None = None,
    ) -> DataFrame:
        """Score each probe against its target shards, or against all shards by default.

        ``marked`` contains (``query_id``, ``item_id``) pairs. Each probe receives its pairs for the current shard in a
        ``marked`` column, as a bitmap over member positions in id order. If the pairs are distinct, they may have
        payload columns, in which case the column is a list of structs of ``position`` and those columns.
        """
        if marked is not None and not _payload_columns(marked):
            score = partial(_score_in_chunks, score)
        return (self._search_broadcast if self.count == 1 else self._search_tiles)(
            probes, score, schema, marked
        )

    def best(self, hits: DataFrame, k: int) -> DataFrame:
        """Merge the per-shard ranked results into each query's overall top ``k``."""
        return hits if self.count == 1 else top_k_hits(hits, k)

    @cached_property
    def _broadcast_index(self) -> Broadcast | None:
        table = self.members.drop("shard").toArrow()
        return (
            self.members.sparkSession.sparkContext.broadcast(self.build_index(table))
            if table.num_rows
            else None
        )

    def _located(self, pairs: DataFrame) -> DataFrame:
        """Convert pairs to rows of ``query_id``, ``shard`` and ``entry``, an element of the ``marked`` list."""
        position = (
            F.row_number().over(Window.partitionBy("shard").orderBy("item_id")) - 1
        )
        indexed_pairs = pairs.join(
            self.members.select("item_id", "shard", position.alias("position")),
            "item_id",
        )
        if payload := _payload_columns(pairs):
            return indexed_pairs.select(
                "query_id", "shard", F.struct("position", *payload).alias("entry")
            )
        return build_bitmap_words(
            indexed_pairs, ["query_id", "shard"]
        ).withColumnRenamed("word", "entry")

    def _search_broadcast(
        self, probes: Probes, score: Scorer, schema: str, marked: DataFrame | None
    ) -> DataFrame:
        index = self._broadcast_index
        if index is None:
            return create_small_dataframe(probes.rows.sparkSession, [], schema)
        repartition_args = (
            (probes.n_tasks, "query_id") if probes.n_tasks else ("query_id",)
        )
        rows = (
            probes.rows.repartition(*repartition_args)
            if probes.n_tasks
            else probes.rows
        )
        if marked is not None:
            rows = _join_marked_lists(
                rows,
                _aggregate_marked_lists(
                    self._located(marked).repartition(*repartition_args), ["query_id"]
                ),
            )
        return map_batches(
            rows.drop("shards"), lambda batch: score(index.value, batch), schema
        )

    def _search_tiles(
        self, probes: Probes, score: Scorer, schema: str, marked: DataFrame | None
    ) -> DataFrame:
        """Search in tiles. Each tile is one task with a replica of one shard and up to a shard's worth of its probes.

        Exploding probes by shard can multiply their size many times over. In that case the tiles run in several
        passes, with only one pass's data on disk at a time.
        """
        spark = probes.rows.sparkSession
        visit_bytes_sql = probes.row_bytes
        targets = (
            "shards"
            if "shards" in probes.rows.columns
            else f"sequence(0, {self.count - 1})"
        )
        rows = probes.rows if probes.stored else materialize(probes.rows)
        visits = rows.withColumn("shard", F.expr(f"explode({targets})")).drop("shards")
        if marked is not None:
            visits = _join_marked_lists(
                visits,
                materialize(
                    _aggregate_marked_lists(
                        self._located(marked), ["query_id", "shard"]
                    )
                ),
            )
            visit_bytes_sql += " + 8 * size(marked)"
        shard_stats = (
            visits.groupBy("shard")
            .agg(F.expr(f"sum(bigint({visit_bytes_sql}))"), F.count("*"))
            .collect()
        )
        bytes_by_shard = {shard: n_bytes for shard, n_bytes, _ in shard_stats}
        if not bytes_by_shard:
            return create_small_dataframe(spark, [], schema)
        total_bytes = sum(bytes_by_shard.values())
        tile_bytes = total_bytes / task_count(spark, total_bytes, shard_bytes(spark))
        tile_counts = [
            max(math.ceil(n / QUERIES_PER_TILE), round(n_bytes / tile_bytes))
            for _, n_bytes, n in shard_stats
        ]
        tile_ranges = create_small_dataframe(
            spark,
            zip(bytes_by_shard, accumulate([0, *tile_counts]), tile_counts),
            "shard int, first int, n_tiles int",
        )

        def run_pass(tiles: slice) -> DataFrame:
            def assign_tiles(df: DataFrame, tile_expr: str) -> DataFrame:
                rows = df.join(F.broadcast(tile_ranges), "shard").selectExpr(
                    *df.columns, f"{tile_expr} AS block"
                )
                return rows.filter(
                    f"block >= {tiles.start} AND block < {tiles.stop}"
                ).drop("shard")

            replicas = assign_tiles(
                self.members, "explode(sequence(first, first + n_tiles - 1))"
            )
            pass_probes = assign_tiles(
                visits, "first + int(pmod(xxhash64(query_id, shard), n_tiles))"
            )
            return probe_blocks(
                replicas,
                pass_probes,
                tiles.stop - tiles.start,
                self.build_index,
                score,
                schema,
            )

        n_tiles = sum(tile_counts)
        n_cores = task_count(spark)
        replicated_bytes = sum(
            n // QUERIES_PER_TILE for *_, n in shard_stats
        ) * shard_bytes(spark)
        n_passes = shuffle_pass_count(
            spark, max(total_bytes, replicated_bytes) / TILES_PER_CORE, self.count
        )
        passes = list(
            chunk_slices(n_tiles, n_cores * math.ceil(n_tiles / (n_passes * n_cores)))
        )
        return (
            run_pass(passes[0])
            if len(passes) == 1
            else materialize_sequentially(spark, map(run_pass, passes))
        )


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Rank scored pairs and return the top ``k`` for each query."""
    return top_k_per_key(
        hits.drop("rank"), ["query_id"], [rank_key("score").desc(), "item_id"], k
    )


def should_broadcast_queries(queries: SizedTable, items: SizedTable) -> bool:
    """Return whether the queries are small enough to broadcast and the items would otherwise be shuffled into shards."""
    max_shard_bytes = shard_bytes(items.rows.sparkSession)
    return (
        0 < queries.n_bytes <= SMALL_QUERY_SET_RATIO * max_shard_bytes
        and items.n_bytes > max_shard_bytes
    )


def search_by_scan(
    queries: pa.Table, items: DataFrame, scorer: Scorer, k: int
) -> DataFrame:
    """Return each query's top ``k`` by broadcasting a small query set and scanning the items without shuffling them."""
    broadcast_queries = items.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    def search_batch(members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for probes in broadcast_queries.value.to_batches():
            yield from scorer(pa.table(members), probes)

    return top_k_hits(map_batches(items, search_batch, HIT_SCHEMA), k)


def build_shard_routing(
    probes: pa.RecordBatch, rows: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Build a ``SHARD_ROUTING_SCHEMA`` batch from (probe index, target shard) pairs. ``rows`` must be in ascending order."""
    probe_indices, rows = np.unique(rows, return_inverse=True)
    shard_lists = to_lists(rows, shards.astype(np.int32), len(probe_indices))
    return pa.record_batch(
        {"query_id": probes["query_id"].take(probe_indices), "shards": shard_lists}
    )


def _payload_columns(pairs: DataFrame) -> list[str]:
    return pairs.drop("query_id", "item_id").columns


def _score_in_chunks(
    score: Scorer, index: Any, probes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batch_by_bitmap_size(probes, "marked"):
        yield from score(index, chunk)


def _aggregate_marked_lists(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(F.collect_list("entry").alias("marked"))


def _join_marked_lists(rows: DataFrame, marked_lists: DataFrame) -> DataFrame:
    return rows.join(marked_lists, marked_lists.columns[:-1], "left").withColumn(
        "marked", F.expr("coalesce(marked, array())")
    )


def _hash_bucket(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
