"""Exact and approximate top-k search over dense vectors, by dot product or cosine similarity.

Candidates are clustered into cells, and each query searches its highest-ranked cells first. Approximate search stops
there, using a sample to estimate how many cells are needed. Exact search uses the k-th score found as a threshold and
continues only with the cell rings that could contain a better match. Within those rings, it computes an upper bound
on each score from the quantized code (see ``codes``), and the full dot product only if the bound reaches the
threshold. Codes are compact, so a query is first screened against a few code shards and then routed only to the
vector shards where some bound is high enough.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.runtime.arrays import (
    concatenated_ranges,
    from_matrix,
    map_batches,
    chunk_slices,
    create_small_dataframe,
    to_lists,
    with_computed_columns,
)
from matinee.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_in_passes,
)
from matinee.runtime.tasks import run_concurrently, shard_bytes, shuffle_pass_count
from matinee.search.cells import (
    AFFINITIES_PER_STEP,
    MIN_TILE_ROWS,
    CELL_ASSIGNMENT_SCHEMA,
    CellIndex,
    Cells,
    QuantizedRingIndex,
    SearchConfig,
)
from matinee.search.clustering import fit_cells
from matinee.search.codes import (
    CODE_SCHEMA,
    CODEBOOK_SAMPLE_SIZE,
    Codebook,
    QuantizedShard,
)
from matinee.search.costs import SearchCosts
from matinee.search.selection import (
    EXCLUDED_SCORE,
    HIT_SCHEMA,
    select_top_k_candidates,
    get_probe_thresholds,
)
from matinee.search.shards import (
    AUDIT_SAMPLE_SIZE,
    SHARD_ROUTING_SCHEMA,
    Probes,
    Shards,
    SizedTable,
    should_broadcast_queries,
    top_k_hits,
    search_by_scan,
)

logger = logging.getLogger(__name__)

ROW_OVERHEAD_BYTES = 32
# Task memory used by a quantized member's ring, page and shard assignment.
CELL_ASSIGNMENT_BYTES = 64
EXACT_FIRST_CELLS = 2
# Encoding a vector takes about as long as scoring it against this many queries.
MIN_QUERIES_FOR_CODES = 1024
# Approximate number of times a search shuffles or writes each query and each excluded pair.
COPIES_PER_SEARCH = 8
PAIR_BYTES = 16
# Limit the number of passes, since each one scans all queries and excluded pairs.
MAX_TURNS = 8


@dataclass(frozen=True)
class VectorPacking:
    """Compact encoding used to store and shuffle vectors of ``width`` values. Tasks decode it with ``unpack``."""

    width: int
    unpack: Callable[[pa.Array], np.ndarray]

    def unpacked(self, table: SizedTable) -> SizedTable:
        def unpack_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            return [from_matrix(self.unpack(batch["vector"]))]

        return replace(
            table,
            rows=with_computed_columns(
                table.rows, unpack_batch, "vector array<double>", drop=("vector",)
            ),
        )


def nearest_neighbors(
    vectors: DataFrame,
    k: int,
    recall: float = 1.0,
    only: DataFrame | None = None,
    costs: SearchCosts | None = None,
    packing: VectorPacking | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbors by cosine similarity, excluding the row itself.

    ``vectors`` has an id column and a column of non-zero vectors of equal dimension. A ``recall`` below 1 is the
    target fraction of true neighbors to find; scores are always exact. ``only`` is an optional table of ids that
    restricts which rows are queried. If ``packing`` is given, the input vectors must be in that packed format.
    """
    rows, metrics = materialize_with_metrics(
        vectors.toDF("item_id", "vector"),
        n_values="coalesce(sum(bigint(size(vector))), 0)",
        fits_float="bool_and(vector = vector::array<float>)",
    )
    # Shuffle vectors as float32 when the cast is lossless. Dot products are always computed in float64.
    if metrics["fits_float"] and not packing:
        rows = rows.selectExpr("item_id", "vector::array<float> AS vector")
    n_bytes = (
        ROW_OVERHEAD_BYTES * metrics["rows"] + _value_bytes(rows) * metrics["n_values"]
    )
    table = SizedTable(rows, _row_bytes_sql(rows), metrics["rows"], n_bytes)
    rules = SearchConfig(k, cosine=True, skip_self=True)
    if packing:
        # Size shards by the unpacked vectors, since those are what a task holds in memory.
        row_bytes = ROW_OVERHEAD_BYTES + 8 * packing.width
        table = replace(
            table, row_bytes=str(row_bytes), n_bytes=row_bytes * table.n_rows
        )
    queries = table.restricted_to(only)
    items = table.without_surplus_copies(k + 1)
    if packing and items.n_bytes > shard_bytes(rows.sparkSession):
        rules = replace(rules, unpack=packing.unpack)
    elif packing:
        queries = packing.unpacked(queries)
        items = packing.unpacked(items)
    return _search(queries, items, rules, recall, None, costs)


def top_k_by_cosine(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest items by cosine similarity.

    Both inputs have an id and a non-zero vector. ``items`` should already be materialized.
    """
    queries, items = queries.toDF("query_id", "vector"), items.toDF("item_id", "vector")
    sized_tables = run_concurrently(
        queries.sparkSession,
        lambda: SizedTable.of(queries, _row_bytes_sql(queries)),
        lambda: SizedTable.stored(items, _row_bytes_sql(items)).without_surplus_copies(
            k
        ),
    )
    return _search(*sized_tables, SearchConfig(k, cosine=True), 1.0, None, None)


def top_k_by_dot_product(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    recall: float = 1.0,
    costs: SearchCosts | None = None,
) -> DataFrame:
    """Return each query's top ``k`` items by dot product, omitting the ``excluded`` id pairs.

    ``queries`` and ``items`` are materialized tables with an id and a vector. See ``nearest_neighbors`` for ``recall``.
    Large query sets run against one index in several passes, with only one pass's intermediate data on disk at a time.
    """
    spark = queries.sparkSession
    inputs = [queries.toDF("query_id", "vector"), items.toDF("item_id", "vector")]
    excluded = None if excluded is None else excluded.toDF("query_id", "item_id")
    query_table, item_table, n_excluded = run_concurrently(
        spark,
        *[partial(SizedTable.stored, df, _row_bytes_sql(df)) for df in inputs],
        lambda: 0 if excluded is None else excluded.count(),
    )
    n_bytes = query_table.n_bytes + PAIR_BYTES * n_excluded
    # Each pass may copy all items, so never make a pass smaller than the item table.
    n_passes = min(
        MAX_TURNS,
        shuffle_pass_count(spark, COPIES_PER_SEARCH * n_bytes),
        n_bytes // max(1, item_table.n_bytes),
    )
    return _search(
        query_table,
        item_table,
        SearchConfig(k),
        recall,
        excluded,
        costs,
        max(1, n_passes),
    )


@dataclass(frozen=True)
class ShardLayout:
    """Mapping from cells to shards. Small cells share a shard, and large cells are hash-partitioned across several."""

    cells: Cells
    rings: pa.Table
    first_shard: np.ndarray
    n_shards: np.ndarray

    @classmethod
    def measure(
        cls, members: DataFrame, cells: Cells, rows_per_shard: int
    ) -> ShardLayout:
        agg_exprs = [
            "min(along) AS along_min",
            "max(along) AS along_max",
            "max(across) AS across_max",
            "count(*) AS n",
        ]
        rings = members.groupBy("cell", "ring").agg(*map(F.expr, agg_exprs)).toArrow()
        cell_sizes = np.bincount(
            rings["cell"].to_numpy(), rings["n"].to_numpy(), len(cells)
        )
        n_shards = np.ceil(cell_sizes / rows_per_shard).astype(int)
        first_shard = np.zeros(len(cells), int)
        n_allocated = 0
        free_capacity = 0
        for cell in np.flatnonzero(cell_sizes):
            if cell_sizes[cell] > free_capacity:
                n_allocated = n_allocated + n_shards[cell]
                free_capacity = rows_per_shard
            first_shard[cell], free_capacity = (
                n_allocated - n_shards[cell],
                free_capacity - cell_sizes[cell],
            )
        return cls(cells, rings, first_shard, n_shards)

    @property
    def count(self) -> int:
        return int((self.first_shard + self.n_shards).max())

    def assign(self, members: DataFrame) -> DataFrame:
        shard_ranges = zip(
            range(len(self.cells)), self.first_shard.tolist(), self.n_shards.tolist()
        )
        shard_lookup = F.broadcast(
            create_small_dataframe(
                members.sparkSession, shard_ranges, "cell int, first int, n_shards int"
            )
        )
        shard_expr = "int(first + pmod(xxhash64(item_id), n_shards)) AS shard"
        return members.join(shard_lookup, "cell").selectExpr(
            *members.columns, shard_expr
        )

    def route(self, probes: DataFrame, rules: SearchConfig, n_cells: int) -> DataFrame:
        """Add a ``shards`` column listing the shards that hold each probe's top ``n_cells`` cells.

        If ``n_cells`` is 0, list the shards of all rings whose upper bound reaches the probe's ``floor``.
        """

        def find_shards(batch: pa.RecordBatch) -> pa.Array:
            queries = rules.vectors(batch)
            if n_cells:
                top_cells = self.cells.by_promise(queries, n_cells)
                rows = np.arange(len(queries)).repeat(top_cells.shape[1])
                cells = top_cells.ravel()
            else:
                rings, rows = np.nonzero(
                    self.cells.reaches(queries, get_probe_thresholds(batch), self.rings)
                )
                cells = self.rings["cell"].to_numpy()[rings]
            should_visit = np.zeros((len(queries), self.count), bool)
            shard_counts = self.n_shards[cells]
            should_visit[
                rows.repeat(shard_counts),
                concatenated_ranges(self.first_shard[cells], shard_counts),
            ] = True
            rows, shards = np.nonzero(should_visit)
            return to_lists(rows, shards.astype(np.int32), len(queries))

        def route_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            chunks = chunk_slices(
                batch.num_rows, AFFINITIES_PER_STEP // max(len(self.rings), self.count)
            )
            return [pa.concat_arrays([find_shards(batch[chunk]) for chunk in chunks])]

        return with_computed_columns(probes, route_batch, "shards array<int>")


def _value_bytes(rows: DataFrame) -> int:
    return 4 if dict(rows.dtypes)["vector"] == "array<float>" else 8


def _row_bytes_sql(rows: DataFrame) -> str:
    return f"{ROW_OVERHEAD_BYTES} + {_value_bytes(rows)} * size(vector)"


def _search(
    queries: SizedTable,
    items: SizedTable,
    rules: SearchConfig,
    recall: float,
    excluded: DataFrame | None,
    costs: SearchCosts | None,
    n_passes: int = 1,
) -> DataFrame:
    spark = items.rows.sparkSession
    if not items.n_rows or not queries.n_rows:
        return create_small_dataframe(spark, [], HIT_SCHEMA)
    fits_one_shard = items.n_bytes <= shard_bytes(spark)
    exact = recall == 1
    costs = costs or SearchCosts(spark)
    if exact and excluded is None and should_broadcast_queries(queries, items):
        return search_by_scan(
            queries.as_probes().rows.toArrow(),
            items.rows,
            partial(_brute_force_top_k, rules, costs),
            rules.k,
        )
    should_quantize = exact and queries.n_rows >= MIN_QUERIES_FOR_CODES
    cells, codebook = run_concurrently(
        spark,
        lambda: fit_cells(items, rules),
        lambda: (
            _fit_codebook(items, rules, fits_one_shard) if should_quantize else None
        ),
    )

    def compute_index_columns(batch: pa.RecordBatch) -> list:
        vectors = rules.vectors(batch)
        return [*cells.place(vectors), *(codebook.encode(vectors) if codebook else [])]

    members = with_computed_columns(
        items.rows,
        compute_index_columns,
        (
            f"{CELL_ASSIGNMENT_SCHEMA}, {CODE_SCHEMA}"
            if codebook
            else CELL_ASSIGNMENT_SCHEMA
        ),
    )
    build_index = partial(CellIndex, cells=cells, rules=rules, codebook=codebook)
    if not fits_one_shard:
        members = materialize(members)
    n_initial_cells = (
        EXACT_FIRST_CELLS
        if exact
        else _estimate_cells_for_recall(
            queries, members, cells, rules, recall, excluded
        )
    )
    if fits_one_shard:
        layout = None
        shards = Shards.by_hash(members, items.n_bytes, build_index)
    else:
        layout = ShardLayout.measure(
            members, cells, max(1, shard_bytes(spark) * items.n_rows // items.n_bytes)
        )
        shards = Shards(layout.assign(members), layout.count, build_index)
    index = _SearchIndex(
        items, shards, layout, codebook, rules, n_initial_cells, exact, costs
    )
    if n_passes == 1:
        return index.search(queries.as_probes(), excluded)

    def run_pass(pass_index: int) -> DataFrame:
        pass_filter = (
            f"pmod(xxhash64(bigint(query_id), 'turn'), {n_passes}) = {pass_index}"
        )
        estimated_sizes = queries.n_rows // n_passes, queries.n_bytes // n_passes
        pass_queries = SizedTable(
            queries.rows.filter(pass_filter), queries.row_bytes, *estimated_sizes
        )
        return index.search(
            pass_queries.as_probes(),
            None if excluded is None else excluded.filter(pass_filter),
        )

    return materialize_in_passes(spark, n_passes, run_pass)


@dataclass(frozen=True)
class _SearchIndex:
    """An item index that can be reused across searches. ``layout`` is None when the items fit in one shard."""

    items: SizedTable
    shards: Shards
    layout: ShardLayout | None
    codebook: Codebook | None
    rules: SearchConfig
    first_cells: int
    exact: bool
    costs: SearchCosts

    def search(self, probes: Probes, excluded: DataFrame | None) -> DataFrame:
        shards = self.shards
        layout = self.layout
        rules = self.rules
        n_initial_cells = self.first_cells

        def search_shards(
            rows: DataFrame, n_cells: int, complete_below: int, stored: bool = False
        ) -> DataFrame:
            scorer = partial(
                CellIndex.search,
                n_cells=n_cells,
                complete_below=complete_below,
                costs=self.costs,
            )
            return shards.search(
                replace(probes, rows=rows, stored=stored), scorer, HIT_SCHEMA, excluded
            )

        # Approximate search also falls back to a complete search when its cells yield fewer than k candidates.
        always_complete = rules.k + 1
        complete_if_underfilled = rules.k
        never_complete = 0
        if layout is None:
            return search_shards(
                probes.rows,
                n_initial_cells,
                always_complete if self.exact else complete_if_underfilled,
            )

        # Search the best cell's shards first, so that other shards only return hits that improve on those results.
        initial_probes, probe_metrics = materialize_with_metrics(
            layout.route(probes.rows, rules, n_initial_cells if self.exact else 1)
        )
        initial_hits = shards.best(
            search_shards(initial_probes, n_initial_cells, never_complete, stored=True),
            rules.k,
        )
        initial_hits, hit_metrics = materialize_with_metrics(
            initial_hits, n_full=f"count_if(rank = {rules.k})"
        )
        thresholds = initial_hits.filter(f"rank = {rules.k}").selectExpr(
            "query_id", "score AS floor"
        )
        if not self.exact:
            remaining = initial_probes.withColumnRenamed("shards", "homes").join(
                thresholds, "query_id"
            )
            remaining = layout.route(remaining, rules, n_initial_cells).withColumn(
                "shards", F.array_except("shards", "homes")
            )
            additional_hits = search_shards(
                remaining.filter("size(shards) > 0").drop("homes"),
                n_initial_cells,
                never_complete,
            )
            if hit_metrics["n_full"] < probe_metrics["rows"]:
                underfilled = layout.route(
                    probes.rows.join(thresholds, "query_id", "left_anti"), rules, 0
                )
                initial_hits = initial_hits.join(
                    thresholds, "query_id", "left_semi"
                ).unionByName(search_shards(underfilled, 0, always_complete))
            return top_k_hits(initial_hits.unionByName(additional_hits), rules.k)

        pending = probes.rows.join(thresholds, "query_id", "left")
        routed = replace(probes, rows=layout.route(pending, rules, 0))
        if self.codebook and rules.unpack:
            pending_probes = replace(probes, rows=pending)
            routed = pending_probes.screened_by(self._screen_rings(pending_probes))
        elif self.codebook:
            code_bytes = self.items.n_rows * (
                ROW_OVERHEAD_BYTES + len(self.codebook.points)
            )
            routing = _prune_shards(
                routed,
                shards,
                max(1, self.items.n_bytes // code_bytes),
                self.codebook,
                rules,
                self.costs,
            )
            routed = replace(probes, rows=pending).screened_by(routing)
        return shards.best(search_shards(routed.rows, 0, always_complete), rules.k)

    def _screen_rings(self, probes: Probes) -> DataFrame:
        """Return the shards that each packed probe must search.

        Packed vectors are smaller than their projected heads, so they are shuffled as they are.
        """
        member_bytes = (
            ROW_OVERHEAD_BYTES + CELL_ASSIGNMENT_BYTES + len(self.codebook.points)
        )
        shards_per_group = max(
            1, self.items.n_bytes // (self.items.n_rows * member_bytes)
        )
        codes = self.shards.members.drop("item_id", "vector").withColumnRenamed(
            "shard", "home"
        )
        codes = codes.withColumn("shard", F.expr(f"int(home div {shards_per_group})"))
        build_index = partial(
            QuantizedRingIndex, cells=self.layout.cells, codebook=self.codebook
        )
        code_shards = Shards(
            codes, -(-self.shards.count // shards_per_group), build_index
        )
        return code_shards.search(
            probes,
            partial(QuantizedRingIndex.screen, rules=self.rules, costs=self.costs),
            SHARD_ROUTING_SCHEMA,
        )


def _brute_force_top_k(
    rules: SearchConfig, costs: SearchCosts, members: pa.Table, probes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(members["item_id"].to_numpy(), kind="stable")
    item_ids = members["item_id"].to_numpy()[order]
    vectors = rules.vectors(members)[order]
    costs.add(visits=probes.num_rows, products=probes.num_rows * members.num_rows)
    for chunk in chunk_slices(probes.num_rows, MIN_TILE_ROWS):
        query_ids = probes[chunk]["query_id"].to_numpy()
        scores = rules.vectors(probes[chunk]) @ vectors.T
        if rules.skip_self:
            scores[query_ids[:, None] == item_ids] = EXCLUDED_SCORE
        yield select_top_k_candidates(scores, rules.k).best(rules.k).to_batch(
            query_ids, item_ids
        )


def _fit_codebook(
    items: SizedTable, rules: SearchConfig, fits_one_shard: bool
) -> Codebook | None:
    """Fit a codebook on a sample. Return None if it would neither reduce shard visits nor halve the computation."""
    sample = rules.vectors(items.sample(CODEBOOK_SAMPLE_SIZE))
    return Codebook.fit(
        sample, max_width=sample.shape[1] // 2 if fits_one_shard else None
    )


def _prune_shards(
    probes: Probes,
    shards: Shards,
    shards_per_group: int,
    codebook: Codebook,
    rules: SearchConfig,
    costs: SearchCosts,
) -> DataFrame:
    """Prune each probe's ``shards`` using quantized codes. One code shard covers ``shards_per_group`` vector shards."""
    codes = shards.members.selectExpr(
        "code", "missed", "shard AS home", f"int(shard div {shards_per_group}) AS shard"
    )
    code_shards = Shards(
        codes,
        -(-shards.count // shards_per_group),
        partial(QuantizedShard, codebook=codebook),
    )

    def project_queries(batch: pa.RecordBatch) -> list:
        heads, scales = codebook.queries(rules.vectors(batch))
        return [from_matrix(heads), scales]

    rows = with_computed_columns(
        probes.rows, project_queries, "head array<float>, unit double", drop=("vector",)
    )
    targets = F.expr(
        f"explode(array_distinct(transform(shards, shard -> int(shard div {shards_per_group}))))"
    )
    # Keep only the candidate shards covered by each row's target code shard.
    candidates = F.expr(
        f"filter(shards, shard -> shard div {shards_per_group} = target)"
    )
    rows = rows.withColumn("target", targets).withColumn("candidates", candidates)
    code_probes = Probes(
        rows,
        f"{ROW_OVERHEAD_BYTES} + 4 * (size(head) + size(candidates))",
        probes.n_tasks,
    )
    return code_shards.search(
        code_probes.visiting(F.array("target")),
        partial(QuantizedShard.screen, costs=costs),
        SHARD_ROUTING_SCHEMA,
    )


def _estimate_cells_for_recall(
    queries: SizedTable,
    members: DataFrame,
    cells: Cells,
    rules: SearchConfig,
    recall: float,
    excluded: DataFrame | None,
) -> int:
    """Estimate how many cells each query must search to reach ``recall``, using the true neighbors of a query sample."""
    sample = queries.sample(AUDIT_SAMPLE_SIZE)
    sample_ids = sample[0].to_numpy()
    vectors = rules.vectors(sample)
    cell_ranks = (
        np.argsort(cells.by_promise(vectors, len(cells)), axis=1).astype(np.int32) + 1
    )

    def find_top_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, columns, scores = select_top_k_candidates(
            vectors @ rules.vectors(batch).T, 2 * rules.k
        )
        item_ids = batch["item_id"].to_numpy()[columns]
        depths = cell_ranks[rows, batch["cell"].to_numpy()[columns]]
        yield pa.record_batch(
            {
                "query_id": sample_ids[rows],
                "item_id": item_ids,
                "score": scores,
                "depth": depths,
            }
        )

    pairs = map_batches(
        members,
        find_top_pairs,
        "query_id bigint, item_id bigint, score double, depth int",
    )
    if rules.skip_self:
        pairs = pairs.filter("query_id != item_id")
    if excluded is not None:
        sample_exclusions = excluded.filter(
            f"query_id IN ({', '.join(map(str, sample_ids))})"
        )
        pairs = pairs.join(
            sample_exclusions.distinct(), ["query_id", "item_id"], "left_anti"
        )
    depths = top_k_hits(pairs, rules.k).select("depth").toArrow()["depth"].to_numpy()
    n_cells = int(np.quantile(depths, recall, method="higher")) if len(depths) else 1
    logger.info(
        "searching %d of %d cells for a recall of %.2f", n_cells, len(cells), recall
    )
    return n_cells
