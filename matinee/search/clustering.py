"""K-means clustering for dense search. The cell count scales with the table to roughly match the rows per cell."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import functions as F

from matinee.runtime.arrays import from_matrix, to_matrix, with_computed_columns
from matinee.runtime.scratch import temporary_table
from matinee.runtime.tasks import shard_bytes
from matinee.search.cells import RINGS_PER_CELL, Cells, SearchConfig
from matinee.search.shards import AUDIT_SAMPLE_SIZE, SizedTable

SAMPLES_PER_CELL = 16
CELLS_PER_FIT = 256
CELLS_PER_REGION = 64
RING_BYTES = 40


def fit_cells(
    items: SizedTable, rules: SearchConfig, n_cells: int | None = None
) -> Cells:
    """Fit cells by running k-means on a sample.

    Large cell counts are fitted hierarchically: coarse *regions* first, then each region's cells in separate tasks.

    ``n_cells`` defaults to the square root of the row count. Centroids and their rings are collected and sent to
    every task, so the default is capped at what fits in one shard. Beyond that cap, the cells get larger instead.
    """
    cell_bytes = 2 * items.n_bytes // items.n_rows + RING_BYTES * (RINGS_PER_CELL + 1)
    max_cells = max(CELLS_PER_FIT, shard_bytes(items.rows.sparkSession) // cell_bytes)
    n_cells = n_cells or min(math.isqrt(items.n_rows), max_cells)
    sample_size = max(AUDIT_SAMPLE_SIZE, SAMPLES_PER_CELL * n_cells)
    if n_cells <= CELLS_PER_FIT:
        return Cells.fit(rules.vectors(items.sample(sample_size)), n_cells, rules)
    regions = fit_cells(items, rules, math.ceil(n_cells / CELLS_PER_REGION))

    def fit_group(group: pa.Table) -> pa.Table:
        cells = Cells.fit(
            rules.vectors(group.sort_by("item_id")),
            math.ceil(len(group) * n_cells / sample_size),
            rules,
        )
        return pa.table({"centre": from_matrix(cells.centres)})

    assigned = with_computed_columns(
        items.drawn(sample_size),
        lambda batch: [regions.home(rules.vectors(batch))],
        "region bigint",
    )
    with temporary_table(assigned) as sample:
        # Salt large regions to split them into groups. Each group fits a proportional share of the cells.
        salt = F.expr(
            f"pmod(xxhash64(item_id), ceil(count / {SAMPLES_PER_CELL * CELLS_PER_FIT}))"
        )
        salted = sample.join(
            F.broadcast(sample.groupBy("region").count()), "region"
        ).withColumn("piece", salt)
        fitted = (
            salted.groupBy("region", "piece")
            .applyInArrow(fit_group, "centre array<double>")
            .toArrow()
        )
    centroids = to_matrix(fitted["centre"])
    return Cells(centroids[centroids.sum(axis=1).argsort()]).in_order()
