"""Processing of rows partitioned by block ID, with one task per block.

Iterative jobs serialize each block once into a binary ``payload`` of NumPy arrays, so later passes avoid
row-by-row conversion. Payloads are only read by the application that wrote them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matinee.runtime.arrays import release_freed_memory
from matinee.runtime.session import ship_package

Summary = TypeVar("Summary")
Batches = Iterator[pa.RecordBatch]

BLOCK_SCHEMA = "block int, payload binary"
SUMMARIES_PER_MERGE = 16


def serialize_blocks(blocks: Iterable[tuple[int, Any]]) -> pa.RecordBatch:
    """Serialize (block ID, contents) pairs into a record batch with ``BLOCK_SCHEMA``."""
    pairs = list(blocks)
    payloads = [
        pickle.dumps(contents, pickle.HIGHEST_PROTOCOL) for _, contents in pairs
    ]
    return pa.record_batch(
        {
            "block": pa.array([block_id for block_id, _ in pairs], pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack(rows: pa.RecordBatch | pa.Table) -> Iterator[Any]:
    return (pickle.loads(payload.as_buffer()) for payload in rows["payload"])


def map_blocks(
    df: DataFrame,
    n_blocks: int,
    block_fn: Callable[[int, Batches], Batches],
    schema: str,
    order: str | None = None,
) -> DataFrame:
    """Partition by ``block`` and stream each block's rows to a single ``block_fn`` call in its own task.

    The caller must assign block IDs so that the state ``block_fn`` retains for a block fits in memory.
    """
    ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        first_batch = next((batch for batch in batches if batch.num_rows), None)
        if first_batch is not None:
            yield from block_fn(
                first_batch["block"][0].as_py(), chain([first_batch], batches)
            )
            release_freed_memory()

    blocks_df = df.repartitionById(n_blocks, "block")
    return (blocks_df.sortWithinPartitions(order) if order else blocks_df).mapInArrow(
        process_partition, schema
    )


def probe_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    n_blocks: int,
    build_fn: Callable[[pa.Table], Any],
    probe_fn: Callable[[Any, pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """For each ``block``, index ``build_df`` with ``build_fn``, then call ``probe_fn`` on each ``probe_df`` batch.

    Unlike a cogroup, this does not hold the probe side or the full result in memory.
    """
    build_cols, probe_cols = (df.drop("block").columns for df in (build_df, probe_df))

    def placeholder_exprs(df: DataFrame) -> list[str]:
        # Use empty arrays because Spark takes quadratic time to convert a long run of null arrays to Arrow.
        dtypes = [dtype for _, dtype in df.drop("block").dtypes]
        return [
            f"cast({'array()' if dtype.startswith('array') else 'NULL'} AS {dtype})"
            for dtype in dtypes
        ]

    padded_build_df = build_df.selectExpr(
        *build_cols, *placeholder_exprs(probe_df), "block", "false"
    )
    union_df = padded_build_df.union(
        probe_df.selectExpr(*placeholder_exprs(build_df), *probe_cols, "block", "true")
    )
    columns = [f"_{i}" for i in range(len(build_cols) + len(probe_cols))]

    def process_block(_: int, batches: Batches) -> Batches:
        build_batches, index = [], None
        for batch in batches:
            n_build_rows = batch["is_streamed"].false_count
            if n_build_rows:
                build_batches.append(
                    batch[:n_build_rows]
                    .select(columns[: len(build_cols)])
                    .rename_columns(build_cols)
                )
            if n_build_rows < batch.num_rows and build_batches:
                build_batches, index = [], build_fn(
                    pa.Table.from_batches(build_batches)
                )
                release_freed_memory()
            if n_build_rows < batch.num_rows and index is not None:
                probes = (
                    batch[n_build_rows:]
                    .select(columns[len(build_cols) :])
                    .rename_columns(probe_cols)
                )
                yield from probe_fn(index, probes)

    return map_blocks(
        union_df.toDF(*columns, "block", "is_streamed"),
        n_blocks,
        process_block,
        schema,
        order="is_streamed",
    )


def tree_aggregate(
    df: DataFrame,
    max_tasks: int,
    batch_fn: Callable[[pa.RecordBatch], Iterable[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    finalize: Callable[[Summary], Any] | None = None,
) -> Any:
    """Merge the fixed-size partial aggregates that ``batch_fn`` yields per batch. Return None if there are none.

    Partials are merged within each task and then by tree reduction, so only a few reach the driver. With
    ``finalize``, the last merge also runs in a task and only the finalized result is collected, which suits
    iterative jobs.
    """
    ship_package(df.sparkSession)

    def make_reducer(
        get_partials: Callable, n_partitions: int, finalize: Callable | None = None
    ) -> Callable:
        def reduce_partition(batches: Batches) -> Batches:
            partials = (
                partial
                for batch in batches
                if batch.num_rows
                for partial in get_partials(batch)
            )
            first = next(partials, None)
            if first is not None:
                total = reduce(merge, partials, first)
                yield serialize_blocks(
                    [
                        (
                            TaskContext.get().partitionId() % n_partitions,
                            finalize(total) if finalize else total,
                        )
                    ]
                )

        return reduce_partition

    n_tasks, stage_df, get_partials = max_tasks, df.coalesce(max_tasks), batch_fn
    while n_tasks > SUMMARIES_PER_MERGE:
        n_tasks = math.ceil(n_tasks / SUMMARIES_PER_MERGE)
        stage_df = stage_df.mapInArrow(
            make_reducer(get_partials, n_tasks), BLOCK_SCHEMA
        ).repartitionById(n_tasks, "block")
        get_partials = unpack
    if finalize and n_tasks > 1:
        stage_df = stage_df.mapInArrow(
            make_reducer(get_partials, n_tasks), BLOCK_SCHEMA
        )
        # Merge in partition order so that floating-point rounding is deterministic.
        stage_df, get_partials = (
            stage_df.repartition(1).sortWithinPartitions("block"),
            unpack,
        )
    collected = list(
        unpack(
            stage_df.mapInArrow(
                make_reducer(get_partials, 1, finalize), BLOCK_SCHEMA
            ).toArrow()
        )
    )
    return reduce(merge, collected) if collected else None
