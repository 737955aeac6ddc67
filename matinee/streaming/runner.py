"""Write streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from matinee.operators.moments import merge_moments, moments
from matinee.runtime.session import ship_package
from matinee.sources.stored import KeyedTable, StoredTable


def run_available_now(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the last checkpoint in ``folder``, then stop.

    Spark replays an interrupted batch with the same rows and batch ID, so ``process_batch`` must be idempotent.
    """
    ship_package(stream.sparkSession)
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def run_streaming_aggregate(
    aggregate: DataFrame, keys: list[str], folder: str
) -> DataFrame:
    """Upsert a streaming aggregation into a table and return its contents. Each batch writes only changed rows."""
    table = KeyedTable(aggregate.sparkSession, f"{folder}/table", keys)
    run_available_now(
        aggregate, folder, lambda updates, _: table.upsert(updates), mode="update"
    )
    return table.read()


def run_streaming_moments(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
    folder: str,
) -> DataFrame:
    """Maintain and return a table of ``moments`` per ``key`` for the non-key columns of ``transform(batch)``.

    Use this for values produced by a join. A streaming aggregation would disable adaptive query execution, leaving
    a single task to process a hot join key.
    """
    table = KeyedTable(stream.sparkSession, f"{folder}/table", [key])

    def compute_updated_moments(batch: DataFrame) -> DataFrame:
        values_df = transform(batch)
        batch_moments = moments(values_df, key, values_df.drop(key).columns)
        return (
            merge_moments(batch_moments, table.lookup(batch_moments.select(key)))
            if table.exists()
            else batch_moments
        )

    run_available_now(
        stream,
        folder,
        lambda batch, batch_id: append_idempotent(
            table, batch_id, lambda: compute_updated_moments(batch)
        ),
    )
    return table.read()


def append_idempotent(
    table: StoredTable, batch_id: int, build_rows: Callable[[], DataFrame]
) -> None:
    """Append a batch's rows (an upsert for a keyed table), unless an interrupted run already committed the batch."""
    if table.notes().get("batch_no", -1) < batch_id:
        table.append(build_rows(), {"batch_no": batch_id})
