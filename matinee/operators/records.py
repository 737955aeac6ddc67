"""Detection of record lows in a sequence, where each must fall below the previous record low by a margin.

A window function cannot express this, because each row depends on the results for earlier rows. Instead, each row
points to the first later row that *would* replace it as the record low, and the record lows are the pointer chain
starting at the first row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from matinee.operators.ordering import SEGMENT, OrderedGroups
from matinee.runtime.arrays import create_small_dataframe, with_computed_columns
from matinee.runtime.blocks import Batches
from matinee.runtime.scratch import materialize, materialize_with_metrics
from matinee.runtime.session import ship_package
from matinee.runtime.tasks import collect_at_most

# At most two keys per segment cross a segment boundary, so this allows for a million full segments.
MAX_SPLIT_PARTS = 2_000_000


def with_record_low_flags(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    factor: float,
    output_col: str,
) -> DataFrame:
    """Flag each key's first value, and each later value that is below ``factor`` times the last flagged one.

    Values must be finite. A key with too many rows for one task is split into segments, each of which is scanned
    starting at its first record low.
    """
    groups = OrderedGroups.of(df, [key], [order_col])
    if not groups.is_split:
        return _flag_sequentially(
            groups.rows, [key], order_col, value_col, factor, output_col
        )
    projected = groups.segmented.select(key, SEGMENT, order_col, value_col).toDF(
        "key", "segment", "place", "value"
    )
    joined = groups.segmented.join(
        _first_record_lows(projected, factor).toDF(*groups.parts, "_first"),
        groups.parts,
        "left",
    )
    is_candidate = F.coalesce(F.col(order_col) >= F.col("_first"), F.lit(False))
    flagged = _flag_sequentially(
        joined.where(is_candidate),
        groups.parts,
        order_col,
        value_col,
        factor,
        output_col,
    )
    return flagged.union(
        joined.where(~is_candidate).withColumn(output_col, F.lit(False))
    ).select(*df.columns, output_col)


def compute_record_low_flags(
    keys: np.ndarray, values: np.ndarray, factor: float
) -> np.ndarray:
    """Flag record lows by pointer doubling from each key's first row."""
    n = len(values)
    successors = np.append(
        _Sequences(keys, values).next_below(np.arange(n), values * factor), n
    )
    flags = np.r_[True, keys[1:] != keys[:-1], False]
    for _ in range(n.bit_length()):
        flags[successors[flags]], successors = True, successors[successors]
    return flags[:n]


@dataclass
class _Sequences:
    """Value sequences for several keys, with each key's values contiguous and in sequence order."""

    keys: np.ndarray
    values: np.ndarray

    def next_below(self, row_indices: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each row, return the index of the next same-key row below its threshold, or the total row count if none."""
        next_indices = row_indices + 1
        for level in reversed(range(len(self._minima))):
            next_indices += (self._minima[level][next_indices] >= thresholds) << level
        return np.where(
            self.keys.take(next_indices, mode="clip") == self.keys[row_indices],
            next_indices,
            len(self.keys),
        )

    @cached_property
    def _minima(self) -> list[np.ndarray]:
        """Sparse table of range minima over the 1, 2, 4, ... values starting at each row."""
        minima = [np.append(self.values, -np.inf)]
        row_indices = np.arange(len(self.values) + 1)
        for level in range(len(self.values).bit_length() - 1):
            minima.append(
                np.minimum(
                    minima[-1], minima[-1].take(row_indices + (1 << level), mode="clip")
                )
            )
        return minima


def _flag_sequentially(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value_col: str,
    factor: float,
    output_col: str,
) -> DataFrame:
    """Flag record lows by streaming sorted partitions, carrying only the last record low between batches."""
    ship_package(df.sparkSession)

    def flag_batches(batches: Batches) -> Batches:
        carryover = []
        for batch in (batch for batch in batches if batch.num_rows):
            rows = pa.concat_batches([*carryover, batch])
            group_ids = (
                rows.select(partition_cols)
                .to_pandas()
                .groupby(partition_cols, sort=False, dropna=False)
                .ngroup()
            )
            flags = compute_record_low_flags(
                group_ids.to_numpy(), rows[value_col].to_numpy(), factor
            )
            yield batch.append_column(output_col, pa.array(flags[len(carryover) :]))
            carryover = [rows.take(np.flatnonzero(flags)[-1:])]

    schema = StructType([*df.schema, StructField(output_col, BooleanType())])
    return (
        df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, order_col)
        .mapInArrow(flag_batches, schema)
    )


def _first_record_lows(df: DataFrame, factor: float) -> DataFrame:
    """Return the ``key``, ``segment`` and ``place`` of the first record low in each segment that has one.

    A *hop* links a candidate last record low of one segment to the next record low. Hops double in length each iteration.
    """

    def add_exits(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by([("key", "ascending"), ("place", "ascending")])
        row_indices = np.arange(segment.num_rows)
        values = segment["value"].to_numpy()
        successors = _Sequences(segment["key"].to_numpy(), values).next_below(
            row_indices, values * factor
        )
        exit_indices = np.where(successors < len(row_indices), successors, row_indices)
        for _ in range(len(row_indices).bit_length()):
            exit_indices = exit_indices[exit_indices]
        return segment.append_column(
            "exit", segment["place"].take(exit_indices)
        ).append_column("bar", [values[exit_indices] * factor])

    # ``exit`` is the position where a row's chain leaves the segment; the next record low must be below ``bar``.
    schema = df.selectExpr("*", "place AS exit", "value AS bar").schema
    chains = materialize(df.groupBy("segment").applyInArrow(add_exits, schema))
    chains = chains.withColumn("record", F.struct("place", "segment", "exit"))
    reachable = chains.groupBy("key").agg(F.min("record").alias("record"))
    hops, metrics = materialize_with_metrics(_build_hops(chains))
    while metrics["rows"]:
        reachable = materialize(reachable.union(_apply_hops(reachable, hops)))
        hops, metrics = materialize_with_metrics(_apply_hops(hops, hops))
    return reachable.select("key", "record.segment", "record.place")


def _build_hops(chains: DataFrame) -> DataFrame:
    """Find the next ``record`` for each ``key`` and ``exit``, using per-segment minima to locate its segment."""
    segment_minima = chains.groupBy("key", "segment").agg(
        F.min("value"), F.count("*").over(Window.partitionBy("key")).alias("n")
    )
    parts = sorted(
        collect_at_most(
            segment_minima.where("n > 1").drop("n"),
            MAX_SPLIT_PARTS,
            "parts of split sequences",
        )
    )
    keys, segments, min_values = (
        np.array([part[field] for part in parts]) for field in range(3)
    )
    broadcast_lookup = chains.sparkSession.sparkContext.broadcast(
        (_Sequences(keys, min_values), np.append(segments, -1))
    )

    def find_next_segment(batch: pa.RecordBatch) -> list:
        sequences, segment_ids = broadcast_lookup.value
        return [
            segment_ids[
                sequences.next_below(
                    batch["part"].to_numpy(), batch["value"].to_numpy()
                )
            ]
        ]

    schema = f"part bigint, key {dict(chains.dtypes)['key']}, segment int"
    part_lookup = create_small_dataframe(
        chains.sparkSession,
        [(index, *part[:2]) for index, part in enumerate(parts)],
        schema,
    )
    exits = (
        chains.join(part_lookup, ["key", "segment"])
        .selectExpr("key", "part", "exit", "bar AS value")
        .distinct()
    )
    probes = with_computed_columns(
        exits, find_next_segment, "segment bigint", drop=("part",)
    ).where("segment >= 0")
    combined = chains.select("key", "segment", "value", "record").unionByName(
        probes, allowMissingColumns=True
    )
    # An exit row has a null ``record``, so it sorts before rows equal to its threshold, keeping the comparison strict.
    resolved = OrderedGroups.of(
        combined, ["key", "segment"], ["value", "record", "exit"]
    ).running(next=("min", "record"))
    return resolved.rows.where("exit IS NOT NULL").selectExpr(
        "key", "exit", "next AS record"
    )


def _apply_hops(df: DataFrame, hops: DataFrame) -> DataFrame:
    """Replace each row's ``record`` with the target of its hop, dropping rows with no matching hop."""
    sources = df.withColumn("via", F.col("record.exit")).drop("record")
    return sources.join(hops.withColumnRenamed("exit", "via"), ["key", "via"]).select(
        *df.columns
    )
