"""Find duplicate fingerprints in a large dataset where most are unique.

A corpus has one fingerprint every few words. As Spark rows these would be larger than the corpus itself, so they are
packed into binary payloads for a single shuffle, and only colliding records are unpacked into rows. Keys are
hash-partitioned into *buckets* small enough to sort in memory, and each task processes its buckets one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.spans import Spans, mix64, run_starts
from matinee.runtime.blocks import Batches, map_blocks
from matinee.runtime.session import ship_package
from matinee.runtime.tasks import shard_bytes, task_count

HOT_KEY_THRESHOLD = 8
BUCKETS_PER_SHARD = 16
ROWS_PER_BATCH = 100_000


def find_key_collisions(
    df: DataFrame,
    emit: Callable[[pa.RecordBatch], Iterable[list[np.ndarray]]],
    schema: str,
    expected_records: float,
    any_of: str | None = None,
) -> DataFrame:
    """Return the records with a duplicate ``key``. ``emit`` yields the input records as columns matching ``schema``.

    A key seen at least ``HOT_KEY_THRESHOLD`` times in one of a task's batches is a known collision. One flagged record
    goes to the key's own bucket to signal this, and the rest are salted evenly across all buckets to avoid skew.

    ``any_of`` names a boolean column. Keys for which it is never true may be omitted.
    """
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dtype = np.dtype(
        [
            *[(field.name, field.type.to_pandas_dtype()) for field in arrow_schema],
            ("crowded", bool),
        ]
    )
    bucket_bytes = math.ceil(shard_bytes(spark) / BUCKETS_PER_SHARD)
    min_buckets = task_count(spark, expected_records * dtype.itemsize, bucket_bytes)
    n_tasks = max(
        task_count(spark, min_buckets, BUCKETS_PER_SHARD),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    n_tasks = min(n_tasks, min_buckets)
    n_buckets = n_tasks * math.ceil(min_buckets / n_tasks)

    def partition_batches(batches: Batches) -> Batches:
        emitted = (
            columns for batch in batches if batch.num_rows for columns in emit(batch)
        )
        for records in _batch_records(emitted, dtype, bucket_bytes):
            yield _partition_records(records, n_buckets)

    def filter_collisions(_: int, batches: Batches) -> Batches:
        for records in _iter_buckets(batches, dtype):
            collisions = records[_collision_mask(records, any_of)]
            columns = [
                np.ascontiguousarray(collisions[name]) for name in arrow_schema.names
            ]
            yield from pa.table(columns, schema=arrow_schema).to_batches(ROWS_PER_BATCH)

    ship_package(spark)
    # Bucket assignment depends on neighbouring records, so row order must be deterministic across task retries.
    bucketed = df.sortWithinPartitions(F.xxhash64(*df.columns)).mapInArrow(
        partition_batches, "bucket int, payload binary"
    )
    return map_blocks(
        bucketed.withColumn("block", F.col("bucket") % n_tasks),
        n_tasks,
        filter_collisions,
        schema,
        order="bucket",
    )


def _batch_records(
    emitted: Iterable[list[np.ndarray]], dtype: np.dtype, target_bytes: int
) -> Iterator[np.ndarray]:
    """Pack the emitted columns into non-empty structured arrays of roughly ``target_bytes`` each."""
    buffer = bytearray()
    for columns in emitted:
        records = np.zeros(len(columns[0]), dtype)
        for name, column in zip(dtype.names, columns):
            records[name] = column
        buffer += records.tobytes()
        if len(buffer) >= target_bytes:
            yield np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, dtype)


def _partition_records(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    order, group_starts, group_sizes = _group_by_key(records)
    records["crowded"][order] = np.repeat(group_sizes >= HOT_KEY_THRESHOLD, group_sizes)
    salts = np.arange(len(records)) * records["crowded"]
    salts[np.minimum.reduceat(order, group_starts)] = 0
    buckets = (mix64(records["key"] + salts) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    # A stable sort keeps each document's records adjacent, which improves compression.
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    payloads = Spans.between(
        records.take(order).view(np.uint8),
        np.append(starts, len(records)) * records.itemsize,
    )
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "payload": payloads.to_arrow().cast(pa.binary()),
        }
    )


def _iter_buckets(batches: Batches, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Yield one array of records per bucket. Input rows must be sorted by bucket."""

    def split_by_bucket(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        buckets = batch["bucket"].to_numpy()
        payloads = Spans.of(batch["payload"])
        starts = run_starts(buckets)
        return zip(
            buckets[starts], np.split(payloads.data, payloads.starts[starts[1:]])
        )

    for _, chunks in groupby(
        (chunk for batch in batches for chunk in split_by_bucket(batch)), itemgetter(0)
    ):
        yield np.concatenate([data for _, data in chunks]).view(dtype)


def _collision_mask(records: np.ndarray, any_of: str | None) -> np.ndarray:
    order, group_starts, group_sizes = _group_by_key(records)
    group_mask = group_sizes > 1
    if any_of:
        group_mask &= np.logical_or.reduceat(records[any_of][order], group_starts)
    group_mask |= np.logical_or.reduceat(records["crowded"][order], group_starts)
    record_mask = np.zeros(len(records), bool)
    record_mask[order[np.repeat(group_mask, group_sizes)]] = True
    return record_mask


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the records by key, and each group's start and size in that order."""
    keys = records["key"].copy()
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    return order, group_starts, np.diff(group_starts, append=len(keys))
