"""Task sizing, concurrent Spark actions and size-limited collection to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

SHARD_BYTES_SETTING = "spark.matinee.shardBytes"
DEFAULT_SHARD_BYTES = 256 << 20
MAX_CONCURRENT_ACTIONS = 8
# Minimum bytes per shuffle pass; smaller shuffles do not justify a separate job.
MIN_TURN_BYTES = 64 << 20


def shard_bytes(spark: SparkSession) -> int:
    """Return the per-task memory budget for table data in bytes, which also caps the library's broadcast size."""
    return int(spark.conf.get(SHARD_BYTES_SETTING, str(DEFAULT_SHARD_BYTES)))


def task_count(spark: SparkSession, amount: float = 0, per_task: float = 1) -> int:
    """Return the task count needed to split ``amount`` into chunks of at most ``per_task`` and use every core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(amount / per_task))


def shuffle_pass_count(spark: SparkSession, n_bytes: float, n_shards: int = 0) -> int:
    """Return the number of passes to shuffle ``n_bytes``. Each moves one shard per core, or ``n_shards`` if larger."""
    return max(
        1,
        math.ceil(
            n_bytes
            / max(MIN_TURN_BYTES, task_count(spark, n_shards) * shard_bytes(spark))
        ),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a small result. Raise ``ValueError`` instead of truncating if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
