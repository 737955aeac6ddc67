"""Intermediate tables materialized to shared storage, so that completed work survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matinee.runtime.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARTITION_PER_FILE_SETTINGS = {
    # Set the open cost to the maximum partition size so that files are never packed into the same partition.
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}

_scratch_by_application: dict[str, str] = {}
_saved_settings: dict[SparkSession, list[str]] = {}
_pass_folder: ContextVar[str | None] = ContextVar("turn_folder", default=None)
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on application exit."""
    return f"{_application_folder(spark)}/{name}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path for temporary output."""
    return str(output_dir).rstrip("/") if output_dir else scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates lineage, gives the planner accurate size statistics and enables downstream column pruning.
    """
    return _write_and_reload(df, _table_path(df.sparkSession))


def materialize_partition_per_file(df: DataFrame) -> DataFrame:
    """Materialize large payloads, reading them back with one partition per file and one row per Arrow batch.

    The table is read in a separate session, so these settings do not affect the caller's other queries.
    """
    spark = df.sparkSession
    path = _table_path(df.sparkSession)
    read_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | PARTITION_PER_FILE_SETTINGS
    ).items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    return read_session.read.schema(_write_and_reload(df, path).schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete it on context exit, so long-running jobs do not accumulate tables."""
    with Folder(df.sparkSession, _application_folder(df.sparkSession)).short_lived(
        "table"
    ) as path:
        yield _write_and_reload(df, path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df``, computing its row count (``rows``) and the named SQL aggregates in the same pass."""
    observation = Observation()
    metrics = [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(*)", **aggregates}.items()
    ]
    return materialize(df.observe(observation, *metrics)), observation.get


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for queries created and run in this context.

    Files are deleted when each query ends rather than on garbage collection. Contexts may overlap across
    threads; the last to exit restores the session's original setting.
    """
    with _lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def materialize_sequentially(
    spark: SparkSession, parts: Iterable[DataFrame]
) -> DataFrame:
    """Write ``parts`` sequentially to one table, so only one part's shuffle files are on disk at a time."""
    return _write_parts_and_reload(spark, parts, _table_path(spark))


def materialize_in_passes(
    spark: SparkSession, n_passes: int, build_part: Callable[[int], DataFrame]
) -> DataFrame:
    """Like ``materialize_sequentially``, but delete each part's intermediate tables once that part is written."""
    path = _table_path(spark)
    for pass_idx in range(n_passes):
        with freeing_shuffles(spark), Folder(
            spark, _application_folder(spark)
        ).short_lived("turn") as pass_dir:
            token = _pass_folder.set(pass_dir)
            try:
                schema = _write_and_reload(
                    build_part(pass_idx), f"{path}/{pass_idx}"
                ).schema
            finally:
                _pass_folder.reset(token)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


@contextmanager
def temporary_in_turn(
    spark: SparkSession, parts: Iterable[DataFrame]
) -> Iterator[DataFrame]:
    """Like ``materialize_sequentially``, but delete the table on context exit."""
    with Folder(spark, _application_folder(spark)).short_lived("table") as path:
        yield _write_parts_and_reload(spark, parts, path)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_by_application:
            _scratch_by_application[app_id] = Folder(
                spark, shared_folder(spark)
            ).create_temporary("matinee")
    return _scratch_by_application[app_id]


def _table_path(spark: SparkSession) -> str:
    pass_dir = _pass_folder.get()
    return (
        f"{pass_dir}/table-{uuid.uuid4().hex}"
        if pass_dir
        else scratch_path(spark, "table")
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Disabling dictionary encoding writes vectors twice as fast and keeps file sizes close to in-memory sizes.
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_parts_and_reload(
    spark: SparkSession, parts: Iterable[DataFrame], path: str
) -> DataFrame:
    with freeing_shuffles(spark):
        part_dfs = [
            _write_and_reload(part, f"{path}/{i}") for i, part in enumerate(parts)
        ]
    return spark.read.schema(part_dfs[0].schema).parquet(path, recursiveFileLookup=True)
