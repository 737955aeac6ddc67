"""Intermediate tables scoped to a single operator call."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matinee.runtime.scratch import materialize, temporary_table

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ExitStack):
    """Context manager for temporary tables in the cluster's shared storage.

    A materialized table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """

    def table(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return self.enter_context(temporary_table(df))

    def measured(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` and collect its row count (``rows``) and named SQL aggregates in the same pass."""
        observation = Observation()
        metrics = [
            F.expr(sql).alias(name)
            for name, sql in {"rows": "count(*)", **aggregates}.items()
        ]
        return self.table(df.observe(observation, *metrics)), observation.get

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that outlives the workspace and is readable until the application ends."""
        with _shuffle_cleanup_enabled(df.sparkSession):
            return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous)
