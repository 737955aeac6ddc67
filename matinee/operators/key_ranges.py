"""Data skipping on a large, sorted table using the key ranges of a small batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from matinee.runtime.tasks import shard_bytes

MAX_KEYS = 100_000
MAX_RANGES = 256


def prefilter_by_key_ranges(
    table: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return a superset of the ``table`` rows whose integer ``key`` is in ``batch_df``; the caller must still join.

    The keys are collapsed into a few range predicates, which Parquet uses to skip files and pages. No filter is applied
    if the table fits in one task or the batch has so many keys that most pages would be read anyway.
    """
    n_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if n_bytes <= shard_bytes(table.sparkSession) or not isinstance(
        table.schema[key].dataType, IntegralType
    ):
        return table
    keys = np.sort(
        batch_df.select(key)
        .dropna()
        .distinct()
        .limit(MAX_KEYS + 1)
        .toArrow()[key]
        .to_numpy()
    )
    if len(keys) > MAX_KEYS:
        return table
    widest_gaps = np.sort(np.argsort(-np.diff(keys.astype(float)))[: MAX_RANGES - 1])
    ranges = [
        f"`{key}` >= {run[0]} AND `{key}` <= {run[-1]}"
        for run in np.split(keys, widest_gaps + 1)
        if len(run)
    ]
    return table.filter(" OR ".join(ranges) or "false")
