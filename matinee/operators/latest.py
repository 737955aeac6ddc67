"""Deduplicate a change log to the latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: list[str], version_cols: list[str]
) -> DataFrame:
    """Return the row with the highest version for each key, preserving nulls. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle. Each
    column is aggregated separately, so columns unused downstream are pruned from the scan.
    """
    version_sql = (
        version_cols[0]
        if len(version_cols) == 1
        else f"struct({', '.join(version_cols)})"
    )
    agg_exprs = [
        F.expr(f"max_by(`{name}`, {version_sql}) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
