"""Joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to a ``lookup_df`` with only a few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but silently skips this if the join shares a stage
    with an aggregation on the join key, either upstream in ``lookup_df`` or downstream. This function prevents both
    cases. Without such an aggregation, a plain join works just as well.
    """
    joined_df = skewed_df.join(lookup_df.hint("rebalance"), key, how)
    # This no-op expression makes Spark lose track of the output's partitioning on the join key.
    return joined_df.withColumn(key, F.expr(f"least({key}, {key})"))
