"""Top-k ranked lists per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The largest k for which Spark, by default, also applies the window group limit before the shuffle.
MAX_WINDOW_GROUP_LIMIT = 1000


def top_k_per_key(
    df: DataFrame, keys: list[str], order_by: list[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based ``rank`` column.

    For ``k`` up to ``MAX_WINDOW_GROUP_LIMIT``, each task shuffles at most ``k`` rows per key, even for a hot key.
    """
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(f"rank <= {k}")


def lookup_ranked_lists(
    requests: DataFrame, lists_by_method: dict[str, DataFrame]
) -> DataFrame:
    """Return the ranked list for each distinct requested key and ``method``, or one row with ``rank`` 0 if missing."""
    method_results = [
        requests.join(ranked, requests.columns, "left").withColumn(
            "method", F.lit(method)
        )
        for method, ranked in lists_by_method.items()
    ]
    return reduce(DataFrame.unionByName, method_results).fillna(0, "rank")


def compare_ranked_lists(
    left: DataFrame, right: DataFrame, key: str, item_col: str
) -> DataFrame:
    """Compute ``n_left``, ``n_right``, ``n_shared`` and ``same_first`` for each key in either ranked table."""
    combined = left.selectExpr(key, item_col, "rank", "true AS is_left").unionByName(
        right.selectExpr(key, item_col, "rank", "false AS is_left")
    )
    # Each key has at most two short lists, so both aggregations can share a single shuffle by key.
    item_ranks = (
        combined.repartition(key)
        .groupBy(key, item_col)
        .agg(
            F.expr("min(if(is_left, rank, NULL)) AS left_rank"),
            F.expr("min(if(is_left, NULL, rank)) AS right_rank"),
        )
    )
    return item_ranks.groupBy(key).agg(
        F.expr("int(count(left_rank)) AS n_left"),
        F.expr("int(count(right_rank)) AS n_right"),
        F.expr("int(count(left_rank + right_rank)) AS n_shared"),
        F.expr("count_if(left_rank = 1 AND right_rank = 1) > 0 AS same_first"),
    )
