"""Value counts, histograms, and bucketing of rare values into a single category."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.ordering import OrderedGroups
from matinee.operators.wide import MAX_FEATURES

OTHER = "other"


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Count the occurrences of each non-null value."""
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.expr(f"count(*) AS {count_col}"))
    )


def with_shares(counts_df: DataFrame, value_col: str, count_col: str) -> DataFrame:
    """Add ``share``, ``rank`` and ``cumulative_share``, ranking by descending count and breaking ties by value."""
    groups = OrderedGroups.of(counts_df, [], [F.desc(count_col), value_col])
    ranked_df = (
        groups.total("_total", count_col)
        .running(_rank=("sum", "1"), _covered=("sum", count_col))
        .rows
    )
    return ranked_df.selectExpr(
        value_col,
        count_col,
        f"{count_col} / _total AS share",
        "int(_rank) AS rank",
        "_covered / _total AS cumulative_share",
    )


def get_frequent_values(df: DataFrame, column: str, max_share: float) -> list:
    """Return the most frequent values that together cover at most ``max_share`` of non-null rows, sorted by value.

    The value that crosses the threshold is excluded, so the list is empty if the top value alone exceeds it.
    """
    # The rollup adds a grand total row, which sorts first.
    counts_df = df.filter(f"{column} IS NOT NULL").rollup(column).count()
    top_rows = (
        counts_df.orderBy(F.desc("count"), column).limit(MAX_FEATURES + 2).collect()
    )
    cumulative_counts = accumulate(count for _, count in top_rows[1:])
    frequent_values = [
        row[0]
        for row, n in zip(top_rows[1:], cumulative_counts)
        if n / top_rows[0][1] <= max_share
    ]
    if len(frequent_values) > MAX_FEATURES:
        raise ValueError(
            f"more than {MAX_FEATURES} values of {column} would get a feature of their own"
        )
    return sorted(frequent_values)


def bucket_rare_values(column: str, frequent_values: list[str]) -> Column:
    """Replace nulls and values not in ``frequent_values`` with 'other'."""
    return F.when(F.col(column).isin(frequent_values), F.col(column)).otherwise(OTHER)


def histogram(
    df: DataFrame, key: str, column: str, bins: int, low: float, high: float
) -> DataFrame:
    """Count rows per key and equal-width ``bin`` (1-based), including empty bins. The last bin includes ``high``."""
    width = (high - low) / bins
    in_range_df = df.filter(f"{column} BETWEEN {low}D AND {high}D")
    binned_df = in_range_df.selectExpr(
        key, f"least(floor(({column} - {low}D) / {width}D), {bins - 1}) AS slot"
    )
    counts_sql = ", ".join(f"count_if(slot = {bin_index})" for bin_index in range(bins))
    counts_df = binned_df.groupBy(key).agg(F.expr(f"array({counts_sql}) AS counts"))
    return counts_df.selectExpr(key, "posexplode(counts) AS (slot, count)").selectExpr(
        key, "slot + 1 AS bin", f"{low}D + slot * {width}D AS bin_start", "count"
    )
