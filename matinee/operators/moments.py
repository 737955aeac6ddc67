"""Counts, means and variances that can be updated incrementally, batch by batch (Chan et al., 1979).

Raw sums of squares are simpler to merge, but suffer catastrophic cancellation for close values in the billions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.runtime.tasks import task_count

ROWS_PER_TASK = 1_000_000


def repartition_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Range-partition up to ``n_rows`` narrow rows so that a wide aggregation by ``key`` has few groups per task.

    Otherwise every task holds an aggregation buffer for nearly every key. Small inputs are returned unchanged. The
    partitioning uses all columns, so a hot key is still spread across several tasks.
    """
    if n_rows <= ROWS_PER_TASK:
        return df
    return df.repartitionByRange(
        task_count(df.sparkSession, n_rows, ROWS_PER_TASK), key, *df.drop(key).columns
    )


def moments(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Compute ``n_rows`` per key and, per column, a struct of count ``n``, ``mean`` and centred sum of ``squares``."""
    structs = [
        F.expr(
            f"struct(count({name}) AS n, coalesce(avg({name}), 0D) AS mean, "
            f"coalesce(var_pop({name}) * count({name}), 0D) AS squares) AS {name}"
        )
        for name in columns
    ]
    return df.groupBy(key).agg(F.expr("count(*) AS n_rows"), *structs)


def merge_moments(new_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Merge the moments of each key in ``new_df`` with its moments in ``previous_df``, if any."""
    key, _, *columns = new_df.columns
    joined_df = new_df.alias("a").join(previous_df.alias("b"), key, "left")

    def build_merge_sql(name: str) -> str:
        a, b = f"a.{name}", f"b.{name}"
        weight = f"{b}.n / ({a}.n + {b}.n)"
        delta = f"({b}.mean - {a}.mean)"
        return f"""if(coalesce({b}.n, 0) = 0, {a}, struct(
            {a}.n + {b}.n AS n,
            {a}.mean + {weight} * {delta} AS mean,
            {a}.squares + {b}.squares + {weight} * {a}.n * {delta} * {delta} AS squares)) AS {name}"""

    return joined_df.selectExpr(
        key,
        "a.n_rows + coalesce(b.n_rows, 0) AS n_rows",
        *map(build_merge_sql, columns),
    )


def mean_of(name: str) -> Column:
    """Return the mean from a moments column, or null if the count is zero."""
    return F.expr(f"if({name}.n > 0, {name}.mean, NULL)")


def deviation_of(name: str) -> Column:
    """Return the sample standard deviation from a moments column, or null if there are fewer than two values."""
    return F.expr(f"if({name}.n > 1, sqrt({name}.squares / ({name}.n - 1)), NULL)")
