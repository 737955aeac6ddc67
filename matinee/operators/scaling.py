"""Standardization to mean 0 and population standard deviation 1."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import finite_or_null
from matinee.operators.wide import MAX_FEATURES, string_array
from matinee.runtime.tasks import collect_at_most
from matinee.sources.stored import StoredTable

# A standard deviation this small relative to the mean is floating-point noise from a constant column.
CONSTANT_STD_TOLERANCE = 1e-12


def position_moments(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute the ``mean`` and population standard ``deviation`` of non-null values at each array ``position``."""
    exploded = df.selectExpr(f"posexplode({vector_col}) AS (position, value)")
    moments = exploded.groupBy("position").agg(
        F.expr("avg(value) AS mean"), F.expr("stddev_pop(value) AS spread")
    )
    return moments.selectExpr(
        "position",
        "mean",
        f"if(spread <= abs(mean) * {CONSTANT_STD_TOLERANCE}, 0D, spread) AS deviation",
    )


@dataclass(frozen=True)
class Standardizer:
    """A standard scaler backed by a table of each column's fitted mean and standard deviation."""

    moments: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> Standardizer:
        """Fit the mean and standard deviation on each column's finite values."""
        vectors = df.select(
            F.array(*[finite_or_null(column) for column in columns]).alias("vector")
        )
        column_name = F.get(string_array(columns), "position").alias("column_name")
        return cls(
            position_moments(vectors, "vector").select(column_name, "mean", "deviation")
        )

    @classmethod
    def load(cls, table: StoredTable) -> Standardizer:
        return cls(table.read())

    def save(self, table: StoredTable) -> None:
        table.write(self.moments)

    def transform(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Standardize the columns. Those constant at fit time are only centred; those that had no values become null."""
        moments_by_column = {
            row.column_name: row
            for row in collect_at_most(self.moments, MAX_FEATURES, "fitted columns")
        }
        scaled = {}
        for column in columns:
            _, mean, stddev = moments_by_column.get(column, (column, None, None))
            scaled[column] = (finite_or_null(column) - F.lit(mean)) / (stddev or 1.0)
        return df.withColumns(scaled)
