"""A feature table: unscaled values, feature names and the list of features to standardize."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from matinee.operators.wide import array_to_columns, string_array
from matinee.sources.stored import StoredTable

FEATURE_NAMES_KEY = "features"
SCALING_LIST_KEY = "standardize"


@dataclass(frozen=True)
class FeatureTable:
    """Features with one row per ``key``. ``blocks`` maps non-key columns to their feature names, in model input order.

    A column holds a single feature or an array of features; hundreds of separate columns would slow query planning.
    """

    rows: DataFrame
    key: str
    blocks: dict[str, list[str]]
    standardize: list[str]

    @property
    def names(self) -> list[str]:
        return [name for names in self.blocks.values() for name in names]

    def as_doubles(self, column: str) -> str:
        """Return a SQL expression that converts a feature column to an array of doubles."""
        is_array = isinstance(self.rows.schema[column].dataType, ArrayType)
        return (
            f"cast({column} AS array<double>)"
            if is_array
            else f"array(double({column}))"
        )

    def packed(self, columns: list[str] | None = None) -> str:
        """Return a SQL expression that concatenates feature columns (all by default) into one array of doubles."""
        return f"concat({', '.join(self.as_doubles(column) for column in columns or self.blocks)})"

    def wide(self) -> DataFrame:
        """Return the key and one named column per feature, for tools that need a flat table."""
        # The explode makes Spark build the feature array once instead of once per output column.
        assembled = self.rows.selectExpr(
            self.key, f"explode(array({self.packed()})) AS features"
        )
        return array_to_columns(assembled, self.key, "features", self.names)

    def describe(self) -> DataFrame:
        """Return one row per feature with its position, name, standardization flag and summary statistics."""
        exploded = self.rows.selectExpr(
            f"posexplode({self.packed()}) AS (position, value)"
        )
        agg_exprs = [
            "count_if(value != 0) AS n_nonzero",
            "min(value) AS min_value",
            "max(value) AS max_value",
        ]
        summary = exploded.groupBy("position").agg(
            *map(F.expr, [*agg_exprs, "avg(value) AS mean_value"])
        )
        name = F.get(string_array(self.names), "position")
        is_standardized = F.array_contains(string_array(self.standardize), name)
        return summary.select(
            "position",
            name.alias("feature"),
            is_standardized.alias("standardized"),
            *summary.columns[1:],
        )

    def save(self, table: StoredTable, metadata: dict | None = None) -> FeatureTable:
        """Write the rows, with feature names in the Parquet schema and the ``standardize`` list in a sidecar file."""
        columns = [
            F.col(column).alias(column, metadata={FEATURE_NAMES_KEY: names})
            for column, names in self.blocks.items()
        ]
        stored = table.write(
            self.rows.select(self.key, *columns),
            metadata,
            {SCALING_LIST_KEY: self.standardize},
        )
        return replace(self, rows=stored)

    @classmethod
    def load(cls, table: StoredTable, key: str) -> FeatureTable:
        """Read a stored table. Its only non-feature column must be the integer ``key``."""
        df = table.read()
        blocks = {
            field.name: field.metadata[FEATURE_NAMES_KEY]
            for field in df.schema
            if FEATURE_NAMES_KEY in field.metadata
        }
        key_fields = [field for field in df.schema if field.name not in blocks]
        if [field.name for field in key_fields] != [key] or not isinstance(
            key_fields[0].dataType, IntegralType
        ):
            raise ValueError(
                f"{table.folder.path} must have the single id key {key}, but has {key_fields}"
            )
        return cls(df, key, blocks, table.attachment(SCALING_LIST_KEY))
