"""Downcast numeric columns to the narrowest type that holds their values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT_TOLERANCE = 5e-4


class DowncastType(NamedTuple):
    column_name: str
    min_value: float | None
    max_value: float | None
    stored_type: str


def infer_downcast_types(
    df: DataFrame, tolerance: float = FLOAT_TOLERANCE
) -> list[DowncastType]:
    """Find each numeric column's min, max and narrowest type in one pass, ignoring nulls and non-finite values.

    A double column is downcast to ``float`` if the maximum rounding error is within ``tolerance``.
    """
    dtypes = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in (*INTEGER_BITS, "float", "double")
    }
    if not dtypes:
        return []
    stats = df.selectExpr(
        *[_column_stats_sql(f"`{name}`", dtype) for name, dtype in dtypes.items()]
    ).first()
    downcasts = []
    for (name, dtype), (low, high, max_error) in zip(dtypes.items(), stats):
        if dtype in INTEGER_BITS:
            magnitude = max(-(low or 0) - 1, high or 0)
            target_type = next(
                int_type
                for int_type, bits in INTEGER_BITS.items()
                if magnitude < 2 ** (bits - 1)
            )
        else:
            target_type = "float" if (max_error or 0) <= tolerance else "double"
        bounds = (None, None) if low is None else (float(low), float(high))
        downcasts.append(DowncastType(name, *bounds, target_type))
    return downcasts


def downcast_columns(df: DataFrame, downcasts: list[DowncastType]) -> DataFrame:
    """Cast columns to the inferred types. Apply just before writing, as arithmetic on narrow integers can overflow."""
    return df.withColumns(
        {
            name: F.expr(f"cast(`{name}` AS {target_type})")
            for name, _, _, target_type in downcasts
        }
    )


def _column_stats_sql(column: str, dtype: str) -> str:
    if dtype in INTEGER_BITS:
        return f"struct(min({column}), max({column}), 0D)"
    finite = f"FILTER (WHERE abs({column}) < double('inf'))"
    return f"struct(min({column}) {finite}, max({column}) {finite}, max(abs({column} - float({column}))) {finite})"
