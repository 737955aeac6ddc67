"""Conversion between lists of values, fixed-width arrays, and wide tables with one column per value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.runtime.tasks import collect_at_most

MAX_FEATURES = 10_000


def vocabulary(df: DataFrame, array_col: str) -> list[str]:
    """Collect the sorted distinct values of an array column as a feature vocabulary."""
    values = df.select(F.explode(array_col)).distinct()
    return sorted(
        row[0]
        for row in collect_at_most(
            values, MAX_FEATURES, f"distinct values of {array_col}"
        )
    )


def string_array(values: list[str]) -> Column:
    """Build a literal array of strings."""
    return _sql_array(map(_sql_string_literal, values), "string")


def multi_hot(array_col: str, categories: list[str]) -> Column:
    """Multi-hot encode an array column, with a 0/1 flag for each of ``categories``."""
    return _sql_array(
        (
            f"array_contains({array_col}, {_sql_string_literal(value)})"
            for value in categories
        ),
        "int",
    )


def slot_index(column: str, categories: list[str]) -> Column:
    """Return each value's index in ``categories``; unknown values and nulls map to ``len(categories)``."""
    position = F.coalesce(
        F.array_position(string_array(categories), F.col(column)), F.lit(0)
    )
    return F.pmod(position - 1, F.lit(len(categories) + 1)).cast("int")


def one_hot(slot_col: str, width: int) -> Column:
    """One-hot encode the index in ``slot_col`` as an array of length ``width``."""
    return _sql_array((f"{slot_col} = {position}" for position in range(width)), "int")


def aggregate_by_slot(
    df: DataFrame, key: str, width: int, **aggregates: str
) -> DataFrame:
    """Pivot each named SQL aggregate into a per-key array of length ``width``, indexed by ``slot`` and defaulting to 0."""
    long_df = df.groupBy(key, "slot").agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )
    # Each key now has at most one row per slot. Shuffling those is cheaper than shuffling sparse wide rows.
    arrays = [
        _sql_array(
            (
                f"coalesce(max(if(slot = {slot}, {name}, NULL)), 0)"
                for slot in range(width)
            ),
            dtype,
        ).alias(name)
        for name, dtype in long_df.dtypes[2:]
    ]
    return long_df.repartition(key).groupBy(key).agg(*arrays)


def array_to_columns(
    df: DataFrame, key: str, array_col: str, output_cols: list[str]
) -> DataFrame:
    """Select the key and expand an array into one named column per element."""
    return df.selectExpr(
        key, *[f"{array_col}[{i}]" for i in range(len(output_cols))]
    ).toDF(key, *column_names(output_cols))


def melt(
    wide_df: DataFrame,
    key: str,
    labels: list[str],
    label_col: str,
    value_types: dict[str, str],
) -> DataFrame:
    """Unpivot a wide table whose columns after ``key`` hold the ``value_types`` fields for each label, in order."""
    width = len(value_types)
    positional_df = wide_df.toDF(key, *[f"_{i}" for i in range(len(labels) * width)])
    struct_exprs = (
        f"struct({_sql_string_literal(label)}, {', '.join(f'_{slot * width + i}' for i in range(width))})"
        for slot, label in enumerate(labels)
    )
    fields = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {label_col: "string", **value_types}.items()
    )
    return positional_df.select(
        key, F.inline(_sql_array(struct_exprs, f"struct<{fields}>"))
    )


def column_names(names: list[str]) -> list[str]:
    """Add numeric suffixes to names that would collide under Spark's case-insensitive column resolution."""
    seen, result = set(), []
    for name in names:
        unique_name, suffix = name, 1
        while unique_name.lower() in seen:
            suffix += 1
            unique_name = f"{name}_{suffix}"
        seen.add(unique_name.lower())
        result.append(unique_name)
    return result


def _sql_string_literal(value: str) -> str:
    """Render a data value as a SQL string, hex-encoded so quotes, backslashes and ``${name}`` are not interpreted."""
    return f"string(X'{value.encode().hex()}')"


def _sql_array(elements: Iterable[str], element_type: str) -> Column:
    elements_sql = ", ".join(
        f"cast({element} AS {element_type})" for element in elements
    )
    return F.expr(
        f"array({elements_sql})"
        if elements_sql
        else f"cast(array() AS array<{element_type}>)"
    )
