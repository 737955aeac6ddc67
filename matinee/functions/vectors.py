"""Expressions on dense vectors stored as arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Compute the dot product in double precision. Returns null if either vector is null."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
    )


def norm(vector: str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))")


def is_finite_nonzero(vector: str) -> Column:
    """Check that all elements are finite and at least one is nonzero, so that cosine similarity is defined."""
    return F.expr(
        f"coalesce(forall({vector}, x -> abs(x) < double('inf')) AND exists({vector}, x -> x != 0), false)"
    )


def shift_and_scale(
    vector: str, shifts: Iterable[float], factors: Iterable[float]
) -> Column:
    """Apply ``(x - shift) * factor`` element-wise."""
    return F.expr(
        f"transform({vector}, (x, i) -> (x - {_to_sql_array_literal(shifts)}[i]) * {_to_sql_array_literal(factors)}[i])"
    )


def _to_sql_array_literal(values: Iterable[float]) -> str:
    return "array(" + ", ".join(f"double('{float(value)!r}')" for value in values) + ")"
