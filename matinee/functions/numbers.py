"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_DECIMALS = 9


def is_finite(value: str) -> Column:
    """Check whether the value is finite. Returns false for null, NaN and positive or negative infinity."""
    return F.expr(f"coalesce(abs(double({value})) < double('inf'), false)")


def finite_or_null(value: str) -> Column:
    """Cast the value to double, replacing NaN and infinities with null so that aggregates ignore them."""
    return F.expr(f"if(abs(double({value})) < double('inf'), double({value}), NULL)")


def rank_key(score: str) -> Column:
    """Round a score to nine decimals, so that scores differing only by summation order rank as ties.

    Spark's built-in rounding converts to decimal and is many times slower.
    """
    return F.expr(f"floor({score} * 1e{RANK_DECIMALS} + 0.5D) / 1e{RANK_DECIMALS}")


def binomial(n: str, k: str) -> Column:
    """Compute ``n`` choose ``k`` as a double: 1 for ``k`` = 0, and 0 when ``k`` exceeds ``n``."""
    return F.expr(
        f"""CASE WHEN {k} > {n} THEN 0D WHEN {k} IN (0, {n}) THEN 1D
            ELSE aggregate(sequence(1, least({k}, {n} - {k})), 1D, (ways, i) -> ways * ({n} - i + 1) / i) END"""
    )
