"""Search cost metrics, collected from tasks with a Spark accumulator."""

from __future__ import annotations

from collections import Counter

from pyspark import AccumulatorParam
from pyspark.sql import SparkSession

COST_METRICS = ("visits", "screenings", "bounded", "products")


class SearchCosts:
    """Cost counters for a search.

    Pass an instance to a search and read ``totals`` after its result has been computed. Re-executed tasks are
    counted again.

    ``visits`` counts queries sent to a candidate shard, and ``screenings`` counts queries sent to a shard of bounds.
    Dense search also counts the pairs ``bounded`` using quantized codes, and the full dot ``products`` computed.
    Term-group search counts one visit for each group a query is sent to, and the ``products`` computed there.
    """

    def __init__(self, spark: SparkSession):
        self._counts = spark.sparkContext.accumulator(
            Counter(), _CounterAccumulatorParam()
        )

    def add(self, **increments: int) -> None:
        self._counts.add(Counter(increments))

    @property
    def totals(self) -> Counter:
        return self._counts.value


class _CounterAccumulatorParam(AccumulatorParam):
    def zero(self, value: Counter) -> Counter:
        return Counter()

    def addInPlace(self, value1: Counter, value2: Counter) -> Counter:
        return value1 + value2
