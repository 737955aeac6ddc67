"""Running aggregates and row numbers over groups of any size.

A window function processes each group in a single task. Here, oversized groups are range-partitioned into
segments: the window runs within each segment, and one summary row per segment carries the totals forward.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.runtime.scratch import materialize, materialize_with_metrics
from matinee.runtime.tasks import task_count

SEGMENT = "_segment"
MAX_UNSPLIT_GROUP = 50_000
ROWS_PER_SEGMENT = 2_000_000

# SQL templates that combine a segment-local running aggregate with the value carried from earlier segments.
_COMBINE = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def with_segments(df: DataFrame, order: list[str | Column], n_rows: int) -> DataFrame:
    """Range-partition rows into similarly sized segments and add a ``SEGMENT`` ID, non-decreasing in ``order``."""
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession, n_rows, ROWS_PER_SEGMENT), *order
    )
    # Range bounds are sampled, so materialize the result to keep segment IDs stable downstream.
    return materialize(partitioned_df.withColumn(SEGMENT, F.spark_partition_id()))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (empty for one global group) and sorted by an ``order`` with no ties within a group."""

    segmented: DataFrame
    keys: list[str]
    order: list[str | Column]
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: list[str],
        order: list[str | Column],
        max_group_size: int | None = None,
    ) -> OrderedGroups:
        """Materialize ``df`` and split its groups into segments if any exceeds ``max_group_size`` rows."""
        max_group_size = max_group_size or MAX_UNSPLIT_GROUP
        materialized_df, metrics = materialize_with_metrics(df)
        is_split = metrics["rows"] > max_group_size
        if is_split and keys:
            is_split = (
                materialized_df.groupBy(*keys).count().agg(F.max("count")).first()[0]
                > max_group_size
            )
        if is_split:
            materialized_df = with_segments(
                materialized_df, [*keys, *order], metrics["rows"]
            )
        return cls(materialized_df, keys, order, is_split)

    @property
    def rows(self) -> DataFrame:
        return self.segmented.drop(SEGMENT)

    def derive(self, **expressions: str) -> OrderedGroups:
        """Add columns computed from row-level SQL expressions."""
        columns = {name: F.expr(sql) for name, sql in expressions.items()}
        return replace(self, segmented=self.segmented.withColumns(columns))

    def annotate(self, notes: DataFrame, on: list[str]) -> OrderedGroups:
        """Left-join the lookup table ``notes``, which must be unique on the join keys ``on``."""
        return replace(self, segmented=self.segmented.join(notes, on, "left"))

    def running(self, **aggregates: tuple[str, str]) -> OrderedGroups:
        """Add a running aggregate per group for each ``name=("sum" | "min" | "max", sql)``, through the current row."""
        return self._accumulate(aggregates, Window.currentRow)

    def preceding(self, **aggregates: tuple[str, str]) -> OrderedGroups:
        """Like ``running``, but exclude the current row. On the first row, sum is 0 and min and max are null."""
        return self._accumulate(aggregates, -1)

    def total(self, name: str, sql: str) -> OrderedGroups:
        """Add the sum of a SQL expression over the whole group."""
        group_window = Window.partitionBy(*self.keys)
        if not self.is_split:
            return replace(
                self,
                segmented=self.segmented.withColumn(
                    name, F.expr(f"sum({sql})").over(group_window)
                ),
            )
        sums_df = self.segmented.groupBy(*self.parts).agg(
            F.expr(f"sum({sql}) AS {name}")
        )
        return replace(
            self,
            segmented=self._joined(
                sums_df.withColumn(name, F.sum(name).over(group_window))
            ),
        )

    @property
    def parts(self) -> list[str]:
        """Partition columns that keep each window partition small enough for one task."""
        return [*self.keys, SEGMENT] if self.is_split else self.keys

    def _joined(self, summary_df: DataFrame) -> DataFrame:
        return self.segmented.join(materialize(summary_df), self.parts)

    def _accumulate(
        self, aggregates: dict[str, tuple[str, str]], frame_end: int
    ) -> OrderedGroups:
        df = self.segmented
        if self.is_split:
            carry_window = (
                Window.partitionBy(*self.keys)
                .orderBy(SEGMENT)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            summary_df = df.groupBy(*self.parts).agg(
                *[
                    F.expr(f"{agg_func}({sql}) AS {name}")
                    for name, (agg_func, sql) in aggregates.items()
                ]
            )
            carry_cols = [
                F.expr(f"{agg_func}({name})")
                .over(carry_window)
                .alias(f"_carried_{name}")
                for name, (agg_func, _) in aggregates.items()
            ]
            df = self._joined(summary_df.select(*self.parts, *carry_cols))
        window = (
            Window.partitionBy(*self.parts)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        local_cols = {
            name: F.expr(f"{agg_func}({sql})").over(window)
            for name, (agg_func, sql) in aggregates.items()
        }
        combined_cols = {
            name: F.expr(
                _COMBINE[agg_func].format(
                    name, f"_carried_{name}" if self.is_split else "NULL"
                )
            )
            for name, (agg_func, _) in aggregates.items()
        }
        df = (
            df.withColumns(local_cols)
            .withColumns(combined_cols)
            .drop(*[f"_carried_{name}" for name in aggregates])
        )
        return replace(self, segmented=df)


def with_dense_index(
    df: DataFrame, order_col: str, name: str, by: list[str] | None = None
) -> DataFrame:
    """Add a contiguous, zero-based row index within each group, ordered by the unique column ``order_col``."""
    return (
        OrderedGroups.of(df, by or [], [order_col])
        .preceding(**{name: ("sum", "1")})
        .rows
    )
