"""Exact expanding median over the preceding rows of a group, without a quadratic self-join."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from matinee.operators.ordering import SEGMENT, OrderedGroups, with_segments
from matinee.runtime.tasks import task_count

ROWS_PER_BUCKET = 500_000


def with_preceding_median(
    df: DataFrame, keys: list[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the median of the non-null ``value_col`` over each group's preceding rows, or null if there are none."""
    groups = OrderedGroups.of(df, keys, [order_col])
    rows = groups.segmented
    if groups.is_split:
        # Values carried over from earlier segments have a null sort key, so they sort first and are dropped afterwards.
        rows = rows.unionByName(
            _preceding_median_candidates(rows, keys, order_col, value_col),
            allowMissingColumns=True,
        )
    group_cols = groups.parts
    n_buckets = task_count(df.sparkSession, groups.segmented.count(), ROWS_PER_BUCKET)

    def add_medians(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in (*group_cols, order_col)],
            null_placement="at_start",
        )
        group_ids = (
            bucket.select(group_cols)
            .to_pandas()
            .groupby(group_cols, sort=False, dropna=False)
            .ngroup()
        )
        lagged_values = bucket[value_col].to_pandas().groupby(group_ids).shift()
        return bucket.append_column(
            output_col, pa.array(lagged_values.groupby(group_ids).expanding().median())
        )

    bucketed_df = rows.withColumn(
        "_bucket", F.pmod(F.xxhash64(*group_cols), F.lit(n_buckets))
    )
    schema = StructType([*bucketed_df.schema, StructField(output_col, DoubleType())])
    medians_df = bucketed_df.groupBy("_bucket").applyInArrow(add_medians, schema)
    return medians_df.where(f"{order_col} IS NOT NULL").drop(SEGMENT, "_bucket")


def _preceding_median_candidates(
    df: DataFrame, keys: list[str], order_col: str, value_col: str
) -> DataFrame:
    """Return, for each segment, the values from earlier segments that could become its running median.

    A segment with ``n`` values shifts the median by at most ``n / 2`` ranks, and trimming the same number of values
    from both ends leaves it unchanged. About ``n`` middle values can therefore replace all preceding values.
    They are located using counts per value range, and only the ranges that contain them are ranked.
    """
    values = df.where(f"{value_col} IS NOT NULL").selectExpr(
        *keys, order_col, value_col, f"{SEGMENT} AS _source"
    )
    values = with_segments(
        values, [*keys, value_col, order_col], values.count()
    ).withColumnRenamed(SEGMENT, "_range")
    segment_sizes = df.groupBy(*keys, SEGMENT).agg(
        F.expr(f"count({value_col}) AS _own")
    )
    counts = (
        values.groupBy(*keys, "_range", "_source")
        .count()
        .join(segment_sizes, keys)
        .where(f"_source < {SEGMENT}")
    )
    segment_window = Window.partitionBy(*keys, SEGMENT)
    ranges = (
        counts.groupBy(*keys, SEGMENT, "_own", "_range")
        .agg(F.expr("sum(count) AS _size"))
        .withColumn("_earlier", F.sum("_size").over(segment_window))
        .withColumn(
            "_below",
            F.sum("_size").over(segment_window.orderBy("_range")) - F.col("_size"),
        )
        .withColumn("_trimmed", F.expr("greatest((_earlier - _own) div 2 - 1, 0)"))
        .where("_below + _size > _trimmed AND _below < _earlier - _trimmed")
    )
    candidates = values.join(ranges, [*keys, "_range"]).where(f"_source < {SEGMENT}")
    rank = F.col("_below") + F.row_number().over(
        Window.partitionBy(*keys, SEGMENT, "_range").orderBy(value_col)
    )
    middle_values = candidates.withColumn("_place", rank).where(
        "_place > _trimmed AND _place <= _earlier - _trimmed"
    )
    return middle_values.select(*keys, SEGMENT, value_col)
