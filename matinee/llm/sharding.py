"""Size-balanced document sharding: each shard is a leaf of a k-d tree over the metadata columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from matinee.llm.corpus import DOC_KEY, join_annotations, key_columns, quoted
from matinee.llm.workspace import Workspace
from matinee.operators.ordering import OrderedGroups, with_dense_index
from matinee.runtime.arrays import create_small_dataframe

MAX_SHARDS = 1 << 20
ROW_OVERHEAD_BYTES = 8
# An axis position packs, from high bits to low, the coordinate, the text hash and a salt for oversized groups. This
# keeps identical texts adjacent, so a group is divided only when a split point has to fall inside it.
COORDINATE_BITS = 16
GROUP_BITS = 28
MEMBER_BITS = 18
# How far a split point may shift, as a fraction of the shard size, to keep identical texts in one shard.
SPLIT_TOLERANCE = 0.1
BINS = 4096
POINT_KEY = ["group", "member"]


class SplitSearch(NamedTuple):
    """Search state for a node's split point, which lies ``wanted`` bytes into the range ``low`` to ``high``."""

    shard: int
    axis: int
    low: int
    high: int
    wanted: float


SPLIT_SEARCH_SCHEMA = "shard int, axis int, low bigint, high bigint, wanted double"


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int = 256 << 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within that shard, both zero-based.

    Each node is split at the weighted median of its widest dimension until there are ``n_shards`` leaves or, if that
    is unset, leaves of about ``target_bytes``. A row's weight (``size``) is its UTF-8 text length plus 8 bytes.
    Numeric ``dimensions`` are min-max scaled, with null and NaN lowest. Other dimensions are rank-encoded.

    Ties in width go to the last dimension, and rows with equal coordinates are ordered by text hash. Identical texts
    stay in one shard unless they exceed the shard size, or keeping them together would shift a split point by more
    than both a tenth of a shard and the largest row. Duplicate rows get separate slots, and some shards stay empty if
    there are too few texts. The result also includes ``DOC_KEY``, ``doc_id`` and ``text_crc32``.
    """
    if not dimensions:
        raise ValueError("name at least one dimension")
    is_numeric = [
        isinstance(docs.schema[name].dataType, NumericType) for name in dimensions
    ]
    axes = [f"x{i}" for i in range(len(dimensions))]
    text = F.coalesce("text", F.lit(""))
    metadata = docs.select(
        *key_columns(),
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.monotonically_increasing_id().alias("row"),
        *[
            _to_coordinate(quoted(name), numeric).alias(axis)
            for name, numeric, axis in zip(dimensions, is_numeric, axes)
        ],
    )
    bound_exprs = {
        f"{bound}_{axis}": f"coalesce({bound}({axis}), 0D)"
        for axis in axes
        for bound in ("min", "max")
    }
    with Workspace() as workspace:
        metadata = _rank_encode_axes(
            metadata,
            [axis for axis, numeric in zip(axes, is_numeric) if not numeric],
            workspace,
        )
        rows, stats = workspace.measured(
            metadata, total="sum(size)", largest="max(size)", **bound_exprs
        )
        total_bytes = stats["total"] or 0
        max_row_bytes = stats["largest"] or 0
        n_shards = (
            max(1, math.ceil(total_bytes / target_bytes))
            if n_shards is None
            else n_shards
        )
        if not 1 <= n_shards <= MAX_SHARDS:
            raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")

        tolerance = max(SPLIT_TOLERANCE * total_bytes / n_shards, max_row_bytes)
        rows = _salt_large_groups(rows, axes, 2 * tolerance, workspace)
        positions = [
            _axis_position(F.min(axis), stats[f"min_{axis}"], stats[f"max_{axis}"])
            for axis in axes
        ]
        points = rows.groupBy(*POINT_KEY).agg(
            F.sum("size").alias("weight"), F.array(*positions).alias("positions")
        )
        points = points.withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)})
        for _ in range((n_shards - 1).bit_length()):
            points = _split_nodes(
                workspace.table(points), len(axes), tolerance, total_bytes / n_shards
            )

        sharded = rows.drop(*axes).join(points.select(*POINT_KEY, "shard"), POINT_KEY)
        assignment = (
            OrderedGroups.of(sharded, ["shard"], [*DOC_KEY, "row"])
            .preceding(slot=("sum", "1"))
            .rows
        )
    return assignment.select(*DOC_KEY, "doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded = join_annotations(
        docs, assignment.select(*DOC_KEY, "shard", "slot"), "inner", distinct=True
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _to_coordinate(value: Column, is_numeric: bool) -> Column:
    if not is_numeric:
        return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _rank_encode_axes(
    rows: DataFrame, axes: list[str], workspace: Workspace
) -> DataFrame:
    """Replace the string values on the given axes with their dense ranks."""
    materialized = rows = workspace.table(rows) if axes else rows
    for axis in axes:
        ranks = workspace.table(
            with_dense_index(materialized.select(axis).distinct(), axis, "rank")
        )
        rows = (
            rows.join(ranks, axis)
            .withColumn(axis, F.col("rank").cast("double"))
            .drop("rank")
        )
    return rows


def _axis_position(coordinate: Column, low: float, high: float) -> Column:
    scaled = F.coalesce(
        F.try_divide(coordinate / 2 - low / 2, F.lit(high / 2 - low / 2)), F.lit(0)
    )
    group = F.shiftleft(
        F.floor(scaled * (2**COORDINATE_BITS - 1)), GROUP_BITS
    ) + F.pmod("group", F.lit(2**GROUP_BITS))
    return F.shiftleft(group, MEMBER_BITS) + F.col("member")


def _salt_large_groups(
    rows: DataFrame, axes: list[str], max_bytes: float, workspace: Workspace
) -> DataFrame:
    """Add a ``member`` salt that varies within groups larger than ``max_bytes``.

    These are salted by document, or by row if they hold a single document. All members get the same coordinates.
    """
    min_coords = [F.min(axis).alias(f"least_{axis}") for axis in axes]
    group_stats = rows.groupBy("group").agg(
        F.expr("sum(size) AS weight"),
        F.expr("min(doc) = max(doc) AS is_one"),
        *min_coords,
    )
    large_groups = workspace.table(
        group_stats.filter(F.col("weight") > max_bytes).drop("weight")
    )
    salt_expr = f"pmod(xxhash64(if(is_one IS NULL, `group`, if(is_one, `row`, doc))), {2**MEMBER_BITS}) AS member"
    coord_exprs = [f"coalesce(least_{axis}, {axis}) AS {axis}" for axis in axes]
    return rows.join(large_groups, "group", "left").select(
        *rows.drop(*axes).columns, *map(F.expr, [salt_expr, *coord_exprs])
    )


def _split_nodes(
    points: DataFrame, n_axes: int, tolerance: float, shard_size: float
) -> DataFrame:
    """Split every node that covers multiple leaves in two. A node's id is the ``shard`` of its first leaf."""
    medians = _weighted_medians(points, n_axes, tolerance, shard_size)
    splits = create_small_dataframe(
        points.sparkSession, medians, "shard int, axis int, cut bigint"
    )
    return points.join(F.broadcast(splits), "shard", "left").selectExpr(
        "`group`",
        "member",
        "weight",
        "positions",
        "int(if(positions[axis] >= cut, shard + n_leaves DIV 2, shard)) AS shard",
        "int(if(positions[axis] < cut, n_leaves DIV 2, n_leaves - n_leaves DIV 2)) AS n_leaves",
    )


def _weighted_medians(
    points: DataFrame, n_axes: int, tolerance: float, shard_size: float
) -> list[tuple]:
    """Return each node's widest axis and split point, the lowest position assigned to its right child.

    Finds the exact median without shuffling the points: each pass builds a weighted histogram and narrows the search
    to the median's bin. Only one row per node, so at most ``MAX_SHARDS``, is collected or broadcast.
    """
    searches, splits = _find_widest_axes(points, n_axes), []
    in_one_group = f"shiftright(low, {MEMBER_BITS}) = shiftright(high, {MEMBER_BITS})"
    # Bin by whole groups, ignoring the salt, until the search narrows to a single group.
    low, pos, high = (
        f"shiftright({name}, if({in_one_group}, 0, {MEMBER_BITS}))"
        for name in ("low", "at", "high")
    )
    can_keep_group = (
        f"weight <= {shard_size} AND least(wanted, weight - wanted) <= {tolerance}"
    )
    while True:
        # Once a single position remains, a positive ``wanted`` means it fits better in the left child.
        splits += [
            (s.shard, s.axis, s.low + (s.wanted > 0))
            for s in searches
            if s.low == s.high
        ]
        searches = [s for s in searches if s.low < s.high]
        if not searches:
            return splits
        bins = (
            points.join(
                F.broadcast(
                    create_small_dataframe(
                        points.sparkSession, searches, SPLIT_SEARCH_SCHEMA
                    )
                ),
                "shard",
            )
            .withColumn("at", F.expr("positions[axis]"))
            .filter("at BETWEEN low AND high")
            .groupBy(
                "shard",
                "axis",
                "wanted",
                F.expr(f"({pos} - {low}) DIV (({high} - {low}) DIV {BINS} + 1) AS bin"),
            )
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr("min(at) AS low"),
                F.expr("max(at) AS high"),
            )
        )
        preceding_weight = F.sum("weight").over(
            Window.partitionBy("shard").orderBy("bin")
        ) - F.col("weight")
        median_bins = bins.withColumn(
            "wanted", F.col("wanted") - preceding_weight
        ).filter("wanted > 0 AND wanted <= weight")
        edge = F.expr(
            f"if(low = high OR {in_one_group} AND {can_keep_group}, if(2 * wanted > weight, high, low), NULL)"
        )
        median_bins = median_bins.withColumn("edge", edge).selectExpr(
            "shard",
            "axis",
            "nvl(edge, low)",
            "nvl(edge, high)",
            "if(edge IS NULL, wanted, wanted - weight / 2)",
        )
        searches = [SplitSearch(*row) for row in median_bins.collect()]


def _find_widest_axes(points: DataFrame, n_axes: int) -> list[SplitSearch]:
    width = f"shiftright(max({{0}}), {GROUP_BITS + MEMBER_BITS}) - shiftright(min({{0}}), {GROUP_BITS + MEMBER_BITS})"
    extents = [
        F.expr(
            f"struct({width.format(pos)} AS width, {axis} AS axis, min({pos}) AS low, max({pos}) AS high)"
        )
        for axis, pos in enumerate(f"positions[{i}]" for i in range(n_axes))
    ]
    nodes = (
        points.filter("n_leaves > 1")
        .groupBy("shard", "n_leaves")
        .agg(
            F.array_max(F.array(*extents)).alias("widest"),
            F.expr("sum(weight) / n_leaves * (n_leaves DIV 2) AS wanted"),
        )
    )
    nodes = nodes.select("shard", "widest.axis", "widest.low", "widest.high", "wanted")
    return [SplitSearch(*row) for row in nodes.collect()]
