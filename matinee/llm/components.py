"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.workspace import Workspace
from matinee.runtime.blocks import Batches, map_blocks
from matinee.runtime.tasks import shard_bytes

WORKING_BYTES_PER_EDGE = 256


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``, omitting the roots.

    Edges point from the larger node ID to the smaller and are partitioned by the larger, so the root of a large
    component does not become a hot key. Each iteration contracts every block to star graphs, then redirects each edge
    to its target's minimum target (pointer jumping), until only stars remain. The edge count never increases.
    """
    endpoint_cols = edge_list.columns
    oriented = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("component"),
    )
    edges, input_metrics = workspace.measured(oriented.filter("node != component"))
    n_blocks = max(
        1,
        math.ceil(
            input_metrics["rows"]
            * WORKING_BYTES_PER_EDGE
            / shard_bytes(edge_list.sparkSession)
        ),
    )
    while True:
        partitioned = edges.withColumn(
            "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)).cast("int")
        )
        stars = workspace.table(
            map_blocks(
                partitioned,
                n_blocks,
                _contract_local_components,
                "node bigint, component bigint",
            )
        )
        if n_blocks == 1:
            return stars
        targets = stars.groupBy(F.col("node").alias("via")).agg(
            F.min("component").alias("target"),
            F.expr("min(component) != max(component) AS forks"),
        )
        targets, target_metrics = workspace.measured(targets, forks="count_if(forks)")
        redirected = stars.join(
            targets, F.col("component") == F.col("via"), "left"
        ).selectExpr(
            "node",
            "coalesce(target, component) AS component",
            "target IS NOT NULL AS moved",
        )
        edges, edge_metrics = workspace.measured(redirected, moved="count_if(moved)")
        if not target_metrics["forks"] and not edge_metrics["moved"]:
            return targets.selectExpr("via AS node", "target AS component")


def _contract_local_components(_: int, batches: Batches) -> Batches:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["component"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes[non_roots], "component": nodes[roots[non_roots]]}
    )
