"""Tests for physical plan properties that matter only at scale."""

import pytest

from matinee.operators.joins import skew_join
from matinee.operators.ranking import MAX_WINDOW_GROUP_LIMIT, top_k_per_key
from matinee.plans import features


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_key(
        spark.range(5000).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id"],
        MAX_WINDOW_GROUP_LIMIT,
    )
    assert f"{MAX_WINDOW_GROUP_LIMIT}, Partial" in get_executed_plan(top_k_df)


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id % 500) AS key", "xxhash64(id) AS value"
    )
    counts_df = session.range(1000).selectExpr("id % 500 AS key").groupBy("key").count()
    baseline_df, skew_join_df = (
        df.groupBy("key").max()
        for df in (
            skewed_df.join(counts_df, "key"),
            skew_join(skewed_df, counts_df, "key"),
        )
    )
    assert sorted(skew_join_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_executed_plan(
        skew_join_df
    ) and "skew=true" not in get_executed_plan(baseline_df)
