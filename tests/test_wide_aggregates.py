"""Test wide per-user aggregations on inputs that exceed the per-task row limit."""

from matinee.operators import moments
from matinee.plans import features
from tests.comparison import assert_same_rows


def test_repartition_limits_keys_per_partition_and_splits_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(moments, "ROWS_PER_TASK", 1000)
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS value"
    )
    assignments = (
        moments.repartition_by_key(skewed_df, "key", 20_000)
        .selectExpr("key", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        len(assignments) == 20_000
        and assignments.groupby("task").key.nunique().max() < 200
    )
    assert assignments[assignments.key == -1].task.nunique() > 4


def test_metadata_stats_are_unchanged_when_repartitioned_by_user(
    spark, odd_dir, monkeypatch
):
    expected = features.user_metadata_stats(spark, odd_dir).toArrow()
    monkeypatch.setattr(moments, "ROWS_PER_TASK", 100)
    assert_same_rows(features.user_metadata_stats(spark, odd_dir).toArrow(), expected)
