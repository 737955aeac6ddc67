"""Tests for how the blocks of a pass are distributed across tasks."""

from operator import add

import pytest

from matinee.runtime.scratch import (
    PARTITION_PER_FILE_SETTINGS,
    materialize_partition_per_file,
)
from matinee.runtime.tasks import shard_bytes


def test_partition_per_file_inherits_caller_config_without_modifying_it(
    spark, set_shard_bytes
):
    set_shard_bytes(1234)
    original_settings = list(map(spark.conf.get, PARTITION_PER_FILE_SETTINGS))
    df = materialize_partition_per_file(spark.range(0, 20, 1, 20))
    assert df.rdd.getNumPartitions() == 20 and shard_bytes(df.sparkSession) == 1234
    assert list(map(spark.conf.get, PARTITION_PER_FILE_SETTINGS)) == original_settings
