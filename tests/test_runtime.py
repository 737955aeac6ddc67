import operator
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from matinee.runtime.blocks import tree_aggregate
from matinee.runtime.files import Folder
from matinee.runtime.scratch import materialize, shared_folder, temporary_table
from matinee.runtime.tasks import collect_at_most, run_concurrently


def fake_cluster_session(settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    with temporary_table(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish("marker", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("marker", b"second")
    assert folder.read("marker") == b"first"


def test_tree_aggregate_merges_partial_results_despite_task_failures(spark):
    def flaky_sum(batch):
        if (
            TaskContext.get().partitionId() % 20 == 0
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a task that fails once, on purpose")
        yield int(batch["id"].to_numpy().sum())

    assert tree_aggregate(
        spark.range(0, 1000, 1, 40), 40, flaky_sum, operator.add
    ) == sum(range(1000))
    assert tree_aggregate(spark.range(0), 40, flaky_sum, operator.add) is None


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        collect_at_most(spark.range(4), 3, "ids")


def test_concurrent_actions_return_in_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
