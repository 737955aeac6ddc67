from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from matinee.llm.collisions import find_key_collisions
from matinee.llm.components import connected_components
from matinee.llm.corpus import iter_text_slices
from matinee.llm.samples import stratified_sample
from matinee.llm.spans import Spans, Words
from matinee.llm.workspace import SHUFFLE_CLEANUP_SETTING, Workspace
from matinee.runtime.arrays import create_small_dataframe
from tests.llm import brute_force


@given(st.lists(st.none() | st.text(" \n\x00aé", max_size=30), min_size=2, max_size=8))
def test_words_do_not_cross_text_boundaries(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    expected = [brute_force.words_of(text) for text in texts[1:]]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spans.to_arrow().to_pylist() == sum(expected, [])


@given(st.lists(st.text("\x00ab", max_size=20), min_size=1))
def test_span_hashes_match_iff_spans_are_equal(strings):
    hashes = Spans.of(pa.array(strings * 2)).hashes().tolist()
    assert len(set(hashes)) == len(set(zip(hashes, strings * 2))) == len(set(strings))


def test_text_slices_are_bounded_and_cover_all_rows():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "d", "efgh", "ijkl", "m"]})
    assert [
        batch_slice.num_rows for batch_slice in iter_text_slices(batch, max_bytes=8)
    ] == [3, 2, 2]


def test_collisions_are_complete_and_balanced_with_key_skew_and_task_retry(
    spark, set_shard_bytes
):
    def flaky_emit(batch):
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a task that fails once, on purpose")
        yield [batch["key"].to_numpy(), batch["id"].to_numpy()]

    set_shard_bytes(40_000)
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 28000) AS key"
    )
    collisions = (
        find_key_collisions(df, flaky_emit, "key bigint, id bigint", 30_000)
        .select("id", F.spark_partition_id())
        .collect()
    )
    key_by_id = dict(df.collect())
    key_counts = Counter(key_by_id.values())
    assert sorted(row_id for row_id, _ in collisions) == [
        row_id for row_id, key in key_by_id.items() if key_counts[key] > 1
    ]
    partition_sizes = Counter(partition_id for _, partition_id in collisions)
    assert len(partition_sizes) > 8 and max(partition_sizes.values()) < 1.3 * len(
        collisions
    ) / len(partition_sizes)


@pytest.mark.parametrize(
    "n_bytes", [1 << 28, 30_000], ids=["one block", "several blocks"]
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, set_shard_bytes, n_bytes
):
    set_shard_bytes(n_bytes)
    random = Random(0)
    path_nodes = random.sample(range(120), 120)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(299, node) for node in range(200, 299)],
        (150, 150),
    ]
    edges += [
        (random.randrange(300, 500), random.randrange(300, 500)) for _ in range(120)
    ]
    with Workspace() as workspace:
        actual = connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint"), workspace
        ).collect()
    expected = brute_force.connected_component_labels(500, edges)
    assert sorted(actual) == [
        (node, component_id)
        for node, component_id in enumerate(expected)
        if node != component_id
    ]


def test_workspace_cleans_up_on_exit_and_preserves_result(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with Workspace() as workspace:
        temp_df = workspace.table(spark.range(5).repartition(2))
        temp_file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        result_df = workspace.result(temp_df)
    assert (
        temp_file.exists(),
        result_df.count(),
        spark.conf.get(SHUFFLE_CLEANUP_SETTING),
    ) == (False, 5, original_setting)


def test_stratified_sample_is_bounded_balanced_and_order_independent(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 30, 'rare', 'common') AS stratum", "xxhash64(id % 6000) AS draw"
    )
    sample = stratified_sample(df, 400)
    assert Counter(sample["stratum"].to_pylist()) == {
        "rare": 30,
        "common": len(sample) - 30,
    }
    assert (
        150 < len(sample) - 30 <= 200
        and len(np.unique(sample["draw"])) >= len(sample) - 30
    )
    assert stratified_sample(df.repartition(5), 400) == sample
