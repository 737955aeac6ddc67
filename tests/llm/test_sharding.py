import zlib
from random import Random

import pytest

from matinee.llm import jobs, sharding
from matinee.llm.corpus import read_table
from matinee.llm.sharding import assign_shards
from matinee.operators import ordering
from matinee.runtime.arrays import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, year double"


def assert_valid_assignment(assignments_df, n_shards: int, tolerance: float):
    assignments = assignments_df.toPandas()
    by_shard = assignments.groupby("shard")
    assert list(by_shard.groups) == list(range(n_shards))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard.slot)
    assert by_shard["size"].sum().tolist() == pytest.approx(
        [assignments["size"].sum() / n_shards] * n_shards, rel=tolerance
    )
    return assignments


def test_shards_are_balanced_clustered_and_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BINS", 256)
    rng = Random(0)
    rows = [
        (
            doc_id,
            f"{doc_id}é" * rng.randint(1, 20),
            rng.choice(["aa", "bb", None]),
            rng.uniform(1990, 2020),
        )
        for doc_id in range(3000)
    ]
    docs_df = create_small_dataframe(spark, rows, SCHEMA)
    total_bytes = sum(len(text.encode()) + 8 for _, text, _, _ in rows)
    assignments = assert_valid_assignment(
        assign_shards(docs_df, ["lang", "year"], target_bytes=total_bytes // 6 + 1),
        6,
        0.01,
    )
    by_shard = assignments.merge(docs_df.toPandas()).fillna("none").groupby("shard")
    assert (
        by_shard.year.max() - by_shard.year.min()
    ).max() < 17 and by_shard.lang.nunique().min() < 3
    reassigned_df = assign_shards(docs_df.repartition(5), ["lang", "year"], 6).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(reassigned_df.collect()) == sorted(
        zip(assignments.doc_id, assignments.shard, assignments.slot)
    )


@pytest.mark.parametrize("id_step", [1, 0], ids=["copies", "repeated rows"])
def test_splits_skewed_duplicate_group(spark, monkeypatch, id_step):
    monkeypatch.setattr(ordering, "MAX_UNSPLIT_GROUP", 100)
    rows = [(doc_id, f"text {doc_id:04}", "aa", float("nan")) for doc_id in range(1000)]
    rows += [(1000 + id_step * i, "same text", "aa", None) for i in range(500)]
    assert_valid_assignment(
        assign_shards(create_small_dataframe(spark, rows, SCHEMA), ["lang", "year"], 4),
        4,
        0.01,
    )


def test_job_colocates_duplicate_texts_and_writes_shards(spark, medium_dir, tmp_path):
    assignments = assert_valid_assignment(
        jobs.metadata_shards(spark, medium_dir, shards_dir=str(tmp_path / "shards")),
        24,
        0.25,
    )
    written = spark.read.parquet(str(tmp_path / "shards")).toPandas().merge(assignments)
    assert (
        len(written)
        == len(assignments)
        == read_table(spark, medium_dir, "documents").count()
    )
    assert written.groupby("text").shard.nunique().max() == 1
    assert written["size"].tolist() == [len(text.encode()) + 8 for text in written.text]
    assert written.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in written.text
    ]


def test_splits_group_only_when_shard_boundary_is_far_from_its_edges(spark):
    # Eight groups of duplicate texts with random years, each 1/8 to 1/3 the size of a shard.
    group_sizes = [62, 62, 80, 80, 110, 110, 110, 160]
    rng = Random(1)
    texts = [
        f"copy {group:04}"
        for group, size in enumerate(group_sizes)
        for _ in range(size)
    ]
    texts += [f"text {i:04}" for i in range(2000 - len(texts))]
    docs_df = create_small_dataframe(
        spark,
        [(*row, "aa", rng.uniform(1990, 2020)) for row in enumerate(texts)],
        SCHEMA,
    )
    assignments = assert_valid_assignment(
        assign_shards(docs_df, ["lang", "year"], 4), 4, 0.15
    ).merge(docs_df.toPandas())
    for _, counts in assignments.groupby("text").shard.value_counts().groupby("text"):
        assert len(counts) == 1 or len(counts) == 2 and counts.min() >= 50


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = Random(2)
    doc_points = list(
        zip(range(240), rng.sample(range(240), 240), rng.sample(range(240), 240))
    )

    def build_leaves(points: list[tuple], n_leaves: int) -> list[set]:
        if n_leaves == 1:
            return [{point[0] for point in points}]
        axis = max(
            (2, 1),
            key=lambda axis: max(point[axis] for point in points)
            - min(point[axis] for point in points),
        )
        points, split_index = (
            sorted(points, key=lambda point: point[axis]),
            len(points) * (n_leaves // 2) // n_leaves,
        )
        return build_leaves(points[:split_index], n_leaves // 2) + build_leaves(
            points[split_index:], n_leaves - n_leaves // 2
        )

    rows = [
        (doc_id, f"text {doc_id:04}", f"language {lang:04}", float(year))
        for doc_id, lang, year in doc_points
    ]
    assignments = assign_shards(
        create_small_dataframe(spark, rows, SCHEMA), ["lang", "year"], 3
    ).toPandas()
    assert [set(ids) for _, ids in assignments.groupby("shard").doc_id] == build_leaves(
        doc_points, 3
    )
