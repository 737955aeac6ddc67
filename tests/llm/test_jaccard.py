from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import jaccard
from matinee.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from matinee.llm.segment_index import find_candidate_sets
from matinee.llm.segments import (
    SizeBands,
    allocate_probe_budget,
    build_parity_sketches,
    build_shingle_sets,
)
from matinee.runtime.arrays import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


def collect_groups(spark, texts, threshold=0.8, width=5):
    groups_df = find_near_duplicate_groups(documents(spark, texts), threshold, width)
    return sorted(groups_df.select("doc_id", "n_shingles", "component_id").collect())


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_pairs_at_and_just_below_threshold_in_every_size_band(spark, threshold):
    texts, expected = [], []
    for union_size in [*range(2, 150), 219, 220, 274, 275, 352, 353, 440, 441]:
        max_diff = int(union_size * (1 - Fraction(str(threshold))))
        for n_different, n_left in {
            (n, left)
            for n in (max_diff, max_diff + 1)
            for left in (0, n // 3, n // 2)
            if n < union_size
        }:
            words = [f"{len(texts)}x{i}" for i in range(union_size)]
            expected += [len(texts), len(texts) + (n_different > max_diff)]
            texts += [
                " ".join(words[n_left:]),
                " ".join(words[:n_left] + words[n_different:]),
            ]
    assert [
        row.component_id for row in collect_groups(spark, texts, threshold, width=1)
    ] == expected


def test_groups_match_brute_force_with_small_batch_sizes(spark, monkeypatch):
    for name, value in {"WAVE_GROWTH": 8, "STRIPE_ENTRIES": 3, "TILE_BITS": 13}.items():
        monkeypatch.setattr(jaccard, name, value)
    random = Random(1)
    original = prose(random, 150)
    boilerplate = prose(random, 60)
    texts = [
        apply_random_edits(random, original, random.randint(1, 5)) for _ in range(120)
    ]
    texts += [
        f"{prose(random, random.randint(1, 25))} {boilerplate}" for _ in range(80)
    ]
    revision = prose(random, 200)
    texts += [revision := apply_random_edits(random, revision, 3) for _ in range(40)]
    texts += [
        apply_random_edits(random, short_text, 1)
        for n_words in range(1, 40)
        for short_text in [prose(random, n_words)] * 2
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "İσασ",
        "İΣΑΣ",
        boilerplate.upper().replace(" ", "\n"),
    ]
    random.shuffle(texts)
    assert collect_groups(spark, texts) == brute_force.near_copy_groups(texts, 0.8, 5)


def test_comparisons_scale_linearly_for_large_near_duplicate_group(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    random = Random(2)
    original = prose(random, 200)
    groups = collect_groups(
        spark, [apply_random_edits(random, original, 2) for _ in range(1500)]
    )
    assert {row.component_id for row in groups} == {0}
    assert sum(pair_counts) < 5 * len(groups)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    random = Random(5)
    pair_counts = []
    original_verify = jaccard._verified
    template = prose(random, 430)
    texts = [f"{template} {prose(random, 70)}" for _ in range(600)]
    texts += [apply_random_edits(random, text, 1) for text in texts[:2]]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    assert [row.component_id for row in collect_groups(spark, texts)] == [
        *range(600),
        0,
        1,
    ]
    assert sum(pair_counts) < 10 * len(texts)


def test_index_excludes_unrelated_documents_with_shared_boilerplate(spark):
    random = Random(3)
    boilerplate = prose(random, 30)
    docs_df = documents(
        spark, [f"{prose(random, 300)} {boilerplate}" for _ in range(200)]
    )
    assert (
        find_candidate_sets(docs_df, 200 * 330, 5, SizeBands(Fraction(4, 5))).count()
        == 0
    )


def test_probe_budget_is_allocated_to_lowest_cost_segments():
    first_costs = np.array([0, 9, 2, 100, 1, 1])
    second_costs = np.array([50, 0, 0, 0, 0, 7])
    assert allocate_probe_budget(
        np.array([0, 0, 0, 0, 1, 1]), first_costs, second_costs, np.array([4, 3])
    ).tolist() == [1, 1, 2, 0, 2, 1]


def test_sketch_distance_is_lower_bound_on_symmetric_difference():
    random = Random(4)
    texts = [
        original := prose(random, 300),
        *[apply_random_edits(random, original, n_edits) for n_edits in range(30)],
    ]
    sketches = build_parity_sketches(build_shingle_sets(pa.array(texts), 5)).view(
        np.uint64
    )
    differences = [
        len(brute_force.shingle_set(original, 5) ^ brute_force.shingle_set(text, 5))
        for text in texts
    ]
    lower_bounds = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    assert (lower_bounds <= differences).all() and lower_bounds.sum() > 0.7 * sum(
        differences
    )


def test_deduplication_keeps_one_row_per_group_and_all_empty_texts(spark):
    rows = [
        (None, "a b", "x"),
        (5, "A  b", "y"),
        (5, "A  b", "y"),
        (9, "a b", "z"),
        (1, "", "e"),
        (2, None, "n"),
    ]
    docs_df = create_small_dataframe(
        spark,
        [*rows, (None, "alone", "u")],
        "doc_id bigint, text string, source string",
    )
    assert sorted(row.source for row in drop_near_duplicates(docs_df).collect()) == [
        "e",
        "n",
        "u",
        "y",
    ]
