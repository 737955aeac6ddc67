import random
import statistics

import numpy as np
import pytest

from matinee.operators import ordering
from matinee.operators.frequencies import get_frequent_values, histogram
from matinee.operators.latest import get_latest_rows
from matinee.operators.medians import with_preceding_median
from matinee.operators.moments import deviation_of, mean_of, merge_moments, moments
from matinee.operators.narrowing import downcast_columns, infer_downcast_types
from matinee.operators.ordering import OrderedGroups
from matinee.operators.scaling import Standardizer
from matinee.operators.spectrum import explained_variance_ratios
from matinee.operators.wide import column_names, melt, multi_hot, array_to_columns
from matinee.runtime.arrays import create_small_dataframe
from tests.made_up import GENRES, INF, NAN


def test_get_latest_rows_deduplicates_and_preserves_nulls(spark):
    events_df = create_small_dataframe(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 1, "kept"), (2, 1, "kept")],
        "id int, at int, x string",
    )
    assert sorted(get_latest_rows(events_df, ["id"], ["at"]).collect()) == [
        (1, 2, None),
        (2, 1, "kept"),
    ]


@pytest.mark.parametrize(
    ("values", "concentration", "kept"),
    [
        (["en"] * 6 + ["fr"] * 2 + ["es", "de", None], 0.85, ["en", "fr"]),
        (["en"] * 6 + ["fr"] * 2 + ["es", "de", None], 0.9, ["de", "en", "fr"]),
        (["en"] * 19 + ["fr"], 0.9, []),
        (["en"], 1.0, ["en"]),
        ([None], 0.9, []),
    ],
)
def test_frequent_values_exclude_value_crossing_cumulative_threshold(
    spark, values, concentration, kept
):
    assert (
        get_frequent_values(
            create_small_dataframe(spark, zip(values), "x string"), "x", concentration
        )
        == kept
    )


def test_last_histogram_bin_includes_upper_bound(spark):
    ratings_df = create_small_dataframe(
        spark,
        [(1, value) for value in (0.0, 0.5, 4.5, 5.0, 5.5, NAN, None)],
        "id int, x double",
    )
    counts = [
        row["count"]
        for row in histogram(ratings_df, "id", "x", 10, 0.0, 5.0)
        .orderBy("bin")
        .collect()
    ]
    assert counts == [1, 1, 0, 0, 0, 0, 0, 0, 0, 2]


def test_downcasts_to_narrowest_types(spark):
    schema = "a bigint, b bigint, c bigint, d bigint, e int, f double, g double, h double, s string"
    rows = [
        (127, 128, 32768, -(2**31) - 1, None, 0.1, 17203.417, 1e300, "x"),
        (-128, 0, 0, 0, None, INF, NAN, 0.0, "y"),
    ]
    df = create_small_dataframe(spark, rows, schema)
    downcast_df = downcast_columns(df, infer_downcast_types(df))
    expected = [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "tinyint",
        "float",
        "double",
        "double",
        "string",
    ]
    assert [dtype for _, dtype in downcast_df.dtypes] == expected
    assert downcast_df.select("a", "f", "s").collect()[1] == (-128, INF, "y")


def test_standardizer_uses_population_stddev(spark):
    schema = "a double, b double, c double"
    train_df = create_small_dataframe(
        spark, [(1.0, 7.1, None), (2.0, 7.1, NAN), (3.0, 7.1, None)], schema
    )
    test_df = create_small_dataframe(spark, [(3.0, 9.1, 1.0), (INF, 7.1, None)], schema)
    first, second = (
        Standardizer.fit(train_df, train_df.columns)
        .transform(test_df, test_df.columns)
        .collect()
    )
    assert first == (pytest.approx(1.224745), pytest.approx(2.0), None)
    assert second == (None, pytest.approx(0, abs=1e-12), None)


def test_merge_moments_is_numerically_stable(spark):
    batches = [
        [(1, 1e12 + 1), (1, None), (2, None), (3, 5.0)],
        [(1, 1e12 + 2), (1, 1e12 + 3), (2, 4.0), (4, None)],
    ]
    previous_df, new_df = (
        moments(create_small_dataframe(spark, rows, "id int, x double"), "id", ["x"])
        for rows in batches
    )
    merged_df = merge_moments(new_df, previous_df).select(
        "id", "n_rows", mean_of("x"), deviation_of("x")
    )
    assert sorted(merged_df.collect()) == [
        (1, 4, 1e12 + 2, 1),
        (2, 2, 4, None),
        (4, 1, None, None),
    ]


def test_explained_variance_ratios_match_numpy_svd(spark):
    rng = np.random.default_rng(0)
    nonconstant = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 6)) + rng.normal(
        1e6, 0.5, (300, 6)
    )
    vectors_df = create_small_dataframe(
        spark, zip(np.c_[nonconstant, np.full(300, 0.1)].tolist()), "x array<double>"
    )
    singular_values = np.linalg.svd(
        (nonconstant - nonconstant.mean(axis=0)) / nonconstant.std(axis=0),
        compute_uv=False,
    )
    expected = [*singular_values**2 / (singular_values**2).sum(), 0]
    assert explained_variance_ratios(vectors_df.repartition(40), 50) == pytest.approx(
        expected, abs=1e-9
    )
    assert explained_variance_ratios(vectors_df.limit(2), 50) == pytest.approx(
        [1, 0], abs=1e-9
    )
    assert explained_variance_ratios(vectors_df.limit(1), 50) == []


@pytest.mark.parametrize("max_group", [5, 1000])
def test_running_totals_do_not_depend_on_splitting(spark, max_group):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaab"), ts, rng.choice([None, *range(50)])) for ts in range(200)
    ]
    groups = OrderedGroups.of(
        create_small_dataframe(spark, rows, "key string, at int, x int"),
        ["key"],
        ["at"],
        max_group,
    )
    result_df = (
        groups.running(total=("sum", "x"))
        .preceding(low=("min", "x"))
        .total("size", "1")
        .rows
    )
    assert groups.is_split == (max_group == 5)
    assert result_df.count() == len(rows)
    for row in result_df.collect():
        preceding = [
            x for key, ts, x in rows if key == row.key and ts < row.at and x is not None
        ]
        size = sum(key == row.key for key, _, _ in rows)
        assert (row.total, row.low, row.size) == (
            sum(preceding) + (row.x or 0),
            min(preceding, default=None),
            size,
        )


def test_preceding_medians_of_many_small_groups(spark):
    rng = random.Random(0)
    groups = [
        rng.choices([None, *map(float, range(-5, 6))], k=rng.randrange(12))
        for _ in range(200)
    ]
    rows = [
        (key, ts, x) for key, values in enumerate(groups) for ts, x in enumerate(values)
    ]
    result_df = with_preceding_median(
        create_small_dataframe(spark, rows, "key int, at int, x double"),
        ["key"],
        "at",
        "x",
        "median",
    )
    preceding = [[x for x in groups[key][:ts] if x is not None] for key, ts, _ in rows]
    assert [row.median for row in sorted(result_df.collect())] == [
        statistics.median(xs) if xs else None for xs in preceding
    ]


@pytest.mark.parametrize("trend", [-1, 0, 1])
def test_preceding_medians_are_exact_across_segments(spark, monkeypatch, trend):
    monkeypatch.setattr(ordering, "MAX_UNSPLIT_GROUP", 10)
    monkeypatch.setattr(ordering, "ROWS_PER_SEGMENT", 25)
    rng = random.Random(trend)
    rows = [
        (
            rng.choice("aaaab"),
            ts,
            rng.choice([None, *[trend * ts + rng.randrange(9)] * 5]),
        )
        for ts in range(400)
    ]
    df = create_small_dataframe(spark, rows, "key string, at int, x double")
    result_df = with_preceding_median(df, ["key"], "at", "x", "median")
    expected = {}
    for key, ts, _ in rows:
        preceding = [
            x
            for other_key, other_ts, x in rows
            if other_key == key and other_ts < ts and x is not None
        ]
        expected[ts] = statistics.median(preceding) if preceding else None
    assert sorted(result_df.select("at", "median").collect()) == sorted(
        expected.items()
    )


def test_wide_and_long_formats_have_same_flags(spark):
    genres_df = create_small_dataframe(
        spark,
        [(1, GENRES[:2]), (2, GENRES[5:]), (3, [])],
        "id int, genres array<string>",
    )
    wide_df = array_to_columns(
        genres_df.withColumn("flags", multi_hot("genres", GENRES)),
        "id",
        "flags",
        GENRES,
    )
    long_rows = melt(wide_df, "id", GENRES, "genre", {"flag": "int"}).collect()
    assert len(long_rows) == 3 * len(GENRES)
    assert [row[:2] for row in long_rows if row.flag] == genres_df.selectExpr(
        "id", "explode(genres)"
    ).collect()
    assert column_names(["en", "EN", "en_2"]) == ["en", "EN_2", "en_2_2"]
