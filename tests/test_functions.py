import math
from datetime import date
from hashlib import md5

import pytest

from matinee.functions.dates import calendar_parts, cyclical_parts, parse_date
from matinee.functions.numbers import binomial, finite_or_null, rank_key
from matinee.functions.ratings import clip, is_valid_rating, pair_bucket
from matinee.functions.text import (
    concat_title_overview,
    parse_genres,
    jaccard,
    tokenize,
)
from matinee.functions.vectors import dot, is_finite_nonzero, norm, shift_and_scale
from matinee.runtime.arrays import create_small_dataframe
from tests.made_up import INF, NAN, EDGE_CASE_DATES, SMALLEST_ID


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, *rows):
        df = create_small_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [row[0] for row in df.select(column).collect()]

    return evaluate_column


def test_parse_date_accepts_only_valid_dates_in_exact_format(evaluate):
    assert evaluate(parse_date("x"), "x string", *EDGE_CASE_DATES) == [None] * 8 + [
        date(2024, 2, 29)
    ]


def test_date_parts_treat_leap_day_as_month_end(evaluate):
    parts = {**calendar_parts("x"), **cyclical_parts("x")}
    actual = {
        name: evaluate(column, "x date", date(2024, 2, 29))[0]
        for name, column in parts.items()
    }
    expected = {
        "weekday": 3,
        "days_in_month": 29,
        "day_sin": 0,
        "day_cos": 1,
        "month_sin": 0.866025,
        "month_cos": 0.5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_tokenize_preserves_accents_and_splits_on_combining_marks(evaluate):
    actual = evaluate(
        tokenize("x"), "x string", "A Café, МАЯК x_9 it's cafe\u0301s", None
    )
    assert actual == [["café", "маяк", "x_9", "it", "cafe"], []]


def test_genre_lists_are_distinct_sorted_and_untrimmed(evaluate):
    assert evaluate(parse_genres("x"), "x string", "b||B|b| a", "", None) == [
        [" a", "B", "b"],
        [],
        [],
    ]


def test_concat_title_overview_propagates_null(evaluate):
    assert evaluate(
        concat_title_overview(), "title string, overview string", ("a", ""), ("a", None)
    ) == ["a ", None]


def test_jaccard(evaluate):
    rows = [(["a", "b", "c"], ["c", "d"]), ([], [])]
    assert evaluate(jaccard("x", "y"), "x array<string>, y array<string>", *rows) == [
        0.25,
        0,
    ]


def test_binomial(evaluate):
    pairs = [(n, k) for n in (0, 1, 5, 20, 50) for k in (0, 1, 3, 20, 60)]
    assert evaluate(binomial("n", "k"), "n int, k int", *pairs) == [
        math.comb(n, k) for n, k in pairs
    ]


def test_rating_scale(evaluate):
    assert evaluate(is_valid_rating("x"), "x double", 0.5, 5.0, 0.4, NAN, None) == [
        True,
        True,
        False,
        False,
        None,
    ]
    assert evaluate(clip("x"), "x double", 5.7, 3.0, -1.0) == [5.0, 3.0, 0.5]
    assert evaluate(finite_or_null("x"), "x double", 1.0, NAN, -INF) == [
        1.0,
        None,
        None,
    ]


def test_rank_key_ignores_floating_point_error(evaluate):
    first, second, third = evaluate(
        rank_key("x"), "x double", 0.1 + 0.2, 0.3, 0.3 + 1e-9
    )
    assert first == second < third


def test_pair_bucket_matches_python_md5(evaluate):
    pairs = [(SMALLEST_ID, 5), (7, 5_000_000_000), (1, 1)]
    expected = [
        int(md5(f"42:{user}:{movie}".encode()).hexdigest()[:8], 16) % 5
        for user, movie in pairs
    ]
    assert (
        evaluate(pair_bucket(5), "user_id bigint, movie_id bigint", *pairs) == expected
    )


def test_vector_arithmetic(evaluate):
    schema = "x array<float>, y array<float>"
    assert evaluate(
        dot("x", "y"), schema, ([1.0, 2.0], [3.0, -0.5]), ([1.0], None)
    ) == [2.0, None]
    assert evaluate(norm("x"), "x array<float>", [3.0, -4.0]) == [5.0]
    assert evaluate(
        shift_and_scale("x", [1, 0], [0.5, 0]), "x array<double>", [3.0, 9.0]
    ) == [[1.0, 0.0]]
    vectors = [[0.0, -1.0], [0.0], [], None, [1.0, None], [1.0, NAN]]
    assert (
        evaluate(is_finite_nonzero("x"), "x array<double>", *vectors)
        == [True] + [False] * 5
    )
