"""Source tables for tests. All names, texts and malformed records are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.sources.tables import SOURCE_SCHEMAS
from tests.exported_models import VOCABULARY, build_tiny_model

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2023, 1, 1)
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
WORDS = "harbor lantern meadow comet violin glacier orchard tunnel saddle café маяк 物語 x_9 42 plus minus".split()
GENRES = [
    "Drama",
    "drama",
    "Comedy",
    " Comedy",
    "Sci-Fi",
    "Mélodrame",
    "Rock 'n' `Roll`",
    "a.b\\${c}",
    "(unlisted)",
]
EDGE_CASE_DATES = [
    None,
    "",
    "1999",
    "2023-02-29",
    " 2001-01-01",
    "2001-01-01\n",
    "2001-1-1",
    "0000-01-01",
    "2024-02-29",
]
EDGE_CASE_TEXTS = [None, "", " ", "the of and", "plus minus", "unheard-of wording"]
EDGE_CASE_TEXTS += ["HARBOR Lantern", "lantern harbor", "cafe\u0301 🎬"]


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the source schema for ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_rating(
    user_id: int, movie_id: int, rating: float | None, day: int = 0, days_late: int = 0
) -> tuple:
    rated_at = datetime(2022, 1, 1, 12) + timedelta(days=day)
    return (
        user_id,
        movie_id,
        rating,
        rated_at,
        rated_at.date() + timedelta(days=days_late),
    )


def film(meta_id: int, day: int = 0, **changes) -> tuple:
    defaults = {
        "meta_id": meta_id,
        "adult": False,
        "release_date": "2001-05-06",
        "overview": "harbor lantern",
        "budget": 1000,
        "title": "Comet",
        "original_language": "en",
        "revenue": 0,
        "runtime": 90,
        "vote_average": 7.1,
        "vote_count": 3,
        "popularity": 1.5,
        "fetched_at": datetime(2022, 1, 1) + timedelta(days=day),
    }
    return tuple({**defaults, **changes}.values())


def model_tables() -> dict[str, list[tuple]]:
    """Return stop words, token embeddings ('plus' and 'minus' sum to zero), two-tower weights and two exported models."""
    rng = np.random.default_rng(1)
    vectors = {word: rng.normal(size=384).tolist() for word in WORDS}
    vectors["minus"] = [-value for value in vectors["plus"]]
    shared_inputs = [
        "bias",
        "genre_Drama",
        "genre_Sci-Fi",
        "genre_Western",
        "original_language_count_other",
    ]
    first_layer_inputs = {
        "user": [
            *shared_inputs,
            "avg_rating_genre_Comedy",
            "mean_budget",
            "std_runtime",
            "original_language_count_en",
        ],
        "movie": [
            *shared_inputs,
            "adult",
            "popularity",
            "release_year",
            "release_day_sin",
            "title_emb_0",
            "overview_emb_383",
        ],
    }
    weights = [
        (tower, layer_no, name, rng.normal(0, 0.3, output_dim).tolist())
        for tower, inputs in first_layer_inputs.items()
        for layer_no, output_dim, names in (
            (1, 64, inputs),
            (2, 32, ["bias", *[f"unit_{i}" for i in range(64)]]),
        )
        for name in names
    ]
    stop_words = [("the",), ("of",), ("and",)]
    exported_models = [
        (
            "sentence",
            *build_tiny_model(rng.normal(size=(len(VOCABULARY), 384)), window=8),
        ),
        (
            "pair",
            *build_tiny_model(
                np.arange(len(VOCABULARY))[:, None] / 10, summed=True, window=16
            ),
        ),
    ]
    return {
        "stop_words": stop_words,
        "encoder_tokens": list(vectors.items()),
        "tower_weights": weights,
        "text_models": exported_models,
    }


def empty_tables() -> dict[str, list[tuple]]:
    return {**dict.fromkeys(SOURCE_SCHEMAS, []), **model_tables()}


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return source tables covering nulls, NaN, infinities, extreme IDs, hot keys, duplicates, ties and late-arriving rows."""
    rng = random.Random(7)
    movie_ids = [SMALLEST_ID, -3, *range(1, 58), LARGEST_ID]
    edge_case_genres = [None, "", "|", "Drama||Drama", "Sci-Fi|Drama", "Drama|Sci-Fi"]
    genres = [
        *["|".join(rng.sample(GENRES, rng.randint(1, 4))) for _ in range(34)],
        *edge_case_genres,
        *["Drama"] * 20,
    ]
    movies = [
        (movie_id, f" Movie {i % 50} ", genres[i])
        for i, movie_id in enumerate(movie_ids)
    ]
    links = [(movie_id, 0, i + 3) for i, movie_id in enumerate(movie_ids[:48])]
    links += [(movie_id, 0, 5) for movie_id in movie_ids[-6:]] + [
        (47, 0, None),
        (48, 0, 9999),
        (777, 0, 8),
    ]

    rated_ids = [*movie_ids, 777, 888]
    ratings = [
        make_rating(
            user_id,
            rng.choice(rated_ids),
            rng.randint(1, 10) / 2,
            rng.randrange(1096),
            rng.choice([0, 0, 70]),
        )
        for user_id in [SMALLEST_ID, LARGEST_ID, *range(10, 40)]
        for _ in range(rng.choice([1, 2, 5, 14]))
    ]
    ratings += [
        make_rating(1, movie_id, 3.25, 1090 if i % 2 else 5)
        for i, movie_id in enumerate(movie_ids)
    ]
    ratings += [make_rating(2, movie_id, 4.0, 400) for movie_id in movie_ids[:-3]]
    ratings += [make_rating(3, 1, 5.0, 800)] * 150 + [
        make_rating(3, 1, 4.0, 800),
        make_rating(3, 1, 0.5, 2, 900),
    ]
    ratings += [
        make_rating(4, 2, rating) for rating in (None, NAN, INF, -1.0, 0.0, 5.5)
    ]
    ratings += [
        make_rating(5, 888, 2.0),
        make_rating(6, 33, 2.0),
        make_rating(6, 34, 3.3),
        make_rating(7, 9, 3.0),
        make_rating(7, 9, 3.0, 0, 9),
    ]
    tags = [
        (
            rng.choice([1, 4, 5, 99, *range(10, 30)]),
            rng.choice(rated_ids),
            tag,
            BASE_TIMESTAMP,
            BASE_TIMESTAMP.date(),
        )
        for tag in [None, "", " Slow "] * 30
    ]
    vectors = [
        [rng.gauss(0, 1) for _ in range(dim)] for dim in [4] * 40 + [3] * 5 + [7]
    ]
    vectors += [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [NAN] * 4,
        [INF, 1.0, 1.0, 1.0],
    ]
    vectors += [[1.0, 2.0, 3.0, 4.0]] * 130
    return {
        "movies": movies,
        "movie_links": links,
        "movie_meta": _edge_case_films(rng),
        "ratings": ratings,
        "tag_events": tags + tags[:5],
        "csv_records": [
            (record_id, *record) for record_id, record in enumerate(EDGE_CASE_RECORDS)
        ],
        "embeddings": list(enumerate(vectors)),
        **_edge_case_trials(rng),
        **model_tables(),
    }


def _edge_case_films(rng: random.Random) -> list[tuple]:
    def generate_text(n_words: int) -> str:
        return " ".join(
            rng.choices([*WORDS, "the", "rare" + str(rng.randrange(60))], k=n_words)
        )

    changes = [
        {
            "adult": rng.random() < 0.2,
            "release_date": str(
                date(1950, 1, 1) + timedelta(days=rng.randrange(30_000))
            ),
            "overview": generate_text(rng.randint(1, 9)),
            "title": generate_text(2).title(),
            "original_language": rng.choice(
                ["en"] * 6 + ["EN", "EN", "fr", "fr", "de", "ja", "zu", "", None]
            ),
            "budget": rng.choice([0, -40, 10**6, 3 * 10**9]),
            "runtime": rng.randrange(200),
            "popularity": round(rng.expovariate(0.01), 3),
        }
        for _ in range(70)
    ]
    for i, (release_date, text) in enumerate(zip(EDGE_CASE_DATES, EDGE_CASE_TEXTS)):
        changes[10 + i]["release_date"] = release_date
        changes[20 + i].update(overview=text, title="Untold")
        changes[30 + i]["title"] = text
    for i, change in enumerate(
        [{"adult": None}, {"budget": None}, {"popularity": NAN}, {"vote_average": INF}]
    ):
        changes[40 + i].update(change)
    changes[45]["overview"] = generate_text(3000) + "\r\n" + "finale " * 40
    changes[46]["overview"] = "finale"
    films = [
        film(meta_id, 300 + 9 * meta_id, **change)
        for meta_id, change in enumerate(changes)
    ]
    duplicates = [
        film(meta_id, overview="Comet, comet: violin!", title="Saddle")
        for meta_id in range(100, 230)
    ]
    older_versions = [
        film(5, day, overview=generate_text(3), budget=day) for day in range(100)
    ]
    return [
        *films,
        *duplicates,
        *older_versions,
        *films[:4],
        film(LARGEST_ID),
        film(6, 1095, overview=None, revenue=None),
    ]


def _edge_case_trials(rng: random.Random) -> dict[str, list[tuple]]:
    states = ["complete"] * 5 + ["failed", "running", "Complete"]
    trials = [
        (
            trial_id,
            study_id,
            [16] * (1 + trial_id % 3),
            0.3,
            "adam",
            0.01,
            rng.choice(states),
            BASE_TIMESTAMP,
        )
        for trial_id, study_id in enumerate([1] * 41 + [2, 0, 1] * 3)
    ]
    losses = {
        trial_id: [
            round(1 / (1 + step) + rng.choice([0, 0.1, 0.4]), 1)
            for step in range(rng.randrange(15))
        ]
        for trial_id in [*range(8, 50), 99]
    }
    losses[0] = [1.0, 0.8, 0.9, 0.85, 0.81, 0.1]
    losses[1] = [NAN, 0.5, None, -INF, INF, 0.4]
    losses[2] = [1 - step * 4e-5 for step in range(150)]
    losses[3] = [0.5] * 40
    losses[4] = [0.2, 0.0, -1.0, -0.99995, -0.9999, 0.1]
    losses[5], losses[6], losses[7] = [None], [NAN] * 25, [0.3, NAN]
    checks = [
        (trial_id, step, 1.0, loss, 1.0, BASE_TIMESTAMP)
        for trial_id, history in losses.items()
        for step, loss in enumerate(history, 1)
        if trial_id < 8 or rng.random() < 0.9
    ]
    trials.append((60, 9, [8], 0.2, "sgd", 0.1, "failed", BASE_TIMESTAMP))
    return {
        "tuning_trials": trials,
        "trial_checks": rng.sample(checks, len(checks)) + checks[:30],
    }


EDGE_CASE_RECORDS = [
    *[
        ("ratings", text)
        for text in [
            "userId,movieId,rating,timestamp",
            "",
            " ",
            "1,2,3.5,2024-02-29 23:59:59",
            "1,2,3.5,2024-02-29 23:59:59",
            '"007","9223372036854775807","5","2024-03-31 02:30:00"',
            "9223372036854775808,2,3,2024-01-01 00:00:00",
            "-1,2,3,2024-01-01 00:00:00",
            " 1,2,3,2024-01-01 00:00:00",
            "١,2,3,2024-01-01 00:00:00",
            "1,2,0.4,2024-01-01 00:00:00",
            "1,2,NaN,2024-01-01 00:00:00",
            "1,2,3e0,2024-01-01 00:00:00",
            "1,2,3,2023-02-29 00:00:00",
            "1,2,3,2024-01-01 24:00:00",
            "1,2,3,2024-01-01T00:00:00",
            "1,2,3,2024-01-01 00:00:00\n",
            "1,2,3",
            "1,2,3,2024-01-01 00:00:00,",
            '1,2,"3,2024-01-01 00:00:00',
        ]
    ],
    *[
        ("movies", text)
        for text in [
            "movieId,title,genres",
            '1,"Harbor, The (1999)",Drama|Comedy||Drama',
            '2,"The ""Comet""",',
            '3,"""",é|Z|a',
            '4,"Back\\",slash\\',
            "5,  Padded  , Drama",
            '6,"",Drama',
            '7,Half "quoted",Drama',
            '8,"Trailing" text,Drama',
            "9,#hash,NULL",
            '10,"""""","""a"",""b"""',
        ]
    ],
    *[
        ("meta", text)
        for text in [
            '1,TRUE,someday," a\r\nb\rc\n ""d"", ",-5,\\,en,0,-1,-0.5,2,3',
            '-2,,"",,"",,,,,,,',
            ",false,,,,,,,,,,",
            "3,yes,,,,,,,,,,",
            "4,false,,,,,,,2147483648,,,",
            "5,false,,,1.5,,,,,,,",
            "6,false,,,,,,,,Infinity,,",
            '7,False,,"' + 'long, ""very"" long ' * 5000 + '",,,,,,,,',
        ]
    ],
    ("unknown", "1,2"),
]
