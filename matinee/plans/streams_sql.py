"""DuckDB reference queries for the streaming jobs. Each computes the final result in batch over the full input."""

from matinee.plans.common_sql import (
    WATCH_EVENTS,
    LINKED_FILMS,
    METRIC_NAMES,
    MOVIE_GENRES,
    VALID_RATINGS,
    finite,
)
from matinee.plans.ingest_sql import CURRENT_FILMS, CURRENT_RATINGS
from matinee.plans.text_sql import FILM_EMBEDDINGS
from matinee.plans.towers_sql import SCORED_RATINGS

RATING_EVENTS = f"WITH {VALID_RATINGS} SELECT DISTINCT user_id, movie_id AS item_id, rating, rated_at FROM valid"

MONTHLY_COUNTS = f"""
WITH {VALID_RATINGS}
SELECT month_start, rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share,
    count(*) FILTER (received_on > last_day(month_start)) AS n_late
FROM (SELECT *, date_trunc('month', rated_at)::DATE AS month_start FROM valid) GROUP BY month_start, rating"""

CURRENT_PROFILES = f"""
WITH {MOVIE_GENRES}
SELECT user_id, genre, count(*) AS n_movies, sum(rating) AS sum_rating, avg(rating) AS mean_rating,
    sum(rating) / max(sum(rating)) OVER (PARTITION BY user_id) AS weight
FROM ({CURRENT_RATINGS}) JOIN movie_genres USING (movie_id) GROUP BY user_id, genre"""

WATCHED_GENRE_COUNTS = f"""
WITH {WATCH_EVENTS}, {MOVIE_GENRES}
SELECT user_id, genre, count(DISTINCT movie_id) AS n_movies
FROM watch_events JOIN movie_genres USING (movie_id) GROUP BY user_id, genre"""

_STATISTICS = [
    f"avg({finite(name)}) AS mean_{name}, stddev_samp({finite(name)}) AS std_{name}"
    for name in METRIC_NAMES
]

WIDE_METRIC_STATISTICS = f"""
WITH {VALID_RATINGS}, {LINKED_FILMS}
SELECT user_id, count(*) AS n_ratings, {", ".join(_STATISTICS)}
FROM valid JOIN linked USING (movie_id) GROUP BY user_id"""

MONTHLY_ERRORS = f"""
WITH {SCORED_RATINGS}
SELECT date_trunc('month', rated_at)::DATE AS month_start, count(error) AS n_scored,
    count(*) - count(error) AS n_unscored, avg(error * error) AS mse, avg(abs(error)) AS mae
FROM errors GROUP BY month_start"""

CURRENT_EMBEDDINGS = f"""
SELECT meta_id, fetched_at, embedding FROM ({FILM_EMBEDDINGS}) JOIN ({CURRENT_FILMS}) USING (meta_id)"""
