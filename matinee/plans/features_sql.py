"""DuckDB SQL reference queries for the feature jobs."""

from matinee.plans.common_sql import (
    WATCH_EVENTS,
    FILMS,
    LINKED_FILMS,
    METRIC_NAMES,
    MOVIE_GENRES,
    VALID_RATINGS,
    embeddings_cte,
    finite,
    frequent_languages_cte,
)

_FILM_NUMERIC_COLUMNS = [
    "budget",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
    "popularity",
]
_NUMERIC_FEATURES = [*_FILM_NUMERIC_COLUMNS, "release_year"]
_CYCLE_FRACTIONS = {
    "month": "month(released) / 12",
    "dow": "(isodow(released) - 1) / 7",
    "day": "day(released) / day(last_day(released))",
}
_CYCLICAL = {
    f"{part}_{func}": f"{func}(2 * pi() * {fraction})"
    for part, fraction in _CYCLE_FRACTIONS.items()
    for func in ("sin", "cos")
}
_STATS = {
    f"{statistic}_{metric}": f"{func}({metric}::DOUBLE)"
    for metric in METRIC_NAMES
    for statistic, func in (("mean", "avg"), ("std", "stddev_samp"))
}

_MOVIE_TABLE = f"""{LINKED_FILMS}, {MOVIE_GENRES},
genre_names AS (
    SELECT coalesce(list(DISTINCT genre ORDER BY genre), []) AS all_genres
    FROM movie_genres JOIN movie_links USING (movie_id)),
joined AS (SELECT linked.*, genres FROM movies JOIN linked USING (movie_id)),
{frequent_languages_cte("movie_kept", "joined", 0.93)},
movie_languages AS (SELECT coalesce(list(original_language ORDER BY original_language), []) AS kept FROM movie_kept),
featured AS (
    SELECT * FROM joined WHERE adult IS NOT NULL AND {" AND ".join(f"isfinite({name}::DOUBLE)" for name in _NUMERIC_FEATURES)}),
{embeddings_cte("titles", "SELECT movie_id, title FROM featured")},
{embeddings_cte("overviews", "SELECT movie_id, overview FROM featured")},
movie_features AS (
    SELECT movie_id,
        list_transform(all_genres, lambda g: list_contains(string_split(coalesce(genres, ''), '|'), g)::INT)
            AS genre_flags,
        adult::INT AS adult,
        [{", ".join(f"{name}::DOUBLE" for name in _NUMERIC_FEATURES)}] AS numerics,
        [{", ".join(_CYCLICAL.values())}] AS cyclical,
        list_transform(kept, lambda l: (l IS NOT DISTINCT FROM original_language)::INT)
            || [(list_contains(kept, original_language) IS NOT true)::INT] AS language_flags,
        titles.vector AS title_emb, overviews.vector AS overview_emb
    FROM genre_names, movie_languages,
        featured JOIN titles ON titles.id = movie_id JOIN overviews ON overviews.id = movie_id)"""

_USER_TABLE = f"""{_MOVIE_TABLE}, {VALID_RATINGS}, {WATCH_EVENTS},
watched_genres AS (
    SELECT user_id, list(genre) AS watched
    FROM (SELECT DISTINCT * FROM watch_events) JOIN featured USING (movie_id) JOIN movie_genres USING (movie_id)
    GROUP BY user_id),
genre_means AS (
    SELECT user_id, map(list(genre), list(mean)) AS means
    FROM (
        SELECT user_id, genre, avg(rating) AS mean
        FROM valid JOIN featured USING (movie_id) JOIN movie_genres USING (movie_id) GROUP BY user_id, genre)
    GROUP BY user_id),
user_stats AS (
    SELECT user_id, [{", ".join(_STATS.values())}] AS stats
    FROM valid JOIN featured USING (movie_id) GROUP BY user_id HAVING count(*) >= 2),
language_pairs AS (SELECT DISTINCT user_id, original_language FROM watch_events JOIN linked USING (movie_id)),
{frequent_languages_cte("user_kept", "language_pairs", 0.9)},
user_languages AS (SELECT coalesce(list(original_language ORDER BY original_language), []) AS kept FROM user_kept),
user_features AS (
    SELECT user_id,
        list_transform(all_genres, lambda g: len(list_filter(coalesce(watched, []), lambda w: w = g))) AS genre_counts,
        stats,
        list_transform(all_genres, lambda g: coalesce(means[g], 0)) AS genre_ratings,
        list_transform(kept, lambda l: list_contains(spoken, l)::INT)
            || [(len(spoken) - len(list_intersect(spoken, kept)))::INT] AS language_counts
    FROM genre_names, user_languages, user_stats
    JOIN (SELECT user_id, list(original_language) AS spoken FROM language_pairs GROUP BY user_id) USING (user_id)
    LEFT JOIN watched_genres USING (user_id) LEFT JOIN genre_means USING (user_id))"""

_RAW_CELLS = f"""{_USER_TABLE},
raw_vectors AS (
    SELECT 'user' AS side, user_id AS entity_id,
        genre_counts::DOUBLE[] || stats || genre_ratings || language_counts::DOUBLE[] AS vector,
        list_transform(all_genres, lambda g: 'genre_' || g) || {list(_STATS)}
            || list_transform(all_genres, lambda g: 'avg_rating_genre_' || g)
            || list_transform(kept || ['other'], lambda l: 'original_language_count_' || l) AS names,
        user_id IN (SELECT user_id FROM ratings) AS is_rated
    FROM user_features, genre_names, user_languages
    UNION ALL
    SELECT 'movie', movie_id,
        genre_flags::DOUBLE[] || [adult] || numerics || cyclical || language_flags::DOUBLE[]
            || title_emb || overview_emb,
        list_transform(all_genres, lambda g: 'genre_' || g) || {["adult", *_NUMERIC_FEATURES]}
            || {[f"release_{name}" for name in _CYCLICAL]}
            || list_transform(kept || ['other'], lambda l: 'original_language_count_' || l)
            || list_transform(range(384), lambda i: 'title_emb_' || i)
            || list_transform(range(384), lambda i: 'overview_emb_' || i),
        movie_id IN (SELECT movie_id FROM ratings)
    FROM movie_features, genre_names, movie_languages),
raw_cells AS (
    SELECT *, NOT regexp_full_match(name, 'adult|release_.*_(sin|cos)|(title|overview)_emb_.*') AS standardized
    FROM (
        SELECT side, entity_id, is_rated, generate_subscripts(vector, 1) - 1 AS position, unnest(names) AS name,
            unnest(vector) AS value
        FROM raw_vectors))"""

# One row per side, rated entity and vector position, with the feature name and its model input value.
INPUT_CELLS = f"""{_RAW_CELLS},
moments AS (
    SELECT side, position, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM raw_cells WHERE is_rated GROUP BY side, position),
input_cells AS (
    SELECT side, entity_id, position, name,
        CASE WHEN NOT standardized THEN value
            WHEN deviation <= 1e-12 * abs(mean) THEN 0 -- means of equal values differ in their last bits
            ELSE (value - mean) / deviation END AS value
    FROM raw_cells JOIN moments USING (side, position) WHERE is_rated)"""

FEATURE_SUMMARIES = f"""
WITH {_RAW_CELLS}
SELECT side, position::INT AS position, name AS feature, standardized, count(*) FILTER (value <> 0) AS n_nonzero,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT * REPLACE (if(standardized, value, value::FLOAT) AS value) FROM raw_cells) -- as the values are stored
GROUP BY ALL"""

MOVIE_FEATURES = f"WITH {_MOVIE_TABLE} SELECT * FROM movie_features"

USER_FEATURES = f"WITH {_USER_TABLE} SELECT * FROM user_features"

RESUMED_REFRESH = f"""
WITH {_USER_TABLE},
sizes(output_name, first_run, n_rows) AS (
    SELECT 'movie_features', 1, count(*) FROM featured
    UNION ALL SELECT 'user_features', 2, count(*) FROM user_stats
    UNION ALL SELECT 'ratings', 2, count(*) FROM ratings)
SELECT run_no::INT AS run_no, output_name, if(run_no = first_run, 'built', 'skipped') AS action, n_rows
FROM (SELECT *, unnest(range(first_run, 4)) AS run_no FROM sizes)"""

STANDARDIZED_VECTORS = f"""
WITH {INPUT_CELLS}
SELECT side, entity_id, row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1 AS entity_index,
    list(value ORDER BY position) AS features
FROM input_cells GROUP BY side, entity_id"""

GENRE_FLAGS = f"""
WITH {MOVIE_GENRES}, named AS (SELECT DISTINCT movie_id, 'genre_' || lower(genre) AS feature FROM movie_genres)
SELECT movie_id, feature, ((movie_id, feature) IN (SELECT (movie_id, feature) FROM named))::INT AS flag
FROM (SELECT movie_id, unnest((SELECT list(DISTINCT feature) FROM named)) AS feature FROM movies)"""

RELEASE_DATE_PARTS = f"""
WITH {FILMS}
SELECT meta_id, released, release_year, (isodow(released) - 1)::INT AS weekday,
    day(last_day(released))::INT AS days_in_month, {", ".join(f"{sql} AS {name}" for name, sql in _CYCLICAL.items())}
FROM films"""

LANGUAGE_COUNTS = f"""
WITH {WATCH_EVENTS}, {LINKED_FILMS},
pairs AS (SELECT DISTINCT user_id, movie_id, original_language FROM watch_events JOIN linked USING (movie_id)),
{frequent_languages_cte("kept", "pairs", 0.9)},
counts AS (
    SELECT user_id, coalesce(kept.original_language, 'other') AS language_group, count(*) AS n
    FROM pairs LEFT JOIN kept ON kept.original_language = pairs.original_language GROUP BY ALL)
SELECT user_id, language_group, coalesce(n, 0) AS n_movies
FROM (
    SELECT user_id, unnest((SELECT list(DISTINCT language_group) FROM counts)) AS language_group
    FROM (SELECT DISTINCT user_id FROM counts))
LEFT JOIN counts USING (user_id, language_group)"""

INTERACTIONS = """
SELECT user_id, movie_id, bool_or(rated) AS rated, bool_or(tagged) AS tagged
FROM (
    SELECT user_id, movie_id, (rating BETWEEN 0.5 AND 5) IS true AS rated, false AS tagged FROM ratings
    UNION ALL SELECT user_id, movie_id, false, true FROM tag_events)
GROUP BY user_id, movie_id"""

METRIC_STATISTICS = f"""
WITH {VALID_RATINGS}, {LINKED_FILMS}
SELECT user_id, metric, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM (
    SELECT user_id, unnest({list(METRIC_NAMES)}) AS metric, unnest([{", ".join(map(finite, METRIC_NAMES))}]) AS value
    FROM valid JOIN linked USING (movie_id))
GROUP BY user_id, metric"""

_SCALED_COLUMNS = [
    f"({name} - avg({name}) FILTER (fitted) OVER ())"
    f" / coalesce(nullif(stddev_pop({name}) FILTER (fitted) OVER (), 0), 1) AS {name}"
    for name in _FILM_NUMERIC_COLUMNS
]

SCALED_FILMS = f"""
WITH {FILMS}
SELECT meta_id, fitted, {", ".join(_SCALED_COLUMNS)}
FROM (
    SELECT meta_id, (meta_id IN (SELECT meta_id FROM movie_links)) IS true AS fitted,
        {", ".join(f"{finite(name)} AS {name}" for name in _FILM_NUMERIC_COLUMNS)}
    FROM films)"""
