"""DuckDB reference queries for the report jobs."""

from matinee.plans.common_sql import (
    WATCH_EVENTS,
    FILMS,
    LINKED_FILMS,
    MOVIE_GENRES,
    VALID_RATINGS,
    frequent_languages_cte,
)

INTEGRITY_CHECKS = """
WITH examined(check_name, failed) AS (
    SELECT 'rating_off_scale', (rating BETWEEN 0.5 AND 5) IS NOT true FROM ratings
    UNION ALL SELECT 'rating_pair_repeated', count(*) > 1 FROM ratings GROUP BY user_id, movie_id
    UNION ALL SELECT 'rating_unknown_movie', movie_id NOT IN (SELECT movie_id FROM movies) FROM ratings
    UNION ALL SELECT 'tag_unknown_movie', movie_id NOT IN (SELECT movie_id FROM movies) FROM tag_events
    UNION ALL SELECT 'movie_unlinked', meta_id IS NULL FROM movies LEFT JOIN movie_links USING (movie_id)
    UNION ALL SELECT 'link_dangling', meta_id NOT IN (SELECT meta_id FROM movie_meta)
        FROM movie_links WHERE meta_id IS NOT NULL
    UNION ALL SELECT 'link_shared', count(*) OVER (PARTITION BY meta_id) > 1 FROM movie_links WHERE meta_id IS NOT NULL
    UNION ALL SELECT 'meta_id_repeated', count(*) > 1 FROM movie_meta GROUP BY meta_id)
SELECT check_name, count(failed) AS n_checked, count(*) FILTER (failed) AS n_failed
FROM unnest(['rating_off_scale', 'rating_pair_repeated', 'rating_unknown_movie', 'tag_unknown_movie',
    'movie_unlinked', 'link_dangling', 'link_shared', 'meta_id_repeated']) AS checks(check_name)
LEFT JOIN examined USING (check_name) GROUP BY check_name"""

DROPPED_MOVIES = f"""
WITH {VALID_RATINGS}, {FILMS}
SELECT movie_id,
    CASE WHEN movie_links.meta_id IS NULL THEN 'no_link' WHEN films.meta_id IS NULL THEN 'no_metadata'
        WHEN released IS NULL THEN 'no_date'
        WHEN adult IS NULL OR budget IS NULL OR revenue IS NULL OR runtime IS NULL OR vote_count IS NULL
            OR (isfinite(vote_average) AND isfinite(popularity)) IS NOT true THEN 'missing_value' END AS reason,
    (SELECT count(*) FROM valid WHERE valid.movie_id = movies.movie_id) AS n_ratings
FROM movies LEFT JOIN movie_links USING (movie_id) LEFT JOIN films ON films.meta_id = movie_links.meta_id
WHERE reason IS NOT NULL"""

RATING_VALUES = """
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, rating))::INT AS rank
FROM ratings WHERE NOT isnan(rating) GROUP BY rating"""

RATING_HISTOGRAMS = """
SELECT user_id, bin::INT AS bin, (bin - 1) / 2 AS bin_start,
    count(*) FILTER (rating >= (bin - 1) / 2 AND (rating < bin / 2 OR bin = 10)) AS n_ratings
FROM (SELECT user_id, rating, unnest(range(1, 11)) AS bin FROM ratings WHERE rating BETWEEN 0 AND 5)
GROUP BY user_id, bin"""

GENRE_COUNTS = f"""
WITH {MOVIE_GENRES}
SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INT AS genre_index, count(*) AS n_movies,
    (count(*) OVER ())::INT AS n_genres
FROM movie_genres GROUP BY genre"""

LANGUAGE_SHARES = f"""
WITH {LINKED_FILMS},
counts AS (
    SELECT original_language, count(*) AS n_movies FROM movies JOIN linked USING (movie_id)
    WHERE original_language IS NOT NULL GROUP BY original_language)
SELECT *, n_movies / sum(n_movies) OVER () AS share, (row_number() OVER commonest)::INT AS rank,
    sum(n_movies) OVER commonest / sum(n_movies) OVER () AS cumulative_share, cumulative_share <= 0.93 AS kept
FROM counts WINDOW commonest AS (ORDER BY n_movies DESC, original_language)"""

LANGUAGE_DENSITY = f"""
WITH {WATCH_EVENTS}, {LINKED_FILMS},
pairs AS (SELECT DISTINCT user_id, original_language FROM watch_events JOIN linked USING (movie_id)),
{frequent_languages_cte("kept", "pairs", 0.9)},
counts AS (
    SELECT coalesce(kept.original_language, 'other') AS language_group, count(DISTINCT user_id) AS n_users
    FROM pairs LEFT JOIN kept ON kept.original_language = pairs.original_language GROUP BY language_group)
SELECT *, n_users / sum(n_users) OVER () AS share,
    sum(n_users) OVER (ORDER BY n_users DESC, language_group) / sum(n_users) OVER () AS cumulative_share
FROM counts"""
