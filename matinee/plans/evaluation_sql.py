"""DuckDB reference query for the deterministic part of the model comparison."""

from matinee.plans.common_sql import MOVIE_GENRES, PAIR_HASH, VALID_RATINGS

MEAN_AND_GENRE_ERRORS = f"""
WITH {VALID_RATINGS}, {MOVIE_GENRES},
held_out AS (FROM valid WHERE {PAIR_HASH} % 5 = 0),
remaining AS (FROM valid WHERE {PAIR_HASH} % 5 <> 0),
means AS (SELECT user_id, genre, avg(rating) AS mean FROM remaining JOIN movie_genres USING (movie_id) GROUP BY ALL),
by_genres AS (
    SELECT user_id, movie_id, avg(mean) AS prediction
    FROM (SELECT DISTINCT user_id, movie_id FROM held_out) JOIN movie_genres USING (movie_id)
        JOIN means USING (user_id, genre)
    GROUP BY ALL),
predicted AS (
    SELECT 'mean' AS model, rating, (SELECT avg(rating) FROM remaining) AS prediction FROM held_out
    UNION ALL SELECT 'content', rating, prediction FROM held_out LEFT JOIN by_genres USING (user_id, movie_id))
SELECT model, count(*) AS n_test, count(prediction) AS n_covered, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT *, coalesce(prediction, (SELECT avg(rating) FROM remaining)) - rating AS miss FROM predicted)
GROUP BY model"""
