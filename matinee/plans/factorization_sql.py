"""DuckDB reference queries for the bias jobs. The factor models have no fixed result to compare against."""

from matinee.plans.common_sql import PAIR_HASH, VALID_RATINGS

_BIAS_ITERATIONS = ",\n".join(
    f"""movies_{iteration} AS MATERIALIZED (
    SELECT fold, movie_id, count(*) AS n, sum(rating - mean - bias) / (1.02 * count(*)) AS bias
    FROM fitted JOIN users_{iteration - 1} USING (fold, user_id) GROUP BY fold, movie_id),
users_{iteration} AS MATERIALIZED (
    SELECT fold, user_id, count(*) AS n, sum(rating - mean - bias) / (1.02 * count(*)) AS bias
    FROM fitted JOIN movies_{iteration} USING (fold, movie_id) GROUP BY fold, user_id)"""
    for iteration in range(1, 21)
)

_BIASES = f"""means AS (SELECT fold, avg(rating) AS mean, count(*) AS n_train FROM training GROUP BY fold),
fitted AS MATERIALIZED (SELECT * FROM training JOIN means USING (fold)),
users_0 AS (SELECT DISTINCT fold, user_id, 0 AS bias FROM training),
{_BIAS_ITERATIONS}"""

BIASES = f"""
WITH {VALID_RATINGS}, training AS (SELECT 1 AS fold, user_id, movie_id, rating FROM valid), {_BIASES}
SELECT 'user' AS side, user_id AS entity_id, n AS n_ratings, bias, mean AS global_mean
FROM users_20 JOIN means USING (fold)
UNION ALL SELECT 'movie', movie_id, n, bias, mean FROM movies_20 JOIN means USING (fold)"""

BIAS_MODEL_ERRORS = f"""
WITH {VALID_RATINGS},
folded AS (SELECT (1 + {PAIR_HASH} % 3)::INT AS fold, user_id, movie_id, rating FROM valid),
training AS (
    SELECT unnest(list_filter([1, 2, 3], lambda other: other <> folded.fold)) AS fold, user_id, movie_id, rating
    FROM folded),
{_BIASES},
errors AS (
    SELECT fold, n_train, least(greatest(mean + coalesce(u.bias, 0) + coalesce(m.bias, 0), 0.5), 5) - rating AS error
    FROM folded JOIN means USING (fold)
    LEFT JOIN users_20 u USING (fold, user_id) LEFT JOIN movies_20 m USING (fold, movie_id))
SELECT fold, n_train, count(*) AS n_test, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors GROUP BY fold, n_train"""
