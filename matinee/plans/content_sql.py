"""DuckDB reference queries for the genre-profile jobs, computed by brute force over every user and movie."""

from matinee.plans.common_sql import MOVIE_GENRES, PAIR_HASH, VALID_RATINGS

_PROFILES = f"""{VALID_RATINGS}, {MOVIE_GENRES},
profiles AS (
    SELECT user_id, genre, count(*) AS n_ratings, sum(rating) AS sum_rating,
        sum(rating) / max(sum(rating)) OVER (PARTITION BY user_id) AS weight, avg(rating) AS mean_rating
    FROM valid JOIN movie_genres USING (movie_id) GROUP BY user_id, genre)"""

_UNSEEN_MOVIES = f"""{_PROFILES},
unseen AS (
    SELECT user_id, movie_id, count(genre)::INT AS n_genres, count(weight)::INT AS n_known,
        avg(mean_rating) AS mean_score, coalesce(sum(weight), 0) AS weighted_score
    FROM (SELECT user_id, movie_id FROM (SELECT DISTINCT user_id FROM valid), movies)
    ANTI JOIN valid USING (user_id, movie_id)
    LEFT JOIN movie_genres USING (movie_id) LEFT JOIN profiles USING (user_id, genre)
    GROUP BY user_id, movie_id)"""


def _top_ten_cte(name: str, score_col: str) -> str:
    return f"""{name} AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round({score_col}, 9) DESC, movie_id))::INT AS rank,
        movie_id, {score_col} AS score
    FROM unseen WHERE {score_col} IS NOT NULL AND user_id IN (SELECT user_id FROM profiles) QUALIFY rank <= 10)"""


MEAN_RECOMMENDATIONS = f"""
WITH {_UNSEEN_MOVIES}, {_top_ten_cte("lists", "mean_score")}
SELECT user_id, rank, movie_id, title, score FROM lists JOIN movies USING (movie_id)"""

WEIGHTED_RECOMMENDATIONS = f"""
WITH {_UNSEEN_MOVIES}, {_top_ten_cte("lists", "weighted_score")}
SELECT user_id, rank, movie_id, title, score FROM lists JOIN movies USING (movie_id)"""

REFRESHED_RECOMMENDATIONS = f"""
WITH {_UNSEEN_MOVIES}, {_top_ten_cte("lists", "mean_score")}
SELECT *, user_id IN (SELECT user_id FROM valid WHERE received_on >= '2024-12-01') AS refreshed FROM lists"""

_CURRENT_RATINGS = """valid AS (
    FROM ratings WHERE rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)"""

CORRECTED_RECOMMENDATIONS = f"WITH {_UNSEEN_MOVIES.replace(VALID_RATINGS, _CURRENT_RATINGS)}, {_top_ten_cte('lists', 'mean_score')} FROM lists"

GENRE_PROFILES = f"WITH {_PROFILES} SELECT * FROM profiles"

RATING_MASS = f"""
WITH {_PROFILES}
SELECT user_id, genre, n_rated, sum_rating / n_rated AS rating_mass
FROM profiles
JOIN (SELECT user_id, count(*) AS n_rated FROM valid JOIN movies USING (movie_id) GROUP BY user_id) USING (user_id)"""

TAGGED_PAIR_SCORES = f"""
WITH {_PROFILES}
SELECT user_id, movie_id, count(weight)::INT AS n_known, avg(mean_rating) AS mean_score,
    coalesce(sum(weight), 0) AS weighted_score
FROM (SELECT DISTINCT user_id, movie_id FROM tag_events JOIN movies USING (movie_id))
ANTI JOIN valid USING (user_id, movie_id)
LEFT JOIN movie_genres USING (movie_id) LEFT JOIN profiles USING (user_id, genre)
GROUP BY user_id, movie_id"""

HOLDOUT_ERRORS = f"""
WITH {VALID_RATINGS}, {MOVIE_GENRES},
marked AS (SELECT user_id, movie_id, rating, {PAIR_HASH} % 5 = 0 AS held_out FROM valid JOIN movies USING (movie_id)),
means AS (
    SELECT user_id, genre, avg(rating) AS mean FROM marked JOIN movie_genres USING (movie_id)
    WHERE NOT held_out GROUP BY user_id, genre),
predictions AS (
    SELECT user_id, movie_id, count(mean)::INT AS n_known, avg(mean) AS prediction
    FROM (SELECT DISTINCT user_id, movie_id FROM marked WHERE held_out)
    LEFT JOIN movie_genres USING (movie_id) LEFT JOIN means USING (user_id, genre) GROUP BY user_id, movie_id)
SELECT n_known, count(*) AS n_ratings, avg((prediction - rating) ** 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(prediction - rating)) AS mae
FROM marked JOIN predictions USING (user_id, movie_id) GROUP BY n_known"""

METHOD_OVERLAP = f"""
WITH {_UNSEEN_MOVIES}, {_top_ten_cte("by_mean", "mean_score")}, {_top_ten_cte("by_weight", "weighted_score")},
listed AS (
    SELECT user_id, by_mean.rank AS mean_rank, by_weight.rank AS weight_rank
    FROM by_mean FULL JOIN by_weight USING (user_id, movie_id))
SELECT user_id, count(mean_rank)::INT AS n_mean, count(weight_rank)::INT AS n_weighted,
    count(mean_rank + weight_rank)::INT AS n_shared, bool_or(mean_rank = 1 AND weight_rank = 1) IS true AS same_first
FROM (SELECT DISTINCT user_id FROM profiles) LEFT JOIN listed USING (user_id) GROUP BY user_id"""

MEASURE_CORRELATIONS = f"""
WITH {_PROFILES},
observations AS (
    SELECT user_id, coalesce(n_ratings, 0) AS n, coalesce(sum_rating, 0) AS total, coalesce(mean_rating, 0) AS mean,
        coalesce(weight, 0) AS weight
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM profiles), (SELECT DISTINCT genre FROM movie_genres))
    LEFT JOIN profiles USING (user_id, genre))
SELECT user_id, nullif(corr(n, total), 'nan') AS corr_count_sum, nullif(corr(n, mean), 'nan') AS corr_count_mean,
    nullif(corr(weight, mean), 'nan') AS corr_weight_mean
FROM observations GROUP BY user_id"""

COVERAGE = f"""
WITH {_UNSEEN_MOVIES}
SELECT user_id, coalesce(n_rated, 0)::INT AS n_genres_rated,
    (SELECT count(DISTINCT genre) FROM movie_genres)::INT - n_genres_rated AS n_genres_unrated,
    n_unseen, n_scorable, n_scorable / nullif(n_unseen, 0) AS coverage
FROM (
    SELECT user_id, count(movie_id) AS n_unseen, count(mean_score) AS n_scorable
    FROM (SELECT DISTINCT user_id FROM valid) LEFT JOIN unseen USING (user_id) GROUP BY user_id)
LEFT JOIN (SELECT user_id, count(*) AS n_rated FROM profiles GROUP BY user_id) USING (user_id)"""

CONCENTRATION = f"""
WITH {_UNSEEN_MOVIES},
counts AS (
    SELECT user_id, count(*) AS n, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC) AS place
    FROM unseen WHERE mean_score IS NOT NULL GROUP BY user_id, round(mean_score, 9))
SELECT user_id, sum(n)::BIGINT AS n_scored, count(*) AS n_distinct, sum(n) FILTER (place <= 10) / sum(n) AS top_share
FROM counts GROUP BY user_id"""

CAPACITY = f"""
WITH {_UNSEEN_MOVIES},
sizes AS (
    SELECT user_id, n_genres, count(*) AS n_movies,
        (SELECT count(*) FROM profiles WHERE profiles.user_id = unseen.user_id) AS m
    FROM unseen GROUP BY user_id, n_genres)
SELECT user_id, n_genres, n_movies,
    if(n_genres > m, 0, round(exp(lgamma(m + 1) - lgamma(n_genres + 1) - lgamma(m - n_genres + 1)))) AS possible_scores,
    n_movies / nullif(possible_scores, 0) AS movies_per_score
FROM sizes"""

_RECOMMENDATIONS_BY_METHOD = f"""{_top_ten_cte("by_mean", "mean_score")}, {_top_ten_cte("by_weight", "weighted_score")},
lists AS (SELECT 'mean' AS method, * FROM by_mean UNION ALL SELECT 'weighted', * FROM by_weight)"""

REQUESTED_RECOMMENDATIONS = f"""
WITH {_UNSEEN_MOVIES}, {_RECOMMENDATIONS_BY_METHOD}
SELECT user_id, method, coalesce(rank, 0) AS rank, movie_id, title, score
FROM (SELECT DISTINCT user_id, unnest(['mean', 'weighted']) AS method FROM tag_events WHERE received_on >= '2024-10-01')
LEFT JOIN lists USING (user_id, method) LEFT JOIN movies USING (movie_id)"""

_HISTORY = """known AS (SELECT * FROM ratings SEMI JOIN movies USING (movie_id) WHERE rating BETWEEN 0.5 AND 5),
valid AS (SELECT * FROM known WHERE rated_at < '2024-07-01')"""

RANKING_METRICS = f"""
WITH {_UNSEEN_MOVIES.replace(VALID_RATINGS, _HISTORY)}, {_RECOMMENDATIONS_BY_METHOD},
popular AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC NULLS LAST, movie_id) AS rank
    FROM unseen LEFT JOIN (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id) USING (movie_id)
    QUALIFY rank <= 10),
targets AS (
    SELECT DISTINCT user_id, movie_id FROM known ANTI JOIN valid USING (user_id, movie_id)
    WHERE rating >= 4 AND user_id IN (SELECT user_id FROM valid)),
hits AS (
    SELECT method, user_id, count(*) AS n_hits, sum(1 / log2(rank + 1)) AS gain
    FROM (FROM lists UNION ALL BY NAME SELECT 'popular' AS method, * FROM popular)
    JOIN targets USING (user_id, movie_id) GROUP BY ALL)
SELECT method, count(n_targets) AS n_users, count(n_hits) / nullif(n_users, 0) AS hit_rate,
    coalesce(sum(n_hits), 0) / 10 / nullif(n_users, 0) AS precision_at_10,
    avg(coalesce(n_hits, 0) / n_targets) AS recall_at_10,
    avg(coalesce(gain, 0) / list_sum([1 / log2(place + 2) FOR place IN range(n_targets)][:10])) AS ndcg_at_10
FROM (SELECT unnest(['mean', 'weighted', 'popular']) AS method)
LEFT JOIN (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id) ON true
LEFT JOIN hits USING (method, user_id) GROUP BY method"""
