"""DuckDB common table expressions (CTEs) over the source tables, shared by the ``*_sql`` modules."""

VALID_RATINGS = "valid AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5)"

WATCH_EVENTS = "watch_events AS (SELECT user_id, movie_id FROM ratings UNION ALL SELECT user_id, movie_id FROM tag_events)"

MOVIE_GENRES = """movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> '')"""

FILMS = """films AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
            THEN try_cast(release_date AS DATE) END AS released,
        year(released)::INT AS release_year
    FROM movie_meta QUALIFY row_number() OVER (PARTITION BY meta_id ORDER BY fetched_at DESC) = 1)"""

LINKED_FILMS = f"{FILMS}, linked AS (SELECT movie_id, films.* FROM movie_links JOIN films USING (meta_id))"

PAIR_HASH = "('0x' || left(md5('42:' || user_id || ':' || movie_id), 8))::BIGINT"

METRIC_NAMES = ("release_year", "budget", "runtime", "vote_average", "popularity")


def finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def tokenize_sql(text_expr: str) -> str:
    return rf"regexp_extract_all(lower({text_expr}), '[\pL\pN_]{{2,}}')"


def frequent_languages_cte(name: str, source: str, max_coverage: float) -> str:
    """Build CTE ``name`` of the most frequent languages in ``source``, up to a cumulative row share of ``max_coverage``."""
    return f"""{name} AS (
    SELECT original_language FROM {source} WHERE original_language IS NOT NULL GROUP BY original_language
    QUALIFY sum(count(*)) OVER (ORDER BY count(*) DESC, original_language) / sum(count(*)) OVER ()
        <= {max_coverage})"""


def embeddings_cte(name: str, text_query: str) -> str:
    """Build CTE ``name`` with ``id``, ``n_tokens``, ``n_known``, ``length`` and ``vector`` from an (id, text) query."""
    return f"""{name}_tokens AS (SELECT id, {tokenize_sql("coalesce(text, '')")} AS tokens FROM ({text_query}) AS given(id, text)),
{name}_sums AS (
    SELECT id, position, sum(value::DOUBLE) AS value, count(*) AS n_known
    FROM (
        SELECT id, unnest(token_vector) AS value, generate_subscripts(token_vector, 1) AS position
        FROM (SELECT id, unnest(tokens) AS token FROM {name}_tokens) JOIN encoder_tokens USING (token))
    GROUP BY id, position),
{name} AS (
    SELECT id, len(tokens)::INT AS n_tokens, coalesce(n_known, 0)::INT AS n_known, coalesce(length, 0) AS length,
        CASE WHEN length > 0 THEN list_transform(sums, lambda x: x / length)
            ELSE list_transform(range(384), lambda x: 0::DOUBLE) END AS vector
    FROM {name}_tokens LEFT JOIN (
        SELECT id, list(value ORDER BY position) AS sums, sqrt(sum(value * value)) AS length, max(n_known) AS n_known
        FROM {name}_sums GROUP BY id) USING (id))"""
