"""DuckDB SQL reference queries for the ingest jobs."""

from matinee.plans.common_sql import FILMS, LINKED_FILMS, VALID_RATINGS

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_DIGITS = "[0-9]+"
_INTEGER = "-?[0-9]+"
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _accepted_records_cte(feed: str, columns: dict[str, tuple[str, str] | None]) -> str:
    """Build a CTE of a feed's records whose fields match their (type, pattern) rules; None means free text."""
    regex = "^" + ",".join([_FIELD] * len(columns)) + "$"
    raw = ", ".join(
        f"regexp_extract(csv_text, '{regex}', {list(columns)}).{name} AS {name}"
        for name in columns
    )
    unquoted = ", ".join(
        f"""nullif(if({name} LIKE '"%', replace({name}[2:-2], '""', '"'), {name}), '') AS {name}"""
        for name in columns
    )
    typed = ", ".join(
        f"try_cast({name} AS {rule[0]}) AS {name}" if rule else name
        for name, rule in columns.items()
    )
    valid_predicate = " AND ".join(
        f"(f.{name} IS NULL OR regexp_full_match(f.{name}, '{rule[1]}')"
        f" AND try_cast(f.{name} AS {rule[0]}) IS NOT NULL)"
        for name, rule in columns.items()
        if rule
    )
    return f"""accepted AS (
    SELECT {typed} FROM (
        SELECT {unquoted}
        FROM (SELECT {raw} FROM csv_records WHERE feed = '{feed}' AND regexp_full_match(csv_text, '{regex}'))) AS f
    WHERE {valid_predicate})"""


_RATING_FIELDS = {
    "user_id": ("BIGINT", _DIGITS),
    "movie_id": ("BIGINT", _DIGITS),
    "rating": ("DOUBLE", _DECIMAL),
    "rated_at": ("TIMESTAMP", _TIME),
}

LOADED_RATINGS = f"""
WITH {_accepted_records_cte("ratings", _RATING_FIELDS)}
SELECT * FROM accepted WHERE COLUMNS(*) IS NOT NULL AND rating BETWEEN 0.5 AND 5"""

LOADED_MOVIES = f"""
WITH {_accepted_records_cte("movies", {"movie_id": ("BIGINT", _DIGITS), "title": None, "genres": None})}
SELECT movie_id, title,
    list_sort(list_distinct(list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> ''))) AS genres
FROM accepted WHERE movie_id IS NOT NULL AND title IS NOT NULL"""

_FILM_FIELDS = {
    "meta_id": ("BIGINT", _INTEGER),
    "adult": ("BOOLEAN", "(?i)true|false"),
    "release_date": None,
    "overview": None,
    "budget": ("BIGINT", _INTEGER),
    "title": None,
    "original_language": None,
    "revenue": ("BIGINT", _INTEGER),
    "runtime": ("INT", _INTEGER),
    "vote_average": ("DOUBLE", _DECIMAL),
    "vote_count": ("BIGINT", _INTEGER),
    "popularity": ("DOUBLE", _DECIMAL),
}

LOADED_FILMS = f"WITH {_accepted_records_cte('meta', _FILM_FIELDS)} SELECT * FROM accepted WHERE meta_id IS NOT NULL"

CURRENT_RATINGS = f"""
WITH {VALID_RATINGS}
SELECT user_id, movie_id, rating, rated_at FROM valid
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1"""

CURRENT_FILMS = f"WITH {FILMS} SELECT * EXCLUDE (released, release_year) FROM films"

EXPORTED_RATINGS = "SELECT user_id, movie_id AS item_id, rating FROM ratings"

_INTEGER_TYPE = """CASE WHEN coalesce(min(x) >= -128 AND max(x) <= 127, true) THEN 'tinyint'
    WHEN min(x) >= -32768 AND max(x) <= 32767 THEN 'smallint'
    WHEN min(x) >= -2147483648 AND max(x) <= 2147483647 THEN 'int' ELSE 'bigint' END"""
_FLOAT_TYPE = "if(coalesce(max(coalesce(abs(x - try_cast(x AS FLOAT)), 1)), 0) <= 0.0005, 'float', 'double')"
_NUMERIC_COLUMNS = [
    ("ratings", _INTEGER_TYPE, ["user_id", "movie_id"]),
    ("ratings", _FLOAT_TYPE, ["rating"]),
    (
        "movie_meta",
        _INTEGER_TYPE,
        ["meta_id", "budget", "revenue", "runtime", "vote_count"],
    ),
    ("movie_meta", _FLOAT_TYPE, ["vote_average", "popularity"]),
]

DOWNCAST_TYPES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, min(x)::DOUBLE AS min_value,
    max(x)::DOUBLE AS max_value, {type_expr} AS stored_type
FROM (SELECT {column} AS x FROM {table}) WHERE isfinite(x::DOUBLE)"""
    for table, type_expr, columns in _NUMERIC_COLUMNS
    for column in columns
)

ENRICHED_RATINGS = f"""
WITH {VALID_RATINGS}, {LINKED_FILMS}
SELECT user_id, movie_id, rating, meta_id, genres, release_year, budget, runtime, vote_average, popularity,
    original_language
FROM valid JOIN movies USING (movie_id) JOIN linked USING (movie_id)"""

INFERRED_CELLS = rf"""
WITH split AS MATERIALIZED (
    SELECT feed, record_id, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(csv_text || ',', '{_FIELD},', 1)] AS fields
    FROM csv_records WHERE csv_text <> '' AND regexp_full_match(csv_text, '{_FIELD}(,{_FIELD})*')),
headers AS (SELECT feed, arg_min(fields, record_id) AS header FROM split GROUP BY feed),
cells AS (
    SELECT feed, record_id, column_no, column_name, if(field IN ('', 'NaN', 'n/a'), NULL, field) AS value
    FROM (
        SELECT feed, record_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name,
            unnest(fields) AS field
        FROM split JOIN headers USING (feed) WHERE fields <> header AND len(fields) <= len(header))),
types AS (
    SELECT feed, column_no, CASE
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(value AS DOUBLE)) IS true) THEN 'double'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS kind
    FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT feed, record_id, column_no, column_name, coalesce(kind, 'double') AS column_type,
    if(kind = 'bigint', try_cast(value AS BIGINT), NULL) AS bigint_value,
    if(kind = 'double', try_cast(value AS DOUBLE), NULL) AS double_value,
    if(kind = 'boolean', lower(value) = 'true', NULL) AS boolean_value,
    if(kind = 'string', value, NULL) AS string_value
FROM cells LEFT JOIN types USING (feed, column_no)"""
