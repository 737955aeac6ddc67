"""DuckDB reference queries for the text jobs, using brute-force pairwise comparison."""

from matinee.plans.common_sql import (
    FILMS,
    LINKED_FILMS,
    VALID_RATINGS,
    embeddings_cte,
    tokenize_sql,
)

_SMOOTH_IDF = "ln((1 + n) / (1 + doc_count)) + 1"


def _tfidf_weights_cte(
    column: str, idf: str = _SMOOTH_IDF, fitted: str = "true"
) -> str:
    return f"""documents AS (
    SELECT meta_id, {column} AS text, {fitted} AS fitted FROM films WHERE {column} IS NOT NULL),
counts AS (
    SELECT meta_id, fitted, term, count(*) AS term_count
    FROM (SELECT meta_id, fitted, unnest({tokenize_sql("text")}) AS term FROM documents)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL),
vocabulary AS (
    SELECT term, count(*) AS doc_count, (SELECT count(*) FROM documents WHERE fitted) AS n
    FROM counts WHERE fitted GROUP BY term),
weights AS (
    SELECT *, value / sqrt(sum(value * value) OVER (PARTITION BY meta_id)) AS weight
    FROM (SELECT *, term_count * ({idf}) AS value FROM counts JOIN vocabulary USING (term)) WHERE value > 0),
term_pairs AS (
    SELECT a.meta_id AS id, b.meta_id AS neighbor_id, a.fitted AS id_fitted, b.fitted AS neighbor_fitted,
        sum(a.weight * b.weight) AS score, count(*)::INT AS n_shared
    FROM weights a JOIN weights b ON a.term = b.term AND a.meta_id <> b.meta_id GROUP BY ALL)"""


def _nearest_neighbors_cte(cte_name: str, scored_pairs: str) -> str:
    return f"""{cte_name} AS (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, neighbor_id))::INT AS rank,
        neighbor_id, score
    FROM {scored_pairs} QUALIFY rank <= 30)"""


def _description_embeddings_cte(id_column: str, source: str) -> str:
    texts_sql = f"SELECT {id_column}, title || ' ' || overview AS text FROM {source} WHERE text IS NOT NULL"
    return f"""{embeddings_cte("vectors", texts_sql)},
vector_pairs AS (
    SELECT a.id, b.id AS neighbor_id, list_dot_product(a.vector, b.vector) AS score
    FROM vectors a JOIN vectors b ON a.id <> b.id WHERE a.length > 0 AND b.length > 0),
{_nearest_neighbors_cte("by_embedding", "vector_pairs")}"""


_BY_TFIDF = f"{_tfidf_weights_cte('overview')}, {_nearest_neighbors_cte('by_tfidf', 'term_pairs')}"

TERM_WEIGHTS = f"WITH {FILMS}, {_tfidf_weights_cte('overview')} SELECT meta_id, term, term_count, doc_count, weight FROM weights"

OVERVIEW_NEIGHBORS = f"""
WITH {FILMS}, {_BY_TFIDF}
SELECT id AS meta_id, rank, neighbor_id, title AS neighbor_title, score
FROM by_tfidf JOIN films ON films.meta_id = neighbor_id"""

OVERVIEW_PAIRS = f"""
WITH {FILMS}, {_tfidf_weights_cte("overview")}
SELECT id AS meta_id, neighbor_id AS other_id, score, n_shared
FROM term_pairs WHERE id < neighbor_id AND round(score, 9) >= 0.5"""

NEW_FILM_MATCHES = f"""
WITH {FILMS}, {_tfidf_weights_cte("overview", fitted="(meta_id IN (SELECT meta_id FROM movie_links)) IS true")},
{_nearest_neighbors_cte("matches", "term_pairs WHERE neighbor_fitted AND NOT id_fitted")}
SELECT id AS meta_id, rank, neighbor_id, score FROM matches"""

TITLE_NEIGHBORS = f"""
WITH {FILMS}, {_tfidf_weights_cte("title", idf="ln(n / doc_count)")}, {_nearest_neighbors_cte("matches", "term_pairs")}
SELECT id AS meta_id, rank, neighbor_id, score FROM matches"""

FILM_EMBEDDINGS = f"""
WITH {FILMS}, {_description_embeddings_cte("meta_id", "films")}
SELECT id AS meta_id, n_tokens, n_known, vector::FLOAT[] AS embedding FROM vectors"""

EMBEDDING_NEIGHBORS = f"""
WITH {FILMS}, {_description_embeddings_cte("meta_id", "films")}
SELECT id AS meta_id, rank, neighbor_id, title AS neighbor_title, score
FROM by_embedding JOIN films ON films.meta_id = neighbor_id"""

RERANKED_NEIGHBORS = f"""
WITH {FILMS}, {_description_embeddings_cte("meta_id", "films")},
pairs AS (
    SELECT id, neighbor_id, title, rank AS shortlist_rank, {tokenize_sql("title")} AS title_tokens,
        len(list_intersect(tokens, title_tokens)) / len(list_distinct(tokens || title_tokens)) AS pair_score
    FROM by_embedding JOIN vectors_tokens USING (id) JOIN films ON films.meta_id = neighbor_id)
SELECT id AS meta_id, (row_number() OVER (PARTITION BY id ORDER BY pair_score DESC, shortlist_rank))::INT AS rank,
    neighbor_id, title AS neighbor_title, shortlist_rank, pair_score
FROM pairs"""

SIMILAR_TO_FAVOURITE = f"""
WITH {VALID_RATINGS}, {LINKED_FILMS}, {_description_embeddings_cte("movie_id", "linked SEMI JOIN movies USING (movie_id)")},
anchors AS (
    SELECT user_id, id FROM valid JOIN vectors ON id = movie_id WHERE length > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, rated_at DESC, movie_id) = 1),
candidates AS (
    SELECT user_id, rank AS place, id, neighbor_id AS movie_id, score FROM anchors JOIN by_embedding USING (id))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS rank, id AS anchor_id, movie_id, score
FROM candidates ANTI JOIN valid USING (user_id, movie_id)"""

NEIGHBOR_OVERLAP = f"""
WITH {FILMS}, {_BY_TFIDF}, {_description_embeddings_cte("meta_id", "films")},
listed AS (
    SELECT id AS meta_id, by_tfidf.rank AS tfidf_rank, by_embedding.rank AS embedding_rank
    FROM by_tfidf FULL JOIN by_embedding USING (id, neighbor_id))
SELECT meta_id, count(tfidf_rank)::INT AS n_tfidf, count(embedding_rank)::INT AS n_embedding,
    count(tfidf_rank + embedding_rank)::INT AS n_shared,
    n_shared / nullif(n_tfidf + n_embedding - n_shared, 0) AS overlap
FROM documents LEFT JOIN listed USING (meta_id) GROUP BY meta_id"""

VECTOR_NEIGHBORS = f"""
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
pairs AS (
    SELECT a.vec_id AS id, b.vec_id AS neighbor_id, list_cosine_similarity(a.vector, b.vector) AS score
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id),
{_nearest_neighbors_cte("matches", "pairs")}
SELECT id AS vec_id, rank, neighbor_id, score FROM matches"""

REQUESTED_NEIGHBORS = f"""
WITH {FILMS}, {_BY_TFIDF}, {_description_embeddings_cte("meta_id", "films")},
lists AS (SELECT 'tfidf' AS method, * FROM by_tfidf UNION ALL SELECT 'embedding', * FROM by_embedding),
requests AS (
    SELECT DISTINCT meta_id AS id, unnest(['tfidf', 'embedding']) AS method
    FROM tag_events JOIN movie_links USING (movie_id) WHERE received_on >= '2024-10-01' AND meta_id IS NOT NULL)
SELECT id AS meta_id, method, coalesce(rank, 0) AS rank, neighbor_id, title AS neighbor_title, score
FROM requests LEFT JOIN lists USING (id, method) LEFT JOIN films ON films.meta_id = neighbor_id"""
