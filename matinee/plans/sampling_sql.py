"""DuckDB reference query for the indexing job. The random sampling jobs have no fixed expected result."""

DENSE_IDS = """
SELECT side, entity_id, row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1 AS entity_index
FROM (SELECT 'user' AS side, user_id AS entity_id FROM ratings UNION SELECT 'movie', movie_id FROM ratings)"""
