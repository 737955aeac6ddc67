"""Brute-force DuckDB SQL reference implementations of selected jobs. The queries assume unique row IDs."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS phrase
    FROM words
),
judged AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place = 1 OR place + 4 <= n
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[s:s + width - 1], ' ') FOR s IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
split AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM words
),
windows AS (
    SELECT doc_id, place, width, array_to_string(words[:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM item_windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word_no
    FROM windows JOIN item_windows USING (width, phrase)
),
totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
"""

HARD_NEGATIVE_TRIPLES_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0
),
positives AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""
