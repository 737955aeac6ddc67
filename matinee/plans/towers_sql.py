"""DuckDB reference queries for inference with the saved two-tower model."""

from matinee.plans.common_sql import PAIR_HASH
from matinee.plans.features_sql import INPUT_CELLS


def _layer_cte(layer_no: int, input_cte: str) -> str:
    return f"""layer_{layer_no} AS (
    SELECT side, entity_id, unit, 'unit_' || unit AS name, tanh(sum(value * weight)) AS value
    FROM (
        SELECT side, entity_id, name, value FROM {input_cte}
        UNION ALL SELECT DISTINCT side, entity_id, 'bias', 1 FROM {input_cte})
    JOIN (
        SELECT tower AS side, input_name AS name, generate_subscripts(weights, 1) - 1 AS unit,
            unnest(weights)::DOUBLE AS weight
        FROM tower_weights WHERE layer_no = {layer_no}) USING (side, name)
    GROUP BY side, entity_id, unit)"""


# User and movie tower embeddings, and the prediction error of their dot product for each valid rating.
SCORED_RATINGS = f"""{INPUT_CELLS}, {_layer_cte(1, "input_cells")}, {_layer_cte(2, "layer_1")},
towers AS (SELECT side, entity_id, list(value ORDER BY unit) AS embedding FROM layer_2 GROUP BY side, entity_id),
user_towers AS (SELECT entity_id AS user_id, embedding AS u FROM towers WHERE side = 'user'),
movie_towers AS (SELECT entity_id AS movie_id, embedding AS m FROM towers WHERE side = 'movie'),
errors AS (
    SELECT user_id, movie_id, rated_at, list_dot_product(u, m) - rating AS error
    FROM valid LEFT JOIN user_towers USING (user_id) LEFT JOIN movie_towers USING (movie_id))"""

EMBEDDINGS = f"WITH {SCORED_RATINGS} SELECT side, entity_id, embedding::FLOAT[] AS embedding FROM towers"

TAGGED_PAIR_SCORES = f"""
WITH {SCORED_RATINGS}
SELECT user_id, movie_id, u IS NOT NULL AS user_known, m IS NOT NULL AS movie_known, list_dot_product(u, m) AS score
FROM (SELECT DISTINCT user_id, movie_id FROM tag_events)
LEFT JOIN user_towers USING (user_id) LEFT JOIN movie_towers USING (movie_id)"""

SPLIT_ERRORS = f"""
WITH {SCORED_RATINGS}
SELECT if({PAIR_HASH} % 5 = 0, 'validation', 'train') AS split, count(*) AS n_examples, avg(error * error) AS mse,
    sqrt(mse) AS rmse, avg(abs(error)) AS mae
FROM errors WHERE error IS NOT NULL GROUP BY split"""
