"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores nearly as high as its positives. Candidates that score
too close to a positive are likely mislabelled positives, while those far below it provide no training signal.
Negatives are therefore selected from a score window defined as percentages of each positive's score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.window_search import WindowIndex
from matinee.llm.workspace import Workspace
from matinee.runtime.arrays import create_small_dataframe
from matinee.search.shards import SizedTable

TRIPLE_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
MAX_SCORE = 2**63 - 1
# A task holds each original vector plus an augmented double-precision copy while the tree is being built.
ROW_BYTES_EXPR = "64 + 16 * size(vector)"


@dataclass(frozen=True)
class MiningRules:
    """Parameters for hard negative mining.

    Each vector component ``x`` is quantized to ``floor(scale * x)``. The score window bounds are inclusive
    percentages of a positive's score.
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self):
        counts = (self.n_positives, self.n_negatives, self.scale)
        if min(counts) < 1 or not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(f"invalid rules: {self}")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rules: MiningRules = MiningRules()
) -> DataFrame:
    """Mine training triples (``TRIPLE_SCHEMA``) from a table of ``vec_id``, ``embedding`` and integer ``label``.

    Rows are scored by the inner product of their quantized vector with the anchor's, and ranked by descending score,
    then ascending ID. An anchor's positives are the top-ranked other rows with its label. Each positive's negatives
    are the top-ranked rows with a different label in its score window, with ``rank`` starting at 1. The search is
    exact and returns fewer results than requested only when too few rows qualify.

    - Rows are dropped if the ID, label or vector is null, or if any component is null or non-finite.
    - Rows are deduplicated by ID, keeping the smallest label and then the smallest quantized vector.
    - Shorter or empty vectors are zero-padded.
    - A positive with a score below 0 has an empty window. Empty input produces an empty result.
    - Raises ``ValueError`` if a vector's squared norm does not fit in 64 bits. Other columns are ignored.
    """
    with Workspace() as workspace:
        vectors, stats = workspace.measured(
            _quantize_embeddings(embeddings, is_anchor, rules.scale),
            width="max(size(vector))",
            squared_radius="max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))",
        )
        if not stats["rows"]:
            return create_small_dataframe(embeddings.sparkSession, [], TRIPLE_SCHEMA)
        if stats["squared_radius"] >= MAX_SCORE:
            raise ValueError(
                "the scores of these vectors do not fit in 64 bits; use a smaller scale"
            )
        max_norm = math.sqrt(stats["squared_radius"])
        n_dims = max(stats["width"], 1)
        padded = F.expr(f"concat(vector, array_repeat(0L, {n_dims} - size(vector)))")
        vectors = vectors.withColumn(
            "vector", padded.cast("array<smallint>") if max_norm < 2**15 else padded
        )

        items = SizedTable.stored(
            vectors.selectExpr("vec_id AS item_id", "label", "vector"), ROW_BYTES_EXPR
        )
        items = items.without_surplus_copies(
            max(rules.n_positives + 1, rules.n_negatives)
        )
        index = WindowIndex.build(items, max_norm, workspace)
        anchors = vectors.filter("is_anchor").selectExpr(
            "vec_id AS query_id", "label", "vector"
        )
        unbounded_queries = anchors.selectExpr(
            "*", "0L AS window_id", f"-{MAX_SCORE} AS low", f"{MAX_SCORE} AS high"
        )
        positives = index.first(
            unbounded_queries, rules.n_positives, same_label=True
        ).selectExpr("query_id", "item_id AS window_id", "score AS positive_score")
        score_windows = positives.selectExpr(
            "query_id",
            "window_id",
            f"bigint(ceil(positive_score * {rules.low_percent}BD * 0.01BD)) AS low",
            f"bigint(floor(positive_score * {rules.high_percent}BD * 0.01BD)) AS high",
        )
        negatives = index.first(
            score_windows.join(anchors, "query_id"), rules.n_negatives, same_label=False
        )
        triples = negatives.join(positives, ["query_id", "window_id"]).selectExpr(
            "query_id AS anchor_id",
            "window_id AS positive_id",
            "rank",
            "item_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return workspace.result(triples)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    typed_rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.col("embedding").cast("array<double>"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # Spark orders NaN above infinity, so this also filters out NaN.
    valid_rows = typed_rows.dropna().filter(
        "forall(embedding, x -> abs(x) < double('inf'))"
    )
    min_row = F.expr(
        f"min(struct(label, transform(embedding, x -> floor({scale} * x)) AS vector, is_anchor)) AS row"
    )
    return valid_rows.groupBy("vec_id").agg(min_row).select("vec_id", "row.*")
