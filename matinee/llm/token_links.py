"""Co-occurrence counts for the token ids of two tokenizers, and document scores based on pair frequency.

A *link* is one co-occurrence of an A token and a B token in the same aligned group. Links are never enumerated: ids
are counted within each group first, so a long run of one character produces only a few pairs with large counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.corpus import annotate, quoted, iter_text_slices
from matinee.llm.spans import (
    Spans,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)
from matinee.llm.workspace import Workspace
from matinee.runtime.arrays import concatenated_ranges, map_batches
from matinee.runtime.tasks import shard_bytes

SCORES = ("n_links", "n_best", "count_sum")
# Conservative estimate: a broadcast pair uses less than half of this in a task, including its hash index.
BROADCAST_BYTES_PER_PAIR = 128
PAIR_COUNT_SLICE_BYTES = 8 << 20
_SCORED_SCHEMA = f"{', '.join(f'{name} bigint' for name in SCORES)}, rest array<struct<pair: bigint, n: bigint>>"


class LinkStatistics(NamedTuple):
    """``pairs`` has ``a_id``, ``b_id``, ``n_documents`` and ``is_best``; ``documents`` has the ``SCORES`` columns."""

    pairs: DataFrame
    documents: DataFrame


def compute_link_statistics(aligned: DataFrame) -> LinkStatistics:
    """Compute each id pair's document frequency, and replace the ``links`` column from ``align_tokens`` with scores.

    ``is_best`` marks the pairs with the highest document frequency for their A id, including ties. Per document,
    ``n_links`` counts all links, ``n_best`` counts the links of best pairs, and ``count_sum`` sums the document
    frequency of each link's pair. Documents without tokens score zero. Duplicate rows count as separate documents.

    The most frequent pairs are broadcast, up to the ``spark.matinee.shardBytes`` limit. The remaining pairs are
    joined, and are too rare to create hot keys.
    """
    spark = aligned.sparkSession
    passthrough_cols = aligned.drop("links", *SCORES).columns
    # Parquet does not support empty structs, so add a placeholder field to the passthrough columns.
    row = F.struct(*map(quoted, passthrough_cols), F.lit(0).alias("links")).alias("row")
    with Workspace() as workspace:
        doc_links = workspace.table(
            aligned.select(
                row, F.monotonically_increasing_id().alias("row_no"), "links"
            )
        )
        partial_counts = map_batches(
            doc_links.select("links"), _count_pairs, "pair bigint, n bigint"
        )
        counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_documents"))
        max_count = F.max("n_documents").over(
            Window.partitionBy(F.shiftright("pair", 32))
        )
        pairs = workspace.result(
            counts.withColumn("is_best", F.col("n_documents") == max_count)
        )

        min_count = _broadcast_count_threshold(
            pairs, shard_bytes(spark) // BROADCAST_BYTES_PER_PAIR
        )
        frequent_pairs = spark.sparkContext.broadcast(
            _FrequentPairs(pairs.where(F.col("n_documents") >= min_count).toArrow())
        )
        scored = annotate(
            doc_links,
            lambda column: frequent_pairs.value.score(column),
            _SCORED_SCHEMA,
            ("links",),
        )
        if min_count > 1:
            scored = _add_rare_pair_scores(workspace.table(scored), pairs)
        documents = workspace.result(scored.select("row.*", *SCORES).drop("links"))
    id_exprs = ["int(shiftright(pair, 32)) AS a_id", f"int(pair & {2**32 - 1}) AS b_id"]
    return LinkStatistics(
        pairs.selectExpr(*id_exprs, "n_documents", "is_best"), documents
    )


class Links(NamedTuple):
    """Each document's distinct ``pairs`` (``a_id << 32 | b_id``) and their link counts ``n``, as flattened arrays."""

    pairs: np.ndarray
    n: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, a_ids: Spans, b_ids: Spans, a_sizes: Spans, b_sizes: Spans) -> Links:
        n_groups = len(a_sizes.data)
        n_ids = int(max(a_ids.data.max(initial=0), b_ids.data.max(initial=0))) + 1
        a_groups, b_groups = (
            parent_indices(lengths_to_offsets(sizes.data))
            for sizes in (a_sizes, b_sizes)
        )
        # Sort A's entries by text, id and group so the pairs come out nearly sorted. B's are looked up by group.
        a_keys, a_counts = _count_unique(
            (parent_indices(a_ids.offsets) * n_ids + a_ids.data) * n_groups + a_groups
        )
        b_keys, b_counts = _count_unique(b_groups << 32 | b_ids.data)
        text_and_id, groups = np.divmod(a_keys, max(n_groups, 1))
        matches = Spans.between(
            b_keys, lengths_to_offsets(np.bincount(b_keys >> 32, minlength=n_groups))
        )[groups]
        b_idx = concatenated_ranges(matches.starts, matches.lengths)

        keys = (text_and_id * n_ids).repeat(matches.lengths) + (
            b_keys[b_idx] & 0xFFFFFFFF
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        n = (a_counts.repeat(matches.lengths) * b_counts[b_idx])[order]
        key_starts = run_starts(keys)
        text_idx, a, b = np.unravel_index(
            keys[key_starts], (max(len(a_ids), 1), n_ids, n_ids)
        )
        offsets = np.searchsorted(text_idx, np.arange(len(a_ids) + 1))
        return cls(a << 32 | b, list_sums(n, np.append(key_starts, len(n))), offsets)

    def packed(self) -> list[bytes]:
        """Serialize each document as a one-byte integer width, followed by its A ids, B ids and counts at that width.

        The links table is the largest one written, and Spark transfers binary columns faster than arrays.
        """
        table = np.stack([self.pairs >> 32, self.pairs & 0xFFFFFFFF, self.n])
        packed = []
        for start, end in pairwise(self.offsets.tolist()):
            width = np.min_scalar_type(table[:, start:end].max(initial=0)).itemsize
            packed.append(
                bytes([width]) + table[:, start:end].astype(f"<u{width}").tobytes()
            )
        return packed

    @classmethod
    def unpacked(cls, column: pa.Array) -> Links:
        tables = [
            np.frombuffer(raw[1:], f"<u{raw[0]}").reshape(3, -1)
            for raw in column.to_pylist()
        ]
        a, b, n = np.concatenate(tables, axis=1, dtype=np.int64)
        return cls(
            a << 32 | b,
            n,
            lengths_to_offsets(np.array([table.shape[1] for table in tables])),
        )


class _FrequentPairs:
    def __init__(self, pairs: pa.Table):
        self._pairs, self._counts, self._is_best = (
            column.to_numpy() for column in pairs.columns
        )

    def score(self, column: pa.Array) -> list:
        """Score packed links against the frequent pairs. Returns partial ``SCORES`` and unmatched pairs (``rest``)."""
        links = Links.unpacked(column)
        indices = self._index.get_indexer(links.pairs)
        is_frequent = indices >= 0
        indices = indices[is_frequent]
        n = links.n[is_frequent]
        offsets = lengths_to_offsets(is_frequent)[links.offsets]
        unmatched = pa.StructArray.from_arrays(
            [links.pairs[~is_frequent], links.n[~is_frequent]], ["pair", "n"]
        )
        return [
            list_sums(links.n, links.offsets),
            list_sums(n * self._is_best[indices], offsets),
            list_sums(n * self._counts[indices], offsets),
            pa.ListArray.from_arrays(
                (links.offsets - offsets).astype(np.int32), unmatched
            ),
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._pairs)


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _count_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in iter_text_slices(batch, "links", PAIR_COUNT_SLICE_BYTES):
        yield pa.record_batch(
            [*_count_unique(Links.unpacked(part["links"]).pairs)], names=["pair", "n"]
        )


def _broadcast_count_threshold(pairs: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``max_pairs`` pairs."""
    histogram = pairs.groupBy(F.length(F.bin("n_documents"))).count().collect()
    n_pairs = 0
    for n_bits, count in sorted(histogram, reverse=True):
        n_pairs += count
        if n_pairs > max_pairs:
            return 1 << n_bits
    return 1


def _add_rare_pair_scores(scored: DataFrame, pairs: DataFrame) -> DataFrame:
    rare_pairs = scored.selectExpr("row_no", "inline(rest)").join(pairs, "pair")
    rare_scores = rare_pairs.groupBy("row_no").agg(
        F.expr("sum(if(is_best, n, 0)) AS more_best"),
        F.expr("sum(n * n_documents) AS more_counts"),
    )
    return (
        scored.drop("rest")
        .join(rare_scores, "row_no", "left")
        .selectExpr(
            "row",
            "n_links",
            "n_best + nvl(more_best, 0) AS n_best",
            "count_sum + nvl(more_counts, 0) AS count_sum",
        )
    )
