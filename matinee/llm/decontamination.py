"""Detect overlap between training documents and a benchmark using winnowing (Schleimer et al., 2003).

A window's fingerprint is the minimum hash of its k-grams. Identical windows have identical fingerprints, so there are
no false negatives. Adjacent windows usually share a fingerprint, so each text needs only a few.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import (
    DOC_KEY,
    annotate,
    key_columns,
    repartition_small_table,
    exclude_documents,
)
from matinee.llm.spans import DIGIT, LETTER, Spans, Words, lengths_to_offsets
from matinee.llm.workspace import Workspace
from matinee.runtime.arrays import to_lists

# Each entry holds a fingerprint and the hashes of the consecutive ``width``-word windows sharing it, from word ``start``.
FINGERPRINTS_SCHEMA = "prints array<struct<fingerprint: bigint, start: bigint, width: bigint, windows: array<bigint>>>"
WINDOW_JOIN_KEY = ["fingerprint", "content"]
FILTER_CELLS_PER_FINGERPRINT = 16
MAX_FILTER_CELLS = 1 << 22


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Compute each document's word n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item is split into
    sliding windows of ``window`` words; a shorter item forms a single window, and an item without words has none.

    Returns ``DOC_KEY``, ``doc_id``, ``n_words``, ``hit_words`` (sorted positions of the words in matching windows),
    ``n_hit``, ``item_ids`` (sorted and distinct; items with a null ID match but are not listed), and ``contaminated``:
    true if at least one word, and at least ``min_percent`` percent of all words, matched.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    with Workspace() as workspace:
        items = annotate(
            benchmark.select("item_id", "text"),
            partial(_fingerprint_items, window=window),
            FINGERPRINTS_SCHEMA,
        )
        items = items.select("item_id", F.inline("prints"))
        items, metrics = workspace.measured(items, widths="collect_set(width)")
        bitmap = docs.sparkSession.sparkContext.broadcast(
            _build_bitmap_filter(items, metrics["rows"])
        )
        widths = sorted(metrics["widths"]) or [window]

        keyed = repartition_small_table(docs.select(*key_columns(), "doc_id", "text"))
        scanned = annotate(
            keyed,
            lambda texts: _scan(texts, widths, bitmap.value),
            f"n_words bigint, {FINGERPRINTS_SCHEMA}",
        )
        scanned = workspace.table(scanned)

        candidates = scanned.select(*DOC_KEY, F.inline("prints")).join(
            items.select("fingerprint"), "fingerprint", "left_semi"
        )
        doc_windows = candidates.select(
            "*", F.posexplode("windows").alias("shift", "content")
        ).drop("windows")
        item_windows = items.select(
            "item_id", "fingerprint", F.explode("windows").alias("content")
        ).distinct()
        hits = _aggregate_hits_by_document(
            workspace.table(
                doc_windows.join(item_windows, WINDOW_JOIN_KEY, "left_semi")
            ),
            item_windows,
        )
        positions_sql = "flatten(transform(hits, hit -> sequence(hit.start, hit.start + hit.width - 1)))"
        overlap = scanned.join(hits.hint("rebalance"), DOC_KEY, "left").selectExpr(
            *DOC_KEY,
            "doc_id",
            "n_words",
            f"coalesce(sort_array(array_distinct({positions_sql})), array()) AS hit_words",
            "coalesce(item_ids, array()) AS item_ids",
        )
        overlap = workspace.result(overlap).withColumn(
            "n_hit", F.size("hit_words").cast("long")
        )
    return overlap.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the documents that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs,
        compute_benchmark_overlap(docs, benchmark, window, min_percent).filter(
            "contaminated"
        ),
    )


def _aggregate_hits_by_document(
    occurrences: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Collect ``hits`` and ``item_ids`` per document, deduplicating its windows before the join to limit fan-out."""
    hit_spans = occurrences.selectExpr(
        *DOC_KEY, "struct(start + shift AS start, width) AS hit"
    )
    matched_items = (
        occurrences.select(*DOC_KEY, *WINDOW_JOIN_KEY)
        .distinct()
        .join(item_windows, WINDOW_JOIN_KEY)
        .select(*DOC_KEY, "item_id")
    )
    return (
        hit_spans.unionByName(matched_items, allowMissingColumns=True)
        .groupBy(*DOC_KEY)
        .agg(
            F.expr("collect_set(hit) AS hits"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )


def _build_bitmap_filter(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a bitmap of benchmark fingerprints, capped at 32 MB. False positives only add rows to the join input."""
    n_cells = min(
        MAX_FILTER_CELLS,
        1 << (n_fingerprints * FILTER_CELLS_PER_FINGERPRINT).bit_length(),
    )
    by_cell = items.groupBy(
        F.expr(f"shiftright(fingerprint, 6) & {n_cells - 1} AS cell")
    )
    nonzero_cells = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _fingerprint_items(column: pa.Array, window: int) -> list:
    words = Words.of(column, LETTER | DIGIT, lower=True)
    item_widths = np.minimum(words.counts, window)
    fingerprint_runs = []
    for width in {window, *item_widths[item_widths > 0].tolist()}:
        starts = words.window_starts(width)
        fingerprint_runs.append(
            (
                width,
                *_winnow(
                    words, starts[item_widths[words.text_of[starts]] == width], width
                ),
            )
        )
    return [_to_fingerprint_array(words, fingerprint_runs)]


def _scan(column: pa.Array, widths: list[int], bitmap: np.ndarray) -> list:
    words = Words.of(column, LETTER | DIGIT, lower=True)
    fingerprint_runs = []
    for width in widths:
        fingerprints, runs = _winnow(words, words.window_starts(width), width)
        candidates = np.flatnonzero(
            bitmap[fingerprints >> 6 & len(bitmap) - 1] >> (fingerprints & 63) & 1
        )
        fingerprint_runs.append((width, fingerprints[candidates], runs[candidates]))
    return [words.counts, _to_fingerprint_array(words, fingerprint_runs)]


def _winnow(words: Words, starts: np.ndarray, width: int) -> tuple[np.ndarray, Spans]:
    """Group the windows at ``starts`` into consecutive runs sharing a fingerprint. Return the fingerprints and runs."""
    k = math.ceil(0.6 * width)
    min_hashes = words.phrase_hashes(np.arange(max(0, len(words) - k + 1)), k).view(
        np.int64
    )
    for _ in range(width - k):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    fingerprints = min_hashes[starts]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (fingerprints[1:] != fingerprints[:-1]) | (
        np.diff(words.text_of[starts]) != 0
    )
    return fingerprints[is_run_start], Spans.between(
        starts, np.append(np.flatnonzero(is_run_start), len(starts))
    )


def _to_fingerprint_array(
    words: Words, fingerprint_runs: list[tuple[int, np.ndarray, Spans]]
) -> pa.Array:
    """Build one ``FINGERPRINTS_SCHEMA`` list per text from the fingerprints and runs of every window width."""
    row_indices, chunks = [], []
    for width, fingerprints, runs in fingerprint_runs:
        start_words = runs.data[runs.starts]
        row_indices.append(words.text_of[start_words])
        hashes = words.phrase_hashes(runs.joined(), width).view(np.int64)
        windows = pa.ListArray.from_arrays(
            lengths_to_offsets(runs.lengths).astype(np.int32), hashes
        )
        fields = [
            fingerprints,
            start_words - words.offsets[row_indices[-1]],
            np.full(len(runs), width),
            windows,
        ]
        chunks.append(
            pa.StructArray.from_arrays(
                fields, ["fingerprint", "start", "width", "windows"]
            )
        )
    row_indices = np.concatenate(row_indices)
    order = np.argsort(row_indices, kind="stable")
    return to_lists(
        row_indices[order], pa.concat_arrays(chunks).take(order), len(words.counts)
    )
