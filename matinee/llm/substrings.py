"""Substring deduplication: remove passages that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.collisions import find_key_collisions
from matinee.llm.corpus import (
    DOC_KEY,
    annotate,
    join_annotations,
    key_columns,
    map_texts,
    repartition_small_table,
    iter_text_slices,
    unique_column_name,
)
from matinee.llm.recompression import select_anchors, find_long_symbols
from matinee.llm.spans import Spans, Words, range_coverage_mask, list_sums
from matinee.llm.workspace import Workspace
from matinee.runtime.arrays import concatenated_ranges, flatten

# A span is ``length`` words from word index ``start`` of a document. ``key`` is its anchor and ``content`` its hash.
# For a long symbol, these two columns hold the two halves of the symbol id.
SPAN_SCHEMA = (
    "key bigint, content bigint, doc bigint, version bigint, start int, length smallint"
)
SYMBOL_SCHEMA = SPAN_SCHEMA.replace("smallint", "int")
POSITION_COLUMNS = [*DOC_KEY, "start"]
MAX_WINDOW = 256
WINDOWS_PER_LONG_SYMBOL = 3


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    Words are delimited by ASCII whitespace. "Earlier" means in a preceding document or at a lower offset in the same
    one. Windows are matched against the original input, so the first occurrence of a passage is kept. Adds ``n_words``
    (the input word count) and ``n_removed``. Each word is removed with its trailing whitespace, and everything else is
    preserved byte for byte: null texts stay null, and texts shorter than a window are unchanged. Duplicate rows do not
    count as earlier occurrences of each other.
    """
    spans_col = unique_column_name(docs, "cuts")
    with_spans = join_annotations(
        docs,
        find_duplicate_spans(docs, window).withColumnRenamed("stretches", spans_col),
        "left",
    )
    return annotate(
        with_spans,
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
        ("text", spans_col),
    )


def find_duplicate_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``DOC_KEY`` and the duplicate spans (``stretches`` of ``start``, ``length``) of each affected document.

    The interior of a long duplicate compresses to a few long symbols, which are deduplicated by id alone. Among the
    remaining windows, identical ones share the same short symbol as their anchor, so spans with a unique anchor are
    skipped. Identical spans are deduplicated as a whole. Spans are compared window by window only when they differ
    but share an anchor, which happens at the boundaries of duplicates.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window has 1 to {MAX_WINDOW} words")
    texts = docs.select(*key_columns(), "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with Workspace() as workspace:
        emit = partial(_extract_long_symbols, least=WINDOWS_PER_LONG_SYMBOL * window)
        symbols = workspace.table(
            find_key_collisions(
                repartition_small_table(texts),
                emit,
                SYMBOL_SCHEMA,
                n_bytes / window / 4,
            )
        )
        duplicate_symbols = workspace.table(
            _later_occurrences(symbols, _first_occurrences(symbols))
        )

        with_spans = repartition_small_table(texts).join(
            workspace.table(
                _group_spans_by_document(duplicate_symbols, "start", "length")
            ),
            DOC_KEY,
            "left",
        )
        emit = partial(_extract_anchored_spans, window=window)
        candidates = workspace.table(
            find_key_collisions(with_spans, emit, SPAN_SCHEMA, n_bytes / window)
        )
        first_spans = workspace.table(_first_occurrences(candidates))
        ambiguous_anchors = (
            first_spans.groupBy("key").count().filter("count > 1").select("key")
        )
        ambiguous_spans = first_spans.join(
            ambiguous_anchors.hint("rebalance"), "key", "left_semi"
        ).select("key", "first.*")
        texts_to_rescan = texts.join(
            _group_spans_by_document(ambiguous_spans, "key", "start", "length").hint(
                "rebalance"
            ),
            DOC_KEY,
        )
        windows = workspace.table(
            map_texts(
                texts_to_rescan,
                partial(_extract_single_windows, window=window),
                SPAN_SCHEMA,
            )
        )
        duplicates = _later_occurrences(candidates, first_spans).union(
            _later_occurrences(windows, _first_occurrences(windows))
        )
        return workspace.result(
            _group_spans_by_document(
                duplicates.union(duplicate_symbols), "start", "length"
            )
        )


def _first_occurrences(spans: DataFrame) -> DataFrame:
    first = F.min(F.struct(*POSITION_COLUMNS, "length")).alias("first")
    return spans.groupBy("key", "content").agg(first, F.count("*").alias("n_copies"))


def _later_occurrences(spans: DataFrame, firsts: DataFrame) -> DataFrame:
    duplicated = spans.join(
        firsts.filter("n_copies > 1").hint("rebalance"), ["key", "content"]
    )
    return duplicated.filter(
        F.struct(*POSITION_COLUMNS, "length") > F.col("first")
    ).select(*POSITION_COLUMNS, "length")


def _group_spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    return spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct(*fields)).alias("stretches")
    )


def _extract_long_symbols(
    batch: pa.RecordBatch, least: int
) -> Iterator[list[np.ndarray]]:
    for part in iter_text_slices(batch):
        words = Words.of(part["text"])
        symbol_ids, starts, lengths = find_long_symbols(words, least)
        yield [*symbol_ids, *_build_position_columns(part, words, starts), lengths]


def _extract_anchored_spans(
    batch: pa.RecordBatch, window: int
) -> Iterator[list[np.ndarray]]:
    """Yield anchored spans, skipping those inside a duplicate symbol: none of their windows is a first occurrence."""
    for part in iter_text_slices(batch):
        words = Words.of(part["text"])
        rows, duplicates = flatten(part["stretches"])
        starts = duplicates.field("start").to_numpy() + words.offsets[rows]
        max_ends = np.zeros(len(words), np.int64)
        np.maximum.at(max_ends, starts, starts + duplicates.field("length").to_numpy())
        anchored = select_anchors(words, window)
        is_unresolved = (
            np.maximum.accumulate(max_ends)[anchored.starts]
            < anchored.starts + anchored.lengths
        )
        yield _build_span_columns(
            part, words, *(column[is_unresolved] for column in anchored)
        )


def _extract_single_windows(part: pa.RecordBatch, window: int) -> list[np.ndarray]:
    words = Words.of(part["text"])
    rows, spans = flatten(part["stretches"])
    keys, starts, lengths = (
        column.to_numpy().astype(np.int64) for column in spans.flatten()
    )
    n_windows = lengths - window + 1
    starts = concatenated_ranges(words.offsets[rows] + starts, n_windows)
    return _build_span_columns(
        part, words, np.repeat(keys, n_windows), starts, np.full(len(starts), window)
    )


def _build_span_columns(
    part: pa.RecordBatch,
    words: Words,
    keys: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> list[np.ndarray]:
    return [
        keys,
        words.phrase_hashes(starts, lengths),
        *_build_position_columns(part, words, starts),
        lengths,
    ]


def _build_position_columns(
    part: pa.RecordBatch, words: Words, starts: np.ndarray
) -> list[np.ndarray]:
    rows = words.text_of[starts]
    return [
        *(part[name].to_numpy()[rows] for name in DOC_KEY),
        starts - words.offsets[rows],
    ]


def _remove_spans(column: pa.Array, cuts: pa.Array) -> list:
    words = Words.of(column)
    texts = words.texts
    rows, spans = flatten(cuts)
    starts, lengths = (field.to_numpy() for field in spans.flatten())
    starts = starts + words.offsets[rows]
    is_removed = range_coverage_mask(starts, starts + lengths, len(words))

    removed = np.flatnonzero(is_removed)
    next_starts = np.append(words.spans.starts, len(texts.data))[removed + 1]
    deletions = Spans(
        texts.data,
        words.spans.starts[removed],
        np.minimum(next_starts, texts.ends[words.text_of[removed]]),
    )
    offsets = texts.offsets - deletions.offsets[np.searchsorted(removed, words.offsets)]
    cleaned = Spans.between(
        np.delete(texts.data, concatenated_ranges(deletions.starts, deletions.lengths)),
        offsets,
    ).to_arrow()
    nullable_indices = pa.array(
        np.arange(len(column)), mask=column.is_null().to_numpy(zero_copy_only=False)
    )
    return [
        cleaned.view(pa.large_string()).take(nullable_indices),
        words.counts,
        list_sums(is_removed, words.offsets),
    ]
