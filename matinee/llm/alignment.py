"""Align two tokenizations of the same text for cross-vocabulary distillation.

A *shared boundary* is a byte offset where a token ends in both tokenizations; no alignment crosses one. Each text is
split at a shared boundary near its midpoint, found by binary search, and both halves are aligned recursively. An
interval with no interior shared boundary is an *alignment group*: tokens of A and B that cover the same bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matinee.llm.byte_tokenizers import (
    ByteTokenizer,
    load_tokenizer,
    with_leading_space,
)
from matinee.llm.corpus import annotate, repartition_small_table
from matinee.llm.spans import Spans, lengths_to_offsets
from matinee.llm.token_links import Links
from matinee.llm.token_lists import to_lists
from matinee.llm.vocabularies import broadcast_file

COLUMN_TYPES = {
    **dict.fromkeys(("a_ids", "b_ids", "a_sizes", "b_sizes"), "array<int>"),
    **dict.fromkeys(("n_a", "n_b", "n_groups"), "bigint"),
    "groups": "string",
    "links": "binary",
}


class Alignment(NamedTuple):
    """Token IDs and per-group token counts from both tokenizers for a batch of texts."""

    a_ids: Spans
    b_ids: Spans
    a_sizes: Spans
    b_sizes: Spans

    def column(self, name: str) -> pa.Array | np.ndarray | list:
        if name in self._fields:
            return to_lists(getattr(self, name))
        if name == "groups":
            return format_alignment_groups(*self).to_arrow().cast(pa.string())
        if name == "links":
            return Links.of(*self).packed()
        return {"n_a": self.a_ids, "n_b": self.b_ids, "n_groups": self.a_sizes}[
            name
        ].lengths


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    columns: Sequence[str] = Alignment._fields,
) -> DataFrame:
    """Replace ``text`` with the requested alignment ``columns``, by default the four fields of ``Alignment``.

    Also available are their lengths (``n_a``, ``n_b``, ``n_groups``), ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``,
    and the packed ``links`` consumed by ``token_links.compute_link_statistics``.

    Each path points to a byte-level BPE (``.json``) or a SentencePiece model. Both tokenizers prepend one space and
    treat special-token strings as ordinary text. A text produces no tokens if it is null, empty, or does not
    round-trip byte for byte through both tokenizers.
    """
    files = [
        (broadcast_file(docs.sparkSession, path), str(path).endswith(".json"))
        for path in (a_path, b_path)
    ]

    def load_tokenizers() -> list[ByteTokenizer]:
        return [load_tokenizer(content.value, is_json) for content, is_json in files]

    def align_batch(column: pa.Array) -> list:
        return list(map(align_texts(column, *load_tokenizers()).column, columns))

    # Fail fast on an unsupported tokenizer file, before any job runs.
    load_tokenizers()
    return annotate(
        repartition_small_table(docs),
        align_batch,
        ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns),
    )


def align_texts(
    column: pa.Array, a_tokenizer: ByteTokenizer, b_tokenizer: ByteTokenizer
) -> Alignment:
    texts = Spans.of(column)
    expected = with_leading_space(texts).to_arrow()
    is_lossless = np.ones(len(texts), bool)
    encoded = []
    for tokenizer in (a_tokenizer, b_tokenizer):
        ids = tokenizer.encode(texts)
        tokens = Spans.of(tokenizer.surfaces.take(ids.data))
        decoded = Spans.between(tokens.data, tokens.offsets[ids.offsets]).to_arrow()
        is_lossless &= pc.equal(decoded, expected).to_numpy(zero_copy_only=False)
        encoded.append((ids, tokens.lengths))

    id_lists, byte_offsets = [], []
    for ids, token_lengths in encoded:
        keep_mask = is_lossless.repeat(ids.lengths)
        id_lists.append(
            Spans.between(
                ids.data[keep_mask], lengths_to_offsets(ids.lengths * is_lossless)
            )
        )
        byte_offsets.append(lengths_to_offsets(token_lengths[keep_mask]))
    boundaries = find_shared_boundaries(
        *byte_offsets, *(ids.offsets for ids in id_lists)
    )
    group_offsets = np.searchsorted(boundaries[0], id_lists[0].offsets)
    return Alignment(
        *id_lists,
        *(Spans.between(np.diff(indices), group_offsets) for indices in boundaries),
    )


def find_shared_boundaries(
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    a_anchors: np.ndarray,
    b_anchors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching values in two ascending arrays of byte offsets.

    The search starts from the intervals between anchors: the text boundaries, which are already known to match. Each
    recursion level is vectorized across all intervals.
    """
    a_to_b = np.full(len(a_offsets), -1)
    a_to_b[a_anchors] = b_anchors
    lows, highs = a_anchors[:-1], a_anchors[1:]
    while len(lows):
        # An interval with a single token on either side is already an alignment group.
        can_split = (highs - lows > 1) & (a_to_b[highs] - a_to_b[lows] > 1)
        lows, highs = lows[can_split], highs[can_split]
        a_splits, b_splits = _find_boundaries_near_midpoints(
            a_offsets, b_offsets, lows, highs
        )
        has_split = a_splits >= 0
        lows = lows[has_split]
        highs = highs[has_split]
        a_splits = a_splits[has_split]
        a_to_b[a_splits] = b_splits[has_split]
        lows = np.column_stack([lows, a_splits]).ravel()
        highs = np.column_stack([a_splits, highs]).ravel()
    a_splits = np.flatnonzero(a_to_b >= 0)
    return a_splits, a_to_b[a_splits]


def _find_boundaries_near_midpoints(
    a_offsets: np.ndarray, b_offsets: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find a shared boundary inside each interval of A, or -1. Search outward from the midpoint in doubling batches."""
    a_splits, b_splits = np.full((2, len(lows)), -1)
    pending, n_probed = np.arange(len(lows)), 0
    while len(pending):
        probes = np.arange(n_probed, 2 * n_probed + 1)
        low = lows[pending, None]
        high = highs[pending, None]
        a_indices = (
            (low + high) // 2 + np.where(probes % 2, probes // 2 + 1, -(probes // 2))
        ).clip(low + 1, high - 1)
        ends = a_offsets[a_indices]
        b_indices = np.searchsorted(b_offsets, ends)
        is_shared = b_offsets[b_indices] == ends
        nearest = np.arange(len(pending)) * len(probes) + is_shared.argmax(axis=1)
        is_found = is_shared.take(nearest)
        n_probed = 2 * n_probed + 1
        found = pending[is_found]
        nearest = nearest[is_found]
        a_splits[found], b_splits[found] = a_indices.take(nearest), b_indices.take(
            nearest
        )
        pending = pending[~is_found & ((high - low).ravel() - 1 > n_probed)]
    return a_splits, b_splits


def format_alignment_groups(
    a_ids: Spans, b_ids: Spans, a_sizes: Spans, b_sizes: Spans
) -> Spans:
    """Format groups by appending a comma to each ID, then replacing each side's last comma with ``|`` or ``;``."""
    a_ends = lengths_to_offsets(a_sizes.data)
    b_ends = lengths_to_offsets(b_sizes.data)
    ids = np.empty(len(a_ids.data) + len(b_ids.data), np.int64)
    ids[np.arange(len(a_ids.data)) + b_ends[:-1].repeat(a_sizes.data)] = a_ids.data
    ids[np.arange(len(b_ids.data)) + a_ends[1:].repeat(b_sizes.data)] = b_ids.data
    id_strings = pc.binary_join_element_wise(
        pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), "", ","
    )
    formatted = Spans.of(id_strings.take(ids))
    data = formatted.data.copy()
    data[formatted.offsets[a_ends[1:] + b_ends[:-1]] - 1] = ord("|")
    data[formatted.offsets[a_ends[1:] + b_ends[1:]] - 1] = ord(";")
    offsets = formatted.offsets[a_ids.offsets + b_ids.offsets]
    return Spans(data, offsets[:-1], np.maximum(offsets[1:] - 1, offsets[:-1]))
