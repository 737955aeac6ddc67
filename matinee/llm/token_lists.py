"""Flattened lists of token ids or bytes, with conversions to and from Arrow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matinee.llm.spans import Spans, lengths_to_offsets


def from_lists(column: pa.Array) -> Spans:
    """Convert an Arrow list column to spans. Null lists become empty, and null elements become -1."""
    offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    return Spans.between(column.flatten().fill_null(-1).to_numpy(), offsets)


def to_lists(lists: Spans) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lists.offsets.astype(np.int32), lists.data.astype(np.int32, copy=False)
    )


def prepend_token(lists: Spans, value: int, mask: np.ndarray | bool = True) -> Spans:
    """Prepend ``value`` to each list selected by ``mask``."""
    mask = np.broadcast_to(mask, len(lists))
    return Spans.between(
        np.insert(lists.data, lists.starts[mask], value),
        lengths_to_offsets(lists.lengths + mask),
    )


def append_token(lists: Spans, value: int) -> Spans:
    """Append ``value`` to each list."""
    return Spans.between(
        np.insert(lists.data, lists.ends, value), lengths_to_offsets(lists.lengths + 1)
    )
