"""Compressed bitmaps that represent sets of item positions within a shard.

A bitmap is a list of its non-zero words. Each is a 64-bit integer with the word index in the high half and the
32-bit mask in the low half. A set therefore takes at most eight bytes per item, and a full shard two bits per item.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.runtime.arrays import flatten

WORD_BITS = 32
POSITIONS_PER_RUN = 1 << 22


def build_bitmap_words(positions_df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate ``position`` values into one row per key and non-zero bitmap ``word``.

    Duplicates have no effect. Words are combined map-side, and the shuffle spreads even a single key's words
    across all tasks.
    """
    word_expr = f"bit_or(shiftleft(place, {WORD_BITS}) | shiftleft(1L, position % {WORD_BITS})) AS word"
    indexed_df = positions_df.withColumn("place", F.expr(f"position div {WORD_BITS}"))
    return indexed_df.groupBy(*keys, "place").agg(F.expr(word_expr)).drop("place")


def set_bit_positions(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of every set bit in a bitmap column."""
    rows, words = flatten(bitmaps)
    words = words.to_numpy()
    bits = np.unpackbits(words.astype("<u4").view(np.uint8), bitorder="little")
    word_indices, bit_offsets = np.divmod(np.flatnonzero(bits), WORD_BITS)
    return (
        rows[word_indices],
        (words[word_indices] >> WORD_BITS) * WORD_BITS + bit_offsets,
    )


def split_batch_by_bitmap_size(
    batch: pa.RecordBatch, column: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices with at most ``POSITIONS_PER_RUN`` set bits, not counting each slice's last row."""
    rows, words = flatten(batch[column])
    bit_counts = np.bincount(
        rows, np.bitwise_count(words.to_numpy().astype(np.uint32)), batch.num_rows
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(bit_counts) - bit_counts) // POSITIONS_PER_RUN, prepend=-1)
    )
    return (batch[start:end] for start, end in pairwise([*starts, batch.num_rows]))
