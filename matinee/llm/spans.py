"""Texts stored as ranges of a shared byte buffer, for vectorized splitting, hashing and counting."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from matinee.runtime.arrays import concatenated_ranges

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_set(members: bytes | range) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_set(b" \t\n\v\f\r")
UPPER = byte_set(range(ord("A"), ord("Z") + 1))
DIGIT = byte_set(b"0123456789")
# All bytes of non-ASCII characters are treated as letter bytes.
LETTER = UPPER | byte_set(range(ord("a"), ord("z") + 1)) | byte_set(range(0x80, 0x100))
UTF8_START_BYTE = ~byte_set(range(0x80, 0xC0))
TO_LOWER = (np.arange(256) + 32 * UPPER).astype(np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. The lists must cover all of ``values``."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values[:0].sum().dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def range_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


@dataclass(frozen=True)
class Spans:
    """Ranges ``data[start:end]`` of a shared buffer. Most methods assume that ``data`` holds bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Spans:
        """Build contiguous spans from a string or binary column. Nulls become empty spans."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls.between(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def between(cls, data: np.ndarray, offsets: np.ndarray) -> Spans:
        return cls(data, offsets[:-1], offsets[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> Spans:
        return Spans(self.data, self.starts[index], self.ends[index])

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def offsets(self) -> np.ndarray:
        """The offsets of the spans within ``joined()``."""
        return lengths_to_offsets(self.lengths)

    def joined(self) -> np.ndarray:
        return self.data[concatenated_ranges(self.starts, self.lengths)]

    def to_arrow(self) -> pa.Array:
        bounds = np.column_stack([self.starts, self.ends]).ravel().astype(np.int64)
        if len(self) and (bounds[1:] >= bounds[:-1]).all():
            # Fast path: ordered spans alternate with gaps in the buffer, so let Arrow copy every other string.
            return _binary_array(self.data, bounds).take(np.arange(0, len(bounds), 2))
        return _binary_array(self.joined(), self.offsets)

    def distinct(self) -> tuple[Spans, np.ndarray]:
        """Dictionary-encode the spans: return the distinct values, stored contiguously, and each span's index."""
        encoded = self.to_arrow().dictionary_encode()
        return Spans.of(encoded.dictionary), encoded.indices.to_numpy()

    def wide_characters(self) -> Spans:
        """Return the spans of all multi-byte UTF-8 characters in the whole buffer."""
        starts = np.flatnonzero(self.data >= 0xC0)
        ends = starts + 2 + (self.data[starts] >= 0xE0) + (self.data[starts] >= 0xF0)
        return Spans(self.data, starts, np.minimum(ends, len(self.data)))

    def byte_classes(
        self, classify: Callable[[str], int], continuation_class: int
    ) -> np.ndarray:
        """Label each start byte in the buffer with its character's class, and the rest with ``continuation_class``."""
        classes = np.array(
            [classify(chr(byte)) for byte in range(128)] + [continuation_class] * 128,
            np.uint8,
        ).take(self.data)
        multibyte = self.wide_characters()
        distinct, indices = multibyte.distinct()
        classes[multibyte.starts] = np.array(
            [classify(text[0]) for text in to_python_strings(distinct.to_arrow())]
        )[indices]
        return classes

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_idx = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, n_extra)
        block_offsets = 8 * concatenated_ranges(np.ones_like(n_extra), n_extra)
        extra_blocks = (
            blocks[self.starts[span_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[span_idx] - block_offsets, 8)]
        )
        hashes[long_idx] += list_sums(
            mix64(extra_blocks ^ mix64(block_offsets)), lengths_to_offsets(n_extra)
        )
        return mix64(hashes + self.lengths.astype(np.uint64) * HASH_MULTIPLIER)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text ``i`` are ``spans[offsets[i]:offsets[i + 1]]``."""

    texts: Spans
    spans: Spans
    offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Split texts into maximal runs of ``word_bytes``. ``lower`` lowercases ASCII letters only."""
        texts = Spans.of(column)
        in_word = word_bytes.take(texts.data)
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.starts] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        data = TO_LOWER.take(texts.data) if lower else texts.data
        return cls(
            texts, Spans(data, starts, ends), np.searchsorted(starts, texts.offsets)
        )

    def __len__(self) -> int:
        return len(self.spans)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        return parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.spans.hashes()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concatenated_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def phrase_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a 64-bit hash of each phrase (up to a few dozen words) in O(1) from polynomial prefix sums."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (HASH_MULTIPLIER, pow(HASH_MULTIPLIER, -1, 2**64))
        )
        return np.append(np.uint64(0), np.cumsum(self.hashes * powers)), inverses


def to_python_strings(column: pa.Array) -> list[str]:
    """Decode a column to strings. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return [
        raw.decode(errors="replace")
        for raw in column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
