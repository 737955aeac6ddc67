"""The partition filter for set similarity joins (Deng, Li, Wen and Feng, 2015), applied within a single task.

Sets are grouped by size into *bands*, and each band hash-partitions the shingle space into its own number of
*segments*. Two similar sets differ in at most ``d`` shingles, so each set allocates a probe budget of ``d + 1`` *units*
across its segments, at most two per segment. One unit probes for sets with an identical subset in that segment; two
also probe for subsets with one shingle added or removed. Any set these probes miss differs in at least ``d + 1``
shingles.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.llm.spans import (
    Spans,
    Words,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
)
from matinee.runtime.arrays import concatenated_ranges

BAND_RATIO = Fraction(8, 5)
# Use more segments than probe units, so a set can skip segments that are empty or contain only boilerplate.
SEGMENTS_PER_UNIT = 1.2
SKETCH_WORDS = 8
LARGEST_SET = 2**31


def build_shingle_sets(column: pa.Array, width: int) -> Spans:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, or none if it is empty.
    """
    words = Words.of(column, lower=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = words.phrase_hashes(
        concatenated_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return Spans.between(
        hashes[is_first], lengths_to_offsets(list_sums(is_first, offsets))
    )


def build_parity_sketches(sets: Spans) -> np.ndarray:
    """Build a bitmap per set in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    sketches = np.zeros(len(sets) * SKETCH_WORDS, np.uint64)
    word_idx = (
        parent_indices(sets.offsets) * SKETCH_WORDS
        + (sets.data >> 6).astype(np.int64) % SKETCH_WORDS
    )
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (sets.data & 63))
    return sketches.view(np.int64).reshape(-1, SKETCH_WORDS)


class Signatures(NamedTuple):
    """Subset hashes, each with its set index and segment index."""

    keys: np.ndarray
    sets: np.ndarray
    segments: np.ndarray


class SizeBands:
    """Size bands for a Jaccard threshold. Two sets are compared in the smaller set's own band, its *home* band."""

    def __init__(self, threshold: Fraction):
        self.above = threshold.numerator
        self.below = threshold.denominator
        upper_bounds = [0]
        while upper_bounds[-1] < LARGEST_SET:
            upper_bounds.append(
                int((upper_bounds[-1] + 1) * max(BAND_RATIO, 1 / threshold))
            )
        self.tops = np.array(upper_bounds[1:])
        max_units = self.tolerance(self.tops, np.arange(len(self.tops))) + 1
        self.n_segments = np.ceil(SEGMENTS_PER_UNIT * max_units).astype(np.int64)

    def home(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, sizes)

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each non-empty set to its home band, and also to the band below if a match could be that small.

        Returns parallel arrays of set indices and band indices.
        """
        home_bands = self.home(sizes)
        min_bands = self.home(-(-sizes * self.above // self.below))
        nonempty_idx = np.flatnonzero(sizes)
        replicated_idx = np.flatnonzero(min_bands < home_bands)
        return np.append(nonempty_idx, replicated_idx), np.append(
            home_bands[nonempty_idx], min_bands[replicated_idx]
        )

    def tolerance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between each set and a similar set compared in the given band."""
        upper_bounds = self.tops[bands]
        return self._difference(
            sizes
            + np.where(
                sizes <= upper_bounds, sizes * self.below // self.above, upper_bounds
            )
        )

    def units(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the probe budget each set needs to find all similar sets of equal or smaller size in a band."""
        return self._difference(sizes + np.minimum(sizes, self.tops[bands])) + 1

    def _difference(self, total_sizes: np.ndarray) -> np.ndarray:
        return total_sizes * (self.below - self.above) // (self.below + self.above)


class SegmentedSets:
    """Shingle sets, each hash-partitioned into the segments of its assigned band."""

    def __init__(self, sets: Spans, band_ids: np.ndarray, bands: SizeBands):
        counts = bands.n_segments[band_ids]
        self.offsets = lengths_to_offsets(counts)
        self._shingles = sets.joined()
        segment_ids = (self._shingles >> 32) * np.repeat(
            counts.astype(np.uint64), sets.lengths
        ) >> 32
        self._cells = np.repeat(self.offsets[:-1], sets.lengths) + segment_ids.astype(
            np.int64
        )
        self._sets = parent_indices(self.offsets)
        self._segments = np.arange(self.offsets[-1]) - self.offsets[self._sets]
        self._sums = mix64(band_ids[self._sets] << 40 | self._segments)
        np.add.at(self._sums, self._cells, self._shingles)

    def is_filled(self) -> np.ndarray:
        return np.bincount(self._cells, minlength=len(self._sums)) > 0

    def subsets(self) -> Signatures:
        """Return one signature per segment, including empty segments."""
        return Signatures(mix64(self._sums), self._sets, self._segments)

    def deletions(self) -> Signatures:
        """Return one signature per shingle: the hash of its segment with that shingle removed."""
        idx = self._cells
        return Signatures(
            mix64(self._sums[idx] - self._shingles),
            self._sets[idx],
            self._segments[idx],
        )


def allocate_probe_budget(
    set_ids: np.ndarray,
    first_costs: np.ndarray,
    second_costs: np.ndarray,
    budgets: np.ndarray,
) -> np.ndarray:
    """Allocate each set's budget greedily by cost and return the units per segment. ``set_ids`` must be ascending.

    A segment's second unit requires the first, so if the second is cheaper, both are assigned their mean cost.
    """
    mean_costs = (first_costs + second_costs) / 2
    unit_costs = np.column_stack(
        [np.minimum(first_costs, mean_costs), np.maximum(second_costs, mean_costs)]
    ).ravel()
    unit_set_ids = np.repeat(set_ids, 2)
    order = np.lexsort((unit_costs, unit_set_ids))
    selected = order[
        np.arange(len(order)) - np.searchsorted(unit_set_ids, unit_set_ids)
        < budgets[unit_set_ids]
    ]
    return np.bincount(selected // 2, minlength=len(set_ids))
