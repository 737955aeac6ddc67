"""Byte-pair encoding (BPE) merges, vectorized over many short sequences."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from matinee.llm.spans import Spans, list_sums, lengths_to_offsets
from matinee.runtime.arrays import concatenated_ranges

NO_MERGE_RANK = 2**30
LONGEST_IN_LOCKSTEP = 96


class MergeRules:
    """BPE rules ``(left, right, rank, result)``. The lowest-rank adjacent pair merges first, the leftmost on a tie."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        self._rules = {
            left << 32 | right: (rank, result) for left, right, rank, result in rules
        }
        self._pairs = pd.Index(list(self._rules), dtype=np.int64)
        self._ranks, self._results = np.array(
            [*self._rules.values(), (NO_MERGE_RANK, -1)]
        ).T.copy()

    def apply(self, sequences: Spans) -> Spans:
        """Apply the merges to each sequence of single-byte tokens and return the results as contiguous spans."""
        tokens = sequences.joined().astype(np.int64)
        offsets = sequences.offsets
        is_long = sequences.lengths > LONGEST_IN_LOCKSTEP
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            tokens[start:end] = self._merge_by_heap(tokens[start:end].tolist())
        short_indices = np.flatnonzero((sequences.lengths > 1) & ~is_long)
        self._merge_in_lockstep(
            tokens, offsets[short_indices], sequences.lengths[short_indices]
        )
        return Spans.between(
            tokens[tokens >= 0], lengths_to_offsets(list_sums(tokens >= 0, offsets))
        )

    def _merge_in_lockstep(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, applying one merge per unfinished sequence in each pass. Removed tokens are set to -1."""
        active = concatenated_ranges(starts, lengths)
        rules = self._rule_numbers(tokens[active], np.roll(tokens[active], -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            rules[offsets[1:] - 1] = -1
            best_merges = np.minimum.reduceat(
                self._ranks[rules] << 32 | np.arange(len(active)), offsets[:-1]
            )
            can_merge = best_merges >> 32 < NO_MERGE_RANK
            pos = best_merges[can_merge] & 0xFFFFFFFF
            tokens[active[pos]], tokens[active[pos + 1]] = self._results[rules[pos]], -1
            rules[pos - 1] = self._rule_numbers(
                tokens[active[pos - 1]], tokens[active[pos]]
            )
            rules[pos] = self._rule_numbers(
                tokens[active[pos]], tokens[active.take(pos + 2, mode="clip")]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            rules = rules[keep_mask]
            lengths = lengths[can_merge] - 1

    def _rule_numbers(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left_ids << 32 | right_ids)

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Merge one long sequence using a heap to avoid quadratic time. Removed tokens are set to -1."""
        tokens = [*tokens, -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (
                rule := self._rules.get(tokens[pos] << 32 | tokens[next_pos[pos]])
            ):
                heapq.heappush(
                    heap, (rule[0], pos, tokens[pos], tokens[next_pos[pos]], rule[1])
                )

        for position in range(len(tokens) - 1):
            push_candidate(position)
        while heap:
            _, pos, left, right, result = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if tokens[pos] == left and tokens[right_pos] == right:
                tokens[pos], tokens[right_pos] = result, -1
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens[:-1]
