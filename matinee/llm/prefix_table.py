"""Score-based BPE encoding by dynamic programming over the last piece of every prefix.

A piece sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
text on its own yields the same two pieces. Dropping the last piece of a valid encoding therefore leaves a valid
encoding, and exactly one of the pieces ending at a position is compatible with the last piece of the preceding prefix.
An automaton lists the candidates at each position, the table stores the compatible one, and the encoding is recovered
by backtracking from the end of the text.
"""

from __future__ import annotations

import math
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from matinee.llm.piece_models import BYTE, NORMAL, UNKNOWN, PieceModel
from matinee.llm.spans import HASH_MULTIPLIER, Spans, lengths_to_offsets

NO_MATCH = -1
LONGEST_IN_LOCKSTEP = 64
VERDICT_BITS = 21


class PieceAutomaton:
    """Byte-level Aho-Corasick automaton with a dense transition table.

    To list the pieces matched in a state, start at its ``longest`` match and follow the ``shorter`` suffix links.
    """

    def __init__(self, ids: dict[bytes, int], vocab_size: int):
        prefixes = sorted(
            {b"", *(piece[: end + 1] for piece in ids for end in range(len(piece)))},
            key=len,
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        parents = np.array([state_by_prefix[prefix[:-1]] for prefix in prefixes])
        last_bytes = np.array([0, *(prefix[-1] for prefix in prefixes[1:])])
        depths = np.array([len(prefix) for prefix in prefixes])
        self.moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self.longest = np.array([ids.get(prefix, NO_MATCH) for prefix in prefixes])
        self.shorter = np.full(vocab_size, NO_MATCH)
        for depth in range(1, depths[-1] + 1):
            states = np.flatnonzero(depths == depth)
            # Until it is overwritten, the parent's transition is the failure link (the longest proper suffix).
            failure_links = self.moves[parents[states], last_bytes[states]]
            self.moves[parents[states], last_bytes[states]] = states
            self.moves[states] = self.moves[failure_links]
            is_piece = self.longest[states] != NO_MATCH
            self.shorter[self.longest[states[is_piece]]] = self.longest[
                failure_links[is_piece]
            ]
            self.longest[states[~is_piece]] = self.longest[failure_links[~is_piece]]


class _MergeState(NamedTuple):
    """One step in a piece's merge sequence: its first and last symbols and the score of the next merge."""

    first: bytes
    last: bytes
    score: float


class PieceCompatibility:
    """Checks whether one piece can follow another. The highest-scoring pair merges first; ties go to the leftmost."""

    def __init__(self, model: PieceModel, ids: dict[bytes, int]):
        self._pieces = {piece_id: piece for piece, piece_id in ids.items()}
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in ids.items()
        }
        self._stages = cache(self._merge_alone)
        self._pairs = np.full(1 << VERDICT_BITS, -1)
        self._verdicts = np.zeros(1 << VERDICT_BITS, bool)

    def of_pair(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges in score order and return whether no merge across their boundary comes first.

        If the left id is not a normal piece it cannot merge, so the right piece only has to encode to itself.
        """
        if self._stages(right_id)[-1].first != self._pieces[right_id]:
            return False
        if left_id not in self._pieces:
            return True
        left_states = iter(self._stages(left_id))
        right_states = iter(self._stages(right_id))
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_score = self._scores.get(
                left_state.last + right_state.first, -math.inf
            )
            if (
                boundary_score > left_state.score
                and boundary_score >= right_state.score
            ):
                return False
            if left_state.score == right_state.score == -math.inf:
                return True
            if left_state.score >= right_state.score:
                left_state = next(left_states)
            else:
                right_state = next(right_states)

    def of_pairs(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorized ``of_pair``, backed by a fixed-size cache of recent results."""
        pairs = left_ids << 32 | right_ids
        slots = (pairs.view(np.uint64) * HASH_MULTIPLIER >> 64 - VERDICT_BITS).view(
            np.int64
        )
        results = self._verdicts[slots]
        misses = np.flatnonzero(self._pairs[slots] != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            results[misses] = np.array(
                [self.of_pair(*divmod(pair, 1 << 32)) for pair in new_pairs.tolist()]
            )[inverse]
            self._pairs[slots[misses]] = pairs[misses]
            stored = misses[self._pairs[slots[misses]] == pairs[misses]]
            self._verdicts[slots[stored]] = results[stored]
        return results

    def _merge_alone(self, piece_id: int) -> list[_MergeState]:
        symbols = [character.encode() for character in self._pieces[piece_id].decode()]
        states = []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            states.append(
                _MergeState(symbols[0], symbols[-1], max(scores, default=-math.inf))
            )
            if states[-1].score == -math.inf:
                return states
            pos = scores.index(states[-1].score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class PrefixTable:
    """Encodes normalized UTF-8, with byte fallback wherever no piece ends (e.g. in an unknown character).

    If the model has no byte pieces, each run of such bytes becomes a single unknown piece.
    """

    def __init__(self, model: PieceModel):
        def get_piece_ids(kind: int) -> dict[bytes, int]:
            return {
                model.surfaces[i]: i
                for i, piece_kind in enumerate(model.kinds)
                if piece_kind == kind
            }

        ids = get_piece_ids(NORMAL)
        byte_ids = get_piece_ids(BYTE)
        if any(
            character.encode() not in ids for character in set(b"".join(ids).decode())
        ):
            raise ValueError("every character of a piece must be a piece itself")
        self._automaton = PieceAutomaton(ids, len(model.kinds))
        self._compatible = PieceCompatibility(model, ids)
        self._sizes = np.array([len(surface) for surface in model.surfaces])
        self._unknown = model.kinds.index(UNKNOWN)
        self._sizes[self._unknown] = 1
        self._byte_ids = np.array(
            [byte_ids.get(bytes([byte]), self._unknown) for byte in range(256)]
        )
        self._is_spanned = np.zeros(1 << 16, bool)
        self._is_spanned[
            [left << 8 | right for piece in ids for left, right in pairwise(piece)]
        ] = True

    def encode(self, texts: Spans) -> Spans:
        """Return the piece ids of each text. The texts must be contiguous in their buffer.

        No merge can cross a byte pair that appears in no piece, so texts are split into independent chunks at those
        boundaries, and the chunks are deduplicated before encoding.
        """
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._is_spanned.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.starts] = True
        chunks = Spans.between(texts.data, np.flatnonzero(is_boundary))
        distinct_chunks, inverse = chunks.distinct()
        ids = self._encode_stretches(distinct_chunks)[inverse]
        ids = Spans.between(
            ids.joined(), ids.offsets[np.searchsorted(chunks.starts, texts.offsets)]
        )
        return self._join_unknowns(ids) if self._unknown in self._byte_ids else ids

    def _join_unknowns(self, ids: Spans) -> Spans:
        keep_mask = (ids.data != self._unknown) | (
            np.roll(ids.data, 1) != self._unknown
        )
        keep_mask[ids.starts[ids.lengths > 0]] = True
        return Spans.between(
            ids.data[keep_mask], lengths_to_offsets(keep_mask)[ids.offsets]
        )

    def _encode_stretches(self, chunks: Spans) -> Spans:
        last = self._byte_ids[chunks.data]
        is_used = np.zeros(len(chunks.data), bool)
        is_long = chunks.lengths > LONGEST_IN_LOCKSTEP
        self._fill_in_lockstep(chunks[~is_long], last, is_used)
        for chunk_slice in map(slice, chunks.starts[is_long], chunks.ends[is_long]):
            self._fill_one(
                chunks.data[chunk_slice].tobytes(),
                last[chunk_slice],
                is_used[chunk_slice],
            )
        return Spans.between(
            last[is_used].astype(np.int32), lengths_to_offsets(is_used)[chunks.offsets]
        )

    def _fill_in_lockstep(
        self, chunks: Spans, last: np.ndarray, is_used: np.ndarray
    ) -> None:
        """Fill the table byte by byte, vectorized across chunks, then backtrack to mark the entries used."""
        automaton = self._automaton
        positions = chunks.starts
        ends = chunks.ends
        states = np.zeros(len(positions), np.int64)
        n_read = 0
        while len(positions):
            states = automaton.moves[states, chunks.data[positions]]
            n_read = n_read + 1
            pending = positions
            pieces = automaton.longest[states]
            while (is_match := pieces != NO_MATCH).any():
                pending = pending[is_match]
                pieces = pieces[is_match]
                sizes = self._sizes[pieces]
                is_compatible = self._compatible.of_pairs(
                    np.where(sizes < n_read, last[pending - sizes], self._byte_ids[0]),
                    pieces,
                )
                last[pending[is_compatible]] = pieces[is_compatible]
                pieces = np.where(is_compatible, NO_MATCH, automaton.shorter[pieces])
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states = states[has_next]

        positions, starts = chunks.ends - 1, chunks.starts
        while len(positions):
            is_used[positions] = True
            positions = positions - self._sizes[last[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )

    def _fill_one(self, chunk: bytes, last: np.ndarray, is_used: np.ndarray) -> None:
        """Scalar ``_fill_in_lockstep`` for a long chunk, which would be a straggler in the vectorized loop."""
        automaton = self._automaton
        get_size = self._sizes.item
        state = 0
        is_compatible = lru_cache(1 << 16)(self._compatible.of_pair)
        sentinel_id = self._byte_ids.item(0)
        for pos, byte in enumerate(chunk):
            state = automaton.moves.item(state, byte)
            piece = automaton.longest.item(state)
            while piece != NO_MATCH:
                if is_compatible(
                    (
                        last.item(pos - get_size(piece))
                        if get_size(piece) <= pos
                        else sentinel_id
                    ),
                    piece,
                ):
                    last[pos] = piece
                    break
                piece = automaton.shorter.item(piece)

        pos = len(chunk) - 1
        while pos >= 0:
            is_used[pos] = True
            pos -= get_size(last.item(pos))
