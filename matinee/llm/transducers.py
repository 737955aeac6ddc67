"""A word-level BPE tokenizer implemented as two deterministic transducers, vectorized across chunks.

The *splitter* reads character classes and marks piece boundaries (pre-tokenization). The *counter* reads the bytes of
a piece, and each of its transitions is annotated with the number of tokens it finalizes. Neither processes the text
sequentially: each chunk is run independently from its possible entry states, and a prefix scan composes the resulting
state maps.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from matinee.llm.merges import MergeRules
from matinee.llm.spans import HASH_MULTIPLIER, Spans, lengths_to_offsets, parent_indices
from matinee.runtime.arrays import concatenated_ranges

# The regex that the splitter implements. Unmatched text (whitespace) is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte classes. The first byte of a character carries its class; continuation bytes are TRAILING.
(
    SPACE,
    NUMBER,
    SIGN,
    APOSTROPHE,
    TRAILING,
    LETTER,
    LETTER_STMD,
    LETTER_RV,
    LETTER_L,
    LETTER_E,
) = range(10)
# Splitter output flags for each byte.
CONTINUES, BEGINS, BEGAN_BEFORE = 0, 1, 2

_BETWEEN, _IN_LETTERS, _IN_SIGNS, _AFTER_APOSTROPHE, _WANTS_E, _WANTS_L = range(6)
_N_STATES, _N_CLASSES = 6, 10
SPLITTER_CHUNK = 128
COUNTER_CHUNK = 16
MAX_SPECULATION = 256
TRANSITION_BITS = 22
MAX_STATES = 600_000


def _split_step(state: int, byte_class: int) -> tuple[int, int]:
    """Return the next state and output. Ruling out a contraction after 'r, 'v or 'l takes one more character."""
    if byte_class == TRAILING:
        return state, CONTINUES
    if (state, byte_class) in (
        (_AFTER_APOSTROPHE, LETTER_STMD),
        (_WANTS_E, LETTER_E),
        (_WANTS_L, LETTER_L),
    ):
        return _BETWEEN, CONTINUES
    if state == _AFTER_APOSTROPHE and byte_class in (LETTER_RV, LETTER_L):
        return (_WANTS_E if byte_class == LETTER_RV else _WANTS_L), CONTINUES
    if state in (_WANTS_E, _WANTS_L):
        next_state, output = _split_step(_IN_LETTERS, byte_class)
        return next_state, output | BEGAN_BEFORE
    if byte_class >= LETTER:
        return _IN_LETTERS, (CONTINUES if state == _IN_LETTERS else BEGINS)
    if byte_class in (SIGN, APOSTROPHE) and state in (_IN_SIGNS, _AFTER_APOSTROPHE):
        return _IN_SIGNS, CONTINUES
    return {SIGN: _IN_SIGNS, APOSTROPHE: _AFTER_APOSTROPHE}.get(
        byte_class, _BETWEEN
    ), BEGINS


_NEXT, _OUTPUT = np.array(
    [
        _split_step(state, byte_class)
        for byte_class in range(_N_CLASSES)
        for state in range(_N_STATES)
    ],
    np.uint8,
).T.copy()


def find_piece_starts(classes: np.ndarray) -> np.ndarray:
    """Return the start offset of each piece and whitespace character, given the class of every byte."""
    padded = np.append(
        classes, np.full(-len(classes) % SPLITTER_CHUNK, TRAILING, np.uint8)
    )
    columns = np.ascontiguousarray(padded.reshape(-1, SPLITTER_CHUNK).T) * _N_STATES
    state_maps = np.repeat(
        np.arange(_N_STATES, dtype=np.uint8)[:, None], columns.shape[1], axis=1
    )
    for column in columns:
        state_maps = _NEXT.take(state_maps + column)
    for stride in (1 << power for power in range(columns.shape[1].bit_length())):
        state_maps[:, stride:] = np.take_along_axis(
            state_maps[:, stride:], state_maps[:, :-stride], axis=0
        )

    states = np.append(np.uint8(_BETWEEN), state_maps[_BETWEEN])[:-1]
    outputs = np.empty_like(columns)
    for column, output in zip(columns, outputs):
        states, output[:] = _NEXT.take(states + column), _OUTPUT.take(states + column)
    outputs = outputs.T.ravel()
    return np.flatnonzero(outputs & BEGINS | np.roll(outputs, -1) & BEGAN_BEFORE)


class TokenCounter:
    """Transducer that counts the BPE tokens in a piece.

    A state is the byte string whose tokens are not yet final; state 0 is the empty string. Symbols are byte values,
    offset by 256 for the last byte of a piece. The state space is too large to enumerate, so transitions are compiled
    lazily and cached in a fixed-size table.
    """

    def __init__(
        self, merges: MergeRules, symbol_ids: np.ndarray, tokens: dict[int, bytes]
    ):
        self._merges = merges
        self._symbol_ids = symbol_ids
        self._sizes = np.array(
            [len(tokens.get(token_id, b"")) for token_id in range(max(tokens) + 1)]
        )
        prefixes = {
            token[:end] for token in tokens.values() for end in range(1, len(token) + 1)
        }
        self._token_prefixes = pd.Index(
            np.unique(Spans.of(pa.array(list(prefixes))).hashes())
        )
        self._forget()

    def count(self, pieces: Spans) -> np.ndarray:
        """Return the token count of each piece. Pieces must be non-empty and contiguous."""
        if len(self._pending) > MAX_STATES:
            self._forget()
        symbols = pieces.data.astype(np.int64)
        symbols[pieces.ends - 1] += 256
        n_chunks = -(-pieces.lengths // COUNTER_CHUNK)
        offsets = lengths_to_offsets(n_chunks)
        piece_ids = parent_indices(offsets)
        starts = pieces.starts[piece_ids] + COUNTER_CHUNK * (
            np.arange(offsets[-1]) - offsets[piece_ids]
        )
        chunks = Spans(
            symbols, starts, np.minimum(starts + COUNTER_CHUNK, pieces.ends[piece_ids])
        )
        entries, exits, token_counts = self._state_maps(chunks, offsets[1:][piece_ids])

        # Compose the maps by pointer jumping, doubling the stride each pass. -1 marks the end of a piece.
        successors = np.append(entries.get_indexer(exits), -1)
        token_counts = np.append(token_counts, 0)
        while (successors >= 0).any():
            token_counts = token_counts + token_counts[successors]
            successors = successors[successors]
        return token_counts[offsets[:-1]]

    def _state_maps(
        self, chunks: Spans, piece_ends: np.ndarray
    ) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """Return the entries (bit-packed chunk and state), their successor entries and their token counts.

        Each chunk is run from state 0, then from every possible exit state of its predecessor. States usually
        converge within a few bytes, so two passes suffice. They never converge in a long run of one character, so
        later passes speculatively run each new state on a growing number of subsequent chunks.
        """
        frontier = np.arange(len(chunks)) << 32
        results, visited = [], set()
        for i in count():
            chunk_ids = frontier >> 32
            states, token_counts = self._run(chunks[chunk_ids], frontier & 0xFFFFFFFF)
            exits = np.where(
                chunk_ids + 1 < piece_ends[chunk_ids], chunk_ids + 1 << 32 | states, -1
            )
            results.append((frontier, exits, token_counts))
            missing = np.fromiter(
                set(exits[(exits >= 0) & (states > 0)].tolist()) - visited, np.int64
            )
            if not len(missing):
                entries, exits, token_counts = map(np.concatenate, zip(*results))
                return pd.Index(entries), exits, token_counts
            depth = np.minimum(
                min(2 ** max(0, i - 2), MAX_SPECULATION),
                piece_ends[missing >> 32] - (missing >> 32),
            )
            candidates = concatenated_ranges(missing >> 32, depth) << 32 | np.repeat(
                missing & 0xFFFFFFFF, depth
            )
            frontier = np.fromiter(set(candidates.tolist()) - visited, np.int64)
            visited.update(frontier.tolist())

    def _run(self, chunks: Spans, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        token_counts = np.zeros(len(chunks), np.int64)
        active = np.arange(len(chunks))
        for position in range(chunks.lengths.max(initial=0)):
            active = active[chunks.lengths[active] > position]
            states[active], n_tokens = self._step(
                states[active] << 9 | chunks.data[chunks.starts[active] + position]
            )
            token_counts[active] += n_tokens
        return states, token_counts

    def _step(self, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the target state and token count of each transition (bit-packed state and symbol)."""
        slots = (
            transitions.astype(np.uint64) * HASH_MULTIPLIER >> 64 - TRANSITION_BITS
        ).astype(np.int64)
        cached = self._table.take(slots)
        misses = np.flatnonzero(cached["transition"] != transitions)
        if len(misses):
            uncached, inverse = np.unique(transitions[misses], return_inverse=True)
            compiled = np.rec.fromarrays(
                [uncached, *self._compile(uncached >> 9, uncached & 511)],
                self._table.dtype,
            )
            self._table[slots[misses]] = cached[misses] = compiled[inverse]
        return cached["target"], cached["tokens"]

    def _compile(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compile transitions from the merge rules.

        The token containing the newest byte can start wherever the remaining suffix is a prefix of some token, and
        the bytes before it are encoded independently. Tokens shared by all such candidate encodings are final.
        At the end of a piece, the only candidate is the whole string.
        """
        texts = [
            self._pending[state] + bytes([byte])
            for state, byte in zip(states.tolist(), (symbols & 255).tolist())
        ]
        strings = Spans.of(pa.array(texts))
        is_last = symbols >= 256
        string_ids = parent_indices(strings.offsets)
        suffixes = Spans(
            strings.data, np.arange(len(strings.data)), strings.ends[string_ids]
        )
        token_starts = np.flatnonzero(
            (self._token_prefixes.get_indexer(suffixes.hashes()) >= 0)
            & ~is_last[string_ids]
        )
        candidate_string_ids = np.append(
            string_ids[token_starts], np.flatnonzero(is_last)
        )

        ids = self._symbol_ids[strings.data]
        ids[strings.ends - 1] = self._symbol_ids[symbols]
        candidates = Spans(
            ids,
            strings.starts[candidate_string_ids],
            np.append(token_starts, strings.ends[is_last]),
        )
        tokens = self._merges.apply(candidates)
        shifts = (candidates.starts - candidates.offsets[:-1])[
            parent_indices(tokens.offsets)
        ]
        last_bytes = np.cumsum(self._sizes[tokens.data]) - 1 + shifts
        boundary_counts = np.bincount(last_bytes, minlength=len(strings.data))
        final_boundaries = np.flatnonzero(
            boundary_counts == np.bincount(candidate_string_ids)[string_ids]
        )

        pending_starts = strings.starts.copy()
        np.maximum.at(
            pending_starts, string_ids[final_boundaries], final_boundaries + 1
        )
        targets = [
            self._state(text[skip:])
            for text, skip in zip(texts, (pending_starts - strings.starts).tolist())
        ]
        return np.array(targets), np.bincount(
            string_ids[final_boundaries], minlength=len(strings)
        )

    def _state(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        return state

    def _forget(self) -> None:
        self._pending, self._states = [b""], {b"": 0}
        self._table = np.zeros(
            1 << TRANSITION_BITS,
            [("transition", "i8"), ("target", "i4"), ("tokens", "i4")],
        )
        self._table["transition"] = -1
