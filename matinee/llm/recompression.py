"""Recompression (Jeż, 2015) of word sequences, and anchor selection for matching duplicate windows.

Each round replaces every run of a repeated symbol with a new symbol, partitions the alphabet into left and right
symbols, and replaces every left-right pair with a new symbol. Symbol ids (``names``) and sides are hashes, so they are
consistent across tasks without a shared dictionary. Identical passages therefore get the same parse, except near their
boundaries. A symbol's hash identifies only the words it covers, so a long symbol that occurs twice is a duplicate that
needs no further verification.

The first rounds track boundary effects exactly: each symbol has a *context*, the range of words that determined it.
The symbol occurs wherever those words do. A symbol is *interior* to a window that contains its entire context.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from matinee.llm.spans import HASH_MULTIPLIER, Words, mix64, run_starts

ANCHOR_ROUNDS = 4
_POSITION_BITS = 36


class Symbols(NamedTuple):
    """A parsed sequence. Symbol ``i`` starts at word ``starts[i]`` and has the context ``[lows[i], highs[i])``."""

    names: np.ndarray
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Anchors(NamedTuple):
    """Anchor symbols, each with the word span covered by the windows that selected it."""

    names: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def find_long_symbols(
    words: Words, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Alternate run and pair compression until each text is one symbol, collecting those of at least ``least`` words.

    Returns their 128-bit hashes (as two rows), start positions and lengths.
    """
    hashes = np.stack([words.hashes, mix64(~words.hashes)])
    starts = np.arange(len(words))
    is_text_start = np.zeros(len(words) + 1, bool)
    is_text_start[words.offsets] = True
    results = [(hashes[:, :0], starts[:0], starts[:0])]
    for step in count():
        merge_mask = ~is_text_start[starts[1:]]
        if not merge_mask.any():
            return tuple(np.concatenate(parts, axis=-1) for parts in zip(*results))
        if step % 2:
            is_left = (mix64(hashes[0] + np.uint64(step)) & 1).astype(bool)
            merge_mask &= is_left[:-1] & ~is_left[1:]
        else:
            merge_mask &= (hashes[:, 1:] == hashes[:, :-1]).all(axis=0)
        if merge_mask.any():
            group_starts = np.flatnonzero(np.append(True, ~merge_mask))
            group_sizes = np.diff(group_starts, append=len(starts))
            new_idx = np.flatnonzero(group_sizes > 1)
            merged = mix64(
                hashes[:, group_starts[new_idx]] * HASH_MULTIPLIER
                + hashes[:, group_starts[new_idx] + 1]
                + mix64(group_sizes[new_idx])
            )
            hashes = hashes.take(group_starts, axis=1)
            starts = starts[group_starts]
            hashes[:, new_idx] = merged
            lengths = np.append(starts, len(words))[new_idx + 1] - starts[new_idx]
            results.append(
                (
                    merged[:, lengths >= least],
                    starts[new_idx[lengths >= least]],
                    lengths[lengths >= least],
                )
            )


def select_anchors(words: Words, window: int) -> Anchors:
    """Select each window's highest-round interior symbol, so that identical windows get the same anchor.

    To reduce collisions between unrelated windows, each context is widened to at least two fifths of a window and
    included in the anchor hash.
    """
    window_starts = words.window_starts(window)
    if not len(window_starts):
        return Anchors(np.zeros(0, np.uint64), window_starts, window_starts)
    symbols_by_round = list(_iter_new_symbols(words.hashes))
    hashes, _, lows, highs = map(np.concatenate, zip(*symbols_by_round))
    highs = np.maximum(highs, lows + 2 * window // 5)
    rounds = np.repeat(
        np.arange(len(symbols_by_round)),
        [len(symbols.names) for symbols in symbols_by_round],
    )
    candidates = np.flatnonzero(
        (highs - lows <= window) & (lows >= 0) & (highs <= len(words))
    )
    # Rank by round, then hash, then position. The position bits also map a rank back to its symbol.
    ranks = (
        rounds[candidates] << 20 | (hashes[candidates] >> 44).astype(np.int64)
    ) << _POSITION_BITS | candidates
    max_ranks = _range_maxima(
        np.maximum(highs[candidates] - window, 0),
        lows[candidates] + 1,
        ranks,
        len(words),
    )[window_starts]

    runs = run_starts(max_ranks)
    selected, inverse = np.unique(
        max_ranks[runs] & (1 << _POSITION_BITS) - 1, return_inverse=True
    )
    min_starts = np.full(len(selected), len(words))
    max_starts = np.zeros(len(selected), np.int64)
    np.minimum.at(min_starts, inverse, window_starts[runs])
    np.maximum.at(
        max_starts, inverse, window_starts[np.append(runs[1:], len(window_starts)) - 1]
    )
    anchor_hashes = mix64(
        hashes[selected]
        + words.phrase_hashes(lows[selected], highs[selected] - lows[selected])
    )
    order = np.argsort(min_starts)
    return Anchors(
        anchor_hashes[order],
        min_starts[order],
        (max_starts - min_starts + window)[order],
    )


def _iter_new_symbols(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the single-word symbols, then the pair symbols created in each round.

    Texts need no separators, because a context that crosses a text boundary is never interior to a window.
    """
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions, positions + 1)
    yield symbols
    for round_idx in range(ANCHOR_ROUNDS):
        symbols, new_idx = _compress_pairs(
            _compress_runs(symbols, word_hashes), round_idx
        )
        yield Symbols(*(column[new_idx] for column in symbols))


def _compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    hashes, starts, lows, highs = symbols
    ends = np.append(starts[1:], np.int32(len(word_hashes)))
    # The nearest word is enough to tell a neighbour apart, unless it matches; then include its entire context.
    new_lows = np.minimum(lows, starts - 1)
    new_highs = np.maximum(highs, ends + 1)
    same_first, same_last = (
        np.flatnonzero(edge[1:] == edge[:-1])
        for edge in (word_hashes[starts], word_hashes[ends - 1])
    )
    for current, neighbour in (
        (same_first, same_first + 1),
        (same_last + 1, same_last),
    ):
        new_lows[current] = np.minimum(new_lows[current], lows[neighbour])
        new_highs[current] = np.maximum(new_highs[current], highs[neighbour])

    first_idx = run_starts(hashes)
    runs = Symbols(
        hashes[first_idx], starts[first_idx], new_lows[first_idx], new_highs[first_idx]
    )
    repeats = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    run_ids = repeats - np.arange(1, len(repeats) + 1)
    np.minimum.at(runs.lows, run_ids, new_lows[repeats])
    np.maximum.at(runs.highs, run_ids, new_highs[repeats])
    merged_runs, n_repeats = np.unique(run_ids, return_counts=True)
    runs.names[merged_runs] = mix64(runs.names[merged_runs] ^ mix64(n_repeats))
    return runs


def _compress_pairs(symbols: Symbols, round_idx: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs and return the compressed sequence with the indices of its new symbols."""
    hashes, starts, lows, highs = symbols
    is_left = (hashes >> round_idx & 1).astype(bool)
    # A left symbol depends on its right neighbour and vice versa, whether or not they merge.
    neighbours = np.clip(np.arange(len(hashes)) + 2 * is_left - 1, 0, len(hashes) - 1)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    neighbours = neighbours[first_idx]
    new_idx = np.flatnonzero(is_pair_start[first_idx])
    lows = np.minimum(lows[first_idx], lows[neighbours])
    highs = np.maximum(highs[first_idx], highs[neighbours])
    compressed = Symbols(hashes[first_idx], starts[first_idx], lows, highs)
    compressed.names[new_idx] = mix64(
        compressed.names[new_idx] * HASH_MULTIPLIER + hashes[neighbours[new_idx]]
    )
    return compressed, new_idx


def _range_maxima(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position.

    Uses a reverse sparse table, covering each range with two blocks whose length is a power of two.
    """
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.zeros((levels.max() + 1, length), np.int64)
    for block_starts in (starts, ends - (1 << levels)):
        np.maximum.at(table.reshape(-1), levels * length + block_starts, values)
    for level in range(len(table) - 1, 0, -1):
        half = 1 << level - 1
        parent_row = table[level]
        child_row = table[level - 1]
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return table[0]
