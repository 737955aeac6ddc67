"""Per-text character and repetition counts, shared by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd

from matinee.llm.spans import (
    Spans,
    Words,
    byte_set,
    range_coverage_mask,
    list_sums,
    mix64,
)

SYMBOL = byte_set(b"#*$%&|<>")


def byte_histograms(texts: Spans) -> np.ndarray:
    """Count each byte value per text. Take the dot product with a ``byte_set`` to count the bytes in that set."""
    bounds = zip(texts.starts.tolist(), texts.ends.tolist())
    return np.array(
        [np.bincount(texts.data[start:end], minlength=256) for start, end in bounds]
    )


def count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the lines that contain a word and how many of them exactly duplicate an earlier line."""
    texts = words.texts
    newlines = np.flatnonzero(texts.data == ord("\n"))
    lines = Spans(
        texts.data,
        np.sort(np.append(texts.starts, newlines + 1)),
        np.sort(np.append(texts.ends, newlines)),
    )
    first_words = np.searchsorted(words.spans.starts, lines.starts)
    has_word = first_words < np.searchsorted(words.spans.starts, lines.ends)
    text_idx = words.text_of[first_words[has_word]]
    is_duplicate = _per_text_hash_index(lines[has_word].hashes(), text_idx).duplicated()
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx[is_duplicate], minlength=len(texts)
    )


def count_repeated_words(words: Words, width: int) -> np.ndarray:
    """Count the words covered by ``width``-word n-grams that repeat within a text, including the first occurrence."""
    starts = words.window_starts(width)
    starts = starts[
        _per_text_hash_index(
            words.phrase_hashes(starts, width), words.text_of[starts]
        ).duplicated(keep=False)
    ]
    return list_sums(
        range_coverage_mask(starts, starts + width, len(words)), words.offsets
    )


def distinct_words(words: Words) -> np.ndarray:
    return list_sums(
        ~_per_text_hash_index(words.hashes, words.text_of).duplicated(), words.offsets
    )


def _per_text_hash_index(hashes: np.ndarray, text_idx: np.ndarray) -> pd.Index:
    return pd.Index(hashes + mix64(text_idx))
