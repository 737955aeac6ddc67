"""Vectorized pre-tokenization that splits a batch of texts into matches of ``vocabularies.BYTE_LEVEL_PATTERN``."""

from __future__ import annotations

from functools import cache

import numpy as np
from tiktoken import Encoding

from matinee.llm.spans import Spans

LETTER, NUMBER, SPACE, SIGN, TRAILING = range(5)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}


def pretokenize(texts: Spans) -> Spans:
    """Split texts into pre-tokens that cover every input byte. The texts must be stored contiguously."""
    data = texts.data
    classes = texts.byte_classes(_character_class, TRAILING)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    positions = np.flatnonzero((classes != TRAILING) | is_text_boundary[:-1])
    classes = classes[positions]
    is_text_start = is_text_boundary[positions]

    # A pre-token is a run of one character class. The last whitespace character before a run is its own pre-token,
    # unless it is a plain space, which becomes a prefix of that run.
    is_token_start = is_text_start.copy()
    is_last_space = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_start[1:]
    )
    is_token_start[1:] |= (classes[1:] != classes[:-1]) & ~(
        is_last_space & (data[positions[:-1]] == ord(" "))
    )
    is_token_start[:-1] |= is_last_space
    starts = positions[is_token_start]
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[starts] = True

    apostrophes = starts[data[starts] == ord("'")]
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[
                ~is_text_boundary[matches + offset]
                & (data.take(matches + offset, mode="clip") == contraction[offset])
            ]
        (
            is_token_boundary[matches + 1],
            is_token_boundary[matches + len(contraction)],
        ) = (False, True)
    return Spans.between(data, np.flatnonzero(is_token_boundary))


@cache
def _character_class(character: str) -> int:
    """Classify a character using tiktoken's Unicode tables, since the set of letters varies by Unicode version."""
    return next(
        (
            kind
            for kind in _CLASS_PATTERNS
            if _class_matcher(kind).encode_ordinary(character)
        ),
        SIGN,
    )


@cache
def _class_matcher(kind: int) -> Encoding:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    return Encoding(
        "class",
        pat_str=_CLASS_PATTERNS[kind],
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
