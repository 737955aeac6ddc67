"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def sliding_windows(words: list[bytes], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def remove_repeated_spans(texts: list[str | None], window: int) -> list[list[bytes]]:
    seen, results = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start, ngram in enumerate(sliding_windows(words, window)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return results


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = [word.lower() for word in words_of(text)]
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def connected_component_labels(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def near_copy_groups(
    texts: list[str | None], threshold: float, width: int
) -> list[tuple[int, int, int]]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in enumerate(shingle_sets)
            if shingles
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left & right) >= min_similarity * len(left | right)
    ]
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            connected_component_labels(len(texts), edges),
        )
    )


def overlap(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, list[int], list]:
    def tokenize(content: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (content or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        width = min(window, len(tokenize(item_text)))
        item_ngrams = set(sliding_windows(tokenize(item_text), width))
        for start, ngram in enumerate(sliding_windows(words, width) if width else []):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def base_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = sliding_windows(words, 5)
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
