"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.convnet import PADDING, WIDTHS, ByteConvNet, softmax
from matinee.llm.corpus import annotate, repartition_small_table, unique_column_name
from matinee.llm.samples import stratified_sample
from matinee.llm.spans import (
    LETTER,
    NOT_SPACE,
    TO_LOWER,
    Spans,
    list_sums,
    lengths_to_offsets,
    parent_indices,
)
from matinee.runtime.arrays import flatten

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_STEP = 128
MIN_TRAINING_WINDOW_BYTES = 4

# Windows overlap so that every filter is applied at every position in the text.
_STRIDE = WINDOW_BYTES - max(WIDTHS) + 1
_BYTE_NORMALIZATION_TABLE = np.where(NOT_SPACE, TO_LOWER, ord(" ")).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteConvNet

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Return each text's language probabilities from the mean of its window logits, weighted by letter count."""
        texts = Spans.of(column)
        offsets = lengths_to_offsets(-(-texts.lengths // _STRIDE))
        text_indices = parent_indices(offsets)
        starts = texts.starts[text_indices] + _STRIDE * (
            np.arange(offsets[-1]) - offsets[text_indices]
        )
        windows = _extract_windows(
            _normalize_and_pad(texts.data), starts, texts.ends[text_indices] - starts
        )
        weights = (LETTER.take(windows) & (windows != PADDING)).sum(
            axis=1, keepdims=True
        )
        logit_sums = list_sums(self.network.logits(windows) * weights, offsets)
        return softmax(logit_sums / np.maximum(list_sums(weights, offsets), 1))


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    filters_per_width: int = 16,
    n_steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier, ignoring rows with a null ``lang`` or no letters in ``text``.

    At most ``max_examples`` distinct texts are sampled. The windows for all training steps are taken from random
    positions in those texts, balanced across languages. For more than a dozen languages, increase
    ``filters_per_width`` and ``n_steps``.
    """
    examples = labelled.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").alias("stratum"),
        F.xxhash64("text", F.lit(seed)).alias("draw"),
        "text",
    )

    def with_windows(sampled: DataFrame) -> DataFrame:
        sample_windows = partial(_sample_windows, n_windows=n_steps * WINDOWS_PER_STEP)
        windowed = annotate(
            sampled,
            sample_windows,
            "draw bigint, windows array<binary>",
            ("text", "draw", "weight"),
        )
        return windowed.filter(F.size("windows") > 0)

    sample = stratified_sample(examples, max_examples, with_windows)
    languages, classes = np.unique(sample["stratum"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteConvNet.untrained(max(1, len(languages)), filters_per_width, rng)
    if len(languages) > 1:
        text_indices, windows = flatten(sample["windows"])
        network.train(
            _iter_training_batches(Spans.of(windows), classes[text_indices], rng),
            n_steps,
        )
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with the most likely language ``lang_pred`` and its ``score``, breaking ties alphabetically.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(column: pa.Array, has_letter: pa.Array) -> list:
        probabilities = broadcast_model.value.probabilities(column)
        is_known = has_letter.to_numpy(zero_copy_only=False) & (len(labels) > 1)
        return [
            labels[np.where(is_known, probabilities.argmax(axis=1), -1)],
            probabilities.max(axis=1) * is_known,
        ]

    flag_column = unique_column_name(docs, "has_letter")
    flagged = repartition_small_table(docs).withColumn(flag_column, _has_letter())
    return annotate(
        flagged, predict, "lang_pred string, score double", ("text", flag_column)
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _sample_windows(
    column: pa.Array, draws: pa.Array, weights: pa.Array, n_windows: int
) -> list:
    """Sample windows from each text in proportion to its weight, using its ``draws`` value as the random seed.

    For duplicate texts, only the first occurrence gets windows.
    """
    texts = Spans.of(column)
    windows_by_text = []
    seen_seeds = set()
    for start, end, seed, weight in zip(
        texts.starts, texts.ends, draws.to_pylist(), weights.to_pylist()
    ):
        count = 0 if seed in seen_seeds else math.ceil(weight * n_windows)
        offsets = np.random.default_rng(seed).integers(
            start, max(start, end - WINDOW_BYTES) + 1, count
        )
        windows_by_text.append(
            [
                texts.data[offset : min(offset + WINDOW_BYTES, end)].tobytes()
                for offset in offsets
            ]
        )
        seen_seeds.add(seed)
    return [draws, windows_by_text]


def _normalize_and_pad(data: np.ndarray) -> np.ndarray:
    return np.append(
        _BYTE_NORMALIZATION_TABLE.take(data), np.full(WINDOW_BYTES, PADDING, np.uint8)
    )


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of ``WINDOW_BYTES`` bytes per start offset, padded beyond the corresponding length."""
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PADDING
    return windows


def _iter_training_batches(
    windows: Spans, classes: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, many truncated so the network also learns to classify just a word or two."""
    padded = _normalize_and_pad(windows.data)
    while True:
        rows = rng.integers(len(windows), size=WINDOWS_PER_STEP)
        target_lengths = rng.integers(
            MIN_TRAINING_WINDOW_BYTES, WINDOW_BYTES * 5 // 4, WINDOWS_PER_STEP
        )
        lengths = np.minimum(target_lengths, windows.lengths[rows])
        starts = windows.starts[rows] + rng.integers(
            windows.lengths[rows] - lengths + 1
        )
        yield _extract_windows(padded, starts, lengths), classes[rows]
