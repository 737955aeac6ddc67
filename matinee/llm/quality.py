"""An interpretable quality classifier whose scores decompose into feature contributions (see ``additive``)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.additive import AdditiveModel
from matinee.llm.corpus import annotate, repartition_small_table
from matinee.llm.samples import stratified_sample
from matinee.llm.spans import (
    DIGIT,
    LETTER,
    NOT_SPACE,
    UPPER,
    Words,
    byte_set,
    list_sums,
)
from matinee.llm.text_counts import (
    SYMBOL,
    byte_histograms,
    distinct_words,
    count_lines,
    count_repeated_words,
)
from matinee.runtime.arrays import from_matrix, to_matrix

LONG_WORD_BYTES = 25
# Each byte class yields one feature: the fraction of non-whitespace bytes that belong to it.
_BYTE_RATIO_CLASSES = {
    "letters": LETTER,
    "capitals": UPPER,
    "digits": DIGIT,
    "symbols": SYMBOL,
    "stops": byte_set(b".,;:"),
    "exclamations": byte_set(b"!?"),
}
FEATURE_NAMES = (
    *_BYTE_RATIO_CLASSES,
    "byte_entropy",
    "words",
    "bytes_per_word",
    "long_words",
    "distinct_words",
    "words_in_repeated_pairs",
    "words_in_repeated_fives",
    "words_per_line",
    "repeated_lines",
)


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``features``, in ``FEATURE_NAMES`` order. Null or empty text yields all zeros."""
    return annotate(
        repartition_small_table(docs),
        lambda column: [from_matrix(_compute_features(column))],
        "features array<float>",
    )


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 100_000,
    n_pairs: int = 5,
) -> AdditiveModel:
    """Fit a model to ``labels_df`` (``doc_id``, ``quality`` 0 or 1), sampling at most ``max_examples`` documents.

    Rows with a null label or id are ignored, and multiple labels for a document are averaged. If there are no labels,
    the model scores every text 0.5.
    """
    mean_labels = (
        labels_df.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    examples = features_df.select("doc_id", "features").join(
        mean_labels.hint("rebalance"), "doc_id"
    )
    examples = examples.selectExpr(
        "'' AS stratum", "xxhash64(doc_id, features) AS draw", "features", "label"
    )
    sample = stratified_sample(examples, max_examples)
    feature_matrix = (
        to_matrix(sample["features"])
        if len(sample)
        else np.zeros((0, len(FEATURE_NAMES)))
    )
    return AdditiveModel.fit(feature_matrix, sample["label"].to_numpy(), n_pairs)


def score_quality(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replace ``features`` with a ``score`` from 0 to 1, the predicted probability of label 1."""
    return annotate(
        features_df,
        lambda column: [model.probabilities(to_matrix(column))],
        "score double",
        ("features",),
    )


def _compute_features(column: pa.Array) -> np.ndarray:
    words = Words.of(column)
    histograms = byte_histograms(words.texts) * NOT_SPACE
    byte_freqs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    n_lines, n_repeated_lines = count_lines(words)
    word_ratio_numerators = [
        histograms.sum(axis=1),
        list_sums(words.spans.lengths > LONG_WORD_BYTES, words.offsets),
        distinct_words(words),
        count_repeated_words(words, 2),
        count_repeated_words(words, 5),
    ]
    features = [
        *[byte_freqs @ class_mask for class_mask in _BYTE_RATIO_CLASSES.values()],
        -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(axis=1),
        words.counts,
        *[count / np.maximum(words.counts, 1) for count in word_ratio_numerators],
        *[count / np.maximum(n_lines, 1) for count in (words.counts, n_repeated_lines)],
    ]
    return np.column_stack(features).astype(np.float32)
