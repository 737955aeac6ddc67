"""Document quality filters based on length, repetition and tokenizer fertility under public vocabularies.

A tokenizer trained on clean prose splits similar text into long, diverse tokens. Noise produces short tokens, corrupt
or rare characters trigger byte fallback, and templated text has low token diversity. Fixed thresholds reject text
that is far from any prose in its script, no matter how common it is in the corpus. Within those thresholds, typical
values depend on language, script and length, so tighter bounds are derived from each peer group's quartiles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain
from unicodedata import name as character_name

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from matinee.llm.corpus import (
    DOC_KEY,
    annotate,
    key_columns,
    repartition_small_table,
    exclude_documents,
)
from matinee.llm.spans import (
    LETTER,
    NOT_SPACE,
    UTF8_START_BYTE,
    Spans,
    Words,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    to_python_strings,
    run_starts,
)
from matinee.llm.text_counts import (
    SYMBOL,
    byte_histograms,
    count_lines,
    count_repeated_words,
)
from matinee.llm.vocabularies import BYTE_LEVEL_PATTERN, broadcast_file, parse_ranks
from matinee.runtime.scratch import materialize

REPEAT_WIDTH = 5
PEER_GROUP_COLUMNS = ["lang", "script", "length_class"]
# Entropy depends on document length, but changes little beyond 256 words.
_LENGTH_CLASS = "int(log2(least(n_words + 1, 256)))"
TOKEN_METRICS = ("chars_per_token", "fallback_share", "entropy", "collision_rate")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, word_bytes bigint, script string, "
    f"fertility array<struct<{', '.join(f'{name}: double' for name in TOKEN_METRICS)}>>"
)
# Scripts in everyday use that common vocabularies encode byte by byte, identified by their Unicode name prefix.
UNKNOWN_SCRIPTS = tuple(
    "ADLAM ARMENIAN BENGALI CANADIAN CHEROKEE ETHIOPIC GEORGIAN GUJARATI GURMUKHI KANNADA KHMER LAO MALAYALAM MEETEI "
    "MONGOLIAN MYANMAR NKO OL ORIYA SINHALA SYRIAC TELUGU THAANA TIBETAN TIFINAGH VAI YI".split()
)


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and peer group outlier settings for quality filtering.

    The ``min_*`` and ``max_*`` thresholds are fixed. The token-based ones do not apply to ``unknown_scripts``.

    Peer bounds extend from the median by ``reach`` times the distance to the nearer quartile, or about four standard
    deviations. Low-quality text skews only one tail, so it cannot inflate that distance. The ``least_*`` settings are
    minimum tolerances. Short documents vary more and small groups give noisy estimates, so the tolerance is scaled by
    ``sqrt(1 + short_words / n_words + few_peers / n_peers)``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_bytes_per_token: float = 1.4
    max_fallback_share: float = 0.5
    max_collision_rate: float = 0.1
    unknown_scripts: tuple[str, ...] = UNKNOWN_SCRIPTS
    reach: float = 6.0
    least_length_change: float = 0.2
    least_fallback_rise: float = 0.1
    least_entropy_drop: float = 0.07
    least_collision_rise: float = 0.025
    short_words: int = 30
    few_peers: int = 8


def apply_quality_rules(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes ``rules``.

    ``vocabulary_paths`` lists SentencePiece ``.model`` or ``.tiktoken`` files. Words are split on ASCII whitespace.

    Returns the ``DOC_KEY`` columns, ``doc_id`` and:

    - ``n_words``, ``word_chars``, ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words in repeated 5-grams);
    - ``base_failed``: true for too few words or too many repeated words, which includes all null or empty texts;
    - ``word_bytes`` and ``script`` (the script with the most letters);
    - ``fertility``, with one entry per vocabulary: characters per token, the fraction of tokens that are partial
      characters, normalized token entropy, and the probability that two tokens are equal (the basis of collision
      entropy), which rises when a single separator dominates;
    - ``kept``: true if the document passes the base rules, the fixed thresholds for at least one vocabulary, and the
      peer bounds on all four metrics for every vocabulary.

    Peer bounds are computed only from documents in the same language that pass the base rules and fixed thresholds.
    They are therefore skipped for documents whose ``lang`` is null, empty or missing.
    """
    if not vocabulary_paths:
        raise ValueError("name at least one vocabulary")
    vocabularies = [
        (broadcast_file(docs.sparkSession, path), str(path).endswith(".model"))
        for path in vocabulary_paths
    ]
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts_df = docs.select(
        *key_columns(), "doc_id", F.coalesce(lang, F.lit("")).alias("lang"), "text"
    )

    def compute_batch_metrics(column: pa.Array) -> list:
        return _compute_text_metrics(
            column,
            [
                _load_tokenizer(content.value, is_pieces)
                for content, is_pieces in vocabularies
            ],
        )

    base_failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics_df = annotate(
        repartition_small_table(texts_df), compute_batch_metrics, _METRICS_SCHEMA
    )
    metrics_df = metrics_df.withColumns(
        {"base_failed": F.expr(base_failed_sql), "length_class": F.expr(_LENGTH_CLASS)}
    )
    metrics_df = materialize(
        metrics_df.withColumn("is_sound", ~F.col("base_failed") & _within_limits(rules))
    )
    joined_df = metrics_df.join(
        materialize(_compute_peer_quartiles(metrics_df, len(vocabularies))),
        PEER_GROUP_COLUMNS,
        "left",
    )
    within_bounds = F.array_min(
        F.zip_with(
            "fertility",
            "quartiles",
            lambda metrics, quartiles: _within_peer_bounds(metrics, quartiles, rules),
        )
    )
    passes_rules = (F.col("is_sound") & ((F.col("lang") == "") | within_bounds)).alias(
        "kept"
    )
    return joined_df.select(
        *DOC_KEY,
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_rules,
        "word_bytes",
        "script",
        "fertility",
    )


def drop_low_quality(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, preserving all input columns."""
    return exclude_documents(
        docs, apply_quality_rules(docs, vocabulary_paths, rules).filter("NOT kept")
    )


def _within_limits(rules: QualityRules) -> Column:
    def meets_thresholds(metrics: Column) -> Column:
        return (
            (
                metrics["chars_per_token"] * F.col("word_bytes")
                >= rules.min_bytes_per_token * F.col("word_chars")
            )
            & (metrics["fallback_share"] <= rules.max_fallback_share)
            & (metrics["collision_rate"] <= rules.max_collision_rate)
        )

    return F.col("script").isin(list(rules.unknown_scripts)) | F.exists(
        "fertility", meets_thresholds
    )


def _compute_peer_quartiles(metrics_df: DataFrame, n_vocabularies: int) -> DataFrame:
    """Compute ``quartiles`` per ``PEER_GROUP_COLUMNS`` group. Rounding bounds the size of the percentile histograms."""

    def metric_quartiles(index: int, metric: str) -> Column:
        return F.expr(
            f"percentile(round(fertility[{index}].{metric}, 3), array(0.25, 0.5, 0.75)) AS {metric}"
        )

    quartiles = F.array(
        [
            F.struct([metric_quartiles(index, metric) for metric in TOKEN_METRICS])
            for index in range(n_vocabularies)
        ]
    )
    # Deduplicate so that repeated documents cannot skew the bounds.
    valid_df = (
        metrics_df.filter("is_sound AND lang != ''")
        .select(*PEER_GROUP_COLUMNS, "word_chars", "fertility")
        .distinct()
    )
    return valid_df.groupBy(*PEER_GROUP_COLUMNS).agg(
        quartiles.alias("quartiles"), F.count("*").alias("n_peers")
    )


def _within_peer_bounds(
    metrics: Column, quartiles: Column, rules: QualityRules
) -> Column:
    tolerance_scale = F.sqrt(
        1
        + rules.short_words / F.greatest("n_words", F.lit(1))
        + rules.few_peers / F.col("n_peers")
    )

    def within_bound(
        metric: str, direction: int, min_tolerance: Column | float
    ) -> Column:
        q1, median, q3 = (quartiles[metric][index] for index in range(3))
        tolerance = rules.reach * F.least(median - q1, q3 - median)
        return direction * (metrics[metric] - median) <= tolerance_scale * F.greatest(
            tolerance, F.lit(min_tolerance)
        )

    min_length_tolerance = rules.least_length_change * quartiles["chars_per_token"][1]
    return (
        within_bound("chars_per_token", -1, min_length_tolerance)
        & within_bound("chars_per_token", 1, 2 * min_length_tolerance)
        & within_bound("fallback_share", 1, rules.least_fallback_rise)
        & within_bound("entropy", -1, rules.least_entropy_drop)
        & within_bound("collision_rate", 1, rules.least_collision_rise)
    )


@dataclass(frozen=True)
class _Tokenizer:
    """``encode`` returns the token IDs of each word with a leading space. ``is_fallback`` is indexed by token ID."""

    encode: Callable[[Spans], Spans]
    is_fallback: np.ndarray


@lru_cache(maxsize=4)
def _load_tokenizer(content: bytes, is_pieces: bool) -> _Tokenizer:
    return (
        _load_sentencepiece_tokenizer(content)
        if is_pieces
        else _load_tiktoken_tokenizer(content)
    )


def _load_sentencepiece_tokenizer(content: bytes) -> _Tokenizer:
    model = SentencePieceProcessor(model_proto=content)

    def encode(words: Spans) -> Spans:
        token_ids = model.encode(
            words.to_arrow().to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        lengths = np.fromiter(map(len, token_ids), np.int64)
        return Spans.between(
            np.fromiter(chain.from_iterable(token_ids), np.int32),
            lengths_to_offsets(lengths),
        )

    return _Tokenizer(
        encode,
        np.array(
            [
                model.is_byte(token_id) or model.is_unknown(token_id)
                for token_id in range(model.vocab_size())
            ]
        ),
    )


def _load_tiktoken_tokenizer(content: bytes) -> _Tokenizer:
    ranks = parse_ranks(content)
    # Pre-split words don't need the whitespace lookahead. Removing it avoids a tiktoken stack overflow on long runs.
    pattern = BYTE_LEVEL_PATTERN.replace(r"\s+(?!\S)|", "")
    encoding = Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = np.zeros(encoding.n_vocab, np.int64)
    is_fallback = np.zeros(encoding.n_vocab, bool)
    for token, rank in ranks.items():
        token_lengths[rank], is_fallback[rank] = len(
            token
        ), "\N{REPLACEMENT CHARACTER}" in token.decode(errors="replace")

    def encode(words: Spans) -> Spans:
        token_ids = encoding.encode_to_numpy(
            np.insert(words.data, words.starts, ord(" "))
            .tobytes()
            .decode(errors="replace")
        )
        word_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[token_ids]),
            words.starts + np.arange(len(words)),
        )
        return Spans.between(
            token_ids.astype(np.int32), np.append(word_offsets, len(token_ids))
        )

    return _Tokenizer(encode, is_fallback)


def _compute_text_metrics(column: pa.Array, tokenizers: list[_Tokenizer]) -> list:
    words = Words.of(column)
    histograms = byte_histograms(words.texts)
    word_chars = histograms @ (NOT_SPACE & UTF8_START_BYTE)
    counts = [
        words.counts,
        word_chars,
        histograms @ SYMBOL,
        count_lines(words)[1],
        count_repeated_words(words, REPEAT_WIDTH),
    ]
    unique_words, inverse_indices = words.spans.distinct()
    metrics = []
    for tokenizer in tokenizers:
        word_tokens = tokenizer.encode(unique_words)[inverse_indices]
        token_ids = Spans.between(
            word_tokens.joined(), word_tokens.offsets[words.offsets]
        )
        n_tokens = np.maximum(token_ids.lengths, 1)
        n_fallback = list_sums(
            tokenizer.is_fallback.take(token_ids.data), token_ids.offsets
        )
        metrics.append(
            [
                word_chars / n_tokens,
                n_fallback / n_tokens,
                *_compute_token_diversity(token_ids),
            ]
        )
    metric_structs = pa.StructArray.from_arrays(
        [values.ravel() for values in np.array(metrics).transpose(1, 2, 0)],
        TOKEN_METRICS,
    )
    fertility = pa.ListArray.from_arrays(
        np.arange(len(column) + 1, dtype=np.int32) * len(tokenizers), metric_structs
    )
    return [
        *counts,
        histograms @ NOT_SPACE,
        _detect_dominant_scripts(words.texts, histograms),
        fertility,
    ]


def _compute_token_diversity(
    token_ids: Spans, length_cap: int = 512
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized token entropy and collision rate of each text.

    Entropy is divided by the maximum possible for the text's token count, with that count capped at ``length_cap``.
    """
    text_token_keys = np.sort(parent_indices(token_ids.offsets) << 32 | token_ids.data)
    group_starts = run_starts(text_token_keys)
    text_indices = text_token_keys[group_starts] >> 32
    counts = np.diff(group_starts, append=len(text_token_keys))
    probs = counts / token_ids.lengths[text_indices]
    entropy = np.bincount(
        text_indices, -probs * np.log2(probs), len(token_ids)
    ) / np.log2(np.clip(token_ids.lengths, 2, length_cap))
    return entropy, np.bincount(
        text_indices, probs * (counts - 1), len(token_ids)
    ) / np.maximum(token_ids.lengths - 1, 1)


def _detect_dominant_scripts(texts: Spans, histograms: np.ndarray) -> list[str]:
    """Return the script with the most letters in each text. Ties prefer Latin, then alphabetical order."""
    script_counts = [
        Counter(LATIN=n_letters)
        for n_letters in (histograms[:, :128] @ LETTER[:128]).tolist()
    ]
    multibyte_chars = texts.wide_characters()
    unique_chars, inverse_indices = multibyte_chars.distinct()
    scripts = [
        _get_unicode_script(text[0])
        for text in to_python_strings(unique_chars.to_arrow())
    ]
    script_names, script_indices = np.unique(
        np.array(scripts, str), return_inverse=True
    )
    text_indices = np.searchsorted(texts.ends, multibyte_chars.starts, side="right")
    for packed_key, n_letters in zip(
        *np.unique(
            text_indices << 32 | script_indices[inverse_indices], return_counts=True
        )
    ):
        if script := str(script_names[packed_key & 0xFFFFFFFF]):
            script_counts[packed_key >> 32][script] += n_letters
    return [max(counts, key=counts.get) for counts in script_counts]


@cache
def _get_unicode_script(character: str) -> str:
    """Return a letter's script from the first word of its Unicode name (e.g. CYRILLIC), or "" for non-letters."""
    return (
        character_name(character, "").partition(" ")[0] if character.isalpha() else ""
    )
