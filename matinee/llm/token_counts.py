"""Token counts under a word-level BPE ``tokenizer.json``, without ever making the tokens of a text."""

from __future__ import annotations

import json
import re
from functools import cache, lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from matinee.llm import transducers
from matinee.llm.corpus import annotate, repartition_small_table
from matinee.llm.merges import MergeRules
from matinee.llm.spans import Spans, list_sums, to_python_strings
from matinee.llm.transducers import WORD_PATTERN, TokenCounter, find_piece_starts
from matinee.llm.vocabularies import broadcast_file

# The normalization and pre-tokenization steps that the transducers reproduce.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The first matching pattern determines a character's class. Unmatched characters default to ``transducers.SIGN``.
_CLASS_PATTERNS = {
    transducers.SPACE: r"\s",
    transducers.APOSTROPHE: "'",
    transducers.LETTER_STMD: "[stmd]",
    transducers.LETTER_RV: "[rv]",
    transducers.LETTER_L: "l",
    transducers.LETTER_E: "e",
    transducers.LETTER: r"\p{L}",
    transducers.NUMBER: r"\p{N}",
}
_NON_LATIN_1 = re.compile("[^\x00-\xff]")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``text`` with ``n_bytes`` (UTF-8 length) and ``n_tokens``. Both are 0 for null or empty text.

    No special tokens are added, and any found in the text count as one token each. Raises for unsupported tokenizers.
    """
    tokenizer_file = broadcast_file(docs.sparkSession, tokenizer_path)
    _check_supported(json.loads(tokenizer_file.value))

    def compute_counts(column: pa.Array) -> list:
        return [
            Spans.of(column).lengths,
            _compile_tokenizer(tokenizer_file.value).count(column),
        ]

    return annotate(
        repartition_small_table(docs), compute_counts, "n_bytes bigint, n_tokens bigint"
    )


class CompiledTokenizer:
    """A tokenizer file compiled to transducers.

    The ``tokenizers`` library is used only for Unicode normalization, lowercasing and character classes.
    """

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._counter = TokenCounter(
            MergeRules(
                (vocab[left], vocab[right], rank, vocab[left + right])
                for rank, (left, right) in enumerate(merges)
            ),
            np.array(
                [
                    vocab[character + end]
                    for end in ("", suffix)
                    for character in alphabet
                ]
            ),
            {
                token_id: bytes(map(char_to_byte.get, token.removesuffix(suffix)))
                for token, token_id in vocab.items()
            },
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._normalizer = Tokenizer.from_buffer(content).normalizer

    def count(self, column: pa.Array) -> np.ndarray:
        plain_texts, n_special = zip(
            *(self._special.subn(" ", text) for text in to_python_strings(column))
        )
        # The trailing space resets the splitter to its initial state before the next text.
        texts = Spans.of(
            pa.array(
                [self._normalized(text) + " " for text in plain_texts],
                pa.large_string(),
            )
        )
        classes = texts.byte_classes(_character_class, transducers.TRAILING)
        pieces = Spans.between(
            texts.data, np.append(find_piece_starts(classes), len(classes))
        )
        pieces = pieces[classes[pieces.starts] != transducers.SPACE]
        distinct, indices = pieces.distinct()
        counts = self._counter.count(distinct)[indices]
        return (
            list_sums(counts, np.searchsorted(pieces.starts, texts.offsets)) + n_special
        )

    def _normalized(self, text: str) -> str:
        """Normalize text. Latin-1 only needs ``lower()``: it is already NFC, with the same casing in all Unicode versions."""
        return (
            self._normalizer.normalize_str(text)
            if _NON_LATIN_1.search(text)
            else text.lower()
        )


@lru_cache(maxsize=1)
def _compile_tokenizer(content: bytes) -> CompiledTokenizer:
    return CompiledTokenizer(content)


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or model.get("type") != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(token["single_word"] or token["normalized"] for token in added_tokens)
    ):
        raise ValueError(
            "only lower-casing, word-level BPE tokenizers over bytes can be compiled"
        )


def _byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet. Visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


@cache
def _character_class(character: str) -> int:
    matching = (
        kind
        for kind in _CLASS_PATTERNS
        if not _class_remover(kind).pre_tokenize_str(character)
    )
    return next(matching, transducers.SIGN)


@cache
def _class_remover(kind: int) -> Split:
    return Split(Regex(_CLASS_PATTERNS[kind]), "removed")
