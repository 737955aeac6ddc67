"""Common interface for byte-level BPE and SentencePiece tokenizers: text encoding and ID-to-bytes lookup."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from matinee.llm.merges import MergeRules
from matinee.llm.pieces import pretokenize
from matinee.llm.sentence_pieces import load_codec
from matinee.llm.spans import Spans
from matinee.llm.token_lists import prepend_token

# Byte-level vocabularies map these bytes to the same code point, and all others to code points from U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class ByteTokenizer:
    """Tokenizer whose ``encode`` prepends one space to each text and returns its IDs. Empty texts produce no tokens."""

    encode: Callable[[Spans], Spans]
    surfaces: pa.Array


def with_leading_space(texts: Spans) -> Spans:
    return prepend_token(texts, ord(" "), texts.lengths > 0)


@lru_cache(maxsize=2)
def load_tokenizer(content: bytes, is_json: bool) -> ByteTokenizer:
    """From a byte-level BPE in a ``tokenizer.json``, or else from a SentencePiece model of the merge type."""
    return (
        _load_byte_level_tokenizer(json.loads(content))
        if is_json
        else _load_sentencepiece_tokenizer(content)
    )


def _load_sentencepiece_tokenizer(content: bytes) -> ByteTokenizer:
    codec = load_codec(content)

    def encode(texts: Spans) -> Spans:
        return codec.encode(
            (texts if codec.model.adds_space else with_leading_space(texts)).to_arrow()
        )

    return ByteTokenizer(encode, codec.surfaces)


def _load_byte_level_tokenizer(config: dict) -> ByteTokenizer:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_keys = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not config.get("normalizer")
        and not any(map(model.get, unsupported_keys))
    )
    if not (
        is_plain_bpe
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("a .json tokenizer must be a plain byte-level BPE")

    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, 0x100)
    )
    vocab = model["vocab"]
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
    }
    byte_ids = np.array(
        [
            vocab[chr(code_point)]
            for code_point in sorted(byte_decoder, key=byte_decoder.get)
        ],
        np.int32,
    )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = MergeRules(
        (vocab[left], vocab[right], rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    )

    def encode(texts: Spans) -> Spans:
        prefixed = with_leading_space(texts)
        pieces = pretokenize(prefixed)
        distinct, inverse = pieces.distinct()
        merged = merges.apply(
            Spans(byte_ids[distinct.data], distinct.starts, distinct.ends)
        )[inverse]
        piece_offsets = np.searchsorted(pieces.starts, prefixed.offsets)
        return Spans.between(
            merged.joined().astype(np.int32), merged.offsets[piece_offsets]
        )

    return ByteTokenizer(
        encode,
        pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()),
    )
