"""Encoding and decoding with a SentencePiece BPE model, matching the output of the SentencePiece library.

Documents are encoded within their partitions, so encoding needs no shuffle. See ``prefix_table`` for the algorithm.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from matinee.llm.corpus import annotate, repartition_small_table
from matinee.llm.piece_models import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel
from matinee.llm.prefix_table import PrefixTable
from matinee.llm.spans import Spans, lengths_to_offsets
from matinee.llm.token_lists import append_token, from_lists, prepend_token, to_lists
from matinee.llm.vocabularies import broadcast_file

REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame, model_path: str, add_begin: bool = False, add_end: bool = False
) -> DataFrame:
    """Replace ``text`` with its piece ``ids``. Null or empty text yields only the requested BOS and EOS ids.

    When pairs have equal scores, the leftmost merges first. Control piece strings are treated as ordinary text, and
    each invalid UTF-8 byte is read as U+FFFD. If the model maps characters or collapses whitespace, the library's
    normalizer is applied first.
    """
    model = broadcast_model(docs.sparkSession, model_path)

    def encode_batch(column: pa.Array) -> list:
        return [to_lists(load_codec(model.value).encode(column, add_begin, add_end))]

    return annotate(repartition_small_table(docs), encode_batch, "ids array<int>")


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` with the ``decoded`` text. A null array yields ""; a null or out-of-vocabulary id raises.

    Control pieces are dropped, and each byte piece that is not part of a valid character decodes to U+FFFD.
    """
    model = broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batch(column: pa.Array) -> list:
        return [load_codec(model.value).decode(from_lists(column))]

    return annotate(encoded_df, decode_batch, "decoded string", ("ids",))


class PieceCodec:
    """Encodes and decodes texts in batches. ``surfaces`` maps each id to its bytes."""

    def __init__(self, model: PieceModel):
        self.model = model
        # The extra entry replaces byte pieces that are not part of a valid UTF-8 character.
        self.surfaces = pa.array([*model.surfaces, REPLACEMENT], pa.large_binary())
        self._kinds = np.array([*model.kinds, BYTE], np.uint8)
        self._first_bytes = np.array(
            [surface[0] if surface else 0 for surface in self.surfaces.to_pylist()],
            np.uint8,
        )

    def encode(
        self, column: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> Spans:
        ids = self._table.encode(
            Spans.of(
                pc.replace_substring(
                    self._normalized(Spans.of(column)), SPACE_MARK, b" "
                )
            )
        )
        ids = prepend_token(ids, self.model.control_id("begin")) if add_begin else ids
        return append_token(ids, self.model.control_id("end")) if add_end else ids

    def decode(self, ids: Spans) -> pa.Array:
        if ((ids.data < 0) | (ids.data >= len(self.model.kinds))).any():
            raise ValueError("an id is not in the vocabulary")
        kinds = self._kinds[ids.data]
        first_bytes = self._first_bytes[ids.data]
        is_invalid = _invalid_utf8_mask(
            Spans.between(first_bytes * (kinds == BYTE), ids.offsets)
        )
        pieces = Spans.of(
            self.surfaces.take(np.where(is_invalid, len(self.model.kinds), ids.data))
        )

        # Strip the first visible piece's leading space. If whitespace is collapsed, skip space-only pieces before it.
        has_space = (kinds == NORMAL) & (first_bytes == ord(" "))
        collapse_spaces = self.model.squeezes_spaces
        is_hidden = (kinds == CONTROL) | (
            collapse_spaces & has_space & (pieces.lengths == 1)
        )
        visible_idx = np.append(np.flatnonzero(~is_hidden), len(kinds))
        first_idx = np.minimum(
            visible_idx[np.searchsorted(visible_idx, ids.starts)], ids.ends
        )
        strip_space = (
            (self.model.adds_space | collapse_spaces)
            & (first_idx < ids.ends)
            & np.append(has_space, False)[first_idx]
        )
        texts = Spans(
            pieces.data,
            pieces.offsets[first_idx] + strip_space,
            pieces.offsets[ids.ends],
        )
        return texts.to_arrow().cast(pa.string())

    def _normalized(self, texts: Spans) -> pa.Array:
        if self.model.maps_characters or self.model.squeezes_spaces:
            return pa.array(
                map(self._normalizer.normalize, texts.to_arrow().to_pylist()),
                pa.large_binary(),
            )
        return prepend_token(
            _replace_invalid_utf8(texts),
            ord(" "),
            (texts.lengths > 0) & self.model.adds_space,
        ).to_arrow()

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.content)

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self.model)


def broadcast_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a model file for ``load_codec``. An unsupported model raises on the driver, before any job runs."""
    content = broadcast_file(spark, path)
    load_codec(content.value)
    return content


@lru_cache(maxsize=2)
def load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(content))


def _invalid_utf8_mask(texts: Spans) -> np.ndarray:
    """Return a mask of the bytes that are not part of a valid UTF-8 character. The texts must be contiguous."""
    delimited = append_token(texts, 0)
    # Each invalid byte becomes a lone surrogate and then a question mark, which preserves byte offsets.
    masked = (
        delimited.data.tobytes()
        .decode(errors="surrogateescape")
        .encode(errors="replace")
    )
    return np.delete(
        np.frombuffer(masked, np.uint8) != delimited.data, delimited.ends - 1
    )


def _replace_invalid_utf8(texts: Spans) -> Spans:
    is_invalid = _invalid_utf8_mask(texts)
    if not is_invalid.any():
        return texts
    widths = np.where(is_invalid, len(REPLACEMENT), 1)
    data = texts.data.repeat(widths)
    data[is_invalid.repeat(widths)] = np.frombuffer(
        REPLACEMENT * is_invalid.sum(), np.uint8
    )
    return Spans.between(data, lengths_to_offsets(widths)[texts.offsets])
