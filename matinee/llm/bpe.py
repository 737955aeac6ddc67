"""Divide-and-conquer byte-level BPE: encodings form a monoid, so a text is encoded by joining its encoded halves.

The join relies on one invariant: a token sequence is the encoding of its bytes if and only if every adjacent pair is
unchanged when re-encoded in isolation, because the first merge to cross a boundary would also cross it in that pair
alone. If re-encoding a window around the split point leaves its outermost tokens unchanged, every adjacent pair in
the result therefore comes from a correct encoding, and the tokens outside the window are final.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matinee.llm.corpus import annotate, repartition_small_table
from matinee.llm.merges import MergeRules
from matinee.llm.pieces import pretokenize
from matinee.llm.spans import Spans, lengths_to_offsets
from matinee.llm.vocabularies import broadcast_file, parse_ranks

LEAF_BYTES = 8
LEAF_PIECES = 1 << 19
LEAF_TOKENS = 1 << 18


def encode(docs: DataFrame, ranks_path: str, verify: bool = False) -> DataFrame:
    """Replace ``text`` with token ``ids`` using a ``.tiktoken`` rank file. Null and empty texts produce no tokens.

    Special-token strings are treated as ordinary text. If ``verify`` is set, raise an error when the IDs do not
    decode to the original text.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path)

    def encode_batch(column: pa.Array) -> list:
        codec = _load_codec(ranks.value)
        texts = Spans.of(column)
        ids = codec.encode(texts)
        if verify and not codec.decode(ids).equals(texts.to_arrow()):
            raise ValueError("the ids of a text do not decode to that text")
        return [pa.ListArray.from_arrays(ids.offsets.astype(np.int32), ids.data)]

    return annotate(repartition_small_table(docs), encode_batch, "ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``ids`` with ``decoded`` bytes (empty for a null array). Null or out-of-vocabulary IDs raise an error."""
    ranks = broadcast_file(encoded.sparkSession, ranks_path)

    def decode_batch(column: pa.Array) -> list:
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return [
            _load_codec(ranks.value).decode(
                Spans.between(column.flatten().fill_null(-1).to_numpy(), offsets)
            )
        ]

    return annotate(encoded, decode_batch, "decoded binary", ("ids",))


class Codec:
    """BPE encoder and decoder for the texts in one task. Each recursion level is vectorized across all texts."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._sizes = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = MergeRules(
            (ranks[token[:split]], ranks[token[split:]], rank, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )

    def encode(self, texts: Spans) -> Spans:
        """Return the token IDs for each text. The texts must be contiguous in their buffer."""
        pieces = pretokenize(texts)
        ids = self._encode_pieces(pieces)
        return Spans.between(
            ids.data, ids.offsets[np.searchsorted(pieces.starts, texts.offsets)]
        )

    def decode(self, ids: Spans) -> pa.Array:
        """Decode each ID sequence to bytes. For large batches, decode the halves recursively and concatenate them."""
        if ids.offsets[-1] > LEAF_TOKENS and ids.lengths.max() > 1:
            left, right = map(self.decode, _bisect_spans(ids))
            return pc.binary_join_element_wise(
                left, right, pa.scalar(b"", pa.large_binary())
            )
        flat_ids = ids.joined()
        if ((flat_ids < 0) | (flat_ids >= len(self._sizes))).any() or not self._sizes[
            flat_ids
        ].all():
            raise ValueError("an id is not in the vocabulary")
        tokens = Spans.of(self._tokens.take(flat_ids))
        return Spans.between(tokens.data, tokens.offsets[ids.offsets]).to_arrow()

    def _encode_pieces(self, pieces: Spans) -> Spans:
        """Encode pre-tokenized pieces. Tokens never span pieces, so results are concatenated without re-encoding."""
        if len(pieces) > LEAF_PIECES:
            middle = len(pieces) // 2
            return _combine_span_buffers(
                (
                    self._encode_pieces(pieces[:middle]),
                    self._encode_pieces(pieces[middle:]),
                )
            )
        distinct, inverse = pieces.distinct()
        # A piece that is in the vocabulary maps directly to its ID, even if the merges would not produce it.
        vocab_ids = (
            pc.index_in(distinct.to_arrow(), self._tokens).fill_null(-1).to_numpy()
        )
        is_token = vocab_ids >= 0
        tokens = Spans.between(vocab_ids[is_token], np.arange(is_token.sum() + 1))
        ids = _select_spans(is_token, tokens, self._encode_tree(distinct[~is_token]))[
            inverse
        ]
        return Spans.between(ids.joined().astype(np.int32), ids.offsets)

    def _encode_tree(self, spans: Spans) -> Spans:
        is_leaf = spans.lengths <= LEAF_BYTES
        if is_leaf.all():
            return self._encode_directly(spans)
        left, right = _bisect_spans(spans[~is_leaf])
        halves = Spans(
            spans.data,
            np.append(left.starts, right.starts),
            np.append(left.ends, right.ends),
        )
        encoded = self._encode_tree(halves)
        joined = self._join(
            encoded[: len(left)], encoded[len(left) :], spans.data, left.ends
        )
        return _select_spans(is_leaf, self._encode_directly(spans[is_leaf]), joined)

    def _join(
        self,
        left: Spans,
        right: Spans,
        data: np.ndarray,
        splits: np.ndarray,
        radius: int = 1,
    ) -> Spans:
        """Join halves by re-encoding ``radius`` tokens on each side of the split, doubling the radius until stable."""
        starts = np.maximum(left.ends - radius, left.starts)
        ends = np.minimum(right.starts + radius, right.ends)
        tail = Spans(left.data, starts, left.ends)
        head = Spans(right.data, right.starts, ends)
        window = self._encode_directly(
            Spans(data, splits - self._n_bytes(tail), splits + self._n_bytes(head))
        )
        is_stable = (
            (starts == left.starts) | (window.data[window.starts] == left.data[starts])
        ) & (
            (ends == right.ends)
            | (window.data[window.ends - 1] == right.data[ends - 1])
        )
        parts = (
            Spans(left.data, left.starts, starts),
            window,
            Spans(right.data, ends, right.ends),
        )
        joined = _concat_elementwise(*(part[is_stable] for part in parts))
        if is_stable.all():
            return joined
        retried = self._join(
            left[~is_stable], right[~is_stable], data, splits[~is_stable], 2 * radius
        )
        return _select_spans(is_stable, joined, retried)

    def _encode_directly(self, spans: Spans) -> Spans:
        distinct, inverse = spans.distinct()
        return self._merges.apply(
            Spans(self._byte_ids[distinct.data], distinct.starts, distinct.ends)
        )[inverse]

    def _n_bytes(self, ids: Spans) -> np.ndarray:
        return np.diff(lengths_to_offsets(self._sizes[ids.joined()])[ids.offsets])


@lru_cache(maxsize=2)
def _load_codec(content: bytes) -> Codec:
    return Codec(parse_ranks(content))


def _bisect_spans(spans: Spans) -> tuple[Spans, Spans]:
    """Split each span at a power-of-two offset, where tokens in a long run of one character tend to end."""
    splits = (
        spans.starts
        + (1 << np.frexp(np.maximum(spans.lengths - 1, 0))[1].astype(np.int64)) // 2
    )
    return Spans(spans.data, spans.starts, splits), Spans(
        spans.data, splits, spans.ends
    )


def _combine_span_buffers(parts: tuple[Spans, ...]) -> Spans:
    """Combine the spans from all parts into one ``Spans`` backed by a single buffer."""
    offsets = lengths_to_offsets(np.array([len(part.data) for part in parts]))
    starts = np.concatenate(
        [part.starts + offset for part, offset in zip(parts, offsets)]
    )
    lengths = np.concatenate([part.lengths for part in parts])
    return Spans(
        np.concatenate([part.data for part in parts]), starts, starts + lengths
    )


def _concat_elementwise(*parts: Spans) -> Spans:
    """Concatenate the spans at each index across all parts."""
    interleaved = _combine_span_buffers(parts)[
        np.arange(len(parts) * len(parts[0])).reshape(len(parts), -1).T.ravel()
    ]
    return Spans.between(interleaved.joined(), interleaved.offsets[:: len(parts)])


def _select_spans(condition: np.ndarray, if_true: Spans, if_false: Spans) -> Spans:
    n_true = np.cumsum(condition)
    return _combine_span_buffers((if_true, if_false))[
        np.where(condition, n_true - 1, len(if_true) + np.arange(len(n_true)) - n_true)
    ]
