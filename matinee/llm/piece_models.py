"""Parser for SentencePiece ``.model`` files."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO

# Piece types, model type and field numbers from SentencePiece's public protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``kinds``, ``scores`` and ``surfaces`` are indexed by piece ID. A surface is the bytes a piece decodes to, with
    ``SPACE_MARK`` replaced by a plain space.
    """

    kinds: list[int]
    scores: list[float]
    surfaces: list[bytes]
    adds_space: bool
    controls: dict[str, int]
    maps_characters: bool
    squeezes_spaces: bool
    content: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model, raising ``ValueError`` if it is unsupported.

        The model must use BPE, mark spaces as word prefixes, use byte pieces only for byte fallback, and have no
        denormalization rules or user-defined or unused pieces.
        """
        model = _fields(content)
        trainer, normalizer, denormalizer = (
            _parse_singular_fields(b"".join(model[spec]))
            for spec in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [_parse_singular_fields(piece) for piece in model[_PIECES]]
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        requirements = {
            "be of the merge type": trainer.get(_MODEL_KIND) == _BPE_MODEL_TYPE,
            "have byte pieces only to fall back on": kinds.count(BYTE)
            == 256 * trainer.get(_BYTE_FALLBACK, 0),
            "map no characters when decoding": not denormalizer.get(_CHARACTER_MAP),
            "mark spaces before words": normalizer.get(_ESCAPE_SPACES, True)
            and not trainer.get(_SPACE_AS_SUFFIX),
            "have no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must {' and '.join(unmet)}")

        def decode_piece(text: bytes, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            if kind == UNKNOWN:
                return trainer.get(
                    _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
                )
            return text.replace(SPACE_MARK, b" ") if kind == NORMAL else b""

        scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        surfaces = [
            decode_piece(piece[_TEXT], kind) for piece, kind in zip(pieces, kinds)
        ]
        roles = {
            trainer.get(_BEGIN_PIECE, b"<s>"): "begin",
            trainer.get(_END_PIECE, b"</s>"): "end",
        }
        control_ids = {
            piece[_TEXT]: piece_id
            for piece_id, piece in enumerate(pieces)
            if kinds[piece_id] == CONTROL
        }
        controls = {
            role: control_ids[text]
            for text, role in roles.items()
            if text in control_ids
        }
        adds_space, squeezes_spaces = (
            bool(normalizer.get(field, True))
            for field in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
        )
        maps_characters = bool(normalizer.get(_CHARACTER_MAP))
        return cls(
            kinds,
            scores,
            surfaces,
            adds_space,
            controls,
            maps_characters,
            squeezes_spaces,
            content,
        )

    def control_id(self, role: str) -> int:
        """Return the ID of the 'begin' (BOS) or 'end' (EOS) control token."""
        if role not in self.controls:
            raise ValueError(f"the model has no {role} piece")
        return self.controls[role]


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into a list of values per field number: integers for varints, bytes otherwise."""
    fields = defaultdict(list)
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        else:
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
    return fields


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
