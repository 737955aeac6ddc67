"""Tiny synthetic ONNX models, serialized directly as protocol buffers."""

from __future__ import annotations

import sys
import zlib
from pathlib import Path

import numpy as np
from pyspark import cloudpickle
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from matinee.text.models import ModelExport

# Pickle this module by value because Python workers cannot import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY = ["[UNK]", "[CLS]", "[SEP]", "harbor", "lantern", "finale"]
FLOAT, INT64 = 1, 7


class HashingEncoder:
    """Stub for a user-supplied model that encodes word counts with feature hashing and needs no weights."""

    def __init__(self, width: int = 384):
        self.width = width

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        buckets_per_text = (
            [zlib.crc32(word.encode()) % self.width for word in text.lower().split()]
            for text in texts
        )
        return [
            np.bincount(np.array(buckets, int), minlength=self.width)
            for buckets in buckets_per_text
        ]


def export_tiny_model(
    output_dir: Path, token_embeddings: np.ndarray, summed: bool = False
) -> str:
    """Write the model from ``build_tiny_model`` to ``output_dir`` and return that path."""
    tokenizer_json, model_onnx = build_tiny_model(token_embeddings, summed)
    (output_dir / "tokenizer.json").write_text(tokenizer_json)
    (output_dir / "model.onnx").write_bytes(model_onnx)
    return str(output_dir)


def build_tiny_model(
    token_embeddings: np.ndarray, summed: bool = False, window: int | None = None
) -> ModelExport:
    """Build an embedding lookup model. If ``summed``, the model sums the embeddings to one scalar per text."""
    tokenizer = Tokenizer(
        models.WordLevel({token: i for i, token in enumerate(VOCABULARY)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    if window:
        tokenizer.enable_truncation(window)

    nodes = [_encode_node("Gather", ["table", "input_ids"], "vectors")]
    initializers = [_encode_tensor("table", token_embeddings.astype(np.float32), FLOAT)]
    if summed:
        nodes.append(_encode_node("ReduceSum", ["vectors", "axes"], "total"))
        initializers.append(_encode_tensor("axes", np.array([1, 2], np.int64), INT64))
    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "tiny"),
        *[(5, initializer) for initializer in initializers],
        (11, _encode_value_info("input_ids", INT64)),
        (12, _encode_value_info("total" if summed else "vectors", FLOAT)),
    )
    return ModelExport(
        tokenizer.to_str(),
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17)))),
    )


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*[(1, name) for name in inputs], (2, output), (4, op_type))


def _encode_tensor(name: str, values: np.ndarray, data_type: int) -> bytes:
    return _encode_message(
        *[(1, dim) for dim in values.shape],
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
