"""Pretrained transformers exported to ONNX, wrapped as a ``ModelEncoder`` or a ``ModelScorer``.

An export is a folder with ``model.onnx`` and ``tokenizer.json``, or a row of the source table ``text_models``. If its
tokenizer configures truncation, that setting is treated as part of the model and applied to long texts. Otherwise
long texts are split into multiple windows, so nothing is truncated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import functions as F

from matinee.runtime.arrays import chunk_slices
from matinee.runtime.files import Folder
from matinee.runtime.tasks import collect_at_most
from matinee.sources.tables import SourceTables
from matinee.text.encoders import ModelEncoder
from matinee.text.rerank import ModelScorer

WINDOWS_PER_CALL = 64
MAX_MODEL_BYTES = 1 << 30


class ModelExport(NamedTuple):
    tokenizer_json: str
    model_onnx: bytes


def sentence_encoder(
    tables: SourceTables, model_dir: str | None = None, batch_size: int = 64
) -> ModelEncoder:
    """Load the encoder from ``model_dir`` if given, otherwise from the 'sentence' row of ``text_models``."""
    export = _broadcast_export(tables, model_dir, "sentence")
    digest = hashlib.sha256(
        export.value.tokenizer_json.encode() + export.value.model_onnx
    ).hexdigest()
    return ModelEncoder(
        lambda: ExportedEncoder(export.value), batch_size=batch_size, name=digest
    )


def pair_scorer(
    tables: SourceTables, model_dir: str | None = None, batch_size: int = 64
) -> ModelScorer:
    """Load the cross-encoder from ``model_dir`` if given, otherwise from the 'pair' row of ``text_models``."""
    export = _broadcast_export(tables, model_dir, "pair")
    return ModelScorer(lambda: ExportedCrossEncoder(export.value), batch_size)


def _broadcast_export(
    tables: SourceTables, model_dir: str | None, name: str
) -> Broadcast[ModelExport]:
    if model_dir:
        folder = Folder(tables.spark, model_dir)
        export = ModelExport(
            folder.read("tokenizer.json").decode(), folder.read("model.onnx")
        )
    else:
        rows = collect_at_most(
            tables["text_models"].filter(F.col("model_name") == name),
            1,
            f"model called {name!r}",
        )
        if not rows:
            raise ValueError(
                f"name a model's folder, or add a model called {name!r} to the table text_models"
            )
        export = ModelExport(rows[0].tokenizer_json, bytes(rows[0].model_onnx))
    if len(export.model_onnx) > MAX_MODEL_BYTES:
        raise ValueError(
            "the model is too large to broadcast; pass an encoder or scorer that loads it in each task"
        )
    return tables.spark.sparkContext.broadcast(export)


class _ExportedModel:
    def __init__(self, export: ModelExport, window: int = 256):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(export.model_onnx, options)
        self.tokenizer = Tokenizer.from_str(export.tokenizer_json)
        self.tokenizer.no_padding()
        self.window = window

    def windows(self, inputs: Sequence) -> tuple[np.ndarray, list]:
        """Tokenize texts or pairs, returning the offset of each input's first window and a flat list of windows."""
        if self.tokenizer.truncation:
            return np.arange(len(inputs)), self.tokenizer.encode_batch_fast(
                list(inputs)
            )
        window_groups = [self.split(item) for item in inputs]
        return np.cumsum([0, *map(len, window_groups[:-1])]), [
            window for group in window_groups for window in group
        ]

    def split(self, item) -> list:
        """Split a text or pair into windows that cover all of its tokens."""
        raise NotImplementedError

    def pieces(self, text: str, max_tokens: int) -> list:
        """Tokenize the text into consecutive chunks of at most ``max_tokens`` tokens."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(max_tokens)
        return [encoding, *encoding.overflowing]

    def run(self, windows: list) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run inference on padded batches of windows, returning the first output and attention mask per batch."""
        results = []
        for batch_slice in chunk_slices(len(windows), WINDOWS_PER_CALL):
            batch = windows[batch_slice]
            ids, types, mask = np.zeros(
                (3, len(batch), max(1, *map(len, batch))), np.int64
            )
            for row, window in enumerate(batch):
                unpadded = slice(len(window))
                ids[row, unpadded], types[row, unpadded], mask[row, unpadded] = (
                    window.ids,
                    window.type_ids,
                    1,
                )
            tensors = {
                "input_ids": ids,
                "token_type_ids": types,
                "attention_mask": mask,
            }
            inputs = {
                input_spec.name: tensors[input_spec.name]
                for input_spec in self.session.get_inputs()
            }
            results.append((self.session.run(None, inputs)[0], mask))
        return results


class ExportedEncoder(_ExportedModel):
    """A sentence encoder that mean-pools the token embeddings in the model's first output."""

    def __call__(self, texts: list[str]) -> np.ndarray:
        offsets, windows = self.windows(texts)
        sums = np.concatenate(
            [
                (mask[:, None].astype("f4") @ output)[:, 0]
                for output, mask in self.run(windows)
            ]
        )
        n_tokens = np.add.reduceat([len(window) for window in windows], offsets)
        return np.add.reduceat(sums, offsets) / np.maximum(n_tokens, 1)[:, None]

    def split(self, item: str) -> list:
        max_tokens = self.window - self.tokenizer.num_special_tokens_to_add(False)
        return [
            self.tokenizer.post_process(chunk)
            for chunk in self.pieces(item, max_tokens)
        ]


class ExportedCrossEncoder(_ExportedModel):
    """A cross-encoder whose first output is one logit per pair. Scores are the sigmoid of the max over windows."""

    def __call__(self, pairs: list[tuple[str, str]]) -> np.ndarray:
        offsets, windows = self.windows(pairs)
        logits = np.concatenate(
            [output.reshape(len(mask)) for output, mask in self.run(windows)],
            dtype=np.float64,
        )
        return np.exp(-np.logaddexp(0, -np.maximum.reduceat(logits, offsets)))

    def split(self, item: tuple[str, str]) -> list:
        max_tokens, (query, candidate) = (
            self.window - self.tokenizer.num_special_tokens_to_add(True),
            item,
        )
        return [
            self.tokenizer.post_process(query_chunk, candidate_chunk)
            for candidate_chunk in self.pieces(candidate, max_tokens // 2)
            for query_chunk in self.pieces(query, max_tokens - len(candidate_chunk))
        ]
