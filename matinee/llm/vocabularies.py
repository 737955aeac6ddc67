"""Load the vocabulary files of public tokenizers and broadcast them to executors."""

from __future__ import annotations

import base64
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from matinee.runtime.files import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20
# Pre-tokenization regex for the byte-level rank files.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{folder or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a small file's contents. A local path need only exist on the driver; a URI is read through Spark."""
    folder, _, name = str(path).rpartition("/")
    content = (
        Folder(spark, folder).read(name) if "://" in folder else Path(path).read_bytes()
    )
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(content)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file. Each line holds a Base64-encoded token and its rank, which is also its ID."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }
