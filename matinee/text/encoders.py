"""Text encoders that add a fixed-width embedding to a DataFrame for each text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.text import tokenize
from matinee.runtime.arrays import (
    flatten,
    from_matrix,
    map_batches,
    load_once_per_task,
    chunk_slices,
    to_lists,
    to_matrix,
    l2_normalize_rows,
    with_computed_columns,
)
from matinee.runtime.scratch import materialize
from matinee.runtime.tasks import shard_bytes, task_count
from matinee.sources.lineage import content_digest

EMBEDDING_DIM = 384
TOKEN_VECTOR_ENCODER_NAME = "token vectors"
TOKENS_PER_STEP = 512
TEXTS_PER_TASK = 50_000


class TextEncoder(Protocol):
    """The encoder interface used by the jobs. ``name`` identifies which encoder produced a stored feature."""

    name: str
    width: int

    def embed(
        self, df: DataFrame, key: str, texts: dict[str, str], raw: bool = False
    ) -> DataFrame:
        """Replace each text column in ``texts`` (output name: text column) with an L2-normalized vector.

        ``key`` must be unique in ``df``. Null or unencodable text yields a zero vector.
        ``raw`` skips normalization and the cast to float32, so that cosine similarity can be computed exactly.
        """


class TokenVectorEncoder:
    """Embeds a text as the sum of its token vectors, counting repeated tokens and ignoring out-of-vocabulary ones.

    The token table is broadcast to avoid a shuffle if it fits in a task's memory. Otherwise it is joined.
    """

    def __init__(self, token_vectors: DataFrame, width: int = EMBEDDING_DIM):
        self.token_vectors = token_vectors.select("token", "token_vector")
        self.width = width

    @cached_property
    def name(self) -> str:
        return f"{TOKEN_VECTOR_ENCODER_NAME} {content_digest(self.token_vectors)}"

    @cached_property
    def lookup(self) -> Broadcast | None:
        """The broadcast vocabulary and embedding matrix, or None if they are too large to broadcast."""
        spark = self.token_vectors.sparkSession
        max_rows = shard_bytes(spark) // (8 * self.width)
        table = self.token_vectors.limit(max_rows + 1).toArrow()
        if table.num_rows > max_rows:
            return None
        matrix = (
            to_matrix(table["token_vector"])
            if table.num_rows
            else np.empty((0, self.width))
        )
        return spark.sparkContext.broadcast((table["token"].combine_chunks(), matrix))

    def embed(
        self, df: DataFrame, key: str, texts: dict[str, str], raw: bool = False
    ) -> DataFrame:
        count_columns = [
            f"{name}_{suffix}" for name in texts for suffix in ("n_tokens", "n_known")
        ]
        return self.embed_counted(df, key, texts, raw).drop(*count_columns)

    def embed_counted(
        self, df: DataFrame, key: str, texts: dict[str, str], raw: bool = False
    ) -> DataFrame:
        """Like ``embed``, also adding ``<name>_n_tokens`` and ``<name>_n_known`` for each vector."""
        tokenized = df.withColumns(
            {f"{name}_tokens": tokenize(text) for name, text in texts.items()}
        )
        with_counts = tokenized.withColumns(
            {f"{name}_n_tokens": F.size(f"{name}_tokens") for name in texts}
        )
        with_counts = with_counts.drop(*texts.values())
        names = list(texts)
        lookup = self.lookup
        width = self.width
        if lookup is None:
            with_counts = source = materialize(with_counts)
            for name in names:
                with_counts = with_counts.join(
                    self._joined_sums(source, key, name), key, "left"
                )

        def encode(batch: pa.RecordBatch) -> Iterator[pa.Array]:
            for name in names:
                if lookup is None:
                    sums, n_known = _unpack_sums(batch[f"{name}_sum"], width)
                else:
                    sums, n_known = _sum_vectors(batch[f"{name}_tokens"], *lookup.value)
                yield _to_vector_array(sums, raw)
                yield pa.array(n_known, pa.int32())

        added_schema = ", ".join(
            f"{name} {_vector_type(raw)}, {name}_n_known int" for name in names
        )
        temp_columns = tuple(
            f"{name}_{suffix}" for name in names for suffix in ("tokens", "sum")
        )
        return with_computed_columns(
            with_counts, lambda batch: list(encode(batch)), added_schema, temp_columns
        )

    def packed(
        self, texts: DataFrame
    ) -> tuple[DataFrame, Callable[[pa.Array], np.ndarray]]:
        """Convert (key, text) rows to token ids, and return them with a function that maps the ids to raw vectors.

        For short texts, token ids are much smaller than vectors. Drops texts with a zero vector. Requires ``lookup``.
        """
        (key, key_type), (text, _) = texts.dtypes
        lookup = self.lookup

        def unpack(token_ids: pa.Array) -> np.ndarray:
            return _sum_rows(token_ids, lookup.value[1])

        def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            token_ids = _lookup_token_ids(batch[text], lookup.value[0])
            yield pa.record_batch({key: batch[key], "vector": token_ids}).filter(
                unpack(token_ids).any(axis=1)
            )

        return (
            map_batches(
                texts.withColumn(text, tokenize(text)),
                pack,
                f"{key} {key_type}, vector array<int>",
            ),
            unpack,
        )

    def _joined_sums(self, tokenized: DataFrame, key: str, name: str) -> DataFrame:
        counts = (
            tokenized.selectExpr(key, f"explode({name}_tokens) AS token")
            .groupBy(key, "token")
            .count()
        )
        components = counts.join(self.token_vectors, "token").selectExpr(
            key, "count", "posexplode(token_vector)"
        )
        sums = components.groupBy(key, "pos").agg(
            F.expr("sum(count * double(col)) AS value"), F.expr("sum(count) AS n")
        )
        return sums.groupBy(key).agg(
            F.expr(f"collect_list(struct(pos, value, n)) AS {name}_sum")
        )


@dataclass(frozen=True)
class ModelEncoder:
    """Runs batch inference on full texts with a user-supplied sentence model.

    ``load_model`` is called once per task, on the executor, and returns a function that maps a list of texts to a
    matrix with one row per text, such as a sentence transformer's ``encode``. ``name`` defaults to the loader's hash.
    """

    load_model: Callable[[], Callable[[list[str]], Sequence]]
    width: int = EMBEDDING_DIM
    batch_size: int = 64
    name: str = ""

    def __post_init__(self):
        if not self.name:
            object.__setattr__(
                self,
                "name",
                hashlib.sha256(cloudpickle.dumps(self.load_model)).hexdigest(),
            )

    def embed(
        self, df: DataFrame, key: str, texts: dict[str, str], raw: bool = False
    ) -> DataFrame:
        def encode(model: Callable, batch: pa.RecordBatch) -> list[pa.Array]:
            return [
                _to_vector_array(self._encode(model, batch[text]), raw)
                for text in texts.values()
            ]

        added_schema = ", ".join(f"{name} {_vector_type(raw)}" for name in texts)
        return with_computed_columns(
            df,
            load_once_per_task(self.load_model, encode),
            added_schema,
            drop=tuple(texts.values()),
        )

    def _encode(self, model: Callable, column: pa.Array) -> np.ndarray:
        """Encode each distinct text once, batching texts of similar length to minimize padding."""
        distinct = column.drop_null().unique()
        distinct = distinct.take(pc.array_sort_indices(pc.binary_length(distinct)))
        vectors = np.zeros((len(distinct) + 1, self.width))
        for batch_slice in chunk_slices(len(distinct), self.batch_size):
            encoded = np.asarray(model(distinct[batch_slice].to_pylist()), np.float64)
            if (
                encoded.shape != vectors[batch_slice].shape
                or not np.isfinite(encoded).all()
            ):
                raise ValueError(
                    f"the model must return {self.width} finite values for each text"
                )
            vectors[batch_slice] = encoded
        return vectors[pc.index_in(column, distinct).fill_null(-1).to_numpy()]


def repartition_for_encoding(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition based on row count. Spark sizes partitions by bytes, which underestimates the cost of encoding."""
    return df.repartition(task_count(df.sparkSession, n_rows, TEXTS_PER_TASK), key)


def _vector_type(raw: bool) -> str:
    return "array<double>" if raw else "array<float>"


def _to_vector_array(matrix: np.ndarray, raw: bool) -> pa.Array:
    return from_matrix(matrix if raw else l2_normalize_rows(matrix).astype(np.float32))


def _sum_vectors(
    token_lists: pa.Array, vocabulary: pa.Array, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_ids = _lookup_token_ids(token_lists, vocabulary)
    return _sum_rows(token_ids, matrix), token_ids.value_lengths().to_numpy()


def _lookup_token_ids(token_lists: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    rows, tokens = flatten(token_lists)
    token_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    rows = rows[token_ids >= 0]
    token_ids = token_ids[token_ids >= 0]
    # Sort by token id so that the floating-point sum is bitwise identical regardless of word order.
    token_ids = np.sort(rows * len(vocabulary) + token_ids) % max(len(vocabulary), 1)
    return to_lists(rows, token_ids.astype(np.int32), len(token_lists))


def _sum_rows(token_id_lists: pa.Array, matrix: np.ndarray) -> np.ndarray:
    rows, token_ids = flatten(token_id_lists)
    token_ids = token_ids.to_numpy()
    lengths = np.bincount(rows, minlength=len(token_id_lists))
    starts = np.cumsum(lengths) - lengths
    sums = np.zeros((len(token_id_lists), matrix.shape[1]))
    for length in np.unique(lengths):
        bucket = np.flatnonzero(lengths == length)
        # Chunk boundaries are relative to the start of each text, so its sum does not depend on the other texts.
        for chunk in chunk_slices(length, TOKENS_PER_STEP):
            offsets = np.arange(chunk.start, chunk.stop)[:, None]
            for batch_rows in (
                bucket[span]
                for span in chunk_slices(len(bucket), TOKENS_PER_STEP // len(offsets))
            ):
                sums[batch_rows] += matrix.take(
                    token_ids[offsets + starts[batch_rows]], 0
                ).sum(axis=0, dtype=np.float64)
    return sums


def _unpack_sums(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows, components = flatten(packed)
    sums = np.zeros((len(packed), width))
    n_known = np.zeros(len(packed), np.int64)
    sums[rows, components.field("pos").to_numpy()] = components.field(
        "value"
    ).to_numpy()
    n_known[rows] = components.field("n").to_numpy()
    return sums, n_known
