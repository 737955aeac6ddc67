"""Document table utilities: document keys, size-bounded text slices for NumPy, and annotation joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from matinee.runtime.arrays import map_batches
from matinee.runtime.scratch import materialize_with_metrics
from matinee.runtime.tasks import shard_bytes

DOC_KEY = ["doc", "version"]
STRING_COLUMNS = {"text", "lang", "source", "url", "html"}
# Intermediate arrays can use up to 50 times the size of a slice.
SLICE_BYTES = 1 << 20
SMALL_TABLE_BYTES = 32 << 20
MAX_DOC_ID = 2**63 - 1
# Upper bound on the size of one key in a broadcast table.
BYTES_PER_KEY = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` and cast known string columns, since all-null columns may be stored without a type."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.withColumns(
        {
            column: F.col(column).cast("string")
            for column in STRING_COLUMNS & set(df.columns)
        }
    )


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns: two non-null integers that identify a document and sort in document order."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("version"),
    ]


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table with few input files, which would otherwise leave cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < SMALL_TABLE_BYTES
    )
    return (
        df.repartition(parallelism)
        if is_small and 0 < len(df.inputFiles()) < parallelism
        else df
    )


def iter_text_slices(
    batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices whose total text size, excluding the last row, is under ``max_bytes``.

    Array columns are measured in elements rather than bytes.
    """
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    sizes = length_fn(batch[column]).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        batch[start:end] for start, end in pairwise([*slice_starts, batch.num_rows])
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of rows, sized by ``text``. It returns any number of rows as a list of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        df,
        lambda batch: (
            to_record_batch(func(chunk), arrow_schema)
            for chunk in iter_text_slices(batch)
        ),
        schema,
    )


def annotate(
    docs: DataFrame,
    func: Callable[..., list],
    result_ddl: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace ``input_cols`` with the columns in ``result_ddl``, computed by applying ``func`` to each input slice.

    Rows are sliced by the size of the first input column. All other columns pass through unchanged.
    """
    result_schema = StructType.fromDDL(result_ddl)
    replaced_names = {name.lower() for name in (*input_cols, *result_schema.names)}
    passthrough = [
        field for field in docs.schema if field.name.lower() not in replaced_names
    ]
    # Use positional aliases so that caller-supplied column names cannot be misparsed.
    aliases = [f"_{i}" for i in range(len(passthrough) + len(input_cols))]
    schema = StructType(
        [
            StructField(f"_{i}", field.dataType)
            for i, field in enumerate([*passthrough, *result_schema])
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    n_passthrough = len(passthrough)

    def annotate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batch, aliases[n_passthrough]):
            yield to_record_batch(
                [*chunk.columns[:n_passthrough], *func(*chunk.columns[n_passthrough:])],
                arrow_schema,
            )

    inputs = docs.select(
        *[quoted(field.name) for field in passthrough], *map(quoted, input_cols)
    ).toDF(*aliases)
    return map_batches(inputs, annotate_batch, schema).toDF(
        *[field.name for field in passthrough], *result_schema.names
    )


def to_record_batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow or NumPy columns, reinterpreting NumPy uint64 hashes as int64."""
    signed = [
        c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c
        for c in columns
    ]
    return pa.record_batch(signed, schema=schema)


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str, distinct: bool = False
) -> DataFrame:
    """Join documents to annotations on ``DOC_KEY``. If ``distinct`` is set, deduplicate the documents by key first."""
    annotation_cols = annotations_df.drop(*DOC_KEY).columns
    row = F.struct(*map(quoted, docs.drop(*annotation_cols).columns)).alias("_row")
    keyed = docs.select(row, *key_columns())
    return (
        (keyed.dropDuplicates(DOC_KEY) if distinct else keyed)
        .join(annotations_df, DOC_KEY, how)
        .select("_row.*", *annotation_cols)
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join with ``rejected`` on ``DOC_KEY``. Broadcast keys that fit in a shard to avoid shuffling the text."""
    keys, metrics = materialize_with_metrics(rejected.select(*DOC_KEY).distinct())
    can_broadcast = metrics["rows"] * BYTES_PER_KEY <= shard_bytes(docs.sparkSession)
    return join_annotations(
        docs, F.broadcast(keys) if can_broadcast else keys, "left_anti"
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
