"""Incrementally update stored film embeddings from the metadata stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matinee.functions.text import concat_title_overview
from matinee.runtime.files import Folder
from matinee.sources.stored import KeyedTable
from matinee.streaming.runner import append_idempotent, run_available_now
from matinee.text.encoders import TextEncoder


def update_embedding_store(
    movie_meta: DataFrame, encoder: TextEncoder, folder: str
) -> DataFrame:
    """Upsert and return the embedding of each film's latest description, encoding only rows newer than those stored.

    A film whose title or overview was removed keeps a tombstone row with a null embedding, which is excluded from the
    result. The tombstone prevents older, late-arriving metadata from restoring the film. Raises ``ValueError`` if the
    store was built with a different encoder.
    """
    store = KeyedTable(movie_meta.sparkSession, f"{folder}/embeddings", ["meta_id"])
    files = Folder(movie_meta.sparkSession, folder)
    if not files.exists("encoder"):
        files.publish("encoder", encoder.name.encode())
    elif files.read("encoder") != encoder.name.encode():
        raise ValueError(f"{folder} holds the embeddings of another encoder")

    def encode_batch(batch: DataFrame) -> DataFrame:
        updates = store.newer_rows(batch, ["fetched_at"]).selectExpr(
            "*", "text IS NULL AS is_removed"
        )
        embedded_df = encoder.embed(updates, "meta_id", {"embedding": "text"})
        return embedded_df.selectExpr(
            "meta_id", "fetched_at", "if(is_removed, NULL, embedding) AS embedding"
        )

    descriptions = movie_meta.select(
        "meta_id", "fetched_at", concat_title_overview().alias("text")
    )
    run_available_now(
        descriptions,
        folder,
        lambda batch, batch_id: append_idempotent(
            store, batch_id, lambda: encode_batch(batch)
        ),
    )
    return store.read().filter("embedding IS NOT NULL")
