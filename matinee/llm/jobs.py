"""Jobs that run each operator on a directory of Parquet tables, returning one row per document, page or triple."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import bpe, sentence_pieces
from matinee.llm.alignment import align_tokens
from matinee.llm.corpus import annotate, read_table
from matinee.llm.decontamination import compute_benchmark_overlap
from matinee.llm.extraction import extract_main_text
from matinee.llm.fertility import apply_quality_rules
from matinee.llm.jaccard import find_near_duplicate_groups
from matinee.llm.language import fit_language_model, identify_language
from matinee.llm.negatives import MiningRules, mine_hard_negatives
from matinee.llm.quality import (
    fit_quality_model,
    extract_quality_features,
    score_quality,
)
from matinee.llm.sharding import assign_shards, write_shards
from matinee.llm.substrings import remove_duplicate_substrings
from matinee.llm.token_counts import count_tokens
from matinee.llm.token_links import compute_link_statistics
from matinee.llm.vocabularies import vocabulary_path
from matinee.runtime.scratch import materialize

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
PIECE_VOCABULARY = "piece_bpe_32k.model"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", PIECE_VOCABULARY)
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages; return each document's removed word count and a hash of the rest."""
    deduplicated = remove_duplicate_substrings(_read_document_texts(spark, data_dir))
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and hash the IDs of the matched items."""
    overlap = compute_benchmark_overlap(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def metadata_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 24,
    shards_dir: str | None = None,
) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size.

    If ``shards_dir`` is given, also write the shards there. It must be a new directory.
    """
    docs = read_table(spark, data_dir, "documents")
    assignment = assign_shards(docs, SHARD_DIMENSIONS, n_shards)
    if shards_dir:
        write_shards(docs, assignment, shards_dir)
    return assignment.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and hashes of the token IDs and decoded bytes."""
    path = vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    encoded = bpe.encode(_read_document_texts(spark, data_dir), path)
    hashed = annotate(
        encoded,
        _hash_token_ids,
        "n_tokens bigint, ids_sha256 string, ids array<int>",
        ("ids",),
    )
    return (
        bpe.decode(hashed, path)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        _read_document_texts(spark, data_dir),
        vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "text", "lang"
    )
    return identify_language(
        docs.drop("lang"), fit_language_model(docs.filter("NOT held_out"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the labels of the ``held_out`` third from training."""
    features = materialize(
        extract_quality_features(_read_document_texts(spark, data_dir))
    )
    model = fit_quality_model(
        features, read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(features, model).select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", predicted
    )


def quality_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    paths = [vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES]
    rule_results = apply_quality_rules(read_table(spark, data_dir, "documents"), paths)
    return rule_results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, rules: MiningRules = MiningRules()
) -> DataFrame:
    """Mine training triples from all embeddings, using those whose ID is divisible by 100 as anchors."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.expr("vec_id % 100 = 0"), rules
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count (including EOS) and hashes of the token IDs and decoded text."""
    path = vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    encoded = sentence_pieces.encode(
        _read_document_texts(spark, data_dir), path, add_end=True
    ).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids::array<string>, ' '), 256) AS ids_sha256",
    )
    return (
        sentence_pieces.decode(encoded, path)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document, and report how frequent the aligned token pairs are in the corpus."""
    paths = [vocabulary_path(name, tokenizer_dir) for name in ALIGNED_VOCABULARIES]
    aligned = align_tokens(
        _read_document_texts(spark, data_dir),
        *paths,
        ("n_a", "n_b", "n_groups", "groups", "links"),
    )
    hashed = aligned.withColumn(
        "groups_sha256", F.expr("if(n_groups > 0, sha2(groups, 256), '')")
    )
    scored = compute_link_statistics(hashed.drop("groups")).documents
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _hash_token_ids(column: pa.Array) -> list:
    """Return each row's token count, the SHA-256 of its IDs as little-endian 32-bit integers, and the IDs."""
    rows = column.to_numpy(zero_copy_only=False)
    return [
        column.value_lengths(),
        [hashlib.sha256(np.asarray(ids, "<i4")).hexdigest() for ids in rows],
        column,
    ]
