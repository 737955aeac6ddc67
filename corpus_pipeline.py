"""Convert raw documents to training token ids: filter, deduplicate documents and substrings, decontaminate and encode.

Each stage takes a session, the previous stage's output, and the source table directory. All stages except the last
preserve the input columns. See ``matinee.llm`` for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import bpe
from matinee.llm.corpus import quoted, read_table
from matinee.llm.decontamination import drop_contaminated
from matinee.llm.fertility import drop_low_quality
from matinee.llm.jaccard import drop_near_duplicates
from matinee.llm.jobs import ENCODING_VOCABULARY, FERTILITY_VOCABULARIES
from matinee.llm.substrings import remove_duplicate_substrings
from matinee.llm.vocabularies import vocabulary_path
from matinee.llm.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text."""
    return drop_low_quality(
        docs, [vocabulary_path(name) for name in FERTILITY_VOCABULARIES]
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest document id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, drop documents that lose all words, and update ``n_chars`` on edited rows."""
    metadata = F.struct(*map(quoted, docs.drop("text").columns)).alias("row")
    cleaned = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata)
    ).filter("n_removed = 0 OR n_removed < n_words")
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.expr("if(n_removed > 0, length(text), row.n_chars)"),
    }
    return cleaned.select(
        [
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text matches passages in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return ``doc_id``, token ``ids`` (verified by decoding) and ``n_tokens``."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"), vocabulary_path(ENCODING_VOCABULARY), verify=True
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            # Delete each stage's input as soon as its output is written.
            with workspace.pop_all():
                docs = workspace.table(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))
