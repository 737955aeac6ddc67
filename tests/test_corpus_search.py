"""Tests for text search over a user-supplied corpus. All texts are synthetic."""

import math
from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pytest

from matinee.plans import sampling, text, text_sql
from matinee.runtime.arrays import create_small_dataframe, l2_normalize_rows
from matinee.text.corpus_index import CorpusIndex
from matinee.text.encoders import ModelEncoder
from matinee.text.models import ModelExport, ExportedCrossEncoder, ExportedEncoder
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.exported_models import VOCABULARY, HashingEncoder

TEXT_SCHEMA = "id bigint, text string"


def reference_tfidf(queries: list[str], documents: list[str]) -> np.ndarray:
    doc_freq = Counter(word for doc in documents for word in set(doc.split()) - {"the"})
    idf = {
        word: math.log((1 + len(documents)) / (1 + count)) + 1
        for word, count in doc_freq.items()
    }
    weights = np.array(
        [
            [doc.split().count(word) * idf[word] for word in idf]
            for doc in [*queries, *documents]
        ]
    )
    return (
        l2_normalize_rows(weights)[: len(queries)]
        @ l2_normalize_rows(weights)[len(queries) :].T
    )


def test_all_search_methods_match_reference_scores(spark, tmp_path):
    rng = Random(0)
    words = [
        *[word for word in VOCABULARY if word.isalpha() and len(word) > 1],
        "the",
        "unheard",
    ]
    documents = [
        *[" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(40)],
        "",
        *[words[0]] * 30,
    ]
    queries = [words[0], f"{words[1]} novel {words[2]}", "the", ""]
    made_up.write_tables(tmp_path, **made_up.model_tables())
    for name, key, texts in (
        ("documents", "doc_id", documents),
        ("benchmark", "item_id", queries),
    ):
        df = create_small_dataframe(spark, enumerate([*texts, None]), TEXT_SCHEMA).toDF(
            key, "text"
        )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = text.corpus_text_search(spark, tmp_path, k=5)
    assert result_df.columns == ["item_id", "method", "rank", "doc_id", "score"]

    encoder_export, cross_encoder_export = (
        ModelExport(*row[1:]) for row in made_up.model_tables()["text_models"]
    )
    vectors = l2_normalize_rows(ExportedEncoder(encoder_export)([*queries, *documents]))
    scores = {
        "tfidf": reference_tfidf(queries, documents),
        "embedding": vectors[: len(queries)] @ vectors[len(queries) :].T,
        "rerank": [
            ExportedCrossEncoder(cross_encoder_export)(
                [(query, doc) for doc in documents]
            )
            for query in queries
        ],
    }
    grouped_hits = dict(
        list(result_df.toPandas().sort_values("rank").groupby(["item_id", "method"]))
    )
    assert len(grouped_hits) == 3 * len(queries) - 2
    for (query, method), hits in grouped_hits.items():
        assert hits["rank"].tolist() == [1, 2, 3, 4, 5]
        assert hits.score.tolist() == pytest.approx(
            scores[method][query][hits.doc_id], abs=1e-5
        )
        assert list(zip(-hits.score, hits.doc_id)) == sorted(
            zip(-hits.score, hits.doc_id)
        )
        if method == "rerank":
            assert set(hits.doc_id) == set(grouped_hits[query, "embedding"].doc_id)
        else:
            assert hits.score.min() == pytest.approx(
                np.sort(scores[method][query])[-5], abs=1e-5
            )


def test_overview_sample_supports_self_search(spark, odd_dir, tmp_path):
    sampling.overview_sample(spark, odd_dir).write.parquet(str(tmp_path / "sample"))
    options = {
        "corpus_columns": ("meta_id", "overview"),
        "own_rows": True,
        "methods": ("tfidf",),
    }
    result_df = text.corpus_text_search(
        spark, odd_dir, corpus=tmp_path / "sample", **options
    ).drop("method")
    expected = run_sql(odd_dir, text_sql.OVERVIEW_NEIGHBORS).drop_columns(
        "neighbor_title"
    )
    assert_same_rows(result_df.toDF(*expected.column_names).toArrow(), expected)


def test_index_is_reused_until_corpus_or_encoder_changes(spark, tmp_path):
    def search_and_count_builds(texts: list[str], width: int) -> int:
        encoder = ModelEncoder(partial(HashingEncoder, width), width)
        corpus_df = create_small_dataframe(spark, enumerate(texts), TEXT_SCHEMA)
        stop_words_df = create_small_dataframe(spark, [], "word string")
        rows = (
            CorpusIndex(str(tmp_path), corpus_df, stop_words_df, encoder)
            .search(methods=["embedding"])
            .collect()
        )
        assert len(rows) == len(texts) * (len(texts) - 1) and all(
            row.query_id != row.doc_id for row in rows
        )
        return len(list((tmp_path / "vectors").iterdir()))

    texts = ["harbor lantern", "comet"]
    assert [
        search_and_count_builds(texts, 8),
        search_and_count_builds(texts, 8),
        search_and_count_builds(texts, 4),
        search_and_count_builds([], 4),
    ] == [1, 1, 2, 3]


def test_rejects_duplicate_ids(spark, tmp_path):
    corpus_df = create_small_dataframe(
        spark, [(1, "harbor"), (1, "comet")], TEXT_SCHEMA
    )
    stop_words_df = create_small_dataframe(spark, [], "word string")
    with pytest.raises(ValueError, match="null or repeated"):
        CorpusIndex(str(tmp_path), corpus_df, stop_words_df).search(methods=["tfidf"])
