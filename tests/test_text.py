import numpy as np
import pytest

from matinee.plans import text
from matinee.runtime.arrays import create_small_dataframe
from matinee.search.shards import Shards
from matinee.sources.stored import StoredTable
from matinee.text.encoders import ModelEncoder
from matinee.text.models import ExportedCrossEncoder, ExportedEncoder
from tests import made_up
from tests.exported_models import (
    VOCABULARY,
    HashingEncoder,
    export_tiny_model,
    build_tiny_model,
)


@pytest.fixture
def films_with(spark, tmp_path):
    def write_films(*overviews: str) -> str:
        films = [
            made_up.film(meta_id, overview=overview)
            for meta_id, overview in enumerate(overviews, 1)
        ]
        return made_up.write_tables(
            tmp_path, movie_meta=films, **made_up.model_tables()
        )

    return write_films


def test_tfidf_on_a_worked_example(spark, films_with, tmp_path):
    data_dir = films_with("cat cat dog", "Cat fish", "dog bird")
    weights_df = text.tfidf_weights(spark, data_dir, tmp_path / "out").filter(
        "meta_id = 1"
    )
    weights_by_term = dict(weights_df.select("term", "weight").collect())
    assert weights_by_term == pytest.approx(
        {"cat": 0.894427, "dog": 0.447214}, abs=1e-6
    )
    scores = {
        row[:2]: row.score
        for row in text.tfidf_similar_pairs(spark, data_dir, threshold=0.01).collect()
    }
    assert scores == pytest.approx({(1, 2): 0.541440, (1, 3): 0.270720}, abs=1e-6)
    vocabulary_df = (
        StoredTable(spark, tmp_path / "out" / "tfidf_vocabulary").read().drop("idf")
    )
    assert sorted(vocabulary_df.collect()) == [
        ("bird", 1, 3),
        ("cat", 2, 3),
        ("dog", 2, 3),
        ("fish", 1, 3),
    ]


def test_terms_above_max_df_are_treated_as_stop_words(spark, films_with):
    data_dir = films_with("film cat", "film cat", "film dog", "bird")
    weights_df = text.tfidf_weights(spark, data_dir, max_df=0.5).select(
        "meta_id", "term", "weight"
    )
    assert sorted(weights_df.collect()) == [
        (1, "cat", 1),
        (2, "cat", 1),
        (3, "dog", 1),
        (4, "bird", 1),
    ]
    neighbors_df = text.tfidf_similar_films(spark, data_dir, max_df=0.5)
    assert sorted(neighbors_df.select("meta_id", "neighbor_id").collect()) == [
        (1, 2),
        (2, 1),
    ]
    with pytest.raises(ValueError, match="max_df"):
        text.tfidf_weights(spark, data_dir, max_df=0)


def test_neighbors_include_duplicates_but_exclude_self_matches(spark, films_with):
    neighbors_df = text.tfidf_similar_films(
        spark, films_with("harbor lantern", "Lantern, harbor", "the of and")
    )
    assert sorted(neighbors_df.select("meta_id", "neighbor_id").collect()) == [
        (1, 2),
        (2, 1),
    ]


def test_custom_encoder_receives_deduplicated_texts_in_bounded_batches(spark):
    def load_model():
        seen = set()

        def encode(texts):
            assert len(texts) <= 4 and seen.isdisjoint(texts)
            seen.update(texts)
            return [[len(item), 1] for item in texts]

        return encode

    texts_df = create_small_dataframe(
        spark,
        enumerate([None, *["x" * (size % 10) for size in range(30)]]),
        "id int, text string",
    )
    vectors = dict(
        ModelEncoder(load_model, 2, batch_size=4)
        .embed(texts_df, "id", {"vector": "text"}, raw=True)
        .collect()
    )
    assert vectors == {0: [0, 0], **{size + 1: [size % 10, 1] for size in range(30)}}
    with pytest.raises(Exception, match="3 finite values"):
        ModelEncoder(load_model, 3, batch_size=4).embed(
            texts_df, "id", {"vector": "text"}
        ).collect()


def test_custom_encoder_overrides_token_encoder(spark, films_with):
    data_dir = films_with("unheard words", "other things", "words unheard")
    embeddings = dict(
        text.text_embeddings(
            spark, data_dir, encoder=ModelEncoder(HashingEncoder)
        ).collect()
    )
    assert embeddings[1] == embeddings[3] != embeddings[2]
    neighbors_df = text.embedding_similar_films(
        spark, data_dir, k=1, encoder=ModelEncoder(HashingEncoder)
    )
    assert neighbors_df.filter("meta_id = 1").first().neighbor_id == 3


def test_custom_encoder_selects_rerank_candidates(spark, films_with):
    data_dir = films_with("unheard words", "other things", "words unheard")
    reranked_dfs = [
        text.cross_encoder_rerank(spark, data_dir, k=1, encoder=encoder)
        for encoder in (None, ModelEncoder(HashingEncoder))
    ]
    assert [df.filter("meta_id = 1").first().neighbor_id for df in reranked_dfs] == [
        2,
        3,
    ]


def test_only_requested_films_are_queried(spark, odd_dir, monkeypatch):
    all_neighbors = text.tfidf_similar_films(spark, odd_dir).collect()
    requested_id = all_neighbors[0].meta_id
    probe_counts = []
    original_search = Shards.search
    monkeypatch.setattr(
        Shards,
        "search",
        lambda *args: probe_counts.append(args[1].rows.count())
        or original_search(*args),
    )
    neighbors_df = (
        text.similar_films_on_request(spark, odd_dir, (requested_id, 10**9))
        .filter("method = 'tfidf'")
        .drop("method")
    )
    expected = [
        (10**9, 0, None, None, None),
        *[row for row in all_neighbors if row.meta_id == requested_id],
    ]
    assert sorted(neighbors_df.collect()) == sorted(expected) and probe_counts == [1, 1]


def test_pretrained_jobs_require_a_model(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, **{**made_up.empty_tables(), "text_models": []}
    )
    for job in (text.transformer_text_embeddings, text.cross_encoder_rerank):
        with pytest.raises(ValueError, match="name a model"):
            job(spark, data_dir)


def test_encoder_respects_tokenizer_truncation():
    encode = ExportedEncoder(build_tiny_model(np.eye(len(VOCABULARY)), window=5))
    assert (encode(["harbor lantern harbor finale", ""]) * 10).tolist() == [
        [0, 2, 2, 4, 2, 0],
        [0, 5, 5, 0, 0, 0],
    ]


def test_exported_encoder_does_not_truncate_long_texts(spark, films_with, tmp_path):
    token_vectors = np.eye(len(VOCABULARY), 384)
    token_vectors[1:3] = 0
    model_dir = export_tiny_model(tmp_path, token_vectors)
    long_text_vector, short_text_vector = ExportedEncoder(
        build_tiny_model(token_vectors), window=6
    )(["harbor " * 9 + "finale", "lantern"])
    assert (long_text_vector[:6] * 16).tolist() == [0, 0, 0, 9, 0, 1]
    assert (short_text_vector[:6] * 3).tolist() == [0, 0, 0, 0, 1, 0]

    data_dir = films_with("harbor " * 3000 + "finale " * 4000, None)
    embeddings = (
        text.transformer_text_embeddings(spark, data_dir, model_dir=model_dir)
        .orderBy("meta_id")
        .collect()
    )
    assert embeddings[0].overview_embedding[:6] == pytest.approx([0, 0, 0, 0.6, 0, 0.8])
    assert (
        embeddings[1].overview_embedding == [0] * 384 != embeddings[1].title_embedding
    )


def test_exported_cross_encoder_does_not_truncate_long_texts(
    spark, films_with, tmp_path
):
    logits = np.array([[0], [0], [0], [0], [1], [10]])
    model_dir = export_tiny_model(tmp_path, logits, summed=True)
    pairs = [
        ("harbor " * 20 + "finale", "lantern"),
        ("harbor", "harbor " * 20 + "lantern"),
        ("", ""),
    ]
    scores = ExportedCrossEncoder(build_tiny_model(logits, summed=True), window=9)(
        pairs
    )
    assert np.log(scores / (1 - scores)) == pytest.approx([11, 1, 0])
    reranked_df = text.cross_encoder_rerank(
        spark, films_with("harbor " * 900 + "finale", "lantern"), model_dir=model_dir
    )
    logits_df = reranked_df.selectExpr("meta_id", "ln(pair_score / (1 - pair_score))")
    assert dict(logits_df.collect()) == pytest.approx({1: 10, 2: 1})
