"""Jobs that find similar films from their titles and overviews. All use each film's latest metadata."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.numbers import rank_key
from matinee.functions.vectors import is_finite_nonzero
from matinee.operators.ranking import compare_ranked_lists
from matinee.runtime.arrays import create_small_dataframe
from matinee.runtime.scratch import materialize_with_metrics, output_folder
from matinee.runtime.tasks import collect_at_most, run_concurrently
from matinee.search import dense, sparse
from matinee.search.costs import COST_METRICS, SearchCosts
from matinee.search.selection import HIT_SCHEMA
from matinee.sources.stored import StoredTable
from matinee.sources.tables import SourceTables
from matinee.sources.views import catalog_films, latest_films, valid_ratings
from matinee.text.corpus_index import SEARCH_METHODS, CorpusIndex
from matinee.text.encoders import (
    TextEncoder,
    TokenVectorEncoder,
    repartition_for_encoding,
)
from matinee.text.films import (
    TEXT_METHODS,
    as_neighbors,
    descriptions,
    like_favourite,
    similar_descriptions,
    similar_on_request,
    titled_neighbors,
)
from matinee.text.models import pair_scorer, sentence_encoder
from matinee.text.rerank import PairScorer, TokenOverlap, rerank
from matinee.text.tfidf import Corpus, TfidfModel, own_vectors

N_NEIGHBORS = 30
MAX_VECTOR_LENGTHS = 1_000


def tfidf_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_df: float = 1.0,
) -> DataFrame:
    """Write the TF-IDF weights and vocabulary for all overviews.

    A weight is the term count times ln((1 + N) / (1 + df)) + 1, L2-normalized per film.
    Terms that appear in more than a ``max_df`` fraction of the overviews are excluded.
    """
    tables = SourceTables(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    corpus = Corpus.of(
        latest_films(tables["movie_meta"]).select("meta_id", "overview"),
        tables["stop_words"],
    )
    model = TfidfModel.fit(
        corpus,
        table=StoredTable(spark, f"{output_path}/tfidf_vocabulary"),
        max_df=max_df,
    )
    weights = model.weights(corpus).withColumnRenamed("doc_id", "meta_id")
    return StoredTable(spark, f"{output_path}/tfidf_weights").write(weights)


def tfidf_similar_films(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBORS, max_df: float = 1.0
) -> DataFrame:
    """Find each film's nearest neighbors by TF-IDF cosine similarity of their overviews.

    The search is exact. Only films that share a term are candidates, and ties are broken by ascending id. Terms that
    appear in more than a ``max_df`` fraction of the overviews are ignored.
    """
    tables = SourceTables(spark, data_dir)
    hits = sparse.nearest_documents(
        _tfidf_vectors(tables, "overview", max_df=max_df), k
    )
    return titled_neighbors(hits, latest_films(tables["movie_meta"]))


def approx_tfidf_neighbors(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBORS, recall: float = 0.93
) -> DataFrame:
    """Find approximate nearest neighbors by overview, for corpora where frequent terms make exact search too costly.

    Scores are exact cosine similarities. ``recall`` is the target recall against exact search on a sample of films.
    """
    vectors = _tfidf_vectors(SourceTables(spark, data_dir), "overview")
    neighbors = as_neighbors(sparse.approximate_nearest_documents(vectors, k, recall))
    return neighbors.select(
        "meta_id", "neighbor_id", "rank", rank_key("score").alias("score")
    )


def tfidf_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each film pair whose overviews have a TF-IDF cosine similarity of at least ``threshold``.

    Each pair appears once, with its shared term count. The search is exact, so it also finds duplicate and
    near-duplicate overviews.
    """
    vectors = _tfidf_vectors(SourceTables(spark, data_dir), "overview")
    return sparse.similar_pairs(vectors, threshold).toDF(
        "meta_id", "other_id", "score", "n_shared"
    )


def tfidf_match_new_films(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = N_NEIGHBORS,
) -> DataFrame:
    """Find the nearest linked films for each unlinked film, using a saved model fitted on the linked films.

    Out-of-vocabulary terms are ignored, so new films never affect each other's matches.
    """
    tables = SourceTables(spark, data_dir)
    overviews = latest_films(tables["movie_meta"]).select("meta_id", "overview")
    linked_ids = tables["movie_links"].select("meta_id").distinct()
    vocabulary = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/linked_vocabulary"
    )

    def fit_linked_corpus() -> Corpus:
        corpus = Corpus.of(
            overviews.join(linked_ids, "meta_id", "left_semi"), tables["stop_words"]
        )
        TfidfModel.fit(corpus, table=vocabulary)
        return corpus

    linked_corpus, unlinked_corpus = run_concurrently(
        spark,
        fit_linked_corpus,
        lambda: Corpus.of(
            overviews.join(linked_ids, "meta_id", "left_anti"), tables["stop_words"]
        ),
    )
    model = TfidfModel.load(vocabulary)
    return as_neighbors(
        sparse.best_matches(
            model.vectors(unlinked_corpus), model.vectors(linked_corpus), k
        )
    )


def title_similar_films(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBORS
) -> DataFrame:
    """Find each film's nearest neighbors by title, using unsmoothed TF-IDF.

    The IDF is ln(N / df), so a term that appears in every title has zero weight.
    """
    vectors = _tfidf_vectors(SourceTables(spark, data_dir), "title", "textbook")
    return as_neighbors(sparse.nearest_documents(vectors, k))


def text_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Write one embedding per film from its title and overview. The default token encoder also adds token counts.

    Films missing either field are excluded. Vectors are L2-normalized, or all zeros if nothing could be encoded.
    """
    tables = SourceTables(spark, data_dir)
    embed = (
        encoder.embed
        if encoder
        else TokenVectorEncoder(tables["encoder_tokens"]).embed_counted
    )
    vectors = embed(
        descriptions(latest_films(tables["movie_meta"])),
        "meta_id",
        {"embedding": "text"},
    )
    token_count_exprs = (
        []
        if encoder
        else ["embedding_n_tokens AS n_tokens", "embedding_n_known AS n_known"]
    )
    table = StoredTable(spark, f"{output_folder(spark, output_dir)}/film_embeddings")
    return table.write(vectors.selectExpr("meta_id", *token_count_exprs, "embedding"))


def transformer_text_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    batch_size: int = 64,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Encode each film's title and overview with a pretrained sentence encoder, and write both embeddings.

    Uses ``encoder`` if given, then the exported model in ``model_dir``, then the source table ``text_models``. Missing
    text is encoded as a zero vector.
    """
    tables = SourceTables(spark, data_dir)
    encoder = encoder or sentence_encoder(tables, model_dir, batch_size)
    films = latest_films(tables["movie_meta"]).select("meta_id", "title", "overview")
    films, metrics = materialize_with_metrics(films)
    text_columns = {"title_embedding": "title", "overview_embedding": "overview"}
    vectors = encoder.embed(
        repartition_for_encoding(films, "meta_id", metrics["rows"]),
        "meta_id",
        text_columns,
    )
    return StoredTable(
        spark, f"{output_folder(spark, output_dir)}/sentence_embeddings"
    ).write(vectors)


def embedding_similar_films(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBORS,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Find each film's nearest neighbors by the embedding of its title and overview.

    The search is exact and uses cosine similarity, with ties broken by ascending id. Unlike TF-IDF, it can match films
    that share no terms.
    """
    tables = SourceTables(spark, data_dir)
    return titled_neighbors(
        _embedding_neighbors(tables, k, encoder), latest_films(tables["movie_meta"])
    )


def approx_embedding_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBORS,
    recall: float = 0.96,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Find each film's approximate nearest neighbors by embedding, probing only the top few clusters.

    Scores are exact cosine similarities. ``recall`` is the target recall against exact search on a sample of films.
    """
    neighbors = as_neighbors(
        _embedding_neighbors(SourceTables(spark, data_dir), k, encoder, recall)
    )
    return neighbors.select(
        "meta_id", "neighbor_id", "rank", rank_key("score").alias("score")
    )


def similar_films_rerank(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBORS,
    scorer: PairScorer | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Retrieve each film's nearest neighbors by embedding, then rerank by scoring their titles against its full text.

    The default scorer uses token overlap. ``shortlist_rank`` is the rank before reranking.
    """
    tables = SourceTables(spark, data_dir)
    films = latest_films(tables["movie_meta"])
    candidates = _embedding_neighbors(tables, k, encoder)
    reranked = rerank(
        candidates,
        descriptions(films),
        films.select("meta_id", "title"),
        scorer or TokenOverlap(),
    )
    column_mapping = {
        "query_id": "meta_id",
        "item_id": "neighbor_id",
        "item_text": "neighbor_title",
    }
    renamed = reranked.withColumnsRenamed(column_mapping)
    return renamed.select(
        "meta_id",
        "rank",
        "neighbor_id",
        "neighbor_title",
        "shortlist_rank",
        "pair_score",
    )


def cross_encoder_rerank(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBORS,
    model_dir: str | None = None,
    batch_size: int = 64,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Rerank each film's candidates with a pretrained cross-encoder that scores (film text, candidate title) pairs.

    Uses the exported model in ``model_dir`` if given, otherwise the one in the source table ``text_models``.
    """
    scorer = pair_scorer(SourceTables(spark, data_dir), model_dir, batch_size)
    return similar_films_rerank(spark, data_dir, k, scorer, encoder)


def similar_films_on_request(
    spark: SparkSession,
    data_dir: str,
    film_ids: tuple[int, ...] | None = None,
    methods: tuple[str, ...] = TEXT_METHODS,
    k: int = N_NEIGHBORS,
    active_from: str = "2024-10-01",
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Find similar films for ``film_ids``, defaulting to the films with tags received on or after ``active_from``.

    All films are candidates. If a method finds no neighbors for a film, it returns one placeholder row with rank 0.
    """
    tables = SourceTables(spark, data_dir)
    if film_ids is None:
        tagged_ids = (
            tables["tag_events"]
            .filter(F.col("received_on") >= active_from)
            .select("movie_id")
            .distinct()
        )
        requests = tables["movie_links"].join(tagged_ids, "movie_id", "left_semi")
    else:
        requests = create_small_dataframe(spark, zip(film_ids), "meta_id bigint")
    films = latest_films(tables["movie_meta"])
    encoder = encoder or TokenVectorEncoder(tables["encoder_tokens"])
    neighbors = similar_on_request(
        requests, films, tables["stop_words"], encoder, methods, k
    )
    return neighbors.select(
        "meta_id", "method", "rank", "neighbor_id", "neighbor_title", "score"
    )


def corpus_text_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corpus: str | None = None,
    corpus_columns: tuple[str, ...] = ("doc_id", "text"),
    queries: str | None = None,
    query_columns: tuple[str, ...] = ("item_id", "text"),
    own_rows: bool = False,
    methods: tuple[str, ...] = SEARCH_METHODS,
    k: int = N_NEIGHBORS,
    encoder_dir: str | None = None,
    pair_model_dir: str | None = None,
    encoder: TextEncoder | None = None,
    scorer: PairScorer | None = None,
) -> DataFrame:
    """Index a corpus and return each query's top documents by TF-IDF, by sentence embedding and after reranking.

    ``corpus`` and ``queries`` are Parquet tables with the given id and text columns, defaulting to ``documents`` and
    ``benchmark`` in ``data_dir``; for ``overview_sample`` output, the columns are ``meta_id`` and ``overview``. With
    ``own_rows``, the corpus is queried against itself, excluding self-matches. Later calls reuse the index in
    ``output_dir``. Uses ``encoder`` and ``scorer`` if given, then the exported models in ``encoder_dir`` and
    ``pair_model_dir``, then the source table ``text_models``.
    """
    tables = SourceTables(spark, data_dir)
    corpus_df = spark.read.parquet(str(corpus or tables.path("documents"))).select(
        *corpus_columns
    )
    query_df = (
        None
        if own_rows
        else spark.read.parquet(str(queries or tables.path("benchmark"))).select(
            *query_columns
        )
    )
    if not encoder and {"embedding", "rerank"} & set(methods):
        encoder = sentence_encoder(tables, encoder_dir)
    if not scorer and "rerank" in methods:
        scorer = pair_scorer(tables, pair_model_dir)
    index = CorpusIndex(
        f"{output_folder(spark, output_dir)}/corpus_index",
        corpus_df,
        tables["stop_words"],
        encoder,
    )
    return index.search(query_df, methods, k, scorer).withColumnRenamed(
        "query_id", "item_id"
    )


def because_you_watched(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBORS
) -> DataFrame:
    """Recommend the nearest neighbors by description of each user's favourite movie, excluding already rated movies.

    The favourite, ``anchor_id``, is the user's highest-rated movie with a description, with ties broken by recency.
    """
    tables = SourceTables(spark, data_dir)
    movies = catalog_films(
        tables["movies"], tables["movie_links"], tables["movie_meta"]
    )
    neighbors = similar_descriptions(
        descriptions(movies, "movie_id"),
        TokenVectorEncoder(tables["encoder_tokens"]),
        k,
    )
    return like_favourite(valid_ratings(tables["ratings"]), neighbors)


def text_method_overlap(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBORS
) -> DataFrame:
    """Compare the TF-IDF and embedding neighbors of each film that has an overview.

    ``overlap`` is the Jaccard similarity of the two neighbor sets.
    """
    tables = SourceTables(spark, data_dir)
    hits_by_method = run_concurrently(
        spark,
        lambda: sparse.nearest_documents(_tfidf_vectors(tables, "overview"), k),
        lambda: _embedding_neighbors(tables, k),
    )
    comparison = compare_ranked_lists(
        *map(as_neighbors, hits_by_method), "meta_id", "neighbor_id"
    )
    films = latest_films(
        tables["movie_meta"].selectExpr(
            "meta_id", "fetched_at", "overview IS NOT NULL AS described"
        )
    )
    return (
        films.filter("described")
        .join(comparison, "meta_id", "left")
        .fillna(0)
        .selectExpr(
            "meta_id", "n_left AS n_tfidf", "n_right AS n_embedding", "n_shared"
        )
        .withColumn(
            "overlap", F.expr("try_divide(n_shared, n_tfidf + n_embedding - n_shared)")
        )
    )


def search_cost_report(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBORS, id_divisor: int = 1
) -> DataFrame:
    """Measure the cost of exact TF-IDF and embedding search, to help size shards or choose an approximate search.

    Reports the number of films with results, the total number of neighbors (``n_listed``) and the ``search.costs``
    metrics. Without pruning, there would be one visit per film and shard, and one dot product per pair of films. Only
    films whose id is divisible by ``id_divisor`` are queried, but all films remain candidates.
    """
    tables = SourceTables(spark, data_dir)
    ids = (
        None
        if id_divisor == 1
        else tables["movie_meta"]
        .select("meta_id")
        .filter(F.col("meta_id") % id_divisor == 0)
    )
    texts = descriptions(latest_films(tables["movie_meta"]))
    encoder = TokenVectorEncoder(tables["encoder_tokens"])
    searches = {
        "tfidf": lambda costs: sparse.nearest_documents(
            _tfidf_vectors(tables, "overview"), k, ids, costs
        ),
        "embedding": lambda costs: similar_descriptions(
            texts, encoder, k, only=ids, costs=costs
        ),
    }

    def measure_search_cost(method: str) -> tuple:
        costs = SearchCosts(spark)
        n_films, n_listed = (
            searches[method](costs).selectExpr("count_if(rank = 1)", "count(*)").first()
        )
        return method, n_films, n_listed, *[costs.totals[name] for name in COST_METRICS]

    schema = ", ".join(
        [
            "method string",
            *[f"n_{name} bigint" for name in ("films", "listed", *COST_METRICS)],
        ]
    )
    rows = run_concurrently(
        spark, *[partial(measure_search_cost, method) for method in searches]
    )
    return create_small_dataframe(spark, [row for row in rows if row[1]], schema)


def stored_vector_neighbors(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBORS
) -> DataFrame:
    """Find nearest neighbors by cosine similarity among stored embeddings of the same dimension.

    Vectors that are null, empty or all zeros, or that contain a non-finite value, are excluded.
    """
    vectors = SourceTables(spark, data_dir)["embeddings"]
    dim_counts = vectors.groupBy(F.array_size("embedding").alias("length")).count()
    dim_rows = collect_at_most(
        dim_counts.filter("length > 0 AND count > 1"),
        MAX_VECTOR_LENGTHS,
        "vector lengths",
    )
    valid_vectors = vectors.filter(is_finite_nonzero("embedding"))
    vectors_by_dim = [
        valid_vectors.filter(f"array_size(embedding) = {dim}") for dim, _ in dim_rows
    ]
    hit_dfs = run_concurrently(
        spark, *[partial(dense.nearest_neighbors, df, k) for df in vectors_by_dim]
    )
    hits = (
        reduce(DataFrame.unionByName, hit_dfs)
        if hit_dfs
        else create_small_dataframe(spark, [], HIT_SCHEMA)
    )
    return as_neighbors(hits).withColumnRenamed("meta_id", "vec_id")


def _tfidf_vectors(
    tables: SourceTables, column: str, formula: str = "smooth", max_df: float = 1.0
) -> DataFrame:
    texts = latest_films(tables["movie_meta"]).select("meta_id", column)
    return own_vectors(texts, tables["stop_words"], formula, max_df)


def _embedding_neighbors(
    tables: SourceTables,
    k: int,
    encoder: TextEncoder | None = None,
    recall: float = 1.0,
) -> DataFrame:
    texts = descriptions(latest_films(tables["movie_meta"]))
    return similar_descriptions(
        texts, encoder or TokenVectorEncoder(tables["encoder_tokens"]), k, recall
    )
