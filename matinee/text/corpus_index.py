"""A persistent index over any text corpus, with TF-IDF search, embedding search and reranking."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numbers import rank_key
from matinee.operators.profiling import require_unique_key
from matinee.runtime.scratch import materialize
from matinee.runtime.tasks import run_concurrently
from matinee.search import dense, sparse
from matinee.sources.lineage import content_digest
from matinee.sources.stored import StoredTable
from matinee.text.encoders import TextEncoder, repartition_for_encoding
from matinee.text.rerank import PairScorer, TokenOverlap, rerank
from matinee.text.tfidf import Corpus, TfidfModel

SEARCH_METHODS = ("tfidf", "embedding", "rerank")


class CorpusIndex:
    """The vocabulary, term weights and embeddings for a table of (integer id, text), persisted in ``folder``.

    Each is built lazily on first use and reused until the texts, stop words or encoder it depends on change.
    Rows with null text are dropped, and duplicate ids raise an error.
    """

    def __init__(
        self,
        folder: str,
        texts: DataFrame,
        stop_words: DataFrame,
        encoder: TextEncoder | None = None,
    ):
        self.spark = texts.sparkSession
        self.folder = folder
        self.texts = _non_null_documents(texts)
        self.stop_words = stop_words
        self.encoder = encoder

    def search(
        self,
        queries: DataFrame | None = None,
        methods: Sequence[str] = SEARCH_METHODS,
        k: int = 30,
        scorer: PairScorer = TokenOverlap(),
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``query_id``, ``method``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` has the same schema as the corpus. If omitted, every document is a query and self-matches are
        excluded. 'tfidf' considers documents that share a term with the query, 'embedding' considers all documents
        with a vector, and 'rerank' reorders the embedding results by ``scorer``. Ties are broken by ascending id.
        """
        if not methods or not set(methods) <= set(SEARCH_METHODS):
            raise ValueError(f"methods must be among {SEARCH_METHODS}, not {methods!r}")
        valid_queries, _ = run_concurrently(
            self.spark, lambda: _validate_queries(queries), lambda: self._digest
        )

        def search_sparse() -> dict[str, DataFrame]:
            return (
                {"tfidf": self._by_terms(valid_queries, k)}
                if "tfidf" in methods
                else {}
            )

        def search_dense() -> dict[str, DataFrame]:
            if "rerank" not in methods:
                return (
                    {"embedding": self._by_vectors(valid_queries, k)}
                    if "embedding" in methods
                    else {}
                )
            candidates = materialize(self._by_vectors(valid_queries, k))
            scored = rerank(
                candidates,
                self.texts if valid_queries is None else valid_queries,
                self.texts,
                scorer,
            )
            rank_window = Window.partitionBy("query_id").orderBy(
                rank_key("pair_score").desc(), "item_id"
            )
            reranked = scored.withColumns(
                {"rank": F.row_number().over(rank_window), "score": F.col("pair_score")}
            )
            return {"embedding": candidates, "rerank": reranked}

        hits = ChainMap(*run_concurrently(self.spark, search_sparse, search_dense))
        columns = [
            "query_id",
            "method",
            "rank",
            F.col("item_id").alias("doc_id"),
            rank_key("score").alias("score"),
        ]
        results = [
            hits[name].withColumn("method", F.lit(name)).select(columns)
            for name in dict.fromkeys(methods)
        ]
        return reduce(DataFrame.union, results)

    def _by_terms(self, queries: DataFrame | None, k: int) -> DataFrame:
        lineage = {"texts": self._digest, "stop_words": content_digest(self.stop_words)}
        model = TfidfModel(
            self._stored(
                "vocabulary",
                lineage,
                lambda: TfidfModel.fit(self._tokenized).vocabulary,
            )
        )
        documents = self._stored(
            "term_weights", lineage, lambda: model.vectors(self._tokenized)
        )
        if queries is None:
            return sparse.nearest_documents(documents, k)
        return sparse.best_matches(
            model.vectors(Corpus.of(queries, self.stop_words)),
            documents,
            k,
            stored=True,
        )

    def _by_vectors(self, queries: DataFrame | None, k: int) -> DataFrame:
        if self.encoder is None:
            raise ValueError("a search by embedding needs an encoder")
        lineage = {"texts": self._digest, "encoder": self.encoder.name}
        documents = self._stored(
            "vectors", lineage, lambda: self._embedded(self._documents)
        )
        if queries is None:
            return dense.nearest_neighbors(documents, k)
        return dense.top_k_by_cosine(self._embedded(queries), documents, k)

    def _embedded(self, texts: DataFrame) -> DataFrame:
        vectors = self.encoder.embed(
            repartition_for_encoding(texts, "doc_id", texts.count()),
            "doc_id",
            {"vector": "text"},
        )
        return vectors.filter("array_max(vector) > 0 OR array_min(vector) < 0")

    def _stored(
        self, name: str, lineage: dict[str, str], build: Callable[[], DataFrame]
    ) -> DataFrame:
        table = StoredTable(self.spark, f"{self.folder}/{name}")
        return (
            table.read() if table.notes() == lineage else table.write(build(), lineage)
        )

    @cached_property
    def _digest(self) -> str:
        return content_digest(self.texts)

    @cached_property
    def _documents(self) -> DataFrame:
        require_unique_key(self.texts, ["doc_id"])
        return self.texts

    @cached_property
    def _tokenized(self) -> Corpus:
        return Corpus.of(self._documents, self.stop_words)


def _non_null_documents(texts: DataFrame) -> DataFrame:
    return (
        texts.toDF("doc_id", "text")
        .selectExpr("bigint(doc_id)", "string(text)")
        .filter("text IS NOT NULL")
    )


def _validate_queries(queries: DataFrame | None) -> DataFrame | None:
    if queries is None:
        return None
    distinct_queries = materialize(_non_null_documents(queries).distinct())
    require_unique_key(distinct_queries, ["doc_id"])
    return distinct_queries
