"""Compare jobs with their reference SQL, and run every job and stage on edge-case tables."""

from random import Random

import pytest

import corpus_pipeline
from matinee.llm import bpe, jobs, jobs_sql, sentence_pieces
from matinee.llm.alignment import align_tokens
from matinee.llm.corpus import read_table
from matinee.llm.extraction import extract_main_text
from matinee.llm.language import fit_language_model, identify_language
from matinee.llm.quality import extract_quality_features
from matinee.llm.substrings import remove_duplicate_substrings
from matinee.llm.token_counts import count_tokens
from matinee.llm.token_links import compute_link_statistics
from matinee.llm.vocabularies import vocabulary_path
from matinee.runtime.arrays import create_small_dataframe
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, prose

EXPECTED_SQL = {
    jobs.substring_dedup: jobs_sql.SUBSTRING_DEDUP_SQL,
    jobs.jaccard_groups: jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_OVERLAP_SQL,
}
JOBS = [
    *EXPECTED_SQL,
    jobs.metadata_shards,
    jobs.bpe_round_trip,
    jobs.document_token_counts,
    jobs.language_id,
    jobs.page_texts,
    jobs.quality_scores,
    jobs.quality_rules,
    jobs.piece_round_trip,
    jobs.tokenizer_alignment,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "doc version row _row _0 N_Words n_removed group size ids features score cuts_0 blocks_0 a.b".split()
CONFLICTING_COLUMNS += "a_ids links row_no rest pair n_best".split()


def name_of(job) -> str:
    return job.__name__


def write_tables(spark, data_dir, with_rows: bool) -> str:
    rng = Random(0)
    duplicate_text = prose(rng, 50)
    leaked_text = prose(rng, 30, "bb")
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, duplicate_text),
        (20, duplicate_text),
        (21, duplicate_text),
        (22, leaked_text),
        (-(2**63), prose(rng, 20_000)),
    ]
    texts += [
        (None, prose(rng, 40)),
        (None, None),
        (23, prose(rng, 40)),
        (23, prose(rng, 40)),
    ]
    tables = {
        "documents": (
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            [
                (
                    doc_id,
                    text,
                    *(("aa", "web", len(text or "")) if doc_id else [None] * 3),
                )
                for doc_id, text in texts
            ],
        ),
        "pages": (
            "page_id bigint, url string, html string",
            [(page_id, None, text) for page_id, text in texts],
        ),
        "labels": (
            "doc_id bigint, quality int",
            [(20, 1), (20, 1), (3, 0), (4, None), (None, 0)],
        ),
        "benchmark": (
            "item_id bigint, text string",
            [(1, leaked_text), (1, leaked_text), (None, None)],
        ),
    }
    for name, (schema, rows) in tables.items():
        df = create_small_dataframe(spark, rows * with_rows, schema)
        df.selectExpr(
            "*", *[f"'mine' AS `{column}`" for column in CONFLICTING_COLUMNS]
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd_corpus"), with_rows=True)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"), with_rows=False)


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=name_of)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_same_rows(
        job(spark, medium_dir).toArrow(), run_sql(medium_dir, EXPECTED_SQL[job])
    )


@pytest.mark.parametrize("job", JOBS, ids=name_of)
def test_job_handles_edge_case_rows_and_empty_input(
    spark, odd_corpus, empty_corpus, job
):
    result_df, empty_df = (
        job(spark, data_dir).drop("url", "grown_shard")
        for data_dir in (odd_corpus, empty_corpus)
    )
    rows = result_df.collect()
    ids = read_table(spark, odd_corpus, "documents").select("doc_id").collect()
    assert sorted(str(row[0]) for row in rows) == sorted(str(row[0]) for row in ids)
    assert {row[0] for row in rows if None in list(row[1:])} == (
        {None} if job is jobs.jaccard_groups else set()
    )
    assert len({row for row in rows if row[0] == 20}) == (
        2 if job is jobs.metadata_shards else 1
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_extra_columns_are_preserved_and_conflicting_columns_are_replaced(
    spark, odd_corpus
):
    docs_df, pages_df = (
        read_table(spark, odd_corpus, name) for name in ("documents", "pages")
    )
    aligned_df = align_tokens(
        docs_df, *map(vocabulary_path, jobs.ALIGNED_VOCABULARIES), ("a_ids", "links")
    )
    for result_df, replaced_columns in [
        (aligned_df, {"a_ids", "links"}),
        (compute_link_statistics(aligned_df).documents, {"a_ids", "links", "n_best"}),
        (
            sentence_pieces.encode(docs_df, vocabulary_path(jobs.PIECE_VOCABULARY)),
            {"ids"},
        ),
        (remove_duplicate_substrings(docs_df), {"N_Words", "n_removed"}),
        (bpe.encode(docs_df, vocabulary_path(jobs.ENCODING_VOCABULARY)), {"ids"}),
        (count_tokens(docs_df, vocabulary_path(jobs.COUNTING_VOCABULARY)), set()),
        (identify_language(docs_df, fit_language_model(docs_df)), {"score"}),
        (extract_quality_features(docs_df), {"features"}),
        (extract_main_text(pages_df), set()),
    ]:
        assert {
            name
            for name, value in result_df.first().asDict().items()
            if value == "mine"
        } == set(CONFLICTING_COLUMNS) - replaced_columns


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, odd_corpus, name, stage
):
    docs_df = read_table(spark, odd_corpus, "documents")
    result_df = stage(spark, docs_df, odd_corpus)
    ids = [row.doc_id for row in result_df.collect()]
    expected_counts = {
        "quality_rules": (0, 2, 1, 1),
        "near_duplicates": (1, 1, 0, 1),
        "substring_dedup": (1, 2, 0, 1),
        "decontamination": (1, 2, 1, 0),
    }
    assert result_df.dtypes == docs_df.dtypes and ids.count(23) == 2
    assert tuple(map(ids.count, (0, 20, 21, 22))) == expected_counts[name]


def test_final_stage_encodes_all_edge_case_rows(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus, "documents")
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, odd_corpus)
    decoded_df = bpe.decode(encoded_df, vocabulary_path(jobs.ENCODING_VOCABULARY))
    texts = [(row.doc_id, row.text or "") for row in docs_df.collect()]
    assert sorted(
        [(row.doc_id, row.decoded.decode()) for row in decoded_df.collect()], key=str
    ) == sorted(texts, key=str)


def test_pipeline_handles_empty_input(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_pipeline_matches_brute_force(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    benchmark_items = read_table(spark, medium_dir, "benchmark").collect()
    filtered_ids = sorted(
        row.doc_id
        for row in jobs.quality_rules(spark, medium_dir).filter("kept").collect()
    )
    groups = brute_force.near_copy_groups(
        [texts[doc_id] for doc_id in filtered_ids], 0.8, 5
    )
    canonical_ids = [
        filtered_ids[index]
        for index, _, canonical_index in groups
        if index == canonical_index
    ]
    deduped_words = dict(
        zip(
            canonical_ids,
            brute_force.remove_repeated_spans(
                [texts[doc_id] for doc_id in canonical_ids], 20
            ),
        )
    )
    overlaps = {
        doc_id: brute_force.overlap(b" ".join(words).decode(), benchmark_items, 13)
        for doc_id, words in deduped_words.items()
    }
    expected = {
        doc_id: deduped_words[doc_id]
        for doc_id, (n_words, matched, _) in overlaps.items()
        if 20 * len(matched) < n_words
    }

    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, medium_dir),
        vocabulary_path(jobs.ENCODING_VOCABULARY),
    )
    assert {row.doc_id: row.decoded.split() for row in decoded_df.collect()} == expected
    assert (
        len(texts)
        > len(filtered_ids)
        > len(canonical_ids)
        > len(expected)
        > len(texts) / 2
    )
