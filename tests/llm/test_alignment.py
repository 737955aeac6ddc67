"""Check token alignment and link counts against a naive reference built on both tokenizer libraries."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matinee.llm import jobs
from matinee.llm.alignment import (
    Alignment,
    align_texts,
    align_tokens,
    find_shared_boundaries,
)
from matinee.llm.byte_tokenizers import load_tokenizer
from matinee.llm.corpus import read_table
from matinee.llm.token_links import compute_link_statistics
from matinee.llm.token_lists import from_lists
from matinee.llm.vocabularies import parse_ranks, vocabulary_path
from matinee.runtime.arrays import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose

FRAGMENTS = [
    *"'strvlemd \n\t!.7é́Σİ物🎬\x85\x1c",
    "the",
    "ing",
    "tion",
    "  ",
    "====",
    "<|endoftext|>",
    "</s>",
    "2024",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


def paths() -> list[str]:
    return [vocabulary_path(name) for name in jobs.ALIGNED_VOCABULARIES]


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(paths()[0])
    b_tokenizer = SentencePieceProcessor(model_file=paths()[1])
    a_tokenizer.encode_special_tokens = True
    ranks = parse_ranks(Path(vocabulary_path("byte_bpe_50k.tiktoken")).read_bytes())
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            b_tokenizer.id_to_piece(list(range(b_tokenizer.vocab_size())))
        )
    ]
    return (
        a_tokenizer,
        b_tokenizer,
        {rank: token for token, rank in ranks.items()},
        b_bytes,
    )


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a_tokenizer, b_tokenizer, *vocabs = libraries()
    if not text:
        return []
    encodings = a_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, b_tokenizer.encode(text)
    token_bytes = [
        [vocab[token_id] for token_id in ids] for ids, vocab in zip(encodings, vocabs)
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        group_index = 0
        for token_id, end in zip(encodings[side], end_offsets[side]):
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def format_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_rows(texts: list[str | None]) -> list[tuple]:
    groups_per_doc = list(map(plain_groups, texts))
    links_per_doc = []
    for groups in groups_per_doc:
        links_per_doc.append(Counter())
        for a_ids, b_ids in groups:
            for (a, n_a), (b, n_b) in product(
                Counter(a_ids).items(), Counter(b_ids).items()
            ):
                links_per_doc[-1][a, b] += n_a * n_b
    doc_freq = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freq = Counter()
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * doc_freq[pair] for pair, n in links.items()),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, (groups, links) in enumerate(zip(groups_per_doc, links_per_doc))
    ]


def make_links_df(spark, alignments: list[tuple]):
    token_lists = (
        from_lists(pa.array(column, pa.list_(pa.int32())))
        for column in zip(*alignments)
    )
    return create_small_dataframe(
        spark, zip(Alignment(*token_lists).column("links")), "links binary"
    )


@settings(max_examples=300)
@given(TEXTS)
def test_alignment_groups_match_reference(texts):
    tokenizers = [
        load_tokenizer(Path(path).read_bytes(), path.endswith(".json"))
        for path in paths()
    ]
    groups = align_texts(pa.array(texts), *tokenizers).column("groups")
    assert groups.to_pylist() == [format_groups(plain_groups(text)) for text in texts]


@given(st.sets(st.integers(1, 299)), st.sets(st.integers(1, 299)), st.booleans())
def test_bisection_finds_all_shared_boundaries(a_ends, b_ends, interleaved):
    if interleaved:
        a_ends, b_ends = a_ends | set(range(1, 300, 2)), b_ends | set(range(2, 300, 2))
    bounds = [np.array([0, *sorted(ends), 300]) for ends in (a_ends, b_ends)]
    indices = find_shared_boundaries(
        *bounds, *(np.array([0, len(offsets) - 1]) for offsets in bounds)
    )
    assert (
        bounds[0][indices[0]].tolist()
        == bounds[1][indices[1]].tolist()
        == [0, *sorted(a_ends & b_ends), 300]
    )


@pytest.mark.parametrize(
    "max_bytes", [None, 100_000, 1], ids=["broadcast", "partly joined", "all joined"]
)
def test_alignment_job_matches_brute_force(
    spark, small_dir, tmp_path, set_shard_bytes, max_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ mark",
        *[prose(Random(0), 50)] * 3,
        prose(Random(1), 20_000, "cc"),
    ]
    texts += [row.text for row in read_table(spark, small_dir, "documents").collect()]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    if max_bytes:
        set_shard_bytes(max_bytes)
    result_df = jobs.tokenizer_alignment(spark, tmp_path)
    assert {dtype for _, dtype in result_df.dtypes[:-1]} == {"bigint"}
    assert sorted(result_df.collect()) == reference_rows(texts)


def test_align_tokens_returns_token_ids_and_group_sizes(spark):
    (row,), groups = align_tokens(
        documents(spark, [EDGE_CASE_TEXTS[5]]), *paths()
    ).collect(), plain_groups(EDGE_CASE_TEXTS[5])
    assert [row.a_ids, row.b_ids] == [
        [token_id for group in groups for token_id in group[side]] for side in (0, 1)
    ]
    assert list(zip(row.a_sizes, row.b_sizes)) == [
        tuple(map(len, group)) for group in groups
    ]


def test_pairs_are_counted_once_per_row_and_all_ties_are_marked_best(spark):
    repeated_pair = ([7, 7], [1, 1], [1, 1], [1, 1])
    many_to_many = ([7, 70_000], [2, 3], [2], [2])
    rows = [
        repeated_pair,
        repeated_pair,
        many_to_many,
        many_to_many,
        ([7], [4], [1], [1]),
        (None, None, None, None),
    ]
    pairs_df, scored_df = compute_link_statistics(make_links_df(spark, rows))
    best_pairs = [(a, b, 2, True) for a, b in [(7, 1), *product([7, 70_000], [2, 3])]]
    assert sorted(pairs_df.collect()) == sorted([*best_pairs, (7, 4, 1, False)])
    assert sorted(scored_df.collect()) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 2, 4),
        (2, 2, 4),
        (4, 4, 8),
        (4, 4, 8),
    ]


def test_large_group_is_counted_without_materializing_links(spark):
    links_df = make_links_df(
        spark, [([5] * 300_000, [6] * 400_000, [300_000], [400_000])]
    )
    assert compute_link_statistics(links_df).documents.collect() == [
        (120_000_000_000,) * 3
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(
            documents(spark, []), vocabulary_path(jobs.COUNTING_VOCABULARY), paths()[1]
        )
