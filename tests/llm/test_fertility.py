import base64
import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from matinee.llm import jobs
from matinee.llm.corpus import read_table
from matinee.llm.fertility import QualityRules, apply_quality_rules, drop_low_quality
from matinee.llm.vocabularies import BYTE_LEVEL_PATTERN, parse_ranks, vocabulary_path
from matinee.runtime.arrays import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, documents, prose


@pytest.fixture(scope="module")
def vocabularies():
    return [vocabulary_path(name) for name in jobs.FERTILITY_VOCABULARIES]


def test_base_counts_match_brute_force_and_clean_documents_are_kept(
    spark, medium_dir, tmp_path
):
    docs_df = read_table(spark, medium_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    borderline = [
        f"a b c d e {prose(Random(0), n_words)} a b c d e" for n_words in (39, 40)
    ]
    edge_cases = [
        (-1 - i, text, None)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *borderline, "x\n \nx\r\n \nx\n#|<"]
        )
    ]
    docs_df = docs_df.union(
        create_small_dataframe(
            spark, edge_cases, "doc_id bigint, text string, lang string"
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.quality_rules(spark, tmp_path).collect()
    texts = dict(docs_df.drop("lang").collect())
    assert len(rows) == len(texts)
    for row in rows:
        assert row[1:6] == brute_force.base_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept is False or not row.base_failed
    labels = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_fertility_metrics_match_reference_tokenizers(spark, vocabularies):
    text = "Ein Bär sah 物語 und 𓀀 am Fluß, am Fluß"
    sp_tokenizer = sentencepiece.SentencePieceProcessor(model_file=vocabularies[0])
    ranks = parse_ranks(Path(vocabularies[1]).read_bytes())
    encoding = tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    (row,) = apply_quality_rules(documents(spark, [text]), vocabularies).collect()
    for metrics, ids in zip(
        row.fertility, [sp_tokenizer.encode(text), encoding.encode_ordinary(f" {text}")]
    ):
        entropy = -sum(
            count / len(ids) * math.log(count / len(ids), len(ids))
            for count in Counter(ids).values()
        )
        assert metrics.chars_per_token == pytest.approx(row.word_chars / len(ids))
        assert metrics.entropy == pytest.approx(entropy)
        n_collisions = sum(left == right for left, right in combinations(ids, 2))
        assert metrics.collision_rate == pytest.approx(
            n_collisions / math.comb(len(ids), 2)
        )
        assert metrics.fallback_share >= 3 / len(ids)
    assert row.script == "LATIN"


def test_quality_bands_are_per_language_and_unaffected_by_duplicates(
    spark, vocabularies
):
    random = Random(1)
    clean = [
        (prose(random, random.randint(30, 400), lang), lang)
        for lang in SYLLABLES
        for _ in range(150)
    ]
    # Synthetic noise: base64 data, words with corrupt characters, and low-diversity text.
    noise = [
        " ".join(base64.b64encode(random.randbytes(9)).decode() for _ in range(200)),
        " ".join(f"{word}" for word in prose(random, 200).split()),
        " ".join(
            random.choices(["lo", "mi", "nu", "pe", "ra", "si", "tu", "ka"], k=150)
        ),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*clean, *[(text, "aa") for text in noise] * 40])
    ]
    filtered_df = drop_low_quality(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, lang string"),
        vocabularies,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean))
    )


def test_drops_lists_of_ordinary_words(spark, medium_dir, vocabularies):
    docs_df = read_table(spark, medium_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    random = Random(3)
    texts = [
        row.text for row in docs_df.filter("lang = 'en' AND text IS NOT NULL").collect()
    ]
    words = sorted({word for text in texts for word in text.split() if word.isalpha()})
    # Synthetic menus with token lengths similar to prose.
    menus = [
        (-1 - i, " | ".join(random.sample(words, 40 + i)), "en") for i in range(10)
    ]
    combined_df = docs_df.union(
        create_small_dataframe(spark, menus, "doc_id bigint, text string, lang string")
    )
    assert drop_low_quality(combined_df, vocabularies).filter("doc_id < 0").count() == 0


def test_keeps_long_document_among_short_documents(spark, vocabularies):
    random = Random(2)
    docs_df = documents(
        spark, [*[prose(random, 12) for _ in range(100)], prose(random, 300)]
    )
    assert drop_low_quality(docs_df, vocabularies).filter("doc_id = 100").count() == 1


def test_handles_word_over_one_million_characters(spark, vocabularies):
    assert (
        apply_quality_rules(documents(spark, ["\xa0" * 1_200_000]), vocabularies)
        .first()
        .word_chars
        == 1_200_000
    )


def test_keeps_rare_languages_and_drops_noise_even_when_it_dominates(
    spark, vocabularies
):
    random = Random(4)
    english_words = "the house stood near a river where people often walked in summer and children played till dusk".split()

    def make_base64_text() -> str:
        return " ".join(
            base64.b64encode(random.randbytes(9)).decode() for _ in range(80)
        )

    def make_unicode_text(first_codepoint: int, count: int) -> str:
        return " ".join(
            "".join(chr(first_codepoint + random.randrange(count)) for _ in range(4))
            for _ in range(80)
        )

    # Synthetic texts. Base64 noise is 30% of one language and 60% of another; the hieroglyph text has no peers.
    clean = [
        (" ".join(random.choices(english_words, k=80)), lang)
        for lang in ("en", "eo")
        for _ in range(140)
    ]
    clean += [
        (prose(random, 80), f"rare {count}")
        for count in (1, 2, 19, 20)
        for _ in range(count)
    ]
    clean += [(prose(random, 80), None), (make_unicode_text(0x1200, 70), "am")]
    noise = [
        (make_base64_text(), lang)
        for lang, count in (("en", 60), ("eo", 210), (None, 1))
        for _ in range(count)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*clean, *noise, (make_unicode_text(0x13000, 900), "xx")]
        )
    ]
    filtered_df = drop_low_quality(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, lang string"),
        vocabularies,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean))
    )


def test_kept_flag_matches_reference_implementation(spark, medium_dir, vocabularies):
    docs_df = read_table(spark, medium_dir, "documents")
    rules = QualityRules()
    rows = (
        apply_quality_rules(docs_df, vocabularies)
        .join(docs_df.select("doc_id", "lang"), "doc_id")
        .collect()
    )

    def passes_fixed_thresholds(row) -> bool:
        return not row.base_failed and any(
            chars_per_token * row.word_bytes / row.word_chars >= 1.4
            and fallback_share <= 0.5
            and collision_rate <= 0.1
            for chars_per_token, fallback_share, _, collision_rate in row.fertility
        )

    def get_group_key(row) -> tuple:
        return row.lang, row.script, min(row.n_words + 1, 256).bit_length()

    def is_within_bands(row) -> bool:
        q1, median, q3 = np.percentile(
            np.round([metrics for _, *metrics in peers[get_group_key(row)]], 3),
            [25, 50, 75],
            0,
        )
        tolerance_scale = math.sqrt(
            1
            + rules.short_words / row.n_words
            + rules.few_peers / len(peers[get_group_key(row)])
        )
        min_lower_margin = [
            [0.2 * chars_per_token, math.inf, 0.07, math.inf]
            for chars_per_token in median[:, 0]
        ]
        min_upper_margin = [
            [0.4 * chars_per_token, 0.1, math.inf, 0.025]
            for chars_per_token in median[:, 0]
        ]
        margin = rules.reach * np.minimum(median - q1, q3 - median)
        deviation = (np.array(row.fertility) - median) / tolerance_scale
        return (-np.maximum(margin, min_lower_margin) <= deviation).all() and (
            deviation <= np.maximum(margin, min_upper_margin)
        ).all()

    peers = defaultdict(set)
    for row in filter(passes_fixed_thresholds, rows):
        peers[get_group_key(row)].add((row.word_chars, *row.fertility))
    assert [row.kept for row in rows] == [
        passes_fixed_thresholds(row) and is_within_bands(row) for row in rows
    ]


def test_script_tie_break_prefers_latin_then_alphabetical_order(spark, vocabularies):
    result_df = apply_quality_rules(
        documents(spark, ["да ab", "αβ да", "12"]), vocabularies
    ).orderBy("doc_id")
    assert [row.script for row in result_df.collect()] == ["LATIN", "CYRILLIC", "LATIN"]
