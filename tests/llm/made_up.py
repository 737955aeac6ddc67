"""Test document generators. All texts in this module, including the malformed ones, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from matinee.runtime.arrays import create_small_dataframe

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si tu".split(),
    "bb": "sch berg ung keit zw pf öl üb".split(),
    "cc": "ма ко ли ту не ра ши ду".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's 'RE 'rx we'll 'l !'s ''d 12½ <|endoftext|>'ve<|startoftext|>",
    "İΣΑΣ ΟΔΟΣ café ẞ Ǆ 物語 🎬👩‍👩‍👧 가",
    "nul\x00byte \x1c\x85\xa0 　 spaces   \n\n  end ",
    "x" * 70_000,
    "ab " * 30_000,
]


def prose(random: Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions. An edit may be a no-op."""
    words = text.split()
    for _ in range(n_edits):
        index = random.randrange(len(words))
        words[index : index + random.randint(0, 1)] = prose(
            random, random.randint(len(words) < 2, 1)
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of texts, using each text's index as its ``doc_id``."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)
