"""Text expressions: word tokens, genre lists and token overlap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a sequence of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: str) -> Column:
    """Lowercase and tokenize the text, preserving order and duplicates. Null gives an empty array."""
    return F.expr(
        f"regexp_extract_all(lower(coalesce({text}, '')), r'{TOKEN_PATTERN}', 0)"
    )


def parse_genres(genres: str) -> Column:
    """Split a pipe-delimited list into sorted, distinct, non-empty values, untrimmed. Null gives an empty array."""
    return F.expr(
        f"sort_array(array_distinct(array_remove(split(coalesce({genres}, ''), '[|]'), '')))"
    )


def concat_title_overview(title: str = "title", overview: str = "overview") -> Column:
    """Concatenate the title and overview with a space. Returns null if either is null."""
    return F.expr(f"concat({title}, ' ', {overview})")


def jaccard(left: str, right: str) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays. Returns 0 if both are empty."""
    intersection_size = f"size(array_intersect({left}, {right}))"
    return F.expr(
        f"{intersection_size} / greatest(size({left}) + size({right}) - {intersection_size}, 1)"
    )
