"""The main text of web pages, by shallow features of their text blocks (Kohlschütter, Fankhauser and Nejdl, 2010).

Python only cuts a page into blocks. Their features, and the decision tree that was fitted to them on labelled pages,
are SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import annotate, repartition_small_table, unique_column_name
from matinee.llm.html_blocks import BLOCK_TYPE, extract_text_blocks
from matinee.llm.html_examples import generate_example_pages
from matinee.llm.samples import stratified_sample
from matinee.llm.spans import to_python_strings
from matinee.runtime.arrays import to_matrix

# Each feature of block ``b``, which is number ``i`` of the array ``{blocks}``. A missing neighbour counts as -1.
FEATURES = {
    "words": "b.words",
    "link_density": "b.link_density",
    "previous_words": "coalesce(get({blocks}, i - 1).words, -1)",
    "previous_link_density": "coalesce(get({blocks}, i - 1).link_density, -1)",
    "next_words": "coalesce(get({blocks}, i + 1).words, -1)",
    "next_link_density": "coalesce(get({blocks}, i + 1).link_density, -1)",
    "group_share": "b.group_share",
    "is_heading": "int(b.is_heading)",
    "is_prose": "int(b.is_prose)",
    "is_item": "int(b.is_item)",
    "region": "b.region",
}


@dataclass(frozen=True)
class Split:
    """A node of a decision tree. A leaf is a boolean: whether the block is main text."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def fit_block_tree(
    labelled_pages: DataFrame,
    max_depth: int = 8,
    min_leaf: int = 8,
    max_blocks: int = 100_000,
) -> Split | bool:
    """Learn from pages with their ``html`` and their ``main_text``, whose lines are the blocks to keep.

    The tree is grown by Gini impurity on a sample of at most ``max_blocks`` blocks. Without any, it keeps everything.
    """
    pages = _with_blocks(
        labelled_pages.selectExpr("xxhash64(html) AS page", "main_text", "html"),
        "blocks",
    )
    features = ", ".join(
        f"double({sql.format(blocks='blocks')})" for sql in FEATURES.values()
    )
    example = (
        f"'' AS stratum, xxhash64(page, i) AS draw, array({features}) AS features, "
        r"array_contains(split(coalesce(main_text, ''), '\n'), b.text) AS is_main"
    )
    sample = stratified_sample(
        pages.selectExpr(f"inline(transform(blocks, (b, i) -> struct({example})))"),
        max_blocks,
    )
    return not len(sample) or _grow_tree(
        to_matrix(sample["features"]), sample["is_main"].to_numpy(), max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Replace ``html`` by ``text``: the blocks that ``tree`` keeps, in page order, one on each line.

    The default tree is fitted on ``example_pages``. A null or empty page, or one without main text, gives "".
    """
    tree = (
        fit_block_tree(generate_example_pages(pages.sparkSession))
        if tree is None
        else tree
    )
    blocks = unique_column_name(pages, "blocks")
    kept = f"filter({blocks}, (b, i) -> {_tree_to_sql(tree).format(blocks=blocks)})"
    return (
        _with_blocks(repartition_small_table(pages), blocks)
        .withColumn("text", F.array_join(F.expr(kept)["text"], "\n"))
        .drop(blocks)
    )


def _with_blocks(pages: DataFrame, name: str) -> DataFrame:
    def compute(column: pa.Array) -> list:
        return [
            [
                extract_text_blocks(html.removeprefix("\N{BYTE ORDER MARK}"))
                for html in to_python_strings(column)
            ]
        ]

    return annotate(pages, compute, f"{name} array<{BLOCK_TYPE}>", ("html",))


def _tree_to_sql(tree: Split | bool) -> str:
    if isinstance(tree, bool):
        return str(tree)
    return f"if({FEATURES[tree.feature]} <= {tree.threshold!r}D, {_tree_to_sql(tree.at_most)}, {_tree_to_sql(tree.above)})"


def _grow_tree(
    rows: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> Split | bool:
    majority = bool(2 * labels.sum() >= len(labels))
    if not depth or labels.all() or not labels.any():
        return majority
    order = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    kept_left = labels[order].cumsum(axis=0)[:-1]
    n_left = np.arange(1, len(labels))[:, None]
    n_right = len(labels) - n_left
    kept_right = labels.sum() - kept_left
    impurity = kept_left * (1 - kept_left / n_left) + kept_right * (
        1 - kept_right / n_right
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf)] = (
        np.inf
    )
    if np.isinf(impurity).all():
        return majority
    row, feature = np.unravel_index(impurity.argmin(), impurity.shape)
    threshold = float(values[row : row + 2, feature].mean())
    is_low = rows[:, feature] <= threshold
    at_most, above = (
        _grow_tree(rows[side], labels[side], depth - 1, min_leaf)
        for side in (is_low, ~is_low)
    )
    return (
        at_most
        if at_most == above
        else Split(list(FEATURES)[feature], threshold, at_most, above)
    )
