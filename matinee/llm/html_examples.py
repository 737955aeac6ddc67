"""Generate the small labelled dataset used as the default training data for the block classifier.

The pages are synthetic and combine common page sections in five markup styles: semantic tags, class names, only the
boilerplate marked, plain ``div`` elements (where only word counts and links distinguish the sections), and plain
``div`` elements inside a wrapper that marks the whole page as main content.
"""

from __future__ import annotations

from itertools import cycle
from random import Random

from pyspark.sql import DataFrame, SparkSession

from matinee.runtime.arrays import create_small_dataframe

N_PAGES = 1000
# Fraction of boilerplate sections left unmarked in each style.
PAGE_STYLES = {
    "tags": 0.2,
    "classes": 0.2,
    "margins only": 0,
    "bare": 1,
    "wrapped": 0.7,
}
# Semantic tag and class name for each page section.
PAGE_SECTIONS = {
    "top": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "article": ("article", "post"),
    "main": ("main", "content"),
    "links": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ("section class=comments", "comments"),
    "bottom": ("footer", "footer"),
}


def generate_example_pages(spark: SparkSession) -> DataFrame:
    """Return a DataFrame of synthetic pages with ``html`` and the expected ``main_text`` (one block per line)."""
    pages = (
        _PageWriter(Random(seed), style).page()
        for seed, style in zip(range(N_PAGES), cycle(PAGE_STYLES))
    )
    return create_small_dataframe(spark, pages, "html string, main_text string")


class _PageWriter:
    def __init__(self, rng: Random, style: str):
        self._random = rng
        self._style = style
        self._marks_story = style in ("tags", "classes")
        self._main_lines: list[str] = []
        # Give some pages little boilerplate so that main content can also appear at the start or end of a page.
        self._fullness = self._any(1, 1, 1, 0.2)

    def page(self) -> tuple[str, str]:
        boilerplate_sections = [
            self._margin("notice", self._block("p", 8, 35, link_words=self._any(0, 3))),
            self._margin(
                "advert",
                self._block("div", 3, 14, link_words=self._any(0, 2)),
                chance=0.4,
            ),
            self._margin("links", self._block("h3", 1, 3) + self._links(2, 6, 9)),
            self._margin(
                "links", self._block("h3", 1, 4) + self._block("p", 5, 45), chance=0.3
            ),
            self._margin(
                "form", self._block("p", 2, 10) + self._block("label", 1, 2), chance=0.3
            ),
        ]
        self._random.shuffle(boilerplate_sections)
        sections = [
            self._margin("top", self._block(self._any("div", "h1", "p"), 1, 6)),
            self._margin("menu", self._links(3, 9, 2), chance=0.9),
            *boilerplate_sections[:2],
            self._wrapped(
                self._any("article", "article", "main"),
                self._story(),
                self._marks_story,
            ),
            self._margin("comments", self._comments(), chance=0.4),
            *boilerplate_sections[2:],
            self._margin(
                "bottom",
                self._links(0, 4, 2) + self._block(self._any("div", "p"), 3, 20),
                chance=0.8,
            ),
        ]
        return self._wrapped(
            "main", "".join(sections), self._style == "wrapped"
        ), "\n".join(self._main_lines)

    def _story(self) -> str:
        headline = self._heading("h1", 12) if self._random.random() < 0.75 else ""
        section_template = (
            self._any("{}", "{}", "<section>{}</section>")
            if self._marks_story
            else "{}"
        )
        sections = [
            section_template.format(self._section())
            for _ in range(self._any(0, 0, 1, 2, 4, 6, 9))
        ]
        body = "".join(sections) + self._block("p", 1, 40, is_main=True)
        return headline + self._any("{}", "{}", "<div>{}</div>").format(body)

    def _section(self) -> str:
        heading = self._heading("h2", 8) if self._random.random() < 0.15 else ""
        tag = self._any("p", "p", "p", "p", "blockquote", "div")
        paragraph = self._block(
            tag, 18, 90, is_main=True, link_words=self._any(0, 0, 1, 4, 9)
        )
        return (
            heading
            + paragraph
            + self._any(
                self._short_lines, self._list, self._table, self._insert, str, str
            )()
        )

    def _heading(self, tag: str, max_words: int) -> str:
        """Generate a heading with a 25% chance of being a link, such as an article permalink."""
        n_words = self._random.randint(1, max_words)
        link_words = self._any(0, 0, 0, n_words)
        return self._block(
            tag,
            n_words - link_words,
            n_words - link_words,
            is_main=True,
            link_words=link_words,
        )

    def _short_lines(self) -> str:
        link_word_counts = [
            self._any(0, 0, 0, 1, 2) for _ in range(self._random.randint(1, 4))
        ]
        return "".join(
            self._block("p", 1 + 2 * n_words, 12, is_main=True, link_words=n_words)
            for n_words in link_word_counts
        )

    def _list(self) -> str:
        return f"<ul>{''.join(self._block('li', 1, 14, is_main=True) for _ in range(self._any(2, 3, 4)))}</ul>"

    def _table(self) -> str:
        """Generate a table, empty unless main content is marked: nothing else tells data tables from layout tables."""
        n_rows = self._any(1, 2) * self._marks_story
        rows = (
            "".join(self._block("td", 1, 12, is_main=True) for _ in range(2))
            for _ in range(n_rows)
        )
        return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"

    def _insert(self) -> str:
        advert = f"<div class=advert>{'other ' * self._random.randint(1, 25)}</div>"
        links = self._any("{}", "<div>{}</div>").format(self._links(1, 4, 6))
        return self._any(links, advert * (self._style != "bare"))

    def _comments(self) -> str:
        comments = (
            self._block("div", 1, 4, link_words=2) + self._block("p", 2, 50)
            for _ in range(3)
        )
        return self._block("h3", 1, 2) + "".join(
            f"<div>{comment}</div>" for comment in comments
        )

    def _links(self, min_links: int, max_links: int, max_words: int) -> str:
        link_word_counts = [
            self._random.randint(1, max_words)
            for _ in range(self._random.randint(min_links, max_links))
        ]
        tag = self._any("li", "li", "div", "p")
        return f"<ul>{''.join(self._block(tag, 0, 0, link_words=n_words) for n_words in link_word_counts)}</ul>"

    def _block(
        self,
        tag: str,
        min_words: int,
        max_words: int,
        is_main: bool = False,
        link_words: int = 0,
    ) -> str:
        word = "story" if is_main else "other"
        plain_words = [word] * self._random.randint(min_words, max_words)
        anchor_words = [word] * link_words
        if is_main:
            self._main_lines.append(" ".join(plain_words + anchor_words))
        return f"<{tag}>{' '.join(plain_words)} <a href=page>{' '.join(anchor_words)}</a></{tag}>"

    def _margin(self, section_name: str, content: str, chance: float = 0.6) -> str:
        is_marked = self._random.random() >= PAGE_STYLES[self._style]
        if is_marked and self._random.random() < 0.4:
            # Only the markup distinguishes a teaser or long comment from main content.
            content += self._block("h2", 2, 12) + self._block("p", 15, 90)
        return (
            self._wrapped(section_name, content, is_marked)
            if self._random.random() < chance * self._fullness
            else ""
        )

    def _wrapped(self, section_name: str, content: str, is_marked: bool) -> str:
        tag, class_name = PAGE_SECTIONS[section_name]
        start_tag = (
            "div"
            if not is_marked
            else f"div class={class_name}" if self._style == "classes" else tag
        )
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _any(self, *choices):
        return self._random.choice(choices)
