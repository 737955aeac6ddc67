"""Parse HTML into a flat list of text blocks with shallow features for boilerplate classification."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from itertools import count
from typing import NamedTuple

# Block-level elements, which start and end a text block. All others are inline, like unknown elements in a browser.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not parsed as markup, and elements that render no body text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noframes noembed".split()
)
HIDDEN_TAGS = frozenset(
    "template svg select button object canvas audio video datalist annotation".split()
)
# Elements that are closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd td th tr a".split())
# Elements whose blocks belong to the same sibling group as the surrounding blocks.
LIST_TAGS = frozenset("ul ol dl blockquote figure hgroup header".split())
PAGE_TAGS = frozenset(["", "html", "body"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("p blockquote pre".split())
ITEM_TAGS = frozenset("li dt dd td th figcaption caption".split())
# Keywords that indicate main content or boilerplate in tag names and in class, id and role attributes.
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("content main".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright foot footer header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share side sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement sponsored".split())
# Generic keywords that only describe the type of container.
CONTAINER_WORDS = frozenset(
    "area articles bar block box container links list posts section stories wrap wrapper".split()
)
_LAYOUT_WORDS = BOILERPLATE_WORDS | ARTICLE_WORDS | MAIN_WORDS | CONTAINER_WORDS

# Unterminated markup consumes the rest of the page, as in a browser, so no position is scanned twice.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+) >?
           | !-- (?: -?> | .*?(?:-->|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_RAW_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
# Used to truncate long numeric character references: Python cannot parse integers with thousands of digits, and any
# eight-digit value is already outside the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")
_COMMENT_WORD = re.compile("disqus|[ck]omm?ent(aire|ar|ario|i)[ens]*")
# Approximates one word in unspaced scripts: two kana or Han characters, or four Thai, Lao, Myanmar or Khmer characters.
_UNSPACED_WORD = re.compile(
    r"[\u3040-\u30ff\u3400-\u9fff]{2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{4}"
)

# Page regions inferred from markup. MARGIN is boilerplate; UNMARKED is for pages that do not mark their main content.
MARGIN, BESIDE_MAIN, UNMARKED, MAIN, ARTICLE = range(5)
# Region hint for headers. An article header contains the headline, while a page header is boilerplate.
HEADER = -1


class Block(NamedTuple):
    """A text block and its features.

    ``group_share`` is the non-link word count of the block's sibling group relative to the page's largest group.
    """

    text: str
    words: int
    link_density: float
    is_heading: bool
    is_prose: bool
    is_item: bool
    region: int = UNMARKED
    group_share: float = 0.0


BLOCK_TYPE = (
    "struct<text: string, words: int, link_density: double, is_heading: boolean, is_prose: boolean, "
    "is_item: boolean, region: int, group_share: double>"
)


class _Element(NamedTuple):
    """An open HTML element. Its own text belongs to ``group`` and its child blocks belong to ``inner_group``.

    ``inset`` identifies an article nested in boilerplate or in another article. ``frame`` identifies a container
    classified as boilerplate only by keyword, rather than by a semantic tag. Both IDs start at 1.
    """

    tag: str = ""
    block_tag: str = ""
    is_unseen: bool = False
    in_link: bool = False
    region: int = UNMARKED
    group: int = 0
    inner_group: int = 0
    inset: int = 0
    blocks_before: int = 0
    frame: int = 0
    in_margin_tag: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace.

    A single ``<br>`` becomes a space; two in a row end the block. Malformed HTML never raises an exception.
    """
    page = _parse_page(html, frozenset())
    misclassified_ids = page.misnamed_frames()
    return (
        _parse_page(html, misclassified_ids) if misclassified_ids else page
    ).blocks()


def _parse_page(html: str, misclassified_ids: frozenset[int]) -> _Page:
    page, position = _Page(misclassified_ids), 0
    while markup := _MARKUP.search(html, position):
        page.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            page.close(tag)
        elif tag in RAW_TAGS:
            # HTML ignores a trailing slash, but XHTML uses it for empty elements. Honour it unless an end tag is next.
            if (
                not attributes.endswith("/")
                or _RAW_TAG_PATTERNS[tag].search(html, position)[1]
            ):
                position = _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
        elif tag:
            page.open(tag, attributes)
    page.add_text(html[position:])
    page.end_block()
    return page


class _Page:
    """Parser state: the stack of open elements, the completed blocks and the current block's text buffer."""

    def __init__(self, misclassified_ids: frozenset[int]):
        self._misnamed = misclassified_ids
        self._outer_frames = [0]
        self._articles_in = Counter()
        self._blocks: list[Block] = []
        self._homes: list[_Element] = []
        self._group_of: list[int] = []
        self._numbers = count(1)
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unseen:
            if "&" in text:
                text = unescape(_LONG_REFERENCE.sub(r"&#0\1", text))
            self._parts.append((text, self._open[-1]))
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_break:
            self.add_text(" ")
            self._after_break = True
            return
        is_hidden, region_hint = _classify_element(tag, attributes)
        if tag in BLOCK_TAGS and not is_hidden and not self._open[-1].is_unseen:
            self.end_block()
            if self._open[-1].block_tag == "p" and tag not in VOID_TAGS:
                self.close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self.close(tag)
        if tag in VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        parent = self._open[-1]
        is_inline = tag not in BLOCK_TAGS
        container_id = parent.frame
        in_boilerplate_tag = (
            parent.in_margin_tag or tag in BOILERPLATE_TAGS and tag != "header"
        )
        if region_hint in (MARGIN, HEADER) and tag not in BOILERPLATE_TAGS:
            container_id = len(self._outer_frames)
            self._outer_frames.append(parent.frame)
            region_hint = (
                _classify_element(tag, "")[1]
                if container_id in self._misnamed
                else region_hint
            )
        self._articles_in[container_id] += tag == "article" and not (
            in_boilerplate_tag or self._open_tags[tag]
        )
        continues_group = (
            is_inline or tag in LIST_TAGS or tag == "section" and parent.region >= MAIN
        )
        is_nested = tag == "article" and self._open_tags[tag] > 0
        starts_nested_article = region_hint == ARTICLE and (
            parent.region == MARGIN or is_nested
        )
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                parent.block_tag if is_inline else tag,
                parent.is_unseen or is_hidden,
                parent.in_link or tag == "a" and "href" in attributes.lower(),
                _resolve_element_region(tag, region_hint, parent),
                parent.group if is_inline else parent.inner_group,
                parent.inner_group if continues_group else next(self._numbers),
                next(self._numbers) if starts_nested_article else parent.inset,
                len(self._blocks),
                container_id,
                in_boilerplate_tag,
            )
        )

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].is_unseen:
            self.end_block()
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            # A wrapper around a single block does not start a new sibling group, unless it is a top-level element.
            if (
                len(self._blocks) == closed.blocks_before + 1
                and self._open[-1].tag not in PAGE_TAGS
            ):
                self._group_of[-1] = self._open[-1].inner_group

    def end_block(self) -> None:
        parts, self._parts, self._after_break = self._parts, [], False
        if parts and (words := "".join([text for text, _ in parts]).split()):
            lengths = [len(text.strip()) for text, _ in parts]
            link_chars = sum(
                length
                for length, (_, element) in zip(lengths, parts)
                if element.in_link
            )
            dominant_element = parts[lengths.index(max(lengths))][1]
            type_flags = (
                dominant_element.block_tag in tags
                for tags in (HEADING_TAGS, PROSE_TAGS, ITEM_TAGS)
            )
            text = " ".join(words)
            self._blocks.append(
                Block(
                    text,
                    len(words) + _count_unspaced_words(text),
                    link_chars / sum(lengths),
                    *type_flags,
                )
            )
            self._homes.append(dominant_element)
            self._group_of.append(dominant_element.group)

    def misnamed_frames(self) -> frozenset[int]:
        """Return the IDs of containers misclassified as boilerplate: the main content's container and its ancestors.

        A container qualifies if it holds the page's only article or, failing that, a headline. If there is a headline
        outside all such containers, it needs both that article and more non-link words than the text outside them.
        """
        word_counts = Counter()
        headline_containers = set()
        for block, element in zip(self._blocks, self._homes):
            if not element.in_margin_tag:
                word_counts[element.frame] += block.words * (1 - block.link_density)
                headline_containers.add(
                    element.frame if element.block_tag == "h1" else None
                )
        if self._articles_in.total() == 1:
            container_id = max(self._articles_in, key=self._articles_in.get)
            container_id = (
                container_id
                if 0 not in headline_containers
                or word_counts[container_id] > word_counts[0]
                else 0
            )
        else:
            candidates = (
                []
                if 0 in headline_containers or self._articles_in[0]
                else sorted(headline_containers - {None})
            )
            container_id = max(
                [0, *candidates], key=lambda candidate: word_counts[candidate]
            )
        misclassified_ids = []
        while container_id:
            misclassified_ids.append(container_id)
            container_id = self._outer_frames[container_id]
        return frozenset(misclassified_ids)

    def blocks(self) -> list[Block]:
        """Return the completed blocks with their page-level features filled in."""
        non_link_words = [
            block.words * (1 - block.link_density) for block in self._blocks
        ]
        regions = _resolve_block_regions(self._homes, non_link_words)
        words_by_group = Counter()
        for region, group, n_words in zip(regions, self._group_of, non_link_words):
            if region > MARGIN:
                words_by_group[group] += n_words
        max_group_words = max([1, *words_by_group.values()])
        return [
            Block(*block[:-2], region, words_by_group[group] / max_group_words)
            for block, region, group in zip(self._blocks, regions, self._group_of)
        ]


def _count_unspaced_words(text: str) -> int:
    return 0 if text.isascii() else len(_UNSPACED_WORD.findall(text))


def _resolve_block_regions(
    elements: list[_Element], non_link_words: list[float]
) -> list[int]:
    """Resolve each block's region from its containing element and non-link word count after the page is parsed.

    Nested articles are treated as comments or teasers, unless one has a headline and more words than the page's
    top-level content. That article is then the main content, and its ancestors are just wrappers. Similarly, a form
    with a headline is treated as a page wrapper if no main content is marked.
    """
    words_by_article = Counter()
    for element, n_words in zip(elements, non_link_words):
        if element.region > MARGIN:
            words_by_article[element.inset] += n_words
    headlines = [element for element in elements if element.block_tag == "h1"]
    main_article_id = max(
        [0, *[element.inset for element in headlines]],
        key=lambda article_id: words_by_article[article_id],
    )
    regions = [
        element.region if element.inset in (0, main_article_id) else MARGIN
        for element in elements
    ]
    if max(regions, default=MARGIN) >= MAIN:
        return [BESIDE_MAIN if region == UNMARKED else region for region in regions]
    if any(element.region == BESIDE_MAIN for element in headlines):
        return [UNMARKED if region == BESIDE_MAIN else region for region in regions]
    return regions


def _resolve_element_region(tag: str, region_hint: int, parent: _Element) -> int:
    parent_region = parent.region
    if (
        region_hint == UNMARKED
        or parent.block_tag in HEADING_TAGS
        and tag not in BLOCK_TAGS
    ):
        return parent_region
    if region_hint == HEADER:
        return ARTICLE if parent_region == ARTICLE else MARGIN
    if region_hint == MAIN and parent_region == MARGIN and tag != "main":
        return MARGIN
    return (
        max(region_hint, parent_region)
        if region_hint >= MAIN
        else min(region_hint, parent_region)
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[bool, int]:
    """Return whether an element is hidden and the region suggested by its tag and attributes."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        tag in HIDDEN_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    if tag in ("html", "body", "main"):
        return is_hidden, MAIN if tag == "main" else UNMARKED
    # Skip heading and section IDs, which usually repeat the title, and names like has-sidebar that describe neighbours.
    is_anchor = (
        tag in HEADING_TAGS
        or tag == "section"
        and _tokenize_names([attrs.get("id", "")]) - _LAYOUT_WORDS
    )
    keys = ("class", "role") if is_anchor else ("class", "id", "role")
    names = [name for key in keys for name in attrs.get(key, "").split()]
    names = [
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    ]
    words = _tokenize_names([*names, tag] if "-" in tag else names)
    # Inline ads do not form their own block, so they must be filtered out here.
    is_hidden |= tag not in BLOCK_TAGS and not words.isdisjoint(ADVERT_WORDS)
    if boilerplate_matches := {tag} & BOILERPLATE_TAGS | words & BOILERPLATE_WORDS:
        return is_hidden, HEADER if boilerplate_matches == {"header"} else MARGIN
    # Forms are usually boilerplate too, but some sites wrap the whole page in one.
    if tag == "form":
        return is_hidden, BESIDE_MAIN
    return is_hidden, (
        ARTICLE
        if tag == "article" or words & ARTICLE_WORDS
        else MAIN if words & MAIN_WORDS else UNMARKED
    )


def _tokenize_names(names: list[str]) -> set[str]:
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    return {"comments" if _COMMENT_WORD.fullmatch(word) else word for word in words}
