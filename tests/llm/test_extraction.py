"""Tests for main text extraction. All HTML pages defined in this module are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm import jobs
from matinee.llm.corpus import read_table
from matinee.llm.extraction import extract_main_text, fit_block_tree
from matinee.llm.html_blocks import extract_text_blocks
from matinee.llm.html_examples import generate_example_pages
from matinee.runtime.arrays import create_small_dataframe
from tests.llm.layouts import LAYOUTS, render_layout
from tests.llm.made_up import prose

LONG_TEXT = "The lantern swung over the harbor while the ferry crossed the bay and nobody on board noticed the comet above"
MENU_HTML = "<a href=/a>Home</a> | <a href=/b>News</a> | <a href=/c>About us</a>"
PAGES = {
    f"""<header><h1>Site</h1><p>{LONG_TEXT}</p></header><nav>{MENU_HTML}</nav><div id=cookieBar><p>{LONG_TEXT}</p></div>
    <main><article><header><h1>Fish &amp; chips</h1></header><p>{LONG_TEXT}, <a href=x>they say</a>.<p>Yes.
    <div class="ad-slot">Buy now</div><ul><li>One<li>Two</ul><blockquote>Quoted</blockquote>
    <section id=comments><article><p>{LONG_TEXT}</p></article></section></article></main>
    <aside><p>{LONG_TEXT}</p></aside><form><label>Mail</label></form><footer><p>{LONG_TEXT}</p></footer>""": (
        f"Fish & chips\n{LONG_TEXT}, they say.\nYes.\nOne\nTwo\nQuoted"
    ),
    f"""<body class="page sidebar"><div class="wrap has-sidebar"><div class=top-menu>{MENU_HTML}</div>
    <div class=entry-content><h2>Title</h2><p>Short one.</p><div>{LONG_TEXT}</div></div>
    <div class=sidebar><p>{LONG_TEXT}</p></div></div>""": f"Title\nShort one.\n{LONG_TEXT}",
    f"""<div class=c1>{MENU_HTML}</div><div class=c2><h1>Harbor news</h1><p>{LONG_TEXT} {LONG_TEXT}</p><p>It rained.</p>
    <p>{LONG_TEXT} {LONG_TEXT}</p></div><div class=c3>{MENU_HTML}</div><div class=c4>&copy; 2020 Harbor Post</div>""": (
        f"Harbor news\n{LONG_TEXT} {LONG_TEXT}\nIt rained.\n{LONG_TEXT} {LONG_TEXT}"
    ),
    f"<form id=page><nav>{MENU_HTML}</nav><article><p>{LONG_TEXT}</p></article></form>": LONG_TEXT,
    **{
        f"<nav>{MENU_HTML}</nav>{template.format(f'<h1>Title</h1><p>{LONG_TEXT}</p>')}<footer>Imprint</footer>": f"Title\n{LONG_TEXT}"
        for template in [
            "<article class='post comments-open'>{}</article>",
            "<article id=social-security-reform>{}</article>",
            f"<div class=content-sidebar-wrap><div>{{}}</div><div class=sidebar><p>{LONG_TEXT} {LONG_TEXT}</div></div>",
            f"<article>{{}}<div id=disqus_thread><p>{LONG_TEXT}!</div><div class=kommentare><p>{LONG_TEXT}?</div></article>",
            "<article>{}<script src=https://cdn.example/>track(1, 2, 3)</script></article>",
            "<script src='a.js'/><article>{}</article><script>track(4)</script>",
        ]
    },
    f"""<article><h1><a href=/self>Title</a></h1><p>{LONG_TEXT}<span class=ad> Buy now</span></p><section id=related-work>
    <h2><a href=#here>Related work</a></h2><p>{LONG_TEXT} <relative-time>today</relative-time> at
    <math><mi>x</mi><mo>=</mo><mn>1</mn></math> &#{"0" * 5000}65;.</p></section></article>""": (
        f"Title\n{LONG_TEXT}\nRelated work\n{LONG_TEXT} today at x=1 A."
    ),
    f"<p>{LONG_TEXT}</p>": LONG_TEXT,
    f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>": "",
    f"<article>{f'<p>{LONG_TEXT}' * 5000}</article>": "\n".join([LONG_TEXT] * 5000),
    "": "",
    None: "",
}


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in extract_text_blocks(page)]


def test_strips_markup_and_hidden_content():
    page = """<title>t</title><script>if (a < b) "</p>"</script><style>p {}</style><!-- <p>no</p> -->
    <p title="a > b">in<b>li</b>ne\n 1 < 2 &lt;i&gt;&nbsp;&#233;&amp<br>next<br> <br>apart
    <span hidden>no</span><select><option>no</select><p style="display: none">no<p>last <a href="open"""
    assert extract_block_texts(page) == ["inline 1 < 2 <i> é& next", "apart", "last"]


def test_blocks_report_word_count_and_link_density():
    (block,) = extract_text_blocks(
        "<li>plain <a href=x>linked words ok</a> <a name=y></a>"
    )
    assert (block.words, block.link_density, block.is_item) == (4, 0.75, True)


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'&#; \npa9", "<!--", "-->", "<p>", "</p>", "<script>", "<br>"]
        )
    ).map("".join)
)
def test_malformed_html_yields_nonempty_normalized_blocks(page):
    assert all(
        text and text == " ".join(text.split()) for text in extract_block_texts(page)
    )


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<!--", "<div>", "</i>", "<b><p>", "<a x='", "&#" + "9" * 5000 + " "],
)
def test_pathological_html_parses_in_linear_time(piece):
    assert (
        extract_block_texts("start<hr>" + piece * (500_000 // len(piece)))[0] == "start"
    )


def test_extracts_only_article_text_across_page_styles(spark):
    pages_df = create_small_dataframe(
        spark, enumerate(PAGES), "number int, html string"
    )
    assert [row.text for row in sorted(extract_main_text(pages_df).collect())] == list(
        PAGES.values()
    )


def han_prose(random: Random, n_words: int) -> str:
    return "".join(chr(random.randint(0x4E00, 0x9000)) for _ in range(2 * n_words))


@pytest.mark.parametrize("write", [prose, han_prose])
def test_extracts_articles_from_unseen_layouts(spark, write):
    rows = [
        (name, *render_layout(layout, Random(seed), write))
        for name, layout in LAYOUTS.items()
        for seed in range(20)
    ]
    results = extract_main_text(
        create_small_dataframe(
            spark, rows, "layout string, html string, article string"
        )
    ).collect()
    for name in LAYOUTS:
        line_sets = [
            (set(row.text.splitlines()), set(row.article.splitlines()))
            for row in results
            if row.layout == name
        ]
        n_errors = sum(len(actual ^ expected) for actual, expected in line_sets)
        assert n_errors <= 0.05 * sum(len(expected) for _, expected in line_sets), name


def test_block_tree_generalizes_to_held_out_pages(spark):
    pages_df = generate_example_pages(spark)
    tree = fit_block_tree(pages_df.where("crc32(html) % 3 > 0"))
    result_pdf = extract_main_text(
        pages_df.where("crc32(html) % 3 = 0"), tree
    ).toPandas()
    n_true_positives = result_pdf.text.str.count("story").sum()
    assert n_true_positives > 0.98 * result_pdf.main_text.str.count("story").sum()
    assert result_pdf.text.str.count("other").sum() < 0.05 * n_true_positives


def test_custom_training_labels_determine_extracted_blocks(spark):
    page = "<p>word</p><p><a href=x>link</a></p>"
    train_df = create_small_dataframe(
        spark,
        [(page * count, "link") for count in range(1, 9)],
        "html string, main_text string",
    )
    for tree, expected in (
        (fit_block_tree(train_df), "link"),
        (fit_block_tree(train_df.limit(0)), "word\nlink"),
    ):
        assert extract_main_text(
            create_small_dataframe(spark, [(page,)], "html string"), tree
        ).collect() == [(expected,)]


def test_page_texts_job_extracts_every_article(spark, medium_dir):
    pages = (
        jobs.page_texts(spark, medium_dir)
        .join(read_table(spark, medium_dir, "pages"), "page_id")
        .collect()
    )
    assert pages
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, lines)) and page.n_chars == len(
            page.text
        )
