"""Synthetic page layouts modeled on common sites. They are held out from the block tree's training data.

``{title}``, ``{long}`` and ``{short}`` are article blocks; ``{label}``, ``{blurb}`` and ``{links}`` are boilerplate.
"""

import re
from collections.abc import Callable
from random import Random

ARTICLE_TEMPLATE = "<h1>{title}</h1><p>{long}</p><p>{short}</p><h2>{title}</h2><p>{long}</p><p>{long}</p>"
COMMENT_TEMPLATE = "<div><div><a href=user>{label}</a></div><p>{blurb}</p></div>"
LAYOUTS = {
    "blog": "<header>{label}<nav>{links}</nav></header><main><article class=post><header class=entry-header>"
    "<h1>{title}</h1></header><div class=entry-content><p>{long}<p>{short}<p>{long}</div>"
    f"<footer>{{blurb}}</footer></article><div id=comments>{COMMENT_TEMPLATE * 6}</div></main><aside><p>{{blurb}}</aside>",
    "headline in a named box": "<nav>{links}</nav><div class=post><div class=post-header><h1>{title}</h1></div>"
    "<div class=post-body><p>{long}<p>{short}</div><div class=post-footer>{blurb}</div></div>",
    "wrapper named after its sidebar": f"<div class='layout sidebar-right'><div class=post>{ARTICLE_TEMPLATE}</div>"
    "<div class=sidebar><p>{blurb}</p>{links}</div></div><div>{label}</div>",
    "unclosed menu": f"<div class=menu>{{links}}<article>{ARTICLE_TEMPLATE}</article><footer>{{blurb}}</footer>",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{long}<br><br>{long}<br><br>{long}<td>{links}</table>"
    "<center>{label}</center>",
    "meaningless names": f"<div class=x1>{{links}}</div><div class=x2>{ARTICLE_TEMPLATE}</div><div class=x3>{COMMENT_TEMPLATE * 4}</div>"
    "<div class=x4><p>{blurb}</p></div>",
    "inserts": "<article><h1>{title}</h1><p>{long}</p><aside><p>{blurb}</aside><div class=ad-slot>{blurb}</div>"
    "<p>{long}</p><form><p>{blurb}</p><label>{label}</label><input></form><p>{short}</p>"
    f"<section class=comments>{COMMENT_TEMPLATE * 3}</section></article>",
    "a box per paragraph": "<nav>{links}</nav><article><div><h1>{title}</h1></div><div><div><p>{long}</p></div></div>"
    "<div><p>{short}</p></div><div><p>{long}</p></div><div><p>{short}</p></div></article><div>{blurb}</div>",
    "unnamed boxes": "<div>{links}</div><div><h1>{title}</h1><div><p>{long}</p></div><div><p>{short}</p></div>"
    "<div><p>{long}</p></div><div><p>{long}</p></div></div><div><p>{blurb}</p>{links}</div>",
    "data in the article": "<nav>{links}</nav><article><h1>{title}</h1><p>{long}</p><table><tr><th>{short}<th>{short}"
    "<tr><td>{short}<td>{short}</table><pre>{short}</pre><ol><li><p>{short}</p><li>{short}</ol><p>{long}</p></article>",
    "anchors named after headings": "<article><h1>{title}</h1><p>{long}</p><h2 id=related-work>{title}</h2><p>{long}</p>"
    "<h2><span id=Social_life>{title}</span></h2><p>{long}</p></article><footer>{blurb}</footer>",
    "one form around all": f"<form><div id=nav>{{links}}</div><div>{ARTICLE_TEMPLATE}</div><div id=footer>{{blurb}}</div></form>",
    "remarks as articles": f"<main><article>{ARTICLE_TEMPLATE}<section>{'<article><p>{blurb}</p></article>' * 4}</section>"
    "</article></main>",
    "teaser with a headline": f"<div>{ARTICLE_TEMPLATE}</div><aside><article><h1>{{label}}</h1><p>{{blurb}}</article></aside>",
    "remarks only": f"<nav>{{links}}</nav><div id=comments>{'<article><p>{blurb}</p></article>' * 4}</div>",
    "flat": f"<div>{{links}}</div>{ARTICLE_TEMPLATE}<hr><div class=footer>{{blurb}}</div>",
}
_WORD_COUNT_RANGES = {
    "title": (3, 9),
    "long": (40, 90),
    "short": (4, 12),
    "label": (1, 3),
    "blurb": (10, 35),
}


def render_layout(
    layout: str, random: Random, generate_text: Callable[[Random, int], str]
) -> tuple[str, str]:
    """Return the rendered HTML and its expected main text. ``generate_text`` takes an RNG and a word count."""
    article_blocks = []

    def fill_placeholder(match: re.Match) -> str:
        if match[1] == "links":
            return f"<ul>{''.join(f'<li><a href=page>{generate_text(random, 2)}</a>' for _ in range(5))}</ul>"
        text = generate_text(random, random.randint(*_WORD_COUNT_RANGES[match[1]]))
        if match[1] in ("title", "long", "short"):
            article_blocks.append(text)
        return text

    return re.sub(r"\{(\w+)\}", fill_placeholder, layout), "\n".join(article_blocks)
