"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags. The first pass decides blocks by
where they stand (menus, sidebars, notices and the like are told by tag, role
and class names; an ``article`` or ``main`` element holds the content if there
is one) and by link density, length and stop-word density. Missing stop words
count against a block only if the rest of the page is in a language whose stop
words are known, and never against code, tables and other scripts. The second pass
gives each undecided block, mostly headings and short paragraphs, the label of
its nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|iframe|svg|textarea|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold other blocks, and so decide for them.
CONTAINERS = BLOCKS - frozenset("p hr h1 h2 h3 h4 h5 h6 dt dd li td th tr".split())
CONTENT = frozenset(["article", "main"])
#: Elements whose text, code or data, need not read like prose.
DATA = frozenset(["pre", "table"])
ASIDE = frozenset("nav aside footer form menu dialog".split())
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert menu".split())
#: Words in class names and ids of what is not the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination "
    "popup promo promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments disqus".split())
#: Words that may stand beside these in a name without changing what it marks.
NEUTRAL_WORDS = frozenset(
    "area bar block box button buttons container content form icons inner left link links list main outer posts right section site slot "
    "thread top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

STOP_WORDS = frozenset(
    # English, German, French, Spanish
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you were her all she there "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont mais comme ou avec son aux "
    "el los las del y una por con para su al lo como más pero sus este entre cuando muy sin sobre también me hasta hay donde".split()
)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """A block's text and what the rules look at; ``good`` is None while undecided."""

    text: str
    linked: int
    links: int
    aside: bool
    content: bool
    data: bool = False
    good: bool | None = None


def _is_aside(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_content:
        return True
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name == "role" and value in ASIDE_ROLES:
            return True
        if name in ("class", "id") and tag not in HEADINGS:
            marks = COMMENT_WORDS if tag in CONTENT or tag in ("body", "html") else ASIDE_WORDS - {"header", "masthead"} if in_content else ASIDE_WORDS
            # every word of a name must fit: "share-buttons" marks page furniture, "share-prices" and "ad-free" don't
            for words in (set(re.findall(r"[a-z]+", one)) for one in value.split()):
                if words & marks and words <= marks | NEUTRAL_WORDS:
                    return True
    return False


def blocks(page: str) -> list[Block]:
    """Cut a page into its blocks with text, in order; markup may be unclosed or damaged."""
    found: list[Block] = []
    stack: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, aside, content, data
    pieces: list[str] = []
    link_at, linked, links, own_aside, at = None, 0, 0, False, 0

    def close() -> None:
        nonlocal linked, links, link_at, own_aside
        if link_at is not None:
            linked += sum(map(len, pieces[link_at:]))
            link_at = 0
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(text, min(linked, len(text)), links, stack[-1][1] or own_aside, *stack[-1][2:]))
        pieces.clear()
        linked, links, own_aside = 0, int(link_at is not None), False

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            if link_at is not None:
                linked += sum(map(len, pieces[link_at:]))
            link_at = None if token[2] else len(pieces)
            links += not token[2]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close()
            if tag not in CONTAINERS:
                own_aside = not token[2] and _is_aside(tag, token[4], stack[-1][2])
            elif not token[2]:
                _, aside, content, data = stack[-1]
                stack.append((tag, aside or _is_aside(tag, token[4], content), content or tag in CONTENT, data or tag in DATA))
            elif any(tag == open_tag for open_tag, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
    if at < len(page):
        pieces.append(html.unescape(page[at:]))
    close()
    return found


def classify(found: list[Block]) -> None:
    """Set ``good`` on every block."""
    own = sum(len(b.text) for b in found if b.content and not b.aside)
    others = sum(len(b.text) - b.linked for b in found if not b.content and not b.aside and len(b.text) >= 70)
    marked = own > 0 and own >= others  # a teaser card may be an article element too
    counts = []
    for block in found:
        words = _WORD.findall(block.text.lower())
        counts.append((sum(w in STOP_WORDS for w in words), len(words)))
    page_stops, page_words = (sum(c[k] for b, c in zip(found, counts, strict=True) if not b.aside) for k in (0, 1))
    for block, (n_stops, n_words) in zip(found, counts, strict=True):
        stops = n_stops / max(1, n_words)
        if block.aside or marked and not block.content or not marked and block.links > 1 and block.linked > 0.5 * len(block.text):
            block.good = False
        elif len(block.text) >= 70 and stops >= 0.2:
            block.good = True
        elif not marked:
            # other scripts take more bytes a character, and say more with it
            size = len(block.text.encode("utf-8", "replace"))
            known_language = page_words > n_words and page_stops - n_stops >= 0.2 * (page_words - n_words)
            if block.data or not known_language or size > 1.5 * len(block.text):
                block.good = True if size >= 70 else None
            elif len(block.text) >= 200 and stops < 0.05:
                block.good = False
    # an article's own edges count as decided content; elsewhere the page's edges decide nothing
    before, after = _nearest(found, marked), _nearest(found[::-1], marked)[::-1]
    for block, (left, left_at), (right, right_at) in zip(found, before, after, strict=True):
        if block.good is None:
            block.good = left if left_at < right_at else right if right_at < left_at else left or right


def _nearest(found: list[Block], marked: bool) -> list[tuple[bool, float]]:
    """For each block, the label of the last decided block up to it and its distance."""
    out: list[tuple[bool, float]] = []
    label, distance = True, float("inf")
    for block in found:
        if block.good is None:
            distance += 1
        elif marked and not block.good:
            label, distance = True, 0
        else:
            label, distance = block.good, 0
        out.append((label, distance))
    return out


def main_text(page: str | None) -> str:
    """The page's main text, a line for each block; empty if there is none."""
    found = blocks(page or "")
    classify(found)
    return "\n".join(b.text for b in found if b.good)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` added and its HTML dropped.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one newline in page order. A null or empty
    page, and one without main text, has an empty text. Repeated rows are
    extracted each; an existing column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    source = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(html_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                texts = pa.array([main_text(page.as_py()) for page in part.column(len(kept))], pa.string())
                yield pa.record_batch([*part.columns[:-1], texts], [*kept, "text"])

    return source.mapInArrow(run, source.schema)
