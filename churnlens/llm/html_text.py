"""Find the main text of web pages by how text is distributed over their lines.

Markup is stripped, one line for each block.  Text lengths are summed over
sliding windows of lines: the main text starts where the sums surge and ends
where they dive.  Blocks that a page itself marks as something else (menus,
adverts, forms ...) count as empty lines.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from churnlens.llm.batches import add_columns

#: Lines whose lengths are added up.
WINDOW = 3
#: Characters in a window that make a surge, on pages that don't say where their text is.
SURGE = 80
#: What a paragraph or heading counts beyond its characters.
PARAGRAPH = 40

# A comment, a tag with its attributes, or any other declaration.  An open comment or tag takes the rest of the page, as in browsers.
TAG = re.compile(r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""", re.S | re.X)
ATTRIBUTE = re.compile(r"""(?<![-\w])(class|id|role|itemprop|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?![-\w])""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements whose content is not markup, and is never shown as text.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in
       ("iframe", "noembed", "noframes", "noscript", "script", "style", "textarea", "title", "xmp")}
TEXT_BLOCKS = {"blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"}
BLOCKS = TEXT_BLOCKS | {
    "address", "article", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "header", "hgroup",
    "li", "main", "ol", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that never belong to the main text.
OTHER = {"aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "math", "menu", "nav", "object", "select", "svg", "template", "video"}
# Elements that the next of their kind ends.
OPEN_ENDED = {"dd": ("dd", "dt"), "dt": ("dd", "dt"), "li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
# Words in an element's class, id or role that say it is not main text.
OTHER_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "related", "replies", "respond", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
HEADER_WORDS = {"banner", "header", "masthead"}
TEXT_WORDS = {"article", "content", "entry", "main", "post", "story"}

#: How plainly an element says that it holds the main text.
NAMED, MAIN, ARTICLE = 1, 2, 3


class Line(NamedTuple):
    text: str | None
    #: Characters outside of links.
    plain: int
    level: int
    block: str


@lru_cache(4096)
def _said(attributes: str) -> tuple[bool, bool, int]:
    """Do an element's attributes make it something else than main text, or a header?  Else, its level."""
    other = header = False
    level = 0
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        other |= name == "hidden" and value != "until-found"
        if name == "itemprop" and value.lower() == "articlebody":
            level = ARTICLE
        if name == "role" and value.lower() in ("main", "article"):
            level = max(level, MAIN if value.lower() == "main" else ARTICLE)
        if name not in ("class", "id", "role"):
            continue
        for token in value.split():
            words = [w.lower() for w in WORD.findall(token)]
            # "has-sidebar" and "content-with-ads" speak of something else on the page.
            ends = set() if not words or {"has", "no", "with", "without"} & set(words) else {words[0], words[-1]}
            other |= bool(ends & OTHER_WORDS)
            header |= bool(ends & HEADER_WORDS) and not ends & {"article", "entry", "post"}
            if name != "role" and ends & TEXT_WORDS:
                level = max(level, NAMED)
    return other, header, level


def page_lines(page: str) -> list[Line]:
    """The blocks of a page in order; those that are not main text by their markup have no text."""
    lines: list[Line] = []
    pieces: list[str] = []
    # Open blocks: name, hidden by itself or an outer one ("form": only until an article starts), level.
    stack: list[tuple[str, str, int]] = []
    opened: dict[str, int] = {}
    hidden, level, plain, linked, at = "", 0, 0, False, 0

    def end_line() -> None:
        nonlocal plain
        if hidden:
            lines.append(Line(None, 0, 0, ""))
        elif text := " ".join(html.unescape("".join(pieces)).split()):
            lines.append(Line(text, min(plain, len(text)), level, stack[-1][0] if stack else ""))
        pieces.clear()
        plain = 0

    def close() -> None:
        nonlocal hidden, level
        name, *_ = stack.pop()
        opened[name] -= 1
        _, hidden, level = stack[-1] if stack else ("", "", 0)

    while at < len(page):
        tag = TAG.search(page, at)
        # A "<" that starts no tag is text.
        until = tag.start() if tag else len(page)
        if not hidden and until > at:
            pieces.append(page[at:until])
            plain += 0 if linked or page[at:until].isspace() else until - at
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if name in RAW and not tag["end"]:
            end = RAW[name].search(page, at)
            at = end.start() if end else len(page)
        elif name == "a":
            linked = not tag["end"]
        elif name == "br":
            pieces.append(" ")
        elif name == "hr":
            end_line()
        elif name in BLOCKS or name in OTHER:
            end_line()
            if tag["end"]:
                before = opened.get(name, 0)
                while before and opened[name] == before:
                    close()
            else:
                if stack and (stack[-1][0] == "p" or stack[-1][0] in OPEN_ENDED.get(name, ())):
                    close()
                other, header, own = _said(tag["attributes"])
                own = {"article": ARTICLE, "main": MAIN, "body": 0}.get(name, own)
                if hidden == "form" and own >= MAIN:
                    hidden = ""
                if not hidden:
                    if name == "form":
                        hidden = "form"
                    elif name != "body" and (name in OTHER or other or (header or name == "header") and max(level, own) < MAIN):
                        hidden = "other"
                level = max(level, own)
                stack.append((name, hidden, level))
                opened[name] = opened.get(name, 0) + 1
    end_line()
    return lines


def _stretches(lengths: list[int], surge: int, dive: int) -> list[tuple[int, int]]:
    """First and end line of each stretch from a surge (a window over ``surge``) to a dive (one of at most ``dive``)."""
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    found, start = [], None
    for i, size in enumerate([*sums, 0]):
        if start is None and size > surge:
            start = i
        elif start is not None and size <= dive:
            found.append((start, i))
            start = None
    return found


def main_blocks(page: str) -> list[str]:
    """The blocks of a page's main text, in order."""
    lines = page_lines(page)
    level = max((line.level for line in lines if line.text), default=0)
    size = sum(line.plain for line in lines)
    if level == NAMED and 2 * sum(line.plain for line in lines if line.level == level) < size:
        level = 0
    if level:  # The page says where its text is: every block there counts, however short.
        lines = [line if line.level == level else Line(None, 0, 0, "") for line in lines]
        stretches = _stretches([len(line.text or "") for line in lines], 0, 0)
    else:
        lengths = [line.plain + PARAGRAPH * (line.plain > 0 and line.block in TEXT_BLOCKS) for line in lines]
        surge = min(SURGE, max((sum(lengths[i:i + WINDOW]) for i in range(len(lengths))), default=0) // 2)
        stretches = []
        for start, end in _stretches(lengths, surge, surge // 2):
            # Windows reach beyond the edges: short lines there, and headings of what follows, are not part of the text.
            short = {i for i in range(start, end) if lengths[i] <= surge // 2 and lines[i].block not in TEXT_BLOCKS}
            last = end - 1
            while start < last and start in short:
                start += 1
            while start < last and (last in short or re.match("h[1-6]", lines[last].block)):
                last -= 1
            end = last + 1
            stretches.append((start, end))
    return [line.text for start, end in stretches for line in lines[start:end] if line.text]


def with_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``: the main text of each page, empty if it has none (a null page too).

    Character references are decoded, white space within a block becomes one
    blank, and blocks are joined by an empty line.  No block between the edges
    is dropped for its length.  A column ``text`` that is there is replaced.
    """
    def compute(found: pa.Array) -> list[pa.Array]:
        return [pa.array(["\n\n".join(main_blocks(page or "")) for page in found.to_pylist()], pa.string())]

    return add_columns(pages, column, [StructField("text", StringType())], compute)
