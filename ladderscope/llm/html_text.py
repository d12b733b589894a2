"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes a line. Parts that are never main
text (scripts, styles, forms, menus, page headers and footers, sidebars, and elements named
as adverts, notices or comments) are removed with all they hold, however long they are. Over
the remaining lines, text lengths are summed in sliding windows: the main text begins where
the sums surge and ends where they dive, and everything between is kept, short lines too. An
article or main element is taken whole, and the windows find long text beside it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a sliding window.
WINDOW_LINES = 3
#: Characters in a window that mark main text.
SURGE_CHARS = 80
#: Characters of dense text outside the article that belong to the main text, however long the article is.
LONG_TEXT_CHARS = 240

#: Elements whose text never belongs to the main text.
DROPPED = frozenset(
    "script style noscript template svg math canvas iframe object form button select textarea nav aside footer head menu dialog".split()
)
#: Elements that hold text as it is, without markup inside.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end where the next one of their kind or their parent's end begins.
SELF_CLOSING = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Class names, ids and roles that name page furniture. They count as a whole: "no-sidebar" and
#: "comments-open" describe what is around an article, and "entry-header" holds its title.
FURNITURE = re.compile(
    r"(?:(?:site|global|main|primary|secondary|top|bottom|left|right|cookies?|consent|privacy|social|share|search|email|page|post|google|user)[_-]?)?"
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed|s)?|promo(?:tion)?s?|banner|side-?bar|comments?|disqus|respond|reply|replies|cookies?|consent|"
    r"notices?|alert|newsletter|subscribe|popup|modal|menu|navbar|nav|navigation|breadcrumbs?|footer|masthead|share|sharing|"
    r"social|related|recommended|pagination|pager|widget|complementary|contentinfo|search)"
    r"(?:[_-]?(?:\d+|area|bar|block|box|buttons?|form|icons?|items?|links?|list|menu|notice|banner|popup|posts?|section|slot|thread|unit|widget|container|wrapper))*",
    re.IGNORECASE,
)
#: Names that are furniture outside an article and hold the title inside.
HEADER = re.compile(r"(?:(?:site|global|main|top|page)[_-]?)?header", re.IGNORECASE)

#: Parts of names for readers' comments. An article element inside is one comment.
DISCUSSION = re.compile(r"comment|disqus|respond|repl(?:y|ies)", re.IGNORECASE)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|"
    r"<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|$)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(text)}


def _furniture_name(tag: str, attributes: dict[str, str], in_article: bool) -> str | None:
    """What makes an element look like furniture: its tag or one of its names, or None."""
    names = [name for key in ("class", "id", "role") for name in attributes.get(key, "").split()]
    if tag not in ("html", "body", "main", "article"):
        if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or _UNSEEN.search(attributes.get("style", "")):
            return "hidden"
        for name in names:
            if FURNITURE.fullmatch(name) or not in_article and HEADER.fullmatch(name):
                return name
    return tag if tag in DROPPED or tag == "header" and not in_article else None


@dataclass
class Element:
    """An element that looks like furniture."""

    parent: int  # the next such element around it, or 0
    in_article: bool
    discussion: bool
    titled: bool = False  # holds a heading of the first level
    closed: bool = False


class Line(NamedTuple):
    text: str
    in_article: bool
    heading: bool


class Piece(NamedTuple):
    """Text between two tags, or the end of a line where it is null."""

    text: str | None
    furniture: int  # the innermost element around it that looks like furniture, or 0
    in_article: bool
    heading: bool


def _dropped(pieces: list[Piece], elements: list[Element]) -> list[bool]:
    """Which of the elements that look like furniture are, or stand in one that is.

    Some only look like it because of a name: an element around the article, or on a page
    without one, an element with most of the text that holds the title or has hardly any text
    beside it. One that was never closed and holds most of the text is spared, too, so that it
    does not take the rest of the page with it.
    """
    own, in_articles = [0] * len(elements), [0] * len(elements)
    for piece in pieces:
        if piece.text:
            size = len(piece.text) - piece.text.count(" ")
            own[piece.furniture] += size
            in_articles[piece.furniture] += size * piece.in_article
    sizes = own.copy()
    for element in range(len(elements) - 1, 0, -1):
        sizes[elements[element].parent] += sizes[element]
        in_articles[elements[element].parent] += in_articles[element]
    dropped, beside = [False] * len(elements), own.copy()
    for number, element in enumerate(elements[1:], 1):
        most, around = 2 * sizes[number] > sizes[0], 2 * in_articles[number] > in_articles[0]
        if not element.closed:
            spared = most or around
        elif in_articles[0]:
            spared = around and not element.in_article
        else:
            spared = most and (element.titled or beside[element.parent] < SURGE_CHARS <= sizes[number])
        dropped[number] = dropped[element.parent] or not spared
        beside[number] += beside[element.parent]
    return dropped


def text_lines(page: str) -> list[Line]:
    """The page's lines of text without furniture."""
    pieces, elements = _pieces(page)
    dropped = _dropped(pieces, elements)
    lines: list[Line] = []
    buffer: list[str] = []
    for piece in pieces:
        if dropped[piece.furniture]:
            continue
        if piece.text is not None:
            buffer.append(piece.text)
        elif buffer:
            line = " ".join(html.unescape("".join(buffer)).split())
            buffer.clear()
            if line:
                lines.append(Line(line, piece.in_article, piece.heading))
    return lines


def _pieces(page: str) -> tuple[list[Piece], list[Element]]:
    """The page in pieces, and its elements that look like furniture; number 0 is the page."""
    pieces: list[Piece] = []
    elements = [Element(0, False, False)]
    open_tags: list[tuple[str, int, bool]] = []  # tag, furniture around its text, in an article
    furniture, article = 0, False

    def add(text: str | None) -> None:
        pieces.append(Piece(text, furniture, article, text is None and any(tag in HEADINGS for tag, _, _ in open_tags[-3:])))

    def close(count: int) -> None:
        nonlocal furniture, article
        del open_tags[len(open_tags) - count :]
        furniture, article = (open_tags[-1][1], open_tags[-1][2]) if open_tags else (0, False)

    at = 0
    while at < len(page):
        found = _TOKEN.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            add(page[at:end])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in BLOCKS:
            add(None)
        elif tag == "br":
            add(" ")
        if found[1]:
            depth = next((k for k, x in enumerate(reversed(open_tags), 1) if x[0] == tag), 0)
            if depth:
                own = open_tags[-depth][1]
                if own != (open_tags[-depth - 1][1] if depth < len(open_tags) else 0):
                    elements[own].closed = True
                close(depth)
            continue
        if tag in VOID or found[3].endswith("/") and tag not in BLOCKS:
            continue
        if tag in RAW:
            # what looks like markup inside is text of the element
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        for depth, (other, _, _) in enumerate(reversed(open_tags), 1):
            if tag in SELF_CLOSING.get(other, ()):
                close(depth)
                break
            if other in BLOCKS:
                break
        name = _furniture_name(tag, _attributes(found[3]), article)
        if name:
            elements.append(Element(furniture, article, elements[furniture].discussion or bool(DISCUSSION.search(name))))
            furniture = len(elements) - 1
        if tag == "h1":
            around = furniture
            while around:
                elements[around].titled = True
                around = elements[around].parent
        article = article or tag in ("article", "main") and not elements[furniture].discussion
        open_tags.append((tag, furniture, article))
    # the last line ends with the page, whatever is still open
    pieces.append(Piece(None, 0, article, any(tag in HEADINGS for tag, _, _ in open_tags[-3:])))
    return pieces, elements


def surge_and_dive(lines: list[Line]) -> tuple[int, int]:
    """First and last line (exclusive) of the text between the first surge and the last dive.

    A window's sum surges when it reaches ``SURGE_CHARS`` and dives when it falls below; short
    lines at the outer ends of the first and last such window are left out. An article's lines
    all count, and dense text beside it if it is long. Without any surge or article the page
    has only short lines, and all of them count.
    """
    dense: set[int] = set()
    for k in range(len(lines)):
        if sum(len(line.text) for line in lines[k : k + WINDOW_LINES]) >= SURGE_CHARS:
            dense.update(range(k, min(len(lines), k + WINDOW_LINES)))
    # a dense window has at least one line with its fair part of the characters
    weighty = [k for k, line in enumerate(lines) if line.in_article or k in dense and WINDOW_LINES * len(line.text) >= SURGE_CHARS]
    stretches = [list(own) for _, own in groupby(weighty or range(len(lines)), key=lambda k: lines[k].in_article)]
    article = sum(len(line.text) for line in lines if line.in_article)
    kept = [own for own in stretches if lines[own[0]].in_article or sum(len(lines[k].text) for k in own) >= min(article, LONG_TEXT_CHARS)]
    return (kept[0][0], kept[-1][-1] + 1) if lines else (0, 0)


def main_text(page: str | None) -> str:
    """The page's main text: its blocks in page order, an empty line between them.

    Null and empty pages and pages without text give an empty string.
    """
    lines = text_lines(page or "")
    first, last = surge_and_dive(lines)
    while first and lines[first - 1].heading:
        first -= 1
    return "\n\n".join(line.text for line in lines[first:last])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row; needs a column ``html``."""

    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    texts = pages.select("page_id", "url", text_of("html").alias("text"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
