"""Main text of web pages by line-block distribution.

A page is read as a sequence of lines, one per block element, each with the length of its text.
Summed over a sliding window of lines, those lengths stay near zero in menus and footers, surge
where the article starts and dive where it ends. What the page says about its parts only helps:
lines inside elements that never hold the article (menus, forms, notices, comments and so on) count
as empty, and the element around most of the text found trims a stray line at either end.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose text is never part of the article.
BOILERPLATE = frozenset("head nav footer aside form menu button select dialog iframe object noscript template svg canvas audio video".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark a part around the article.
SIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent "
    "cookie cookies disqus dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted promotion recommended related replies respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
#: End tags that HTML lets authors leave out: the element ends where one of these starts.
IMPLIED_END = {
    "p": BLOCKS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "option": frozenset(["option"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "head": frozenset(["body"]),
}

#: For each start tag, the elements that it may end.
ENDS = {tag: [open_tag for open_tag, enders in IMPLIED_END.items() if tag in enders] for tag in BLOCKS}

#: Elements that an implied end does not reach through.
CONTAINERS = frozenset("article aside blockquote body dl div fieldset footer form header main nav ol section table td th ul".split())

_MARKUP = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Line:
    """The text of one block and where it stands."""

    pieces: list[str] = field(default_factory=list)
    #: In a part that is not the article.
    side: bool = False
    #: Inside an element that names the article.
    article: bool = False
    #: All of its text belongs to links.
    linked: bool = True

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    values = " ".join(filter(None, (x for match in _NAMES.findall(attributes) for x in match)))
    names = SIDE_NAMES.intersection(_WORDS.findall(values.lower()))
    return bool(names - {"header"} if in_article else names)


def page_lines(page: str) -> tuple[list[Line], list[tuple[int, int]]]:
    """Strip markup and cut the page into lines at block elements.

    Also returns the first and last + 1 line of every element that starts and ends a line.
    """
    lines = [Line()]
    stack: list[tuple[str, bool, bool, int]] = []
    opened: Counter[str] = Counter()
    elements: list[tuple[int, int]] = []
    at, link = 0, False

    def close(depth: int) -> None:
        opened.subtract(element[0] for element in stack[depth:])
        end = len(lines) - (not lines[-1].pieces)
        elements.extend((element[3], end) for element in stack[depth:])
        del stack[depth:]

    def turn() -> None:
        _, side, article, _ = stack[-1] if stack else ("", False, False, 0)
        if lines[-1].pieces:
            lines.append(Line())
        lines[-1].side, lines[-1].article = side, article

    def add(text: str) -> None:
        lines[-1].pieces.append(text)
        lines[-1].linked &= link or text.isspace()

    last = page.rfind(">") + 1  # nothing after it can be a tag
    while match := _MARKUP.search(page, at, last):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if tag == "a":
            link = not match[1]
        if match[1]:
            if opened[tag] > 0:
                side = stack[-1][1]
                close(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag))
                if tag in BLOCKS or side != (bool(stack) and stack[-1][1]):
                    turn()
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            add(" ")
        elif tag:
            for depth in range(len(stack) - 1, -1, -1) if any(opened[t] > 0 for t in ENDS.get(tag, ())) else ():
                if tag in IMPLIED_END.get(stack[depth][0], ()):
                    close(depth)
                    break
                if stack[depth][0] in CONTAINERS:
                    break
            _, outer, article, _ = stack[-1] if stack else ("", False, False, 0)
            side = outer or _is_side(tag, match[3], article)
            if tag not in VOID and (tag in BLOCKS or side):
                stack.append((tag, side, article or tag in ("article", "main"), len(lines) - (not lines[-1].pieces)))
                opened[tag] += 1
            if tag in BLOCKS or side != outer:
                turn()
    add(page[at:])
    close(0)
    return lines, elements


def article_span(lengths: np.ndarray, window: int = 3, low: float = 0.0) -> tuple[int, int]:
    """First and last + 1 line of the article, given the text length of every line.

    The densest window of lines marks the body. From there the article reaches up to the surge
    and down to the dive: the nearest points where ``window`` lines together hold no more than the
    share ``low`` of the densest window's text.
    """
    if not lengths.any():
        return 0, 0
    edge = np.zeros(window, np.int64)
    sums = np.convolve(np.concatenate([edge, lengths, edge]), np.ones(window, np.int64), "valid")
    peak = int(np.argmax(sums))  # sums[k] covers the lines from k - window up to k - 1
    flat = np.flatnonzero(sums <= low * sums[peak])
    return max(0, int(flat[flat < peak][-1])), min(len(lengths), int(flat[flat > peak][0]) - window)


def trimmed(start: int, end: int, lengths: np.ndarray, elements: list[tuple[int, int]], share: float) -> tuple[int, int]:
    """The part of a span inside the smallest element of several lines that holds at least ``share`` of
    its text."""
    if not elements or start >= end:
        return start, end
    total = np.concatenate([[0], np.cumsum(lengths)])
    first, last = np.clip(np.array(elements).T, start, end)
    wide = (last > first + 1) & (total[last] - total[first] >= share * (total[end] - total[start]))
    if not wide.any():
        return start, end
    best = np.argmin(np.where(wide, last - first, len(total)))
    return int(first[best]), int(last[best])


def main_text(page: str | None, window: int = 3, low: float = 0.01, share: float = 0.8) -> str:
    """The article of a whole page, one line per block; empty for null and for pages without one.

    Character references are decoded and white space inside a block becomes one space. If the
    page marks its article or main part, everything outside counts as empty, only an empty window ends
    the article, and adverts inside are skipped without ending it. On other pages the heights of the
    surge and the dive decide (see :func:`article_span`), within the smallest element that holds the
    share ``share`` of that text. Lines made of links alone add no length there, since menus are built
    from them, but stay when they stand within the article.
    """
    every, elements = page_lines(page or "")
    texts = [line.text() for line in every]
    marked = any(text and line.article and not line.side for line, text in zip(every, texts))
    kept = np.array([bool(text) and not (marked and line.article and line.side) for line, text in zip(every, texts)], bool)
    lines = [(line, text) for line, text, keep in zip(every, texts, kept) if keep]
    used = np.array([not line.side and line.article == marked for line, _ in lines], bool)
    lengths = np.array([len(text) * (marked or not line.linked) for line, text in lines], np.int64) * used
    start, end = article_span(lengths, window, 0.0 if marked else low)
    if not marked:
        place = np.concatenate([[0], np.cumsum(kept)])  # of every line among those kept
        start, end = trimmed(start, end, lengths, [(int(place[a]), int(place[b])) for a, b in elements], share)
    return "\n".join(text for k, (_, text) in enumerate(lines) if start <= k < end and used[k])


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(p) for p in pages], dtype=object)


def article_text(page: Column | str) -> Column:
    """The main text of each whole page; never null."""
    return _main_texts(page)
