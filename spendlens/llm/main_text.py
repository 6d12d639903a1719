"""Main text of web pages: the differences between neighbouring pages of a site, and page markup.

Each page is compared with the page whose URL path follows its own on the same host, line by line along a
longest common subsequence. Lines that both share are part of the site's frame and go. Within an article
that holds for lines made of links only ("Read more", "Share"): prose that two articles share is a quotation
or a common passage, and stays. Menus, notices and the like, which markup names as such, go in any case.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import in_order
from .url_filter import url_parts


def _markup(attributes: str) -> re.Pattern[str]:
    """Pattern of one piece of markup; ``cut`` matches where a tag is not closed before the end."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
        rf"|<(?:(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<attributes>{attributes})|[!?][^>]*+)(?:>|(?P<cut>\Z))",
        re.IGNORECASE | re.DOTALL,
    )


#: Markup whose attributes may hold a ">" in quotes, and markup that ends at the first ">" whatever the quotes.
MARKUP = _markup(r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""), _markup("[^>]*+")
#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table"
    " tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the main text, and words in a class, id or role that say the same.
FRAME = frozenset("aside button dialog footer form head menu nav select".split())
FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|nav\w*|menu|breadcrumbs?|sidebar|footer|related|share|social|comments?|respond|disqus\w*|login)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that the next one of their kind ends, where it follows without an end tag.
ITEMS = frozenset("dd dt li option td th tr".split())
ARTICLE, OPEN, OUTSIDE = "article", "open", "frame"


class Line(NamedTuple):
    """A block of text: the part of the page that it stands in, and whether all of it is links."""

    where: str
    text: str
    linked: bool


def _pieces(source: str) -> Iterator[re.Match[str]]:
    """The page's pieces of markup, in time linear in its length.

    If a quote that is never closed hides the rest of the page, quotes are ignored from there on. A
    tag that no ">" closes is text.
    """
    at = 0
    for pattern in MARKUP:
        for match in pattern.finditer(source, at):
            if match["cut"] is not None:
                at = match.start()
                break
            yield match
        else:
            return


def page_lines(source: str | None) -> list[Line]:
    """Blocks of text of a page, in order.

    Their part of the page is ``article`` within an article or main element, ``frame`` within a menu, notice,
    advert or the like, wherever that stands, else ``open``. White space within a block becomes one space.
    """
    source = source or ""
    lines: list[Line] = []
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()
    words: list[str] = []
    where, linked = OPEN, True

    def add(text: str) -> None:
        nonlocal linked
        words.append(text)
        linked = linked and (opened["a"] > 0 or not text.strip())

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(words)).split()):
            lines.append(Line(where, text, linked))
        words.clear()
        linked = True

    def leave(tag: str) -> None:
        nonlocal where
        while opened[tag]:
            name, outer = stack.pop()
            opened[name] -= 1
            if outer != where:
                close()
            where = outer
            if name == tag:
                break

    at = 0
    for match in _pieces(source):
        add(source[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "br":
            words.append(" ")
        if tag in BLOCKS:
            close()
        if not tag or tag in VOID:
            continue
        if match["end"]:
            leave(tag)
            continue
        if tag in BLOCKS:
            leave("p")
        if tag in ITEMS and stack and stack[-1][0] == tag:
            leave(tag)
        names = " ".join("".join(m) for m in NAMES.findall(match["attributes"]))
        inside = where
        if tag in FRAME or (tag not in ("html", "body", "article", "main") and FRAME_NAMES.search(names)):
            inside = OUTSIDE
        elif tag in ("article", "main") and where == OPEN:
            inside = ARTICLE
        elif tag == "header" and where == OPEN:
            inside = OUTSIDE
        if inside != where and tag not in BLOCKS:
            close()
        stack.append((tag, where))
        opened[tag] += 1
        where = inside
    add(source[at:])
    close()
    return lines


def _lengths(a: list[str], b: list[str]) -> list[int]:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``, the empty one first.

    Bit j of ``row`` is 0 where the length grows with the j-th item of ``b``; one addition updates them all.
    """
    places: dict[str, int] = {}
    for j, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << j
    every = row = (1 << len(b)) - 1
    for item in a:
        met = row & places.get(item, 0)
        row = (row + met | row - met) & every
    return list(accumulate((bit == "0" for bit in reversed(f"{row:0{len(b)}b}")), initial=0)) if b else [0]


def common_places(a: list[str], b: list[str]) -> Iterator[tuple[int, int]]:
    """Places in ``a`` and ``b`` of the items of a longest common subsequence, in memory linear in their lengths."""
    todo = [(list(enumerate(a)), list(enumerate(b)))]
    while todo:
        left, right = todo.pop()
        start, end = 0, min(len(left), len(right))
        while start < end and left[start][1] == right[start][1]:
            yield left[start][0], right[start][0]
            start += 1
        last = 0
        while last < end - start and left[-1 - last][1] == right[-1 - last][1]:
            last += 1
            yield left[-last][0], right[-last][0]
        left, right = left[start : len(left) - last], right[start : len(right) - last]
        both = {item for _, item in left} & {item for _, item in right}
        left, right = [x for x in left if x[1] in both], [x for x in right if x[1] in both]
        if len(left) == 1:
            yield left[0][0], right[0][0]
        elif left:
            # Some longest subsequence splits ``right`` where the lengths of both halves add up to the most.
            half = len(left) // 2
            items = [item for _, item in right]
            before = _lengths([item for _, item in left[:half]], items)
            after = _lengths([item for _, item in reversed(left[half:])], items[::-1])[::-1]
            cut = max(range(len(right) + 1), key=lambda j: before[j] + after[j])
            todo += [(left[:half], right[:cut]), (left[half:], right[cut:])]


def main_text(lines: list[Line], shared: set[int]) -> str:
    """The page's main lines, without those shared with a page next to it that are part of the site's frame.

    These are the lines of its articles, unless more text stands outside them: then the articles are no more
    than a part of the page or teasers for others, and all lines are main text.
    """
    kept = [x for i, x in enumerate(lines) if x.where != OUTSIDE and not (i in shared and (x.linked or x.where == OPEN))]
    size = Counter()
    for line in kept:
        size[line.where] += len(line.text)
    return "\n".join(x.text for x in kept if x.where == ARTICLE or size[OPEN] > size[ARTICLE])


def shared_lines(a: list[Line], b: list[Line]) -> tuple[set[int], set[int]]:
    """Places of the lines that two pages share in the same order, but for those that markup names as frame.

    A page whose lines all stand in the other is a copy of it; that says nothing of the frame.
    """
    places = [[i for i, line in enumerate(lines) if line.where != OUTSIDE] for lines in (a, b)]
    pairs = list(common_places(*([lines[i].text for i in own] for lines, own in zip((a, b), places))))
    if any(len(pairs) == len(own) for own in places):
        return set(), set()
    return {places[0][i] for i, _ in pairs}, {places[1][j] for _, j in pairs}


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main text of the own pages of an ordered partition, each compared with the pages before and after."""
    before = after = held = None
    for batch in batches:
        done = []
        for page in batch.itertuples(index=False):
            lines = page_lines(page.html)
            if page.edge < 0:
                before = (page.host, lines)
                continue
            shared: set[int] = set()
            last = held[1:] if held else before
            if last and last[0] == page.host:
                first, shared = shared_lines(last[1], lines)
                if held:
                    held[0][-1].update(first)
            if held:
                done.append((*held[0][:2], main_text(held[2], held[0][-1])))
            held = None if page.edge > 0 else ((page.id, page.url, shared), page.host, lines)
        yield pd.DataFrame(done, columns=["id", "url", "text"])
    if held:
        yield pd.DataFrame([(*held[0][:2], main_text(held[2], held[0][-1]))], columns=["id", "url", "text"])


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Per page: id, url and the main text of its HTML, a line per block, empty if there is none.

    Character references are decoded. A page keeps the lines that neither markup nor a page next to it marks as
    frame; where articles hold most of these, only theirs. Pages with a null or odd URL count as one host; null
    HTML has no text. Ids must be unique.
    """
    host, path, _ = url_parts(F.col(url))
    key = F.concat_ws("\x01", host, path, F.lpad(F.col(id).cast("string"), 20, "0"))
    rows = pages.select(
        F.col(id).alias("id"), F.col(url).alias("url"), F.col(source).cast("string").alias("html"), host.alias("host"), key.alias("key")
    )
    kind = pages.schema[id].dataType.simpleString()
    found = in_order(rows, "key").drop("key").mapInPandas(_extract, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id), F.col("url").alias(url), "text")
