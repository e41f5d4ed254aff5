"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of tags and class names that leads to it. Articles
repeat few paths with much text and punctuation, while menus, side columns and notices have paths of
short or linked texts. So text length and punctuation are summed up per path, spread to
neighbouring blocks, and fused to one ratio. The element that holds the best path's blocks is the article, with
its headings and short lines, linked or not; blocks elsewhere need a ratio near the best.

An ``article`` element takes the place of that one. Class names that speak of something else than content lower a path's
ratio. Only those of adverts, menus and reader comments take their elements out, unless these hold the article or most of the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that hold no text of the page, or text that is no content.
SILENT = frozenset("script style noscript template textarea select option button svg math iframe object canvas audio video head title datalist".split())
ASIDE = frozenset("nav footer aside form dialog menu".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind when they start.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOUNDS = frozenset("ul ol dl table article section div body".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
#: Words in a class, id or role of elements that hold no part of an article, wherever they stand.
NO_CONTENT = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr newsletter subscribe share sharing social "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager related recommended comment comments disqus reply replies responses".split()
)
#: Words that make content less likely.
DOUBTFUL = frozenset("notice notices alert popup modal overlay banner sidebar aside widget widgets footer header masthead toolbar topbar signup login search copyright legal complementary contentinfo".split())
LOWERED = 0.2
#: Share of the best path's ratio that another path must reach outside the best path's element, and of the longest article's text that another one must have.
SHARE = 0.5
ARTICLE_SHARE = 0.1

_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|[!?/][^>]*>)", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


class Element(NamedTuple):
    parent: int
    tag: str
    path: int  # the same number for elements with the same tags and class names from the root on
    doubtful: bool  # the element's names, or those of one around it, make content less likely
    no_content: bool


class Block(NamedTuple):
    element: int
    text: str
    linked: int


ROOT = Element(-1, "", 0, False, False)


def _names(attributes: str) -> tuple[str, set[str], bool]:
    """The class names without their numbers, all words of class, id and role, and whether the element is hidden."""
    classes, said, hidden = "", set(), False
    for name, *values in _NAMES.findall(attributes) if attributes.strip() else ():
        value = "".join(values).lower()
        hidden |= name.lower() == "hidden"
        said.update(re.split(r"[^a-z]+", value))
        if name.lower() == "class":
            classes = re.sub(r"\d+", "", value)
    return classes, said, hidden


def page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, parents first, and its blocks of text in order, without those inside elements that never hold content."""
    elements, blocks = [ROOT], []
    open_: list[int] = [0]
    tags: Counter[str] = Counter()  # open elements by tag
    paths: dict[tuple[int, str, str], int] = {}
    hidden_at: int | None = None  # how many elements were open around the outermost one that is left out
    parts: list[str] = []
    linked = links = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(open_[-1], text, linked))
        parts.clear()
        linked = 0

    def leave(ended: set[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these tags, and all in it, unless one of ``within`` stands between."""
        nonlocal hidden_at
        if not any(tags[tag] for tag in ended):
            return
        depth = len(open_) - 1
        while elements[open_[depth]].tag not in ended:
            if elements[open_[depth]].tag in within:
                return
            depth -= 1
        close()
        tags.subtract(elements[e].tag for e in open_[depth:])
        del open_[depth:]
        if hidden_at is not None and depth <= hidden_at:
            hidden_at = None

    while at < len(html):
        found = _TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text and hidden_at is None:
            parts.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in INLINE:
            links = max(0, links + (-1 if end else 1)) if tag == "a" else links
            if tag == "br" and hidden_at is None:
                parts.append(" ")
            continue
        links = 0
        if end:
            leave({tag})
            continue
        if tag in SILENT and tag != "head":
            if not attributes.endswith("/"):
                over = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                at = over.end() if over else len(html)
            if tag != "title" and hidden_at is None:
                parts.append(" ")
            continue
        leave(SIBLINGS.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set()), BOUNDS)
        if hidden_at is None:
            close()
        if tag in VOID:
            continue
        classes, said, hidden = _names(attributes)
        around = elements[open_[-1]]
        if hidden_at is None and (tag in ASIDE or tag == "header" and not tags["article"] + tags["main"] or hidden and tag not in ("html", "body", "article", "main")):
            hidden_at = len(open_)
        path = paths.setdefault((around.path, tag, classes), len(paths) + 1)
        named = tag not in ("html", "body", "article", "main")
        elements.append(Element(open_[-1], tag, path, around.doubtful or named and not DOUBTFUL.isdisjoint(said), named and not NO_CONTENT.isdisjoint(said)))
        open_.append(len(elements) - 1)
        tags[tag] += 1
    close()
    return elements, blocks


def _summed(elements: list[Element], values: dict[int, float]) -> list[float]:
    """For each element the sum of the values of it and all inside it."""
    sums = [values.get(e, 0) for e in range(len(elements))]
    for e in range(len(elements) - 1, 0, -1):
        sums[elements[e].parent] += sums[e]
    return sums


def _spread(elements: list[Element], marked: list[bool]) -> list[int]:
    """For each element the outermost marked one that it is or stands in, or -1."""
    found: list[int] = []
    for e, element in enumerate(elements):
        above = found[element.parent] if e else -1
        found.append(above if above >= 0 or not marked[e] else e)
    return found


def path_ratios(elements: list[Element], blocks: list[Block]) -> dict[int, float]:
    """The ratio of every path: how much unlinked text and punctuation its blocks and their neighbours have."""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    of = [elements[b.element].path for b in blocks]
    for b, path in zip(blocks, of):
        total = sums[path]
        total[0] += max(len(b.text) - b.linked, 0)
        total[1] += len(_PUNCTUATION.findall(b.text))
        total[2] += 1

    def smooth(values: list[float]) -> list[float]:
        near = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(near, near[1:], near[2:], strict=False)]

    ratios: dict[int, float] = defaultdict(float)
    length, marks = ([sums[path][k] / sums[path][2] for path in of] for k in (0, 1))
    for b, path, characters, points in zip(blocks, of, smooth(length), smooth(marks), strict=True):
        ratios[path] += (LOWERED if elements[b.element].doubtful else 1) * characters * (1 + points) / sums[path][2]
    return ratios


def content_blocks(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks of the page's article."""
    sizes: Counter[int] = Counter()
    for b in blocks:
        sizes[b.element] += len(b.text)
    held = _summed(elements, sizes)
    first = next((e for e, element in enumerate(elements) if element.tag == "article"), None)
    holds = _summed(elements, {e: 1 for e, element in enumerate(elements) if element.tag == "main" or e == first})
    gone = _spread(elements, [el.no_content and not holds[e] and 2 * held[e] <= held[0] for e, el in enumerate(elements)])
    blocks = [b for b in blocks if gone[b.element] < 0]
    plain: Counter[int] = Counter()
    article = _spread(elements, [el.tag == "article" for el in elements])
    for b in blocks:
        plain[article[b.element]] += max(len(b.text) - b.linked, 0)
    del plain[-1]
    if any(plain.values()):
        least = ARTICLE_SHARE * max(plain.values())
        return [b for b in blocks if article[b.element] >= 0 and plain[article[b.element]] >= least]
    if not blocks:
        return []

    ratios = path_ratios(elements, blocks)
    weight: Counter[int] = Counter()
    for b in blocks:
        path = elements[b.element].path
        weight[path] += ratios[path] * max(len(b.text) - b.linked, 0)
    best = max(ratios, key=lambda path: (weight[path], ratios[path], -path))
    # The innermost element around all blocks of the best path.
    around = Counter(max(elements[b.element].parent, 0) for b in blocks if elements[b.element].path == best)
    counts = _summed(elements, around)
    holder = max(e for e in range(len(elements)) if counts[e] == counts[0])
    # The page's body also holds its menus and side columns, so there every block must speak for itself.
    whole = elements[holder].tag in ("", "html", "body", "main")
    inside = _spread(elements, [e == holder for e in range(len(elements))])
    own = lambda b: elements[b.element].parent == holder or ratios[elements[b.element].path] >= SHARE * ratios[best]
    return [b for b in blocks if inside[b.element] >= 0 and not whole or 2 * b.linked <= len(b.text) and own(b)]


def main_text(html: str) -> str:
    """The content of a page, a line for each block."""
    return "\n".join(b.text for b in content_blocks(*page_blocks(html)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages``; null html, or a page without content, gives an empty text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [main_text(html or "") for html in rows.column("html").to_pylist()]
            yield pa.record_batch([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string")
