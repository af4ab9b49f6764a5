"""The main text of web pages, chosen by how much prose their tag paths hold."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, declarations and tags.  A quote in a tag counts only where a value begins, and only if it is closed.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*)(?:>|$)", re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is text, not markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
#: Elements without an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
                  "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Elements that end an open element of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
#: Elements that no start tag closes for such an end.
BOUNDS = {"ul", "ol", "dl", "table", "article", "div", "section", "body"}
#: Elements that never hold main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog", "canvas", "object"}
#: Words in class, id or role that mark an element as something beside the article.
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies", "search",
               "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words in an id that mark an element inside an article.  Other ids there are mostly made from headings.
THREAD_WORDS = {"comment", "comments", "disqus", "replies"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that an article is made of.
CONTENT = {"p", "figure", "figcaption", "blockquote", "pre", "table", "tr", "td", "th", "dl", "dt", "dd"}
#: Elements made to hold an article.
HOMES = {"article", "main"}
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
#: Elements that can hold an article, and the share of the prose that its container has.
HOLDERS, WHOLE = HOMES | {"body", "div", "section", "td"}, 0.9
#: A path is prose if its score reaches this share of the page's best.
SHARE = 0.5


@dataclass(slots=True, eq=False)
class Mark:
    """An element marked as beside the article, the marked one around it, and the prose in it."""

    outer: Mark | None
    prose: int = 0
    wrapper: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """An open element.  ``path`` numbers its tag path, and ``home`` says whether it is in an article or main element."""

    tag: str
    parent: Element | None = None
    path: int = 0
    dropped: bool = False
    home: bool = False
    mark: Mark | None = None
    prose: int = 0
    chosen: bool = False


@dataclass(slots=True, eq=False)
class Block:
    """A block of text, the characters of it in links, and the innermost element around it that is no part of a line."""

    text: str
    links: int
    element: Element

    @property
    def prose(self) -> int:
        return max(0, len(self.text) - self.links)


@dataclass(slots=True)
class Page:
    """The blocks, elements and marks of a page in order.  Every element follows the one around it."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    marks: list[Mark] = field(default_factory=list)


def _marked(tag: str, attributes: str, home: bool) -> bool:
    """Whether class, role or id name an element as something beside the article.

    Parts of compound names do not count on headings, in a line of text, or on
    what an article is made of, and inside an article only few ids do.
    """
    if "=" not in attributes:
        return False
    named = {name.lower(): "".join(value).lower() for name, *value in ATTRIBUTE.findall(attributes)}
    styles = f"{named.get('class', '')} {named.get('role', '')}"
    if not ASIDE_WORDS.isdisjoint(styles.split()):
        return True
    if tag in INLINE or tag in HEADINGS or home and tag in CONTENT:
        return False
    return (not ASIDE_WORDS.isdisjoint(re.findall("[a-z]+", styles))
            or not (THREAD_WORDS if home else ASIDE_WORDS).isdisjoint(re.findall("[a-z]+", named.get("id", ""))))


def _opened(tag: str, attributes: str, around: Element, page: Page, paths: dict[tuple[int, str], int]) -> Element:
    """The element that a start tag opens.  A mark around it does not reach a main element, nor an article that has none itself."""
    path = around.path if tag in INLINE else paths.setdefault((around.path, tag), len(paths) + 1)
    new = Element(tag, around, path, around.dropped, around.home or tag in HOMES, around.mark)
    page.elements.append(new)
    if around.dropped or tag in ASIDE or tag == "header" and not around.home:
        new.dropped = True
        return new
    marked = tag not in ("html", "body", "main") and _marked(tag, attributes, around.home)
    if tag == "main" or tag == "article" and not marked:
        new.mark = None
    elif marked and tag != "article":
        new.dropped = tag in INLINE
        new.mark = Mark(around.mark)
        page.marks.append(new.mark)
    return new


def read_page(source: str) -> Page:
    """Blocks of text in order, without those in elements that never hold main text.  The time grows with the length of the page."""
    page, root = Page(), Element("")
    page.elements.append(root)
    paths: dict[tuple[int, str], int] = {}
    stack, opened, parts = [root], Counter(), []
    links = at = linked = 0

    def flush() -> None:
        nonlocal links
        if text := " ".join(html.unescape("".join(parts)).split()):
            element = stack[-1]
            while element.tag in INLINE:
                element = element.parent
            page.blocks.append(Block(text, links, element))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not stack[-1].dropped:
            parts.append(text)
            links += len(text) * (linked > 0)

    def close(tags: set[str]) -> None:
        """Close the innermost open element of these tags, and all in it."""
        nonlocal linked
        last = len(stack) - 1
        while stack[last].tag not in tags:
            last -= 1
        if any(e.tag not in INLINE for e in stack[last:]):
            flush()
        for element in stack[last:]:
            linked -= element.tag == "a"
            opened[element.tag] -= 1
        del stack[last:]

    while tag_at := MARKUP.search(source, at):
        add(source[at:tag_at.start()])
        at = tag_at.end()
        if not tag_at[2]:
            continue
        tag = tag_at[2].lower()
        if tag_at[1]:
            if opened[tag]:
                close({tag})
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|$)", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        ends = SIBLINGS.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        while any(opened[t] for t in ends):
            inner = next(e.tag for e in reversed(stack) if e.tag in ends or e.tag in BOUNDS)
            if inner not in ends:
                break
            close({inner})
            if tag != "tr":
                break
        if tag in ("br", "img", "wbr"):
            add(" " * (tag == "br"))
            continue
        if tag not in INLINE:
            flush()
        if tag not in EMPTY:
            linked += tag == "a"
            opened[tag] += 1
            stack.append(_opened(tag, tag_at[3], stack[-1], page, paths))
    add(source[at:])
    flush()
    return page


def _without_marked(page: Page) -> list[Block]:
    """The blocks in no marked element, where a mark on what wraps most of the page's prose does not count.

    If an article or main element without a mark has prose, no marked one wraps the article.
    """
    for block in page.blocks:
        if block.element.mark:
            block.element.mark.prose += block.prose
    for mark in reversed(page.marks):
        if mark.outer:
            mark.outer.prose += mark.prose
    home = any(b.prose and not b.element.mark and b.element.home for b in page.blocks)
    total = sum(b.prose for b in page.blocks)
    for mark in page.marks:
        mark.wrapper = not home and 2 * mark.prose > total and (mark.outer is None or mark.outer.wrapper)
    return [b for b in page.blocks if b.element.mark is None or b.element.mark.wrapper]


def _container(page: Page, prose: list[Block]) -> Element | None:
    """The element that holds the article, given its blocks of prose.

    It is the article or main element around the smallest holder of nearly all prose, or else that holder.
    """
    for block in prose:
        block.element.prose += block.prose
    for element in reversed(page.elements[1:]):
        element.parent.prose += element.prose
    whole = WHOLE * page.elements[0].prose
    inner = next((e for e in reversed(page.elements) if e.prose and e.tag in HOLDERS and e.prose >= whole), None)
    around = inner
    while around and around.tag not in HOMES:
        around = around.parent
    return around or inner


def main_text(source: str | None) -> str:
    """The blocks of the article, one per line.

    Per root-to-leaf tag path, the characters outside links and the punctuation
    marks are added up over the page and divided by the number of blocks.  The
    two ratios are fused on a logarithmic scale, smoothed with those of all
    paths under the same parent, and held against the page's best path.  This
    finds the prose, and the prose finds the element that holds the article, of
    which every block is kept, short list items and table cells included.  If
    that is only the body, blocks of nothing but links are taken for menus.
    """
    page = read_page(source or "")
    blocks = _without_marked(page)
    sums: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
    keys = [(("path", b.element.path), ("under", b.element.parent.path if b.element.parent else -1)) for b in blocks]
    for block, both in zip(blocks, keys):
        own = (1, block.prose, len(PUNCTUATION.findall(block.text)) if block.links < len(block.text) else 0)
        for key in both:
            sums[key] = [a + b for a, b in zip(sums[key], own)]
    ratio = lambda key: math.log1p(sums[key][1] / sums[key][0]) + math.log1p(sums[key][2] / sums[key][0])
    score = {path: ratio(path) + ratio(under) for path, under in keys}
    best = max(score.values(), default=0)
    prose = [b for b, (path, _) in zip(blocks, keys) if score[path] > 0 and score[path] >= SHARE * best]
    container = _container(page, prose)
    for element in page.elements:
        element.chosen = element is container or element.parent is not None and element.parent.chosen
    chosen = set(map(id, prose))
    return "\n".join(b.text for b in blocks if id(b) in chosen or b.element.chosen and (container.tag != "body" or b.prose))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; an empty text where there is none.

    The whole page is read, however long.  A null page is empty; repeated rows
    and null ids come back as they are.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": list(map(main_text, batch["html"]))})

    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInPandas(extract, "page_id bigint, url string, text string")
