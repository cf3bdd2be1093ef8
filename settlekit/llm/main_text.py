"""The main text of web pages by scoring the tree of elements.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out as the page is read. Each remaining paragraph then gives points for
its length and its commas, fewer the more of it is links, to the elements around it; those
further out get less. The element with most points holds the article, together with
those of its siblings that read like parts of it.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.words import small_batches

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
# Their content is text without tags up to their own end tag.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
LEFT_OUT = {"head", "nav", "aside", "form", "footer", "button", "select", "dialog", "menu", "noscript", "template", "svg", "math",
            "object", "canvas", "audio", "video", "iframe", "script", "style", "title", "textarea", "noembed", "noframes"}
WHOLE = {"article", "main"}
# An open element of the first kind ends where one of the second begins.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
           "option": {"option"}}
# Words in the class, id or role of an element that is not part of the article.
READERS = {"comment", "comments", "commentlist", "discussion", "disqus", "replies", "respond", "responses"}
ASIDE = {"ad", "ads", "advert", "alert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "complementary",
         "consent", "contentinfo", "cookie", "cookies", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar",
         "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar",
         "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
ARTICLE = {"article", "content", "entry", "main", "post", "story"}

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
OPEN_QUOTE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PARAGRAPHS = {"p", "li", "td", "th", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "dt", "dd", "figcaption", "caption", "address"}
HEADINGS = {"h1", "h2"}
LEVELS = 3
PART_SHARE = 0.2
MENU_LINKS, MENU_SHARE = 3, 0.8


class Element:
    """A block element, with what was found in it and below it."""

    def __init__(self, tag: str, parent: Element | None, names: set[str]):
        self.tag, self.parent, self.names = tag, parent, names
        self.left_out = self.in_article = self.chosen = False
        self.chars = self.linked = self.links = 0
        self.headed = self.named = tag in ("h1", "main")
        self.points = self.total = 0.0


def tokens(page: str):
    """(kind, value, attributes) for each tag and text of a page; kind is open, close or text.

    Comments, declarations and whatever an unfinished tag holds are skipped. Each character
    is read a bounded number of times, whatever is left open.
    """
    at, end, tag = 0, len(page), TAG
    while at < end:
        sign = page.find("<", at)
        if sign < 0:
            yield "text", page[at:], ""
            return
        if sign > at:
            yield "text", page[at:sign], ""
        after = page[sign + 1 : sign + 2]
        if page.startswith("<!--", sign):
            close = page.find("-->", sign + 2)
            at = close + 3 if close >= 0 else end
        elif after in ("!", "?") or (after == "/" and not page[sign + 2 : sign + 3].isalpha()):
            close = page.find(">", sign)
            at = close + 1 if close >= 0 else end
        elif not ("a" <= after.lower() <= "z" or after == "/"):
            yield "text", "<", ""
            at = sign + 1
        else:
            found = tag.match(page, sign)
            if found is None and tag is TAG:
                tag = OPEN_QUOTE_TAG  # a quote stays open up to the end of the page
                found = tag.match(page, sign)
            if found is None:
                return
            at, name = found.end(), found[2].lower()
            yield "close" if found[1] else "open", name, found[3]
            if name in RAW and not found[1]:
                close = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(page, at)
                if close is None:
                    return
                at = close.start()


def _names(attributes: str) -> set[str]:
    if not attributes:
        return set()
    return {w.lower() for m in NAMES.finditer(attributes) for w in WORD.findall(m[1] or m[2] or m[3] or "")}


def read_blocks(page: str) -> tuple[list[tuple[Element, str, int]], list[Element]]:
    """The text blocks of a page, each with the element that holds it and how many of its
    characters are links, and all elements, outer ones before inner ones."""
    stack = [Element("html", None, set())]
    elements, blocks, text = list(stack), [], []
    open_tags: dict[str, int] = {}
    in_link, linked = False, 0

    def end_block() -> None:
        nonlocal linked, in_link
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((stack[-1], words, min(linked, len(words))))
        text.clear()
        in_link, linked = False, 0

    def close(name: str) -> None:
        while True:
            tag = stack.pop().tag
            open_tags[tag] -= 1
            if tag == name:
                return

    for kind, value, attributes in tokens(page):
        if kind == "text":
            text.append(value)
            linked += len(value) * in_link
        elif value in INLINE:
            if value == "a":
                in_link = kind == "open"
                stack[-1].links += in_link
            elif value in ("br", "img"):
                text.append(" ")
        else:
            end_block()
            if kind == "close":
                if open_tags.get(value):
                    close(value)
                continue
            if stack[-1].tag == "p":
                close("p")
            if value in ENDS_AT.get(stack[-1].tag, ()):
                close(stack[-1].tag)
            if value not in VOID and value not in ("html", "body"):
                stack.append(Element(value, stack[-1], _names(attributes)))
                stack[-1].left_out = bool(attributes and HIDDEN.search(attributes))
                elements.append(stack[-1])
                open_tags[value] = open_tags.get(value, 0) + 1
    end_block()
    return blocks, elements


def _leave_out(elements: list[Element]) -> None:
    """Mark the elements that are no part of any article, and all inside them."""
    for e in reversed(elements[1:]):
        up = e.parent
        up.chars, up.linked, up.links = up.chars + e.chars, up.linked + e.linked, up.links + e.links
        up.headed |= e.headed
        up.named |= e.named or e.tag == "article" or bool(e.names & ARTICLE and not e.names & ASIDE)
    for e in elements[1:]:
        up = e.parent
        # A box named after a part of the page may also be the frame around everything.
        frame = e.headed or (e.named and 2 * e.chars > elements[0].chars)
        e.in_article = up.in_article or e.tag in WHOLE
        e.left_out |= (
            up.left_out
            or (e.tag in LEFT_OUT and not (e.tag == "form" and frame))
            or (e.tag == "header" and not e.in_article)
            or (bool(e.names & READERS) and not e.headed)
            or (bool(e.names & ASIDE) and e.tag not in WHOLE and not frame)
            or (e.links >= MENU_LINKS and e.linked >= MENU_SHARE * e.chars and e.tag not in WHOLE))


def main_text(page: str | None) -> str:
    """The article of a page, one block a line; empty if the page has none."""
    blocks, elements = read_blocks(page or "")
    for holder, words, linked in blocks:
        holder.chars += len(words)
        holder.linked += linked
    _leave_out(elements)
    blocks = [b for b in blocks if not b[0].left_out]
    for e in elements:
        e.chars = 0
    for holder, words, linked in blocks:
        points = (1 + len(words) / 100 + words.count(",")) * (1 - linked / len(words))
        holder.chars += len(words)
        holder.total += points
        around = holder.parent if holder.tag in PARAGRAPHS and holder.parent else holder
        for level in range(LEVELS):
            if around is not None:
                around.points += points / 2**level
                around = around.parent
    for e in reversed(elements[1:]):
        e.parent.chars += e.chars
        e.parent.total += e.total
    best = max((e for e in elements if not e.left_out), key=lambda e: e.points)
    whole = best
    while whole is not None and whole.tag not in WHOLE:
        whole = whole.parent
    best = whole or best
    while best.parent is not None and best.parent.chars == best.chars:
        best = best.parent
    # A sibling is part of the article if it is a paragraph or heading, looks the same, or scores well.
    for e in elements:
        e.chosen = e is best or (e.parent is not None and (e.parent.chosen or (e.parent is best.parent and (
            e.tag in PARAGRAPHS or (e.tag, e.names) == (best.tag, best.names) or e.total >= PART_SHARE * best.total))))
    own = best.parent if best.tag not in WHOLE else None
    return "\n".join(words for holder, words, _ in blocks if holder.chosen or holder is own)


def extract_main_text(pages: DataFrame, html_col: str = "html", carried: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Per page: the ``carried`` columns and ``text``, the article of its whole html.

    Character references are decoded, white space inside a block is one space, and blocks
    stand in page order, one a line. A null or empty page, and one with nothing but menus and
    the like, gives an empty text. Repeated rows are answered each.
    """
    kept = pages.select(*carried, F.col(html_col).alias("text"))

    def extract(batches):
        for batch in small_batches(batches, len(carried)):
            texts = pa.array([main_text(p) for p in batch.column(len(carried)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*carried, "text"])

    return kept.mapInArrow(extract, kept.schema)
