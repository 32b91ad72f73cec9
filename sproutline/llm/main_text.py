"""The main text of web pages, without menus, notices, adverts and comments.

Every paragraph gives points for its length and commas to the container around
it, half as many to the next one out, and so on. A container's points count by
the share of its text that is not links. The best container is kept with those
of its siblings that belong to the text too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 200  # pages whose texts are held at once

# Elements that never hold article text, and those whose content is not markup.
LEFT_OUT = frozenset("head nav footer aside form button select input textarea dialog menu script style noscript template title "
                     "iframe object svg math canvas audio video map datalist xmp noframes".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe xmp noframes".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that points go to, and others that start a new line.
CONTAINERS = frozenset("body main article section div td th center".split())
BLOCKS = CONTAINERS | LEFT_OUT | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr caption pre blockquote "
                                           "figure figcaption header address details summary hgroup hr".split())
INLINE_TEXT = frozenset("p h1 h2 h3 h4 h5 h6".split())  # closed by the next block
ALTERNATES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th")}
LISTS = frozenset("ul ol dl table div section".split())  # a menu is one of these

# Words in class names and ids, and roles, of what is not article text.
BOILERPLATE = frozenset("""
    ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip
    header masthead footer sidebar aside widget widgets
    cookie cookies consent gdpr notice notices notification alert popup modal overlay paywall
    comment comments disqus respond reply replies
    share sharing social related recommended newsletter subscribe subscription signup login search form
    contentinfo complementary hidden
""".split())
OWN_HEADER = frozenset("article entry post story section".split())  # with these, "header" names a heading of the text
LAYOUT = frozenset("with without has no".split())  # with these, a name tells of something elsewhere on the page
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ATTRIBUTE = re.compile(r"""(?i)(?:^|[\s"'/])(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?=[\s/]|$))""")
TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
COMMAS = re.compile("[,،、，;；]")


class Block:
    """An element that starts a new line, with what is known of the text in it."""

    __slots__ = ("tag", "names", "parent", "left_out", "chars", "linked", "links", "points", "titled")

    def __init__(self, tag: str, names: frozenset[str], parent: Block | None, left_out: bool):
        self.tag, self.names, self.parent, self.left_out = tag, names, parent, left_out
        self.chars = self.linked = self.links = 0
        self.points, self.titled = 0.0, tag == "h1"

    def link_share(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def score(self) -> float:
        return self.points * (1 - self.link_share()) if self.tag in CONTAINERS else 0.0


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, rest)`` of each tag and text; kind is ``text``, ``start`` or ``end``.

    What a browser would not show because the page ends inside it (an unclosed
    comment, script or tag) is left out, so each character is read once.
    """
    at = 0
    while at < len(html):
        tag = html.find("<", at)
        if tag != at:
            yield "text", "", html[at:tag] if tag > 0 else html[at:]
            if tag < 0:
                return
        following = html[tag + 1:tag + 2]
        if following.isascii() and following.isalpha() or following == "/" and html[tag + 2:tag + 3].isalpha():
            found = TAG.match(html, tag)
            if not found:
                return
            name, at = found[2].lower(), found.end()
            yield ("end" if found[1] else "start"), name, found[3]
            if name in RAW_TEXT and not found[1]:
                end = re.compile(rf"(?i)</{name}(?=[\s/>])").search(html, at)
                if not end:
                    return
                at = end.start()
        elif following and following in "!?/":
            closing = "-->" if html.startswith("<!--", tag) else ">"
            end = html.find(closing, tag + 2)
            if end < 0:
                return
            at = end + len(closing)
        else:
            yield "text", "", "<"
            at = tag + 1


def boilerplate_names(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Words in an element's class, id and role, and whether they mark it as not article text."""
    names, hidden = set(), False
    for name, value in ATTRIBUTE.findall(attributes):
        if "hidden" in name.lower():
            hidden = hidden or value.strip("\"'").lower() != "false"
        else:
            names.update(word.lower() for word in NAME.findall(value))
    marks = names & BOILERPLATE
    if names & OWN_HEADER or tag in INLINE_TEXT:
        marks = marks - {"header"}
    return frozenset(names), tag not in ("html", "body", "main") and (hidden or bool(marks) and not names & LAYOUT)


def read_page(html: str) -> tuple[list[Block], list[tuple[Block, str]]]:
    """The blocks of a page, and ``(block, text)`` of each line, both in page order."""
    here = Block("body", frozenset(), None, False)
    blocks, lines, opened = [here], [], Counter()
    pieces: list[str] = []
    linked, in_link = 0, False

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            lines.append((here, text))
            here.chars += len(text)
            here.linked += min(linked, len(text))
            here.points += len(text) / 100 + len(COMMAS.findall(text))
        pieces.clear()
        linked = 0

    def close() -> None:
        nonlocal here
        opened[here.tag] -= 1
        here = here.parent

    for kind, name, rest in markup(html):
        if kind == "text":
            if not here.left_out:
                pieces.append(unescape(rest) if "&" in rest else rest)
                linked += len(rest.strip()) if in_link else 0
        elif kind == "start":
            names, marked = boilerplate_names(name, rest) if rest else (frozenset(), False)
            if name == "a":
                in_link, here.links = True, here.links + 1
            if name == "br":
                pieces.append(" ")
            elif (name in BLOCKS or marked or name == here.tag) and not (name == "body" and here.parent is None):
                end_line()
                if name in BLOCKS and here.tag in INLINE_TEXT:
                    close()
                while here.tag in ALTERNATES.get(name, ()):
                    close()
                inside = here.left_out or name in LEFT_OUT or marked or (name == "header" and not opened["article"])
                block = Block(name, names, here, inside)
                blocks.append(block)
                if name not in EMPTY:
                    here = block
                    opened[name] += 1
        elif name == "a":
            in_link = False
        if kind == "end" and opened[name] > 0:
            end_line()
            while here.tag != name:
                close()
            close()
    end_line()
    return blocks, lines


def main_text(html: str | None) -> str:
    """The article of a page: its lines in page order, joined by spaces."""
    blocks, lines = read_page(html or "")
    for block in reversed(blocks[1:]):
        outer = block.parent
        outer.chars, outer.linked, outer.links = outer.chars + block.chars, outer.linked + block.linked, outer.links + block.links
        outer.points += block.points / 2 if block.tag in CONTAINERS else block.points
        outer.titled = outer.titled or block.titled and not block.left_out
    best = max(blocks, key=Block.score)
    if best.score() <= 0:
        return ""
    outer = best
    while outer.parent and outer.tag != "article":
        outer = outer.parent
    best = outer if outer.tag == "article" else best

    def belongs(block: Block) -> bool:
        """Whether a sibling of the best container is part of the text."""
        return block.link_share() < 0.5 and (block.tag in INLINE_TEXT or block.titled or block.score() >= best.score() / 5
                                             or (block.tag, block.names) == (best.tag, best.names))

    kept = set()
    for block in blocks:
        inside = block is best or block.parent in kept or (best.parent is not None and block.parent is best.parent and belongs(block))
        is_menu = block is not best and block.tag in LISTS and block.links > 1 and block.link_share() > 0.5
        if inside and not block.left_out and not is_menu:
            kept.add(block)
    return " ".join(text for block, text in lines if block in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the article text of every page.

    Null or empty HTML, and pages without any text besides boilerplate, give an
    empty text; ids and addresses are passed on as they are, repeated rows too.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
