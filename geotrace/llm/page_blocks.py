"""Cuts a web page into leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr "
    # Formulas and drawings stand inside a line of text.
    "math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle mpadded mphantom menclose msub msup msubsup munder mover munderover "
    "mmultiscripts mtable mtr mtd semantics svg g defs use symbol path rect circle ellipse line polyline polygon text tspan textpath "
    "lineargradient radialgradient stop clippath mask pattern marker filter".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never page text.
HIDDEN = frozenset("script style noscript template title desc metadata annotation annotation-xml iframe textarea select object audio video canvas".split())
# An item closes the one before it, but not one of an enclosing list or table.
ITEMS = {
    "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
    "option": {"select"},
}
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PART = re.compile(r"[a-z]+")
# Bits into which the words of a path are hashed.
PATH_SIZE = 96


class Block(NamedTuple):
    path: int  # one hashed bit for each tag from the root, and for each word of their classes, ids and roles
    text: str
    linked: int  # characters inside links


def blocks(page: str) -> list[Block]:
    """Blocks in page order, with character references decoded and white space
    collapsed.  Unclosed tags, comments and quotes are tolerated; the time is
    linear in the length of the page."""
    found: list[Block] = []
    stack: list[tuple[str, int]] = []
    places: dict[str, list[int]] = defaultdict(list)  # of each tag in the stack
    parts: list[str] = []
    linked = in_link = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(stack[-1][1] if stack else 0, text, linked))
        parts.clear()
        linked = 0

    def leave(tag: str, within: Iterable[str] = ()) -> None:
        if places[tag] and not any(places[w] and places[w][-1] > places[tag][-1] for w in within):
            for name, _ in reversed(stack[places[tag][-1] :]):
                places[name].pop()
                stack.pop()

    while at < len(page):
        mark = page.find("<", at)
        if mark < 0:
            mark = len(page)
        if mark > at:
            parts.append(page[at:mark])
            linked += (mark - at) * bool(in_link)
        if mark == len(page):
            break
        if page.startswith("<!--", mark):
            end = page.find("-->", mark + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = TAG.match(page, mark)
        if not tag and page[mark + 1 : mark + 2] not in ("!", "?", "/"):
            parts.append("<")
            at = mark + 1
            continue
        end, quotes, seen = page.find(">", mark), 0, mark
        while end >= 0:
            quotes += page.count('"', seen, end)
            if quotes % 2 == 0:
                break
            seen, quote = end, page.find('"', end)
            end = page.find(">", quote) if quote >= 0 else -1
        if end < 0:
            end = page.find(">", mark)
        at = end + 1 if end >= 0 else len(page)
        if not tag:
            continue
        closing, name = tag[1], tag[2].lower()
        if name in HIDDEN:
            if not closing and page[at - 2 : at - 1] != "/":
                over = re.compile(f"</{name}\\b[^>]*>?", re.I).search(page, at)
                at = over.end() if over else len(page)
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name in INLINE:
            in_link = max(0, in_link + (-1 if closing else 1)) if name == "a" else in_link
            continue
        close()
        in_link = 0
        if closing:
            leave(name)
        elif name not in VOID:
            leave("p", ("td", "th", "button", "li"))
            if name in ITEMS:
                leave(name, ITEMS[name])
            words = [w for m in NAMES.finditer(page, tag.end(), at) for w in PART.findall((m[1] or m[2] or m[3] or "").lower())]
            path = stack[-1][1] if stack else 0
            for word in (name, *("." + w for w in words)):
                path |= 1 << zlib.crc32(word.encode()) % PATH_SIZE
            places[name].append(len(stack))
            stack.append((name, path))
    close()
    return found
