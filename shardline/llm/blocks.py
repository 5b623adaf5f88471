"""Leaf blocks of a web page: stretches of text between block-level tags, with what encloses them."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>?|[^<]+|<""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Elements without content, and elements whose content is not text of the page.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("iframe noscript script select style template textarea title".split())
#: Elements that a drawing (svg) cannot hold, so that their tags end it, and the parts of a drawing that can hold them.
LEAVING_TAGS = BLOCK_TAGS | frozenset("b big br code em embed i img listing meta nobr ruby s small span strong strike sub sup tt u var".split())
HOLDING_TAGS = frozenset("foreignobject desc title".split())
#: The end of attributes whose last slash belongs to a value without quotes.
SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"'=]*/\Z""")
#: Open elements that a start tag closes, and the elements that shield them.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
SHIELDS = frozenset("ul ol dl table".split())


class Block(NamedTuple):
    """One block: its text, the share of it inside links, and the features of its ancestors."""

    text: str
    linked: float
    ancestors: frozenset[str]


def tag_features(name: str, attributes: str) -> list[str]:
    """``tag:`` and, for each word of its class, id or role, ``name:`` with the word's first five letters."""
    found = [f"tag:{name}"]
    for groups in NAMES.findall(attributes):
        found += [f"name:{w.lower()[:5]}" for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", "".join(groups))]
    return found


def tag_parts(token: re.Match) -> tuple[str, bool, str]:
    """Name, whether it is an end tag, and attributes of a tag; the name of other tokens is empty."""
    return (token[2] or token[5] or "").lower(), bool(token[1] or token[4]), token[3] or token[6] or ""


def self_closed(attributes: str) -> bool:
    return attributes.endswith("/") and not SLASH_IN_VALUE.search(attributes)


def drawing_end(page: str, at: int, last_end: int) -> int:
    """Where the drawing ends whose start tag ends at ``at``: after its end tag, or before a tag that it cannot hold.

    ``last_end`` is the place of the page's last end tag of a drawing. Beyond it, no part of a drawing holds other elements.
    """
    opened = Counter(svg=1)
    while token := TOKEN.match(page, at):
        name, closing, attributes = tag_parts(token)
        held = at < last_end and any(opened[holder] for holder in HOLDING_TAGS)
        if (name in LEAVING_TAGS and not held) or (name == "a" and closing and not opened["a"]):
            return at
        at = token.end()
        if name in HOLDING_TAGS or name in ("svg", "a"):
            if closing:
                opened[name] = max(opened[name] - 1, 0)
            elif not self_closed(attributes):
                opened[name] += 1
            if not opened["svg"]:
                return at
    return at


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, character references decoded and white space collapsed; empty ones left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    links = linked = at = 0
    last_drawing_end = max(page.rfind("</svg"), page.rfind("</SVG"))

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append(Block(text, min(1.0, linked / len(text)), stack[-1][1]))
        parts.clear()
        linked = 0

    while token := TOKEN.match(page, at):
        at = token.end()
        name, closing, attributes = tag_parts(token)
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
                linked += len(token[0].strip()) * bool(links)
            continue
        if name == "svg":
            if not closing and not self_closed(attributes):
                at = drawing_end(page, at, last_drawing_end)
        elif name in HIDDEN_TAGS:
            end = None if closing else re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else at if closing else len(page)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK_TAGS:
            flush()
            links = 0
            if closing:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name), None)
                if depth:
                    del stack[depth:]
            elif name not in VOID_TAGS:
                ends = SIBLINGS.get(name, "p").split()
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] in ends:
                        del stack[depth:]
                        break
                    if stack[depth][0] in SHIELDS or (ends == ["p"] and stack[depth][0] != "p"):
                        break
                stack.append((name, stack[-1][1].union(tag_features(name, attributes))))
    flush()
    return blocks
