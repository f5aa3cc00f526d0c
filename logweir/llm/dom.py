"""Parse HTML pages into trees of block elements with visible text nodes as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

# HTML block elements grouped by purpose. A node's kind is the index of its group in this mapping.
NODE_KINDS = {
    "text": "",
    "paragraph": "p pre blockquote address",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend caption figcaption",
    "list": "ul ol dl menu dir",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "article": "article",
    "main": "main",
    "landmark": "nav header footer aside form dialog search",
    "box": "body div section figure details fieldset center hgroup",
}

# Keywords in tag names and attributes that indicate an element's role. Each group is one bit of the hints bitmask.
HINT_KEYWORDS = {
    "content": "article main content post entry story prose text blog",
    "menu": "nav navbar navigation menu menubar topnav breadcrumb breadcrumbs pagination pager skip toolbar",
    "header": "header masthead banner topbar logo brand hdr",
    "footer": "footer foot ftr contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side complementary rail widget related recommended popular trending share social tags",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog alertdialog paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form fieldset search newsletter subscribe signup login",
    "comments": "comment comments commentlist reply replies responses discussion respond feedback",
}

_BLOCK_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}
_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}

# Position and layout words joined to a hint keyword without a separator, as in "rightsidebar" or "cookiebar".
_QUALIFIERS = "top bottom left right sub site page user bar box list links area block slot wrap wrapper container"
_COMPOUND = re.compile(2 * f"({'|'.join([*_HINT_BITS, *_QUALIFIERS.split()])})")

# Layout container kinds. A direct inline child that occupies its own line is treated as a block container.
_LAYOUT_KINDS = {_BLOCK_KIND_BY_TAG[tag] for tag in ("div", "article", "main", "td")}

# Classes like "has-sidebar" or "tag-search" describe an element's contents or topic rather than its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")

# Void elements, elements whose content is not page text, and start tags that implicitly close open elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"input", "button", "select", "textarea"}
_NON_CONTENT_TAGS = (
    set(
        "title script style noscript template iframe svg canvas object video audio".split()
    )
    | _CONTROL_TAGS
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Nodes(NamedTuple):
    """Nodes of a batch of pages in document order. Each root is its own parent; a subtree's ``end`` is exclusive."""

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    signature: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray


class _OpenElement(NamedTuple):
    """Parser stack entry for an open element: the block that owns its text, that block's stack level, and visibility.

    ``inline_hints`` combines the hints of the inline elements from that block down to this element.
    """

    tag: str
    block: int
    block_level: int
    is_hidden: bool
    inline_hints: int = 0


def _extract_hints(names: str) -> int:
    hints = 0
    for word in map(
        str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS.sub("", names))
    ):
        if word in _HINT_BITS:
            hints |= _HINT_BITS[word]
        elif word not in _BLOCK_KIND_BY_TAG and (compound := _COMPOUND.fullmatch(word)):
            hints |= _HINT_BITS.get(compound[1], 0) | _HINT_BITS.get(compound[2], 0)
    return hints


class _TreeBuilder(HTMLParser):
    """Parser that appends one page's nodes to ``rows``, each as a list in ``Nodes`` field order."""

    def __init__(self, rows: list[list]):
        super().__init__()
        self._rows = rows
        self._pieces = []
        self._link_chars = 0
        self._shared_hints = ~0
        self._stack = [_OpenElement("", len(rows), 0, False)]
        self._levels = defaultdict(list, {"": [0]})
        rows.append(["", len(rows), 0, 0, _BLOCK_KIND_BY_TAG["body"], 0, 0, 0, 0])

    def _add_node(
        self, parent: int, kind: int, hints: int = 0, signature: int = 0, text: str = ""
    ) -> int:
        depth = self._rows[parent][_DEPTH] + 1
        link_chars = min(self._link_chars, len(text))
        self._rows.append(
            [
                text,
                parent,
                len(self._rows) + 1,
                depth,
                kind,
                hints,
                signature,
                link_chars,
                0,
            ]
        )
        return len(self._rows) - 1

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._stack[-1].block
                if (
                    self._shared_hints > 1
                    and self._rows[parent][_KIND] in _LAYOUT_KINDS
                ):
                    parent = self._add_node(
                        parent,
                        _BLOCK_KIND_BY_TAG["div"],
                        self._shared_hints,
                        self._shared_hints,
                    )
                    self._rows[parent][_END] += 1
                self._add_node(parent, 0, text=text)
            self._pieces, self._link_chars, self._shared_hints = [], 0, ~0

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            top = self._stack[-1]
            if top.block_level == len(self._stack) - 1 and not top.is_hidden:
                self._end_text()
                self._rows[top.block][_END] = len(self._rows)
            self._levels[self._stack.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CONTROL_TAGS:
            self._rows[self._stack[-1].block][_CONTROLS] += 1
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].is_hidden:
                self._end_text()
            return
        if tag in _BLOCK_KIND_BY_TAG:
            for implied_end_tag in ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]:
                if self._stack[self._stack[-1].block_level].tag == implied_end_tag:
                    self._close_from(self._stack[-1].block_level)
        elif tag == "a":
            self.handle_endtag(tag)
        attr_map, level, (_, block, block_level, is_hidden, inline_hints) = (
            dict(attrs),
            len(self._stack),
            self._stack[-1],
        )
        hidden_by_attrs = (
            "hidden" in attr_map
            or "style" in attr_map
            and _HIDDEN_STYLE.search(attr_map["style"] or "")
        )
        is_hidden = (
            is_hidden
            or tag in _NON_CONTENT_TAGS
            or bool(hidden_by_attrs and tag not in ("html", "body"))
        )
        names = [value for name, value in attrs if value and name in _NAMING_ATTRIBUTES]
        if tag in _BLOCK_KIND_BY_TAG and not is_hidden:
            self._end_text()
            hints = 0 if tag == "body" else _extract_hints(" ".join([tag, *names]))
            inline_hints = 0
            block = self._add_node(
                block,
                _BLOCK_KIND_BY_TAG[tag],
                hints,
                crc32(f"{tag} {attr_map.get('class')}".encode()),
            )
        elif names and tag != "html":
            inline_hints |= _extract_hints(" ".join(names))
        self._levels[tag].append(level)
        self._stack.append(
            _OpenElement(
                tag,
                block,
                level if tag in _BLOCK_KIND_BY_TAG else block_level,
                is_hidden,
                inline_hints,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        levels = self._levels.get(tag)
        # An inline end tag does not close block elements opened inside that element.
        if levels and (
            tag in _BLOCK_KIND_BY_TAG
            or tag in _NON_CONTENT_TAGS
            or levels[-1] > self._stack[-1].block_level
        ):
            self._close_from(levels[-1])
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(data)
            if not data.isspace():
                self._shared_hints &= self._stack[-1].inline_hints
            if self._levels.get("a"):
                self._link_chars += len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` sections as comments, as browsers do; the base class raises an error for most of them."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._close_from(0)


_END, _DEPTH, _KIND, _CONTROLS = map(
    Nodes._fields.index, ("end", "depth", "kind", "controls")
)


def parse_pages(pages: Iterable[str]) -> Nodes:
    """Parse one or more HTML pages, tolerating missing or unmatched end tags and arbitrary nesting depth."""
    rows = []
    for html in pages:
        builder = _TreeBuilder(rows)
        builder.feed(html.removeprefix("\ufeff"))
        builder.close()
    texts, *numeric_columns = zip(*rows)
    return Nodes(list(texts), *map(np.array, numeric_columns))
