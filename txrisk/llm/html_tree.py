"""A lenient HTML parser that builds an element tree and infers omitted optional tags."""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element categories, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}
_FOREIGN_TAGS = frozenset({"math", "svg"})
_IMPLIED_TAGS = frozenset({"body", "colgroup", "head", "html"})
_ESCAPABLE_TEXT_TAGS = frozenset({"textarea", "title"})
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "xmp",
        *_ESCAPABLE_TEXT_TAGS,
    )
}

# Maximum number of blocks reparented per misnested end tag, as in the standard's adoption agency algorithm.
_MAX_REPARENTED_BLOCKS = 8

_MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | = )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


@dataclass
class Element:
    """An HTML element. For a table, ``inner_tables`` is the number of levels of tables nested inside it."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)
    inner_tables: int = 0


class Page(NamedTuple):
    """A parsed page: its element tree, first title and embedded stylesheets."""

    root: Element
    title: str | None
    sheets: list[str]


def parse_html(html: str) -> Page:
    """Parse HTML in linear time and memory, even if it is malformed or deeply nested."""
    builder = _TreeBuilder()
    position = 0
    title = None
    stylesheets = []
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    while token := _MARKUP_PATTERN.search(html, position):
        builder.add(_decode_entities(html[position : token.start()]))
        position = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if token["closing"]:
            builder.end(tag)
            continue
        raw_attributes = _ATTRIBUTE_PATTERN.findall(token["attributes"])
        element = Element(
            tag,
            {name.lower(): "".join(value) for name, *value in reversed(raw_attributes)},
        )
        is_self_closing = tag in _VOID_TAGS or (
            token["attributes"].endswith("/")
            and (tag in _FOREIGN_TAGS or builder.is_in(_FOREIGN_TAGS))
        )
        if tag in _RAW_TEXT_END_PATTERNS and not is_self_closing:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            text = html[position : end_match.start()]
            position = end_match.end()
            element.children.append(
                _decode_entities(text) if tag in _ESCAPABLE_TEXT_TAGS else text
            )
            if tag == "title" and title is None and not builder.is_in(_FOREIGN_TAGS):
                title = " ".join(element.children[0].split())
            elif tag == "style" and not builder.is_in({"template"}):
                media = element.attributes.get("media", "").strip().lower()
                stylesheets.append(
                    text if media in ("", "all", "screen") else f"@media {{{text}}}"
                )
        builder.start(
            element,
            stays_open=not is_self_closing and tag not in _RAW_TEXT_END_PATTERNS,
        )
    builder.add(_decode_entities(html[position:]))
    return Page(builder.finish(), title, stylesheets)


def _decode_entities(text: str) -> str:
    return (
        unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


class _TreeBuilder:
    """Maintain the stack of open elements and apply the rules for implied start and end tags."""

    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]
        # Stack depths indexed by tag, so that lookups don't have to scan the stack.
        self._depths: dict[str, list[int]] = defaultdict(list)
        # Depths of inline elements whose end tag has been seen; each is popped once its open descendants close.
        self._ended: set[int] = set()

    def is_in(self, tags: Collection[str]) -> bool:
        return self._innermost(tags) > 0

    def add(self, node: Element | str) -> None:
        """Append a node to the current element. Misplaced table content goes before the table (foster parenting)."""
        if not node:
            return
        if (
            self._open[-1].tag in _TABLE_STRUCTURE_TAGS
            and getattr(node, "tag", None) not in _TABLE_PART_TAGS
        ):
            self._open[self._find({"table"}, ()) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def start(self, element: Element, stays_open: bool = True) -> None:
        tag = element.tag
        if tag in _TABLE_PART_TAGS:
            if not self._find({"table"}, {"template"}):
                return self.add(" ")
            parent_tags = {"table"} | (
                _TABLE_STRUCTURE_TAGS
                if tag in CELL_TAGS
                else ROW_GROUP_TAGS if tag == "tr" else set()
            )
            self._close_from(self._find(parent_tags, ()) + 1)
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self.start(Element("tr"))
        elif tag in BLOCK_TAGS:
            if tag in ("li", "dd", "dt"):
                self._close(
                    {"li"} if tag == "li" else {"dd", "dt"},
                    _SCOPE_TAGS | LIST_TAGS | {"dl"},
                )
            self._close({"p"}, _SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._close_from(len(self._open) - 1)
            elif tag == "table":
                self._close({"table"}, _SCOPE_TAGS)
        elif tag in ("a", "button", "option", "optgroup", "rp", "rt"):
            self._close(
                {"rp", "rt"} if tag in ("rp", "rt") else {tag}, _SCOPE_TAGS | BLOCK_TAGS
            )

        self.add(element)
        if stays_open:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag == "template":
            self._close({tag}, ())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag in BLOCK_TAGS:
            if not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            ):
                self.add(Element("p") if tag == "p" else "")
        elif tag == "br":
            self.add(Element("br"))
        elif depth := self._find({tag}, _SCOPE_TAGS):
            self._end_inline(depth)

    def finish(self) -> Element:
        self._close_from(1)
        return self.root

    def _end_inline(self, depth: int) -> None:
        """Close an inline element, reparenting any blocks still open in it and wrapping their content in a copy of it.

        If there are more than ``_MAX_REPARENTED_BLOCKS``, defer closing the element until those blocks close.
        """
        if (
            len(self._open) - depth > _MAX_REPARENTED_BLOCKS
            and self._blocks_inside(depth) > _MAX_REPARENTED_BLOCKS
        ):
            return self._ended.add(self._depths[self._open[depth].tag].pop())
        inline, *descendants = self._open[depth:]
        self._close_from(depth)
        blocks = [
            parent.children.pop()
            for parent, child in zip([inline, *descendants], descendants)
            if child.tag in BLOCK_TAGS
        ]
        for block in blocks:
            block.children = [Element(inline.tag, inline.attributes, block.children)]
            self.add(block)
            self._push(block)

    def _blocks_inside(self, depth: int) -> int:
        return sum(
            len(depths) - bisect(depths, depth)
            for depths in map(self._depths.get, BLOCK_TAGS)
            if depths
        )

    def _find(self, tags: Collection[str], scope_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope (see ``scope_tags``)."""
        if self._open[-1].tag in tags:
            return len(self._open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope_tags) else 0

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or len(self._open) - 1 in self._ended:
            closed = self._open.pop()
            if len(self._open) in self._ended:
                self._ended.remove(len(self._open))
            else:
                self._depths[closed.tag].pop()
            if closed.tag == "table" and self._depths["table"]:
                outer_table = self._open[self._depths["table"][-1]]
                outer_table.inner_tables = max(
                    outer_table.inner_tables, closed.inner_tables + 1
                )

    def _close(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        if depth := self._find(tags, scope_tags):
            self._close_from(depth)
        return bool(depth)
