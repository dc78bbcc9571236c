"""Extract the visible text of web pages, laid out as in a text-mode browser.

Boilerplate such as menus and footers is not removed. Visibility is determined only by the page's own markup and
styles; external stylesheets are not fetched and scripts are not run. Styles and attributes that hide ``html`` or
``body`` are ignored, because pages use them only until their scripts have run.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Generator, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from txrisk.llm.html_styles import HIDING_VALUES, apply_styles
from txrisk.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)
from txrisk.llm.rows import sanitize_text
from txrisk.llm.words import with_arrow_batch_limit

# Tags grouped by their default browser rendering.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template "
    "title video".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAKING_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option"}
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "list-item", "table", "table-row"}
)

_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER_PATTERN = re.compile(r"\s*([+-]?[0-9]{1,9})")
_NEW_LINE, _BLANK_LINE = 1, 2
_GUTTER_WIDTH = 2
# Limit defined by the HTML standard.
_MAX_COLSPAN = 1000


@dataclass(frozen=True)
class LayoutLimits:
    """Whitespace limits that keep output size linear in input size. Text and list markers are never truncated.

    List indentation is capped at ``deepest_indent`` characters. A cell wider than ``widest_column`` shifts the
    rest of its row instead of widening the column, and no cell is padded beyond ``widest_padding``. A table
    containing more than ``nested_tables`` levels of nested tables is rendered with its cells stacked vertically.
    """

    deepest_indent: float = 80
    widest_column: float = 80
    widest_padding: float = 1024
    nested_tables: float = 16


# Aligns everything, but output size can be quadratic in page size.
UNLIMITED_LAYOUT = LayoutLimits(math.inf, math.inf, math.inf, math.inf)


def extract_text(
    pages: DataFrame,
    layout: LayoutLimits = LayoutLimits(),
    title: str = "title",
    text: str = "text",
) -> DataFrame:
    """Replace the ``html`` column with each page's ``title`` and visible ``text``.

    Block elements start a new line; paragraphs, headings, lists and tables are separated by blank lines. List
    items get a marker and indentation, and table cells are aligned in columns. Null or empty HTML yields empty
    text, a missing title yields null, and malformed markup is repaired. Each row is rendered independently and
    in full, so there is no shuffle, duplicates are preserved and an empty input returns an empty DataFrame.
    Other columns pass through, except that any named like the two output columns are overwritten.
    """

    @arrow_udf("title string, text string")
    def render_batch(html_batch: pa.Array) -> pa.Array:
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array(
            [render(html.as_py(), layout) for html in html_batch], result_type
        )

    rendered = render_batch(sanitize_text("html"))
    return (
        with_arrow_batch_limit(pages)
        .withColumns({title: rendered["title"], text: rendered["text"]})
        .drop("html")
    )


def render(html: str, layout: LayoutLimits = LayoutLimits()) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root, title, stylesheets = parse_html(html)
    apply_styles(root, stylesheets)
    flow = _TextFlow(layout)
    _run_trampoline(flow.show(root, visible=True, verbatim=False))
    return title, "\n".join(flow.lines())


def _run_trampoline(generator: Iterator) -> None:
    """Run a generator and those it yields depth-first, using an explicit stack to avoid the recursion limit."""
    stack = [generator]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()


class _TextFlow:
    """Line-oriented text buffer. Spaces, line breaks and list markers are deferred until text follows them."""

    def __init__(self, layout: LayoutLimits) -> None:
        self._layout = layout
        self._parts: list[str] = []
        self._breaks, self._space = 0, False
        self._indent, self._marked_indent = 0, ""
        self._numbers: list[int | None] = []

    def lines(self) -> list[str]:
        return [line.rstrip() for line in "".join(self._parts).split("\n")]

    def show(
        self, element: Element, visible: bool, verbatim: bool
    ) -> Iterator[Iterator]:
        """Render ``element`` into the buffer. Run the returned generator with :func:`_run_trampoline`."""
        tag, style = element.tag, element.style
        if _is_removed(element):
            return
        visible = _is_visible(style, visible)
        verbatim = style.get(
            "white-space", "pre" if verbatim or tag in _PREFORMATTED_TAGS else "normal"
        ).startswith("pre")
        margin = self._gap_around(tag, style.get("display"))
        outer_indent = self._indent
        self._breaks, outer_marker_width = max(
            self._breaks + (tag == "br"), margin
        ), len(self._marked_indent)

        if tag in LIST_TAGS:
            self._numbers.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
        elif tag == "li" and margin:
            self._mark_item(element)
        elif tag in _INDENTED_TAGS:
            self._indent += 2
        self._indent = min(self._indent, self._layout.deepest_indent)

        if tag == "table" and element.inner_tables <= self._layout.nested_tables:
            lines = yield from _render_table(element, visible, self._layout)
            self._write_verbatim("\n".join(lines))
        else:
            for child in _get_rendered_children(element):
                if isinstance(child, Element):
                    yield self.show(child, visible, verbatim)
                elif visible and verbatim:
                    self._write_verbatim(child)
                else:
                    self._write_collapsed(child if visible else " ")

        if tag in LIST_TAGS:
            self._numbers.pop()
        self._breaks, self._indent = max(self._breaks, margin), outer_indent
        self._marked_indent = self._marked_indent[
            : max(outer_indent, outer_marker_width)
        ]

    def _gap_around(self, tag: str, display: str | None) -> int:
        if not (display in _BLOCK_DISPLAYS if display else tag in _LINE_BREAKING_TAGS):
            return 0
        return (
            _BLANK_LINE
            if tag in _MARGIN_TAGS and not (tag in LIST_TAGS and self._numbers)
            else _NEW_LINE
        )

    def _mark_item(self, item: Element) -> None:
        marker = "- "
        if self._numbers and self._numbers[-1] is not None:
            number = _get_int_attribute(item, "value", self._numbers[-1])
            marker, self._numbers[-1] = f"{number}. ", number + 1
        self._marked_indent = self._marked_indent.ljust(self._indent) + marker
        self._indent += len(marker)

    def _write_collapsed(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._parts:
            self._parts += [
                "\n" * self._breaks if self._parts else "",
                self._marked_indent.ljust(self._indent),
            ]
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text.replace("\xa0", " "))
        self._breaks, self._space, self._marked_indent = 0, False, ""


def _is_removed(element: Element) -> bool:
    """Return whether the element and its entire subtree are excluded from rendering."""
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    is_hidden_by_css = any(
        element.style.get(prop) in HIDING_VALUES[prop]
        for prop in ("display", "opacity")
    )
    return (
        element.tag in _NON_RENDERED_TAGS
        or "hidden" in element.attributes
        or is_closed_dialog
        or is_hidden_by_css
    )


def _is_visible(style: dict[str, str], inherited: bool) -> bool:
    """Resolve the CSS ``visibility`` property. Unlike removal, it can be overridden by descendants."""
    return {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), inherited
    )


def _get_rendered_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child for child in children if getattr(child, "tag", None) == "summary"
        ][:1]
    if element.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    int_match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(int_match[1]) if int_match else default


def _iter_table_parts(parent: Element, visible: bool) -> Iterator[tuple[Element, bool]]:
    """Yield ``(element, visible)`` for the captions and rows of a table, or the cells of a row."""
    for part in parent.children:
        if not _is_removed(part):
            entry = part, _is_visible(part.style, visible)
            yield from (
                _iter_table_parts(*entry) if part.tag in ROW_GROUP_TAGS else [entry]
            )


def _render_table(
    table: Element, visible: bool, layout: LayoutLimits
) -> Generator[Iterator, None, list[str]]:
    """Render a table as lines of text: captions first, then rows with each cell left-aligned in its column."""
    output_lines: list[str] = []
    rows: list[list[tuple[int, list[str]]]] = []
    width_constraints: dict[int, list[tuple[int, int]]] = defaultdict(list)
    row_spans = _RowSpans()
    for part, part_visible in _iter_table_parts(table, visible):
        if part.tag == "caption":
            flow = _TextFlow(layout)
            yield flow.show(part, part_visible, verbatim=False)
            output_lines += flow.lines()
            continue
        cells, column = [], 0
        for cell, cell_visible in _iter_table_parts(part, part_visible):
            column = row_spans.first_free(column, len(rows))
            flow = _TextFlow(layout)
            yield flow.show(cell, cell_visible, verbatim=False)
            lines = [line for line in flow.lines() if line]
            end_column = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
            )
            row_spans.add(
                column, end_column, len(rows) + _get_int_attribute(cell, "rowspan", 1)
            )
            if lines:
                width_constraints.setdefault(column, [])
                width_constraints[end_column].append(
                    (
                        column,
                        min(max(map(_display_width, lines)), layout.widest_column)
                        + _GUTTER_WIDTH,
                    )
                )
                cells.append((column, lines))
            column = end_column
        rows.append(cells)

    column_offsets, offset = {}, 0
    for end_column in sorted(width_constraints):
        column_offsets[end_column] = offset = max(
            [
                offset,
                *(
                    column_offsets[column] + width
                    for column, width in width_constraints[end_column]
                ),
            ]
        )
    for cells in rows:
        output_lines += _join_cells_horizontally(
            [
                (min(column_offsets[column], layout.widest_padding), lines)
                for column, lines in cells
            ]
        )
    return output_lines


class _RowSpans:
    """Track columns occupied by cells, or runs of adjacent cells, as start column -> (end column, first free row)."""

    def __init__(self) -> None:
        self._cells: dict[int, tuple[int, float]] = {}
        self._runs: dict[int, tuple[int, float]] = {}

    def add(self, column: int, end_column: int, first_free_row: int) -> None:
        self._cells[column] = end_column, first_free_row

    def first_free(self, column: int, row: int) -> int:
        end_column, first_free_row = self._runs.get(column, (column, 0))
        if first_free_row <= row:
            end_column, first_free_row = column, math.inf
        while (cell := self._cells.get(end_column)) and cell[1] > row:
            end_column = cell[0]
            first_free_row = min(first_free_row, cell[1])
        self._runs[column] = end_column, first_free_row
        return end_column


def _join_cells_horizontally(cells: list[tuple[int, list[str]]]) -> list[str]:
    height = max((len(lines) for _, lines in cells), default=0)
    parts = [[] for _ in range(height)]
    widths = [0] * height
    for offset, lines in cells:
        for line_index, line in enumerate(lines):
            padding = max(
                offset - widths[line_index], _GUTTER_WIDTH if parts[line_index] else 0
            )
            parts[line_index] += [" " * padding, line]
            widths[line_index] += padding + _display_width(line)
    return ["".join(line) for line in parts]


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining marks as zero."""
    if line.isascii():
        return len(line)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
    )
