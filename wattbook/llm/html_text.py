"""Render the visible text of HTML pages like a text browser, with block spacing, list markers and aligned tables."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from wattbook.llm.batches import map_text
from wattbook.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    INDENTED_TAGS,
    LIST_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)

# Block elements with a default browser margin, rendered here as a blank line.
MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
INDENT = "  "
BULLET = "* "
COLUMN_GAP = 2

# A column is as wide as its widest cell, so padding can grow quadratically with table size. If it exceeds this many
# spaces per cell and character, long cells are wrapped. If it still exceeds the limit, rows are left unpadded.
MAX_PADDING = 100
WRAP_WIDTH = 80

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")
_LINE_WRAP_PATTERN = re.compile(
    rf"(?:\A|(?=\S))(?:.{{0,{WRAP_WIDTH}}}(?<!\s)(?!\S)|.{{{WRAP_WIDTH}}})"
)


def extract_text(
    pages_df: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add a column with each page's visible text. Null pages and pages with no visible text yield an empty string.

    Navigation and other boilerplate is visible and therefore kept. Malformed markup is repaired, never rejected.
    Duplicate rows are preserved, and an empty input returns no rows.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render(html or "") for html in html_batch.to_pylist()], pa.string()
        )

    return pages_df.withColumn(
        text_column, map_text(html_column, render_batch, "string")
    )


def render(html: str) -> str:
    return "\n".join(_render_lines(parse(html), in_list=False))


class _TextFlow:
    """Line buffer that defers line breaks and spaces until the next text, collapsing margins and trimming both ends."""

    def __init__(self):
        self._parts = []
        self._breaks = 0
        self._blank = False

    def separate(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def words(self, text: str) -> None:
        if "\n" in text or "  " in text or "\t" in text or "\f" in text or "\r" in text:
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self._blank |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.verbatim(stripped)
            self._blank = text.endswith(" ")

    def preformatted(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            if line:
                self.verbatim(line)

    def verbatim(self, text: str) -> None:
        if self._parts:
            self._parts.append("\n" * self._breaks or " " * self._blank)
        self._parts.append(text)
        self._breaks, self._blank = 0, False

    def lines(self) -> list[str]:
        text = "".join(self._parts).replace("\xa0", " ").replace("\xad", "").rstrip()
        return [line.rstrip() for line in text.split("\n")] if text else []


def _render_lines(element: Element, in_list: bool) -> list[str]:
    flow = _TextFlow()
    _render_children(element, element.children, flow, in_list)
    return flow.lines()


def _render_children(
    parent: Element, children: list, flow: _TextFlow, in_list: bool
) -> None:
    """Render child nodes. Elements that only add a margin can nest to any depth, so they use a stack, not recursion."""
    stack = [(parent, enumerate(children), _iter_list_markers(parent), 0)]
    while stack:
        parent, remaining_children, markers, margin = stack[-1]
        for index, child in remaining_children:
            if not isinstance(child, str):
                marker = next(markers) if child.tag == "li" else ""
                if (
                    child.tag in ("br", "table")
                    or child.block
                    and child.tag in INDENTED_TAGS
                ):
                    _render_element(child, flow, in_list, marker)
                    continue
                margin = _margin(child.tag, in_list) if child.block else 0
                flow.separate(margin)
                stack.append(
                    (
                        child,
                        enumerate(child.children),
                        _iter_list_markers(child),
                        margin,
                    )
                )
                break
            elif parent.preformatted:
                flow.preformatted(
                    child.removeprefix("\n") if index == 0 and parent.block else child
                )
            else:
                flow.words(child)
        else:
            flow.separate(margin)
            stack.pop()


def _margin(tag: str, in_list: bool) -> int:
    return 2 if tag in MARGIN_TAGS and not (in_list and tag in LIST_TAGS) else 1


def _render_element(
    element: Element, flow: _TextFlow, in_list: bool, marker: str
) -> None:
    tag = element.tag
    if tag == "br":
        flow.line_break()
        return
    if not element.block and tag != "table":
        _render_children(element, element.children, flow, in_list)
        return
    margin = _margin(tag, in_list)
    flow.separate(margin)
    if tag == "table":
        _write_hanging_lines(_render_table(element), "", flow)
    elif tag in INDENTED_TAGS:
        _write_hanging_lines(
            _render_lines(element, in_list or tag == "li"), marker or INDENT, flow
        )
    else:
        _render_children(element, element.children, flow, in_list)
    flow.separate(margin)


def _write_hanging_lines(lines: list[str], marker: str, flow: _TextFlow) -> None:
    """Write lines with a hanging indent: prefix the first with the marker and indent the rest by its width."""
    if lines:
        flow.verbatim(
            "\n".join(
                [
                    marker + lines[0],
                    *(line and " " * len(marker) + line for line in lines[1:]),
                ]
            )
        )


def _iter_list_markers(parent: Element) -> Iterator[str]:
    items = [
        child
        for child in parent.children
        if not isinstance(child, str) and child.tag == "li"
    ]
    step = -1 if "reversed" in parent.attributes else 1
    number = _get_int_attribute(parent, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. " if parent.tag == "ol" else BULLET
        number += step


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r"\s*([+-]?\d{1,9})", element.attributes[attribute], re.A
    )
    return int(match[1]) if match else default


class _Cell(NamedTuple):
    column: int
    columns: int
    lines: list[str]


def _render_table(table: Element) -> list[str]:
    """Render the caption and any content outside the cells first, as browsers do, followed by the aligned rows."""
    preamble, rows = _TextFlow(), []
    _collect_table_rows(table, rows, preamble)
    grid, offsets = _align_columns(_place_cells(rows))
    lines = preamble.lines()
    for row in grid:
        height = max((len(cell.lines) for cell in row), default=0)
        parts, widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                padding = max(
                    offsets[cell.column] - widths[line_index],
                    COLUMN_GAP if widths[line_index] else 0,
                )
                parts[line_index] += " " * padding, text
                widths[line_index] += padding + _display_width(text)
        lines += ["".join(line).rstrip() for line in parts]
    return lines


def _collect_table_rows(
    parent: Element, rows: list[list[Element]], preamble: _TextFlow
) -> None:
    for child in parent.children:
        if isinstance(child, str):
            preamble.words(child)
        elif child.tag in CELL_TAGS and rows:
            rows[-1].append(child)
        elif child.tag != "caption" and (
            child.tag in TABLE_PART_TAGS or _wraps_table_parts(child)
        ):
            if child.tag == "tr":
                rows.append([])
            _collect_table_rows(child, rows, preamble)
        else:
            _render_element(child, preamble, False, BULLET if child.tag == "li" else "")


def _wraps_table_parts(element: Element) -> bool:
    child_tags = (child.tag for child in element.children if not isinstance(child, str))
    return element.tag != "table" and not TABLE_PART_TAGS.isdisjoint(child_tags)


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell to the first column not occupied by a cell to its left or a rowspan from an earlier row.

    `boundaries` is a flat, sorted list of start/end pairs for the column ranges occupied by rowspans.
    """

    def toggle_boundary(boundary: int) -> None:
        index = bisect_left(boundaries, boundary)
        if boundaries[index : index + 1] == [boundary]:
            del boundaries[index]
        else:
            boundaries.insert(index, boundary)

    grid = []
    boundaries = []
    expiring_by_row = defaultdict(list)
    for row_index, row in enumerate(rows):
        for boundary in expiring_by_row.pop(row_index, ()):
            toggle_boundary(boundary)
        column, cells = 0, []
        for element in row:
            if (index := bisect_right(boundaries, column)) % 2:
                column, index = boundaries[index], index + 1
            colspan = max(1, _get_int_attribute(element, "colspan", 1))
            rowspan = _get_int_attribute(element, "rowspan", 1) or len(rows)
            for boundary in (
                (column, min([column + colspan, *boundaries[index : index + 1]]))
                if rowspan > 1
                else ()
            ):
                toggle_boundary(boundary)
                expiring_by_row[row_index + rowspan].append(boundary)
            cells.append(_Cell(column, colspan, _render_lines(element, in_list=False)))
            column += colspan
        grid.append(cells)
    return grid


def _align_columns(grid: list[list[_Cell]]) -> tuple[list[list[_Cell]], dict[int, int]]:
    """Return the cells, wrapped if needed, and the start offset of each column."""

    def wrap_cell(cell: _Cell) -> _Cell:
        return cell._replace(
            lines=[
                part for line in cell.lines for part in _LINE_WRAP_PATTERN.findall(line)
            ]
        )

    content_size = sum(
        1 + sum(len(line) - line.count(" ") for line in cell.lines)
        for row in grid
        for cell in row
    )
    for should_wrap in (False, True):
        rows = [list(map(wrap_cell, row)) for row in grid] if should_wrap else grid
        offsets = _compute_column_offsets([cell for row in rows for cell in row])
        indents = (
            {
                index: offsets[cell.column]
                for cell in row
                for index in range(len(cell.lines))
            }
            for row in rows
        )
        if (
            sum(sum(row_indents.values()) for row_indents in indents)
            <= MAX_PADDING * content_size
        ):
            return rows, offsets
    return grid, dict.fromkeys(offsets, 0)


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return each column's start offset, leaving `COLUMN_GAP` after the widest cell that ends before it."""
    cells_by_end_column = {cell.column: [] for cell in cells}
    for cell in cells:
        if cell.lines:
            cells_by_end_column.setdefault(cell.column + cell.columns, []).append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            offset = max(
                offset,
                offsets[cell.column]
                + max(map(_display_width, cell.lines))
                + COLUMN_GAP,
            )
        offsets[column] = offset
    return offsets


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(character) else 1 + (east_asian_width(character) in "WF")
        for character in text
    )
