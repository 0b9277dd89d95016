"""Render the visible content of an HTML tree as plain text."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple

from tricorne.llm.kernels.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    parse_html,
)

# Tags that a browser's default stylesheet hides, gives margins, or renders with whitespace preserved.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_LINE_BREAKING_TAGS = BLOCK_TAGS | {"caption", "option"}

# Cap padding so that the output size stays proportional to the input. These limits never truncate text.
_MAX_INDENT = 40
_MAX_COLUMN_WIDTH = 60
_MAX_COLUMN_SPAN = 1000

# Roman numerals in descending order of value.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
# Inline styles have higher specificity than any selector.
_INLINE_STYLE_SPECIFICITY = 8

_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)(\s*!\s*important)?"
)
_CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")

# Layout generators yield their child generators instead of recursing, so deep nesting cannot overflow the call stack.
LayoutSteps = Iterator["Steps"]
# The last declaration for each (property name, is_important) pair.
Declarations = dict[tuple[str, bool], "_Declaration"]


def render_text(html: str) -> str:
    """Return the visible text of an HTML page."""
    root, stylesheets = parse_html(
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    flow = _TextFlow()
    stack = [
        _layout_element(
            root, flow, _LayoutContext(_parse_simple_rules(stylesheets), _ListMarkers())
        )
    ]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    return flow.text()


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence: importance, specificity, then source order."""

    is_important: bool
    weight: int
    place: int
    name: str
    value: str


@dataclass
class _ListMarkers:
    """Generates list item markers: dashes, or numbers in the ``style`` given by the list's ``type`` attribute."""

    style: str | None = None
    number: int = 1
    step: int = 1

    def take(self, item: Element) -> str:
        if self.style is None:
            return "- "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        numeral = _format_list_number(number, self.style.lower())
        return f"{numeral.upper() if self.style.isupper() else numeral}. "


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its parent."""

    rules: dict[str, Declarations]
    markers: _ListMarkers
    is_visible: bool = True
    keeps_space: bool = False


class _TextFlow:
    """Output buffer that defers spaces and line breaks until more text follows, so adjacent margins collapse."""

    def __init__(self):
        self.indent, self.marker = 0, ""
        self._parts: list[str] = []
        self._breaks, self._blank = 0, False

    def text(self) -> str:
        return "".join(self._parts).rstrip(" \t\n")

    def separate(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self._blank |= text.startswith(" ")
        if words := text.strip(" "):
            self._put(words)
            self._blank = text.endswith(" ")

    def write_lines(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            if line:
                self._put(line)

    def _put(self, text: str) -> None:
        if self._breaks or not self._parts:
            newlines = "\n" * self._breaks if self._parts else ""
            self._parts.append(
                newlines + self.marker.rjust(min(self.indent, _MAX_INDENT))
            )
        elif self._blank:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._blank, self.marker = 0, False, ""


def _layout_element(
    element: Element, flow: _TextFlow, context: _LayoutContext
) -> LayoutSteps:
    tag = element.tag
    style = _compute_style(element, context)
    if style.get("display") == "none":
        return
    if tag == "br":
        flow.break_line()
        return
    context = _derive_child_context(element, style, context)
    margin = _compute_margin(tag, style, is_nested=flow.indent > 0)
    marker = context.markers.take(element) if tag == "li" and margin else ""
    indent = 2 if tag in ("blockquote", "dd") else len(marker)
    flow.separate(margin)
    flow.indent, flow.marker = (
        flow.indent + indent,
        (flow.marker + marker)[-_MAX_INDENT:],
    )
    yield from (
        _layout_table(element, flow, context)
        if tag == "table"
        else _layout_children(element.children, flow, context)
    )
    flow.indent, flow.marker = flow.indent - indent, flow.marker.removesuffix(marker)
    flow.separate(margin)


def _layout_children(
    children: list[Element | str], flow: _TextFlow, context: _LayoutContext
) -> LayoutSteps:
    for child in children:
        if not isinstance(child, str):
            yield _layout_element(child, flow, context)
        elif context.is_visible:
            (flow.write_lines if context.keeps_space else flow.write_words)(child)


def _compute_style(element: Element, context: _LayoutContext) -> dict[str, str]:
    """Resolve an element's style: defaults first, then stylesheet rules and inline styles in cascade order."""
    tag, attributes = element.tag, element.attributes
    if tag in _HIDDEN_TAGS:
        return {"display": "none"}
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    style = {"display": "none"} if is_hidden else {}
    declarations: list[_Declaration] = []
    if context.rules:
        suffixes = [
            "",
            *(f".{class_name}" for class_name in attributes.get("class", "").split()),
            f"#{attributes.get('id', '')}",
        ]
        for selector in context.rules.keys() & [
            *suffixes,
            *(tag + suffix for suffix in suffixes),
        ]:
            declarations += context.rules[selector].values()
    if "style" in attributes:
        declarations += _parse_declarations(
            attributes["style"], _INLINE_STYLE_SPECIFICITY, 0
        ).values()
    for declaration in sorted(declarations):
        style[declaration.name] = declaration.value
    return style


def _parse_declarations(text: str, specificity: int, source_order: int) -> Declarations:
    matches = _CSS_DECLARATION_PATTERN.findall(text.lower())
    return {
        (name, bool(important)): _Declaration(
            bool(important), specificity, source_order, name, value
        )
        for name, value, important in matches
    }


def _parse_simple_rules(stylesheets: str) -> dict[str, Declarations]:
    """Return the supported CSS declarations by selector. Nested rules, such as those in media queries, are ignored."""
    rules, depth, selectors = {}, 0, ""
    tokens = re.split(r"([{}])", _CSS_COMMENT_PATTERN.sub("", stylesheets))
    for source_order, (text, brace) in enumerate(zip(tokens[::2], tokens[1::2])):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif (
            brace == "}"
            and depth == 1
            and (declarations := _parse_declarations(text, 0, source_order))
        ):
            for selector in filter(None, map(str.strip, selectors.split(","))):
                specificity = (
                    4 * ("#" in selector)
                    + 2 * ("." in selector)
                    + selector[0].isalpha()
                )
                selector_declarations = {
                    key: declaration._replace(weight=specificity)
                    for key, declaration in declarations.items()
                }
                rules.setdefault(selector, {}).update(selector_declarations)
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
    return rules


def _derive_child_context(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
        context = context._replace(
            keeps_space=style.get("white-space", "pre").startswith(("pre", "break"))
        )
    if element.tag == "ol":
        num_items = sum(
            not isinstance(child, str) and child.tag == "li"
            for child in element.children
        )
        default_start, step = (
            (num_items, -1) if "reversed" in element.attributes else (1, 1)
        )
        markers = _ListMarkers(
            element.attributes.get("type", "1"),
            _get_int_attribute(element, "start", default_start),
            step,
        )
        return context._replace(markers=markers)
    return (
        context._replace(markers=_ListMarkers())
        if element.tag in LIST_TAGS
        else context
    )


def _format_list_number(number: int, style: str) -> str:
    """Format a number as letters (style ``a``) or Roman numerals (style ``i``) if possible, otherwise as digits."""
    numeral = ""
    if style == "a":
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            numeral = ascii_lowercase[letter_index] + numeral
    elif style == "i" and 0 < number < 4000:
        for letters, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += letters * count
    return numeral or str(number)


def _compute_margin(tag: str, style: dict[str, str], is_nested: bool) -> int:
    """Return the number of line breaks around an element: 0 for inline, 1 for block, 2 for block with blank lines."""
    display = style.get("display", "block" if tag in _LINE_BREAKING_TAGS else "inline")
    if display.startswith("inline") or display == "contents":
        return 0
    return 2 if tag in _MARGIN_TAGS and not (is_nested and tag in LIST_TAGS) else 1


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


@dataclass
class _TableCell:
    lines: list[str]
    alignment: str
    columns: int
    rows: int
    column: int = 0


def _layout_table(
    table: Element, flow: _TextFlow, context: _LayoutContext
) -> LayoutSteps:
    rows: list[list[_TableCell]] = []
    yield _collect_table_rows(table, rows, flow, context)
    _assign_columns(rows)
    column_offsets = _compute_column_offsets([cell for row in rows for cell in row])
    if lines := [line for row in rows for line in _render_row(row, column_offsets)]:
        flow.separate(1)
        flow.write_lines("\n".join(lines))


def _collect_table_rows(
    parent: Element,
    rows: list[list[_TableCell]],
    flow: _TextFlow,
    context: _LayoutContext,
) -> LayoutSteps:
    """Lay out each cell separately into ``rows``. Captions and other non-cell content are rendered above the table."""
    for child in sorted(
        parent.children, key=lambda child: getattr(child, "tag", "") == "tfoot"
    ):
        tag = getattr(child, "tag", "")
        if tag != "tr" and tag not in CELL_TAGS and tag not in TABLE_SECTION_TAGS:
            yield _layout_children([child], flow, context)
        elif (style := _compute_style(child, context)).get("display") == "none":
            continue
        elif tag in CELL_TAGS:
            cell_flow = _TextFlow()
            yield _layout_children(
                child.children, cell_flow, _derive_child_context(child, style, context)
            )
            alignment = style.get(
                "text-align", child.attributes.get("align", "").lower()
            )
            colspan = min(
                max(_get_int_attribute(child, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            rows[-1].append(
                _TableCell(
                    cell_flow.text().splitlines(),
                    alignment,
                    colspan,
                    _get_int_attribute(child, "rowspan", 1),
                )
            )
        else:
            rows.extend([[]] if tag == "tr" else [])
            yield _collect_table_rows(
                child, rows, flow, _derive_child_context(child, style, context)
            )


def _assign_columns(rows: list[list[_TableCell]]) -> None:
    """Assign each cell the next column that is not occupied by a rowspan from an earlier row."""
    span_ends: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        column = 0
        for cell in row:
            while (span_end := span_ends.get(column)) and span_end[0] > row_index:
                column = span_end[1]
            cell.column, column = column, column + cell.columns
            span_ends[cell.column] = (row_index + cell.rows, column)


def _compute_column_offsets(cells: list[_TableCell]) -> dict[int, int]:
    """Return the start offset of each column, leaving two spaces between each cell and the next column."""
    cells_by_end_column: dict[int, list[_TableCell]] = {
        cell.column: [] for cell in cells
    }
    for cell in cells:
        cells_by_end_column.setdefault(cell.column + cell.columns, []).extend(
            [cell] if cell.lines else []
        )
    column_offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            offset = max(
                offset,
                column_offsets[cell.column]
                + min(max(map(_width, cell.lines)), _MAX_COLUMN_WIDTH)
                + 2,
            )
        column_offsets[column] = offset
    return column_offsets


def _render_row(row: list[_TableCell], column_offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    lines = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        cell_width = (
            column_offsets[cell.column + cell.columns] - column_offsets[cell.column] - 2
        )
        for line_index, text in enumerate(cell.lines):
            unused_width = max(cell_width - _width(text), 0)
            start = column_offsets[cell.column] + {
                "right": unused_width,
                "center": unused_width // 2,
            }.get(cell.alignment, 0)
            padding = max(
                start - line_widths[line_index], 2 if line_widths[line_index] else 0
            )
            lines[line_index] += [" " * padding, text]
            line_widths[line_index] += padding + _width(text)
    return ["".join(line).rstrip(" ") for line in lines]


def _width(text: str) -> int:
    """Return the monospace display width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )
