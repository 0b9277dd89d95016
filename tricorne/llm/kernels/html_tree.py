"""Lenient HTML parser that builds an element tree and infers omitted tags. Malformed input never raises an error."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header"
        " hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
TABLE_SECTION_TAGS = frozenset("thead tbody tfoot".split())
CELL_TAGS = frozenset("td th".split())
_TABLE_PART_TAGS = TABLE_SECTION_TAGS | CELL_TAGS | {"caption", "colgroup", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
# A tag inside one of these cannot close an element outside it.
_SCOPE_BOUNDARY_TAGS = frozenset("button caption object table td template th".split())

# Maps a start tag to (tags it implicitly closes, ancestor tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), LIST_TAGS),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup",), ("select",)),
    "rp": (("rp", "rt"), ("ruby",)),
    "rt": (("rp", "rt"), ("ruby",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
# Used to truncate very long numeric references, which exceed Python's int conversion limit and are invalid anyway.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, str]:
    """Parse an HTML page and return its root element and concatenated stylesheets."""
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(_decode_entities(html[position : match.start()]))
        is_end_tag, tag, attributes = match.groups()
        position = match.end()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        element = Element(tag, _parse_attributes(attributes) if attributes else {})
        builder.start(element, closes_itself=attributes.endswith("/"))
        if tag in ("listing", "pre", "textarea") and html.startswith("\n", position):
            position += 1
        if tag in _RAW_TEXT_TAGS and builder.current is element:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            raw_text = html[position : end_match.start() if end_match else None]
            position += len(raw_text)
            builder.add_text(
                _decode_entities(raw_text) if tag == "textarea" else raw_text
            )
            if tag == "style" and element.attributes.get("media", "all") in (
                "",
                "all",
                "screen",
            ):
                stylesheets.append(raw_text)
    builder.add_text(_decode_entities(html[position:]))
    return builder.root, "\n".join(stylesheets)


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag and category to avoid linear scans."""

    def __init__(self):
        self.root = self.current = Element("body")
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._walls, self._blocks = [0], [0]
        self._overdue: set[Element] = set()

    def add_text(self, text: str) -> None:
        self.current.children.append(text)

    def start(self, element: Element, closes_itself: bool = False) -> None:
        tag = element.tag
        if tag in ("html", "head", "body"):
            # Head content is already hidden based on its own tags, so a missing </head> or <body> is harmless.
            self.root.attributes = element.attributes | self.root.attributes
            return
        if tag in _TABLE_PART_TAGS:
            if not self._innermost(["table"]):
                return
            self._return_to_table_level(tag)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            self._close_within(
                self._innermost(tags_to_close),
                max(self._innermost(boundary_tags), self._walls[-1]),
            )
        if tag in BLOCK_TAGS:
            self._close_within(self._depths["p"][-1], self._walls[-1])
        if tag == "a" or tag in HEADING_TAGS and self.current.tag in HEADING_TAGS:
            self.end(tag)
        self.current.children.append(element)
        is_empty = closes_itself and (
            tag in ("math", "svg") or self._innermost(["math", "svg"])
        )
        if tag not in _VOID_TAGS and not is_empty:
            self._push(element)

    def end(self, tag: str) -> None:
        depth = (
            self._innermost(HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._depths[tag][-1]
        )
        if tag == "br" or tag == "p" and depth <= self._walls[-1]:
            self.current.children.append(Element(tag))
        elif tag in _TABLE_PART_TAGS:
            self._close_within(depth, self._depths["table"][-1])
        elif tag in ("table", "template"):
            self._close_within(depth, 0)
        elif (
            tag in BLOCK_TAGS or tag in _SCOPE_BOUNDARY_TAGS or depth > self._blocks[-1]
        ):
            self._close_within(
                depth,
                max(self._walls[-1], self._innermost(LIST_TAGS) if tag == "li" else 0),
            )
        elif depth > self._walls[-1]:
            # An inline end tag cannot close nested block elements, so defer it until they are closed.
            self._overdue.add(self._open[depth])

    def _return_to_table_level(self, tag: str) -> None:
        """Close elements up to the nearest valid parent of a table tag, and open an implicit row if a cell has none."""
        parent_tags = [
            "table",
            *(TABLE_SECTION_TAGS if tag in CELL_TAGS or tag == "tr" else ()),
            *(["tr"] if tag in CELL_TAGS else ()),
        ]
        self._close_within(self._innermost(parent_tags) + 1, 0)
        if tag in CELL_TAGS and self.current.tag != "tr":
            self.start(Element("tr"))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max([self._depths[tag][-1] for tag in tags])

    def _push(self, element: Element) -> None:
        depth = len(self._open)
        self._depths[element.tag].append(depth)
        if element.tag in _SCOPE_BOUNDARY_TAGS:
            self._walls.append(depth)
        if element.tag in BLOCK_TAGS:
            self._blocks.append(depth)
        self._open.append(element)
        self.current = element

    def _close_within(self, depth: int, min_depth: int) -> None:
        """Close the open element at ``depth`` and its descendants, unless it is shallower than ``min_depth``."""
        if depth < max(min_depth, 1):
            return
        while len(self._open) > depth or self.current in self._overdue:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in _SCOPE_BOUNDARY_TAGS:
                self._walls.pop()
            if tag in BLOCK_TAGS:
                self._blocks.pop()
            self.current = self._open[-1]
