"""Visible text of web pages, laid out as a browser would show it.

A tolerant tree builder closes tags that HTML implies, visibility rules drop what
a reader never sees, and the renderer keeps the layout: blank lines between
paragraphs, list markers with indentation, and table cells in aligned columns.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from traptally.llm.textblocks import in_small_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_SHOWN = frozenset("head script style template noscript title iframe object audio video canvas datalist "
                        # parts of drawings that describe or define what is drawn elsewhere
                        "desc metadata defs symbol".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main menu nav ol p pre section summary table ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
LISTS = frozenset(("ul", "ol", "menu"))

# A start tag closes these open elements, unless one of the listed borders lies between.
_CELL, _ROW, _PART = ("td", "th"), ("td", "th", "tr"), ("td", "th", "tr", "thead", "tbody", "tfoot", "caption")
IMPLIED_ENDS = {
    "li": (("li",), LISTS), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (_CELL, ("table",)), "th": (_CELL, ("table",)), "tr": (_ROW, ("table",)),
    "thead": (_PART, ("table",)), "tbody": (_PART, ("table",)), "tfoot": (_PART, ("table",)),
    "body": (("head",), ()),
    "option": (("option",), ("select", "datalist")), "optgroup": (("option", "optgroup"), ("select", "datalist")),
}
TAG_NAME = re.compile(r"<([a-zA-Z][^\s/>]*+)")
# An attribute up to its value's opening quote, or with its unquoted value. It also matches where there is none.
ATTRIBUTE = re.compile(r"""[\s/]*+(=?[^\s/>=]*+)(?:\s*+=\s*+(?:(["'])|([^\s>]*+)))?""")
UNQUOTED = re.compile(r"[^\s>]*+")
# Elements whose content is no markup, up to their end tag.
RAW = frozenset("script style textarea title iframe noframes xmp".split())
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
# Lines that start with so much space are not indented further, or lists nested without end would fill the memory.
FAR_IN = " " * 1000


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def hidden(self) -> bool:
        a = self.attributes
        return self.tag in NEVER_SHOWN or bool(a) and (
            "hidden" in a or bool(HIDDEN_STYLE.search(a.get("style") or "")) or self.tag == "dialog" and "open" not in a)

    def shown(self) -> list[Node | str]:
        """The children that a reader sees before touching anything, if the element itself is visible.

        Of closed details that is the summary; of a drop-down list the chosen option, else the first.
        """
        if self.tag == "details" and "open" not in self.attributes:
            return [c for c in self.children if isinstance(c, Node) and c.tag == "summary"][:1]
        if self.tag == "select":
            groups = [c.children if isinstance(c, Node) and c.tag == "optgroup" else [c] for c in self.children]
            options = [c for group in groups for c in group if isinstance(c, Node) and c.tag == "option"]
            if "multiple" not in self.attributes and (self.attributes.get("size") or "1") in ("0", "1"):
                return ([c for c in options if "selected" in c.attributes] or options[:1])[-1:]
            return options
        return self.children


class TreeBuilder:
    """Builds a tree of :class:`Node` and strings from any input, however broken."""

    def __init__(self):
        self.root = Node("html", {})
        self.open = [self.root]
        # for each tag the places of its elements in self.open, but for the root
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        # places in the page from which no tag ends
        self.endless: set[int] = set()

    def _attributes(self, html: str, at: int) -> tuple[dict[str, str], int]:
        """The attributes from ``at`` on and where their tag ends, or -1 if it does not.

        A quoted value may have any length and hold ">". A quote that is never
        closed is part of the value. Places that led to no end are remembered,
        which keeps scanning linear for broken markup.
        """
        found, passed = {}, []
        while at not in self.endless:
            passed.append(at)
            part = ATTRIBUTE.match(html, at)
            name, quote, value = part.groups()
            at = part.end()
            if quote:
                end = html.find(quote, at)
                if end >= 0:
                    value, at = html[at:end], end + 1
                else:
                    value = UNQUOTED.match(html, at)[0]
                    at += len(value)
            if name:
                found[name.lower()] = unescape(value or "")
            if at == len(html):
                break
            if html[at] == ">":
                return found, at + 1
        self.endless.update(passed)
        return {}, -1

    def feed(self, html: str) -> None:
        """Split ``html`` into tags, comments and text; what can't be a tag is text."""
        at, last_end = 0, html.rfind(">")
        while at < len(html):
            start = html.find("<", at)
            if start < 0 or start > last_end:
                start = len(html)
            if start > at:
                self.text(unescape(html[at:start]))
            if start == len(html):
                return
            tag = TAG_NAME.match(html, start)
            if tag:
                attributes, at = self._attributes(html, tag.end())
                if at < 0:
                    self.text(unescape(tag[0]))
                    at = tag.end()
                    continue
                name = tag[1].lower()
                self.start_tag(name, attributes)
                if name in RAW:
                    end = re.compile(f"</{name}", re.I).search(html, at)
                    inside = html[at:end.start() if end else len(html)]
                    self.text(unescape(inside) if name == "textarea" else inside)
                    at = end.start() if end else len(html)
            elif html.startswith("<!--", start):
                end = html.find("-->", start + 4)
                at = end + 3 if end >= 0 else len(html)
            elif html[start + 1:start + 2] in ("/", "!", "?"):
                at = html.find(">", start) + 1
                if html[start + 1] == "/":
                    self.end_tag(html[start + 2:at - 1].split(maxsplit=1)[0].lower() if html[start + 2:at - 1].strip() else "")
            else:
                self.text("<")
                at = start + 1

    def _close(self, tags: tuple[str, ...], borders: frozenset | tuple) -> None:
        """End the outermost open element among ``tags`` that no border hides, with all inside it."""
        border = self._last(borders)
        inside = [places[k] for places in map(self.places.__getitem__, tags) if (k := bisect_right(places, border)) < len(places)]
        if inside:
            self._cut(min(inside))

    def _last(self, tags: frozenset | tuple) -> int:
        """The place of the innermost open element among ``tags``, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _cut(self, place: int) -> None:
        """End the open element at ``place`` and all inside it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "html":
            self.root.attributes |= attributes
            return
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._close(("p",), ("table", "td", "th", "button"))
            if self.open[-1].tag == "head":
                self._cut(len(self.open) - 1)
        node = Node(tag, attributes)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def end_tag(self, tag: str) -> None:
        place = self._last((tag,))
        border = 0 if tag in ("table", "tr", "thead", "tbody", "tfoot") else self._last(("td", "th", "table"))
        if place and place >= border:
            self._cut(place)

    def text(self, data: str) -> None:
        self.open[-1].children.append(data)


def _width(text: str) -> int:
    """Columns that a text takes in a fixed-width layout: wide characters take two, combining marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class _Page:
    """Collects lines; asks for blank lines are merged, and none opens or ends the page."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, data: str) -> None:
        self.line.append(data)

    def end_line(self) -> None:
        line = " ".join("".join(self.line).split())
        self.line = []
        if line:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced


# A step of rendering: it yields the steps that it needs and is sent their results, so depth takes no recursion.
Step = Generator["Step", list[str] | None, list[str] | None]


def _finish(step: Step) -> list[str] | None:
    """Run a step with all those that it needs and return its result."""
    waiting, result = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as end:
            waiting.pop()
            result = end.value
    return result


def _rendered(node: Node) -> Step:
    page = _Page()
    yield _render(node, page)
    page.end_line()
    return page.lines


def _rows(node: Node) -> Iterator[Node]:
    for child in node.children:
        if isinstance(child, Node) and not child.hidden():
            if child.tag == "tr":
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


def _table(node: Node) -> Step:
    """Rows as lines, each column as wide as its widest cell; a cell with several lines makes its row taller."""
    before = []
    for child in node.children:
        if isinstance(child, Node) and child.tag not in ("tr", "thead", "tbody", "tfoot") and not child.hidden():
            before += yield _rendered(child)
    before += [" ".join(child.split()) for child in node.children if isinstance(child, str) and child.strip()]
    grid = []
    for row in _rows(node):
        cells = []
        for c in row.children:
            if not (c.hidden() if isinstance(c, Node) else not c.strip()):
                cells.append((yield _rendered(c)) if isinstance(c, Node) else [" ".join(c.split())])
        if any(cells):
            grid.append(cells)
    widths: list[int] = []
    for cells in grid:
        for i, cell in enumerate(cells):
            widths[i:i + 1] = [max([*widths[i:i + 1], *map(_width, cell)], default=0)]
    lines = []
    for cells in grid:
        for k in range(max(map(len, cells))):
            parts = [cell[k] if k < len(cell) else "" for cell in cells]
            lines.append("  ".join(p + " " * (w - _width(p)) for p, w in zip(parts, widths, strict=False)).rstrip())
    return before + lines


def _list(node: Node) -> Step:
    """Items with a dash or their number; further lines of an item are indented below its text."""
    start = node.attributes.get("start") or "1"
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
    lines = []
    for child in node.children:
        if isinstance(child, str):
            lines += [" ".join(child.split())] if child.strip() else []
        elif not child.hidden():
            mark = ""
            if child.tag == "li":
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
            found = yield _rendered(child)
            lines += [mark + line if line and not i else " " * len(mark) + line if line and not line.startswith(FAR_IN) else line
                      for i, line in enumerate(found)]
    return lines


def _verbatim(node: Node) -> str:
    found, left = [], node.children[::-1]
    while left:
        child = left.pop()
        if isinstance(child, str):
            found.append(child)
        elif child.tag == "br":
            found.append("\n")
        elif not child.hidden():
            left += reversed(child.shown())
    return "".join(found)


def _render(node: Node, page: _Page) -> Step:
    for child in node.shown():
        if isinstance(child, str):
            page.text(child)
        elif child.hidden():
            continue
        elif child.tag == "br":
            page.end_line()
        elif child.tag in ("option", "text", "textarea"):
            page.text(" ")
            yield _render(child, page)
            page.text(" ")
        elif child.tag == "img":
            page.text(f" {child.attributes.get('alt') or ''} ")
        elif child.tag in LISTS or child.tag in ("table", "pre"):
            page.block(True)
            if child.tag == "pre":
                found = _verbatim(child).strip("\n").split("\n")
            else:
                found = yield _table(child) if child.tag == "table" else _list(child)
            if any(found):
                page.put(found)
            page.block(True)
        elif child.tag in BLOCKS:
            page.block(child.tag in SPACED)
            yield _render(child, page)
            page.block(child.tag in SPACED)
        elif child.tag == "input":
            if (child.attributes.get("type") or "").lower() in ("submit", "button", "reset"):
                page.text(f" {child.attributes.get('value') or ''} ")
        else:
            yield _render(child, page)


def visible_text(html: str | None) -> str:
    """All text that the page shows, with its layout; empty for null, empty or text-free input."""
    builder = TreeBuilder()
    builder.feed(html or "")
    if builder.root.hidden():
        return ""
    return "\n".join(_finish(_rendered(builder.root)))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` of ``pages`` by ``text``, the visible text of each page.

    Every row is kept, also those with a null or broken page; other columns pass
    through, but an input column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    carried = in_small_batches(pages).select(*kept, html)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(page.as_py()) for page in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, "text"])

    return carried.mapInArrow(extract, StructType([*carried.schema.fields[:-1], StructField("text", StringType())]))
