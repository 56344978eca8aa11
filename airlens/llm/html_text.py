"""Visible text of web pages, laid out as a browser would show it.

The page is parsed into nested elements; tags that HTML lets authors leave out
are supplied.  What a browser hides is skipped: ``head``, scripts, styles,
templates, fallback content, and elements hidden by attribute or inline style
(style sheets are not evaluated).  Blocks start new lines, paragraphs and
headings stand apart by an empty line, list items get markers and indentation,
and table cells are padded to columns, those that span rows or columns included.
Numbered lists follow ``start`` and ``value``; reversed ones count upwards too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements as HTML defines them.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = set("head title script style template noscript datalist iframe object audio video canvas".split())
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre blockquote figure fieldset hr".split())
_BLOCK = _SPACED | set("html body div section article aside nav header footer main address form li dt dd tr td th "
                       "caption thead tbody tfoot figcaption legend details summary dialog option optgroup".split())
# All that may stand in a head; anything else ends it.
_IN_HEAD = set("html head base basefont bgsound link meta title noscript noframes script style template".split())
_SECTIONS = {"thead", "tbody", "tfoot", "caption"}
# An opening tag ends the open elements of the first set, as far out as the second.
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(_SECTIONS, ({"tr"} | _SECTIONS, {"table"})),
    "body": ({"head"}, set()),
}
_CELL = {"td", "th", "caption", "table"}
_SPACE = re.compile(r"[ \t\n\r\f]+")
_INTEGER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,9})")
_MOST_COLUMNS, _MOST_ROWS = 1000, 65534  # the widest and longest spans of a cell in HTML
_STYLE_NONE = re.compile(r"display\s*:\s*none", re.I)
_STYLE_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)


def _integer(text: str | None, default: int | None) -> int | None:
    """The number that an attribute starts with."""
    found = _INTEGER.match(text or "")
    return int(found[1]) if found else default


class _Flow:
    """Lines of one box: the page, a list item or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.apart = False

    def write(self, text: str, keep_space: bool) -> None:
        if keep_space:
            first, *more = text.split("\n")
            self.line.append(first)
            for part in more:
                self.end_line(keep_empty=True)
                self.line.append(part)
            return
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def end_line(self, keep_empty: bool = False, apart: bool = False) -> None:
        line = "".join(self.line).rstrip()
        self.line = []
        if line or keep_empty:
            self.add([line])
        self.apart |= apart

    def add(self, lines: list[str]) -> None:
        if self.apart and self.lines and self.lines[-1]:
            self.lines.append("")
        self.apart = False
        self.lines += lines


class _Cell(NamedTuple):
    lines: list[str]
    across: int
    down: int


class _Element:
    def __init__(self, tag: str, gone: bool, unseen: bool, keep_space: bool, flow: _Flow) -> None:
        self.tag, self.gone, self.unseen, self.keep_space, self.flow = tag, gone, unseen, keep_space, flow
        self.count = 0
        self.value: int | None = None
        self.across = self.down = 1
        self.cells: list[_Cell] = []
        self.rows: list[list[_Cell]] = []

    def set_numbers(self, given: dict[str, str | None]) -> None:
        """Takes over the numbers of list items and the spans of cells."""
        if self.tag == "ol":
            self.count = _integer(given.get("start"), 1) - 1
        elif self.tag == "li":
            self.value = _integer(given.get("value"), None)
        elif self.tag in ("td", "th"):
            self.across = min(max(_integer(given.get("colspan"), 1), 1), _MOST_COLUMNS)
            down = _integer(given.get("rowspan"), 1)
            self.down = min(down, _MOST_ROWS) if down > 0 else _MOST_ROWS if down == 0 else 1


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = _Element("", False, False, False, _Flow())
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements, by tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.end_head()
        if tag == "br":
            self.handle_data("\n", line_break=True)
            return
        if tag in _IMPLIED_ENDS:
            self.close_up_to(*_IMPLIED_ENDS[tag])
        if tag in _BLOCK:
            self.close_up_to({"p"}, _CELL | {"li"})
        if tag in ("td", "th") and self.within("table", {"tr"}) is None and self.innermost({"table"}):
            self.handle_starttag("tr", [])
        top = self.open[-1]
        if tag in _BLOCK:
            top.flow.end_line(apart=tag in _SPACED and not self.in_list(tag))
        if tag in _VOID:
            return
        given = dict(attrs)
        style = given.get("style") or ""
        seen = _STYLE_VISIBILITY.search(style)
        own_flow = tag in ("li", "td", "th")
        self.places[tag].append(len(self.open))
        self.open.append(_Element(
            tag, top.gone or tag in _HIDDEN or "hidden" in given or bool(_STYLE_NONE.search(style))
            or tag == "dialog" and "open" not in given,
            seen[1].lower() != "visible" if seen else top.unseen,
            top.keep_space or tag in ("pre", "textarea"), _Flow() if own_flow else top.flow))
        self.open[-1].set_numbers(given)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and self.within("table", {"p"}) is None:
            self.open[-1].flow.end_line(apart=True)
        inner = tag in ("td", "th", "tr") or tag in _SECTIONS
        self.close_up_to({tag}, set() if tag == "table" else {"table"} if inner else _CELL)

    def handle_data(self, data: str, line_break: bool = False) -> None:
        if data.strip(" \t\n\r\f"):
            self.end_head()
        top = self.open[-1]
        if top.gone or top.unseen:
            return
        if line_break:
            top.flow.end_line(keep_empty=bool(top.flow.lines or top.flow.line))
        else:
            top.flow.write(data, top.keep_space)

    def end_head(self) -> None:
        """Closes a head whose end tag was left out."""
        while self.open[-1].tag == "head":
            self.close_one()

    def innermost(self, tags: set[str]) -> int:
        """Place of the innermost open element of ``tags``; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def within(self, edge: str, tags: set[str]) -> int | None:
        """Place of the innermost open element of ``tags`` inside ``edge``."""
        place = self.innermost(tags)
        return place if place > self.innermost({edge}) else None

    def in_list(self, tag: str) -> bool:
        return tag in ("ul", "ol", "menu") and self.open[-1].tag == "li"

    def close_up_to(self, tags: set[str], edges: set[str]) -> None:
        place = self.innermost(tags)
        if place and place >= self.innermost(edges):
            while len(self.open) > place:
                self.close_one()

    def close_one(self) -> None:
        done, above = self.open.pop(), self.open[-1]
        self.places[done.tag].pop()
        if done.tag in _BLOCK:
            done.flow.end_line(apart=done.tag in _SPACED and not self.in_list(done.tag))
        lines = done.flow.lines
        if done.tag == "li" and not done.gone:
            above.count = above.count + 1 if done.value is None else done.value
            mark = f"{above.count}. " if above.tag == "ol" else "- "
            if lines:
                above.flow.add([(mark if i == 0 else " " * len(mark)) + x if x else x for i, x in enumerate(lines)])
        elif done.tag in ("td", "th"):
            if above.tag == "tr":
                above.cells.append(_Cell(lines, done.across, done.down))
            else:
                above.flow.add(lines)
        elif done.tag == "tr":
            if place := self.innermost({"table"}):
                self.open[place].rows.append(done.cells)
            else:
                above.flow.add(_aligned([done.cells]))
        elif done.tag == "table":
            above.flow.add(_aligned(done.rows))
            above.flow.apart = True

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self.close_one()
        self.root.flow.end_line()
        return "\n".join(self.root.flow.lines).strip("\n")


def _placed(rows: list[list[_Cell]]) -> list[list[tuple[int, _Cell]]]:
    """Each cell with its column, past the cells that reach down from rows above.

    Rows without any text are left out.
    """
    free_from: dict[int, int] = {}
    placed = []
    for i, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while free_from.get(column, 0) > i:
                column += 1
            cells.append((column, cell))
            if cell.down > 1:
                free_from.update(dict.fromkeys(range(column, column + cell.across), i + cell.down))
            column += cell.across
        if any(cell.lines for cell in row):
            placed.append(cells)
    return placed


def _aligned(rows: list[list[_Cell]]) -> list[str]:
    """Rows of cells as lines, with each column padded to its width.

    A cell over several columns widens the last of them if it needs more room.
    """
    placed = _placed(rows)
    columns = sorted({column for row in placed for column, _ in row})
    widths = [0] * len(columns)
    wide = []
    for row in placed:
        for column, cell in row:
            first, end = bisect_left(columns, column), bisect_left(columns, column + cell.across)
            size = max(map(len, cell.lines), default=0)
            if end - first == 1:
                widths[first] = max(widths[first], size)
            elif size:
                wide.append((end, first, size))
    for end, first, size in sorted(wide):
        room = sum(widths[first:end]) + 2 * (end - first - 1)
        widths[end - 1] += max(size - room, 0)
    starts = dict(zip(columns, accumulate((w + 2 for w in widths), initial=0)))
    lines = []
    for row in placed:
        for k in range(max(len(cell.lines) for _, cell in row)):
            line = ""
            for column, cell in row:
                if k < len(cell.lines) and cell.lines[k]:
                    line = line.ljust(starts[column]) + cell.lines[k]
            lines.append(line.rstrip())
    return lines


def page_text(html: str | None) -> str:
    """Visible text of one page; a null or empty page has none."""
    page = _Page()
    page.feed(html or "")
    return page.text()


@F.pandas_udf(StringType())
def visible_text(html: pd.Series) -> pd.Series:
    """Column of pages to column of their visible texts (never null)."""
    return html.map(page_text)
