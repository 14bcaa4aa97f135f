"""Turn HTML pages into the text that a reader sees, laid out line by line.

The parser's events build up the tree of open elements, closing those whose end tags may be
left out.  Scripts, styles, the head, and what the page hides are skipped.  Blocks stand on
lines of their own with blank lines between paragraphs, list items have markers and are
indented, and the cells of a table are aligned in columns, each with its own lines.

Null and empty pages give an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is not shown.
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas svg "
                   "datalist".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure fieldset".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body center details dialog div dd dt figcaption footer form header "
    "html legend li main menu nav option search section summary caption tr hr".split())
_CELLS, _ROWS = frozenset(["td", "th"]), frozenset(["td", "th", "tr"])
_SECTIONS = frozenset(["thead", "tbody", "tfoot"])
#: Open elements that a start tag ends, and those beyond which it does not reach.
ENDS = {"li": (frozenset(["li"]), frozenset(["ul", "ol", "menu", "table"])),
        "dt": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
        "dd": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
        "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
        "td": (_CELLS, frozenset(["tr", "table"])), "th": (_CELLS, frozenset(["tr", "table"])),
        "tr": (_ROWS, frozenset(["table"])),
        **{s: (_ROWS | _SECTIONS | {"caption"}, frozenset(["table"])) for s in _SECTIONS}}
_P = (frozenset(["p"]), frozenset(["td", "th", "table", "caption", "button", "object"]))
_HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
#: Cells are padded to the widest of their column up to this width.
COLUMN = 40


@dataclass
class Flow:
    """Lines of text under way, in the body of the page or in a table cell."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    margin: str = ""
    marker: str = ""
    gap: bool = False
    space: bool = False
    items: int = 0  # open list items

    def write(self, data: str, keep_blanks: bool) -> None:
        """Add text; blanks count as one unless they are to be kept."""
        if keep_blanks:
            first, *rest = data.split("\n")
            self.line += [first] if first else []
            for more in rest:
                self.end_line(always=True)
                self.line += [more] if more else []
            return
        words = data.split()
        self.space |= data[:1].isspace()
        if words:
            if self.line and self.space:
                self.line.append(" ")
            self.line.append(" ".join(words))
            self.space = data[-1:].isspace()

    def end_line(self, always: bool = False) -> None:
        """Go on with a new line, if there is anything in this one."""
        if self.line or always:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append((self.margin + self.marker + "".join(self.line)).rstrip())
            self.marker = " " * len(self.marker)
            self.gap = False
        self.line, self.space = [], False

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


class Cell(NamedTuple):
    """A table cell from its column up to the next cell's."""

    column: int
    end: int
    lines: list[str]


def table_lines(rows: list[list[Cell]]) -> Iterator[str]:
    """The lines of a table with aligned columns; rows without text are left out."""
    wide = Counter()
    for cell in (cell for row in rows for cell in row):
        wide[cell.column] = max(wide[cell.column], min(COLUMN, max(map(len, cell.lines))))
    start = dict(zip(sorted(wide), accumulate((wide[c] + 2 for c in sorted(wide)), initial=0)))
    for row in rows:
        if not any(line for cell in row for line in cell.lines):
            continue
        for lines in zip_longest(*(cell.lines for cell in row), fillvalue=""):
            parts, end = [], 0
            for cell, line in zip(row, lines):
                parts += [" " * (start[cell.column] - end), line.ljust(wide[cell.column])]
                end = start[cell.column] + wide[cell.column]
            yield "".join(parts)


@dataclass
class Element:
    """An open element, and what holds again once it ends."""

    tag: str
    hidden: bool
    margin: str = ""
    marker: str = ""
    count: int = 0
    rows: list[list[Cell]] | None = None


class Page(HTMLParser):
    """Renders one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.times = Counter()  # how many elements of a tag are open
        self.flows = [Flow()]
        self.hidden = self.pre = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and tag != "head":
            self._end({"head"}, frozenset())
        if tag in BLOCKS:
            self._end(*_P)
        if tag in ENDS:
            self._end(*ENDS[tag])
        flow = self.flows[-1]
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                flow.end_line(always=tag == "br" and not flow.line and not flow.marker.strip())
            return
        given = dict(attrs)
        hidden = tag in UNSEEN or "hidden" in given or bool(
            _HIDING.search(given.get("style") or "")) or (tag == "dialog" and "open" not in given)
        element = Element(tag, hidden, flow.margin, flow.marker)
        self.open.append(element)
        self.times[tag] += 1
        self.hidden += hidden
        if self.hidden:
            return
        if tag in BLOCKS:
            flow.end_line()
            flow.gap |= tag in PARAGRAPHS and not (tag in ("ul", "ol") and flow.items)
        if tag == "pre":
            self.pre += 1
        elif tag == "ol":
            start = given.get("start") or ""
            element.count = int(start) - 1 if re.fullmatch(r"-?[0-9]{1,9}", start) else 0
        elif tag == "li":
            around = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), None)
            if around is not None:
                around.count += 1
            flow.items += 1
            flow.margin += " " * len(flow.marker)
            flow.marker = f"{around.count}. " if around is not None and around.tag == "ol" else "- "
        elif tag in ("blockquote", "dd"):
            flow.margin += "  "
        elif tag == "table":
            element.rows = []
        elif tag in _ROWS and (table := self._table()) is not None:
            if tag == "tr" or not table.rows:
                table.rows.append([])
            if tag != "tr":
                self.flows.append(Flow())
                span = given.get("colspan") or ""
                element.count = int(span) if re.fullmatch("[1-9][0-9]{0,8}", span) else 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        self._end({tag}, frozenset() if tag in ("table", "body", "html") else frozenset(["table"])
                  if tag in _ROWS | _SECTIONS else frozenset(["td", "th", "table"]))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.flows[-1].write(data, self.pre > 0)

    def render(self, html: str) -> str:
        """The page's text."""
        self.feed(html)
        self.close()
        while self.open:
            self._pop()
        return self.flows[0].text()

    def _table(self) -> Element | None:
        return next((e for e in reversed(self.open) if e.rows is not None), None) if (
            self.times["table"]) else None

    def _end(self, tags: frozenset[str] | set[str], beyond: frozenset[str]) -> None:
        """End the outermost open element of ``tags`` above any of ``beyond``, and all in it."""
        at = None
        if not any(self.times[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                at = i
                if len(tags) == 1:
                    break
            elif self.open[i].tag in beyond:
                break
        while at is not None and len(self.open) > at:
            self._pop()

    def _pop(self) -> None:
        element = self.open.pop()
        self.times[element.tag] -= 1
        shown = not self.hidden
        self.hidden -= element.hidden
        if not shown:
            return
        if element.tag in _CELLS and len(self.flows) > 1 and (table := self._table()) is not None:
            row = table.rows[-1]
            column = row[-1].end if row else 0
            row.append(Cell(column, column + element.count, self.flows.pop().text().split("\n")))
            return
        flow = self.flows[-1]
        if element.tag in BLOCKS:
            flow.end_line()
            flow.items -= element.tag == "li"
            flow.gap |= element.tag in PARAGRAPHS and not (element.tag in ("ul", "ol") and flow.items)
            flow.margin, flow.marker = element.margin, element.marker
            if element.tag == "li":
                flow.marker = " " * len(element.marker)
        if element.tag == "pre":
            self.pre -= 1
        if element.rows:
            for line in table_lines(element.rows):
                flow.line = [line]
                flow.end_line()
            flow.line, flow.gap = [], True


def page_text(html: str | None) -> str:
    """The visible text of one page."""
    return Page().render(html) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with html) with the column text in its place; an existing text is replaced."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(h.as_py()) for h in batch.column("html")]
            rest = batch.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())],
                                             [*rest.schema.names, "text"])

    rest = pages.drop("text", "html").schema
    return pages.drop("text").select(*rest.names, F.col("html")).mapInArrow(
        extract, type(rest)([*rest.fields]).add("text", "string"))
