"""Visible text of HTML pages, laid out as a reader sees it.

The parser keeps a tree of open elements, adds the end tags that HTML leaves
out, and ignores what a browser does not show.  Text is rendered as it
arrives: a blank line between paragraphs, a marker and indentation for list
items, and columns padded to a common width for tables, where cells may span
several columns and rows.  The time for a page grows with its length, however
deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import defaultdict
from heapq import heappop, heappush
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.llm.tables import read
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is not shown.
UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "audio", "video", "canvas", "datalist", "title"}
# Elements that may stand in a head; any other, or text, ends a head left open.
IN_HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "noframes", "template"}
# Elements set apart by a blank line, and those that only begin on a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
LINED = {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
    "footer", "form", "header", "hr", "legend", "li", "main", "nav", "option", "section", "summary",
}
# An opening tag ends these open elements, if none of the tags in the second set stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
# End tags that reach beyond the table cell they stand in.
OF_TABLES = {"td", "th", "tr", "table", "tbody", "thead", "tfoot", "body", "html"}
#: Layout stops here, so that it never outgrows the text: levels of indentation, and the last aligned position of a line.
MOST_LEVELS = 20
MOST_ALIGNED = 1000
#: Browsers take no more columns in a cell; more rows are taken as this many.
MOST_SPANNED = 1000
_NUMBER = re.compile(r"\s*\+?(\d{1,9})")
_BLANK = re.compile(r"[ \t\n\r\f]+")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Flow:
    """Lines of one run of blocks: the page, or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.marker, self.level, self.apart = "", 0, False

    def end_line(self, apart: bool = False) -> None:
        """Finish the current line; ``apart`` asks for a blank line before the next."""
        text = _BLANK.sub(" ", "".join(self.words)).strip(" ")
        self.words.clear()
        if text:
            self.add([text])
        self.apart |= apart

    def add(self, lines: list[str]) -> None:
        """Add finished lines."""
        if self.apart and self.lines:
            self.lines.append("")
        self.apart = False
        width = 3 * min(self.level, MOST_LEVELS)
        for line in lines:
            self.lines.append((self.marker.rjust(width) + line).rstrip())
            self.marker = ""


class Cell(Flow):
    """A table cell and the columns and rows it spans."""

    def __init__(self, columns: int, rows: int) -> None:
        super().__init__()
        self.columns, self.rows = columns, rows

    def text(self) -> str:
        """All lines of the cell as one."""
        return " ".join(filter(None, self.lines))


def spanned(value: str | None) -> int:
    """A ``colspan`` or ``rowspan``; 1 if it holds no number."""
    found = _NUMBER.match(value or "")
    return min(int(found[1]), MOST_SPANNED) if found else 1


class PageText(HTMLParser):
    """Renders one page; the text is in :meth:`result` after ``feed`` and ``close``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.unseen_from: int | None = None
        self.flows = [Flow()]
        self.tables: list[list[list[Cell]]] = []
        self.lists: list[int | None] = []

    def innermost(self, tags: set[str]) -> int:
        """Depth of the innermost open element among ``tags``; -1 if none is open."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=-1)

    def end_head(self) -> None:
        """End a head whose end tag is left out, when something stands in it that belongs to the body."""
        if self.open and self.open[-1] == "head":
            self.end_from(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        ended, within = ENDS.get(tag, (set(), set()))
        if tag in SPACED or tag in LINED:
            ended, within = ended | {"p"}, within | {"td", "th", "table", "button"}
        depth = self.innermost(ended)
        if depth > self.innermost(within):
            self.end_from(depth)
        if tag in VOID:
            if self.unseen_from is None and tag in ("br", "hr"):
                self.flows[-1].end_line()
            return
        self.depths[tag].append(len(self.open))
        self.open.append(tag)
        if self.unseen_from is not None:
            return
        given = dict(attrs)
        if tag in UNSEEN or "hidden" in given or _HIDING.search(given.get("style") or ""):
            self.unseen_from = len(self.open) - 1
            return
        self.begin(tag, given)

    def begin(self, tag: str, given: dict[str, str | None]) -> None:
        """Lay out the beginning of a visible element."""
        flow = self.flows[-1]
        if tag in SPACED or tag in LINED:
            flow.end_line(apart=tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
            flow.level += 1
        elif tag == "li" and self.lists:
            if self.lists[-1] is not None:
                self.lists[-1] += 1
            flow.marker = "-  " if self.lists[-1] is None else f"{self.lists[-1]}. "
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            cell = Cell(spanned(given.get("colspan")) or 1, spanned(given.get("rowspan")) or MOST_SPANNED)
            self.flows.append(cell)
            self.tables[-1][-1].append(cell)

    def handle_endtag(self, tag: str) -> None:
        depth = self.innermost({tag})
        if depth >= 0 and (tag in OF_TABLES or depth > self.innermost({"td", "th", "table"})):
            self.end_from(depth)

    def end_from(self, depth: int) -> None:
        """End the open elements from ``depth`` on, innermost first."""
        while len(self.open) > depth:
            tag = self.open.pop()
            self.depths[tag].pop()
            if self.unseen_from is not None:
                if len(self.open) == self.unseen_from:
                    self.unseen_from = None
                continue
            flow = self.flows[-1]
            if tag == "pre" and flow.words:
                flow.add(["".join(flow.words)])
                flow.words.clear()
            if tag in SPACED or tag in LINED:
                flow.end_line(apart=tag in SPACED and not (tag in ("ul", "ol") and len(self.lists) > 1))
            if tag in ("ul", "ol"):
                self.lists.pop()
                flow.level -= 1
            elif tag == "li":
                flow.marker = ""
            elif tag in ("td", "th") and len(self.flows) > 1:
                flow.end_line()
                self.flows.pop()
            elif tag == "table":
                lines = aligned(self.tables.pop())
                if lines:
                    self.flows[-1].add(lines)
                self.flows[-1].apart = True

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self.end_head()
        if self.unseen_from is not None:
            return
        if self.depths.get("pre"):
            *full, rest = data.split("\n")
            for line in full:
                self.flows[-1].add(["".join(self.flows[-1].words) + line])
                self.flows[-1].words.clear()
            self.flows[-1].words.append(rest)
        else:
            self.flows[-1].words.append(data)

    def result(self) -> str:
        """The rendered text."""
        self.end_from(0)
        self.flows[0].end_line()
        return "\n".join(self.flows[0].lines).strip("\n")


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """The cells of each row with their columns, past those that cells of earlier rows still take."""
    taken: list[tuple[int, int, int]] = []  # first column, column after the last, row after the last
    found = []
    for number, row in enumerate(rows):
        taken = sorted(span for span in taken if span[2] > number)
        ahead = iter([*taken, (1 << 60, 0, 0)])
        first, after, _ = next(ahead)
        column, cells = 0, []
        for cell in row:
            while first <= column:
                column = max(column, after)
                first, after, _ = next(ahead)
            cells.append((column, cell))
            if cell.rows > 1:
                taken.append((column, column + cell.columns, number + cell.rows))
            column += cell.columns
        found.append(cells)
    return found


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows as lines whose cells begin below each other; empty rows go.

    A column begins two blanks after the longest text that ends before it.
    Beyond ``MOST_ALIGNED`` characters cells just follow each other.
    """
    cells = [[(column, column + cell.columns, cell.text()) for column, cell in row] for row in placed(rows)]
    starts: dict[int, int] = {}
    waiting: list[tuple[int, int]] = []  # column after a cell, and where its text ends
    reach = 0
    for column, after, text in sorted((cell for row in cells for cell in row), key=lambda cell: cell[0]):
        if column not in starts:
            while waiting and waiting[0][0] <= column:
                reach = max(reach, heappop(waiting)[1])
            starts[column] = min(reach, MOST_ALIGNED)
        heappush(waiting, (after, starts[column] + len(text) + 2))
    lines = []
    for row in cells:
        if any(text for *_, text in row):
            parts, length = [], 0
            for column, _, text in row:
                gap = max(starts[column] - length, 2 if length else 0)
                parts.append(" " * gap + text)
                length += gap + len(text)
            lines.append("".join(parts).rstrip())
    return lines


def page_text(html: str | None) -> str | None:
    """Visible text of a page; null for null, empty when nothing is shown."""
    if html is None:
        return None
    page = PageText()
    page.feed(html)
    page.close()
    return page.result()


@F.pandas_udf(StringType())
def visible_text(html: pd.Series) -> pd.Series:
    """Visible text of a column of pages."""
    return html.map(page_text, na_action="ignore")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of all ``pages``."""
    return read(spark, data_dir, "pages", "page_id", "url", "html").select("page_id", "url", visible_text("html").alias("text"))
