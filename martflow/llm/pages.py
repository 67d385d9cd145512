"""Visible text of web pages, laid out as a browser would show it.

A page is parsed into a tree, with the tags that authors leave out put in.
Walking the tree gives the text that is visible: blocks apart, list items
with their markers, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.styles import Styles
from martflow.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Never shown by a browser that runs scripts.
UNSEEN = frozenset("head title script style template noscript datalist iframe object audio video canvas svg".split())
#: A head ends at any other opening tag, and at text.
IN_HEAD = frozenset("title meta link style script base noscript noframes template".split())
#: A blank line before and after, or only a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote ul ol dl table pre figure fieldset hr".split())
BLOCKS = SPACED | frozenset("""address article aside body details dd div dt figcaption footer form header html
    legend li main nav option section summary tr caption""".split())
#: An opening tag ends these open ones, searched up to the nearest of the tags after the bar.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
CLOSES_P = BLOCKS - {"html", "body", "option", "tr", "caption", "legend"}
#: Longer lines of cells that others stand to the right of are wrapped.
WIDEST_COLUMN = 60
#: Browsers let cells span so many columns and rows at most.
MOST_COLUMNS, MOST_ROWS = 1000, 65_534

_BLANK = re.compile(r"[ \t\n\r\f]+")
_NUMBER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,9})(?![0-9])")


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict) -> None:
        self.tag, self.attrs, self.children = tag, attrs, []


class TreeBuilder(HTMLParser):
    """Builds the tree and gathers the page's style rules."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.path, self.open, self.styles = [self.root], Counter(), Styles()

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost of ``tags`` that is open inside the nearest of ``within``."""
        if not any(self.open[t] for t in tags):
            return
        last = None
        for i in range(len(self.path) - 1, 0, -1):
            if self.path[i].tag in tags:
                last = i
            elif self.path[i].tag in within:
                break
        while last and len(self.path) > last:
            self.open[self.path.pop().tag] -= 1

    def _end_head(self) -> None:
        """Close a head that the next node stands directly in but does not belong to."""
        if self.path[-1].tag == "head":
            self.open[self.path.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in CLOSES_P:
            self._end({"p"}, {"td", "th", "table", "button", "object"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ("td", "th") and self.path[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        self.path[-1].children.append(node)
        if tag not in VOID:
            self.path.append(node)
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            within = {"table"} if tag != "table" else set()
            for i in range(len(self.path) - 1, 0, -1):
                if self.path[i].tag == tag:
                    while len(self.path) > i:
                        self.open[self.path.pop().tag] -= 1
                    return
                if self.path[i].tag in within:
                    return

    def handle_data(self, data: str) -> None:
        if self.path[-1].tag == "style":
            self.styles.add(data)
        else:
            if data.strip(" \t\n\r\f"):
                self._end_head()
            self.path[-1].children.append(data)

    def parse_html_declaration(self, i: int) -> int:
        """Sections such as ``<![if ...]>`` are comments to a browser."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)


class Flow:
    """Lines of text with margins and pending breaks."""

    def __init__(self) -> None:
        self.lines, self.parts, self.gap = [], [], 0
        self.margin, self.marker = "", None

    def end_line(self, gap: int = 1) -> None:
        """Finish the line; the next one starts after ``gap`` - 1 blank lines."""
        line = _BLANK.sub(" ", "".join(self.parts)).strip(" ")
        self.parts = []
        if line:
            self.put(line)
        self.gap = max(self.gap, gap)

    def put(self, line: str) -> None:
        if self.lines and self.gap > 1:
            self.lines.append("")
        self.lines.append((self.margin if self.marker is None else self.marker) + line)
        self.marker, self.gap = None, 0


def _number(text: str | None, otherwise: int) -> int:
    """The whole number that an attribute starts with; one of ten digits or more counts as missing."""
    found = _NUMBER.match(text or "")
    return int(found[1]) if found else otherwise


def _span(cell: Node) -> tuple[int, int]:
    """Columns and rows that a cell takes; 0 rows reach to the end of the table."""
    columns, rows = _number(cell.attrs.get("colspan"), 1), _number(cell.attrs.get("rowspan"), 1)
    return min(columns, MOST_COLUMNS) if columns > 0 else 1, min(rows, MOST_ROWS) if rows > 0 else MOST_ROWS if rows == 0 else 1


def _wrapped(lines: list[str]) -> list[str]:
    """Lines of at most ``WIDEST_COLUMN`` characters, broken at spaces where there are any."""
    out = []
    for line in lines:
        start = 0
        while len(line) - start > WIDEST_COLUMN:
            end = line.rfind(" ", start + 1, start + WIDEST_COLUMN + 1)
            out.append(line[start:end if end > 0 else start + WIDEST_COLUMN])
            start = end + 1 if end > 0 else start + WIDEST_COLUMN
        out.append(line[start:])
    return out


def _table(rows: list[list[tuple[tuple[int, int], list[str]]]]) -> Iterator[str]:
    """Rows of (columns and rows spanned, lines) as text with aligned columns."""
    taken, placed, widths = {}, [], Counter()  # taken: rows that a column is still held by a cell from above
    for row in rows:
        column, cells, held = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for (span, down), lines in row:
            while taken.get(column):
                column += 1
            cells.append((column, span, lines))
            if down > 1:
                held.update((column + k, down - 1) for k in range(span))
            column += span
        taken = held
        placed.append(cells)
    columns = sorted({column for cells in placed for column, *_ in cells})  # those that a cell starts in
    for cells in placed:
        for i, (column, span, lines) in enumerate(cells):
            after = bisect_left(columns, column + span)
            if after < len(columns):
                cells[i] = column, span, _wrapped(lines)
                if columns[after - 1] == column:
                    widths[column] = max(widths[column], max(map(len, cells[i][2]), default=0))
    starts = dict(zip(columns, accumulate((widths[column] + 2 for column in columns), initial=0)))
    for cells in placed:
        for i in range(max((len(lines) for *_, lines in cells), default=0)):
            line, end = [], 0
            for column, span, lines in cells:
                if i < len(lines) and lines[i]:
                    gap = max(starts[column] - end, 2 if line else 0)
                    line.append(" " * gap + lines[i])
                    end += gap + len(lines[i])
            yield "".join(line)


def visible_text(html: str | None) -> str:
    """The text that a browser would show of a page; empty for null.

    An element without display takes all in it along.  One that is only
    invisible keeps its place, and elements in it can be visible again.
    """
    tree = TreeBuilder()
    tree.feed(html or "")
    tree.close()
    flows, tables, counters, saved = [Flow()], [], [], []
    todo: list[tuple[object, bool]] = [(tree.root, False)]
    pre, above, unseen = 0, [], [False]  # elements around the present one, and whether each is invisible
    while todo:
        node, leaving = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if unseen[-1]:
                continue
            if pre:
                first, *rest = node.split("\n")
                flow.parts.append(first.replace(" ", "\xa0"))
                for line in rest:
                    flow.put("".join(flow.parts).rstrip("\xa0"))
                    flow.parts = [line.replace(" ", "\xa0")]
            else:
                flow.parts.append(node)
            continue
        tag = node.tag
        if not leaving:
            gone, invisible = tree.styles.look(node, above)
            if node.tag in UNSEEN or gone or gone is None and "hidden" in node.attrs:
                continue
            if tag == "br":
                if not any(p.strip(" \t\n\r\f") for p in flow.parts):
                    flow.gap = max(flow.gap, 2)
                flow.end_line()
                continue
            if tag in BLOCKS:
                nested = tag in ("ul", "ol") and bool(counters)
                flow.end_line(2 if tag in SPACED and not nested and flow.marker is None else 1)
            if tag in ("ul", "ol"):
                counters.append([tag, _number(node.attrs.get("start"), 1)])
            elif tag == "li":
                ordered = counters and counters[-1][0] == "ol"
                marker = f"{counters[-1][1]}. " if ordered else "- "
                if ordered:
                    counters[-1][1] += 1
                saved.append(flow.margin)
                flow.marker = flow.margin + marker
                flow.margin += " " * len(marker)
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables and tables[-1]:
                flows.append(Flow())
            elif tag == "pre":
                pre += 1
                if node.children and isinstance(node.children[0], str):  # a first line break is not shown
                    node.children[0] = node.children[0].removeprefix("\n")
            if tag not in VOID:
                above.append(node)
                unseen.append(unseen[-1] if invisible is None else invisible)
                todo.append((node, True))
                todo.extend((child, False) for child in reversed(node.children))
            continue
        above.pop()
        unseen.pop()
        if tag in ("td", "th") and tables and tables[-1]:
            flow.end_line()
            flows.pop()
            tables[-1][-1].append((_span(node), flow.lines))
            continue
        if tag == "pre":
            pre -= 1
        if tag in BLOCKS:
            nested = tag in ("ul", "ol") and len(counters) > 1
            flow.end_line(2 if tag in SPACED and not nested else 1)
        if tag in ("ul", "ol"):
            counters.pop()
        elif tag == "li":
            flow.margin, flow.marker = saved.pop(), None
        elif tag == "table":
            for line in _table(tables.pop()):
                flow.put(line)
            flow.gap = 2
    flows[0].end_line()
    return "\n".join(flows[0].lines).replace("\xa0", " ")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and visible text of every page, one row for each input row.

    A null page has an empty text.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(render, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
