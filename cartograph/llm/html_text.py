"""The visible text of web pages, laid out as a reader sees it.

A small tree builder follows the markup, closing elements whose end tags are
implied, and drops what a browser hides.  Paragraphs and blocks keep their
spacing, list items their markers and indents, table cells their columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from cartograph.llm.arrow import slices

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.DOTALL)
#: A name and its value, in double quotes, single quotes or none.
ATTRIBUTE = re.compile(r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII)
#: Attributes that decide what is seen, and how many rows and columns a cell takes.
TELLING = re.compile("hidden|style|open|span", re.IGNORECASE)
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(\w+)", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Their content is text up to the end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "audio", "video", "canvas"}
#: Line breaks around elements: 1 starts a new line, 2 leaves a blank line.
BREAKS = dict.fromkeys(
    ["address", "article", "aside", "body", "dd", "div", "dt", "fieldset", "footer", "form", "header", "html", "legend", "li",
     "main", "nav", "option", "section", "summary", "tr", "caption"], 1,
) | dict.fromkeys(["blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre", "table", "ul"], 2)
#: Open elements that a start tag ends, and the elements that such an ending does not reach beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, set()),
}
CELLS = {"td", "th"}
#: Elements whose content is laid out by itself before it joins the rest.
BOXES = CELLS | {"pre", "table", "html"}
#: Longer lines of a cell do not widen its column; the next cell then goes on below them, in its own column.
WIDEST = 60
#: Columns that nested list items are indented by at most.
DEEPEST = 40
#: Columns and rows that a cell may span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


def attribute_values(attributes: str) -> dict[str, str]:
    """Attributes by lower-case name, if any of them tells how the element is shown."""
    values: dict[str, str] = {}
    if TELLING.search(attributes):
        for name, *value in ATTRIBUTE.findall(attributes):
            values.setdefault(name.lower(), unescape("".join(value)))  # of repeated attributes the first counts
    return values


def span(value: str | None, most: int) -> int:
    return min(max(int(value), 1), most) if value and value.strip().isdecimal() else 1


class Element:
    """An open element; boxes gather their content.

    That is text, numbers of line breaks, finished blocks, and the marks and ends of list items.
    ``gone`` elements are not shown and neither is what they hold; what ``unseen`` ones hold can be made visible again.
    """

    __slots__ = ("tag", "gone", "unseen", "closed", "spans", "items", "rows", "count")

    def __init__(self, tag: str, around: Element | None, values: dict[str, str]):
        style = values.get("style", "")
        seen = VISIBILITY.search(style)
        self.tag, self.count = tag, 0
        self.gone = around is not None and (
            around.gone or around.closed and tag != "summary" or tag in UNSEEN or "hidden" in values
            or NOT_SHOWN.search(style) is not None or tag == "dialog" and "open" not in values)
        self.unseen = seen[1].lower() in ("hidden", "collapse") if seen else around is not None and around.unseen
        self.closed = tag == "details" and "open" not in values
        self.spans = span(values.get("colspan"), MOST_COLUMNS), span(values.get("rowspan"), MOST_ROWS)
        self.items: list | None = [] if tag in BOXES else None
        self.rows: list[list[tuple]] | None = [] if tag == "table" else None


class Block(str):
    """Lines that are laid out already."""


class Mark(str):
    """The mark of a list item that begins; its end is ``None``."""


def flow(items: list) -> str:
    """Text with white space collapsed within lines, the largest of adjoining breaks between them, and indented list items."""
    out: list[str] = []
    line: list[str] = []
    due, marks, indents = 0, "", [0]

    def put(text: str) -> None:
        nonlocal due, marks
        if text or marks:
            # The marks of items that begin here stand in the room that their own lines are indented by.
            indent = " " * (min(indents[-1], DEEPEST) - min(len(marks), DEEPEST))
            if out:
                out.append("\n" * max(due, 1))
            first, *rest = text.split("\n")
            out.append("\n".join([indent + marks + first, *(" " * min(indents[-1], DEEPEST) * bool(x) + x for x in rest)]))
            due, marks = 0, ""

    for item in items:
        if isinstance(item, str) and not isinstance(item, (Block, Mark)):
            line.append(item)
            continue
        text = " ".join("".join(line).split())
        line = []
        if text or item is None:
            put(text)
        if isinstance(item, Block):
            put(item)
        elif isinstance(item, Mark):
            marks += item
            indents.append(indents[-1] + len(item))
        elif item is None:
            indents.pop()
        else:
            due = max(due, item) if not marks else due
    put(" ".join("".join(line).split()))
    return "".join(out)


def aligned(rows: list[list[tuple[str, tuple[int, int]]]]) -> str:
    """Rows of cells (text, columns and rows taken), each column starting in one place, two spaces after the one before."""
    taken: dict[int, int] = {}  # rows that cells from above still take in each column
    placed: list[list[tuple[int, int, list[str]]]] = []
    for row in rows:
        at, line = 0, []
        for text, (columns, down) in row:
            while taken.get(at, 0):
                at += 1
            line.append((at, columns, text.split("\n")))
            if down > 1:
                taken.update(dict.fromkeys(range(at, at + columns), down))
            at += columns
        placed.append(line)
        taken = {column: left - 1 for column, left in taken.items() if left > 1}

    # Columns in which no cell starts take no room.
    starts = sorted({at for line in placed for at, _, _ in line})
    width = dict.fromkeys(starts, 0)
    for line in placed:
        for at, columns, lines in line:
            if columns == 1:
                width[at] = max(width[at], max((len(x) for x in lines if len(x) <= WIDEST), default=0))
    left, room = {}, 0
    for at in starts:
        left[at] = room
        room += width[at] + 2
    out = []
    for line in placed:
        for k in range(max((len(lines) for _, _, lines in line), default=0)):
            text = ""
            for at, _, lines in line:
                if k < len(lines) and lines[k]:
                    if text and len(text) + 2 > left[at]:
                        out.append(text)
                        text = ""
                    text = text.ljust(left[at]) + lines[k]
            out.append(text)
    return "\n".join(out)


class Page:
    """Builds the tree of one page and lays out each box as it closes."""

    def __init__(self) -> None:
        self.open = [Element("html", None, {})]
        self.counts: Counter[str] = Counter()
        self.boxes = [self.open[0]]

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip():
            self.close(len(self.open) - 1)  # the body begins without a tag
        around = self.open[-1]
        if text and not (around.gone or around.unseen or around.closed):
            self.boxes[-1].items.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "html":
            return
        if tag in BREAKS and tag != "option":
            self._end_implied({"p"}, BOXES | {"li"})
        if tag in ENDS:
            self._end_implied(*ENDS[tag])
        elif self.open[-1].tag == "head" and tag not in UNSEEN | VOID:
            self.close(len(self.open) - 1)
        element = Element(tag, self.open[-1], attribute_values(attributes))
        if not element.gone:
            if tag == "br":
                self.boxes[-1].items.append(1)
            elif tag in BREAKS:
                self.boxes[-1].items.append(BREAKS[tag])
            if tag == "tr" and self.boxes[-1].rows is not None:
                self.boxes[-1].rows.append([])
            if tag == "li":
                parent = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "li")), self.open[0])
                parent.count += 1
                mark = "" if element.unseen else f"{parent.count}. " if parent.tag == "ol" else "- "
                self.boxes[-1].items.append(Mark(mark))
        if tag not in VOID:
            self.open.append(element)
            self.counts[tag] += 1
            if element.items is not None:
                self.boxes.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", "")
        if not self.counts[tag]:
            return None
        # An end tag does not close boxes around it, unless it is theirs.
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self.close(at)
            if self.open[at].tag in CELLS and tag not in {"tr", "table", "tbody", "thead", "tfoot", "body"}:
                return None
        return None

    def _end_implied(self, tags: set[str], within: set[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                return self.close(at)
            if self.open[at].tag in within:
                return None
        return None

    def close(self, at: int) -> None:
        """Close the elements from position ``at`` on."""
        while len(self.open) > at:
            element = self.open.pop()
            self.counts[element.tag] -= 1
            if element.items is not None:
                self.boxes.pop()
            if element.gone:
                continue
            around = self.boxes[-1]
            if element.tag == "pre":
                around.items.append(Block("".join(x if isinstance(x, str) else "\n" for x in element.items if x is not None).strip("\n")))
            elif element.tag == "table":
                before = flow(element.items)  # captions and text outside cells
                around.items.extend(x for x in (Block(before), 1, Block(aligned([r for r in element.rows if r]))) if x)
            elif element.tag in CELLS and around.rows is not None:
                if not around.rows:
                    around.rows.append([])
                around.rows[-1].append((flow(element.items), element.spans))
            elif element.tag == "li":
                around.items.append(None)
            elif element.items is not None:
                around.items.append(Block(flow(element.items)))
            if element.tag in BREAKS:
                around.items.append(BREAKS[element.tag])

    def finish(self) -> str:
        self.close(1)
        return flow(self.open[0].items)


def render(html: str | None) -> str:
    """All visible text of a page; empty for null."""
    page, at, html = Page(), 0, html or ""
    last = html.rfind(">") + 1
    while found := MARKUP.search(html, at, last):
        page.text(unescape(html[at: found.start()]))
        at, tag = found.end(), (found[2] or "").lower()
        if found[1]:
            page.end(tag)
        elif tag:
            page.start(tag, found[3])
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                page.text(unescape(html[at: end.start() if end else len(html)]))
                at = end.end() if end else len(html)
                page.end(tag)
    page.text(unescape(html[at:]))
    return page.finish()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per page its id and ``text``, the visible text; null pages have an empty one.  Other columns are not read."""
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([render(html) for html in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=[id_col, "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, html_col).mapInArrow(extract, f"`{id_col}` {id_type}, text string")
