"""Visible text of HTML pages, laid out as a text browser would.

A page is read once. Open elements stand on a stack, with the end tags that HTML lets authors
leave out; text goes to the flow it is in: the page's, or that of a table cell. Blocks stand on
lines of their own, paragraphs are set apart by an empty line, list items get bullets or numbers,
and the cells of a table's rows line up, also those that span rows or columns. Formulas and the
labels of drawings are text too. Hidden elements (by tag, ``hidden``, or inline style) and the
content of closed ``details`` give nothing.

Time and output grow with the page. Indents therefore end at ``DEEPEST`` columns, tables within
``MOST_TABLES`` others are read as plain blocks, and a page gets at most ``PADDING`` blanks between
cells, and eight for each of its characters; cells of tables beyond that stand two blanks apart.
No text is lost by these limits.

Defined cases: a null or empty page has empty text; broken markup never fails, an unfinished
tag or comment at the end is dropped; nesting of any depth is read without recursion.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
HIDDEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "audio", "video", "canvas"}
#: What may stand in a head; anything else ends it.
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
#: Formulas and drawings, their parts that are never shown where they stand, and those on lines of their own.
DRAWN = {"svg", "math"}
UNDRAWN = {"annotation", "annotation-xml", "defs", "metadata", "title", "desc", "symbol"}
LABELS = {"text", "foreignobject"}
#: Blocks with an empty line around them, and blocks that only begin a line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "fieldset", "hr"}
PLAIN = {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "figcaption", "footer", "form",
         "header", "html", "legend", "li", "main", "menu", "nav", "option", "section", "summary", "tbody", "td", "tfoot", "th", "thead", "tr", "optgroup"}
#: A start tag ends these open elements, up to the nearest of the borders.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "caption"}, {"table"}), "thead": ({"tbody", "caption"}, {"table"}), "tfoot": ({"tbody", "thead", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set()),
}
CLOSED_BY_BLOCK = ({"p"}, {"td", "th", "li", "dd", "table", "button", "caption", "blockquote", "div", "section", "article"})
#: An end tag doesn't reach beyond these, unless it is one of them or part of a table.
WALLS = ("td", "th", "table", "caption")
BEYOND_WALLS = {*WALLS, "tr", "tbody", "thead", "tfoot", "body", "html"}
#: Indented or marked blocks, and inline elements that bound others.
INDENTED = {"li", "dd", "blockquote"}
BOUNDS = {"button", "select"}
DEEPEST = 64
MOST_TABLES = 6
PADDING = 1 << 20

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_STOP = re.compile(r"[>\"']")
_SPACE = re.compile(r"[ \t\n\f\r]+")
_COMMENT_END = re.compile(r"--!?>")
_INTEREST = re.compile(r"hidden|style|start|span|open", re.I)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)


class Flow:
    """Lines of text under way."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.fresh = True  # no line yet in the innermost indented block, so no gap before it
        self.spaced = True  # a further space would double or begin the line
        self.margin = ""
        self.mark: str | None = None  # stands before the next line in place of the margin

    def text(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self._put(first)
            for line in rest:
                self.break_line()
                self._put(line)
            return
        text = _SPACE.sub(" ", text)
        if self.spaced and text[:1] == " ":
            text = text[1:]
        self._put(text)

    def _put(self, text: str) -> None:
        if text:
            self.line.append(text)
            self.spaced = text[-1] == " "

    def break_line(self) -> None:
        self._add("".join(self.line).rstrip(" "))
        self.line, self.spaced = [], True

    def _add(self, line: str) -> None:
        if self.gap:
            self.lines.append("")
        before = self.margin if self.mark is None else self.mark
        self.lines.append(before + line if line or self.mark is not None else "")
        self.gap, self.fresh, self.mark = False, False, None

    def block(self, apart: bool) -> None:
        if self.line:
            if "".join(self.line).strip(" "):
                self.break_line()
            self.line, self.spaced = [], True
        self.gap = self.gap or (apart and not self.fresh)

    def take(self, lines: list[str]) -> None:
        for line in lines:
            self._add(line)

    def indent(self, mark: str) -> tuple[str, str | None, bool, int]:
        """Begins a block behind ``mark``; returns what ``dedent`` needs."""
        before = self.margin, self.mark, self.fresh, len(self.lines)
        if mark.strip():
            self.mark = (self.margin if self.mark is None else self.mark)[:DEEPEST] + mark
        elif self.mark is not None:
            self.mark = self.mark[:DEEPEST] + mark
        if len(self.margin) < DEEPEST:
            self.margin += " " * len(mark)
        self.fresh = True
        return before

    def dedent(self, before: tuple[str, str | None, bool, int]) -> None:
        self.block(False)
        self.margin, mark, fresh, lines = before
        if len(self.lines) == lines:
            self.mark, self.fresh = mark, fresh
        else:
            self.gap = False

    def close(self) -> list[str]:
        self.block(False)
        return self.lines


class Element:
    """An open element, and what its end has to undo."""

    __slots__ = ("tag", "hides", "shown", "veiled", "flow", "before", "number", "table", "spans")

    def __init__(self, tag: str, hides: int, shown: bool, veiled: bool):
        self.tag, self.hides, self.shown, self.veiled = tag, hides, shown, veiled
        self.flow: Flow | None = None
        self.before: tuple[str, str | None, bool, int] | None = None
        self.number: int | None = None
        self.table: Table | None = None
        self.spans = (1, 1)


class Table:
    """Cells with the columns they stand in."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        self.taken: list[tuple[int, int, int]] = []  # (first column, end, first row below) of cells from rows above
        self.coming: list[tuple[int, int, int]] = []
        self.column = self.passed = 0

    def row(self) -> None:
        at = len(self.rows)
        self.taken = sorted(t for t in self.taken + self.coming if t[2] > at)
        self.rows.append([])
        self.coming, self.column, self.passed = [], 0, 0

    def cell(self, lines: list[str], columns: int, rows: int) -> None:
        if not self.rows:
            self.row()
        while self.passed < len(self.taken) and self.taken[self.passed][0] <= self.column:
            self.column = max(self.column, self.taken[self.passed][1])
            self.passed += 1
        end = self.column + columns
        self.rows[-1].append((self.column, end, lines))
        if rows > 1:
            below = len(self.rows) - 1 + rows
            if self.coming and self.coming[-1][1:] == (self.column, below):
                self.coming[-1] = (self.coming[-1][0], end, below)
            else:
                self.coming.append((self.column, end, below))
        self.column = end

    def text(self, room: int) -> tuple[list[str], int]:
        """The rows' lines, and how many blanks of ``room`` they took to line up."""
        cells = sorted(((start, end, max(map(len, lines), default=0)) for row in self.rows for start, end, lines in row), key=lambda c: c[:2])
        starts = sorted({c[0] for c in cells})
        place: dict[int, int] = {}
        least, reached, at = [0] * (len(starts) + 1), 0, 0
        for i, start in enumerate(starts):
            place[start] = reached = max(reached, least[i])
            while at < len(cells) and cells[at][0] == start:
                after = bisect_left(starts, cells[at][1])
                least[after] = max(least[after], reached + cells[at][2] + 2)
                at += 1
        out: list[list[tuple[int, str]]] = []
        for row in self.rows:
            first = len(out)
            out.extend([] for _ in range(max((len(lines) for _, _, lines in row), default=0)))
            for start, _, lines in row:
                for i, line in enumerate(lines, first):
                    if line:
                        out[i].append((place[start], line))
        blanks = sum(line[-1][0] - sum(len(text) for _, text in line[:-1]) for line in out if line)
        if blanks > room:
            return ["  ".join(text for _, text in line) for line in out], 0
        laid = []
        for line in out:
            parts, at = [], 0
            for to, text in line:
                parts += [" " * (to - at), text]
                at = to + len(text)
            laid.append("".join(parts))
        return laid, blanks


class Page:
    """Open elements and what has been laid out."""

    def __init__(self, size: int) -> None:
        self.root = Flow()
        self.stack: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where the open elements of a tag stand on the stack
        self.flows = [self.root]
        self.hidden = self.as_is = self.drawn = self.tables = 0
        self.veiled = False
        self.room = PADDING + 8 * size

    def start(self, tag: str, raw: str) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        elif tag in SPACED or tag in PLAIN:
            self._end_open(*CLOSED_BY_BLOCK)
        own = {a.lower(): html.unescape(b or c or d or "") for a, b, c, d in _ATTRIBUTE.findall(raw)} if _INTEREST.search(raw) else {}
        drawn = tag in DRAWN or (self.drawn > 0 and self._last("foreignobject") < self._last(*DRAWN))
        if drawn and raw.endswith("/") and tag not in VOID:
            return
        style = {k.lower(): v.lower() for k, v in _STYLE.findall(own["style"])} if "style" in own else {}
        unseen = tag in HIDDEN or (drawn and tag in UNDRAWN) or "hidden" in own or style.get("display") == "none" or (tag == "dialog" and "open" not in own)
        if tag in VOID:
            if not self.hidden and not unseen:
                if tag == "br":
                    self.flows[-1].break_line()
                elif tag == "hr":
                    self.flows[-1].block(True)
            return
        boxed = tag in SPACED or tag in PLAIN
        if not (boxed or drawn or unseen or tag in BOUNDS or "visibility" in style or self.places[tag]):
            return  # it changes nothing, and neither does its end
        hides = int(unseen)
        if tag == "summary" and self.stack and self.stack[-1].tag == "details" and self.stack[-1].number is None:
            self.stack[-1].number = 1
            hides -= self.stack[-1].hides > 0 and self.stack[-1].shown
        self.hidden += hides
        one = Element(tag, hides, not self.hidden, self.veiled)
        if style.get("visibility") in ("hidden", "collapse", "visible"):
            self.veiled = style["visibility"] != "visible"
        if one.shown:
            self._open(one, own)
        if tag == "details" and "open" not in own and one.shown:
            one.hides += 1
            self.hidden += 1
        self.places[tag].append(len(self.stack))
        self.stack.append(one)
        self.as_is += tag == "pre"
        self.drawn += tag in DRAWN
        if self.drawn and tag in LABELS and not self.hidden:
            self.flows[-1].block(False)

    def _open(self, one: Element, own: dict[str, str]) -> None:
        """Begins the lines, marks and cells of a visible element."""
        tag, flow = one.tag, self.flows[-1]
        table = self._table() if tag in ("td", "th", "tr") else None
        if table and tag == "tr":
            table.row()
        elif table:
            one.spans = min(1000, max(1, _whole(own.get("colspan"), 1))), _whole(own.get("rowspan"), 1) or 65_534
            one.flow = Flow()
            self.flows.append(one.flow)
        elif tag in SPACED or tag in PLAIN:
            flow.block(tag in SPACED and not (tag in ("ul", "ol") and self.stack and self.stack[-1].tag == "li"))
        if tag == "table":
            self.tables += 1
            one.table = Table() if self.tables <= MOST_TABLES else None
        elif tag == "ol":
            one.number = _whole(own.get("start"), 1)
        elif tag in INDENTED:
            mark, at = "  ", self._last("ul", "ol", "menu")
            if tag == "li":
                mark = "- "
                if at >= 0 and (number := self.stack[at].number) is not None:
                    mark, self.stack[at].number = f"{number}. ", number + 1
            one.before = flow.indent(mark)

    def end(self, tag: str) -> None:
        at = self._last(tag)
        if at >= 0 and (tag in BEYOND_WALLS or at > self._last(*WALLS)):
            self._cut(at)
        elif tag == "br":
            self.start("br", "")

    def text(self, text: str) -> None:
        if self.hidden and text.strip(" \t\n\f\r"):
            self._end_head()
        if not self.hidden and not self.veiled:
            self.flows[-1].text(html.unescape(text), self.as_is > 0)

    def _end_head(self) -> None:
        """Ends a head whose end tag was left out, unless one of its elements is still open."""
        if self.stack and self.stack[-1].tag == "head":
            self._pop()

    def close(self) -> str:
        self._cut(0)
        return "\n".join(self.root.close()).strip("\n")

    def _last(self, *tags: str) -> int:
        """Where the innermost open element of these tags stands, or -1."""
        return max(places[-1] if (places := self.places.get(tag)) else -1 for tag in tags)

    def _table(self) -> Table | None:
        at = self._last("table")
        return self.stack[at].table if at >= 0 else None

    def _end_open(self, tags: set[str], borders: set[str]) -> None:
        """Ends the outermost open element of ``tags`` within the borders."""
        border = self._last(*borders) if borders else -1
        found = [p[i] for tag in tags if (p := self.places.get(tag)) and (i := bisect_right(p, border)) < len(p)]
        if found:
            self._cut(min(found))

    def _cut(self, at: int) -> None:
        while len(self.stack) > at:
            self._pop()

    def _pop(self) -> None:
        done = self.stack.pop()
        self.places[done.tag].pop()
        if self.drawn and done.tag in LABELS and not self.hidden:
            self.flows[-1].block(False)
        self.hidden -= done.hides
        self.veiled = done.veiled
        self.as_is -= done.tag == "pre"
        self.drawn -= done.tag in DRAWN
        if not done.shown:
            return
        if done.flow:
            self.flows.pop()
            if table := self._table():
                table.cell(done.flow.close(), *done.spans)
            return
        flow = self.flows[-1]
        if done.before:
            flow.dedent(done.before)
        if done.tag == "table":
            self.tables -= 1
            if done.table:
                flow.block(False)
                lines, blanks = done.table.text(self.room)
                self.room -= blanks
                flow.take(lines)
        if done.tag in SPACED or done.tag in PLAIN:
            flow.block(done.tag in SPACED)


def _whole(text: str | None, other: int) -> int:
    return int(text) if text and re.fullmatch(r"[0-9]{1,9}|-[0-9]{1,9}", text.strip()) else other


def page_text(page: str | None) -> str:
    """The page's visible text."""
    page = page or ""
    out, at = Page(len(page)), 0
    lower = None
    while (tag := page.find("<", at)) >= 0:
        name = _NAME.match(page, tag)
        if not name and page[tag + 1 : tag + 2] not in ("!", "?", "/"):
            out.text(page[at : tag + 1])  # a bare sign
            at = tag + 1
            continue
        if tag > at:
            out.text(page[at:tag])
        if not name:
            end = page.find(">", tag)
            if page.startswith("<!--", tag) and not page.startswith(("<!-->", "<!--->"), tag):
                end = close.end() - 1 if (close := _COMMENT_END.search(page, tag + 4)) else -1
            if end < 0:
                return out.close()
            at = end + 1
            continue
        end = _tag_end(page, name.end())
        if end < 0:
            return out.close()
        word = name[1].lower()
        at = end + 1
        if page[tag + 1] == "/":
            out.end(word)
            continue
        out.start(word, page[name.end() : end])
        if word in RAW and not (out.drawn and page[end - 1] == "/"):
            lower = lower if lower is not None else page.lower() if len(page.lower()) == len(page) else page
            close = lower.find(f"</{word}", at)
            close = len(page) if close < 0 else close
            out.text(page[at:close])
            at = close
    out.text(page[at:])
    return out.close()


def _tag_end(page: str, at: int) -> int:
    """Index of the sign that ends a tag, outside of quotes; of the first one if a quote never ends."""
    first = at
    while stop := _STOP.search(page, at):
        if stop[0] == ">":
            return stop.start()
        close = page.find(stop[0], stop.end())
        if close < 0:
            break
        at = close + 1
    return page.find(">", first)


def extract_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns with ``text``, the visible text of the column ``html``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_text(p.as_py()) for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), texts], [*keep, "text"])

    source = pages.select(*dict.fromkeys([*keep, "html"]))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema]
    return source.mapInArrow(extract, ", ".join([*fields, "text string"]))
