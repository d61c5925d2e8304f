"""Visible text of HTML pages, laid out as a browser would.

Tags go through a stack of open elements that closes what HTML leaves implied
(paragraphs before blocks, list items, table cells and rows). Hidden elements
are left out; everything else is written in order: blocks on lines of their own,
paragraphs and headings after an empty line, list items with their bullet or
number, and table cells in aligned columns. One pass, without recursion, so very
long or deeply nested pages are as good as others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.tables import arrow_function, table, with_results

_TAG = re.compile(
    r"<(?:!--(?:>|->|.*?(?:-->|\Z))|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[!?/][^>]*>|(/?)([a-zA-Z][^\s/>]*)([^>]*)>)",
    re.DOTALL,
)
_INVISIBLE = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_START, _SPAN = re.compile(r"\bstart\s*=\s*[\"']?(\d{1,9})"), re.compile(r"\bcolspan\s*=\s*[\"']?(\d{1,3})", re.IGNORECASE)
_DOWN = re.compile(r"\browspan\s*=\s*[\"']?(\d{1,3})", re.IGNORECASE)
#: Style rules, without those for some media only; and what an element's rules are chosen by.
_CONDITIONAL = re.compile(r"/\*.*?\*/|@[^{};]*(?:;|\{(?:[^{}]|\{[^{}]*\})*\})", re.DOTALL)
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_SIMPLE = re.compile(r"[.#]?[\w-]+\Z")
_VISIBILITY = re.compile(r"\b(?:display|visibility)\s*:\s*([\w-]+)", re.IGNORECASE)
_NAMES = re.compile(r"(?:^|\s)(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

_SELECTED = re.compile(r"(?:^|\s)selected(?:[\s=/]|$)", re.IGNORECASE)
_DISABLED = re.compile(r"(?:^|\s)disabled(?:[\s=/]|$)", re.IGNORECASE)
_LISTED = re.compile(r"(?:^|\s)(?:multiple(?:[\s=/]|$)|size\s*=\s*[\"']?0*(?:[2-9]|1\d))", re.IGNORECASE)

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
NEVER_SHOWN = frozenset("head script style template title noscript iframe noembed noframes svg datalist object audio video canvas annotation annotation-xml".split())
#: Start tags that leave an open head open; any other one, or text, ends it.
IN_HEAD = frozenset("head html base basefont bgsound link meta title noscript noframes style script template".split())
#: Of a drawing only these are shown, unless they lie in what it merely defines or describes.
DRAWN = frozenset(("text", "foreignobject"))
DEFINED = frozenset("defs symbol desc metadata clippath mask pattern marker".split())
#: HTML elements that end a drawing or formula left open, and the elements in which they don't.
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split()
)
HOLDS_HTML = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
#: Blocks and the line breaks around them: 1 begins a line, 2 leaves an empty line.
BLOCKS = dict.fromkeys("address article aside div dd dt fieldset figcaption figure footer form header li main nav section details summary center tr caption legend".split(), 1)
BLOCKS |= dict.fromkeys("blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split(), 2)
#: What a start tag closes, and the elements beyond which it closes nothing.
_CELLS, _TABLE = ("td", "th"), ("table",)
CLOSES = {
    "li": (("li",), ("ul", "ol", "table")),
    "dt": (("dt", "dd"), ("dl", "table")),
    "dd": (("dt", "dd"), ("dl", "table")),
    "td": (_CELLS, ("tr", "table")),
    "th": (_CELLS, ("tr", "table")),
    "tr": (("tr",), _TABLE),
    "thead": (("tr", "thead", "tbody", "tfoot"), _TABLE),
    "tbody": (("tr", "thead", "tbody", "tfoot"), _TABLE),
    "tfoot": (("tr", "thead", "tbody", "tfoot"), _TABLE),
    "body": (("head",), ()),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select", "datalist")),
}
_PARAGRAPH = (("p",), ("td", "th", "table", "caption", "button"))
#: Cells longer than this don't widen their column, so that a paragraph in a table doesn't spread the others out.
COLUMN_WIDTH = 60


class _Flow:
    """Text of one box, such as the page or a table cell."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.breaks, self.space = 0, False

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str, indent: str = "") -> None:
        if self.out:
            self.out.append("\n" * self.breaks + indent if self.breaks else " " if self.space else "")
        elif indent:
            self.out.append(indent)
        self.out.append(text)
        self.breaks, self.space = 0, False


def _filled(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int]]]:
    """Rows of (text, columns, rows) with empty cells where a cell of an earlier row reaches down."""
    taken: defaultdict[int, int] = defaultdict(int)  # rows to come that a column is taken for
    out = []
    for row in rows:
        cells: list[tuple[str, int]] = []
        now, at = dict(taken), 0
        for text, columns, down in row:
            while now.get(at):
                cells.append(("", 1))
                at += 1
            cells.append((text, columns))
            for k in range(at, at + columns):
                taken[k] = max(taken[k], down)
            at += columns
        out.append(cells)
        taken = defaultdict(int, {k: n - 1 for k, n in taken.items() if n > 1})
    return out


def _grid(spanned: list[list[tuple[str, int, int]]]) -> list[str]:
    """Rows of (text, columns, rows) as lines with aligned columns; a cell may have several lines."""
    rows = _filled(spanned)
    widths: defaultdict[int, int] = defaultdict(int)
    for row in rows:
        at = 0
        for text, span in row:
            if span == 1:
                widths[at] = max([widths[at], *(len(x) for x in text.split("\n") if len(x) <= COLUMN_WIDTH)])
            at += span
    lines = []
    for row in rows:
        cells = [text.split("\n") for text, _ in row]
        for i in range(max(map(len, cells), default=0)):
            at, parts = 0, []
            for cell, (_, span) in zip(cells, row, strict=True):
                width = sum(widths[at + k] for k in range(span)) + 2 * (span - 1)
                parts.append((cell[i] if i < len(cell) else "").ljust(width))
                at += span
            lines.append("  ".join(parts).rstrip())
    return lines


class _Select:
    """A menu, which shows one option, or a list, which shows all."""

    def __init__(self, listed: bool, marker: str) -> None:
        self.listed, self.marker = listed, marker
        self.options: list[tuple[int, str]] = []  # 2 for selected ones, 1 for others, 0 for disabled ones
        self.rank = 1

    def shown(self) -> list[str]:
        if self.listed:
            return [text for _, text in self.options]
        top = max((rank for rank, _ in self.options), default=0)
        # Of several selected options the last one counts, of others the first.
        found = [text for rank, text in self.options if rank == top and top]
        return found[-1:] if top == 2 else found[:1]


class _Page:
    def __init__(self) -> None:
        self.flow, self.flows = _Flow(), []  # flows: the boxes around this one
        self.open: list[tuple[str, int]] = []
        self.count: defaultdict[str, int] = defaultdict(int)
        self.styled_away: set[str] = set()
        self.hidden = 0
        self.lists: list[int | None] = []  # next number, or None for bullets
        self.marker = ""
        self.tables: list[list[list[tuple[str, int]]]] = []
        self.spans: list[tuple[int, int]] = []
        self.selects: list[_Select] = []

    def text(self, text: str) -> None:
        if self.count["head"] and text.strip():
            self.end_head()
        if self.hidden or not text:
            return
        self.put(unescape(text) if "&" in text else text)

    def put(self, text: str) -> None:
        flow = self.flow
        if self.count["pre"]:
            flow.write(text.rstrip("\n"))
            flow.breaks = len(text) - len(text.rstrip("\n"))
            return
        if words := text.split():
            flow.space = flow.space or text[0].isspace()
            # A list's items are set in by its depth.
            indent = "  " * (len(self.lists) - 1) + self.marker if self.marker else ""
            flow.write(" ".join(words), indent)
            self.marker = ""
            flow.space = text[-1].isspace()
        else:
            flow.space = True

    def close_implied(self, closed: tuple[str, ...], beyond: tuple[str, ...]) -> None:
        count = self.count
        for tag in closed:
            if count[tag]:
                break
        else:
            return
        last = None
        if self.open:
            for i in range(len(self.open) - 1, -1, -1):
                tag = self.open[i][0]
                if tag in beyond:
                    break
                if tag in closed:
                    last = i
                    if len(closed) == 1:
                        break
            if last is not None:
                self.pop_to(last)

    def end_head(self) -> None:
        while self.open and self.open[-1][0] == "head":
            self.pop_to(len(self.open) - 1)

    def end_foreign(self) -> None:
        """Close the drawing or formula that the next element would lie in."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in HOLDS_HTML:
                return
            if self.open[i][0] in ("svg", "math"):
                self.pop_to(i)
                return

    def start(self, tag: str, attributes: str) -> None:
        if self.count["head"] and tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS_FOREIGN and self.foreign():
            self.end_foreign()
        if tag in CLOSES:
            self.close_implied(*CLOSES[tag])
        elif tag in BLOCKS:
            self.close_implied(*_PARAGRAPH)
        if tag in BLOCKS and not self.hidden:
            self.flow.line(BLOCKS[tag] if tag not in ("ul", "ol") or not self.lists else 1)
        if tag == "br" and not self.hidden:
            self.flow.line(min(self.flow.breaks + 1, 2))
        if tag in VOID:
            return
        unseen = int(tag in NEVER_SHOWN) + bool(attributes and _INVISIBLE.search(attributes))
        if self.styled_away:
            unseen += self.is_styled_away(tag, attributes)
        if tag == "option" and self.selects and not self.selects[-1].listed:
            unseen = 0  # a closed menu shows its choice even if the open one hides it
        if self.count["svg"]:
            unseen += tag in DEFINED
            # A drawing hides what it holds, and its texts show it again.
            unseen -= tag in DRAWN and self.count["svg"] > self.count["text"] + self.count["foreignobject"]
            if tag in DRAWN and not self.hidden + unseen:
                self.flow.line(1)
        self.open.append((tag, unseen))
        self.count[tag] += 1
        self.hidden += unseen
        if tag in ("ul", "ol"):
            first = _START.search(attributes)
            self.lists.append(None if tag == "ul" else int(first[1]) if first else 1)
        elif tag == "li" and not self.hidden:
            number = self.lists[-1] if self.lists else None
            self.marker = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "select":
            self.selects.append(_Select(bool(_LISTED.search(attributes)), self.marker))
            self.marker = ""
            self.flows.append(self.flow)
            self.flow = _Flow()
        elif tag == "option" and self.selects:
            self.selects[-1].rank = 2 if _SELECTED.search(attributes) else 0 if _DISABLED.search(attributes) else 1
            self.flow = _Flow()
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in _CELLS and self.tables:
            span, down = _SPAN.search(attributes), _DOWN.search(attributes)
            # No row is the thousandth below its cell; 0 stands for all rows that follow.
            self.spans.append((max(1, int(span[1])) if span else 1, int(down[1]) or 1000 if down else 1))
            self.flows.append(self.flow)
            self.flow = _Flow()

    def style(self, rules: str) -> None:
        """Note which element names, classes and ids a style sheet hides. Other selectors have no effect."""
        for selectors, declared in _RULE.findall(_CONDITIONAL.sub("", rules)):
            if values := _VISIBILITY.findall(declared):
                names = {n for s in selectors.split(",") if _SIMPLE.match(n := s.strip())}
                if {"none", "hidden"} & set(map(str.lower, values)):
                    self.styled_away |= names
                else:
                    self.styled_away -= names

    def is_styled_away(self, tag: str, attributes: str) -> bool:
        if _VISIBILITY.search(attributes):
            return False  # an element's own style comes first
        names = {tag}
        for kind, *values in _NAMES.findall(attributes):
            names |= {("#" if kind.lower() == "id" else ".") + n for n in "".join(values).split()}
        return not names.isdisjoint(self.styled_away)

    def foreign(self) -> bool:
        return bool(self.count["svg"] or self.count["math"])

    def end(self, tag: str) -> None:
        if self.count[tag]:
            i = len(self.open) - 1
            while self.open[i][0] != tag:
                i -= 1
            self.pop_to(i)
        elif tag in ("p", "br") and not self.hidden:
            self.flow.line(BLOCKS.get(tag, 1))

    def pop_to(self, i: int) -> None:
        while len(self.open) > i:
            tag, unseen = self.open.pop()
            self.count[tag] -= 1
            if tag in _CELLS and self.tables:
                cell, self.flow = "".join(self.flow.out), self.flows.pop()
                rows = self.tables[-1] or [[]]
                self.tables[-1] = rows
                rows[-1].append((cell if not self.hidden else "", *self.spans.pop()))
            elif tag == "table":
                for line in _grid(self.tables.pop()):
                    if line.strip() and not self.hidden:
                        self.flow.write(line)
                        self.flow.line(1)
            elif tag in ("ul", "ol"):
                self.lists.pop()
            elif tag == "option" and self.selects:
                if not self.hidden:
                    self.selects[-1].options.append((self.selects[-1].rank, "".join(self.flow.out)))
                self.flow = _Flow()
            elif tag == "select":
                select, self.flow = self.selects.pop(), self.flows.pop()
                self.marker = select.marker
                for option in select.shown() if not self.hidden else ():
                    if select.listed:
                        self.flow.line(1)
                    self.put(f" {option} ")
                    if select.listed:
                        self.flow.line(1)
            elif tag in DRAWN and self.count["svg"] and not self.hidden:
                self.flow.line(1)
            self.hidden -= unseen
            if tag in BLOCKS and not self.hidden:
                self.flow.line(BLOCKS[tag] if tag not in ("ul", "ol") or not self.lists else 1)


def visible_text(html: str) -> str:
    """The text a reader sees, in order and with its layout."""
    page, at = _Page(), 0
    last = html.rfind(">") + 1  # no tag ends behind it
    while tag := _TAG.search(html, at, last):
        if tag.start() > at:
            page.text(html[at : tag.start()])
        at = tag.end() if html[tag.end() - 1] == ">" else len(html)
        name = tag[2] or tag[5]
        if not name:
            continue
        name, attributes = name.lower(), tag[3] or tag[6] or ""
        if tag[1] or tag[4]:
            page.end(name)
            continue
        page.start(name, attributes)
        if attributes.endswith("/") and page.foreign() and name not in VOID:
            page.end(name)  # only drawings and formulas have elements without end tags
        elif name in RAW:
            close = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            end = close.start() if close else len(html)
            if name == "style":
                page.style(html[at:end])
            else:
                page.text(html[at:end])
            at = end
    page.text(html[at:])
    page.pop_to(0)
    return "".join(page.flow.out)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add each page's visible text; a null page has null text, an empty one empty text."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array([visible_text(x.as_py()) if x.is_valid else None for x in column], pa.string())

    return with_results(pages, {text: arrow_function(run, "string")(F.col(f"`{html}`").cast("string"))})


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(table(spark, base_dir, "pages")).select("page_id", "url", "text")
