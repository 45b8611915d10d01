"""Visible text of web pages, laid out as a browser would show it.

The page is parsed into a tree, with the tags that HTML lets authors leave out,
and the tree is rendered: blocks on lines of their own, lists with markers and
indents, table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set(
    "audio canvas datalist head iframe noembed noframes noscript object rp script style template title video".split()
)
#: Drawings and formulas have rules of their own, except in the elements that hold text or HTML.
FOREIGN = {"svg", "math"}
TEXT_HOLDERS = set("annotation-xml desc foreignobject mi mn mo ms mtext title".split())
FOREIGN_HIDDEN = set("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol title".split())
#: HTML elements whose start tags end a drawing or formula that was left open.
LEAVES_FOREIGN = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
HEAD_ONLY = set("base head link meta noscript script style template title".split())
PARAGRAPHS = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = PARAGRAPHS | set(
    "address article aside body caption center dd details dialog dir div dt fieldset figcaption footer form header "
    "hgroup hr html legend li main menu nav option optgroup search section summary".split()
)
TABLE_ONLY = set("caption col colgroup tbody td tfoot th thead tr".split())
#: Open elements that a start tag ends, and the elements that shield them.
SCOPES = {"td", "th", "caption", "table", "html"}
ENDS = {
    "li": ({"li"}, SCOPES | {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, SCOPES | {"dl"}),
    "dd": ({"dt", "dd"}, SCOPES | {"dl"}),
    "option": ({"option"}, SCOPES | {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, SCOPES | {"select"}),
    "td": ({"td", "th", "caption"}, {"table"}),
    "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"td", "th", "tr", "caption"}, {"table"}),
} | {t: ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for t in ("thead", "tbody", "tfoot")}
TABLE_PARTS = {"table", "thead", "tbody", "tfoot", "tr"}
SPACE = re.compile(r"[ \t\n\r\f]+")
#: Columns are as wide as their widest cell up to this many characters; what follows a wider cell goes below it.
COLUMN = 40


class Node:
    """An element with its children, which are nodes or texts."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []

    def style(self) -> str:
        return re.sub(r"\s", "", self.attrs.get("style") or "").lower()

    def hidden(self) -> bool:
        """Whether neither the element nor anything in it shows."""
        return (
            self.tag in HIDDEN
            or "hidden" in self.attrs
            or (self.tag == "dialog" and "open" not in self.attrs)
            or "display:none" in self.style()
        )

    def shows(self, outer: bool) -> bool:
        """Whether text right in the element shows, if that of its parent does so by ``outer``."""
        found = re.findall("visibility:(visible|hidden|collapse)", self.style()) if self.attrs.get("style") else []
        return found[-1] == "visible" if found else outer

    def shown_children(self) -> list:
        """The children; of closed details only the summary."""
        if self.tag == "details" and "open" not in self.attrs:
            return [n for n in self.children if isinstance(n, Node) and n.tag == "summary"][:1]
        return self.children

    def number(self, name: str, default: int, most: int) -> int:
        digits = re.match(r"\s*(\d{1,9})", self.attrs.get(name) or "")
        return min(int(digits[1]), most) if digits else default


class TreeBuilder(HTMLParser):
    """Builds the tree; tags that may be left out are implied."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.count = Counter()

    def _cut(self, i: int) -> None:
        self.count.subtract(n.tag for n in self.open[i:])
        del self.open[i:]

    def _end(self, tags: set[str], shields: set[str]) -> None:
        """Close the outermost open element in ``tags`` that no shield covers."""
        if not any(self.count[t] for t in tags):
            return
        cut = 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                cut = i
            elif self.open[i].tag in shields:
                break
        if cut:
            self._cut(cut)

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        node = Node(tag, attrs)
        self._home(tag).append(node)
        self.open.append(node)
        self.count[tag] += 1

    def _foreign(self) -> bool:
        """Whether the place is in a drawing or formula, outside the parts that hold text or HTML."""
        if not any(self.count[t] for t in FOREIGN):
            return False
        return next((n.tag in FOREIGN for n in reversed(self.open) if n.tag in FOREIGN | TEXT_HOLDERS), False)

    def _home(self, tag: str) -> list:
        """Children to append to; what a table can't hold goes before it."""
        last = self.open[-1]
        if last.tag in TABLE_PARTS and tag not in TABLE_ONLY | {"script", "style", "template"}:
            i = max(k for k, n in enumerate(self.open) if n.tag == "table")
            before = Node("div", {})
            self.open[i - 1].children.insert(-1, before)
            return before.children
        return last.children

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in LEAVES_FOREIGN and self._foreign():
            self._cut(max(i for i, n in enumerate(self.open) if n.tag in FOREIGN))
        if tag in FOREIGN_HIDDEN and self._foreign():
            attrs = [*attrs, ("hidden", None)]
        if tag in ("html", "body"):
            self._end({"head"}, set())
            if tag == "body" and len(self.open) == 1:
                self.root.attrs.update(attrs)
            return
        if tag not in HEAD_ONLY:
            self._end({"head"}, set())
        if tag in BLOCKS:
            self._end({"p"}, SCOPES)
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in TABLE_ONLY and next((n.tag for n in reversed(self.open) if n.tag in SCOPES), "html") != "table":
            return
        if tag in TABLE_ONLY:  # what was left open between the table's parts ends
            self._cut(1 + max(i for i, n in enumerate(self.open) if n.tag in TABLE_PARTS))
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self._push("tr", {})
        if tag in VOID:
            self._home(tag).append(Node(tag, dict(attrs)))
        else:
            self._push(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only drawings, formulas and their parts can close themselves."""
        closes = tag in FOREIGN or tag not in LEAVES_FOREIGN and self._foreign()
        self.handle_starttag(tag, attrs)
        if closes and len(self.open) > 1 and self.open[-1].tag == tag:
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        if not self.count[tag]:
            return
        shields = {"html"} if tag in SCOPES | TABLE_PARTS else SCOPES
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._cut(i)
                return
            if self.open[i].tag in shields or tag != "table" and self.open[i].tag == "table":
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag in TABLE_PARTS and not data.strip():
            return
        if not data.strip() and not self.count["text"] and self._foreign():
            return
        if self.open[-1].tag == "head" and data.strip():
            self._end({"head"}, set())
        self._home("#text").append(data)


class Lines:
    """Collects text into lines, with collapsed white space and block spacing."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.parts: list[str] = []
        self.space = False
        self.gap = False
        self.indents: list[str] = []
        self.marker = ""

    def text(self, data: str, keep: bool) -> None:
        if keep:
            first, *rest = data.replace("\r\n", "\n").split("\n")
            self._add(first)
            for line in rest:
                self.line(True)
                self._add(line)
            return
        words = SPACE.sub(" ", data)
        if words.startswith(" "):
            self.space, words = True, words[1:]
        if words:
            self._add((" " if self.space and self.parts else "") + words.rstrip(" "))
            self.space = words.endswith(" ")

    def _add(self, text: str) -> None:
        if text:
            self.parts.append(text)

    def line(self, even_empty: bool = False) -> None:
        """End the current line."""
        if self.parts or even_empty:
            if self.gap and self.done:
                self.done.append("")
            self.gap = False
            indent = "".join(self.indents)
            if self.marker:
                indent = indent[: -len(self.marker)] + self.marker
                self.marker = ""
            self.done.append((indent + "".join(self.parts)).rstrip())
        self.parts, self.space = [], False

    def block(self, paragraph: bool) -> None:
        """Start or end a block; paragraphs have an empty line around them."""
        self.line()
        self.gap |= paragraph and not self.marker

    def result(self) -> list[str]:
        self.line()
        return self.done


def align(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """Lines of a table whose cells are given as (columns, rows, lines)."""
    placed: list[dict[int, tuple[int, list[str]]]] = []
    taken: dict[int, int] = {}  # column: rows for which a cell above still holds it
    for row in rows:
        at, cells = 0, {}
        held, taken = taken, {c: n - 1 for c, n in taken.items() if n > 1}
        for columns, depth, lines in row:
            while at in held:
                at += 1
            cells[at] = columns, lines
            if depth > 1:
                taken.update({c: depth - 1 for c in range(at, at + columns)})
            at += columns
        placed.append(cells)
    widths: dict[int, int] = {}
    for cells in placed:
        for at, (columns, lines) in cells.items():
            if columns == 1:
                widths[at] = max(widths.get(at, 0), min(COLUMN, max(map(len, lines), default=0)))
    for cells in placed:
        for at, (columns, lines) in cells.items():
            if columns > 1 and at + columns in cells:  # a cell over several columns widens the last one
                others = sum(widths[c] + 2 for c in range(at, at + columns - 1) if c in widths)
                wanted = min(COLUMN, max(map(len, lines), default=0)) - others
                widths[at + columns - 1] = max(widths.get(at + columns - 1, 0), wanted)
    starts, x = {}, 0
    for at in range(max((at for cells in placed for at in cells), default=-1) + 1):
        starts[at] = x
        x += widths[at] + 2 if at in widths else 0
    out = []
    for cells in placed:
        for k in range(max((len(lines) for _, lines in cells.values()), default=0)):
            line = ""
            for at, (_, lines) in cells.items():
                if k < len(lines) and lines[k]:
                    if line and len(line) >= starts[at]:
                        out.append(line)
                        line = ""
                    line = line.ljust(starts[at]) + lines[k]
            out.append(line)
    return out


def render(root: Node) -> str:
    """The text of a tree, without recursion, as pages may nest very deeply."""
    lines = Lines()
    work: list[tuple] = [("open", root, False, True)]
    outer: list[tuple[Lines, list, Lines]] = []  # what surrounds each table, its rows, and its text outside cells
    around: list[Lines] = []  # what surrounds each open cell
    lists: list[list] = []
    while work:
        step, node, keep, shown = work.pop()
        if step == "text":
            if shown:
                lines.text(node, keep)
        elif step == "open":
            if node.hidden():
                continue
            tag, shown = node.tag, node.shows(shown)
            keep = keep or tag in ("pre", "textarea")
            work.append(("close", node, keep, shown))
            if tag == "br":
                lines.line(True)
            elif tag == "text":
                lines.text(" ", False)  # labels of a drawing stand apart
            elif tag == "input" and shown and (node.attrs.get("type") or "text").lower() in ("text", "submit", "reset", "button", "search", "email", "url"):
                lines.text(node.attrs.get("value") or "", False)
            elif tag == "table":
                lines.block(True)
                outer.append((lines, [], Lines()))
                lines = outer[-1][2]
            elif tag == "tr" and outer:
                outer[-1][1].append([])
            elif tag in ("td", "th") and outer:
                around.append(lines)
                lines = Lines()
            elif tag in BLOCKS:
                nested = tag in ("ul", "ol") and bool(lists)
                lines.block(tag in PARAGRAPHS and not nested)
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, node.number("start", 1, 10**9)])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                kind[1] = node.number("value", kind[1], 10**9)
                lines.marker = f"{kind[1]}. " if kind[0] == "ol" else "- "
                kind[1] += 1
                lines.indents.append(" " * len(lines.marker))
            elif tag in ("dd", "blockquote"):
                lines.indents.append("  ")
            for child in reversed(node.shown_children()):
                work.append(("text" if isinstance(child, str) else "open", child, keep, shown))
        else:
            tag = node.tag
            if tag == "table":
                rest = lines.result()
                lines, rows, _ = outer.pop()
                for line in [*rest, *align(rows)]:
                    lines.parts = [line] if line else []
                    lines.line(True)
                lines.block(True)
            elif tag == "text":
                lines.text(" ", False)
            elif tag in ("td", "th") and outer:
                cell = node.number("colspan", 1, 1000) or 1, node.number("rowspan", 1, 65534) or 1, lines.result()
                outer[-1][1][-1].append(cell)
                lines = around.pop()
            elif tag in BLOCKS:
                lines.block(tag in PARAGRAPHS and not (tag in ("ul", "ol") and len(lists) > 1))
            if tag in ("ul", "ol", "menu"):
                lists.pop()
            elif tag in ("li", "dd", "blockquote"):
                lines.indents.pop()
                lines.marker = ""
    return "\n".join(lines.result())


def visible_text(html: str | None) -> str:
    """All text that a reader of the page sees; empty for null."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def render_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and ``text``, the visible text, for every row of ``pages``.

    Scripts, styles, the head and elements hidden by attribute or inline style
    give no text. Null and empty pages give an empty text, broken markup is read
    as browsers do, repeated rows stay, an empty table gives no rows, and other
    columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((visible_text(h.as_py()) for h in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["page_id", "text"])

    return pages.select(F.col(id_col).cast("long"), F.col(html_col)).mapInArrow(read, "page_id long, text string")
