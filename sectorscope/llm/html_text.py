"""Visible text of HTML pages, laid out like the page: blocks, lists and aligned tables.

A tree builder reads the tags in order and keeps the open elements. It closes elements whose end
tag HTML lets authors leave out, ignores end tags that match nothing, and skips what a browser
does not show. Text flows into the innermost box (page, list item, quotation or table cell); a
box is laid out when it closes, so nesting of any depth needs no recursion.

Defined results: a null or empty page gives an empty text; a tag that never ends is text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_WHITE = re.compile(r"[ \t\n\r\f]+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title iframe noscript noembed noframes xmp".split())
_UNSEEN = set("head script style title template noscript iframe object datalist svg math canvas "
              "audio video select noembed noframes".split())
_FOREIGN = {"svg", "math"}
# Blocks with an empty line around them, and blocks that only start a new line.
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
_PLAIN = set("address article aside body caption center dd details dialog div dt fieldset figcaption "
             "footer form header html legend li main nav section summary tbody tfoot thead tr".split())
_TABLE_PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}  # ignored outside a table
_BOXES = {"li", "dd", "blockquote", "td", "th"}
# A start tag closes these open elements, looked for no further out than the given ones.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
} | {part: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
# What a head may hold; anything else, text included, closes it, as authors may omit its end tag.
_IN_HEAD = set("base link meta noscript script style template title".split())
# An end tag closes nothing beyond the cell or table that it stands in.
_CELLS = {"td", "th", "caption", "table"}
_TABLES = {"table"}
_P_LIMITS = _BOXES | _TABLES
_MAX_COLSPAN = 1000
_ENDS_P = (_SPACED | _PLAIN) - {"html", "body", "caption", "tbody", "tfoot", "thead", "tr"}

_BREAK, _LINE, _GAP = object(), object(), object()  # <br>, new line, empty line


class _Box:
    """Pieces of text, breaks and finished blocks (lists of lines) in order."""

    def __init__(self) -> None:
        self.parts: list = []

    def lines(self) -> list[str]:
        done: list[str] = []
        flow: list[str] = []
        gap = False

        def finish() -> None:
            nonlocal gap
            line = _WHITE.sub(" ", "".join(flow)).strip(" ")
            flow.clear()
            if line:
                place([line])

        def place(block: list[str]) -> None:
            nonlocal gap
            if gap and done:
                done.append("")
            gap = False
            done.extend(block)

        for part in self.parts:
            if isinstance(part, str):
                flow.append(part)
                continue
            blank = part is _BREAK and not "".join(flow).strip()
            finish()
            if blank and done and done[-1]:
                done.append("")
            elif part is _GAP:
                gap = True
            elif isinstance(part, list) and part:
                place(part)
        finish()
        while done and not done[-1]:
            done.pop()
        return done


Cell = tuple[list[str], int]  # lines, and how many columns they take up


def _aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows with columns padded to a common width.

    A cell over several columns widens only the last of them, and only if it doesn't fit otherwise.
    """
    rows = [row for row in rows if any(lines for lines, _ in row)]
    widths: list[int] = []
    for wide in (False, True):
        for row in rows:
            first = 0
            for lines, span in row:
                widths += [0] * (first + span - len(widths))
                if (span > 1) == wide:
                    room = sum(widths[first:first + span]) + 2 * (span - 1)
                    widths[first + span - 1] += max(0, max(map(len, lines), default=0) - room)
                first += span
    shown = []
    for row in rows:
        for i in range(max(len(lines) for lines, _ in row)):
            first, cells = 0, []
            for lines, span in row:
                width = sum(widths[first:first + span]) + 2 * (span - 1)
                cells.append((lines[i] if i < len(lines) else "").ljust(width))
                first += span
            shown.append("  ".join(cells).rstrip())
    return shown


class _Builder:
    def __init__(self) -> None:
        self.open: list[tuple[str, bool, int]] = []   # tag, whether it hides its content, columns
        self.places: dict[str, list[int]] = {}        # of the open elements of each tag
        self.boxes = [_Box()]
        self.tables: list[list[list[Cell]]] = []
        self.lists: list[int | None] = []             # next number, or None for bullets
        self.hidden = self.verbatim = 0

    def text(self, text: str) -> None:
        if self.open and self.open[-1][0] == "head" and text.strip():
            self._close()
        if self.hidden or not text:
            return
        text = html.unescape(text)
        if self.verbatim:
            lines = text.expandtabs(8).split("\n")
            self.boxes[-1].parts.append([line.rstrip() for line in lines])
        else:
            self.boxes[-1].parts.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TABLE_PARTS and not self.tables:
            return
        if tag not in _IN_HEAD and self.open and self.open[-1][0] == "head":
            self._close()
        if tag in _CLOSES:
            self._close_within(*_CLOSES[tag])
        if tag in _ENDS_P:
            self._close_within(("p",), _P_LIMITS)
        if attributes.endswith("/") and (tag in _FOREIGN or self._nearest(_FOREIGN) >= 0):
            return  # only there does a slash end an element
        hides, columns = tag in _UNSEEN, 1
        if attributes and not hides:
            given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
            hides = "hidden" in given or bool(_INVISIBLE_STYLE.search(given.get("style", "")))
            if tag in ("td", "th") and re.fullmatch("[0-9]{1,9}", given.get("colspan", "")):
                columns = min(max(1, int(given["colspan"])), _MAX_COLSPAN)
        if tag in _VOID:
            if not self.hidden and not hides:
                self.boxes[-1].parts += {"br": [_BREAK], "hr": [_GAP, ["---"], _GAP]}.get(tag, [])
            return
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, hides, columns))
        self.hidden += hides
        if tag in _SPACED or tag in _PLAIN:
            nested = tag in ("ul", "ol") and self.lists
            self.boxes[-1].parts.append(_GAP if tag in _SPACED and not nested else _LINE)
        if tag in _BOXES:
            self.boxes.append(_Box())
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("ul", "ol"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "pre":
            self.verbatim += 1

    def end(self, tag: str) -> None:
        self._close_within((tag,), _TABLES if tag in _TABLE_PARTS or tag == "table" else _CELLS)

    def _nearest(self, tags: Collection[str]) -> int:
        """Place of the innermost open element with one of the tags, or -1."""
        nearest = -1
        for tag in tags:
            places = self.places.get(tag)
            if places and places[-1] > nearest:
                nearest = places[-1]
        return nearest

    def _close_within(self, tags: Collection[str], limits: Collection[str]) -> None:
        """Close the innermost element with one of the tags, if it isn't further out than a limit."""
        place = self._nearest(tags)
        if place >= 0 and place >= self._nearest(limits):
            while len(self.open) > place:
                self._close()

    def _close(self) -> None:
        tag, hides, columns = self.open.pop()
        self.places[tag].pop()
        shown = not self.hidden
        self.hidden -= hides
        if tag in _BOXES:
            lines = self.boxes.pop().lines() if shown else []
            if shown and tag in ("td", "th"):
                if not self.tables[-1]:
                    self.tables[-1].append([])
                self.tables[-1][-1].append((lines, columns))
            elif shown:
                self.boxes[-1].parts.append(self._indented(tag, lines))
        elif tag == "table":
            rows = self.tables.pop()
            if shown:
                self.boxes[-1].parts.append(_aligned(rows))
        elif tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "pre":
            self.verbatim -= 1
        if tag in _SPACED or tag in _PLAIN:
            nested = tag in ("ul", "ol") and self.lists
            self.boxes[-1].parts.append(_GAP if tag in _SPACED and not nested else _LINE)

    def _indented(self, tag: str, lines: list[str]) -> list[str]:
        mark = "> " if tag == "blockquote" else "  "
        first = mark
        if tag == "li":
            first = "- "
            if self.lists and self.lists[-1] is not None:
                first = f"{self.lists[-1]}. "
                self.lists[-1] += 1
            mark = " " * len(first)
        return [((mark if i else first) + line).rstrip() for i, line in enumerate(lines)]

    def finish(self) -> str:
        while self.open:
            self._close()
        return "\n".join(self.boxes[0].lines())


def visible_text(page: str) -> str:
    """The text that a browser would show for a page."""
    builder, at = _Builder(), 0
    while token := _TOKEN.search(page, at):
        builder.text(page[at:token.start()])
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if token[1]:
            builder.end(tag)
            continue
        builder.start(tag, token[3])
        if tag in _RAW:  # its content has no tags
            end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(page, at)
            stop = end.start() if end else len(page)
            builder.text(page[at:stop])
            at = stop
    builder.text(page[at:])
    return builder.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the visible text of each row of ``pages``."""
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        render, "page_id long, url string, text string")
