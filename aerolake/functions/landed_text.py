"""Small per-file text helpers used inside Arrow-batched tasks: CSV records and HTML elements.

These run on executors over one landed file at a time; Spark distributes the files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

_SPACES = re.compile(r"\s+")


def csv_records(text: str) -> list[list[str | None]]:
    """Split CSV text into records of fields.

    Fields may be double-quoted; a doubled quote inside quotes is one quote; quoted fields may
    hold commas and line breaks; records end in CRLF, LF or CR. An empty unquoted field is
    None, an empty quoted field is ''. Blank lines are skipped.
    """
    records: list[list[str | None]] = []
    fields: list[str | None] = []
    buf: list[str] = []
    quoted = in_quotes = False
    i, n = 0, len(text)

    def close_field():
        nonlocal buf, quoted
        value = "".join(buf)
        fields.append(value if (quoted or value != "") else None)
        buf, quoted = [], False

    def close_record():
        nonlocal fields
        close_field()
        if not (len(fields) == 1 and fields[0] is None):
            records.append(fields)
        fields = []

    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                buf.append(ch)
            i += 1
            continue
        if ch == '"' and not buf and not quoted:
            in_quotes = quoted = True
        elif ch == ",":
            close_field()
        elif ch == "\r" or ch == "\n":
            close_record()
            if ch == "\r" and i + 1 < n and text[i + 1] == "\n":
                i += 1
        else:
            buf.append(ch)
        i += 1
    if buf or fields or quoted:
        close_record()
    return records


_HEADINGS = {f"h{i}" for i in range(1, 7)}
_KINDS = dict.fromkeys(_HEADINGS, "heading") | {"p": "paragraph", "table": "table", "figure": "figure"}
_CELLS = {"td", "th"}
_ROW_TAGS = {"tr", "thead", "tbody", "tfoot"}
#: Elements that a paragraph cannot hold: their start ends an open one.
_BLOCKS = _HEADINGS | {
    "address", "article", "aside", "blockquote", "caption", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "header", "li", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: What a page's head may hold: any other tag starts the body, also where ``</head>`` is left out.
_HEAD_TAGS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}


def _clean(text: str) -> str:
    return _SPACES.sub(" ", text).strip()


@dataclass
class _Element:
    """An element and the pieces of the page's text, from ``start`` to ``end``, that stand in it."""

    tag: str
    start: int
    end: int | None = None
    rows: list[list[_Element]] = field(default_factory=list)
    caption: _Element | None = None


class _ElementParser(HTMLParser):
    """Collects headings, paragraphs, tables and figures, nested ones too, in the order they start.

    End tags that HTML lets authors leave out (of the head, paragraphs, list items, table rows and
    cells) are supplied where the next tag implies them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title: str | None = None
        self._pieces: list[str] = []
        self._found: list[_Element] = []
        self._open: list[_Element] = []
        self._in_head = self._in_code = self._in_title = False

    def _end(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags`` and all it holds, but look no further than ``within``."""
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag in tags:
                for element in self._open[i:]:
                    element.end = len(self._pieces)
                del self._open[i:]
                return
            if self._open[i].tag in within:
                return

    def _innermost(self, tag: str) -> _Element | None:
        return next((e for e in reversed(self._open) if e.tag == tag), None)

    def handle_starttag(self, tag, attrs):
        self._in_head = tag == "head" or (self._in_head and tag in _HEAD_TAGS)
        if tag in ("script", "style"):
            self._in_code = True
        elif tag == "title":
            self._in_title = True
        elif tag in _ROW_TAGS or tag in _CELLS:
            self._end(_CELLS, {"table"})
            table = self._innermost("table")
            if table is None:
                return
            if tag == "tr" or (tag in _CELLS and not table.rows):
                table.rows.append([])
            if tag in _CELLS:
                table.rows[-1].append(self._start(tag))
        elif tag in _BLOCKS:
            if self._open and (self._open[-1].tag == "p" or {self._open[-1].tag, tag} <= _HEADINGS):
                self._end({self._open[-1].tag}, set())
            if tag == "li":
                self._end({"li"}, {"ul", "ol", "table"} | _CELLS)
            figure = self._innermost("figure") if tag == "figcaption" else None
            element = self._start(tag)
            if figure is not None and figure.caption is None:
                figure.caption = element
            if tag in _KINDS:
                self._found.append(element)

    def _start(self, tag: str) -> _Element:
        element = _Element(tag, len(self._pieces))
        self._open.append(element)
        return element

    def handle_endtag(self, tag):
        if tag == "head":
            self._in_head = False
        elif tag in ("script", "style"):
            self._in_code = False
        elif tag == "title":
            self._in_title = False
        elif tag in _ROW_TAGS:
            self._end(_CELLS, {"table"})
        elif tag == "table":
            self._end({"table"}, set())
        elif tag in _BLOCKS or tag in _CELLS:
            self._end(_HEADINGS if tag in _HEADINGS else {tag}, {"table"} | _CELLS)

    def handle_data(self, data):
        if self._in_title:
            self.title = (self.title or "") + data
        elif not self._in_code:
            self._pieces.append(data)

    def _text(self, element: _Element | None) -> str:
        return "" if element is None else _clean("".join(self._pieces[element.start:element.end]))

    def elements(self) -> list[tuple[str, str]]:
        """(kind, text) of all elements; those still open reach to the end of the page."""
        out = []
        for element in self._found:
            if element.tag == "table":
                text = "\n".join("\t".join(self._text(cell) for cell in row) for row in element.rows)
            else:
                text = self._text(element.caption if element.tag == "figure" else element)
            out.append((_KINDS[element.tag], text))
        return out


def html_elements(html: str) -> tuple[str | None, list[tuple[str, str]]]:
    """(title, [(kind, text), ...]) of an HTML page; kinds are heading, paragraph, table, figure."""
    parser = _ElementParser()
    parser.feed(html)
    parser.close()
    title = _clean(parser.title) if parser.title is not None else None
    return title, parser.elements()
