"""Per-page HTML scanning helpers that run inside Spark tasks.

These functions take one page's markup and return plain Python structures.
They are the only place where markup is tokenised; everything that decides
field values happens afterwards in Spark expressions.  The tokenizer is the
compiled regular expression below (one C-level match per tag or text run;
attributes are parsed only for the tags the scanner reads).  On top of it
we keep an element stack that applies the few HTML5 tree-building rules the
report layout depends on:

* void elements (``img``, ``br``, ...) never stay open;
* a ``td``/``th`` start tag closes an open cell of the same table, a ``tr``
  start tag closes the open row, and an end tag closes every element opened
  after its match;
* an ``a`` start tag closes an open anchor;
* comments and the contents of ``script``/``style`` are not markup and not
  text.

Callers normalise CR/LF line ends before scanning (see
``docharvest.functions.html.normalize_newlines``).
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that an end tag can't reach past; for all other tags these are
# cells and tables.
_END_TAG_STOPS = {
    "td": ("table",), "th": ("table",), "tr": ("table",),
    "tbody": ("table",), "thead": ("table",), "tfoot": ("table",), "table": (), "body": (), "html": (),
}
RAW_TEXT_TAGS = frozenset(("script", "style"))
LISTING_ID = re.compile(r"L(\d+)")
# Listing numbers are stored as 32-bit integers; a span whose number does not
# fit cannot be numbered and is not treated as a listing.
MAX_LISTING_NO = 2**31 - 1

_ATTR = re.compile(
    r"""([^\t\n\f\r />=][^\t\n\f\r />=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?""",
    re.S,
)
_SELF_CLOSING = re.compile(r"(?:^|[\t\n\f\r \"'])/$")


_REFERENCE = re.compile(r"&(#[xX]?[0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)(?=(=?))")


def _decode_reference(m: re.Match) -> str:
    name, follower = m.groups()
    if name[0] == "#":
        return unescape(m.group(0))
    known = name in html5 and (name[-1] == ";" or not follower)
    return html5[name] if known else m.group(0)


def attribute_text(value: str) -> str:
    """Decode the character references of an attribute value.

    A name without its semicolon counts only as a whole and not before ``=``,
    so the parameters in ``?a=1&region=5&copy=1`` stay as written.
    """
    return _REFERENCE.sub(_decode_reference, value) if "&" in value else value


def parse_attrs(text: str) -> dict:
    """Attribute text of a start tag to a dict (names lower-cased, values
    with character references decoded; the first of repeated names wins)."""
    out = {}
    if not text:
        return out
    for m in _ATTR.finditer(text):
        name, value = m.group(1).lower(), m.group(2)
        if name in out:
            continue
        if value is None:
            out[name] = None
            continue
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        out[name] = attribute_text(value)
    return out


# Script and style bodies are not markup: blank them before tokenising.
_RAW_BLOCK = re.compile(
    r"<(script|style)(?=[\t\n\f\r />])((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>.*?"
    r"(?:</\1(?=[\t\n\f\r />])[^>]*>|\Z)",
    re.S | re.I,
)
# findall() form of the token grammar: (comment mark, comment, end slash,
# tag, attribute text, text run); a declaration leaves all groups empty.
_TOKENS = re.compile(
    r"(<!--)(.*?)(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\t\n\f\r />]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>"
    r"|([^<]+|<)",
    re.S,
)


def _blank_raw(m) -> str:
    return f"<{m.group(1)}{m.group(2)}></{m.group(1)}>"


_UNSET = object()
_NO_ATTRS: dict = {}
# Tags whose attributes the listing scan reads, and a substring that any
# interesting attribute text of that tag must contain.
_ATTR_TAGS = {"span": "id", "div": "id", "td": "55%", "img": "src"}


class _Table:
    __slots__ = ("text", "first_div_id", "cells")

    def __init__(self):
        self.text = []
        self.first_div_id = _UNSET
        self.cells = []


class _Listing:
    __slots__ = ("listing_no", "text", "tables", "divs", "box", "img_seen", "img_src")

    def __init__(self, listing_no):
        self.listing_no = listing_no
        self.text = []
        self.tables = []
        self.divs = []
        self.box = None
        self.img_seen = False
        self.img_src = None


class _Anchor:
    __slots__ = ("pos", "tag", "href", "css_class", "text")

    def __init__(self, pos, tag, href, css_class):
        self.pos = pos
        self.tag = tag
        self.href = href
        self.css_class = css_class
        self.text = []


class PageScanner:
    """Walks one page and collects listings and/or link elements.

    ``want_listings`` collects one record per ``span`` whose id is ``L<digits>``
    (the first span wins on a repeated number).  ``want_links`` collects every
    ``a`` element, plus elements of any tag whose class attribute holds
    ``extra_class``.
    """

    def __init__(self, want_listings=True, want_links=False, extra_class=None):
        self.want_listings = want_listings
        self.want_links = want_links
        self.extra_class = extra_class
        # stack entries: [tag, sinks_len, tables_len, listings_len, cell]
        self._stack = []
        self._sinks = []  # text buffers that receive character data
        self._open_tables = []
        self._open_listings = []
        self._pending_cells = []  # cells whose first child is still unknown
        self._raw_depth = 0
        self._seen_numbers = set()
        self.listings = []
        self.links = []
        self._anchor_count = 0

    # -- element stack -------------------------------------------------
    def _push(self, tag, cell=None):
        self._stack.append(
            [tag, len(self._sinks), len(self._open_tables), len(self._open_listings), cell]
        )

    def _pop_to(self, index):
        """Close every element from the top of the stack down to ``index``."""
        stack = self._stack
        while len(stack) > index:
            tag, n_sinks, n_tables, n_listings, cell = stack.pop()
            if cell is not None and cell[1]:
                # closed before any child arrived: an empty cell
                cell[1] = False
            if len(self._sinks) > n_sinks:
                del self._sinks[n_sinks:]
            if len(self._open_tables) > n_tables:
                del self._open_tables[n_tables:]
            if len(self._open_listings) > n_listings:
                del self._open_listings[n_listings:]
            if tag in RAW_TEXT_TAGS:
                self._raw_depth -= 1

    def _find_open(self, names, stop=("table",)):
        for i in range(len(self._stack) - 1, -1, -1):
            tag = self._stack[i][0]
            if tag in names:
                return i
            if tag in stop:
                return -1
        return -1

    def _resolve_pending_as_element(self):
        if self._pending_cells:
            for cell in self._pending_cells:
                cell[1] = False
            self._pending_cells = []

    # -- parser callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        """``attrs`` is a dict, or the raw attribute text (parsed on demand)."""
        if self._pending_cells:
            self._resolve_pending_as_element()
        if tag in ("td", "th"):
            i = self._find_open(("td", "th"))
            if i >= 0:
                self._pop_to(i)
        elif tag == "tr":
            i = self._find_open(("td", "th", "tr"))
            if i >= 0:
                self._pop_to(i)
        elif tag == "a":
            # A link ends the one before it, but an unclosed one around a cell or a listing ends neither.
            i = self._find_open(("a",), stop=() if self.want_links else ("td", "th", "table"))
            if i >= 0 and (self.want_links or self._stack[i][3] == len(self._open_listings)):
                self._pop_to(i)

        attr = _NO_ATTRS
        if attrs:
            if isinstance(attrs, dict):
                attr = attrs
            elif self.want_links:
                # only anchors and elements that may carry the wanted class matter
                if tag == "a" or (self.extra_class is not None and self.extra_class in attrs):
                    attr = parse_attrs(attrs)
            elif tag in _ATTR_TAGS and _ATTR_TAGS[tag] in attrs:
                # cheap substring check first: most cells carry no width
                attr = parse_attrs(attrs)

        if self.want_links:
            css = attr.get("class")
            is_extra = (
                self.extra_class is not None
                and css is not None
                and self.extra_class in css.split()
            )
            if tag == "a" or is_extra:
                anchor = _Anchor(
                    self._anchor_count if tag == "a" else None, tag, attr.get("href"), css
                )
                if tag == "a":
                    self._anchor_count += 1
                self.links.append(anchor)
                if tag not in VOID_TAGS:
                    self._push(tag)
                    self._sinks.append(anchor.text)
                    return
        if tag in VOID_TAGS:
            if tag == "img" and self._open_listings:
                for listing in self._open_listings:
                    if not listing.img_seen:
                        listing.img_seen = True
                        listing.img_src = attr.get("src")
            return

        self._stack.append(
            [tag, len(self._sinks), len(self._open_tables), len(self._open_listings), None]
        )
        if tag in RAW_TEXT_TAGS:
            self._raw_depth += 1
            return
        if not self.want_listings:
            return
        if tag == "span":
            span_id = attr.get("id")
            if span_id is not None:
                m = LISTING_ID.fullmatch(span_id)
                if m is not None:
                    digits = m.group(1).lstrip("0") or "0"
                    number = int(digits) if len(digits) <= 10 else MAX_LISTING_NO + 1
                    if number <= MAX_LISTING_NO and number not in self._seen_numbers:
                        self._seen_numbers.add(number)
                        listing = _Listing(number)
                        self.listings.append(listing)
                        self._open_listings.append(listing)
                        self._sinks.append(listing.text)
            return
        if not self._open_listings:
            return
        if tag == "table":
            table = _Table()
            for listing in self._open_listings:
                listing.tables.append(table)
            self._open_tables.append(table)
            self._sinks.append(table.text)
        elif tag == "td" or tag == "th":
            if tag == "td":
                cell = [None, True]  # [first text child, still pending]
                self._stack[-1][4] = cell
                for table in self._open_tables:
                    table.cells.append(cell)
                self._pending_cells.append(cell)
                if attr.get("width") == "55%":
                    for listing in self._open_listings:
                        if listing.box is None:
                            listing.box = []
                            self._sinks.append(listing.box)
        elif tag == "div":
            div_id = attr.get("id")
            for table in self._open_tables:
                if table.first_div_id is _UNSET:
                    table.first_div_id = div_id
            if div_id is not None:
                buf = []
                for listing in self._open_listings:
                    listing.divs.append((div_id, buf))
                self._sinks.append(buf)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_startendtag_close(tag)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        stack = self._stack
        if stack and stack[-1][0] == tag:
            # the usual case: closing the innermost element
            if self._pending_cells:
                self._pending_cells = [c for c in self._pending_cells if c[1]]
            _, n_sinks, n_tables, n_listings, cell = stack.pop()
            if cell is not None and cell[1]:
                cell[1] = False
                self._pending_cells = [c for c in self._pending_cells if c[1]]
            if len(self._sinks) > n_sinks:
                del self._sinks[n_sinks:]
            if len(self._open_tables) > n_tables:
                del self._open_tables[n_tables:]
            if len(self._open_listings) > n_listings:
                del self._open_listings[n_listings:]
            if tag in RAW_TEXT_TAGS:
                self._raw_depth -= 1
            return
        else:
            # A stray end tag in a cell must not close what is around the table.
            i = self._find_open((tag,), stop=_END_TAG_STOPS.get(tag, ("td", "th", "table")))
        if i >= 0:
            if self._pending_cells:
                self._pending_cells = [c for c in self._pending_cells if c[1]]
            self._pop_to(i)
            if self._pending_cells:
                self._pending_cells = [c for c in self._pending_cells if c[1]]

    def handle_data(self, data):
        if self._raw_depth:
            return
        if self._pending_cells:
            for cell in self._pending_cells:
                cell[0] = data
                cell[1] = False
            self._pending_cells = []
        for buf in self._sinks:
            buf.append(data)

    def handle_comment(self, data):
        self._resolve_pending_as_element()

    def feed(self, html: str) -> None:
        """Tokenise ``html`` and dispatch each token to the handlers.

        Script and style bodies are blanked first (they are not markup and
        carry no text); character references in text are decoded and
        adjacent text runs merged before dispatch.
        """
        start, end, data, comment = (
            self.handle_starttag, self.handle_endtag, self.handle_data, self.handle_comment
        )
        closes = _SELF_CLOSING.search
        pending = []
        for mark, note, slash, tag, attr_text, text in _TOKENS.findall(_RAW_BLOCK.sub(_blank_raw, html)):
            if text:
                pending.append(text)
                continue
            if pending:
                run = "".join(pending) if len(pending) > 1 else pending[0]
                pending = []
                data(unescape(run) if "&" in run else run)
            if tag:
                tag = tag.lower()
                if slash:
                    end(tag)
                else:
                    start(tag, attr_text)
                    if attr_text and closes(attr_text) is not None:
                        self.handle_startendtag_close(tag)
            elif mark:
                comment(note)
        if pending:
            run = "".join(pending)
            data(unescape(run) if "&" in run else run)

    def handle_startendtag_close(self, tag):
        """A ``<tag/>`` start tag: the element closes at once."""
        if tag not in VOID_TAGS and self._stack and self._stack[-1][0] == tag:
            self._pop_to(len(self._stack) - 1)

    def close(self):
        self._pop_to(0)


def listings_of(scanner: PageScanner):
    """The listings a fed scanner collected, as plain dicts."""
    out = []
    for listing in scanner.listings:
        tables = []
        for t in listing.tables:
            tables.append(
                {
                    "text": "".join(t.text),
                    "first_div_id": None if t.first_div_id is _UNSET else t.first_div_id,
                    "cells": [c[0] for c in t.cells],
                }
            )
        out.append(
            {
                "listing_no": listing.listing_no,
                "text": "".join(listing.text),
                "box_text": None if listing.box is None else "".join(listing.box),
                "first_img_src": listing.img_src,
                "divs": [{"id": d, "text": "".join(buf)} for d, buf in listing.divs],
                "tables": tables,
            }
        )
    return out


def links_of(scanner: PageScanner):
    """The link elements a fed scanner collected, as plain dicts."""
    return [
        {
            "order": i,
            "pos": a.pos,
            "tag": a.tag,
            "href": a.href,
            "text": " ".join("".join(a.text).split()),
            "css_class": a.css_class,
        }
        for i, a in enumerate(scanner.links)
    ]


def scan_listings(html: str):
    """Return one dict per listing span of a report page, in document order."""
    scanner = PageScanner(want_listings=True)
    scanner.feed(html)
    scanner.close()
    return listings_of(scanner)


def scan_links(html: str, extra_class: str | None = None):
    """Return the page's anchors, and elements carrying ``extra_class``.

    Each item has ``pos`` (0-based among anchors, None for other elements),
    ``order`` (document order over all returned elements), ``tag``, ``href``,
    ``text`` (descendant text, white space collapsed and trimmed) and
    ``css_class``.
    """
    scanner = PageScanner(want_listings=False, want_links=True, extra_class=extra_class)
    scanner.feed(html)
    scanner.close()
    return links_of(scanner)


def anchor_hrefs(html: str) -> list:
    """The ``href`` of every ``a`` start tag, in document order (NULL when
    absent), outside comments, scripts and styles.

    The same tokens as the full scan, without building any element stack:
    anchor order is start-tag order.
    """
    out = []
    for _mark, _note, slash, tag, attr_text, _text in _TOKENS.findall(_RAW_BLOCK.sub(_blank_raw, html)):
        if tag and not slash and (tag == "a" or tag == "A"):
            out.append(parse_attrs(attr_text).get("href") if attr_text else None)
    return out
