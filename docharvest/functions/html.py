"""Column expressions over raw page markup that run in the JVM.

Cheap page-level facts (title, listing-span ids) are read with regular
expressions so that pages can be filtered before any Python parsing and so
that counting listings needs no Python at all.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from docharvest.functions.text import col_, collapse_ws

_COMMENT = r"(?s)<!--.*?(?:-->|$)"
_RAW_TEXT = r"(?is)<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)"


def normalize_newlines(c) -> Column:
    """CRLF and lone CR become LF, as an HTML parser's input stream does."""
    return F.regexp_replace(col_(c), r"\r\n?", "\n")


def strip_comments_and_scripts(c) -> Column:
    """Drop comments and script/style contents, which are not markup."""
    return F.regexp_replace(F.regexp_replace(col_(c), _COMMENT, ""), _RAW_TEXT, "")


# All names that end with a semicolon and what they stand for, as one literal:
# thousands of them would make every plan slow to build.
_NAMED = "\x01".join(f"{name[:-1]}\x02{characters}" for name, characters in sorted(html5.items()) if name[-1] == ";")


def decode_references(c) -> Column:
    """Decode all character references that end with a semicolon."""
    pieces = F.split(col_(c), "&")
    named = F.str_to_map(F.lit(_NAMED), F.lit("\x01"), F.lit("\x02"))

    def decoded(piece: Column) -> Column:
        number = F.regexp_extract(piece, r"\A#([0-9]{1,7});", 1)
        hexadecimal = F.regexp_extract(piece, r"\A#[xX]([0-9a-fA-F]{1,6});", 1)
        code = F.when(number != "", F.hex(number.cast("long"))).when(hexadecimal != "", hexadecimal)
        name = F.regexp_extract(piece, r"\A([A-Za-z][A-Za-z0-9]*);", 1)
        character = F.coalesce(F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"), F.try_element_at(named, name))
        return F.coalesce(F.concat(character, F.regexp_replace(piece, r"\A[^;]*;", "")), F.concat(F.lit("&"), piece))

    return F.concat(F.get(pieces, 0), F.array_join(F.transform(F.slice(pieces, 2, F.size(pieces)), decoded), ""))


def decode_basic_entities(c) -> Column:
    """Decode the character references that appear in URLs."""
    out = col_(c)
    for ent, ch in (
        ("&lt;", "<"),
        ("&gt;", ">"),
        ("&quot;", '"'),
        ("&#39;", "'"),
        ("&#x27;", "'"),
        ("&apos;", "'"),
        ("&nbsp;", " "),
    ):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


_TITLE = r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>"


def _title_in(text: Column) -> Column:
    raw = F.regexp_extract(text, _TITLE, 1)
    return F.when(text.rlike(_TITLE), collapse_ws(F.when(raw.contains("&"), decode_references(raw)).otherwise(raw)))


def html_title(c) -> Column:
    """Text of the first ``title`` element outside comments and scripts,
    entities decoded, white space collapsed and trimmed; NULL when there is
    none.

    Fast path: the part of the page up to the first ``</title>``, when it
    holds no comment or script.  Otherwise the whole page with comments and
    scripts removed (``coalesce`` evaluates that only when needed).
    """
    page = col_(c)
    head = F.regexp_extract(page, r"(?is)^(.*?</title\s*>)", 1)
    clean_head = ~head.contains("<!--") & ~F.lower(head).contains("<script")
    return F.coalesce(F.when(clean_head, _title_in(head)), _title_in(strip_comments_and_scripts(page)))


def has_title_element(c) -> Column:
    """Whether the page has a ``title`` start tag outside comments and scripts."""
    visible = strip_comments_and_scripts(col_(c))
    return F.coalesce(visible.rlike(r"(?is)<title(?:\s[^>]*)?>"), F.lit(False))


def listing_span_ids(c) -> Column:
    """Distinct ``L<digits>`` span ids of a page, outside comments and scripts."""
    clean = strip_comments_and_scripts(c)
    ids = F.regexp_extract_all(
        clean,
        F.lit(r"""<(?i:span)(?=\s)(?:[^>"']|"[^"]*"|'[^']*')*?\s(?i:id)\s*=\s*["']?(L[0-9]+)(?=["'\s/>])"""),
        1,
    )
    return F.array_distinct(ids)
