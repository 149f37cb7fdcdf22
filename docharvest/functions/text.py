"""Column expressions for text cleaning.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Several mirror Python string semantics, because the stored
values were historically produced with Python's ``str`` methods and the plain
Spark spelling differs (``trim`` removes spaces only, ``initcap`` lowercases
after an apostrophe, ``cast`` accepts decimals in some modes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "

# Python's str.isspace() set: Unicode White_Space plus the ASCII separators
# U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
STRIP_PATTERN = r"(?U)^" + _WS + r"+|" + _WS + r"+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove leading and trailing white space the way ``str.strip()`` does
    (tabs, line breaks and NBSP included)."""
    return F.regexp_replace(col_(c), STRIP_PATTERN, "")


def collapse_ws(c) -> Column:
    """Collapse every white-space run to one space and trim the ends."""
    return py_strip(F.regexp_replace(col_(c), r"(?U)" + _WS + r"+", " "))


def delete_chars(c, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col_(c), chars, "")


def title_case(c) -> Column:
    """``str.title()``: upper-case the first letter of every letter run and
    lower-case the rest, so ``O'BRIEN-SMITH`` gives ``O'Brien-Smith``."""
    runs = F.regexp_extract_all(col_(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda x: F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))
    )
    return F.when(col_(c).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def parse_python_int(c) -> Column:
    """Integer text as Python's ``int()`` reads it: optional sign, ASCII
    digits, surrounding white space allowed; anything else is NULL."""
    stripped = py_strip(col_(c))
    return F.when(stripped.rlike(r"^[+-]?[0-9]+\z"), stripped.try_cast("bigint"))


def digits_to_long(c) -> Column:
    """Text that is entirely ASCII digits as a bigint, else NULL."""
    return F.when(col_(c).rlike(r"^[0-9]+\z"), col_(c).try_cast("bigint"))


def remove_quotes(c) -> Column:
    """Delete every single and double quote."""
    return F.translate(col_(c), "'\"", "")
