"""Row-level helper expressions: UTC days, row digests, address keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.functions.text import col_, py_strip


def utc_date(c) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(col_(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def row_digest(df: DataFrame, cols=None) -> Column:
    """A 256-bit digest of the listed columns (all by default).

    Equal rows give equal digests; distinct rows collide with negligible
    probability.  Comparing digests instead of whole rows lets duplicate
    checks shuffle 32 bytes per row instead of the row itself.
    """
    cols = list(df.columns if cols is None else cols)
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256))


def angle_address(c) -> Column:
    """Lower-cased text inside the last ``<...>`` of a header, else NULL."""
    inner = F.regexp_extract(col_(c), r"<([^<>]*)>[^<>]*\z", 1)
    return F.when(col_(c).rlike(r"<[^<>]*>[^<>]*\z"), F.lower(inner))


def sender_address(c) -> Column:
    """Address inside the last ``<...>``, else the whole header trimmed;
    lower-cased."""
    return F.coalesce(angle_address(c), F.lower(py_strip(col_(c))))
