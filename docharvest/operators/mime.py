"""Decoding one exported message inside a Spark task.

``raw`` is the URL-safe base64 of an RFC 822 message, padding optional.  The
standard library's ``email`` package reads the headers.  Only where they are
asked for, the parts are parsed too: the first ``text/html`` part is
transfer-decoded and read in its charset, and the hrefs of its anchors are
collected in document order so that token selection can run as a Spark
expression.
"""

from __future__ import annotations

import base64
import binascii
import email
import email.parser
import email.policy
import re

import pyarrow as pa

from docharvest.operators.html_scan import anchor_hrefs

# Alphabet of URL-safe base64 with optional '=' padding; a body length of
# 4k+1 characters can never be valid base64.
URLSAFE_B64 = re.compile(r"[A-Za-z0-9_-]*={0,2}")

MIME_ARROW_FIELDS = [
    ("decoded", pa.bool_()),
    ("from_header", pa.string()),
    ("subject", pa.string()),
    ("date_header", pa.string()),
    ("content_type", pa.string()),
    ("body_html", pa.string()),
    ("hrefs", pa.list_(pa.string())),
]

_UNDECODED = (False, None, None, None, None, None, None)


def is_urlsafe_base64(raw: str | None) -> bool:
    if raw is None or URLSAFE_B64.fullmatch(raw) is None:
        return False
    return len(raw.rstrip("=")) % 4 != 1


def decode_urlsafe_base64(raw: str) -> bytes | None:
    if not is_urlsafe_base64(raw):
        return None
    body = raw.rstrip("=")
    try:
        return base64.urlsafe_b64decode(body + "=" * (-len(body) % 4))
    except (binascii.Error, ValueError):
        return None


def _first_html_part(msg):
    for part in msg.walk():
        if part.get_content_type() == "text/html" and not part.is_multipart():
            return part
    return None


def _part_text(part) -> str | None:
    payload = part.get_payload(decode=True)
    if payload is None:
        return None
    charset = part.get_content_charset() or "us-ascii"
    try:
        return payload.decode(charset, errors="replace")
    except LookupError:
        return payload.decode("utf-8", errors="replace")


def decode_raw_message(raw: str | None, with_parts: bool = True, sender: str | None = None):
    """Tuple in ``MIME_ARROW_FIELDS`` order; ``decoded`` is False (and the
    rest NULL) when ``raw`` is NULL, not URL-safe base64, or not a message
    the ``email`` package can read.

    Body and hrefs stay NULL without ``with_parts``, and in mail whose From
    header isn't ``sender``, if one is given.
    """
    if raw is None:
        return _UNDECODED
    data = decode_urlsafe_base64(raw)
    if data is None:
        return _UNDECODED
    try:
        return _decode_message(data, with_parts, sender)
    except (ValueError, TypeError, LookupError, AttributeError, IndexError, UnicodeError):
        return _UNDECODED


def _decode_message(data: bytes, with_parts: bool, sender: str | None):
    msg = email.parser.BytesHeaderParser(policy=email.policy.compat32).parsebytes(data)
    headers = {}
    for key, value in msg.raw_items():
        lk = key.lower()
        if lk not in headers:
            headers[lk] = value if isinstance(value, str) else str(value)
    headers = {k: _restore_utf8(v) for k, v in headers.items()}
    ctype = msg.get_content_type().lower()
    html_part = None
    if with_parts and sender in (None, headers.get("from")):
        html_part = _first_html_part(email.message_from_bytes(data, policy=email.policy.compat32))
    body = _part_text(html_part) if html_part is not None else None
    hrefs = None
    if body is not None:
        hrefs = anchor_hrefs(body.replace("\r\n", "\n"))
    return (
        True,
        headers.get("from"),
        headers.get("subject"),
        headers.get("date"),
        ctype,
        body,
        hrefs,
    )


def _restore_utf8(value: str) -> str:
    """``email`` reads header bytes as ASCII with surrogate escapes; turn
    them back into the UTF-8 text that was written.  Bytes that aren't UTF-8
    become replacement characters."""
    return value.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
