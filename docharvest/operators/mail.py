"""Mailbox export operators: decode, de-duplicate exports, pick tokens.

Decoding (base64, MIME, HTML anchors) runs once per exported row in Python
(``mapInArrow``); everything after it is native.  Repeated exports of a
message are collapsed *after* decoding, on the narrow decoded rows, so the
raw messages never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from docharvest.functions.html import decode_references, strip_comments_and_scripts
from docharvest.functions.text import collapse_ws, py_strip, remove_quotes
from docharvest.operators import python_tasks
from docharvest.operators.partitioning import in_small_batches
from docharvest.operators.ranking import number_within_groups

# The agent sender followed by default (the whole From header, exactly as
# written) and the portal login URL that a token is appended to.
DEFAULT_SENDER = "<renve.dorri@brightkey-homes.example>"
DEFAULT_LOGIN_URL = "https://members.mlsportal.example/cc2/account/tokenlogin?token="
# The mailbox that one user's jobs read by default.
DEFAULT_MAILBOX = "listings-desk@harborline-realty.example"

# A login token wherever it stands in a body: what leads to it, and its value.
TOKEN_VALUE = r"""(?<![A-Za-z0-9_-])((?i:token=))[^&#'"<>\s\x0B\x{85}\p{Z}]+"""

MESSAGE_KEY = ["mailbox", "msg_id"]
DECODED_FIELDS = [
    StructField("decoded", BooleanType()),
    StructField("from_header", StringType()),
    StructField("subject", StringType()),
    StructField("date_header", StringType()),
    StructField("content_type", StringType()),
    StructField("body_html", StringType()),
    StructField("hrefs", ArrayType(StringType())),
]
_URLSAFE_B64 = r"^[A-Za-z0-9_-]*={0,2}\z"


def raw_problem(raw: Column | str = "raw") -> Column:
    """'null_raw', 'bad_base64' or NULL for a decodable raw value (JVM)."""
    r = F.col(raw) if isinstance(raw, str) else raw
    body_len = F.length(F.regexp_replace(r, r"=+\z", ""))
    ok = r.rlike(_URLSAFE_B64) & ((body_len % 4) != 1)
    return F.when(r.isNull(), F.lit("null_raw")).when(~ok, F.lit("bad_base64"))


def decode_messages(messages: DataFrame, keep=None, columns=None, sender: str | None = None) -> DataFrame:
    """Append decoded header, body and anchor columns to each row.

    ``keep`` lists the input columns carried along (``raw`` is consumed), and
    ``columns`` the decoded ones that are wanted (default: all).  Without
    ``body_html`` and ``hrefs`` among them only headers are parsed; with a
    ``sender``, other mail has neither.  Rows whose ``raw`` is NULL or not
    URL-safe base64 get ``decoded`` false and NULL decoded columns.
    """
    if keep is None:
        keep = [c for c in messages.columns if c != "raw"]
    narrow = in_small_batches(messages).select(*keep, "raw")
    decoded = [f for f in DECODED_FIELDS if columns is None or f.name in columns]
    schema = StructType([narrow.schema[c] for c in keep] + decoded)
    return narrow.mapInArrow(python_tasks.mime_batches([f.name for f in decoded], sender), schema)


def latest_exports(df: DataFrame, key=MESSAGE_KEY, order: str = "exported_at") -> DataFrame:
    """One row per message: the export with the greatest ``order`` value.

    A single ``max_by`` aggregate, partially applied on the map side.
    """
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return picked.select(*key, *[F.col("_r").getField(c).alias(c) for c in others])


def query_param(url: Column, param: str) -> Column:
    """Value of query parameter ``param`` (exact name) in ``url``, not
    percent-decoded; NULL when absent."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    pattern = r"(?:^|&)" + param + r"=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def first_token(hrefs: Column | str = "hrefs", param: str = "token") -> Column:
    """Token of the first href (document order) that carries ``param``."""
    h = F.col(hrefs) if isinstance(hrefs, str) else hrefs
    tokens = F.transform(h, lambda u: query_param(u, param))
    return F.get(F.filter(tokens, lambda t: t.isNotNull()), 0)


def number_messages(df: DataFrame, name: str = "msg_no") -> DataFrame:
    """0-based position of each message in its mailbox, newest first, ties
    by msg_id; balanced even when one mailbox dominates."""
    return number_within_groups(
        df, ["mailbox"], [F.col("received_at").desc(), F.col("msg_id").asc()], name=name
    )


def filter_by_sender(decoded: DataFrame, sender: str) -> DataFrame:
    """Decoded messages whose whole ``From`` header equals ``sender`` exactly
    (case, display name and angle brackets included)."""
    return decoded.where(F.col("decoded") & (F.col("from_header") == F.lit(sender)))


def with_token_link(df: DataFrame, base_url: Column) -> DataFrame:
    """Adds ``token`` (first token-bearing anchor) and ``link``."""
    token = first_token("hrefs")
    return df.withColumn("token", token).withColumn(
        "link", F.when(F.col("token").isNotNull(), F.concat(base_url, F.col("token")))
    )


_ROW = r"(?is)<tr(?:\s[^>]*)?>(.*?)(?=</tr\s*>|<tr[\s>]|</table\s*>|\z)"
_CELL = r"(?is)<t[dh](?:\s[^>]*)?>(.*?)(?=</t[dh]\s*>|<t[dh][\s>]|\z)"


def price_offers(html: Column | str) -> Column:
    """Offers in the tables of a mail, as an array of ``(address, town, mailed_price)``.

    An offer is a row with two cells: the address and, behind its last comma, the
    town; and a price in dollars.  Both lose their quotes, as stored text does.
    NULL without a body.
    """
    rows = F.regexp_extract_all(strip_comments_and_scripts(html), F.lit(_ROW), 1)

    def text(cell: Column) -> Column:
        return collapse_ws(decode_references(F.regexp_replace(cell, "<[^>]*>", "")))

    def offer(row: Column) -> Column:
        cells = F.transform(F.regexp_extract_all(row, F.lit(_CELL), 1), text)
        place, price = F.get(cells, 0), F.get(cells, 1)
        amount = F.translate(F.substring(price, 2, 1 << 30), ",", "").try_cast("bigint")
        fits = (F.size(cells) == 2) & place.contains(",") & price.rlike(r"^\$[0-9,]*[0-9][0-9,]*\z")
        address = remove_quotes(py_strip(F.regexp_extract(place, r"(?s)^(.*),", 1)))
        town = remove_quotes(py_strip(F.substring_index(place, ",", -1)))
        return F.when(fits, F.struct(address.alias("address"), town.alias("town"), amount.alias("mailed_price")))

    return F.filter(F.transform(rows, offer), lambda found: found["mailed_price"].isNotNull())
