"""Message decoding and token selection on hand-built messages.

All addresses, hosts, tokens and the corrupted exports below are made up
for the tests.
"""

import base64
import quopri

from pyspark.sql import functions as F

from docharvest.operators.mail import decode_messages, latest_exports, raw_problem, with_token_link
from docharvest.operators.mime import decode_raw_message
from docharvest.schemas import MAIL_MESSAGES

SENDER = "<agent@example.com>"
BASE = "https://portal.example/login?token="


def _raw(message: bytes, strip_padding=True) -> str:
    enc = base64.urlsafe_b64encode(message).decode()
    return enc.rstrip("=") if strip_padding else enc


def _html(body: str) -> str:
    return f"<html><body>{body}</body></html>"


def qp_message(body: str, sender=SENDER) -> bytes:
    encoded = quopri.encodestring(_html(body).encode()).decode()
    return (
        f"From: {sender}\r\nDate: Mon, 01 Jan 2024 00:00:07 +0000\r\nSubject: Hi\r\n"
        "MIME-Version: 1.0\r\nContent-Type: text/html; charset=\"utf-8\"\r\n"
        f"Content-Transfer-Encoding: quoted-printable\r\n\r\n{encoded}"
    ).encode()


def multipart_message(body: str, sender=SENDER) -> bytes:
    html64 = base64.encodebytes(_html(body).encode()).decode()
    return (
        f"From: {sender}\r\nDate: Tue, 02 Jan 2024 10:00:00 -0500\r\n"
        "MIME-Version: 1.0\r\nContent-Type: multipart/alternative; boundary=\"b1\"\r\n\r\n"
        "--b1\r\nContent-Type: text/plain\r\n\r\nplain text\r\n"
        f"--b1\r\nContent-Type: text/html; charset=\"utf-8\"\r\nContent-Transfer-Encoding: base64\r\n\r\n{html64}\r\n--b1--\r\n"
    ).encode()


LINKS = (
    '<a href="https://news.example/view?id=1&amp;src=mail">view</a>'
    '<a href="https://portal.example/login?token=abc123&amp;x=1">login</a>'
    '<a href="https://portal.example/unsub?token=zzz">unsubscribe</a>'
)


def test_decode_quoted_printable_and_multipart():
    for msg in (qp_message(LINKS), multipart_message(LINKS)):
        decoded, sender, subject, date, ctype, body, hrefs = decode_raw_message(_raw(msg))
        assert decoded and sender == SENDER
        assert hrefs == [
            "https://news.example/view?id=1&src=mail",
            "https://portal.example/login?token=abc123&x=1",
            "https://portal.example/unsub?token=zzz",
        ]
    assert decode_raw_message(_raw(multipart_message(LINKS)))[4] == "multipart/alternative"


def test_undecodable_raw():
    assert decode_raw_message(None)[0] is False
    assert decode_raw_message("%%corrupt%%abc")[0] is False
    assert decode_raw_message("abcde")[0] is False  # 4k+1 characters


def test_tokens_links_and_dedup(spark):
    rows = [
        # (msg_id, exported minute, raw)
        ("m1", 1, _raw(qp_message(LINKS))),
        ("m2", 2, _raw(multipart_message("<p>no links here</p>"))),
        ("m3", 3, "%%corrupt%%"),
        ("m1", 9, _raw(qp_message(LINKS), strip_padding=False)),  # a later re-export
    ]
    data = [
        (mid, "box@example.com", "t", None, None, [], None, raw) for mid, _, raw in rows
    ]
    df = spark.createDataFrame(data, MAIL_MESSAGES).withColumn(
        "exported_at", F.timestamp_seconds(F.monotonically_increasing_id())
    )
    decoded = latest_exports(decode_messages(df, keep=["mailbox", "msg_id", "exported_at"]))
    got = {
        r.msg_id: (r.decoded, r.token, r.link)
        for r in with_token_link(decoded, F.lit(BASE)).collect()
    }
    assert got["m1"] == (True, "abc123", BASE + "abc123")
    assert got["m2"] == (True, None, None)  # never another message's token
    assert got["m3"] == (False, None, None)


def test_raw_problem_matches_python_rule(spark):
    values = [None, "", "QQ", "QQ==", "Q", "ab+c", "ab_-", "%%x", "abcd=", "QQ==\n"]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(raw_problem("raw")).collect()]
    expected = []
    for v in values:
        if v is None:
            expected.append("null_raw")
        else:
            expected.append(None if decode_raw_message(v)[0] else "bad_base64")
    assert got == expected


def test_anchor_hrefs_match_the_full_scan_on_archive_mail(data_root):
    import os

    import duckdb

    from docharvest.operators.html_scan import anchor_hrefs, scan_links
    from docharvest.operators.mime import decode_raw_message

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder, "mail_messages.parquet")
        for (raw,) in duckdb.execute(f"SELECT raw FROM '{path}'").fetchall():
            body = decode_raw_message(raw)[5]
            if body is None:
                continue
            body = body.replace("\r\n", "\n")
            assert anchor_hrefs(body) == [l["href"] for l in scan_links(body) if l["tag"] == "a"]
