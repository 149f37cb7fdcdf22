"""Inputs that once lost rows or stopped a job; all texts are made up for the tests."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from docharvest.functions.html import html_title, listing_span_ids
from docharvest.functions.rows import row_digest
from docharvest.operators.mail import decode_messages
from docharvest.operators.pages import explode_listings
from docharvest.sinks.snapshot_table import overwrite_partitions, read_snapshot_table, write_snapshot_table
from docharvest.schemas import LISTING_HISTORY


def test_latin1_sender_does_not_stop_decoding(spark):
    mails = [b"From: Jos\xe9 <j@a.example>\r\nSubject: x\r\n\r\nhi", b"From: b@a.example\r\n\r\nhi"]
    rows = [(k, base64.urlsafe_b64encode(m).decode()) for k, m in enumerate(mails)]
    got = {r["k"]: r["from_header"] for r in decode_messages(spark.createDataFrame(rows, "k int, raw string")).collect()}
    assert got == {0: "Jos� <j@a.example>", 1: "b@a.example"}


@pytest.mark.parametrize("stray", ["</span>", "</div>", "</a>"])
def test_stray_end_tag_in_a_cell_keeps_the_listing_whole(spark, stray):
    html = f'<span id="L1"><table><tr><td>one{stray}</td><td>two</td></tr></table><table><tr><td>three</td></tr></table></span>'
    rows = explode_listings(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")).select(F.size("tables").alias("n")).collect()
    assert [r["n"] for r in rows] == [2]


def test_page_facts(spark):
    page = '<title>Caf&eacute; &ndash; A &#233;&#xe9; &no; &amp;lt;</title><span title="a > b" id="L3">x</span><span id=L4></span>'
    row = spark.createDataFrame([(page,)], "h string").select(html_title("h").alias("t"), listing_span_ids("h").alias("ids")).first()
    assert row["t"] == "Café – A éé &no; &lt;"
    assert row["ids"] == ["L3", "L4"]


def test_digest_tells_microseconds_apart(spark):
    rows = [(dt.datetime(2026, 1, 1, 0, 0, 0, k),) for k in (1, 2)]
    df = spark.createDataFrame(rows, "t timestamp")
    assert df.select(row_digest(df)).distinct().count() == 2


def test_rerun_without_rows_clears_its_date(spark, tmp_path):
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    rows = spark.createDataFrame([(d, *["x"] * (len(LISTING_HISTORY) - 1)) for d in days], LISTING_HISTORY)
    table = str(tmp_path / "table")
    write_snapshot_table(rows, table)
    overwrite_partitions(rows.limit(0), table, days[1])
    assert [r["snapshot_date"] for r in read_snapshot_table(spark, table).collect()] == [days[0]]
