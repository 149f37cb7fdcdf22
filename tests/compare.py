"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

import brute_force as bf
from docharvest.plans import listing_jobs
from docharvest.schemas import HEADER_FIELDS

TABLES = ["portal_pages", "mail_messages", "listing_history", "agent_senders"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=repr)[:limit], "only_sql": sorted(sb - sa, key=repr)[:limit]}


def expected_records(spark, tables):
    """Records by the plain rules, with the header fields that their own job reads."""
    headers = {(r[0], r[1]): dict(zip(HEADER_FIELDS, r[2:])) for r in listing_jobs.listing_header_fields(spark, tables).collect()}
    out = {}
    for page_id, url, captured_at, _, html in bf.report_pages(tables):
        for listing in bf.page_listings(html):
            key = (page_id, listing["listing_no"])
            out.setdefault(key, (bf.listing_record(listing, url) | headers[key], captured_at))
    return out
