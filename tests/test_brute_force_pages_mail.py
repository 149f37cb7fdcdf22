"""Page and mail jobs without reference SQL, against plain-Python versions."""

import collections
import os
import re

import duckdb

import pytest

import brute_force as bf
from docharvest.plans import history_jobs, mail_jobs
from docharvest.schemas import SNAPSHOT_FIELDS

FOLDERS = ["sf0.01", "odd"]
SENDER = "<renve.dorri@brightkey-homes.example>"


def _decoded(tables):
    out = {}
    for m in bf.latest_messages(tables):
        out[(m[0], m[1])] = (m, bf.decode(m[4]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_mail_side_jobs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    dec = _decoded(tables)
    agents = duckdb.execute(
        f"SELECT agent_id, from_header, login_base_url, active FROM '{tables}/agent_senders.parquet'").fetchall()

    active = {}
    for aid, hdr, url, on in sorted(agents):
        if on and hdr not in active:
            active[hdr] = (aid, url)
    want = set()
    for (box, mid), (m, d) in dec.items():
        if d is not None and d[0] in active:
            aid, url = active[d[0]]
            tok = bf.token_of(d[2])
            want.add((box, mid, aid, m[2], tok, None if tok is None else url + "?token=" + tok))
    got = {tuple(r) for r in mail_jobs.agent_token_links(spark, tables).collect()}
    assert got == want

    volume = collections.Counter()
    tokens = collections.defaultdict(list)
    senders = collections.defaultdict(set)
    for (box, mid), (m, d) in dec.items():
        if d is None:
            continue
        hdr = d[0]
        if hdr is None:
            addr = None
        else:
            found = re.search(r"<([^<>]*)>[^<>]*$", hdr)
            addr = (found.group(1) if found else hdr.strip()).lower()
        volume[(addr, m[2].date())] += 1
        tok = bf.token_of(d[2])
        if tok is not None:
            tokens[tok].append(m[2])
        if hdr is not None:
            senders[box].add(hdr)
        else:
            senders[box]
    got = {(r.sender, r.day): r.message_count for r in mail_jobs.sender_daily_volume(spark, tables).collect()}
    assert got == dict(volume)
    got = {r.token: (r.message_count, r.first_received, r.last_received) for r in mail_jobs.duplicate_tokens(spark, tables).collect()}
    assert got == {t: (len(v), min(v), max(v)) for t, v in tokens.items() if len(v) >= 2}
    got = {r.mailbox: r.approx_senders for r in mail_jobs.distinct_senders_approx(spark, tables).collect()}
    assert got == {b: float(len(s)) for b, s in senders.items()}

    links = bf.token_links(tables, SENDER, "x")
    received = {(m[0], m[1]): m[2] for m in bf.latest_messages(tables)}
    missing = {(b, i, received[(b, i)], date) for b, i, no, date, tok, _ in links if tok is None}
    got = {tuple(r) for r in mail_jobs.agent_mail_missing_token(spark, tables, SENDER).collect()}
    assert got == missing
    newest = {}
    for b, i, no, date, tok, _ in links:
        if tok is not None and (b not in newest or no < newest[b][0]):
            newest[b] = (no, i, tok)
    got = {r.mailbox: (r.msg_id, r.token) for r in mail_jobs.latest_token_per_mailbox(spark, tables, SENDER).collect()}
    assert got == {b: (i, tok) for b, (no, i, tok) in newest.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_tolerance(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    vals = collections.defaultdict(list)
    sql = f"""
        SELECT town, last_price FROM (
          SELECT *, row_number() OVER (PARTITION BY ml_num ORDER BY snapshot_date DESC,
            {", ".join(SNAPSHOT_FIELDS)}) rn
          FROM '{tables}/listing_history.parquet') WHERE rn = 1 AND regexp_full_match(last_price, '[0-9]+')"""
    for town, price in duckdb.execute(sql).fetchall():
        vals[town].append(int(price))
    got = {r.town: (r.values_count, r.p50, r.p90) for r in history_jobs.town_price_quantiles_approx(spark, tables).collect()}
    assert set(got) == set(vals)
    for town, v in vals.items():
        v.sort()
        n, p50, p90 = got[town]
        assert n == len(v)
        slack = max(1, int(0.01 * n))
        for q, est in ((0.5, p50), (0.9, p90)):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_sender_near_misses(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    agents = duckdb.execute(f"SELECT agent_id, from_header FROM '{tables}/agent_senders.parquet'").fetchall()

    def address(header):
        found = re.search(r"<([^<>]*)>[^<>]*$", header or "")
        return found.group(1).lower() if found else None

    exact = {h for _, h in agents}
    by_address = {}
    for aid, h in sorted(agents):
        a = address(h)
        if a is not None:
            by_address.setdefault(a, aid)
    want = set()
    for (box, mid), (m, d) in _decoded(tables).items():
        if d is None or d[0] in exact:
            continue
        a = address(d[0])
        if a in by_address:
            want.add((box, mid, by_address[a], d[0]))
    got = {tuple(r) for r in mail_jobs.agent_sender_near_misses(spark, tables).collect()}
    assert got == want and want


@pytest.mark.parametrize("folder", FOLDERS)
def test_decoded_messages(spark, data_root, folder):
    import email

    tables = os.path.join(data_root, folder)
    rows = duckdb.execute(
        f"SELECT mailbox, msg_id, received_at, exported_at, snippet, raw FROM '{tables}/mail_messages.parquet'"
    ).fetchall()
    latest = {}
    for r in rows:
        if (r[0], r[1]) not in latest or r[3] > latest[(r[0], r[1])][3]:
            latest[(r[0], r[1])] = r
    want = {}
    for key, (box, mid, received, _, snippet, raw) in latest.items():
        if bf.decode(raw) is None:
            want[key] = (received, False, None, None, None, None, None, snippet)
            continue
        body = raw.rstrip("=")
        msg = email.message_from_bytes(bf.base64.urlsafe_b64decode(body + "=" * (-len(body) % 4)))

        def header(name):
            # the header bytes as written: UTF-8, not RFC 2047 decoded
            for k, v in msg.raw_items():
                if k.lower() == name.lower():
                    return v.encode("ascii", "surrogateescape").decode("utf-8", "replace")
            return None

        html = None
        for part in msg.walk():
            if part.get_content_type() == "text/html" and not part.is_multipart():
                html = part.get_payload(decode=True).decode(part.get_content_charset() or "us-ascii", "replace")
                break
        want[key] = (received, True, header("From"), header("Subject"), header("Date"),
                     msg.get_content_type(), html, snippet)
    got = {
        (r.mailbox, r.msg_id): (r.received_at, r.decoded, r.from_header, r.subject, r.date_header,
                                r.content_type, r.body_html, r.snippet)
        for r in mail_jobs.decoded_messages(spark, tables).collect()
    }
    assert got == want
