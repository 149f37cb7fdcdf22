"""Market, property and mail jobs on small tables made up for the tests."""

import base64
import datetime as dt
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from docharvest import schemas
from docharvest.operators.as_of import join_as_of
from docharvest.operators.mail import price_offers
from docharvest.plans import mail_jobs, market_jobs, property_jobs, snapshot_jobs
from docharvest.streaming import ingest


def table(spark, folder, name, schema, rows):
    """``rows`` as dicts, written as table ``name``; missing text is empty, other missing values are NULL."""
    full = [tuple(row.get(f.name, "" if f.dataType.simpleString() == "string" else None) for f in schema) for row in rows]
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def history(spark, folder, rows):
    rows = [{"snapshot_date": dt.date.fromisoformat(r.pop("day", "2026-03-01")), **r} for r in rows]
    return table(spark, folder, "listing_history", schemas.LISTING_HISTORY, rows)


def mail(spark, folder, rows):
    """``rows``: mailbox, msg_id, minutes after noon, sender, html body, labels."""
    start, out = dt.datetime(2026, 3, 1, 12), []
    for mailbox, msg_id, minutes, sender, body, labels in rows:
        text = f"From: {sender}\r\nContent-Type: text/html; charset=utf-8\r\n\r\n{body}".encode()
        at = start + dt.timedelta(minutes=minutes)
        raw = base64.urlsafe_b64encode(text).decode() if body is not None else None
        out.append({"mailbox": mailbox, "msg_id": msg_id, "received_at": at, "exported_at": at, "labels": labels, "raw": raw})
    return table(spark, folder, "mail_messages", schemas.MAIL_MESSAGES, out)


def test_as_of_join_with_a_hot_key(spark):
    rng = random.Random(3)
    hot = lambda: rng.choice(["a", "a", "a", "b", None])
    rows = [(k, hot(), rng.choice([None, *range(60)])) for k in range(400)]
    events = {(hot(), rng.randrange(60)): k for k in range(40)}
    left = spark.createDataFrame(rows, "id int, key string, at int")
    right = spark.createDataFrame([(k, t, v) for (k, t), v in events.items()], "key string, at int, value int")
    for strict in (True, False):
        got = {r["id"]: r["event"] and r["event"]["value"] for r in join_as_of(left, right, ["key"], "at", "at", strict).collect()}
        for i, key, at in rows:
            earlier = [t for k, t in events if k == key and at is not None and (t < at or t == at and not strict)]
            assert got[i] == (events[key, max(earlier)] if earlier else None)


def test_expected_prices_equal_a_dense_fit(spark, tmp_path):
    rng = random.Random(1)
    rows = [{"ml_num": str(k), "town": f"t{k % 7}", "last_price": str(rng.randint(100, 900) * 1000), "bedrooms": str(rng.randint(1, 5)), "full_baths": str(rng.randint(1, 3)), "half_baths": "1"} for k in range(80)]
    rows += [{"ml_num": "alone", "town": "z", "last_price": "5", "bedrooms": "2", "full_baths": "2", "half_baths": "0"}, {"ml_num": "no", "town": "z", "last_price": "5", "bedrooms": "many"}]
    got = {r["ml_num"]: r for r in market_jobs.expected_asking_prices(spark, history(spark, tmp_path, rows)).collect()}
    used = rows[:-1]
    towns = sorted({r["town"] for r in used})
    x = np.array([[float(r["bedrooms"]), float(r["full_baths"]), float(r["half_baths"]), *(r["town"] == t for t in towns)] for r in used])
    fitted = x @ np.linalg.lstsq(x, np.log([float(r["last_price"]) for r in used]), rcond=None)[0]
    assert {r["ml_num"]: pytest.approx(math.exp(f)) for r, f in zip(used, fitted)} == {m: r["expected_price"] for m, r in got.items()}
    assert got["alone"]["price_ratio"] == pytest.approx(1)
    for town in towns:
        assert sum(math.log(r["price_ratio"]) for r in got.values() if r["town"] == town) == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("block", [10_000, 4])
def test_nearest_prices_over_block_borders(spark, block, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rng = random.Random(2)
    prices = sorted(rng.sample(range(200), 40))
    rows = [("t", p, [f"{p}-{k}" for k in range(rng.randint(1, 4))]) for p in prices]
    near = market_jobs.nearest_prices(spark.createDataFrame(rows, "town string, price long, listings array<string>"), ["town"], 3, block)
    for row in near.collect():
        every = sorted((abs(p - row["price"]), ml, p) for _, p, listings in rows for ml in listings)
        assert [tuple(n) for n in row["nearest"]] == every[:4]


def test_dashboard_edges_and_replacement(spark, tmp_path):
    rows = [
        {"ml_num": "a", "town": "x", "last_price": "100", "day": "2026-01-05"},
        {"ml_num": "a", "town": "x", "last_price": "90", "day": "2026-02-05"},
        {"ml_num": "a", "town": "x", "last_price": "90", "day": "2026-02-05"},
        {"ml_num": "b", "town": "x", "last_price": "50", "day": "2026-01-05"},
        {"ml_num": "b", "town": "x", "last_price": "60", "day": "2026-03-05"},  # a month is missing: no trend
        {"ml_num": "c", "town": "x", "last_price": "nan", "day": "2026-02-07"},
    ]
    folder, out = history(spark, tmp_path, rows), str(tmp_path / "dashboard")
    for _ in range(2):
        got = sorted(map(tuple, market_jobs.market_dashboard(spark, folder, out).collect()))
        assert got == [
            (dt.date(2026, 1, 1), "x", 2, None, 0, 75.0, None),
            (dt.date(2026, 2, 1), "x", 2, 1, 2, 90.0, 0.9),
            (dt.date(2026, 3, 1), "x", 1, 0, None, 60.0, None),
        ]


def test_property_registry_joins_slips_only(spark, tmp_path):
    addresses = {"1": "12 Maple St", "2": "12 Mapel St", "3": "12  mapl st ", "4": "13 Maple St", "5": "12 Maple Ct", "6": "12 Mplea St", "7": "12 Maple St"}
    rows = [{"ml_num": m, "address": a, "zipcode": "01"} for m, a in addresses.items()] + [{"ml_num": "8", "address": "12 Mapel St", "zipcode": "02"}]
    got = property_jobs.property_registry(spark, history(spark, tmp_path, rows)).collect()
    assert sorted((r["zipcode"], r["address"], r["ml_nums"]) for r in got) == [
        ("01", "12 maple ct", ["5"]), ("01", "12 maple st", ["1", "2", "3", "7"]), ("01", "12 mplea st", ["6"]), ("01", "13 maple st", ["4"]), ("02", "12 mapel st", ["8"]),
    ]  # "mapl" lacks the last letter of "maple"; "mplea" is two slips away from all


LINK = '<a href="https://portal.example/login?token=abc123&amp;x=1">log in</a>'


def test_mailbox_links_by_label_and_their_freshness(spark, tmp_path):
    agent = "<agent@office.example>"
    rows = [
        ("m", "1", 0, agent, LINK, ["UNREAD"]), ("m", "2", 60, agent, "no link", []), ("m", "3", 90, "<other@x.example>", LINK, ["UNREAD"]),
        ("m", "4", 120, agent, LINK, ["UNREAD"]), ("m", "0", 120, agent, LINK, []), ("m", "5", 180, agent, None, ["UNREAD"]), ("n", "1", 200, agent, LINK, ["UNREAD"]),
    ]
    folder = mail(spark, tmp_path, rows)
    links = lambda **narrow: sorted((r["msg_id"], r["msg_no"], r["token"]) for r in mail_jobs.mailbox_token_links(spark, folder, "m", sender=agent, **narrow).collect())
    assert links() == [("0", 1, "abc123"), ("1", 5, "abc123"), ("2", 4, None), ("4", 2, "abc123")]
    assert links(label="UNREAD") == [("1", 3, "abc123"), ("4", 1, "abc123")]
    fresh = {(r["mailbox"], r["msg_id"]): (r["link_msg_id"], r["hours_since_link"]) for r in mail_jobs.token_link_freshness(spark, folder, agent).collect()}
    assert fresh == {
        ("m", "1"): (None, None), ("m", "2"): ("1", 1.0), ("m", "3"): ("1", 1.5), ("m", "4"): ("1", 2.0),
        ("m", "0"): ("1", 2.0), ("m", "5"): ("0", 1.0), ("n", "1"): (None, None),
    }


def test_price_offers(spark):
    body = """<TABLE><tr><td>1 Main St, Unit "4", O'Hara&nbsp;Park </td><td> $1,250,000</td></tr>
        <tr class="x"><td><b>2 Elm</b> St, Caf&#233;<td>$75</tr><!-- <tr><td>9 Old Rd, Gone</td><td>$5</td></tr> -->
        <tr><td>3 Oak St</td><td>$5</td></tr><tr><td>4 Ash St, Town</td><td>5 000</td></tr><tr><td>a, b</td><td>$1</td><td>c</td></tr></TABLE>"""
    got = spark.createDataFrame([(body,), (None,), ("",)], "html string").select(price_offers("html").alias("offers")).collect()
    assert [tuple(o) for o in got[0]["offers"]] == [("1 Main St, Unit 4", "OHara Park", 1250000), ("2 Elm St", "Café", 75)]
    assert got[1]["offers"] is None and got[2]["offers"] == []


def test_redacted_archive_holds_no_token(spark, tmp_path):
    bodies = [LINK, "TOKEN=q1'x token= mytoken=keep token=end", "<!-- ?token=zz#a --><script>'?a=1&token=yy'</script>", "none"]
    folder = mail(spark, tmp_path, [("m", str(k), k, "<a@b.example>", body, []) for k, body in enumerate(bodies)])
    got = {r["msg_id"]: r for r in mail_jobs.redacted_mail_archive(spark, folder, str(tmp_path / "copy")).collect()}
    assert [got[str(k)]["tokens_removed"] for k in range(4)] == [1, 2, 2, 0]
    assert got["1"]["body_html"] == "TOKEN=removed'x token= mytoken=keep token=removed"
    stored = spark.read.parquet(str(tmp_path / "copy"))
    assert "raw" not in stored.columns and not any(re.search("abc123|q1|end|zz|yy", r["body_html"]) for r in got.values())


def test_audit_finds_a_wrongly_stored_field(spark, data_root, tmp_path):
    backfill = snapshot_jobs.snapshot_backfill(spark, f"{data_root}/sf0.001").orderBy("page_id", "listing_no").limit(40)
    rows = [dict(zip(schemas.SNAPSHOT_FIELDS, r["fields"]), snapshot_date=r["snapshot_date"]) for r in backfill.collect()]
    wrong = dict(rows[0], town=rows[0]["town"] + " ")
    rows = [wrong if (r["ml_num"], r["snapshot_date"]) == (wrong["ml_num"], wrong["snapshot_date"]) else r for r in rows]
    folder = table(spark, tmp_path, "listing_history", schemas.LISTING_HISTORY, rows)
    spark.read.parquet(f"{data_root}/sf0.001/portal_pages.parquet").write.parquet(f"{folder}/portal_pages.parquet")
    found = snapshot_jobs.snapshot_reextraction_audit(spark, folder, f"{folder}/report").where("field = 'town'").collect()
    assert [(r["ml_num"], r["stored_values"], r["fresh_values"]) for r in found] == [(wrong["ml_num"], [wrong["town"]], [wrong["town"][:-1]])]
    assert spark.read.parquet(f"{folder}/report").first()["compared_pairs"] == len({(r["ml_num"], r["snapshot_date"]) for r in rows})


def test_unfinished_sessions_over_restarts(spark, tmp_path):
    start = dt.datetime(2026, 3, 1)
    page = lambda n, session, hours, title: {"page_id": n, "session_id": session, "account": f"a{n}", "arrived_at": start + dt.timedelta(hours=hours), "http_status": 200, "html": f"<title>{title}</title>"}
    land, report = "Dashboard | Agent Hub", "Customer Report"
    batches = [
        [page(1, 1, 0, land), page(2, 2, 0, land), page(3, 3, 0, land), page(4, 2, 1, report), page(9, None, 1, land)],
        [page(5, 1, 7, report), page(1, 1, 0, land), page(6, 4, 5, land)],  # comes late, is a copy, is still in time
        [page(7, 5, 11, land), page(8, 3, 5.5, report)],
    ]
    source, out, state = (str(tmp_path / n) for n in ("source", "out", "state"))
    seen = []
    for rows in batches:
        full = [tuple(r.get(f.name) for f in schemas.PORTAL_PAGES) for r in rows]
        spark.createDataFrame(full, schemas.PORTAL_PAGES).coalesce(1).write.mode("append").parquet(source)
        ingest.start_capture_session_stream(spark, source, out, state).awaitTermination()
        seen.append({r["session_id"]: r["report_arrived_at"] for r in ingest.read_unfinished_sessions(spark, out).collect()})
    late = start + dt.timedelta(hours=7)
    assert seen == [{}, {1: late, 3: None}, {1: late, 4: None}]


def test_survival_curve(spark):
    ages = [("x", 5, True), ("x", 5, False), ("x", 9, True), ("x", 2, False), ("y", 4, False), ("z", 1, True)]
    got = market_jobs.survival_curve(spark.createDataFrame(ages, "town string, days long, is_delisted boolean"), "town")
    assert sorted(map(tuple, got.collect())) == [("x", 5, 3, 1, pytest.approx(2 / 3)), ("x", 9, 1, 1, 0.0), ("z", 1, 1, 1, 0.0)]
    assert got.select(F.max("share_left")).first()[0] <= 1


def test_price_cut_forecast_learns_from_the_past_alone(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for k in range(120):
        listed, price, habit = rng.randrange(100), 500_000, 60 if k % 2 else 10**6  # half of the sellers cut every 60 days
        for day in range(listed, 180, 6):
            asked = price - 5_000 * ((day - listed) // habit)
            rows.append({"ml_num": str(k), "last_price": str(asked), "days_on_mkt": str(day - listed), "day": str(dt.date(2026, 1, 1) + dt.timedelta(day))})
    forecast = lambda rows, name: {r["ml_num"]: tuple(r) for r in market_jobs.price_cut_forecast(spark, history(spark, tmp_path / name, [dict(r) for r in rows]), "2026-05-29").collect()}
    whole = forecast(rows, "whole")
    assert whole == forecast([r for r in rows if r["day"] <= "2026-05-29"], "past")
    assert len(whole) == 120 and all(0 <= chance <= 1 for _, _, chance in whole.values())
    error = base = 0.0
    later = {m: [int(r["last_price"]) for r in rows if r["ml_num"] == m and "2026-05-29" < r["day"] <= "2026-06-28"] for m in whole}
    fell = {m: float(min(prices) < whole[m][1]) for m, prices in later.items() if prices}
    share = sum(fell.values()) / len(fell)
    for m, outcome in fell.items():
        error, base = error + (whole[m][2] - outcome) ** 2, base + (share - outcome) ** 2
    assert error < 0.9 * base
