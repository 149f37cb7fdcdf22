"""The listing and mail jobs against plain-Python restatements of their rules."""

import os

import pytest

import brute_force as bf
from compare import expected_records
from docharvest.operators.records import TEXT_FIELDS
from docharvest.plans import listing_jobs, mail_jobs, snapshot_jobs
from docharvest.schemas import BUILDING_FIELDS, FEATURE_FIELDS, ROOM_FIELDS, SNAPSHOT_FIELDS

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_records_match_plain_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = {}
    for key, (rec, _) in expected_records(spark, tables).items():
        errors = [n for n in SNAPSHOT_FIELDS if rec[n] is None]
        want[key] = (
            rec["last_price"], rec["original_lp"], rec["days_on_mkt"],
            rec["image_urls"] or [], [rec[n] for n in TEXT_FIELDS], errors,
        )
    got = {
        (r.page_id, r.listing_no): (r.last_price, r.original_lp, r.days_on_mkt, r.image_urls, r.text_fields, r.errors)
        for r in listing_jobs.listing_records_typed(spark, tables).collect()
    }
    assert set(got) == set(want)
    wrong = [k for k in want if got[k] != want[k]]
    assert not wrong, (wrong[:3], [(got[k], want[k]) for k in wrong[:1]])


def test_errors_and_staging_hold_every_listing_once(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    records = {key: rec for key, (rec, _) in expected_records(spark, tables).items()}
    failed = {k: [n for n in SNAPSHOT_FIELDS if r[n] is None] for k, r in records.items()}
    errors = {(r.page_id, r.listing_no): r.errors for r in listing_jobs.listing_extraction_errors(spark, tables).collect()}
    assert errors == {k: names for k, names in failed.items() if names}
    for day in ("2026-01-01", "2026-01-02"):  # the second load replaces the first
        staged = snapshot_jobs.staging_reload(spark, tables, day, str(tmp_path / "staging")).collect()
        assert {str(r.snapshot_date) for r in staged} == {day}
        want = {k: bf.stored_values(records[k], SNAPSHOT_FIELDS) for k, names in failed.items() if not names}
        assert len(staged) == len(want) and {(r.page_id, r.listing_no): r.fields for r in staged} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_rows_match_plain_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = {}
    for key, (rec, captured_at) in expected_records(spark, tables).items():
        if any(rec[n] is None for n in SNAPSHOT_FIELDS):
            continue
        values = bf.stored_values(rec, SNAPSHOT_FIELDS)
        want[key] = (captured_at.date(), values[SNAPSHOT_FIELDS.index("ml_num")], values)
    got = {
        (r.page_id, r.listing_no): (r.snapshot_date, r.ml_num, r.fields)
        for r in snapshot_jobs.snapshot_backfill(spark, tables).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_mail_token_links_match_plain_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    sender = "<renve.dorri@brightkey-homes.example>"
    base = "https://members.mlsportal.example/cc2/account/tokenlogin?token="
    want = sorted(bf.token_links(tables, sender, base))
    got = sorted(tuple(r) for r in mail_jobs.mail_token_links(spark, tables, sender, base).collect())
    assert got == want


def _listings_with_url(tables):
    out = {}
    for page_id, url, _, _, html in bf.report_pages(tables):
        for listing in bf.page_listings(html):
            out.setdefault((page_id, listing["listing_no"]), (listing, url))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_listing_job_matches_plain_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    listings = _listings_with_url(tables)
    recs = {k: bf.listing_record(l, url) for k, (l, url) in listings.items()}

    def rows(job):
        return {(r[0], r[1]): tuple(r[2:]) for r in job(spark, tables).collect()}

    assert rows(listing_jobs.listing_spans) == {k: (len(l["tables"]),) for k, (l, _) in listings.items()}
    ids = {k: (l["tables"][1]["first_div_id"] if len(l["tables"]) > 1 else None,) for k, (l, _) in listings.items()}
    assert rows(listing_jobs.listing_ids) == ids
    offsets = {}
    for k, (l, url) in listings.items():
        t = l["text"].lower()
        offsets[k] = (int("virtual" in t and "tour" in t and url != bf.EXEMPT),)
    assert rows(listing_jobs.listing_layout_offsets) == offsets
    for job, names in (
        (listing_jobs.listing_room_fields, ROOM_FIELDS),
        (listing_jobs.listing_building_fields, BUILDING_FIELDS),
        (listing_jobs.listing_feature_fields, FEATURE_FIELDS),
        (listing_jobs.listing_box_fields, [n for n, _ in bf.BOX]),
    ):
        assert rows(job) == {k: tuple(r[n] for n in names) for k, r in recs.items()}, job.__name__
    assert rows(listing_jobs.listing_photo_counts) == {k: (bf.photo_count(l),) for k, (l, _) in listings.items()}
    photos = set()
    for k, r in recs.items():
        for i, url in enumerate(r["image_urls"] or []):
            photos.add((k[0], k[1], i + 1, url))
    assert {tuple(r) for r in listing_jobs.listing_photo_urls(spark, tables).collect()} == photos


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_daily(spark, data_root, folder):
    import collections

    tables = os.path.join(data_root, folder)
    counts = collections.defaultdict(lambda: [0, 0])
    for key, (rec, captured_at) in expected_records(spark, tables).items():
        day = counts[captured_at.date()]
        day[0] += 1
        day[1] += any(rec[n] is None for n in SNAPSHOT_FIELDS)
    got = {r.day: (r.listings, r.quarantined, r.quarantine_rate)
           for r in listing_jobs.listing_quarantine_daily(spark, tables).collect()}
    assert got == {d: (n, q, q / n) for d, (n, q) in counts.items()}
