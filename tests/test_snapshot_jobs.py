"""Snapshot maintenance jobs against plain-Python expectations, on a run
date that already has rows in the stored history."""

import collections
import os
import re

import duckdb
import pytest

import brute_force as bf
from compare import expected_records
from docharvest.plans import snapshot_jobs
from docharvest.schemas import SNAPSHOT_FIELDS

COLS = ", ".join(SNAPSHOT_FIELDS)


def _history(tables):
    return duckdb.execute(
        f"SELECT snapshot_date, {COLS} FROM '{tables}/listing_history.parquet'"
    ).fetchall()


def _run_rows(spark, tables):
    """(page_id, listing_no) -> stored values of error-free listings."""
    whole = {k: r for k, (r, _) in expected_records(spark, tables).items() if all(r[n] is not None for n in SNAPSHOT_FIELDS)}
    return {k: bf.stored_values(r, SNAPSHOT_FIELDS) for k, r in whole.items()}


def _num(v):
    return int(v) if v is not None and re.fullmatch(r"[0-9]+", v) else None


def _least(a, b):
    present = [x for x in (a, b) if x is not None]
    return min(present) if present else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root, spark):
    tables = os.path.join(data_root, request.param)
    history = _history(tables)
    run_date = max(r[0] for r in history)
    return tables, history, run_date, _run_rows(spark, tables)


def test_partition_rerun_replaces_only_the_run_date(spark, case):
    tables, history, run_date, rows = case
    want = collections.Counter(
        (r[0], r[SNAPSHOT_FIELDS.index("ml_num") + 1], tuple(r[1:])) for r in history if r[0] != run_date
    )
    for values in rows.values():
        want[(run_date, values[SNAPSHOT_FIELDS.index("ml_num")], tuple(values))] += 1
    got = collections.Counter(
        (r.snapshot_date, r.ml_num, tuple(r.fields))
        for r in snapshot_jobs.snapshot_partition_rerun(spark, tables, run_date=run_date).collect()
    )
    assert got == want


def test_current_upsert(spark, case):
    tables, history, run_date, rows = case
    target = {}
    for r in sorted(history, key=lambda r: (-r[0].toordinal(), r[1:])):
        ml = r[SNAPSHOT_FIELDS.index("ml_num") + 1]
        target.setdefault(ml, (r[0], tuple(r[1:])))
    source = {}
    for key in sorted(rows):
        ml = rows[key][SNAPSHOT_FIELDS.index("ml_num")]
        source.setdefault(ml, (run_date, tuple(rows[key])))
    want = dict(target)
    want.update(source)
    got = {
        r.ml_num: (r.snapshot_date, tuple(r.fields))
        for r in snapshot_jobs.listing_current_upsert(spark, tables, run_date=run_date).collect()
    }
    assert got == want


def test_run_diff(spark, case):
    tables, history, run_date, rows = case
    earlier = [r for r in history if r[0] < run_date]
    prev_day = max(r[0] for r in earlier)
    lp = SNAPSHOT_FIELDS.index("last_price")
    ml_i = SNAPSHOT_FIELDS.index("ml_num")
    prev, cur = {}, {}
    for r in earlier:
        if r[0] == prev_day:
            ml = r[ml_i + 1]
            prev[ml] = _least(prev.get(ml), _num(r[lp + 1]))
    for values in rows.values():
        ml = values[ml_i]
        cur[ml] = _least(cur.get(ml), _num(values[lp]))
    want = {}
    for ml in set(prev) | set(cur):
        a, b = prev.get(ml), cur.get(ml)
        if ml not in prev:
            status = "new"
        elif ml not in cur:
            status = "gone"
        elif a is not None and b is not None and a != b:
            status = "repriced"
        else:
            status = "same"
        want[ml] = (status, a, b)
    got = {
        r.ml_num: (r.status, r.previous_price, r.current_price)
        for r in snapshot_jobs.snapshot_run_diff(spark, tables, run_date=run_date).collect()
    }
    assert got == want
