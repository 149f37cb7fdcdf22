"""Plan shapes that matter at scale, and the page/mail scan sources."""

import os
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docharvest.operators.history import latest_rows
from docharvest.operators.pages import LEGACY_REPORT_URL, LISTING_SCHEMA, arrow_schema, explode_listings, report_pages
from docharvest.operators.partitioning import spread
from docharvest.operators.python_tasks import listing_batches
from docharvest.plans import snapshot_jobs
from docharvest.schemas import SNAPSHOT_FIELDS
from docharvest.sources.tables import read_portal_pages
from docharvest.plans import listing_jobs, mail_jobs
from docharvest.sources.tables import scan_messages, scan_pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_plan_has_one_python_step_and_no_hash_shuffle(spark, data_root):
    df = listing_jobs.listing_records_typed(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert plan.count("MapInArrow") == 1
    # copies are removed in the scan, so no record is shuffled by key
    assert "hashpartitioning" not in plan
    # the scan reads only what the parser and the filters need
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("account", "arrived_at", "session_id"):
        assert unused not in scan


def test_raw_messages_never_cross_a_key_shuffle(spark, data_root):
    df = mail_jobs.agent_token_links(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "raw" not in line


def test_scan_pages_from_saved_html_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = {
        "a.html": "<html><head><title>Customer Report</title></head><body><span id='L0'></span></body></html>",
        "b.html": "<html><head><title>Dashboard | Agent Hub</title></head></html>",
    }
    for name, html in pages.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(html)
    df = scan_pages(spark, folder, fmt="html")
    rows = {os.path.basename(r.url): r for r in df.collect()}
    assert set(rows) == set(pages)
    assert rows["a.html"].html == pages["a.html"]
    assert rows["a.html"].page_id != rows["b.html"].page_id


def test_scan_messages_narrows_by_mailbox_and_label(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "mail_messages.parquet")
    everything = scan_messages(spark, path)
    box = everything.select("mailbox").first()[0]
    narrowed = scan_messages(spark, path, mailbox=box, label="UNREAD")
    expected = everything.where((F.col("mailbox") == box) & F.array_contains("labels", "UNREAD"))
    assert narrowed.count() == expected.count() > 0
    formatted = spark._jvm.PythonSQLUtils.explainString(narrowed._jdf.queryExecution(), "formatted")
    pushed = next(l for l in formatted.splitlines() if l.startswith("PushedFilters"))
    assert "EqualTo(mailbox," in pushed


def test_command_line_runs_a_job(data_root):
    import subprocess
    import sys
    from pathlib import Path

    from docharvest.cli import jobs

    assert {"listing_snapshot", "mail_token_links", "county_town_rollup"} <= set(jobs())
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run(
        [sys.executable, "-m", "docharvest", "county_town_rollup", os.path.join(data_root, "sf0.001"), "--out", out],
        cwd=root, capture_output=True, text=True, timeout=600,
        env={**os.environ, "PYTHONPATH": str(root)},
    )
    assert done.returncode == 0, done.stderr[-2000:]
    import duckdb

    assert duckdb.execute(f"SELECT count(*) FROM '{out}/*.parquet'").fetchone()[0] > 0


def test_copy_fallback_gives_the_same_listings(spark, data_root, monkeypatch):
    from docharvest.operators import pages as pages_module

    tables = os.path.join(data_root, "odd")  # holds a capture stored twice
    scan_level = sorted(listing_jobs.listing_records_typed(spark, tables).collect())
    monkeypatch.setattr(pages_module, "MAX_COPY_KEYS", 0)
    fallback = listing_jobs.listing_records_typed(spark, tables)
    assert "hashpartitioning" in _plan(fallback)  # copies now removed from the records
    assert sorted(fallback.collect()) == scan_level


def test_reexport_fallback_gives_the_same_messages(spark, data_root, monkeypatch):
    from docharvest.operators import partitioning

    tables = os.path.join(data_root, "odd")  # holds re-exported messages
    scan_level = sorted(mail_jobs.decoded_messages(spark, tables).collect())
    exports = sorted(mail_jobs.message_export_dedup(spark, tables).select("mailbox", "msg_id", "exported_at").collect())
    monkeypatch.setattr(partitioning, "MAX_REPEATED_KEYS", 0)
    assert sorted(mail_jobs.decoded_messages(spark, tables).collect()) == scan_level
    fallback_exports = mail_jobs.message_export_dedup(spark, tables).select("mailbox", "msg_id", "exported_at")
    assert sorted(fallback_exports.collect()) == exports


def test_command_line_parameters_follow_the_job_signature():
    import pytest

    from docharvest.cli import _params, jobs

    available = jobs()
    assert _params(available["top_towns_per_county"], ["top=5"]) == {"top": 5}
    assert _params(available["listing_snapshot"], ["run_date=2026-06-30"]) == {"run_date": "2026-06-30"}
    with pytest.raises(SystemExit):
        _params(available["listing_snapshot"], ["no_such_parameter=1"])
    with pytest.raises(SystemExit):
        _params(available["listing_snapshot"], ["run_date"])


def test_saved_pages_give_the_same_snapshot_as_the_archive(spark, data_root):
    archive = read_portal_pages(spark, os.path.join(data_root, "sf0.001", "portal_pages.parquet"))
    page = report_pages(archive).where(F.col("url") != LEGACY_REPORT_URL).orderBy("page_id").first()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "page.html"), "w", newline="") as fh:
        fh.write(page.html)
    saved = snapshot_jobs.listing_snapshot(spark, folder, "2026-01-05", pages=scan_pages(spark, folder, fmt="html"))
    known = snapshot_jobs.listing_snapshot(spark, folder, "2026-01-05", pages=archive.where(F.col("page_id") == page.page_id))
    columns = ["listing_no", "snapshot_date", "ml_num", "fields"]
    got = sorted(map(tuple, saved.select(columns).collect()))
    assert got == sorted(map(tuple, known.select(columns).collect())) and got


def test_latest_row_of_a_listing(spark):
    rows = [("1", "2026-01-01", "z"), ("1", "2026-01-02", "b"), ("1", "2026-01-02", "a"), (None, "2026-01-01", "c"), ("2", None, "d")]
    history = spark.createDataFrame(rows, "ml_num string, day string, town string").withColumn("snapshot_date", F.to_date("day"))
    history = history.select("snapshot_date", *[F.col(c) if c in ("ml_num", "town") else F.lit("").alias(c) for c in SNAPSHOT_FIELDS])
    got = {(r.ml_num, r.town) for r in latest_rows(history).collect()}
    assert got == {("1", "a"), (None, "c"), ("2", "d")}


def test_rows_of_one_row_group_are_dealt_to_all_tasks(spark, tmp_path):
    path = str(tmp_path / "one_group")
    text = F.concat_ws("", *[F.sha2(F.concat("id", F.lit(k)).cast("string"), 512) for k in range(8)])
    spark.range(0, 3000, 1, 1).select("id", text.alias("text")).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        rows = spark.read.parquet(path)
        assert rows.rdd.getNumPartitions() > 8  # many splits, but one holds all rows
        sizes = [r["count"] for r in spread(rows).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 3000 and len(sizes) == 12 and max(sizes) <= 300


def test_page_parsers_hold_few_bytes_at_a_time(spark):
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20))
    pages = spark.createDataFrame([(1, "u", "<span id='L1'>a</span>")], "page_id long, url string, html string")
    explode_listings(pages)
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= 8 << 20
    schema = pa.schema([("page_id", pa.int64()), ("listing_no", pa.int32())])
    html = "".join(f"<span id='L{k}'>a</span>" for k in range(1, 1001))
    batch = pa.RecordBatch.from_pydict({"page_id": [1], "html": [html]})
    assert [len(b) for b in listing_batches(schema)([batch])] == [256, 256, 256, 232]


def test_long_listings_are_sent_back_in_small_batches():
    cell = "remark " * 30_000  # 210 kB, which the listing and both tables hold
    html = f"<span id='L1'><table><tr><td><table><tr><td>{cell}</td></tr></table></td></tr></table></span>"
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(40)), "html": [html] * 40})
    schema = arrow_schema(StructType([StructField("page_id", LongType()), *LISTING_SCHEMA]))
    batches = list(listing_batches(schema)([pages]))
    assert [i for b in batches for i in b.column("page_id").to_pylist()] == list(range(40))
    assert max(b.nbytes for b in batches) <= 16 << 20
