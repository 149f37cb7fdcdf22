"""Snapshot jobs: from report pages to the date-partitioned snapshot table.

The flagship ``listing_snapshot`` job checks page titles, extracts every
listing, quarantines listings that cannot be stored whole, appends the rest
to the run date's partition and reads the partition back.  The other jobs
are the table's maintenance paths: a full backfill dated by capture day, an
idempotent partition rerun, a staging reload, a current-state merge and a
run-to-run diff.

Extraction output is written once per run to a folder below the session's
``spark.checkpoint.dir`` and re-read by every later step, so each page is
parsed once per run and a lost executor never forces a re-parse of
finished work.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.rows import row_digest, utc_date
from docharvest.functions.text import digits_to_long
from docharvest.operators import records
from docharvest.operators.history import latest_rows
from docharvest.operators.pages import LEGACY_REPORT_URL
from docharvest.plans.listing_jobs import typed_listing_records
from docharvest.schemas import SNAPSHOT_FIELDS
from docharvest.session import run_folder
from docharvest.sinks.snapshot_table import (
    append_snapshot,
    merge_current,
    overwrite_partitions,
    read_snapshot_table,
    reload_staging,
    write_quarantine,
    write_snapshot_table,
)
from docharvest.sources.tables import read_listing_history, read_saved_pages, table_path

log = logging.getLogger(__name__)

SNAPSHOT_OUTPUT = ["page_id", "listing_no", "snapshot_date", "ml_num", "fields"]


def extract_run_records(
    spark: SparkSession, tables_dir: str, folder: str, exempt_url: str = LEGACY_REPORT_URL, pages: DataFrame | None = None
) -> DataFrame:
    """Typed records of every report-page listing, written to ``folder`` once
    and read back, with each page's ``captured_at``."""
    rec = typed_listing_records(spark, tables_dir, exempt_url=exempt_url, carry=("url", "captured_at"), pages=pages)
    path = f"{folder}/records"
    rec.write.parquet(path)
    return spark.read.parquet(path)


def default_run_date() -> dt.date:
    """A run is dated by the day it runs, in UTC."""
    return dt.datetime.now(dt.timezone.utc).date()


def _run_rows(recs: DataFrame, run_date) -> DataFrame:
    return records.snapshot_rows(recs, F.lit(run_date).cast("date"))


def listing_snapshot(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date | str | None = None,
    table: str | None = None,
    exempt_url: str = LEGACY_REPORT_URL,
    quarantine: str | None = None,
    pages: DataFrame | None = None,
) -> DataFrame:
    """Report pages to one dated 70-field row per listing, appended to the
    run date's partition of the snapshot table.

    ``table`` defaults to a fresh folder of this run; listings with
    extraction errors are appended to ``quarantine`` (default
    ``<run folder>/quarantine``).  ``pages``, such as saved files read with
    ``scan_pages``, replaces the archive in ``tables_dir``.  Returns the
    appended rows with their page and listing numbers.
    """
    folder = run_folder(spark, "listing_snapshot")
    recs = extract_run_records(spark, tables_dir, folder, exempt_url, pages)
    if run_date is None:
        run_date = default_run_date()
    rows = _run_rows(recs, run_date)
    write_quarantine(records.quarantine_rows(recs), quarantine or f"{folder}/quarantine")
    append_snapshot(records.fields_to_columns(rows), table or f"{folder}/listing_snapshots", run_date)
    return rows.select(*SNAPSHOT_OUTPUT)


def snapshot_backfill(
    spark: SparkSession, tables_dir: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Rebuild the snapshot table from the whole archive, each page dated by
    its UTC capture day, replacing any earlier backfill output."""
    folder = run_folder(spark, "snapshot_backfill")
    recs = extract_run_records(spark, tables_dir, folder)
    rows = records.snapshot_rows(recs, utc_date("captured_at"))
    write_quarantine(records.quarantine_rows(recs), quarantine or f"{folder}/quarantine")
    write_snapshot_table(records.fields_to_columns(rows), table or f"{folder}/listing_snapshots")
    return rows.select(*SNAPSHOT_OUTPUT)


def staging_reload(
    spark: SparkSession, tables_dir: str, run_date=None, staging: str | None = None
) -> DataFrame:
    """Empty the staging table and load exactly this run's listing rows."""
    folder = run_folder(spark, "staging_reload")
    recs = extract_run_records(spark, tables_dir, folder)
    if run_date is None:
        run_date = default_run_date()
    rows = _run_rows(recs, run_date)
    staged = records.fields_to_columns(rows, keep=("page_id", "listing_no", "snapshot_date"))
    path = staging or f"{folder}/staging"
    reload_staging(staged, path)
    loaded = spark.read.parquet(path)
    return records.columns_to_fields(loaded, keep=("page_id", "listing_no", "snapshot_date", "ml_num")).select(
        *SNAPSHOT_OUTPUT
    )


def import_history(history: DataFrame, table: str) -> None:
    """Load stored history rows into a partitioned snapshot table."""
    write_snapshot_table(history, table)


def snapshot_partition_rerun(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Rerun a day's snapshot: the run date's partition is replaced, every
    other partition stays as it was.  Returns the whole table afterwards."""
    folder = run_folder(spark, "snapshot_partition_rerun")
    table = f"{folder}/listing_snapshots"
    import_history(read_listing_history(spark, table_path(tables_dir, "listing_history")), table)
    recs = extract_run_records(spark, tables_dir, folder)
    if run_date is None:
        run_date = default_run_date()
    new_rows = records.fields_to_columns(_run_rows(recs, run_date))
    overwrite_partitions(new_rows, table, run_date)
    return records.columns_to_fields(read_snapshot_table(spark, table))


def current_from_history(history: DataFrame) -> DataFrame:
    """Current state: each listing's latest stored row (ties: smallest row)."""
    return latest_rows(history)


def listing_current_upsert(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Merge a day's snapshot into a one-row-per-listing current table."""
    folder = run_folder(spark, "listing_current_upsert")
    history = read_listing_history(spark, table_path(tables_dir, "listing_history"))
    current_from_history(history).write.parquet(f"{folder}/current/v0")
    recs = extract_run_records(spark, tables_dir, folder)
    if run_date is None:
        run_date = default_run_date()
    run_rows = _run_rows(recs, run_date)
    first = run_rows.groupBy("ml_num").agg(
        F.min_by(F.struct("snapshot_date", "fields"), F.struct("page_id", "listing_no")).alias("r")
    )
    source = records.fields_to_columns(
        first.select(F.col("r.snapshot_date").alias("snapshot_date"), F.col("r.fields").alias("fields"))
    )
    merged = f"{folder}/current/v1"
    merge_current(spark.read.parquet(f"{folder}/current/v0"), source).write.parquet(merged)
    return records.columns_to_fields(spark.read.parquet(merged), keep=("ml_num", "snapshot_date"))


def snapshot_run_diff(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """New, gone, repriced and unchanged listings between the latest stored
    snapshot before the run date and the run's extracted listings."""
    folder = run_folder(spark, "snapshot_run_diff")
    recs = extract_run_records(spark, tables_dir, folder)
    if run_date is None:
        run_date = default_run_date()
    history = read_listing_history(spark, table_path(tables_dir, "listing_history"))
    before = history.where(F.col("snapshot_date") < F.lit(run_date).cast("date"))
    previous_day = before.agg(F.max("snapshot_date").alias("d")).first()["d"]
    previous = (
        before.where(F.col("snapshot_date") == F.lit(previous_day))
        .groupBy("ml_num")
        .agg(F.min(digits_to_long(F.col("last_price"))).alias("previous_price"))
    )
    current = (
        _run_rows(recs, run_date)
        .select("ml_num", F.col("fields")[SNAPSHOT_FIELDS.index("last_price")].alias("last_price"))
        .groupBy("ml_num")
        .agg(F.min(digits_to_long(F.col("last_price"))).alias("current_price"))
    )
    prev = previous.withColumn("_p", F.lit(True))
    cur = current.withColumn("_c", F.lit(True))
    both = prev.join(cur, "ml_num", "full_outer")
    status = (
        F.when(F.col("_p").isNull(), "new")
        .when(F.col("_c").isNull(), "gone")
        .when(F.col("previous_price") != F.col("current_price"), "repriced")
        .otherwise("same")
    )
    return both.select("ml_num", status.alias("status"), "previous_price", "current_price")


#: What identifies a listing's rows of one day.
PAIR = ["ml_num", "snapshot_date"]


def _distinct_values(rows: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """``(ml_num, snapshot_date, field, side, value)``: each field's different values in ``rows`` of some ``pairs``."""
    fields = [c for c in SNAPSHOT_FIELDS if c != "ml_num"]
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])).alias("f")
    return rows.join(pairs, PAIR, "left_semi").select(*PAIR, named).select(*PAIR, "f.*", F.lit(side).alias("side")).distinct()


def compared_pairs(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Listings and days that two snapshot tables both have, and whether their rows are the ``same``.

    Digests stand for whole rows, so only pairs that differ need a look at their
    fields.
    """
    sides = []
    for side, rows in (("stored", stored), ("fresh", fresh)):
        digests = rows.select(*PAIR, row_digest(rows, SNAPSHOT_FIELDS).alias("digest")).distinct()
        sides.append(digests.withColumn("stored", F.lit(side == "stored")))
    each = sides[0].union(sides[1]).groupBy(*PAIR, "digest").agg(F.bool_or("stored").alias("stored"), F.bool_or(~F.col("stored")).alias("fresh"))
    pairs = each.groupBy(*PAIR).agg(F.bool_and(F.col("stored") & F.col("fresh")).alias("same"), F.bool_or("stored").alias("stored"), F.bool_or("fresh").alias("fresh"))
    return pairs.where("stored and fresh").select(*PAIR, "same")


def snapshot_reextraction_audit(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """Stored fields that a fresh extraction of the same day's pages reads differently.

    One row per listing, day and field whose sets of values differ.  How many
    listings and days were compared is written to ``report`` (default: a folder
    of this run) and logged, so that an empty result can be told from a run
    that had nothing to compare.
    """
    folder = run_folder(spark, "snapshot_reextraction_audit")
    recs = extract_run_records(spark, tables_dir, folder)
    fresh = records.fields_to_columns(records.snapshot_rows(recs, utc_date("captured_at")))
    stored = read_listing_history(spark, table_path(tables_dir, "listing_history"))
    compared_pairs(stored, fresh).write.parquet(f"{folder}/pairs")
    compared = spark.read.parquet(f"{folder}/pairs")
    counts = compared.agg(F.count("*").alias("compared_pairs"), F.count_if(~F.col("same")).alias("differing_pairs"))
    counts.write.mode("overwrite").parquet(report or f"{folder}/report")
    log.info("compared %d listings and days, %d of them differ", *counts.first())

    differing = compared.where("not same").select(*PAIR)
    values = _distinct_values(stored, differing, "stored").union(_distinct_values(fresh, differing, "fresh"))
    of = lambda side: F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("value")))).alias(f"{side}_values")
    sets = values.groupBy(*PAIR, "field").agg(of("stored"), of("fresh"))
    return sets.where(F.col("stored_values") != F.col("fresh_values"))


def saved_pages_snapshot(spark: SparkSession, folder: str, index: DataFrame, run_date: dt.date | str | None = None, exempt_url: str = LEGACY_REPORT_URL, **tables: str) -> DataFrame:
    """Listing rows of a folder of saved report pages, appended to the snapshot table.

    ``index (file, page_id, url)`` names each ``.html`` file's page.  ``tables`` are the
    ``table`` and ``quarantine`` of ``listing_snapshot``.
    """
    return listing_snapshot(spark, folder, run_date, exempt_url=exempt_url, pages=read_saved_pages(spark, folder, index), **tables)
