"""Structured Streaming jobs over arriving page captures and mail exports.

They all read a folder of Parquet files as a file stream with the table's
declared schema, keep their progress (offsets, de-duplication and window
state) in a checkpoint folder, and write each micro-batch into its own
``batch_id=<n>`` folder with overwrite semantics.  A micro-batch that is
replayed after a failure therefore replaces its own output instead of adding
to it, which gives exactly-once results across stops and restarts.

Stopping is safe at any point: restarting with the same checkpoint resumes
after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docharvest import schemas
from docharvest.functions.rows import utc_date
from docharvest.operators import records
from docharvest.operators.fields import PHOTO_BASE_URL, with_layout_offset
from docharvest.operators.mail import (
    DEFAULT_LOGIN_URL,
    DEFAULT_SENDER,
    decode_messages,
    filter_by_sender,
    latest_exports,
    with_token_link,
)
from docharvest.operators.partitioning import MESSAGES_PER_TASK, spread
from docharvest.operators.pages import LANDING_TITLE, LEGACY_REPORT_URL, REPORT_TITLE, explode_listings, page_title, report_pages

def _stream(spark: SparkSession, schema, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- listing snapshots -------------------------------------------------------
def start_listing_snapshot_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    exempt_url: str = LEGACY_REPORT_URL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the listing rows of newly arrived report pages.

    Rows go to ``output_dir/rows`` (page_id, listing_no, snapshot_date and the
    70 fields as columns; snapshot_date is the UTC capture day) and listings
    with extraction errors to ``output_dir/quarantine``.  The ids of processed
    pages are kept in ``output_dir/pages``, so a page counts once however late
    it comes again.
    """
    pages = _stream(spark, schemas.PORTAL_PAGES, source_dir, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = report_pages(spread(batch)).dropDuplicates(["page_id"])
        if batch_id > 0:  # a replayed batch meets its own ids only in its own folder, which it replaces
            done = batch.sparkSession.read.schema("page_id long, batch_id long").parquet(f"{output_dir}/pages")
            fresh = fresh.join(done.where(F.col("batch_id") < batch_id), "page_id", "left_anti")
        ids = _batch_path(f"{output_dir}/pages", batch_id)
        fresh.select("page_id").write.mode("overwrite").parquet(ids)
        listings = explode_listings(fresh, carry=("url", "captured_at"))
        listings = with_layout_offset(listings, exempt_url)
        recs = records.typed_records(listings, PHOTO_BASE_URL, keep=["captured_at"])
        recs = recs.persist()
        rows = records.snapshot_rows(recs, utc_date("captured_at"))
        stored = records.fields_to_columns(rows, keep=("page_id", "listing_no", "snapshot_date"))
        stored.write.mode("overwrite").parquet(_batch_path(f"{output_dir}/rows", batch_id))
        records.quarantine_rows(recs).write.mode("overwrite").parquet(
            _batch_path(f"{output_dir}/quarantine", batch_id)
        )
        recs.unpersist()

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_listing_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows written so far, as ``page_id, listing_no, snapshot_date, ml_num, fields``."""
    rows = spark.read.parquet(f"{output_dir}/rows")
    return records.columns_to_fields(rows, keep=("page_id", "listing_no", "snapshot_date", "ml_num"))


# -- mail token links --------------------------------------------------------
def start_mail_token_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    base_url: str = DEFAULT_LOGIN_URL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Store sender and login link of each newly exported message.

    Every export is stored with its time: only ``read_mail_token_output`` can
    tell which one is the latest, however late an export arrives.
    """
    msgs = _stream(spark, schemas.MAIL_MESSAGES, source_dir, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(
            spread(batch, rows_per_task=MESSAGES_PER_TASK), keep=["mailbox", "msg_id", "received_at", "exported_at"], columns=["decoded", "from_header", "date_header", "hrefs"]
        )
        linked = with_token_link(decoded, F.lit(base_url)).select(
            "mailbox", "msg_id", "received_at", "exported_at", "decoded", "from_header", "date_header", "token", "link"
        )
        linked.write.mode("overwrite").parquet(_batch_path(output_dir, batch_id))

    writer = msgs.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_mail_token_output(spark: SparkSession, output_dir: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Login links of the messages from ``sender``, by each message's latest export."""
    kept = filter_by_sender(latest_exports(spark.read.parquet(output_dir).drop("batch_id")), sender)
    return kept.select("mailbox", "msg_id", "received_at", "date_header", "token", "link")


# -- hourly mail volume ------------------------------------------------------
def start_mail_volume_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "30 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct messages per mailbox and UTC hour of receipt.

    Window state is kept until the watermark on ``received_at`` passes the
    window end plus ``lateness``, so rows exported that late still count.
    Re-exports are removed before the count, with one small state row per
    message, so a busy mailbox's state is spread over all tasks.  Output is in update mode: every micro-batch writes the
    windows it changed, and the newest batch holds a window's final count.
    """
    msgs = _stream(spark, schemas.MAIL_MESSAGES, source_dir, max_files_per_trigger)
    # Exports of a message may differ in their time of receipt: one of each hour counts.
    hour = F.date_trunc("hour", "received_at").alias("received_at")
    counted = (
        msgs.select("mailbox", "msg_id", hour)
        .withWatermark("received_at", lateness)
        .where("msg_id is not null")
        .dropDuplicates(["mailbox", "msg_id", "received_at"])
        .groupBy("mailbox", F.window("received_at", "1 hour").alias("w"))
        .agg(F.count("*").alias("message_count"))
        .select(
            "mailbox",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "message_count",
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(output_dir, batch_id))

    writer = (
        counted.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def read_mail_volume_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Final count per (mailbox, window): the one written by the newest batch."""
    out = spark.read.parquet(output_dir)
    latest = out.groupBy("mailbox", "window_start").agg(
        F.max_by(F.struct("window_end", "message_count"), F.col("batch_id")).alias("r")
    )
    return latest.select("mailbox", "window_start", "r.window_end", "r.message_count")


# -- unfinished capture sessions -----------------------------------------------
def start_capture_session_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Note when the landing and report pages of each capture session arrive.

    Every micro-batch adds one small row per session that it has pages of, so
    pages that come late or twice need no state of their own.
    ``read_unfinished_sessions`` tells at any time which sessions are overdue.
    """
    pages = _stream(spark, schemas.PORTAL_PAGES, source_dir, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        title = F.when(F.col("http_status") == 200, page_title("html"))
        narrow = batch.select("session_id", "page_id", "account", "arrived_at", title.alias("title"))
        landing = F.when(F.col("title") == LANDING_TITLE, F.struct("arrived_at", "page_id", "account"))
        report = F.when(F.col("title") == REPORT_TITLE, F.col("arrived_at"))
        seen = narrow.groupBy("session_id").agg(F.min(landing).alias("landing"), F.min(report).alias("report_at"), F.max("arrived_at").alias("newest"))
        seen.write.mode("overwrite").parquet(_batch_path(output_dir, batch_id))

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_unfinished_sessions(spark: SparkSession, output_dir: str, wait_hours: float = 6) -> DataFrame:
    """Sessions whose landing page wasn't followed by a report page within ``wait_hours``.

    Time is that of the newest page so far.  ``report_arrived_at`` is filled once
    the report page comes after all; sessions still within their time are left out.
    """
    seen = spark.read.parquet(output_dir)
    sessions = seen.where("session_id is not null").groupBy("session_id").agg(F.min("landing").alias("landing"), F.min("report_at").alias("report_at"))
    due = F.timestamp_micros(F.unix_micros("landing.arrived_at") + int(wait_hours * 3_600_000_000)).alias("due_at")
    dated = sessions.where("landing is not null").select("session_id", "landing.*", "report_at", due)
    now = F.broadcast(seen.agg(F.max("newest").alias("now")))
    overdue = dated.crossJoin(now).where("due_at <= now and (report_at is null or report_at > due_at)")
    return overdue.select("session_id", F.col("page_id").alias("landing_page_id"), "account", "due_at", F.col("report_at").alias("report_arrived_at"))
