"""Streaming jobs: restart from the checkpoint adds nothing and loses nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from docharvest.plans import mail_jobs
from docharvest.sources.tables import read_mail_messages
from docharvest.streaming import ingest


def _stage(df, order_col, folder, slices):
    lo, hi = df.agg(F.min(F.unix_micros(order_col)), F.max(F.unix_micros(order_col))).first()
    bucket = F.floor((F.unix_micros(order_col) - F.lit(lo)) * F.lit(slices) / F.lit(hi - lo + 1))
    for i in range(slices):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def test_mail_token_stream_restarts_without_loss_or_repeats(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, chk = f"{base}/source", f"{base}/out", f"{base}/chk"
    msgs = read_mail_messages(spark, os.path.join(tables, "mail_messages.parquet"))
    _stage(msgs, "exported_at", source, 4)

    ingest.start_mail_token_stream(spark, source, out, chk, max_files_per_trigger=1).awaitTermination()
    first = sorted(ingest.read_mail_token_output(spark, out).collect())
    # a rerun on the same checkpoint with no new files adds no rows
    ingest.start_mail_token_stream(spark, source, out, chk, max_files_per_trigger=1).awaitTermination()
    again = sorted(ingest.read_mail_token_output(spark, out).collect())
    assert first == again

    batch = mail_jobs.mail_token_links(spark, tables)
    received = mail_jobs.decoded_messages(spark, tables).select("mailbox", "msg_id", "received_at")
    want = batch.join(received, ["mailbox", "msg_id"]).select(
        "mailbox", "msg_id", "received_at", "date_header", "token", "link"
    )
    assert [tuple(r) for r in first] == sorted(tuple(r) for r in want.collect())
