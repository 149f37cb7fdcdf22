"""Readers for the portal archive, the mailbox export and the snapshot table.

Every reader applies the declared schema instead of inferring one, so a
file written with a drifting schema fails loudly instead of silently changing
column types, and Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docharvest import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_portal_pages(spark: SparkSession, path: str) -> DataFrame:
    """Captured portal pages: one row per capture; copies share a page_id."""
    return spark.read.schema(schemas.PORTAL_PAGES).parquet(path)


def read_mail_messages(spark: SparkSession, path: str) -> DataFrame:
    """Mailbox export: raw URL-safe base64 RFC 822 messages plus metadata."""
    return spark.read.schema(schemas.MAIL_MESSAGES).parquet(path)


def read_listing_history(spark: SparkSession, path: str) -> DataFrame:
    """Stored listing snapshots: ``snapshot_date`` plus 70 text fields."""
    return spark.read.schema(schemas.LISTING_HISTORY).parquet(path)


def read_agent_senders(spark: SparkSession, path: str) -> DataFrame:
    """Agents whose mail carries portal login links (a small dimension)."""
    return spark.read.schema(schemas.AGENT_SENDERS).parquet(path)


def scan_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Page archive with the columns of a portal-page table.

    ``fmt='parquet'`` reads such a table; ``fmt='html'`` reads a folder of
    saved ``.html`` files, one page per file: its path is the URL, a hash of
    that the page id, and the file's time the time of capture.
    """
    from pyspark.sql import functions as F

    if fmt == "parquet":
        return read_portal_pages(spark, path)
    if fmt == "html":
        df = spark.read.text(path, wholetext=True, pathGlobFilter="*.html")
        known = {
            "page_id": F.xxhash64("_metadata.file_path"),
            "url": F.col("_metadata.file_path"),
            "captured_at": F.col("_metadata.file_modification_time"),
            "arrived_at": F.col("_metadata.file_modification_time"),
            "http_status": F.lit(200),
            "html": F.col("value"),
        }
        return df.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.PORTAL_PAGES])
    raise ValueError(f"unknown page format: {fmt}")


def read_saved_pages(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """Saved ``.html`` files as captured pages; ``index (file, page_id, url)`` names the page of each.

    ``file`` is a name within ``folder``.  Files that aren't in the index are no pages.
    """
    from pyspark.sql import functions as F

    files = scan_pages(spark, folder, "html").drop("page_id").withColumnRenamed("url", "path")
    named = files.withColumn("file", F.regexp_extract("path", r"([^/]*)\z", 1))
    known = index.select("file", "page_id", "url")
    return named.join(known, "file").select(*[f.name for f in schemas.PORTAL_PAGES])


def scan_messages(
    spark: SparkSession, path: str, mailbox: str | None = None, label: str | None = None
) -> DataFrame:
    """Mailbox export, optionally narrowed to one mailbox and/or one label.

    Both predicates are plain column filters, so the mailbox one reaches the
    Parquet scan as a pushed filter.
    """
    from pyspark.sql import functions as F

    df = read_mail_messages(spark, path)
    if mailbox is not None:
        df = df.where(F.col("mailbox") == mailbox)
    if label is not None:
        df = df.where(F.array_contains("labels", label))
    return df
