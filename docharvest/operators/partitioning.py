"""Partitioning helpers for the Python-backed steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Repeated keys broadcast at most when picking one row per key in the scan
# (key, order value and 16 bytes of row identity each, well under 100 MB).
MAX_REPEATED_KEYS = 2_000_000


# Rows that one task of a Python step takes, about: pages are long, messages short.
PAGES_PER_TASK = 250
MESSAGES_PER_TASK = 5_000
# More tasks than this cost more to plan than they save.
MAX_TASKS = 20_000

# Bytes that a Python worker is sent at a time.
BATCH_BYTES = 8 << 20


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to send at most ``BATCH_BYTES`` at a time.

    Spark's own bound of 64 MB holds for each of a task's batches on both
    sides, which long texts fill; small executors have no room for that.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def spread(df: DataFrame, scan: DataFrame | None = None, rows_per_task: int = PAGES_PER_TASK) -> DataFrame:
    """Give a Python step tasks of even size, whose number grows with the input.

    Files are split by size, but all rows of a Parquet row group go to one
    split, so many splits may be empty while one holds the whole table.  The
    rows of each split are counted (from the file footers); where they are
    uneven or too many for a task, rows are dealt out round-robin.  ``scan`` is
    the bare scan that ``df`` comes from: counting the rows of a plan with joins
    would run some of its stages.
    """
    splits = (df if scan is None else scan).select(F.spark_partition_id().alias("split")).groupBy("split").count()
    rows, largest = splits.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, min(-(-rows // rows_per_task), MAX_TASKS))
    return df.repartition(tasks) if largest * tasks > 2 * rows else df


def keep_one_per_key_in_scan(
    df: DataFrame, key: list[str], order: str | None = None, max_keys: int | None = None
) -> tuple[DataFrame, bool]:
    """Keep one stored row per ``key`` without shuffling the rows.

    ``df`` must come straight from a Parquet scan.  A narrow aggregation
    over the key, ``order`` and each row's position (file and row index)
    finds the keys stored more than once and the row to keep: the greatest
    ``order``, ties broken by position (copies that are identical may keep
    any).  That list is checked against ``max_keys`` (default
    ``MAX_REPEATED_KEYS``), broadcast and applied as a filter in the same
    scan.  Returns ``(rows, True)``, or ``(df, False)`` unchanged when too
    many keys repeat, in which case callers reduce to one row per key later.
    """
    if max_keys is None:
        max_keys = MAX_REPEATED_KEYS
    ident = F.struct(
        F.xxhash64(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    rank = F.struct(*([F.col(order)] if order else []), ident.alias("ident"))
    repeated = (
        df.select(*key, rank.alias("rank"))
        .groupBy(*key)
        .agg(F.count("*").alias("_n"), F.max("rank").alias("_best"))
        .where(F.col("_n") > 1)
        .select(*[F.col(k).alias(f"_k_{k}") for k in key], F.col("_best.ident").alias("_keep"))
    )
    n = repeated.count()
    if n == 0:
        return df, True
    if n > max_keys:
        return df, False
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key]
    flagged = df.withColumn("_ident", ident).join(F.broadcast(repeated), cond, "left")
    kept = flagged.where(F.col("_keep").isNull() | (F.col("_ident") == F.col("_keep")))
    return kept.drop("_ident", "_keep", *[f"_k_{k}" for k in key]), True
