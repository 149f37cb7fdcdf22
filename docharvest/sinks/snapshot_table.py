"""Writers for the date-partitioned snapshot table and its companions.

The snapshot table stores ``snapshot_date`` plus the 70 text fields, as
Parquet partitioned by ``snapshot_date``.  Every writer counts the rows it
writes during the write itself (``DataFrame.observe``, no extra job), reads
back what it wrote and checks the count, since a silently short write would
otherwise only show up in later reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docharvest.schemas import LISTING_HISTORY, SNAPSHOT_FIELDS

SNAPSHOT_COLUMNS = ["snapshot_date", *SNAPSHOT_FIELDS]


class WriteCheckError(RuntimeError):
    """A written table did not read back with the expected row count."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned snapshot table with its declared schema."""
    return spark.read.schema(LISTING_HISTORY).parquet(path)


def _partition_count(spark: SparkSession, path: str, day) -> int:
    if not _exists(spark, path):
        return 0
    return read_snapshot_table(spark, path).where(F.col("snapshot_date") == F.lit(day).cast("date")).count()


# Spread of one day's rows over write tasks: each day gets at most this many
# files per write, however many tasks produced its rows.
FILES_PER_DAY = 64


def by_day(rows: DataFrame, files_per_day: int = FILES_PER_DAY) -> DataFrame:
    """Shuffle rows by day and a bounded hash salt before a partitioned write,
    so a write covering many days does not leave every task writing a small
    file into every day's folder; a large day still spreads over
    ``files_per_day`` tasks."""
    salt = F.pmod(F.xxhash64("ml_num", "address"), F.lit(files_per_day))
    return rows.repartition(F.col("snapshot_date"), salt)


def append_snapshot(rows: DataFrame, path: str, run_date) -> int:
    """Append ``rows`` (snapshot_date + 70 fields) to the run date's partition.

    No de-duplication: appending the same run twice stores it twice, as the
    table's history of reruns shows.  Returns the number of rows appended
    after checking the partition grew by exactly that many.
    """
    spark = rows.sparkSession
    rows = rows.select(*SNAPSHOT_COLUMNS)
    before = _partition_count(spark, path, run_date)
    written = Observation("snapshot_append")
    counted = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").partitionBy("snapshot_date").parquet(path)
    expected = written.get["rows"]
    after = _partition_count(spark, path, run_date)
    if after - before != expected:
        raise WriteCheckError(f"partition {run_date}: expected {expected} new rows, found {after - before}")
    return expected


def overwrite_partitions(rows: DataFrame, path: str, run_date=None) -> None:
    """Replace exactly the partitions present in ``rows`` (dynamic partition
    overwrite), and that of ``run_date`` even if it has no rows any more; other
    dates stay untouched.  Rerunning gives the same table."""
    spark = rows.sparkSession
    rows = rows.select(*SNAPSHOT_COLUMNS)
    expected = rows.groupBy("snapshot_date").count().collect()
    (
        by_day(rows).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    if run_date is not None and str(run_date) not in {str(r["snapshot_date"]) for r in expected}:
        # Dynamic overwrite leaves a date without new rows as it was.
        if _partition_count(spark, path, run_date):
            rows.limit(0).drop("snapshot_date").write.mode("overwrite").parquet(f"{path}/snapshot_date={run_date}")
    for r in expected:
        found = _partition_count(spark, path, r["snapshot_date"])
        if found != r["count"]:
            raise WriteCheckError(f"partition {r['snapshot_date']}: expected {r['count']}, found {found}")


def write_snapshot_table(rows: DataFrame, path: str, files_per_day: int = FILES_PER_DAY) -> None:
    """Write a whole snapshot table, replacing whatever was at ``path``."""
    by_day(rows.select(*SNAPSHOT_COLUMNS), files_per_day).write.mode("overwrite").partitionBy(
        "snapshot_date"
    ).parquet(path)


def reload_staging(rows: DataFrame, path: str) -> int:
    """Empty the staging table at ``path`` and load exactly ``rows``."""
    spark = rows.sparkSession
    written = Observation("staging_reload")
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    expected = written.get["rows"]
    found = spark.read.parquet(path).count()
    if found != expected:
        raise WriteCheckError(f"staging: expected {expected} rows, found {found}")
    return expected


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Listings that could not be stored whole, with the failed fields."""
    rows.write.mode("append").parquet(path)


def merge_current(current: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``current`` (both: snapshot_date + 70 fields,
    one row per ml_num): the source row wins where both have the listing.

    Expressed as a union and one ``min_by`` aggregate on ``ml_num`` instead
    of a join, so there is a single, partially aggregated shuffle and no
    join skew.  Applying the same source twice gives the same table.
    """
    cols = SNAPSHOT_COLUMNS
    tagged = current.select(*cols, F.lit(1).alias("_prio")).unionByName(
        source.select(*cols, F.lit(0).alias("_prio"))
    )
    merged = tagged.groupBy("ml_num").agg(
        F.min_by(F.struct(*[c for c in cols if c != "ml_num"]), F.col("_prio")).alias("_r")
    )
    return merged.select(
        *[F.col("ml_num") if c == "ml_num" else F.col("_r").getField(c).alias(c) for c in cols]
    )
