"""Skew-safe numbering against a brute-force window, and the snapshot sinks
against read-backs (the snapshot rows here are made up for the tests)."""

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from docharvest.operators.ranking import number_within_groups
from docharvest.schemas import LISTING_HISTORY, SNAPSHOT_FIELDS
from docharvest.sinks.snapshot_table import (
    append_snapshot,
    merge_current,
    overwrite_partitions,
    read_snapshot_table,
    reload_staging,
)


def test_numbering_with_one_hot_group(spark):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # one group holds most rows; ties in the first order column are broken by id
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("g"),
        (F.col("id") % 97).alias("t"),
        F.col("id").cast("string").alias("k"),
    )
    got = number_within_groups(df, ["g"], [F.col("t").desc(), F.col("k").asc()], partitions=16)
    w = Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("k").asc())
    want = df.withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_numbering_keeps_null_groups(spark):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 5)], "g string, t int")
    got = {(r.g, r.t, r.row_no) for r in number_within_groups(df, ["g"], [F.col("t").asc()], partitions=3).collect()}
    assert got == {(None, 1, 0), (None, 3, 1), ("a", 2, 0), ("a", 5, 1)}


def _rows(spark, day, n, tag="a"):
    data = [(day, *[f"{tag}{i}-{c}" for c in SNAPSHOT_FIELDS]) for i in range(n)]
    df = spark.createDataFrame(data, LISTING_HISTORY)
    return df.withColumn("ml_num", F.concat(F.lit("m"), F.monotonically_increasing_id().cast("string")))


def test_append_twice_doubles_the_partition(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/snap"
    day = dt.date(2024, 1, 1)
    rows = _rows(spark, day, 5)
    assert append_snapshot(rows, path, day) == 5
    assert append_snapshot(rows, path, day) == 5
    assert read_snapshot_table(spark, path).count() == 10


def test_partition_overwrite_replaces_only_its_day(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/snap"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    append_snapshot(_rows(spark, d1, 3), path, d1)
    append_snapshot(_rows(spark, d2, 4), path, d2)
    new = _rows(spark, d2, 2, tag="b")
    overwrite_partitions(new, path)
    overwrite_partitions(new, path)
    table = read_snapshot_table(spark, path)
    counts = {r[0]: r[1] for r in table.groupBy("snapshot_date").count().collect()}
    assert counts == {d1: 3, d2: 2}


def test_staging_reload_keeps_only_latest(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staging"
    reload_staging(_rows(spark, dt.date(2024, 1, 1), 7), path)
    reload_staging(_rows(spark, dt.date(2024, 1, 2), 3), path)
    assert spark.read.parquet(path).count() == 3


def test_merge_current_upserts_and_is_idempotent(spark):
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    current = _rows(spark, day1, 3).withColumn("ml_num", F.concat(F.lit("m"), F.col("bedrooms")))
    source = current.limit(1).withColumn("snapshot_date", F.lit(day2)).withColumn("town", F.lit("New")).unionByName(
        _rows(spark, day2, 1, tag="z").withColumn("ml_num", F.lit("fresh"))
    )
    once = merge_current(current, source)
    twice = merge_current(once, source)
    assert sorted(once.collect()) == sorted(twice.collect())
    by_ml = {r.ml_num: r for r in once.collect()}
    assert len(by_ml) == 4 and by_ml["fresh"].snapshot_date == day2
    assert sum(1 for r in by_ml.values() if r.town == "New") == 1


def test_page_copies_removed_at_the_scan_or_left_for_later(spark, data_root):
    import os

    from docharvest.operators.pages import drop_page_copies
    from docharvest.sources.tables import read_portal_pages

    pages = read_portal_pages(spark, os.path.join(data_root, "odd", "portal_pages.parquet"))
    distinct_ids = pages.select("page_id").distinct().count()
    assert pages.count() > distinct_ids  # the odd tables store a capture twice
    kept, unique = drop_page_copies(pages)
    assert unique and kept.count() == distinct_ids
    assert sorted(kept.collect()) == sorted(pages.dropDuplicates(["page_id"]).collect())
    untouched, unique = drop_page_copies(pages, max_keys=0)
    assert not unique and untouched.count() == pages.count()
