"""Joins on the newest earlier row, balanced when one key holds most rows.

A window per key would sort all rows of a hot mailbox in one task.  Here rows
of both sides are ranged by key and time, so that a hot key spans many tasks.
Each task finds the matches among its own rows, and a small table with the last
match of each task and key carries matches over to the tasks that follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docharvest.session import ensure_checkpoint_dir


def join_as_of(
    rows: DataFrame, events: DataFrame, on: list[str], row_time: str, event_time: str, strictly_before: bool, name: str = "event"
) -> DataFrame:
    """Every row of ``rows`` with the struct ``name``: the newest of ``events`` with equal keys ``on``.

    That is the one with the greatest ``event_time`` before ``row_time`` or, if
    not ``strictly_before``, at the same time.  ``events`` hold one row per keys and
    time.  NULL keys equal each other.  Without an earlier event, or with a NULL
    time, the struct is NULL.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(on)]
    # At equal times, what sorts first isn't seen by, or is seen by, the rows after it.
    own = rows.select(*keys, F.col(row_time).alias("_time"), F.lit(0 if strictly_before else 1).alias("_order"), F.struct("*").alias("_row"))
    dated = events.where(F.col(event_time).isNotNull())
    other = dated.select(*keys, F.col(event_time).alias("_time"), F.lit(1 if strictly_before else 0).alias("_order"), F.struct("*").alias("_event"))
    order = [*(f"_k{i}" for i in range(len(on))), "_time", "_order"]
    both = own.unionByName(other, allowMissingColumns=True)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below must meet the same ranges, also after an executor is lost.
    ranged = both.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()).checkpoint()

    group = ["_part", *order[: len(on)]]
    inside = Window.partitionBy(*group).orderBy("_time", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = ranged.withColumn("_found", F.last("_event", ignorenulls=True).over(inside)).where("_row is not null")
    last = ranged.groupBy(*group).agg(F.max_by("_event", F.when(F.col("_event").isNotNull(), F.col("_time"))).alias("_last"))
    before = Window.partitionBy(*group[1:]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*[F.col(c).alias(f"{c}_") for c in group], F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in group])
    found = F.when(F.col("_time").isNotNull(), F.coalesce("_found", "_carried"))
    return matched.join(carried.where("_carried is not null"), same, "left").select("_row.*", found.alias(name))
