"""Row numbering within groups that stays balanced when one group is huge.

``row_number() over (partition by g order by o)`` sends each group to one
task; if one mailbox holds a third of all messages, that task sorts a third
of the data alone.  ``number_within_groups`` instead range-partitions on
``(g, o)`` (the sampled range bounds split a hot group across many tasks),
numbers rows locally, and adds per-(task, group) offsets computed from a
small table of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group, ordered
    by ``order_cols`` (which must make the order total within a group).

    The ranged, locally sorted rows are checkpointed to the session's
    checkpoint folder so that both uses below see the same partitioning,
    and a lost executor recomputes nothing nondeterministic.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (mid - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)).alias("_pos"),
    ).checkpoint(eager=True)

    counts = local.groupBy("_part", *group_cols).agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part")
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        "_first",
        (F.sum("_n").over(w) - F.col("_n")).alias("_offset"),
    )
    # The counts table has one row per (task, group) pair present, about
    # partitions + groups rows; let the planner broadcast it when small.
    # NULL-safe on the group keys, so a NULL group is numbered like any other.
    cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in group_cols
    ]
    joined = local.join(offsets, cond)
    numbered = joined.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int"))
    return numbered.drop("_part", "_pos", "_first", "_offset", "_o_part", *[f"_o_{c}" for c in group_cols])
