"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.session import run_folder


def connected_components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node that can be reached.  Each pass hangs
    the neighbours of a node on the smallest one of them, first the larger
    neighbours and then the smaller ones, until every component is a star; the
    number of passes grows with the logarithm of the graph's size.  Each pass
    is a table in the shared folder, so a lost executor costs one pass at most.
    Null ends and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    folder = folder or run_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{folder}/{name}")
        out = spark.read.parquet(f"{folder}/{name}")
        state = out.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return out, tuple(state)

    def smallest_neighbour(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))

    edges, state = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "start"
    )
    step = 0
    while state[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = both.join(smallest_neighbour(both), "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large, _ = stored(large.where("a <> b"), f"large-{step}")
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        least = smallest_neighbour(down)
        small = down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        edges, now = stored(small.where("a <> b"), f"small-{step}")
        if now == state:
            break
        state, step = now, step + 1
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
