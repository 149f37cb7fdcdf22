"""Building blocks over the stored snapshot history.

The history holds one text row per listing per run.  Most questions reduce
first to one row per ``(ml_num, snapshot_date)`` with a numeric price, which
is a partially aggregated shuffle (map-side combine), so later windows see
at most one row per listing per day whatever the skew of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.functions.text import digits_to_long
from docharvest.schemas import SNAPSHOT_FIELDS


def numeric(name: str) -> Column:
    """A stored text value as a number when it is all ASCII digits."""
    return digits_to_long(F.col(name))


def daily_prices(history: DataFrame) -> DataFrame:
    """``ml_num, snapshot_date, price, top_price, days_on_mkt, original_lp``:
    per listing and day, the smallest (and largest) numeric last_price, the
    largest numeric days on market and the largest numeric original price."""
    return history.groupBy("ml_num", "snapshot_date").agg(
        F.min(numeric("last_price")).alias("price"),
        F.max(numeric("last_price")).alias("top_price"),
        F.max(numeric("days_on_mkt")).alias("days_on_mkt"),
        F.max(numeric("original_lp")).alias("original_lp"),
    )


def latest_rows(history: DataFrame) -> DataFrame:
    """One row per ml_num: among its rows with the greatest snapshot_date,
    the smallest when all columns are compared as text in stored order.

    The latest day of each listing comes from two narrow columns; only rows of
    that day are compared as a whole, which needs a sort of wide rows.
    """
    latest = history.groupBy("ml_num").agg(F.max("snapshot_date").alias("_day")).withColumnRenamed("ml_num", "_ml_num")
    same = F.col("ml_num").eqNullSafe(F.col("_ml_num")) & F.col("snapshot_date").eqNullSafe(F.col("_day"))
    newest = history.join(latest, same, "left_semi")
    key = F.struct(*[F.col(c) for c in SNAPSHOT_FIELDS])
    picked = newest.groupBy("ml_num", "snapshot_date").agg(F.min(key).alias("r"))
    return picked.select("snapshot_date", *[F.col("r").getField(c).alias(c) for c in SNAPSHOT_FIELDS])


def fields_array(df: DataFrame) -> Column:
    return F.array(*[F.col(c) for c in SNAPSHOT_FIELDS])
