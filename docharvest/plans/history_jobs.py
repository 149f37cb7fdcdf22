"""Analytics over the stored listing snapshot history.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``listing_history.parquet`` (``snapshot_date`` plus the 70 stored text
fields).  Numbers are read from text only when the text is all ASCII digits.

Scale notes: every job first collapses raw rows with a partially aggregated
``groupBy`` (to one row per listing-day, per listing, or per group key);
windows only run over those reduced rows.  Rankings inside a very large town
work on its distinct prices rather than its rows, and duplicate checks
compare row digests rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.functions.rows import row_digest
from docharvest.functions.text import collapse_ws
from docharvest.operators.history import daily_prices, fields_array, latest_rows, numeric
from docharvest.operators.ranking import number_within_groups
from docharvest.schemas import SNAPSHOT_FIELDS
from docharvest.session import ensure_checkpoint_dir
from docharvest.sources.tables import read_listing_history, table_path


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing_history(spark, table_path(tables_dir, "listing_history"))


def history_latest_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored row of each listing's most recent snapshot date."""
    history = _history(spark, tables_dir)
    newest = history.groupBy("ml_num").agg(F.max("snapshot_date").alias("snapshot_date"))
    latest = history.join(newest, ["ml_num", "snapshot_date"], "left_semi")
    return latest.select("snapshot_date", "ml_num", fields_array(latest).alias("fields")).distinct()


def history_rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-days stored more than once, with the number of distinct rows."""
    history = _history(spark, tables_dir)
    digests = history.select("snapshot_date", "ml_num", row_digest(history).alias("digest"))
    grouped = digests.groupBy("snapshot_date", "ml_num").agg(
        F.count("*").alias("copies"), F.count_distinct("digest").alias("versions")
    )
    return grouped.where(F.col("copies") >= 2)


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a listing's price between consecutive priced dates."""
    prices = daily_prices(_history(spark, tables_dir)).where(F.col("price").isNotNull())
    w = Window.partitionBy("ml_num").orderBy("snapshot_date")
    with_prev = prices.select(
        "ml_num",
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("price").over(w).alias("previous_price"),
        F.col("price").alias("last_price"),
    )
    changed = with_prev.where(
        F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("last_price"))
    )
    return changed.withColumn("change", F.col("last_price") - F.col("previous_price"))


def price_reduced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose latest price is below their original list price."""
    daily = daily_prices(_history(spark, tables_dir))
    latest = daily.groupBy("ml_num").agg(
        F.max_by(F.struct("snapshot_date", "price", "original_lp"), "snapshot_date").alias("d")
    )
    flat = latest.select(
        "ml_num",
        F.col("d.snapshot_date").alias("snapshot_date"),
        F.col("d.price").alias("last_price"),
        F.col("d.original_lp").alias("original_lp"),
    )
    reduced = flat.where(
        F.col("last_price").isNotNull()
        & F.col("original_lp").isNotNull()
        & (F.col("last_price") < F.col("original_lp"))
    )
    pct = F.lit(100.0) * (F.col("original_lp") - F.col("last_price")) / F.col("original_lp")
    return reduced.withColumn("reduction_pct", pct.cast("double"))


def _listing_days(history: DataFrame) -> DataFrame:
    return history.select("ml_num", "snapshot_date").distinct()


def new_listings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings first seen on each date, and listings present on it."""
    days = _listing_days(_history(spark, tables_dir))
    w = Window.partitionBy("ml_num")
    flagged = days.withColumn("is_first", F.col("snapshot_date") == F.min("snapshot_date").over(w))
    return flagged.groupBy("snapshot_date").agg(
        F.count_if("is_first").alias("new_listings"), F.count("*").alias("active_listings")
    )


def _date_sequence(days: DataFrame) -> DataFrame:
    """Distinct dates with the previous and next date present (small: one
    row per calendar day in the table)."""
    dates = days.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )


def removed_listings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: listings gone since the previous date, and listings back
    after missing the previous date."""
    days = _listing_days(_history(spark, tables_dir))
    seq = F.broadcast(_date_sequence(days))
    w = Window.partitionBy("ml_num").orderBy("snapshot_date")
    walked = days.select(
        "ml_num",
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("own_previous"),
        F.lead("snapshot_date").over(w).alias("own_next"),
    ).join(seq, "snapshot_date")
    # Present on date p but not on the next date: removed as of next date.
    removed = (
        walked.where(
            F.col("next_date").isNotNull()
            & (F.col("own_next").isNull() | (F.col("own_next") != F.col("next_date")))
        )
        .groupBy(F.col("next_date").alias("snapshot_date"))
        .agg(F.count("*").alias("removed"))
    )
    # Present now, absent on the previous date, present some time before.
    returned = (
        walked.where(
            F.col("own_previous").isNotNull()
            & F.col("previous_date").isNotNull()
            & (F.col("own_previous") != F.col("previous_date"))
        )
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("returned"))
    )
    dates = seq.where(F.col("previous_date").isNotNull()).select("snapshot_date", "previous_date")
    return (
        dates.join(removed, "snapshot_date", "left")
        .join(returned, "snapshot_date", "left")
        .select(
            "snapshot_date",
            "previous_date",
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
            F.coalesce("returned", F.lit(0)).cast("long").alias("returned"),
        )
    )


def listing_scd2_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each listing's price: maximal runs of
    consecutive priced dates with an unchanged price."""
    prices = daily_prices(_history(spark, tables_dir)).where(F.col("price").isNotNull())
    w = Window.partitionBy("ml_num").orderBy("snapshot_date")
    starts = prices.withColumn(
        "starts_run",
        F.when(F.lag("price").over(w).isNull() | (F.lag("price").over(w) != F.col("price")), 1).otherwise(0),
    )
    runs = starts.withColumn(
        "run", F.sum("starts_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    intervals = runs.groupBy("ml_num", "run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.first("price").alias("last_price"),
        F.count("*").alias("snapshots"),
    )
    last_run = Window.partitionBy("ml_num")
    return intervals.select(
        "ml_num",
        "valid_from",
        "valid_to",
        "last_price",
        "snapshots",
        (F.col("run") == F.max("run").over(last_run)).alias("is_current"),
    )


def town_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active listings, prices and days on market per town and date."""
    history = _history(spark, tables_dir)
    daily = daily_prices(history)
    towns = history.select("snapshot_date", "town", "ml_num").distinct()
    joined = towns.join(daily, ["ml_num", "snapshot_date"])
    return joined.groupBy("snapshot_date", "town").agg(
        F.count("*").alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.avg("days_on_mkt").alias("avg_days_on_mkt"),
    )


def listing_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last seen, number of dates and price range per listing."""
    daily = daily_prices(_history(spark, tables_dir))
    priced = F.when(F.col("price").isNotNull(), F.col("snapshot_date"))
    return daily.groupBy("ml_num").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count("*").alias("snapshots"),
        F.min_by("price", priced).alias("first_price"),
        F.max_by("price", priced).alias("latest_price"),
        F.min("price").alias("min_price"),
        F.max("top_price").alias("max_price"),
    )


def history_photo_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per photo URL of each listing's latest stored row."""
    latest = latest_rows(_history(spark, tables_dir))
    pieces = latest.select("ml_num", F.posexplode(F.split("image_urls", r"\|\|")).alias("i", "url"))
    return pieces.where(F.col("url") != "").select(
        "ml_num", (F.col("i") + 1).cast("int").alias("photo_no"), "url"
    )


def history_field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows where each stored field holds a value.

    One pass, one partially aggregated global row of 70 counters, then an
    unpivot of that single row.
    """
    history = _history(spark, tables_dir)

    def missing(c):
        v = F.regexp_replace(F.col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
        return F.count_if(F.col(c).isNull() | v.isin("", "empty", "nan"))

    counts = history.agg(F.count("*").alias("rows"), *[missing(c).alias(c) for c in SNAPSHOT_FIELDS])
    stacked = counts.select(
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("missing")) for c in SNAPSHOT_FIELDS])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.field").alias("field"),
        "rows",
        F.col("s.missing").alias("missing"),
        (F.lit(1.0) - F.try_divide(F.col("s.missing"), F.col("rows"))).alias("fill_rate"),
    )


def relisted_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses (normalised) with zip codes listed under several numbers."""
    history = _history(spark, tables_dir)
    keyed = history.select(
        collapse_ws(F.lower("address")).alias("address_key"), "zipcode", "ml_num"
    ).distinct()
    grouped = keyed.groupBy("address_key", "zipcode").agg(
        F.array_sort(F.collect_list("ml_num")).alias("ml_nums"), F.count("*").alias("listings")
    )
    return grouped.where(F.col("listings") >= 2)


def county_town_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings per (county, town), per county and overall."""
    pairs = _history(spark, tables_dir).select("county", "town", "ml_num").distinct()
    rolled = pairs.rollup("county", "town").agg(
        F.count_distinct("ml_num").alias("listings"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select("county", "town", level.cast("int").alias("level"), "listings")


def top_towns_per_county(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` towns with most distinct listings in each county."""
    pairs = _history(spark, tables_dir).select("county", "town", "ml_num").distinct()
    counts = pairs.groupBy("county", "town").agg(F.count("*").alias("listings"))
    w = Window.partitionBy("county").orderBy(F.desc("listings"), F.asc("town"))
    ranked = counts.withColumn("town_rank", F.row_number().over(w))
    return ranked.where(F.col("town_rank") <= top)


def listing_price_rank_in_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each listing's latest price within its town.

    A dense rank is the position of a price among the town's distinct
    prices, so ranks are numbered over distinct (town, price) pairs with the
    skew-safe numbering (a town holding a large share of listings is spread
    over many tasks) and joined back to the listings.
    """
    ensure_checkpoint_dir(spark)
    latest = latest_rows(_history(spark, tables_dir)).select(
        "ml_num", "town", numeric("last_price").alias("last_price")
    ).where(F.col("last_price").isNotNull())
    prices = latest.select("town", "last_price").distinct()
    ranks = number_within_groups(prices, ["town"], [F.col("last_price").desc()], name="position")
    ranks = ranks.select("town", "last_price", (F.col("position") + 1).cast("int").alias("price_rank"))
    return latest.join(ranks, ["town", "last_price"]).select("ml_num", "town", "last_price", "price_rank")


def weekly_active_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings with rows in each Monday-based week, per county."""
    history = _history(spark, tables_dir)
    weekly = history.select(
        F.date_trunc("week", F.col("snapshot_date")).cast("date").alias("week_start"), "county", "ml_num"
    ).distinct()
    return weekly.groupBy("week_start", "county").agg(F.count("*").alias("listings"))


def town_price_quantiles_approx(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of latest prices per town.

    ``percentile_approx`` keeps a bounded sketch per town (relative rank
    error about ``1/accuracy``) and returns actual values of the town.
    """
    latest = latest_rows(_history(spark, tables_dir)).select(
        "town", numeric("last_price").alias("price")
    ).where(F.col("price").isNotNull())
    q = latest.groupBy("town").agg(
        F.count("*").alias("values_count"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "town",
        "values_count",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def distinct_listings_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings per town and month.

    Counted as a two-stage aggregation (distinct keys, then counts), which is
    exact and shuffles one row per distinct (town, month, listing); a
    HyperLogLog sketch would not be exact for the small groups that need it.
    """
    history = _history(spark, tables_dir)
    keys = history.select(
        "town", F.trunc("snapshot_date", "month").alias("month"), "ml_num"
    ).distinct()
    return keys.groupBy("town", "month").agg(F.count("*").cast("double").alias("approx_listings"))


def history_typed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored text snapshot with numeric fields typed (NULL when not
    all ASCII digits after stripping white space)."""
    history = _history(spark, tables_dir)

    def num(c, t):
        v = F.regexp_replace(F.col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
        return F.when(v.rlike(r"^[0-9]+\z"), v.try_cast(t)).alias(c)

    return history.select(
        "snapshot_date",
        "ml_num",
        "town",
        "county",
        "zipcode",
        num("last_price", "bigint"),
        num("original_lp", "bigint"),
        num("days_on_mkt", "bigint"),
        num("bedrooms", "int"),
        num("full_baths", "int"),
        num("half_baths", "int"),
        num("taxes", "bigint"),
        num("year_built", "int"),
    )


def town_weekly_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per town and Monday-based week: listings active in the town that
    week, how many of them had a price drop dated that week (against their
    previous priced snapshot), and the share.

    A rising share is an early sign of a softening market.  Drops come from
    the per-listing daily prices (one row per listing and day), and each
    drop counts for every town the listing is stored under on that day.
    """
    history = _history(spark, tables_dir)
    week = F.date_trunc("week", F.col("snapshot_date")).cast("date")
    prices = daily_prices(history).where(F.col("price").isNotNull())
    w = Window.partitionBy("ml_num").orderBy("snapshot_date")
    drops = (
        prices.select("ml_num", "snapshot_date", (F.col("price") < F.lag("price").over(w)).alias("dropped"))
        .where(F.col("dropped"))
        .select("ml_num", "snapshot_date")
    )
    placed = history.select("town", "ml_num", "snapshot_date").distinct()
    dropped = (
        placed.join(drops, ["ml_num", "snapshot_date"])
        .select("town", week.alias("week_start"), "ml_num")
        .distinct()
        .groupBy("town", "week_start")
        .agg(F.count("*").alias("listings_dropped"))
    )
    active = (
        placed.select("town", week.alias("week_start"), "ml_num")
        .distinct()
        .groupBy("town", "week_start")
        .agg(F.count("*").alias("active_listings"))
    )
    joined = active.join(dropped, ["town", "week_start"], "left")
    return joined.select(
        "town",
        "week_start",
        "active_listings",
        F.coalesce("listings_dropped", F.lit(0)).cast("long").alias("listings_dropped"),
        (F.coalesce("listings_dropped", F.lit(0)) / F.col("active_listings")).alias("drop_share"),
    )
