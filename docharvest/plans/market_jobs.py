"""Market analytics over the stored listing snapshots: prices, comparisons, trends.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``listing_history.parquet``.  Numbers are read from text only when the text is
all ASCII digits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.operators.history import daily_prices, latest_rows, numeric
from docharvest.operators.ranking import number_within_groups
from docharvest.session import ensure_checkpoint_dir, run_folder
from docharvest.sinks.snapshot_table import reload_staging
from docharvest.sources.tables import read_listing_history, table_path

ROOMS = ["bedrooms", "full_baths", "half_baths"]


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing_history(spark, table_path(tables_dir, "listing_history"))


def _stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table of this run, for jobs that read it several times."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


# -- expected prices ----------------------------------------------------------
def fit_within_groups(df: DataFrame, group: str, y: str, xs: list[str]) -> DataFrame:
    """``df`` with ``fitted``: the least-squares fit of ``y`` on ``xs`` and one constant per ``group``.

    Subtracting each group's means takes its constant out of the equations, so
    what is left to solve has one unknown per ``xs``, however many groups there
    are.  Their sums are built from each group's covariances.
    """
    pairs = [(a, b) for i, a in enumerate(xs) for b in [*xs[i:], y]]
    means = df.groupBy(group).agg(
        F.count("*").alias("_n"),
        *[F.avg(c).alias(f"_mean_{c}") for c in [*xs, y]],
        *[F.covar_pop(a, b).alias(f"_{a}_{b}") for a, b in pairs],
    )
    sums = means.agg(*[F.sum(F.col("_n") * F.col(f"_{a}_{b}")).alias(f"{a}_{b}") for a, b in pairs]).first().asDict()
    left = np.array([[sums[f"{a}_{b}" if (a, b) in pairs else f"{b}_{a}"] or 0.0 for b in xs] for a in xs])
    right = np.array([sums[f"{a}_{y}"] or 0.0 for a in xs])
    # Equal scales, so that the rank doesn't depend on units; columns without variation get no weight.
    scale = np.sqrt(np.diag(left))
    scale[scale == 0] = 1.0
    weights = np.linalg.lstsq(left / np.outer(scale, scale), right / scale, rcond=1e-10)[0] / scale
    fitted = F.col(f"_mean_{y}")
    for weight, x in zip(weights.tolist(), xs):
        fitted = fitted + F.lit(weight) * (F.col(x) - F.col(f"_mean_{x}"))
    constants = means.select(F.col(group).alias("_group"), *[f"_mean_{c}" for c in [*xs, y]])
    joined = df.join(constants, F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*df.columns, fitted.alias("fitted"))


def expected_asking_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's latest price beside what its town and rooms suggest.

    The logarithm of the price is fitted on a constant per town and the numbers
    of bedrooms, full and half baths.  ``price_ratio`` above 1 marks listings
    that ask for more than similar ones.
    """
    count = {c: F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c).cast("double")).alias(c) for c in ROOMS}
    latest = latest_rows(_history(spark, tables_dir)).select("ml_num", "town", numeric("last_price").alias("last_price"), *count.values())
    used = latest.where("last_price > 0").dropna(subset=ROOMS).withColumn("log_price", F.ln("last_price"))
    fitted = fit_within_groups(_stored(used, "expected_asking_prices"), "town", "log_price", ROOMS)
    expected = F.exp("fitted")
    return fitted.select("ml_num", "town", "last_price", expected.alias("expected_price"), (F.col("last_price") / expected).alias("price_ratio"))


# -- similar listings -----------------------------------------------------------
#: Prices that are compared in one task, beside the nearest ones of the blocks around.
BLOCK = 10_000


def nearest_prices(prices: DataFrame, group: list[str], count: int, block: int = BLOCK) -> DataFrame:
    """For each distinct price of a group, the ``count + 1`` listings nearest to it.

    ``prices`` has one row per group and ``price`` with its first ``count + 1``
    listings in ``listings``.  In price order, the nearest are among the
    ``count`` prices on either side.  A large group is cut into blocks of prices,
    which also get the prices next to their ends.
    """
    placed = number_within_groups(prices, group, ["price"], name="at")
    home, within = F.expr(f"at div {block}"), F.col("at") % block
    shared = F.array_compact(F.array(home, F.when(within < count, home - 1), F.when(within >= block - count, home + 1)))
    copies = placed.withColumn("home", home).withColumn("block", F.explode(shared))
    around = Window.partitionBy(*group, "block").orderBy("at").rowsBetween(-count, count)
    gathered = copies.withColumn("around", F.collect_list(F.struct("price", "listings")).over(around)).where("block = home")
    distance = lambda other: F.transform(other["listings"], lambda ml: F.struct(F.abs(other["price"] - F.col("price")).alias("distance"), ml.alias("ml_num"), other["price"].alias("price")))
    nearest = F.slice(F.array_sort(F.flatten(F.transform("around", distance))), 1, count + 1)
    return gathered.select(*group, "price", nearest.alias("nearest"))


def similar_listings(spark: SparkSession, tables_dir: str, count: int = 5) -> DataFrame:
    """The listings nearest in price to each one, in its town and with as many bedrooms.

    Equal distances go by listing number.  Listings of one price share their
    candidates, so the work follows the number of listings, not its square.
    """
    ensure_checkpoint_dir(spark)
    bedrooms = F.when(F.col("bedrooms").rlike(r"^[0-9]+\z"), F.regexp_replace("bedrooms", r"^0+(?=[0-9])", "")).alias("bedrooms")
    latest = latest_rows(_history(spark, tables_dir)).select("ml_num", "town", bedrooms, numeric("last_price").alias("price"))
    used = _stored(latest.dropna(subset=["bedrooms", "price"]), "similar_listings")
    group = ["town", "bedrooms"]
    first = F.row_number().over(Window.partitionBy(*group, "price").orderBy("ml_num"))
    prices = used.withColumn("n", first).where(F.col("n") <= count + 1).groupBy(*group, "price").agg(F.array_sort(F.collect_list("ml_num")).alias("listings"))
    near = nearest_prices(prices, group, count)
    others = F.slice(F.filter("nearest", lambda other: other["ml_num"] != F.col("ml_num")), 1, count)
    ranked = used.join(near, [*group, "price"]).select("ml_num", "price", F.posexplode(others).alias("rank", "other"))
    return ranked.select(
        "ml_num", (F.col("rank") + 1).alias("similarity_rank"), F.col("other.ml_num").alias("similar_ml_num"),
        F.col("price").alias("last_price"), F.col("other.price").alias("similar_price"),
    )


# -- dashboard ------------------------------------------------------------------
def market_dashboard(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The dashboard's table: one row per month and town.

    ``active``, ``new_listings`` and ``delisted`` count listings; the first month can't
    tell new ones and the last one can't tell delisted ones.  A listing's price
    of a month is the one of its latest priced day; ``price_trend`` compares it
    with the same listing's in the month before.  The rows replace those in ``table``
    (default: a folder of this run).
    """
    month = F.trunc("snapshot_date", "month").alias("month")
    history = _history(spark, tables_dir).select("ml_num", "town", month, "snapshot_date", numeric("last_price").alias("price"))
    # The latest day first, and of that day the smallest price.
    price = F.max_by("price", F.when(F.col("price").isNotNull(), F.struct("snapshot_date", -F.col("price")))).alias("price")
    monthly = _stored(history.groupBy("ml_num", "month").agg(price, F.collect_set("town").alias("towns")), "market_months")

    ends = monthly.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    own = Window.partitionBy("ml_num").orderBy("month")
    before = F.when(F.lag("month").over(own) == F.add_months("month", -1), F.lag("price").over(own))
    steps = monthly.select(
        "month", "price", F.explode("towns").alias("town"), F.lag("month").over(own).isNull().alias("is_new"), F.lead("month").over(own).isNull().alias("is_last"),
        F.when(before > 0, F.col("price") / before).alias("trend"),
    )
    rows = steps.groupBy("month", "town").agg(
        F.count("*").alias("active"), F.count_if("is_new").alias("new_listings"), F.count_if("is_last").alias("delisted"),
        F.median("price").alias("median_price"), F.avg("trend").alias("price_trend"),
    )
    counted = lambda name, end: F.when(F.col("month") != F.col(end), F.col(name)).alias(name)
    result = rows.crossJoin(F.broadcast(ends)).select(
        "month", "town", "active", counted("new_listings", "first_month"), counted("delisted", "last_month"), "median_price", "price_trend"
    )
    path = table or f"{run_folder(spark, 'market_dashboard')}/dashboard"
    reload_staging(result, path)
    return spark.read.parquet(path)


# -- time on the market -----------------------------------------------------------
def survival_curve(ages: DataFrame, group: str) -> DataFrame:
    """Share of listings left after each age at which some of a group were delisted.

    ``ages`` has one row per listing: ``group``, ``days`` and ``is_delisted``.  Those still
    for sale count as long as they have been watched (the Kaplan-Meier estimate).
    """
    each = ages.groupBy(group, "days").agg(F.count("*").alias("n"), F.count_if("is_delisted").alias("delisted"))
    later = Window.partitionBy(group).orderBy(F.desc("days"))
    at_risk = each.withColumn("at_risk", F.sum("n").over(later)).where("delisted > 0")
    sooner = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("at_risk") - F.col("delisted")
    # A product as the exponential of a sum; once nobody is left, it stays 0.
    share = F.when(F.min(left).over(sooner) > 0, F.exp(F.sum(F.ln(left / F.col("at_risk"))).over(sooner))).otherwise(0.0)
    return at_risk.select(group, "days", "at_risk", "delisted", share.alias("share_left"))


def time_on_market_curves(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """Per town, what share of listings is still on the market after so many days.

    A listing that hasn't been seen for more than ``gap_days`` counts as delisted.
    """
    history = _history(spark, tables_dir).select("ml_num", "town", "snapshot_date", numeric("days_on_mkt").alias("days"))
    newest_first: Column = F.struct(F.datediff(F.lit("1970-01-01").cast("date"), "snapshot_date"), "town")
    listings = history.groupBy("ml_num").agg(F.min_by("town", newest_first).alias("town"), F.max("snapshot_date").alias("seen"), F.max("days").alias("days"))
    last_day = history.agg(F.max("snapshot_date").alias("last_day"))
    ages = listings.where("days is not null").crossJoin(F.broadcast(last_day))
    return survival_curve(ages.withColumn("is_delisted", F.datediff("last_day", "seen") > gap_days), "town")


# -- price cuts -------------------------------------------------------------------
#: Days that a forecast looks ahead, days between the moments it learns from, and how many of these there are.
AHEAD, STEP, MOMENTS = 30, 10, 12
#: Sellers cut prices at habitual intervals: listings are grouped by how many spans of so many days have passed.
SPAN, MOST_SPANS = 10, 15
#: Listings of the overall average that each group is mixed with, so that small groups don't give certainties.
MIXED_IN = 5


def price_cut_forecast(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """How likely each listing's price falls within the 30 days after ``as_of``.

    The chance depends on the days since its last price cut or, without one,
    since it was listed.  It is the share of price cuts that followed at earlier
    moments, all at least 30 days before ``as_of``, so later rows play no part.
    ``as_of`` defaults to 30 days before the newest snapshot.
    """
    history = _history(spark, tables_dir)
    newest = history.agg(F.max("snapshot_date")).first()[0]
    day = F.lit(as_of).cast("date") if as_of is not None else F.date_sub(F.lit(newest).cast("date"), AHEAD)
    daily = daily_prices(history.where(F.col("snapshot_date") <= day)).where("price is not null")
    own = Window.partitionBy("ml_num").orderBy("snapshot_date")
    steps = daily.select("ml_num", "snapshot_date", "price", "days_on_mkt", (F.col("price") < F.lag("price").over(own)).alias("is_cut"))

    moments = F.array(day, *[F.date_sub(day, AHEAD + STEP * k) for k in range(MOMENTS)])
    seen = F.col("snapshot_date") <= F.col("moment")
    soon = ~seen & (F.col("snapshot_date") <= F.date_add("moment", AHEAD))
    date = F.when(seen, F.col("snapshot_date"))
    states = steps.withColumn("moment", F.explode(moments)).groupBy("ml_num", "moment").agg(
        F.max_by(F.struct("price", "snapshot_date", "days_on_mkt"), date).alias("last"),
        F.min(date).alias("first_seen"), F.max(F.when(F.col("is_cut"), date)).alias("last_cut"), F.min(F.when(soon, F.col("price"))).alias("next_price"),
    )
    listed = F.coalesce(F.col("last.days_on_mkt") + F.datediff("moment", "last.snapshot_date"), F.datediff("moment", "first_seen"))
    waited = F.coalesce(F.datediff("moment", "last_cut"), listed)
    group = F.struct(F.col("last_cut").isNull().alias("uncut"), F.least(F.floor(waited / SPAN), F.lit(MOST_SPANS)).alias("spans")).alias("group")
    states = _stored(states.where("last is not null").select("ml_num", "moment", F.col("last.price").alias("last_price"), "next_price", group), "price_cut_forecast")

    known = states.where((F.col("moment") < day) & F.col("next_price").isNotNull()).withColumn("fell", (F.col("next_price") < F.col("last_price")).cast("int"))
    average = F.broadcast(known.agg(F.coalesce(F.avg("fell"), F.lit(0.5)).alias("average")))
    groups = F.broadcast(known.groupBy("group").agg(F.sum("fell").alias("fell"), F.count("*").alias("n")))  # two times MOST_SPANS + 1 rows at most
    chance = (F.coalesce("fell", F.lit(0)) + MIXED_IN * F.col("average")) / (F.coalesce("n", F.lit(0)) + MIXED_IN)
    return states.where(F.col("moment") == day).join(groups, "group", "left").crossJoin(average).select("ml_num", "last_price", chance.alias("cut_probability"))
