"""Properties behind the listings: one entry each, however their address was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.text import collapse_ws
from docharvest.operators.components import connected_components
from docharvest.operators.spellings import single_slips
from docharvest.session import run_folder
from docharvest.sources.tables import read_listing_history, table_path


def property_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every property with all spellings of its address and all its listing numbers.

    Addresses of one zip code are the same property if they end with the same
    word and a single slip before it turns one into the other, directly or
    through further spellings.  ``address`` is the spelling of most listings.
    """
    history = read_listing_history(spark, table_path(tables_dir, "listing_history"))
    listed = history.select("zipcode", collapse_ws(F.lower("address")).alias("address"), "ml_num").distinct()
    folder = run_folder(spark, "property_registry")
    spellings = listed.groupBy("zipcode", "address").agg(F.collect_set("ml_num").alias("ml_nums"))
    last = F.regexp_extract("address", r"[^ ]*\z", 0)
    named = spellings.select("*", F.concat_ws("\0", "zipcode", "address").alias("node"), last.alias("last"), F.regexp_replace("address", r"[^ ]*\z", "").alias("head"))
    named.write.parquet(f"{folder}/spellings")
    spellings = spark.read.parquet(f"{folder}/spellings")

    groups = connected_components(single_slips(spellings, ["zipcode", "last"], "node", "head"), f"{folder}/links")
    placed = spellings.join(groups, "node", "left").withColumn("property", F.coalesce("component", "node"))
    most = F.struct(-F.size("ml_nums"), "address")
    return placed.groupBy("zipcode", "property").agg(
        F.min_by("address", most).alias("address"),
        F.array_sort(F.collect_list("address")).alias("spellings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ml_nums")))).alias("ml_nums"),
    ).drop("property")
