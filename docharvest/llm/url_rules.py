"""Judge URLs by allow and block rules for hosts and paths.

A rule such as ``example.com/en/`` is a regular expression over host and path.
Running every rule on every URL would not scale, so each rule is indexed by its
literal token (host label or path segment) that is rarest among the URLs.  A
URL's tokens fetch its candidate rules, and only those run their expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict on URLs that no rule fits.
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def prefix_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules ``(verdict, "host/path prefix")`` as ``(rule, verdict, pattern, tokens)``.

    A rule fits its host and all subdomains.  A path's last piece without a
    slash behind it may be the start of a longer one, so it is no token.
    """
    rows = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        whole = [*host.split("."), *path.split("/")[:-1]]
        rows.append((rule, verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", [t for t in whole if t]))
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, tokens array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Every row of ``pages`` as a struct ``row``, with ``host, path, rule, verdict``.

    The longest rule that fits decides; of equally long ones the last in
    alphabetical order.  Null URLs and those without ``://`` have an empty host
    and path.  Equal URLs are judged once.  ``rules`` as by ``prefix_rules``.
    """
    url = F.col(url_col)
    located = pages.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"))
    places = pages.select(F.concat(url_host(url), url_path(url)).alias("place")).distinct()
    tokens = places.select("place", F.explode(F.array_distinct(F.split("place", "[./]"))).alias("token"))

    literals = rules.select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    counts = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = (
        literals.join(counts, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    )
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict"))
    fitting = tokens.join(index, "token").where(F.rlike("place", F.col("pattern"))).groupBy("place").agg(best.alias("best"))
    judged = located.join(fitting, F.concat("host", "path") == F.col("place"), "left")
    return judged.select("row", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
