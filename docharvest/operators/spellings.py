"""Link texts that a single typing slip turns into one another, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def single_slips(texts: DataFrame, within: list[str], node: str, text: str) -> DataFrame:
    """``(a, b)``: links between nodes whose texts differ by one slip.

    A slip adds, leaves out or replaces one letter, or swaps two neighbouring
    ones; other characters never differ.  ``texts`` has one row per different text
    of each group ``within``.  Each text is filed under what is left without one
    of its letters, so that only texts one slip apart meet, however many a group
    has.  Of several that replace the same letter, all are linked to the first.
    """
    letter = lambda at: F.substring(F.col(text), at, 1).rlike(r"^\p{L}")
    each = texts.where(F.length(text) > 0).select(*within, node, text, F.explode(F.sequence(F.lit(1), F.length(text))).alias("at"))
    each = each.where(letter(F.col("at")))
    before, after = F.expr(f"left({text}, at - 1)"), F.expr(f"substr({text}, at + 1)")
    one, other = F.substring(F.col(text), F.col("at"), 1), F.substring(F.col(text), F.col("at") + 1, 1)

    shorter = each.select(*within, F.col(node).alias("a"), F.concat(before, after).alias(text)).distinct()
    left_out = shorter.join(texts.select(*within, text, F.col(node).alias("b")), [*within, text]).select("a", "b")

    swapped = F.when(letter(F.col("at") + 1), F.least(F.concat(before, other, one, F.expr(f"substr({text}, at + 2)")), text))
    keys = F.array(F.struct(F.concat(before, F.lit("\0"), after).alias("key"), F.lit(0).alias("kind")), F.struct(swapped.alias("key"), F.col("at").alias("kind")))
    filed = each.select(*within, node, F.explode(keys).alias("k")).select(*within, node, "k.*").where("key is not null")
    first = F.min(node).over(Window.partitionBy(*within, "key", "kind"))
    return left_out.union(filed.select(F.col(node).alias("a"), first.alias("b"))).where("a <> b").distinct()
