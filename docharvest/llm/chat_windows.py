r"""Format conversations as training texts that fit a token budget.

    ### user: Hello</turn>
    ### assistant: Hi</turn>

A conversation is cut into windows at turn boundaries, chosen by prefix sums of
the turns' tokens.  Each window begins with the conversation's system turn and
repeats a limited history, then come the turns that are new.  Only new
assistant turns are learned from, so each one is a target exactly once.

Inside texts and roles a backslash goes before every backslash and into every
control string, which ``unescape`` takes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, and how many of them history may take.
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

TURN_START, TURN_END = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit("###"), F.lit("\\###"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _head(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit(":"), F.lit("\\:")), F.lit(": "))


def token_estimate(text: Column) -> Column:
    """Tokens of a turn: one for four bytes, and four for its marks."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 4


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Windows ``(conv_id, window, text, repeated, targets)`` of ``turns (conv_id, turn, role, text)``.

    ``repeated`` counts the turns at the start that earlier windows had;
    ``targets`` has the start and length in ``text``, in characters, of the
    texts to learn from.  A turn is never cut: one that is longer than half of
    what history leaves has a window of its own, which may exceed the budget.
    Null texts and roles count as empty; rows that repeat a turn number are
    turns of their own.  A group of rows is gathered only within a window.
    """
    new_tokens = (window_tokens - history_tokens) // 2
    history_tokens = min(history_tokens, new_tokens)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = Window.partitionBy("conv_id").orderBy(*order)
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = (
        turns.withColumn("n", F.row_number().over(rows))
        .withColumn("tokens", token_estimate(F.col("text")))
        .withColumn("upto", F.sum("tokens").over(rows.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("long", F.col("tokens") > new_tokens)
        .withColumn("block", F.floor((F.col("upto") - 1) / new_tokens))
        .withColumn("system", F.first(F.when(F.col("role") == "system", F.struct("role", "text"))).over(rows))
    )
    cut = F.col("long") | F.lag("long", 1, True).over(rows) | (F.col("block") != F.lag("block", 1, -1).over(rows))
    numbered = numbered.withColumn("cut", cut.cast("int")).withColumn("window", F.sum("cut").over(rows.rowsBetween(Window.unboundedPreceding, 0)))

    # A turn can be history of the next two windows: three hold more tokens than history may.
    by_window = Window.partitionBy("conv_id").orderBy("window")

    def start_after(k: int) -> Column:
        """Tokens before the window ``k`` after this one; null if there is none."""
        there = F.max("upto").over(by_window.rangeBetween(k, k)).isNotNull()
        return F.when(there, F.max("upto").over(by_window.rangeBetween(k - 1, k - 1)))

    placed = numbered.withColumn("next1", start_after(1)).withColumn("next2", start_after(2))
    is_system = (F.col("n") == 1) & (F.col("role") == "system")

    def as_history(k: int) -> Column:
        near = F.col(f"next{k}") - F.col("upto") + F.col("tokens") <= history_tokens
        return F.when(near & ~is_system, F.struct((F.col("window") + k).alias("window"), F.lit(True).alias("again")))

    uses = F.array_compact(F.array(F.struct("window", F.lit(False).alias("again")), as_history(1), as_history(2)))
    head, body = _head(F.col("role")), escape(F.col("text"))
    piece = F.struct(
        "n", "again", F.concat(head, body, F.lit(TURN_END)).alias("text"),
        F.length(head).alias("at"), F.length(body).alias("length"), ((F.col("role") == "assistant") & ~F.col("again")).alias("target"),
    )
    windows = (
        placed.select("conv_id", "n", "role", "text", "system", F.explode(uses).alias("use"))
        .select("conv_id", "n", "role", "text", "system", "use.*")
        .groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list(piece)).alias("pieces"), F.first("system").alias("system"))
    )
    kept = F.when((F.col("window") > 1) & F.col("system").isNotNull(), F.concat(_head(F.col("system.role")), escape(F.col("system.text")), F.lit(TURN_END)))
    spans = F.aggregate(
        "pieces",
        F.struct(F.length(F.coalesce(kept, F.lit(""))).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("found")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["text"])).alias("at"),
            F.when(p["target"], F.concat(s["found"], F.array(F.struct((s["at"] + p["at"]).alias("start"), p["length"].alias("length"))))).otherwise(s["found"]).alias("found"),
        ),
        lambda s: s["found"],
    )
    return windows.select(
        "conv_id", "window",
        F.concat(F.coalesce(kept, F.lit("")), F.array_join("pieces.text", "")).alias("text"),
        (F.size(F.filter("pieces", lambda p: p["again"])) + kept.isNotNull().cast("int")).alias("repeated"),
        spans.alias("targets"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with the new turns ``(role, text)`` and the target texts, read from the formatted text."""
    pieces = F.split("text", TURN_END)
    new = F.slice(pieces, F.col("repeated") + 1, F.greatest(F.size(pieces) - 1 - F.col("repeated"), F.lit(0)))
    head = r"(?s)\A### ((?:[^\\:]|\\.)*+): "

    def turn(piece: Column) -> Column:
        return F.struct(unescape(F.regexp_extract(piece, head, 1)).alias("role"), unescape(F.regexp_replace(piece, head, "")).alias("text"))

    learned = F.transform("targets", lambda t: unescape(F.substring("text", t["start"] + 1, t["length"])))
    return windows.withColumn("turns", F.transform(new, turn)).withColumn("learned", learned)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up what the formatted texts hold, one row each.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` all
    texts to learn from, in order.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_turns(format_conversations(turns)).select(
        "conv_id", F.length("text").alias("chars"), F.size("turns").alias("n"),
        F.struct("window", lines.alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
