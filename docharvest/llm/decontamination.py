"""Find passages of benchmark items in documents by winnowing.

A benchmark item is covered by windows of ``WINDOW_WORDS`` consecutive words; a
shorter item is one window.  A document's word is *hit* if it lies in any
occurrence of a window.

Both sides keep the smallest hash of ``GRAM_WORDS`` words in each window, so a
whole shared window always shares a kept hash.  Documents' and items' kept
hashes are joined, and the words around each match are compared as text, which
extends it to whole windows and drops chance matches.

Documents are read once.  Before the join, a bit table of fixed size built from
the items' hashes drops the documents' hashes that no item has; however large
the benchmark grows, it only lets more rows pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches
from docharvest.llm.word_hashes import gram_hashes, winnow, word_hashes
from docharvest.session import run_folder

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: Bits of the table of items' hashes (a power of two): 1 MB.
TABLE_BITS = 1 << 23
#: A document is contaminated if at least this share of its words is hit.
MIN_HIT_SHARE = (1, 20)


def kept_grams(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes that winnowing keeps for windows of ``size`` words, and words per hash."""
    k = min(GRAM_WORDS, size)
    grams = gram_hashes(hashes, k)
    at = winnow(grams, size - k + 1)
    return at, grams[at] ^ np.uint64(size), k


def _words(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    return [raw[s:e].lower().decode("utf-8", "replace") for s, e in zip(starts, ends)]


_ITEM = "array<struct<size:int,hashes:array<bigint>,windows:array<string>>>"


def _item_windows(texts: pa.Array) -> pa.Array:
    """For each item, its windows as text and the hashes that winnowing keeps."""
    out = []
    for text in texts:
        raw = (text.as_py() or "").encode("utf-8", "replace")
        starts, ends, hashes = word_hashes(np.frombuffer(raw, np.uint8))
        size = min(WINDOW_WORDS, len(starts))
        if not size:
            out.append([])
            continue
        words = _words(raw, starts, ends)
        windows = {" ".join(words[k : k + size]) for k in range(len(words) - size + 1)}
        kept = np.unique(kept_grams(hashes, size)[1]).view(np.int64)
        out.append([{"size": size, "hashes": kept.tolist(), "windows": sorted(windows)}])
    return pa.array(out, pa.list_(pa.struct([("size", pa.int32()), ("hashes", pa.list_(pa.int64())), ("windows", pa.list_(pa.string()))])))


_SCAN = pa.struct(
    [
        ("n_words", pa.int64()),
        ("found", pa.list_(pa.struct([("size", pa.int32()), ("hash", pa.int64()), ("first", pa.int64()), ("words", pa.list_(pa.string()))]))),
    ]
)


def _scanner(table: np.ndarray, sizes: list[int]):
    """A function over texts: number of words, and the words around each kept hash that the table has."""

    @F.arrow_udf("struct<n_words:bigint,found:array<struct<size:int,hash:bigint,first:bigint,words:array<string>>>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            raw = (text.as_py() or "").encode("utf-8", "replace")
            starts, ends, hashes = word_hashes(np.frombuffer(raw, np.uint8))
            found = []
            for size in sizes:
                at, kept, k = kept_grams(hashes, size)
                slot = kept & np.uint64(TABLE_BITS - 1)
                there = (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                for p, h in zip(at[there].tolist(), kept[there].view(np.int64).tolist()):
                    first, last = max(0, p + k - size), min(len(starts), p + size)
                    found.append({"size": size, "hash": h, "first": first, "words": _words(raw, starts[first:last], ends[first:last])})
            out.append({"n_words": len(starts), "found": found})
        return pa.array(out, _SCAN)

    return scan


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """The items' hashes as a table of ``TABLE_BITS`` bits, the most that can reach the driver."""
    slot = F.col("hash").bitwiseAND(F.lit(TABLE_BITS - 1))
    rows = (
        hashes.select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document row: ``doc_id, text_hash, n_words, n_hit, items, contaminated``.

    ``items`` holds the ids, as sorted strings, of the items with a window in
    the document.  ``text_hash`` is ``xxhash64`` of the text; with the id it
    tells rows apart that repeat an id.  Null texts have no words, and items
    without words or ids have no windows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")
    items = benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("string").alias("item"), F.explode(F.arrow_udf(_item_windows, _ITEM)(F.col(item_text))).alias("w")
    )
    items.select("item", "w.*").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    hashes = items.select("size", F.explode("hashes").alias("hash")).distinct()
    sizes = sorted(r[0] for r in hashes.select("size").distinct().collect())  # WINDOW_WORDS values at most

    scan = _scanner(_bit_table(hashes), sizes)(F.col(text_col))
    in_small_batches(docs).select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), scan.alias("s")).select(
        "doc_id", "text_hash", "s.*"
    ).write.parquet(f"{folder}/scan")
    scanned = spark.read.parquet(f"{folder}/scan")

    matches = scanned.select("doc_id", "text_hash", F.explode("found").alias("f")).select("doc_id", "text_hash", "f.*").join(hashes, ["size", "hash"])
    shift = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size")))
    windows = (
        matches.where(F.size("words") >= F.col("size"))
        .select("doc_id", "text_hash", "size", "first", "words", shift.alias("shift"))
        .select(
            "doc_id", "text_hash", "size", (F.col("first") + F.col("shift")).alias("start"),
            F.array_join(F.slice("words", F.col("shift") + 1, F.col("size")), " ").alias("window"),
        )
        .distinct()
    )
    by_window = items.select("item", F.explode("windows").alias("window")).groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = windows.join(by_window, "window")
    # Hit words are the union of the windows' word ranges, taken in order of their starts.
    ranges = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    covered = F.aggregate(
        ranges,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, r: F.struct(
            (s["n"] + F.greatest(r["end"] - F.greatest(r["start"], s["upto"]), F.lit(0))).alias("n"), F.greatest(r["end"], s["upto"]).alias("upto")
        ),
        lambda s: s["n"],
    )
    per_doc = hits.groupBy("doc_id", "text_hash").agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    per_doc = per_doc.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "n_hit", "items")
    part, whole = MIN_HIT_SHARE
    return (
        scanned.join(per_doc, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
        .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (whole * F.col("n_hit") >= part * F.col("n_words")))
    )
