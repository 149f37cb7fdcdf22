"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, the majority of the hashes of all word shingles of a
text.  Fingerprints that differ in at most three bits are linked, and linked
documents form a component.

Two linked fingerprints agree in at least five of their eight byte positions.
An inverted index finds them: its keys are the bytes at four positions, in the
14 choices of positions (each closed under exclusive or) of which one always
lies inside the positions that agree.  For each pair that an index entry brings
together the equal bytes are counted, pairs with five or more are kept, and
their differing bits are verified.  (Entries for single bytes would each hold a
256th of all fingerprints and propose nearly every pair.)

Copies share one fingerprint and are one entry.  Entries of any size are linked
without comparing all their pairs, see ``link_group``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches
from docharvest.operators.components import connected_components
from docharvest.session import run_folder

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Equal byte positions of two fingerprints that differ in at most ``MAX_BITS`` bits.
MIN_EQUAL_BYTES = 8 - MAX_BITS
#: Entries with more fingerprints are split by one more byte, which at least one position shares.
SPLIT_ABOVE = 100_000
#: Groups up to this size are compared pair by pair.
COMPARE_UP_TO = 512

POSITIONS = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no words.

    Words end at ASCII white space, and A-Z count as a-z.  Repeated shingles
    count each time; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        total = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8", total)
    counts = np.zeros(64, np.int64)
    for first in range(0, total, 1 << 16):
        part = hashes[first : first + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (bigint)."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return in_small_batches(docs).withColumn("fingerprint", hashed(F.col(text_col)))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the nodes a[i] and b[i], and all that hangs on them, one label: the smallest."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x[apart], y[apart]), np.minimum(x[apart], y[apart]))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_group(prints: np.ndarray, free_bits: np.ndarray) -> np.ndarray:
    """For each of some distinct fingerprints, the index of the first one of its component.

    All agree outside ``free_bits`` (single-bit masks).  Larger groups meet at
    stations: a station is a value within one bit of some fingerprint, and each
    fingerprint within two bits of it is linked to that one.  This finds just
    the pairs within three bits, in time that grows with the group's size.
    """
    n = len(prints)
    labels = np.arange(n)
    if n <= COMPARE_UP_TO:
        a, b = np.triu_indices(n, 1)
        differ = prints[a] ^ prints[b]
        near = np.count_nonzero(differ.view(np.uint8).reshape(-1, 8) == 0, axis=1) >= MIN_EQUAL_BYTES
        near[near] = np.bitwise_count(differ[near]) <= MAX_BITS
        _merge(labels, a[near], b[near])
        return labels
    one = np.concatenate([np.zeros(1, np.uint64), free_bits])
    two = np.concatenate([one, [x ^ y for x, y in combinations(free_bits, 2)]]).astype(np.uint64)
    stations, owner = np.unique((prints[:, None] ^ one).ravel(), return_index=True)
    owner //= len(one)
    for mask in two:
        at = np.searchsorted(stations, prints ^ mask)
        at[at == len(stations)] = 0
        hit = np.flatnonzero(stations[at] == prints ^ mask)
        _merge(labels, hit, owner[at[hit]])
    return labels


def _link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the groups in rows sorted by (places, bytes), each fingerprint to the first of its component."""
    places = bytes_ = prints = np.zeros(0, np.uint64)

    def links(last: bool):
        nonlocal places, bytes_, prints
        starts = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]) | (bytes_[1:] != bytes_[:-1])]))
        ends = np.append(starts[1:], len(prints))
        found = [np.zeros((2, 0), np.uint64)]
        for s, e in zip(starts, ends) if last else zip(starts[:-1], ends[:-1]):
            own = np.unique(prints[s:e])
            free = [np.uint64(1) << np.uint64(8 * p + k) for p in range(8) if not int(places[s]) >> p & 1 for k in range(8)]
            first = link_group(own, np.array(free, np.uint64))
            moved = first != np.arange(len(own))
            found.append(np.stack([own[moved], own[first[moved]]]))
        keep = len(prints) if last else starts[-1]
        places, bytes_, prints = places[keep:], bytes_[keep:], prints[keep:]
        a, b = np.concatenate(found, axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        new = [batch.column(k).to_numpy().astype(np.int64).view(np.uint64) for k in range(3)]
        places, bytes_, prints = (np.concatenate(x) for x in zip((places, bytes_, prints), new))
        if len(prints):
            yield links(last=False)
    if len(prints):
        yield links(last=True)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``MAX_BITS`` bits.

    ``prints`` must be cheap to read again, such as a stored table.
    """

    def bytes_at(positions) -> F.Column:
        return F.col("fingerprint").bitwiseAND(F.lit(int(np.array(sum(255 << 8 * p for p in positions), np.uint64).view(np.int64))))

    def entry(positions) -> F.Column:
        return F.struct(F.lit(sum(1 << p for p in positions)).alias("places"), bytes_at(positions).alias("bytes"))

    entries = prints.select("fingerprint", F.explode(F.array(*map(entry, POSITIONS))).alias("e")).select("e.*", "fingerprint")
    sizes = (
        entries.groupBy("places", "bytes")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("n > 1")
    )
    sizes_at = f"{run_folder(prints.sparkSession, 'simhash')}/sizes"
    sizes.write.parquet(sizes_at)
    sizes = prints.sparkSession.read.parquet(sizes_at)

    differ = F.col("a").bitwiseXOR(F.col("b"))
    equal_bytes = sum(F.when(differ.bitwiseAND(F.lit(int(np.array(255 << 8 * p, np.uint64).view(np.int64)))) == 0, 1).otherwise(0) for p in range(8))
    pairs = sizes.where("n = 2").where(equal_bytes >= MIN_EQUAL_BYTES).where(F.bit_count(differ) <= MAX_BITS).select("a", "b")

    grouped = entries.join(sizes.where("n > 2").select("places", "bytes", "n"), ["places", "bytes"])
    # In a large entry, too, a linked pair shares one of the four other bytes.
    split = F.array(
        *[
            F.struct(F.col("places").bitwiseOR(F.lit(1 << p)).alias("places"), F.col("bytes").bitwiseOR(bytes_at([p])).alias("bytes"), F.col("places").bitwiseAND(F.lit(1 << p)).alias("own"))
            for p in range(8)
        ]
    )
    whole = F.array(F.struct("places", "bytes", F.lit(0).alias("own")))
    members = (
        grouped.select("fingerprint", F.explode(F.when(F.col("n") > SPLIT_ABOVE, split).otherwise(whole)).alias("e"))
        .where("e.own = 0")
        .select("e.places", "e.bytes", "fingerprint")
        .repartition("places", "bytes")
        .sortWithinPartitions("places", "bytes")
    )
    return pairs.union(members.mapInArrow(_link_sorted, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, is_first)`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links.  Null
    and blank texts have fingerprint 0 and are linked like any others.
    ``text_hash`` is ``xxhash64`` of the text; with the id it tells rows apart
    that repeat an id.  ``is_first`` marks the smallest id and hash of each
    component, null ids last; only rows that repeat both share the mark.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    hashed = with_fingerprint(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), shingle_words=shingle_words)
    hashed.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint").write.parquet(f"{folder}/documents")
    own = spark.read.parquet(f"{folder}/documents")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    own.groupBy("fingerprint").agg(F.min(row).alias("first")).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    groups = connected_components(fingerprint_links(prints.select("fingerprint")), f"{folder}/components")
    placed = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first").alias("smallest"))
    by_print = placed.join(smallest, "component").select("fingerprint", "smallest")
    is_first = F.col("doc_id").eqNullSafe(F.col("smallest.doc_id")) & (F.col("text_hash") == F.col("smallest.text_hash"))
    return own.join(by_print, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("smallest.doc_id").alias("component_id"), is_first.alias("is_first")
    )
