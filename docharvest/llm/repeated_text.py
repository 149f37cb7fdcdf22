"""Find byte strings that repeat anywhere in a corpus, by merged Burrows-Wheeler transforms.

A byte is repeated if it lies in a string of ``SPAN_BYTES`` bytes that also
starts earlier: in a document with a smaller id, or before in the same one.

Sorting all suffixes of a corpus at once isn't possible, and most text never
repeats.  So each string of ``SPAN_BYTES`` bytes is filed under its smallest
hash of ``GRAM_BYTES`` bytes, its anchor, which equal strings share.  Strings
that follow each other mostly have the same anchor and form one segment.  Copies of a
segment are one, told by 128 bits of hashes.  An anchor with a single segment is
done: its first copy is kept whole.  Where different segments share an anchor,
strings may be equal in part of them.  These segments meet in buckets of bounded
size.  There, shards of segments get a Burrows-Wheeler
transform each, and the transforms are merged by refining how they interleave:
after n passes all suffixes are in order by n bytes, and those with equal
prefixes of n bytes form an interval.  The intervals of ``SPAN_BYTES`` bytes are the
repeated strings, and the first occurrence of each is kept.

A frequent anchor's segments are
spread over buckets, and the buckets' first occurrences are compared at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches
from docharvest.llm.word_hashes import mix, powers
from docharvest.session import run_folder

SPAN_BYTES = 100
GRAM_BYTES = 32
#: Bytes of segments in a bucket and in a shard, about.
BUCKET_BYTES = 1 << 19
SHARD_BYTES = 1 << 18
#: An anchor with more occurrences is spread over several buckets.
SPREAD_ABOVE = 5_000

_PIECE = 1 << 19
_BYTE_VALUE = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
# A segment's place: 24 bits to tell texts apart that share an id, 31 of its offset, 8 of its number of strings.
_PLACE = [("text", 39, 24), ("at", 8, 31), ("count", 0, 8)]


def _part(place: F.Column, name: str) -> F.Column:
    shift, bits = next((s, b) for n, s, b in _PLACE if n == name)
    return F.shiftright(place, shift).bitwiseAND(F.lit((1 << bits) - 1))


def segments(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, offset and number of strings of each segment of a text."""
    found = []
    width = SPAN_BYTES - GRAM_BYTES + 1
    for first in range(0, len(raw) - SPAN_BYTES + 1, _PIECE):
        hashes = _BYTE_VALUE[raw[first : first + _PIECE + SPAN_BYTES - 1]]
        up, down = powers(_PIECE + SPAN_BYTES)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
        step = 1
        while step < GRAM_BYTES:
            hashes = hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64)) + hashes[step:]
            step *= 2
        hashes = mix(hashes)
        # Smallest hash of each window, the first of equal ones, by doubling the window.
        least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
        step = 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < width:
            least = np.minimum(least[: step - width], least[width - step :])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(starts, len(anchor)))
        whole = mix((sums[starts + count + SPAN_BYTES - 1] - sums[starts]) * down[starts] + count.astype(np.uint64))
        found.append((hashes[anchor[starts]], whole, starts + first, count))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            text = batch.column("text")[row].as_py()
            anchor, whole, at, count = segments(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
            if len(at):
                place = batch.column("mark")[row].as_py() << 39 | at << 8 | count
                doc = np.full(len(at), batch.column("doc")[row].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc), pa.array(place)], ["anchor", "content", "doc", "place"])


def transform(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of strings that each end with a 0.

    The ends are ordered as the strings are and differ from each other.
    """
    key, ended = np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    for k in range(7):
        byte = np.append(codes[k:], np.zeros(min(k, len(codes)), codes.dtype))
        key = key << 8 | np.where(ended, 0, byte)
        ended |= byte == 0
    order = np.argsort(key, kind="stable")
    new = np.append([True], key[order[1:]] != key[order[:-1]]) | ended[order]
    tied, step = np.arange(len(codes)), 7
    rank = np.empty(len(codes), np.int64)
    while True:
        # Suffixes that are equal so far share the place of the first of them.
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            return order, codes[order - 1]
        suffix = order[tied]
        key = rank[suffix] * len(codes) + rank[suffix + step]
        by = np.argsort(key, kind="stable")
        order[tied] = suffix[by]
        new = np.append([True], key[by[1:]] != key[by[:-1]])
        step *= 2


def merge_transforms(transforms: list[np.ndarray], depth: int) -> np.ndarray:
    """Interleave transforms until all suffixes are in order by ``depth`` bytes.

    Returns the interval of each suffix of all transforms, one after the other:
    the place in the merged order where suffixes with the same prefix begin.
    A pass compares one byte more, by where the suffixes without their first
    byte lie.  Only intervals in which the last pass has parted some of these
    can change.  There, the suffixes of each transform are in order already, so
    sorting merges them.
    """
    before = np.cumsum([0, *map(len, transforms)])
    # In a transform's order, the first bytes are its symbols in order.
    rest = np.concatenate([first + np.argsort(own, kind="stable") for first, own in zip(before, transforms)])
    longer = np.empty_like(rest)
    longer[rest] = np.arange(len(rest))
    byte = np.concatenate(transforms)[rest]
    order = np.argsort(byte, kind="stable")
    byte = byte[order]
    first = np.flatnonzero(np.concatenate([[True], (byte[1:] != byte[:-1]) | (byte[1:] == 0)]))
    size = np.zeros(len(byte), np.int64)  # by the place where an interval begins
    size[first] = np.diff(np.append(first, len(byte)))
    interval = np.empty(len(byte), np.int64)
    interval[order] = np.repeat(first, size[first])
    moved = order
    for _ in range(depth - 1):
        touched = np.zeros(len(byte), bool)
        touched[interval[longer[moved]]] = True
        starts = np.flatnonzero(touched & (size > 1))
        if not len(starts):
            break
        count = size[starts]
        ends = np.cumsum(count)
        own = np.repeat(starts, count)
        place = np.arange(ends[-1]) + np.repeat(starts - ends + count, count)
        suffix = order[place]
        key = own * len(byte) + interval[rest[suffix]]
        by = np.argsort(key, kind="stable")
        suffix, key = suffix[by], key[by]
        order[place] = suffix
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(first, len(key)))
        size[place[first]] = count
        now = np.repeat(place[first], count)
        moved = suffix[now != own]
        interval[suffix] = now
    return interval


def equal_strings(texts: list[bytes], size: int = SPAN_BYTES, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, offset and interval of every string of ``size`` bytes; equal strings share an interval."""
    shards, orders, first = [], [], 0
    lengths = np.array([len(t) + 1 for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + shard_bytes, side="right")) - 1)
        # UTF-8 has no byte 255, so all bytes can move up by one and leave 0 for the ends.
        codes = np.frombuffer(b"\xff".join(texts[first:last]) + b"\xff", np.uint8) + np.uint8(1)
        order, symbols = transform(codes)
        orders.append(order + starts[first])
        shards.append(symbols)
        first = last
    interval = merge_transforms(shards, size)
    at = np.concatenate(orders)
    text = np.searchsorted(starts, at, side="right") - 1
    offset = at - starts[text]
    whole = offset + size < lengths[text]
    return text[whole], offset[whole], interval[whole]


_FIRST = "doc long, place long, string binary"


def _first_strings(key: tuple, table: pa.Table) -> pa.Table:
    """The first occurrence of each string in a bucket of distinct segments.

    As places of runs of strings; a string that other buckets may have, too, is
    alone and has its digest.
    """
    texts = table.column("segment").to_pylist()
    doc, place, shared = (table.column(n).to_numpy() for n in ("doc", "place", "shared"))
    text, offset, interval = equal_strings(texts)
    order = np.lexsort((place[text] + (offset << 8), doc[text], interval))
    best = order[np.concatenate([[True], interval[order[1:]] != interval[order[:-1]]])] if len(order) else order
    best = best[np.lexsort((offset[best], text[best]))]
    text, offset = text[best], offset[best]
    alone = shared[text]
    starts = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (offset[1:] != offset[:-1] + 1) | alone[1:]])) if len(text) else text
    count = np.diff(np.append(starts, len(text)))
    text, offset = text[starts], offset[starts]
    digests = [hashlib.md5(texts[t][o : o + SPAN_BYTES]).digest() if shared[t] else None for t, o in zip(text.tolist(), offset.tolist())]
    return pa.table({"doc": doc[text], "place": (place[text] + (offset << 8)) & ~255 | count, "string": pa.array(digests, pa.binary())})


def _slices(texts: pa.Array, places: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, places):
        raw = text.as_py().encode("utf-8", "replace")
        out.append([raw[(at := p >> 8 & 0x7FFFFFFF) : at + (p & 255) + SPAN_BYTES - 1] for p in own.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def _starts(places: pa.Scalar) -> np.ndarray:
    """Offsets of all strings of some segments."""
    place = np.array(places.as_py() or [], np.int64)
    at, count = place >> 8 & 0x7FFFFFFF, place & 255
    return np.repeat(at - np.cumsum(count) + count, count) + np.arange(count.sum())


def _spans(places: pa.Array, kept: pa.Array) -> pa.Array:
    """Maximal runs of bytes in strings at ``places`` that aren't first occurrences."""
    out = []
    for own, first in zip(places, kept):
        starts = np.setdiff1d(_starts(own), _starts(first))
        new = np.flatnonzero(np.concatenate([[True], np.diff(starts) > SPAN_BYTES])) if len(starts) else starts
        last = np.append(new[1:] - 1, len(starts) - 1) if len(starts) else starts
        out.append([{"start": s, "end": e} for s, e in zip(starts[new].tolist(), (starts[last] + SPAN_BYTES).tolist())])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, mark, spans)`` of the documents with repeated bytes; ``spans`` are byte ranges of the UTF-8 text.

    ``doc`` and ``mark`` are as ``document_key`` gives them.  Null ids come
    first.  Rows that repeat an id and its text are one document.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-text")
    doc, mark = document_key(id_col, text_col)
    texts = in_small_batches(docs).select(doc.alias("doc"), mark.alias("mark"), F.col(text_col).alias("text"))

    anchors = texts.mapInArrow(_anchors, "anchor long, content long, doc long, place long")
    same = Window.partitionBy("anchor")
    repeated = anchors.select(
        "anchor", "doc", "place", F.count("*").over(same).alias("n"),
        (F.min("content").over(same) != F.max("content").over(same)).alias("mixed"),
        F.min(F.struct("doc", "place")).over(same).alias("first"),
    ).where("n > 1")
    is_first = F.struct("doc", "place") == F.col("first")
    by_doc = repeated.groupBy("doc", _part(F.col("place"), "text").alias("mark")).agg(
        F.collect_set("place").alias("places"),
        F.collect_set(F.when(~F.col("mixed") & is_first, F.col("place"))).alias("kept"),
        F.collect_set(F.when(F.col("mixed"), F.struct("place", "anchor", "n"))).alias("mixed"),
    )
    by_doc.write.parquet(f"{folder}/places")
    by_doc = spark.read.parquet(f"{folder}/places")

    total = by_doc.agg(F.sum(F.size("mixed"))).first()[0] or 0
    buckets = max(1, total * (SPAN_BYTES + GRAM_BYTES) // BUCKET_BYTES)
    sliced = F.arrow_udf(_slices, "array<binary>")(F.col("text"), F.col("mixed.place"))
    cut = texts.join(by_doc.where(F.size("mixed") > 0).drop("places", "kept"), ["doc", "mark"]).select("doc", "mixed", sliced.alias("segment"))
    rows = cut.select("doc", F.explode(F.arrays_zip("mixed", "segment")).alias("s")).select("doc", "s.mixed.*", "s.segment")
    spread = F.when(F.col("n") > SPREAD_ABOVE, F.pmod(F.xxhash64("segment"), F.ceil(F.col("n") / SPREAD_ABOVE))).otherwise(0)
    distinct = (
        rows.groupBy(F.pmod(F.xxhash64("anchor", spread), F.lit(buckets)).alias("bucket"), "segment", (F.col("n") > SPREAD_ABOVE).alias("shared"))
        .agg(F.min(F.struct("doc", "place")).alias("first"))
        .select("bucket", "segment", "shared", "first.*")
    )
    distinct.groupBy("bucket").applyInArrow(_first_strings, _FIRST).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    shared = first.where("string is not null").groupBy("string").agg(F.min(F.struct("doc", "place")).alias("f")).select("f.*")
    found = first.where("string is null").select("doc", "place").union(shared)
    found = found.groupBy("doc", _part(F.col("place"), "text").alias("mark")).agg(F.collect_list("place").alias("found"))
    kept = F.concat("kept", F.coalesce("found", F.array().cast("array<bigint>")))
    spans = F.arrow_udf(_spans, "array<struct<start:bigint,end:bigint>>")(F.col("places"), kept)
    by_doc.join(found, ["doc", "mark"], "left").select("doc", "mark", spans.alias("spans")).where(F.size("spans") > 0).write.parquet(f"{folder}/spans")
    return spark.read.parquet(f"{folder}/spans")


def document_key(id_col: str, text_col: str) -> tuple[F.Column, F.Column]:
    """The id, and 24 bits of the text's hash that tell texts apart that share an id."""
    return F.coalesce(F.col(id_col), F.lit(-(1 << 63))).cast("long"), F.xxhash64(text_col).bitwiseAND(F.lit((1 << 24) - 1))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, spans):
        raw, at, kept = (text.as_py() or "").encode("utf-8", "replace"), 0, []
        for span in own.as_py() or []:
            kept.append(raw[at : span["start"]])
            at = span["end"]
        out.append(b"".join([*kept, raw[at:]]))
    return pa.array(out, pa.binary())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with the ``spans`` removed and the bytes ``kept``.

    Strings are judged on the input, not on what is left.  What is kept may cut
    a character in two.  A null text counts as empty.
    """
    found = repeated_spans(docs, id_col, text_col)
    doc, mark = document_key(id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), doc.alias("doc"), mark.alias("mark"))
    kept = F.arrow_udf(_without, "binary")(F.col("text"), F.col("spans"))
    return rows.join(found, ["doc", "mark"], "left").select(
        "row", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"), kept.alias("kept")
    )
