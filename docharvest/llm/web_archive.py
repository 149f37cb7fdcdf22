"""Web archives (WARC 1.1) of pages, with a two-level index of their captures.

Records are gzip members of their own, so each can be read alone.  Of pages
with equal payloads the one with the smallest id is a ``response`` record; the
others are ``revisit`` records that refer to it and hold headers only.

The index sorts captures by URL with the host's labels reversed, which puts a
site's pages side by side, and packs them in compressed blocks.  Each index
file ends with a sparse directory, the first key of each block.  A lookup
searches the list of files, then one directory, and then reads a single block
and the ranges of the records it names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches
from docharvest.llm.shared_files import new_file, open_file, read_range

#: Captures in a block of the index.
BLOCK_LINES = 2_000
#: Equal payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 0

_CAPTURE = "url_key string, page_id long, record_type string, payload_digest string, file string, offset long, length long"
_LINE_END = "\r\n"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``; empty for null."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"\A(?s:.*?)://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, digest: str, date: str) -> bytes:
    payload = (row["html"] or "").encode("utf-8", "replace")
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK{_LINE_END}Content-Type: text/html; charset=utf-8{_LINE_END}Content-Length: {len(payload)}{_LINE_END * 2}".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}{_LINE_END}" for k, v in head.items())
    return gzip.compress(f"WARC/1.1{_LINE_END}{lines}{_LINE_END}".encode() + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages (page_id, url, html)``; returns the captures, one row each.

    A null html counts as empty.  ``date`` is the capture time of all records.
    Rows that repeat an id and payload are responses if that id is the smallest,
    and so is every row without an id.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    digest = F.unhex(F.sha1(html))
    repeated = (
        pages.where(F.octet_length(html) >= MIN_REVISIT_BYTES)
        .groupBy(digest.alias("same"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    marked = (
        in_small_batches(pages)
        .select("page_id", "url", "html", digest.alias("digest"), url_key(F.col("url")).alias("url_key"))
        .join(repeated, F.col("digest") == F.col("same"), "left")
        .select("page_id", "url", "html", "url_key", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, len(batch), 200) for row in batch.slice(part, 200).to_pylist())
        row = next(rows, None)
        if row is None:
            return
        found = []
        with new_file(f"{folder}/archives", "pages.warc.gz") as (out, uri):
            while row is not None:
                own = payload_digest((row["html"] or "").encode("utf-8", "replace"))
                offset = out.tell()
                length = out.write(_record(row, own, date))
                kind = "response" if row["refers_to"] is None else "revisit"
                found.append((row["url_key"], row["page_id"], kind, own, uri, offset, length))
                row = next(rows, None)
        for first in range(0, len(found), 10_000):
            yield _captures(found[first : first + 10_000])

    marked.mapInArrow(write, _CAPTURE).write.parquet(f"{folder}/captures")
    return spark.read.parquet(f"{folder}/captures")


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _captures(rows: list) -> pa.RecordBatch:
    """Captures as a batch; a column of nulls alone keeps its type."""
    kinds = [pa.int64() if part.endswith(" long") else pa.string() for part in _CAPTURE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], _names(_CAPTURE))


def write_index(captures: DataFrame, folder: str) -> None:
    """Sort captures into index files below ``folder``, listed in ``folder/index``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory, lines, first_keys = [], [], []
        with new_file(f"{folder}/index-files", "captures.idx") as (out, uri):

            def close_block() -> None:
                offset = out.tell()
                out.write(block := zlib.compress("\n".join(lines).encode()))
                directory.append((first_keys[0], offset, len(block)))
                lines.clear()
                first_keys.clear()

            for row in (r for b in batches for r in b.to_pylist()):
                lines.append(json.dumps(list(row.values()), ensure_ascii=False))
                first_keys.append(row["url_key"])
                if len(lines) == BLOCK_LINES:
                    close_block()
            if lines:
                close_block()
            out.write(tail := zlib.compress(json.dumps(directory).encode()))
            out.write(len(tail).to_bytes(8, "little"))
        if directory:
            yield pa.RecordBatch.from_pylist([{"first_key": directory[0][0], "file": uri}])

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["url_key", "page_id"]
    ordered = captures.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, "first_key string, file string").write.parquet(f"{folder}/index")


def _directory(file: str) -> list[tuple[str, int, int]]:
    with open_file(file) as source:
        end = source.size()
        source.seek(end - 8)
        length = int.from_bytes(source.read(8), "little")
        source.seek(end - 8 - length)
        return [tuple(x) for x in json.loads(zlib.decompress(source.read(length)))]


def _block(file: str, offset: int, length: int) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(read_range(file, offset, length)).decode().split("\n")]


def find_captures(spark: SparkSession, folder: str, key: str) -> list[dict]:
    """All captures of one URL key, by binary search in the files' list, a directory and a block.

    Keys are ordered by their UTF-8 bytes, as Spark sorts them.
    """
    files = sorted((r["first_key"].encode(), r["file"]) for r in spark.read.parquet(f"{folder}/index").collect())  # one per index task
    found, target = [], key.encode()
    for first, file in files[max(bisect_left(files, (target,)) - 1, 0) :]:
        if first > target:
            break
        blocks = _directory(file)
        starts = [b[0].encode() for b in blocks]
        for _, offset, length in blocks[max(bisect_left(starts, target) - 1, 0) : bisect_right(starts, target)]:
            lines = _block(file, offset, length)
            keys = [line[0].encode() for line in lines]
            found += lines[bisect_left(keys, target) : bisect_right(keys, target)]
    return [dict(zip(_names(_CAPTURE), line)) for line in found]


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All captures, from the blocks of the index."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.column("file").to_pylist()):
            for _, offset, length in _directory(file):
                yield _captures(_block(file, offset, length))

    files = spark.read.parquet(f"{folder}/index").select("file")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file").mapInArrow(read, _CAPTURE)


def parse_record(member: bytes) -> dict:
    """Headers, payload and page ids of one archived record."""
    raw = gzip.decompress(member)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(_LINE_END)[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page, refers_to = (fields.get(name, "").rpartition(":")[2].rstrip(">") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": None if page in ("", "None") else int(page),
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to) if refers_to else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def read_records(captures: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of archived records.

    Each record is read by its range in the archive; a response whose payload
    doesn't match its digest or length fails the job.
    """
    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, source = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["file"] != file:
                    file, source = row["file"], open_file(row["file"])
                source.seek(row["offset"])
                record = parse_record(source.read(row["length"]))
                payload = record.pop("payload")
                if payload is not None and (len(payload), payload_digest(payload)) != (record["payload_bytes"], record["payload_digest"]):
                    raise ValueError(f"damaged record at {row['offset']} of {row['file']}")
                out.append(record)
            columns = [pa.array([r[n] for r in out], pa.string() if n in ("payload_digest", "record_type") else pa.int64()) for n in _names(fields)]
            yield pa.RecordBatch.from_arrays(columns, _names(fields))

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = captures.select("file", "offset", "length").repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(read, fields)
