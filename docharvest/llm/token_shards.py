"""Token ids of documents in binary shards with access to single documents.

A shard holds documents in ascending order of their ids.  Each document's
token ids, as little-endian unsigned 32-bit integers, are compressed on their
own with a zstandard dictionary that all shards share, so that short documents
stay small and can be read without their neighbours.

    magic "TOKSHRD1" | SHA-256 of the dictionary (32 bytes)
    one zstandard frame per document
    offsets of all frames and of their end, token counts, document ids (int64 each)
    number of documents (int64) | magic

The dictionary lies beside the shards as ``<hash>.dict``.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches, kept_in_worker
from docharvest.llm.shared_files import new_file, open_file, open_store

MAGIC = b"TOKSHRD1"
HEAD = len(MAGIC) + 32
#: Documents, and bytes of each one's ids, that the dictionary is trained on.
DICTIONARY_DOCS = 1_000
DICTIONARY_SAMPLE_BYTES = 8_192
DICTIONARY_BYTES = 64 * 1024
#: Pieces of text whose ids a worker remembers, and those that it looks up together.
REMEMBERED = 300_000
TOGETHER = 1 << 20

# Where texts may be cut: before a blank or line end behind a character that isn't white space.
_CUT_BEFORE = np.zeros(256, bool)
_CUT_BEFORE[[ord(" "), ord("\n")]] = True
# By the last two bytes before: whether a character ends there that no Unicode version counts as white space.
_SOLID = np.tile(np.arange(256) > 0x20, (256, 1))
for _lead, _last in ((0xC2, (0x85, 0xA0)), (0x9A, (0x80,)), (0xA0, (0x8E,)), (0x81, (0x9F,)), (0x80, (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF))):
    _SOLID[_lead, _last] = False
# A piece that begins with its only white space and can stand before any other piece.
_PLAIN = re.compile(r"[ \n][^\s\x00-\x1f\x7f\u180e]+")


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` file.

    Byte-level tokenizers with the usual word pattern never join characters
    across the beginning of white space.  There texts are cut into pieces,
    mostly words, and each batch encodes its different pieces once.  Other
    tokenizers encode every text in one go.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.by_piece = self.tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False" in str(self.tokenizer.pre_tokenizer)
        self.known: dict[str, bytes] = {}
        # Whether a token begins with a blank or a line end, by the tokenizer's signs for them.
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.begins[[i for token, i in self.tokenizer.get_vocab().items() if token[0] in "ĠĊ"]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __call__(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        return next(self.each(pa.array([text], pa.string())))

    def each(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text."""
        if not self.by_piece:
            yield from (self._encode(t.as_py() or "").tobytes() for t in texts)
            return
        texts = texts.fill_null("")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int32)
        raw = np.frombuffer(data, np.uint8)[: ends[-1]] if data else np.zeros(0, np.uint8)
        cut = np.zeros(ends[-1] + 1, bool)
        at = np.flatnonzero(_CUT_BEFORE[raw[ends[0] :]]) + ends[0]
        at = at[at >= ends[0] + 2]
        cut[at] = _SOLID.ravel()[raw[at - 2].astype(np.int64) << 8 | raw[at - 1]]
        cut[ends] = True
        cuts = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
        ids, counts = zip(*(self._pieces(pieces[k : k + TOGETHER]) for k in range(0, max(len(pieces), 1), TOGETHER)))
        ids, before = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        bounds = before[np.searchsorted(cuts, ends)].tolist()
        yield from (ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))

    def _pieces(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and how many each has."""
        coded = pieces.dictionary_encode()
        distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = self._learn([p for p in distinct if p not in self.known])
        own = [new[p] if p in new else self.known[p] for p in distinct]
        ids, size = np.frombuffer(b"".join(own), "<u4"), np.fromiter(map(len, own), np.int64, len(own)) // 4
        if len(self.known) > REMEMBERED:
            self.known.clear()
        often = np.bincount(code, minlength=len(distinct)) > 1
        self.known.update((distinct[k], own[k]) for k in np.flatnonzero(often).tolist())
        first, count = (np.cumsum(size) - size)[code], size[code]
        return ids[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())], count

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces; plain ones are encoded many at a time."""
        plain = [p for p in pieces if _PLAIN.fullmatch(p)]
        found = {}
        for first in range(0, len(plain), 1000):
            some = plain[first : first + 1000]
            ids = self._encode("".join(some))
            raw, starts = ids.tobytes(), (4 * np.flatnonzero(self.begins[ids])).tolist()
            found.update(zip(some, (raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)]))))
        found.update((p, self._encode(p).tobytes()) for p in pieces if p not in found)
        return found


def _encoder(tokenizer_file: str) -> TextEncoder:
    return kept_in_worker(f"encoder of {tokenizer_file}", lambda: TextEncoder(tokenizer_file))


def train_dictionary(texts: DataFrame, tokenizer_file: str) -> bytes:
    """A dictionary from parts of the ids of some documents of column ``text``; hashes pick both."""
    share = min(1.0, DICTIONARY_DOCS / max(texts.count(), 1))

    @F.arrow_udf("binary")
    def serialized(column: pa.Array) -> pa.Array:
        parts = []
        for ids in _encoder(tokenizer_file).each(column):
            first = 4 * (zlib.crc32(ids) % max((len(ids) - DICTIONARY_SAMPLE_BYTES) // 4, 1))
            parts.append(ids[first : first + DICTIONARY_SAMPLE_BYTES])
        return pa.array(parts, pa.binary())

    picked = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= int(share * (1 << 20)))
    samples = [bytes(r[0]) for r in picked.select(serialized("text")).limit(2 * DICTIONARY_DOCS).collect()]
    samples = sorted(s for s in samples if s)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: their ids themselves serve as the shared prefix
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if len(raw) >= 8 else None


def write_token_shards(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = 2, id_col: str = "doc_id", text_col: str = "text", shards: int | None = None
) -> DataFrame:
    """Encode all texts into shards below ``folder``; returns their list, in order.

    The list ``(shard, file, first_id, docs, tokens, bytes)`` is stored as
    ``folder/shards``.  A null text counts as empty; ``end_id`` closes each
    document.  Rows that repeat an id are all kept, ordered by a hash of their
    text; a null id comes first.  An empty table gives an empty list.
    """
    spark = docs.sparkSession
    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    raw = train_dictionary(texts, tokenizer_file)
    digest = hashlib.sha256(raw).digest()
    store, path = open_store(f"{folder}/{digest.hex()}.dict")
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        out.write(raw)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = _encoder(tokenizer_file), b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        compress = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw), write_content_size=True).compress
        first = next(batches, None)
        if first is None:
            return
        ids, sizes, offsets = [], [], [HEAD]
        with new_file(folder, "tokens.bin") as (out, uri):
            out.write(MAGIC + digest)
            while first is not None:
                for doc, tokens in zip(first.column("id").to_pylist(), encode.each(first.column("text"))):
                    tokens += end
                    frame = compress(tokens)
                    out.write(frame)
                    ids.append(np.iinfo(np.int64).min if doc is None else doc)
                    sizes.append(len(tokens) // 4)
                    offsets.append(offsets[-1] + len(frame))
                first = next(batches, None)
            for column in (offsets, sizes, ids, [len(ids)]):
                out.write(np.array(column, "<i8").tobytes())
            out.write(MAGIC)
        row = {"shard": TaskContext.get().partitionId(), "file": uri, "first_id": ids[0], "docs": len(ids), "tokens": sum(sizes), "bytes": offsets[-1]}
        if ids:
            yield pa.RecordBatch.from_pylist([row])

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", "text_hash"]
    ordered = texts.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(shards, *order).sortWithinPartitions(*order)
    ordered.drop("text_hash").mapInArrow(write, "shard long, file string, first_id long, docs long, tokens long, bytes long").write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards").orderBy("shard")


class TokenShard:
    """An open shard; ``shard[k]`` reads only the ids of its document number ``k``."""

    def __init__(self, uri: str):
        self.source = open_file(uri)
        end = self.source.size()
        self.source.seek(end - len(MAGIC) - 8)
        tail = self.source.read()
        head = self._range(0, HEAD)
        if tail[8:] != MAGIC or head[: len(MAGIC)] != MAGIC:
            raise ValueError(f"{uri} is no complete token shard")
        n = int(np.frombuffer(tail[:8], "<i8")[0])
        index = np.frombuffer(self._range(end - len(MAGIC) - 8 * (3 * n + 2), 8 * (3 * n + 1)), "<i8")
        self.offsets, self.sizes, self.ids = index[: n + 1], index[n + 1 : 2 * n + 1], index[2 * n + 1 :]
        digest = head[len(MAGIC) :]
        with open_file(f"{uri.rpartition('/')[0]}/{digest.hex()}.dict") as file:
            raw = file.read()
        if hashlib.sha256(raw).digest() != digest:
            raise ValueError(f"the dictionary of {uri} has changed")
        self.decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(raw)).decompress

    def _range(self, offset: int, length: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(length)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, k: int) -> np.ndarray:
        return np.frombuffer(self.decompress(self._range(int(self.offsets[k]), int(self.offsets[k + 1] - self.offsets[k]))), "<u4")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of all documents, from the files.

    ``start`` is the number of ids of all documents before; ``ids_crc32`` is
    taken over the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/shards").orderBy("shard").collect()  # one row per written task
    before = np.cumsum([0, *(s["tokens"] for s in shards)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for row in (r for b in batches for r in b.to_pylist()):
            shard = TokenShard(row["file"])
            starts = row["before"] + np.cumsum(shard.sizes) - shard.sizes
            for first in range(0, len(shard), 5000):
                part = range(first, min(first + 5000, len(shard)))
                sums = [zlib.crc32(shard[k].tobytes()) for k in part]
                ids = pa.array([None if i == np.iinfo(np.int64).min else i for i in shard.ids[part.start : part.stop].tolist()], pa.int64())
                columns = [ids, pa.array(starts[part.start : part.stop]), pa.array(shard.sizes[part.start : part.stop]), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = [(s["file"], b) for s, b in zip(shards, before)]
    listed = spark.createDataFrame(rows, "file string, before long").repartition(max(len(rows), 1))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
