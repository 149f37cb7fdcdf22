"""Mix a corpus to target weights by iterative proportional fitting.

Each document lies in a cell of source, language and topic.  The cells' token
counts are raked: scaled in turn so that their sums over each dimension meet
the targets, until all three hold at once.  The raked count over the counted
one is a cell's rate: the probability with which its documents are sampled.

Every value of a dimension has a target of its own, however rare it is.  The
cells stay in a table; as many as fit are raked in memory.

Topics are clusters of hashed words.  Their centres start from a sample and are
then moved to the means of all documents, for a few rounds.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches
from docharvest.llm.word_hashes import word_hashes
from docharvest.session import run_folder

DIMENSIONS = ("source", "lang", "topic")
#: More cells than this are raked as a table, which takes a few jobs a round.
RAKE_IN_MEMORY = 200_000
#: Without targets of its own, a dimension's shares are damped by this power.
DAMPING = 0.7
TOPICS = 12
#: Share of all tokens that the sample keeps.
KEEP_TOKENS = 0.8
#: Documents that the centres of topics start from, and rounds over all documents.
TOPIC_SAMPLE = 2_000
TOPIC_ROUNDS = 10
#: Longer words count as several tokens.
TOKEN_BYTES = 12
_SLOTS = 512
# First bytes of long characters, and ASCII symbols.
_IS_TOKEN = np.array([b >= 0xE0 or chr(b) in string.punctuation for b in range(256)])
#: In targets, the joint share of all values that they leave out.
OTHERS = "(others)"


_FOUND = pa.struct([("topic", pa.string()), ("tokens", pa.int64())])


def _count_words(text: str | None) -> tuple[np.ndarray, int]:
    """Counts of the hashed words of a whole text, and an estimate of its tokens.

    A token is each symbol, each character of three or more bytes, as their
    scripts often have no blanks, and each started ``TOKEN_BYTES`` of a word.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, ends, hashes = word_hashes(raw)
    tokens = np.count_nonzero(_IS_TOKEN[raw]) + int((-((starts - ends) // TOKEN_BYTES)).sum())
    return np.bincount((hashes % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS), tokens


def _profile(counts: np.ndarray) -> np.ndarray:
    """Damped counts, of length 65535, in whole numbers whose sums don't depend on their order."""
    damped = np.sqrt(counts)
    return np.rint(damped * (65535 / max(np.linalg.norm(damped), 1e-9))).astype("<u2")


def _profiles(texts: pa.Array) -> pa.Array:
    counted = (_count_words(t.as_py()) for t in texts)
    return pa.array([{"profile": _profile(c).tobytes(), "tokens": n} for c, n in counted], pa.struct([("profile", pa.binary()), ("tokens", pa.int64())]))


def _matrix(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), "<u2").reshape(-1, _SLOTS)


def _unit(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _topic_sums(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each topic, the sum of the profiles nearest to it."""
    nearest = (profiles @ centres.T).argmax(axis=1)
    return np.stack([profiles[nearest == k].sum(axis=0, dtype=np.int64) for k in range(len(centres))])


def _moved(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)


def fit_topics(profiles: DataFrame, topics: int = TOPICS, sample: int = TOPIC_SAMPLE, rounds: int = TOPIC_ROUNDS, seed: int = 5) -> np.ndarray:
    """Topic centres of all rows of ``profiles``, a stored table with a column ``profile``."""
    profiles = profiles.select("profile")
    share = F.pmod(F.xxhash64("profile"), F.lit(1 << 20)) < int(min(1.0, sample / max(profiles.count(), 1)) * (1 << 20)) + 1
    x = _matrix(profiles.where(share).limit(2 * sample).toArrow()["profile"])
    if not len(x):
        return np.zeros((1, _SLOTS))
    x = x[np.lexsort(x.T[:8])]
    centres = _unit(x[np.random.default_rng(seed).choice(len(x), min(topics, len(x)), replace=False)].astype(float))
    for _ in range(20):
        centres = _moved(_topic_sums(x, centres), centres)

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total = np.zeros(centres.shape, np.int64)
            for batch in batches:
                total += _topic_sums(_matrix(batch.column(0)), centres)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

        found = profiles.mapInArrow(sums, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(centres.size)
        total[found["at"].to_numpy()] = found["n"].to_numpy()
        before, centres = centres, _moved(total.reshape(centres.shape), centres)
        if np.allclose(before, centres, rtol=0, atol=1e-6):
            break
    return centres


def _nearest(profile: np.ndarray, centres: np.ndarray) -> str:
    return f"topic{int((centres @ profile).argmax())}"


def topic_finder(centres: np.ndarray):
    """A function over texts that names the nearest topic and counts the tokens."""

    @F.arrow_udf("struct<topic:string,tokens:bigint>")
    def nearest(texts: pa.Array) -> pa.Array:
        counted = (_count_words(t.as_py()) for t in texts)
        return pa.array([{"topic": _nearest(_profile(c), centres), "tokens": n} for c, n in counted], _FOUND)

    return nearest


def _profile_topic(centres: np.ndarray):
    @F.arrow_udf("string")
    def nearest(profiles: pa.Array) -> pa.Array:
        return pa.array([_nearest(p, centres) for p in _matrix(profiles)], pa.string())

    return nearest


def rake(counts: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], keep: float = 1.0, rounds: int = 500, tolerance: float = 1e-9) -> np.ndarray:
    """Scale cells until ``keep`` of all tokens is left, with the target shares in every dimension.

    ``codes`` has a row of value numbers per cell.  No cell can grow beyond its
    count: where a target asks for more than there is, all of it is kept and
    the other cells make up for it.  A target without any tokens is spread over
    the others.
    """
    weights = counts * keep
    if not weights.sum():
        return weights
    has = [np.bincount(codes[:, d], counts, len(t)) > 0 for d, t in enumerate(targets)]
    targets = [np.where(h, t, 0) / max(t[h].sum(), 1e-300) * weights.sum() for t, h in zip(targets, has)]
    for _ in range(rounds):
        before = weights
        for d, target in enumerate(targets):
            now = np.bincount(codes[:, d], weights, len(target))
            weights = weights * np.divide(target, now, out=np.zeros_like(now), where=now > 0)[codes[:, d]]
        weights = np.minimum(weights, counts)
        if np.abs(weights - before).max() < tolerance * counts.sum():
            break
    return weights


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def rake_table(cells: DataFrame, keep: float = 1.0, rounds: int = 500, tolerance: float = 1e-9) -> DataFrame:
    """``rake`` for any number of cells, as ``cells`` with a column ``weight``.

    ``cells`` has one column per dimension, ``tokens`` above 0, and for each
    dimension the target share of the cell's value, such as ``source_share``;
    the shares of a dimension's values add up to 1.
    """
    spark = cells.sparkSession
    folder = run_folder(spark, "raking")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("weight", F.col("tokens") * F.lit(float(keep)))
    written = None
    for step in range(rounds):
        cells = cells.withColumn("before", F.col("weight"))
        for c in DIMENSIONS:
            now = cells.groupBy(c).agg(F.sum("weight").alias("now"))
            scaled = F.when(F.col("now") > 0, F.col("weight") * F.col(f"{c}_share") * F.lit(float(total * keep)) / F.col("now")).otherwise(0.0)
            if c == DIMENSIONS[-1]:
                scaled = F.least(scaled, F.col("tokens").cast("double"))
            cells.join(now, c).withColumn("weight", scaled).drop("now").write.parquet(f"{folder}/{step}-{c}")
            cells = spark.read.parquet(f"{folder}/{step}-{c}")
            if written:
                _remove(spark, written)
            written = f"{folder}/{step}-{c}"
        if (cells.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0) < tolerance * total:
            break
    return cells.drop("before")


def _with_shares(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """``cells`` with the target share of each dimension's value."""
    spark = cells.sparkSession
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    out = cells
    for c in DIMENSIONS:
        own = {v: float(share) for v, share in targets.get(c, {}).items() if v != OTHERS}
        others = targets[c].get(OTHERS, max(0.0, 1 - sum(own.values()))) if c in targets else 1.0
        values = cells.groupBy(c).agg(F.pow(F.sum("tokens") / F.lit(float(total)), F.lit(DAMPING)).alias("damped"))
        values = values.join(spark.createDataFrame(list(own.items()), f"{c} string, own double"), c, "left")
        left_out = values.where("own is null").agg(F.sum("damped")).first()[0] or 1.0
        values = values.select(c, F.coalesce("own", F.col("damped") * F.lit(others / left_out)).alias("share"))
        whole = values.agg(F.sum("share")).first()[0] or 1.0
        out = out.join(values.select(c, (F.col("share") / F.lit(whole)).alias(f"{c}_share")), c)
    return out


def fit_mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP_TOKENS) -> DataFrame:
    """Sampling rates ``(source, lang, topic, rate)`` for ``docs`` with columns ``source, lang, topic, tokens``.

    ``targets`` may give shares by value for any dimension.  The values that it
    leaves out split what is missing to 1, or the share of ``(others)``, by
    their damped counts.  Null values count as the value ``(none)``.  Cells
    without tokens have no rate.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source-mix")
    counted = docs.groupBy(*[_value(c).alias(c) for c in DIMENSIONS]).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    counted.write.parquet(f"{folder}/counted")
    _with_shares(spark.read.parquet(f"{folder}/counted"), targets or {}).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    if cells.count() > RAKE_IN_MEMORY:
        raked = rake_table(cells, keep)
    else:
        table = cells.toArrow().sort_by([(c, "ascending") for c in DIMENSIONS])
        codes, shares = [], []
        for c in DIMENSIONS:
            _, first, code = np.unique(table[c].to_numpy().astype(str), return_index=True, return_inverse=True)
            codes.append(code)
            shares.append(table[f"{c}_share"].to_numpy()[first])
        weights = rake(table["tokens"].to_numpy().astype(float), np.stack(codes, axis=1), shares, keep)
        raked = spark.createDataFrame(table.append_column("weight", pa.array(weights, pa.float64())))
    # As a table, so that Spark knows its size when it chooses a join.
    raked.select(*DIMENSIONS, (F.col("weight") / F.col("tokens")).alias("rate")).write.parquet(f"{folder}/rates")
    return spark.read.parquet(f"{folder}/rates")


def _value(column: str) -> F.Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("(none)"))


def mix_sources(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP_TOKENS,
    id_col: str = "doc_id", text_col: str = "text", seed: int = 17,
) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``source, lang, topic, tokens, rate, sampled``.

    ``sampled`` marks the rows drawn, by a hash of id and text against the rate,
    so a repeated run draws the same ones.  Tokens are estimated from the
    whole text; a null or empty one has none, changes no weight and has the
    rate of its cell.  ``docs`` is read twice, so it should be a stored table.
    """
    text = F.col(text_col)
    folder = run_folder(docs.sparkSession, "topics")
    profiled = in_small_batches(docs).select("source", "lang", F.arrow_udf(_profiles, "struct<profile:binary,tokens:bigint>")(text).alias("p"))
    profiled.select("source", "lang", "p.*").write.option("compression", "zstd").parquet(folder)
    profiles = docs.sparkSession.read.parquet(folder)
    centres = fit_topics(profiles)
    counted = profiles.select("source", "lang", _profile_topic(centres)("profile").alias("topic"), "tokens")
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 40)) / F.lit(float(1 << 40))
    measured = docs.select(
        F.struct("*").alias("row"), "source", "lang", topic_finder(centres)(text).alias("found"), drawn.alias("drawn")
    ).select("row", "source", "lang", "found.*", "drawn")
    rates = fit_mix(counted, targets, keep).select(*[F.col(c).alias(f"_{c}") for c in DIMENSIONS], "rate")
    same = [_value(c) == F.col(f"_{c}") for c in DIMENSIONS]
    rated = measured.join(rates, same[0] & same[1] & same[2], "left").withColumn("rate", F.coalesce("rate", F.lit(1.0)))
    return rated.select("row", *DIMENSIONS, "tokens", "rate", (F.col("drawn") < F.col("rate")).alias("sampled"))
