"""Document quality scores learned from preferences (Bradley-Terry ranking).

A document's strength is a linear function of features of its whole text.  The
model sees pairs of labelled documents, one preferred to the other, and is fit
by logistic loss on the difference of their features.  Every labelled document
takes part in the fit: tasks sum up its gradients, and only sums meet.  Strengths only rank, so
the cut between keeping and rejecting is a quantile of the labelled strengths:
the share of rejected documents among the labels.

Labels, ids, languages and sources are never inputs of a score.  A null text
counts as empty, and an empty text gets a score like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches
from docharvest.session import run_folder

#: A document is kept from this score on.
KEEP_SCORE = 0.3
#: Every labelled row is compared with so many rows of the other kind, out of at most so many.
PAIRS_PER_ROW = 2
OPPONENTS = 5_000
#: Bins of all strengths, for the cut and the scale; tasks that sum up a step of the fit.
STRENGTH_BINS = 20_000
FIT_TASKS = 24

_LINE = re.compile(r"[^\n]+")
# Classes of UTF-8 bytes: 0 other letters, 1 capitals, 2 digits, 3 white space,
# 4 sentence marks, 5 other marks, 6 bytes of non-ASCII characters.
_BYTE_CLASS = np.full(256, 5, np.uint8)
_BYTE_CLASS[ord("a") : ord("z") + 1] = 0
_BYTE_CLASS[ord("A") : ord("Z") + 1] = 1
_BYTE_CLASS[ord("0") : ord("9") + 1] = 2
_BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_BYTE_CLASS[[ord(c) for c in ".,;:'\"?"]] = 4
_BYTE_CLASS[128:] = 6


def text_features(text: str | None) -> list[float]:
    """Measures of a whole text that tell prose from junk, at any length."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    classes = np.bincount(_BYTE_CLASS[raw], minlength=7) / max(len(raw), 1)
    counts = Counter(words)
    lines = _LINE.findall(text)
    distinct_lines = len(set(lines))
    return [
        *classes,
        np.log1p(len(words)),
        len(counts) / n**0.8,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        distinct_lines / max(len(lines), 1),
        len(lines) / n,
        len(raw) / n,
        sum(map(str.isalpha, counts)) / max(len(counts), 1),
        counts.get("|", 0) / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per feature, a weight per bin, and the scale of the score."""

    edges: np.ndarray  # features x inner bin edges
    weights: np.ndarray  # features x bins
    cut: float  # strength at the quantile that separates keeping from rejecting
    slope: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return _one_hot(features, self.edges) @ self.weights.ravel()

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``KEEP_SCORE`` lies at the cut."""
        z = self.slope * (self.strengths(features) - self.cut) + np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _one_hot(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    bins = edges.shape[1] + 1
    out = np.zeros((len(features), len(edges) * bins))
    for k, own in enumerate(edges):
        out[np.arange(len(features)), k * bins + np.searchsorted(own, features[:, k], side="right")] = 1
    return out


def _pair_sums(features: np.ndarray, preferred: np.ndarray, keys: np.ndarray, opponents: tuple[np.ndarray, np.ndarray], edges: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient and Hessian of the pairs' logistic loss, one above the other; ``keys`` pick the opponents."""
    sums = np.zeros((len(w) + 1, len(w)))
    own = _one_hot(features, edges)
    for kind, others in ((1, opponents[0]), (-1, opponents[1])):
        rows = (preferred == 1) == (kind == 1)
        for k in range(PAIRS_PER_ROW):
            other = others[(keys[rows] // len(others) ** k) % len(others)]
            x = kind * (own[rows] - _one_hot(other, edges))
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            sums[0] += x.T @ (p - 1)
            sums[1:] += (x * (p * (1 - p))[:, None]).T @ x
    return sums


def _slope(x: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """Logistic regression of one value on counts of both kinds, by Newton's method."""
    w = 0.0
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x * w, -30, 30)))
        step = (x @ (p * (good + bad) - good) + 1e-3 * w) / (x**2 @ (p * (1 - p) * (good + bad)) + 1e-3)
        w -= step
        if abs(step) < 1e-6:
            break
    return w


#: Sums a function of ``(features, preferred, keys)`` over all labelled rows.
Total = Callable[[Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _fit(total: Total, edges: np.ndarray, opponents: tuple[np.ndarray, np.ndarray], n_bad: int, penalty: float) -> QualityModel:
    """``opponents`` are those of preferred rows and those of rejected ones."""
    w = np.zeros(edges.shape[0] * (edges.shape[1] + 1))
    for _ in range(25):
        sums = total(lambda features, preferred, keys: _pair_sums(features, preferred, keys, opponents, edges, w))
        step = np.linalg.solve(sums[1:] + penalty * np.eye(len(w)), sums[0] + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-3:
            break
    weights = w.reshape(len(edges), -1)
    borders = np.linspace(weights.min(axis=1).sum() - 1e-6, weights.max(axis=1).sum() + 1e-6, STRENGTH_BINS + 1)

    def strengths(features: np.ndarray, preferred: np.ndarray, keys: np.ndarray) -> np.ndarray:
        found = _one_hot(features, edges) @ w
        return np.array([np.histogram(found[(preferred == 1) == kind], borders)[0] for kind in (True, False)])

    good, bad = total(strengths)
    filled = np.flatnonzero(good + bad)
    last = np.searchsorted(np.cumsum((good + bad)[filled]), n_bad)  # the bin of the last one to reject
    cut = float(borders[filled[last] + 1] + borders[filled[min(last + 1, len(filled) - 1)]]) / 2
    middles = (borders[1:] + borders[:-1]) / 2
    return QualityModel(edges, weights, cut, max(_slope(middles - cut, good, bad), 1e-3))


def _one_kind(width: int, bins: int, rejected: bool) -> QualityModel:
    return QualityModel(np.zeros((width, bins - 1)), np.zeros((width, bins)), float(rejected), 1.0)


def _edges(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Bin edges from the quantiles of both kinds alike, so that rare junk has bins of its own."""
    return np.sort(np.hstack([good, bad]), axis=1)


def fit_quality(features: np.ndarray, preferred: np.ndarray, bins: int = 10, penalty: float = 0.75) -> QualityModel:
    """Fit strengths on rows in memory, each paired with rows of the other kind.

    With one kind of label only there are no pairs: all rows then get the same
    score, which is on the side of the labels that there are.
    """
    good, bad = features[preferred == 1], features[preferred != 1]
    if not len(good) or not len(bad):
        return _one_kind(features.shape[1], bins, rejected=len(bad) > 0)
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = _edges(*(np.quantile(rows, quantiles, axis=0).T for rows in (good, bad)))
    keys = np.random.default_rng(7).integers(0, 1 << 62, len(features))
    return _fit(lambda f: f(features, preferred, keys), edges, (bad, good), len(bad), penalty)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text", bins: int = 10, penalty: float = 0.75
) -> QualityModel:
    """Fit on all labelled documents.

    Their features are stored once; each step of the fit is a pass over them.
    Rows with a null id or label are no examples.  Without any example every
    document gets one and the same score.
    """
    examples = (
        labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg((F.max(label) == 1).alias("preferred"))
    )
    # Measured before the join, which then moves numbers instead of texts.
    measured = F.arrow_udf(_features, "array<double>")(F.col(text_col)).alias("features")
    folder = f"{run_folder(docs.sparkSession, 'quality')}/examples"
    rows = in_small_batches(docs).select(F.col(id_col).alias("_id"), measured).join(examples, "_id")
    key = F.xxhash64("_id").bitwiseAND(F.lit((1 << 62) - 1)).alias("key")
    rows.select("preferred", "features", key).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)

    width = len(text_features(""))
    quantiles = F.array(*[F.percentile_approx(F.col("features")[k], [q / bins for q in range(1, bins)], 10_000) for k in range(width)])
    kinds = {r["preferred"]: r for r in stored.groupBy("preferred").agg(F.count("*").alias("n"), quantiles.alias("edges")).collect()}
    if len(kinds) < 2:
        return _one_kind(width, bins, rejected=False in kinds)
    opponents = tuple(
        np.array([r["features"] for r in stored.where(F.col("preferred") == kind).orderBy("key", "features").limit(OPPONENTS).collect()])
        for kind in (False, True)
    )

    def total(part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in (b.slice(at, 2_000) for b in batches for at in range(0, len(b), 2_000)):
                features = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
                new = part(features, batch.column("preferred").to_numpy(zero_copy_only=False), batch.column("key").to_numpy())
                found = new if found is None else found + new
            if found is not None:
                yield pa.RecordBatch.from_pydict({"shape": [list(found.shape)], "sums": [found.astype(float).tobytes()]})

        parts = stored.coalesce(FIT_TASKS).mapInArrow(sums, "shape array<bigint>, sums binary").collect()
        return sum(np.frombuffer(r["sums"]).reshape(r["shape"]) for r in parts)

    return _fit(total, _edges(*(np.array(kinds[kind]["edges"]) for kind in (True, False))), opponents, kinds[False]["n"], penalty)


def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` and their score; keep from ``KEEP_SCORE`` on.

    A column that is named like ``score`` already gives way to it.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for first in range(0, len(texts), 500):
            out.append(model.scores(np.array([text_features(t.as_py()) for t in texts[first : first + 500]], float)))
        return pa.array(np.concatenate(out), pa.float64())

    return in_small_batches(docs).withColumn(score, scored(F.col(text_col)))
