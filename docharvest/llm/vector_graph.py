"""Approximate nearest neighbours by beam search in pruned neighbour graphs.

Vectors are dealt into shards of bounded size.  In each shard every vector gets
directed edges to a few others: a greedy search from the shard's entry nodes
proposes neighbours, and pruning drops a candidate if one that is kept already
lies much closer to it (by the factor ``RELAX``), which leaves edges in diverse
directions.  A query walks from the nearest entry nodes towards its neighbours in
every shard, always expanding the nearest vectors of its beam, and the shards' finds
are merged.

Equal vectors are one node that stands for all of their ids.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docharvest.llm.shared_files import open_store
from docharvest.session import run_folder

#: Vectors in a shard, about: few at first, then more, as each shard costs every query a walk.
SHARD_ROWS, MAX_SHARD_ROWS = 4_000, 25_000
#: Shards that a table has before they reach their greatest size.
SHARDS = 24
#: Edges of a node; width of the beam; slack of the pruning.
DEGREE = 24
BEAM = 64
RELAX = 1.2
#: Queries that walk together.
BLOCK = 512
#: Entry nodes of a shard, a random sample: a tight cluster far from all else has one of its own.
ENTRIES = 128


def _distances(points: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance of each query (a row) to its own list of points."""
    near = points[at] - queries[:, None, :]
    return np.einsum("qkd,qkd->qk", near, near)


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest points found for each query, nearest first, and their squared distances.

    Missing entries are -1 and infinite.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    beam = np.full((n, width), -1)
    far = np.full((n, width), np.inf, np.float32)
    entry = _distances(points, np.tile(starts, (n, 1)), queries)
    nearest = np.argsort(entry, axis=1, kind="stable")[:, :width]
    beam[:, : nearest.shape[1]], far[:, : nearest.shape[1]] = starts[nearest], np.take_along_axis(entry, nearest, 1)
    done = np.zeros((n, width), bool)
    seen = np.zeros((n, len(points)), bool)
    seen[:, starts] = True
    while True:
        waiting = np.where(done | (beam < 0), np.inf, far)
        if not np.isfinite(waiting).any():
            return beam, far
        pick = np.argpartition(waiting, min(expand, width - 1), axis=1)[:, :expand]
        open_ = np.isfinite(np.take_along_axis(waiting, pick, 1))
        done[rows, pick] = True
        new = np.where(open_[:, :, None], edges[beam[rows, pick]], -1).reshape(n, -1)
        new.sort(axis=1)
        fresh = (new >= 0) & ~seen[rows, new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, np.where(fresh, new, starts[0])] = True
        distance = np.where(fresh, _distances(points, new, queries), np.inf)
        beam, far = np.hstack([beam, np.where(fresh, new, -1)]), np.hstack([far, distance])
        done = np.hstack([done, ~fresh])
        best = np.argsort(far, axis=1, kind="stable")[:, :width]
        beam, far, done = (np.take_along_axis(x, best, 1) for x in (beam, far, done))


def prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int, relax: float = RELAX) -> np.ndarray:
    """Keep up to ``degree`` diverse neighbours of each node ``own[i]`` among ``proposed[i]`` (-1: none)."""
    proposed = np.sort(np.where(proposed == own[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    near = np.where(proposed < 0, np.inf, _distances(points, proposed, points[own]))
    order = np.argsort(near, axis=1, kind="stable")
    proposed, near = np.take_along_axis(proposed, order, 1), np.take_along_axis(near, order, 1)
    vectors = points[proposed]
    norms = np.einsum("nkd,nkd->nk", vectors, vectors)
    kept = np.full((len(own), degree), -1)
    rows = np.arange(len(own))
    for k in range(degree):
        first = np.argmax(np.isfinite(near), axis=1)
        there = np.isfinite(near[rows, first])
        if not there.any():
            break
        kept[there, k] = proposed[rows, first][there]
        chosen = vectors[rows, first]
        between = norms + norms[rows, first][:, None] - 2 * np.einsum("nkd,nd->nk", vectors, chosen)
        near[(relax**2 * between <= near) & there[:, None]] = np.inf
        near[rows, first] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, width: int = BEAM, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Edges (rows of node numbers, -1: none) and the entry nodes of a shard."""
    n = len(points)
    edges = np.full((n, degree), -1)
    # A first batch knows all of its own; later ones are searched in what there is, in growing steps.
    order = np.random.default_rng(seed).permutation(n)
    placed = min(n, ENTRIES)
    starts = order[:placed]
    edges[order[:placed]] = prune(points, order[:placed], np.tile(order[:placed], (placed, 1)), degree)
    while placed < n:
        new = order[placed : placed + min(placed, BLOCK)]
        found, _ = beam_search(points, edges, starts, points[new], width)
        # Those of one step don't see each other yet, so their nearest ones are proposed directly.
        norms = (points[new] ** 2).sum(axis=1)
        among = norms[None, :] - 2 * points[new] @ points[new].T
        near = new[np.argpartition(among, min(degree // 2, len(new) - 1), axis=1)[:, : degree // 2]]
        edges[new] = prune(points, new, np.hstack([found, near]), degree)
        placed += len(new)
        # Edges back, pruned again where a node has too many.
        source, target = np.repeat(new, degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        slot = np.arange(len(target)) - np.repeat(first, counts)
        back = np.full((len(nodes), min(int(counts.max()), 4 * degree)), -1)
        fits = slot < back.shape[1]
        back[np.repeat(np.arange(len(nodes)), counts)[fits], slot[fits]] = source[fits]
        proposed = np.hstack([edges[nodes], back])
        for at in range(0, len(nodes), BLOCK):
            edges[nodes[at : at + BLOCK]] = prune(points, nodes[at : at + BLOCK], proposed[at : at + BLOCK], degree)
    return _reach_all(points, edges, starts, width), starts


def _reach_all(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Add edges to nodes, such as outliers, that pruning left without a path from the entries."""
    while True:
        reached = np.zeros(len(points), bool)
        reached[starts] = True
        front = starts
        while len(front):
            front = np.unique(edges[front])
            front = front[front >= 0]
            front = front[~reached[front]]
            reached[front] = True
        lost = np.flatnonzero(~reached)[:BLOCK]
        if not len(lost):
            return edges
        found, _ = beam_search(points, edges, starts, points[lost], width)
        # The nearest nodes found take turns, so that none gets all the edges.
        parents = found[np.arange(len(lost)), np.arange(len(lost)) % np.clip((found >= 0).sum(axis=1), 1, 8)]
        while len(parents):
            _, first = np.unique(parents, return_index=True)
            edges = np.hstack([edges, np.full((len(edges), 1), -1)])
            edges[parents[first], -1] = lost[first]
            parents, lost = np.delete(parents, first), np.delete(lost, first)


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _usable(vector: str) -> F.Column:
    """Vectors that are null or zero or hold null or non-finite components take no part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` of the rows that take part; components keep their precision."""
    precision = "float" if rows.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    usable = rows.where(F.col(id_col).isNotNull() & _usable(vector_col))
    return usable.select(F.col(id_col).alias("id"), F.col(vector_col).cast(f"array<{precision}>").alias("v"))


def shard_count(rows: int) -> int:
    size = min(max(SHARD_ROWS, rows // SHARDS), MAX_SHARD_ROWS)
    return max(1, -(-rows // size))


def build_index(vectors: DataFrame, folder: str, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Index every usable row of ``vectors``; one stored row ``(shard, graph)`` per shard."""
    spark = vectors.sparkSession
    usable = _vectors(vectors, id_col, vector_col)
    shards = shard_count(usable.count())

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        raw = table.column("v").combine_chunks()
        vectors = raw.flatten().to_numpy().reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        points, node = np.unique(vectors[order], axis=0, return_inverse=True)
        members = np.argsort(node.ravel(), kind="stable")
        edges, starts = build_graph(points)
        ends = np.cumsum(np.bincount(node.ravel(), minlength=len(points)))
        graph = _pack(points=points, edges=edges.astype(np.int32), starts=starts, ids=ids[order][members], ends=ends)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "graph": [graph]})

    # More partitions than shards, so that few tasks build two graphs.
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).repartition(4 * shards, "shard")
    dealt.groupBy("shard").applyInArrow(build, "shard long, graph binary").write.parquet(f"{folder}/graphs")
    return spark.read.parquet(f"{folder}/graphs")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", width: int = BEAM
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query, without the query's own.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  All vectors have the same number of components.  Rows without an
    id and vectors that are null, zero or not finite take no part.
    """
    folder = run_folder(vectors.sparkSession, "vectors")
    graphs = build_index(vectors, folder, id_col, vector_col)
    asked = _vectors(queries, id_col, vector_col)
    asked.repartition(max(1, -(-asked.count() // BLOCK))).write.parquet(f"{folder}/queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each graph is loaded once and meets the queries block by block, read from their files."""
        store, path = open_store(f"{folder}/queries")
        for packed in (g for b in batches for g in b.column("graph")):
            graph = np.load(io.BytesIO(packed.as_py()))
            points, ids, ends, edges = (graph[n] for n in ("points", "ids", "ends", "edges"))
            starts = np.concatenate([[0], ends[:-1]])
            entries = graph["starts"]
            for block in dataset.dataset(path, filesystem=store, format="parquet").to_batches(batch_size=BLOCK):
                if not len(block):
                    continue
                asking = block.column("v").flatten().to_numpy().reshape(len(block), -1)
                found, _ = beam_search(points, edges, entries, asking, width)
                out = []
                for query, vector, nodes in zip(block.column("id").to_pylist(), asking.astype(float), found):
                    nodes = nodes[nodes >= 0]
                    exact = np.sqrt(((points[nodes].astype(float) - vector) ** 2).sum(axis=1))
                    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
                    near = [(d, i) for d, n in zip(exact.tolist(), nodes) for i in ids[starts[n] : min(ends[n], starts[n] + k + 1)].tolist() if i != query]
                    out += [(query, i, d) for d, i in sorted(near)[:k]]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["query_id", "vec_id", "score"])

    found = graphs.select("graph").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
