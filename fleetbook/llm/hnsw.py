"""Approximate nearest neighbours by inner product over sharded small-world graphs.

Distinct vectors are dealt to shards by hash. Each shard holds a hierarchical
navigable small-world graph (Malkov and Yashunin, 2016) as flat neighbour
arrays, one per layer. Every shard is searched for every query, blocks of
queries side by side, and the shards' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.llm.common import written
from fleetbook.llm.vectors import matrix, taking_part

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
NEIGHBOURS = 32
BUILD_BEAM = 64
SEARCH_BEAM = 128
LAYER_RATIO = 16
SIDE_BY_SIDE = 512
EXPANDED = 4


def _beam(points: np.ndarray, near: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int):
    """The ``beam`` nearest points that a best-first walk over ``near`` finds for each query."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(near) + 1), bool)
    seen[:, -1] = True  # the place of missing neighbours
    ids = np.full((len(queries), beam), -1, np.int64)
    score = np.full((len(queries), beam), -np.inf, np.float32)
    wide = min(entry.shape[1], beam)
    ids[:, :wide] = entry[:, :wide]
    score[:, :wide] = np.einsum("qd,qkd->qk", queries, points[ids[:, :wide]])
    score[ids < 0] = -np.inf
    seen[rows, ids] = True
    fresh = score > -np.inf
    live = np.arange(len(queries))
    while len(live):
        at = live[:, None]
        open_score = np.where(fresh[live], score[live], -np.inf)
        best = np.argpartition(-open_score, EXPANDED - 1, axis=1)[:, :EXPANDED]
        usable = np.take_along_axis(open_score, best, 1) > -np.inf
        fresh[at, best] = False
        found = np.where(usable[:, :, None], near[ids[at, best]], -1).reshape(len(live), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        new = ~seen[at, found]
        seen[at, found] = True
        near_score = np.einsum("qd,qkd->qk", queries[live], points[found])
        near_score[~new] = -np.inf
        all_score = np.concatenate([score[live], near_score], axis=1)
        top = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        score[live] = np.take_along_axis(all_score, top, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], found], axis=1), top, 1)
        fresh[live] = np.take_along_axis(np.concatenate([fresh[live], new], axis=1), top, 1)
        fresh[live] &= score[live] > -np.inf
        live = live[fresh[live].any(axis=1)]
    order = np.argsort(-score, axis=1, kind="stable")
    score = np.take_along_axis(score, order, 1)
    return np.where(score > -np.inf, np.take_along_axis(ids, order, 1), -1), score


def _spread(points: np.ndarray, found: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Up to NEIGHBOURS candidates of each row, nearest first, leaving out those nearer to
    one already taken than to the row itself; free places go to the nearest left out."""
    vectors = points[found]
    between = np.einsum("qid,qjd->qij", vectors, vectors)
    valid = (found >= 0) & (score > -np.inf)
    taken, hidden = np.zeros(found.shape, bool), np.zeros(found.shape, bool)
    for i in range(found.shape[1]):
        taken[:, i] = valid[:, i] & ~hidden[:, i]
        hidden |= taken[:, i, None] & (between[:, i] > score)
    rank = np.where(taken, 0, np.where(valid, 1, 2)) * found.shape[1] + np.arange(found.shape[1])
    order = np.argsort(rank, axis=1)[:, :NEIGHBOURS]
    out = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(found, order, 1), -1)
    return np.pad(out, ((0, 0), (0, NEIGHBOURS - out.shape[1])), constant_values=-1)


def _connect(points: np.ndarray, near: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Set the neighbours of new points and make the links two-way."""
    near[new] = chosen
    source = np.repeat(new, NEIGHBOURS)
    target = chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    for start in range(0, len(nodes), SIDE_BY_SIDE):
        some = slice(start, start + SIDE_BY_SIDE)
        size = count[some]
        use = np.arange(first[some][0], first[some][-1] + size[-1])
        back = np.full((len(size), min(int(size.max()), 4 * NEIGHBOURS)), -1)
        fits = place[use] < back.shape[1]
        back[np.repeat(np.arange(len(size)), size)[fits], place[use][fits]] = source[use][fits]
        found = np.concatenate([near[nodes[some]], back], axis=1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        score = np.einsum("qd,qkd->qk", points[nodes[some]], points[found])
        score[found < 0] = -np.inf
        order = np.argsort(-score, axis=1)[:, :2 * NEIGHBOURS]
        near[nodes[some]] = _spread(points, np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1))


def _among(points: np.ndarray, ids: np.ndarray, beam: int):
    """The nearest of ``ids`` to each of them, itself left out."""
    score = points[ids] @ points[ids].T
    np.fill_diagonal(score, -np.inf)
    top = np.argsort(-score, axis=1)[:, :beam]
    return ids[top], np.take_along_axis(score, top, 1)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays from the top layer down; layer ``l`` covers the first points only."""
    points = lifted(vectors)
    sizes = [len(vectors)]
    while sizes[0] > SIDE_BY_SIDE:
        sizes.insert(0, sizes[0] // LAYER_RATIO)
    layers: list[np.ndarray] = []
    for size in sizes:
        near = np.full((size + 1, NEIGHBOURS), -1, np.int32)
        done = len(layers[-1]) - 1 if layers else size
        for start in range(0, done, SIDE_BY_SIDE):
            # Points of the layer above, or all of a small one, are compared directly.
            ids = np.arange(start, min(start + SIDE_BY_SIDE, done))
            found, score = _among(points, ids, BUILD_BEAM)
            if start:
                old, old_score = _beam(points, near, points[ids], np.zeros((len(ids), 1), np.int64), BUILD_BEAM)
                found, score = _merge(found, score, old, old_score)
            _connect(points, near, ids, _spread(points, found, score))
        while done < size:
            ids = np.arange(done, min(done + min(SIDE_BY_SIDE, max(done, 1)), size))
            entry = _descend(points, layers, points[ids])
            found, score = _merge(*_beam(points, near, points[ids], entry, BUILD_BEAM), *_among(points, ids, BUILD_BEAM))
            _connect(points, near, ids, _spread(points, found, score))
            done = int(ids[-1]) + 1
        layers.append(near)
    return layers


def _merge(found, score, more, more_score):
    found, score = np.concatenate([found, more], axis=1), np.concatenate([score, more_score], axis=1)
    top = np.argsort(-score, axis=1)[:, :BUILD_BEAM]
    return np.take_along_axis(found, top, 1), np.take_along_axis(score, top, 1)


def _descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Entry points for the next layer: the best few found in each layer above."""
    entry = np.zeros((len(queries), 1), np.int64)
    for near in layers:
        entry = _beam(points, near, queries, entry, 2 * EXPANDED)[0]
    return entry


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all the same length.

    The largest inner product is then the smallest distance. The last row stands for
    missing neighbours.
    """
    squares = (vectors ** 2).sum(axis=1)
    extra = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    return np.vstack([np.column_stack([vectors, extra]), np.zeros(vectors.shape[1] + 1)]).astype(np.float32)


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` nearest vectors found for each query, -1 where there are fewer."""
    points = lifted(vectors)
    asked = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    beam = max(SEARCH_BEAM, 2 * k)
    return np.vstack([np.empty((0, k), np.int64)] + [
        _beam(points, layers[-1], part, _descend(points, layers[:-1], part), beam)[0][:, :k]
        for part in np.split(asked, range(SIDE_BY_SIDE, len(asked), SIDE_BY_SIDE)) if len(part)])


def _index(table: pa.Table) -> pa.Table:
    """One shard's graph as a row."""
    layers = build_graph(matrix(table["vector"]))
    return pa.table({
        "shard": table["shard"].slice(0, 1), "copies": pa.array([table["ids"].to_pylist()]),
        "vectors": pa.array([matrix(table["vector"]).tobytes()]),
        "sizes": pa.array([[len(x) for x in layers]]),
        "neighbours": pa.array([b"".join(x.astype("<i4").tobytes() for x in layers)])})


def _search(k: int, dimension: int):
    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(queries) or not len(index):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        row = {c: index[c][0] for c in index.column_names}
        vectors = np.frombuffer(row["vectors"].as_py(), np.float64).reshape(-1, dimension)
        flat = np.frombuffer(row["neighbours"].as_py(), "<i4").reshape(-1, NEIGHBOURS)
        layers = np.split(flat, np.cumsum(row["sizes"].as_py())[:-1])
        asked = matrix(queries["vector"])
        found = search_graph(vectors, layers, asked, k + 1)
        rows, places = np.nonzero(found >= 0)
        nodes = found[rows, places]
        score = np.einsum("ij,ij->i", asked[rows], vectors[nodes])
        copies = row["copies"].as_py()
        listed = [copies[n] for n in nodes.tolist()]
        each = np.array([len(x) for x in listed], np.int64)
        return pa.table([pa.array(np.repeat(queries["id"].to_numpy()[rows], each)),
                         pa.array([i for x in listed for i in x], pa.int64()), pa.array(np.repeat(score, each))], names)
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``queries`` has the columns of ``vectors``; a vector with the query's own id is
    no answer. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; equal scores rank by smaller id, and there
    are fewer rows if there are fewer candidates. Null, zero and non-finite
    vectors, rows without an id and vectors of another length than most take no
    part; repeated rows count once. All copies of a vector are one point of the
    graph with their smallest ``k`` + 1 ids, which is all that an answer can need.
    """
    rows, count, dimension = taking_part(vectors, id_col, vector_col)
    shards = max(1, -(-count // shard_vectors))
    asked, asked_count, _ = taking_part(queries, id_col, vector_col)
    blocks = max(1, -(-asked_count // QUERY_BLOCK))
    least = Window.partitionBy("vector").orderBy("id")
    points = (rows.distinct().withColumn("n", F.row_number().over(least)).where(F.col("n") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
              .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")))
    index = written(points.groupBy("shard").applyInArrow(
        _index, "shard int, copies array<array<bigint>>, vectors binary, sizes array<bigint>, neighbours binary"),
        "graph-shards")
    spread_queries = (asked.where(F.size("vector") == dimension).dropDuplicates(["id", "vector"])
                      .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                      .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    spread_index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (spread_queries.groupBy("shard", "block").cogroup(spread_index.groupBy("shard", "block"))
             .applyInArrow(_search(k, dimension), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.where("query_id != vec_id").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
