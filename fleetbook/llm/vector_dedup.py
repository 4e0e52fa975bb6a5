"""Near-duplicate vectors by cosine, compared within the cells of a spherical k-means.

Each distinct direction belongs to the cell of its nearest centre. A vector is
also shown in every other cell that could hold something within reach of it, so
no link is lost at a cell's edge: a member ``x`` of cell ``c`` is at least as near
to ``c`` as to the home centre ``h`` of ``y``, hence ``y`` within angle t of ``x``
has (h - c) . y <= sin(t) |h - c|. Vectors without any structure are shown in most
cells; then nearly all pairs are compared, in blocks.

The vectors are dealt into a bounded number of parts, and each pair of parts is
compared by one task. So a vector is copied once for each part, however many
cells it is shown in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.common import written
from fleetbook.llm.components import components
from fleetbook.llm.vectors import matrix, taking_part

# Vectors the centres are fitted on, at most.
SAMPLE = 20_000
CELL_VECTORS = 4096
MAX_CELLS = 256
ROUNDS = 10
# Vectors of either side whose products are held at once.
BLOCK = 2048
# Parts that the vectors are dealt into, at most; each vector is sent to as many tasks.
PARTS = 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres of a spherical k-means; a centre that loses all vectors is dropped."""
    units = _unit(sample)
    centres = units[np.random.default_rng(0).permutation(len(units))[:cells]]
    for _ in range(ROUNDS):
        home = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros((len(centres), units.shape[1]))
        np.add.at(sums, home, units)
        sizes = np.linalg.norm(sums, axis=1)
        centres = sums[sizes > 1e-9] / sizes[sizes > 1e-9, None]
    return centres


def _cells(centres: np.ndarray, threshold: float):
    """A function from unit vectors to the home cell of each and, by cell, whether it is shown there."""
    reach = np.sqrt(max(0.0, 1 - threshold ** 2)) if threshold > 0 else 2.0
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))

    def run(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        score = units @ centres.T
        home = np.argmax(score, axis=1)
        return home, score.max(axis=1, keepdims=True) - score <= reach * apart[home] + 1e-9
    return run


def _tree(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) links that join what the links of a matrix join, without naming them all."""
    if np.count_nonzero(linked) <= 2 * sum(linked.shape):
        return np.nonzero(linked)
    rows, columns = [], []
    open_row, open_column = linked.any(axis=1), np.ones(linked.shape[1], bool)
    while open_row.any():
        front = np.array([np.argmax(open_row)])
        open_row[front] = False
        while len(front):
            near = linked[front] & open_column
            new = np.flatnonzero(near.any(axis=0))
            rows.append(front[np.argmax(near[:, new], axis=0)])
            columns.append(new)
            open_column[new] = False
            back = linked[:, new] & open_row[:, None]
            front = np.flatnonzero(back.any(axis=1))
            rows.append(front)
            columns.append(new[np.argmax(back[front], axis=1)] if len(new) else new)
            open_row[front] = False
    return np.concatenate(rows), np.concatenate(columns)


def _joined(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The smallest member of each node's group, once ``u`` and ``v`` are linked as well."""
    while (root[u] != root[v]).any():
        least, joined = np.minimum(root[u], root[v]), root.copy()
        np.minimum.at(joined, root[u], least)
        np.minimum.at(joined, root[v], least)
        while (joined[joined] != joined).any():
            joined = joined[joined]
        root = joined
    return root


def _compare(centres: np.ndarray, threshold: float):
    """Compare the vectors of part ``i`` with those of part ``j``, cell by cell.

    Gives the weight of all that each vector is linked with (a row with itself), and links
    that join what the links found join, at most one for each vector.
    """
    cells = _cells(centres, threshold)

    def run(key: tuple, tile: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        ids, weight, part = (tile[c].to_numpy() for c in ("id", "weight", "part"))
        units = _unit(matrix(tile["vector"]))
        home, shown = cells(units)
        total, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for cell in np.unique(home[part == i]):
            left, right = np.flatnonzero((part == i) & (home == cell)), np.flatnonzero((part == j) & shown[:, cell])
            near, ends = units[right], []
            for a in range(0, len(left), BLOCK):
                rows = left[a:a + BLOCK]
                for b in range(0, len(right), BLOCK):
                    columns = right[b:b + BLOCK]
                    linked = units[rows] @ near[b:b + BLOCK].T >= threshold
                    some = np.flatnonzero(linked.any(axis=1))
                    if not len(some):
                        continue
                    total[rows[some]] += linked[some] @ weight[columns]
                    if i != j:
                        some = np.flatnonzero(linked.any(axis=0))
                        total[columns[some]] += weight[rows] @ linked[:, some]
                    u, v = _tree(linked)
                    ends.append((rows[u], columns[v]))
            if ends:
                root = _joined(root, *map(np.concatenate, zip(*ends)))
        counted, below = np.flatnonzero((total > 0) | (i == j)), np.flatnonzero(root != np.arange(len(ids)))
        return pa.table([np.concatenate([ids[counted], ids[below]]), np.concatenate([ids[counted], ids[root[below]]]),
                         np.concatenate([total[counted], np.zeros(len(below), np.int64)])], ["id", "other", "weight"])
    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold`` and name their groups.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether the id is that smallest one). Null, zero and non-finite vectors,
    vectors of another length than most and rows without an id link with nothing.
    Exact copies are compared once and counted each.
    """
    rows, count, _ = taking_part(vectors, id_col, vector_col)
    points = written(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"),
                                                F.min("id").alias("point")), "distinct-vectors")
    # An id may stand for several vectors, so points are numbered by a hash of both.
    points = points.withColumn("point", F.xxhash64("id", "vector"))
    sample = points.sample(min(1.0, SAMPLE / max(count, 1)), seed=0).limit(2 * SAMPLE).select("vector").toArrow() \
        if count else None
    if not sample:
        sample = points.limit(1).select("vector").toArrow()
    found = points.select("point", F.lit(0).cast("long").alias("n"), F.col("point").alias("root")).limit(0)
    if len(sample):
        centres = fit_centres(matrix(sample["vector"]), min(MAX_CELLS, -(-count // CELL_VECTORS)))
        parts = min(PARTS, -(-count // BLOCK))
        # A vector meets those of each part, its own included, in one group.
        tiles = (points.select(F.col("point").alias("id"), "vector", "weight",
                               F.pmod(F.xxhash64("point", F.lit("part")), F.lit(parts)).cast("int").alias("part"))
                 .withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                 .select("id", "vector", "weight", "part", F.least("part", "met").alias("i"), F.greatest("part", "met").alias("j"))
                 .repartition(parts * (parts + 1) // 2, "i", "j"))
        compared = written(tiles.groupBy("i", "j").applyInArrow(
            _compare(centres, threshold), "id long, other long, weight long"), "vector-links")
        links = compared.where("id != other").select(F.col("id").alias("u"), F.col("other").alias("v"))
        groups = components(links)
        found = (compared.where("id = other").groupBy("id").agg((F.sum("weight") - 1).alias("n"))
                 .join(groups, F.col("id") == F.col("node"), "left")
                 .select(F.col("id").alias("point"), "n", F.coalesce("root", "id").alias("root")))
    named = points.join(found, "point")
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(least, "root").select("vector", "n", "component_id")
    every = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    result = every.join(named, (every["vector"] == named["vector"]) & every["id"].isNotNull(), "left")
    return result.select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"))
