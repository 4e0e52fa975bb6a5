"""Ranked lexical search over impact vectors that are ordered by length.

A document is a vector of integer term impacts, a query one of term weights, and the score
is their inner product. As in LEMP (Teflioudi et al., 2015), documents are read in buckets
of falling vector length. By the Cauchy-Schwarz inequality a bucket whose longest vector is
too short for a query is skipped, and so is one whose largest coordinates are too small.
Inside a bucket a few coordinates of the query decide which documents can still reach the
score needed. Only those are scored exactly, in integers.

The weight of a term goes half to the query and half to the document, so that frequent
terms do not make a vector long.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.llm.common import bound_batches, map_texts, words_of, written

# Text of the queries searched at once; more queries are searched in further passes.
QUERY_BYTES = 4_000_000
# Documents with the longest vectors, searched first to learn which scores are needed.
FIRST = 4096
NO_ID = np.iinfo(np.int64).max


def term_counts(documents: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): the number of words of each text, and how often it holds each given term."""
    def run(texts: list[str]) -> list:
        sizes, numbers, counts = [], [], []
        for text in texts:
            words = words_of(text.encode())
            found = Counter(map(terms.get, words))
            found.pop(None, None)
            sizes.append(len(words))
            numbers.append(np.fromiter(found.keys(), "<u4", len(found)).tobytes())
            counts.append(np.fromiter(found.values(), "<u4", len(found)).tobytes())
        return [sizes, numbers, counts]

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(rows, "text", ["id"], "n long, terms binary, counts binary", run)


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows one after another, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<u4").astype(np.int64), np.fromiter(map(len, rows), np.int64, len(rows)) // 4


def document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column(0))[0], minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "df"])

    found = (counted.select("terms").mapInArrow(run, "term long, df long")
             .groupBy("term").agg(F.sum("df").alias("df")).collect())
    out = np.zeros(n_terms, np.int64)
    for row in found:
        out[row.term] = row.df
    return out


def _impact_vectors(weights: np.ndarray, n_documents: int, n_words: int):
    """Impacts of each document's terms and the length of its vector; rows that score nothing go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            terms, sizes = _joined(batch.column(2))
            tf, _ = _joined(batch.column(3))
            m = 10 + 90 * batch.column(1).to_numpy() * n_documents // n_words
            impacts = 10**9 * tf // (1000 * tf + 8 * np.repeat(m, sizes))
            ends = np.cumsum(sizes)
            starts, data = ends - sizes, impacts.astype("<u4").tobytes()
            squares = np.add.reduceat(weights[terms] * impacts.astype(float) ** 2, starts)
            rows = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array([data[4 * s:4 * e] for s, e in zip(starts.tolist(), ends.tolist())], pa.binary()),
                 pa.array(np.sqrt(squares))], ["id", "terms", "impacts", "length"])
            yield rows.filter(pa.array(squares > 0))
    return run


class _Bucket:
    """Vectors of similar length, indexed by term."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column(0).fill_null(NO_ID).to_numpy()
        self.lengths = batch.column(3).to_numpy()
        self.terms, self.sizes = _joined(batch.column(1))
        self.impacts, _ = _joined(batch.column(2))
        self.starts = np.cumsum(self.sizes) - self.sizes
        order = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        self.by_term = self.impacts[order]
        self.used, first = np.unique(self.terms[order], return_index=True)
        self.ends = np.append(first, len(order))
        self.most = np.maximum.reduceat(self.by_term, first)

    def possible(self, terms: np.ndarray, weights: np.ndarray, floor: int) -> np.ndarray:
        """The documents that may score ``floor`` or more."""
        # Sums of rounded squares may be off by a little, so bounds get some slack.
        if math.sqrt(weights.sum()) * self.lengths.max() * (1 + 1e-6) < floor:
            return self.ids[:0]
        at = np.minimum(np.searchsorted(self.used, terms), len(self.used) - 1)
        at, weights = at[held := self.used[at] == terms], weights[held]
        peaks = weights * self.most[at]
        if peaks.sum() < floor:
            return self.ids[:0]
        # The fewest coordinates such that without any of them no vector reaches the floor.
        order = np.argsort(-peaks, kind="stable")
        left = peaks.sum() - np.cumsum(peaks[order])
        focus = order[:int(np.argmax(left < floor)) + 1]
        score, square = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for i in focus:
            place = slice(self.ends[at[i]], self.ends[at[i] + 1])
            part = weights[i] * self.by_term[place]
            score[self.rows[place]] += part
            square[self.rows[place]] += part * self.by_term[place].astype(float)
        rest = math.sqrt(max(weights.sum() - weights[focus].sum(), 0)) * np.sqrt(
            np.maximum(self.lengths ** 2 * (1 + 1e-6) - square, 0))
        return np.flatnonzero((score > 0) & (score + np.minimum(rest * (1 + 1e-6), left[len(focus) - 1]) >= floor))

    def scores(self, rows: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; each has a term at least."""
        sizes = self.sizes[rows]
        first = np.cumsum(sizes) - sizes
        entries = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - first, sizes)
        return np.add.reduceat(weight_of[self.terms[entries]] * self.impacts[entries], first)


def _search(queries: list[np.ndarray], weights: np.ndarray, k: int, floors: list[int]):
    """The best ``k`` documents of a partition for each query, among those that reach its floor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = list(floors)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        weight_of = np.zeros(len(weights), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            bucket = _Bucket(batch)
            for number, terms in enumerate(queries):
                rows = bucket.possible(terms, weights[terms], needed[number])
                if not len(rows):
                    continue
                weight_of[terms] = weights[terms]
                scores = np.append(best[number][0], bucket.scores(rows, weight_of))
                weight_of[terms] = 0
                ids = np.append(best[number][1], bucket.ids[rows])
                top = np.lexsort((ids, -scores))[:k]
                best[number] = scores[top], ids[top]
                if len(top) == k:
                    needed[number] = max(needed[number], int(scores[top[-1]]))
        sizes = [len(s) for s, _ in best]
        scores, ids = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
            ["query", "doc_id", "score"])
    return run


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order))


def _search_block(documents: DataFrame, queries: list[set[bytes]], k: int, id_col: str, text_col: str) -> DataFrame | None:
    """(query, doc_id, score) with the best documents of each partition, for queries numbered from 0."""
    terms = {word: i for i, word in enumerate(sorted(set().union(*queries)))}
    counted = written(term_counts(documents, terms, id_col, text_col), "term-counts")
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("words")).first()
    if not terms or not totals.documents:
        return None
    frequency = document_frequencies(counted, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * df + 1)))
                        for df in frequency.tolist()], np.int64)
    numbered = [np.array(sorted(terms[w] for w in q), np.int64) for q in queries]
    vectors = (counted.where("length(terms) > 0")
               .mapInArrow(_impact_vectors(weights, totals.documents, totals.words),
                           "id long, terms binary, impacts binary, length double"))
    answer = "query long, doc_id long, score long"
    cut = vectors.select("length").orderBy(F.desc("length")).limit(FIRST).agg(F.min("length")).first()[0]
    longest = vectors.where(F.col("length") >= F.lit(cut)).mapInArrow(
        _search(numbered, weights, k, [1] * len(queries)), answer)
    floors = [1] * len(queries)
    for row in _ranked(longest).where(F.col("rank") == k).collect():
        floors[row.query] = row.score
    return (vectors.sortWithinPartitions(F.desc("length"))
            .mapInArrow(_search(numbered, weights, k, floors), answer))


def _blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[set[bytes]]]]:
    ids, terms, size = [], [], 0
    grouped = queries.groupBy(F.col(id_col).alias("id")).agg(F.collect_list(F.col(text_col).cast("string")).alias("texts"))
    for row in grouped.toLocalIterator():
        data = " ".join(row.texts).encode()
        if ids and size + len(data) > QUERY_BYTES:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row.id)
        terms.append(set(words_of(data)))
        size += len(data)
    if ids:
        yield ids, terms


def search(documents: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query.

    Terms are runs of digits, letters and characters outside ASCII, with A-Z lower-cased. The
    weight of a term falls with the number of documents that hold it; its impact in a
    document grows with its count and falls with the document's length. Returns the query's
    id, ``rank`` (from 1), ``doc_id`` and ``score``; documents without any term of the query
    are not returned. Equal scores are ordered by id, with documents that have none last.
    Repeated documents each take a rank. Rows of ``queries`` with the same id are one query
    with the terms of all their texts. Null texts have no terms.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    kind = queries.schema[query_id].dataType
    out = spark.createDataFrame([], f"{query_id} {kind.simpleString()}, rank int, doc_id long, score long")
    for ids, terms in _blocks(queries, query_id, query_text):
        found = _search_block(documents, terms, k, id_col, text_col)
        if found is not None:
            names = spark.createDataFrame(list(enumerate(ids)), f"query long, id {kind.simpleString()}")
            out = out.union(_ranked(found).where(F.col("rank") <= k).join(names, "query").select("id", "rank", "doc_id", "score"))
    return out
