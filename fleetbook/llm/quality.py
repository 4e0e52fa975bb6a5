"""Document quality by a regularised quadratic discriminant.

Each text becomes a few transformed statistics. Both classes are modelled as
normal distributions whose covariances are shrunk towards the pooled one and
its diagonal; a score is the posterior that follows from the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.common import map_texts, written

STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "blanks", "bars", "shouts", "marked_words",
              "repeated_next", "distinct_words", "sentence_ends")
# Share of the pooled covariance, and of its diagonal, in each class covariance.
POOLED, DIAGONAL = 0.1, 0.05
# Added to every variance, in units of the transformed statistics.
FLOOR = 1e-4

# Ordinary words added to each text, their length, and how many of them end a sentence.
PRIOR_WORDS, PRIOR_LETTERS, PRIOR_STOPS = 20, 5, 0.1

LOWER, UPPER, DIGIT, BLANK, STOP, SYMBOL = range(6)


def _byte_classes() -> np.ndarray:
    table = np.full(256, SYMBOL, np.uint8)
    table[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = LOWER
    table[0x41:0x5B] = UPPER
    table[0x30:0x3A] = DIGIT
    table[[0x20, *range(0x09, 0x0E)]] = BLANK
    table[[ord(c) for c in ".,;:'\"-()?"]] = STOP
    return table


BYTE_CLASSES = _byte_classes()


def statistics(text: str) -> np.ndarray:
    """The transformed statistics of one whole text; all zero when it has no words.

    Shares go through the arc sine of their root, which evens out their spread;
    counts and lengths through the logarithm.
    """
    data = text.encode()
    words = data.split()
    if not words:
        return np.zeros(len(STATISTICS))
    # A short text says little: its shares are those it has with some ordinary words added.
    letters, extra = PRIOR_WORDS * PRIOR_LETTERS, PRIOR_WORDS
    kinds = np.bincount(BYTE_CLASSES[np.frombuffer(data, np.uint8)], minlength=6)
    n, size = len(words) + extra, len(data) + letters + extra
    solid = len(data) - kinds[BLANK] + letters
    # Of n draws from a large vocabulary with the usual word frequencies about n^0.9 differ.
    distinct = min(1.0, (len(set(words)) + extra) / n ** 0.9)
    marked = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) + PRIOR_STOPS * extra
    stops = data.count(b".") + PRIOR_STOPS * extra
    shares = np.array([(kinds[UPPER] + PRIOR_STOPS * extra) / solid, kinds[DIGIT] / solid, kinds[SYMBOL] / solid,
                       (kinds[BLANK] + extra) / size, data.count(b"|") / n, data.count(b"!") / (2 * n), marked / n,
                       sum(map(eq, words, words[1:])) / n, distinct, stops / n])
    return np.concatenate([[np.log1p(len(words)), np.log(solid / n)], np.arcsin(np.sqrt(np.clip(shares, 0, 1)))])


def document_statistics(documents: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Add ``stats``, an array of the transformed statistics of each whole text (null: as empty)."""
    return map_texts(documents, text_col, keep, "stats array<double>",
                     lambda texts: [[statistics(t).tolist() for t in texts]])


@dataclass
class Discriminant:
    """Log prior, mean and inverse Cholesky factor of each class, for labels 0 and 1."""

    priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The posterior of label 1 for each row."""
        density = [prior - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1) + np.log(np.diag(factor)).sum()
                   for prior, mean, factor in zip(self.priors, self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(examples: DataFrame) -> Discriminant | None:
    """Fit on columns ``stats`` and ``label`` (0 or 1); None unless both labels occur.

    Only counts, sums and sums of products leave the executors.
    """
    d = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = examples.where("label in (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    if len(rows) < 2:
        return None
    counts, means, spreads = [], [], []
    for row in sorted(rows, key=lambda r: r[0]):
        n, sums, products = row[1], np.array(row[2:2 + d]), row[2 + d:]
        spread = np.zeros((d, d))
        for (i, j), value in zip(pairs, products):
            spread[i, j] = spread[j, i] = value
        counts.append(n)
        means.append(sums / n)
        spreads.append(spread - np.outer(sums, sums) / n)
    pooled = sum(spreads) / sum(counts)
    factors = []
    for n, spread in zip(counts, spreads):
        own = (spread + d * pooled) / (n + d)
        mixed = ((1 - POOLED - DIAGONAL) * own + POOLED * pooled + DIAGONAL * np.diag(np.diag(pooled)))
        factors.append(np.linalg.inv(np.linalg.cholesky(mixed + FLOOR * np.eye(d))))
    return Discriminant([np.log(n / sum(counts)) for n in counts], means, factors)


def score(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """Add ``score`` (posterior of label 1) and ``predicted`` in place of ``stats``.

    Without a model every score is 1: nothing is known against any text.
    """
    keep = [c for c in measured.columns if c != "stats"]
    if model is None:
        return measured.select(*keep, F.lit(1.0).alias("score"), F.lit(1).alias("predicted"))

    @F.pandas_udf("double")
    def posterior(stats):
        return stats.__class__(model.scores(np.stack(stats.to_numpy())) if len(stats) else [])

    scored = measured.select(*keep, posterior("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _learn(measured: DataFrame, labels: DataFrame, use: Column | None, id_col: str, label_col: str):
    """Fit on the rows of ``measured`` (``id``, ``stats``) that have a label.

    An id with repeated labels counts for each distinct one; null labels count for none.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    if use is not None:
        marked = marked.where(F.coalesce(use, F.lit(False)))
    return fit(measured.select("id", "stats").join(marked, "id"))


def classify(documents: DataFrame, labels: DataFrame, use: Column | None = None, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score all documents by a discriminant learned from the labelled ones.

    ``labels`` holds ids with a label of 0 or 1; ``use``, a condition on the column
    ``id``, leaves out documents to test on. Returns one row per document: the id,
    ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5 on.
    """
    measured = written(document_statistics(documents.select(F.col(id_col).alias("id"), text_col), ["id"], text_col),
                       "statistics")
    return score(measured, _learn(measured, labels, use, id_col, label_col)).withColumnRenamed("id", id_col)


def accepted(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality") -> DataFrame:
    """The documents, with all their columns, that a discriminant learned from all labels accepts."""
    measured = document_statistics(documents.select(F.col(id_col).alias("id"), text_col), ["id"], text_col)
    model = _learn(measured, labels, None, id_col, label_col)
    if model is None:
        return documents
    scored = map_texts(documents, text_col, documents.columns, "__score double",
                       lambda texts: [model.scores(np.array([statistics(t) for t in texts]))])
    return scored.where("__score >= 0.5").drop("__score")
