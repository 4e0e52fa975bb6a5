"""Spelling variants: frequent words that differ by one letter, found over pivotal grams.

All pairs of letters (grams) are put in one order, rarest first. One changed letter spoils
at most two grams next to each other, so of two disjoint grams of a word one is left in
every variant. Each word therefore picks two disjoint pivots among its three rarest grams,
as in Deng et al. (2014), and looks them up in the three rarest grams of other words. A
pivot that is left also fixes where the letter may differ: everything on one of its sides is equal,
and the other side is longer or shorter by at most one. What passes is compared letter by letter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.llm.common import bound_batches, written

# Letters a to z and U+00C0 to U+00FF; only A-Z are lower-cased. Texts are read as Latin-1,
# which has no byte for any other character, so a replacement mark takes its place.
TO_LETTERS = bytes(b if 0x61 <= b < 0x7B or b >= 0xC0 else b + 32 if 0x41 <= b < 0x5B else 0x20 for b in range(256))
# A word of fewer letters may have no two disjoint grams among its rarest.
SHORTEST = 4
PREFIX = 3
# Distinct words counted inside a task before they are handed on.
HELD_WORDS = 300_000


def word_counts(documents: DataFrame, text_col: str, shortest: int) -> DataFrame:
    """(word, n) for the words of all texts with at least ``shortest`` letters."""
    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = (text.as_py() or "").encode("latin-1", "replace").translate(TO_LETTERS).split()
                counts.update(w for w in words if len(w) >= shortest)
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    bound_batches(documents.sparkSession)
    return (documents.select(F.col(text_col).cast("string"))
            .mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """The places of the two disjoint grams with the smallest ranks in sum; ``prefix`` has (rank, place) pairs.

    One pass over the places: the cheapest gram that ends before the present one is kept.
    """
    best, cheapest, waiting = (math.inf, -1, -1), (math.inf, -1), []
    for place, rank in sorted((p, r) for r, p in prefix):
        waiting.append((rank, place))
        while waiting and waiting[0][1] <= place - 2:
            cheapest = min(cheapest, waiting.pop(0))
        best = min(best, (rank + cheapest[0], cheapest[1], place))
    return best[1:]


def _keys(rank: dict[str, int]):
    """Join keys of each word: what lies on one side of a gram, and the length of the word.

    A row with ``pivot`` looks for other words, a row without is found by them.
    """
    def key(part: str, side: int, length: int) -> int:
        return xxhash.xxh64_intdigest(part.encode(), length << 1 | side) - (1 << 63)

    def of_word(word: str) -> tuple[set[int], set[int]]:
        size = len(word)
        grams = sorted((rank[word[i:i + 2]], i) for i in range(size - 1))
        # Repeats of the last gram belong to the prefix, as any of them may be the one that is left.
        indexed = [g for g in grams if g[0] <= grams[PREFIX - 1][0]]
        own = {key(part, side, size) for _, i in indexed for side, part in enumerate((word[:i + 2], word[i:]))}
        sought = {key(part, side, size + more) for i in _pivots(grams[:PREFIX])
                  for side, part in enumerate((word[:i + 2], word[i:])) for more in (-1, 0, 1)}
        return own, sought

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, keys, pivot = [], [], []
            for word in batch.column(0).to_pylist():
                for looks, found in enumerate(of_word(word)):
                    words += [word] * len(found)
                    keys += found
                    pivot += [bool(looks)] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(keys, pa.int64()),
                                              pa.array(pivot, pa.bool_())], ["word", "key", "pivot"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all words that differ by one inserted, deleted or replaced letter, both ways.

    ``words`` has distinct words of at least ``SHORTEST`` letters in the column ``word``.
    """
    gram = F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))
    # Grams are pairs of at most 90 letters, so there are never more than 8,100.
    counted = words.select(gram.alias("gram")).groupBy("gram").count().collect()
    rank = {r.gram: i for i, r in enumerate(sorted(counted, key=lambda r: (r["count"], r.gram)))}
    keys = written(words.select("word").mapInArrow(_keys(rank), "word string, key long, pivot boolean"), "word-keys")
    seekers = keys.where("pivot").select("key", "word")
    held = keys.where("not pivot").select("key", F.col("word").alias("near"))
    pairs = (seekers.join(held, "key").where("word != near and levenshtein(word, near, 1) = 1")
             .select(F.least("word", "near").alias("word"), F.greatest("word", "near").alias("near")).distinct())
    return pairs.union(pairs.select("near", "word"))


def variants(documents: DataFrame, least: int = 5, times: int = 5, shortest: int = 6,
             text_col: str = "text") -> DataFrame:
    """Group the spelling variants of all frequent words.

    Words are runs of a to z and U+00C0 to U+00FF, with only A-Z lower-cased, that have
    at least ``shortest`` letters and occur at least ``least`` times. The ``form`` of a word is its
    most frequent near word (ties: the first by code points), if that is at least ``times`` as
    frequent, else null; ``root`` is where its forms lead in the end, or the word itself.
    ``n``, ``n_near`` and ``form_n`` are the counts of the word, its near words and its form.
    Null and empty texts have no words; repeated rows count each time.
    """
    if shortest < SHORTEST or times < 2:
        raise ValueError(f"words need {SHORTEST} letters at least, and a form twice the count of its variant")
    words = written(word_counts(documents, text_col, shortest).where(F.col("n") >= least), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    enough = F.col("first.near_n") >= times * F.col("n")
    formed = written(words.join(best, "word", "left")
                     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(enough, F.col("first.near")).alias("form"),
                             F.when(enough, F.col("first.near_n")).alias("form_n")), "word-forms")
    # Each form is ``times`` as frequent as its variant, which bounds the steps to a root.
    # Every round doubles the steps taken.
    largest = formed.agg(F.max("form_n")).first()[0] or 0
    steps = int(math.log(max(largest / max(least, 1), 1), times) + 1e-9)
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(steps - 1, 0).bit_length()):
        roots = written(roots, "word-roots")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
