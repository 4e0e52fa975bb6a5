"""Benchmark passages in documents, found by winnowed fingerprints.

Winnowing (Schleimer et al., 2003) hashes every run of ``k`` words and keeps the smallest
hash of each ``w`` neighbouring runs. Two texts that share ``k + w - 1`` words in a row keep
the same hash inside that span, so no shared window is missed. Documents and items are
joined on the kept hashes, and each hit is extended word by word to both sides, which
also drops hashes that are equal by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.llm.common import TO_WORDS, map_texts, words_of, written

WINDOW = 10
SPACE = 0x20
# Odd factors of the polynomial hashes over bytes and words, and of the final mix.
BYTE_FACTOR, WORD_FACTOR, MIX = 0x100000001B3, 0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD
# Hashes of items are told from others by a bit map of up to 2 to this power bits.
MOST_FILTER_BITS = 27
_POWERS = {}


def _powers(factor: int, n: int) -> np.ndarray:
    """The first n powers of a factor, modulo 2 to the 64."""
    known = _POWERS.get(factor, np.ones(1, np.uint64))
    while len(known) < n:
        step = np.uint64(pow(factor, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _POWERS[factor] = known if len(known) <= 1 << 23 else known[:1 << 20]
    return known[:n]


class Words:
    """The words of several texts as hashes, with the text and the bytes of each."""

    def __init__(self, texts: list[str]):
        coded = [t.encode() for t in texts]
        self.data = b" ".join([b"", *coded, b""]).translate(TO_WORDS)
        shown = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(shown != SPACE)) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        text_starts = np.cumsum([1 + len(c) for c in [b"", *coded][:-1]]) if coded else np.empty(0, int)
        self.text = np.searchsorted(text_starts, self.starts, "right") - 1
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.first = np.cumsum(self.counts) - self.counts
        # The sum over a word's bytes, divided by the power at its start, doesn't depend on its place.
        sums = np.append(np.uint64(0), np.cumsum((shown + np.uint64(1)) * _powers(BYTE_FACTOR, len(shown))))
        back = _powers(pow(BYTE_FACTOR, -1, 1 << 64), len(shown))
        self.hashes = _mixed((sums[self.ends] - sums[self.starts]) * back[self.starts])

    def word(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].decode()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(MIX)
    return x ^ x >> np.uint64(29)


def _shape(window: int) -> tuple[int, int]:
    """Words in a hashed run, and runs to choose from, for shared spans of ``window`` words."""
    run = (window + 1) // 2
    return run, window - run + 1


def winnowed(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that winnowing keeps."""
    run, choices = _shape(window)
    total = len(words.hashes) - run + 1
    if total < choices:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = np.full(total, window, np.uint64)
    for i in range(run):
        hashes = hashes * np.uint64(WORD_FACTOR) + words.hashes[i:i + total]
    hashes = _mixed(hashes)
    n = total - choices + 1
    least, place = hashes[:n].copy(), np.zeros(n, np.int64)
    for i in range(1, choices):
        lower = hashes[i:i + n] <= least
        least[lower] = hashes[i:i + n][lower]
        place[lower] = i
    inside = words.text[:n] == words.text[window - 1:]
    kept = np.unique((np.arange(n) + place)[inside])
    return kept, hashes[kept]


def _around(words: Words, at: int, window: int) -> list[str | None]:
    """The run at a place and as many words on both sides as a window with it can reach."""
    run, choices = _shape(window)
    low = words.first[words.text[at]]
    high = low + words.counts[words.text[at]]
    return [words.word(i) if low <= i < high else None for i in range(at - choices + 1, at + run + choices - 1)]


PRINTS = "prints array<struct<window: int, hash: long, at: long, words: array<string>>>"


def _prints(texts: list[str], windows: list[int], own_length: bool, known: np.ndarray | None = None) -> list:
    """Word counts and kept fingerprints of texts.

    With ``own_length`` a text shorter than the largest window is a window itself and has
    no others. With a bit map ``known``, only fingerprints found in it come out.
    """
    words = Words(texts)
    out = [[] for _ in texts]
    for window in windows:
        places, hashes = winnowed(words, window)
        if own_length and window < max(windows):
            fits = words.counts[words.text[places]] == window
            places, hashes = places[fits], hashes[fits]
        if known is not None:
            fits = known[_slot(hashes, known)] >> (hashes & np.uint64(63)) & np.uint64(1) == 1
            places, hashes = places[fits], hashes[fits]
        for at, value in zip(places.tolist(), hashes.view(np.int64).tolist()):
            text = words.text[at]
            out[text].append((window, value, at - int(words.first[text]), _around(words, at, window)))
    return [words.counts, out]


def _slot(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(6) & np.uint64(len(known) - 1)).astype(np.int64)


def _bit_map(prints: DataFrame) -> np.ndarray:
    """A bit for each hash of the items; its size follows their number up to a fixed bound."""
    bits = min(max(int(prints.count() * 64).bit_length(), 12), MOST_FILTER_BITS)
    known = np.zeros(1 << (bits - 6), np.uint64)
    slot = F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit(len(known) - 1))
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    for row in prints.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        known[row.slot] = np.uint64(row.bits % (1 << 64))
    return known


def _run_length(same: Column) -> Column:
    """How many values at the start of an array of booleans are true."""
    return F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)) - 1


def _extended(hits: DataFrame) -> DataFrame:
    """The document words ``low`` to ``high`` (exclusive) that each hit shares with its item,
    as far as a window around the fingerprint can reach."""
    run = F.expr("(window + 1) div 2").cast("int")
    side = F.col("window") - run
    return (hits.withColumn("same", F.zip_with("words", "item_words", lambda a, b: F.coalesce(a == b, F.lit(False))))
            .withColumn("left", _run_length(F.reverse(F.slice("same", F.lit(1), side))))
            .withColumn("right", _run_length(F.slice("same", side + 1, run + side)))
            .where((F.col("right") >= run) & (F.col("left") + F.col("right") >= F.col("window")))
            .withColumn("low", F.col("at") - F.col("left")).withColumn("high", F.col("at") + F.col("right")))


def _covered(spans: DataFrame) -> DataFrame:
    """(row, n_hit): how many words the spans of each document cover together."""
    before = Window.partitionBy("row").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    widest = spans.groupBy("row", "low").agg(F.max("high").alias("high"))
    fresh = F.col("high") - F.greatest("low", F.coalesce(F.max("high").over(before), "low"))
    return (widest.withColumn("fresh", F.greatest(fresh, F.lit(0)))
            .groupBy("row").agg(F.sum("fresh").alias("n_hit")))


def find(documents: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
         item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find passages of benchmark items in every whole text.

    A passage is any ``window`` consecutive words of an item, or all words of a shorter one.
    Words are runs of digits, letters and characters outside ASCII, with A-Z lower-cased.
    Returns a row per document: the id, ``n_words``, ``n_hit`` (words inside a passage)
    and ``items``, the ids of the items found, as sorted strings. Repeated rows stay
    repeated. Null and empty texts have no words; items without an id count for
    ``n_hit`` alone, and items that share an id count once in ``items``.
    """
    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    sizes = map_texts(rows, "text", [], "n long", lambda texts: [[len(words_of(t.encode())) for t in texts]])
    windows = sorted(r.n for r in sizes.select(F.least("n", F.lit(window)).alias("n")).distinct().collect() if r.n)
    windows = sorted({*windows, window})
    wanted = written(
        map_texts(rows, "text", ["item"], f"n long, {PRINTS}", lambda texts: _prints(texts, windows, True))
        .select("item", F.inline("prints")).select("item", "window", "hash", F.col("words").alias("item_words"))
        .distinct(), "item-fingerprints")
    known = _bit_map(wanted)
    numbered = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                F.monotonically_increasing_id().alias("row"))
    docs = written(map_texts(numbered, "text", ["id", "row"], f"n_words long, {PRINTS}",
                             lambda texts: _prints(texts, windows, False, known)), "document-fingerprints")
    hits = written(_extended(docs.where("size(prints) > 0").select("row", F.inline("prints"))
                             .join(wanted, ["window", "hash"])).select("row", "item", "low", "high"), "passages")
    found = hits.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (docs.select("id", "row", "n_words").join(_covered(hits), "row", "left").join(found, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
