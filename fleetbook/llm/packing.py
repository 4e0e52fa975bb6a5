"""Pack documents into token sequences along a space-filling curve.

A document's tokens are hashed into a count vector, which is projected to a few
dimensions; its place on the Hilbert curve through that space is the sort key.
Documents that share words are near each other on the curve, so neighbouring
pieces of a sequence are alike. Sequences are cut from the sorted stream of each
partition; what is left at the ends is packed together in further steps.
"""

from __future__ import annotations

import json
import string
from functools import lru_cache
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.common import map_texts, written

SEQUENCE = 2048
END_ID = 1
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64
BUCKETS, DIMENSIONS, BITS = 256, 4, 10
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>, open boolean")
# Partly filled sequences that one task packs together.
RESTS = 4096


class WordTokenizer(dict):
    """Token ids of the words met so far, as little-endian unsigned 32-bit integers.

    White space never belongs to a token of the vocabularies this is for, so a
    text's ids are those of its words one after another. Most new words are
    letters with or without punctuation behind them. Their letters are merged by
    rank many words at a time; all other words go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.unknown: list[bytes] = []
        self.tails = {"": b""}
        self._read_merges(json.loads(definition)["model"])

    def _read_merges(self, model: dict) -> None:
        """The merges as ranks, with a zero byte for the end of a word, which joins first."""
        import tiktoken
        from tokenizers.pre_tokenizers import ByteLevel
        names = sorted(ByteLevel.alphabet())
        shown = [c for c in names if ord(c) < 256]
        moved = [b for b in range(256) if chr(b) not in shown]
        byte = {ord(c): ord(c) for c in shown} | {256 + i: b for i, b in enumerate(moved)}
        suffix = model["end_of_word_suffix"]

        def raw(token: str) -> bytes:
            end = token.endswith(suffix)
            return bytes(byte[ord(c)] for c in token[:len(token) - end * len(suffix)]) + b"\0" * end

        ranks = {bytes([b]): b for b in range(256)}
        self.ids = np.zeros(512 + len(model["merges"]), "<u4")
        for name, number in byte.items():
            self.ids[number] = model["vocab"][chr(name)]
            self.ids[256 + number] = model["vocab"][chr(name) + suffix]
            if number:
                ranks[bytes([number, 0])] = 256 + number
        for i, merge in enumerate(model["merges"], 512):
            token = "".join(merge.split(" ") if isinstance(merge, str) else merge)
            ranks.setdefault(raw(token), i)
            self.ids[i] = model["vocab"][token]
        self.ends = np.zeros(len(self.ids), bool)
        self.ends[[rank for token, rank in ranks.items() if token.endswith(b"\0")]] = True
        # Ranks must be consecutive for the encoder; one stands for the pair of two ends.
        ranks[b"\0\0"] = 256
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> None:
        self.unknown.append(word)

    def _by_tokenizer(self, words: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(c.ids, "<u4").tobytes() for c in coded]

    def _learn(self) -> None:
        plain, letters, tails, other = [], [], [], []
        for word in set(self.unknown):
            text = word.decode()
            stem = text.rstrip(string.punctuation)
            low = stem.lower()
            if low.isalpha() and stem.isalpha() and "\u03a3" not in stem and is_normalized("NFC", stem):
                plain.append(word)
                letters.append(low)
                tails.append(text[len(stem):])
            else:
                other.append(word)
        new = list(set(tails) - self.tails.keys())
        self.tails.update(zip(new, self._by_tokenizer(new)))
        self.update(zip(other, self._by_tokenizer([w.decode() for w in other])))
        if plain:
            ranks = np.array(self.merger.encode_ordinary("\0".join([*letters, ""])), np.int64)
            data = self.ids[ranks].tobytes()
            stops = (4 * (np.flatnonzero(self.ends[ranks]) + 1)).tolist()
            self.update((w, data[a:b] + self.tails[t]) for w, a, b, t in zip(plain, [0, *stops], stops, tails))
        if len(self.tails) > CACHED_WORDS:
            self.tails = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; words not met before are left open and filled in together."""
        if len(self) > CACHED_WORDS:
            self.clear()
        split, coded, open_texts = [t.encode().split() for t in texts], [], []
        for words in split:
            before = len(self.unknown)
            coded.append(list(map(self.__getitem__, words)))
            open_texts.append(len(self.unknown) - before)
        self._learn()
        for words, ids, count in zip(split, coded, open_texts):
            at = -1
            for _ in range(count):
                at = ids.index(None, at + 1)
                ids[at] = self[words[at]]
        for word in {w for w in self.unknown if len(w) > LONGEST_CACHED}:
            del self[word]
        self.unknown.clear()
        return list(map(b"".join, coded))


@lru_cache(2)
def tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows), by Skilling's (2004) transform."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> bit & 1
    return key


@lru_cache(1)
def _projection() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """The sort key of each document from its token ids."""
    counts = np.array([np.bincount(i * np.uint32(2654435761) >> np.uint32(24), minlength=BUCKETS) for i in ids], float)
    vectors = np.log1p(counts.reshape(-1, BUCKETS))
    flat = vectors @ _projection()
    flat /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    spread = 1 / (1 + np.exp(-2 * flat))
    return hilbert_keys((spread * ((1 << BITS) - 1)).astype(np.int64))


def tokenized(documents: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, curve, ids): each text's ids with the end id, and its place on the curve."""
    end = np.array([END_ID], "<u4").tobytes()

    def run(texts: list[str]) -> list:
        ids = [i + end for i in tokenizer(definition).encode(texts)]
        arrays = [np.frombuffer(i, "<u4") for i in ids]
        # Half the width is enough for the usual vocabularies.
        narrow = [a.astype("<u2").tobytes() if a.max() < 1 << 16 else b"\0" + i for a, i in zip(arrays, ids)]
        return [curve_keys(arrays), narrow]

    numbered = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(numbered, "text", ["doc_id"], "curve long, ids binary", run)


def _wide(ids: bytes) -> np.ndarray:
    """Ids as stored by ``tokenized``: an odd length marks the full width."""
    return np.frombuffer(ids, "<u4", offset=1) if len(ids) % 2 else np.frombuffer(ids, "<u2").astype("<u4")


class _Packer:
    """Cuts a stream of documents into full sequences; the last, partly filled one stays open."""

    def __init__(self, length: int, first: int):
        self.length, self.sequence, self.offset = length, first, 0
        self.full: list[tuple] = []
        self.part: list[tuple] = []

    def add(self, doc, ids: np.ndarray, start: int, total: int) -> None:
        at = 0
        while at < len(ids):
            piece = ids[at:at + self.length - self.offset]
            self.part.append((doc, start + at, len(piece), crc32(piece), total, self.sequence, self.offset, piece))
            at += len(piece)
            self.offset += len(piece)
            if self.offset == self.length:
                self.full += self.part
                self.part, self.offset, self.sequence = [], 0, self.sequence + 1


def _rows(pieces: list[tuple], still_open: bool) -> pa.RecordBatch:
    *columns, ids = list(zip(*pieces)) or [()] * 8
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    flat = np.concatenate([*ids, np.empty(0, "<u4")]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
         pa.array([still_open] * len(ids), pa.bool_())],
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "open"])


def _pack(length: int):
    def run(batches):
        packer = _Packer(length, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                wide = _wide(ids.as_py())
                packer.add(doc, wide, 0, len(wide))
                if len(packer.full) >= 1000:
                    yield _rows(packer.full, False)
                    packer.full = []
        yield _rows(packer.full, False)
        yield _rows(packer.part, True)
    return run


def _pack_rests(length: int, first: int, last: bool):
    """Pack what other tasks have left over; in the last step nothing stays open."""
    def run(batches):
        packer = _Packer(length, first + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for doc, start, total, ids in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                packer.add(doc, ids.values.to_numpy().astype("<u4"), start, total)
        yield _rows(packer.full, False)
        yield _rows(packer.part, not last)
    return run


def pack(documents: DataFrame, definition: str, length: int = SEQUENCE, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; only the last may be shorter.

    ``definition`` is the JSON text of a tokenizer that drops white space. Each
    document's ids are followed by the end id, so an empty or null text is that id
    alone. Returns a row per piece: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` there and the ``ids`` themselves.
    Repeated rows are packed each.
    """
    coded = written(tokenized(documents, definition, id_col, text_col), "tokens", "zstd")
    # The id and a digest part equal keys, so many copies of a text spread over partitions.
    ordered = (coded.repartitionByRange("curve", "doc_id", F.crc32("ids"))
               .sortWithinPartitions("curve", "doc_id", F.crc32("ids")).select("doc_id", "ids"))
    pieces = written(ordered.mapInArrow(_pack(length), PIECES), "pieces", "zstd")
    done = pieces.where("not open")
    # Less than one sequence is left of each partition; these are packed in groups until one group is left.
    level, rests = 0, pieces.where("open")
    left = rests.agg(F.count_distinct("sequence_id")).first()[0]
    while True:
        groups, level = -(-left // RESTS) or 1, level + 1
        spread = rests.repartition(groups, F.pmod(F.hash("sequence_id"), F.lit(groups))) if groups > 1 else rests.repartition(1)
        packed = (spread.sortWithinPartitions("sequence_id", "offset").select("doc_id", "start", "doc_tokens", "ids")
                  .mapInArrow(_pack_rests(length, (-1 << 62) + (level << 54), groups == 1), PIECES))
        if groups == 1:
            return done.union(packed).drop("open")
        packed = written(packed, "rests", "zstd")
        done, rests, left = done.union(packed.where("not open")), packed.where("open"), groups
