"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within three bits of each other are linked. The 64 bits are read
as two halves: two such fingerprints differ in at most one bit of one half. In
that half, the words of the perfect Hamming code of length 31 serve as anchors:
every value has an anchor within one bit, so both fingerprints lie within two
bits of a common anchor. Each fingerprint is therefore sent to all anchors
within two bits (at most sixteen a half), and only fingerprints that meet at an
anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.common import map_texts, written
from fleetbook.llm.components import components

SEED = 42
# The code with check positions 1 to 31 can name one wrong bit of a half; this is the
# largest distance for which two fingerprints always agree in a half up to one bit.
MAX_BITS = 3
HASHES_AT_ONCE = 1 << 16
# Fingerprints compared in one go; an anchor with more is split into pairs of chunks.
CHUNK = 4096
SMALL = 8


def _fingerprint(text: str, words_per_shingle: int) -> int:
    words = text.encode().lower().split()
    if len(words) > words_per_shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    elif words:
        shingles = iter([b" ".join(words)])
    else:
        return 0
    total = max(len(words) - words_per_shingle + 1, 1)
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((digest(next(shingles), SEED) for _ in range(size)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, keep: list[str], text_col: str = "text",
                 words_per_shingle: int = 3, name: str = "fp") -> DataFrame:
    """Add the column ``name``, the fingerprint of each whole text as a signed 64-bit integer.

    A bit is set when it is set in more than half of the hashes of all word
    shingles. Only A-Z are lower-cased and only ASCII white space parts words.
    Texts without words, and null ones, have fingerprint zero.
    """
    def run(texts: list[str]) -> list:
        return [np.array([_fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)]

    return map_texts(documents, text_col, keep, f"{name} long", run)


def _pair_masks() -> np.ndarray:
    """By syndrome: the flips of up to two bits that lead to a code word."""
    masks = np.zeros((32, 16), np.int64)
    for syndrome in range(1, 32):
        flips = [1 << (syndrome - 1)]
        flips += [1 << (i - 1) | 1 << ((i ^ syndrome) - 1) for i in range(1, 32) if i < (i ^ syndrome)]
        masks[syndrome] = flips
    return masks


def _anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors of all 31-bit values within two bits of a code word."""
    syndrome = np.zeros(len(half), np.int64)
    for bit in range(31):
        syndrome ^= ((half >> bit) & 1) * (bit + 1)
    reached = half[:, None] ^ _pair_masks()[syndrome]
    use = np.ones(reached.shape, bool)
    use[syndrome == 0, 1:] = False
    rows, _ = np.nonzero(use)
    return rows, reached[use]


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fp = batch.column(0).to_numpy()
        for side in (0, 1):
            rows, anchors = _anchors((fp.view(np.uint64) >> np.uint64(32 * side)).astype(np.int64) & 0x7FFFFFFF)
            yield pa.RecordBatch.from_arrays([pa.array(anchors | side << 31), pa.array(fp[rows])], ["anchor", "fp"])


def _links(fps: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what lies within reach: few pairs as they are, else a tree of each group."""
    bits = fps.view(np.uint64)
    if len(fps) <= 512:
        a, b = np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits, 1))
        if len(a) <= 2 * len(fps):
            return [(fps[a], fps[b])]
    out, left = [], np.arange(1, len(fps))
    front, root = np.array([0]), 0
    while len(left):
        found = np.zeros(len(left), bool)
        step = max(1, (1 << 22) // len(left))
        for i in range(0, len(front), step):
            far = np.bitwise_count(bits[front[i:i + step], None] ^ bits[None, left])
            found |= (far <= max_bits).any(axis=0)
        if found.any():
            front, left = left[found], left[~found]
            out.append((fps[front], np.full(len(front), fps[root])))
        else:
            root, front, left = left[0], left[:1], left[1:]
    return out


def _small_links(anchor: np.ndarray, fp: np.ndarray, small: np.ndarray, max_bits: int):
    """Links at anchors with few fingerprints, all anchors together at growing distance."""
    for shift in range(1, SMALL):
        near = small[shift:] & (anchor[shift:] == anchor[:-shift])
        near[near] = np.bitwise_count((fp[shift:] ^ fp[:-shift])[near].view(np.uint64)) <= max_bits
        yield fp[shift:][near], fp[:-shift][near]


def _compare(max_bits: int, limit: float):
    """Compare the fingerprints of each anchor, in rows sorted by anchor.

    Rows out are links ``u``, ``v``. An anchor with more than ``limit``
    fingerprints is not compared here: its rows come out as fingerprint ``u``,
    anchor ``v`` and the ``chunk`` they fall into.
    """
    def rows(u, v, chunk=None):
        chunks = pa.nulls(len(u), pa.int64()) if chunk is None else pa.array(chunk, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64()), chunks],
                                          ["u", "v", "chunk"])

    def members(anchor, fp, done):
        return rows(fp, np.full(len(fp), anchor), (done + np.arange(len(fp))) // CHUNK)

    def compared(anchor, fp):
        starts = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
        sizes = np.diff(np.append(starts, len(fp)))
        for u, v in _small_links(anchor, fp, np.repeat(sizes <= SMALL, sizes), max_bits):
            yield rows(u, v)
        for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
            if size > limit:
                yield members(anchor[start], fp[start:start + size], 0)
            else:
                for u, v in _links(fp[start:start + size], max_bits):
                    yield rows(u, v)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        large, done = None, 0  # an anchor whose rows go on, and how many have gone out
        for batch in batches:
            new = batch.column(0).to_numpy()
            more = int(np.searchsorted(new, large, "right")) if large is not None else 0
            if more:
                yield members(large, batch.column(1).to_numpy()[:more], done)
                done += more
            if more == len(new):
                continue
            large = None
            anchor = np.concatenate([anchor, new[more:]])
            fp = np.concatenate([fp, batch.column(1).to_numpy()[more:]])
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last:
                yield from compared(anchor[:last], fp[:last])
            anchor, fp = anchor[last:], fp[last:]
            if len(fp) > limit:
                yield members(anchor[0], fp, 0)
                large, done = anchor[0], len(fp)
                anchor, fp = anchor[:0], fp[:0]
        if len(fp):
            yield from compared(anchor, fp)

    return run


def links(distinct: DataFrame, max_bits: int = MAX_BITS, limit: int = 2 * CHUNK) -> DataFrame:
    """(u, v) links that join exactly the fingerprints (column ``fp``, distinct) within
    reach of each other, directly or over others; not every pair is named."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"fingerprints can be linked at 0 to {MAX_BITS} bits")
    found = written(
        distinct.select("fp").mapInArrow(_replicate, "anchor long, fp long")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(max_bits, limit), "u long, v long, chunk long"), "simhash-links")
    near, large = found.where("chunk is null").select("u", "v"), found.where("chunk is not null")
    if large.isEmpty():
        return near
    # A large anchor: each pair of its chunks is compared in a group of its own.
    last = large.groupBy("v").agg(F.max("chunk").alias("last"))
    pairs = (large.join(last, "v").withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
             .select(F.xxhash64("v", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("anchor"),
                     F.col("u").alias("fp")))
    return near.union(pairs.repartition("anchor").sortWithinPartitions("anchor")
                      .mapInArrow(_compare(max_bits, float("inf")), "u long, v long, chunk long").select("u", "v"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Returns one row per document: the id, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest id reachable over links,
    itself included. Repeated rows stay repeated; a document without an id gets
    the group's smallest id, or null if none of the group has one. Texts without
    words share fingerprint zero and are linked like any others.
    """
    docs = written(fingerprints(documents, [id_col], text_col, words_per_shingle)
                   .toDF("id", "fp"), "fingerprints")
    return (docs.join(groups(docs, max_bits), "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fp, root, component_id) for every fingerprint of ``docs`` (columns ``id``, ``fp``)."""
    distinct = written(docs.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    found = components(links(distinct, max_bits))
    rooted = (distinct.join(found, distinct["fp"] == found["node"], "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    return (rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
            .select("fp", "root", "component_id"))


def deduplicated(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: the one with the smallest id.

    All columns stay. Of rows that repeat this id one stays, and a group in
    which nothing has an id keeps one document as well.
    """
    numbered = documents.withColumn("__id", F.col(id_col))
    docs = written(fingerprints(numbered, numbered.columns, text_col, words_per_shingle, "__fp"), "fingerprinted")
    small = docs.select(F.col("__id").alias("id"), F.col("__fp").alias("fp"))
    first = F.min_by(F.struct("fp", "id"), F.struct(F.col("id").isNull(), "id", "fp"))
    kept = (small.groupBy("fp").agg(F.min("id").alias("id")).join(groups(small, max_bits), "fp")
            .groupBy("root").agg(first.alias("first")).select(F.col("first.fp").alias("__fp"),
                                                              F.col("first.id").alias("__first")))
    return (docs.join(kept, "__fp").where(F.col("__id").eqNullSafe(F.col("__first")))
            .dropDuplicates(["__fp"]).select(*[F.col(f"`{c}`") for c in documents.columns]))
