"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut into slices at the places where the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

would start a match, and each slice is merged by rank on its own. The places
are found without a regular expression: every code point has a class, every
class is a function from automaton state to automaton state, and because such
functions compose associatively, blocks of a batch are scanned side by side.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import product

import numpy as np
import regex
from pyspark.sql import DataFrame

from fleetbook.llm.common import map_texts

# Character classes.
OTHER, LETTER, NUMBER, SPACE, BLANK, END = range(6)
# Automaton states: what the slice read so far is.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, TWO_LEFT, ONE_LEFT = range(8)
# Input symbols: a class together with what follows it. S_JOIN is a space before a
# non-blank, S_LONE another blank before a non-blank, S_BLANK any further blank;
# S_SHORT and S_LONG are apostrophes of a contraction with one or two letters.
S_OTHER, S_LETTER, S_NUMBER, S_JOIN, S_LONE, S_BLANK, S_SHORT, S_LONG, S_END = range(9)

CACHED_SLICES = 600_000
LONGEST_CACHED = 64
BLOCK = 256
NEVER = 1 << 62


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a slice starts at this character."""
    if symbol == S_END:
        return FRESH, True
    if state in (TWO_LEFT, ONE_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else FRESH), False
    run = {S_LETTER: IN_LETTERS, S_NUMBER: IN_NUMBERS, S_OTHER: IN_OTHERS,
           S_SHORT: IN_OTHERS, S_LONG: IN_OTHERS}.get(symbol)
    if run is not None and (state == AFTER_SPACE or state == run):
        return run, False
    if symbol == S_SHORT:
        return ONE_LEFT, True
    if symbol == S_LONG:
        return TWO_LEFT, True
    if symbol == S_BLANK:
        return IN_BLANKS, state != IN_BLANKS
    if symbol == S_JOIN:
        return AFTER_SPACE, True
    return (FRESH if symbol == S_LONE else run), True


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, ...]:
    """Tables of the scan: symbol to function, composition, application, slice starts."""
    steps = [tuple(_step(s, y)[0] for s in range(8)) for y in range(9)]
    known = {tuple(range(8)): 0}
    queue = [tuple(range(8))]
    for f in queue:
        for g in steps:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    then = np.array([[known[tuple(g[s] for s in f)] for g in steps] for f in queue], np.int16)
    starts = np.array([[_step(s, y)[1] for y in range(9)] for s in range(8)])
    return then.ravel(), np.array(queue, np.int8), starts


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            table[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    table[0x20] = SPACE
    return table


def _symbols(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    classes = _classes()[codes]
    classes[ends] = END
    after = np.append(classes[1:], END)
    solid = (after == OTHER) | (after == LETTER) | (after == NUMBER)
    symbols = np.array([S_OTHER, S_LETTER, S_NUMBER, S_BLANK, S_BLANK, S_END], np.uint8)[classes]
    symbols[(classes == SPACE) & solid] = S_JOIN
    symbols[(classes == BLANK) & solid] = S_LONE
    for at in np.flatnonzero(codes[:-1] == 0x27).tolist() if len(codes) > 1 else ():
        follow = bytes(min(c, 127) for c in codes[at + 1:at + 3].tolist())
        if follow[:1] in (b"s", b"t", b"m", b"d"):
            symbols[at] = S_SHORT
        elif follow in (b"re", b"ve", b"ll"):
            symbols[at] = S_LONG
    return symbols


def slice_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions where slices start in texts laid end to end.

    ``ends`` holds the positions of the separators between texts; each is a
    slice of its own.
    """
    then, apply, starts = _automaton()
    symbols = _symbols(codes, ends)
    lanes = -(-len(symbols) // BLOCK)
    padded = np.full(lanes * BLOCK, S_END, np.uint8)
    padded[:len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(lanes, BLOCK).T)
    scanned = np.zeros((BLOCK + 1, lanes), np.int16)
    for j in range(BLOCK):
        scanned[j + 1] = then[scanned[j].astype(np.int32) * 9 + columns[j]]
    state, entry = FRESH, []
    whole = apply[scanned[BLOCK]].tolist()
    for function in whole:
        entry.append(state)
        state = function[state]
    states = apply[scanned[:BLOCK], np.array(entry, np.int64)]
    return np.flatnonzero(starts[states, columns].T.ravel()[:len(symbols)])


def _merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the adjacent pair of lowest rank, leftmost first, until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    after, before = list(range(1, size + 2)), list(range(-1, size))
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        if middle is None or middle >= size or after[middle] != end:
            continue
        after[start], after[middle] = end, None
        if end < size:
            before[end] = start
            if (rank := ranks.get(piece[start:after[end]])) is not None:
                heapq.heappush(heap, (rank, start, after[end]))
        if start and (rank := ranks.get(piece[before[start]:end])) is not None:
            heapq.heappush(heap, (rank, before[start], end))
    out, at = [], 0
    while at < size:
        out.append(ranks[piece[at:after[at]]])
        at = after[at]
    return out


class Encoder(dict):
    """Encoded slices by their bytes; a slice not met before is merged on first use."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens], np.uint32)

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(_merge(piece, self.ranks), "<u4").tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_SLICES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        joined = "\0".join([*texts, ""])
        if not joined:
            return []
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = slice_starts(codes, ends)
        widths = 1 + (codes >= 0x80).astype(np.uint8) + (codes >= 0x800) + (codes >= 0x10000)
        places = (np.cumsum(widths, dtype=np.int64) - widths)[starts].tolist()
        data = joined.encode()
        ids = [self[data[a:b]] for a, b in zip(places, [*places[1:], len(data)])]
        bounds = [-1, *np.searchsorted(starts, ends).tolist()]
        return [b"".join(ids[a + 1:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(2)
def encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


def encode(documents: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns the id column, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``ends`` (the byte offset after each token, coded alike), so
    that any range of tokens can be traced to its bytes. A null or empty text
    has no tokens. Repeated rows are encoded each; other columns are left out.
    """
    def run(texts: list[str]) -> list:
        bpe = encoder(rank_file)
        ids = bpe.encode(texts)
        ends = [np.cumsum(bpe.sizes[np.frombuffer(i, "<u4")], dtype="<u4").tobytes() for i in ids]
        return [[len(i) // 4 for i in ids], ids, ends]

    return map_texts(documents, text_col, [id_col], "n_tokens long, ids binary, ends binary", run)


def decode_ids(ids: bytes, ends: bytes, tokens: np.ndarray) -> bytes:
    """The bytes of coded ids; the offsets must agree with what the ids stand for."""
    data = b"".join(tokens[np.frombuffer(ids, "<u4")].tolist())
    if len(data) != (int.from_bytes(ends[-4:], "little") if ends else 0):
        raise ValueError("token offsets do not belong to these ids")
    return data


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the rows of ``encode``."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import BinaryType, StructType

    schema = StructType([*encoded.schema.fields]).add("decoded", BinaryType())
    arrow = to_arrow_schema(schema)

    def run(batches):
        tokens = np.array(encoder(rank_file).tokens, object)
        for batch in batches:
            ids, ends = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("ids", "ends"))
            texts = pa.array([decode_ids(i, e, tokens) for i, e in zip(ids, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema=arrow)

    return encoded.mapInArrow(run, schema)
