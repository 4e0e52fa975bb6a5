"""Language of a text by unigram models over a fixed public vocabulary.

Every language has its own probability for each piece of the vocabulary. A word
can be cut into pieces in many ways; its probability is the sum over all of
them, which the forward algorithm gives in one pass. Words of a text are
independent, so each distinct word is worked out once and kept.
"""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.common import bound_batches, map_texts, written

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
# Number signs such as fractions, which belong to no word although the pattern takes them for letters.
_SIGNS = "".join(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isdecimal() and not c.isalpha())
_NUMERIC = re.compile(f"[{_SIGNS}]")
_LATIN_SIGNS = [c for c in _SIGNS if ord(c) < 256]
_IS_SIGN = np.zeros(0x110000, bool)
_IS_SIGN[[ord(c) for c in _SIGNS]] = True
# Up to this many letters a word's probability is summed as it is, beyond that as a logarithm.
SHORT = 32
CACHED_WORDS = 500_000
ROUNDS = 2
# Expected uses added to every piece in every language.
SMOOTHING = 0.1
# A text is in none of the languages if its log likelihood per letter is this many standard
# deviations below the mean of the language's own texts. Until there are many of those, the
# deviation leans on USUAL_SPREAD, which counts like SPREAD_WEIGHT texts.
DEVIATIONS = 6
USUAL_SPREAD, SPREAD_WEIGHT = 0.3, 10


@lru_cache(2)
def vocabulary(rank_file: bytes) -> dict[str, int]:
    """Pieces of letters in a tiktoken rank file, numbered; 0 stands for any other letter."""
    pieces = set()
    for line in rank_file.splitlines():
        try:
            piece = base64.b64decode(line.split()[0]).decode().strip().lower() if line else ""
        except UnicodeDecodeError:
            continue
        if WORD.fullmatch(piece):
            pieces.add(piece)
    return {piece: i + 1 for i, piece in enumerate(sorted(pieces))}


def _has_signs(text: str) -> bool:
    if text.isascii():
        return False
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return bool(_IS_SIGN[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any())
    return any(sign in text for sign in _LATIN_SIGNS)


def words_of(text: str) -> list[str]:
    """All runs of letters, of any length; some scripts have no spaces between words."""
    return WORD.findall((_NUMERIC.sub(" ", text) if _has_signs(text) else text).lower())


@lru_cache(2)
def _trie(rank_file: bytes) -> tuple[np.ndarray, ...]:
    """The vocabulary as a tree: letter numbers, sorted (node, letter) keys, children, pieces."""
    pieces = vocabulary(rank_file)
    letters = np.zeros(0x110000, np.int64)
    used = sorted({c for piece in pieces for c in piece})
    letters[[ord(c) for c in used]] = np.arange(1, len(used) + 1)
    nodes = {prefix: i for i, prefix in enumerate(
        sorted({piece[:i] for piece in pieces for i in range(len(piece) + 1)} | {""}))}
    edges = sorted((nodes[p[:-1]] * (len(used) + 1) + int(letters[ord(p[-1])]), i) for p, i in nodes.items() if p)
    keys, children = np.array([*edges, (1 << 62, 0)], np.int64).T.copy()
    return letters, keys, children, np.array([pieces.get(p, 0) for p in nodes], np.int64), len(used) + 1


def _lattice(words: list[str], rank_file: bytes) -> tuple[np.ndarray, ...]:
    """All pieces in all words: word number, start, end and piece number.

    Walks down the vocabulary from every letter of every word at the same time.
    """
    letters, keys, children, pieces, width = _trie(rank_file)
    text = letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
    sizes = np.array([len(w) for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    place = np.repeat(sizes, sizes) - left
    at, node = np.arange(len(text)), np.zeros(len(text), np.int64)
    found, depth = [], 0
    while len(at) or not depth:
        depth += 1
        key = node * width + text[at + depth - 1]
        entry = np.searchsorted(keys, key)
        down = keys[entry] == key
        at, node = at[down], children[entry[down]]
        ends = pieces[node] > 0
        found.append((at[ends], np.full(np.count_nonzero(ends), depth), pieces[node[ends]]))
        if depth == 1:
            alone = np.ones(len(text), bool)
            alone[at[ends]] = False
            alone = np.flatnonzero(alone)
            found.append((alone, np.ones(len(alone), np.int64), np.zeros(len(alone), np.int64)))
        further = left[at] > depth
        at, node = at[further], node[further]
    at, length, piece = (np.concatenate(x) for x in zip(*found))
    return word[at], place[at], place[at] + length, piece


def _forward(words: list[str], lattice: tuple[np.ndarray, ...], chances: np.ndarray) -> np.ndarray:
    """Probability of each prefix of each word, summed over its segmentations, by language."""
    w, start, end, piece = lattice
    sums = np.zeros((len(words), SHORT + 1, chances.shape[1]))
    sums[:, 0] = 1
    order = np.argsort(end * len(words) + w)
    w, start, piece = w[order], start[order], piece[order]
    bounds = np.searchsorted(end[order], np.arange(1, SHORT + 2))
    for position, low, high in zip(range(1, SHORT + 1), bounds, bounds[1:]):
        if low < high:
            own = w[low:high]
            first = np.append(0, np.flatnonzero(np.diff(own)) + 1)
            sums[own[first], position] = np.add.reduceat(
                sums[own, start[low:high]] * chances[piece[low:high]], first, axis=0)
    return sums


def _log_forward(words: list[str], lattice: tuple[np.ndarray, ...], chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_forward`` for words of any length: logarithms, word after word, and where each word begins."""
    w, start, end, piece = lattice
    sizes = np.array([len(x) + 1 for x in words], np.int64)
    first = np.cumsum(sizes) - sizes
    logs = np.zeros((sizes.sum(), chances.shape[1]))
    order = np.lexsort((w, end))
    w, start, end, piece = w[order], start[order], end[order], piece[order]
    bounds = np.searchsorted(end, np.arange(1, sizes.max() + 1))
    for position, low, high in zip(range(1, sizes.max()), bounds, bounds[1:]):
        own = w[low:high]
        before = logs[first[own] + position - 1]
        heads = np.append(0, np.flatnonzero(np.diff(own)) + 1)
        # Every letter is a piece at least, so the sums are never zero.
        sums = np.add.reduceat(np.exp(logs[first[own] + start[low:high]] - before) * chances[piece[low:high]], heads, axis=0)
        logs[first[own[heads]] + position] = before[heads] + np.log(sums)
    return logs, first


def _by_size(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the short and of the long words."""
    long = np.fromiter((len(w) > SHORT for w in words), bool, len(words))
    return np.flatnonzero(~long), np.flatnonzero(long)


def _log_words(words: list[str], rank_file: bytes, chances: np.ndarray) -> np.ndarray:
    out = np.empty((len(words), chances.shape[1]))
    short, long = _by_size(words)
    if len(short):
        own = [words[i] for i in short]
        sums = _forward(own, _lattice(own, rank_file), chances)
        out[short] = np.log(np.maximum(sums[np.arange(len(own)), [len(x) for x in own]], 1e-300))
    if len(long):
        own = [words[i] for i in long]
        logs, first = _log_forward(own, _lattice(own, rank_file), chances)
        out[long] = logs[first + [len(x) for x in own]]
    return out


class Scorer(dict):
    """Log probabilities of words by language, kept for the words met so far."""

    def __init__(self, rank_file: bytes, chances: np.ndarray):
        super().__init__()
        self.rank_file, self.chances = rank_file, chances
        self.table = np.empty((0, chances.shape[1] + 1))

    def log_likelihoods(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One row per text and one column per language, zero without letters; and the numbers of letters."""
        words = [words_of(t) for t in texts]
        flat = [w for ws in words for w in ws]
        if len(self.table) > CACHED_WORDS:
            self.clear()
            self.table = self.table[:0]
        new = sorted(set(flat) - self.keys(), key=len)
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            self.update(zip(part, range(len(self.table), len(self.table) + len(part))))
            self.table = np.concatenate([self.table, np.column_stack(
                [_log_words(part, self.rank_file, self.chances), [len(w) for w in part]])])
        places = np.fromiter(map(self.__getitem__, flat), np.int64, len(flat))
        for word in reversed(new):
            # Long runs rarely come again and would fill the memory.
            if len(word) <= SHORT:
                break
            del self[word]
        sizes = np.array([len(ws) for ws in words])
        sums = np.zeros((len(texts), self.table.shape[1]))
        if len(flat):
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            sums[sizes > 0] = np.add.reduceat(self.table[places], starts, axis=0)
        return sums[:, :-1], sums[:, -1]


_scorers: dict[bytes, Scorer] = {}


def _scorer(key: bytes, rank_file: bytes, chances: np.ndarray) -> Scorer:
    """One scorer for all tasks of a worker that use the same model."""
    if key not in _scorers:
        _scorers.clear()
        _scorers[key] = Scorer(rank_file, chances)
    return _scorers[key]


def _count_words(batches):
    """Distinct words of each batch with their number, by language and half."""
    for batch in batches:
        counts = defaultdict(Counter)
        for lang, half, text in zip(*(column.to_pylist() for column in batch.columns)):
            counts[lang, half].update(words_of(text))
        for (lang, half), own in counts.items():
            words, numbers = list(own), list(own.values())
            for start in range(0, len(words), 50_000):
                part = words[start:start + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array([half] * len(part), pa.int64()),
                     pa.array(part, pa.string()), pa.array(numbers[start:start + 50_000], pa.int64())],
                    ["lang", "half", "word", "n"])


def _short_use(words, lattice, turned, size, lang, chances) -> np.ndarray:
    """For each piece of the lattices, the share of all segmentations around it, without its own chance."""
    w, start, end, _ = lattice
    ahead, back = _forward(words, lattice, chances), _forward(words, turned, chances)
    return ahead[w, start, lang] * back[w, size[w] - end, lang] / np.maximum(ahead[w, size[w], lang], 1e-300)


def _long_use(words, lattice, turned, size, lang, chances) -> np.ndarray:
    w, start, end, _ = lattice
    (ahead, first), (back, _) = _log_forward(words, lattice, chances), _log_forward(words, turned, chances)
    at = first[w]
    return np.exp(ahead[at + start, lang] + back[at + size[w] - end, lang] - ahead[at + size[w], lang])


def _expected(rank_file: bytes, languages: list[str], chances: np.ndarray):
    """How often each piece is used, on average over the segmentations of all words."""
    def run(batches):
        total = np.zeros_like(chances)
        column = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            words = batch.column(1).to_pylist()
            if not words:
                continue
            langs = np.array([column[x] for x in batch.column(0).to_pylist()])
            n = batch.column(2).to_numpy()
            for numbers, used in zip(_by_size(words), (_short_use, _long_use)):
                if len(numbers):
                    own = [words[i] for i in numbers]
                    lattice = _lattice(own, rank_file)
                    w, start, end, piece = lattice
                    size = np.array([len(x) for x in own])
                    lang = langs[numbers][w]
                    use = used(own, lattice, (w, size[w] - end, size[w] - start, piece), size, lang, chances)
                    np.add.at(total, (piece, lang), use * chances[piece, lang] * n[numbers][w])
        pieces, langs = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int64()), pa.array(langs, pa.int64()),
                                          pa.array(total[pieces, langs])], ["piece", "lang", "n"])
    return run


def _examples(documents: DataFrame, lang_col: str, text_col: str, id_col: str) -> DataFrame:
    """Language, half and text of all documents that have a language and a text; a hash deals the halves."""
    return documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.pmod(F.xxhash64(text_col, id_col), F.lit(2)).alias("half"),
        F.col(text_col).cast("string").alias("text"))


def _word_counts(examples: DataFrame) -> DataFrame:
    """How often each language has each word, in all examples (``n``) and in their first half (``n_first``)."""
    bound_batches(examples.sparkSession)
    first = F.sum(F.when(F.col("half") == 0, F.col("n")).otherwise(0))
    return written(examples.mapInArrow(_count_words, "lang string, half long, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n"), first.alias("n_first")), "training-words")


def _learned(words: DataFrame, languages: list[str], rank_file: bytes) -> np.ndarray:
    """Piece probabilities (pieces by languages) by expectation maximisation over words with their number."""
    chances = np.full((len(vocabulary(rank_file)) + 1, len(languages)), 1e-4)
    for _ in range(ROUNDS if languages else 0):
        used = (words.mapInArrow(_expected(rank_file, languages, chances), "piece long, lang long, n double")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow())
        counts = np.full(chances.shape, SMOOTHING)
        np.add.at(counts, (used["piece"].to_numpy(), used["lang"].to_numpy()), used["n"].to_numpy())
        chances = counts / counts.sum(axis=0)
    return chances


def train(documents: DataFrame, rank_file: bytes, lang_col: str = "lang", text_col: str = "text",
          id_col: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Languages in order and piece probabilities (pieces by languages).

    Learns from all documents with a language and a text. What reaches the driver has
    the size of the vocabulary times the number of languages.
    """
    examples = _examples(documents, lang_col, text_col, id_col)
    languages = [r.lang for r in examples.select("lang").distinct().orderBy("lang").collect()]
    return languages, _learned(_word_counts(examples).select("lang", "word", "n"), languages, rank_file)


def _fits(rows: DataFrame, languages: list[str], chances: np.ndarray, rank_file: bytes) -> dict[str, tuple]:
    """How well texts fit their own language: mean log likelihood per letter, its deviation, usual letters."""
    key = sha256(rank_file + chances.tobytes()).digest()
    column = {name: i for i, name in enumerate(languages)}

    def run(batches):
        for batch in batches:
            own = np.array([column[x] for x in batch.column(0).to_pylist()], np.int64)
            logs, letters = _scorer(key, rank_file, chances).log_likelihoods(batch.column(1).to_pylist())
            some = np.flatnonzero(letters)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(some)), pa.array(logs[some, own[some]] / letters[some]),
                 pa.array(1 / letters[some])], ["lang", "fit", "part"])

    bound_batches(rows.sparkSession)
    known = rows.where(F.col("lang").isin(languages)).select("lang", F.col("text").cast("string"))
    found = known.mapInArrow(run, "lang string, fit double, part double").groupBy("lang").agg(
        F.count("*").alias("n"), F.avg("fit").alias("mean"), F.var_pop("fit").alias("spread"), F.avg("part").alias("part"))
    return {r.lang: (r.mean, ((r.n * r.spread + SPREAD_WEIGHT * USUAL_SPREAD ** 2) / (r.n + SPREAD_WEIGHT)) ** 0.5,
                     1 / r.part) for r in found.collect()}


def train_with_fits(documents: DataFrame, rank_file: bytes, lang_col: str = "lang", text_col: str = "text",
                    id_col: str = "doc_id") -> tuple[list[str], np.ndarray, np.ndarray]:
    """What ``train`` gives, and for each language how well its texts fit (``usual_fits``)."""
    examples = _examples(documents, lang_col, text_col, id_col)
    halves = examples.groupBy("lang").agg(F.min("half").alias("half")).orderBy("lang").collect()
    languages, first = [r.lang for r in halves], [r.lang for r in halves if r.half == 0]
    words = _word_counts(examples)
    chances = _learned(words.select("lang", "word", "n"), languages, rank_file)
    half = _learned(words.where("n_first > 0").select("lang", "word", "n_first"), first, rank_file)
    return languages, chances, usual_fits(examples, rank_file, (languages, chances), (first, half))


def usual_fits(examples: DataFrame, rank_file: bytes, model: tuple[list[str], np.ndarray],
               first: tuple[list[str], np.ndarray]) -> np.ndarray:
    """For each language the mean fit of its texts, its deviation and their usual number of letters.

    The second half of the examples is measured by the model of the ``first`` half, as new texts
    fit less well than learned ones. A language that is not in both halves is measured
    by the full model.
    """
    fits = _fits(examples.where("half = 1"), *first, rank_file)
    if rest := [name for name in model[0] if name not in fits]:
        fits |= _fits(examples.where(F.col("lang").isin(rest)), *model, rank_file)
    return np.array([fits.get(name, (0.0, np.inf, 1.0)) for name in model[0]]).reshape(-1, 3)


def _namer(languages: list[str], chances: np.ndarray, rank_file: bytes, fits: np.ndarray | None = None):
    """A function from texts to their languages and scores; with ``fits``, unlike texts have no language."""
    key = sha256(rank_file + chances.tobytes()).digest()

    def run(texts: list[str]) -> list:
        if not languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
        logs, letters = _scorer(key, rank_file, chances).log_likelihoods(texts)
        best = np.argmax(logs, axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        none = letters == 0
        if fits is not None:
            # The fit of a text with fewer letters than usual varies more.
            letters = np.maximum(letters, 1)
            mean, spread, usual = fits[best].T
            none |= logs.max(axis=1) / letters < mean - DEVIATIONS * spread * np.sqrt(np.maximum(1, usual / letters))
        return [[UNDETERMINED if n else languages[b] for n, b in zip(none, best)], np.where(none, 0.0, share)]

    return run


def identify(documents: DataFrame, rank_file: bytes, use: Column | None = None, id_col: str = "doc_id",
             text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn from the documents that ``use`` allows, then name the language of all.

    Returns one row per document: the id, ``lang_pred`` and ``score``, its posterior
    with all languages equally likely before. A null text, one without letters and
    any text where no language was learned is ``und`` with score 0; of languages with
    equal scores the first by name is taken.
    """
    examples = documents if use is None else documents.where(F.coalesce(use, F.lit(False)))
    namer = _namer(*train(examples, rank_file, lang_col, text_col, id_col), rank_file)
    return map_texts(documents, text_col, [id_col], "lang_pred string, score double", namer)


def accepted(documents: DataFrame, rank_file: bytes, least: float = 0.5, text_col: str = "text",
             lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, in a language that is recognised.

    Documents without letters go, those whose best language has a posterior below
    ``least``, and those that fit it far worse than its own texts do: random letters
    or a language that was not learned. A missing language is filled in.
    """
    languages, chances, fits = train_with_fits(documents, rank_file, lang_col, text_col, id_col)
    namer = _namer(languages, chances, rank_file, fits)
    named = map_texts(documents, text_col, documents.columns, "__lang string, __score double", namer)
    return (named.where((F.col("__lang") != UNDETERMINED) & (F.col("__score") >= least))
            .withColumn(lang_col, F.coalesce(lang_col, "__lang")).drop("__lang", "__score"))
