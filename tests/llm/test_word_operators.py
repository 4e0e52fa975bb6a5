"""Ranked search, benchmark passages and spelling variants against plain versions, on small made-up rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetbook.llm import decontamination, ranked_search, spelling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return WORD.findall(lowered(text))


def random_texts(seed, count, vocabulary, longest):
    """Made-up texts in which a few words are very frequent."""
    rng = np.random.default_rng(seed)
    share = 1 / np.arange(1, len(vocabulary) + 1)
    made = [list(rng.choice(vocabulary, rng.integers(0, longest), p=share / share.sum())) for _ in range(count)]
    return [rng.choice([" ", "\n", ", ", " | "]).join(t) for t in made]


VOCABULARY = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "été", "漢字", "A1", "a1", "x y", "ſ", "İ"]
ODD = [(None, "w1 w2 w3"), (None, None), (7, ""), (8, "?!"), (9, "w0 " * 40_000), (9, "w0 " * 40_000), (10, None)]


@pytest.fixture(scope="module")
def rows():
    texts = random_texts(1, 400, VOCABULARY, 120)
    return [*enumerate(texts, 100), *((i, texts[5]) for i in range(2000, 2030)), *ODD]


def best_documents(documents, queries, k):
    """Every document scored for every query, by the stated sums of integers."""
    counts = [(i, Counter(words(t))) for i, t in documents]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    merged = defaultdict(set)
    for name, text in queries:
        merged[name].update(words(text))
    out = set()
    for name, terms in merged.items():
        scored = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms)
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out |= {(name, rank, None if none else doc, -score)
                for rank, (score, none, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


QUERIES = [(1, "w1 w30 w31"), (2, "w0 w1 w2 w3 W4 w5"), (2, "w59"), (3, None), (4, "unknown"), (5, ""), (None, "été 漢字"),
           (6, " ".join(VOCABULARY))]


@pytest.mark.parametrize("first", [1, 4096])
def test_search_ranks_like_scoring_every_document(spark, monkeypatch, rows, first):
    monkeypatch.setattr(ranked_search, "FIRST", first)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    for k in (1, 10):
        got = ranked_search.search(documents, queries, k).collect()
        assert {tuple(r) for r in got} == best_documents(rows, QUERIES, k)
        assert len(got) == len(set(got))


def test_search_in_several_passes_gives_the_same(spark, monkeypatch, rows):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert {tuple(r) for r in ranked_search.search(documents, queries).collect()} == best_documents(rows, QUERIES, 10)


def test_search_without_documents_terms_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long, score string, query string")
    one = spark.createDataFrame([(1, "word", 1, "x", "y")], none.schema)
    blank = spark.createDataFrame([(1, "?", 1, "x", "y")], none.schema)
    assert ranked_search.search(none, one).count() == ranked_search.search(one, none).count() == 0
    assert ranked_search.search(blank, one).count() == 0
    # A word in every document still has a small weight.
    assert [r.doc_id for r in ranked_search.search(one, one).collect()] == [1]


def passages(documents, items, size):
    windows = defaultdict(set)
    for name, text in items:
        found = words(text)
        for i in range(max(len(found) - size, 0) + 1 if found else 0):
            windows[tuple(found[i:i + size])].add(name)
    out = []
    for doc, text in documents:
        found, hit, names = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(found) - length + 1):
                if (window := tuple(found[i:i + length])) in windows:
                    hit.update(range(i, i + length))
                    names |= windows[window]
        out.append((doc, len(found), len(hit), tuple(sorted(str(n) for n in names if n is not None))))
    return Counter(out)


@pytest.mark.parametrize("size", [1, 2, 5, 10])
def test_every_benchmark_passage_is_found(spark, size):
    items = [*enumerate(random_texts(2, 25, VOCABULARY, 30)), (3, "w1 w2 w3"), (40, "w7"), (41, None), (42, "?"),
             (None, "w5 w4 w3 w2 w1 w0 w1 w2 w3 w4 w5"), (43, "w0 " * 30)]
    texts = random_texts(3, 150, VOCABULARY, 60)
    # Passages of items inside other text, cut at all places, with other marks between the words.
    rng = np.random.default_rng(4)
    for i in range(150):
        source = words(items[rng.integers(25)][1])
        low = rng.integers(0, max(len(source) - 3, 1))
        texts[i] = "; ".join([*words(texts[i])[:20], *source[low:low + rng.integers(3, 20)], texts[i]])
    rows = [*enumerate(texts), *ODD, (500, "w0 W0 " * 20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = decontamination.find(documents, spark.createDataFrame(items, "item_id long, text string"), size).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == passages(rows, items, size)


def test_passages_with_empty_tables_and_clashing_columns(spark):
    names = "doc_id long, text string, row string, window string, hash string, item string, item_id long, words string"
    none = spark.createDataFrame([], names)
    one = spark.createDataFrame([(1, "a b c", "x", "x", "x", "x", 5, "x")], names)
    assert decontamination.find(none, one).count() == 0
    assert [tuple(r) for r in decontamination.find(one, none).collect()] == [(1, 3, 0, [])]
    assert [tuple(r) for r in decontamination.find(one, one).collect()] == [(1, 3, 3, ["5"])]


def grouped(texts, least, times, shortest):
    n = Counter(w for t in texts for w in map(lowered, LETTERS.findall(t or "")) if len(w) >= shortest)
    n = {w: c for w, c in n.items() if c >= least}
    near = {w: [v for v in n if v != w and one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= times * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "abcdefghijklmnopqrstuvwxyzàÀ"])
def test_variants_are_those_of_comparing_all_words(spark, letters):
    rng = np.random.default_rng(len(letters))
    made = ["".join(rng.choice(list(letters), rng.integers(4, 10))) for _ in range(250)]
    for word in made[:200]:
        at = rng.integers(len(word))
        made.append(word[:at] + rng.choice(["", letters[0], word[at] + letters[1]]) + word[at + 1:])
    texts = [" ".join([w] * int(5 ** rng.uniform(0, 5))) for w in made] + [None, "", "漢字 ??", "Éclair eclair ÷×÷×÷×÷×"]
    got = spelling.variants(spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int"),
                            least=2, times=3, shortest=5)
    assert {tuple(r) for r in got.collect()} == grouped(texts, 2, 3, 5)


def test_forms_lead_to_the_root_over_many_steps(spark):
    chain = ["abcdef", "abcdeg", "abcdhg", "abcihg", "abjihg", "akjihg"]
    texts = [" ".join([w] * (5 * 5 ** i)) for i, w in enumerate(chain)]
    got = {r.word: r for r in spelling.variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert {r.root for r in got.values()} == {"akjihg"}
    assert [got[w].form for w in chain] == [*chain[1:], None]


def test_variants_of_nothing(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([(None,)], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling.variants(spark.createDataFrame([], "text string"), shortest=3)
