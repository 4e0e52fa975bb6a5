"""Text operators against plain versions of the same rules, on small made-up rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from fleetbook.llm import byte_bpe, language, licenses, packing, quality, simhash
from fleetbook.llm.queries import RANKS, WORD_TOKENIZER, tokenizer_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COLUMNS = "doc_id long, text string, ids string, score string, fp string, id string, lang string"

# Made-up rows: nulls, empty and blank texts, repeated rows, control characters, a very long text.
ODD = [
    (1, "It's we'll 'tis  \n\n a b\t\tc 12３4 déjà-vu!! 'S", "x", None, None, "a", "en"),
    (2, None, None, None, None, None, None),
    (3, "", "x", "y", "z", "a", "en"),
    (4, " \n\t ", "x", "y", "z", None, "en"),
    (5, "one two three four five six seven", "x", "y", "z", "a", "en"),
    (5, "one two three four five six seven", "x", "y", "z", "a", "en"),
    (6, "one two three four five six seven", "x", "y", "z", "a", "de"),
    (None, "no id here, but text", "x", "y", "z", "a", "en"),
    (7, "\u0000 漢字 😀é  　x \x1c\x85 <|endoftext|>", "x", "y", "z", "a", "en"),
    (8, "long " * 30_000 + "x" * 20_000, "x", "y", "z", "a", "en"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, COLUMNS)


def texts():
    return sorted((str(r[0]), r[1] or "") for r in ODD)


def test_ids_are_those_of_the_public_encoder_and_decode_to_the_text(odd):
    ranks = tokenizer_file(RANKS)
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.encoder(ranks).ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(odd, ranks), ranks).collect()
    got = sorted((str(r.doc_id), bytes(r.decoded).decode(), np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert got == [(i, t, own.encode_ordinary(t)) for i, t in texts()]
    assert all(r.n_tokens == len(r.ids) // 4 == len(r.ends) // 4 for r in rows)


def test_random_texts_are_cut_where_the_split_pattern_cuts():
    ranks = tokenizer_file(RANKS)
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.encoder(ranks).ranks, special_tokens={})
    parts = ["'", "s", "re", "ll", "l", " ", "  ", "\n", "a", "é", "1", "!", "　", "\0", "😀"]
    rng = np.random.default_rng(3)
    made = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(5000)]
    assert [np.frombuffer(i, "<u4").tolist() for i in byte_bpe.encoder(ranks).encode(made)] == \
        [own.encode_ordinary(t) for t in made]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(fingerprints, ids):
    group = list(range(len(ids)))
    for i, a in enumerate(fingerprints):
        for j, b in enumerate(fingerprints[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    known = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    return [known[g] for g in group]


def test_fingerprints_and_groups_match_a_comparison_of_all_pairs(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    prints = [plain_fingerprint(r[1] or "") for r in ODD]
    expected = zip([r[0] for r in ODD], prints, plain_groups(prints, [r[0] for r in ODD]))
    assert sorted(map(str, ((r.doc_id, r.fingerprint, r.component_id) for r in rows))) == \
        sorted(str((i, f"{p:016x}", c)) for i, p, c in expected)
    kept = simhash.deduplicated(odd)
    assert kept.columns == odd.columns
    assert len(kept.collect()) == len(set(plain_groups(prints, range(len(ODD)))))


@pytest.mark.parametrize("limit", [40, 10_000])
def test_crowded_anchors_are_compared_in_full(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "CHUNK", 16)
    rng = np.random.default_rng(5)
    flips = [sum({1 << int(b) for b in rng.integers(0, 64, 4)}) for _ in range(250)]
    values = sorted({0x0F1E2D3C4B5A6978 ^ f for f in flips} | {int(v) for v in rng.integers(0, 1 << 62, 100)})
    signed = [v - (1 << 64) * (v >= 1 << 63) for v in values]
    docs = spark.createDataFrame(list(enumerate(signed)), "id long, fp long")
    links = simhash.links(docs, limit=limit)
    from fleetbook.llm.components import components
    roots = {r.node: r.root for r in components(links).collect()}
    plain = plain_groups(values, list(range(len(values))))
    pairs = {(p, roots.get(v, v)) for p, v in zip(plain, signed)}
    assert len(pairs) == len(set(plain)) == len({b for _, b in pairs})


def plain_licence_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))


def test_licence_notices(spark, odd):
    rows = [(1, "x. The MIT License, the mit-license!\nLicensed under CC BY-NC 4.0.", "mit", "cc-by-nc,mit", 2, 2, 5),
            (2, "GNU General Public License", "gpl", "gpl", 1, 1, 1),
            (3, "Licensed under CC BY 4.0.", "", "cc-by", 0, None, None),
            (4, "all the rights of the licensed dealers", "", "", 0, None, None),
            (5, None, "", "", 0, None, None)]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    for i, text, base, labels, n, first, last in rows:
        r = found[i]
        assert (r.base_labels, r.labels, r.n_base, r.first_word, r.last_word) == (base, labels, n, first, last)
        assert r.n_words == len(plain_licence_words(text or ""))
    assert sorted((str(r.doc_id), r.n_words) for r in licenses.scan(odd).collect()) == \
        sorted((i, len(plain_licence_words(t))) for i, t in texts())


def test_every_template_is_found_in_its_own_text_however_it_is_wrapped(spark):
    rows = []
    for label, text in licenses.TEMPLATES:
        words = text.split(" ")
        for width in (len(words), 7, 4, 1):
            lines = [" ".join(words[i:i + width]) for i in range(0, len(words), width)]
            rows.append((len(rows), "Some words before\n # " + "\n # ".join(lines) + "\nand after", label))
    # Two notices in a row do not make a third of the end of one and the start of the other.
    rows.append((len(rows), "Licensed under CC BY-NC 4.0. Licensed under CC BY-ND 4.0.", "cc-by-nc,cc-by-nd"))
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in found} == {i: (label, 1.0) for i, _, label in rows}


def test_template_filters_lose_no_block():
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(14)]
    made = [(f"t{i}", " ".join(rng.choice(words, 6))) for i in range(8)]
    frequency = {w.encode(): int(rng.integers(0, 50)) for w in words}
    prepared = licenses.Templates(made, frequency, 0.6)
    for _ in range(2000):
        block = list(rng.choice(words, rng.integers(0, 9)))
        shares = {i: len(set(t.split()) & set(block)) / len(set(t.split())) for i, (_, t) in enumerate(made)}
        assert prepared.held([w.encode() for w in block]) == {i: s for i, s in shares.items() if s >= 0.6}


def test_all_notices_of_one_sentence_are_found(spark):
    rows = [("The code is under the Apache License, Version 2.0, the text is licensed under CC BY 4.0.", "apache,cc-by"),
            ("Code is licensed under CC BY 4.0, text is licensed under CC BY-NC 4.0", "cc-by,cc-by-nc"),
            ("Text is licensed under CC BY-SA 4.0, images are licensed under CC BY-NC 4.0", "cc-by-nc,cc-by-sa"),
            ("Under CC BY-NC-SA 4.0 this is licensed", "cc-by-nc-sa"),
            ("Licensed under CC BY-NC 4.0, all rights reserved", "cc-by-nc,reserved")]
    found = licenses.scan(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == [labels for _, labels in rows]


def test_short_notices_stand_in_order_and_all_matches_are_reported(spark):
    rows = [("These rights are reserved for all members", "", ""), ("(c) 2020. All rights reserved.", "reserved", "reserved"),
            ("Text: CC BY 3.0", "cc-by", "cc-by"), ("// SPDX-License-Identifier: Apache-2.0", "apache", "apache"),
            ("# SPDX-License-Identifier: GPL-2.0-or-later", "gpl", "gpl"),
            ("This is free and unencumbered software\nreleased into the public domain.", "unlicense", "unlicense"),
            ("Text is licensed under CC BY-SA 4.0, images are licensed under CC BY-NC 4.0", "cc-by-nc,cc-by-sa",
             "cc-by-nc,cc-by-nc-sa,cc-by-sa")]
    found = licenses.scan(spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(rows)], "doc_id long, text string"))
    assert [(r.labels, r.matches) for r in found.orderBy("doc_id").collect()] == [r[1:] for r in rows]


def test_leftovers_are_packed_in_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "RESTS", 2)
    docs = spark.createDataFrame([(i, f"word{i} " * (i % 40)) for i in range(300)], "doc_id long, text string").repartition(9)
    rows = packing.pack(docs, tokenizer_file(WORD_TOKENIZER).decode(), length=256).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset and r.length == len(r.ids)
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled.values())[1:] == [256] * (len(filled) - 1)
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    assert len({r.doc_id for r in rows}) == 300


def test_packed_pieces_hold_every_id_once(spark, odd):
    definition = tokenizer_file(WORD_TOKENIZER).decode()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    rows = packing.pack(odd, definition, length=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)]).tolist()
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
    sizes = sorted(sum(n for _, n in p) for p in sequences.values())
    assert sizes[1:] == [64] * (len(sizes) - 1)
    expected = {}
    for i, t in texts():
        expected.setdefault(i, []).append(plain.encode(t, add_special_tokens=False).ids + [1])
    for r in rows:
        assert any(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(
            np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for ids in expected[str(r.doc_id)])
    assert sum(r.length for r in rows) == sum(len(ids) for same in expected.values() for ids in same)


def test_hilbert_neighbours_differ_in_one_step():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


# Made-up personal data: none of it belongs to anyone.
PRIVATE = [
    ("mail a.b+c@mail.example.com. or x@y", ["email:5:27"]),
    ("at 10.0.0.255, not 10.0.0.256 or 1.2.3", ["ip:3:13"]),
    ("card 4111 1111 1111 1111 but 4111 1111 1111 1112", ["card:5:24"]),
    ("card 4111-1111-1111-1111.", ["card:5:24"]),
    ("+49 (30) 555-01234 or +1 23", ["phone:0:18"]),
    ("a@b.c@d.e +", ["email:0:5"]),
]


# Made-up secrets far from the word that announces them, and harmless sentences with such a word.
SECRETS = [
    ("My password, which I have never told anyone before today, is hunter2x9", ["hunter2x9"]),
    ("Reset password: click the link", []), ("The secret garden was a book", []), ("password = correct-horse-battery", ["correct-horse-battery"]),
    ("word " * 900 + "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\" " + "word " * 900, ["24be64439e3e49cf46b2d7c90f3602a3d0b907ff"]),
]


def test_held_out_quality(spark):
    rng = np.random.default_rng(2)
    syllables = ["ta", "re", "mi", "lo", "ne", "su"]

    def prose(n):
        return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) + "." * (i % 9 == 8) for i in range(n))

    rows = []
    for i in range(400):
        text = prose(int(rng.integers(20, 200)))
        spoiled = [text.upper().replace(" ", "!! "), text.replace(" ", " | "), "spam " * 80][i % 3]
        rows.append((i, text if i % 4 else spoiled, int(i % 4 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.selectExpr("doc_id", "truth as quality")
    from pyspark.sql import functions as F
    scored = quality.classify(docs, labels, F.col("id") % 5 != 0).collect()
    held_out = [(r.predicted, rows[r.doc_id][2]) for r in scored if r.doc_id % 5 == 0]
    assert sum(p == t for p, t in held_out) / len(held_out) > 0.95
    assert quality.accepted(docs, labels).columns == docs.columns


def test_word_probability_sums_all_segmentations():
    ranks = tokenizer_file(RANKS)
    pieces = language.vocabulary(ranks)
    chances = np.random.default_rng(0).random((len(pieces) + 1, 2)) / 10
    assert {"responsibility", "infrastructure"} & pieces.keys()

    def plain(word):
        if not word:
            return np.ones(2)
        alone = 0 if word[0] in pieces else chances[0] * plain(word[1:])
        return alone + sum((chances[pieces[word[:n]]] * plain(word[n:]) for n in range(1, len(word) + 1)
                            if word[:n] in pieces), np.zeros(2))

    for word in ("the", "language", "zażółć", "ꙮx", "überall", "responsibility", "infrastructure"):
        assert np.allclose(language._log_words([word, "a"], ranks, chances)[0], np.log(plain(word)))


def test_long_runs_are_segmented_whole(monkeypatch):
    ranks, rng = tokenizer_file(RANKS), np.random.default_rng(3)
    chances = rng.dirichlet(np.ones(len(language.vocabulary(ranks)) + 1), 2).T
    words = ["".join(rng.choice(list("aeinrst漢é"), n)) for n in (33, 40, 31, 3, 60)]
    lattice = language._lattice(words, ranks)
    size = np.array([len(w) for w in words])
    turned = (lattice[0], size[lattice[0]] - lattice[2], size[lattice[0]] - lattice[1], lattice[3])
    lang = np.zeros(len(lattice[0]), int)
    whole, use = language._log_words(words, ranks, chances), language._long_use(words, lattice, turned, size, lang, chances)
    monkeypatch.setattr(language, "SHORT", 60)
    assert np.allclose(whole, language._log_words(words, ranks, chances))
    assert np.allclose(use, language._short_use(words, lattice, turned, size, lang, chances))
    # Far too long for a plain product of probabilities.
    assert np.isfinite(language._log_words(["na漢" * 5000], ranks, chances)).all()


@pytest.mark.parametrize("text, words", [("½ ² ① Ⅷ 12", []), ("a½b Ａ_c", ["a", "b", "ａ", "c"]), ("三 x²", ["三", "x"]), ("y" * 100, ["y" * 100])])
def test_words_are_letters_only(text, words):
    assert language.words_of(text) == words


def test_languages(spark, odd):
    # Made-up sentences in two languages.
    english = ["the house and the garden are near the river", "there was nothing that they would not do"]
    german = ["das haus und der garten liegen nahe am fluss", "es gab nichts was sie nicht tun würden"]
    rows = [(i, " ".join([s] * (i % 3 + 1)), lang) for i, (s, lang) in enumerate(
        [(s, "en") for s in english] * 5 + [(s, "de") for s in german] * 5)]
    rows += [(100, "where is the river", None), (101, "wo ist der fluss", None), (102, None, "en"), (103, "12 !", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    named = {r.doc_id: r.lang_pred for r in language.identify(docs, tokenizer_file(RANKS)).collect()}
    assert (named[100], named[101], named[102], named[103]) == ("en", "de", "und", "und")
    kept = language.accepted(docs, tokenizer_file(RANKS))
    assert kept.columns == docs.columns and {102, 103}.isdisjoint(r.doc_id for r in kept.collect())


def test_rare_languages_are_learned_beside_a_very_large_one(spark):
    # Made-up sentences; two thirds of the English documents are copies of one text.
    rows = [(i, "the same text again" if i % 3 else f"there are {i} houses near the river", "en") for i in range(4000)]
    rows += [(4000 + i, "das haus und der garten liegen nahe am fluss", "de") for i in range(4)]
    rows += [(5000 + i, "la maison et le jardin sont au bord du fleuve", "fr") for i in range(4)]
    rows += [(6000, "der garten und das haus", None), (6001, "le jardin et la maison", None),
             (6002, "houses near the river", None)]
    named = {r.doc_id: r.lang_pred for r in language.identify(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file(RANKS)).collect()}
    assert [named[i] for i in (4000, 5000, 6000, 6001, 6002)] == ["de", "fr", "de", "fr", "en"]


def test_models_and_fits_are_learned_from_every_document(spark):
    # Made-up texts; more of one language than any bound on examples would let in.
    rows = [(i, f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]} house", "en") for i in range(45_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    examples = language._examples(docs, "lang", "text", "doc_id")
    counted = language._word_counts(examples)
    assert counted.where("word = 'house'").first().n == 45_000
    ranks, measured = tokenizer_file(RANKS), []
    fits = language._fits

    def seen(rows, *model):
        measured.append(rows.count())
        return fits(rows, *model)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "_fits", seen)
        language.train_with_fits(docs, ranks)
    assert measured == [examples.where("half = 1").count()] and measured[0] > 20_000


@pytest.mark.parametrize("languages", [["en"], ["en", "de"]])
def test_texts_in_no_learned_language_are_dropped(spark, languages):
    # Made-up sentences, random letters and a language that is not learned.
    rng = np.random.default_rng(4)
    words = {"en": "the house and garden are near river there was nothing that they would not do in morning".split(),
             "de": "das haus und der garten liegen nahe am fluss es gab nichts was sie nicht tun würden".split()}
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i in range(60) for lang in [languages[i % len(languages)]]]
    noise = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(30)) for _ in range(5)]
    noise.append("minä olen suomalainen ja asun helsingissä mutta työskentelen usein myös tampereella ja turussa")
    rows += [(100 + i, t, None) for i, t in enumerate(noise)] + [(200, "there was a house near the river", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.accepted(docs, tokenizer_file(RANKS)).collect()}
    assert kept == {*range(60), 200}


def test_digest_queries_read_whole_tables(spark):
    from fleetbook.llm import queries
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.encoded_documents(spark, folder).collect():
        assert r.decoded_sha256 == hashlib.sha256(docs.pop(r.doc_id).encode()).hexdigest()
    assert not docs
