"""Licence notices in texts: known phrases, and an exact set-similarity join with templates.

The words of the templates are ordered by the number of documents that hold
them, rarest first. A text block that holds a large enough share of a template
must hold one of its rarest words (prefix filter), enough words at all (length
filter), and enough words after the first common one (positional filter). What
passes the filters is counted exactly.

A notice may be wrapped over lines or hold a full stop, so templates are also looked
for in runs of words that pay no heed to lines and sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.common import bound_batches, map_texts, words_of

PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Opening sentences of common licences and the short notices that refer to them.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "You may not use this file except in compliance with the License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    ("reserved", "All rights reserved."),
    *((f"cc-{terms.lower()}", f"CC {terms} {version}") for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    *((label, f"SPDX-License-Identifier: {name}") for label, name in (
        ("mit", "MIT"), ("apache", "Apache-2.0"), ("gpl", "GPL"), ("lgpl", "LGPL"), ("bsd", "BSD"), ("mpl", "MPL"), ("isc", "ISC"),
        ("unlicense", "Unlicense"), ("cc0", "CC0-1.0"))),
)
# The words of a shorter template mean nothing unless they stand in order.
LOOSE_WORDS = 5

_BLOCK_END = re.compile(rb"\n|(?<=[.!?])[ \t]")


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every place where the words of a phrase stand one after another."""
    found, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                found.append(at)
    except ValueError:
        return found


class Templates:
    """Templates with their words in order of frequency, indexed by the words of their prefixes."""

    def __init__(self, templates, frequency: dict[bytes, int], threshold: float):
        words = {w for _, text in templates for w in words_of(text.encode())}
        self.rank = {w: i for i, w in enumerate(sorted(words, key=lambda w: (frequency.get(w, 0), w)))}
        self.threshold, self.sets, self.places, self.index = threshold, [], [], {}
        for label, text in templates:
            written = words_of(text.encode())
            ordered = sorted({self.rank[w] for w in written})
            if ordered:
                need = self._need(len(ordered))
                for i in range(len(ordered) - need + 1):
                    self.index.setdefault(ordered[i], []).append((len(self.sets), i))
                self.sets.append((label, ordered, need))
                places = {}
                for i, w in enumerate(written):
                    places[w] = places.get(w, 0) | 1 << i
                self.places.append((places, len(written)))

    def _need(self, size: int) -> int:
        return max(1, math.ceil(self.threshold * size - 1e-9))

    def held(self, words) -> dict[int, float]:
        """The numbers of all templates of which the words hold a large enough share, with that share."""
        block = sorted({self.rank[w] for w in words if w in self.rank})
        seen, found = set(), {}
        for at, word in enumerate(block):
            for number, place in self.index.get(word, ()):
                _, template, need = self.sets[number]
                if number in seen or len(block) < need:
                    continue
                seen.add(number)
                if 1 + min(len(template) - place - 1, len(block) - at - 1) < need:
                    continue
                common = len(set(template).intersection(block))
                if common >= need:
                    found[number] = common / len(template)
        return found

    def run_share(self, number: int, words: list[bytes]) -> float:
        """The largest share of a template that stands in order in one run of words; 0 if too small.

        A run has as many words as the template and as many more as may be missing from it.
        """
        places, size = self.places[number]
        need, width, best = self._need(size), int(size / self.threshold + 1e-9), 0
        hits = [i for i, w in enumerate(words) if w in places]
        for first, last in zip(hits, hits[need - 1:]):
            if last - first < width:
                # Longest common subsequence: each bit that turns to 0 is one more word in order.
                row = full = (1 << size) - 1
                for word in words[first:first + width]:
                    used = row & places.get(word, 0)
                    row = (row + used | row - used) & full
                best = max(best, size - row.bit_count())
                if best == size:
                    break
        return best / size if best >= need else 0.0

    def matches(self, words: list[bytes]) -> dict[int, float]:
        """Every template of which a block holds a large enough share, with that share."""
        return {n: share for n, share in self.held(words).items()
                if self.places[n][1] >= LOOSE_WORDS or self.run_share(n, words)}

    def notices(self, words: list[bytes], found: dict[int, float]) -> dict[int, float]:
        """The templates that name the notices of a block, out of its matches.

        A template whose words are all part of another one found (CC BY in CC BY-NC) counts
        only if it also stands there by itself, in order. One whose words are only scattered
        over the block does not count if such a smaller notice explains them.
        """
        if len(found) < 2:
            return found
        sets = {n: set(self.sets[n][1]) for n in found}
        alone = {n for n in found if self.run_share(n, words)}
        return {n: share for n, share in found.items() if n in alone or not any(
            sets[n] < sets[m] or m in alone and sets[m] < sets[n] for m in found)}


def _scan(text: str, templates: Templates, phrases) -> tuple:
    data = text.encode()
    words = words_of(data)
    present = set(words)
    starts, base = [], set()
    for phrase, label in phrases:
        if present.issuperset(phrase):
            if places := _places(words, phrase):
                starts += places
                base.add(label)
    labels, matches, score = set(base), set(), 1.0 if base else 0.0
    if possible := templates.held(present):
        for block in _BLOCK_END.split(data):
            found = templates.matches(own := words_of(block))
            matches.update(templates.sets[n][0] for n in found)
            for number, share in templates.notices(own, found).items():
                labels.add(templates.sets[number][0])
                score = max(score, share)
        for number in possible:
            if share := templates.run_share(number, words):
                labels.add(templates.sets[number][0])
                score = max(score, share)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, ",".join(sorted(matches | labels)))


def word_frequencies(documents: DataFrame, words: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """The number of documents that hold each of the given words."""
    bound_batches(documents.sparkSession)

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    counts.update(words.intersection(words_of(text.encode())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = (documents.select(F.col(text_col).cast("string")).mapInArrow(run, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(r.word): r.n for r in rows}


def scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES,
         phrases=PHRASES, threshold: float = 0.9) -> DataFrame:
    """Find licence notices in every whole text.

    A block is a line or a sentence; it is labelled by every template of which it holds
    at least the share ``threshold`` of distinct words, except those that are only part
    of another one found there (``Templates.notices``). A template also counts
    where that share of its words stands in order in one run of about its length,
    wherever lines and sentences end, so wrapped notices are found. Returns the id,
    ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start; null without any),
    ``base_labels``, ``labels`` (those of phrases and templates), ``score``, the
    largest share found, 1 for a phrase, and ``matches``, the labels of all templates that any
    block holds enough of, also those that are only part of another notice. A null text counts as empty.
    """
    vocabulary = {w for _, text in templates for w in words_of(text.encode())}
    prepared = Templates(templates, word_frequencies(documents, vocabulary, text_col), threshold)
    split = [(words_of(phrase.encode()), label) for phrase, label in phrases]
    return map_texts(
        documents, text_col, [id_col],
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "matches string",
        lambda texts: list(zip(*(_scan(t, prepared, split) for t in texts))))
