"""The corpus pipeline's output against the texts that its last stage received."""

from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from fleetbook.llm.queries import WORD_TOKENIZER, tokenizer_file
from tests.conftest import data_dir


def test_packed_ids_are_those_of_the_cleaned_texts(spark, monkeypatch):
    seen = {}

    def pack(spark, docs, folder):
        seen.update((r.doc_id, r.text) for r in docs.collect())
        return corpus_pipeline.pack(spark, docs, folder)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("packing", pack)])
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, data_dir("sf0.001")).collect():
        pieces[r.doc_id].append((r.start, r.ids))
    tokenizer = Tokenizer.from_str(tokenizer_file(WORD_TOKENIZER).decode())
    tokenizer.encode_special_tokens = True
    assert pieces.keys() == seen.keys() and seen
    for doc, parts in pieces.items():
        ids = [i for _, part in sorted(parts) for i in part]
        assert ids == [*tokenizer.encode(seen[doc] or "", add_special_tokens=False).ids, 1]
