"""Encoding against the tokenizers library."""

from __future__ import annotations

from tokenizers import Tokenizer

from ledgerlake.llm.corpus_queries import tokenizer_file
from ledgerlake.llm.word_bpe import encode_texts

TEXTS = [None, "", " \t ", "Hello  WORLD it's 42% é!", "<|endoftext|> a<|startoftext|>", "don'T  x\x00\x1c\x85y", "ΑΣ İ ½ ² _ 日本語 👩‍👩‍👧", "a" * 20_000, "ab " * 20_000]


def test_ids_and_round_trip(spark):
    definition = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    rows = encode_texts(docs, definition).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        expected = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected
        assert r.decoded == library.decode(expected, skip_special_tokens=False)
