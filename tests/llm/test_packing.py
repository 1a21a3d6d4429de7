"""Packed sequences hold every id once, without padding, in the target mixture. Texts are made up for the test."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm import packing
from ledgerlake.llm.corpus_queries import tokenizer_file
from ledgerlake.llm.packing import SEQUENCE, pack_sequences

SCHEMA = "doc_id long, source string, text string, length string"


def test_pieces(spark):
    definition = tokenizer_file("byte_bpe_50k.json")
    rows = [(i, "big" if i % 3 else "small", f"Document {i} says it's <|endoftext|> é. " * (i % 40), "") for i in range(300)]
    rows += [(1000, None, None, ""), (1001, "", "", ""), (1002, "long", "word " * 5000, "")]
    pieces = pack_sequences(spark.createDataFrame(rows, SCHEMA), definition).toPandas()
    library = Tokenizer.from_str(definition)
    for doc_id, _, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert list(own.start) == [0, *own.length.cumsum()[:-1]]
        assert all(zlib.crc32(ids[p.start:p.start + p.length]) == p.ids_crc32 for p in own.itertuples())
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        size = s.length.sum()
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]] and (size == SEQUENCE or size & (size - 1) == 0)
    shares = pieces.groupby("source").length.sum() / pieces.length.sum()
    full = pieces.groupby("sequence_id").filter(lambda s: s.length.sum() == SEQUENCE)
    big = full[full.source == "big"].groupby("sequence_id").length.sum() / SEQUENCE
    assert abs(big - shares["big"]).quantile(0.9) < 0.1


def test_long_documents_are_cut_where_lanes_meet(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_TOKENS", 8 * SEQUENCE)
    rows = [(i, "many", "word " * 500, "") for i in range(200)] + [(1000, "one", "other " * 50_000, ""), (1001, "few", "third " * 300, "")]
    pieces = pack_sequences(spark.createDataFrame(rows, SCHEMA), tokenizer_file("byte_bpe_50k.json")).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == own.doc_tokens.iloc[0]
    assert (pieces.sequence_id // 2**32).nunique() > 10
    share = pieces[pieces.source == "one"].length.sum() / pieces.length.sum()
    sizes = pieces.groupby("sequence_id").length.sum()
    ones = pieces[pieces.source == "one"].groupby("sequence_id").length.sum().reindex(sizes.index, fill_value=0)
    assert (abs(ones / sizes - share)[sizes == SEQUENCE] < 0.15).all()


def test_empty_table(spark):
    assert pack_sequences(spark.createDataFrame([], SCHEMA), tokenizer_file("byte_bpe_50k.json")).count() == 0
