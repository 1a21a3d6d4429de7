"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import keep_known_languages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
STORY = "one day a fox went to the river and met a very old heron there who told it about the sea"


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, "12 34", None), (3, None, None), (4, "\u00e9", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 4]


def run(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_all_stages_with_null_and_repeated_ids(spark, tmp_path):
    rows = [(1, STORY, "en", "a", 1, "s"), (2, STORY.upper(), "en", "a", 1, "s"), (None, f"{STORY} again", None, None, None, None),
            (7, "Write to a@b.example please", "en", "b", 1, "s"), (7, "Write to a@b.example please", "en", "b", 1, "s"),
            (7, "Ein anderer Text mit derselben Nummer", "de", "b", 1, "s"), (8, None, None, None, None, None), (9, "123", "en", "a", 3, "s")]
    pieces = run(spark, tmp_path, rows)
    assert sorted({(r.doc_id, r.source) for r in pieces}) == [(2, "a"), (7, "b")]
    ends = {(r.doc_id, r.doc_tokens): 0 for r in pieces}
    for r in pieces:
        ends[r.doc_id, r.doc_tokens] += r.length
    assert len(ends) == 3 and all(n == tokens for (_, tokens), n in ends.items())


def test_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
