"""Held-out accuracy of the learned operators, and their answers for odd rows."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm import corpus_queries
from ledgerlake.llm.language import LanguageModel, fit_language_model, identify_language
from ledgerlake.llm.toxicity import TermAutomaton, ToxicityModel, fit_toxicity, score_toxicity, useful_stems


def test_held_out_languages(spark, medium_dir):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    held_out = [r for r in corpus_queries.document_languages(spark, medium_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in held_out]) > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", 0), (2, None, "en", 0), (3, "12 !?", None, 0)], "doc_id long, text string, lang string, score int")
    model = fit_language_model(docs)
    assert [r.lang_pred for r in identify_language(docs, model).orderBy("doc_id").collect()] == ["en", "und", "und"]
    nothing = identify_language(docs, LanguageModel([], {}, {})).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_finds_all_words_one_edit_away():
    terms, letters = ["stupid", "idiot", "scum"], "abdiostupcmx1"
    automaton = TermAutomaton([*terms, "vequ*"])
    words = {t[:i] + c + t[i + k:] for t in terms for i in range(len(t) + 1) for k in (0, 1, 2) for c in ["", *letters]}
    for word in words:
        distance = {t: edits(word, t) for t in terms}
        expected = 1 if 0 in distance.values() else 2 if any(d == 1 and len(t) >= 5 for t, d in distance.items()) else 0
        assert automaton.match(word) == expected, word
    assert automaton.match("vequaire") == 1 and automaton.match("veq") == 0


def test_use_weighs_more_than_quotation():
    model = ToxicityModel(["idiot"])
    score = lambda text: model.score(model.counts(text))
    assert score("you are an idiot") > 0.5 and score("you idiiot and id1ot") > 0.5
    assert score('the word "idiot" is an insult') < 0.5 and score(None) == score("") < 0.5


def test_held_out_toxicity(spark, medium_dir):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    rows = [r for r in corpus_queries.toxicity_scores(spark, medium_dir).collect() if r.held_out and r.doc_id in toxic]
    assert np.mean([r.predicted == toxic[r.doc_id] for r in rows]) > 0.9


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, model).collect())


def test_word_beginnings_must_unite_several_words():
    """A beginning that says no more than one word, or than a longer beginning, is dropped."""
    stems = {"idi": 9, "idio": 9, "lowe": 30, "lowei": 30, "loweia": 12}
    assert useful_stems(stems, {"idiot": 9, "loweian": 6, "loweiab": 6}) == {"lowei*"}
