"""Counts against a plain version, and verdicts of the rules. All texts are made up for the test."""

from __future__ import annotations

import re
from collections import Counter

from ledgerlake.llm.quality_rules import Rule, judge_quality, keep_good_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The house stands on the hill and it is old. She walked to the river with her dog, as they do. " * 3


def plain_counts(text):
    words, seen = WORD.findall(text or ""), set()
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    dup = sum(x in seen or seen.add(x) is not None for x in lines)
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)


TEXTS = [None, "", " \t\n", "a", "a b", "a b c a b c a", "x x x x", "é b é b | #1\r\n\r\n|\n|\n| \n", "\x1fa\x0bb\x0cc", "\U0001F600 $ < > & % *",
         "one\ntwo\none\none\n two\n\n\n", "long " * 50_000, "y" * 200_000 + " z"]


def test_counts_match_a_plain_version(spark, medium_dir):
    odd = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs = odd.unionByName(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text"))
    for r in judge_quality(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text), (r.text or "")[:80]


def test_verdicts(spark):
    texts = {1: PROSE, 2: "Home | Login | " * 30, 3: "too short", 4: "the and of " * 40, 5: None}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")
    failed = {r.doc_id: r.failed_rules for r in judge_quality(docs, rules=(
        Rule("short", "n_words", low=20), Rule("symbols", "symbols_per_word", high=0.1), Rule("repeats", "repeated_words_share", high=0.999))).collect()}
    assert failed == {1: ["repeats"], 2: ["symbols", "repeats"], 3: ["short"], 4: ["repeats"], 5: ["short"]}
    assert judge_quality(docs, rules=()).filter("kept").count() == 5
    kept = keep_good_texts(docs, rules=(Rule("short", "n_words", low=20), Rule("symbols", "symbols_per_word", high=0.1)))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]
    assert judge_quality(docs.limit(0)).count() == 0


def test_labelled_junk_goes_and_good_texts_stay(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(docs).join(labels, "doc_id").filter("n_words >= 50 and n_repeat_words <= 0.5 * n_words").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.99
    assert judged[judged.quality == 0].kept.mean() < 0.05


def test_no_user_functions(spark):
    plan = judge_quality(spark.createDataFrame([], "text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan
