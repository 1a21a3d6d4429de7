"""Runs against comparing all words for every period. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from ledgerlake.llm.periodic_runs import SquareCatcher, find_periodic_runs


def plain_runs(words):
    """(start, length, period) of all runs, by start and period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words):
    dropped = {i for s, n, p in plain_runs(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_words(rng):
    words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 80))]
    start, period = rng.randrange(len(words) + 1), rng.randint(1, 15)
    return words[:start] + [words[start + i % period] for i in range(len(words) - start - period)] if rng.random() < 0.7 else words


def test_appending_word_by_word_finds_the_same_runs():
    rng = random.Random(3)
    for _ in range(300):
        words, catcher = made_words(rng), SquareCatcher(20)
        numbers = np.array([ord(w) for w in words], dtype=np.int64)
        at = 0
        while at < len(numbers):
            step = rng.randint(1, 9)
            catcher.append(numbers[at:at + step])
            at += step
        assert [tuple(r) for r in catcher.runs().tolist()] == plain_runs(words)


def test_texts_match_a_plain_search(spark):
    rng = random.Random(5)
    texts = [" ".join(made_words(rng)) for _ in range(1500)]
    texts += [None, "", " \n", "a\tb\x0bc\nd", "é " * 6, "é " * 5, "x" * 100_000, "a b c " * 3 + "a b", "a b c " * 4, ("one two three " * 5 + "four ") * 5]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = find_periodic_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == plain_runs(words) and r.collapsed == plain_collapse(words)


def test_very_long_repetition_and_empty_table(spark):
    docs = spark.createDataFrame([("w " * 300_000,)], "text string")
    row = find_periodic_runs(docs).first()
    assert [tuple(x) for x in row.runs] == [(0, 300_000, 1)] and row.collapsed == "w"
    assert find_periodic_runs(docs.limit(0)).count() == 0
