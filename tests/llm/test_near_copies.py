"""Near copies against comparing every pair. The texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlake.llm.near_copies import drop_near_copies, find_near_copies

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def every_pair(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def edited(words, edits, rnd):
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("sieve", [True, False])
def test_matches_comparing_every_pair(spark, sieve):
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rnd.choice(vocabulary) for _ in range(60)]
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "é É", "É É", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([8, 40, 150]))]
        texts += [edited(base, k % 5, rnd) for k in range(rnd.choice([2, 12]))]
    texts += [" ".join([*passage, *(rnd.choice(vocabulary) for _ in range(k))]) for k in range(0, 60, 4)]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = find_near_copies(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA), sieve=sieve).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == every_pair(rows)


def test_empty_table_and_dropping(spark):
    assert find_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(4, "a b c", "p"), (2, "A B c", "q"), (3, None, "r"), (1, None, "s")], SCHEMA)
    assert sorted(map(tuple, drop_near_copies(docs).collect())) == [(1, None, "s"), (2, "A B c", "q"), (3, None, "r")]


def test_dropping_goes_by_row_where_ids_are_null_or_repeat(spark):
    rows = [(None, "one two", "a"), (None, "three", "b"), (5, "One  two", "c"), (7, "x", "d"), (7, "y", "e"), (6, "X", "f"), (9, "twice", "g"), (9, "twice", "g")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert sorted(r.name for r in kept) == ["b", "c", "e", "f", "g"]
