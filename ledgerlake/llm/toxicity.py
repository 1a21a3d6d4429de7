"""Toxic texts, recognised by a learned lexicon that also catches misspellings.

The lexicon's terms form a trie. A Levenshtein automaton over that trie reads
each word letter by letter and knows at every point which terms are still
within reach of the allowed number of edits. The words around a match tell
whether a term is used or merely quoted, and a small regression turns the
counts into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.linear import fit_logistic, hash_sample
from ledgerlake.llm.storage import saved

_WORD = re.compile(r"[^\W_]+")
#: Words that report what somebody else said.
REPORTING = frozenset("said says called calls quote quoted quotes wrote writes word words term terms slur spelled".split())
QUOTES = "\"'“”‘’«»„`"
#: Words on each side of a match that are looked at.
WINDOW = 4
#: Terms of at least this many letters may be one edit away.
FUZZY_LENGTH = 5
#: Lengths of word beginnings that can be terms themselves, for words with many endings.
STEMS = (3, 4, 5, 6)
#: Weights towards which the regression is drawn: used as is, misspelled, quoted, bias.
PRIOR = np.array([5.0, 3.0, 0.5, -3.0])

_DEAD = 0


class TermAutomaton:
    """A lexicon trie intersected with the Levenshtein automaton of one edit, made deterministic as words need it.

    Terms ending in ``*`` match every word that begins with them. A state is a
    set of (trie node, edits made); state 0 is the dead end.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, bool] = {}  # node: does it match any ending
        self.depth = [0]
        for term in terms:
            node = 0
            for c in term.rstrip("*"):
                if c not in self.children[node]:
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                    self.children[node][c] = len(self.children) - 1
                node = self.children[node][c]
            self.ends[node] = self.ends.get(node, False) or term.endswith("*")
        self.states: list[frozenset] = [frozenset()]
        self.numbers = {frozenset(): _DEAD}
        self.moves: dict[tuple[int, str], int] = {}
        self.results: dict[int, int] = {}
        self.start = self._number({(0, 0)} | {(n, 1) for n in self.children[0].values()})

    def _number(self, state: set) -> int:
        best = frozenset((n, e) for n, e in state if e == 0 or (n, 0) not in state)
        if best not in self.numbers:
            self.numbers[best] = len(self.states)
            self.states.append(best)
        return self.numbers[best]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if self.ends.get(node) and edits == 0:
                after.add((node, edits))  # whatever follows a stem
            following = self.children[node]
            if letter in following:
                after.add((following[letter], edits))
            if edits == 0:
                after.add((node, 1))  # a letter too many
                after.update((n, 1) for n in following.values())  # another letter
        after |= {(n, 1) for node, edits in after if edits == 0 for n in self.children[node].values()}  # a letter missing
        return self._number(after)

    def _result(self, state: int) -> int:
        edits = [e for node, e in self.states[state]
                 if node in self.ends and (e == 0 or self.depth[node] >= FUZZY_LENGTH and not self.ends[node])]
        return 0 if not edits else 1 + min(edits)

    def match(self, word: str) -> int:
        """0: no term; 1: a term; 2: a misspelled term."""
        state = self.start
        for letter in word:
            key = (state, letter)
            following = self.moves.get(key)
            if following is None:
                following = self.moves[key] = self._move(state, letter)
            if following == _DEAD:
                return 0
            state = following
        if state not in self.results:
            self.results[state] = self._result(state)
        return self.results[state]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Is the word at this place in quotation marks, or does a reporting word stand just before it?"""
    before, after = text[max(0, start - 60):start], text[end:end + 60]
    words_before = _WORD.findall(before)[-WINDOW:]
    near = " ".join(before.split()[-WINDOW:]), " ".join(after.split()[:WINDOW])
    opened = any(near[0].count(q) > near[0].count(q + " ") for q in QUOTES) or before[-1:] in tuple(QUOTES)
    closed = any(q in near[1] for q in QUOTES)
    return opened and closed or bool(REPORTING.intersection(words_before))


@dataclass
class ToxicityModel:
    """terms: the lexicon; weights: of the counts used, misspelled and quoted, and the bias; harmless: near misses seen in clean texts."""

    terms: list[str]
    weights: np.ndarray = field(default_factory=PRIOR.copy)
    harmless: frozenset[str] = frozenset()

    def __post_init__(self):
        self.automaton = TermAutomaton(self.terms)
        self.known: dict[str, int] = {}

    def __reduce__(self):
        return _shared_model, (tuple(self.terms), tuple(self.weights), self.harmless)

    def match(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.automaton.match(word)
            self.known[word] = found = 0 if found == 2 and word in self.harmless else found
        return found

    def counts(self, text: str | None) -> list[float]:
        """Damped counts of terms that are used, misspelled or quoted."""
        lowered = (text or "").lower()
        hits = {w for w in set(_WORD.findall(lowered)) if self.match(w)}
        n = [0, 0, 0]
        if hits:
            for m in _WORD.finditer(lowered):
                if m[0] in hits:
                    n[2 if is_quoted(lowered, *m.span()) else self.match(m[0]) - 1] += 1
        return [float(np.log1p(k)) for k in n]

    def score(self, counts: list[float]) -> float:
        return 1 / (1 + float(np.exp(-np.clip(np.dot(counts, self.weights[:-1]) + self.weights[-1], -30, 30))))


@lru_cache(maxsize=2)
def _shared_model(terms: tuple, weights: tuple, harmless: frozenset) -> ToxicityModel:
    """One model per Python worker, so that later tasks find the words of earlier ones."""
    return ToxicityModel(list(terms), np.array(weights), harmless)


def without_copies(texts: DataFrame) -> DataFrame:
    """One of each set of near copies, which share the smallest or the largest hash of three words in a row.

    Else the words of one text with many copies would look like toxic terms.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    triples = F.arrays_zip(words, F.slice(words, 2, 2**30), F.slice(words, 3, 2**30))
    hashes = F.transform(triples, lambda t: F.xxhash64(t["0"], t["1"], t["2"]))
    marked = texts.withColumn("hashes", hashes).select("*", F.array_min("hashes").alias("low"), F.array_max("hashes").alias("high"))
    return marked.dropDuplicates(["low"]).dropDuplicates(["high"]).select(*texts.columns)


def learn_terms(texts: DataFrame, evidence: float = 1.0) -> list[str]:
    """Words and word beginnings that are far more frequent in toxic texts than chance allows.

    texts: (text, toxic). A term's share of toxic texts is held against the
    share of all texts: the number of texts times the divergence of the two
    must exceed the logarithm of the number of candidates, plus ``evidence``, so
    that chance alone yields less than one term.
    """
    word = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    stems = [F.transform(F.filter(word, lambda w: F.length(w) >= k), lambda w: F.concat(F.substring(w, 1, k), F.lit("*"))) for k in STEMS]
    total = texts.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total["toxic"] or total["toxic"] == total["n"]:
        return []
    base = total["toxic"] / total["n"]
    p = F.col("toxic") / F.col("n")
    divergence = F.col("n") * (p * F.log(p / base) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - base))).otherwise(0.0))
    counted = saved(texts.select("toxic", F.explode(F.array_distinct(F.concat(word, *stems))).alias("term"))
                    .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).filter("n >= 3"), "term-counts")
    limit = float(np.log(max(counted.count(), 1)) + evidence)
    found = dict(counted.filter((F.col("toxic") >= 3) & (p > 0.8)).filter(divergence > limit).select("term", "n").toPandas().to_numpy())
    words = {t for t in found if not t.endswith("*")}
    return sorted(words | useful_stems({t[:-1]: n for t, n in found.items() if t not in words}, {w: found[w] for w in words}))


def useful_stems(stems: dict[str, int], words: dict[str, int]) -> set[str]:
    """The widest stems that unite several words, each as long as it can be without losing a text.

    A stem that occurs in no more texts than one longer stem or one word says
    nothing more than that and would only catch harmless words.
    """
    as_good = {(t[:k], n) for t, n in words.items() for k in STEMS}
    as_good |= {(t[:k], n) for t, n in stems.items() for k in STEMS if k < len(t)}
    kept = {t for t, n in stems.items() if (t, n) not in as_good}
    return {t + "*" for t in kept if not any(t[:k] in kept for k in STEMS if k < len(t))}


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = 4000) -> ToxicityModel:
    """Learn from about ``max_per_class`` whole texts of each label (doc_id, toxic 0 or 1).

    Two thirds of them give the terms and the harmless near misses, the rest
    the weights. Without usable labels every text gets the same low score.
    """
    chosen = hash_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)"),
                         "doc_id", F.col("toxic"), max_per_class)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) > 0).alias("for_terms")).cache())
    terms = learn_terms(without_copies(sample.filter("for_terms")))
    model = ToxicityModel(terms)

    @F.pandas_udf("array<string>")
    def near_misses(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w for w in set(_WORD.findall((t or "").lower())) if model.match(w) == 2])

    @F.pandas_udf("array<double>")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(model.counts)

    clean = sample.filter("for_terms and toxic = 0").select(F.explode(near_misses("text")).alias("w")).distinct().toPandas()["w"]
    model = ToxicityModel(terms, PRIOR, frozenset(clean))
    rest = sample.filter("not for_terms").select("toxic", counts("text").alias("x")).toPandas()
    sample.unpersist()
    if len(rest):
        x = np.array(rest["x"].tolist(), dtype=float)
        model = ToxicityModel(terms, fit_logistic(x, rest["toxic"].to_numpy() == 1, PRIOR), model.harmless)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) for each whole text; an existing column of that name is replaced. Null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(model.counts(t)), na_action=None).astype(float)

    return docs.withColumn("score", score(F.col(text_col)))
