"""Language of texts: first the language family, then the language within it.

Texts are described by hashed letter sequences. One linear machine per family
picks the family; a pair of languages within a family gets a machine of its
own (one-versus-one), which only has to learn what tells these two apart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.linear import fit_svm, hash_sample
from ledgerlake.llm.storage import limit_batches

UNKNOWN = "und"
#: Families of ISO 639-1 codes. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "mk", "hr", "bs", "sl", "cs", "sk", "pl"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "mt"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
}
#: Length of a text's description.
FEATURES = 4096
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters end a word.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def describe(text: str) -> np.ndarray:
    """Hashed counts of the text's 1 to 3 byte sequences, damped and scaled to length 1."""
    codes = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_WORD_BYTES) + b" ", dtype=np.uint8).astype(np.uint32)
    pairs = codes[:-1] << 8 | codes[1:]
    triples = pairs[:-1] << 8 | codes[2:]
    counts = np.zeros(FEATURES)
    for grams in (codes, pairs | 1 << 24, triples | 2 << 24):
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts, dtype=np.float32, casting="same_kind")
    return counts / np.linalg.norm(counts)


@dataclass
class LanguageModel:
    """families: weights by family; pairs: weights by (language, other language) within a family."""

    languages: list[str]
    families: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        known = sorted(set(languages.tolist()))
        family = np.array([family_of(k) for k in languages])
        groups: dict[str, list[str]] = {}
        for k in known:
            groups.setdefault(family_of(k), []).append(k)
        pairs = {}
        for members in groups.values():
            for a, b in combinations(members, 2):
                rows = (languages == a) | (languages == b)
                pairs[a, b] = fit_svm(x[rows], languages[rows] == a)
        return cls(known, {f: fit_svm(x, family == f) for f in groups} if len(groups) > 1 else {f: np.zeros(FEATURES + 1) for f in groups}, pairs)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        x = describe(text)
        of = lambda w: float(x @ w[:-1] + w[-1])
        by_family = {f: of(w) for f, w in self.families.items()}
        family = max(by_family, key=by_family.get)
        margins = [by_family[family]] if len(by_family) > 1 else []
        members = [k for k in self.languages if family_of(k) == family]
        wins, sums, against = dict.fromkeys(members, 0), dict.fromkeys(members, 0.0), {}
        for (a, b), w in self.pairs.items():
            if family_of(a) == family:
                margin = of(w)
                wins[a if margin > 0 else b] += 1
                sums[a] += margin
                sums[b] -= margin
                against[a, b], against[b, a] = margin, -margin
        best = max(members, key=lambda k: (wins[k], sums[k]))
        margins += [against[best, k] for k in members if k != best]
        return best, 1 / (1 + float(np.exp(-4 * min(margins, default=1.0))))


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       max_per_language: int = 1000) -> LanguageModel:
    """Learn from about ``max_per_language`` whole texts of each language in ``labelled``; null languages are left out."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null and text is not null")

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: describe(t).astype("<f2").tobytes() if _LETTER.search(t) else None)

    limit_batches(labelled.sparkSession)
    sample = hash_sample(rows, "id", F.col("lang"), max_per_language).select("lang", described("text").alias("x")).toPandas().dropna()
    x = np.array([np.frombuffer(v, dtype="<f2") for v in sample["x"]], dtype=np.float32).reshape(-1, FEATURES)
    return LanguageModel.fit(x, sample["lang"].to_numpy(dtype=str)) if len(x) else LanguageModel([], {}, {})


def with_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that are null or hold no letter, which are in no language."""

    @F.pandas_udf("boolean")
    def has_letter(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: bool(t and _LETTER.search(t)))

    limit_batches(docs.sparkSession)
    return docs.filter(has_letter(F.col(text_col)))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each whole text; existing columns of these names are replaced."""

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    limit_batches(docs.sparkSession)
    found = docs.withColumn("__language", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("__language.lang"), "score": F.col("__language.score")}).drop("__language")
