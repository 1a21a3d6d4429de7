"""Byte-pair encoding of whole texts with a public word vocabulary, and decoding.

A word's symbols form a doubly linked list. A priority queue holds the merge
rank of every adjacent pair; taking the lowest rank first, a pair is merged if
both its symbols are still what they were when it was queued, and skipped as
stale otherwise. Decoding puts the vocabulary's strings together.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame

from ledgerlake.llm.latin import LETTERS, SPACES, is_plain
from ledgerlake.llm.storage import in_parts

_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
_PLAIN_WORDS = re.compile(f"{_ENDINGS}|[{LETTERS}]+|[0-9]|[^{SPACES}{LETTERS}0-9]+")
_WORDS = regex.compile(_ENDINGS + r"|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for the JSON text of a tokenizer file whose words end in a suffix.

    max_words: how many words' codes are kept for reuse; the memory is emptied when full.
    """

    def __init__(self, definition: str, max_words: int = 400_000):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.vocab.items(), *self.special.items()]}
        self.suffix = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.letters = byte_letters()
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.max_words = max_words
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, word: str) -> tuple[int, ...]:
        """The codes of one word."""
        symbols: list[str | None] = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != pair[0] or j == n or symbols[j] != pair[1]:
                continue
            symbols[i], symbols[j] = pair[0] + pair[1], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    new = (symbols[left], symbols[after[left]])
                    if (rank := self.ranks.get(new)) is not None:
                        heapq.heappush(queue, (rank, left, new))
        return tuple(self.vocab[s] for s in symbols if s is not None)

    def words(self, text: str) -> list[str]:
        """Normalise a text without special tokens and split it."""
        if is_plain(text):
            return _PLAIN_WORDS.findall(text.lower())
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form of sigma
        return _WORDS.findall(text.lower())

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.known
        for part in self.split_special.split(text) if "<|" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.words(part):
                codes = known.get(word)
                if codes is None:
                    if len(known) >= self.max_words:
                        known.clear()
                    codes = self.merge(word)
                    if len(word) < 100:
                        known[word] = codes
                ids.extend(codes)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings, separated by blanks, as the file names no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def shared_bpe(definition: str) -> WordBpe:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return WordBpe(definition)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and the ``decoded`` string of each row; null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = shared_bpe(definition)
        for rows in in_parts(batches):
            ids = [bpe.encode(t or "") for t in rows.iloc[:, 1]]
            yield pd.DataFrame({"doc_id": rows.iloc[:, 0], "ids": ids, "decoded": [bpe.decode(x) for x in ids]})

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInPandas(run, f"doc_id {kind}, ids array<int>, decoded string")
