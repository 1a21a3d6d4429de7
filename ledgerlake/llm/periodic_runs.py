"""Passages that repeat themselves over and over, found while the words come in.

A square is a passage followed at once by its copy. Whatever its length, its
first half holds a whole block from one of the grids of 1, 2, 4, 8, ... words.
So each completed block waits for its contents to come again within four block
lengths: every appended word compares the passages that end in it with the two
blocks of each grid that are due. Squares with the same period that touch merge
into a run, whose ends are then found by comparing ever smaller passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import limit_batches

#: A run is at least this many words long and repeats its period this many times.
MIN_WORDS, MIN_REPEATS = 6, 4
#: Texts are searched together until they hold this many words.
STREAM_WORDS = 2**16


class SquareCatcher:
    """Finds runs in a growing sequence of numbers; ``append`` as often as needed, then ask for ``runs``.

    Passages are known by 64-bit names, so memory is 8 bytes per word and grid.
    """

    def __init__(self, longest_period: int):
        sizes = [1]
        while 4 * sizes[-1] - 1 <= longest_period:
            sizes.append(2 * sizes[-1])
        self.sizes = sizes
        #: For each grid, the names of the passages of its block size, by their first word.
        self.names = [np.zeros(0, dtype=np.uint64) for _ in sizes]
        self.squares: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in sizes]

    def append(self, words: np.ndarray) -> None:
        for level, size in enumerate(self.sizes):
            names, old = self.names[level], len(self.names[level])
            if level == 0:
                new = words.astype(np.uint64)
            else:
                half = self.names[level - 1]
                new = _joined(half[old:max(len(half) - size // 2, old)], half[old + size // 2:])
            names = self.names[level] = np.concatenate([names, new])
            least = 2 * size - 1
            ends = np.arange(max(old, least), len(names))
            for farther in (0, size):
                blocks = (ends - least) // size * size - farther
                caught = np.flatnonzero((blocks >= 0) & (names[blocks] == names[ends]))
                if len(caught):
                    self.squares[level].append((blocks[caught], ends[caught] - blocks[caught]))

    def _same(self, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Do the passages of this grid's size that start at ``first`` and ``second`` lie in the sequence and agree?"""
        names = self.names[level]
        inside = (first >= 0) & (second < len(names))
        return inside & (names[np.where(inside, first, 0)] == names[np.where(inside, second, 0)]) if len(names) else inside

    def runs(self) -> np.ndarray:
        """All runs as rows of start, length and period, by start and then period."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for level, size in enumerate(self.sizes):
            if not self.squares[level]:
                continue
            start, period = (np.concatenate(x) for x in zip(*self.squares[level]))
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            opens = np.ones(len(start), dtype=bool)
            opens[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size)
            closes = np.append(opens[1:], True)
            start, end, period = start[opens], start[closes] + size, period[opens]
            for smaller in range(level - 1, -1, -1):
                step = self.sizes[smaller]
                start = start - step * self._same(smaller, start - step, start - step + period)
                end = end + step * self._same(smaller, end, end + period)
            length = end - start + period
            long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
            found.append(np.stack([start, length, period], axis=1)[long])
        runs = np.concatenate(found)
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        # A passage also repeats at each multiple of its period; the smallest counts.
        first = np.ones(len(runs), dtype=bool)
        first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[first]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of passages made of two halves, from the names of the halves."""
    name = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    name ^= name >> np.uint64(29)
    name *= np.uint64(0xBF58476D1CE4E5B9)
    return name ^ (name >> np.uint64(32))


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words; the texts are read as one sequence with a mark of its own between them."""
    known: dict[bytes, int] = {}
    for words in texts:
        for word in words:
            known.setdefault(word, len(known))
    catcher = SquareCatcher(max(map(len, texts), default=0) // MIN_REPEATS)
    marks = len(known) + np.arange(len(texts))
    catcher.append(np.concatenate([[], *(np.append(np.fromiter(map(known.__getitem__, w), dtype=np.int64, count=len(w)), mark)
                                         for w, mark in zip(texts, marks))]))
    runs = catcher.runs()
    borders = np.cumsum([0, *(len(w) + 1 for w in texts)])
    of_text = np.split(runs, np.searchsorted(runs[:, 0], borders[1:-1])) if texts else []
    return [r - [border, 0, 0] for r, border in zip(of_text, borders)]


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by blanks, each run cut to its first period."""
    if len(runs):
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode("utf-8")


def find_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to each document; existing columns of these names are replaced.

    Words are what stands between white space, numbered from 0. ``runs`` lists
    (start, length, period) of every passage of at least six words that repeats
    its smallest period four times or more and cannot be extended. In
    ``collapsed``, the text's words joined by blanks, only the first period of
    each run is left. Null and empty texts have no words and no runs. Rows may
    repeat; each is searched by itself. An empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)

    @F.pandas_udf("n_words long, start array<long>, length array<long>, period array<long>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [pd.DataFrame({"n_words": [], "start": [], "length": [], "period": [], "collapsed": []})]
            waiting: list[list[bytes]] = []
            held = 0
            for k, text in enumerate(texts, start=1):
                waiting.append((text or "").encode("utf-8").split())
                held += len(waiting[-1])
                if held >= STREAM_WORDS or k == len(texts):
                    runs = runs_of_texts(waiting)
                    parts.append(pd.DataFrame({
                        "n_words": list(map(len, waiting)), "start": [r[:, 0] for r in runs], "length": [r[:, 1] for r in runs],
                        "period": [r[:, 2] for r in runs], "collapsed": list(map(collapse, waiting, runs))}))
                    waiting, held = [], 0
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    found = docs.withColumn("__found", search(F.col(text_col)))
    return found.withColumns({
        "n_words": F.col("__found.n_words"), "runs": F.arrays_zip("__found.start", "__found.length", "__found.period"),
        "collapsed": F.col("__found.collapsed")}).drop("__found")
