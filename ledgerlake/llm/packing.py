"""Packing tokenised documents into training sequences with a controlled mixture of sources.

Documents wait in one queue per source. The queues are cut into lanes of equal
token counts, each holding the same share of every queue, so that any task can
pack a lane by itself and still see the whole corpus's mixture. Documents that
cross a border between lanes are cut there. Within a lane, deficit round-robin
fills each sequence: every source earns credit in proportion to its target
share, spends it on tokens, and carries what is left over to the next sequence.
A source too small to send tokens in every lane starts its lanes with the
credit that it has earned in those before.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.latin import LETTERS, SPACES, is_plain
from ledgerlake.llm.storage import in_parts, limit_batches, saved
from ledgerlake.llm.word_bpe import byte_letters

SEQUENCE = 1024
#: Tokens in a lane: what one task holds at a time.
LANE_TOKENS = 2**20
#: A source sends no fewer tokens at once, unless its document ends; smaller shares save up.
QUANTUM = 64

_UNICODE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PLAIN_WORDS = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^{SPACES}{LETTERS}0-9]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, source string")


class ByteBpe:
    """Token ids by a byte-level vocabulary, given as the JSON text of its tokenizer file."""

    def __init__(self, definition: str, max_words: int = 100_000):
        spec = json.loads(definition)
        byte = {c: b for b, c in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=_UNICODE_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.kind = np.dtype("<u2" if self.encoding.max_token_value < 2**16 else "<u4")
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as packed integers of ``kind``."""
        if not is_plain(text) or any(s in text for s in self.special):
            return self._packed(self.encoding.encode(text, allowed_special="all"))
        words = _PLAIN_WORDS.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > self.max_words:
                self.known.clear()
            new = [w for w in set(words) if w not in self.known]
            self.known.update((w, self._packed(self.encoding.encode_ordinary(w))) for w in new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def shared_bpe(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def tokenize(docs: DataFrame, definition: str) -> DataFrame:
    """Each document's ids, closed by id 0, and its place among the rows of its source in this partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, part = shared_bpe(definition), TaskContext.get().partitionId()
        end = bytes(bpe.kind.itemsize)
        queued: dict[str, int] = {}
        for rows in in_parts(batches):
            ids = [bpe.encode(t or "") + end for t in rows["text"]]
            n = [len(x) // bpe.kind.itemsize for x in ids]
            at = []
            for source, k in zip(rows["source"], n):
                at.append(queued.get(source, 0))
                queued[source] = at[-1] + k
            yield pd.DataFrame({"doc_id": rows["doc_id"], "source": rows["source"], "part": part, "at": at, "n": n, "ids": ids})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(run, "doc_id long, source string, part long, at long, n long, ids binary")


def assign_lanes(tokens: DataFrame, width: int) -> DataFrame:
    """Cut the documents where lanes meet; ``width`` is the number of bytes of an id.

    A queue is dealt in ``cuts`` stretches of equal length (the first ones are
    longer by one token): one for each lane or, in small sources, one for every
    QUANTUM tokens. Those are spread evenly, each source from another lane on.
    Returns ``doc_id``, ``source``, ``doc_tokens``, ``start`` (in the document),
    ``ids`` from there on, ``place`` in the source's queue, the source's
    ``share`` of all tokens, its ``credit`` at the start of the lane, and ``lane``.
    """
    of_source = Window.partitionBy("source")
    parts = (tokens.groupBy("source", "part").agg(F.sum("n").alias("part_tokens"))
             .withColumn("before", F.sum("part_tokens").over(of_source.orderBy("part")) - F.col("part_tokens"))
             .withColumn("source_tokens", F.sum("part_tokens").over(of_source)))
    parts = saved(parts, "source-parts")
    total = parts.agg(F.sum("part_tokens")).first()[0] or 0
    lanes = max(1, round(total / LANE_TOKENS))
    parts = (parts.withColumn("cuts", F.least(F.lit(lanes).cast("long"), F.ceil(F.col("source_tokens") / QUANTUM)))
             .withColumns({"short": F.expr("source_tokens div cuts"), "longer": F.expr("source_tokens % cuts")}))
    border = lambda k: k * F.col("short") + F.least(k, F.col("longer"))
    stretch = lambda at: F.when(at < border(F.col("longer")), F.floor(at / (F.col("short") + 1))).otherwise(
        F.col("longer") + F.floor((at - border(F.col("longer"))) / F.col("short")))
    placed = tokens.join(parts.drop("part_tokens"), ["source", "part"]).withColumn("first", F.col("before") + F.col("at"))

    def piece(k: Column) -> Column:
        start = F.greatest(border(k) - F.col("first"), F.lit(0))
        end = F.least(border(k + 1) - F.col("first"), F.col("n"))
        ids = F.substring("ids", (start * width + 1).cast("int"), ((end - start) * width).cast("int"))
        return F.struct(k.alias("stretch"), start.alias("start"), ids.alias("ids"))

    touched = F.sequence(stretch(F.col("first")), stretch(F.col("first") + F.col("n") - 1))
    pieces = placed.select("doc_id", "source", F.col("n").alias("doc_tokens"), "first", "source_tokens", "cuts", "short",
                           F.explode(F.transform(touched, piece)).alias("piece")).select("*", "piece.*")
    turn = F.pmod(F.xxhash64("source"), F.lit(2**20)) / 2**20
    due = F.when(F.col("cuts") == lanes, F.col("stretch")).otherwise((F.col("stretch") / F.col("cuts") + turn) % 1 * lanes)
    lane = F.least(F.floor(due), F.lit(lanes - 1))
    credit = F.when(F.col("cuts") == lanes, 0.0).otherwise(F.col("short") + 1 - (due - lane) * F.col("source_tokens") / lanes)
    return pieces.select("doc_id", "source", "doc_tokens", "start", "ids", (F.col("first") + F.col("start")).alias("place"),
                         (F.col("source_tokens") / F.lit(max(total, 1))).alias("share"), credit.alias("credit"), lane.alias("lane"))


def pack_lane(documents: list[tuple[int, str, np.ndarray]], shares: dict[str, float], earned: dict[str, float]) -> Iterator[tuple]:
    """Cut documents (id, source, ids) into pieces: (document's index, start, length, sequence, offset).

    earned: the sources' credit at the start. Every sequence is full. What is left at the end goes into sequences whose
    sizes are powers of two, which need no padding.
    """
    queues: dict[str, deque] = {}
    left: dict[str, int] = {}
    for k, (_, source, ids) in enumerate(documents):
        queues.setdefault(source, deque()).append([k, 0, len(ids)])
        left[source] = left.get(source, 0) + len(ids)
    credit = {s: earned[s] for s in queues}
    remaining, sequence = sum(left.values()), 0
    while remaining:
        size = SEQUENCE if remaining >= SEQUENCE else 1 << (remaining.bit_length() - 1)
        room, earning = size, sum(shares[s] for s in queues)
        for source in queues:
            credit[source] += size * shares[source] / earning
        for turn in range(2):  # the second round fills what rounding and saving up have left open
            for source in sorted(queues, key=credit.__getitem__, reverse=True):
                if not room:
                    break
                want = min(room, left[source], int(credit[source]) if turn == 0 else room)
                if turn == 0 and want < min(QUANTUM, left[source]):
                    continue
                credit[source] -= want
                left[source] -= want
                while want:
                    head = queues[source][0]
                    k, start, end = head
                    length = min(want, end - start)
                    yield k, start, length, sequence, size - room
                    room -= length
                    want -= length
                    head[1] += length
                    if head[1] == end:
                        queues[source].popleft()
        for source in [s for s in queues if not left[s]]:
            del queues[source]
        remaining -= size
        sequence += 1


def pack_sequences(docs: DataFrame, definition: str, mixture: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents (doc_id, source, text) into sequences of at most 1024 tokens.

    definition: the JSON text of the tokenizer file. mixture: target shares of
    tokens by source; without it every sequence mirrors the corpus. A source
    that runs out leaves its share to the others, and sources missing in a
    given mixture only fill what the others leave. Null text is empty and
    consists of the closing id alone; rows without a source form one queue.

    Returns one row per piece: ``doc_id``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``, ``source``.
    """
    limit_batches(docs.sparkSession)
    tokens = saved(tokenize(docs, definition), "tokens")
    kind = shared_bpe(definition).kind

    def pack(key: tuple, lane: pd.DataFrame) -> pd.DataFrame:
        lane = lane.sort_values(["source", "place"])
        ids = [np.frombuffer(x, dtype=kind).astype("<u4") for x in lane["ids"]]
        doc_ids, sources = lane["doc_id"].to_numpy(), lane["source"].to_numpy()
        shares = dict(zip(sources, lane["share"]))
        if mixture is not None:
            shares = {s: mixture.get(s, 0) + 1e-9 for s in shares}
        earned = lane.groupby("source")["credit"].max().to_dict()
        pieces = list(pack_lane(list(zip(doc_ids, sources, ids)), shares, earned))
        k, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in (zip(*pieces) if pieces else [[]] * 5))
        return pd.DataFrame({
            "doc_id": doc_ids[k], "start": lane["start"].to_numpy()[k] + start, "length": length,
            "ids_crc32": [zlib.crc32(ids[i][s:s + n]) for i, s, n, _, _ in pieces],
            "doc_tokens": lane["doc_tokens"].to_numpy()[k],
            "sequence_id": (int(key[0]) << 32) + sequence, "offset": offset, "source": sources[k]})

    return assign_lanes(tokens, kind.itemsize).groupBy("lane").applyInPandas(pack, PIECES)
