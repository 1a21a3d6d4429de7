"""Documents that share four fifths of their five-word shingles, found exactly.

The work narrows step by step:

1. Documents with the same words are one class and go on as one document.
2. Documents whose smallest shingle hashes nobody else has cannot have a
   partner and drop out (chance of losing a pair: below one in 10^9; the
   parameter ``sieve`` turns this step off).
3. The rest are indexed by their rarest shingles. Sets this similar must meet
   in that prefix, and the positions of the meeting shingle bound how much
   they can still share, so most list entries are skipped unseen.
4. Each document is first compared with one similar document that many lists
   agree on. If they link, it takes over that document's links: pairs already
   connected that way are never formed, however many copies there are.
5. The remaining pairs are compared in full, and connected components name
   the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import in_parts, limit_batches, numbered, saved

SHINGLE_WORDS = 5
#: Smallest shared part of the united shingles, in percent.
PERCENT = 80
#: How many of a document's smallest hashes the first sieve looks at, and the share others must have, too.
SKETCH, SKETCH_SHARED = 32, 0.3
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class Shingler:
    """Shingle sets as sorted 64-bit hashes; remembers the hashes of words."""

    def __init__(self, max_words: int = 50_000):
        self.known: dict[bytes, int] = {}
        self.max_words = max_words

    def words(self, text: str | None) -> list[bytes]:
        """Words between blanks, tabs and line ends, with A-Z in lower case."""
        return (text or "").encode("utf-8").lower().split()

    def shingles(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0, dtype=np.int64)
        if len(self.known) > self.max_words:
            self.known.clear()
        known = self.known
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        width = min(len(words), SHINGLE_WORDS)
        mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
        for k in range(width):
            mixed += hashes[k:len(hashes) - width + 1 + k] * _FACTORS[k]
            mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique((mixed ^ (mixed >> np.uint64(32))).view(np.int64))


def _sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, words_key, sketch) of each row; words_key is null without words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for rows in in_parts(batches):
            words = [shingler.words(t) for t in rows["text"]]
            sets = [shingler.shingles(w) for w in words]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets],
                                "words_key": [xxhash.xxh3_128_digest(b" ".join(w)) if w else None for w in words],
                                "sketch": [s[:SKETCH].copy() for s in sets]})

    return docs.mapInPandas(run, "doc_id long, n_shingles long, words_key binary, sketch array<long>")


def _full_sets(docs: DataFrame) -> DataFrame:
    """(id, n, shingles) of each row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for rows in in_parts(batches):
            sets = [shingler.shingles(shingler.words(t)) for t in rows["text"]]
            yield pd.DataFrame({"id": rows["doc_id"], "n": [len(s) for s in sets], "shingles": sets})

    return docs.mapInPandas(run, "id long, n long, shingles array<long>")


def _with_partners(classes: DataFrame) -> DataFrame:
    """Ids of classes that share enough of their sketch with others to have a partner."""
    hashes = classes.select("id", F.least("n", F.lit(SKETCH)).alias("of"), F.explode("sketch").alias("hash"))
    shared = saved(hashes.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"), "shared-hashes")
    return hashes.join(shared, "hash").groupBy("id").agg(F.count("*").alias("shared"), F.first("of").alias("of")).filter(
        F.col("shared") >= SKETCH_SHARED * F.col("of")).select("id")


def _postings(sets: DataFrame) -> DataFrame:
    """(hash, id, n, position): each set's rarest shingles, as far as similar sets must share one of them.

    Positions count from 1 in the order of rarity. Shingles that only one set
    has come first and cannot lead anywhere, so they only take up positions.
    """
    hashes = sets.select("id", "n", F.explode("shingles").alias("hash"))
    common = saved(hashes.groupBy("hash").agg(F.count("*").alias("sets")).filter("sets > 1"), "common-shingles")
    met = hashes.join(common, "hash")
    of_set = Window.partitionBy("id")
    position = F.col("n") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("sets", "hash"))
    prefix = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    return saved(met.select("hash", "id", "n", position.alias("position")).filter(F.col("position") <= prefix), "postings")


def _can_link(a: str, b: str) -> Column:
    """Do two postings leave room for enough common shingles, if the sets meet here for the first time?

    Similar sets pass where they first meet in the order of rarity; it does no
    harm if they fail at later shingles.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = 1 + F.least(n_a - F.col(f"{a}.position"), n_b - F.col(f"{b}.position"))
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & (most * (100 + PERCENT) >= PERCENT * (n_a + n_b))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").filter(100 * both >= PERCENT * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _links_to_leaders(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare each set with the leader that most of its lists name: the set that has the fewest rare shingles there."""
    leaders = saved(postings.groupBy("hash").agg(F.min(F.struct("position", "id", "n")).alias("leader")), "leaders")
    named = postings.alias("p").join(leaders.select("hash", "leader.*").alias("q"), "hash").filter(
        (F.col("p.id") != F.col("q.id")) & _can_link("p", "q"))
    votes = named.groupBy(F.col("p.id").alias("a"), F.col("q.id").alias("b")).agg(F.count("*").alias("votes"))
    best = votes.groupBy("a").agg(F.max(F.struct("votes", -F.col("b"))).alias("best")).select("a", (-F.col("best.col2")).alias("b"))
    return saved(_linked(best, sets), "leader-links")


def _remaining_pairs(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs that meet in a list and are not yet connected through their leaders."""
    upward = links.select(F.col("a").alias("id"), F.col("b").alias("first"))
    again = links.select(F.col("a").alias("first"), F.col("b").alias("second"))
    group = upward.join(again, "first", "left").select("id", F.coalesce(F.least("first", "second"), "first").alias("group"))
    placed = saved(postings.join(group, "id", "left").withColumn("group", F.coalesce("group", "id")), "placed-postings")
    groups = saved(placed.groupBy("hash", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("position")).alias("rest")),
                   "groups-in-lists")
    sizes_meet = (100 * F.col("x.most") >= PERCENT * F.col("y.least")) & (100 * F.col("y.most") >= PERCENT * F.col("x.least"))
    room = (1 + F.least("x.rest", "y.rest")) * (100 + PERCENT) >= PERCENT * (F.col("x.least") + F.col("y.least"))
    crossing = groups.alias("x").join(groups.alias("y"), "hash").filter(F.expr("x.group < y.group") & sizes_meet & room).select(
        "hash", F.col("x.group").alias("one"), F.col("y.group").alias("other"))
    first = crossing.join(placed.withColumnRenamed("group", "one"), ["hash", "one"])
    return (first.alias("p").join(placed.withColumnRenamed("group", "other").alias("q"), ["hash", "other"]).filter(_can_link("p", "q"))
            .select(F.least("p.id", "q.id").alias("a"), F.greatest("p.id", "q.id").alias("b")).distinct())


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sieve: bool = True) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Words are what stands between white space, with A-Z in lower case; a text
    of fewer than five words has one shingle, one without words has none and
    links with nothing. Null text counts as empty. Without the ``sieve`` every
    text is compared by its full set: no link can be lost, at the price of
    indexing the texts that have no partner as well.

    Ids should be unique. Rows with a null id link only with rows of the same
    words, and of different texts under one id one is compared for all;
    ``drop_near_copies`` numbers the rows itself and has neither limit.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached over links.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = saved(_sketch(texts), "sketches")
    classes = saved(sketched.filter("words_key is not null").groupBy("words_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "same-words")
    chosen = saved(_with_partners(classes), "with-partners") if sieve else classes.select("id")
    sets = saved(_full_sets(texts.join(chosen, F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])), "shingle-sets")
    postings = _postings(sets)
    to_leaders = _links_to_leaders(postings, sets)
    others = saved(_linked(_remaining_pairs(postings, to_leaders), sets), "other-links")
    components = saved(connected_components(to_leaders.unionByName(others)), "components")
    of_class = saved(classes.select("words_key", "id").join(components, F.col("id") == F.col("node"), "left")
                     .select("words_key", F.coalesce("component", "id").alias("component_id")), "class-components")
    return sketched.join(of_class, "words_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near copies; all columns stay. Ids may be null or repeat."""
    rows = numbered(docs)
    groups = find_near_copies(rows, "__row", text_col).select(F.col("doc_id").alias("__row"), "component_id")
    smallest = F.min(F.struct(F.col("__id").isNull(), "__id", "__row"))
    kept = (groups.join(rows.select("__row", F.col(id_col).alias("__id")), "__row").groupBy("component_id")
            .agg(smallest.alias("first")).select("first.__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)
