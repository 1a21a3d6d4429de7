"""A trie of conversations that share their first turns, with totals for every subtree.

Training can compute a shared beginning once, so the trie shows what sharing
saves. Its nodes are the distinct beginnings. To total up subtrees of any depth
and width, the trie is walked once round: every node has an arc that enters it
and one that leaves it, and each arc names the next. List ranking adds up, for
every arc, what lies between it and the end of the tour; the difference between
a node's two arcs is its subtree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved
from ledgerlake.operators.numbering import sorted_row_number

#: Turns of a conversation that one task holds at a time.
BLOCK_TURNS = 4096
#: Arcs of the tour that are ranked in one task, whatever its length; the others find their place from them.
MARKERS = 2**14


def _fingerprint(*parts: Column) -> list[Column]:
    """128 bits of a turn at its place, as two numbers."""
    return [F.xxhash64(*parts), F.xxhash64(F.lit("second"), *reversed(parts))]


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, bytes, a, b, turn_a, turn_b) per turn; a and b name the conversation up to this turn.

    The names are the bits of all turns so far put together by exclusive or.
    For long conversations that is done in blocks, and then over the blocks.
    """
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = sorted_row_number(rows, ["conv_id"], [("turn", True), ("role", True), ("text", True)], "depth")
    turn_a, turn_b = _fingerprint(F.col("depth"), F.col("role"), F.col("text"))
    short = saved(numbered.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), turn_a.alias("turn_a"), turn_b.alias("turn_b"),
                                  F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")), "turns")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    later = Window.partitionBy("conv_id").orderBy("block")
    blocks = short.groupBy("conv_id", "block").agg(F.bit_xor("turn_a").alias("all_a"), F.bit_xor("turn_b").alias("all_b"), F.max("depth").alias("end"))
    before = blocks.filter(F.col("end") % BLOCK_TURNS == 0).select(
        "conv_id", (F.col("block") + 1).alias("block"), F.bit_xor("all_a").over(later).alias("before_a"), F.bit_xor("all_b").over(later).alias("before_b"))
    named = short.withColumns({"in_a": F.bit_xor("turn_a").over(so_far), "in_b": F.bit_xor("turn_b").over(so_far)}).join(before, ["conv_id", "block"], "left")
    joined = lambda x: F.col(f"in_{x}").bitwiseXOR(F.coalesce(F.col(f"before_{x}"), F.lit(0))).alias(x)
    return named.select("conv_id", "depth", "bytes", joined("a"), joined("b"), "turn_a", "turn_b")


def rank_tour(arcs: DataFrame, weights: Sequence[str], markers: int = MARKERS) -> DataFrame:
    """For each arc (arc, next, weights), the sums of the weights from it to the end of the list; ``next`` is null at the end.

    About ``markers`` arcs, chosen by a hash of their numbers, are ranked in one
    task. All others first jump to the next marker, doubling their stride from
    round to round, so that the rounds grow with the logarithm of the gaps.
    """
    total = arcs.count()
    share = int(2**30 * min(1.0, markers / max(total, 1)))
    marked = lambda arc: F.pmod(F.xxhash64(arc), F.lit(2**30)) < share
    state = arcs.withColumn("arrived", F.col("next").isNull() | marked(F.col("next")))
    if share < 2**30:
        state = saved(state, "strides")
    while share < 2**30 and not state.filter(~F.col("arrived")).isEmpty():
        ahead = state.select(F.col("arc").alias("next"), F.col("next").alias("after"), F.col("arrived").alias("there"), *(F.col(w).alias(f"next_{w}") for w in weights))
        jumped = state.filter(~F.col("arrived")).join(ahead, "next").select(
            "arc", F.col("after").alias("next"), *((F.col(w) + F.col(f"next_{w}")).alias(w) for w in weights), F.col("there").alias("arrived"))
        state = saved(state.filter("arrived").unionByName(jumped), "strides")

    def rank(marks: pd.DataFrame) -> pd.DataFrame:
        arc = marks["arc"].to_numpy()
        order = np.argsort(arc)
        last = marks["next"].isna().to_numpy()
        following = np.append(order[np.minimum(np.searchsorted(arc[order], marks["next"].fillna(0).to_numpy(dtype=np.int64)), len(arc) - 1)], len(arc))
        following[:-1][last] = len(arc)
        sums = np.vstack([marks[list(weights)].to_numpy(dtype=np.int64), np.zeros((1, len(weights)), dtype=np.int64)])
        while (following[:-1] < len(arc)).any():
            sums = sums + sums[following]
            following = following[following]
        return pd.DataFrame(sums[:-1], columns=list(weights)).assign(arc=arc)[["arc", *weights]]

    schema = ", ".join(["arc long", *(f"{w} long" for w in weights)])
    ranked = state.filter(marked(F.col("arc"))).groupBy().applyInPandas(rank, schema)
    if share == 2**30:
        return ranked
    ranked = saved(ranked, "markers").select(F.col("arc").alias("next"), *(F.col(w).alias(f"rest_{w}") for w in weights))
    return state.join(ranked, "next", "left").select("arc", *((F.col(w) + F.coalesce(f"rest_{w}", F.lit(0))).alias(w) for w in weights))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, markers: int = MARKERS) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), as its nodes and as where each conversation ends.

    Turns are ordered by ``turn``, null first, then role and text; null role or
    text counts as empty. conversations: a table of ``conv_id`` that adds
    conversations without turns, which end at the root. Rows may repeat and then
    count as further turns; rows without a ``conv_id`` take no part.

    Nodes: ``node``; ``conv_id``, the smallest conversation that starts with
    this beginning, and ``depth``, its number of turns; ``parent_conv_id``
    (null at the root); ``n_convs``, conversations that start with it;
    ``n_children``; and for the whole subtree ``n_leaves`` and ``saved_bytes``,
    what its turns after the first conversation would take. Ends: ``node``,
    ``conv_id``. Without any conversation, both are empty.
    """
    named = saved(number_turns(turns), "named-turns")
    everyone = named.filter("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))).distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
        F.lit(0).cast("long").alias("up_a"), F.lit(0).cast("long").alias("up_b"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"))
    beginnings = named.groupBy("depth", "a", "b").agg(
        F.first(F.col("a").bitwiseXOR(F.col("turn_a"))).alias("up_a"), F.first(F.col("b").bitwiseXOR(F.col("turn_b"))).alias("up_b"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"))
    nodes = saved(root.unionByName(beginnings).withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.filter("depth > 0").join(parents, ["depth", "up_a", "up_b"]).select("parent", "parent_conv_id", "node")
    children = saved(sorted_row_number(children, ["parent"], [("node", True)], "place"), "siblings")
    families = children.groupBy("parent").agg(F.count("*").alias("n_children"), F.min(F.when(F.col("place") == 1, F.col("node"))).alias("first_child"))
    following = children.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    placed = saved(nodes.join(children.join(following, ["parent", "place"], "left").drop("place"), "node", "left")
                   .join(families.withColumnRenamed("parent", "node"), "node", "left")
                   .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                           ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"), "first_child", "sibling", "parent"), "placed-nodes")

    enter, leave = lambda node: 2 * F.col(node), lambda node: 2 * F.col(node) + 1
    nothing = F.lit(0).cast("long")
    arcs = placed.select(F.explode(F.array(
        F.struct(enter("node").alias("arc"), F.coalesce(enter("first_child"), leave("node")).alias("next"),
                 (F.col("n_children") == 0).cast("long").alias("n_leaves"), F.col("saved_bytes").alias("saved_bytes")),
        F.struct(leave("node").alias("arc"), F.coalesce(enter("sibling"), leave("parent")).alias("next"),
                 nothing.alias("n_leaves"), nothing.alias("saved_bytes")))).alias("x")).select("x.*")
    sums = rank_tour(arcs, ["n_leaves", "saved_bytes"], markers)
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    subtrees = sums.groupBy(F.shiftright("arc", 1).alias("node")).agg(
        F.sum(sign * F.col("n_leaves")).alias("n_leaves"), F.sum(sign * F.col("saved_bytes")).alias("saved_bytes"))
    result = placed.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children").join(subtrees, "node")

    last = named.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.*")
    ends = everyone.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(c, nothing).alias(c) for c in ("depth", "a", "b")))
    return result, ends.join(nodes.select("depth", "a", "b", "node"), ["depth", "a", "b"]).select("node", "conv_id")
