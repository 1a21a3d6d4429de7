"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample of the vectors, then every vector is
filed under one leaf of each tree. A query walks all trees at once through one
priority queue, so that it visits the leaves it is least far from splitting
off, whichever tree they belong to. Distances to the vectors of those leaves
are computed exactly, for many neighbouring leaves of a tree at a time, so that
a query gets one short list of neighbours from them all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved

#: How many vectors, and how many queries, one task holds at a time; fuller leaves are split for the search.
BLOCK_ROWS = 20_000


@dataclass
class Tree:
    """Inner node i sends x to left[i] where x @ normals[i] < offsets[i], else to right[i]; leaves are numbers below 0."""

    normals: np.ndarray
    offsets: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, leaf_rows: int, random: np.random.Generator) -> Tree:
        """Split half-way between two random vectors, which keeps clusters whole, until leaves hold ``leaf_rows``."""
        normals, offsets, left, right, leaves = [], [], [], [], 0
        waiting = [(np.arange(len(sample)), None, None)]
        while waiting:
            rows, parent, side = waiting.pop()
            split = None
            if len(rows) > leaf_rows:
                for _ in range(5):
                    a, b = sample[random.choice(rows, 2, replace=False)]
                    if (length := np.linalg.norm(a - b)) > 0:
                        normal = (a - b) / length
                        offset = normal @ (a + b) / 2
                        below = sample[rows] @ normal < offset
                        if 0 < below.sum() < len(rows):
                            split = normal, offset, below
                            break
            if split:
                number = len(normals)
                normals.append(split[0])
                offsets.append(split[1])
                left.append(0)
                right.append(0)
                waiting += [(rows[split[2]], number, left), (rows[~split[2]], number, right)]
            else:
                leaves += 1
                number = -leaves
            if parent is not None:
                side[parent] = number
        return cls(np.array(normals).reshape(-1, sample.shape[1]), np.array(offsets), np.array(left, dtype=np.int64), np.array(right, dtype=np.int64))

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        at = np.full(len(x), 0 if len(self.offsets) else -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            below = np.einsum("ij,ij->i", x[inner], self.normals[node]) < self.offsets[node]
            at[inner] = np.where(below, self.left[node], self.right[node])
        return at


@dataclass
class Forest:
    trees: list[Tree]
    #: How many vectors each leaf holds, by (tree, leaf).
    filled: dict[tuple[int, int], int]

    def probe(self, query: np.ndarray, rows: float) -> list[tuple[int, int]]:
        """Leaves in the order in which all trees' shared queue gives them, until they hold ``rows`` vectors."""
        margins = [t.normals @ query - t.offsets for t in self.trees]
        queue = [(0.0, t, 0 if len(tree.offsets) else -1) for t, tree in enumerate(self.trees)]
        found, held = [], 0
        while queue and held < rows:
            far, t, node = heapq.heappop(queue)
            while node >= 0:
                margin, tree = margins[t][node], self.trees[t]
                near, other = (tree.left, tree.right) if margin < 0 else (tree.right, tree.left)
                heapq.heappush(queue, (far + margin**2, t, int(other[node])))
                node = int(near[node])
            if n := self.filled.get((t, node), 0):
                found.append((t, node))
                held += n
        return found


def leaf_blocks(filled: dict[tuple[int, int], int]) -> dict[tuple[int, int], tuple[int, int]]:
    """The first block of each leaf and how many it has.

    Neighbouring leaves of one tree share a block as long as it holds no more
    than ``BLOCK_ROWS`` vectors. A leaf with more than that has several.
    """
    blocks: dict[tuple[int, int], tuple[int, int]] = {}
    end, room, of_tree = 0, 0, None
    for (tree, leaf), n in sorted(filled.items()):
        if tree == of_tree and n <= room:
            blocks[tree, leaf] = end - 1, 1
            room -= n
        else:
            blocks[tree, leaf] = end, -(-n // BLOCK_ROWS)
            end += -(-n // BLOCK_ROWS)
            room, of_tree = BLOCK_ROWS - n, tree
    return blocks


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def grow_forest(vectors: DataFrame, trees: int, leaf_rows: int, sample_rows: int, seed: int = 7) -> tuple[list[Tree], int]:
    """Trees grown on about ``sample_rows`` vectors, chosen by a hash of their ids; and the number of all vectors."""
    total = vectors.count()
    share = min(1.0, sample_rows / max(total, 1))
    sample = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(2**30)) < int(2**30 * share)).orderBy("id").toPandas()
    if not len(sample):
        return [], total
    x, random = _matrix(sample["vector"]), np.random.default_rng(seed)
    return [Tree.grow(x, max(8, round(leaf_rows * share)), random) for _ in range(trees)], total


def find_nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                 trees: int = 6, leaf_rows: int = 250, search_share: float = 1.0, least_rows: int = 1000,
                 sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that meets ``is_query``.

    leaf_rows: how many vectors a leaf should hold. search_share: how many
    vectors a query looks at, counted once per tree, as a share of the table.
    least_rows: how many of each tree at least, which makes the search of a
    small table exhaustive. Vectors without clear clusters need a large share:
    the default finds over nine in ten of the true neighbours among 64
    independent components. As it is a share, the work grows with the number of
    queries times that of vectors; give clustered vectors a smaller one. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do those whose length
    differs from the most frequent one.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id),
    ``vec_id`` and ``score``, the Euclidean distance in double precision.
    """
    rows = vectors.filter(_usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (sizes["n"] if sizes else 0))
    grown, total = grow_forest(rows, trees, leaf_rows, sample_rows)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["vector"]) if len(batch) else np.zeros((0, 1))
            for t, tree in enumerate(grown):
                yield pd.DataFrame({"tree": t, "leaf": tree.leaves_of(x) if len(batch) else [], "id": batch["id"], "vector": batch["vector"]})

    filed = saved(rows.mapInPandas(file, "tree int, leaf long, id long, vector array<double>"), "leaves")
    # The sample bounds the number of leaves, and so the size of this table.
    sizes = saved(filed.groupBy("tree", "leaf").count(), "leaf-sizes")
    filled = {(r["tree"], r["leaf"]): r["count"] for r in sizes.collect()}
    forest = Forest(grown, filled)
    wanted = max(search_share * total, least_rows * trees)

    blocks = leaf_blocks(filled)
    queries = rows.filter("is_query")
    parts = 1 + queries.count() // BLOCK_ROWS

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector in zip(batch["id"], batch["vector"]):
                visits: dict[int, list[int]] = {}
                for t, leaf in forest.probe(np.asarray(vector, dtype=np.float64), wanted):
                    first, n = blocks[t, leaf]
                    for block in range(first, first + n):
                        visits.setdefault(block, []).append(leaf)
                yield pd.DataFrame({"block": list(visits), "id": query, "vector": [vector] * len(visits), "leaves": list(visits.values())})

    probes = (queries.mapInPandas(probe, "block long, id long, vector array<double>, leaves array<long>")
              .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))))
    of_leaf = filed.sparkSession.createDataFrame([(*leaf, *block) for leaf, block in blocks.items()], "tree int, leaf long, first long, n long")
    members = (filed.join(F.broadcast(of_leaf), ["tree", "leaf"])
               .select((F.col("first") + F.pmod(F.xxhash64("id"), "n")).alias("block"), "leaf", "id", "vector",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")))

    def rerank(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(members):
            ids, x, of_leaf = members["id"].to_numpy(), _matrix(members["vector"]), members.groupby("leaf").indices
            most = k * int(members["id"].value_counts().iloc[0])  # an id can repeat
            for query, vector, leaves in zip(queries["id"], queries["vector"], queries["leaves"]):
                seen = np.concatenate([of_leaf.get(leaf, []) for leaf in leaves]).astype(np.int64)
                seen = seen[ids[seen] != query]
                distance = np.sqrt(((x[seen] - np.asarray(vector, dtype=np.float64)) ** 2).sum(axis=1))
                if len(seen) > most:
                    near = distance <= np.partition(distance, most - 1)[most - 1]
                    seen, distance = seen[near], distance[near]
                nearest: dict[int, float] = {}
                for i in np.lexsort((ids[seen], distance)):
                    nearest.setdefault(ids[seen[i]], distance[i])
                found += [(query, i, d) for i, d in list(nearest.items())[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["block", "part"]
    near = (probes.groupBy(*key).cogroup(members.groupBy(*key))
            .applyInPandas(rerank, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"]))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
