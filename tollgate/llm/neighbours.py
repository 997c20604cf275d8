"""Approximate nearest neighbours by cosine: a navigable small-world graph per shard, results merged.

Every vector belongs to one shard, whatever its content, so that many copies of one vector spread over
all shards. A shard's graph is a few flat arrays: vectors, and for every layer one row of neighbour
positions per node. Blocks of queries meet every shard, and the best of all shards remain.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import stored

#: Vectors of a shard, on average; the number of shards follows the table.
SHARD_ROWS = 8_000
#: Queries that are searched for together.
QUERY_BLOCK = 2_000
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 16, 64, 96


class Graph:
    """Layered graph over unit vectors. Layer 0 holds all nodes; each higher one about a sixteenth."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        draws = np.random.default_rng(seed).random(n)
        self.levels = np.minimum((-np.log(1 - draws) / np.log(LINKS)).astype(int), 12)
        top = int(self.levels.max()) if n else 0
        # -1 marks a free place; layer 0 has twice the links.
        self.links = [np.full((n, LINKS * (1 if layer else 2)), -1, np.int32) for layer in range(top + 1)]
        self.entry = 0
        for node in range(1, n):
            self._insert(node)

    def _insert(self, node: int) -> None:
        vector, level = self.vectors[node], int(self.levels[node])
        top = int(self.levels[self.entry])
        near = [(float(self.vectors[self.entry] @ vector), self.entry)]
        for layer in range(top, -1, -1):
            near = self.search_layer(vector, near, 1 if layer > level else BUILD_WIDTH, layer)
            if layer <= level:
                chosen = self._spread(near, LINKS)
                self.links[layer][node, : len(chosen)] = chosen
                for other in chosen:
                    self._link(other, node, layer)
        if level > top:
            self.entry = node

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Of ``near`` (nearest first), those that are nearer to the node than to one chosen before."""
        nodes = [i for _, i in near]
        if len(nodes) <= most:
            return nodes
        between = self.vectors[nodes] @ self.vectors[nodes].T
        chosen: list[int] = []
        for at, (likeness, _) in enumerate(near):
            if not chosen or between[at, chosen].max() < likeness:
                chosen.append(at)
                if len(chosen) == most:
                    break
        if len(chosen) < most:
            taken = set(chosen)
            chosen += [at for at in range(len(nodes)) if at not in taken][: most - len(chosen)]
        return [nodes[at] for at in chosen]

    def _link(self, node: int, new: int, layer: int) -> None:
        row = self.links[layer][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        others = np.append(row, new)
        likeness = self.vectors[others] @ self.vectors[node]
        order = np.argsort(-likeness, kind="stable")
        row[:] = self._spread([(float(likeness[i]), int(others[i])) for i in order], len(row))

    def search_layer(self, vector: np.ndarray, start: list[tuple[float, int]], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes that a best-first walk from ``start`` finds, nearest first."""
        links, vectors = self.links[layer], self.vectors
        seen = {i for _, i in start}
        open_ = [(-s, i) for s, i in start]
        heapq.heapify(open_)
        best = list(start)
        heapq.heapify(best)
        while open_:
            score, node = heapq.heappop(open_)
            if -score < best[0][0] and len(best) >= width:
                break
            fresh = [i for i in links[node].tolist() if i >= 0 and i not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for likeness, i in zip((vectors[fresh] @ vector).tolist(), fresh):
                if len(best) < width:
                    heapq.heappush(best, (likeness, i))
                    heapq.heappush(open_, (-likeness, i))
                elif likeness > best[0][0]:
                    heapq.heapreplace(best, (likeness, i))
                    heapq.heappush(open_, (-likeness, i))
        return sorted(best, reverse=True)

    def search(self, vector: np.ndarray, width: int) -> list[int]:
        near = [(float(self.vectors[self.entry] @ vector), self.entry)]
        for layer in range(int(self.levels[self.entry]), -1, -1):
            near = self.search_layer(vector, near, 1 if layer else width, layer)
        return [i for _, i in near]


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of ``a`` with each row of ``b`` in double precision."""
    a, b = a.astype(float), b.astype(float)
    return (b @ a) / (np.sqrt(a @ a) * np.sqrt((b * b).sum(1)))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has a direction: not null or empty, all components finite, not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS, width: int = SEARCH_WIDTH
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of the ``queries``, both (vec_id long, vector array).

    Returns query_id, rank from 1, vec_id and score, the exact cosine in double precision; ties go to
    the smaller vec_id. A query doesn't find rows of its own id. Rows with a null id take no part, nor
    do vectors that are null or empty, all zero or not finite. A repeated id with the same vector
    counts once. All vectors need one length. Fewer than ``k`` candidates are all returned.
    """
    vectors = usable(vectors.select("vec_id", F.col("vector").cast("array<double>")), "vector").where("vec_id is not null")
    queries = usable(queries.select("vec_id", F.col("vector").cast("array<double>")), "vector").where("vec_id is not null")
    n_shards = max(1, -(-vectors.count() // shard_rows))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id", kind="stable")
        exact = np.stack(part["vector"].to_numpy())
        # Copies share a node: a query needs the k smallest ids of one at most, and one for its own.
        distinct, group = np.unique(exact, axis=0, return_inverse=True)
        holders: list[list[int]] = [[] for _ in range(len(distinct))]
        for vec_id, at in zip(part["vec_id"].tolist(), group.ravel().tolist()):
            own = holders[at]
            if len(own) <= k and (not own or own[-1] != vec_id):
                own.append(vec_id)
        order = np.random.default_rng(0).permutation(len(distinct))
        distinct = distinct[order]
        graph = Graph(distinct / np.sqrt((distinct * distinct).sum(1, keepdims=True)))
        packed = pickle.dumps((graph, distinct, [holders[i] for i in order]), protocol=5)
        return pd.DataFrame({"shard": [int(part["shard"].iloc[0])], "graph": [packed]})

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard")
    graphs = stored(vectors.select(shard, "vec_id", "vector").groupBy("shard").applyInPandas(build, "shard int, graph binary"))

    def find(keys: tuple, blocks: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, float]] = []
        for packed in shards["graph"]:
            graph, exact, holders = pickle.loads(packed)
            for query_id, vector in zip(blocks["vec_id"].tolist(), blocks["vector"]):
                unit = (vector / np.sqrt(vector @ vector)).astype(np.float32)
                near = graph.search(unit, max(width, 2 * k))
                found = [
                    (query_id, vec_id, score)
                    for at, score in zip(near, cosine(vector, exact[near]).tolist())
                    for vec_id in holders[at]
                    if vec_id != query_id
                ]
                out += sorted(found, key=lambda x: (-x[2], x[1]))[:k]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    # A stated query set against all shards, in blocks: the pairs are (block, shard), not rows.
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard")
    asked = queries.distinct().select(block, "vec_id", "vector", every)
    met = graphs.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "shard", "graph")
    found = asked.groupBy("block", "shard").cogroup(met.groupBy("block", "shard")).applyInPandas(
        find, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
