"""Nearest neighbours by inner product, found through a forest of random projections.

Vectors get one more component that makes all equally long, so that the largest
inner product becomes the smallest distance.  Each tree has random directions,
one for each level, and halves the vectors of every node at their median.

A query searches all trees through one priority queue: a node waits there with
the least squared distance at which a vector in it can lie, and the nearest node
of any tree is opened next.  The search ends at a reach learned from a sample, of
which the true neighbours are known.  What lies in the opened leaves is then
compared exactly, leaf by leaf: each leaf is a group of its own, large leaves and
leaves with many queries are several.

The forest is fitted on a sample of bounded size; every vector is put into it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import matrix, ranked, usable

#: Trees, and the rows of a leaf that the depth of a tree aims at.
TREES, LEAF = 4, 1024
#: Rows of the sample on which the forest is fitted, its bytes at most, and the queries among them.
SAMPLE, SAMPLE_BYTES, SAMPLE_QUERIES = 20_000, 64 << 20, 400
#: Vectors and queries that are compared in one group.
BLOCK = 8192


class Forest:
    """Random-projection trees over a sample that stands for ``rows`` vectors."""

    def __init__(self, sample: np.ndarray, rows: int, queries: int, longest: float, nearest: int, found: float):
        self.longest, self.nearest, width = longest, nearest, sample.shape[1]
        self.depth = max(0, int(np.ceil(np.log2(max(1, min(rows / LEAF, len(sample) / 32))))))
        random = np.random.default_rng(11)
        turns = [[np.linalg.qr(random.normal(size=(width + 1, width + 1)))[0] for _ in range(0, self.depth, width + 1)]
                 for _ in range(TREES)]
        self.directions = [np.hstack([np.zeros((width + 1, 0)), *turn])[:, :self.depth] for turn in turns]
        points = self.lifted(sample)
        self.cuts = [self.halved(points @ d) for d in self.directions]
        leaves = self.leaves(sample)
        self.held = np.stack([np.bincount(own, minlength=1 << self.depth) for own in leaves.T])
        asked = random.permutation(len(sample))[:SAMPLE_QUERIES]
        self.reach = self.learned_reach(sample, leaves, asked, found)
        opened = np.zeros(self.held.size)
        for own in self.search(sample[asked]):
            opened[own] += 1
        parts = lambda share, all_rows: np.ceil(share * all_rows / BLOCK).clip(1).astype(np.int64)
        self.row_parts = parts(self.held.ravel() / max(1, len(sample)), rows)
        self.query_parts = parts(opened / max(1, len(asked)), queries)
        self.first = np.r_[0, np.cumsum(self.row_parts * self.query_parts)]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of length 1, with inner products in the same order."""
        vectors = vectors / self.longest
        return np.c_[vectors, np.sqrt((1 - (vectors ** 2).sum(1)).clip(0))]

    def halved(self, along: np.ndarray) -> np.ndarray:
        """Median of each node, by level and then from left to right."""
        node, cuts = np.zeros(len(along), np.int64), []
        for level in range(self.depth):
            order = np.lexsort((along[:, level], node))
            ends = np.searchsorted(node[order], np.arange(1 << level), side="right")
            starts = np.r_[0, ends[:-1]]
            middle = order[((starts + ends) // 2).clip(0, len(order) - 1)]
            cuts.append(np.where(ends > starts, along[middle, level], 0.0))
            node = 2 * node + (along[:, level] >= cuts[-1][node])
        return np.concatenate([np.zeros(0), *cuts])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree."""
        points, out = self.lifted(vectors), np.zeros((len(vectors), TREES), np.int64)
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts, strict=True)):
            along = points @ directions
            for level in range(self.depth):
                node = out[:, tree]
                out[:, tree] = 2 * node + (along[:, level] >= cuts[(1 << level) - 1 + node])
        return out

    def asked(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Queries along the directions of each tree; their length has no influence."""
        points = np.c_[vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True)), np.zeros(len(vectors))]
        return [points @ directions for directions in self.directions]

    def learned_reach(self, sample: np.ndarray, leaves: np.ndarray, asked: np.ndarray, found: float) -> float:
        """Squared distance of leaves at which a share ``found`` of the true neighbours is met."""
        scores = sample[asked] @ sample.T
        scores[np.arange(len(asked)), asked] = -np.inf
        near = np.argsort(-scores, axis=1)[:, :min(self.nearest, len(sample) - 1)]
        least = np.full(near.shape, np.inf)
        for tree, along in enumerate(self.asked(sample[asked])):
            leaf, far = leaves[near, tree], np.zeros(near.shape)
            for level in range(self.depth):
                node = leaf >> (self.depth - level)
                gap = along[:, level, None] - self.cuts[tree][(1 << level) - 1 + node]
                right = (leaf >> (self.depth - level - 1)) & 1 == 1
                far += np.where((gap >= 0) == right, 0, gap ** 2)
            least = np.minimum(least, far)
        return float(np.quantile(least, found)) if least.size else np.inf

    def search(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """The leaves, numbered through all trees, that each query opens."""
        cuts, leaf_count = [own.tolist() for own in self.cuts], 1 << self.depth
        held = self.held.ravel().tolist()
        for along in zip(*(own.tolist() for own in self.asked(vectors)), strict=True):
            queue, opened, rows = [(0.0, tree, 0, 0) for tree in range(TREES)], [], 0
            while queue and (queue[0][0] <= self.reach or rows <= self.nearest):
                far, tree, level, node = heapq.heappop(queue)
                for at in range(level, self.depth):
                    gap = along[tree][at] - cuts[tree][(1 << at) - 1 + node]
                    node = 2 * node + (gap >= 0)
                    heapq.heappush(queue, (far + gap * gap, tree, at + 1, node ^ 1))
                opened.append(tree * leaf_count + node)
                rows += held[opened[-1]]
            yield opened

    def row_groups(self, leaf: np.ndarray, salt: np.ndarray) -> list[np.ndarray]:
        """Groups in which each vector stands, one part of its leaf against all parts of the queries."""
        own = leaf + np.arange(TREES) * (1 << self.depth)
        start = self.first[own] + salt[:, None] % self.row_parts[own] * self.query_parts[own]
        return [np.concatenate([np.arange(a, a + n) for a, n in zip(*row, strict=True)]) for row in zip(start, self.query_parts[own], strict=True)]

    def query_groups(self, opened: list[int], salt: int) -> np.ndarray:
        return np.concatenate([np.arange(self.first[k] + salt % self.query_parts[k], self.first[k + 1], self.query_parts[k]) for k in opened])


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, nearest: int) -> tuple:
    """Of each query the ``nearest`` rows with another id: (query, row, score).

    A matrix product selects; scores are then summed anew, row by row in the same
    way, so that equal vectors have equal scores."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids] = -np.inf
    last = np.partition(rough, -nearest, axis=1)[:, -nearest] if len(ids) > nearest else np.full(len(queries), -np.inf)
    error = 1e-12 * np.sqrt((queries ** 2).sum(1) * (rows ** 2).sum(1).max())
    query, row = np.nonzero((rough >= (last - error)[:, None]) & (rough > -np.inf))
    score = np.concatenate([np.zeros(0), *((queries[query[k:k + BLOCK]] * rows[row[k:k + BLOCK]]).sum(1) for k in range(0, len(query), BLOCK))])
    keep = ranked(query, [-score, ids[row]], nearest)
    return query[keep], row[keep], score[keep]


def nearest_neighbours(rows: DataFrame, asked: Column, nearest: int = 20, key: str = "vec_id", vector: str = "embedding",
                       found: float = 0.96) -> DataFrame:
    """For each row of ``rows`` for which ``asked`` holds, the ``nearest`` other
    rows with the largest inner product that the search finds (about ``found`` of
    the true ones): query_id, rank (from 1), vec_id, score.  Ties go to the smaller id.

    Rows without a key take no part, nor do vectors that are null, empty or zero
    or hold anything but finite numbers (below 1e150).  A shorter vector counts as
    one that ends in zeros.  Repeated rows count once; a key that comes with several
    vectors may be returned for each, never for itself.  Other columns have no influence."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    rows = rows.filter(F.col("id").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, queries, width, longest = rows.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    schema = "query_id long, hits array<struct<far: double, id: long>>"
    if not queries:
        return ranks(rows.sparkSession.createDataFrame([], schema), nearest)
    # Of equal vectors only the smallest ids can be among the nearest.
    equal = Window.partitionBy("vector").orderBy("id")
    known = rows.select("id", "vector").withColumn("place", F.dense_rank().over(equal)).filter(F.col("place") <= nearest + 1)
    known = known.withColumn("last", F.lag("id").over(equal)).filter("last is null or last < id").select("id", "vector")
    most = min(SAMPLE, SAMPLE_BYTES // (8 * width))
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(most / count * (1 << 30)) + 1).select("vector").toArrow()
    forest = Forest(matrix(sample.column("vector"), width), count, queries, longest * (1 + 1e-9), nearest, found)

    def grouped(batches: Iterator[pa.RecordBatch], queries: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ids = matrix(batch.column("vector"), width), batch.column("id").to_numpy()
            salt = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            groups = [forest.query_groups(opened, int(s)) for opened, s in zip(forest.search(own), salt, strict=True)] if queries \
                else forest.row_groups(forest.leaves(own), salt)
            offsets = np.cumsum([0, *map(len, groups)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *groups])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(offsets, values)],
                                             ["id", "vector", "groups"])

    def placed(df: DataFrame, queries: bool) -> DataFrame:
        kind = df.schema["vector"].dataType.simpleString()
        df = df.select("id", "vector").mapInArrow(lambda batches: grouped(batches, queries), f"id long, vector {kind}, groups array<long>")
        return df.select("id", "vector", F.explode("groups").alias("group")).groupBy("group")

    def compared(rows: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids, ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
        vectors, asked, out = matrix(rows.column("vector"), width), matrix(queries.column("vector"), width), []
        for k in range(0, len(ids) and len(query_ids), 512):
            query, row, score = best(asked[k:k + 512], query_ids[k:k + 512], vectors, ids, nearest)
            ends = np.searchsorted(query, np.arange(len(query_ids[k:k + 512]) + 1)).astype(np.int32)
            hits = pa.StructArray.from_arrays([pa.array(0.0 - score), pa.array(ids[row])], ["far", "id"])
            out.append(pa.table({"query_id": query_ids[k:k + 512], "hits": pa.ListArray.from_arrays(ends, hits)}))
        return pa.concat_tables(out) if out else pa.table(
            {"query_id": pa.array([], pa.int64()), "hits": pa.array([], pa.list_(pa.struct([("far", pa.float64()), ("id", pa.int64())])))})

    return ranks(placed(known, False).cogroup(placed(rows.filter("asked"), True)).applyInArrow(compared, schema), nearest)


def ranks(hits: DataFrame, nearest: int) -> DataFrame:
    """The best hits of each query from what its leaves gave."""
    hits = hits.groupBy("query_id").agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("all"))
    # Several trees find the same row; sorted, its hits are neighbours.
    hits = hits.select("query_id", F.filter("all", lambda hit, k: (k == 0) | (hit != F.get("all", k - 1))).alias("hits"))
    return hits.select("query_id", F.posexplode(F.slice("hits", 1, nearest)).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"), (0.0 - F.col("hit.far")).alias("score"))
