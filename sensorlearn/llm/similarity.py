"""Groups of documents with nearly the same word shingles.

Two documents are linked when they share a given part, say 9 of 10, of all
shingles that either has.  Documents with equal sets are one from the start.  Then:

1. *Bringing together.*  Linked sets differ in few elements, for 9 of 10 in a
   nineteenth of their joint size.  A set is dealt out by hash into more parts
   than that, so two linked sets agree on several whole parts.  A set can leave
   out all but one of these, and leaves out the parts that most documents have:
   they come from passages that unlike documents share.  Documents that agree on
   one of the others form clusters, which hold every link.
2. *Comparing.*  A cluster is compared in blocks of bounded size.  Shingles are
   hashed into 32 groups, and a document is the point of its group counts.  The
   points are packed into an R-tree; the smaller coordinates of a point and a
   node's upper corner, summed, bound the overlap with all that lies below.
   Pairs that survive are compared exactly, unless links join them already.
3. *Across blocks.*  Large clusters are cut into blocks twice, in different
   ways, which mostly joins them.  Documents outside the largest group of their
   cluster are then compared with all blocks, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import join_groups, small, stored, with_numbers
from .graph import components
from .words import mixed, pieces, shingles, word_hashes

GROUPS, LEAF = 32, 16
#: Documents of a cluster that are compared in one task, in the first blocks and across blocks.
BLOCK, WIDE_BLOCK = 96, 1000


class Likeness(NamedTuple):
    """Shingles of ``words`` words, of which ``shared`` in ``of`` must agree."""

    words: int
    shared: int
    of: int

    @property
    def whole(self) -> int:
        """Sets of a and b elements are linked if they share shared / whole * (a + b)."""
        return self.shared + self.of


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; of a text with fewer words, the
    whole sequence as one; an empty array without words."""
    for _, data, offsets in pieces(column):
        words, starts = word_hashes(data, offsets)
        grams, begin = shingles(words, starts, size)
        for k in range(len(offsets) - 1):
            own = grams[begin[k]:begin[k + 1]]
            if not len(own) and starts[k] < starts[k + 1]:
                few = words[starts[k]:starts[k + 1]]
                own = mixed((few * np.arange(3, 2 * len(few) + 3, 2, dtype=np.uint64)).sum(keepdims=True))
            yield np.unique(own)


def part_keys(own: np.ndarray, like: Likeness) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the parts of a set, and how many of them it may leave out: linked
    sets still have one in common if both leave out the last in the same order.

    Sets are compared by levels of size.  A set has parts for its own level, and
    for the next one if a linked set may be there.  Sets of a level differ in
    fewer parts than ``needed``; the spare ones are those to leave out.  Empty parts
    come first in their order, in every set, then the most common ones."""
    size = len(own)
    level = int(np.log(size) / np.log(1.5) + 1e-9)
    for at in (level, level + 1):
        low, high = int(np.ceil(1.5 ** at)), int(1.5 ** (at + 1))
        if at > level and size * like.of // like.shared < low:
            break
        needed = 2 * high * (like.of - like.shared) // like.whole + 1
        spare = 2 + needed // 4 + int(5 * needed * np.exp(-low / needed))
        parts = needed + spare
        place = (own % np.uint64(parts)).astype(np.int64)
        sums, counts = np.zeros(parts, np.uint64), np.bincount(place, minlength=parts)
        np.add.at(sums, place, mixed(own))
        keys = mixed(sums + np.arange(parts, dtype=np.uint64) * np.uint64(1000003) + np.uint64(at))
        empty = np.flatnonzero(counts == 0)[:spare]
        yield spare - len(empty), np.delete(keys, empty)


class Tree:
    """Packed R-tree over points: leaves of neighbours with their upper corner
    and least size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, like: Likeness):
        order = np.lexsort((points[:, 0], sizes))
        self.leaves = [order[k:k + LEAF] for k in range(0, len(order), LEAF)]
        self.points, self.sizes, self.like = points, sizes, like
        self.corners = np.array([points[leaf].max(0) for leaf in self.leaves])
        self.least = np.array([sizes[leaf].min() for leaf in self.leaves])

    def near(self, k: int) -> np.ndarray:
        """Later points that may share enough with point ``k``."""
        point, size, shared, whole = self.points[k], self.sizes[k], self.like.shared, self.like.whole
        leaves = np.flatnonzero(whole * np.minimum(self.corners, point).sum(1) >= shared * (size + self.least))
        if not len(leaves):
            return leaves
        found = np.concatenate([self.leaves[i] for i in leaves])
        found = found[found > k]
        return found[whole * np.minimum(self.points[found], point).sum(1) >= shared * (size + self.sizes[found])]


def links_between(sets: list[np.ndarray], like: Likeness) -> list[tuple[int, int]]:
    """Links that join all sets that links join: a spanning forest."""
    sizes = np.array([len(s) for s in sets])
    tree = Tree(np.array([np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=GROUPS) for s in sets]), sizes, like)
    group, links = np.arange(len(sets)), []
    for k, own in enumerate(sets):
        for other in tree.near(k):
            if group[k] != group[other]:
                both = np.isin(own, sets[other], assume_unique=True, kind="sort").sum()
                if like.whole * both >= like.shared * (len(own) + len(sets[other])):
                    links.append((k, int(other)))
                    group[group == group[other]] = group[k]
    return links


def compare(docs: DataFrame, tasks: DataFrame, like: Likeness) -> DataFrame:
    """Links (a, b) among the documents of each task of ``tasks`` (_row, task)."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("_row")
        ids = rows["_row"].to_numpy()
        found = links_between(list(shingle_sets(pa.array(rows["text"], pa.string()), like.words)), like)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"])

    return (docs.select("_row", "text").join(small(stored(tasks)), "_row")
            .groupBy("task").applyInPandas(link, "a long, b long"))


def lists(values: pa.Array, parts: list) -> pa.ListArray:
    """``values`` cut into lists as long as ``parts``."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), values)


def rare_keys(docs: DataFrame, like: Likeness) -> DataFrame:
    """Keys (_row, key) that a document shares with others, without the most
    common ones that it may leave out."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = [list(part_keys(own, like)) if len(own) else [] for own in shingle_sets(batch.column("text"), like.words)]
            parts = [part for level in levels for part in level]
            values = np.concatenate([np.zeros(0, np.int64), *(keys.view(np.int64) for _, keys in parts)])
            found = pa.StructArray.from_arrays([pa.array([spare for spare, _ in parts], pa.int32()),
                                                lists(pa.array(values), [keys for _, keys in parts])], ["spare", "keys"])
            yield pa.RecordBatch.from_arrays([batch.column("_row"), lists(found, levels)], ["_row", "levels"])

    sets = docs.select("_row", "text").mapInArrow(describe, "_row long, levels array<struct<spare: int, keys: array<long>>>")
    keys = sets.select("_row", F.posexplode("levels").alias("level", "parts")).select(
        "_row", "level", "parts.spare", F.explode("parts.keys").alias("key"))
    common = keys.withColumn("count", F.count("*").over(Window.partitionBy("key"))).filter("count > 1")
    ordered = F.sort_array(F.collect_list(F.struct("count", "key")), asc=False)
    return (common.groupBy("_row", "level", "spare").agg(ordered.alias("keys")).filter(F.size("keys") > F.col("spare"))
            .select("_row", F.explode(F.slice("keys", F.col("spare") + 1, F.size("keys"))).alias("own")).select("_row", "own.key"))


def all_links(docs: DataFrame, rows: DataFrame, like: Likeness) -> DataFrame:
    """Links (a, b) that join all documents of ``rows`` (_row) that belong together."""
    keys = rare_keys(docs.join(small(rows), "_row", "left_semi"), like)
    first = F.min("_row").over(Window.partitionBy("key"))
    clusters = stored(components(keys.select(F.col("_row").alias("a"), first.alias("b")).filter("a > b")))
    size = clusters.groupBy("component").agg(F.count("*").alias("count"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = stored(join_groups(clusters, stored(size), "component", clusters.count()).withColumnRenamed("node", "_row"))
    twice = F.when(F.col("blocks") > 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    tasks = members.withColumn("salt", F.explode(twice)).select(
        "_row", F.xxhash64("component", "salt", F.pmod(F.xxhash64("_row", "salt"), F.col("blocks"))).alias("task"))
    links = stored(compare(docs, tasks, like))
    large = members.filter("blocks > 1").select("_row", F.col("component").alias("cluster"))
    if large.isEmpty():
        return links
    groups = components(links).withColumnRenamed("node", "_row")
    large = stored(large.join(groups, "_row", "left").withColumn("component", F.coalesce("component", "_row")))
    sizes = large.groupBy("cluster", "component").count()
    main = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                        F.sum("count").alias("all"), F.max("count").alias("most"))
    main = main.filter("all > most").select("cluster", "main", F.col("all").alias("count"),
                                            F.ceil(F.col("all") / WIDE_BLOCK).alias("blocks"),
                                            F.ceil((F.col("all") - F.col("most")) / WIDE_BLOCK).alias("others"))
    rows = stored(join_groups(large, stored(main), "cluster", large.count()))
    place = lambda count, salt: F.pmod(F.xxhash64("_row", F.lit(salt)), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    against = rows.select("_row", "cluster", place("blocks", 3).alias("i"), every("others").alias("j"))
    outside = rows.filter("component != main").select("_row", "cluster", every("blocks").alias("i"), place("others", 4).alias("j"))
    tasks = against.unionByName(outside).select("_row", F.xxhash64("cluster", "i", "j").alias("task"))
    return links.unionByName(compare(docs, tasks, like))


def near_copies(docs: DataFrame, words: int, shared: int, of: int) -> DataFrame:
    """``docs`` (doc_id, text) with n_shingles (distinct shingles of ``words``
    words), component_id (the smallest doc_id that links lead to, its own included) and ``first``: whether the row
    is the one to keep of its group.  Column ``_row`` numbers the rows.

    Null and empty texts have no shingles and stand alone.  Rows that repeat an
    id are documents of their own; an id of null is the largest."""
    like = Likeness(words, shared, of)
    docs = with_numbers(docs, "doc_id", "text")
    schema = docs.select("_row", "doc_id").schema.add("n_shingles", "long").add("same", "binary")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same = [], []
            for own in shingle_sets(batch.column("text"), words):
                sizes.append(len(own))
                both = mixed(own), mixed(own ^ np.uint64(0x5851F42D4C957F2D))
                same.append(np.array([len(own), *(x.sum(dtype=np.uint64) for x in both)], np.uint64).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary())],
                ["_row", "doc_id", "n_shingles", "same"])

    sets = stored(docs.mapInArrow(describe, schema))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    full = sets.filter("n_shingles > 0")
    firsts = stored(full.groupBy("same").agg(F.min(order).alias("first"), F.min("_row").alias("_row"), F.count("*").alias("copies")))
    links = all_links(docs, firsts.select("_row"), like)
    groups = stored(firsts.join(components(links).withColumnRenamed("node", "_row"), "_row", "left")
                    .withColumn("component", F.coalesce("component", "_row")))
    least = stored(groups.groupBy("component").agg(F.min("first").alias("least"), F.count("*").alias("count")))
    groups = join_groups(groups, least, "component", groups.count()).select("same", "least", F.col("copies").alias("count"))
    joined = join_groups(full, stored(groups), "same", sets.count())
    alone = sets.filter("n_shingles = 0")
    return joined.select("_row", "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"),
                         (F.col("least._row") == F.col("_row")).alias("first")).unionByName(
        alone.select("_row", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("first")))
