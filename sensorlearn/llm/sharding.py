"""Dealing documents out to shards of nearly equal bytes.

Documents with equal texts form a group that must stay together.  Groups are
placed by Karmarkar-Karp differencing: each begins as a partial partition
with all its bytes in one shard; the two partial partitions with the largest
spread are combined again and again, the fullest shard of one with the
emptiest of the other.  Only groups that matter for the balance are placed
one by one.  All smaller ones are first bundled by hash, so that the number of
things to place depends on the number of shards and not on the data.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import small, stored

#: Things to place for each shard: a group larger than this part of a shard stands alone.
FINENESS = 200
#: Parts into which the documents of a shard are cut for numbering them.
CELLS = 1024


def difference(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each size, by Karmarkar-Karp differencing."""
    # A partial partition: spread, tie-breaker, bytes by shard from most to least, and their trees of items.
    heap = [(-size, k, [size] + [0] * (shards - 1), [k] + [None] * (shards - 1)) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, most, items = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        joined = sorted(((a + b, i) for i, (a, b) in enumerate(zip(most, reversed(other), strict=True))), reverse=True)
        least = joined[-1][0]
        trees = [(x, y) if x is not None and y is not None else y if x is None else x
                 for x, y in zip(items, reversed(more), strict=True)]
        heapq.heappush(heap, (least - joined[0][0], k, [size - least for size, _ in joined], [trees[i] for _, i in joined]))
    found = [0] * len(sizes)
    for shard, tree in enumerate(heap[0][3] if heap else []):
        rest = [tree]
        while rest:
            node = rest.pop()
            if isinstance(node, tuple):
                rest.extend(node)
            elif node is not None:
                found[node] = shard
    return found


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 8 for its length field; a null
    text counts as empty.  Equal texts share a shard, also where one group is
    larger than an even share.  ``slot`` numbers the documents of a shard from
    0 without gaps, also those that repeat an id."""
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    things = shards * FINENESS
    bundle = F.pmod("group", F.lit(things))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    alone = F.col("size") * things > total
    placed = (groups.groupBy(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(bundle).alias("thing"))
              .agg(F.sum("size").alias("size")).orderBy("size", "alone", "thing").collect())  # 2 * things rows at most
    found = difference([r["size"] for r in placed], shards)
    single, bundled = ([(r["thing"], shard) for r, shard in zip(placed, found, strict=True) if r["alone"] == kind]
                       for kind in (True, False))
    frame = lambda pairs, *names: F.broadcast(spark.createDataFrame(pairs, f"{names[0]} long, {names[1]} int"))
    cell = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS))
    rows = (rows.join(frame(single, "group", "own"), "group", "left").withColumn("bundle", bundle)
            .join(frame(bundled, "bundle", "common"), "bundle", "left")
            .select("doc_id", "size", "text_crc32", F.coalesce("own", "common").alias("shard"), cell.alias("cell")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = stored(rows.groupBy("shard", "cell").count()
                   .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place).join(small(cells), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))
