"""Hard negatives: rows of another label that score nearly as high as a positive.

Components are turned into whole numbers, so that scores are exact.  Anchors are
scored against all rows by the method of the Four Russians: for each group of
eight dimensions the sums of all 256 subsets of an anchor's components are
computed once.  A row's components are packed bit by bit: a byte holds one bit of
eight components and picks the subset whose sum counts at that bit.  Doubling and
adding over the bits, from the highest down, gives the full inner product.

Anchors reach the tasks in rounds of bounded size.  A round reads the rows twice:
for the positives of each anchor, then for the negatives near their scores.  A
task hands on no more than the first few rows for each anchor and positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .vectors import matrix, ranked, usable

#: Bytes of the anchors of a round, anchors with tables at a time, and rows scored with them at a time.
ROUND_BYTES, TABLES, ROWS = 16 << 20, 512, 256
POSITIVES = "anchor_id long, positive_id long, positive_score long"


def whole(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down, in groups of eight."""
    return np.floor(scale * matrix(column, width)).astype(np.int64)


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bits of the components (two's complement) as bytes [bit, group, row], the sign first."""
    bits = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(bits)][::-1])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight components: [group, subset, anchor]."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + groups[:, k, None]
    return sums


def scored(rows: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Inner products [row, anchor] of all rows, some at a time, with the place of the first."""
    most = int(np.abs(rows).max(initial=0)) * int(np.abs(anchors).max(initial=0)) * rows.shape[1]
    planes, sums = bit_planes(rows), subset_sums(anchors.astype(np.int32 if 4 * most < 1 << 31 else np.int64))
    for at in range(0, len(rows), ROWS):
        own = planes[:, :, at:at + ROWS]
        total, part = (np.zeros((own.shape[2], len(anchors)), sums.dtype) for _ in range(2))
        for k, plane in enumerate(own):
            total <<= 1
            for group, picked in zip(sums, plane, strict=True):
                np.take(group, picked, axis=0, out=part, mode="clip")
                total += part
            if k == 0:
                np.negative(total, out=total)
        yield at, total


class Best:
    """The first few rows of each group: by score, then by id."""

    def __init__(self, most: int):
        self.most, self.kept = most, (np.zeros(0, np.int64),) * 3

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        group, score, ids = (np.concatenate([old, *new]) for old, new in zip(self.kept, zip(*found), strict=True)) if found else self.kept
        keep = ranked(group, [-score, ids], self.most)
        self.kept = group[keep], score[keep], ids[keep]


def find_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256.0,
                        key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor among ``rows`` and each of its ``positives`` highest rows of
    the same label, the first ``negatives`` rows of other labels that score
    between ``percent`` of the positive and the positive: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score.

    A row's score is its inner product with the anchor, of components times
    ``scale`` rounded down.  Higher scores come first, ties by the smaller id.
    Rows without a key or label take no part, nor do vectors that are null or
    empty or hold anything but numbers below 100,000.  A shorter vector counts as one that
    ends in zeros.  Rows that repeat a key count each, but not against it; as an anchor, a
    key counts once, with its smallest vector.  Other columns have no influence."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
                       F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector", 1e5))
    anchors = stored(rows.filter("anchor").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("own")).select("id", "own.*"))
    count, width = rows.agg(F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = -(-width // 8) * 8
    rounds = -(-count * width * 8 // ROUND_BYTES)
    out = rows.sparkSession.createDataFrame([], f"{POSITIVES}, rank int, negative_id long, negative_score long")
    for k in range(rounds):
        some = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(rounds)) == k).toArrow().sort_by([("label", "ascending"), ("id", "ascending")])
        out = out.unionByName(negatives_of(rows, some, width, scale, positives, negatives, percent))
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def negatives_of(rows: DataFrame, some: pa.Table, width: int, scale: float, positives: int, negatives: int, percent: int) -> DataFrame:
    """Hard negatives of the anchors ``some`` (id, label, vector), sorted by label."""
    ids, labels = some.column("id").to_numpy(), some.column("label").to_numpy()
    anchors = whole(some.column("vector"), width, scale)

    def best_rows(batches: Iterator[pa.RecordBatch], pick, most: int, group: str, row: str, score: str) -> Iterator[pa.RecordBatch]:
        best = Best(most)
        for batch in batches:
            best.add(list(pick(batch.column("id").to_numpy(), batch.column("label").to_numpy(), whole(batch.column("vector"), width, scale), best)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.kept], [group, score, row])

    def same_label(own: np.ndarray, own_labels: np.ndarray, vectors: np.ndarray, best: Best) -> Iterator[tuple]:
        for label in np.unique(own_labels):
            mine = np.flatnonzero(own_labels == label)
            first, end = np.searchsorted(labels, [label, label + 1])
            for k in range(first, end, TABLES):
                to = min(k + TABLES, end)
                for at, scores in scored(vectors[mine], anchors[k:to]):
                    names = own[mine[at:at + ROWS]]
                    row, column = np.nonzero(names[:, None] != ids[k:to])
                    keep = ranked(column, [-scores[row, column].astype(np.int64), names[row]], positives)
                    yield column[keep] + k, scores[row[keep], column[keep]].astype(np.int64), names[row[keep]]

    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    found = rows.select("id", "label", "vector").mapInArrow(
        lambda batches: best_rows(batches, same_label, positives, "anchor", "id", "score"), "anchor long, score long, id long")
    found = found.withColumn("place", place).filter(F.col("place") <= positives).toArrow()  # a few for each anchor of the round
    at = found.column("anchor").to_numpy() * positives + found.column("place").to_numpy() - 1
    limits, names = np.full(len(ids) * positives, -1), np.zeros(len(ids) * positives, np.int64)
    limits[at], names[at] = found.column("score").to_numpy(), found.column("id").to_numpy()
    limits = limits.reshape(-1, positives)  # no negative fits a positive below 0
    most = limits.max(1)
    least = -(-percent * np.where(limits < 0, most[:, None], limits).min(1) // 100)

    def near_positives(own: np.ndarray, own_labels: np.ndarray, vectors: np.ndarray, best: Best) -> Iterator[tuple]:
        for k in range(0, len(ids), TABLES):
            to = k + TABLES
            for at, scores in scored(vectors, anchors[k:to]):
                row, column = np.nonzero((scores <= most[k:to]) & (scores >= least[k:to]) & (most[k:to] >= 0))
                other = own_labels[at + row] != labels[k + column]
                row, column = row[other], column[other]
                score, name = scores[row, column].astype(np.int64), own[at + row]
                for p in range(positives):
                    limit = limits[k + column, p]
                    fits = np.flatnonzero((percent * limit <= 100 * score) & (score <= limit))
                    group = (k + column[fits]) * positives + p
                    keep = fits[own_order := ranked(group, [-score[fits], name[fits]], negatives)]
                    yield group[own_order], score[keep], name[keep]

    rank = F.row_number().over(Window.partitionBy("pair").orderBy(F.desc("negative_score"), "negative_id"))
    near = rows.select("id", "label", "vector").mapInArrow(
        lambda batches: best_rows(batches, near_positives, negatives, "pair", "negative_id", "negative_score"),
        "pair long, negative_score long, negative_id long")
    pairs = pa.table({"pair": at, "anchor_id": ids[at // positives], "positive_id": names[at], "positive_score": limits.ravel()[at]})
    pairs = rows.sparkSession.createDataFrame(pairs)
    return near.withColumn("rank", rank).filter(F.col("rank") <= negatives).join(F.broadcast(pairs), "pair").drop("pair")
