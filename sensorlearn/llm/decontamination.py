"""Finding benchmark items inside documents.

A document is read in windows of an item's length.  A window's fingerprint is
its SimHash: every 5-word shingle votes on 64 bits with its weight.  Items of that
length are looked up by Hamming distance in a multi-index: fingerprints are cut
into four blocks of 16 bits, and two fingerprints within ``RADIUS`` bits differ
by at most a quarter of that in one block, so the items that are so near in one
of the blocks include all within the radius.  For those, the exact similarity
of the weighted shingles decides.

Only windows that can pass are fingerprinted: a window similar enough shares
most of its shingles with the items, which a running sum shows beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import number_column, stored, with_numbers
from .words import pieces, shingles, word_hashes

SHINGLE, SIMILAR, RADIUS, BLOCKS = 5, 0.8, 19, 4
#: Words of benchmark items that are searched for in one pass over the documents.
PASS_WORDS = 2_000_000
#: Shingles of a document that are fingerprinted at a time.
STRETCH = 20_000


def votes(hashes: np.ndarray) -> np.ndarray:
    """-1 or 1 for each of the 64 bits of each hash."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def fingerprint(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=-1, bitorder="little").view(np.uint64)[..., 0]


class Items:
    """Benchmark items with their shingles and the index of their fingerprints."""

    def __init__(self, ids: list, texts: list[str | None]):
        column = pa.array(texts, pa.string())
        self.sets, self.ids, self.lengths = [], [], []
        for at, data, offsets in pieces(column):
            words, starts = word_hashes(data, offsets, marks=False)
            grams, begin = shingles(words, starts, SHINGLE)
            for k in range(len(offsets) - 1):
                if begin[k] < begin[k + 1]:
                    self.ids.append(ids[at + k])
                    self.sets.append(np.unique(grams[begin[k]:begin[k + 1]], return_counts=True))
                    self.lengths.append(begin[k + 1] - begin[k])
        self.lengths = np.array(self.lengths, np.int64)
        self.known = np.unique(np.concatenate([s for s, _ in self.sets])) if self.sets else np.zeros(0, np.uint64)
        prints = [fingerprint((votes(s) * n[:, None]).sum(0)) for s, n in self.sets]
        self.prints = np.array(prints, np.uint64).reshape(-1)
        self.index = {}
        for length in np.unique(self.lengths):
            items = np.flatnonzero(self.lengths == length)
            blocks = self.prints[items].view(np.uint16).reshape(-1, BLOCKS)
            self.index[int(length)] = items, [np.unique(blocks[:, b], return_inverse=True) for b in range(BLOCKS)]

    def within(self, length: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item of ``length`` within the
        radius, nearest first."""
        items, blocks = self.index[length]
        near = np.zeros((len(prints), len(items)), bool)
        for b, (values, place) in enumerate(blocks):
            own = prints.view(np.uint16).reshape(-1, BLOCKS)[:, b, None]
            near |= (np.bitwise_count(own ^ values) <= RADIUS // BLOCKS)[:, place]
        window, item = np.nonzero(near)
        distance = np.bitwise_count(prints[window] ^ self.prints[items[item]])
        order = np.argsort(distance, kind="stable")
        order = order[distance[order] <= RADIUS]
        return window[order], items[item[order]]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity: shingles weigh as often as they occur."""
        (a, n), (b, m) = self.sets[item], np.unique(window, return_counts=True)
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        both = np.minimum(n[i], m[j]).sum()
        return float(both / (n.sum() + m.sum() - both))

    def search(self, grams: np.ndarray, hit: np.ndarray) -> dict[int, float]:
        """Items found in a document, with the similarity of their nearest window."""
        found: dict[int, float] = {}
        longest = int(self.lengths.max(initial=0))
        for at in range(0, len(grams), STRETCH):
            stretch = slice(at, at + STRETCH + longest)
            if hit[stretch].any():
                self.search_stretch(grams[stretch], hit[stretch], found)
        return found

    def search_stretch(self, grams: np.ndarray, hit: np.ndarray, found: dict[int, float]) -> None:
        shared = np.concatenate([[0], np.cumsum(hit)])
        sums = None
        for length in self.index:
            size = min(length, len(grams))
            starts = np.flatnonzero(shared[size:] - shared[:-size] >= SIMILAR * length)
            if not len(starts):
                continue
            if sums is None:
                sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes(grams), axis=0, dtype=np.int32)])
            windows, items = self.within(length, fingerprint(sums[starts + size] - sums[starts]))
            for window, item in zip(starts[windows], items, strict=True):
                if item not in found and (s := self.similarity(item, grams[window:window + size])) >= SIMILAR:
                    found[item] = s


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) that hold items of
    ``benchmark`` (item_id, text): doc_id, item_id and similarity, one row for
    each pair.

    Case and ASCII punctuation don't count.  Items of fewer than five words,
    empty and null ones are in no document.  A large benchmark is searched for
    in several passes.  If ``docs`` is numbered, its numbers stand in column ``_row``."""
    keep = ["_row", "doc_id"] if number_column(docs) else ["doc_id"]
    docs = with_numbers(docs, "doc_id", "text") if number_column(docs) else docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").filter("text is not null")
    words = items.agg(F.sum(F.length("text") / 4)).first()[0] or 0
    passes = int(words // PASS_WORDS) + 1
    items = stored(items.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))) if passes > 1 else \
        items.withColumn("pass", F.lit(0))
    schema = docs.select(*keep).schema.add("item_id", benchmark.schema["item_id"].dataType).add("similarity", "double")
    found = None
    for k in range(passes):
        rows = items.filter(F.col("pass") == k).collect()  # PASS_WORDS words or so
        index = docs.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*index.value)
            for batch in batches:
                where, what, near = [], [], []
                for at, data, offsets in pieces(batch.column("text")):
                    grams, begin = shingles(*word_hashes(data, offsets, marks=False), SHINGLE)
                    place = np.minimum(np.searchsorted(items.known, grams), max(0, len(items.known) - 1))
                    hit = items.known[place] == grams if len(items.known) else np.zeros(len(grams), bool)
                    for d in np.unique(np.searchsorted(begin, np.flatnonzero(hit), side="right") - 1):
                        part = slice(begin[d], begin[d + 1])
                        for item, s in items.search(grams[part], hit[part]).items():
                            where.append(at + d)
                            what.append(items.ids[item])
                            near.append(s)
                if where:
                    arrays = [batch.column(c).take(pa.array(where)) for c in keep]
                    yield pa.RecordBatch.from_arrays([*arrays, pa.array(what), pa.array(near)], [*keep, "item_id", "similarity"])

        part = docs.select(*keep, "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found
