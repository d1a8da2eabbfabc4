"""Passages in which the same words come again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are
the same) that no neighbour extends.  Every run holds a Lyndon word of length q,
under the order of the words or under the opposite one, that is the longest
Lyndon word to begin at its place.  So runs are found in three steps:

1. Suffixes are grouped as in the first phase of Baier's suffix sorting.  When a
   group is taken up, highest first, the words its suffixes have in common are the
   longest Lyndon word there.  This is done for both orders.
2. Where Lyndon words of one length follow each other, the first is a root.
3. The root's period is extended to both sides as far as words are the same.

Only places that can lie in a run of the wanted length are sorted: the nearest
equal word may be no further away than the longest period that fits.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts are searched together up to this many words, a longer text on its own.
WORDS = 1 << 20


def lyndon_lengths(words: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place of ``words`` (numbers)."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(words[order]) != 0])
    ends = np.r_[first[1:], n]
    group = np.empty(n, np.int64)
    group[order] = np.repeat(first, ends - first)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    end = dict(zip(first.tolist(), ends.tolist(), strict=True))  # of each group, by its first place
    length, before, done = [1] * n, list(range(-1, n - 1)), n
    while done:
        start = group[order[done - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[start:done]):  # from the left, so that each finds the way that those before it found
            j = before[i]
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        common = length[order[done - 1]]
        done = start
        times = defaultdict(list)
        for j, k in pointed.items():
            times[k].append(j)
        for k in sorted(times, reverse=True):  # the more words of this group follow, the higher
            moved = defaultdict(int)
            for j in times[k]:
                own = group[j]
                last = end[own] - 1 - moved[own]
                moved[own] += 1
                other, at = order[last], place[j]
                order[at], order[last], place[other], place[j] = other, j, at, last
                length[j] += k * common
            for own, some in moved.items():
                last = end[own]
                new = end[own] = last - some
                if new > own:
                    end[new] = last
                    for j in order[new:last]:
                        group[j] = new
                else:
                    end[own] = last
    return np.array(length, np.int64)


def same_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are the same."""
    at, step, most = 0, 32, min(len(a), len(b))
    while at < most:
        differs = a[at:at + step][:most - at] != b[at:at + step][:most - at]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return most


def runs_of(words: np.ndarray, repeats: int) -> set[tuple[int, int, int]]:
    """Runs (start, length, period) of at least ``repeats`` (3 or more) periods."""
    found = set()
    for ordered in (words, -words):
        length = lyndon_lengths(ordered)
        follower = np.arange(len(words)) + length
        root = np.flatnonzero(follower < len(words))
        root = root[(length[follower[root]] == length[root]) & (words[follower[root]] == words[root])]
        reached: dict[int, int] = {}
        for i, q in zip(root.tolist(), length[root].tolist(), strict=True):
            if i + q <= reached.get(q, 0):
                continue  # inside the last run of this period
            end = i + q + same_ahead(words[i:], words[i + q:])
            start = i - same_ahead(words[:i][::-1], words[:i + q][::-1])
            if end - start >= 2 * q:
                reached[q] = end
                if end - start >= repeats * q:
                    found.add((start, end - start, q))
    return found


def possible(words: np.ndarray, text: np.ndarray, repeats: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) of neighbouring texts that can hold runs; ``text`` numbers the text of each word."""
    n = len(words)
    order = np.lexsort((words, text))
    same = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    gap = np.where(same, np.diff(order), n + 1)
    near = np.empty(n, np.int64)
    near[order] = np.minimum(np.r_[n + 1, gap], np.r_[gap, n + 1])
    left, old = np.arange(n), -1
    while len(left) != old:
        old = len(left)
        cut = np.flatnonzero(np.r_[True, (np.diff(left) > 1) | (np.diff(text[left]) > 0)][:old])
        size = np.diff(np.r_[cut, old])
        size = np.repeat(np.where(size < least, 0, size), size)
        left = left[repeats * near[left] <= size]
    if old:
        yield from zip(left[cut].tolist(), (left[cut] + np.diff(np.r_[cut, old])).tolist(), strict=True)


def find_runs(docs: DataFrame, repeats: int = 4, least: int = 6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of ``least`` words and ``repeats`` periods or more in each text, and a
    digest of what is left without the repetitions: doc_id, runs (start, length,
    period; by start, then period), kept_words, and collapsed_sha256 of the kept
    words joined by spaces.  A word goes if a run holds it after its first period.

    Words stand between ASCII white space.  Null and empty texts have no words and
    no runs.  A text is one row however long it is, searched in memory in
    proportion to it.  Repeated rows and keys each give a row; other columns have no influence."""
    if repeats < 3:
        raise ValueError("runs are found from 3 periods on")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column("text"), 0
            while at < len(texts):
                split, size = [], 0
                while at + len(split) < len(texts) and size < WORDS:
                    split.append((texts[at + len(split)].as_py() or "").encode().split())
                    size += len(split[-1])
                yield pa.RecordBatch.from_arrays([batch.column("key")[at:at + len(split)], *described(split, repeats, least)],
                                                 ["doc_id", "runs", "kept_words", "collapsed_sha256"])
                at += len(split)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, kept_words long, collapsed_sha256 string")


def described(texts: list[list[bytes]], repeats: int, least: int) -> list[pa.Array]:
    """Runs, number of kept words and their digest for each text, a list of words."""
    numbers = defaultdict(count().__next__)
    sizes = [len(own) for own in texts]
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes))
    starts = np.r_[0, np.cumsum(sizes)].astype(np.int64)
    own_text = np.repeat(np.arange(len(texts)), sizes)
    runs = [[] for _ in texts]
    for start, end in possible(words, own_text, repeats, least):
        k = own_text[start]
        runs[k] += [(start - starts[k] + s, n, q) for s, n, q in runs_of(words[start:end], repeats) if n >= least]
    kept, digests = [], []
    for own, found in zip(texts, runs, strict=True):
        if found:
            found.sort(key=lambda run: (run[0], run[2]))
            edge = np.zeros(len(own) + 1, np.int64)
            for s, n, q in found:
                edge[s + q] += 1
                edge[s + n] -= 1
            own = [own[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
        kept.append(len(own))
        digests.append(hashlib.sha256(b" ".join(own)).hexdigest())
    flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3).T
    values = pa.StructArray.from_arrays([pa.array(x) for x in flat], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), values)
    return [lists, pa.array(kept, pa.int64()), pa.array(digests)]
