"""Scoring texts with a word-pair model kept in a Bloom filter.

The model smooths the share of a word after the one before it with the word's
own share of the corpus.  Counts of single words are exact.  Counts of pairs
are kept as levels (1, 2-3, 4-7, ...) in a Bloom filter: a pair of level 3 is
entered as (pair, 1), (pair, 2) and (pair, 3), and read by asking for one level
after the other until one is missing.

Both tables are cut into parts by hash.  Each part is built in one task, and
the parts are broadcast for scoring, as many at a time as ``LIMIT`` bytes
hold; a model beyond that takes several rounds over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import numbered, stored
from .words import mixed, pieces, word_hashes

END = np.uint64(0x243F6A8885A308D3)
BITS, PROBES = 10, 6
#: Weight of the single words' shares, as that of so many occurrences of the word before.
SMOOTHING = 100.0
#: Bytes of text for each part of the tables, and bytes of tables that are broadcast at once.
PART_BYTES, LIMIT = 8_000_000, 512_000_000


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, starts) of the tokens of consecutive texts: the
    words and one end each."""
    for at, data, offsets in pieces(column):
        words, starts = word_hashes(data, offsets)
        yield at, np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def pairs(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token (a text begins after an end), and both as one hash."""
    before = np.concatenate([[END], words[:-1]]).astype(np.uint64)
    before[starts[:-1]] = END
    return before, mixed(before * np.uint64(3) + words)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of the hash's upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(float))[1]


def probe(pair: np.ndarray, number: int, level: int | np.ndarray) -> np.ndarray:
    return mixed(pair + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number * 0x632BE5AB)) >> np.uint64(20)


def enter(pair: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The Bloom filter, a byte array, of pairs with their levels."""
    repeated = np.repeat(pair, levels)
    steps = np.arange(len(repeated)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    bits = np.zeros((len(repeated) * BITS // 8 + 1) * 8, bool)
    for k in range(PROBES):
        bits[probe(repeated, k, steps) % np.uint64(len(bits))] = True
    return np.packbits(bits, bitorder="little")


def count_tables(training: DataFrame, parts: int) -> DataFrame:
    """kind (word or pair), part, keys, counts, n (entries) and total."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, starts in tokens(batch.column(0)):
                for kind, hashes in (("word", words), ("pair", pairs(words, starts)[1])):
                    keys, counts = np.unique(hashes, return_counts=True)
                    cuts = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
                    rows = [(k, keys[i:j].tobytes(), counts[i:j].astype(np.int64).tobytes())
                            for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if i < j]
                    if rows:
                        where, key, count = zip(*rows, strict=True)
                        yield pa.RecordBatch.from_arrays([pa.array([kind] * len(rows)), pa.array(where, pa.int32()),
                                                          pa.array(key), pa.array(count)], ["kind", "part", "keys", "counts"])

    def build(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[name]])
        keys, counts = read("keys", np.uint64), read("counts", np.int64)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) > 0]))
        keys, counts = keys[order][first], np.add.reduceat(counts[order], first)
        table = (keys.tobytes(), counts.tobytes()) if group[0] == "word" else (enter(keys, level(counts)).tobytes(), b"")
        return pd.DataFrame([(*group, *table, len(keys), counts.sum())], columns=["kind", "part", "keys", "counts", "n", "total"])

    found = training.select("text").mapInArrow(gather, "kind string, part int, keys binary, counts binary")
    return found.groupBy("kind", "part").applyInPandas(
        build, "kind string, part int, keys binary, counts binary, n long, total long")


class Model:
    """The parts of one round as a few large arrays, which are what is broadcast."""

    def __init__(self, rows: list[tuple], parts: int):
        words = sorted((part, keys, counts) for kind, part, keys, counts in rows if kind == "word")
        self.words = np.frombuffer(b"".join(k for _, k, _ in words), np.uint64)
        counts = np.frombuffer(b"".join(c for _, _, c in words), np.int64)
        self.counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        filters = [(part, keys) for kind, part, keys, _ in rows if kind == "pair"]
        self.parts, self.size, self.begin = parts, np.zeros(parts, np.uint64), np.zeros(parts, np.uint64)
        at = 0
        for part, keys in filters:
            self.size[part], self.begin[part] = 8 * len(keys), at
            at += len(keys)
        self.bits = np.frombuffer(b"".join(k for _, k in filters), np.uint8)

    def count(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.counts[place], 0).astype(np.int64)

    def levels(self, pair: np.ndarray) -> np.ndarray:
        out, part = np.zeros(len(pair), np.uint8), part_of(pair, self.parts)
        rest, step = np.flatnonzero(self.size[part]), 0
        while len(rest):
            step += 1
            for k in range(PROBES):
                own = part[rest]
                bit = probe(pair[rest], k, step) % self.size[own]
                rest = rest[self.bits[self.begin[own] + (bit >> np.uint64(3))] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
            out[rest] = step
        return out


def scores(count: np.ndarray, before: np.ndarray, levels: np.ndarray, starts: np.ndarray, total: int, distinct: int) -> dict:
    """Sums over the tokens of each text; ``before`` has counts of the tokens before."""
    share = (count + 1) / (total + distinct + 1)
    pair = np.where(levels > 1, 1.5 * np.exp2(levels.astype(float) - 1) - 0.5, levels)
    smoothed = (np.minimum(pair, before) + SMOOTHING * share) / (before + SMOOTHING)
    add = lambda x: np.add.reduceat(x, starts[:-1])
    return {"n_tokens": np.diff(starts), "n_known": add((count > 0).astype(np.int64)),
            "base_score": add(np.log10(share)), "score": add(np.log10(smoothed))}


SCORES = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` (doc_id, text) with ``held_out``, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by shares of
    single words) and score (by the model).

    The model learns from the rows that are not held out.  A null text counts
    as empty: one token, the end.  Without training rows nothing is known."""
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.filter(~F.col("held_out"))
    parts = int((training.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1
    tables = stored(count_tables(training, parts))
    size = tables.agg(F.sum(F.length("keys") + F.length("counts")), F.sum(F.when(F.col("kind") == "word", F.col("total"))),
                      F.sum(F.when(F.col("kind") == "word", F.col("n")))).first()
    rounds, total, distinct = int((size[0] or 0) // LIMIT) + 1, size[1] or 0, size[2] or 0
    docs = numbered(docs) if rounds > 1 else docs
    found = None
    for k in range(rounds):
        rows = tables.filter(F.col("part") % rounds == k).select("kind", "part", "keys", "counts").toLocalIterator()
        model = docs.sparkSession.sparkContext.broadcast(Model([(r[0], r[1], bytes(r[2]), bytes(r[3])) for r in rows], parts))
        if rounds == 1:
            return one_round(docs, model, total, distinct)
        part = stored(look_up(docs, model))
        found = part if found is None else found.unionByName(part)
    return joined_rounds(found, total, distinct)


def one_round(docs: DataFrame, model, total: int, distinct: int) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in SCORES.items())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in batches:
            for at, words, starts in tokens(batch.column("text")):
                before, pair = pairs(words, starts)
                once, place = np.unique(np.concatenate([words, [END]]), return_inverse=True)
                counts = table.count(once)[place]
                own = np.concatenate([counts[-1:], counts[:-2]])
                own[starts[:-1]] = counts[-1]
                found = scores(counts[:-1], own, table.levels(pair), starts, total, distinct)
                part = batch.slice(at, len(starts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), *(pa.array(x) for x in found.values())],
                    ["doc_id", "held_out", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, held_out boolean, {schema}").withColumn("train_tokens", F.lit(total).cast("long"))


def look_up(docs: DataFrame, model) -> DataFrame:
    """Counts and levels of each text's tokens by the parts of one round, 0 for all others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in batches:
            for at, words, starts in tokens(batch.column("text")):
                before, pair = pairs(words, starts)
                arrays = table.count(words), table.count(before), table.levels(pair)
                cut = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(starts[:-1], starts[1:], strict=True)])
                part = batch.slice(at, len(starts) - 1)
                yield pa.RecordBatch.from_arrays([part.column("_row"), part.column("doc_id"), part.column("held_out"),
                                                  *map(cut, arrays)], ["_row", "doc_id", "held_out", "own", "before", "levels"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"_row long, doc_id {kind}, held_out boolean, own binary, before binary, levels binary")


def joined_rounds(found: DataFrame, total: int, distinct: int) -> DataFrame:
    """Scores from the look-ups of all rounds, which know different tokens."""

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        add = lambda name, kind: np.sum([np.frombuffer(x, kind) for x in rows[name]], axis=0)
        count = add("own", np.int64)
        out = scores(count, add("before", np.int64), add("levels", np.uint8), np.array([0, len(count)]), total, distinct)
        return rows[["doc_id", "held_out"]].head(1).assign(**{k: x[0] for k, x in out.items()})

    kind, schema = found.schema["doc_id"].dataType.simpleString(), ", ".join(f"{n} {k}" for n, k in SCORES.items())
    return (found.groupBy("_row").applyInPandas(score, f"doc_id {kind}, held_out boolean, {schema}")
            .withColumn("train_tokens", F.lit(total).cast("long")))
