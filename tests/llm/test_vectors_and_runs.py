"""Neighbours, hard negatives and runs of repeated words against plain Python."""

import hashlib
from collections import Counter

import corpus
import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlearn.llm import hard_negatives, jobs, neighbours, periodic_runs

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int, vector string, rank int"


def vectors(n=600, width=12, seed=3):
    """(vec_id, embedding, label) with groups of equal vectors and odd rows."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(8, width))
    rows = [(k, (centres[k % 8] + 0.3 * r.normal(size=width)).astype(np.float32).tolist(), int(r.integers(0, 4))) for k in range(n)]
    rows += [(n + k, rows[5][1], k % 3) for k in range(90)]
    odd = [None, [], [0.0] * width, [None] * width, [float("nan")] * width, [float("inf")] + [1.0] * (width - 1), [2.0, -1.0]]
    rows += [(2000 + 20 * k, v, 1) for k, v in enumerate(odd)]
    return [*rows, rows[3], (None, rows[3][1], 1), (3000, rows[4][1], None)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, x, "extra", 1, "extra", 2) for i, v, x in rows], SCHEMA)


def usable(rows, zero=False):
    own = [(i, [*v, *[0.0] * (12 - len(v))], x) for i, v, x in rows if i is not None and v and all(y is not None and np.isfinite(y) for y in v)]
    return [r for r in own if zero or any(r[1])]


@pytest.mark.parametrize("block", [8192, 40])
def test_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "LEAF", 64)
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rows = vectors()
    got = neighbours.nearest_neighbours(frame(spark, rows), F.col("vec_id") % 20 == 0, nearest=7).collect()
    known = {i: np.array(v) for i, v, _ in usable(rows)}
    met = total = 0
    for q in (i for i in known if i % 20 == 0):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [k for k, _, _ in own] == list(range(1, 8))
        assert all(abs(s - known[q] @ known[i]) < 1e-9 for _, i, s in own)
        assert own == sorted(own, key=lambda x: (-x[2], x[1])) and q not in {i for _, i, _ in own}
        best = sorted((i for i in known if i != q), key=lambda i: (-round(known[q] @ known[i], 9), i))[:7]
        met, total = met + len({i for _, i, _ in own} & set(best)), total + 7
    assert met >= 0.9 * total
    assert {r["query_id"] for r in got} == {i for i in known if i % 20 == 0}


def test_clustered_vectors_are_found_in_few_leaves():
    r = np.random.default_rng(5)
    rows = r.normal(size=(64, 32))[r.integers(0, 64, 20000)] + 0.1 * r.normal(size=(20000, 32))
    forest = neighbours.Forest(rows, 20000, 1000, float(np.linalg.norm(rows, axis=1).max()), 10, 0.96)
    read = np.mean([forest.held.ravel()[own].sum() for own in forest.search(rows[:200])])
    assert read < 0.5 * len(rows)


def test_neighbours_of_few_and_no_rows(spark):
    few = frame(spark, [(0, [1.0, 2.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, -1.0], 1)])
    got = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1, 1.0), (2, 2, -2.0)]
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest_neighbours(few.limit(1), F.lit(True)).count() == 0


def test_subset_sums_give_inner_products():
    r = np.random.default_rng(2)
    for low, high in ((-256, 256), (-1, 1), (0, 1), (-2 ** 24, 2 ** 24)):
        rows, anchors = r.integers(low, high, (700, 24)), r.integers(low, high, (9, 24))
        assert np.array_equal(np.concatenate([x for _, x in hard_negatives.scored(rows, anchors)]), rows @ anchors.T)


@pytest.mark.parametrize("size", [16 << 20, 1500])
def test_hard_negatives(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROUND_BYTES", size)
    monkeypatch.setattr(hard_negatives, "TABLES", 3)
    rows = vectors()
    got = hard_negatives.find_hard_negatives(frame(spark, rows), F.col("vec_id") % 40 == 0)
    known = [(i, np.floor(256 * np.array(v)).astype(int), x) for i, v, x in usable(rows, zero=True) if x is not None]
    want = []
    for a, v, label in known:
        if a % 40 == 0:
            order = sorted((-int(v @ w), i, x) for i, w, x in known if i != a)
            for p, i, _ in [o for o in order if o[2] == label][:5]:
                fits = [o for o in order if o[2] != label and -80 * p <= -100 * o[0] <= -100 * p][:5]
                want += [(a, i, k + 1, o[1], -p, -o[0]) for k, o in enumerate(fits)]
    assert want and Counter(map(tuple, got.collect())) == Counter(want)
    assert hard_negatives.find_hard_negatives(frame(spark, rows).limit(0), F.lit(True)).count() == 0


def plain_runs(words, repeats=4, least=6):
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            own = words[i:j + q]
            if len(own) >= max(least, repeats * q) and all(own[p:] != own[:-p] for p in range(1, q)):
                found.append((i, len(own), q))
            i = j + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def periodic_texts(n=300):
    r = corpus.random.Random(4)
    for k in range(n):
        words = []
        while len(words) < r.randrange(80):
            unit = [r.choice("abcdefghij"[:r.choice([1, 2, 3, 10])]) for _ in range(r.randrange(1, 7))]
            words += (unit * r.randrange(1, 9))[:r.randrange(1, 45)]
        yield 5000 + k, " ".join(words), "a"


def test_lyndon_words():
    r = corpus.random.Random(6)
    for _ in range(500):
        words = [r.randrange(3) for _ in range(r.randrange(1, 30))]
        longest = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i for i in range(len(words))]
        assert periodic_runs.lyndon_lengths(np.array(words)).tolist() == longest


def test_runs(spark):
    some = [*corpus.rows(), *periodic_texts(), (7000, "A a " * 5, "a"), (7001, "é x é x\té x\x0bé x\n" * 2, "a")]
    some = [x for x in some if len(x[1] or "") < 100000]
    want = Counter()
    for i, text, _ in some:
        words = corpus.words(text)
        runs = plain_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        s, n, q = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        want[i, len(runs), s, n, q, n and 1000 * n // q, digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)),
             digest(" ".join(w for k, w in enumerate(words) if k not in gone))] += 1
    assert Counter(map(tuple, jobs.repeated_passages(corpus.frame(spark, some)).collect())) == want
    assert periodic_runs.find_runs(corpus.frame(spark).limit(0)).count() == 0


def test_long_texts_of_one_word(spark):
    texts = [(1, "word " * 300000, "a"), (2, "a b c " * 50000, "a")]
    got = {r["doc_id"]: r["runs"] for r in periodic_runs.find_runs(corpus.frame(spark, texts)).collect()}
    assert {i: [tuple(x) for x in runs] for i, runs in got.items()} == {1: [(0, 300000, 1)], 2: [(0, 150000, 3)]}
