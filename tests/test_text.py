"""Decoding of labeled points and vectors."""

import math
import re

import pytest
from pyspark.sql import functions as F

from sensorlearn.functions.text import decode_point, decode_vector, encode_point, with_decoded_point

# Lines made up for the test, including deliberately damaged ones.
POINTS = [
    ("(4.0,[1.0,2.0,3.0])", 4.0, [1.0, 2.0, 3.0]),
    ("4.0,1.0 2.0 3.0", 4.0, [1.0, 2.0, 3.0]),
    ("(4.0,(3,[0,2],[1.0,3.0]))", 4.0, [1.0, 0.0, 3.0]),
    ("(4.0, [1.0, 2.0])", 4.0, [1.0, 2.0]),
    ("(4.0, (3, [1], [2.5]))", 4.0, [0.0, 2.5, 0.0]),
    ("(1e1,[-1E-3,NaN])", 10.0, [-0.001, float("nan")]),
    ("(8.645E1,[+.5,1.])", 86.45, [0.5, 1.0]),
    ("(4.0,(3,[],[]))", 4.0, [0.0, 0.0, 0.0]),
    ("4.0,7.5", 4.0, [7.5]),
    ("(NaN,[1.0])", float("nan"), [1.0]),
]

BAD = [
    "4.0,1.0,2.0",            # plain CSV
    "",                       # blank
    "(4.0,[1.0,",             # cut short
    "label,features",         # header
    "4.0,1.0  2.0",           # doubled space
    "(4.0,  [1.0])",          # two spaces after a comma
    "(4.0 ,[1.0])",           # space before a comma
    "(−4.0,[1.0])",      # non-ASCII minus
    "(4.0,[1.0，2.0])",   # non-ASCII comma
    "(4.0,[])",               # no features
    "(4.0,(3,[2,0],[1.0,3.0]))",  # indices not increasing
    "(4.0,(3,[0,0],[1.0,3.0]))",  # repeated index
    "(4.0,(3,[0,3],[1.0,3.0]))",  # index out of range
    "(4.0,(3,[0],[1.0,2.0]))",    # lengths differ
    "(4.0,(0,[],[]))",            # size zero
    "(4.0,[1.0,2.0])\r",          # trailing carriage return
    "(Infinity,[1.0])",           # not a number form
    "(4.0,[1.0e])",               # cut exponent
    " (4.0,[1.0])",               # leading space
]


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == pytest.approx(b)


def test_valid_point_forms(spark):
    df = spark.createDataFrame([(x[0],) for x in POINTS], "line string")
    got = {r.line: r.p for r in df.select("line", decode_point("line").alias("p")).collect()}
    for line, label, feats in POINTS:
        p = got[line]
        assert p.valid, line
        assert _same(p.label, label), line
        assert len(p.features) == len(feats), line
        assert all(_same(a, b) for a, b in zip(p.features, feats)), line


def test_invalid_point_forms(spark):
    df = spark.createDataFrame([(x,) for x in BAD], "line string")
    for r in df.select("line", decode_point("line").alias("p")).collect():
        assert not r.p.valid, repr(r.line)
        assert r.p.label is None and r.p.features is None


def test_null_line_is_invalid(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(decode_point("line").alias("p")).first().p.valid is False


def test_vectors(spark):
    rows = [("[1.0,2.0]", [1.0, 2.0]), ("(4,[0,3],[1.0,2.0])", [1.0, 0.0, 0.0, 2.0]),
            ("[1.0, 2.0]", [1.0, 2.0]), ("", None), ("(4.0,[1.0])", None), ("[]", None),
            ("[1.0,,2.0]", None), ("[1.0,2.0,3.0]", [1.0, 2.0, 3.0])]
    df = spark.createDataFrame([(r[0],) for r in rows], "line string")
    got = {r.line: r.v for r in df.select("line", decode_vector("line").alias("v")).collect()}
    for line, feats in rows:
        v = got[line]
        if feats is None:
            assert not v.valid and v.features is None, line
        else:
            assert v.valid and v.features == feats, line


def test_equal_texts_decode_equally_and_round_trip(spark):
    df = spark.range(200).select(
        F.round(F.rand(3) * 100, 3).alias("label"),
        F.array(*[F.round(F.randn(j) * 10, 4) for j in range(5)]).alias("features"))
    encoded = df.select(F.col("label").alias("y"), F.col("features").alias("x"),
                        encode_point("label", "features").alias("line"))
    back = with_decoded_point(encoded).collect()
    assert len(back) == 200
    for r in back:
        assert r.valid and r.label == r.y and list(r.features) == list(r.x)


# An independent statement of the grammar with a regular expression per
# token, to compare the decoder against on random, partly damaged lines.
_NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN")
_DENSE = re.compile(r"\(([^,\[\]() ]*), ?\[([^\[\]()]*)\]\)")
_SPARSE = re.compile(r"\(([^,\[\]() ]*), ?\(([^,\[\]() ]*), ?\[([^\[\]()]*)\], ?\[([^\[\]()]*)\]\)\)")
_LEGACY = re.compile(r"([^,\[\]() ]*),([^,\[\]()]*)")


def _nums(body, sep):
    toks = re.split(sep, body)
    if body == "" or not all(_NUM.fullmatch(t) for t in toks):
        return None
    return [float(t) for t in toks]


def _reference(line):
    m = _DENSE.fullmatch(line)
    if m:
        vals = _nums(m.group(2), ", ?")
        return (_NUM.fullmatch(m.group(1)) is not None and vals is not None), vals
    m = _SPARSE.fullmatch(line)
    if m:
        label, size, ib, vb = m.groups()
        if not (_NUM.fullmatch(label) and re.fullmatch(r"[0-9]+", size) and int(size) >= 1):
            return False, None
        n = int(size)
        if ib == "" and vb == "":
            return True, [0.0] * n
        it = re.split(", ?", ib) if ib else [""]
        vals = _nums(vb, ", ?") if vb else None
        if vals is None or ib == "" or not all(re.fullmatch(r"[0-9]+", t) for t in it):
            return False, None
        idx = [int(t) for t in it]
        if len(idx) != len(vals) or idx != sorted(set(idx)) or max(idx) >= n or n > 2**31 - 1:
            return False, None
        dense = [0.0] * n
        for i, v in zip(idx, vals):
            dense[i] = v
        return True, dense
    m = _LEGACY.fullmatch(line)
    if m:
        vals = _nums(m.group(2), " ")
        return (_NUM.fullmatch(m.group(1)) is not None and vals is not None), vals
    return False, None


def _random_line(rng):
    def num():
        pick = rng.random()
        if pick < 0.1:
            return "NaN"
        body = rng.choice(["1", "23", "0", "4.5", ".5", "7.", "1e3", "2.5E-2", "9e+1"])
        return rng.choice(["", "", "-", "+"]) + body
    noise = ["", " ", "  ", ",", "+", "-NaN", "+NaN", "e", ".", "x", "N", "a", "\t", "1 ", " 1"]
    n = rng.randint(1, 4)
    vals = [num() for _ in range(n)]
    form = rng.choice(["dense", "sparse", "legacy"])
    if form == "dense":
        line = "(" + num() + "," + rng.choice(["", " "]) + "[" + rng.choice([",", ", "]).join(vals) + "])"
    elif form == "legacy":
        line = num() + "," + " ".join(vals)
    else:
        size = rng.randint(1, 6)
        idx = sorted(rng.sample(range(size + 1), min(n, size + 1)))
        line = ("(" + num() + ",(" + str(size) + ",[" + ",".join(map(str, idx)) + "],["
                + ",".join(vals[:len(idx)]) + "]))")
    if rng.random() < 0.5:
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(noise) + line[pos:]
    return line


def test_decoder_matches_grammar_on_random_lines(spark):
    import random
    rng = random.Random(17)
    lines = sorted({_random_line(rng) for _ in range(4000)})
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r for r in with_decoded_point(df).collect()}
    valid = 0
    for line in lines:
        ok, feats = _reference(line)
        r = got[line]
        assert r.valid == ok, repr(line)
        if ok:
            valid += 1
            assert len(r.features) == len(feats), repr(line)
            assert all(_same(a, b) for a, b in zip(r.features, feats)), repr(line)
    assert 0.2 * len(lines) < valid < 0.9 * len(lines)


def test_long_sparse_lines_take_time_by_their_length(spark):
    import time
    n = 20_000
    line = f"(1.0,({2 * n},[{','.join(str(2 * k) for k in range(n))}],[{','.join(f'{k}.5' for k in range(n))}]))"
    start = time.monotonic()
    row = with_decoded_point(spark.createDataFrame([(line,)], "line string")).first()
    assert row.valid and row.features == [x for k in range(n) for x in (k + 0.5, 0.0)]
    assert time.monotonic() - start < 30
