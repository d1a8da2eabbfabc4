"""Feeds, online replays and the live streaming jobs.

The live jobs read real files from a scratch folder; a replay over a feed
table holding the same lines must give the same models."""

import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlearn.operators.linear import descend
from sensorlearn.plans import online as on
from sensorlearn.sources import feeds as fd

FEED_SCHEMA = ("line_id long, stream string, file_name string, modified timestamp, "
               "line_no int, line string")
START = fd.STREAM_START


def _t(seconds):
    return START + timedelta(seconds=seconds)


def test_paired_microbatches_and_preexisting(spark):
    # Feed rows made up for the test.
    rows = [
        (1, "train", "train/a.txt", _t(-600), 0, "(1.0,[1.0])"),
        (2, "train", "train/a.txt", _t(-600), 1, "bad"),
        (3, "test", "test/b.txt", _t(0.5), 0, "(1.0,[1.0])"),
        (4, "train", "train/c.txt", _t(1.99), 0, "(1.0,[1.0])"),
        (5, "train", "train/d.txt", _t(2.0), 0, "(1.0,[1.0])"),
        (6, "test", "test/e.txt", _t(9.0), 0, ""),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = {r.batch: r for r in fd.paired_microbatches(feed, "x").collect()}
    assert sorted(got) == [1, 2, 5]
    assert (got[1].train_files, got[1].test_files, got[1].train_lines, got[1].test_lines) == (2, 1, 3, 1)
    assert (got[2].train_files, got[5].test_lines) == (1, 1)
    pre = fd.preexisting_files(feed, "x").collect()
    assert [(p.file_name, p.lines) for p in pre] == [("train/a.txt", 2)]


def _dense(y, xs):
    return "(" + repr(float(y)) + ",[" + ",".join(repr(float(v)) for v in xs) + "])"


def _regression_files(rng, batches, width):
    """Per batch: training and test lines (made up for the test)."""
    out = []
    for b in range(batches):
        train = [_dense(rng.uniform(0, 10), rng.uniform(0, 10, width)) for _ in range(rng.integers(0, 6))]
        if b == 1:
            train = []
        test = [_dense(rng.uniform(0, 10), rng.uniform(0, 10, width)) for _ in range(rng.integers(1, 4))]
        test.append("not a point")
        out.append((train + ["(1.0,[1.0])"], test))
    return out


def _write_files(folder, batches):
    """Write one train and one test file per batch with increasing times,
    and return the equivalent feed rows (batch k's files fall in batch k)."""
    return _write_files_from(folder, batches, 1, 0)


def _run(job, folder, checkpoint):
    q = job.start(f"{folder}/train", f"{folder}/test", checkpoint, available_now=True,
                  max_files_per_trigger=1)
    q.awaitTermination(300)


def _write_files_from(folder, batches, first, lid0):
    """Files of batches ``first`` onwards; feed rows get ids from ``lid0``."""
    rows = []
    lid = lid0
    for k in range(first, len(batches) + 1):
        train, test = batches[k - 1]
        when = _t((k - 1) * 2 + 0.5)
        for role, lines in (("train", train), ("test", test)):
            name = f"{role}/f{k:03d}.txt"
            path = os.path.join(folder, name)
            with open(path, "w") as fh:
                fh.write("\n".join(lines) + "\n")
            stamp = when.timestamp()
            os.utime(path, (stamp, stamp))
            for i, line in enumerate(lines):
                rows.append((lid, role, name, when, i, line))
                lid += 1
    return rows


def test_online_linear_replay_matches_direct_fold(spark):
    rng = np.random.default_rng(9)
    width = 4
    rows = []
    per_batch = {}
    lid = 0
    for b in (1, 2, 4):
        pts = [(float(rng.uniform(0, 5)), [float(v) for v in rng.uniform(0, 5, width)])
               for _ in range(5)]
        per_batch[b] = pts
        for i, (y, x) in enumerate(pts):
            rows.append((lid, "train", f"train/{b}.txt", _t((b - 1) * 2 + 1), i, _dense(y, x)))
            lid += 1
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = {r.batch: r for r in on.online_linear_models(feed, 10, 0.01, width).collect()}
    w, b0 = np.zeros(width), 0.0
    for b in (1, 2, 4):
        x = np.array([p[1] for p in per_batch[b]])
        y = np.array([p[0] for p in per_batch[b]])
        u = np.c_[x, np.ones(len(y)), y]
        _, th = descend(u.T @ u, [10], [0.01], theta0=np.append(w, 1.0))
        assert list(got[b].weights_before) == pytest.approx(list(w))
        assert got[b].intercept_before == pytest.approx(b0)
        w, b0 = th[0][:-1], th[0][-1]
        assert list(got[b].weights) == pytest.approx(list(w), rel=1e-9)
        assert got[b].intercept == pytest.approx(b0, rel=1e-9)


def test_model_quality_views(spark):
    rng = np.random.default_rng(12)
    rows = []
    tests = {}
    lid = 0
    for b in (1, 2):
        for i in range(6):
            v = rng.normal(size=2) * 3
            rows.append((lid, "train", f"train/{b}.txt", _t((b - 1) * 2 + 1), i,
                         "[" + ",".join(repr(float(c)) for c in v) + "]"))
            lid += 1
        for i in range(3):
            v = rng.normal(size=2)
            tests.setdefault(b, []).append(v)
            rows.append((lid, "test", f"test/{b}.txt", _t((b - 1) * 2 + 1), i, _dense(float(i), v)))
            lid += 1
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    seeds = spark.createDataFrame([(0, [0.0, 0.0], 0.0), (1, [2.0, 2.0], 0.0)],
                                  "cluster int, center array<double>, weight double")
    models = on.online_kmeans_models(feed, seeds, width=2)
    inertia = {r.batch: r for r in on.kmeans_inertia_by_batch(feed, models, width=2).collect()}
    centers = {}
    for r in models.collect():
        centers.setdefault(r.batch, {})[r.cluster] = np.array(r.center)
    for b in (1, 2):
        cs = np.vstack([centers[b][0], centers[b][1]])
        d = [min(((t - c) ** 2).sum() for c in cs) for t in tests[b]]
        assert inertia[b].test_points == 3
        assert inertia[b].inertia == pytest.approx(sum(d))

    scored = spark.createDataFrame(
        [(1, 1, 1.0, 1.0), (2, 1, 0.0, 1.0), (3, 1, 0.0, 0.0), (4, 1, 1.0, 0.0), (5, 1, 2.0, 0.0)],
        "line_id long, batch long, label double, class double")
    c = on.logistic_confusion_by_batch(scored).first()
    assert (c.true_pos, c.false_pos, c.true_neg, c.false_neg, c.other_labels) == (1, 1, 1, 1, 1)


def test_online_linear_weight_drift(spark):
    models = spark.createDataFrame(
        [(1, 3, [0.0, 0.0], [3.0, 4.0], 0.0, 1.5), (2, 0, [3.0, 4.0], [3.0, 4.0], 1.5, 1.5)],
        "batch long, points long, weights_before array<double>, weights array<double>, "
        "intercept_before double, intercept double")
    got = {r.batch: r for r in on.online_linear_weight_drift(models).collect()}
    assert got[1].weight_drift == 5.0 and got[1].intercept_change == 1.5
    assert got[2].weight_drift == 0.0 and got[2].intercept_change == 0.0
