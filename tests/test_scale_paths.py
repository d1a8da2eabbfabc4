"""The paths that only large inputs take, forced on small ones: wide
windows, partial moments flushed under a small memory budget, model joins
above the broadcast limit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlearn.operators.linear import descend, fit_grid, predict
from sensorlearn.operators.moments import moment_entries, packed_moments, unpack
from sensorlearn.operators.scoring import join_models


def _points(spark, rng, groups, n, w):
    rows = []
    lid = 0
    for g in groups:
        x = rng.normal(5, 2, size=(n, w))
        y = x @ rng.normal(0.01, 0.01, w) + rng.normal(0, 0.1, n)
        for xx, yy in zip(x, y):
            rows.append((lid, g, w, float(yy), [float(v) for v in xx]))
            lid += 1
    return spark.createDataFrame(rows, "line_id long, exp string, w int, label double, features array<double>")


def test_wide_window_fit(spark):
    rng = np.random.default_rng(31)
    w = 1080
    pts = _points(spark, rng, ["wide"], 150, w).repartition(4)
    grid = spark.createDataFrame([("wide", w, 1, 5, 1e-7), ("wide", w, 2, 20, 1e-8)],
                                 "exp string, w int, k int, i int, s double")
    got = {r.k: r for r in fit_grid(pts, grid, ["exp", "w"], ["k"]).collect()}
    rows = pts.collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    u = np.c_[x, np.ones(len(y)), y]
    runs, th = descend(u.T @ u, [5, 20], [1e-7, 1e-8])
    for j, k in enumerate((1, 2)):
        assert got[k].iterations_run == runs[j]
        assert len(got[k].weights) == w
        assert list(got[k].weights) + [got[k].intercept] == pytest.approx(list(th[j]), rel=1e-9)


def test_moments_flush_under_small_budget(spark):
    rng = np.random.default_rng(32)
    pts = _points(spark, rng, ["a", "b", "c"], 200, 6).repartition(3)
    small = moment_entries(pts, ["exp", "w"], budget_bytes=1)
    large = moment_entries(pts, ["exp", "w"])
    a = {(r.exp, r.r, r.c): r.v for r in small.collect()}
    b = {(r.exp, r.r, r.c): r.v for r in large.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)
    packed = {r.exp: unpack(r.dim, r.tri) for r in packed_moments(pts, ["exp", "w"]).collect()}
    rows = [r for r in pts.collect() if r.exp == "b"]
    u = np.array([[*r.features, 1.0, r.label] for r in rows])
    assert packed["b"] == pytest.approx(u.T @ u, rel=1e-12)


def test_mixed_groups_make_one_matrix_each(spark, monkeypatch):
    from sensorlearn.operators import moments
    made = spark.sparkContext.accumulator(0)
    partial = moments._partial_moments

    def counted(*args):
        def run(batches):
            for batch in partial(*args)(batches):
                made.add(batch.num_rows)
                yield batch
        return run
    monkeypatch.setattr(moments, "_partial_moments", counted)
    rng = np.random.default_rng(34)
    groups = [f"g{k}" for k in range(40)]
    pts = _points(spark, rng, groups, 12, 5).repartition(12)  # every partition has rows of nearly every group
    got = {r.exp: unpack(r.dim, r.tri) for r in packed_moments(pts, ["exp", "w"]).collect()}
    assert made.value == len(groups) == len(got)
    u = np.array([[*r.features, 1.0, r.label] for r in pts.collect() if r.exp == "g7"])
    assert got["g7"] == pytest.approx(u.T @ u, rel=1e-12)
    monkeypatch.setattr(moments, "PART_NUMBERS", 20)
    cut = {r.exp: unpack(r.dim, r.tri) for r in packed_moments(pts, ["exp", "w"]).collect()}
    assert all(cut[g] == pytest.approx(got[g], rel=1e-12) for g in groups)


def test_salted_join_equals_broadcast_join(spark):
    rng = np.random.default_rng(33)
    # One hot group holds most points.
    pts = _points(spark, rng, ["hot"] * 1, 400, 3).unionByName(_points(spark, rng, ["cold"], 20, 3)
                                                               .withColumn("line_id", F.col("line_id") + 10_000))
    models = spark.createDataFrame(
        [("hot", 3, 0, 0.5, [0.1, 0.2, 0.3]), ("hot", 3, 1, 0.0, [1.0, 0.0, 0.0]),
         ("cold", 3, 0, 1.0, [0.0, 0.0, 1.0])],
        "exp string, w int, k int, intercept double, weights array<double>")
    p = predict("weights", "intercept", "features")
    small = join_models(pts, models, ["exp", "w"]).select("line_id", "k", p.alias("p")).collect()
    salted = join_models(pts, models, ["exp", "w"], broadcast_limit=0, salt_buckets=7).select(
        "line_id", "k", p.alias("p")).collect()
    assert sorted(small) == sorted(salted)
    assert len(salted) == 400 * 2 + 20


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    from sensorlearn.operators.ranking import sequence_number
    df = spark.range(0, 20000, 1, 7).selectExpr("id % 3 as g", "id * 7919 % 20011 as o")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = sequence_number(df, ["g"], ["o"], partitions=16).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = {}
    for g in range(3):
        for n, o in enumerate(sorted(i * 7919 % 20011 for i in range(20000) if i % 3 == g), 1):
            want[g, o] = n
    assert {(r["g"], r["o"]): r["seq"] for r in ranks} == want


def test_large_plans_expand_in_pieces(spark):
    from pyspark.sql import functions as F

    from sensorlearn.operators.grid import parameter_grid
    plans = spark.createDataFrame([(1, None, None, [10, 10, None], 0.0, 0.25, 1e-6, 1.0)], "plan_id long, exp string, w int, "
                                  "iterations array<int>, step_from double, step_to double, step_by double, batch_fraction double")
    grid = parameter_grid(plans)
    assert grid.agg(F.count("*"), F.countDistinct("k"), F.min("k"), F.max("k"), F.max("s")).first()[:] == (250001, 250001, 0, 250000, 0.25)


def test_profile_does_not_shuffle_whole_lines(spark):
    from sensorlearn.plans.quality import dataset_profile
    path = "exp_a/w_0003/pre_test/part-00000.txt"
    lines = spark.createDataFrame([(k, path, k, text) for k, text in enumerate(["(1.0,[1.0,2.0,3.0])"] * 2 + ["no point", None])],
                                  "line_id long, file_path string, line_no long, line string")
    found = dataset_profile(lines)
    dealt = [x for x in found._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning" in x]
    assert dealt and not any(", line#" in x for x in dealt)
    assert found.select("lines", "points", "bad", "distinct_lines").first()[:] == (4, 2, 2, 2)
