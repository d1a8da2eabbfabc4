"""Learning rules against hand-checked values and brute-force versions."""

import numpy as np
import pytest
from sensorlearn.operators.linear import descend

X = np.array([[1, 2, 3], [2, 3, 4], [3, 4, 5], [4, 5, 6]], float)
Y = np.array([4, 5, 6, 7], float)


def moments(x, y):
    u = np.c_[x, np.ones(len(y)), y]
    return u.T @ u


def direct_descent(x, y, i, s, theta=None, tol=1e-3):
    """Per-point gradient descent, written the plain way."""
    z = np.c_[x, np.ones(len(y))]
    th = np.zeros(z.shape[1]) if theta is None else np.asarray(theta, float).copy()
    if theta is None:
        th[-1] = 1.0
    runs = 0
    for t in range(1, i + 1):
        grad = sum((th @ zz - yy) * zz for zz, yy in zip(z, y)) / len(y)
        new = th - s / np.sqrt(t) * grad
        runs += 1
        stop = runs >= 2 and np.linalg.norm(new - th) < tol * max(np.linalg.norm(new), 1.0)
        th = new
        if stop:
            break
    return runs, th


# Weights, intercept and iterations run for the four training rows above.
LINEAR_CASES = [
    (1, 0.01, 1, [0.125, 0.17, 0.215], 1.045),
    (2, 0.01, 2, [0.1749394164, 0.2381827714, 0.3014261263], 1.063243355),
    (10, 0.01, 10, [0.2636156589, 0.3610177553, 0.4584198517], 1.097402096),
    (100, 0.01, 24, [0.2796066154, 0.3855685214, 0.4915304275], 1.105961906),
    (10, 0.02, 8, [0.2834789478, 0.3910733203, 0.4986676928], 1.107594373),
    (100, 1e-9, 2, [2.133883438e-8, 2.902081476e-8, 3.670279514e-8], 1.000000008),
    (10, 1.0, 10, [-2.043058432e12, -2.764384628e12, -3.485710825e12], -7.213261965e11),
]


@pytest.mark.parametrize("i,s,runs,weights,intercept", LINEAR_CASES)
def test_linear_schedule_golden(i, s, runs, weights, intercept):
    r, th = descend(moments(X, Y), [i], [s])
    assert r[0] == runs
    assert th[0][:3] == pytest.approx(weights, rel=1e-8)
    assert th[0][3] == pytest.approx(intercept, rel=1e-8)


def test_linear_grid_matches_direct_descent():
    rng = np.random.default_rng(5)
    x = rng.normal(50, 20, size=(40, 6))
    y = x @ rng.normal(0.2, 0.1, 6) + rng.normal(0, 1, 40)
    grid = [(i, s) for i in (1, 3, 10, 50) for s in (1e-7, 1e-5, 1e-4)]
    r, th = descend(moments(x, y), [g[0] for g in grid], [g[1] for g in grid])
    for (i, s), rr, tt in zip(grid, r, th):
        dr, dt = direct_descent(x, y, i, s)
        assert rr == dr
        assert tt == pytest.approx(dt, rel=1e-9, abs=1e-12)


def test_linear_without_points_keeps_start():
    r, th = descend(np.zeros((5, 5)), [10], [0.1])
    assert r[0] == 0 and list(th[0]) == [0, 0, 0, 1]


def test_online_linear_warm_start():
    # Batch 1 is the four training rows, batch 2 the two test rows; the
    # intercept restarts at 1 on every batch.
    r1, th1 = descend(moments(X, Y), [10], [0.01], theta0=np.array([0, 0, 0, 1.0]))
    assert th1[0] == pytest.approx([0.2636156589, 0.3610177553, 0.4584198517, 1.0974020964], rel=1e-8)
    x2 = np.array([[5, 6, 7], [6, 7, 8]], float)
    y2 = np.array([8, 9], float)
    start = np.append(th1[0][:3], 1.0)
    _, th2 = descend(moments(x2, y2), [10], [0.01], theta0=start)
    assert th2[0] == pytest.approx([0.2746252951, 0.3741423347, 0.4736593743, 1.0021149432], rel=1e-8)


def _batches(spark, rng, sizes, width):
    """Points of several batches, made up for the test, and all batch numbers."""
    rows, lid = [], 0
    for batch, n in sizes.items():
        for _ in range(n):
            x = rng.normal(size=width)
            rows.append((lid, batch, float(x.sum() > 0), [float(v) for v in x]))
            lid += 1
    return (spark.createDataFrame(rows, "line_id long, batch long, label double, features array<double>"),
            spark.createDataFrame([(b,) for b in sizes], "batch long"))


SIZES = {1: 3, 2: 0, 3: 90, 5: 2, 6: 40, 7: 0, 9: 1}


def _points_df(spark, rng, n, w):
    x = rng.normal(10, 3, size=(n, w))
    y = x @ rng.normal(0.3, 0.1, w) + rng.normal(0, 0.5, n)
    rows = [(i, "a", w, float(yy), [float(v) for v in xx]) for i, (xx, yy) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "line_id long, exp string, w int, label double, features array<double>")


def test_sampled_fit_full_fraction_is_the_full_fit(spark):
    from sensorlearn.operators.linear import fit_sampled
    pts = _points_df(spark, np.random.default_rng(21), 60, 3)
    ds = pts.select("exp", "w").distinct()
    got = fit_sampled(pts, ds, ["exp", "w"], 10, 1e-3, 1.0).first()
    rows = pts.collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    u = np.c_[x, np.ones(len(y)), y]
    r, th = descend(u.T @ u, [10], [1e-3])
    assert got.iterations_run == r[0]
    assert list(got.weights) + [got.intercept] == pytest.approx(list(th[0]), rel=1e-9)


def test_sampled_fit_matches_direct_descent_on_its_samples(spark):
    from sensorlearn.operators.linear import fit_sampled, sampled_points
    pts = _points_df(spark, np.random.default_rng(22), 80, 2)
    ds = pts.select("exp", "w").distinct()
    got = fit_sampled(pts, ds, ["exp", "w"], 8, 1e-3, 0.5, seed=7).first()
    again = fit_sampled(pts, ds, ["exp", "w"], 8, 1e-3, 0.5, seed=7).first()
    assert list(got.weights) == list(again.weights)
    samples = {}
    for r in sampled_points(pts, 8, 0.5, seed=7).collect():
        samples.setdefault(r.t, []).append(r)
    assert 0 < sum(len(v) for v in samples.values()) < 8 * 80
    th = np.array([0.0, 0.0, 1.0])
    runs = 0
    for t in range(1, 9):
        batch = samples.get(t, [])
        if not batch:
            continue
        z = np.array([[*r.features, 1.0] for r in batch])
        y = np.array([r.label for r in batch])
        new = th - 1e-3 / np.sqrt(t) * ((z @ th - y)[:, None] * z).mean(axis=0)
        runs += 1
        stop = runs >= 2 and np.linalg.norm(new - th) < 1e-3 * max(np.linalg.norm(new), 1.0)
        th = new
        if stop:
            break
    assert got.iterations_run == runs
    assert list(got.weights) + [got.intercept] == pytest.approx(list(th), rel=1e-9)
