"""Study jobs on a small line table built here, against a brute-force
Python version of the same rules."""

import math
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from sensorlearn.operators.grid import parameter_grid
from sensorlearn.operators.ranking import sequence_number
from sensorlearn.plans import quality as qa
from sensorlearn.plans import study as st
from sensorlearn.sources import datasets as ds

LINES_SCHEMA = "line_id long, file_path string, line_no long, line string"
PLANS_SCHEMA = ("plan_id long, exp string, w int, iterations array<int>, step_from double, "
                "step_to double, step_by double, batch_fraction double")


def _file(exp, w_label, role):
    return f"exp_{exp}/w_{w_label}/{role}/part-00000-{uuid.uuid4()}.txt"


def build_lines():
    """Three datasets made up for the test; they include damaged, repeated,
    zero-label and NaN rows."""
    rng = np.random.default_rng(11)
    rows = []
    lid = 0

    def add(path, lines):
        nonlocal lid
        for i, text in enumerate(lines):
            rows.append((lid, path, i, text))
            lid += 1

    def series(n, w):
        v = np.round(rng.uniform(1, 60, size=n + w), 2)
        return [(v[j + w], list(v[j:j + w])) for j in range(n)]

    def dense(y, xs):
        return "(" + repr(float(y)) + ",[" + ",".join(repr(float(x)) for x in xs) + "])"

    pts = series(30, 2)
    train = [dense(y, x) for y, x in pts[:20]]
    train += ["", "label,features", "(1.0,[2.0])", "(1.0,[2.0,3.0,4.0])", train[0], train[1]]
    test = [dense(y, x) for y, x in pts[20:]]
    test.insert(0, "(0.0,[1.5,2.5])")
    test.append("(-3.5,[2.0,1.0])")
    add(_file("alpha", "0002", "pre_training"), train[:13])
    add(_file("alpha", "0002", "pre_training").replace("part-00000", "part-00001"), train[13:])
    add(_file("alpha", "0002", "pre_test"), test)
    pts3 = series(25, 10)
    add(_file("beta", "10", "pre_training"), [dense(y, x) for y, x in pts3[:18]]
        + ["(5.0,[1.0,2.0])"])
    add(_file("beta", "10", "pre_test"), [dense(y, x) for y, x in pts3[18:]])
    nan_rows = [dense(y, x) for y, x in series(8, 3)] + ["(NaN,[1.0,2.0,3.0])"]
    add(_file("gamma", "0003", "pre_training"), nan_rows)
    add(_file("gamma", "0003", "pre_test"), ["junk"])
    return rows


PLANS = [
    (1, None, None, [5, 40], 1e-5, 3e-5, 1e-5, 1.0),
    (2, "alpha", None, [3], 1e-9, 1.01e-7, 1e-8, 1.0),
    (3, None, 10, [7], 1e-4, 1e-5, 1e-6, 1.0),     # empty grid
    (4, "nowhere", 2, [5], 1e-5, 1e-5, 1e-6, 1.0),  # no data
    (5, None, 2, [200], 5.0, 5.0, 0.1, 1.0),        # diverges
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame(build_lines(), LINES_SCHEMA)
    plans = spark.createDataFrame(PLANS, PLANS_SCHEMA)
    return lines, plans


def _parse_path(path):
    exp = path.split("/")[0][4:]
    w = int(path.split("/")[1][2:])
    role = path.split("/")[2]
    return exp, w, role


def _kept(rows, decode_rows):
    out = {}
    for lid, path, line_no, line in rows:
        exp, w, role = _parse_path(path)
        d = decode_rows[lid]
        if d.valid and len(d.features) == w:
            out.setdefault((exp, w), {}).setdefault(role, []).append(
                (path, line_no, lid, d.label, list(d.features)))
    for ds_roles in out.values():
        for role in ds_roles:
            ds_roles[role].sort()
    return out


def _re(o, p):
    ae = abs(o - p)
    if o != 0:
        return ae / o
    if math.isnan(ae) or ae == 0:
        return float("nan")
    return float("inf")


def _direct(points, i, s):
    if not points:
        th = np.zeros(0)
        return 0, None
    x = np.array([p[4] for p in points])
    y = np.array([p[3] for p in points])
    z = np.c_[x, np.ones(len(y))]
    th = np.zeros(z.shape[1])
    th[-1] = 1.0
    runs = 0
    with np.errstate(all="ignore"):
        for t in range(1, i + 1):
            grad = ((z @ th - y)[:, None] * z).mean(axis=0)
            new = th - s / math.sqrt(t) * grad
            runs = t
            stop = t >= 2 and np.linalg.norm(new - th) < 1e-3 * max(np.linalg.norm(new), 1.0)
            th = new
            if stop:
                break
    return runs, th


def _close(a, b, rel=1e-6, diverged=False):
    """Equal within ``rel``.  For a diverged fit (coefficients past the
    double range) the moment form and the per-point form overflow at
    slightly different steps, so only "not finite" is compared there."""
    if a is None or b is None:
        return a is None and b is None
    if diverged and not (math.isfinite(a) and math.isfinite(b)):
        return not math.isfinite(a) and not math.isfinite(b)
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return a == pytest.approx(b, rel=rel, abs=1e-12)


def test_scan_and_quarantine_cover_every_line(spark, tables):
    lines, _ = tables
    kept = ds.scan_labeled_points(lines)
    bad = ds.quarantine_bad_lines(lines)
    assert kept.count() + bad.count() == lines.count()
    ids = kept.select("line_id").union(bad.select("line_id"))
    assert ids.distinct().count() == lines.count()
    reasons = {r.reason: r["count"] for r in bad.groupBy("reason").count().collect()}
    assert reasons["undecodable"] == 3 and reasons["wrong_dimension"] == 3


def test_seq_is_input_order(spark, tables):
    lines, _ = tables
    kept = ds.scan_labeled_points(lines).collect()
    by_folder = {}
    for r in kept:
        by_folder.setdefault((r.exp, r.w, r.role), []).append(r)
    for rows in by_folder.values():
        order = sorted(rows, key=lambda r: (r.file_path.encode(), r.line_no))
        assert [r.seq for r in order] == list(range(1, len(rows) + 1))


def test_seq_splits_hot_group(spark):
    # One group holding every row still gets exact ranks over many tasks.
    df = spark.range(5000).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 5000).alias("o"))
    ranked = sequence_number(df, ["g"], ["o"], partitions=8).collect()
    assert sorted((r.o, r.seq) for r in ranked) == [(i, i + 1) for i in range(5000)]


def test_window_sweep_matches_brute_force(spark, tables):
    lines, plans = tables
    rows = [tuple(r) for r in lines.collect()]
    decoded = {r.line_id: r for r in ds.decoded_lines(lines).collect()}
    kept = _kept(rows, decoded)
    grid = {(r.plan_id, r.i, r.k): r.s for r in parameter_grid(plans).collect()}
    got = {(r.exp, r.w, r.plan_id, r.i, r.k): r for r in st.window_sweep_study(lines, plans).collect()}
    expected = 0
    folders = {(_parse_path(p)[0], _parse_path(p)[1]) for _, p, _, _ in rows}
    for exp, w in folders:
        for plan in PLANS:
            pid, pexp, pw = plan[0], plan[1], plan[2]
            if (pexp is not None and pexp != exp) or (pw is not None and pw != w):
                continue
            for (gid, i, k), s in grid.items():
                if gid != pid:
                    continue
                expected += 1
                row = got[(exp, w, pid, i, k)]
                train = kept.get((exp, w), {}).get("pre_training", [])
                test = kept.get((exp, w), {}).get("pre_test", [])
                _, th = _direct(train, i, s)
                if not test:
                    assert row.re_1 is None and row.mre is None
                    continue
                with np.errstate(all="ignore"):
                    p = [float(np.dot(th[:-1], t[4]) + th[-1]) for t in test]
                    res = [_re(t[3], pp) for t, pp in zip(test, p)]
                    mre = float(np.mean(res))
                diverged = not np.all(np.isfinite(th)) or np.abs(th).max() > 1e150
                assert _close(row.re_1, res[0], diverged=diverged), (exp, w, pid, i, k)
                assert _close(row.mre, mre, diverged=diverged), (exp, w, pid, i, k)
    assert expected == len(got)


def test_study_models_and_divergence(spark, tables):
    lines, plans = tables
    models = st.study_models(lines, plans).collect()
    assert all(len(m.weights) == m.w for m in models)
    diverged = st.diverged_configs(lines, plans).collect()
    plan5 = [d for d in diverged if d.plan_id == 5]
    assert plan5 and all(d.exp == "alpha" for d in plan5)
    gamma = [d for d in diverged if d.exp == "gamma"]
    assert all(d.nan_input for d in gamma)


def test_best_config_and_window(spark, tables):
    lines, plans = tables
    sweep = st.window_sweep_study(lines, plans)
    best = st.best_config_per_dataset(sweep).collect()
    rows = sweep.collect()
    for b in best:
        cands = [r for r in rows if r.exp == b.exp and r.w == b.w and r.mre is not None
                 and math.isfinite(r.mre)]
        top = min(cands, key=lambda r: (r.mre, r.s, r.i, r.plan_id))
        assert (b.plan_id, b.i, b.s) == (top.plan_id, top.i, top.s)
    windows = st.best_window_per_experiment(st.best_config_per_dataset(sweep)).collect()
    assert {w.exp for w in windows} == {b.exp for b in best}


def test_parameter_grid_exact_decimal(spark):
    plans = spark.createDataFrame([
        (1, None, None, [10, 10, 20], 1e-9, 1.01e-7, 1e-8, 1.0),
        (2, None, None, [1], 1e-10, 1e-9, 1e-10, 1.0),
        (3, None, None, [1], 2e-7, 1e-7, 1e-8, 1.0),
        (4, None, None, [], 1e-7, 1e-7, 1e-8, 1.0),
        (5, None, None, [3], 0.001, 0.01, 0.003, 1.0),
    ], PLANS_SCHEMA)
    got = parameter_grid(plans).collect()
    counts = {}
    for r in got:
        counts[(r.plan_id, r.i)] = counts.get((r.plan_id, r.i), 0) + 1
    assert counts == {(1, 10): 11, (1, 20): 11, (2, 1): 10, (5, 3): 4}
    s = {(r.plan_id, r.k): r.s for r in got}
    assert s[(1, 10)] == 1.01e-7
    assert s[(2, 9)] == 1e-9
    assert s[(5, 3)] == 0.01


def test_profile_and_duplicates(spark):
    rows = [(0, "exp_a/w_0002/pre_training/f1.txt", 0, "(1.0,[2.0,3.0])"),
            (1, "exp_a/w_0002/pre_training/f1.txt", 1, "(0.0,[2.0,NaN])"),
            (2, "exp_a/w_0002/pre_training/f2.txt", 0, "(1.0,[2.0,3.0])"),
            (3, "exp_a/w_0002/pre_training/f2.txt", 1, "(0.0,[2.0,NaN])"),
            (4, "exp_a/w_0002/pre_training/f3.txt", 0, "(0.0,[2.0,NaN])"),
            (5, "exp_a/w_0002/pre_training/f3.txt", 1, "(1.0,[2.0,3.0])"),
            (6, "exp_a/w_0002/pre_training/f0.txt", 0, "(1.0,[2.0,3.0])"),
            (7, "exp_a/w_0002/pre_training/f0.txt", 1, "(0.0,[2.0,NaN])"),
            (8, "exp_a/w_0002/pre_training/f4.txt", 0, "bad")]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    dups = {r.file_path: r for r in qa.duplicate_files(lines).collect()}
    assert set(dups) == {"exp_a/w_0002/pre_training/f1.txt", "exp_a/w_0002/pre_training/f2.txt"}
    assert all(d.same_as.endswith("f0.txt") and d.lines == 2 for d in dups.values())
    prof = qa.dataset_profile(lines).first()
    assert (prof.lines, prof.points, prof.bad, prof.distinct_lines) == (9, 8, 1, 3)
    assert (prof.zero_labels, prof.nan_points) == (4, 4)
    assert (prof.label_min, prof.label_max, prof.label_mean) == (0.0, 1.0, 0.5)


def test_readable_report_and_summary(spark):
    sweep = spark.createDataFrame([("lux", 3, 101, 10, 0, 1.0, 1e-9, -0.1234567, float("inf")),
                                   ("lux", 3, 101, 10, 1, 1.0, 2e-9, None, float("nan"))],
                                  "exp string, w int, plan_id long, i int, k int, b double, s double, re_1 double, mre double")
    assert sorted(map(tuple, st.format_report(sweep).select("k", "s_text", "re_1_text", "mre_text").collect())) == [
        (0, "0.000000001", "-0.12346", "∞"), (1, "0.000000002", None, "NaN")]
    summary = st.study_summary(sweep.filter("k = 0"))
    assert summary.columns == ["Alpha", "Iteration", "Windows", "Batch", "Relative Error"]
    assert tuple(summary.first()) == (1e-9, 10, 3, 1.0, math.inf)
