"""Jobs against the DuckDB statements that state their results."""

import math
import os

import duckdb
import pytest

from sensorlearn import jobs
from sensorlearn.sql import oracles

TABLES = ["point_lines", "study_plans", "regression_feed", "class_feed", "vector_feed", "kmeans_seeds"]


def _plain(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    """Sort key from the non-float fields (floats may differ in last bits)."""
    return repr(tuple(None if isinstance(v, float) or (isinstance(v, tuple) and v
                                                        and isinstance(v[0], float)) else v
                      for v in row))


def _same(a, b, rel=1e-6):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b)) + 1e-12
    return a == b


def _match(got, want):
    got = sorted((tuple(_plain(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_plain(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(oracles()))
def test_job_matches_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(oracles()[name])
    want_cols = rel.columns
    want = rel.fetchall()
    got_df = getattr(jobs, name)(spark, folder)
    assert got_df.columns == want_cols
    _match([tuple(r) for r in got_df.collect()], want)


def test_window_sweep_matches_direct_recurrence_sql(spark, folder):
    """The sweep against the DuckDB statement that fits every grid point by
    the per-point recurrence.  Runs whose iterates peaked at least 1e6 times
    above their final size amplify rounding on the way, so there the two
    summation orders are compared at 10 %; everything else at 1e-6."""
    import numpy as np

    from sensorlearn.operators.linear import descend
    from sensorlearn.plans.study import WINDOW_SWEEP_STUDY_SQL
    from sensorlearn.sources import datasets as ds

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = {r[:3] + r[4:6]: r for r in con.sql(WINDOW_SWEEP_STUDY_SQL).fetchall()}
    got = {(r.exp, r.w, r.plan_id, r.i, r.k): r for r in jobs.window_sweep_study(spark, folder).collect()}
    assert set(got) == set(want)
    lines = jobs.table(spark, folder, "point_lines")
    train = {}
    for r in ds.kept_points(lines).filter("role = 'pre_training'").collect():
        train.setdefault((r.exp, r.w), []).append((r.label, r.features))
    loose = 0
    for key, row in got.items():
        ref = want[key]
        pairs = [(row.re_1, ref[7]), (row.mre, ref[8])]
        if all(_same(a, b) for a, b in pairs):
            continue
        pts = train[key[:2]]
        u = np.array([[*f, 1.0, y] for y, f in pts])
        _, th, peak = descend(u.T @ u, [row.i], [row.s], with_peak=True)
        assert peak[0] >= 1e6 * max(np.linalg.norm(th[0]), 1.0), (key, pairs)
        assert all(_same(a, b, rel=0.1) for a, b in pairs), (key, pairs)
        loose += 1
    assert loose <= max(1, len(got) // 100)
