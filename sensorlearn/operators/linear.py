"""Least-squares linear models fitted by gradient descent.

The schedule: with ``z = [x, 1]`` and ``θ = [weights, intercept]``,

    θ_0 = [0, ..., 0, 1]
    θ_t = θ_(t-1) - (s / sqrt(t)) * mean((θ_(t-1) · z - y) * z),   t = 1 ... i

stopping after step ``t >= 2`` once ``|θ_t - θ_(t-1)| < tol * max(|θ_t|, 1)``
(Euclidean norms, ``tol = 0.001``).  No feature scaling, no penalty.  Too
large a step overflows to infinite or NaN values without error.

The data are touched once: the moments of each dataset (see
``operators.moments``) give the exact full-batch gradient ``(A θ - c) / n``.
The recurrence then runs on executors for all grid points of a dataset at
once, as one matrix product per iteration.  Grids are cut into chunks so a
huge grid is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fold import Total
from .moments import packed_moments, unpack

TOLERANCE = 1e-3
#: A fit that was larger than its result by this factor has lost its last digits.
UNSTABLE = 1e6
DEFAULT_CHUNK = 1024


def descend(a: np.ndarray, iterations, steps, theta0: np.ndarray | None = None,
            tol: float = TOLERANCE, with_peak: bool = False):
    """Run the schedule for many (i, s) pairs on one moment matrix ``a``.

    Returns ``(iterations_run, thetas)`` with ``thetas`` of shape
    ``(len(pairs), d + 1)``, the last entry being the intercept.  With
    ``with_peak`` it also returns the largest ``|θ_t|`` each run reached: a
    run whose peak is far above its final size has amplified rounding on the
    way, so its last digits depend on summation order."""
    iterations = np.asarray(iterations, dtype=np.int64)
    steps = np.asarray(steps, dtype=np.float64)
    dim = a.shape[0]
    d = dim - 2
    count = len(iterations)
    if theta0 is None:
        theta0 = np.zeros(d + 1)
        theta0[d] = 1.0
    theta = np.tile(np.asarray(theta0, dtype=np.float64)[:, None], (1, count))
    runs = np.zeros(count, dtype=np.int64)
    peak = np.linalg.norm(theta, axis=0)
    n = a[d, d]
    if count == 0 or n <= 0:
        return (runs, theta.T.copy(), peak) if with_peak else (runs, theta.T.copy())
    gram = a[: d + 1, : d + 1] / n
    zy = a[: d + 1, d + 1] / n
    active = iterations >= 1
    with np.errstate(all="ignore"):
        for t in range(1, int(iterations.max(initial=0)) + 1):
            live = np.flatnonzero(active & (iterations >= t))
            if live.size == 0:
                break
            old = theta[:, live]
            grad = gram @ old - zy[:, None]
            new = old - (steps[live] / np.sqrt(t))[None, :] * grad
            theta[:, live] = new
            runs[live] = t
            size = np.linalg.norm(new, axis=0)
            peak[live] = np.fmax(peak[live], size)
            if t >= 2:
                diff = np.linalg.norm(new - old, axis=0)
                done = diff < tol * np.maximum(size, 1.0)
                active[live[done]] = False
    return (runs, theta.T.copy(), peak) if with_peak else (runs, theta.T.copy())


class OnlineLinearLearner:
    """Linear models before and after every batch, for :func:`operators.fold.fold_batches`.

    Each batch continues from the weights before it; the intercept restarts at 1.
    The state holds the weights, the intercept and the points learned so far."""

    schema = ("batch long, points long, nlp_before long, nlp long, iterations_run int, "
              "intercept_before double, weights_before array<double>, intercept double, weights array<double>")

    def __init__(self, iterations: int, step: float):
        self.iterations, self.step = iterations, step

    def learn(self, state: np.ndarray, batch: int, points: int, total: Total) -> tuple[np.ndarray, pd.DataFrame]:
        weights, intercept, nlp, runs = state[:-2], state[-2], int(state[-1]), 0
        theta = state[:-1]
        if points:
            def moments(y, x):
                u = np.c_[x, np.ones(len(y)), y]
                with np.errstate(all="ignore"):
                    return u.T @ u
            a = total(moments).reshape(len(weights) + 2, -1)
            steps, thetas = descend(a, [self.iterations], [self.step], theta0=np.append(weights, 1.0))
            runs, theta = int(steps[0]), thetas[0]
        return np.append(theta, nlp + points), pd.DataFrame({
            "batch": [batch], "points": [points], "nlp_before": [nlp], "nlp": [nlp + points], "iterations_run": [runs],
            "intercept_before": [intercept], "weights_before": [weights], "intercept": [theta[-1]], "weights": [theta[:-1]]})


def _fit_groups(keys, ids, tol):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        grid = pd.DataFrame(list(row["_grid"]))
        w = int(row["w_dim"])
        if row["dim"] is None or pd.isna(row["dim"]):
            a = np.zeros((w + 2, w + 2))
        else:
            a = unpack(int(row["dim"]), row["tri"])
        runs, thetas, peak = descend(a, grid["i"].to_numpy(), grid["s"].to_numpy(), tol=tol, with_peak=True)
        out = {k: [row[k]] * len(grid) for k in keys} | {c: grid[c].to_numpy() for c in ids}
        out["i"] = grid["i"].to_numpy().astype(np.int32)
        out["s"] = grid["s"].to_numpy()
        out["iterations_run"] = runs.astype(np.int32)
        out["intercept"] = thetas[:, -1]
        out["weights"] = [t[:-1] for t in thetas]
        with np.errstate(all="ignore"):
            out["stable"] = peak <= UNSTABLE * np.maximum(np.linalg.norm(thetas, axis=1), 1.0)
        return pd.DataFrame(out)
    return fit


def fit_grid(points: DataFrame, grid: DataFrame, keys: list[str], ids: list[str],
             width: Column | str = "w", chunk_size: int = DEFAULT_CHUNK,
             tol: float = TOLERANCE, sizes: DataFrame | None = None) -> DataFrame:
    """Fit one model per grid row.

    ``points`` holds the training points (``keys``, ``label``,
    ``features``); ``grid`` holds ``keys``, the id columns ``ids``, ``i``
    and ``s`` (plus the model width ``width`` when it is not a key).  A
    group without points keeps the starting model.  Result: ``keys``,
    ``ids``, ``i``, ``s``, ``iterations_run``, ``intercept``, ``weights`` and
    ``stable``: false if the model was ``UNSTABLE`` times its size on the way.
    ``sizes`` (``keys``, lines) bounds the points of a group, which are counted without it."""
    width = F.col(width) if isinstance(width, str) else width
    moments = packed_moments(points, keys, sizes)
    fit_ids = [c for c in ids if c not in keys]
    hashed = F.xxhash64(*[F.col(c) for c in fit_ids], F.col("i"), F.col("s"))
    cuts = grid.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(chunk_size)).alias("_chunks"))
    staged = (grid.join(cuts, keys)
              .withColumn("w_dim", width.cast("int"))
              .withColumn("_chunk", F.pmod(hashed, F.col("_chunks"))))
    grid_struct = F.struct(*[F.col(c) for c in ids if c not in keys], F.col("i").cast("int").alias("i"),
                           F.col("s").cast("double").alias("s"))
    chunks = staged.groupBy(*keys, "_chunk").agg(
        F.first("w_dim").alias("w_dim"), F.collect_list(grid_struct).alias("_grid"))
    # Chunk rows are small in bytes but each carries a whole descent, so
    # they are spread over all cores explicitly (adaptive execution would
    # otherwise pack them into a few tasks by size).
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    joined = chunks.join(moments, keys, "left").repartition(parallelism, *keys, "_chunk")
    schema_fields = [grid.schema[k] for k in keys] + [grid.schema[c] for c in ids if c not in keys]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema_fields]
                       + ["i int", "s double", "iterations_run int", "intercept double",
                          "weights array<double>", "stable boolean"])
    return joined.groupBy(*keys, "_chunk").applyInPandas(_fit_groups(keys, fit_ids, tol), schema)


def dot(weights: Column | str, features: Column | str) -> Column:
    """``weights · features`` (NULL if the lengths differ)."""
    weights = F.col(weights) if isinstance(weights, str) else weights
    features = F.col(features) if isinstance(features, str) else features
    products = F.zip_with(weights, features, lambda a, b: a * b)
    return F.when(F.size(weights) == F.size(features),
                  F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v))


def predict(weights: Column | str = "weights", intercept: Column | str = "intercept",
            features: Column | str = "features") -> Column:
    """``p = weights · features + intercept``."""
    intercept = F.col(intercept) if isinstance(intercept, str) else intercept
    return dot(weights, features) + intercept


def sampled_steps(iterations: int, fraction: float, seed: int = 42) -> Column:
    """The steps ``t`` whose mini-batch holds a point: those for which the first
    8 hex digits of the MD5 of ``<line_id>:<t>:<seed>``, as a number, are below
    ``fraction`` of their range.  The sample depends on the data alone, not on partitioning."""
    text = lambda t: F.concat_ws(":", F.col("line_id").cast("string"), t.cast("string"), F.lit(str(seed)))
    drawn = lambda t: F.conv(F.substring(F.md5(text(t).cast("binary")), 1, 8), 16, 10).cast("double")
    return F.filter(F.sequence(F.lit(1), F.lit(int(iterations))), lambda t: drawn(t) < F.lit(float(fraction) * 2 ** 32))


def sampled_points(points: DataFrame, iterations: int, fraction: float, seed: int = 42) -> DataFrame:
    """Copies of the points tagged with the steps ``t`` whose mini-batch holds them."""
    return points.withColumn("t", F.explode(sampled_steps(iterations, fraction, seed)))


def _sampled_fit(keys, iterations, step, tol):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        w = int(pdf["w_dim"].iloc[0])
        theta = np.zeros(w + 1)
        theta[w] = 1.0
        by_t = {int(r.t): unpack(int(r.dim), r.tri) for r in pdf.itertuples() if not pd.isna(r.t)}
        runs = 0
        with np.errstate(all="ignore"):
            for t in range(1, iterations + 1):
                a = by_t.get(t)
                if a is None or a[w, w] <= 0:
                    continue
                n = a[w, w]
                grad = (a[: w + 1, : w + 1] @ theta - a[: w + 1, w + 1]) / n
                new = theta - step / np.sqrt(t) * grad
                runs += 1
                converged = (runs >= 2 and np.linalg.norm(new - theta)
                             < tol * max(np.linalg.norm(new), 1.0))
                theta = new
                if converged:
                    break
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update(iterations_run=[runs], intercept=[theta[w]], weights=[theta[:w]])
        return pd.DataFrame(out)
    return fit


def fit_sampled(points: DataFrame, datasets: DataFrame, keys: list[str], iterations: int,
                step: float, fraction: float, seed: int = 42, width: str = "w",
                tol: float = TOLERANCE, sizes: DataFrame | None = None) -> DataFrame:
    """The schedule where step ``t`` averages over its own mini-batch of
    the points; a step with an empty mini-batch makes no update.  One model
    per row of ``datasets``.  ``sizes`` is that of ``fit_grid``."""
    sampled = points.withColumn("t", sampled_steps(iterations, fraction, seed))
    moments = packed_moments(sampled, keys, sizes, sets="t")
    staged = datasets.select(*keys, F.col(width).cast("int").alias("w_dim")).join(moments, keys, "left")
    schema_fields = [datasets.schema[k] for k in keys]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema_fields]
                       + ["iterations_run int", "intercept double", "weights array<double>"])
    return staged.groupBy(*keys).applyInPandas(_sampled_fit(keys, iterations, step, tol), schema)


# DuckDB form of the same schedule, computed the direct way (a recursive
# query with one per-point gradient pass per step), used as an independent
# statement of what the fits return.  ``grid`` has the key columns, ``i``
# and ``s``; ``train`` has the key columns, ``y`` and ``z = [x, 1]``.
def duck_descent_sql(train: str, grid: str, keys: list[str], tol: float = TOLERANCE) -> str:
    k = ", ".join(keys)
    fk = ", ".join(f"f.{c}" for c in keys)
    on = " AND ".join(f"tr.{c} = f.{c}" for c in ("exp", "w"))
    return f"""
fit_cnt AS (SELECT exp, w, count(*) AS n FROM ({train}) GROUP BY exp, w),
fit({k}, i, s, t, theta, done) AS (
  SELECT {k}, i, s, 0, list_append(list_transform(range(w), lambda j: 0.0::DOUBLE), 1.0::DOUBLE),
         coalesce(fit_cnt.n, 0) = 0 OR i <= 0
  FROM ({grid}) g LEFT JOIN fit_cnt USING (exp, w)
  UNION ALL
  SELECT {k}, i, s, t, theta_new,
         t >= i OR (t >= 2 AND sqrt(list_sum(list_transform(list_zip(theta_new, theta_old),
                                                            lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < {tol} * greatest(sqrt(list_sum(list_transform(theta_new, lambda v: v * v))), 1.0))
  FROM (
    SELECT {k}, i, s, t, theta_old,
           list_transform(list_zip(theta_old, grad), lambda p: p[1] - (s / sqrt(t)) * p[2]) AS theta_new
    FROM (
      SELECT {k}, i, s, t, theta_old, list(g ORDER BY j) AS grad FROM (
        SELECT {fk}, f.i, f.s, f.t + 1 AS t, f.theta AS theta_old, j,
               avg((list_dot_product(f.theta, tr.z) - tr.y) * tr.z[j + 1]) AS g
        FROM fit f JOIN ({train}) tr ON {on},
             (SELECT unnest(range(0, 100000)) AS j) jj
        WHERE NOT f.done AND j <= f.w
        GROUP BY {fk}, f.i, f.s, f.t, f.theta, j)
      GROUP BY {k}, i, s, t, theta_old))
),
fitted AS (SELECT {k}, i, s, t::INTEGER AS iterations_run, theta FROM fit WHERE done)"""
