"""Parameter grids of a study plan.

A plan names iteration counts and an inclusive range of step sizes
``step_from + k * step_by <= step_to``.  The range is stepped in exact
decimal arithmetic on the shortest decimal spelling of the three doubles,
so ``1e-9 + 10 * 1e-8 = 1.01e-7`` compares exactly, and each step size is
the double nearest to the exact decimal.  The decimal work is a small
vectorised helper per plan row; the grid itself is produced by Spark.
"""

from __future__ import annotations

from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact arithmetic on the decimal spellings of doubles.
_EXACT = Context(prec=800)


def _dec(x: float) -> Decimal:
    return Decimal(repr(float(x)))


@F.pandas_udf(T.LongType())
def step_count(start: pd.Series, stop: pd.Series, by: pd.Series) -> pd.Series:
    """Number of grid steps k = 0, 1, ... with start + k * by <= stop."""
    out = []
    for a, b, c in zip(start, stop, by):
        if pd.isna(a) or pd.isna(b) or pd.isna(c):
            out.append(0)
            continue
        lo, hi, st = _dec(a), _dec(b), _dec(c)
        if lo > hi:
            out.append(0)
        elif st <= 0:
            out.append(1)
        else:
            out.append(int(_EXACT.divide_int(_EXACT.subtract(hi, lo), st)) + 1)
    return pd.Series(out, dtype="int64")


@F.pandas_udf(T.DoubleType())
def step_value(start: pd.Series, by: pd.Series, k: pd.Series) -> pd.Series:
    """The double nearest to start + k * by, computed exactly."""
    return pd.Series([float(_EXACT.add(_dec(a), _EXACT.multiply(Decimal(int(j)), _dec(c))))
                      for a, c, j in zip(start, by, k)], dtype="float64")


#: Steps in each range while a plan is spread over tasks.
PIECES = (100_000_000, 10_000, 1)


def parameter_grid(plans: DataFrame) -> DataFrame:
    """One row per plan, distinct iteration count ``i`` and step index
    ``k``: ``plan_id, i, k, s, b``."""
    counted = plans.select(
        "plan_id", "step_from", "step_by", F.col("batch_fraction").alias("b"),
        F.array_distinct(F.filter("iterations", lambda x: x.isNotNull())).alias("_iters"),
        step_count("step_from", "step_to", "step_by").alias("_n"))
    steps = (counted.filter(F.col("_n") > 0)
             .withColumn("k", F.lit(0).cast("long")))
    for size in PIECES:  # ranges of steps, cut finer each time, so that no array is long
        steps = (steps.withColumn("k", F.explode(F.sequence("k", F.col("_n") - 1, F.lit(size).cast("long"))))
                 .withColumn("_n", F.least("_n", F.col("k") + size)))
        if size > 1:
            steps = steps.repartition("plan_id", "k")
    steps = (steps.withColumn("s", step_value("step_from", "step_by", "k")))
    return (steps.select("plan_id", F.explode("_iters").alias("i"), "k", "s", "b")
            .select("plan_id", F.col("i").cast("int"), F.col("k").cast("int"), "s", "b"))


def matching_plans(datasets: DataFrame, plans: DataFrame) -> DataFrame:
    """Pairs of dataset ``(exp, w)`` and plan where the plan's ``exp`` and
    ``w`` are each NULL or equal to the dataset's.

    Each dataset is expanded into its four possible match keys so the
    match is one null-safe equi-join, never a nested loop."""
    keys = F.explode(F.array(
        F.struct(F.col("exp").alias("m_exp"), F.col("w").alias("m_w")),
        F.struct(F.col("exp").alias("m_exp"), F.lit(None).cast("int").alias("m_w")),
        F.struct(F.lit(None).cast("string").alias("m_exp"), F.col("w").alias("m_w")),
        F.struct(F.lit(None).cast("string").alias("m_exp"), F.lit(None).cast("int").alias("m_w")),
    ))
    expanded = datasets.select("exp", "w", keys.alias("_m")).select("exp", "w", "_m.m_exp", "_m.m_w")
    p = plans.select("plan_id", F.col("exp").alias("p_exp"), F.col("w").cast("int").alias("p_w"))
    cond = (expanded["m_exp"].eqNullSafe(p["p_exp"])) & (expanded["m_w"].eqNullSafe(p["p_w"]))
    return expanded.join(p, cond).select("exp", "w", "plan_id")


# DuckDB SQL over ``study_plans`` stating the grid, in exact decimal steps.
def _duck_dec(col: str) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 28))"


PARAMETER_GRID_SQL = f"""
SELECT plan_id, i::INTEGER AS i, k::INTEGER AS k,
       CAST(CAST({_duck_dec('step_from')} + k * {_duck_dec('step_by')} AS VARCHAR) AS DOUBLE) AS s,
       batch_fraction AS b
FROM (
  SELECT *, unnest(range(0, CASE WHEN step_from > step_to THEN 0 WHEN step_by <= 0 THEN 1
                                 ELSE CAST(floor((step_to - step_from) / step_by) AS BIGINT) + 2 END)) AS k
  FROM (SELECT *, unnest(list_distinct(list_filter(iterations, lambda x: x IS NOT NULL))) AS i
        FROM study_plans)
)
WHERE {_duck_dec('step_from')} + k * {_duck_dec('step_by')} <= {_duck_dec('step_to')}
  AND (step_by > 0 OR k = 0)
"""
