"""Pairing points with the models of their group.

Model tables are small next to the data but grow with the number of
datasets and grid points, so they are broadcast only behind a measured
size bound.  Above it the join shuffles; the point side is salted by a
hash of the point id and the model side repeated once per salt, so a hot
dataset (even a third of all points) is spread over many tasks instead of
one.

Where only errors are wanted, ``grid_errors`` scores all models of a dataset by
matrix products, so that no row is made for a point and a model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.errors import with_infinity
from ..session import materialize

BROADCAST_LIMIT_BYTES = 64 << 20
SALT_BUCKETS = 32


def estimated_bytes(models: DataFrame, array_col: str = "weights") -> int:
    """Rough in-memory size of a model table: 8 bytes per coefficient plus
    a fixed row overhead."""
    nested = models.schema[array_col].dataType.elementType.typeName() == "array"
    numbers = F.size(F.flatten(array_col) if nested else F.col(array_col))
    row = models.agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum(numbers), F.lit(0)).alias("c")).first()
    return int(row["n"]) * 96 + int(row["c"]) * 8


def join_models(points: DataFrame, models: DataFrame, keys: list[str],
                point_id: str = "line_id", array_col: str = "weights",
                broadcast_limit: int = BROADCAST_LIMIT_BYTES,
                salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Inner join of points and models on ``keys``.

    ``models`` should already be materialized (it is measured here)."""
    size = estimated_bytes(models, array_col)
    if size <= broadcast_limit:
        return points.join(F.broadcast(models), keys)
    salted_points = points.withColumn("_salt", F.pmod(F.xxhash64(point_id), F.lit(salt_buckets)))
    salted_models = models.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                    F.lit(salt_buckets - 1).cast("long"))))
    return salted_points.join(salted_models, [*keys, "_salt"]).drop("_salt")


def keep(models: DataFrame) -> DataFrame:
    """Materialize a model table that is read more than once."""
    return materialize(models)


#: Numbers (points or models times features) that one group holds.
GROUP_NUMBERS = 4_000_000


def relative_errors(o: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Relative errors [point, model], by the rules of ``functions.errors``."""
    with np.errstate(all="ignore"):
        ae = np.abs(o[:, None] - p)
        re = ae / o[:, None]
        return np.where(o[:, None] != 0, re, np.where(np.isnan(ae) | (ae == 0), np.nan, np.inf))


def summed(re: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        return np.where(np.isnan(re).any(0), np.nan, np.where(np.isposinf(re).any(0), np.inf, re.sum(0)))


def grid_errors(points: DataFrame, models: DataFrame, sizes: DataFrame, ids: list[str]) -> DataFrame:
    """Errors of every model of ``models`` (exp, w, ``ids``, intercept, weights) over
    the ``points`` of its dataset (exp, w, role, line_id, file_path, line_no, o, features):
    exp, w, ids, role, points, ae_sum, re_sum, re_1 (of the first point in input order),
    zero_labels, and nonzero_sum over the other labels.

    ``sizes`` (exp, w, lines) bounds the points of a dataset.  Points and models are cut into
    parts of bounded size, and each part of the one meets each of the other once."""
    keys = ["exp", "w"]
    count = models.groupBy(*keys).agg(F.count("*").alias("models"))
    parts = lambda n: F.ceil(F.col(n) * (F.col("w") + 1) / GROUP_NUMBERS).cast("int")
    plan = materialize(sizes.join(count, keys).select(*keys, parts("lines").alias("p"), parts("models").alias("m")))  # one row for each dataset
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    group = [*keys, "part", "piece"]
    own = points.join(F.broadcast(plan), keys).withColumn("part", F.pmod(F.xxhash64("line_id"), "p").cast("int")).withColumn("piece", every("m"))
    own = own.select(*group, "role", "file_path", "line_no", "o", "features").repartition(tasks, *group)
    other = models.join(F.broadcast(plan), keys).withColumn("piece", F.pmod(F.xxhash64(*ids), "m").cast("int")).withColumn("part", every("p"))
    other = other.select(*group, *ids, "intercept", "weights").repartition(tasks, *group)

    def compared(points: pa.Table, models: pa.Table) -> pa.Table:
        flat = lambda table, name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        out, base = [], models.select([*keys, *ids])
        if len(points) and len(models):
            x, o, weights, b = flat(points, "features"), points.column("o").to_numpy(), flat(models, "weights"), models.column("intercept").to_numpy()
            roles, files, lines = (points.column(c).to_pylist() for c in ("role", "file_path", "line_no"))
            for role in sorted(set(roles)):
                rows = np.array([k for k, own in enumerate(roles) if own == role])
                first = min(rows.tolist(), key=lambda k: (files[k], lines[k]))
                sums, nonzero, absolute = [], [], []
                with np.errstate(all="ignore"):
                    for at in range(0, len(rows), step := max(1, GROUP_NUMBERS // len(models))):
                        some = rows[at:at + step]
                        p = x[some] @ weights.T + b
                        absolute.append(np.abs(o[some, None] - p).sum(0))
                        re = relative_errors(o[some], p)
                        sums.append(summed(re))
                        nonzero.append(summed(re[o[some] != 0]))
                    re_1 = relative_errors(o[[first]], x[[first]] @ weights.T + b)[0]
                same = lambda value, kind: pa.array([value] * len(models), kind)
                columns = {"role": same(role, pa.string()), "n": same(len(rows), pa.int64()), "ae_sum": pa.array(np.sum(absolute, axis=0)), "re_sum": pa.array(summed(np.array(sums))),
                           "first_file": same(files[first], pa.string()), "first_line": same(lines[first], pa.int64()), "re_first": pa.array(re_1),
                           "zeros": same(int((o[rows] == 0).sum()), pa.int64()), "nonzero": pa.array(summed(np.array(nonzero)))}
                part = base
                for name, column in columns.items():
                    part = part.append_column(name, column)
                out.append(part)
        return pa.concat_tables(out) if out else pa.table({f.name: pa.array([], f.type) for f in [*base.schema, *EMPTY]})

    kinds = ", ".join(f"`{c}` {models.schema[c].dataType.simpleString()}" for c in [*keys, *ids])
    partial = own.groupBy(*group).cogroup(other.groupBy(*group)).applyInArrow(
        compared, f"{kinds}, role string, n long, ae_sum double, re_sum double, first_file string, first_line long, re_first double, zeros long, nonzero double")
    return partial.groupBy(*keys, *ids, "role").agg(
        F.sum("n").alias("points"), F.sum("ae_sum").alias("ae_sum"), with_infinity(F.sum("re_sum"), "re_sum").alias("re_sum"),
        F.min_by("re_first", F.struct("first_file", "first_line")).alias("re_1"), F.sum("zeros").alias("zero_labels"),
        with_infinity(F.sum("nonzero"), "nonzero").alias("nonzero_sum"))


EMPTY = pa.schema([("role", pa.string()), ("n", pa.int64()), ("ae_sum", pa.float64()), ("re_sum", pa.float64()), ("first_file", pa.string()), ("first_line", pa.int64()),
                   ("re_first", pa.float64()), ("zeros", pa.int64()), ("nonzero", pa.float64())])
