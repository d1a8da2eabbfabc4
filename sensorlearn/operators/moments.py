"""Second moments of labeled points, per group, in one distributed pass.

For a point with features ``x`` (length ``d``) and label ``y`` let
``u = [x_1, ..., x_d, 1, y]``.  The augmented moment matrix of a group is
``A = sum over points of u uᵀ``; it holds the point count ``A[d, d]``, the
Gram matrix of ``z = [x, 1]`` and the vector ``sum z y``.  The full-batch
least-squares gradient at ``θ`` is ``(G θ - c) / n`` with ``G`` and ``c``
taken from ``A``, so one pass over the data serves every iteration of every
step size of a parameter grid.

Points are first brought together by group: lines of thousands of groups may lie
mixed in every file, and a task that sees a few rows of each would make nearly as
many matrices as rows.  A large group is cut into parts of bounded size.  Each task
then goes through its rows group by group, one BLAS call per Arrow batch, and gives
one packed matrix for each; those of the parts of a group are added up.  No group is
ever held whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUDGET_BYTES = 64 << 20
#: Numbers in a part of a group, and parts of a group at most (those of a larger group are larger).
PART_NUMBERS, MOST_PARTS = 4_000_000, 32


def _partial_moments(key_cols: list[str], schema: pa.Schema, budget: int, sets: str | None):
    def emit(acc):
        if acc:
            keys, mats = list(acc), list(acc.values())
            tri = [m[np.triu_indices(len(m))] for m in mats]
            arrays = [pa.array([k[j] for k in keys], type=schema.types[j]) for j in range(len(keys[0]))]
            ends = np.cumsum([0, *map(len, tri)]).astype(np.int32)
            arrays += [pa.array([len(m) for m in mats], pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate(tri))]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    def run(batches):
        acc: dict[tuple, np.ndarray] = {}
        used = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = pd.DataFrame({c: batch.column(c).to_pandas() for c in key_cols})
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            feats = batch.column("features")
            flat = feats.values.to_numpy(zero_copy_only=False).astype(np.float64)
            offsets = feats.offsets.to_numpy()
            lengths = np.diff(offsets)
            if sets:
                own = batch.column(sets)
                chosen, numbers = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy())), own.flatten().to_numpy()
                member = np.zeros((len(own), numbers.max(initial=0) + 1), bool)
                member[chosen, numbers] = True
            groups = keys.groupby(key_cols, sort=False, dropna=False).indices
            for key, idx in groups.items():
                key = key if isinstance(key, tuple) else (key,)
                d = int(lengths[idx[0]])
                if np.any(lengths[idx] != d):
                    raise ValueError(f"points of group {key} have different feature counts")
                first, last = idx[0], idx[-1] + 1  # rows are sorted by group
                u = np.empty((idx.size, d + 2))
                u[:, :d] = flat[offsets[first]:offsets[last]].reshape(idx.size, d)
                u[:, d] = 1.0
                u[:, d + 1] = labels[idx]
                parts = [(key, u)]
                if sets:
                    parts = [((*key, int(t)), u[member[idx, t]]) for t in np.flatnonzero(member[idx].any(axis=0))]
                for name, rows in parts:
                    with np.errstate(all="ignore"):
                        part = rows.T @ rows
                    if name in acc:
                        acc[name] += part
                    else:
                        acc[name] = part
                        used += part.nbytes
                if used > budget:
                    yield from emit(acc)
                    acc, used = {}, 0
        yield from emit(acc)
    return run


def packed_moments(points: DataFrame, keys: list[str], sizes: DataFrame | None = None, sets: str | None = None,
                   budget_bytes: int = DEFAULT_BUDGET_BYTES) -> DataFrame:
    """One row per group: ``keys..., dim, tri`` with ``tri`` the upper
    triangle of ``A`` in row-major order (``dim = d + 2``).

    ``sizes`` (``keys``, lines) bounds the points of a group; without it they are
    counted.  With ``sets``, an array column of small numbers, there is a row for each
    group and number (column ``sets``), over the points whose array holds the number."""
    sizes = sizes if sizes is not None else points.groupBy(*keys).agg(F.count("*").alias("lines"))
    src = points.select(*keys, *([F.col(sets).cast("array<int>").alias(sets)] if sets else []), F.col("label").cast("double"),
                        F.col("features").cast("array<double>"))
    parts = F.ceil(F.col("lines") * (F.size("features") + 2) / PART_NUMBERS)
    part = F.pmod(F.xxhash64("label", "features"), F.greatest(F.lit(1), F.least(parts, F.lit(MOST_PARTS))))
    session = points.sparkSession
    tasks = max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    own = (src.join(F.broadcast(sizes.select(*keys, "lines")), keys, "left").withColumn("part", part).drop("lines")
           .repartition(tasks, *keys, "part").sortWithinPartitions(*keys).drop("part"))

    group = [*keys, *([sets] if sets else [])]
    kinds = [src.schema[k].dataType for k in keys]
    schema = pa.schema([*((k, _arrow_type(t)) for k, t in zip(keys, kinds, strict=True)), *([(sets, pa.int32())] if sets else []),
                        ("dim", pa.int32()), ("tri", pa.list_(pa.float64()))])
    names = ", ".join([*(f"`{k}` {t.simpleString()}" for k, t in zip(keys, kinds, strict=True)), *([f"`{sets}` int"] if sets else [])])
    partial = own.mapInArrow(_partial_moments(keys, schema, budget_bytes, sets), f"{names}, dim int, tri array<double>")
    found = partial.groupBy(*group).agg(F.first("dim").alias("dim"), F.sort_array(F.collect_list("tri")).alias("_p"))
    added = F.aggregate(F.slice("_p", F.lit(2), F.size("_p")), F.get("_p", F.lit(0)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    return found.select(*group, "dim", added.alias("tri"))


def moment_entries(points: DataFrame, keys: list[str],
                   budget_bytes: int = DEFAULT_BUDGET_BYTES) -> DataFrame:
    """Upper-triangle entries ``(keys..., r, c, v)`` of each group's ``A``."""
    upto = lambda first, last: F.sequence(first, last - 1)
    places = F.flatten(F.transform(upto(F.lit(0), F.col("dim")), lambda r: F.transform(upto(r, F.col("dim")), lambda c: F.struct(r.alias("r"), c.alias("c")))))
    return (packed_moments(points, keys, budget_bytes=budget_bytes).select(*keys, F.explode(F.arrays_zip(places.alias("at"), "tri")).alias("e"))
            .select(*keys, "e.at.r", "e.at.c", F.col("e.tri").alias("v")))


def unpack(dim: int, tri) -> np.ndarray:
    """Symmetric ``A`` from its packed upper triangle."""
    a = np.zeros((dim, dim))
    rows, cols = np.triu_indices(dim)
    a[rows, cols] = np.asarray(tri, dtype=np.float64)
    a[cols, rows] = a[rows, cols]
    return a


def _arrow_type(dtype) -> pa.DataType:
    name = dtype.simpleString()
    return {
        "string": pa.string(), "int": pa.int32(), "bigint": pa.int64(),
        "smallint": pa.int16(), "tinyint": pa.int8(), "double": pa.float64(),
        "boolean": pa.bool_(), "float": pa.float32(),
    }[name]
