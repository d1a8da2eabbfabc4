"""Learning from numbered micro-batches, one after the other.

Batch ``n`` starts from the state (a few numbers) that batch ``n - 1`` left.
Points are decoded and stored once.  A batch is cut into blocks of bounded size by
a hash of the point's id, and a learner asks for sums over its points: each block
is added up on its own, then the blocks are added in their order.  So results do
not depend on partitions, nor on where a block is summed:

- the blocks of a batch are summed by as many tasks, one Spark job for each sum;
- consecutive batches of a single block have nothing to spread.  A task takes up
  to ``CHUNK_ROWS`` points of them in one go and hands its state on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, stored_table

#: Points of a block, and blocks of a batch at most (those of a larger batch are larger).
BLOCK_ROWS, MOST_BLOCKS = 16_384, 1_024
#: Points of small batches that one task goes through.
CHUNK_ROWS = 500_000

#: Sum of a function of labels and features over all points of a batch, as a flat array.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


class Learner(Protocol):
    """One update step: from a state and the points of a batch to a new state."""

    schema: str  # of the rows that describe the model after a batch

    def learn(self, state: np.ndarray, batch: int, points: int, total: Total) -> tuple[np.ndarray, pd.DataFrame]:
        """New state and model rows.  ``total`` may only be called if there are points."""


def blocks_of(stream: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(batch, block, labels, features) from rows sorted by batch and block."""
    last, parts = None, []
    joined = lambda: (*last, np.concatenate([y for y, _ in parts]), np.concatenate([x for _, x in parts]))
    for rows in stream:
        for key, own in rows.groupby(["batch", "block"], sort=False):
            if parts and key != last:
                yield joined()
                parts = []
            last = key
            parts.append((own["label"].to_numpy(np.float64), np.stack(own["features"]).astype(np.float64)))
    if parts:
        yield joined()


def flat(values: np.ndarray) -> np.ndarray:
    return np.ravel(values).astype(np.float64)


def model_table(spark: SparkSession, model: pd.DataFrame, schema: str) -> DataFrame:
    """``model`` as a DataFrame, whatever NumPy types its columns and arrays hold."""
    plain = lambda v: None if v is pd.NA else v.tolist() if isinstance(v, (np.ndarray, np.generic)) else v
    return spark.createDataFrame([tuple(map(plain, row)) for row in model.itertuples(index=False)], schema)


def spread_total(own: DataFrame) -> Total:
    """Sums over the blocks of ``own``, a kept table with a partition for each."""

    def total(f):
        def sums(stream: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, block, y, x in blocks_of(stream):
                yield pd.DataFrame({"block": [block], "part": [flat(f(y, x))]})
        parts = own.mapInPandas(sums, "block long, part array<double>").toPandas().sort_values("block")
        return reduce(np.add, map(np.asarray, parts["part"]))
    return total


def small_batches(learner: Learner, steps: list[tuple[int, int]], state: np.ndarray):
    """The learner's way through batches of one block, as a function of their rows."""

    def run(stream: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, current = blocks_of(stream), state
        for batch, points in steps:
            own = next(rows) if points else None
            current, model = learner.learn(current, batch, points, lambda f, own=own: flat(f(*own[2:])))
            yield model.assign(state=[current.ravel()] * len(model))
    return run


def fold_batches(points: DataFrame, batches: DataFrame, learner: Learner, state: np.ndarray,
                 block_rows: int = BLOCK_ROWS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The learner's model after every batch of ``batches`` (batch), in order,
    from ``points`` (line_id, batch, label, features) and the starting ``state``.

    Batches without points are visited too.  The result is stored."""
    spark = points.sparkSession
    points = stored_table(points.select("line_id", F.col("batch").cast("long"), F.col("label").cast("double"), "features"), "batch")
    sizes = points.groupBy("batch").agg(F.count("*").alias("points"))
    plan = batches.select(F.col("batch").cast("long")).distinct().join(sizes, "batch", "left").fillna(0).orderBy("batch").collect()
    steps = [(r["batch"], r["points"], min(MOST_BLOCKS, -(-r["points"] // block_rows))) for r in plan]  # one for each batch
    block = lambda blocks: F.pmod(F.xxhash64("line_id"), F.lit(max(1, blocks)))
    chunks, at = [], 0
    while at < len(steps):
        batch, count, blocks = steps[at]
        if blocks > 1:
            own = (points.filter(F.col("batch") == batch).withColumn("block", block(blocks)).repartition(blocks, "block")
                   .sortWithinPartitions("block", "line_id").select("batch", "block", "label", "features").persist())
            state, model = learner.learn(state, batch, count, spread_total(own))
            own.unpersist()
            chunks.append(model_table(spark, model, learner.schema))
            at += 1
            continue
        end, rows = at, 0
        while end < len(steps) and steps[end][2] <= 1 and (rows := rows + steps[end][1]) <= chunk_rows:
            end += 1
        end = max(end, at + 1)
        run = small_batches(learner, [s[:2] for s in steps[at:end]], state)
        if any(s[1] for s in steps[at:end]):
            own = points.filter(F.col("batch").between(batch, steps[end - 1][0])).withColumn("block", block(1)).coalesce(1)
            own = own.sortWithinPartitions("batch", "line_id").select("batch", "block", "label", "features")
            out = materialize(own.mapInPandas(run, f"{learner.schema}, state array<double>"))
            last = out.filter(F.col("batch") == steps[end - 1][0]).select("state").first()[0]
        else:
            models = pd.concat(run(iter(())))
            out, last = model_table(spark, models.drop(columns="state"), learner.schema), models["state"].iloc[-1]
        state = np.array(last).reshape(np.shape(state))
        chunks.append(out.drop("state"))
        at = end
    return reduce(DataFrame.unionByName, chunks) if chunks else spark.createDataFrame([], learner.schema)
