"""Input-order ranks that never send a whole group to one task.

``Window.partitionBy(group).orderBy(...)`` with ``row_number`` puts every row
of a group in one task, so one hot group (a third of all rows) would sit in
a single sort.  Here the rows are range-partitioned on the group and order
keys, which splits a hot group across many tasks; each task numbers its
rows locally in one Arrow pass, and a small table of per-task counts turns
the local numbers into group-wide ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import materialize


def _local_ranks(group_cols):
    def rank_batches(batches):
        last_key = None
        last_count = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column("_lrank", pa.array([], pa.int64()))
                continue
            cols = [batch.column(c).to_numpy(zero_copy_only=False) for c in ["_pid", *group_cols]]
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for col in cols:
                change[1:] |= col[1:] != col[:-1]
            first_key = tuple(col[0] for col in cols)
            starts = np.flatnonzero(change)
            run_id = np.cumsum(change) - 1
            ranks = np.arange(n, dtype=np.int64) - starts[run_id] + 1
            if last_key is not None and first_key == last_key:
                head = run_id == 0
                ranks[head] += last_count
            last_key = tuple(col[-1] for col in cols)
            last_count = int(ranks[-1])
            yield batch.append_column("_lrank", pa.array(ranks, pa.int64()))
    return rank_batches


def sequence_number(df: DataFrame, group_cols: list[str], order_cols: list[str],
                    name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within its group, in
    ascending ``order_cols`` order (order keys should be unique in a group)."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(partitions, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id()))
    schema = StructType([*ranged.schema.fields, StructField("_lrank", LongType(), False)])
    # Stored, because both uses below must see the same partitions.
    local = materialize(ranged.mapInArrow(_local_ranks(group_cols), schema))
    counts = local.groupBy("_pid", *group_cols).agg(F.max("_lrank").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (local.join(offsets.select("_pid", *group_cols, "_offset"), ["_pid", *group_cols])
            .withColumn(name, F.col("_offset") + F.col("_lrank"))
            .drop("_pid", "_lrank", "_offset"))
