"""Session helpers: a local session for command-line use and tests, and
lineage cutting that respects the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "sensorlearn", extra: dict | None = None) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution and UTC time."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    ``spark.checkpoint.dir`` is applied when the context starts; a value set
    later on the session conf is applied here."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder the rows are written there, so a lost executor
    does not force recomputation from the source tables; without one the
    rows are persisted in memory and on disk."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def stored_table(df: DataFrame, order: str) -> DataFrame:
    """``df`` computed once, in files sorted by ``order``, so that a filter on it
    reads the files it needs only.  Without a checkpoint folder the rows are persisted."""
    folder = checkpoint_dir(df.sparkSession)
    df = df.repartitionByRange(order).sortWithinPartitions(order)
    if not folder:
        return materialize(df)
    path = f"{folder.rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Sessions started with the package installed or on ``PYTHONPATH`` need
    nothing; otherwise the package sources are zipped once per application
    and added with ``addPyFile``, as ``spark-submit --py-files`` would."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(here)
    on_path = any(os.path.abspath(p) == parent
                  for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p)
    if not on_path:
        folder = tempfile.mkdtemp(prefix="sensorlearn-pkg-")
        archive = os.path.join(folder, "sensorlearn.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _, files in os.walk(here):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


#: Inputs with fewer partitions than this, and than cores, are spread.
FEW_PARTITIONS = 8


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that was scanned into fewer partitions than the
    session has cores (one unsplittable file, say) round-robin over all of
    them.  An input that already has enough partitions is returned as it
    is, so a large scan is never shuffled for this."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(target, FEW_PARTITIONS):
        return df.repartition(target)
    return df
