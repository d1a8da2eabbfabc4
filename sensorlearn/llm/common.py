"""What the corpus operators share: reading tables, cutting lineage and
joining with tables whose size has been checked."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, ensure_importable

#: A word: a run of anything but the six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_importable(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share; a local one only where the
    session names none, as on a single machine."""
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return checkpoint_dir(spark)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the shared folder from then on."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df``, a stored table of narrow rows, marked for broadcasting if it
    has at most ``rows`` rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= rows else df


#: A group is large if it holds more than one row in so many: there are fewer large groups than that.
LARGE = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows``, a table of about ``total`` rows, with the columns of ``groups``: one row
    for each ``key``, with ``count``, the number of rows that have it.

    Large groups are joined by broadcasting, so that no task gets all rows of
    one; the others are joined by shuffling."""
    large = groups.filter(F.col("count") > total // LARGE)
    others = groups.filter(F.col("count") <= total // LARGE)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(rest.join(others, key)).drop("count")


def rows_of_files(docs: DataFrame) -> bool:
    """Whether ``docs`` has rows of Parquet files as they stand there, each at most once."""
    plan = docs._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().getClass().getSimpleName() != "HadoopFsRelation":
        return False
    files = list(plan.relation().location().inputFiles())
    return plan.relation().fileFormat().toString() == "Parquet" and len(files) == len(set(files))


#: Marks the column of row numbers, so that a column of the input is never taken for it.
NUMBERS = {"numbers rows": True}


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_column(docs: DataFrame) -> str | None:
    """The column with which ``numbered`` has numbered the rows, if it has."""
    return next((field.name for field in docs.schema if field.metadata == NUMBERS), None)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a column of row numbers, ``_row`` or a longer name if that is taken;
    rows that have numbers keep them.

    The number tells repeated rows and missing ids apart.  Every scan gives the
    same, however it is split into tasks: rows of Parquet files are numbered by
    their file and their place in it, all others are numbered once and stored."""
    if number_column(docs):
        return docs
    name, path = free_name(docs, "_row"), free_name(docs, "_path")
    if "_metadata" in docs.columns or not rows_of_files(docs):
        return stored(docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=NUMBERS)))
    paths = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())  # one row for each file
    files = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit("\n".join(paths)), "\n")).alias("file", path))
    files = files.select(path, F.shiftleft(F.col("file").cast("long"), 40).alias(name))
    place = F.col("_metadata.row_index")
    rows = docs.select("*", F.col("_metadata.file_path").alias(path), place.alias(free_name(docs, "_place")))
    number = files[name] + rows[rows.columns[-1]]
    return rows.join(F.broadcast(files), path).select(*(rows[quoted(c)] for c in docs.columns), number.alias(name, metadata=NUMBERS))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_numbers(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The row numbers of ``docs`` as ``_row``, and ``columns``."""
    docs = numbered(docs)
    return docs.select(docs[quoted(number_column(docs))].alias("_row"), *columns)


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs``, a numbered table, without the rows whose number stands in
    column ``_row`` of ``rows``, and without the numbers."""
    name = number_column(docs)
    gone = small(stored(rows.select(F.col("_row").alias(name))), 2_000_000)
    return docs.join(gone, name, "left_anti").drop(name)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)
