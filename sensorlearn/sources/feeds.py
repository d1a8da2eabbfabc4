"""Stream feeds stored as tables of the lines of arriving files.

A feed table has one row per text line of a file dropped in the ``train``
or ``test`` folder of a stream: ``line_id``, ``stream``, ``file_name``,
``modified`` (the file's modification time, as a file stream sees it),
``line_no`` and ``line``.  A file belongs to the 2-second micro-batch in
which it arrives: ``batch = 1 + floor((modified - start) / 2 s)``, and
files already in a folder before the stream starts belong to batch 1.
A file dropped again under a new name is a new file.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formatting import clock_text
from ..functions.text import all_finite, with_decoded_point, with_decoded_vector
from ..functions.text import DUCK_DECODE_POINTS_SQL as _DUCK_POINTS
from ..functions.text import DUCK_DECODE_VECTORS_SQL as _DUCK_VECTORS
from .sinks import write_files

STREAM_START = datetime(2025, 3, 3, 8, 0, 0, tzinfo=timezone.utc)
BATCH_SECONDS = 2
REGRESSION_FEATURES = 90
CLASS_FEATURES = 5
VECTOR_DIMENSION = 4


def start_micros(start: datetime = STREAM_START) -> int:
    return int(start.timestamp() * 1_000_000)


def batch_of(modified: str = "modified", start: datetime = STREAM_START,
             seconds: int = BATCH_SECONDS):
    """Micro-batch number of a file from its modification time."""
    offset = F.unix_micros(F.col(modified)) - F.lit(start_micros(start))
    n = F.floor(offset / F.lit(seconds * 1_000_000)) + 1
    return F.greatest(F.lit(1).cast("long"), n.cast("long"))


def with_batch(feed: DataFrame, start: datetime = STREAM_START,
               seconds: int = BATCH_SECONDS) -> DataFrame:
    """``feed`` with the batch of each line; one that is cut into batches stays as it is."""
    return feed if "batch" in feed.columns else feed.withColumn("batch", batch_of("modified", start, seconds))


def paired_microbatches(feed: DataFrame, name: str, start: datetime = STREAM_START,
                        seconds: int = BATCH_SECONDS) -> DataFrame:
    """Files and lines of each role per micro-batch with at least one file."""
    train = F.col("stream") == "train"
    test = F.col("stream") == "test"
    return (with_batch(feed, start, seconds).groupBy("batch").agg(
        F.countDistinct(F.when(train, F.col("file_name"))).alias("train_files"),
        F.countDistinct(F.when(test, F.col("file_name"))).alias("test_files"),
        F.count_if(train).alias("train_lines"),
        F.count_if(test).alias("test_lines"))
        .select(F.lit(name).alias("feed"), "batch", "train_files", "test_files",
                "train_lines", "test_lines"))


def write_feed_files(feed: DataFrame, root: str) -> int:
    """Write a feed as text files ``<root>/<stream>/<name>`` that keep their times."""
    return write_files(feed.select(F.col("file_name").alias("file"), "modified", "line_no", "line"), root, "line_no")


def feed_batches(feed: DataFrame, start: datetime = STREAM_START,
                 seconds: int = BATCH_SECONDS) -> DataFrame:
    """Batch numbers of a feed (batches with at least one file)."""
    return with_batch(feed, start, seconds).select("batch").distinct()


def preexisting_files(feed: DataFrame, name: str, start: datetime = STREAM_START) -> DataFrame:
    """Files already in a folder before the stream started."""
    early = feed.filter(F.unix_micros("modified") < F.lit(start_micros(start)))
    return (early.groupBy("stream", "file_name")
            .agg(F.min("modified").alias("modified"), F.count(F.lit(1)).alias("lines"))
            .select(F.lit(name).alias("feed"), "stream", "file_name", "modified", "lines"))


def decoded_feed(feed: DataFrame, start: datetime = STREAM_START,
                 seconds: int = BATCH_SECONDS) -> DataFrame:
    """Every feed line with its batch and decoded labeled point."""
    base = with_batch(feed, start, seconds).select(
        "line_id", "stream", "file_name", "modified", "line_no", "batch", "line")
    return with_decoded_point(base).drop("line")


def stream_labeled_points(feed: DataFrame) -> DataFrame:
    """Valid labeled points of a feed with their batch, any width."""
    return decoded_feed(feed).filter("valid").select("line_id", "stream", "batch", "label", "features")


def decode_vectors(feed: DataFrame) -> DataFrame:
    """Training lines of a vector feed decoded as vectors, or invalid."""
    train = with_decoded_vector(feed.filter(F.col("stream") == "train").select("line_id", "line"))
    return train.select("line_id", "valid", "features")


def stream_vectors(feed: DataFrame) -> DataFrame:
    """Valid training vectors of a vector feed with their batch."""
    return _train_vectors(feed).filter("valid").select("line_id", "batch", "features")


def _train_vectors(feed: DataFrame) -> DataFrame:
    train = with_batch(feed.filter(F.col("stream") == "train")).select(
        "line_id", "batch", "modified", "file_name", "line_no", "line")
    return with_decoded_vector(train).drop("line")


def class_label_check(feed: DataFrame) -> DataFrame:
    """Valid training lines whose label is neither 0 nor 1 (NaN included)."""
    d = decoded_feed(feed).filter((F.col("stream") == "train") & F.col("valid"))
    bad = ~F.coalesce(F.col("label").isin(0.0, 1.0) & ~F.isnan("label"), F.lit(False))
    return d.filter(bad).select("line_id", "file_name", F.col("line_no").cast("int"), "label")


def regression_points(feed: DataFrame, features: int = REGRESSION_FEATURES) -> DataFrame:
    """Used points of the regression feed: valid with exactly ``features``."""
    return (decoded_feed(feed)
            .filter(F.col("valid") & (F.size("features") == features)))


def class_points(feed: DataFrame, features: int = CLASS_FEATURES) -> DataFrame:
    """Used points of the class feed: valid with ``features`` finite
    values; ``trainable`` marks training lines labeled 0 or 1."""
    d = decoded_feed(feed).filter(F.col("valid") & (F.size("features") == features)
                                  & all_finite("features"))
    label_ok = F.col("label").isin(0.0, 1.0) & ~F.isnan("label")
    return d.withColumn("trainable", (F.col("stream") == "train") & F.coalesce(label_ok, F.lit(False)))


def vector_training_points(feed: DataFrame, dimension: int = VECTOR_DIMENSION) -> DataFrame:
    """Used k-means training vectors: valid with ``dimension`` finite values."""
    return (_train_vectors(feed)
            .filter(F.col("valid") & (F.size("features") == dimension) & all_finite("features"))
            .select("line_id", "batch", "modified", "file_name", "line_no", "features"))


def vector_test_points(feed: DataFrame, dimension: int = VECTOR_DIMENSION) -> DataFrame:
    """Used k-means test points: labeled points with ``dimension`` finite values."""
    d = decoded_feed(feed.filter(F.col("stream") == "test"))
    return d.filter(F.col("valid") & (F.size("features") == dimension) & all_finite("features"))


def usable_training_counts(regression: DataFrame, classes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Training lines each online job can use, per feed and batch (0 where a
    batch has files but no usable line)."""
    reg = decoded_feed(regression).select(
        "batch", ((F.col("stream") == "train") & F.col("valid")
                  & (F.size("features") == REGRESSION_FEATURES)).alias("ok"))
    cls = decoded_feed(classes).select(
        "batch", ((F.col("stream") == "train") & F.col("valid")
                  & (F.size("features") == CLASS_FEATURES) & all_finite("features")
                  & F.coalesce(F.col("label").isin(0.0, 1.0) & ~F.isnan("label"), F.lit(False))).alias("ok"))
    vec = with_decoded_vector(with_batch(vectors).select("batch", "stream", "line")).select(
        "batch", ((F.col("stream") == "train") & F.col("valid")
                  & (F.size("features") == VECTOR_DIMENSION) & all_finite("features")).alias("ok"))
    parts = []
    for name, df in (("regression", reg), ("class", cls), ("vector", vec)):
        parts.append(df.groupBy("batch").agg(F.count_if(F.coalesce(F.col("ok"), F.lit(False))).alias("points"))
                     .select(F.lit(name).alias("feed"), "batch", "points"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def running_point_count(counts: DataFrame) -> DataFrame:
    """Usable training points before and after each batch, per feed.

    The window runs over the per-batch counts (one row per batch), not
    over points."""
    w = Window.partitionBy("feed").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("points").over(w), F.lit(0)).cast("long")
    return counts.select("feed", "batch", before.alias("before"), (before + F.col("points")).alias("after"))


def elapsed_clock(feed: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Every tick from 1 to the feed's last batch with its elapsed time."""
    spark = feed.sparkSession
    last = feed_batches(feed).agg(F.max("batch")).first()[0]
    ticks = spark.range(1, int(last or 0) + 1).withColumnRenamed("id", "batch")
    secs = (F.col("batch") - 1) * seconds
    return ticks.select("batch", secs.alias("seconds"), clock_text(secs).alias("time"))


# DuckDB SQL over the feed tables stating what the feed jobs return.

_START_US = start_micros()
_DUCK_BATCH = (f"greatest(1, floor((epoch_us(modified) - {_START_US}) / {BATCH_SECONDS * 1_000_000}) + 1)"
               "::BIGINT")
_FEED_TABLES = (("regression", "regression_feed"), ("class", "class_feed"), ("vector", "vector_feed"))


def batched_sql(table: str) -> str:
    return f"SELECT *, {_DUCK_BATCH} AS batch FROM {table}"


PAIRED_MICROBATCHES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS feed, batch,
       count(DISTINCT file_name) FILTER (WHERE stream = 'train') AS train_files,
       count(DISTINCT file_name) FILTER (WHERE stream = 'test') AS test_files,
       count(*) FILTER (WHERE stream = 'train') AS train_lines,
       count(*) FILTER (WHERE stream = 'test') AS test_lines
FROM ({batched_sql(table)}) GROUP BY batch""" for name, table in _FEED_TABLES)

PREEXISTING_FILES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS feed, stream, file_name, min(modified) AS modified, count(*) AS lines
FROM {table} WHERE epoch_us(modified) < {_START_US} GROUP BY stream, file_name""" for name, table in _FEED_TABLES)

ELAPSED_CLOCK_SQL = f"""
SELECT batch, (batch - 1) * {BATCH_SECONDS} AS seconds,
       printf('%02d:%02d:%02d', (((batch - 1) * {BATCH_SECONDS}) // 3600) % 24,
              (((batch - 1) * {BATCH_SECONDS}) // 60) % 60, ((batch - 1) * {BATCH_SECONDS}) % 60) AS time
FROM (SELECT unnest(range(1, max({_DUCK_BATCH}) + 1)) AS batch FROM regression_feed)
"""

_DECODED_REGRESSION = _DUCK_POINTS.format(src=batched_sql("regression_feed"))
_DECODED_CLASS = _DUCK_POINTS.format(src=batched_sql("class_feed"))
_DECODED_VECTOR_TRAIN = _DUCK_VECTORS.format(src=batched_sql("vector_feed") + " WHERE stream = 'train'")

STREAM_LABELED_POINTS_SQL = f"""
SELECT line_id, stream, batch, label, features FROM ({_DECODED_REGRESSION}) WHERE valid
"""

DECODE_VECTORS_SQL = f"SELECT line_id, valid, features FROM ({_DECODED_VECTOR_TRAIN})"

STREAM_VECTORS_SQL = f"SELECT line_id, batch, features FROM ({_DECODED_VECTOR_TRAIN}) WHERE valid"

CLASS_LABEL_CHECK_SQL = f"""
SELECT line_id, file_name, line_no, label FROM ({_DECODED_CLASS})
WHERE stream = 'train' AND valid AND (isnan(label) OR label NOT IN (0.0, 1.0))
"""

BATCH_POINT_COUNT_SQL = f"""
SELECT 'regression' AS feed, batch,
       count(*) FILTER (WHERE stream = 'train' AND valid AND len(features) = {REGRESSION_FEATURES}) AS points
FROM ({_DECODED_REGRESSION}) GROUP BY batch
UNION ALL
SELECT 'class' AS feed, batch,
       count(*) FILTER (WHERE stream = 'train' AND valid AND len(features) = {CLASS_FEATURES}
                        AND len(list_filter(features, lambda x: isfinite(x))) = {CLASS_FEATURES} AND NOT isnan(label) AND label IN (0.0, 1.0)) AS points
FROM ({_DECODED_CLASS}) GROUP BY batch
UNION ALL
SELECT 'vector' AS feed, batch,
       count(*) FILTER (WHERE stream = 'train' AND valid AND len(features) = {VECTOR_DIMENSION}
                        AND len(list_filter(features, lambda x: isfinite(x))) = {VECTOR_DIMENSION}) AS points
FROM ({_DUCK_VECTORS.format(src=batched_sql("vector_feed"))}) GROUP BY batch
"""

RUNNING_POINT_COUNT_SQL = f"""
SELECT feed, batch,
       coalesce(sum(points) OVER (PARTITION BY feed ORDER BY batch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS before,
       (coalesce(sum(points) OVER (PARTITION BY feed ORDER BY batch
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + points)::BIGINT AS after
FROM ({BATCH_POINT_COUNT_SQL})
"""

USED_REGRESSION_SQL = f"SELECT * FROM ({_DECODED_REGRESSION}) WHERE valid AND len(features) = {REGRESSION_FEATURES}"

# Per batch: elapsed time, used training points in it and so far, and
# whether a used test point arrived (the model plays no part in these).
TRAINING_PROGRESS_SQL = f"""
SELECT batch,
       printf('%02d:%02d:%02d', (((batch - 1) * {BATCH_SECONDS}) // 3600) % 24,
              (((batch - 1) * {BATCH_SECONDS}) // 60) % 60, ((batch - 1) * {BATCH_SECONDS}) % 60) AS time,
       points,
       sum(points) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS nlp,
       test_ran
FROM (
  SELECT b.batch, coalesce(u.points, 0) AS points, coalesce(u.tests, 0) > 0 AS test_ran
  FROM (SELECT DISTINCT batch FROM ({batched_sql("regression_feed")})) b
  LEFT JOIN (SELECT batch, count(*) FILTER (WHERE stream = 'train') AS points,
                    count(*) FILTER (WHERE stream = 'test') AS tests
             FROM ({USED_REGRESSION_SQL}) GROUP BY batch) u USING (batch))
"""

# Online prediction folders exist for the batches with a used test point.
BATCH_LABELS_SQL = f"""
SELECT DISTINCT 'batch' AS kind, batch AS n, printf('pred_%04d', batch) AS label
FROM ({USED_REGRESSION_SQL}) WHERE stream = 'test'
"""
