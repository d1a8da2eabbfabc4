"""Online learners replayed over stored feeds, batch by batch.

Each job computes, from a feed table, exactly what the live streaming job
(``sensorlearn.streaming``) produces micro-batch by micro-batch: the model
after every batch as a versioned table, and the scored test points.

- Online linear regression predicts a batch's test points with the model
  from before the batch, then refits on the batch's training points from
  ``[previous weights, intercept 1.0]`` (the intercept restarts each batch).
- Online logistic regression and k-means first update on the batch's
  training points, then score its test points with the updated model.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.errors import absolute_error, mean_error, relative_error
from ..functions.formatting import clock_text, padded_label
from ..operators import kmeans as km
from ..operators import logistic as lg
from ..operators.fold import fold_batches
from ..operators.linear import OnlineLinearLearner, predict
from ..operators.scoring import join_models
from ..sources.feeds import (USED_REGRESSION_SQL, BATCH_SECONDS, CLASS_FEATURES, REGRESSION_FEATURES,
                             VECTOR_DIMENSION, batched_sql, class_points, feed_batches,
                             regression_points, vector_test_points, vector_training_points)

LINEAR_ITERATIONS = 10
LINEAR_STEP = 3e-10
LINEAR_FRACTION = 1.0


# ---------------------------------------------------------------- linear

def online_linear_models(feed: DataFrame, iterations: int = LINEAR_ITERATIONS,
                         step: float = LINEAR_STEP, width: int = REGRESSION_FEATURES) -> DataFrame:
    """Model before and after every batch of the feed (one row per batch)."""
    train = regression_points(feed, width).filter(F.col("stream") == "train")
    return fold_batches(train, feed_batches(feed), OnlineLinearLearner(iterations, step), np.zeros(width + 2))


def online_linear_fit(models: DataFrame) -> DataFrame:
    return models.select("batch", "points", "nlp", "iterations_run", "intercept", "weights")


def online_linear_scored(feed: DataFrame, models: DataFrame, width: int = REGRESSION_FEATURES) -> DataFrame:
    """Test points with ``p`` from the model before their batch."""
    test = regression_points(feed, width).filter(F.col("stream") == "test").select(
        "line_id", "batch", F.col("label").alias("o"), "features")
    before = models.select("batch", "nlp_before", F.col("intercept_before").alias("intercept"),
                           F.col("weights_before").alias("weights"))
    return join_models(test, before, ["batch"]).withColumn(
        "p", predict("weights", "intercept", "features"))


def online_linear_predict(feed: DataFrame, models: DataFrame) -> DataFrame:
    return online_linear_scored(feed, models).select("line_id", "batch", "o", "p")


def online_linear_regression(feed: DataFrame, models: DataFrame,
                             iterations: int = LINEAR_ITERATIONS, step: float = LINEAR_STEP,
                             fraction: float = LINEAR_FRACTION,
                             width: int = REGRESSION_FEATURES, seconds: int = BATCH_SECONDS) -> DataFrame:
    """The per-point prediction report of the online regression job."""
    scored = online_linear_scored(feed, models, width)
    return scored.select(
        "line_id", "batch", "o", "p", absolute_error("o", "p").alias("ae"),
        relative_error("o", "p").alias("re"), F.col("nlp_before").alias("nlp"),
        clock_text((F.col("batch") - 1) * seconds).alias("time"),
        F.lit(width).alias("features"), F.lit(iterations).alias("iter"),
        F.lit(float(step)).alias("step"), F.lit(float(fraction)).alias("batch_fraction"),
        F.col("features").alias("x"))


def points_learned(feed: DataFrame, width: int = REGRESSION_FEATURES) -> DataFrame:
    """Training points of every batch, and up to and with it (``nlp``)."""
    train = regression_points(feed, width).filter(F.col("stream") == "train").groupBy("batch").count()
    so_far = Window.orderBy("batch")  # one row for each batch
    points = F.coalesce("count", F.lit(0)).cast("long")
    return (feed_batches(feed).join(train, "batch", "left").select("batch", points.alias("points"))
            .withColumn("nlp", F.sum("points").over(so_far)))


def training_progress(feed: DataFrame, models: DataFrame, width: int = REGRESSION_FEATURES) -> DataFrame:
    """Per batch: elapsed time, points learned in it and so far, and
    whether it had a test point."""
    tested = (regression_points(feed, width).filter(F.col("stream") == "test")
              .select("batch").distinct().withColumn("test_ran", F.lit(True)))
    return (models.join(tested, "batch", "left")
            .select("batch", clock_text((F.col("batch") - 1) * BATCH_SECONDS).alias("time"),
                    "points", "nlp", F.coalesce("test_ran", F.lit(False)).alias("test_ran")))


def online_error_by_batch(report: DataFrame) -> DataFrame:
    """Learning curve: test mre and mae per batch against points learned."""
    return report.groupBy("batch").agg(
        F.count(F.lit(1)).alias("test_points"), F.first("nlp").alias("nlp"),
        mean_error("re").alias("mre"), F.avg("ae").alias("mae"))


def batch_labels(report: DataFrame) -> DataFrame:
    """Output folder name of every batch with a prediction row."""
    return report.select("batch").distinct().select(
        F.lit("batch").alias("kind"), F.col("batch").alias("n"), padded_label("pred_", "batch").alias("label"))


# -------------------------------------------------------------- logistic

def online_logistic_models(feed: DataFrame, width: int = CLASS_FEATURES,
                           iterations: int = lg.ITERATIONS, step: float = lg.STEP) -> DataFrame:
    """Weights after every batch of the class feed."""
    train = class_points(feed, width).filter("trainable")
    return fold_batches(train, feed_batches(feed), lg.LogisticLearner(iterations, step), np.zeros(width))


def online_logistic_regression(feed: DataFrame, models: DataFrame, width: int = CLASS_FEATURES,
                               with_order: bool = False) -> DataFrame:
    """Test points classified by the model after their batch."""
    test = class_points(feed, width).filter(F.col("stream") == "test")
    joined = join_models(test, models.select("batch", "weights"), ["batch"])
    cols = ["line_id", "batch", "label", lg.classify("weights", "features").alias("class")]
    if with_order:
        cols += ["modified", "file_name", "line_no"]
    return joined.select(*cols)


def logistic_accuracy_by_batch(scored: DataFrame) -> DataFrame:
    correct = F.col("class") == F.col("label")
    return scored.groupBy("batch").agg(
        F.count(F.lit(1)).alias("test_points"), F.count_if(correct).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("test_points"))


def stream_preview(scored: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` scored points of every batch in input order.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows per
    batch in each task before the shuffle."""
    return first_of_batches(scored, rows).select("batch", "rank", "line_id", "label", "class")


def first_of_batches(scored: DataFrame, rows: int) -> DataFrame:
    """The first ``rows`` rows of every batch in input order, with their ``rank``."""
    w = Window.partitionBy("batch").orderBy("modified", "file_name", "line_no")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= rows)


# ---------------------------------------------------------------- k-means

def start_state(centers: DataFrame) -> np.ndarray:
    """Starting state of the learner from ``centers`` (cluster, center, weight)."""
    return np.array([[r["weight"], *r["center"]] for r in centers.orderBy("cluster").collect()], dtype=np.float64)


def online_kmeans_models(feed: DataFrame, seeds: DataFrame, width: int = VECTOR_DIMENSION,
                         decay: float = km.DECAY) -> DataFrame:
    """Centres and weights after every batch of the vector feed."""
    start = start_state(seeds)
    train = vector_training_points(feed, width).withColumn("label", F.lit(0.0))
    return fold_batches(train, feed_batches(feed), km.KMeansLearner(len(start), decay), start)


def online_kmeans_fit(models: DataFrame) -> DataFrame:
    return models.select("batch", "cluster", "center", "weight", "points")


def online_kmeans(feed: DataFrame, models: DataFrame, width: int = VECTOR_DIMENSION,
                  with_order: bool = False) -> DataFrame:
    """Test points assigned to the nearest centre after their batch; ``with_order``
    adds their place in the input and the distance."""
    centers = models.groupBy("batch").agg(
        F.sort_array(F.collect_list(F.struct("cluster", "center"))).alias("_c")).select(
        "batch", F.transform("_c", lambda e: e["center"]).alias("centers"))
    test = vector_test_points(feed, width)
    joined = join_models(test, centers, ["batch"], array_col="centers")
    cluster = km.nearest(F.col("centers"), "features").cast("int")
    scored = joined.select("line_id", "batch", "label", cluster.alias("cluster"), "centers", "features", "modified", "file_name", "line_no")
    if not with_order:
        return scored.select("line_id", "batch", "label", "cluster")
    square = F.zip_with(F.get("centers", "cluster"), "features", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(square, F.lit(0.0), lambda total, x: total + x))
    return scored.withColumn("distance", distance).drop("centers", "features")


def kmeans_assignment_counts(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("batch", "cluster").agg(
        F.count(F.lit(1)).alias("points"), F.countDistinct("label").alias("labels"))


def kmeans_split_events(models: DataFrame) -> DataFrame:
    return (models.filter("split").select("batch", "heavy", "light", F.col("split_weight").alias("weight"))
            .distinct())


def center_drift_by_batch(models: DataFrame) -> DataFrame:
    diff = F.zip_with("center", "center_before", lambda a, b: (a - b) * (a - b))
    return models.select("batch", "cluster",
                         F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)).alias("drift"))


def kmeans_init(feed: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Random starting centres whose dimension is the most common length of
    the feed's valid training vectors."""
    from ..sources.feeds import stream_vectors
    lengths = (stream_vectors(feed).groupBy(F.size("features").alias("d"))
               .agg(F.count(F.lit(1)).alias("n")))
    top = lengths.orderBy(F.col("n").desc(), F.col("d")).first()
    dimension = int(top["d"]) if top is not None else VECTOR_DIMENSION
    return km.random_centers(feed.sparkSession, k, dimension, seed)


# ------------------------------------------------------ model-quality views

def learning_progress(linear: DataFrame, linear_scores: DataFrame, logistic: DataFrame, logistic_scores: DataFrame,
                      kmeans: DataFrame, kmeans_scores: DataFrame) -> DataFrame:
    """The three learners side by side, from their model tables and scored points:
    per batch of any of them the training points so far and the quality on test
    points (mean absolute error, share of right classes, mean distance to the centre)."""
    parts = []
    for name, models, scores, quality, measure in (
            ("linear", linear, linear_scores, "mae", F.avg("ae")),
            ("logistic", logistic, logistic_scores, "correct", F.avg((F.col("class") == F.col("label")).cast("double"))),
            ("kmeans", kmeans, kmeans_scores, "distance", F.avg("distance"))):
        learned = models.filter("batch > 0").groupBy("batch").agg(F.sum("points").alias(f"{name}_points"))
        parts.append((f"{name}_points", f"{name}_{quality}", learned.join(
            scores.groupBy("batch").agg(measure.alias(f"{name}_{quality}")), "batch", "left")))
    rows = reduce(lambda a, b: a.join(b, "batch", "full"), (df for _, _, df in parts))
    so_far = Window.orderBy("batch")  # one row for each batch
    return rows.select("batch", *(c for points, quality, _ in parts for c in (
        F.coalesce(F.sum(points).over(so_far), F.lit(0)).cast("long").alias(points), quality)))


def online_linear_weight_drift(models: DataFrame) -> DataFrame:
    """How far the online regression model moves in each batch: the
    Euclidean norm of the weight change and the intercept change (0 for a
    batch without training points)."""
    diff = F.zip_with("weights", "weights_before", lambda a, b: (a - b) * (a - b))
    return models.select(
        "batch", "points",
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)).alias("weight_drift"),
        (F.col("intercept") - F.col("intercept_before")).alias("intercept_change"))


def logistic_confusion_by_batch(scored: DataFrame) -> DataFrame:
    """Per batch: true and false positives and negatives of the online
    classifier over test points labeled 0 or 1, and how many test points
    carry another label."""
    pos, neg = F.col("label") == 1.0, F.col("label") == 0.0
    said_pos, said_neg = F.col("class") == 1.0, F.col("class") == 0.0
    return scored.groupBy("batch").agg(
        F.count_if(pos & said_pos).alias("true_pos"),
        F.count_if(neg & said_pos).alias("false_pos"),
        F.count_if(neg & said_neg).alias("true_neg"),
        F.count_if(pos & said_neg).alias("false_neg"),
        F.count_if(~F.coalesce(pos | neg, F.lit(False))).alias("other_labels"))


def kmeans_inertia_by_batch(feed: DataFrame, models: DataFrame, width: int = VECTOR_DIMENSION) -> DataFrame:
    """Per batch: test points, the sum of squared distances to their
    assigned centres after the batch (inertia) and its mean."""
    centers = models.groupBy("batch").agg(
        F.sort_array(F.collect_list(F.struct("cluster", "center"))).alias("_c")).select(
        "batch", F.transform("_c", lambda e: e["center"]).alias("centers"))
    test = vector_test_points(feed, width)
    joined = join_models(test, centers, ["batch"], array_col="centers")
    nearest_center = F.col("centers")[km.nearest(F.col("centers"), "features")]
    sq = F.aggregate(F.zip_with(nearest_center, "features", lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, v: acc + v)
    return (joined.select("batch", sq.alias("sq")).groupBy("batch")
            .agg(F.count(F.lit(1)).alias("test_points"), F.sum("sq").alias("inertia"),
                 F.avg("sq").alias("mean_sq_distance")))


# DuckDB statements of the online regression, computed the direct way: a
# recursive query with one row per gradient step, batch after batch, and a
# per-point gradient at each step.

_W = REGRESSION_FEATURES
_W1 = REGRESSION_FEATURES + 1
_BATCHED_REGRESSION = batched_sql("regression_feed")
_DUCK_ONLINE_FOLD = f"""
WITH RECURSIVE
used AS ({USED_REGRESSION_SQL}),
train AS (SELECT batch, label AS y, list_append(features, 1.0::DOUBLE) AS z FROM used WHERE stream = 'train'),
seq AS (
  SELECT b.batch, row_number() OVER (ORDER BY b.batch) AS idx, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT batch FROM ({_BATCHED_REGRESSION})) b
  LEFT JOIN (SELECT batch, count(*) AS n FROM train GROUP BY batch) c USING (batch)),
fold(idx, t, theta, model, nlp, runs, done_batch, done_points, before) AS (
  SELECT 1::BIGINT, 0, NULL::DOUBLE[], list_transform(range({_W1}), lambda j: 0.0::DOUBLE), 0::BIGINT, 0,
         NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE[]
  UNION ALL
  SELECT CASE WHEN finish THEN idx + 1 ELSE idx END,
         CASE WHEN finish THEN 0 ELSE t + 1 END,
         CASE WHEN finish THEN NULL ELSE new END,
         CASE WHEN finish AND n > 0 THEN new ELSE model END,
         CASE WHEN finish THEN nlp + n ELSE nlp END,
         CASE WHEN finish THEN CASE WHEN n = 0 THEN 0 ELSE t + 1 END ELSE 0 END,
         CASE WHEN finish THEN batch END,
         CASE WHEN finish THEN n END,
         CASE WHEN finish THEN model END
  FROM (
    SELECT *, n = 0 OR t + 1 >= {LINEAR_ITERATIONS}
              OR (t + 1 >= 2 AND sqrt(list_sum(list_transform(list_zip(new, start), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                  < 0.001 * greatest(sqrt(list_sum(list_transform(new, lambda v: v * v))), 1.0)) AS finish
    FROM (
      SELECT *, CASE WHEN n = 0 THEN model
                     ELSE list_transform(list_zip(start, grad), lambda p: p[1] - ({LINEAR_STEP} / sqrt(t + 1)) * p[2]) END AS new
      FROM (
        SELECT f.idx, f.t, f.theta, f.model, f.nlp, s.batch, s.n, st.start, list(g ORDER BY j) AS grad
        FROM (
          SELECT f.idx, f.t, f.theta, f.model, f.nlp, jj.j,
                 avg((list_dot_product(CASE WHEN f.t = 0 THEN list_append(f.model[1:{_W}], 1.0::DOUBLE) ELSE f.theta END, tr.z)
                      - tr.y) * tr.z[jj.j + 1]) AS g
          FROM fold f JOIN seq s ON s.idx = f.idx
          CROSS JOIN (SELECT unnest(range({_W1})) AS j) jj
          LEFT JOIN train tr ON tr.batch = s.batch
          GROUP BY f.idx, f.t, f.theta, f.model, f.nlp, jj.j) f
        JOIN seq s ON s.idx = f.idx
        CROSS JOIN (SELECT CASE WHEN f.t = 0 THEN list_append(f.model[1:{_W}], 1.0::DOUBLE) ELSE f.theta END AS start) st
        GROUP BY f.idx, f.t, f.theta, f.model, f.nlp, s.batch, s.n, st.start)))
)
"""

ONLINE_LINEAR_FIT_SQL = f"""{_DUCK_ONLINE_FOLD}
SELECT done_batch AS batch, done_points AS points, nlp, runs::INTEGER AS iterations_run,
       model[{_W1}] AS intercept, model[1:{_W}] AS weights
FROM fold WHERE done_batch IS NOT NULL
"""

_DUCK_ONLINE_SCORED = f"""{_DUCK_ONLINE_FOLD},
models AS (SELECT done_batch AS batch, nlp - done_points AS nlp_before, before FROM fold WHERE done_batch IS NOT NULL),
scored AS (
  SELECT u.line_id, u.batch, u.label AS o, u.features AS x, m.nlp_before,
         list_dot_product(m.before, list_append(u.features, 1.0::DOUBLE)) AS p
  FROM used u JOIN models m USING (batch) WHERE u.stream = 'test'),
errs AS (
  SELECT *, abs(o - p) AS ae,
         CASE WHEN o <> 0 THEN abs(o - p) / o WHEN isnan(abs(o - p)) OR abs(o - p) = 0 THEN 'NaN'::DOUBLE
              ELSE 'Infinity'::DOUBLE END AS re
  FROM scored)"""

ONLINE_LINEAR_PREDICT_SQL = f"""{_DUCK_ONLINE_SCORED}
SELECT line_id, batch, o, p FROM errs
"""

ONLINE_LINEAR_REGRESSION_SQL = f"""{_DUCK_ONLINE_SCORED}
SELECT line_id, batch, o, p, ae, re, nlp_before AS nlp,
       printf('%02d:%02d:%02d', (((batch - 1) * {BATCH_SECONDS}) // 3600) % 24,
              (((batch - 1) * {BATCH_SECONDS}) // 60) % 60, ((batch - 1) * {BATCH_SECONDS}) % 60) AS time,
       {_W} AS features, {LINEAR_ITERATIONS} AS iter, {LINEAR_STEP} AS step, {LINEAR_FRACTION} AS batch_fraction, x
FROM errs
"""

ONLINE_ERROR_BY_BATCH_SQL = f"""{_DUCK_ONLINE_SCORED}
SELECT batch, count(*) AS test_points, first(nlp_before) AS nlp, avg(re) AS mre, avg(ae) AS mae
FROM errs GROUP BY batch
"""
