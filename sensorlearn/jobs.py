"""Jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``point_lines``, ``study_plans``, ``regression_feed``, ``class_feed``,
``vector_feed``, ``kmeans_seeds``, each as ``<name>.parquet``) and returns
the job's result as a DataFrame.  Jobs that write files put them under
``out_root``, or else in a folder under the session's shared checkpoint folder
that is the same in every run over the same tables: a rerun replaces its files.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.formatting import padded_label
from .operators import kmeans as km
from .plans import experiment as ex
from .plans import online as on
from .plans import quality as qa
from .plans import study as st
from .session import checkpoint_dir, ensure_importable, materialize, spread_small_input
from .sources import datasets as ds
from .sources import feeds as fd
from .sources.sinks import read_report, write_report
from .streaming import jobs as live
from .streaming.replay import write_prediction_batches
from .streaming.store import write_versions

FEEDS = (("regression", "regression_feed"), ("class", "class_feed"), ("vector", "vector_feed"))


LINE_TABLES = {"point_lines", "regression_feed", "class_feed", "vector_feed"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; line tables are spread over all cores when their
    files give fewer partitions than that."""
    ensure_importable(spark)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread_small_input(df) if name in LINE_TABLES else df


def _lines(spark, root):
    return table(spark, root, "point_lines")


def _plans(spark, root):
    return table(spark, root, "study_plans")


def output_root(spark: SparkSession, root: str, out_root: str | None = None) -> str:
    """Folder for files made from the tables in ``root``: ``out_root`` or one
    under the shared checkpoint folder."""
    if out_root:
        return out_root.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("no output folder given and no spark.checkpoint.dir set")
    return f"{base.rstrip('/')}/sensorlearn-out/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


# ------------------------------------------------------------- datasets

def scan_experiments(spark, root):
    return ds.scan_experiments(_lines(spark, root))


def scan_labeled_points(spark, root):
    return ds.scan_labeled_points(_lines(spark, root))


def decode_labeled_points(spark, root):
    return ds.decoded_lines(_lines(spark, root)).select("line_id", "valid", "label", "features")


def quarantine_bad_lines(spark, root):
    return ds.quarantine_bad_lines(_lines(spark, root))


def dimension_mismatch_check(spark, root):
    return qa.dimension_mismatch_check(_lines(spark, root))


def dataset_profile(spark, root):
    return qa.dataset_profile(_lines(spark, root))


def duplicate_files(spark, root):
    return qa.duplicate_files(_lines(spark, root))


def distinct_line_estimate(spark, root):
    return qa.distinct_line_estimate(_lines(spark, root))


def widen_features(spark, root):
    return ex.widen_features(_lines(spark, root), 3)


# --------------------------------------------------------------- studies

def parameter_grid(spark, root):
    from .operators.grid import parameter_grid as grid
    return grid(_plans(spark, root))


def _sweep(spark, root):
    return st.window_sweep_study(_lines(spark, root), _plans(spark, root))


def window_sweep_study(spark, root, out_root=None):
    """The window sweep.  It also writes one report per dataset folder
    (header ``b;w;i;s;re_1;mre``), replacing earlier ones, and the lines it set
    aside with their reason (``quarantine``), if it has a folder for them."""
    sweep = _sweep(spark, root)
    if out_root is not None or checkpoint_dir(spark):
        folder = f"{output_root(spark, root, out_root)}/window_sweep" if out_root is None else out_root
        sweep = materialize(sweep)
        st.write_study_reports(sweep, folder)
        ds.quarantine_bad_lines(_lines(spark, root)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return sweep


def study_report_files(spark, root, out_root=None):
    """Write the window sweep's report of every dataset, read the files back and
    return what they hold, once it is known to equal the study."""
    sweep = materialize(_sweep(spark, root))
    folder = f"{output_root(spark, root, out_root)}/study_reports"
    st.write_study_reports(sweep, folder)
    found = materialize(st.read_study_reports(spark, folder))
    dataset = F.concat(F.lit("exp_"), "exp", F.lit("/"), padded_label("w_", "w"))
    rows = lambda df, name: df.agg(F.count("*"), F.sum(F.xxhash64(name, *st.STUDY_COLUMNS).cast("decimal(38,0)"))).first()
    if rows(sweep, dataset) != rows(found, F.col("folder")):
        raise ValueError(f"the reports in {folder} differ from the study")
    return found


def text_folder_study(spark, root, out_root=None, iterations=(10, 15, 25, 50, 100), step=1e-10, steps=1000):
    """The study of datasets in text folders, with a fine grid: ``steps`` step
    sizes for each iteration count.  ``point_lines`` is written to such folders
    first; the study reads them alone and keeps the lines it can't use (``quarantine``)."""
    folder = f"{output_root(spark, root, out_root)}/text_folders"
    ds.write_text_tree(_lines(spark, root), f"{folder}/datasets")
    return folder_study(spark, f"{folder}/datasets", f"{folder}/quarantine", iterations, step, steps)


def folder_study(spark, datasets, quarantine=None, iterations=(10, 15, 25, 50, 100), step=1e-10, steps=1000):
    """The study of the datasets ``exp_*/w_*/<role>/<files>`` under the folder ``datasets``."""
    lines = ds.read_text_tree(spark, datasets)
    if quarantine:
        ds.quarantine_bad_lines(lines).write.mode("overwrite").parquet(quarantine)
    last = float(Decimal(repr(float(step))) * steps)
    plan = spark.createDataFrame([(0, None, None, list(iterations), float(step), last, float(step), 1.0)],
                                 "plan_id long, exp string, w int, iterations array<int>, step_from double, step_to double, "
                                 "step_by double, batch_fraction double")
    return st.window_sweep_study(lines, plan).drop("plan_id")


def parameter_study(spark, root):
    return st.parameter_study(_lines(spark, root), _plans(spark, root), "lux", 3, 101)


def study_models(spark, root):
    return st.study_models(_lines(spark, root), _plans(spark, root))


def overfitting_grid(spark, root):
    return st.overfitting_grid(_lines(spark, root), _plans(spark, root))


def forecast_vs_last_reading(spark, root):
    return st.forecast_vs_last_reading(_lines(spark, root), _plans(spark, root))


def best_config_per_dataset(spark, root):
    return st.best_config_per_dataset(_sweep(spark, root))


def best_window_per_experiment(spark, root):
    return st.best_window_per_experiment(best_config_per_dataset(spark, root))


def diverged_configs(spark, root):
    return st.diverged_configs(_lines(spark, root), _plans(spark, root))


def nonzero_label_study(spark, root):
    return st.nonzero_label_study(_lines(spark, root), _plans(spark, root))


def format_report(spark, root):
    return st.format_report(_sweep(spark, root))


def study_summary(spark, root):
    """The window sweep under long column names: Alpha, Iteration, Windows,
    Batch, Relative Error."""
    return st.study_summary(_sweep(spark, root))


def csv_report_sink(spark, root, out_root=None):
    """Write the window sweep study as one ``;``-separated report and read
    it back."""
    sweep = materialize(_sweep(spark, root))
    path = f"{output_root(spark, root, out_root)}/window_sweep_study"
    write_report(sweep, path)
    return read_report(spark, path, sweep.schema)


# ----------------------------------------------------------- experiments

def linear_fit(spark, root):
    return ex.linear_fit(_lines(spark, root))


def linear_fit_sampled(spark, root, iterations=10, step=ex.EXPERIMENT_STEP, fraction=0.5, seed=42):
    from .operators.linear import fit_sampled
    lines = _lines(spark, root)
    files = ds.line_files(lines)
    train = ds.kept_points(lines).filter(F.col("role") == ds.TRAIN)
    return fit_sampled(train, ds.datasets(files), ds.DATASET, iterations, step, fraction, seed, sizes=ds.line_counts(files, ds.TRAIN))


linear_fit_sampled_fixed = linear_fit_sampled  # its sampling rule is fixed


def linear_predict(spark, root):
    return ex.linear_predict(_lines(spark, root))


def prediction_report(spark, root):
    return ex.prediction_report(_lines(spark, root))


def mean_relative_error(spark, root):
    return ex.mean_relative_error(_lines(spark, root))


def first_relative_error(spark, root):
    return ex.first_relative_error(_lines(spark, root))


def relative_error_quantiles(spark, root):
    return ex.relative_error_quantiles(_lines(spark, root))


def overfitting_check(spark, root):
    return ex.overfitting_check(_lines(spark, root))


def single_experiment(spark, root, out_root=None):
    return ex.single_experiment(_lines(spark, root), out_root=out_root or f"{output_root(spark, root)}/experiments")


def experiment_report_files(spark, root, out_root=None):
    """Write the predictions and the summary of the single experiment for every
    dataset, and return the header and the number of lines found in each file."""
    folder = f"{output_root(spark, root, out_root)}/experiment_reports"
    ex.single_experiment(_lines(spark, root), out_root=folder, check=True)
    return ex.experiment_reports(spark, folder)


# ----------------------------------------------------------------- feeds

def _feed(spark, root, name):
    return table(spark, root, dict(FEEDS)[name])


def paired_microbatches(spark, root):
    parts = [fd.paired_microbatches(table(spark, root, t), name) for name, t in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def preexisting_files(spark, root):
    parts = [fd.preexisting_files(table(spark, root, t), name) for name, t in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def batch_point_count(spark, root):
    return fd.usable_training_counts(_feed(spark, root, "regression"), _feed(spark, root, "class"),
                                     _feed(spark, root, "vector"))


def running_point_count(spark, root):
    return fd.running_point_count(batch_point_count(spark, root))


def elapsed_clock(spark, root):
    return fd.elapsed_clock(_feed(spark, root, "regression"))


def stream_labeled_points(spark, root):
    return fd.stream_labeled_points(_feed(spark, root, "regression"))


def stream_vectors(spark, root):
    return fd.stream_vectors(_feed(spark, root, "vector"))


def decode_vectors(spark, root):
    return fd.decode_vectors(_feed(spark, root, "vector"))


def class_label_check(spark, root):
    return fd.class_label_check(_feed(spark, root, "class"))


PARTITION_LABEL_SQL = f"""
{qa.WINDOW_LABELS_SQL}
UNION ALL
{fd.BATCH_LABELS_SQL}
"""


def partition_label(spark, root):
    windows = qa.window_labels(_lines(spark, root))
    points = fd.regression_points(_feed(spark, root, "regression"))
    batches = on.batch_labels(points.filter(F.col("stream") == "test"))
    return windows.unionByName(batches)


# ---------------------------------------------------------- online linear

def _linear(spark, root):
    feed = _feed(spark, root, "regression")
    return feed, on.online_linear_models(feed)


def online_linear_fit(spark, root, out_root=None):
    """Model after every batch; with ``out_root`` also written as a
    versioned model table (``models/version=<n>``)."""
    fit = on.online_linear_fit(_linear(spark, root)[1])
    if out_root is not None:
        write_versions(fit, f"{out_root}/models")
    return fit


def online_linear_predict(spark, root):
    feed, models = _linear(spark, root)
    return on.online_linear_predict(feed, models)


def online_linear_regression(spark, root, out_root=None):
    """Per-point predictions; with ``out_root`` also the versioned model
    table and one ``pred_<batch>`` report folder per batch."""
    feed, models = _linear(spark, root)
    report = on.online_linear_regression(feed, models)
    if out_root is not None:
        write_versions(on.online_linear_fit(models), f"{out_root}/models")
        write_prediction_batches(report, f"{out_root}/predictions")
    return report


def training_progress(spark, root):
    feed = _feed(spark, root, "regression")
    return on.training_progress(feed, on.points_learned(feed))


def online_error_by_batch(spark, root):
    return on.online_error_by_batch(online_linear_regression(spark, root))


def online_linear_weight_drift(spark, root):
    return on.online_linear_weight_drift(_linear(spark, root)[1])


def csv_batch_sink(spark, root, out_root=None):
    """Write every batch of online predictions to ``pred_<batch>`` and read
    the files back."""
    report = online_linear_regression(spark, root)
    path = f"{output_root(spark, root, out_root)}/online_predictions"
    write_prediction_batches(report, path)
    return spark.read.options(sep=";", header="true", inferSchema="false").csv(f"{path}/pred_*")


def online_learners_from_folders(spark, root, out_root=None, seconds=60):
    """Run the three online learners on text folders, as file streams, and follow
    their progress batch by batch.  The feeds are written to such folders first."""
    folder = f"{output_root(spark, root, out_root)}/live_{seconds}"
    for name, _ in FEEDS:
        fd.write_feed_files(_feed(spark, root, name), f"{folder}/{name}")
    return learn_from_folders(spark, folder, table(spark, root, "kmeans_seeds"), seconds)


def learn_from_folders(spark, folder, seeds=None, seconds=60):
    """Start each learner on the ``train`` and ``test`` folders under
    ``<folder>/regression``, ``class`` and ``vector``, and go through all files that are
    there.  After a stop, the next call goes on at the first unfinished batch.
    K-means starts from ``seeds`` or from random centres."""
    seeds = seeds if seeds is not None else km.random_centers(spark, 5, fd.VECTOR_DIMENSION, 42)
    options = {"interval_seconds": seconds, "folders": False}
    paths = lambda name: (f"{folder}/{name}-models", f"{folder}/{name}-out")
    learners = {"regression": live.OnlineLinearJob(spark, *paths("regression"), **options),
                "class": live.OnlineLogisticJob(spark, *paths("class"), **options),
                "vector": live.OnlineKMeansJob(spark, *paths("vector"), seeds, **options)}
    for name, job in learners.items():
        job.start(f"{folder}/{name}/train", f"{folder}/{name}/test", f"{folder}/{name}-checkpoint", available_now=True).awaitTermination()
    return on.learning_progress(*(x for job in learners.values() for x in (job.store.history(), job.scores.history())))


def deploy_study_model(spark, root, out_root=None, exp="lux", w=90):
    """Put the study's best model of one dataset to work on the regression stream,
    and compare its errors, batch by batch, with those of the model that learns online."""
    folder, feed = f"{output_root(spark, root, out_root)}/deployed", _feed(spark, root, "regression")
    st.chosen_model(_lines(spark, root), _plans(spark, root), exp, w).write.mode("overwrite").parquet(f"{folder}/model")
    fd.write_feed_files(feed.filter("stream = 'test'"), folder)
    live.score_stream(spark, f"{folder}/test", f"{folder}/model", f"{folder}/scored", f"{folder}/checkpoint", w).awaitTermination()
    scored = spark.read.schema("batch long, o double, p double").parquet(f"{folder}/scored").groupBy("batch").agg(
        F.avg(F.abs(F.col("o") - F.col("p"))).alias("study_mae"))
    online = on.online_linear_regression(feed, on.online_linear_models(feed)).groupBy("batch").agg(
        F.count("*").alias("test_points"), F.avg("ae").alias("online_mae"))
    return online.join(scored, "batch", "left").select("batch", "test_points", "study_mae", "online_mae")


def online_kmeans_from_init(spark, root, out_root=None, clusters=5, dimension=4, seconds=2, seed=42):
    """Online k-means on text folders from random starting centres: every
    cluster after every batch (0: the start), and whether a split changed it."""
    folder = f"{output_root(spark, root, out_root)}/kmeans_{clusters}_{seed}"
    fd.write_feed_files(_feed(spark, root, "vector"), folder)
    job = live.OnlineKMeansJob(spark, f"{folder}/models", f"{folder}/out", km.random_centers(spark, clusters, dimension, seed), dimension,
                               interval_seconds=seconds, folders=False)
    job.start(f"{folder}/train", f"{folder}/test", f"{folder}/checkpoint", available_now=True).awaitTermination()
    changed = F.col("split") & ((F.col("cluster") == F.col("heavy")) | (F.col("cluster") == F.col("light")))
    return job.store.history().select("batch", "cluster", "center", "weight", "points", F.coalesce(changed, F.lit(False)).alias("split"))


# -------------------------------------------------------- online logistic

def _logistic(spark, root):
    feed = _feed(spark, root, "class")
    return feed, on.online_logistic_models(feed)


def online_logistic_fit(spark, root, out_root=None):
    models = _logistic(spark, root)[1]
    if out_root is not None:
        write_versions(models, f"{out_root}/models")
    return models


def online_logistic_regression(spark, root):
    feed, models = _logistic(spark, root)
    return on.online_logistic_regression(feed, models)


def logistic_accuracy_by_batch(spark, root):
    return on.logistic_accuracy_by_batch(online_logistic_regression(spark, root))


def logistic_confusion_by_batch(spark, root):
    return on.logistic_confusion_by_batch(online_logistic_regression(spark, root))


def stream_preview(spark, root):
    feed, models = _logistic(spark, root)
    return on.stream_preview(on.online_logistic_regression(feed, models, with_order=True))


# ---------------------------------------------------------- online k-means

def _kmeans(spark, root):
    feed = _feed(spark, root, "vector")
    return feed, on.online_kmeans_models(feed, table(spark, root, "kmeans_seeds"))


def online_kmeans_fit(spark, root, out_root=None):
    fit = on.online_kmeans_fit(_kmeans(spark, root)[1])
    if out_root is not None:
        write_versions(fit, f"{out_root}/models")
    return fit


def online_kmeans(spark, root):
    feed, models = _kmeans(spark, root)
    return on.online_kmeans(feed, models)


def kmeans_assignment_counts(spark, root):
    return on.kmeans_assignment_counts(online_kmeans(spark, root))


def kmeans_split_events(spark, root):
    return on.kmeans_split_events(_kmeans(spark, root)[1])


def center_drift_by_batch(spark, root):
    return on.center_drift_by_batch(_kmeans(spark, root)[1])


def kmeans_init(spark, root, k=5, seed=42):
    return on.kmeans_init(_feed(spark, root, "vector"), k, seed)


def kmeans_inertia_by_batch(spark, root):
    feed, models = _kmeans(spark, root)
    return on.kmeans_inertia_by_batch(feed, models)
