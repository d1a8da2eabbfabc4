"""Text folders: written, read by several tasks, studied and learned from."""

import os

import pytest
from pyspark.sql import functions as F

from sensorlearn import jobs
from sensorlearn.functions.errors import mean_error
from sensorlearn.plans import online as on
from sensorlearn.plans import study as st
from sensorlearn.sources import datasets as ds
from sensorlearn.sources import feeds as fd


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_large_files_are_read_in_blocks(spark, scratch):
    lines = {f"exp_a b+c%/w_0003/pre_test/part-{k}.txt": [f"line {j} of {k}" if j % 7 else "" for j in range(3000 * k + 1)] for k in range(3)}
    rows = [(f, j, text) for f, own in lines.items() for j, text in enumerate(own)]
    table = spark.createDataFrame(rows, "file_path string, line_no long, line string").repartition(5)
    for _ in range(2):  # the second run replaces the files
        assert ds.write_text_tree(table, scratch) == 3
    assert sorted(os.listdir(scratch)) == ["exp_a b+c%"]
    names = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "0"}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        got = ds.read_text_tree(spark, scratch)
        assert got.rdd.getNumPartitions() > 8
        assert sorted((r.file_path, r.line_no, r.line) for r in got.collect()) == sorted(rows)
        assert got.select("line_id").distinct().count() == len(rows)
    finally:
        for name in names:
            spark.conf.unset(name)


def test_files_keep_their_times(spark, scratch, tables):
    feed = spark.read.parquet(f"{tables}/class_feed.parquet")
    fd.write_feed_files(feed, scratch)
    for r in feed.groupBy("file_name").agg(F.unix_millis(F.max("modified")).alias("t"), F.count("*").alias("n")).collect():
        path = os.path.join(scratch, r.file_name)
        assert round(os.stat(path).st_mtime * 1000) == r.t
        with open(path, newline="") as file:
            assert file.read().count("\n") == r.n


def test_study_of_folders_equals_the_study_of_the_table(spark, tables, scratch):
    got = jobs.text_folder_study(spark, tables, out_root=scratch, iterations=(3, 10), step=1e-7, steps=4)
    plan = spark.createDataFrame([(0, None, None, [3, 10], 1e-7, 4e-7, 1e-7, 1.0)],
                                 "plan_id long, exp string, w int, iterations array<int>, step_from double, step_to double, "
                                 "step_by double, batch_fraction double")
    lines = spark.read.parquet(f"{tables}/point_lines.parquet")
    want = {(r.exp, r.w, r.i, r.k): r for r in st.window_sweep_study(lines, plan).collect()}
    got = {(r.exp, r.w, r.i, r.k): r for r in got.collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        for c in ("s", "re_1", "mre"):
            assert r[c] == want[key][c] or r[c] == pytest.approx(want[key][c], rel=1e-9, nan_ok=True)
    assert spark.read.parquet(f"{scratch}/text_folders/quarantine").count() == ds.quarantine_bad_lines(lines).count()


@pytest.mark.parametrize("job", ["study_report_files", "experiment_report_files"])
def test_reports_are_the_same_after_a_rerun(spark, tables, scratch, job):
    first = _rows(getattr(jobs, job)(spark, tables, out_root=scratch))
    assert first and first == _rows(getattr(jobs, job)(spark, tables, out_root=scratch))


def test_learners_stop_and_go_on(spark, tables, scratch):
    """Files arrive in two parts, with a stop between; a stored feed gives the same."""
    feeds = {name: spark.read.parquet(f"{tables}/{table}.parquet") for name, table in jobs.FEEDS}
    seeds = spark.read.parquet(f"{tables}/kmeans_seeds.parquet")
    half = fd.batch_of("modified", seconds=60) <= 20
    for part in (half, ~half):
        for name, feed in feeds.items():
            fd.write_feed_files(feed.filter(part), f"{scratch}/{name}")
            for stream in ("train", "test"):
                os.makedirs(f"{scratch}/{name}/{stream}", exist_ok=True)
        got = jobs.learn_from_folders(spark, scratch, seeds, 60)
    got = {r.batch: r for r in got.collect()}
    cut = {name: fd.with_batch(feed, seconds=60) for name, feed in feeds.items()}
    assert sorted(got) == sorted({r.batch for feed in cut.values() for r in feed.select("batch").distinct().collect()})
    linear, logistic = on.online_linear_models(cut["regression"]), on.online_logistic_models(cut["class"])
    kmeans = on.online_kmeans_models(cut["vector"], seeds)
    want = on.learning_progress(
        linear, on.online_linear_regression(cut["regression"], linear), logistic, on.online_logistic_regression(cut["class"], logistic),
        kmeans, on.online_kmeans(cut["vector"], kmeans, with_order=True))
    for r in want.collect():
        assert [r[c] for c in r.asDict() if "points" in c] == [got[r.batch][c] for c in r.asDict() if "points" in c]
        for c in ("linear_mae", "logistic_correct", "kmeans_distance"):
            assert got[r.batch][c] == r[c] or got[r.batch][c] == pytest.approx(r[c], rel=1e-6)


def test_infinite_errors(spark):
    inf, nan = float("inf"), float("nan")
    for errors, mean in (([1.0, 3.0], 2.0), ([inf, -inf], inf), ([1.0, -inf], -inf), ([inf, nan], nan), ([None, 2.0], 2.0), ([None], None)):
        got = spark.createDataFrame([(e,) for e in errors], "re double").agg(mean_error("re").alias("m")).first().m
        assert got == mean or got != got and mean != mean
