"""Text folder trees in, report files out."""

import glob
import os

from pyspark.sql import functions as F

from sensorlearn.plans import study as st
from sensorlearn.sources import datasets as ds

PLANS_SCHEMA = ("plan_id long, exp string, w int, iterations array<int>, step_from double, "
                "step_to double, step_by double, batch_fraction double")


def _tree(root):
    files = {
        "exp_lux/w_0002/pre_training/part-00000.txt": ["(3.0,[1.0,2.0])", "(4.0,[2.0,3.0])", "",
                                                       "(5.0,[3.0,4.0])"],
        "exp_lux/w_0002/pre_training/part-00001.txt": ["6.0,4.0 5.0"],
        "exp_lux/w_0002/pre_test/part-00000.txt": ["(7.0,[5.0,6.0])", "(8.0, [6.0, 7.0])"],
        "exp_hum_n1/w_10/pre_test/part-00000.txt": ["(1.0,[1.0])"],
    }
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return files


def test_read_text_tree_keeps_positions(spark, scratch):
    files = _tree(scratch)
    lines = ds.read_text_tree(spark, scratch)
    got = {(r.file_path, r.line_no): r.line for r in lines.collect()}
    want = {(f, i): text for f, ls in files.items() for i, text in enumerate(ls)}
    assert got == want
    folders = {(r.exp, r.w, r.role): (r.files, r.lines) for r in ds.scan_experiments(lines).collect()}
    assert folders[("lux", 2, "pre_training")] == (2, 5)
    assert folders[("hum_n1", 10, "pre_test")] == (1, 1)


def test_study_reports_per_dataset(spark, scratch):
    _tree(os.path.join(scratch, "data"))
    lines = ds.read_text_tree(spark, os.path.join(scratch, "data"))
    plans = spark.createDataFrame([(1, None, None, [3], 0.001, 0.002, 0.001, 1.0)], PLANS_SCHEMA)
    sweep = st.window_sweep_study(lines, plans)
    out = os.path.join(scratch, "out")
    st.write_study_reports(sweep, out)
    st.write_study_reports(sweep.filter(F.col("exp") == "lux"), out)
    parts = glob.glob(f"{out}/exp_lux/w_0002/paramStudy/*.csv")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        assert fh.readline().strip() == "b;w;i;s;re_1;mre"
    assert glob.glob(f"{out}/exp_hum_n1/w_0010/paramStudy/*.csv")


def test_command_line_runner(spark, data_root, scratch):
    from sensorlearn.__main__ import job_names, main
    assert "window_sweep_study" in job_names() and "table" not in job_names()
    out = os.path.join(scratch, "scan")
    assert main(["scan_experiments", os.path.join(data_root, "sf0.001"), out, "--format", "csv"]) == 0
    back = spark.read.options(sep=";", header="true").csv(out)
    assert back.columns == ["exp", "w", "role", "folder", "files", "lines"] and back.count() > 0
    assert main(["no_such_job", "x", "y"]) == 2


def test_csv_report_sink_round_trip(spark, data_root, scratch):
    from sensorlearn import jobs
    folder = os.path.join(data_root, "sf0.001")
    back = jobs.csv_report_sink(spark, folder, out_root=scratch)
    assert len(glob.glob(f"{scratch}/window_sweep_study/*.csv")) == 1
    sweep = jobs.window_sweep_study(spark, folder)
    key = ["exp", "w", "plan_id", "i", "k"]
    got = {tuple(r[c] for c in key): r for r in back.collect()}
    want = {tuple(r[c] for c in key): r for r in sweep.collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        for c in ("s", "re_1", "mre"):
            a, b = got[k][c], r[c]
            assert (a is None and b is None) or a == b or (a != a and b != b), (k, c, a, b)
