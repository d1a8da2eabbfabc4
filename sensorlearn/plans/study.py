"""Parameter studies: every dataset × every matching plan × every grid point.

Flow, with one pass over the training data for the whole study:

1. decode the line table into points (``sources.datasets``);
2. match plans to datasets and expand their grids (``operators.grid``);
3. compute each dataset's training moments once and run the descent for
   all its grid points on executors (``operators.linear.fit_grid``);
4. materialize the model table, then score test (and, where asked,
   training) points against all models of their dataset by matrix products,
   which give partial sums for each grid point
   (``operators.scoring.grid_errors``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.errors import is_finite
from ..functions.formatting import format_decimal
from ..functions.text import has_nan
from ..operators.grid import PARAMETER_GRID_SQL, matching_plans, parameter_grid
from ..operators.linear import duck_descent_sql, fit_grid
from ..operators.scoring import grid_errors, keep
from ..sources.datasets import DATASET, KEPT_POINTS_SQL, KEYED_LINES_SQL, TEST, TRAIN, datasets, kept_points, line_counts, line_files, with_dataset_keys
from ..sources.datasets import read_reports, report_file
from ..sources.sinks import report_lines, write_files

GRID_KEY = ["exp", "w", "plan_id", "i", "k"]
MODEL_COLS = ["exp", "w", "plan_id", "b", "i", "k", "s", "iterations_run", "intercept", "weights", "stable"]


class Study:
    """Shared parts of a study over one line table and one plan table."""

    def __init__(self, lines: DataFrame, plans: DataFrame):
        self.lines = lines
        self.plans = plans
        self.points = kept_points(lines)
        self.files = line_files(lines)
        self._models = None

    def grid(self) -> DataFrame:
        matched = matching_plans(datasets(self.files), self.plans)
        return matched.join(parameter_grid(self.plans), "plan_id")

    def models(self) -> DataFrame:
        """Materialized model table of every grid point."""
        if self._models is None:
            train = self.points.filter(F.col("role") == TRAIN)
            fitted = fit_grid(train, self.grid(), keys=DATASET, ids=["plan_id", "k", "b"], sizes=line_counts(self.files, TRAIN))
            self._models = keep(fitted.select(*MODEL_COLS))
        return self._models

    def errors(self, roles=(TEST,)) -> DataFrame:
        """Per grid point and role: points, mre, the error of the first point
        in input order (``re_1``), zero labels and the mre over non-zero
        labels."""
        found = self.compared(self.points, roles)
        others = F.col("points") - F.col("zero_labels")
        return found.select(*GRID_KEY, "role", "points", "re_1", "zero_labels", (F.col("re_sum") / F.col("points")).alias("mre"),
                            F.when(others > 0, F.col("nonzero_sum") / others).alias("mre_nonzero"))

    def compared(self, points: DataFrame, roles=(TEST,)) -> DataFrame:
        """Sums of errors of every grid point over ``points``."""
        points = points.filter(F.col("role").isin(*roles)).withColumnRenamed("label", "o")
        return grid_errors(points, self.models(), line_counts(self.files, *roles), ["plan_id", "i", "k"])


def window_sweep_study(lines: DataFrame, plans: DataFrame, study: Study | None = None) -> DataFrame:
    """For every dataset, matching plan and grid point: ``re_1`` of the
    first test point and ``mre`` over all test points (NULL without test
    points)."""
    study = study or Study(lines, plans)
    models = study.models().select("exp", "w", "plan_id", "b", "i", "k", "s")
    test = (study.errors((TEST,)).filter(F.col("role") == TEST)
            .select(*GRID_KEY, "re_1", "mre"))
    return (models.join(test, GRID_KEY, "left")
            .select("exp", "w", "plan_id", "b", "i", "k", "s", "re_1", "mre"))


def parameter_study(lines: DataFrame, plans: DataFrame, exp: str = "lux", w: int = 3,
                    plan_id: int = 101) -> DataFrame:
    """The study of one dataset and one plan, in report layout
    ``b, w, i, k, s, re_1, mre``.  Only that dataset is read and fitted."""
    path = F.col("file_path")
    one = lines.filter(path.startswith(f"exp_{exp}/w_")).filter(
        F.regexp_extract(path, r"^exp_[^/]+/w_([0-9]+)/", 1).try_cast("int") == F.lit(w))
    picked = plans.filter(F.col("plan_id") == F.lit(plan_id))
    sweep = window_sweep_study(one, picked)
    return sweep.filter((F.col("exp") == exp) & (F.col("w") == w)).select(
        "b", "w", "i", "k", "s", "re_1", "mre")


def study_models(lines: DataFrame, plans: DataFrame, study: Study | None = None) -> DataFrame:
    """The fitted model of every grid point."""
    study = study or Study(lines, plans)
    return study.models().select("exp", "w", "plan_id", "i", "k", "s", "iterations_run",
                                 "intercept", "weights")


def overfitting_grid(lines: DataFrame, plans: DataFrame, study: Study | None = None) -> DataFrame:
    """Training and test mre of every grid point, and their gap."""
    study = study or Study(lines, plans)
    errs = study.errors((TRAIN, TEST))
    wide = errs.groupBy(*GRID_KEY).agg(
        F.first(F.when(F.col("role") == TRAIN, F.col("mre")), ignorenulls=True).alias("train_mre"),
        F.first(F.when(F.col("role") == TEST, F.col("mre")), ignorenulls=True).alias("test_mre"))
    models = study.models().select(*GRID_KEY, "s")
    return (models.join(wide, GRID_KEY, "left")
            .withColumn("gap", F.col("train_mre") - F.col("test_mre"))
            .select(*GRID_KEY, "s", "train_mre", "test_mre", "gap"))


def best_config_per_dataset(sweep: DataFrame) -> DataFrame:
    """Per dataset, the grid point with the smallest finite mre (ties: the
    smaller s, then i, then plan_id)."""
    finite = sweep.filter(is_finite("mre"))
    best = F.min_by(F.struct("plan_id", "i", "s", "re_1", "mre"),
                    F.struct("mre", "s", "i", "plan_id"))
    return (finite.groupBy(*DATASET).agg(best.alias("_b"))
            .select(*DATASET, "_b.plan_id", "_b.i", "_b.s", "_b.re_1", "_b.mre"))


def best_window_per_experiment(best: DataFrame) -> DataFrame:
    """Per experiment, the window whose best configuration has the smallest
    mre (ties: the smaller window), and how many windows competed."""
    pick = F.min_by(F.struct("w", "mre"), F.struct("mre", "w"))
    return (best.groupBy("exp").agg(pick.alias("_b"), F.count(F.lit(1)).cast("int").alias("windows"))
            .select("exp", "_b.w", "_b.mre", "windows"))


def diverged_configs(lines: DataFrame, plans: DataFrame, study: Study | None = None) -> DataFrame:
    """Grid points whose model has an infinite or NaN coefficient, and
    whether the training data itself holds a NaN."""
    study = study or Study(lines, plans)
    models = study.models()
    bad = models.filter(~is_finite("intercept")
                        | F.exists("weights", lambda x: ~is_finite(x)))
    nan_input = (study.points.filter(F.col("role") == TRAIN)
                 .groupBy(*DATASET).agg(F.max(has_nan("label", "features")).alias("nan_input")))
    return (bad.join(nan_input, DATASET, "left")
            .select("exp", "w", "plan_id", "i", "k", "s",
                    F.coalesce("nan_input", F.lit(False)).alias("nan_input")))


def nonzero_label_study(lines: DataFrame, plans: DataFrame, study: Study | None = None) -> DataFrame:
    """The sweep with mre over test points whose label is not zero."""
    study = study or Study(lines, plans)
    errs = study.errors((TEST,)).filter(F.col("role") == TEST).select(
        *GRID_KEY, "zero_labels", (F.col("points") - F.col("zero_labels")).alias("points"),
        F.col("mre_nonzero").alias("mre"))
    models = study.models().select(*GRID_KEY, "s")
    return (models.join(errs, GRID_KEY, "left")
            .select(*GRID_KEY, "s", F.coalesce("zero_labels", F.lit(0)).alias("zero_labels"),
                    F.coalesce("points", F.lit(0)).alias("points"), "mre"))


def forecast_vs_last_reading(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Per dataset, over test points without NaN: the mean absolute error of repeating
    the last reading, and the lowest that any stable model of the study reaches."""
    study = Study(lines, plans)
    points = study.points.filter(~has_nan("label", "features"))
    last = (points.filter(F.col("role") == TEST).groupBy(*DATASET)
            .agg(F.count("*").alias("points"), F.avg(F.abs(F.col("label") - F.element_at("features", -1))).alias("last_mae")))
    stable = study.models().filter("stable").select("exp", "w", "plan_id", "i", "k")
    models = (study.compared(points).join(stable, GRID_KEY).withColumn("mae", F.col("ae_sum") / F.col("points"))
              .filter(is_finite("mae")).groupBy(*DATASET).agg(F.min("mae").alias("model_mae")))
    return last.join(models, DATASET, "left").select(*DATASET, "points", "last_mae", "model_mae")


def chosen_model(lines: DataFrame, plans: DataFrame, exp: str, w: int) -> DataFrame:
    """The model of one dataset with the lowest mre over non-zero labels (ties:
    smaller s, then i, then plan_id): intercept and weights, or no row."""
    keyed = with_dataset_keys(lines)
    study = Study(keyed.filter((F.col("exp") == exp) & (F.col("w") == w)).select(*lines.columns), plans)
    models = study.models().select(*GRID_KEY, "s", "intercept", "weights")
    return (study.errors().filter(is_finite("mre_nonzero")).select(*GRID_KEY, "mre_nonzero").join(models, GRID_KEY)
            .orderBy("mre_nonzero", "s", "i", "plan_id").limit(1).select("intercept", "weights"))


def format_report(sweep: DataFrame) -> DataFrame:
    """Readable text of step sizes (20 decimals) and errors (5 decimals)."""
    return sweep.select(*GRID_KEY,
                        format_decimal("s", 20).alias("s_text"),
                        format_decimal("re_1", 5).alias("re_1_text"),
                        format_decimal("mre", 5).alias("mre_text"))


def study_summary(sweep: DataFrame) -> DataFrame:
    """Study rows under long column names."""
    return sweep.select(F.col("s").alias("Alpha"), F.col("i").alias("Iteration"),
                        F.col("w").alias("Windows"), F.col("b").alias("Batch"),
                        F.col("mre").alias("Relative Error"))


STUDY_COLUMNS = ["b", "w", "i", "s", "re_1", "mre"]


def write_study_reports(sweep: DataFrame, root: str) -> None:
    """One ``;``-separated report ``exp_<exp>/w_<0000>/paramStudy/report.csv`` per
    dataset; rerunning replaces the reports of the datasets written."""
    file = report_file("paramStudy")
    headers = sweep.select(*DATASET).distinct().select(
        file.alias("file"), F.lit(0).alias("place"), F.lit(";".join(STUDY_COLUMNS)).alias("line"))
    write_files(headers.unionByName(report_lines(sweep, file, STUDY_COLUMNS)), root, "place")


def read_study_reports(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all study reports under ``root``: folder, header and the values as written."""
    lines = read_reports(spark, root, "paramStudy")
    value = lambda k, kind: F.when(F.get("fields", F.lit(k)) != "", F.get("fields", F.lit(k))).cast(kind)
    kinds = ["double", "int", "int", "double", "double", "double"]
    return lines.filter("line_no > 0").withColumn("fields", F.split("line", ";")).select(
        "folder", "header", *(value(k, kind).alias(c) for k, (c, kind) in enumerate(zip(STUDY_COLUMNS, kinds, strict=True))))


# DuckDB statement of the window sweep: the grid matched to every dataset,
# each grid point fitted by the direct recurrence, then scored on the test
# points (first point by input order, mean over all).
_DUCK_TRAIN = (f"SELECT exp, w, label AS y, list_append(features, 1.0::DOUBLE) AS z "
               f"FROM ({KEPT_POINTS_SQL}) WHERE role = 'pre_training'")
_DUCK_GRID = f"""
SELECT d.exp, d.w, g.plan_id, g.k, g.b, g.i, g.s
FROM (SELECT DISTINCT exp, w FROM ({KEYED_LINES_SQL})) d
JOIN study_plans p ON (p.exp IS NULL OR p.exp = d.exp) AND (p.w IS NULL OR p.w = d.w)
JOIN ({PARAMETER_GRID_SQL}) g ON g.plan_id = p.plan_id"""

WINDOW_SWEEP_STUDY_SQL = f"""
WITH RECURSIVE
{duck_descent_sql(_DUCK_TRAIN, _DUCK_GRID, ["exp", "w", "plan_id", "k", "b"])},
scored AS (
  SELECT m.exp, m.w, m.plan_id, m.i, m.k, te.o, te.file_path, te.line_no,
         abs(te.o - list_dot_product(m.theta, te.z)) AS ae
  FROM fitted m
  JOIN (SELECT exp, w, label AS o, list_append(features, 1.0::DOUBLE) AS z, file_path, line_no
        FROM ({KEPT_POINTS_SQL}) WHERE role = 'pre_test') te USING (exp, w)),
errs AS (
  SELECT exp, w, plan_id, i, k,
         arg_min(re, (file_path, line_no)) AS re_1, avg(re) AS mre
  FROM (SELECT *, CASE WHEN o <> 0 THEN ae / o WHEN isnan(ae) OR ae = 0 THEN 'NaN'::DOUBLE
                       ELSE 'Infinity'::DOUBLE END AS re FROM scored)
  GROUP BY exp, w, plan_id, i, k)
SELECT m.exp, m.w, m.plan_id, m.b, m.i, m.k, m.s, e.re_1, e.mre
FROM fitted m LEFT JOIN errs e USING (exp, w, plan_id, i, k)
"""

# The study of one dataset and plan, in report layout (the default job
# parameters: experiment lux, window 3, plan 101).
PARAMETER_STUDY_SQL = f"""
SELECT b, w, i, k, s, re_1, mre FROM ({WINDOW_SWEEP_STUDY_SQL})
WHERE exp = 'lux' AND w = 3 AND plan_id = 101
"""
