"""Data-quality reports on the dataset line table, run before a study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.errors import is_zero
from ..functions.formatting import padded_label
from ..functions.text import has_nan
from ..sources.datasets import FOLDER, decoded_lines, quarantine_bad_lines, with_dataset_keys
from ..sources.datasets import DECODED_LINES_SQL as _DECODED
from ..sources.datasets import KEYED_LINES_SQL as _KEYED
from ..sources.datasets import QUARANTINE_BAD_LINES_SQL as _QUARANTINE


def dataset_profile(lines: DataFrame) -> DataFrame:
    """Per dataset role folder: lines, kept points, bad lines, exact distinct
    line texts, zero labels, points with a NaN and the label range."""
    d = decoded_lines(lines)
    kept = F.col("valid") & (F.size("features") == F.col("w"))
    real = kept & ~F.isnan("label")
    return d.groupBy(*FOLDER).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("points"),
        F.count_if(~kept).alias("bad"),
        F.countDistinct(F.sha2("line", 256)).alias("distinct_lines"),  # long lines stay where they are
        F.count_if(kept & is_zero("label")).alias("zero_labels"),
        F.count_if(kept & has_nan("label", "features")).alias("nan_points"),
        F.min(F.when(real, F.col("label"))).alias("label_min"),
        F.max(F.when(real, F.col("label"))).alias("label_max"),
        F.avg(F.when(real, F.col("label"))).alias("label_mean"),
    ).select(*FOLDER, "lines", "points", (F.col("lines") - F.col("points")).alias("bad"),
             "distinct_lines", "zero_labels", "nan_points", "label_min", "label_max", "label_mean")


def distinct_line_estimate(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct line texts per folder."""
    return (with_dataset_keys(lines).groupBy(*FOLDER)
            .agg(F.approx_count_distinct("line", rsd).cast("double").alias("distinct_estimate")))


def dimension_mismatch_check(lines: DataFrame) -> DataFrame:
    """Per folder, decodable lines whose feature count is not the window."""
    wrong = with_dataset_keys(
        quarantine_bad_lines(lines).filter(F.col("reason") == "wrong_dimension"))
    return wrong.groupBy(*FOLDER).agg(
        F.count(F.lit(1)).alias("mismatches"),
        F.min("n_features").alias("min_features"),
        F.max("n_features").alias("max_features"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats a file with a smaller path.

    A file's content is its line texts in ``line_no`` order.  Files are
    grouped by an order-aware fingerprint (line count plus three sums of
    32-bit hashes of ``(line_no, line)``), which needs no file to be
    gathered in one place; every candidate is then checked line by line
    against the smallest path of its group, so the answer is exact."""
    def part(seed):
        return F.sum(F.xxhash64(F.lit(seed), "line_no", "line").bitwiseAND(F.lit(0xFFFFFFFF)))
    prints = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), part(1).alias("h1"), part(2).alias("h2"),
        part(3).alias("h3"))
    groups = prints.groupBy("lines", "h1", "h2", "h3").agg(
        F.min("file_path").alias("same_as"), F.count(F.lit(1)).alias("_n"))
    candidates = (prints.join(groups.filter(F.col("_n") > 1), ["lines", "h1", "h2", "h3"])
                  .filter(F.col("file_path") != F.col("same_as"))
                  .select("file_path", "same_as", "lines"))
    mine = lines.select("file_path", "line_no", "line").join(
        candidates.select("file_path", "same_as"), "file_path")
    rep = (lines.select(F.col("file_path").alias("same_as"), "line_no", F.col("line").alias("rep_line"))
           .join(candidates.select("same_as"), "same_as", "left_semi"))
    matched = (mine.join(rep, ["same_as", "line_no"])
               .filter(F.col("line") == F.col("rep_line"))
               .groupBy("file_path").agg(F.count(F.lit(1)).alias("_matched")))
    return (candidates.join(matched, "file_path")
            .filter(F.col("_matched") == F.col("lines"))
            .select("file_path", "same_as", "lines"))


def window_labels(lines: DataFrame) -> DataFrame:
    """Canonical folder label of every window size found."""
    ws = with_dataset_keys(lines).select("w").distinct()
    return ws.select(F.lit("window").alias("kind"), F.col("w").cast("long").alias("n"),
                     padded_label("w_", "w").alias("label"))


# DuckDB SQL over the table ``point_lines`` stating what the reports return.

DATASET_PROFILE_SQL = f"""
SELECT exp, w, role, count(*) AS lines,
       count(*) FILTER (WHERE valid AND len(features) = w) AS points,
       count(*) - count(*) FILTER (WHERE valid AND len(features) = w) AS bad,
       count(DISTINCT line) AS distinct_lines,
       count(*) FILTER (WHERE valid AND len(features) = w AND label = 0) AS zero_labels,
       count(*) FILTER (WHERE valid AND len(features) = w
                        AND (isnan(label) OR list_bool_or(list_transform(features, lambda x: isnan(x))))) AS nan_points,
       min(label) FILTER (WHERE valid AND len(features) = w AND NOT isnan(label)) AS label_min,
       max(label) FILTER (WHERE valid AND len(features) = w AND NOT isnan(label)) AS label_max,
       avg(label) FILTER (WHERE valid AND len(features) = w AND NOT isnan(label)) AS label_mean
FROM ({_DECODED}) GROUP BY exp, w, role
"""

DIMENSION_MISMATCH_CHECK_SQL = f"""
SELECT k.exp, k.w, k.role, count(*) AS mismatches, min(q.n_features) AS min_features,
       max(q.n_features) AS max_features
FROM ({_QUARANTINE}) q JOIN ({_KEYED}) k USING (line_id)
WHERE q.reason = 'wrong_dimension' GROUP BY k.exp, k.w, k.role
"""

DUPLICATE_FILES_SQL = """
WITH files AS (
  SELECT file_path, list(line ORDER BY line_no) AS content, count(*) AS lines
  FROM point_lines GROUP BY file_path),
groups AS (
  SELECT content, min(file_path) AS same_as, count(*) AS n FROM files GROUP BY content)
SELECT f.file_path, g.same_as, f.lines
FROM files f JOIN groups g ON f.content = g.content
WHERE g.n > 1 AND f.file_path <> g.same_as
"""

WINDOW_LABELS_SQL = f"""
SELECT DISTINCT 'window' AS kind, w::BIGINT AS n, printf('w_%04d', w) AS label
FROM ({_KEYED})
"""
