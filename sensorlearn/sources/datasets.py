"""Batch experiment datasets stored as text lines.

A dataset is one ``exp_<name>/w_<window>`` folder with a ``pre_training``
and a ``pre_test`` role folder of text files.  The line table has one row
per text line: ``line_id``, ``file_path`` (relative to the dataset root),
``line_no`` (0-based position in its file) and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import padded_label
from ..functions.text import with_decoded_point
from ..functions.text import DUCK_DECODE_POINTS_SQL as _DUCK_DECODE
from ..operators.ranking import sequence_number
from ..session import materialize
from .sinks import write_files

PATH_PATTERN = r"^exp_([^/]+)/w_([0-9]+)/(pre_training|pre_test)/[^/]+$"
FOLDER_PATTERN = r"^([^/]+/[^/]+/[^/]+)/"
TRAIN = "pre_training"
TEST = "pre_test"
DATASET = ["exp", "w"]
FOLDER = ["exp", "w", "role"]


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """``lines`` (file_name, block_start, line and others), as read from text files,
    with ``line_no`` from 0 and a ``line_id`` made of both; stored.

    Large files are read by several tasks, block by block.  A line's number is its
    place in its block after the lines of all earlier blocks of the file."""
    lines = materialize(lines.withColumn("at", F.monotonically_increasing_id()))
    blocks = lines.groupBy("file_name", "block_start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = lines.join(blocks, ["file_name", "block_start"]).withColumn("line_no", F.col("at") - F.col("first") + F.col("before"))
    return numbered.withColumn("line_id", F.xxhash64("file_name", "line_no")).drop("at", "first", "n", "before", "block_start")


def text_lines(reader, path: str) -> DataFrame:
    """Lines under ``path`` with their file, its time and the block they were read from."""
    return reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"))


def read_text_tree(spark: SparkSession, root: str) -> DataFrame:
    """The line table of a folder tree ``<root>/exp_*/w_*/<role>/<files>``:
    line_id, file_path (relative to ``root``), line_no, line."""
    lines = with_line_numbers(text_lines(spark.read, f"{root.rstrip('/')}/exp_*/w_*/*"))
    # Paths come as URIs, in which some characters are escaped.
    path = F.url_decode(F.replace(F.regexp_extract("file_name", r"(exp_[^/]+/w_[^/]+/[^/]+/[^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    return lines.select("line_id", path.alias("file_path"), "line_no", "line")


def write_text_tree(lines: DataFrame, root: str) -> int:
    """Write ``lines`` (file_path, line_no, line) as text files under their paths, and
    return how many.  Lines with a line break inside are left out: no file can hold them."""
    return write_files(lines.filter(~F.contains("line", F.lit("\n"))).select(F.col("file_path").alias("file"), "line", "line_no"),
                       root, "line_no")


def report_file(name: str) -> Column:
    """File of a dataset's report: ``exp_<exp>/w_<0000>/<name>/report.csv``."""
    return F.concat(F.lit("exp_"), "exp", F.lit("/"), padded_label("w_", "w"), F.lit(f"/{name}/report.csv"))


def read_reports(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All lines of the reports ``name`` of the datasets under ``root``: folder
    (``exp_<exp>/w_<0000>``), header (the report's first line), line_no, line."""
    lines = with_line_numbers(text_lines(spark.read, f"{root.rstrip('/')}/exp_*/w_*/{name}"))
    headers = lines.filter("line_no = 0").select("file_name", F.col("line").alias("header"))
    path = F.url_decode(F.replace(F.regexp_extract("file_name", r"(exp_[^/]+/w_[^/]+)/[^/]+/[^/]+$", 1), F.lit("+"), F.lit("%2B")))
    return lines.join(headers, "file_name").select(path.alias("folder"), "header", "line_no", "line")


def with_dataset_keys(lines: DataFrame) -> DataFrame:
    """Add ``exp``, ``w``, ``role`` and ``folder`` parsed from ``file_path``."""
    path = F.col("file_path")
    return lines.withColumns({
        "exp": F.regexp_extract(path, PATH_PATTERN, 1),
        "w": F.regexp_extract(path, PATH_PATTERN, 2).try_cast("int"),
        "role": F.regexp_extract(path, PATH_PATTERN, 3),
        "folder": F.regexp_extract(path, FOLDER_PATTERN, 1),
    })


def scan_experiments(lines: DataFrame) -> DataFrame:
    """One row per dataset role folder: files and lines it holds."""
    return (with_dataset_keys(lines)
            .groupBy(*FOLDER)
            .agg(F.min("folder").alias("folder"),
                 F.countDistinct("file_path").alias("files"),
                 F.count(F.lit(1)).alias("lines")))


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Every line with its dataset keys and its decoded point."""
    keyed = with_dataset_keys(lines).select("line_id", "file_path", "line_no", "line", *FOLDER)
    return with_decoded_point(keyed)


def kept_points(lines: DataFrame) -> DataFrame:
    """Valid points whose feature count equals the dataset's window, without
    the input-order rank (cheaper when the rank is not needed)."""
    d = decoded_lines(lines)
    return (d.filter(F.col("valid") & (F.size("features") == F.col("w")))
            .select("line_id", *FOLDER, "file_path", "line_no", "label", "features"))


def scan_labeled_points(lines: DataFrame, with_seq: bool = True) -> DataFrame:
    """Typed labeled points of every dataset, with input order ``seq``.

    ``seq`` is the 1-based rank by ``(file_path, line_no)`` within a
    dataset role, among the kept rows.  Repeated lines and files stored
    twice are kept."""
    kept = kept_points(lines)
    if not with_seq:
        return kept
    ranked = sequence_number(kept, FOLDER, ["file_path", "line_no"])
    return ranked.select("line_id", *FOLDER, "file_path", "line_no", "seq", "label", "features")


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line the studies cannot use, with the reason."""
    d = decoded_lines(lines)
    bad = d.filter(~F.col("valid") | (F.size("features") != F.col("w")))
    return bad.select(
        "line_id", "file_path", "line_no", "line",
        F.when(F.col("valid"), F.lit("wrong_dimension")).otherwise(F.lit("undecodable")).alias("reason"),
        F.when(F.col("valid"), F.size("features")).cast("int").alias("n_features"))


def line_files(lines: DataFrame) -> DataFrame:
    """Every file with its dataset keys and its number of lines (``count``).  The table
    is stored, so that all that is asked of it takes one pass over the lines, and
    paths are parsed once for each file."""
    return with_dataset_keys(materialize(lines.groupBy("file_path").count()))


def datasets(files: DataFrame) -> DataFrame:
    """Distinct ``(exp, w)`` dataset keys of ``line_files``."""
    return files.select(*DATASET).distinct()


def line_counts(files: DataFrame, *roles: str) -> DataFrame:
    """``(exp, w, lines)``: text lines of every dataset of ``line_files`` in these roles."""
    return files.filter(F.col("role").isin(*roles)).groupBy(*DATASET).agg(F.sum("count").alias("lines"))


def first_test_points(points: DataFrame) -> DataFrame:
    """The first test point of each dataset in input order, by a
    partial-plus-final aggregation (no sort of the whole dataset)."""
    test = points.filter(F.col("role") == TEST)
    first = F.min_by(F.struct("line_id", "label", "features"), F.struct("file_path", "line_no"))
    return (test.groupBy(*DATASET).agg(first.alias("_f"))
            .select(*DATASET, "_f.line_id", "_f.label", "_f.features"))


# DuckDB SQL over the table ``point_lines`` stating what the scans return.

_DUCK_PATH = "'^exp_([^/]+)/w_([0-9]+)/(pre_training|pre_test)/[^/]+$'"
KEYED_LINES_SQL = f"""
SELECT *, regexp_extract(file_path, {_DUCK_PATH}, 1) AS exp,
       TRY_CAST(regexp_extract(file_path, {_DUCK_PATH}, 2) AS INTEGER) AS w,
       regexp_extract(file_path, {_DUCK_PATH}, 3) AS role
FROM point_lines
"""
DECODED_LINES_SQL = _DUCK_DECODE.format(src=KEYED_LINES_SQL)

SCAN_EXPERIMENTS_SQL = f"""
SELECT exp, w, role, min(regexp_extract(file_path, '^([^/]+/[^/]+/[^/]+)/', 1)) AS folder,
       count(DISTINCT file_path) AS files, count(*) AS lines
FROM ({KEYED_LINES_SQL}) GROUP BY exp, w, role
"""

DECODE_LABELED_POINTS_SQL = f"SELECT line_id, valid, label, features FROM ({DECODED_LINES_SQL})"

KEPT_POINTS_SQL = f"SELECT * FROM ({DECODED_LINES_SQL}) WHERE valid AND len(features) = w"

SCAN_LABELED_POINTS_SQL = f"""
SELECT line_id, exp, w, role, file_path, line_no,
       row_number() OVER (PARTITION BY exp, w, role ORDER BY file_path, line_no) AS seq,
       label, features
FROM ({KEPT_POINTS_SQL})
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, file_path, line_no, line,
       CASE WHEN valid THEN 'wrong_dimension' ELSE 'undecodable' END AS reason,
       CASE WHEN valid THEN len(features)::INTEGER END AS n_features
FROM ({DECODED_LINES_SQL}) WHERE NOT valid OR len(features) <> w
"""
