"""Quality rules: counts over each text, and lines that a whole host repeats.

A line that many documents of one host share is furniture of its site.  Lines
are normalised and hashed; for each host and line the documents that hold it
are counted, lines above the limit are taken away, and a document of which too
few words are left is rejected.  Copies of a document count once: documents
whose whole texts are equal are taken as copies, so that a text copied many
times is not mistaken for furniture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, lower_ascii, small, stored, with_numbers

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"


def without_chars(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def repeated_words(grams: str) -> Column:
    """Words inside 3-word windows that occur twice or more, from a sorted
    array of (hash, position) of all windows."""
    same = lambda x, i: F.coalesce(x["h"] == F.get(grams, i)["h"], F.lit(False))
    return F.array_sort(F.transform(F.filter(grams, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))


def text_measures(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """``docs`` (text) as the columns ``keep`` and n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words and lines (hash and words of each
    normalised line).  A null text counts as empty."""
    text = F.col("_text")
    blank = r"[^\x20\x09-\x0D]"
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.select(
        "*", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(blank)).alias("_lines"))
    window = lambda word, i: F.struct(F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i"))
    rows = rows.withColumn("_grams", F.sort_array(F.filter(
        F.transform("_words", window), lambda x: x["i"] < F.size("_words") - 2)))
    rows = rows.withColumn("_again", repeated_words("_grams"))
    covered = F.transform("_again", lambda x, k: F.least(F.lit(3), F.coalesce(F.get("_again", k + 1) - x, F.lit(3))))
    normal = lambda line: F.regexp_replace(lower_ascii(line), r"[\x20\x09-\x0D0-9]+", " ")
    line = lambda x: F.struct(F.xxhash64(F.trim(normal(x))).alias("h"), F.regexp_count(x, F.lit(WORD)).alias("words"))
    names = [c if isinstance(c, str) else rows.columns[k] for k, c in enumerate(keep)]
    return rows.select(
        *names, F.size("_words").cast("long").alias("n_words"),
        F.length(without_chars(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without_chars(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda a, x: a + x).cast("long").alias("n_repeat_words"),
        F.transform("_lines", line).alias("lines"))


def host_lines(rows: DataFrame, share: float, least: int) -> DataFrame:
    """Lines (host, h) that more than ``share`` of a host's documents hold,
    and at least ``least`` of them.  Rows with the same ``document`` are copies."""
    size = stored(rows.groupBy("host").agg(F.count_distinct("document").alias("documents")))
    lines = rows.select("host", "document", F.explode("lines").alias("line")).select("host", "document", "line.h")
    count = lines.distinct().groupBy("host", "h").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    return count.join(small(size), "host").filter(F.col("n") > share * F.col("documents")).select("host", "h")


def judge_quality(docs: DataFrame, share: float = 0.01, least: int = 20, left: float = 0.3) -> DataFrame:
    """``docs`` (doc_id, text, source) with their measures, ``base_failed``
    (fewer than 50 words, or over half of them in repeated windows),
    ``host_words`` (words in lines that the host repeats) and ``kept``.

    A document is rejected if it fails the base rules or if less than ``left``
    of its words remain without the host's lines.  Documents without a source
    make up a host of their own.  Column ``_row`` numbers the rows of ``docs``."""
    host = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("host")
    document = F.xxhash64("text").alias("document")
    rows = stored(text_measures(with_numbers(docs, "doc_id", host, document, "text"), "_row", "doc_id", "host", "document"))
    common = small(stored(host_lines(rows, share, least)))
    removed = (rows.select("_row", "host", F.explode("lines").alias("line")).select("_row", "host", "line.*")
               .join(common, ["host", "h"]).groupBy("_row").agg(F.sum("words").alias("host_words")))
    words, again = F.col("n_words"), F.col("n_repeat_words")
    judged = (rows.join(removed, "_row", "left").withColumn("host_words", F.coalesce("host_words", F.lit(0)).cast("long"))
              .withColumn("base_failed", (words < 50) | (100 * again > 50 * words)))
    kept = ~F.col("base_failed") & (words - F.col("host_words") >= left * words)
    return judged.select("_row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "host_words")
