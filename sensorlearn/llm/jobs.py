"""The corpus operators applied to the tables of a folder.

Most functions take a session and the folder that holds ``documents``, ``pages``,
``embeddings`` and ``benchmark`` as Parquet tables, and work on all their rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (common, decontamination, language_model, mixing, neighbours, page_text, periodic_runs, personal_data, quality,
               sharding, similarity, token_files, urls)

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that a mix of all sources takes."""
    return mixing.mix_sources(common.table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its similarity."""
    return decontamination.find_items(common.table(spark, folder, "documents"), common.table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is good enough to keep."""
    return quality.judge_quality(common.table(spark, folder, "documents")).drop("_row")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = page_text.extract_text(common.table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document; shards are equal in bytes."""
    return sharding.shard_documents(common.table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a crawl may use each page, by its URL."""
    return urls.judge_urls(common.table(spark, folder, "pages"), URL_RULES)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return similarity.near_copies(common.table(spark, folder, "documents"), words=3, shared=9, of=10).drop("_row", "first")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, by a model of six sevenths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(common.table(spark, folder, "documents"), held_out)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, and what they hold of each."""
    return written_tokens(common.table(spark, folder, "documents"))


def written_tokens(docs: DataFrame) -> DataFrame:
    """Write token files to a new shared folder and read them back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_documents(token_files.write_tokens(docs, new_folder(docs.sparkSession, "tokens"), tokenizer, end=2))


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{common.shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts of certain spans by
    kind, a digest of them, and all spans."""
    rows = personal_data.find_personal_data(common.table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["certain"])
    count = lambda k: F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long")
    return rows.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)),
                       F.sha2(personal_data.written(base).cast("binary"), 256).alias("base_sha256"),
                       personal_data.written(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(common.table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Number of runs of repeated words in each of ``docs`` (doc_id, text), the
    longest of them, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"), "collapsed_sha256")
