"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before kept.  All but the last
return documents with the columns they came with; the last writes token files
and returns what they hold of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlearn.llm import common, decontamination, jobs, mixing, quality, similarity


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = common.numbered(docs)
    return common.without(docs, quality.judge_quality(docs).filter("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles."""
    docs = common.numbered(docs)
    return common.without(docs, similarity.near_copies(docs, words=5, shared=4, of=5).filter("not first"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = common.table(spark, folder, "benchmark")
    docs = common.numbered(docs)
    return common.without(docs, decontamination.find_items(docs, benchmark).select("_row").distinct())


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target weights: documents taken twice stand there twice."""
    return mixing.mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and what they hold of each."""
    return jobs.written_tokens(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_to_weights),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored in
    the shared folder and read again by the next stage."""
    docs = common.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = jobs.new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
