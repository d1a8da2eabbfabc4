"""Row numbers and what is taken away by them."""

import corpus
import pytest

from sensorlearn.llm import common


@pytest.mark.parametrize("in_files", [True, False])
def test_numbers_stay_when_scans_are_split_differently(spark, scratch, in_files):
    docs = corpus.frame(spark, [(k, f"text {k}", "a") for k in range(2000)])
    if in_files:
        docs.repartition(7).write.parquet(f"{scratch}/some docs")
        docs = spark.read.parquet(f"{scratch}/some docs")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.leafNodeDefaultParallelism")
    docs, found = common.numbered(docs), []
    try:
        for values in (("1m", "0", 1), ("8k", "0", 5)):
            for name, value in zip(names, values, strict=True):
                spark.conf.set(name, value)
            found.append({r["doc_id"]: r["_row"] for r in docs.select("doc_id", "_row").collect()})
            gone = found[0][77]
        left = common.without(docs, spark.createDataFrame([(gone,)], "_row long"))
        assert {r["doc_id"] for r in left.collect()} == set(range(2000)) - {77}
    finally:
        for name in names:
            spark.conf.unset(name)
    assert found[0] == found[1] and len(set(found[0].values())) == 2000


def test_rows_that_a_join_or_a_list_repeats_have_numbers_of_their_own(spark, scratch):
    corpus.frame(spark, [(k, f"text {k}", "a") for k in range(50)]).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    for some in (docs.join(spark.range(2)), spark.read.parquet(f"{scratch}/docs", f"{scratch}/docs"), docs.union(docs)):
        assert common.numbered(some).select("_row").distinct().count() == 100


@pytest.mark.parametrize("in_files", [True, False])
def test_columns_of_any_name_stay(spark, scratch, in_files):
    names = ["doc_id", "text", "source", "_row", "_ROW_", "_path", "_place", "file", "a.b", "origin", "size", "key", "copies"]
    docs = spark.createDataFrame([(k, "a text", "s", 0, *map(str, range(9))) for k in range(40)]).toDF(*names)
    if in_files:
        docs.write.parquet(f"{scratch}/docs")
        docs = spark.read.parquet(f"{scratch}/docs")
    own = common.numbered(docs)
    assert common.with_numbers(own).distinct().count() == 40
    left = common.without(own, common.with_numbers(own, "doc_id").filter("doc_id < 4"))
    assert left.columns == names and sorted(map(tuple, left.collect())) == sorted(map(tuple, docs.filter("doc_id > 3").collect()))
    from sensorlearn.llm import mixing
    assert mixing.mixed_documents(docs).columns == names


@pytest.mark.parametrize("part", [10_000, 4, 1])
def test_rows_meet_their_group_however_large_it_is(spark, monkeypatch, part):
    monkeypatch.setattr(common, "LARGE", part)
    rows = spark.range(100).selectExpr("id", "if(id < 40, 0, id % 7) as key")
    groups = rows.groupBy("key").agg(common.F.count("*").alias("count"), common.F.max("id").alias("last"))
    found = common.join_groups(rows, groups.filter("key != 6"), "key", 100)
    last = {key: max(k for k in range(100) if (0 if k < 40 else k % 7) == key) for key in range(6)}
    want = [(k, last[key]) for k in range(100) if (key := 0 if k < 40 else k % 7) != 6]
    assert sorted((r["id"], r["last"]) for r in found.collect()) == want
