"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import join_groups, stored


#: Links that one task handles.
LINKS = 500_000


def total(links: DataFrame) -> tuple:
    """Number of links and a sum that changes with any of them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b: two numbers) with the smallest node that
    can be reached from it, as (node, component).

    Nodes are tied to their smallest neighbour, in turn over all neighbours
    and over the smaller ones, until each component is one star (alternating
    large-star and small-star steps)."""
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.select(high.alias("a"), low.alias("b")).filter("a > b").distinct())
    state, now = None, total(links)
    while now != state:
        # So few links need few tasks: each shuffle leaves a file for every task on either side.
        few = lambda df, tasks=now[0] // LINKS + 1: df.coalesce(tasks)
        links = few(links)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = lambda df: df.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("count"))
        large = few(few(join_groups(both, least(both), "a", 2 * now[0]).filter("b > a")
                        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))).distinct())
        small = few(large.join(least(large), "a").select("a", "b", "m"))
        links = stored(few(small.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("link"))
            .select("link.*").filter("a > b").distinct()))
        state, now = now, total(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
