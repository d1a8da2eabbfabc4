"""Mixing the sources of a corpus to target weights.

Every source has a budget of words.  What a budget holds of complete epochs is
taken as such; the rest is a weighted draw without replacement (Efraimidis and
Spirakis): each document gets an exponential key, divided by its quality, and
the smallest keys are taken until their words fill the budget.

Keys are never sorted over a whole source.  Their range is cut into 1,024
cells, the words of each cell are summed, and only the cell in which the
budget ends is looked into: twice by cutting it again, then by sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, small, stored

CELLS = 1024
JUNK = "#*$%&|<>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def origin(source: Column) -> Column:
    """The source as a key that is never null: empty for a null source."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def plain_quality(text: Column, size: Column) -> Column:
    """Quality from 0.1 to 1: less the more symbol characters a text has for each word."""
    symbols = F.length(text) - F.length(F.translate(text, JUNK, ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - symbols / F.greatest(size, F.lit(1))), F.lit(0.1))


def draw_key(quality: Column, seed: int) -> Column:
    """Exponential key over quality, brought into the range from 0 to 1."""
    even = (F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0 ** 64)) + 0.5
    key = -F.log(F.greatest(even, F.lit(2.0 ** -60))) / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-9))
    return key / (1 + key)


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn, by name, the null source last."""
    order = F.row_number().over(Window.orderBy(F.col("origin") == "", "origin"))
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (order - 1) % len(weights)))


def targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """``sources`` (source_size, weight; one row each) with ``target``.

    The targets add up to ``share`` times all words, in proportion to the
    weights.  None is above ``repeats`` times its source: what is over goes to
    the others by weight, until all fit."""
    cap = F.col("source_size") * F.lit(float(repeats))
    everything, earlier = Window.partitionBy(), Window.orderBy("full_at", "origin").rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything) * F.lit(share)
    level = sources.withColumn("full_at", cap / F.col("weight")).select(
        "*", words.alias("words"), F.sum("weight").over(everything).alias("weights"),
        F.coalesce(F.sum(cap).over(earlier), F.lit(0.0)).alias("caps"),
        F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)).alias("done"))
    full = F.col("caps") + F.col("full_at") * (F.col("weights") - F.col("done")) <= F.col("words")
    rest = (F.col("words") - F.sum(F.when(F.col("full"), cap).otherwise(0.0)).over(everything)) \
        / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return level.withColumn("full", full).select(
        "origin", "source_size", "weight", F.when(F.col("full"), cap).otherwise(F.least(cap, rest * F.col("weight"))).alias("target"))


def plan_mix(rows: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """One row for each source of ``rows`` (origin, size, key; stored):
    source_size, target, the complete ``epochs`` and the key up to which
    documents are taken once more (``last``; null: none)."""
    sources = cycled_weights(rows.groupBy("origin").agg(F.sum("size").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets(sources, share, repeats).withColumn("epochs", epochs)
            .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
            .withColumns({"before": F.lit(0.0), "cell": F.lit(0).cast("long")}))
    plan = stored(plan)
    inside = rows.filter("size > 0")
    for depth in (1, 2):
        cell = F.floor(F.col("key") * F.lit(float(CELLS ** depth)))
        upper = F.floor(F.col("key") * F.lit(float(CELLS ** (depth - 1))))
        sums = (inside.join(small(plan.filter("budget > 0").select("origin", F.col("cell").alias("_in"))), "origin")
                .filter(upper == F.col("_in")).groupBy("origin", cell.alias("next")).agg(F.sum("size").alias("words")))
        first = Window.partitionBy("origin").orderBy("next")
        reached = F.sum("words").over(first)
        ends = (sums.withColumn("reached", reached).join(small(plan.select("origin", "budget", "before")), "origin")
                .filter(F.col("before") + F.col("reached") >= F.col("budget"))
                .groupBy("origin").agg(F.min_by(F.struct("next", (F.col("before") + F.col("reached") - F.col("words")).alias("start")),
                                                "next").alias("end")))
        plan = stored(plan.join(ends, "origin", "left").select(
            "origin", "source_size", "target", "epochs", "budget", F.coalesce("end.start", "before").alias("before"),
            F.coalesce("end.next", F.lit(CELLS ** depth)).alias("cell")))
    cell = F.floor(F.col("key") * F.lit(float(CELLS ** 2)))
    by_key = (inside.join(small(plan.select("origin", "cell", "before", "budget")), "origin").filter(cell == F.col("cell"))
              .groupBy("origin", "key", "before", "budget").agg(F.sum("size").alias("words")))
    reached = F.sum("words").over(Window.partitionBy("origin").orderBy("key"))
    last = (by_key.withColumn("middle", F.col("before") + reached - F.col("words") / 2)
            .filter("middle <= budget").groupBy("origin").agg(F.max("key").alias("last")))
    low = F.when(F.col("budget") > 0, F.col("cell") / F.lit(float(CELLS ** 2)))
    return stored(plan.join(last, "origin", "left").select(
        "origin", "source_size", "target", "epochs", F.col("last"), low.alias("below")))


def copies() -> Column:
    """How often the mix takes a document with ``key``, by its source's plan."""
    once_more = F.coalesce((F.col("key") < F.col("below")) | (F.col("key") <= F.col("last")), F.lit(False))
    return F.col("epochs") + once_more.cast("int")


def keyed(docs: DataFrame, seed: int, *more: str | Column) -> DataFrame:
    size = docs.select(*more, "doc_id", "text", origin(F.col("source")).alias("origin"), word_count(F.col("text")).alias("size"))
    return size.withColumn("key", draw_key(plain_quality(F.col("text"), F.col("size")), seed)).drop("text")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                seed: int = 17) -> DataFrame:
    """How the mix uses each of ``docs`` (doc_id, text, source): size in
    words, source_size, target of its source, and ``taken``, the words that
    the mix takes of it, repeats counted.

    The draw depends on the ids and ``seed`` alone.  Rows that repeat an id,
    and rows without one, are drawn together.  A null text has no words; a null
    source is a source of its own."""
    rows = stored(keyed(docs, seed))
    plan = plan_mix(rows, weights, share, repeats)
    return rows.join(small(plan), "origin").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                    seed: int = 17) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it."""
    plan = plan_mix(stored(keyed(docs, seed)), weights, share, repeats)
    row = F.struct("*")
    use = (keyed(docs, seed, row.alias("_row")).join(small(plan), "origin").withColumn("copies", copies())
           .filter("copies > 0"))
    return use.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
