"""Finding personal data: e-mail and IP addresses, payment cards and phone numbers.

Generators propose spans, strict ones and loose ones that may overlap them.  A
strict span that passes its check (Luhn, number ranges, digits) is certain.
Whether a loose one is taken, gradient-boosted trees decide from its format and
the text around it.  They learn from a fixed set of labelled spans, so that what
is found in a text does not depend on the texts beside it.  A span is added from
the lowest score on at which most labelled spans of its kind are personal data.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import numbered, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL, LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"
#: Strict patterns, so written that they never read a long text twice.
STRICT = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@(?=[{LABEL}]++\.[{LABEL}])[{LABEL}.]*?(?=\.?(?![{LABEL}.])|\.\.)",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9]|[0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]++\x20?[(\[]at[)\]]\x20?[{LABEL}.]++",
    "card": r"(?<![0-9][ .-]?)[0-9]{4}([\x20./-])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
#: Characters before and after a span that its features look at.
AROUND = 24
#: Share of personal data among labelled spans that a score must reach for spans to be added.
CERTAIN = 0.9
#: Spans that the trees learn from, with the text around them; all are made up.
PERSONAL = (
    ("phone", "Tel. ", "(482) 555-7951", ""), ("phone", "ask for Jo, ", "(482) 555-7951", " until six"), ("phone", "or ", "482-555-7951", "."),
    ("phone", "in the office ", "482 555 7951", ", thanks"), ("phone", "reach us on ", "482.555.7951", ""), ("phone", "call ", "482.555.7951", " now"),
    ("phone", "London ", "020 7946 0958", ""), ("phone", "phone: ", "020 7946 0958", " or"), ("phone", "mobile ", "482 555 795", ""),
    ("phone", "Fax: ", "(48) 555-7951", ""), ("phone", "the shop, ", "(48) 555-7951", ", is open"), ("phone", "tel ", "48-555-795", ""),
    ("phone", "+1 ", "(482) 555-7951", " 10.1"), ("phone", "+", "44 7946 0958", ""),
    ("card", "paid with ", "4111.1111.1111.1111", " today"), ("card", "card: ", "4111/1111/1111/1111", ""), ("card", "Visa ", "4111.1111.1111.1111", ""),
    ("card", "and ", "4111/1111/1111/1111", ","), ("card", "from ", "4222/2222/2222/2", ""), ("card", "card ", "4222.2222.2222.2", ""),
    ("email", "write to ", "jo (at) example.org", ""), ("email", "by ", "jo.b[at]mail.example.org", " or"), ("email", "contact: ", "jo(at)example.org", ""),
)
OTHER = (
    ("phone", "in ", "2010 2011 2012", " and"), ("phone", "sold ", "12 500 000", " copies"), ("phone", "about ", "123.456.789", " people"),
    ("phone", "$", "482 555 7951", ""), ("phone", "cost ", "482.555.7951", " EUR"), ("phone", "$", "12 500 000", ""), ("phone", "€ ", "123.456.789", ""),
    ("phone", "= ", "482-555-7951", ""), ("phone", "files/", "482-555-7951", ".html"), ("phone", "item_", "482-555-7951", ""), ("phone", "", "482-555-7951", "_a"),
    ("phone", "from ", "300.168.100", ".7"), ("phone", "pages ", "120-1300-140", ""), ("phone", "rows ", "1000 2000 3000", " 4000"),
    ("phone", "order ", "20-555-795", ""), ("phone", "over ", "12 345 678", " km"), ("phone", "#", "(482) 555-7951", ""),
    ("card", "years ", "2010 2011 2012 2014", ""), ("card", "account ", "4111 1111 1111 1112", ""), ("card", "and ", "4111.1111.1111.1112", ""),
    ("card", "card ", "4111/1111/1111/1112", ""), ("card", "values ", "1000.2000.3000.40", ""), ("card", "$", "2010-2011-2012-2013", ""),
    ("email", "have a ", "look (at) this", ""), ("email", "write to ", "us (at) once", ""), ("email", "we ", "meet [at] noon.", ""),
)
ROUNDS, RATE = 40, 0.3


def pieces(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Each match with the text before it: its length and its end, and the
    beginning of the text after it."""
    between = F.transform(F.split(text, pattern, -1), lambda p: F.struct(
        F.length(p).alias("length"), F.right(p, F.lit(AROUND)).alias("end"), F.left(p, F.lit(AROUND)).alias("begin")))
    return F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), between.alias("between"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))


def luhn(digits: Column) -> Column:
    """Whether a text of digits passes the check sum of payment cards."""
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int")))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def certain() -> Column:
    """Whether a strict candidate passes the check of its kind."""
    span, digits = F.col("span"), F.regexp_replace("span", "[^0-9]", "")
    byte = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.col("strict") & (
        F.when(F.col("kind") == "email", F.lit(True))
        .when(F.col("kind") == "ip", span.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(F.col("kind") == "card", luhn(digits))
        .otherwise(F.length(digits).between(9, 15)))


def features() -> dict[str, Column]:
    """Yes-or-no features of a candidate's format and surroundings."""
    span, before, after = F.col("span"), F.lower("before"), F.lower("after")
    digits = F.length(F.regexp_replace("span", "[^0-9]", ""))
    return {
        "is_phone": F.col("kind") == "phone", "is_card": F.col("kind") == "card",
        "plus": span.startswith("+") | F.col("before").endswith("+"), "brackets": span.contains("("),
        "many_digits": digits.between(10, 11), "fits": F.when(F.col("kind") == "card", luhn(F.regexp_replace("span", "[^0-9]", "")))
        .otherwise((F.col("kind") == "email") & span.rlike(r"[)\]].*\.[A-Za-z]{2}")),
        "card_digits": digits.between(15, 16), "dots": span.rlike(r"[0-9]\.[0-9]"),
        "cue": before.rlike(r"(?:tel|phone|call|fax|mobile|cell|mail|contact|card|visa|account|write to)[a-z]*[:.]?\s*\S*\s*$"),
        "amount": before.rlike(r"[$€£#=/]\s*$") | after.rlike(r"^\s*(?:[%$€£=/]|km|kg|eur|usd)"),
        "joined": before.rlike(r"[\w/]$") | after.rlike(r"^[\w/]"),
    }


def candidates(found: DataFrame) -> DataFrame:
    """The matches in ``found`` (_row, parts) with their places and features."""
    rows = found.select("_row", F.explode("parts").alias("part")).select("_row", "part.*")
    rows = rows.select("_row", "kind", "strict", F.col("between").alias("b"), "found", F.posexplode("found").alias("i", "span"))
    rows = rows.select("_row", "kind", "strict", "i", "span", F.get("b", F.col("i")).alias("left"), F.get("b", F.col("i") + 1).alias("right"))
    so_far = Window.partitionBy("_row", "kind", "strict").orderBy("i")
    end = F.sum(F.col("left.length") + F.length("span")).over(so_far)
    rows = rows.select("_row", "kind", "strict", "span", end.alias("end"), (end - F.length("span")).alias("start"),
                       F.col("left.end").alias("before"), F.col("right.begin").alias("after"))
    rows = rows.withColumn("certain", certain())
    place = Window.partitionBy("_row").orderBy("start", F.col("end").desc(), F.col("certain").desc())
    base_end, base_start = F.when(F.col("certain"), F.col("end")), F.when(F.col("certain"), F.col("start"))
    covered = (F.max(base_end).over(place.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")) \
        | (F.min(base_start).over(place.rowsBetween(1, Window.unboundedFollowing)) < F.col("end"))
    names = features()
    return rows.select("_row", "kind", "start", "end", "strict", "certain", F.coalesce(covered, F.lit(False)).alias("covered"),
                       *(F.coalesce(c, F.lit(False)).cast("int").alias(n) for n, c in names.items()))


def boost(rows: list[tuple[tuple[int, ...], int, int]], size: int) -> list[tuple]:
    """Gradient-boosted trees of two levels for rows of (features, personal, other):
    each tree is (root, feature if no, feature if yes, four leaf values)."""
    scores, trees = [0.0] * len(rows), []
    for _ in range(ROUNDS if rows else 0):
        rest = []
        for (x, yes, no), s in zip(rows, scores, strict=True):
            p = 1 / (1 + math.exp(-s))
            rest.append((x, yes * (1 - p) - no * p, (yes + no) * p * (1 - p)))
        best = None
        for root in range(size):
            tree, gain = [root], 0.0
            for side in (0, 1):
                part = [r for r in rest if r[0][root] == side]
                choices = []
                for f in range(size):
                    sums = [[1e-9, 1.0], [1e-9, 1.0]]
                    for x, g, h in part:
                        sums[x[f]][0] += g
                        sums[x[f]][1] += h
                    choices.append((sum(g * g / h for g, h in sums), f, [RATE * g / h for g, h in sums]))
                top = max(choices)
                gain += top[0]
                tree.append(top[1:])
            if best is None or gain > best[0]:
                best = gain, tree
        root, *sides = best[1]
        trees.append((root, *sides))
        scores = [s + sides[x[root]][1][x[sides[x[root]][0]]] for (x, _, _), s in zip(rows, scores, strict=True)]
    return trees


def score_of(x: tuple[int, ...], trees: list[tuple]) -> float:
    return sum(sides[x[root]][1][x[sides[x[root]][0]]] for root, *sides in trees)


def threshold(rows: list[tuple], trees: list[tuple]) -> float:
    """The lowest score from which on the share of personal data is high enough."""
    yes = both = 0
    least = math.inf
    for score, x in sorted(((score_of(r[0], trees), r) for r in rows), reverse=True):
        yes, both = yes + x[1], both + x[1] + x[2]
        if yes >= CERTAIN * both:
            least = score
    return least


def good_features(spark: SparkSession) -> list[tuple[int, ...]]:
    """All combinations of features with which a loose candidate is taken."""
    spans = [F.struct(*(F.lit(x).alias(n) for n, x in zip(("kind", "before", "span", "after", "personal"), (*row, personal), strict=True)))
             for personal, rows in ((1, PERSONAL), (0, OTHER)) for row in rows]
    names = features()
    found = spark.range(1).select(F.inline(F.array(*spans))).select(*(c.cast("int").alias(n) for n, c in names.items()), "personal").collect()
    table = [(tuple(r[:-1]), r["personal"], 1 - r["personal"]) for r in found]
    trees, good = boost(table, len(names)), []
    for kind in ((0, 0), (1, 0), (0, 1)):  # is_phone, is_card
        least = threshold([x for x in table if x[0][:2] == kind], trees)
        good += [x for rest in product((0, 1), repeat=len(names) - 2) if score_of(x := (*kind, *rest), trees) >= least]
    return good


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``spans``: all personal data as an array of
    (place of the kind in ``KINDS``, start, end, certain), by kind and start, in
    characters from 0, ends exclusive.  Null and empty texts have none."""
    text = F.coalesce("text", F.lit(""))
    parts = [pieces(text, kind, p, strict) for strict, all_of in ((True, STRICT), (False, LOOSE)) for kind, p in all_of.items()]
    found = F.filter(F.array(*parts), lambda part: F.size(part["found"]) > 0)
    rows = stored(numbered(docs.select("doc_id", "text")).select(
        "_row", "doc_id", F.when(text.rlike(r"[0-9@]|[(\[]at[)\]]"), found).alias("parts")))
    spans = stored(candidates(rows.filter(F.size("parts") > 0)))
    good = good_features(docs.sparkSession)
    fits = F.concat(*(F.col(n).cast("string") for n in features())).isin(["".join(map(str, x)) for x in good])
    kept = spans.filter(F.col("certain") | (~F.col("strict") & ~F.col("covered") & fits))
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1
    spans = kept.groupBy("_row").agg(F.array_sort(F.collect_set(F.struct(kind.alias("kind"), "start", "end", "certain"))).alias("spans"))
    return rows.select("_row", "doc_id").join(spans, "_row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"].cast("int")), s["start"].cast("string"), s["end"].cast("string"))), ",")
