"""Quality rules, mixing and sharding against plain Python."""

import zlib
from collections import Counter, defaultdict

import corpus

from sensorlearn.llm import mixing, quality, sharding


def measures(text):
    found = corpus.words(text)
    grams = Counter(zip(found, found[1:], found[2:]))
    again = {k + j for k, g in enumerate(zip(found, found[1:], found[2:])) if grams[g] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_measures_match_plain_counts(spark):
    some = corpus.rows() + [(900, "a # b|c\na # b|c\n x\n x\nx <>", "a")]
    got = quality.judge_quality(corpus.frame(spark, some)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(((r["doc_id"], *(r[n] for n in names)) for r in got), key=key) == \
        sorted(((i, *measures(t)) for i, t, _ in some), key=key)
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_lines_of_a_host_are_removed(spark):
    r = corpus.random.Random(3)
    menu = corpus.sentence(r, 60)
    own = [corpus.sentence(r, 100) for _ in range(80)]
    copied = corpus.sentence(r, 70) + "\n" + corpus.sentence(r, 20)
    some = [(k, f"{menu.upper()}\n{corpus.sentence(r, 5)}" if k < 30 else f"{menu} {k}\n{t}", "a") for k, t in enumerate(own)]
    some += [(100 + k, copied, "a") for k in range(50)] + [(200, menu, "b"), (201, None, None)]
    kept = {x["doc_id"]: x["kept"] for x in quality.judge_quality(corpus.frame(spark, some), share=0.05, least=20).collect()}
    assert not any(kept[k] for k in range(30))
    assert all(kept[k] for k in [*range(30, 80), *range(100, 150), 200])


def test_pages_of_menu_lines_only_are_no_copies(spark):
    r = corpus.random.Random(6)
    menu = "\n".join(corpus.sentence(r, 8) for _ in range(40))
    some = [(k, f"{menu}\n{corpus.sentence(r, 4)}", "a") for k in range(100)]
    assert not any(x["kept"] for x in quality.judge_quality(corpus.frame(spark, some)).collect())


def test_targets_and_words_taken(spark):
    some = corpus.rows(n=1500)
    got = mixing.mix_sources(corpus.frame(spark, some)).collect()
    sizes = defaultdict(int)
    for _, t, s in some:
        sizes[s] += len(corpus.words(t))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, full = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        target = {s: 2 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    taken, source = defaultdict(int), {(i, len(corpus.words(t))): s for i, t, s in some}
    for r in got:
        s = source[r["doc_id"], r["size"]]
        assert r["source_size"] == sizes[s] and abs(r["target"] - target[s]) < 1e-6 * target[s] + 1e-9
        assert 0 <= r["taken"] <= 2 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        taken[s] += r["taken"]
    assert len(got) == len(some)
    largest = {s: max(len(corpus.words(t)) for _, t, x in some if x == s) for s in sizes}
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    again = mixing.mix_sources(corpus.frame(spark, some[::-1])).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_mixed_rows_keep_their_columns(spark):
    docs = corpus.frame(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    plan = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs).collect() if r["size"]}
    count = Counter(r["doc_id"] for r in mixed.collect())
    sizes = {i: len(corpus.words(t)) for i, t, _ in corpus.rows()}
    assert all(count[i] == t // sizes[i] for i, t in plan.items() if i not in (None, 3))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_groups(spark):
    some = corpus.rows(n=2000)
    got = sharding.shard_documents(corpus.frame(spark, some), shards=5).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == \
        Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in some)
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        where[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 5
    assert all(len(s) == 1 for s in where.values())
    assert max(size.values()) - min(size.values()) < 0.01 * max(size.values())
    assert sharding.shard_documents(corpus.frame(spark).limit(0)).count() == 0


def test_differencing_beats_a_greedy_deal():
    assert sorted(Counter(sharding.difference([8, 7, 6, 5, 4], 2)).values()) == [2, 3]
    found = sharding.difference([4, 5, 6, 7, 8], 2)
    sums = Counter()
    for s, shard in zip([4, 5, 6, 7, 8], found, strict=True):
        sums[shard] += s
    assert sorted(sums.values()) == [14, 16]
    assert sharding.difference([], 3) == []
