"""Near copies, benchmark leaks, scores and token files against plain Python."""

import math
import os
import re
import zlib
from collections import Counter

import corpus
import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlearn.llm import decontamination, language_model, similarity, token_files


def shingle_set(text, n):
    w = [x.translate(corpus.LOWER) for x in corpus.words(text)]
    return frozenset(tuple(w[k:k + n]) for k in range(len(w) - n + 1)) if len(w) >= n else frozenset([tuple(w)] if w else [])


@pytest.mark.parametrize(("n", "shared", "of"), [(3, 9, 10), (5, 4, 5)])
def test_groups_match_all_pairs(spark, n, shared, of, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 8)
    monkeypatch.setattr(similarity, "WIDE_BLOCK", 10)
    r = corpus.random.Random(5)
    some = [x for x in corpus.rows() if x[0] is not None]
    chain = corpus.sentence(r, 100, 100000).split()
    for k in range(60):  # each is near the next one only
        chain = [*chain[3:], *corpus.sentence(r, 3, 100000).split()]
        some.append((1000 + r.randrange(100000), " ".join(chain), "a"))
    sets = [shingle_set(t, n) for _, t, _ in some]
    group = list(range(len(some)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and of * len(a & sets[j]) >= shared * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(some[k][0] for k in range(len(some)) if group[k] == g) for g in set(group)}
    got = similarity.near_copies(corpus.frame(spark, some), n, shared, of).collect()
    assert Counter((x["doc_id"], x["n_shingles"], x["component_id"]) for x in got) == \
        Counter((i, len(s), least[g]) for (i, _, _), s, g in zip(some, sets, group, strict=True))
    assert sum(x["first"] for x in got) == len(set(group))


@pytest.mark.parametrize(("n", "shared", "of", "sizes"), [(3, 9, 10, (9, 30)), (5, 4, 5, (8, 26))])
def test_short_linked_sets_share_a_key(n, shared, of, sizes):
    """Keys that two linked sets keep, with common parts ordered by how many sets have them."""
    r, like = np.random.default_rng(9), similarity.Likeness(n, shared, of)
    common, pairs = r.integers(0, 2 ** 64, 60, dtype=np.uint64), []
    for _ in range(4000):
        both = np.where(r.random(size := int(r.integers(*sizes))) < 0.9, r.choice(common, size), r.integers(0, 2 ** 64, size, dtype=np.uint64))
        both = np.unique(both)
        cut = int(r.integers(0, len(both) * (of - shared) // of + 1))
        pairs.append((both, both[cut:]))
    keys = [[[(spare, set(k.tolist())) for spare, k in similarity.part_keys(own, like)] for own in pair] for pair in pairs]
    count = Counter(k for pair in keys for own in pair for _, level in own for k in level)
    left = lambda own: {k for spare, level in own for k in sorted((k for k in level if count[k] > 1), key=lambda k: (-count[k], -k))[spare:]}
    assert all(left(a) & left(b) for a, b in keys)


def test_groups_of_odd_tables(spark):
    assert similarity.near_copies(corpus.frame(spark).limit(0), 3, 9, 10).count() == 0
    got = similarity.near_copies(corpus.frame(spark, [(None, "a b c", "x"), (None, "a b c", "x"), (4, None, None)]), 3, 9, 10).collect()
    assert sorted((str(x["doc_id"]), str(x["component_id"]), x["first"]) for x in got) == \
        [("4", "4", True), ("None", "None", False), ("None", "None", True)]


def test_leaks_are_found_and_clean_texts_are_not(spark):
    r = corpus.random.Random(8)
    items = [(k, corpus.sentence(r, r.randrange(12, 60), 5000)) for k in range(40)]
    some = corpus.rows()
    want = set()
    for k, text in items:
        own = text.split()
        own[-1] = "other" if k % 3 == 0 and len(own) > 30 else own[-1]
        text = " ".join(own).upper() if k % 2 else ", ".join(own)
        some.append((2000 + k, f"{corpus.sentence(r, 80)} {text} {corpus.sentence(r, 9)}" if k % 4 else text, "a"))
        want.add((2000 + k, k))
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "too few words"), (None, None)], "item_id long, text string")
    got = decontamination.find_items(corpus.frame(spark, some), benchmark)
    assert {(x["doc_id"], x["item_id"]) for x in got.collect()} == want
    assert decontamination.find_items(corpus.frame(spark), benchmark.limit(0)).count() == 0


def test_leaks_in_several_passes(spark, monkeypatch):
    benchmark = spark.createDataFrame([(k, corpus.rows()[k][1]) for k in range(30)], "item_id long, text string")
    docs = corpus.frame(spark)
    once = decontamination.find_items(docs, benchmark).collect()
    monkeypatch.setattr(decontamination, "PASS_WORDS", 500)
    assert Counter(map(tuple, once)) == Counter(map(tuple, decontamination.find_items(docs, benchmark).collect()))
    assert {(k, k) for k in range(30)} <= {(x["doc_id"], x["item_id"]) for x in once}


def test_scores(spark, monkeypatch):
    some = [x for x in corpus.rows(n=600) if x[0] is not None]
    docs, held_out = corpus.frame(spark, some), F.col("doc_id") % 5 == 2
    got = language_model.score_texts(docs, held_out).collect()
    split = lambda t: [*(w.translate(corpus.LOWER) for w in corpus.words(t)), None]
    counts = Counter(w for i, t, _ in some if i % 5 != 2 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in split(t))
    text = {(i, len(split(t))): t for i, t, _ in some}
    for x in got:
        t = text[x["doc_id"], x["n_tokens"]]
        assert x["held_out"] == (x["doc_id"] % 5 == 2) and x["train_tokens"] == total
        assert x["n_known"] == sum(counts[w] > 0 for w in split(t))
        assert x["base_score"] == pytest.approx(base(t), rel=1e-9)
    copies = [x for x in got if x["held_out"] and 600 <= x["doc_id"] < 610]
    assert copies and all(x["score"] > 0.8 * x["base_score"] for x in copies)  # their word pairs are known
    monkeypatch.setattr(language_model, "LIMIT", 4000)
    monkeypatch.setattr(language_model, "PART_BYTES", 30000)
    again = {(x["doc_id"], x["n_tokens"]): x for x in language_model.score_texts(docs, held_out).collect()}
    for x in got:
        y = again[x["doc_id"], x["n_tokens"]]
        assert y["base_score"] == pytest.approx(x["base_score"]) and y["score"] == pytest.approx(x["score"], rel=0.05)
    assert language_model.score_texts(docs.limit(0), held_out).count() == 0


def test_filter_holds_all_levels():
    pair = np.random.default_rng(1).integers(0, 2 ** 64, 50000, dtype=np.uint64)
    known, levels = pair[:20000], np.random.default_rng(2).integers(1, 6, 20000)
    model = language_model.Model([("pair", 0, language_model.enter(known, levels).tobytes(), b"")], 1)
    found = model.levels(pair)
    assert (found[:20000] >= levels).all() and (found[:20000] == levels).mean() > 0.97 and (found[20000:] == 0).mean() > 0.97


def test_pieces_give_the_ids_of_whole_texts():
    own = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    some = ["a", "The", "don't", "'s", "'", "x'S", "\u00e9", "a\u0301", "\u6f22", " ", " ", " ", "  ", "\n", "\n", "\n\n", "\r\n", "\t",
            ".", ",", "...", "_", "-", "12", "\x0b", "\u00a0", "\u3000", "\x1c", "\x85", "<", "&&", "e.g."]
    r = corpus.random.Random(3)
    made = ["".join(r.choice(some) for _ in range(r.randrange(25))) for _ in range(20000)]
    assert sum(map(own.as_whole, made)) < len(made) / 2
    assert list(own.documents(made)) == [ids + own.end for ids in own.encode(made)]


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    some = [*corpus.rows(), (5000, "a <|endoftext|> b", "a"), (5001, "x   y \n\n  z\u2003 \u2003a  ", "a"), (5002, "it's 12,5 % ok!\n", None)]
    files = token_files.write_tokens(corpus.frame(spark, some), f"{scratch}/tokens", path, end=2, sequence=64)
    want = sorted(((i is not None, i or 0, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in some))
    got = []
    for r in sorted(files.collect(), key=lambda r: r["number"]):
        file = token_files.Sequences(r["path"])
        got += zip(file.documents.column("doc_id").to_pylist(), (x.tolist() for x in file.tokens()), strict=True)
        first = np.unpackbits(np.concatenate([file.file.get_batch(k).column("first").flatten().to_numpy()
                                              for k in range(file.file.num_record_batches)]), bitorder="little")
        assert first.sum() == r["documents"]
    assert sorted((i is not None, i or 0, ids) for i, ids in got) == want
    assert [i or -1 for i, _ in got] == sorted(i or -1 for i, _ in got)
    start = 0
    rows = token_files.read_documents(files).orderBy("start").collect()
    for row, (i, ids) in zip(rows, got, strict=True):
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.write_tokens(corpus.frame(spark).limit(0), f"{scratch}/none", path, end=2).count() == 0


def test_two_spaces_at_the_end_stay_together(scratch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    made = Tokenizer(models.BPE({"a": 0, "\u0120": 1, "\u0120\u0120": 2, "end": 3}, [("\u0120", "\u0120")]))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    made.save(f"{scratch}/tokenizer.json")
    texts = ["a  ", "a a", "  ", "a "]
    got = token_files.Encoder(f"{scratch}/tokenizer.json", 3).documents(texts)
    assert [np.frombuffer(x, np.uint16).tolist() for x in got] == [[*made.encode(t).ids, 3] for t in texts]
