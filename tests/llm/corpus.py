"""Small documents, made up for the tests, with odd rows among them."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, words int"
LETTERS = str.maketrans("0123456789", "abcdefghij")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall(text or "")


def sentence(random, n, vocabulary=400):
    return " ".join(f"w{random.randrange(vocabulary)}".translate(LETTERS) for _ in range(n))


def rows(seed=1, n=120):
    """(doc_id, text, source): plain, long, empty, null, repeated and nearly equal texts."""
    r = random.Random(seed)
    texts = [sentence(r, r.randrange(20, 200)) for _ in range(n)]
    base = sentence(r, 150)
    texts += [base] * 5 + [base.replace(f" {base.split()[k]} ", " changed ", 1) for k in range(10, 60, 10)]
    texts += [None, "", " \n\t ", "one", "One two", "one two", "a b c a b c a b c " * 40, "x" * 20000, "word " * 30000,
              "Zwei\u00a0W\u00f6rter \u2028 hier\nZeile\nZeile\n\nZeile", "ÄÖ ß é\x0bñ\x0cz\rq", "\0 nul \0\0", "  a  b   c    d \n \n e"]
    sources = ["b", "a", None, "c", "\U0001f600", "\uffee", "hot"]
    out = [(k, t, sources[min(k % 14, 6)]) for k, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, sentence(r, 60), "a"), (None, None, None)]


def frame(spark, some=None):
    some = rows() if some is None else some
    return spark.createDataFrame([(i, t, "en", s, None, "extra", 7) for i, t, s in some], SCHEMA)
