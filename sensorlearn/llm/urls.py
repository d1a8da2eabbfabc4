"""Allow and block lists of URL patterns, all matched in one scan of a URL.

Patterns are globs over a canonical URL: a dot, the host in lower case and
the path, as in ``.www.example.org/en/1``.  ``*`` stands for any characters
but a slash, ``**`` for any characters; everything else stands for itself.
The patterns are packed side by side into the bits of a few machine words.
Bit ``k`` of a pattern says that its first ``k`` characters have been read;
each character of the URL moves the bits of all patterns on by one shift and
one mask (Shift-And), and wildcards keep their bit in place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii

#: Hosts that a crawl for training text leaves out, wherever no other rule fits:
#: those with one of these words between dots, hyphens and the ends of the host.
UNWANTED = tuple(f"*{before}{word}{after}" for before in ".-" for after in (".**", "-**", ":**", "/**", "") for word in (
    "pills", "casino", "bets", "poker", "porn", "xxx", "spam", "viagra", "replica", "torrent"))


class Automaton:
    """All patterns as bit masks, 64 bits to a word."""

    def __init__(self, patterns: Sequence[str]):
        parts = [re.findall(rb"\*+|[^*]", p.encode(), re.DOTALL) for p in patterns]
        bits = sum(1 + sum(not x.startswith(b"*") for x in part) for part in parts)
        self.words = max(1, -(-bits // 64))
        self.start = np.zeros(self.words, np.uint64)
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.final = np.zeros((len(parts), 2), np.int64)
        at = 0
        for k, part in enumerate(parts):
            self._set(self.start, at)
            for x in part:
                if x.startswith(b"*"):
                    for char in range(256):
                        if len(x) > 1 or char != ord("/"):
                            self._set(self.stay[char], at)
                else:
                    at += 1
                    self._set(self.step[x[0]], at)
            self.final[k] = divmod(at, 64)
            at += 1

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text and pattern, whether the pattern fits the whole text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.start, (len(texts), 1))
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = (np.cumsum(lengths) - lengths)[order]
        going = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        for i, n in enumerate(going):
            char, now = data[begin[:n] + i], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.step[char] | now & self.stay[char]
        fits = state[:, self.final[:, 0]] >> self.final[:, 1].astype(np.uint64) & np.uint64(1)
        out = np.empty_like(fits, dtype=bool)
        out[order] = fits.astype(bool)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for a null or
    a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return lower_ascii(part(1)), part(2)


def first_match(patterns: Sequence[str], canonical: Column) -> Column:
    """Position of the first of ``patterns`` that fits, or null."""

    @F.pandas_udf("int")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = Automaton(patterns)
        for texts in parts:
            fits = automaton.matches([t.encode() for t in texts])
            yield pd.Series(np.where(fits.any(1), fits.argmax(1), -1), dtype="int32")

    place = find(canonical)
    return F.when(place >= 0, place)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule and verdict.

    ``rules`` are pairs of a verdict and ``host/path``: a rule fits its host
    and all subdomains where the path starts with the rule's, and the longest
    one decides.  Where none fits, ``unwanted`` patterns block and all else is
    allowed; rule is null then.  An empty host and path fit no rule."""
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    patterns = [f"*.{rule}**" for _, rule in ranked] + list(unwanted)
    if any("*" in rule for _, rule in rules):
        raise ValueError("rules are plain texts; put globs into unwanted")
    host, path = host_and_path(F.col("url"))
    names = F.array(*[F.lit(rule) for _, rule in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(verdict) for verdict, _ in ranked], F.lit("block"))
    found = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("place", first_match(patterns, F.concat(F.lit("."), "host", "path"))))
    place = F.when(F.col("place").isNotNull(), F.least("place", F.lit(len(ranked))))
    return found.select("page_id", "host", "path", F.get(names, place).alias("rule"),
                        F.coalesce(F.get(verdicts, place), F.lit("allow")).alias("verdict"))
