"""Hashes of words and shingles for whole Arrow columns of text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about this many bytes, a longer text as one piece.
PIECE = 1 << 20

_letters = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)
_letters[65:91] = _letters[97:123]  # A-Z count as a-z
_space = np.zeros(256, bool)
_space[[32, 9, 10, 11, 12, 13]] = True
_mark = np.zeros(256, bool)
_mark[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_base, _inverse = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_base, _inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column as (first row, bytes, offsets) of consecutive rows; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"") if column.null_count else column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE, side="right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of several texts, ASCII letters in lower
    case, and where the words of each text begin.  Without ``marks`` ASCII
    punctuation is left out."""
    if not marks:
        keep = ~_mark[data]
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        data = data[keep]
    inside = ~_space[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # texts may follow each other without a space
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    up, down = powers(len(data) + 1)
    sums = np.cumsum(_letters[data] * up[:len(data)], dtype=np.uint64)
    hashes = sums[last] - np.where(first > 0, sums[first - 1], np.uint64(0))
    return mixed(hashes * down[first]), np.searchsorted(first, offsets)


def shingles(words: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and where each text's begin."""
    total, lengths = max(0, len(words) - n + 1), np.maximum(np.diff(starts) - n + 1, 0)
    out = np.zeros(total, np.uint64)
    for k in range(n):
        out += words[k:k + total] * np.uint64(2 * (k + 1) ** 5 + 0x9E3779B1)
    inside = np.zeros(len(words) + 1, np.int32)
    np.add.at(inside, starts[:-1], (lengths > 0).astype(np.int32))
    np.add.at(inside, starts[:-1] + lengths, -(lengths > 0).astype(np.int32))
    return mixed(out[np.cumsum(inside)[:total] > 0]), np.concatenate([[0], np.cumsum(lengths)])
