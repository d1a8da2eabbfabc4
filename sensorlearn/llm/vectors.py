"""Vectors of a table as matrices for whole Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str, limit: float = 1e150) -> Column:
    """Whether ``vector`` has components and all are numbers below ``limit`` in size."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False))), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of ``width`` doubles for each list; shorter lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def ranked(groups: np.ndarray, order: list[np.ndarray], most: int) -> np.ndarray:
    """Places of the first ``most`` rows of each group, sorted by group and then
    by the arrays of ``order``, the most important first."""
    at = np.lexsort([*order[::-1], groups])
    own = groups[at]
    first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]][:len(own)])
    rank = np.arange(len(own)) - np.repeat(first, np.diff(np.r_[first, len(own)]))
    return at[rank < most]
