"""Forecast errors.

``ae = |o - p|`` and ``re = ae / o`` with the sign of ``o`` kept, so the
relative error is negative for a negative label.  A zero label (``0.0`` or
``-0.0``) gives ``+Infinity``, or ``NaN`` when the absolute error is also
zero or NaN.  The zero case is decided explicitly, so no division by zero is
ever evaluated (Spark's ANSI mode would raise on it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nan() -> Column:
    return F.lit(float("nan"))


def _inf() -> Column:
    return F.lit(float("inf"))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def absolute_error(o: Column | str, p: Column | str) -> Column:
    return F.abs(_c(o) - _c(p))


def relative_error(o: Column | str, p: Column | str) -> Column:
    o, ae = _c(o), absolute_error(o, p)
    return (F.when(o != F.lit(0.0), ae / o)
            .when(F.isnan(ae) | (ae == F.lit(0.0)), _nan())
            .when(o == F.lit(0.0), _inf())
            .otherwise(_nan()))


def with_infinity(summed: Column, value: Column | str) -> Column:
    """An aggregate of ``value`` that is NaN if any value is, else +Infinity if any value is."""
    value = _c(value)
    return (F.when(F.max(F.isnan(value)), _nan()).when(F.max(value == _inf()), _inf()).otherwise(summed))


def mean_error(re: Column | str) -> Column:
    """Mean of relative errors; one of +Infinity outweighs those of -Infinity."""
    return with_infinity(F.avg(re), re)


def is_zero(o: Column | str) -> Column:
    """Label equal to 0.0 or -0.0."""
    return _c(o) == F.lit(0.0)


def is_finite(x: Column | str) -> Column:
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != _inf())
