"""Numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_int(c: Column | str) -> Column:
    """Drop the fraction (toward zero) and clamp to the 32-bit range.

    Clamping is explicit so that the cast never overflows under ANSI mode; NaN,
    which Spark orders above every number, clamps to the maximum.
    """
    x = _col(c)
    return (
        F.when(x >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
        .when(x <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
        .otherwise(x.cast("int"))
        .cast("int")
    )


def truncate_to_long(c: Column | str) -> Column:
    """Drop the fraction (toward zero) as a 64-bit integer, clamped to its range."""
    x = _col(c)
    return (
        F.when(x >= F.lit(float(LONG_MAX)), F.lit(LONG_MAX))
        .when(x <= F.lit(float(LONG_MIN)), F.lit(LONG_MIN))
        .otherwise(x.cast("long"))
        .cast("long")
    )
