"""Numeric column expressions shared by the queries.

Means of decimal measures are taken as the exact decimal sum, cast to double
once, divided by the count. The result does not depend on how rows were split
across partitions, so it is repeatable on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values; null when there are none.

    Adding a zero of the widest decimal type makes Spark sum decimal inputs at
    38 digits (doubles stay doubles), so the exact sum cannot overflow however
    many rows a group has.
    """
    c = col_of(c)
    total = F.sum(c + F.lit(0).cast("decimal(38,0)"))
    return F.try_divide(total.cast("double"), F.count(c).cast("double"))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as double; null when whole is 0 or null."""
    part, whole = col_of(part), col_of(whole)
    return F.try_divide((part * F.lit(100)).cast("double"), whole.cast("double"))


def half_even(c: str | Column, scale: int = 2) -> Column:
    """Round half to even the number as it is written: 2.665 gives 2.66 and 2.675 gives 2.68.

    Python's ``round`` looks at the binary value, a little below 2.675, and gives 2.67.
    """
    return F.bround(col_of(c), scale)


# Group means are quantized to this many units per 1.0 before a mean of means.
MEAN_QUANTUM = 1_000_000_000


def quantized(c: str | Column) -> Column:
    """A double as an exact integer count of 1e-9 units (round half up)."""
    return F.floor(col_of(c) * F.lit(float(MEAN_QUANTUM)) + F.lit(0.5)).cast("decimal(38,0)")


def mean_of_means(c: str | Column, over=None) -> Column:
    """Mean of non-null group means, independent of summation order.

    Floating-point sums depend on the order in which partitions are combined, so
    two groups with identical inputs could get means that differ in the last
    bit and break a tie in a rank. Summing the means as exact integers of 1e-9
    units makes equal inputs give equal results on every run and cluster size.
    With ``over`` (a window) the mean is taken over the window's rows.
    """
    c = col_of(c)
    total, n = F.sum(quantized(c)), F.count(c)
    if over is not None:
        total, n = total.over(over), n.over(over)
    return F.try_divide(total.cast("double"), n.cast("double")) / F.lit(float(MEAN_QUANTUM))
