"""Rounding of doubles to tenths judged on their exact binary value.

Spark's ``round``/``bround`` go through the shortest decimal text of a double,
so 30.05 (stored as 30.05000000000000071...) counts as a tie. These helpers
use an error-free product (Veltkamp split) to decide on the exact value:
``ties="even"`` rounds exact halves to even, ``ties="up"`` rounds them up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1


def round_tenths_exact(x: Column, ties: str = "even") -> Column:
    p = x * 10.0
    c = x * _SPLITTER
    high = c - (c - x)
    low = x - high
    err = (high * 10.0 - p) + low * 10.0  # exact(x * 10) - p
    n = F.floor(p).cast("double")
    frac = p - n
    s = (frac - 0.5) + err
    if ties == "even":
        tie = F.when(F.pmod(n, F.lit(2.0)) == 0.0, n).otherwise(n + 1.0)
    else:
        tie = n + 1.0
    rounded = F.when(s > 0, n + 1.0).when(s < 0, n).otherwise(tie)
    return F.when(x.isNotNull(), rounded / 10.0)


def mean_of(total: Column, count: Column) -> Column:
    """The mean from a sum and a count; null without values."""
    return F.when(count > 0, total / count)


def mean_in_tenths(total: Column, count: Column) -> Column:
    """The mean from a decimal sum and a count, rounded to tenths as decimals with exact halves to even; null if none fits."""
    tenths = total.try_cast("decimal(34,9)") * F.lit(10).cast("decimal(2,0)")
    n = count.cast("decimal(20,0)")
    floor = F.floor((tenths - tenths % n) / n).cast("double")
    rest = (tenths % n) * 2
    up = (rest > n) | ((rest == n) & (F.pmod(floor, F.lit(2.0)) == 1.0))
    return F.when(count > 0, (floor + F.when(up, 1.0).otherwise(0.0)) / 10.0)
