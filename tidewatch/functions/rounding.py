"""Rounding that matches Python's ``round(x, n)`` on doubles.

Spark's ``round`` rounds the shortest decimal text of a double half-up, so
2.55915 (stored as 2.559149999...) becomes 2.5592, whereas Python and
DuckDB round the exact binary value to 2.5591. Here x * 10^n is computed
exactly as hi + lo (Dekker's error-free product); only when hi sits exactly
on a .5 tie does the sign of lo decide, and true binary ties go to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2^27 + 1, Veltkamp's splitting constant for doubles


def _split(a: Column):
    c = a * _SPLIT
    hi = c - (c - a)
    return hi, a - hi


def _product_error(a: Column, b: float, p: Column) -> Column:
    ahi, alo = _split(a)
    bc = b * _SPLIT
    bhi = bc - (bc - b)
    blo = b - bhi
    return ((ahi * F.lit(bhi) - p) + ahi * F.lit(blo) + alo * F.lit(bhi)) + alo * F.lit(blo)


def round_exact(x: Column, places: int) -> Column:
    """``x`` rounded to ``places`` decimals exactly as Python's round() does."""
    scale = float(10 ** places)
    hi = x * F.lit(scale)
    lo = _product_error(x, scale, hi)
    base = F.floor(hi).cast("double")
    tie = (hi - base) == 0.5
    rounded = (F.when(tie & (lo > 0), base + 1.0)
               .when(tie & (lo < 0), base)
               .otherwise(F.rint(hi)))
    out = rounded / F.lit(scale)
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) > 1e15), x).otherwise(out)
