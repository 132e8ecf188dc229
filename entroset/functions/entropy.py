"""Entropy expressions (natural log, nats)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scores are compared after rounding to this many decimal places, so values
#: equal up to floating-point noise tie and the lower rank wins.
SCORE_DIGITS = 9


def xlogx(c: Column) -> Column:
    """``c * ln(c)`` with the convention ``0 * ln 0 = 0``."""
    c = c.cast("double")
    return F.when(c > 0, c * F.log(c)).otherwise(F.lit(0.0))


def binary_entropy(support: Column, n: Column) -> Column:
    """Entropy of a feature held by ``support`` of ``n`` rows; 0 when it is held
    by none or all of them."""
    s = support.cast("double")
    n = n.cast("double")
    return F.when((s <= 0) | (s >= n), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.log(n) - (xlogx(s) + xlogx(n - s)) / n))


def entropy_from_cells(sum_xlogx: Column, n: Column) -> Column:
    """Joint entropy from ``Σ c·ln c`` over the cells and their total ``n``:
    ``H = ln n − Σ c·ln c / n``, floored at 0."""
    n = n.cast("double")
    return F.when(n <= 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.log(n) - sum_xlogx / n))


def score(entropy: Column) -> Column:
    """The rounded value on which candidates are compared."""
    return F.round(entropy, SCORE_DIGITS)
