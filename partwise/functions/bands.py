"""Banding a number into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary tiers: below 50,000 is Low, below 100,000 is Mid, anything else High.
SALARY_BOUNDS = (50000.0, 100000.0)
SALARY_LABELS = ("Low", "Mid", "High")


def band(
    c: str | Column,
    bounds: Sequence[float] = SALARY_BOUNDS,
    labels: Sequence[str] = SALARY_LABELS,
) -> Column:
    """Label a value by ascending exclusive upper bounds.

    ``band(x, [a, b], [l1, l2, l3])`` is ``l1`` below ``a``, ``l2`` below ``b``
    and ``l3`` otherwise.  A null value gets the last label, as a catch-all
    ``otherwise`` does; callers filter nulls first.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    if list(bounds) != sorted(bounds):
        raise ValueError("bounds must ascend")
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for bound, label in zip(bounds, labels):
        cond = x < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(labels[0])
    return expr.otherwise(labels[-1])
