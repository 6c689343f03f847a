"""Row limits that stay cheap on very large inputs.

A plain ``limit(n)`` in a write plan makes every task hand up to ``n`` rows
to one task, and an ordered ``limit(n)`` makes every task keep an
``n``-row heap.  Both are fine for small ``n`` relative to a task's rows,
but a million-row extract of a huge table would move most of the table.

``take_rows`` first keeps about as many rows as needed by a hash of the row,
checks their number, and lets only those reach the limit.

``first_rows_ordered`` finds a cut on the leading sort key with an
approximate quantile, checks with an exact count that the rows at or below
the cut number at least ``limit``, narrows the cut until the candidate set
is close to the limit, and only then sorts: the top-k runs over the
candidates, and the cut is a plain range filter that Parquet can use to
skip row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank accuracy of each quantile pass, and how close to the limit the
# candidate set must get before sorting.
CUT_ACCURACY = 10_000
CANDIDATE_SLACK = 1.5
MAX_NARROWING_PASSES = 6


def take_rows(df: DataFrame, limit: int, *, slack: float = 1.2) -> DataFrame:
    """At most ``limit`` rows of ``df``; which ones is unspecified.

    The whole input when it has no more than ``limit`` rows.  Otherwise exactly
    ``limit`` rows, drawn from all of the input: a hash of the row keeps about
    ``slack`` times the limit, and more if that turns out too few.
    """
    total = df.count()
    if total <= limit:
        return df
    share, places = slack * limit / total, 1 << 40
    place = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), F.lit(places))
    while share < 1:
        kept = df.where(place < int(share * places))
        if kept.count() >= limit:
            return kept.limit(limit)
        share *= 2
    return df.limit(limit)


def _covering_cut(df: DataFrame, key: str, limit: int, total: int):
    """A value ``c`` of ``key`` with at least ``limit`` non-null rows where ``key <= c``."""
    q = min(1.0, limit / total + 2.0 / CUT_ACCURACY)
    while True:
        cut = df.agg(F.percentile_approx(key, q, CUT_ACCURACY)).first()[0]
        covered = df.filter(F.col(key) <= F.lit(cut)).count()
        if covered >= limit or q >= 1.0:
            return cut, covered
        q = min(1.0, q * 2)


def first_rows_ordered(
    df: DataFrame,
    limit: int,
    order: Sequence[Column],
    lead: str,
) -> DataFrame:
    """The first ``limit`` rows in ``order``, whose first key is ``lead`` ascending, nulls last.

    Equivalent to ``df.orderBy(*order).limit(limit)``.
    """
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count(lead).alias("m")).first()
    total, non_null = counts["n"], counts["m"]
    if total <= limit:
        return df
    if non_null <= limit:
        # Every non-null key is needed, plus some null-key rows: sort it all.
        return df.orderBy(*order).limit(limit)
    candidates, size = df.filter(F.col(lead).isNotNull()), non_null
    previous = None
    for _ in range(MAX_NARROWING_PASSES):
        if size <= limit * CANDIDATE_SLACK:
            break
        cut, covered = _covering_cut(candidates, lead, limit, size)
        if cut == previous:
            break
        previous = cut
        candidates, size = candidates.filter(F.col(lead) <= F.lit(cut)), covered
    return candidates.orderBy(*order).limit(limit)
