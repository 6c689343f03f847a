"""Newest version of each record, by key.

The newest row per id is the maximum of a struct led by the version
columns (``captured_at``, then ``source_file``) and followed by every other
column, so ties are broken deterministically and exact copies collapse.
``max`` is a plain aggregate: Spark reduces each task's rows to one row per
id before the shuffle, so an id with very many versions is never gathered
into one task.  Taking a maximum is associative, commutative and
idempotent, which is what makes merging batches order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_COLUMNS = ("captured_at", "source_file")


def newest_per_key(
    df: DataFrame,
    key: str = "id",
    version: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """One row per non-null key: the row with the greatest version columns."""
    rest = [c for c in df.columns if c != key and c not in version]
    packed = F.struct(*[F.col(c) for c in version], *[F.col(c) for c in rest])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_newest"))
        .select(key, *[F.col(f"_newest.{c}").alias(c) for c in (*version, *rest)])
        .select(*df.columns)
    )
