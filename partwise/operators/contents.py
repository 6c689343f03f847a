"""Comparing what tables hold, whatever the order and files of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.operators.profiles import row_digest

# Each sum takes 15 hexadecimal digits of a row's digest: exact for 10^19 rows.
_DIGITS = 15


def content_digest(df: DataFrame, *keys: str) -> DataFrame:
    """Row count and digest of all columns, for each key or for the whole of ``df``.

    The digest adds up the digests of the rows, so it does not depend on their
    order, and a row that is there twice counts twice.  It takes one pass and
    one small row per task and key in the shuffle.
    """
    digest = row_digest(df)
    parts = [F.conv(F.substring("_digest", at, _DIGITS), 16, 10).cast("decimal(38,0)") for at in (1, 1 + _DIGITS)]
    sums = [F.coalesce(F.sum(p), F.lit(0)).cast("string") for p in parts]
    return (
        df.select(*keys, digest.alias("_digest"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"), F.concat_ws("-", *sums).alias("digest"))
    )


def same_contents(left: DataFrame, right: DataFrame) -> bool:
    """Whether two DataFrames hold the same rows equally often; columns go by name."""
    return content_digest(left).first() == content_digest(right.select(*left.columns)).first()
