"""Banding amounts with a table of tier bounds instead of fixed limits.

The tier table is a small dimension (one row per band).  Rows are joined to
their tier first and counted after, so each task passes on one row per tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Clean rows per pay tier over the views ``people_raw`` and ``pay_tiers``, for DuckDB.
COUNT_BY_TIER_SQL = """
WITH clean AS (
    SELECT round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) AS amount
    FROM people_raw
    WHERE country IS NOT NULL AND salary IS NOT NULL AND isfinite(salary)
), matched AS (
    SELECT t.tier, t.tier_order
    FROM clean c LEFT JOIN pay_tiers t
      ON (t.lower_bound IS NULL OR c.amount >= t.lower_bound)
     AND (t.upper_bound IS NULL OR c.amount < t.upper_bound)
), counted AS (
    SELECT tier, tier_order, count(*) AS row_count FROM matched GROUP BY tier, tier_order
)
SELECT t.tier, t.tier_order, coalesce(c.row_count, 0) AS row_count
FROM pay_tiers t LEFT JOIN counted c ON c.tier = t.tier
UNION ALL
SELECT tier, tier_order, row_count FROM counted WHERE tier IS NULL
"""


def in_tier(amount, lower, upper):
    """True when ``lower <= amount < upper``; a null bound has no limit."""
    return (lower.isNull() | (amount >= lower)) & (upper.isNull() | (amount < upper))


def count_by_tier_table(
    clean: DataFrame,
    tiers: DataFrame,
    amount: str = "salary",
) -> DataFrame:
    """Rows per tier of the tier table (0 if none), plus a null tier for unbanded amounts.

    An amount falling into several overlapping tiers counts in each.
    """
    bands = tiers.select("tier", "tier_order", "lower_bound", "upper_bound")
    amounts = clean.select(F.col(amount).alias("_amount"))
    matched = amounts.join(bands, in_tier(F.col("_amount"), F.col("lower_bound"), F.col("upper_bound")), "left")
    per_tier = matched.groupBy("tier", "tier_order").agg(F.count(F.lit(1)).alias("row_count"))
    known = (
        tiers.select("tier", "tier_order")
        .join(per_tier.filter(F.col("tier").isNotNull()).drop("tier_order"), "tier", "left")
        .select("tier", "tier_order", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    )
    unbanded = per_tier.filter(F.col("tier").isNull()).select(
        "tier", F.col("tier_order").cast("int"), F.col("row_count").cast("bigint")
    )
    return known.unionByName(unbanded)
