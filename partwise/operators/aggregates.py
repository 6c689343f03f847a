"""Grouped statistics, counts and ordered reports.

Every aggregate here is a plain ``groupBy().agg()``, which Spark runs as a
partial (map-side) aggregation followed by a final one after the shuffle.
A hot key therefore costs one partial row per input partition, not one
task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.functions.amounts import mean_half_up, sum_cents
from partwise.schemas import SALARY_STATS_KEYS


def salary_stats(
    clean: DataFrame,
    keys: Sequence[str] = SALARY_STATS_KEYS,
    amount: str = "salary",
) -> DataFrame:
    """Statistics of a rounded amount per group.

    ``employee_count`` counts rows; ``avg_salary`` is the exact mean rounded
    half away from zero to two places; ``max_salary`` and ``min_salary`` are
    the extremes.  Group keys compare exactly and null is its own group.
    """
    return (
        clean.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            sum_cents(amount).alias("_cents"),
            F.max(amount).alias("max_salary"),
            F.min(amount).alias("min_salary"),
        )
        .select(
            *keys,
            "employee_count",
            mean_half_up(F.col("_cents"), F.col("employee_count")).alias("avg_salary"),
            "max_salary",
            "min_salary",
        )
    )


def salary_parts(clean: DataFrame, keys: Sequence[str] = SALARY_STATS_KEYS, amount: str = "salary") -> DataFrame:
    """What a batch of rows adds to the statistics of each group: count, exact cents and extremes."""
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("employee_count"),
        sum_cents(amount).alias("cents"),
        F.max(amount).alias("max_salary"),
        F.min(amount).alias("min_salary"),
    )


def merged_parts(parts: DataFrame, keys: Sequence[str] = SALARY_STATS_KEYS) -> DataFrame:
    """The statistics of all rows behind ``parts``, equal to :func:`salary_stats` over these rows."""
    merged = parts.groupBy(*keys).agg(
        F.sum("employee_count").alias("employee_count"),
        F.sum("cents").alias("cents"),
        F.max("max_salary").alias("max_salary"),
        F.min("min_salary").alias("min_salary"),
    )
    mean = mean_half_up(F.col("cents"), F.col("employee_count")).alias("avg_salary")
    return merged.select(*keys, "employee_count", mean, "max_salary", "min_salary")


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Row count per distinct key combination; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def ascending(*cols: str) -> list[Column]:
    """Ascending sort keys with nulls first."""
    return [F.col(c).asc_nulls_first() for c in cols]


def top_k(
    df: DataFrame,
    by: str,
    k: int,
    tie_breakers: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ascending keys.

    Sort and limit stay adjacent so Spark plans a per-partition top-k
    (``TakeOrderedAndProject``) instead of a global sort.
    """
    order = [F.col(by).desc_nulls_last(), *ascending(*tie_breakers)]
    out = df.orderBy(*order).limit(k)
    return out.select(*columns) if columns else out


def first_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order``, nulls first."""
    return df.orderBy(*ascending(*order)).limit(n)
