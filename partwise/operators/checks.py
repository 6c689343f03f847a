"""Checks reported as rows: ``(check, observed, threshold, passed)``.

Failed checks are data, never exceptions, so a report always completes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.schemas import CHECK_SCHEMA


def check(name: str, observed: int, threshold: int, rule: str = ">=") -> tuple:
    """One check row; ``rule`` is how ``observed`` must relate to ``threshold``."""
    ops = {">=": observed >= threshold, "<=": observed <= threshold, "==": observed == threshold}
    if rule not in ops:
        raise ValueError(f"unknown rule {rule}")
    return (name, int(observed), int(threshold), bool(ops[rule]))


def check_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Check rows as a DataFrame."""
    return spark.createDataFrame(list(rows), CHECK_SCHEMA)


def summarize(checks: DataFrame) -> DataFrame:
    """Passed and failed totals of a check report."""
    return checks.agg(
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
    )
