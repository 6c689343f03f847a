"""Staff movements from monthly snapshots: who joined, returned, left and stayed.

An employee is on staff in a month if any valid row says so; months are
counted from year 0 while they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partwise.sources.tables import publish

# Entries of a month's summary of employees, as a power of two.
SKETCH_LOG_ENTRIES = 13


def months_on_staff(snapshots: DataFrame) -> DataFrame:
    """Distinct (id, month number) of the rows with a valid year and month."""
    valid = snapshots.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
    return valid.select("id", (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct()


def _year(m: Column) -> Column:
    return F.floor(m / 12).cast("int")


def _month(m: Column) -> Column:
    return (F.pmod(m, F.lit(12)) + 1).cast("int")


def staff_turnover(snapshots: DataFrame) -> DataFrame:
    """Employees on staff, new, returned and departed, for every month of the range."""
    in_time = Window.partitionBy("id").orderBy("m")
    moves = months_on_staff(snapshots).select(
        "m", F.lag("m").over(in_time).alias("before"), F.lead("m").over(in_time).alias("after")
    )
    months = moves.groupBy("m").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.col("before").isNull()).alias("joined"),
        F.count_if(F.col("before") < F.col("m") - 1).alias("returned"),
        F.count_if(F.col("after").isNull() | (F.col("after") > F.col("m") + 1)).alias("gone_next"),
    )
    departed = months.select((F.col("m") + 1).alias("m"), F.col("gone_next").alias("departed"))
    bounds = months.agg(F.min("m").alias("first"), F.max("m").alias("last")).filter("first IS NOT NULL")
    every = bounds.select(F.explode(F.sequence("first", "last")).alias("m"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("headcount", "joined", "returned", "departed")]
    joined = every.join(months, "m", "left").join(departed, "m", "left")
    return joined.select(_year(F.col("m")).alias("year"), _month(F.col("m")).alias("month"), *counts)


def staff_retention(snapshots: DataFrame) -> DataFrame:
    """For the employees who joined in the same month: how many are on staff in each later month."""
    first = F.min("m").over(Window.partitionBy("id")).alias("cohort")
    counts = months_on_staff(snapshots).select("m", first).groupBy("cohort", "m").agg(F.count(F.lit(1)).alias("retained"))
    # Counts are one row per pair of months, so a window over all of them is small.
    last = F.max("m").over(Window.partitionBy()).alias("last")
    cohorts = (
        counts.select("cohort", "m", F.col("retained").alias("cohort_size"), last)
        .filter("m = cohort")
        .select("cohort", "cohort_size", F.explode(F.sequence("cohort", "last")).alias("m"))
    )
    retained = F.coalesce("retained", F.lit(0)).cast("bigint")
    return cohorts.join(counts, ["cohort", "m"], "left").select(
        F.make_date(_year(F.col("cohort")), _month(F.col("cohort")), F.lit(1)).alias("cohort_month"),
        (F.col("m") - F.col("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        retained.alias("retained"),
        (retained / F.col("cohort_size")).alias("share"),
    )


def store_month_sketches(snapshots: DataFrame, table: str) -> None:
    """Store a summary of the distinct employees of each month, 64 KB at most."""
    sketch = F.theta_sketch_agg("id", SKETCH_LOG_ENTRIES).alias("staff")
    publish(months_on_staff(snapshots).groupBy("m").agg(sketch), table)


def distinct_staff_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct employees of every span of months from the stored summaries.

    An employee counts once per span.  Spans with up to 8,192 employees are
    exact; beyond that the standard error is about 1.1%.  Spans that start in
    the same month grow by one summary at a time.
    """
    later = sketches.select(F.col("m").alias("last"), "staff")
    spans = sketches.select(F.col("m").alias("first")).join(later, F.col("first") <= F.col("last"))
    growing = Window.partitionBy("first").orderBy("last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    together = F.theta_union_agg("staff", F.lit(SKETCH_LOG_ENTRIES)).over(growing)
    return spans.select("first", "last", F.theta_sketch_estimate(together).cast("bigint").alias("n")).select(
        _year(F.col("first")).alias("from_year"),
        _month(F.col("first")).alias("from_month"),
        _year(F.col("last")).alias("to_year"),
        _month(F.col("last")).alias("to_month"),
        F.col("n").alias("approx_distinct_ids"),
    )
