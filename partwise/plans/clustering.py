"""A table layout in which filters on either of two columns skip most files.

Rows are cut into ranges of the first column, and each range into ranges of
the second, with files of their own.  Parquet keeps the smallest and greatest value of
each column in a file, so a filter on one column opens the files of one range,
and a filter on the other opens a few files of every range.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.sources.tables import publish

# Rows that the cuts are chosen from; all rows are then placed by the cuts.
SAMPLE_ROWS = 50_000


def _even_cuts(values: Sequence, parts: int) -> list:
    """Values that start all parts but the first of a sorted list; fewer if values repeat."""
    cuts: list = []
    for at in range(1, parts):
        value = values[at * len(values) // parts]
        if value > values[0] and (not cuts or value > cuts[-1]):
            cuts.append(value)
    return cuts


def _below(value: Column, cuts: Sequence) -> Column:
    """How many of the cuts lie at or below a value."""
    return sum((F.when(value >= F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))


def place_rows(df: DataFrame, first: str, second: str, cells: int) -> tuple[Column, int]:
    """A column with the number of each row's pair of ranges, and how many there are.

    ``first`` is a text column, whose nulls count as empty, and ``second`` has
    no nulls.  The cuts come from a sample of about ``SAMPLE_ROWS`` rows.
    """
    total = df.count()
    keys = df.select(F.coalesce(first, F.lit("")), second)
    sampled = keys if total <= SAMPLE_ROWS else keys.sample(SAMPLE_ROWS / total, seed=1)
    rows = sorted(tuple(r) for r in sampled.collect())
    if not rows:
        return F.lit(0), 1
    cells = min(cells, total)
    ranges = _even_cuts([value for value, _ in rows], max(1, round(cells**0.5)))
    times = defaultdict(list)
    for value, time in rows:
        times[bisect_left(ranges, value) + (value in ranges)].append(time)
    number, place, before = _below(F.coalesce(first, F.lit("")), ranges), None, 0
    for at in range(len(ranges) + 1):
        # A range is cut by its share of the rows.
        cuts = _even_cuts(sorted(times[at]), max(1, round(cells * len(times[at]) / len(rows)))) if times[at] else []
        here = _below(F.col(second), cuts) + before
        place = F.when(number == at, here) if place is None else place.when(number == at, here)
        before += len(cuts) + 1
    return place.cast("int"), before


def publish_clustered(
    df: DataFrame, table: str, first: str = "country", second: str = "captured_at", cells: int = 96, files_per_cell: int = 1
) -> None:
    """Publish ``df`` as a table clustered by two columns at once.

    There are about ``cells`` pairs of ranges.  For large inputs give each
    several files, which are written at the same time.
    """
    place, count = place_rows(df, first, second, cells)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_cell)).cast("int")
    publish(df.repartitionById(count * files_per_cell, place * files_per_cell + part), table)


def files_read(spark: SparkSession, table: str) -> DataFrame:
    """How many files filters on one country, and on one UTC month, have to open.

    A file is ruled out if the value lies outside its smallest and greatest.
    """
    rows = spark.table(table).select(
        "country", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM").alias("month"), "_metadata.file_path"
    )
    ranges = rows.groupBy("file_path").agg(
        *[f(c).alias(f"{name}_{c}") for c in ("country", "month") for name, f in (("min", F.min), ("max", F.max))],
        F.bool_or(F.col("country").isNull()).alias("has_null"),
    )
    total = ranges.count()
    reports = []
    for column, label in (("country", "country"), ("month", "captured_at")):
        filters = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        value = F.col("value")
        touched = F.when(value.isNull(), F.col("has_null")).otherwise(value.between(F.col(f"min_{column}"), F.col(f"max_{column}")))
        # A row for each filter and file it opens; both tables are small summaries.
        opened = filters.join(F.broadcast(ranges), touched).groupBy("value", "row_count").agg(F.count(F.lit(1)).alias("files_read"))
        reports.append(opened.select(F.lit(label).alias("filter_column"), "value", "row_count", "files_read", F.lit(total).cast("bigint").alias("files_total")))
    return reports[0].unionByName(reports[1])
