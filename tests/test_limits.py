"""Cheap limits against the plain sort-and-limit they replace."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from partwise.operators.limits import first_rows_ordered, take_rows

from .conftest import rows_of


def order():
    return [F.col("id").asc_nulls_last(), F.col("captured_at").asc_nulls_last(), F.col("source_file").asc_nulls_last()]


def test_first_rows_ordered_equals_sort_and_limit(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/people_raw.parquet").select("id", "captured_at", "source_file")
    for limit in (1, 7, 500, 3000, 9000, 10_000):
        got = rows_of(first_rows_ordered(raw, limit, order(), "id"))
        want = rows_of(raw.orderBy(*order()).limit(limit))
        assert got == want, limit


def test_first_rows_ordered_with_a_hot_key(spark):
    # Made-up rows: one id holds most of them, and a few ids are null.
    rows = [(7, i, "f") for i in range(300)] + [(i, 0, "g") for i in range(100)] + [(None, 1, "h")] * 5
    df = spark.createDataFrame(rows, "id long, captured_at long, source_file string")
    for limit in (50, 150, 399, 402):
        assert rows_of(first_rows_ordered(df, limit, order(), "id")) == rows_of(df.orderBy(*order()).limit(limit))


def test_take_rows_counts(spark):
    df = spark.range(1000)
    assert take_rows(df, 5000).count() == 1000
    assert take_rows(df, 10).count() == 10


def test_take_rows_keeps_partition_columns_and_odd_file_names(spark, scratch_dir):
    rows = [(i, f"g {i % 3}") for i in range(3000)] + [(5, "g 0")] * 500
    df = spark.createDataFrame(rows, "id long, part string")
    df.repartition(7).write.partitionBy("part").parquet(f"{scratch_dir}/with space")
    saved = spark.read.parquet(f"{scratch_dir}/with space")
    for limit in (1, 40, 2900, 3499, 3500, 4000):
        taken = rows_of(take_rows(saved, limit))
        assert len(taken) == min(limit, 3500)
        assert not Counter(taken) - Counter(rows)
