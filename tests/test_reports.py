"""Reports without reference SQL, checked against brute-force versions and
small hand-made inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partwise import runs
from partwise.operators.approx import sampled_salary_stats
from partwise.operators.aggregates import salary_stats
from partwise.operators.cleaning import clean_people
from partwise.operators.profiles import null_profile
from partwise.operators.tiers import count_by_tier_table
from partwise.schemas import PEOPLE_COLUMNS
from partwise.sources import landing

from .conftest import rows_of


def test_null_profile_matches_brute_force(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "people_raw.parquet"))
    got = {r["column_name"]: (r["row_count"], r["null_count"], r["empty_count"]) for r in null_profile(raw).collect()}
    rows = raw.collect()
    assert list(got) == raw.columns
    for f in raw.schema.fields:
        values = [r[f.name] for r in rows]
        nulls = sum(v is None for v in values)
        empties = sum(v == "" for v in values) if isinstance(f.dataType, T.StringType) else 0
        assert got[f.name] == (len(rows), nulls, empties), f.name


def test_schema_report_and_validation(spark, small_dir, scratch_dir):
    report = runs.schema_report(spark, small_dir).collect()
    assert [r["column_name"] for r in report] == PEOPLE_COLUMNS
    assert report[0]["position"] == 1 and all(r["nullable"] for r in report)
    assert {r["status"] for r in runs.validate_landing_schema(spark, small_dir).collect()} == {"ok"}
    # A made-up landing file with a renamed and a retyped column.
    bad = spark.createDataFrame([(1, "x", "1.5")], "id int, nickname string, salary string")
    path = os.path.join(scratch_dir, "bad")
    bad.write.parquet(path)
    status = {r["column_name"]: r["status"] for r in landing.validate_landing_schema(spark, path).collect()}
    assert status["id"] == "type_mismatch" and status["salary"] == "type_mismatch"
    assert status["nickname"] == "extra" and status["email"] == "missing"
    with pytest.raises(landing.SchemaMismatch):
        landing.require_schema(spark, path)


def test_source_check(spark, small_dir, scratch_dir):
    assert runs.source_check(spark, small_dir).first()["passed"]
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    for where in (empty, os.path.join(scratch_dir, "missing")):
        row = landing.source_check(spark, where).first()
        assert (row["observed"], row["passed"]) == (0, False)


def test_sampled_stats_with_whole_sample_equal_exact(spark, small_dir):
    clean = clean_people(spark.read.parquet(f"{small_dir}/people_raw.parquet"))
    full = sampled_salary_stats(clean, 1.0, 1).select(
        "country", "gender", "salary_tier", F.col("estimated_count").alias("employee_count"),
        "avg_salary", "max_salary", "min_salary",
    )
    assert rows_of(full) == rows_of(salary_stats(clean))
    half = sampled_salary_stats(clean, 0.5, 3).agg(F.sum("sampled_rows")).first()[0]
    n = clean.count()
    assert abs(half - n / 2) < 5 * (n / 4) ** 0.5


def test_tier_table_with_gaps_and_overlaps(spark):
    # Made-up bands: a gap between 10 and 20, and an overlap from 30 to 40.
    tiers = spark.createDataFrame(
        [("A", 1, None, 10.0), ("B", 2, 20.0, 40.0), ("C", 3, 30.0, None), ("D", 4, 1000.0, 2000.0)],
        "tier string, tier_order int, lower_bound double, upper_bound double",
    )
    clean = spark.createDataFrame([(x,) for x in (-1.0, 9.99, 10.0, 15.0, 20.0, 35.0, 40.0, 99.0)], "salary double")
    got = sorted(map(tuple, count_by_tier_table(clean, tiers).collect()), key=repr)
    assert got == sorted([("A", 1, 2), ("B", 2, 2), ("C", 3, 3), ("D", 4, 0), (None, None, 2)], key=repr)


def test_duplicate_rows_treat_nan_zero_and_null_as_grouping_does(spark):
    # Made-up rows: NaN copies, 0.0 against -0.0, nulls in different places.
    schema = "id long, source_file string, captured_at timestamp, salary double, note string"
    rows = [
        (1, "f", None, float("nan"), None),
        (1, "f", None, float("nan"), None),
        (2, "f", None, 0.0, "a"),
        (2, "f", None, -0.0, "a"),
        (3, "f", None, None, "b"),
        (3, "f", None, 1.0, None),
    ]
    from partwise.operators.profiles import duplicate_rows

    got = sorted((r["id"], r["copies"]) for r in duplicate_rows(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 2), (2, 2)]


def test_one_bad_file_among_good_ones_fails_the_schema_check(spark, small_dir, scratch_dir):
    good = spark.read.parquet(f"{small_dir}/people_raw.parquet").limit(5)
    for name, bad, column, status in [
        ("typed", good.withColumn("salary", F.col("salary").cast("string")), "salary", "type_mismatch"),
        ("narrower", good.drop("salary"), "salary", "missing"),
        ("wider", good.withColumn("badge", F.lit("b")), "badge", "extra"),
    ]:
        path = f"{scratch_dir}/landing-{name}"
        good.coalesce(1).write.parquet(path)
        bad.coalesce(1).write.mode("append").parquet(path)
        found = {r["column_name"]: r["status"] for r in landing.validate_landing_schema(spark, path).collect()}
        assert {c: s for c, s in found.items() if s != "ok"} == {column: status}
        (named,) = landing.schema_by_file(spark, path).collect()
        assert (named["column_name"], named["status"]) == (column, status)
        assert (column in spark.read.parquet(named["file"]).columns) == (status != "missing")
        with pytest.raises(landing.SchemaMismatch):
            landing.require_schema(spark, path)
    assert [r["column_name"] for r in landing.schema_report(spark, path).collect()] == [*good.columns, "badge"]
