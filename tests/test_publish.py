"""Publishing: a failed preflight writes nothing, and an incremental refresh
rewrites only the partitions its batch touches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from partwise.functions.text import landing_date
from partwise.plans import salary
from partwise.session import fresh_database

from .conftest import rows_of


def folder_files(spark, table, country):
    return sorted(spark.table(table).filter(F.col("country") == country).inputFiles())


def test_failed_preflight_leaves_target_untouched(spark, small_dir, scratch_dir):
    db = fresh_database(spark, "t_checked")
    source = f"{small_dir}/people_raw.parquet"
    salary.checked_publish(spark, source, db, "stats")
    before = rows_of(spark.table(f"{db}.stats"))
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with pytest.raises(salary.PreflightFailed):
        salary.checked_publish(spark, empty, db, "stats")
    assert rows_of(spark.table(f"{db}.stats")) == before


def test_refresh_rewrites_only_touched_countries(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/people_raw.parquet")
    early = landing_date("source_file") < F.lit("2026-01-01").cast("date")
    history, batch = raw.filter(early), raw.filter(~early)
    db = fresh_database(spark, "t_refresh")
    table, parts = f"{db}.stats", f"{db}.stats_parts"
    salary.incremental_refresh(spark, history, table, parts, "history")
    touched = {r["country"] for r in salary.compute_salary_stats(batch).select("country").distinct().collect()}
    published = {r["country"] for r in spark.table(table).select("country").distinct().collect()}
    untouched = sorted(c for c in published - touched if c)
    assert untouched, "the fixture should leave some countries untouched"
    before = {c: folder_files(spark, table, c) for c in untouched[:5]}
    for _ in range(2):  # a repeated run counts nothing twice
        salary.incremental_refresh(spark, batch, table, parts, "batch")
    assert {c: folder_files(spark, table, c) for c in before} == before
    assert rows_of(salary.read_published_stats(spark, table)) == rows_of(
        salary.compute_salary_stats(raw).withColumn("country", F.when(F.col("country") != "", F.col("country")))
    )


def test_reload_is_repeatable_and_leaves_other_files(spark, small_dir):
    from partwise.plans import people as people_plans
    from partwise.sources.tables import insert_by_name

    raw = spark.read.parquet(f"{small_dir}/people_raw.parquet")
    table = f"{fresh_database(spark, 't_reload')}.people_by_file"
    people_plans.create_file_table(spark, table)
    insert_by_name(spark, raw, table, max_partitions=None)
    files = sorted(r["source_file"] for r in raw.select("source_file").distinct().collect())
    target, other = files[0], files[-1]

    def other_files():
        return sorted(spark.table(table).filter(F.col("source_file") == other).inputFiles())

    kept = other_files()
    for _ in range(3):
        people_plans.reload_file(spark, raw, table, target)
    assert rows_of(people_plans.read_people(spark, table)) == rows_of(raw)
    assert other_files() == kept
