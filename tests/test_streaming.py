"""Streaming jobs fed landing files in two waves, with a restart between them.

Each job's final output must equal the batch job over all files, however
the files were split into micro-batches.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from partwise import runs
from partwise.operators.cleaning import clean_people, quarantine_people
from partwise.operators.latest import newest_per_key
from partwise.plans.people import create_current_table
from partwise.plans.salary import compute_salary_stats
from partwise.plans.staff import monthly_headcount
from partwise.schemas import PEOPLE_COLUMNS, PEOPLE_RAW_SCHEMA, STAFF_SCHEMA
from partwise.session import fresh_database
from partwise.sources.landing import file_row_inventory
from partwise.streaming import jobs

from .conftest import rows_of


def land(table, folder: str, key: str, part: int) -> None:
    """Write one Parquet file per value of ``key`` (sorted), first or second half."""
    values = sorted(set(table.column(key).to_pylist()), key=lambda v: (v is None, v))
    half = len(values) // 2
    chosen = values[:half] if part == 0 else values[half:]
    os.makedirs(folder, exist_ok=True)
    for i, v in enumerate(chosen):
        mask = [x == v for x in table.column(key).to_pylist()]
        pq.write_table(table.filter(mask), os.path.join(folder, f"part{part}-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def people_table(data_root):
    return pq.read_table(os.path.join(data_root, "odd", "people_raw.parquet"))


def run_twice(people_table, folder, start):
    """Land the first half, run, land the rest, run again (a restart)."""
    for part in (0, 1):
        land(people_table, folder, "source_file", part)
        start()


def test_clean_quarantine_and_distinct(spark, people_table, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    clean = jobs.StreamPaths.under(os.path.join(scratch_dir, "clean"))
    routed = jobs.StreamPaths.under(os.path.join(scratch_dir, "routed"))
    quarantine = os.path.join(scratch_dir, "quarantine")
    distinct = jobs.StreamPaths.under(os.path.join(scratch_dir, "distinct"))

    def start():
        stream = jobs.landing_stream(spark, landing, PEOPLE_RAW_SCHEMA, max_files_per_trigger=7)
        jobs.clean_stream(stream, clean)
        jobs.quarantine_stream(stream, routed, quarantine)
        jobs.distinct_stream(stream, distinct)

    run_twice(people_table, landing, start)
    raw = spark.read.schema(PEOPLE_RAW_SCHEMA).parquet(landing)
    assert rows_of(jobs.read_clean(spark, clean)) == rows_of(clean_people(raw))
    assert rows_of(jobs.read_routed(spark, routed.output)) == rows_of(clean_people(raw))
    assert rows_of(jobs.read_routed(spark, quarantine).select(*PEOPLE_COLUMNS, "reason")) == rows_of(quarantine_people(raw))
    assert rows_of(jobs.read_clean(spark, distinct).select(*PEOPLE_COLUMNS)) == rows_of(raw.distinct())


def test_stateful_aggregates(spark, people_table, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    stats = jobs.StreamPaths.under(os.path.join(scratch_dir, "stats"))
    days = jobs.StreamPaths.under(os.path.join(scratch_dir, "days"))
    files = jobs.StreamPaths.under(os.path.join(scratch_dir, "files"))

    def start():
        stream = jobs.landing_stream(spark, landing, PEOPLE_RAW_SCHEMA, max_files_per_trigger=5)
        jobs.salary_stats_stream(stream, stats)
        jobs.daily_captures_stream(stream, days)
        jobs.file_inventory_stream(stream, files)

    run_twice(people_table, landing, start)
    raw = spark.read.schema(PEOPLE_RAW_SCHEMA).parquet(landing)
    assert rows_of(jobs.read_salary_stats(spark, stats)) == rows_of(compute_salary_stats(raw))
    by_day = raw.groupBy(jobs.capture_day().alias("capture_day")).count()
    assert rows_of(jobs.read_daily_captures(spark, days)) == rows_of(by_day)
    assert rows_of(jobs.read_file_inventory(spark, files)) == rows_of(file_row_inventory(raw))


def test_latest_by_id_out_of_order(spark, people_table, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table = f"{fresh_database(spark, 't_stream')}.current"
    checkpoint = os.path.join(scratch_dir, "latest-checkpoint")
    create_current_table(spark, table, buckets=4)  # few buckets suit a small table with many batches
    # Land the newer half of the files first, so older versions arrive late.
    for part in (1, 0):
        land(people_table, landing, "source_file", part)
        stream = jobs.landing_stream(spark, landing, PEOPLE_RAW_SCHEMA, max_files_per_trigger=9)
        jobs.latest_by_id_stream(spark, stream, table, checkpoint)
    raw = spark.read.schema(PEOPLE_RAW_SCHEMA).parquet(landing)
    got = spark.table(table).select(*PEOPLE_COLUMNS)
    assert rows_of(got) == rows_of(newest_per_key(raw))


def test_monthly_headcount_stream(spark, data_root, scratch_dir):
    staff = pq.read_table(os.path.join(data_root, "odd", "staff_monthly.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    paths = jobs.StreamPaths.under(os.path.join(scratch_dir, "headcount"))
    for part in (0, 1):
        land(staff, landing, "year", part)
        jobs.monthly_headcount_stream(jobs.landing_stream(spark, landing, STAFF_SCHEMA, max_files_per_trigger=2), paths)
    raw = spark.read.schema(STAFF_SCHEMA).parquet(landing)
    assert rows_of(jobs.read_monthly_headcount(spark, paths)) == rows_of(monthly_headcount(raw))


def test_registered_streams_read_tables_that_are_folders(spark, small_dir, scratch_dir):
    people = spark.read.parquet(f"{small_dir}/people_raw.parquet")
    staff = spark.read.parquet(f"{small_dir}/staff_monthly.parquet")
    people.repartition(3).write.parquet(f"{scratch_dir}/people_raw.parquet")
    staff.repartition(3).write.parquet(f"{scratch_dir}/staff_monthly.parquet")
    for job in (runs.stream_file_inventory, runs.stream_monthly_headcount):
        assert rows_of(job(spark, scratch_dir)) == rows_of(job(spark, small_dir)) != []


STREAMS = [name for name in dir(runs) if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMS)
def test_streams_without_input_give_empty_tables(spark, small_dir, scratch_dir, name):
    got = getattr(runs, name)(spark, scratch_dir)
    assert got.collect() == []
    assert got.columns == getattr(runs, name)(spark, small_dir).columns
