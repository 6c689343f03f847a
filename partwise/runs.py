"""Each job bound to a folder of the HR tables.

A folder holds ``people_raw.parquet`` (landing person records),
``staff_monthly.parquet`` (monthly staff snapshots) and ``pay_tiers.parquet``
(salary bands).  Every function here takes ``(spark, data_dir)``, runs one
job over the whole tables in that folder and returns its result as a
DataFrame.  Jobs that publish tables do so in a new database of the
session's catalog, so reruns never collide.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql import types as T

from partwise.functions.text import landing_date
from partwise.operators import approx, profiles
from partwise.operators.aggregates import count_by, first_rows, row_count
from partwise.operators.checks import summarize
from partwise.operators.cleaning import clean_people as _clean
from partwise.operators.tiers import count_by_tier_table
from partwise.plans import clustering, layout, movements, people as people_plans, release, salary, staff as staff_plans, upkeep, versions
from partwise.schemas import (
    PEOPLE_COLUMNS,
    PEOPLE_RAW_SCHEMA,
    SALARY_STATS_KEYS,
    SALARY_STATS_SCHEMA,
    STAFF_SCHEMA,
)
from partwise.session import fresh_database, scratch_path
from partwise.sources import csv, landing, maintenance, releases
from partwise.sources.landing import read_landing
from partwise.sources.tables import create_table, describe_table as _describe, drop_partition as _drop
from partwise.sources.tables import insert_by_name, partition_row_counts, publish
from partwise.streaming import jobs as streaming

PEOPLE = "people_raw.parquet"
STAFF = "staff_monthly.parquet"
TIERS = "pay_tiers.parquet"

STATS_TABLE = "salary_stats_by_country"
STAFF_TABLE = "employees"
DEFAULT_YEAR, DEFAULT_MONTH = 2024, 6
# Landing dates before this day form the first batch of the incremental refresh.
REFRESH_SPLIT_DATE = "2026-01-01"
# Input for which each cell of a clustered table gets one more file, of about half a gigabyte.
CLUSTERED_CELL_BYTES = 48 << 30
# Appends that the file compaction starts from.
LOADS = 10
SAMPLE_FRACTION, SAMPLE_SEED = 0.1, 42


def people_path(data_dir: str) -> str:
    return posixpath.join(data_dir, PEOPLE)


def staff_path(data_dir: str) -> str:
    return posixpath.join(data_dir, STAFF)


def tiers_path(data_dir: str) -> str:
    return posixpath.join(data_dir, TIERS)


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, people_path(data_dir))


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, staff_path(data_dir))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.compute_salary_stats(people(spark, data_dir))


def _published(spark: SparkSession, data_dir: str, prefix: str) -> str:
    db = fresh_database(spark, prefix)
    return salary.publish_salary_stats(spark, people_path(data_dir), db, STATS_TABLE).table


def _staff_table(spark: SparkSession, data_dir: str, prefix: str) -> str:
    db = fresh_database(spark, prefix)
    table = f"{db}.{STAFF_TABLE}"
    staff_plans.load_staff(spark, staff(spark, data_dir), table)
    return table


# --- landing files --------------------------------------------------------------------------


def parquet_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the landing person files."""
    return row_count(people(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the landing person files: position, name, type, nullability."""
    return landing.schema_report(spark, people_path(data_dir))


def validate_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing person schema compared with the expected one."""
    return landing.validate_landing_schema(spark, people_path(data_dir), PEOPLE_RAW_SCHEMA)


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and capture-time range per landing file."""
    return landing.file_row_inventory(people(spark, data_dir))


def source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preflight on the location the salary job reads."""
    return landing.source_check(spark, people_path(data_dir))


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing files themselves: path, size and time of change."""
    return landing.file_listing(spark, people_path(data_dir))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landing file captured more than a day before it landed."""
    return profiles.late_rows_by_file(people(spark, data_dir))


def load_files_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files twice, by name, into a table with another column order."""
    db = fresh_database(spark, "hr_append")
    table = f"{db}.people"
    reordered = T.StructType(list(reversed(PEOPLE_RAW_SCHEMA.fields)))
    create_table(spark, table, reordered)
    landing.require_schema(spark, people_path(data_dir))
    for _ in range(2):
        people_plans.append_files(spark, people(spark, data_dir), table)
    return people_plans.read_people(spark, table)


def reload_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing file, then reload the first file by name in place."""
    landing.require_schema(spark, people_path(data_dir))
    db = fresh_database(spark, "hr_reload")
    table = f"{db}.people_by_file"
    raw = people(spark, data_dir)
    people_plans.create_file_table(spark, table)
    insert_by_name(spark, raw, table, max_partitions=None)
    first = raw.agg(F.min("source_file").alias("f")).first()["f"]
    if first is not None:
        people_plans.reload_file(spark, raw, table, first)
    return people_plans.read_people(spark, table)


# --- cleaning and salary statistics -------------------------------------------------


def clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned person records."""
    return _clean(people(spark, data_dir))


def quarantine_invalid_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid rows to a clean table and failing rows to a quarantine; return the quarantine."""
    db = fresh_database(spark, "hr_quarantine")
    people_plans.route_people(spark, people(spark, data_dir), f"{db}.people_clean", f"{db}.people_quarantine")
    return spark.table(f"{db}.people_quarantine").select(*PEOPLE_COLUMNS, "reason")


def salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish salary statistics partitioned by country; return the computed rows."""
    return salary.published_as_computed(spark, _published(spark, data_dir, "hr_stats"))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of salary statistics groups."""
    return row_count(_stats(spark, data_dir), "groups")


def top_salary_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-paid (country, gender, tier) groups."""
    return salary.top_salary_groups(_stats(spark, data_dir))


def preview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty statistics rows in key order."""
    return first_rows(_stats(spark, data_dir), 20, SALARY_STATS_KEYS)


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preflight, publish, and read the ten best-paid groups back from the table."""
    db = fresh_database(spark, "hr_checked")
    return salary.checked_publish(spark, people_path(data_dir), db, STATS_TABLE)


def publish_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published statistics compared with freshly computed ones, both ways."""
    table = _published(spark, data_dir, "hr_roundtrip")
    return salary.publish_round_trip(spark, _stats(spark, data_dir), table)


def stats_invariants_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laws the published salary statistics must obey, as check rows."""
    published = salary.read_published_stats(spark, _published(spark, data_dir, "hr_laws"))
    return people_plans.stats_invariants(spark, people(spark, data_dir), published)


def stats_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics written as CSV and read back."""
    path = scratch_path(spark, "stats-csv")
    csv.export_csv(_stats(spark, data_dir), path)
    return csv.read_csv(spark, path, SALARY_STATS_SCHEMA)


def incremental_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statistics of early landing files, then refresh the countries of later ones."""
    raw = people(spark, data_dir)
    early = landing_date("source_file") < F.lit(REFRESH_SPLIT_DATE).cast("date")
    history = raw.filter(early)
    batch = raw.filter(~early | F.col("source_file").isNull() | landing_date("source_file").isNull())
    db = fresh_database(spark, "hr_refresh")
    table, parts = f"{db}.{STATS_TABLE}", f"{db}.{STATS_TABLE}_parts"
    for name, rows in (("early", history), ("late", batch)):
        salary.incremental_refresh(spark, rows, table, parts, name)
    return salary.read_published_stats(spark, table)


def rollback_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statistics of early landing files, then of all, and undo the second publish."""
    raw = people(spark, data_dir)
    name = f"{fresh_database(spark, 'hr_versions')}.{STATS_TABLE}"
    early = raw.filter(landing_date("source_file") < F.lit(REFRESH_SPLIT_DATE).cast("date"))
    for rows in (early, raw):
        salary.publish_stats_version(spark, rows, name)
    releases.restore_version(spark, name)
    return salary.read_published_stats(spark, name)


def salary_stats_by_landing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics of clean rows per landing month."""
    return salary.stats_by_landing_month(people(spark, data_dir))


def band_by_tier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per tier of the pay tier table."""
    tiers = read_landing(spark, tiers_path(data_dir))
    return count_by_tier_table(_clean(people(spark, data_dir)), tiers)


def sampled_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics estimated from a 10% Bernoulli sample of clean rows."""
    return approx.sampled_salary_stats(_clean(people(spark, data_dir)), SAMPLE_FRACTION, SAMPLE_SEED)


# --- published tables and partitions --------------------------------------------------------


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and partition keys of the published statistics table."""
    return _describe(spark, _published(spark, data_dir, "hr_describe"))


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the published statistics table with their row counts."""
    return partition_row_counts(spark, _published(spark, data_dir, "hr_partitions"))


def drop_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the country with the most clean rows from the published table."""
    table = _published(spark, data_dir, "hr_drop")
    top = (
        _clean(people(spark, data_dir))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("country").asc())
        .first()
    )
    if top is not None:
        _drop(spark, table, {"country": top["country"]}, if_exists=True)
    return salary.read_published_stats(spark, table)


def raw_to_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files flat, then re-lay them out partitioned by country."""
    landing.require_schema(spark, people_path(data_dir))
    db = fresh_database(spark, "hr_relayout")
    out = layout.raw_to_partitioned(spark, people(spark, data_dir), f"{db}.people", f"{db}.people_by_country")
    return out.select(*[c for c in PEOPLE_COLUMNS if c != "country"], "country")


def relayout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country in the flat and the re-laid-out table."""
    db = fresh_database(spark, "hr_reconcile")
    flat, part = f"{db}.people", f"{db}.people_by_country"
    layout.raw_to_partitioned(spark, people(spark, data_dir), flat, part)
    return layout.reconcile_counts(spark, flat, part)


def bounded_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most a million (country, email, gender) rows, clustered by country."""
    db = fresh_database(spark, "hr_extract")
    layout.bounded_extract(people(spark, data_dir), f"{db}.contacts")
    return spark.table(f"{db}.contacts")


def ordered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact columns of the first million rows in id order."""
    db = fresh_database(spark, "hr_ordered")
    layout.ordered_extract(people(spark, data_dir), f"{db}.contacts")
    return spark.table(f"{db}.contacts")


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country and write tasks holding it, after clustering by country."""
    return layout.distribution_report(people(spark, data_dir))


def country_extract_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact extract of every row in a table partitioned by country."""
    db = fresh_database(spark, "hr_country_extract")
    layout.country_extract(people(spark, data_dir), f"{db}.contacts_by_country")
    return spark.table(f"{db}.contacts_by_country").select("email", "gender", "country")


def publish_clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned person records published partitioned by country."""
    db = fresh_database(spark, "hr_clean")
    layout.publish_clean(people(spark, data_dir), f"{db}.people_clean")
    return spark.table(f"{db}.people_clean")


def people_latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landing row into an empty current table keyed by id."""
    db = fresh_database(spark, "hr_current")
    table = f"{db}.people_current"
    people_plans.create_current_table(spark, table)
    people_plans.merge_newest(spark, people(spark, data_dir), table)
    return people_plans.read_people(spark, table)


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's periods of equal country, gender, salary and title, published as a table."""
    table = f"{fresh_database(spark, 'hr_history')}.people_history"
    publish(versions.people_history(people(spark, data_dir)), table)
    return spark.table(table)


def erase_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase everyone in the first landing file from the person table and the salary statistics."""
    raw = people(spark, data_dir)
    table = f"{fresh_database(spark, 'hr_erasure')}.people"
    upkeep.load_by_country(spark, raw, table)
    stats_table = _published(spark, data_dir, "hr_erasure_stats")
    first = raw.agg(F.min("source_file").alias("first"))
    listed = raw.join(F.broadcast(first), F.col("source_file") == F.col("first")).select("id").filter("id IS NOT NULL")
    upkeep.erase_people(spark, table, stats_table, listed)
    return spark.table(table).select(*upkeep.COUNTRY_LAST)


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files in ten appends, then merge the small files that these leave."""
    raw = people(spark, data_dir)
    table = f"{fresh_database(spark, 'hr_compaction')}.people"
    load = F.pmod(F.xxhash64("source_file"), F.lit(LOADS))
    for number in range(LOADS):
        upkeep.load_by_country(spark, raw.filter(load == number), table)
    return maintenance.compact_partitions(spark, table)


def conform_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records in one standard form, published by country."""
    table = f"{fresh_database(spark, 'hr_conformed')}.people"
    layout.publish_conformed(people(spark, data_dir), table)
    return spark.table(table)


def country_payroll_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and payroll per country at the end of each month."""
    return versions.country_payroll(people(spark, data_dir))


def range_clustered_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records clustered by country and capture time, and the files that filters open."""
    table = f"{fresh_database(spark, 'hr_clustered')}.people"
    size = landing.file_listing(spark, people_path(data_dir)).agg(F.sum("size_bytes")).first()[0] or 0
    files = max(1, round(size / CLUSTERED_CELL_BYTES))
    clustering.publish_clustered(people(spark, data_dir), table, files_per_cell=files)
    return clustering.files_read(spark, table)


def pay_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay of women and men per country."""
    return versions.pay_gap(people(spark, data_dir))


def linked_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person id for ids that share emails or card numbers."""
    return versions.linked_person_ids(people(spark, data_dir))


def golden_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per real person, published as a table."""
    table = f"{fresh_database(spark, 'hr_master')}.people"
    publish(versions.master_records(people(spark, data_dir)), table)
    return spark.table(table)


def anonymous_people_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person data in which every combination of details is shared by several people."""
    table = f"{fresh_database(spark, 'hr_release')}.people"
    release.release_people(people(spark, data_dir), table)
    return spark.table(table)


# --- profiles ---------------------------------------------------------------------------


def null_profile_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and empty strings per landing column."""
    return profiles.null_profile(people(spark, data_dir))


def gender_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender spellings and their cleaned values."""
    return profiles.gender_spelling(people(spark, data_dir))


def country_row_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per country and their share, largest first."""
    return profiles.row_shares(_clean(people(spark, data_dir)), "country")


def country_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country spellings differing only in case or surrounding white space."""
    return profiles.spelling_variants(people(spark, data_dir), "country")


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows that occur more than once."""
    return profiles.duplicate_rows(people(spark, data_dir))


def approx_distinct_ids_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people per country among clean rows."""
    return approx.approx_distinct_by(_clean(people(spark, data_dir)), ["country"], "id")


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate salary quartiles and tail percentiles per country."""
    return approx.approx_quantiles(_clean(people(spark, data_dir)), ["country"], "salary")


# --- staff snapshots ---------------------------------------------------------------------


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per calendar month, in calendar order."""
    return staff_plans.monthly_headcount(staff(spark, data_dir))


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per year."""
    return count_by(staff(spark, data_dir), "year")


def distinct_staff_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct employees per month."""
    return profiles.distinct_per_group(staff(spark, data_dir), ["year", "month"])


def staff_tenure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month, months on staff and gaps per employee."""
    return profiles.staff_tenure(staff(spark, data_dir))


def headcount_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months inside the staff range without rows."""
    return profiles.missing_months(staff(spark, data_dir))


def approx_distinct_staff_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employees per year."""
    return approx.approx_distinct_by(staff(spark, data_dir), ["year"], "id")


def headcount_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount written as one CSV file and read back."""
    path = scratch_path(spark, "headcount-csv")
    csv.export_csv(staff_plans.monthly_headcount(staff(spark, data_dir)), path, single_file=True)
    return csv.read_csv(spark, path, "year int, month int, cnt bigint")


def staff_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees on staff, new, returned and departed per month."""
    return movements.staff_turnover(staff(spark, data_dir))


def staff_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new employees are still on staff in every later month."""
    return movements.staff_retention(staff(spark, data_dir))


def distinct_staff_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employees over every span of months, from stored monthly summaries."""
    table = f"{fresh_database(spark, 'hr_staff_sketches')}.staff_by_month"
    movements.store_month_sketches(staff(spark, data_dir), table)
    return movements.distinct_staff_by_period(spark.table(table))


def list_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases of the catalog after loading the staff snapshots into one of their own."""
    return staff_plans.load_into_database(spark, staff(spark, data_dir))


def staff_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff snapshots loaded into a year/month partitioned table."""
    return staff_plans.read_staff(spark, _staff_table(spark, data_dir, "hr_staff"))


def partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year/month partition of the staff table."""
    table = _staff_table(spark, data_dir, "hr_staff_read")
    return staff_plans.partition_read(spark, table, DEFAULT_YEAR, DEFAULT_MONTH)


def static_partition_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff table after appending the sentinel row to its named partition."""
    table = _staff_table(spark, data_dir, "hr_staff_insert")
    part = staff_plans.SENTINEL_PARTITION
    staff_plans.static_insert(spark, table, part["year"], part["month"], [staff_plans.SENTINEL_ROW])
    return staff_plans.read_staff(spark, table)


def partition_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinel insert, count, listing and drop on the staff table."""
    return staff_plans.partition_round_trip(spark, _staff_table(spark, data_dir, "hr_staff_trip"))


def pruning_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions opened by a one-month read of the staff table."""
    table = _staff_table(spark, data_dir, "hr_staff_prune")
    return staff_plans.pruning_check(spark, table, DEFAULT_YEAR, DEFAULT_MONTH)


def table_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance suite of the staff table."""
    return staff_plans.acceptance(spark, _staff_table(spark, data_dir, "hr_staff_accept"))


def acceptance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed totals of the staff table acceptance checks."""
    checks = staff_plans.acceptance(spark, _staff_table(spark, data_dir, "hr_staff_summary"))
    return summarize(checks.filter(F.col("check") != "summary"))



# --- streaming ----------------------------------------------------------------------------


def _people_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.landing_stream(spark, data_dir, PEOPLE_RAW_SCHEMA, glob=PEOPLE)


def stream_clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landing files as they arrive into an append-only clean folder."""
    paths = streaming.StreamPaths.under(scratch_path(spark, "stream-clean"))
    streaming.clean_stream(_people_stream(spark, data_dir), paths)
    return streaming.read_clean(spark, paths)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streaming rows to clean and quarantine folders; return the quarantine."""
    root = scratch_path(spark, "stream-quarantine")
    clean = streaming.StreamPaths.under(posixpath.join(root, "clean"))
    quarantine = posixpath.join(root, "quarantine")
    streaming.quarantine_stream(_people_stream(spark, data_dir), clean, quarantine)
    return streaming.read_routed(spark, quarantine).select(*PEOPLE_COLUMNS, "reason")


def stream_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landing row once."""
    paths = streaming.StreamPaths.under(scratch_path(spark, "stream-distinct"))
    streaming.distinct_stream(_people_stream(spark, data_dir), paths)
    return streaming.read_clean(spark, paths).select(*PEOPLE_COLUMNS)


def stream_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics maintained as landing files arrive."""
    paths = streaming.StreamPaths.under(scratch_path(spark, "stream-stats"))
    streaming.salary_stats_stream(_people_stream(spark, data_dir), paths)
    return streaming.read_salary_stats(spark, paths)


def stream_daily_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per UTC capture day."""
    paths = streaming.StreamPaths.under(scratch_path(spark, "stream-days"))
    streaming.daily_captures_stream(_people_stream(spark, data_dir), paths)
    return streaming.read_daily_captures(spark, paths)


def stream_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and capture-time range per landing file, as files arrive."""
    paths = streaming.StreamPaths.under(scratch_path(spark, "stream-files"))
    streaming.file_inventory_stream(_people_stream(spark, data_dir), paths)
    return streaming.read_file_inventory(spark, paths)


def stream_country_row_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per country and their share, as landing files arrive."""
    paths = streaming.StreamPaths.under(scratch_path(spark, "stream-shares"))
    streaming.country_counts_stream(_people_stream(spark, data_dir), paths)
    return streaming.read_country_shares(spark, paths)


def stream_monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly staff headcount as snapshot files arrive."""
    paths = streaming.StreamPaths.under(scratch_path(spark, "stream-headcount"))
    stream = streaming.landing_stream(spark, data_dir, STAFF_SCHEMA, glob=STAFF)
    streaming.monthly_headcount_stream(stream, paths)
    return streaming.read_monthly_headcount(spark, paths)


def stream_latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version per id, merged micro-batch by micro-batch."""
    db = fresh_database(spark, "hr_stream_current")
    table = f"{db}.people_current"
    checkpoint = scratch_path(spark, "stream-latest")
    streaming.latest_by_id_stream(spark, _people_stream(spark, data_dir), table, checkpoint)
    return people_plans.read_people(spark, table)
