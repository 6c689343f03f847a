"""Jobs compared with DuckDB reference SQL over the same tables.

Runs at sf0.001 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from partwise import runs
from partwise.operators import cleaning, profiles, tiers
from partwise.plans import layout, people, salary, staff

from .conftest import duck, duck_rows, in_given_order, rows_of

CASES = {
    "salary_stats": (runs.salary_stats, salary.SALARY_STATS_SQL),
    "clean_people": (runs.clean_people, cleaning.CLEAN_PEOPLE_SQL),
    "quarantine_invalid_people": (runs.quarantine_invalid_people, cleaning.QUARANTINE_SQL),
    "top_salary_groups": (runs.top_salary_groups, salary.TOP_SALARY_GROUPS_SQL),
    "preview_stats": (runs.preview_stats, salary.PREVIEW_STATS_SQL),
    "group_count": (runs.group_count, salary.GROUP_COUNT_SQL),
    "checked_publish": (runs.checked_publish, salary.CHECKED_PUBLISH_SQL),
    "list_partitions": (runs.list_partitions, salary.LIST_PARTITIONS_SQL),
    "drop_partition": (runs.drop_partition, salary.DROP_TOP_COUNTRY_SQL),
    "incremental_stats_refresh": (runs.incremental_stats_refresh, salary.PUBLISHED_STATS_SQL),
    "stats_csv_export": (runs.stats_csv_export, salary.SALARY_STATS_SQL),
    "publish_round_trip_check": (runs.publish_round_trip_check, salary.ROUND_TRIP_SQL),
    "late_rows_by_file": (runs.late_rows_by_file, profiles.LATE_ROWS_SQL),
    "gender_spelling_report": (runs.gender_spelling_report, profiles.GENDER_SPELLING_SQL),
    "country_row_shares": (runs.country_row_shares, profiles.COUNTRY_ROW_SHARES_SQL),
    "country_variant_report": (runs.country_variant_report, profiles.COUNTRY_VARIANT_SQL),
    "duplicate_rows_report": (runs.duplicate_rows_report, profiles.DUPLICATE_ROWS_SQL),
    "distinct_staff_per_month": (runs.distinct_staff_per_month, profiles.DISTINCT_STAFF_PER_MONTH_SQL),
    "headcount_missing_months": (runs.headcount_missing_months, profiles.MISSING_MONTHS_SQL),
    "monthly_headcount": (runs.monthly_headcount, staff.MONTHLY_HEADCOUNT_SQL),
    "count_by_year": (runs.count_by_year, staff.COUNT_BY_YEAR_SQL),
    "headcount_csv_export": (runs.headcount_csv_export, staff.MONTHLY_HEADCOUNT_SQL),
    "staff_partitioned_load": (runs.staff_partitioned_load, staff.STAFF_LOAD_SQL),
    "partition_read": (runs.partition_read, staff.PARTITION_READ_SQL),
    "static_partition_insert": (runs.static_partition_insert, staff.STATIC_INSERT_SQL),
    "raw_to_partitioned": (runs.raw_to_partitioned, layout.RAW_TO_PARTITIONED_SQL),
    "relayout_reconciliation": (runs.relayout_reconciliation, layout.RELAYOUT_RECONCILIATION_SQL),
    "country_extract_partitioned": (runs.country_extract_partitioned, layout.COUNTRY_EXTRACT_SQL),
    "publish_clean_people": (runs.publish_clean_people, layout.PUBLISH_CLEAN_SQL),
    "band_by_tier_table": (runs.band_by_tier_table, tiers.COUNT_BY_TIER_SQL),
    "bounded_extract": (runs.bounded_extract, layout.BOUNDED_EXTRACT_SQL),
    "ordered_extract": (runs.ordered_extract, layout.ORDERED_EXTRACT_SQL),
    "distribution_report": (runs.distribution_report, layout.DISTRIBUTION_SQL),
    "load_files_append": (runs.load_files_append, people.LOAD_TWICE_SQL),
    "reload_source_file": (runs.reload_source_file, people.RELOAD_SQL),
    "salary_stats_by_landing_month": (runs.salary_stats_by_landing_month, salary.STATS_BY_LANDING_MONTH_SQL),
    "staff_tenure_report": (runs.staff_tenure_report, profiles.STAFF_TENURE_SQL),
    "stream_clean_people": (runs.stream_clean_people, cleaning.CLEAN_PEOPLE_SQL),
    "stream_quarantine": (runs.stream_quarantine, cleaning.QUARANTINE_SQL),
    "stream_salary_stats": (runs.stream_salary_stats, salary.SALARY_STATS_SQL),
    "stream_monthly_headcount": (runs.stream_monthly_headcount, staff.MONTHLY_HEADCOUNT_SQL),
    "stream_distinct_rows": (runs.stream_distinct_rows, "SELECT DISTINCT * FROM people_raw"),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    assert rows_of(job(spark, folder)) == duck_rows(duck(folder), sql)


@pytest.mark.parametrize(
    "name", ["checked_publish", "country_row_shares", "monthly_headcount", "preview_stats", "top_salary_groups"]
)
def test_reports_come_in_their_order(spark, folder, name):
    job, sql = CASES[name]
    assert in_given_order(job(spark, folder).collect()) == in_given_order(duck(folder).sql(sql).fetchall())
