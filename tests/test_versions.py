"""Histories, linked ids, pay gaps and staff movements on small made-up rows,
and against brute-force versions over the odd tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from partwise import runs
from partwise.plans import movements, people as people_plans, staff as staff_plans, versions
from partwise.schemas import PEOPLE_RAW_SCHEMA, STAFF_SCHEMA
from partwise.session import fresh_database

from .conftest import rows_of


def people_of(spark, *rows: dict):
    columns = PEOPLE_RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], PEOPLE_RAW_SCHEMA)


def day(n: int) -> datetime:
    return datetime(2025, 3, n)


def test_history_merges_equal_versions_and_keeps_returns(spark):
    nan = float("nan")
    seen = [(1, "A", nan), (2, "A", nan), (3, "B", 1.0), (4, "A", nan), (4, "A", nan)]
    rows = [dict(id=7, captured_at=day(d), source_file="f", country=c, salary=s) for d, c, s in seen]
    rows += [dict(id=7, captured_at=day(3), source_file="e", country="Z"), dict(id=None, captured_at=day(1), source_file="f")]
    got = versions.people_history(people_of(spark, *rows)).orderBy("version").collect()
    assert [(r["version"], r["valid_from"], r["valid_to"], r["country"]) for r in got] == [
        (1, day(1), day(3), "A"),
        (2, day(3), day(4), "B"),
        (3, day(4), None, "A"),
    ]


def test_ids_are_linked_over_chains(spark):
    # Made-up addresses and card texts.
    rows = [
        dict(id=5, email=" X@a.example"),
        dict(id=4, email="x@A.example ", cc="11"),
        dict(id=3, cc=" 11 ", email="y@a.example"),
        dict(id=9, email="y@a.example"),
        dict(id=8, email="", cc=" "),
        dict(id=2, email="11"),
        dict(id=None, email="y@a.example"),
    ]
    rows = [r | dict(source_file="f", captured_at=day(1)) for r in rows]
    got = sorted(map(tuple, versions.linked_person_ids(people_of(spark, *rows)).collect()))
    assert got == [(2, 2, 1), (3, 3, 4), (4, 3, 4), (5, 3, 4), (8, 8, 1), (9, 3, 4)]


def test_pay_gap_uses_newest_records(spark):
    rows = [(1, " Male", 100.0, 1), (1, "MALE", 300.0, 2), (2, "male", 100.0, 1), (3, "female ", 150.0, 1), (4, "x", 9.0, 1)]
    made = [dict(id=i, gender=g, salary=s, country="A", source_file="f", captured_at=day(d)) for i, g, s, d in rows]
    assert [tuple(r) for r in versions.pay_gap(people_of(spark, *made)).collect()] == [("A", 2, 1, 200.0, 150.0, 0.25)]


def test_staff_movements_match_brute_force(spark, data_root):
    staff = spark.read.parquet(os.path.join(data_root, "odd", "staff_monthly.parquet"))
    on_staff = defaultdict(set)
    for r in staff.collect():
        if r["year"] is not None and r["month"] in range(1, 13):
            on_staff[r["year"] * 12 + r["month"] - 1].add(r["id"])
    first = {}
    for m in sorted(on_staff):
        for i in on_staff[m]:
            first.setdefault(i, m)
    low, high = min(on_staff), max(on_staff)
    turnover, retention = [], []
    for m in range(low, high + 1):
        now, before = on_staff.get(m, set()), on_staff.get(m - 1, set())
        joined = {i for i in now if first[i] == m}
        turnover.append((m // 12, m % 12 + 1, len(now), len(joined), len(now - before - joined), len(before - now)))
        for later in range(m, high + 1) if joined else ():
            retention.append((datetime(m // 12, m % 12 + 1, 1).date(), later - m, len(joined), len(joined & on_staff.get(later, set()))))
    assert sorted(map(tuple, movements.staff_turnover(staff).collect())) == turnover
    assert sorted(tuple(r)[:4] for r in movements.staff_retention(staff).collect()) == sorted(retention)
    empty = spark.createDataFrame([], STAFF_SCHEMA)
    assert movements.staff_turnover(empty).count() == movements.staff_retention(empty).count() == 0


def test_acceptance_reports_missing_and_unpartitioned_tables(spark):
    db = fresh_database(spark, "t_accept")
    spark.createDataFrame([(1, "x")], "id int, name string").write.saveAsTable(f"{db}.flat")
    for table, is_table, rows in ((f"{db}.absent", 0, 0), (f"{db}.flat", 1, 1)):
        found = {r["check"]: r["observed"] for r in staff_plans.acceptance(spark, table).collect()}
        assert (found["is_table"], found["row_count"], found["sentinel_rows"]) == (is_table, rows, 0)


def test_merge_stopped_halfway_loses_nothing(spark, monkeypatch):
    table = f"{fresh_database(spark, 't_halfway')}.current"
    people_plans.create_current_table(spark, table, buckets=4)
    old = people_of(spark, *[dict(id=i, title="old", source_file="f", captured_at=day(1)) for i in range(20)])
    new = people_of(spark, *[dict(id=i, title="new", source_file="f", captured_at=day(2)) for i in range(20)])
    people_plans.merge_newest(spark, old, table)
    point, calls = people_plans._point_partition, []

    def stop_at_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        point(*args)

    monkeypatch.setattr(people_plans, "_point_partition", stop_at_third)
    try:
        people_plans.merge_newest(spark, new, table)
    except RuntimeError:
        pass
    monkeypatch.undo()
    spark.catalog.refreshTable(table)
    assert len(calls) == 3 and sorted(r["id"] for r in spark.table(table).collect()) == list(range(20))
    people_plans.merge_newest(spark, new, table)
    assert {(r["title"], r["id_bucket"] < 4) for r in spark.table(table).collect()} == {("new", True)}
    assert spark.table(table).count() == 20


def test_listings_and_streamed_shares(spark, small_dir):
    listed = runs.landing_file_listing(spark, small_dir).collect()
    assert [(r["path"], r["size_bytes"]) for r in listed] == [
        ("people_raw.parquet", os.path.getsize(os.path.join(small_dir, "people_raw.parquet")))
    ]
    before = spark.catalog.currentDatabase()
    for _ in range(2):
        databases = {r["database_name"]: r["is_current"] for r in runs.list_databases(spark, small_dir).collect()}
        assert databases["staff_dw"] and not databases["default"] and sum(databases.values()) == 1
    assert spark.catalog.currentDatabase() == before
    assert rows_of(runs.stream_country_row_shares(spark, small_dir)) == rows_of(runs.country_row_shares(spark, small_dir))


def test_card_numbers_differ_by_case_and_emails_do_not(spark):
    # Made-up card texts.
    rows = [dict(id=1, cc="AB1"), dict(id=2, cc="ab1"), dict(id=3, cc=" AB1"), dict(id=4, email="Q@x"), dict(id=5, email="q@X")]
    got = {r["id"]: r["person_id"] for r in versions.linked_person_ids(people_of(spark, *rows)).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 4, 5: 4}


def payroll_by_brute_force(rows):
    """Go through every month and look up everyone's newest row by its end."""
    def rank(value):
        return (value is not None, value is not None and value != value, 0 if value is None or value != value else value)

    known = [r for r in rows if r["id"] is not None]
    if not known:
        return []

    def number(t):
        return t.year * 12 + t.month - 1

    months = range(min(number(r["captured_at"]) for r in known), max(number(r["captured_at"]) for r in known) + 1)
    by_id = defaultdict(list)
    for r in known:
        by_id[r["id"]].append(r)
    for own in by_id.values():
        own.sort(key=lambda r: (r["captured_at"], *(rank(r[c]) for c in ("source_file", "country", "salary"))))
    found = []
    for m in months:
        pay = defaultdict(list)
        for own in by_id.values():
            until = [r for r in own if number(r["captured_at"]) <= m]
            last = until[-1] if until else None
            if last and last["country"] is not None and last["salary"] is not None and math.isfinite(last["salary"]):
                pay[last["country"]].append(Decimal(repr(last["salary"])).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for country, amounts in pay.items():
            mean = (sum(amounts) / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            found.append((date(m // 12, m % 12 + 1, 1), country, len(amounts), float(sum(amounts)), float(mean)))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payroll_matches_a_search_of_every_month(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = runs.country_payroll_by_month(spark, path).collect()
    assert sorted(map(tuple, got)) == sorted(payroll_by_brute_force(runs.people(spark, path).collect()))


def test_payroll_skips_no_month_and_forgets_lost_countries(spark):
    def at(month, **values):
        return dict(captured_at=datetime(2025, month, 9), source_file="f", **values)

    rows = [at(1, id=1, country="A", salary=10.005), at(4, id=1, country=None, salary=5.0), at(6, id=1, country="B", salary=1.0)]
    rows += [at(3, id=2, country="A", salary=-0.5), at(3, id=None, country="A", salary=9.0)]
    got = sorted(map(tuple, versions.country_payroll(people_of(spark, *rows)).collect()))
    assert [(m.month, *rest) for m, *rest in got] == [
        (1, "A", 1, 10.01, 10.01),
        (2, "A", 1, 10.01, 10.01),
        (3, "A", 2, 9.51, 4.76),
        (4, "A", 1, -0.5, -0.5),
        (5, "A", 1, -0.5, -0.5),
        (6, "A", 1, -0.5, -0.5),
        (6, "B", 1, 1.0, 1.0),
    ]
    assert versions.country_payroll(people_of(spark)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_staff_of_every_span(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    on_staff = defaultdict(set)
    for r in runs.staff(spark, path).collect():
        if r["year"] is not None and r["month"] in range(1, 13):
            on_staff[r["year"], r["month"]].add(r["id"])
    got = {tuple(r)[:4]: r["approx_distinct_ids"] for r in runs.distinct_staff_by_period(spark, path).collect()}
    months = sorted(on_staff)
    expected = {
        (*first, *last): len(set().union(*(on_staff[m] for m in months[i : j + 1])))
        for i, first in enumerate(months)
        for j, last in enumerate(months)
        if i <= j
    }
    assert got == expected


def test_large_spans_are_close(spark):
    ids = spark.range(60_000).selectExpr("id", "2024 AS year", "CAST(id % 12 + 1 AS INT) AS month")
    table = f"{fresh_database(spark, 't_sketch')}.months"
    movements.store_month_sketches(ids, table)
    for r in movements.distinct_staff_by_period(spark.table(table)).collect():
        exact = 5_000 * (r["to_month"] - r["from_month"] + 1)
        assert abs(r["approx_distinct_ids"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_master_records_match_a_search_through_all_rows(spark, data_root, name):
    raw = runs.people(spark, os.path.join(data_root, name))
    person = {r["id"]: r["person_id"] for r in versions.linked_person_ids(raw).collect()}
    rows = defaultdict(list)
    for r in raw.filter("id IS NOT NULL").collect():
        rows[person[r["id"]]].append(r)
    known = lambda v: math.isfinite(v) if isinstance(v, float) else v is not None and v.strip() != ""
    expected = []
    for root, own in rows.items():
        fields = [
            max(((r["captured_at"], r["source_file"], r[c]) for r in own if known(r[c])), default=(None,))[-1]
            for c in versions.MASTER_FIELDS
        ]
        times = [r["captured_at"] for r in own]
        expected.append((root, len({r["id"] for r in own}), *fields, min(times), max(times)))
    got = [tuple(r) for r in versions.master_records(raw).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
