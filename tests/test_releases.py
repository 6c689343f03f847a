"""Versions of a published table, and data released so that nobody stands out."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from partwise import runs
from partwise.plans import release, salary
from partwise.session import fresh_database
from partwise.sources import releases

from .conftest import rows_of
from .test_versions import day, people_of


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_versions_are_kept_and_shown_again(spark):
    name = f"{fresh_database(spark, 't_versions')}.Numbers"
    assert releases.current_version(spark, name) is None
    shown = lambda: sorted(tuple(r) for r in spark.table(name).collect())
    for n in (1, 2, 3):
        rows = spark.createDataFrame([(n, "a"), (n, "b")][: n + 1], "n long, k string")
        assert releases.publish_version(spark, rows, name, partition_by=["k"]) == n
    stored = releases.stored_versions(spark, name)
    assert list(stored) == [1, 2, 3] and shown() == [(3, "a"), (3, "b")]
    assert releases.restore_version(spark, name) == 2 == releases.current_version(spark, name)
    assert shown() == [(2, "a"), (2, "b")]
    assert releases.restore_version(spark, name, 2) == 2 and releases.restore_version(spark, name, 1) == 1
    with pytest.raises(releases.NoSuchVersion):
        releases.restore_version(spark, name)
    with pytest.raises(releases.NoSuchVersion):
        releases.restore_version(spark, name, 9)
    assert shown() == [(1, "a"), (1, "b")] and releases.stored_versions(spark, name) == stored
    assert releases.publish_version(spark, spark.range(2), name) == 4 and shown() == [(0,), (1,)]


def test_a_failed_publish_leaves_readers_alone(spark):
    name = f"{fresh_database(spark, 't_versions')}.numbers"
    releases.publish_version(spark, spark.range(3), name)
    with pytest.raises(Exception, match="made to fail"):
        releases.publish_version(spark, spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), name)
    assert spark.table(name).count() == 3 and list(releases.stored_versions(spark, name)) == [1]
    assert releases.publish_version(spark, spark.range(5), name) == 2


def test_undone_statistics_are_those_of_the_first_publish(spark, folder):
    early = runs.people(spark, folder).filter("regexp_extract(source_file, 'batch-([0-9]{8})', 1) BETWEEN '0' AND '20251231'")
    expected = salary.compute_salary_stats(early).withColumn("country", F.expr("nullif(country, '')"))
    assert rows_of(runs.rollback_publish(spark, folder)) == rows_of(expected)


def test_details_are_dropped_until_enough_people_share_them(spark):
    born = {"a": "1980-01-01", "b": "3/4/1981", "c": "1990-01-01", None: None}

    def person(id_, country, gender, birth, **other):
        return dict(id=id_, country=country, gender=gender, birthdate=born[birth], salary=9.0, captured_at=day(1), source_file="f") | other

    rows = [
        person(1, "X", "f", "a"),
        person(2, "X", "F", "b"),
        person(3, "X", "F", "c"),
        person(4, "X", "F", None),
        person(5, "X", "M", "a"),
        person(6, "X", None, "a"),
        person(7, "Y", "M", "a"),
        person(8, "Y", "M", "a", salary=None),
        person(None, "Y", "M", "a"),
        person(7, "Y", "M", "a"),
        person(1, "Y", "M", "a", captured_at=day(1), source_file="e"),
    ]
    table = f"{fresh_database(spark, 't_release')}.people"
    assert release.release_people(people_of(spark, *rows), table, k=2) == 1
    got = Counter(tuple(r)[:3] for r in spark.table(table).collect())
    assert got == {("X", "F", 1980): 2, ("X", "F", None): 2, ("X", None, None): 2}


def test_released_rows_match_a_count_in_plain_python(spark, folder):
    people = [tuple(r) for r in release._people(runs.people(spark, folder)).collect()]
    expected, left = [], people
    for kept in (3, 2, 1):
        groups = defaultdict(list)
        for row in left:
            groups[row[:kept]].append(row)
        expected += [(*key, *[None] * (3 - kept), r[3]) for key, rows in groups.items() if len(rows) >= 5 for r in rows]
        left = [r for rows in groups.values() if len(rows) < 5 for r in rows]
    table = f"{fresh_database(spark, 't_release')}.people"
    assert release.release_people(runs.people(spark, folder), table) == len(left)
    assert rows_of(spark.table(table)) == sorted(expected, key=repr)
