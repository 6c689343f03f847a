"""Filters on either column of a clustered table open few of its files."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from partwise import runs
from partwise.operators.contents import same_contents
from partwise.plans import clustering
from partwise.session import fresh_database

from .test_versions import day, people_of


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_filters_open_few_files(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw = runs.people(spark, path)
    rows, got = raw.select("country", "captured_at").collect(), runs.range_clustered_people(spark, path).collect()
    expected = Counter(("country", r["country"]) for r in rows)
    expected += Counter(("captured_at", r["captured_at"].strftime("%Y-%m")) for r in rows)
    assert {(r["filter_column"], r["value"]): r["row_count"] for r in got} == expected
    assert 64 <= got[0]["files_total"] <= 128
    for r in got:
        if r["row_count"] <= len(rows) / 10:
            assert 1 <= r["files_read"] <= r["files_total"] / 2


def test_few_and_equal_rows_are_all_kept(spark):
    db = fresh_database(spark, "t_clustered")
    for name, rows in {
        "none": [],
        "equal": [dict(country="A", captured_at=day(1), source_file="f")] * 50,
        "few": [dict(country=c, captured_at=day(i + 1), source_file="f") for i, c in enumerate(["B", None, "", "A"])],
    }.items():
        df = people_of(spark, *rows)
        clustering.publish_clustered(df, f"{db}.{name}")
        assert same_contents(spark.table(f"{db}.{name}"), df)


def test_cells_of_large_tables_have_several_files(spark, small_dir):
    table = f"{fresh_database(spark, 't_cells')}.people"
    raw = runs.people(spark, small_dir)
    clustering.publish_clustered(raw, table, cells=6, files_per_cell=3)
    assert same_contents(spark.table(table), raw)
    assert 12 <= len(spark.table(table).inputFiles()) <= 24
