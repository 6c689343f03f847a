"""Erasing people and merging small files, checked on the files that are left."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partwise import runs
from partwise.operators.contents import content_digest, same_contents
from partwise.plans import salary, upkeep
from partwise.session import fresh_database
from partwise.sources import maintenance

from .conftest import duck, duck_rows, rows_of


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def files_of(spark, table):
    """Every data file in the table's location, used or not, with its content."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()["data_type"]
    top = location.removeprefix("file:")
    paths = [os.path.join(d, f) for d, _, names in os.walk(top) for f in names if f.endswith(".parquet")]
    return {p: os.stat(p).st_mtime_ns for p in paths}


def test_erased_people_are_in_no_file_and_no_statistics(spark, folder):
    raw = runs.people(spark, folder)
    db = fresh_database(spark, "t_erase")
    upkeep.load_by_country(spark, raw, f"{db}.people")
    stats = salary.publish_stats_of(spark, raw, db, "stats").table
    ids = raw.filter("id IS NOT NULL").select("id").distinct().orderBy("id").limit(5)
    listed = {r["id"] for r in ids.collect()}
    both = ids.union(ids).union(spark.createDataFrame([(None,), (-1,)], "id long"))
    before = files_of(spark, f"{db}.people")
    countries = {r["country"] or None for r in raw.filter(F.col("id").isin(listed)).select("country").distinct().collect()}

    erased = upkeep.erase_people(spark, f"{db}.people", stats, both)
    left = raw.filter(F.col("id").isNull() | ~F.col("id").isin(listed))
    assert erased == raw.count() - left.count() > 0
    assert rows_of(upkeep.as_landed(spark.table(f"{db}.people"))) == rows_of(left)
    expected = salary.compute_salary_stats(left).withColumn("country", F.expr("nullif(country, '')"))
    assert rows_of(salary.read_published_stats(spark, stats)) == rows_of(expected)

    after = files_of(spark, f"{db}.people")
    assert not listed & {r["id"] for r in spark.read.parquet(*after).select("id").collect()}
    changed = {os.path.dirname(path) for path, _ in before.items() ^ after.items()}
    assert len(changed) == len(countries)
    assert upkeep.erase_people(spark, f"{db}.people", stats, both) == 0
    assert files_of(spark, f"{db}.people") == after


def test_erasure_query_returns_the_rest(spark, folder):
    con = duck(folder)
    listed = "SELECT id FROM people_raw WHERE source_file = (SELECT min(source_file) FROM people_raw) AND id IS NOT NULL"
    columns = ", ".join("nullif(country, '') AS country" if c == "country" else c for c in upkeep.COUNTRY_LAST)
    sql = f"SELECT {columns} FROM people_raw WHERE id IS NULL OR id NOT IN ({listed})"
    assert rows_of(runs.erase_people(spark, folder)) == duck_rows(con, sql)


def test_small_files_are_merged_without_changing_rows(spark, folder):
    report = {r["country"]: r for r in runs.compact_partitions(spark, folder).collect()}
    counts = Counter(r["country"] or None for r in runs.people(spark, folder).select("country").collect())
    assert {c: r["row_count"] for c, r in report.items()} == counts
    assert {r["files_after"] for r in report.values()} == {1}
    assert max(r["files_before"] for r in report.values()) > 1


def test_large_partitions_keep_several_files(spark, small_dir):
    table = f"{fresh_database(spark, 't_compact')}.people"
    raw = runs.people(spark, small_dir)
    for part in raw.randomSplit([0.2] * 5, seed=3):
        upkeep.load_by_country(spark, part, table)
    before = files_of(spark, table)
    sizes = {r["country"]: r for r in maintenance.files_per_partition(spark, table).collect()}
    report = maintenance.compact_partitions(spark, table, file_bytes=8_000).collect()
    assert same_contents(upkeep.as_landed(spark.table(table)), raw)
    for r in report:
        wanted = -(-sizes[r["country"]]["bytes"] // 8_000)
        assert r["files_after"] <= min(r["files_before"], max(1, wanted))
    assert any(r["files_after"] > 1 for r in report)
    alone = [p for p in before if sum(os.path.dirname(p) == os.path.dirname(q) for q in before) == 1]
    assert alone and all(files_of(spark, table).get(p) == before[p] for p in alone)
    maintenance.compact_partitions(spark, table)
    merged = files_of(spark, table)
    assert {r["files_after"] for r in maintenance.compact_partitions(spark, table).collect()} == {1}
    assert files_of(spark, table) == merged


def test_no_task_merges_much_more_than_one_file(spark):
    table = f"{fresh_database(spark, 't_many')}.t"
    rows = spark.range(6_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"), (F.col("id") % 60).alias("k"))
    for part in ("id % 120 < 60", "id % 120 >= 60"):
        rows.where(part).repartition(1).write.partitionBy("k").saveAsTable(table, mode="append")
    report = maintenance.compact_partitions(spark, table, file_bytes=24_000).collect()
    assert {tuple(r)[1:] for r in report} == {(100, 2, 1)} and len(report) == 60
    assert same_contents(spark.table(table), rows)
    written = Counter()
    for path in files_of(spark, table):
        # A data file's name begins with the number of the task that wrote it.
        written[os.path.basename(path).split("-")[1]] += os.path.getsize(path)
    assert max(written.values()) <= 24_000


def test_rows_are_erased_from_numbered_partitions(spark):
    table = f"{fresh_database(spark, 't_numbered')}.t"
    spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, None), (1, None)], "id long, k int").write.partitionBy("k").saveAsTable(table)
    left = maintenance.copy_without(spark, table, spark.createDataFrame([(1,), (3,)], "id long"))
    assert left.erased == {0: 1, 1: 1, None: 1}
    maintenance.replace_by(spark, table, left.rows, left.erased)
    assert sorted(tuple(r) for r in spark.table(table).fillna(-1).collect()) == [(2, 0), (4, -1)]


def test_digest_sees_changed_and_repeated_rows(spark):
    rows = [(1, "a", 1.5), (2, None, float("nan")), (2, None, float("nan")), (None, "", 0.0)]

    def frame(some):
        return spark.createDataFrame(some, "id long, name string, amount double")

    assert same_contents(frame(rows), frame(rows[::-1]).repartition(3))
    assert not same_contents(frame(rows), frame([*rows[:3], (None, None, 0.0)]))
    assert not same_contents(frame(rows), frame([rows[0], rows[0], rows[1], rows[3]]))
    assert content_digest(frame([])).first()["row_count"] == 0
    assert content_digest(frame(rows), "id").count() == 3


def test_a_copy_is_mended_where_it_differs(spark):
    db = fresh_database(spark, "t_copies")
    rows = [(k, f"v{k}", "ABCD"[k % 4]) for k in range(40)] + [(90, None, None)]
    damaged = [r for r in rows if r[2] != "A"] + [rows[2], (91, "x", "E")]
    damaged[0] = (damaged[0][0], "other", damaged[0][2])
    for name, some in (("t", rows), ("copy", damaged)):
        spark.createDataFrame(some, "id long, v string, k string").write.partitionBy("k").saveAsTable(f"{db}.{name}")
    before = files_of(spark, f"{db}.copy")
    found = {r["k"]: tuple(r)[1:] for r in maintenance.sync_copy(spark, f"{db}.t", f"{db}.copy").collect()}
    assert found == {
        "A": (10, 0, "missing"),
        "B": (10, 10, "changed"),
        "C": (10, 11, "changed"),
        "D": (10, 10, "same"),
        "E": (0, 1, "extra"),
        None: (1, 1, "same"),
    }
    assert same_contents(spark.table(f"{db}.t"), spark.table(f"{db}.copy"))
    after = files_of(spark, f"{db}.copy")
    same = {p for p in before if "k=D" in p or "k=__HIVE" in p}
    assert same and all(after.get(p) == before[p] for p in same)
    assert {r["status"] for r in maintenance.sync_copy(spark, f"{db}.t", f"{db}.copy").collect()} == {"same"}
    assert files_of(spark, f"{db}.copy") == after
