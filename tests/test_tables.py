"""Catalog tables and partitions: by-name inserts, escaping, listing, dropping, pruning."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partwise.plans import staff as staff_plans
from partwise.session import fresh_database
from partwise.sources import csv, tables

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("country", T.StringType())])
ODD_COUNTRIES = ["A/B: c=%", 'Saint "Orla", Upper', "Østerdal", "x+y", "", None, "plain"]


def test_partition_values_survive_write_and_listing(spark):
    db = fresh_database(spark, "t_part")
    table = f"{db}.t"
    df = spark.createDataFrame([(i, c) for i, c in enumerate(ODD_COUNTRIES)], SCHEMA)
    tables.create_table(spark, table, SCHEMA, partition_by=["country"])
    tables.insert_by_name(spark, df, table)
    listed = sorted((r["country"] is None, r["country"] or "", r["rows"]) for r in tables.partition_row_counts(spark, table).collect())
    expected = sorted([(False, c, 1) for c in ODD_COUNTRIES if c] + [(True, "", 2)])
    assert listed == expected
    back = sorted((r["id"], r["country"]) for r in spark.table(table).collect())
    assert back == [(i, c if c else None) for i, c in enumerate(ODD_COUNTRIES)]


def test_insert_binds_by_name(spark):
    db = fresh_database(spark, "t_byname")
    table = f"{db}.t"
    tables.create_table(spark, table, T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())]))
    src = spark.createDataFrame([("to_b", "to_a")], "b string, a string")
    tables.insert_by_name(spark, src, table)
    assert spark.table(table).first().asDict() == {"a": "to_a", "b": "to_b"}
    with pytest.raises(ValueError):
        tables.insert_by_name(spark, src.withColumn("c", F.lit(1)), table)


def test_partition_cap(spark):
    db = fresh_database(spark, "t_cap")
    table = f"{db}.t"
    tables.create_table(spark, table, SCHEMA, partition_by=["country"])
    df = spark.createDataFrame([(i, f"c{i}") for i in range(6)], SCHEMA)
    with pytest.raises(ValueError):
        tables.insert_by_name(spark, df, table, max_partitions=5)
    assert spark.table(table).count() == 0


def test_drop_partition_binds_values(spark):
    db = fresh_database(spark, "t_drop")
    table = f"{db}.t"
    df = spark.createDataFrame([(1, "it's"), (2, "keep")], SCHEMA)
    tables.publish(df, table, partition_by=["country"], mode="overwrite")
    tables.drop_partition(spark, table, {"country": "it's"})
    assert [tuple(r) for r in spark.table(table).collect()] == [(2, "keep")]
    tables.drop_partition(spark, table, {"country": "absent"}, if_exists=True)
    with pytest.raises(AnalysisException):
        tables.drop_partition(spark, table, {"country": "absent"})


def test_staff_round_trip_refuses_occupied_sentinel(spark, small_dir):
    db = fresh_database(spark, "t_staff")
    table = f"{db}.employees"
    staff_plans.load_staff(spark, spark.read.parquet(f"{small_dir}/staff_monthly.parquet"), table)
    before = spark.table(table).count()
    ok = {r["check"]: r["passed"] for r in staff_plans.partition_round_trip(spark, table).collect()}
    assert all(ok.values()) and spark.table(table).count() == before
    staff_plans.static_insert(spark, table, 2099, 12, [staff_plans.SENTINEL_ROW])
    refused = staff_plans.partition_round_trip(spark, table).collect()
    assert all(not r["passed"] and r["observed"] == 0 for r in refused)
    assert spark.table(table).count() == before + 1


def test_staff_round_trip_notices_a_changed_row(spark, small_dir, monkeypatch):
    table = f"{fresh_database(spark, 't_trip')}.employees"
    staff_plans.load_staff(spark, spark.read.parquet(f"{small_dir}/staff_monthly.parquet"), table)

    def drop_and_change(spark, table, partition, **options):
        tables.drop_partition(spark, table, partition, **options)
        june = spark.createDataFrame(spark.table(table).filter("year = 2024 AND month = 6").collect(), spark.table(table).schema)
        tables.overwrite_partitions(spark, june.withColumn("city", F.lit("elsewhere")), table)

    monkeypatch.setattr(staff_plans, "drop_partition", drop_and_change)
    passed = {r["check"]: r["passed"] for r in staff_plans.partition_round_trip(spark, table).collect()}
    assert passed == {"sentinel_rows": True, "sentinel_listed": True, "rows_after_drop": True, "table_rows_unchanged": False}


def test_pruned_read_opens_one_partition(spark, small_dir):
    db = fresh_database(spark, "t_prune")
    table = f"{db}.employees"
    staff_plans.load_staff(spark, spark.read.parquet(f"{small_dir}/staff_monthly.parquet"), table)
    row = staff_plans.pruning_check(spark, table, 2024, 6).first()
    assert row["observed"] == 1 and row["passed"]
    plan = staff_plans.partition_read(spark, table, 2024, 6)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_acceptance_reports_failures_without_raising(spark):
    db = fresh_database(spark, "t_empty")
    table = f"{db}.employees"
    staff_plans.load_staff(spark, spark.createDataFrame([], staff_plans.STAFF_SCHEMA), table)
    checks = {r["check"]: (r["observed"], r["passed"]) for r in staff_plans.acceptance(spark, table).collect()}
    assert checks["row_count"] == (0, False) and checks["sentinel_rows"] == (1, True)
    assert checks["summary"][1] is False
    assert spark.table(table).count() == 0


def test_csv_round_trip_keeps_text_nulls_and_empties(spark, scratch_dir):
    rows = [("a,b", 'say "hi"'), ("line\nbreak", ""), (None, " padded "), ("ß/%", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    path = f"{scratch_dir}/out"
    csv.export_csv(df, path)
    back = csv.read_csv(spark, path, "x string, y string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_multiset_difference(spark):
    from partwise.plans.salary import multiset_difference

    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "k int, v string")
    row = multiset_difference(left, right).first()
    assert (row["left_only"], row["right_only"]) == (2, 2)


def test_an_insert_has_no_partition_cap_and_empty_keys_can_be_dropped(spark):
    db = fresh_database(spark, "caps")
    spark.sql(f"CREATE TABLE {db}.t (id INT, k STRING) USING parquet PARTITIONED BY (k)")
    rows = spark.createDataFrame([(1, "a"), (2, ""), (3, None)], "id int, k string")
    with pytest.raises(ValueError):
        tables.insert_by_name(spark, rows, f"{db}.t", max_partitions=1)
    tables.insert_by_name(spark, rows, f"{db}.t")
    tables.drop_partition(spark, f"{db}.t", {"k": ""})
    assert [r.id for r in spark.table(f"{db}.t").collect()] == [1]
