"""Newest version per id against a brute-force version, and approximate
statistics against their stated error bounds."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from partwise.operators.approx import approx_distinct_by, approx_quantiles
from partwise.operators.cleaning import clean_people
from partwise.operators.latest import newest_per_key
from partwise.plans import people as people_plans
from partwise.session import fresh_database

from .conftest import rows_of


def brute_newest(pdf: pd.DataFrame) -> dict:
    best = {}
    for row in pdf.itertuples(index=False):
        if pd.isna(row.id):
            continue
        key = (row.captured_at, row.source_file)
        if row.id not in best or key > best[row.id][0]:
            best[row.id] = (key, row)
    return {k: v[0] for k, v in best.items()}


def test_newest_per_id_matches_brute_force(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "people_raw.parquet"))
    got = {r["id"]: (pd.Timestamp(r["captured_at"]), r["source_file"]) for r in newest_per_key(raw).collect()}
    want = {int(k): (pd.Timestamp(v[0]), v[1]) for k, v in brute_newest(raw.toPandas()).items()}
    assert {k: (v[0].tz_localize(None) if v[0].tzinfo else v[0], v[1]) for k, v in got.items()} == {
        k: (v[0].tz_localize(None) if v[0].tzinfo else v[0], v[1]) for k, v in want.items()
    }


def test_merge_in_any_batch_order_gives_same_table(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/people_raw.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    results = []
    for batches in ([raw], [first, second], [second, first], [raw, raw]):
        db = fresh_database(spark, "t_merge")
        table = f"{db}.current"
        people_plans.create_current_table(spark, table)
        for b in batches:
            people_plans.merge_newest(spark, b, table)
        results.append(rows_of(people_plans.read_people(spark, table)))
    assert all(r == results[0] for r in results)
    assert len(results[0]) == raw.filter("id IS NOT NULL").select("id").distinct().count()


def test_approx_distinct_within_bounds(spark, medium_dir):
    clean = clean_people(spark.read.parquet(f"{medium_dir}/people_raw.parquet"))
    got = approx_distinct_by(clean, ["country"], "id").collect()
    exact = {r["country"]: r["n"] for r in clean.groupBy("country").agg(F.count_distinct("id").alias("n")).collect()}
    for r in got:
        n = exact[r["country"]]
        if n < 10:
            assert r["approx_distinct_ids"] == n
        else:
            assert abs(r["approx_distinct_ids"] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, medium_dir):
    clean = clean_people(spark.read.parquet(f"{medium_dir}/people_raw.parquet"))
    got = {r["country"]: r for r in approx_quantiles(clean, ["country"], "salary").collect()}
    pdf = clean.select("country", "salary").toPandas()
    for country, values in pdf.groupby("country")["salary"]:
        v = sorted(values)
        n = len(v)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[country][name]
            lo = v.index(value) + 1
            hi = n - v[::-1].index(value)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (country, name)

