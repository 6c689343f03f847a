"""Column rules: half-up rounding, exact means, bands, text rules, landing dates."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partwise.functions import amounts, bands, text
from partwise.operators.aggregates import salary_stats


def test_round_half_up_on_shortest_decimal(spark):
    df = spark.createDataFrame([(49999.995,), (-0.005,), (1.005,), (2.675,), (0.0,)], "x double")
    got = [r[0] for r in df.select(amounts.round_half_up("x")).collect()]
    assert got == [50000.0, -0.01, 1.01, 2.68, 0.0]


def test_band_edges(spark):
    df = spark.createDataFrame([(49999.99,), (50000.0,), (99999.99,), (100000.0,), (0.0,), (-5.0,)], "x double")
    got = [r[0] for r in df.select(bands.band("x")).collect()]
    assert got == ["Low", "Mid", "Mid", "High", "Low", "Low"]


def test_finite(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "x double")
    assert [r[0] for r in df.select(amounts.is_finite("x")).collect()] == [True, False, False, False, False]


def test_means_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", 0.01), ("a", 0.02), ("b", -0.01), ("b", -0.02), ("c", 65890.78), ("c", 65890.79)],
        "country string, salary double",
    ).withColumns({"gender": F.lit("X"), "salary_tier": F.lit("Low")})
    got = {r["country"]: r["avg_salary"] for r in salary_stats(df).collect()}
    assert got == {"a": 0.02, "b": -0.02, "c": 65890.79}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**11), min_size=1, max_size=30))
def test_exact_mean_matches_decimal_arithmetic(spark, cents):
    df = spark.createDataFrame([(c / 100.0,) for c in cents], "salary double").select(
        F.lit("k").alias("country"), F.lit("g").alias("gender"), F.lit("t").alias("salary_tier"), "salary"
    )
    got = salary_stats(df).first()["avg_salary"]
    mean = (Decimal(sum(cents)) / Decimal(len(cents)) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == float(mean)


def test_exact_mean_with_many_rows_is_not_double_rounded(spark):
    # n rows whose mean is 0.4999999 cent: a six-place decimal quotient would round it up.
    n = 10_000_000
    total_cents = n // 2 - 1
    s = amounts.mean_half_up(F.lit(total_cents).cast("decimal(38,0)"), F.lit(n).cast("long"))
    negative = amounts.mean_half_up(F.lit(-total_cents).cast("decimal(38,0)"), F.lit(n).cast("long"))
    row = spark.range(1).select(s, negative).first()
    assert row[0] == 0.0 and row[1] == 0.0


def test_upper_full_and_canonical(spark):
    df = spark.createDataFrame([("straße",), (" Female",), (None,), ("",)], "s string")
    got = [tuple(r) for r in df.select(text.upper_full("s"), text.canonical_text("s")).collect()]
    assert got == [("STRASSE", "straße"), (" FEMALE", "female"), (None, None), ("", "")]


def test_canonical_trims_unicode_space(spark):
    df = spark.createDataFrame([(" Tamsa Reach\t",)], "s string")
    assert df.select(text.canonical_text("s")).first()[0] == "tamsa reach"


def test_landing_date(spark):
    df = spark.createDataFrame(
        [("landing/people/batch-20250217-000000-cf20.snappy.parquet",), ("batch-20250230-x",), ("no-date",), (None,)],
        "f string",
    )
    got = [r[0] for r in df.select(text.landing_date("f")).collect()]
    assert got == [dt.date(2025, 2, 17), None, None, None]
