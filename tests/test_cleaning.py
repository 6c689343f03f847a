"""Cleaning and quarantine on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from partwise.operators.cleaning import clean_people, quarantine_people
from partwise.schemas import PEOPLE_RAW_SCHEMA

TS = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def person(pid, gender, country, salary, source="batch-20250301-x"):
    # Invented person rows for the test.
    return (pid, "Ann", "Lee", "a@example.org", gender, "192.0.2.1", "4000000000000000",
            country, "1990-01-01", salary, "Clerk", "note", source, TS)


def test_clean_rules(spark):
    rows = [
        person(1, "Female", "Kor", 49999.995),
        person(2, "female", "Kor", 100000.0),
        person(3, "", "", -0.005),
        person(4, None, " Kor", 0.0),
        person(5, "straße", "Kor", None),
        person(6, "Male", None, 10.0),
        person(7, "Male", "Kor", float("nan")),
        person(8, "Male", "Kor", float("inf")),
        person(1, "Female", "Kor", 49999.995),
    ]
    df = spark.createDataFrame(rows, PEOPLE_RAW_SCHEMA)
    out = clean_people(df)
    assert out.columns == [
        "id", "first_name", "last_name", "email", "gender", "country", "birthdate",
        "salary", "title", "source_file", "captured_at", "salary_tier",
    ]
    got = sorted((r["id"], r["gender"], r["country"], r["salary"], r["salary_tier"]) for r in out.collect())
    assert got == [
        (1, "FEMALE", "Kor", 50000.0, "Mid"),
        (1, "FEMALE", "Kor", 50000.0, "Mid"),
        (2, "FEMALE", "Kor", 100000.0, "High"),
        (3, "", "", -0.01, "Low"),
        (4, None, " Kor", 0.0, "Low"),
    ]
    bad = sorted((r["id"], r["reason"]) for r in quarantine_people(df).collect())
    assert bad == [(5, "missing_salary"), (6, "missing_country"), (7, "salary_not_finite"), (8, "salary_not_finite")]
    assert out.count() + len(bad) == df.count()


def test_clean_and_quarantine_partition_the_input(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/people_raw.parquet")
    assert clean_people(raw).count() + quarantine_people(raw).count() == raw.count()
