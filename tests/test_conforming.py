"""Person records in standard form."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import Observation

from partwise import runs
from partwise.operators.conforming import birth_date, conform_people
from partwise.plans import layout
from partwise.session import fresh_database

from .test_versions import people_of


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("1990-2-3", date(1990, 2, 3)),
        ("02/03/1990", date(1990, 2, 3)),
        ("3.2.1990", date(1990, 2, 3)),
        ("1582-10-10", date(1582, 10, 10)),
        ("2024-02-29", date(2024, 2, 29)),
        ("2023-02-29", None),
        ("31.4.1990", None),
        ("13/1/1990", None),
        ("0990-01-01", None),
        ("1990-001-01", None),
        ("1990-01-01 ", None),
        ("unknown", None),
        (None, None),
    ],
)
def test_birth_dates_are_read_strictly(spark, written, expected):
    assert spark.createDataFrame([(written,)], "d string").select(birth_date("d")).first()[0] == expected


def test_countries_take_their_most_frequent_spelling(spark):
    spelled = ["Ab", " Ab", "AB", "ab", "AB ", "éX", "ÉX", " ", "", None]
    rows = [dict(id=i, country=c, gender=" straße ", email=" A@X ", birthdate=" 1.1.2000") for i, c in enumerate(spelled)]
    unread = Observation()
    got = {r["id"]: r for r in conform_people(people_of(spark, *rows, dict(id=99, birthdate="soon")), unread).collect()}
    # "AB" and "Ab" tie, and so do "ÉX" and "éX".
    assert [got[i]["country"] for i in range(10)] == ["AB"] * 5 + ["ÉX"] * 2 + [None] * 3
    assert (got[0]["gender"], got[0]["email"], got[0]["birth_date"]) == ("STRASSE", "a@x", date(2000, 1, 1))
    assert unread.get["birth_dates"] == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_records_keep_every_row(spark, data_root, folder):
    raw = runs.people(spark, os.path.join(data_root, folder))
    table = f"{fresh_database(spark, 't_conform')}.people"
    unread = layout.publish_conformed(raw, table)
    got, given = spark.table(table).collect(), raw.collect()
    assert Counter((r["id"], r["captured_at"], r["source_file"]) for r in got) == Counter(
        (r["id"], r["captured_at"], r["source_file"]) for r in given
    )
    written = [r["birthdate"].strip() for r in given if r["birthdate"] and r["birthdate"].strip()]
    assert unread == len(written) - sum(r["birth_date"] is not None for r in got)
    spellings = defaultdict(Counter)
    for r in given:
        if r["country"] and r["country"].strip():
            spellings[r["country"].strip().lower()][r["country"].strip()] += 1
    chosen = {min(c.items(), key=lambda x: (-x[1], x[0]))[0] for c in spellings.values()}
    assert {r["country"] for r in got} - {None} == chosen
