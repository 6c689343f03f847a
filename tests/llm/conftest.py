"""Small document tables that the tests build themselves; all texts are made up."""

from __future__ import annotations

import pytest

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    # Names that operators use for their own columns or results.
    "owner string, version string, rest string, fp string, score string, items string, `row` string, n_lines string"
)
NAMES = [c.split()[0].strip("`") for c in COLUMNS.split(", ")]

LINE = "Shared line of some length"
ODD_TEXTS = [
    (1, f"{LINE}\nfirst text with its own words here"),
    (2, f"  {LINE.upper()}\t\nsecond text, quite another one\n\n"),
    (3, None),
    (4, ""),
    (4, ""),
    (5, " \n\t\n "),
    (6, "x" * 60_000),
    (7, "tie one two three four five six"),
    (7, "tie one two three four five six"),
    (7, "tie with another text"),
    (None, f"no id\n{LINE}"),
    (None, None),
    (8, "Élan vital ÉÉ \x0b " + LINE + "   漢字 🙂"),
    (9, "call +1 (555) 010-9999 or mail someone@mail.example.com from 10.20.30.40 now"),
]


def table(spark, rows):
    extra = ("a", None, "c", "d", "e", "f", None, "h")
    return spark.createDataFrame([(i, t, "en", None, None, *extra) for i, t in rows], COLUMNS)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, ODD_TEXTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
