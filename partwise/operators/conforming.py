"""Person records in one standard form: one spelling per country, real dates, tidy text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from partwise.functions.text import trimmed, upper_full
from partwise.schemas import SENSITIVE_COLUMNS

TEXT_COLUMNS = ("first_name", "last_name", "email", "gender", "birthdate", "title", "country")

# How birth dates are written: the pattern, and which of its groups hold year, month and day.
DATE_FORMS = (
    (r"^([1-9][0-9]{3})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3})$", (3, 1, 2)),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([1-9][0-9]{3})$", (3, 2, 1)),
)


def tidy(c: str) -> Column:
    """Text without outer white space; null if nothing is left."""
    return F.nullif(trimmed(c), F.lit(""))


def birth_date(c: str) -> Column:
    """The date that a text gives in one of the known forms; null for days that don't exist."""
    read = [
        F.when(F.rlike(F.col(c), F.lit(form)), F.concat_ws("-", *[F.regexp_extract(c, form, at) for at in order]))
        for form, order in DATE_FORMS
    ]
    return F.coalesce(*read).try_cast("date")


def one_spelling(df: DataFrame, column: str) -> DataFrame:
    """Give values that differ only in case the spelling that most rows have.

    Of equally frequent spellings the smallest by code point is taken.
    """
    folded = F.lower(column)
    spellings = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    chosen = spellings.groupBy(folded.alias("_folded")).agg(
        F.min(F.struct(-F.col("rows"), F.col(column).alias("spelling"))).alias("_chosen")
    )
    joined = df.join(chosen, folded == F.col("_folded"), "left")
    return joined.withColumn(column, F.col("_chosen.spelling")).drop("_folded", "_chosen")


def conform_people(raw: DataFrame, unread: Observation | None = None) -> DataFrame:
    """Every person record in standard form; none is dropped or merged.

    ``birth_date`` takes the place of ``birthdate``, and the sensitive columns
    go.  ``unread`` gets ``birth_dates``: how many were given but not read.
    """
    tidied = raw.drop(*SENSITIVE_COLUMNS).withColumns({c: tidy(c) for c in TEXT_COLUMNS})
    conformed = one_spelling(tidied, "country").withColumns(
        {"email": F.lower("email"), "gender": upper_full("gender"), "birth_date": birth_date("birthdate")}
    )
    if unread:
        lost = F.col("birthdate").isNotNull() & F.col("birth_date").isNull()
        conformed = conformed.observe(unread, F.count_if(lost).alias("birth_dates"))
    return conformed.select(*["birth_date" if c == "birthdate" else c for c in tidied.columns])
