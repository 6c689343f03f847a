"""Releasing person data for outside analysis so that nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from partwise.operators.cleaning import clean_people
from partwise.operators.conforming import birth_date, tidy
from partwise.sources.tables import publish

DETAILS = ("country", "gender", "birth_decade")
# What a person's newest row is chosen by, in turn.
NEWEST_BY = ("captured_at", "source_file", "country", "gender", "birthdate", "salary")


def _people(raw: DataFrame) -> DataFrame:
    """Everyone's newest record, cleaned, with the decade of birth."""
    newest = raw.filter(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct(*NEWEST_BY)).alias("newest"))
    people = clean_people(newest.select("newest.*")).withColumn("birthdate", tidy("birthdate"))
    decade = (F.floor(F.year(birth_date("birthdate")) / 10) * 10).cast("int")
    return people.select("country", "gender", decade.alias("birth_decade"), "salary_tier")


def _kept_details(people: DataFrame, k: int) -> DataFrame:
    """How many of its details each combination may keep: 3, 2, 1, or 0 if it is withheld.

    The windows see one row for each combination, not one for each person.
    """
    sizes = people.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("people"))
    rare = F.when(F.col("people") < k, F.col("people"))
    same_gender = F.sum(rare).over(Window.partitionBy("country", "gender"))
    sizes = sizes.withColumn("kept", F.when(F.col("people") >= k, 3).when(same_gender >= k, 2))
    left = F.sum(F.when(F.col("kept").isNull(), F.col("people"))).over(Window.partitionBy("country"))
    kept = F.coalesce("kept", F.when(left >= k, 1), F.lit(0))
    return sizes.select(*[F.col(c).alias(f"_{c}") for c in DETAILS], kept.alias("kept"))


def release_people(raw: DataFrame, table: str, k: int = 5) -> int:
    """Publish person data in which each combination of details is shared by at least ``k`` people.

    Where fewer share country, gender and decade of birth, the decade is
    dropped, then the gender; people who still stand out are withheld.  Each
    person counts once, with their newest record.  The table is replaced on a
    rerun.  Returns the number of people withheld.
    """
    people, counted = _people(raw), Observation("release")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DETAILS]
    judged = people.join(_kept_details(people, k), same).observe(
        counted, F.count_if(F.col("kept") == 0).alias("withheld")
    )
    released = judged.filter("kept > 0").select(
        "country",
        F.when(F.col("kept") >= 2, F.col("gender")).alias("gender"),
        F.when(F.col("kept") >= 3, F.col("birth_decade")).alias("birth_decade"),
        "salary_tier",
    )
    publish(released, table)
    return int(counted.get["withheld"])
