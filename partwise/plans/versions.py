"""What the landed versions of person records tell over time: histories, payroll,
pay by gender from everyone's newest record, and people recorded under several ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partwise.functions.amounts import is_finite, mean_half_up, round_half_up, to_amount, to_cents
from partwise.functions.text import canonical_text, trimmed
from partwise.operators.cleaning import valid_person
from partwise.operators.components import connected_components

TRACKED = ("country", "gender", "salary", "title")
# What links ids, and how its values are compared.
LINKING = {"email": canonical_text, "cc": trimmed}


def people_history(raw: DataFrame) -> DataFrame:
    """One row per id and period in which the tracked columns stayed the same.

    Of several rows captured at the same time the greatest counts, by source
    file and then the tracked columns.  ``valid_to`` is null for the period
    that still holds.  Repeats are merged before the window, so it sees one
    row per id and capture time.
    """
    known = raw.filter(F.col("id").isNotNull())
    versions = known.groupBy("id", "captured_at").agg(F.max(F.struct("source_file", *TRACKED)).alias("version"))
    in_time = Window.partitionBy("id").orderBy("captured_at")
    state = F.struct(*[F.col(f"version.{c}").alias(c) for c in TRACKED]).alias("state")
    changes = (
        versions.select("id", "captured_at", state)
        .withColumn("_before", F.lag("state").over(in_time))
        .filter(~F.col("state").eqNullSafe(F.col("_before")))
    )
    return changes.select(
        "id",
        F.row_number().over(in_time).alias("version"),
        F.col("captured_at").alias("valid_from"),
        F.lead("captured_at").over(in_time).alias("valid_to"),
        "state.*",
    )


def pay_gap(raw: DataFrame) -> DataFrame:
    """Median pay of men and women per country, everyone with their newest record only.

    The gap is a share of the men's median; null if a median is missing or
    the men's is not above 0.
    """
    columns = ("captured_at", "source_file", "country", "salary", "gender")
    newest = raw.filter(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct(*columns)).alias("newest"))
    people = (
        newest.select("newest.*")
        .filter(valid_person())
        .select("country", round_half_up(to_amount("salary"), 2).alias("salary"), canonical_text("gender").alias("gender"))
        .filter(F.col("gender").isin("male", "female"))
    )
    man, woman = F.col("gender") == "male", F.col("gender") == "female"
    medians = people.groupBy("country").agg(
        F.count_if(man).alias("men"),
        F.count_if(woman).alias("women"),
        F.percentile(F.when(man, F.col("salary")), F.lit(0.5)).alias("median_men"),
        F.percentile(F.when(woman, F.col("salary")), F.lit(0.5)).alias("median_women"),
    )
    gap = (F.col("median_men") - F.col("median_women")) / F.col("median_men")
    return medians.withColumn("gap", F.when(F.col("median_men") > 0, gap))


def linked_person_ids(raw: DataFrame) -> DataFrame:
    """One person id for all ids that share emails or card numbers, over any number of steps.

    Every id is tied to the smallest id with the same value instead of to all
    others, so a value shared by very many ids makes one link per id.
    """
    known = raw.filter(F.col("id").isNotNull())
    values = F.array(*[F.struct(F.lit(c).alias("kind"), rule(c).alias("value")) for c, rule in LINKING.items()])
    held = known.select("id", F.explode(values).alias("held")).filter("held.value != ''").distinct()
    least = held.groupBy("held").agg(F.min("id").alias("least"))
    groups = connected_components(held.join(least, "held").select("id", "least"))
    ids = known.select("id").distinct()
    people = ids.join(groups, ids["id"] == groups["node"], "left").select("id", F.coalesce("root", "id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "person_id").select("id", "person_id", "group_size")


# The fields of a master record, each chosen on its own.
MASTER_TEXTS = ("first_name", "last_name", "email", "gender", "birthdate", "country", "title")
MASTER_FIELDS = (*MASTER_TEXTS, "salary")


def master_records(raw: DataFrame) -> DataFrame:
    """One record per real person: the newest known value of every field over all their ids.

    Empty texts and salaries that aren't finite numbers are not known.  Of
    values captured at the same time the greatest counts, by source file and
    then by value.  Rows are reduced to one per id before ids are brought
    together, so a person with very many records is never gathered in one task.
    """
    known = raw.filter(F.col("id").isNotNull())
    is_known = {c: trimmed(c) != "" for c in MASTER_TEXTS} | {"salary": is_finite(to_amount("salary"))}
    newest = [
        F.max(F.when(is_known[c], F.struct("captured_at", "source_file", F.col(c).alias("value")))).alias(c)
        for c in MASTER_FIELDS
    ]
    times = [F.min("captured_at").alias("first_captured_at"), F.max("captured_at").alias("last_captured_at")]
    by_id = known.groupBy("id").agg(*newest, *times)
    people = by_id.join(linked_person_ids(raw).select("id", "person_id"), "id")
    merged = people.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("ids"),
        *[F.max(c).alias(c) for c in MASTER_FIELDS],
        F.min("first_captured_at").alias("first_captured_at"),
        F.max("last_captured_at").alias("last_captured_at"),
    )
    fields = [F.col(f"{c}.value").alias(c) for c in MASTER_FIELDS]
    return merged.select("person_id", "ids", *fields, "first_captured_at", "last_captured_at")


def _utc_month(c: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))
    return F.trunc(day, "month").cast("date")


def country_payroll(raw: DataFrame) -> DataFrame:
    """People and payroll per country at each month's end, everyone with their newest record by then.

    A person counts from the month of one record until that of the next, so
    each record adds to its country in the first month and takes the same
    away in the second.  Summing these changes up in time gives every month,
    without a row for each person and month.  Someone whose newest record
    lacks a country or a finite salary counts nowhere.
    """
    known = raw.filter(F.col("id").isNotNull()).withColumn("month", _utc_month("captured_at"))
    newest = F.max(F.struct("captured_at", "source_file", "country", "salary")).alias("newest")
    versions = known.groupBy("id", "month").agg(newest).select("id", "month", "newest.*")
    until = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    counted = versions.withColumn("until", until).filter(valid_person())
    cents = to_cents(round_half_up(to_amount("salary"), 2))
    change = F.explode(
        F.array(
            F.struct(F.col("month"), F.lit(1).alias("people"), F.col("cents")),
            F.struct(F.col("until").alias("month"), F.lit(-1).alias("people"), (-F.col("cents")).alias("cents")),
        )
    )
    changes = (
        counted.select("country", "month", "until", cents.alias("cents"))
        .select("country", change.alias("change"))
        .select("country", "change.*")
        .filter(F.col("month").isNotNull())
        .groupBy("country", "month")
        .agg(F.sum("people").alias("people"), F.sum("cents").alias("cents"))
    )
    # From here on there is at most one row for each country and month.
    in_time = Window.partitionBy("country").orderBy("month")
    states = changes.select(
        "country",
        "month",
        F.lead("month").over(in_time).alias("next"),
        F.sum("people").over(in_time).alias("people"),
        F.sum("cents").over(in_time).cast("decimal(38,0)").alias("cents"),
    ).filter("people > 0")
    end = known.agg(F.max("month")).first()[0]
    last = F.coalesce(F.add_months("next", -1), F.lit(end).cast("date"))
    months = F.sequence(F.col("month"), last, F.expr("interval 1 month"))
    return states.select(
        F.explode(months).alias("month"),
        "country",
        "people",
        (F.col("cents").cast("double") / 100).alias("payroll"),
        mean_half_up(F.col("cents"), F.col("people")).alias("avg_salary"),
    )
