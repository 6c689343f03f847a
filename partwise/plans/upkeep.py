"""Keeping the person table in order: erasing people on request, merging small files.

The table is partitioned by country.  A partition folder can't tell an empty
country from a missing one, so the value as landed is kept beside it in
``landed_country``: only rows with a country count in the salary statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partwise.plans.salary import compute_salary_stats
from partwise.schemas import PEOPLE_COLUMNS, PEOPLE_RAW_SCHEMA, key_last
from partwise.sources.maintenance import copy_without, replace_by
from partwise.sources.tables import create_table, insert_by_name

LANDED_COUNTRY = "landed_country"
COUNTRY_LAST = [c for c in PEOPLE_COLUMNS if c != "country"] + ["country"]


def load_by_country(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Append person records to a table partitioned by country, creating it if it is missing."""
    schema = T.StructType([*PEOPLE_RAW_SCHEMA.fields, T.StructField(LANDED_COUNTRY, T.StringType())])
    create_table(spark, table, key_last(schema, "country"), partition_by=["country"])
    insert_by_name(spark, raw.withColumn(LANDED_COUNTRY, F.col("country")), table)


def as_landed(rows: DataFrame) -> DataFrame:
    """Rows of the person table in landing columns, empty countries restored."""
    return rows.withColumn("country", F.col(LANDED_COUNTRY)).select(*PEOPLE_COLUMNS)


def erase_people(spark: SparkSession, table: str, stats_table: str, ids: DataFrame) -> int:
    """Remove every row of the listed ids, and their part in the published salary statistics.

    All versions and copies go, in every country.  Only the countries that
    hold such rows are rewritten, in both tables; the others keep their files.
    Statistics come first: a run that stops half-way still finds the ids in
    the person table, and running it again completes it.  Returns the number
    of rows removed.
    """
    left = copy_without(spark, table, ids.select("id").distinct())
    if not left.erased:
        return 0
    stats = compute_salary_stats(as_landed(left.rows))
    replace_by(spark, stats_table, stats, left.erased)
    replace_by(spark, table, left.rows, left.erased)
    return sum(left.erased.values())
