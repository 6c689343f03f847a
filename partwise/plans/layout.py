"""Re-laying person records out: flat and partitioned tables, extracts.

Writes that declare partition columns rebalance rows on those columns
first: each task then writes few partition folders, and adaptive execution
splits a hot country over several evenly sized tasks instead of one huge
one.  Writes that must keep a key in a single task (clustered extracts)
hash-repartition on it instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partwise.operators.cleaning import clean_people
from partwise.operators.conforming import conform_people
from partwise.operators.limits import first_rows_ordered, take_rows
from partwise.schemas import PEOPLE_RAW_SCHEMA, key_last
from partwise.sources.tables import (
    MAX_DYNAMIC_PARTITIONS,
    create_table,
    insert_by_name,
    publish,
)

# Reference SQL for DuckDB over the view ``people_raw``.  A partition folder
# cannot hold '', so an empty country reads back as null.
RAW_TO_PARTITIONED_SQL = """
SELECT id, first_name, last_name, email, gender, ip_address, cc, birthdate, salary, title,
       comments, source_file, captured_at, nullif(country, '') AS country
FROM people_raw
"""

RELAYOUT_RECONCILIATION_SQL = """
SELECT nullif(country, '') AS country, count(*) AS flat_rows, count(*) AS partitioned_rows, true AS matches
FROM people_raw GROUP BY nullif(country, '')
"""

COUNTRY_EXTRACT_SQL = "SELECT email, gender, nullif(country, '') AS country FROM people_raw"

# With at most a million input rows the extract is the whole projection.
BOUNDED_EXTRACT_SQL = "SELECT country, email, gender FROM people_raw"
ORDERED_EXTRACT_SQL = "SELECT id, country, email, gender FROM people_raw"

# Cleaned records as published by country; country last, '' read back as null.
PUBLISH_CLEAN_SQL = """
SELECT id, first_name, last_name, email, upper(gender) AS gender, birthdate,
       CAST(round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS salary,
       title, source_file, captured_at,
       CASE WHEN round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) < 50000 THEN 'Low'
            WHEN round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) < 100000 THEN 'Mid'
            ELSE 'High' END AS salary_tier,
       nullif(country, '') AS country
FROM people_raw
WHERE country IS NOT NULL AND salary IS NOT NULL AND isfinite(salary)
"""

DISTRIBUTION_SQL = "SELECT country, count(*) AS row_count, 1 AS splits FROM people_raw GROUP BY country"

EXTRACT_COLUMNS = ("country", "email", "gender")
EXTRACT_LIMIT = 1_000_000


def load_flat(spark: SparkSession, landing: DataFrame, table: str) -> None:
    """Create a flat person table with the landing schema and append the landing rows by name."""
    create_table(spark, table, PEOPLE_RAW_SCHEMA)
    insert_by_name(spark, landing, table)


def relayout_by(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    key: str = "country",
    *,
    max_partitions: int | None = MAX_DYNAMIC_PARTITIONS,
) -> None:
    """Create a table partitioned by ``key`` and insert the source table into it by name."""
    source = spark.table(source_table)
    create_table(spark, target_table, key_last(source.schema, key), partition_by=[key])
    insert_by_name(spark, source, target_table, max_partitions=max_partitions)


def raw_to_partitioned(
    spark: SparkSession,
    landing: DataFrame,
    flat_table: str,
    partitioned_table: str,
    key: str = "country",
) -> DataFrame:
    """Load landing rows into a flat table, then re-lay them out partitioned by ``key``.

    Returns the partitioned table read back.
    """
    load_flat(spark, landing, flat_table)
    relayout_by(spark, flat_table, partitioned_table, key)
    return spark.table(partitioned_table)


def reconcile_counts(spark: SparkSession, flat_table: str, partitioned_table: str, key: str = "country") -> DataFrame:
    """Rows per key in a flat and a partitioned table, compared.

    ``''`` and null are merged into null on both sides, since a partition
    folder cannot tell them apart.
    """

    def counts(table: str, name: str) -> DataFrame:
        k = F.col(key)
        return (
            spark.table(table)
            .select(F.when(k != "", k).alias(key))
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(name))
        )

    flat = counts(flat_table, "flat_rows")
    part = counts(partitioned_table, "partitioned_rows").withColumnRenamed(key, "_k")
    joined = flat.join(part, flat[key].eqNullSafe(part["_k"]), "full_outer")
    return joined.select(
        F.coalesce(flat[key], part["_k"]).alias(key),
        F.coalesce("flat_rows", F.lit(0)).cast("bigint").alias("flat_rows"),
        F.coalesce("partitioned_rows", F.lit(0)).cast("bigint").alias("partitioned_rows"),
    ).withColumn("matches", F.col("flat_rows") == F.col("partitioned_rows"))


def bounded_extract(
    df: DataFrame,
    table: str,
    *,
    limit: int = EXTRACT_LIMIT,
    columns: Sequence[str] = EXTRACT_COLUMNS,
    cluster_by: Sequence[str] = ("country",),
    mode: str = "overwrite",
) -> None:
    """Write at most ``limit`` rows' ``columns`` as a table clustered by ``cluster_by``.

    Which rows are taken is not specified; an input with no more than
    ``limit`` rows is copied whole.  Clustering hash-repartitions the extract
    so each write task holds all rows of its keys; no partition columns are
    declared.
    """
    projected = df.select(*columns)
    extract = take_rows(projected, limit)
    publish(extract, table, cluster_by=cluster_by, mode=mode)


def ordered_extract(
    df: DataFrame,
    table: str,
    *,
    limit: int = EXTRACT_LIMIT,
    columns: Sequence[str] = ("id", "country", "email", "gender"),
    cluster_by: Sequence[str] = ("country",),
    mode: str = "overwrite",
) -> None:
    """Write the first ``limit`` rows in (id nulls last, captured_at, source_file) order.

    The input is never globally sorted: a cut on ``id`` narrows it to the
    candidates first, and the ordered limit over them is a per-task top-k.
    """
    order = [
        F.col("id").asc_nulls_last(),
        F.col("captured_at").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
    ]
    needed = sorted({"id", "captured_at", "source_file", *columns}, key=df.columns.index)
    first = first_rows_ordered(df.select(*needed), limit, order, lead="id")
    publish(first.select(*columns), table, cluster_by=cluster_by, mode=mode)


def distribution_report(df: DataFrame, key: str = "country") -> DataFrame:
    """Rows per key and the number of write tasks holding it, after clustering by ``key``.

    Clustering is the same hash repartitioning the extracts use, so
    ``splits`` is 1 for every key.
    """
    clustered = df.repartition(key).select(key, F.spark_partition_id().alias("_task"))
    per_task = clustered.groupBy(key, "_task").agg(F.count(F.lit(1)).alias("_rows"))
    return per_task.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("int").alias("splits"),
    )


def publish_partitioned(
    df: DataFrame,
    table: str,
    key: str = "country",
    *,
    mode: str = "overwrite",
    compression: str = "snappy",
) -> None:
    """Publish a DataFrame as a table partitioned by ``key``, rebalanced on it.

    Each key's rows are written together in a few evenly sized files rather
    than scattered over every task.
    """
    publish(
        df,
        table,
        partition_by=[key],
        cluster_by=[key],
        rebalance=True,
        mode=mode,
        compression=compression,
    )


def country_extract(df: DataFrame, table: str) -> None:
    """Email and gender of every person row in a table partitioned by country."""
    publish_partitioned(df.select("email", "gender", "country"), table)


def publish_clean(raw: DataFrame, table: str) -> None:
    """Clean person records and publish them partitioned by country."""
    publish_partitioned(clean_people(raw), table)


def publish_conformed(raw: DataFrame, table: str) -> int:
    """Publish person records in standard form by country; returns how many birth dates could not be read."""
    unread = Observation("unread")
    publish_partitioned(conform_people(raw, unread), table)
    return int(unread.get["birth_dates"])
