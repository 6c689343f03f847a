"""Salary statistics: compute, publish partitioned by country, report and verify.

The publish job reads the landing Parquet once.  The input row count and
the number of groups written are gathered with ``observe`` during the single
write action, so the source is not scanned again for its reports.  The
aggregate is small (one row per country, gender and tier) and is clustered
by country before the write, so each country's partition is one file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partwise.functions.text import landing_date
from partwise.operators.aggregates import merged_parts, salary_parts, salary_stats, top_k
from partwise.operators.cleaning import clean_people
from partwise.schemas import SALARY_STATS_COLUMNS, SALARY_STATS_KEYS, SALARY_STATS_SCHEMA, key_last
from partwise.session import checkpoint_root
from partwise.sources.landing import count_data_files, read_landing
from partwise.sources.maintenance import replace_by
from partwise.sources.releases import publish_version
from partwise.sources.tables import create_database, create_table, overwrite_partitions, publish

# Exact salary statistics over the landing view ``people_raw``, for DuckDB.
# Rounding goes through the shortest decimal text of each double, half away
# from zero; the mean is an exact integer division of cent sums.
SALARY_STATS_SQL = """
WITH clean AS (
    SELECT country,
           upper(gender) AS gender,
           round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) AS amount
    FROM people_raw
    WHERE country IS NOT NULL AND salary IS NOT NULL AND isfinite(salary)
), banded AS (
    SELECT *, CASE WHEN amount < 50000 THEN 'Low' WHEN amount < 100000 THEN 'Mid' ELSE 'High' END AS salary_tier
    FROM clean
), grouped AS (
    SELECT country, gender, salary_tier,
           count(*) AS employee_count,
           sum(CAST(amount * 100 AS HUGEINT)) AS cents,
           max(amount) AS max_amount,
           min(amount) AS min_amount
    FROM banded
    GROUP BY country, gender, salary_tier
)
SELECT country, gender, salary_tier, employee_count,
       sign(cents) * ((abs(cents) * 2 + employee_count) // (2 * employee_count)) / 100.0 AS avg_salary,
       CAST(max_amount AS DOUBLE) AS max_salary,
       CAST(min_amount AS DOUBLE) AS min_salary
FROM grouped
"""

# Ten best-paid groups, in report order, over the landing view ``people_raw``.
TOP_SALARY_GROUPS_SQL = f"""
SELECT country, gender, employee_count, avg_salary
FROM ({SALARY_STATS_SQL}) s
ORDER BY avg_salary DESC, country ASC NULLS FIRST, gender ASC NULLS FIRST, salary_tier ASC NULLS FIRST
LIMIT 10
"""

# First twenty groups in key order.
PREVIEW_STATS_SQL = f"""
SELECT * FROM ({SALARY_STATS_SQL}) s
ORDER BY country ASC NULLS FIRST, gender ASC NULLS FIRST, salary_tier ASC NULLS FIRST
LIMIT 20
"""

GROUP_COUNT_SQL = f"SELECT count(*) AS groups FROM ({SALARY_STATS_SQL}) s"

# The published table: an empty country reads back as null.
PUBLISHED_STATS_SQL = f"""
SELECT nullif(country, '') AS country, gender, salary_tier, employee_count, avg_salary, max_salary, min_salary
FROM ({SALARY_STATS_SQL}) s
"""

CHECKED_PUBLISH_SQL = f"""
SELECT country, gender, employee_count, avg_salary FROM ({PUBLISHED_STATS_SQL}) p
ORDER BY avg_salary DESC, country ASC NULLS FIRST, gender ASC NULLS FIRST, salary_tier ASC NULLS FIRST
LIMIT 10
"""

LIST_PARTITIONS_SQL = f"""
SELECT country, count(*) AS rows FROM ({PUBLISHED_STATS_SQL}) p GROUP BY country
"""

# Published statistics without the country that has the most clean rows.
DROP_TOP_COUNTRY_SQL = f"""
WITH top AS (
    SELECT country FROM people_raw
    WHERE country IS NOT NULL AND salary IS NOT NULL AND isfinite(salary)
    GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 1
)
SELECT * FROM ({PUBLISHED_STATS_SQL}) p
WHERE country IS DISTINCT FROM (SELECT nullif(country, '') FROM top)
"""

ROUND_TRIP_SQL = "SELECT 0 AS missing_rows, 0 AS extra_rows"

# Statistics per landing month of the clean rows, for DuckDB.
STATS_BY_LANDING_MONTH_SQL = """
WITH clean AS (
    SELECT date_trunc('month', try_strptime(regexp_extract(source_file, 'batch-([0-9]{8})', 1), '%Y%m%d'))::DATE AS landing_month,
           round(CAST(CAST(salary AS VARCHAR) AS DECIMAL(38, 10)), 2) AS amount
    FROM people_raw
    WHERE country IS NOT NULL AND salary IS NOT NULL AND isfinite(salary)
), grouped AS (
    SELECT landing_month, count(*) AS employee_count, sum(CAST(amount * 100 AS HUGEINT)) AS cents,
           max(amount) AS max_amount, min(amount) AS min_amount
    FROM clean GROUP BY landing_month
)
SELECT landing_month, employee_count,
       sign(cents) * ((abs(cents) * 2 + employee_count) // (2 * employee_count)) / 100.0 AS avg_salary,
       CAST(max_amount AS DOUBLE) AS max_salary, CAST(min_amount AS DOUBLE) AS min_salary
FROM grouped
"""

REPORT_COLUMNS = ["country", "gender", "employee_count", "avg_salary"]


@dataclass(frozen=True)
class PublishReport:
    """What a publish run observed and wrote."""

    table: str
    input_rows: int
    input_schema: T.StructType
    groups: int


def compute_salary_stats(raw: DataFrame) -> DataFrame:
    """Salary statistics per country, gender and tier of cleaned records."""
    return salary_stats(clean_people(raw))


def publish_stats_of(
    spark: SparkSession,
    raw: DataFrame,
    database: str,
    table: str,
    *,
    compression: str = "snappy",
) -> PublishReport:
    """Clean raw person records, aggregate them and publish the result partitioned by country.

    The whole table is overwritten, so countries absent from the new input
    disappear from it.  The input row count and the number of groups are
    observed during the single write action.
    """
    seen = Observation("input")
    written = Observation("output")
    stats = compute_salary_stats(raw.observe(seen, F.count(F.lit(1)).alias("rows")))
    stats = stats.observe(written, F.count(F.lit(1)).alias("groups"))
    create_database(spark, database)
    name = f"{database}.{table}"
    publish(
        stats,
        name,
        partition_by=["country"],
        cluster_by=["country"],
        mode="overwrite",
        compression=compression,
        # One row per (country, gender, tier): small whatever the input size.
        tasks=spark.sparkContext.defaultParallelism,
    )
    return PublishReport(
        table=name,
        input_rows=int(seen.get["rows"]),
        input_schema=raw.schema,
        groups=int(written.get["groups"]),
    )


def publish_stats_version(spark: SparkSession, raw: DataFrame, name: str) -> int:
    """Publish the salary statistics as a new version of ``name``, keeping those before; returns its number."""
    tasks = spark.sparkContext.defaultParallelism
    return publish_version(spark, compute_salary_stats(raw), name, partition_by=["country"], tasks=tasks)


def publish_salary_stats(
    spark: SparkSession,
    input_path: str,
    database: str,
    table: str,
    *,
    compression: str = "snappy",
) -> PublishReport:
    """The salary statistics job: landing Parquet at ``input_path`` to ``database.table``.

    Reports the input row count and schema and the number of groups written.
    """
    return publish_stats_of(spark, read_landing(spark, input_path), database, table, compression=compression)


def read_published_stats(spark: SparkSession, table: str) -> DataFrame:
    """The published statistics read back by column name, in report column order."""
    return spark.table(table).select(*SALARY_STATS_COLUMNS)


def published_as_computed(spark: SparkSession, table: str) -> DataFrame:
    """Published statistics with the empty country restored.

    Clean rows never have a null country, so a null read back from the
    country partition can only have been written as ''.
    """
    return read_published_stats(spark, table).withColumn("country", F.coalesce("country", F.lit("")))


def stats_by_landing_month(raw: DataFrame) -> DataFrame:
    """Salary statistics of clean rows per month of the landing date in ``source_file``.

    Lets a team compare landing batches before publishing them; rows whose
    file name holds no valid landing date form a null month.
    """
    clean = clean_people(raw).withColumn(
        "landing_month", F.trunc(landing_date("source_file"), "month")
    )
    return salary_stats(clean, keys=["landing_month"]).drop("salary_tier")


def top_salary_groups(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` groups with the highest mean salary, ties broken by the keys."""
    return top_k(stats, "avg_salary", k, tie_breakers=SALARY_STATS_KEYS, columns=REPORT_COLUMNS)


class PreflightFailed(RuntimeError):
    """The input a job would read is missing or holds no data files."""


def checked_publish(
    spark: SparkSession,
    input_path: str,
    database: str,
    table: str,
    *,
    k: int = 10,
) -> DataFrame:
    """Check the input, publish the salary statistics, read the top ``k`` back.

    A failed check raises before anything is written, leaving the target as
    it was.  Publishing overwrites the whole table, so a retry after a
    failure produces the same table.  The report is read from the published
    table, not from memory.
    """
    if count_data_files(spark, input_path) < 1:
        raise PreflightFailed(f"no data files at {input_path}")
    report = publish_salary_stats(spark, input_path, database, table)
    return top_salary_groups(read_published_stats(spark, report.table), k)


def publish_round_trip(spark: SparkSession, computed: DataFrame, table: str) -> DataFrame:
    """Compare a published table with the statistics it should hold, as multisets.

    One row: ``missing_rows`` (computed rows absent from the table) and
    ``extra_rows`` (table rows absent from the computation).  An empty
    country is taken as null on both sides.
    """
    left = computed.select(*SALARY_STATS_COLUMNS).withColumn(
        "country", F.when(F.col("country") != "", F.col("country"))
    )
    right = read_published_stats(spark, table)
    return multiset_difference(left, right).select(
        F.col("left_only").alias("missing_rows"), F.col("right_only").alias("extra_rows")
    )


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` missing from ``right`` and vice versa, counted as multisets.

    One grouped aggregation over both sides tagged by origin: each distinct
    row's copies are counted per side (null equals null in grouping), and
    the one-sided excess is summed.  Returns one row ``(left_only, right_only)``.
    """
    cols = left.columns
    tagged = left.withColumn("_side", F.lit(1)).unionByName(right.select(*cols).withColumn("_side", F.lit(-1)))
    per_row = tagged.groupBy(*cols).agg(
        F.count_if(F.col("_side") == 1).alias("_l"), F.count_if(F.col("_side") == -1).alias("_r")
    )
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))), F.lit(0)).cast("bigint").alias("left_only"),
        F.coalesce(F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))), F.lit(0)).cast("bigint").alias("right_only"),
    )


# What each batch of clean rows adds to the statistics, a partition for each batch.
STATS_PARTS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("salary_tier", T.StringType()),
        T.StructField("employee_count", T.LongType()),
        T.StructField("cents", T.DecimalType(38, 0)),
        T.StructField("max_salary", T.DoubleType()),
        T.StructField("min_salary", T.DoubleType()),
        T.StructField("batch", T.StringType()),
    ]
)


def add_stats_batch(spark: SparkSession, raw: DataFrame, parts_table: str, batch: str) -> None:
    """Store what one batch of raw records adds to the salary statistics.

    The table is created if it is missing.  Storing a batch again replaces
    what it added before, so a repeated run counts nothing twice.  A batch
    without clean rows adds nothing.
    """
    create_table(spark, parts_table, STATS_PARTS_SCHEMA, partition_by=["batch"])
    parts = salary_parts(clean_people(raw)).withColumn("batch", F.lit(batch))
    checkpoint_root(spark)
    replace_by(spark, parts_table, parts.checkpoint(), [batch])


def incremental_refresh(spark: SparkSession, batch: DataFrame, table: str, parts_table: str, name: str) -> None:
    """Refresh a published statistics table after a new batch of raw records.

    The batch is aggregated once and merged with the stored sums of earlier
    batches, whose rows are not read again.  Only the partitions of countries
    in the batch are rewritten; the others keep their files.  Both tables are
    created if they are missing, so the first batch is no special case.
    """
    create_table(spark, table, key_last(SALARY_STATS_SCHEMA, "country"), partition_by=["country"])
    add_stats_batch(spark, batch, parts_table, name)
    parts = spark.table(parts_table)
    touched = parts.filter(F.col("batch") == name).select("country").distinct()
    refreshed = merged_parts(parts.join(touched, "country", "left_semi"))
    # Few rows but many folders: several tasks create them at the same time.
    tasks = spark.sparkContext.defaultParallelism
    overwrite_partitions(spark, refreshed.repartition(tasks, "country"), table)


__all__ = [
    "GROUP_COUNT_SQL",
    "PREVIEW_STATS_SQL",
    "PreflightFailed",
    "PublishReport",
    "SALARY_STATS_SQL",
    "TOP_SALARY_GROUPS_SQL",
    "checked_publish",
    "compute_salary_stats",
    "incremental_refresh",
    "publish_round_trip",
    "publish_salary_stats",
    "publish_stats_of",
    "published_as_computed",
    "read_published_stats",
    "top_salary_groups",
]
