"""Monthly staff snapshots in a table partitioned by year and month.

Covers the partition lifecycle of such a table: dynamic-partition load,
pruned partition reads, literal inserts into a named partition, listing and
dropping partitions, and an acceptance suite that reports every check as a
row instead of stopping at the first failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators.aggregates import count_by
from partwise.operators.contents import content_digest
from partwise.operators.checks import check, check_frame
from partwise.schemas import STAFF_COLUMNS, STAFF_SCHEMA
from partwise.sources.tables import (
    MAX_DYNAMIC_PARTITIONS,
    create_database,
    create_table,
    drop_partition,
    insert_by_name,
    insert_partition,
    list_databases,
    list_partitions,
    partition_columns,
    publish,
    read_partition,
    scanned_partitions,
    use_database,
)

STAFF_KEYS = ("year", "month")
# The sentinel partition and row used to prove inserts and drops work.
SENTINEL_PARTITION = {"year": 2099, "month": 12}
SENTINEL_ROW = (9901, "TestUser", 30, "TestCity")

# Monthly headcount over the view ``staff_monthly``, in calendar order.
MONTHLY_HEADCOUNT_SQL = """
SELECT year, month, count(*) AS cnt
FROM staff_monthly
GROUP BY year, month
ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
"""

COUNT_BY_YEAR_SQL = "SELECT year, count(*) AS cnt FROM staff_monthly GROUP BY year"

STAFF_LOAD_SQL = "SELECT id, name, age, city, year, month FROM staff_monthly"

PARTITION_READ_SQL = "SELECT id, name, age, city, year, month FROM staff_monthly WHERE year = 2024 AND month = 6"

STATIC_INSERT_SQL = """
SELECT id, name, age, city, year, month FROM staff_monthly
UNION ALL SELECT 9901, 'TestUser', 30, 'TestCity', 2099, 12
"""


def load_staff(
    spark: SparkSession,
    snapshots: DataFrame,
    table: str,
    *,
    max_partitions: int | None = MAX_DYNAMIC_PARTITIONS,
) -> None:
    """Create the year/month partitioned table if needed and append snapshots by name.

    Each row's year and month choose its partition; nothing is deduplicated.
    Raises before writing if the insert would create more than
    ``max_partitions`` partitions.
    """
    create_table(spark, table, STAFF_SCHEMA, partition_by=STAFF_KEYS)
    insert_by_name(spark, snapshots, table, max_partitions=max_partitions)


def load_into_database(spark: SparkSession, snapshots: DataFrame, database: str = "staff_dw") -> DataFrame:
    """Write the snapshots as table ``employees`` of a database, made if missing, and list all databases.

    The database is selected meanwhile, so the table needs no qualified name;
    the previous one is selected again afterwards, even after a failure.
    """
    create_database(spark, database)
    previous = use_database(spark, database)
    try:
        publish(snapshots, "employees")
        if spark.table("employees").count() != snapshots.count():
            raise RuntimeError(f"table employees of {database} does not hold all snapshots")
        return list_databases(spark).select("database_name", (F.col("database_name") == database).alias("is_current"))
    finally:
        use_database(spark, previous)


def read_staff(spark: SparkSession, table: str) -> DataFrame:
    """The staff table in its column order (keys last)."""
    return spark.table(table).select(*STAFF_COLUMNS)


def monthly_headcount(snapshots: DataFrame) -> DataFrame:
    """Rows per (year, month) present, in calendar order, null keys first."""
    return count_by(snapshots, "year", "month").orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def partition_read(spark: SparkSession, table: str, year: int, month: int) -> DataFrame:
    """Every row of one year/month partition, reading only that partition's files."""
    return read_partition(spark, table, {"year": year, "month": month}).select(*STAFF_COLUMNS)


def pruning_check(spark: SparkSession, table: str, year: int, month: int) -> DataFrame:
    """One check row: how many partitions a read of one year/month opens (must be 1)."""
    observed = scanned_partitions(read_partition(spark, table, {"year": year, "month": month}))
    return check_frame(spark, [check("pruned_read", observed, 1, "==")])


def static_insert(
    spark: SparkSession,
    table: str,
    year: int,
    month: int,
    rows: Sequence[Sequence[object]],
) -> None:
    """Append literal (id, name, age, city) rows to the named partition, creating it."""
    insert_partition(spark, table, {"year": year, "month": month}, rows)


def _partition_rows(spark: SparkSession, table: str, partition: dict) -> int:
    return read_partition(spark, table, partition).count()


def _listed_with(spark: SparkSession, table: str, key: str, value: object) -> int:
    return list_partitions(spark, table).filter(F.col(key) == F.lit(value)).count()


def partition_round_trip(
    spark: SparkSession,
    table: str,
    partition: dict = SENTINEL_PARTITION,
    row: Sequence[object] = SENTINEL_ROW,
) -> DataFrame:
    """Insert a literal row into a named partition, count it, list it, drop it.

    Refuses to run, reporting every check as failed with observed 0, when
    the partition already holds rows, and then drops nothing.  The sentinel
    partition is dropped even if a check in between raises.
    """
    names = ("sentinel_rows", "sentinel_listed", "rows_after_drop", "table_rows_unchanged")
    thresholds = (1, 1, 0, 1)
    if _partition_rows(spark, table, partition) > 0:
        return check_frame(spark, [(n, 0, t, False) for n, t in zip(names, thresholds)])
    before = content_digest(spark.table(table)).first()
    first_key, first_value = next(iter(partition.items()))
    try:
        insert_partition(spark, table, partition, [row])
        inserted = _partition_rows(spark, table, partition)
        listed = _listed_with(spark, table, first_key, first_value)
    finally:
        drop_partition(spark, table, partition, if_exists=True)
    after = _partition_rows(spark, table, partition)
    unchanged = int(content_digest(spark.table(table)).first() == before)
    return check_frame(
        spark,
        [
            check("sentinel_rows", inserted, 1),
            check("sentinel_listed", listed, 1),
            (names[2], after, 0, after == 0),
            check("table_rows_unchanged", unchanged, 1),
        ],
    )


def acceptance(
    spark: SparkSession,
    table: str,
    *,
    min_partitions: int = 35,
    min_rows: int = 100,
    min_years: int = 3,
    min_year_months: int = 35,
    partition: dict = SENTINEL_PARTITION,
    row: Sequence[object] = SENTINEL_ROW,
) -> DataFrame:
    """Acceptance suite for a year/month partitioned table, one row per check.

    Structure and counts are measured first, in one aggregation pass.  Then
    the sentinel round trip runs (refused if its partition holds data) and
    the sentinel partition is dropped afterwards, even after a failure.
    A missing or unpartitioned table, or a failing insert, fails checks with
    0 observed; nothing is raised.  ``summary`` counts the other nine checks that passed.
    """
    rows: list[tuple] = []
    try:
        table_type = spark.catalog.getTable(table).tableType
    except PySparkException:
        table_type = None
    rows.append(check("is_table", int(table_type in ("MANAGED", "EXTERNAL")), 1))
    keys = partition_columns(spark, table) if table_type else []
    rows.append(check("partition_keys", sum(k in keys for k in STAFF_KEYS), 2))
    listed = list_partitions(spark, table).count() if keys else 0
    rows.append(check("partition_count", listed, min_partitions))
    stats = {"rows": 0, "years": 0, "year_months": 0}
    if table_type:
        found = spark.table(table)
        dated = set(STAFF_KEYS) <= set(found.columns)
        year, month = (F.col(k) if dated else F.lit(None) for k in STAFF_KEYS)
        stats = found.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(year).alias("years"),
            F.count_distinct(F.when(year.isNotNull(), F.struct(year, month))).alias("year_months"),
        ).first()
    rows.append(check("row_count", stats["rows"], min_rows))
    rows.append(check("year_count", stats["years"], min_years))
    rows.append(check("year_month_count", stats["year_months"], min_year_months))

    sentinel_rows = sentinel_listed = pruned = 0
    if sorted(keys) == sorted(partition) and _partition_rows(spark, table, partition) == 0:
        first_key, first_value = next(iter(partition.items()))
        try:
            insert_partition(spark, table, partition, [row])
            sentinel_rows = _partition_rows(spark, table, partition)
            sentinel_listed = _listed_with(spark, table, first_key, first_value)
            pruned = scanned_partitions(read_partition(spark, table, partition))
        except PySparkException:
            pass  # what could not be observed stays 0 and fails its check
        finally:
            drop_partition(spark, table, partition, if_exists=True)
    rows.append(check("sentinel_rows", sentinel_rows, 1))
    rows.append(check("sentinel_listed", sentinel_listed, 1))
    rows.append(check("pruned_read", pruned, 1, "=="))
    rows.append(check("summary", sum(r[3] for r in rows), len(rows)))
    return check_frame(spark, rows)
