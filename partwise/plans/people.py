"""Person tables: appending, reloading one landing file, keeping the newest
version per id, routing invalid records to a quarantine, and checking the
laws the salary statistics must obey.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partwise.operators.checks import check, check_frame
from partwise.operators.cleaning import clean_people, quarantine_people, valid_person
from partwise.operators.latest import newest_per_key
from partwise.schemas import PEOPLE_COLUMNS, PEOPLE_RAW_SCHEMA
from partwise.sources.tables import (
    create_table,
    insert_by_name,
    list_partitions,
    partition_columns,
    publish,
    qualified,
    quote,
)

ID_BUCKETS = 64
# Table property that keeps the bucket count a current table was made with.
BUCKETS_PROPERTY = "partwise.id_buckets"

# Reference SQL for DuckDB over the view ``people_raw``.
LOAD_TWICE_SQL = "SELECT * FROM people_raw UNION ALL SELECT * FROM people_raw"
RELOAD_SQL = "SELECT * FROM people_raw"


def append_files(spark: SparkSession, landing: DataFrame, table: str) -> None:
    """Append landing rows into an existing table by column name, never deduplicating."""
    insert_by_name(spark, landing, table)


def read_people(spark: SparkSession, table: str) -> DataFrame:
    """A person table read back in landing column order."""
    return spark.table(table).select(*PEOPLE_COLUMNS)


# --- reloading one landing file ----------------------------------------------------------


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(table)}")
    return described.filter(F.col("col_name") == "Location").first()["data_type"]


def _listed(spark: SparkSession, table: str, key: str, values: list) -> set:
    """Which of the values have a partition already."""
    return {row[key] for row in list_partitions(spark, table).filter(F.col(key).isin(values)).collect()}


def _point_partition(spark: SparkSession, table: str, key: str, value: object, folder: str, exists: bool) -> None:
    """Make ``folder`` hold the rows of one partition, adding the partition unless it exists."""
    spec = f"PARTITION ({quote(key)} = :value)"
    change = f"{spec} SET LOCATION :folder" if exists else f"ADD {spec} LOCATION :folder"
    spark.sql(f"ALTER TABLE {qualified(table)} {change}", args={"value": value, "folder": folder})


def create_file_table(spark: SparkSession, table: str) -> None:
    """A person table partitioned by ``source_file``: one partition per landing file."""
    fields = [f for f in PEOPLE_RAW_SCHEMA.fields if f.name != "source_file"]
    schema = T.StructType(fields + [PEOPLE_RAW_SCHEMA["source_file"]])
    create_table(spark, table, schema, partition_by=["source_file"])


def reload_file(spark: SparkSession, landing: DataFrame, table: str, source_file: str) -> None:
    """Replace the rows of one landing file in a file-partitioned person table.

    The file's new rows are written to a fresh folder, and then the
    partition is pointed at it (or added) with one catalog change.  Readers
    see either the old rows or the new ones, never both or neither, and no
    other partition is touched.  The previous folder is left in place.
    """
    if partition_columns(spark, table) != ["source_file"]:
        raise ValueError("the table must be partitioned by source_file alone")
    folder = posixpath.join(_location(spark, table), f"_reload-{uuid.uuid4().hex}")
    rows = landing.filter(F.col("source_file") == F.lit(source_file))
    data_cols = [c for c in spark.table(table).columns if c != "source_file"]
    target_schema = spark.table(table).schema
    rows.select(*[F.col(c).cast(target_schema[c].dataType) for c in data_cols]).write.mode("errorifexists").option(
        "compression", "snappy"
    ).parquet(folder)
    exists = source_file in _listed(spark, table, "source_file", [source_file])
    _point_partition(spark, table, "source_file", source_file, folder, exists)
    spark.catalog.refreshTable(table)


# --- newest version per id -----------------------------------------------------------------


def create_current_table(spark: SparkSession, table: str, buckets: int = ID_BUCKETS) -> None:
    """The current-version table: person columns plus an ``id_bucket`` partition key."""
    schema = T.StructType(PEOPLE_RAW_SCHEMA.fields + [T.StructField("id_bucket", T.IntegerType())])
    create_table(spark, table, schema, partition_by=["id_bucket"])
    if _bucket_count(spark, table) is None:
        spark.sql(f"ALTER TABLE {qualified(table)} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{int(buckets)}')")


def _bucket_count(spark: SparkSession, table: str) -> int | None:
    found = spark.sql(f"SHOW TBLPROPERTIES {qualified(table)}").filter(F.col("key") == BUCKETS_PROPERTY).first()
    return int(found["value"]) if found else None


def id_bucket(buckets: int = ID_BUCKETS):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def merge_newest(spark: SparkSession, updates: DataFrame, table: str) -> None:
    """Merge person records into the current table, keeping the newest version per id.

    Only the id buckets the updates touch are read and written.  Unseen ids
    are inserted; a row is replaced only by a newer version, so merging the
    same records again, or batches in any order, gives the same table.

    Merged buckets go to a new folder, and then each partition is pointed at
    its new files.  A merge that stops at any point has lost nothing, and
    running it again completes it.  Replaced files are left in place.
    """
    buckets = _bucket_count(spark, table) or ID_BUCKETS
    incoming = updates.filter(F.col("id").isNotNull()).select(*PEOPLE_COLUMNS).withColumn("id_bucket", id_bucket(buckets))
    touched = [row["id_bucket"] for row in incoming.select("id_bucket").distinct().collect()]
    if not touched:
        return
    current = spark.table(table).filter(F.col("id_bucket").isin(touched))
    folder = posixpath.join(_location(spark, table), f"_merge-{uuid.uuid4().hex}")
    merged = newest_per_key(current.unionByName(incoming), "id")
    merged.hint("rebalance", "id_bucket").write.partitionBy("id_bucket").parquet(folder)
    listed = _listed(spark, table, "id_bucket", touched)
    for bucket in touched:
        part = posixpath.join(folder, f"id_bucket={bucket}")
        _point_partition(spark, table, "id_bucket", bucket, part, bucket in listed)
    spark.catalog.refreshTable(table)


# --- validation and quarantine ---------------------------------------------------------------


@dataclass(frozen=True)
class RoutingReport:
    input_rows: int
    clean_rows: int
    quarantined_rows: int


def route_people(spark: SparkSession, raw: DataFrame, clean_table: str, quarantine_table: str) -> RoutingReport:
    """Write cleaned valid rows to one table and failing rows, with a reason, to another.

    Each write filters the same source.  The outputs are counted while they
    are written and the input by itself, so that a lost row would show.
    """
    clean_seen = Observation("clean")
    bad_seen = Observation("quarantined")
    publish(
        clean_people(raw).observe(clean_seen, F.count(F.lit(1)).alias("n")),
        clean_table,
        mode="append",
    )
    publish(
        quarantine_people(raw).observe(bad_seen, F.count(F.lit(1)).alias("n")),
        quarantine_table,
        mode="append",
    )
    clean_n = int(clean_seen.get["n"])
    bad_n = int(bad_seen.get["n"])
    return RoutingReport(raw.count(), clean_n, bad_n)


# --- laws of the salary statistics ----------------------------------------------------------


def stats_invariants(
    spark: SparkSession,
    raw: DataFrame,
    stats: DataFrame,
    bounds: tuple[float, float] = (50000.0, 100000.0),
) -> DataFrame:
    """Check salary statistics against the clean records they came from.

    ``count_reconciles``: counts sum to the clean row count.
    ``order_violations``: groups where min <= mean <= max fails.
    ``empty_groups``: groups with no rows.
    ``tier_violations``: groups whose min or max lies outside its tier.
    """
    low, high = bounds
    clean_rows = raw.filter(valid_person()).count()
    tier_ok = (
        F.when(F.col("salary_tier") == "Low", F.col("max_salary") < low)
        .when(
            F.col("salary_tier") == "Mid",
            (F.col("min_salary") >= low) & (F.col("max_salary") < high),
        )
        .when(F.col("salary_tier") == "High", F.col("min_salary") >= high)
        .otherwise(F.lit(False))
    )
    s = stats.agg(
        F.coalesce(F.sum("employee_count"), F.lit(0)).alias("total"),
        F.count_if(
            ~((F.col("min_salary") <= F.col("avg_salary")) & (F.col("avg_salary") <= F.col("max_salary")))
        ).alias("order"),
        F.count_if(F.col("employee_count") < 1).alias("empty"),
        F.count_if(~tier_ok).alias("tiers"),
    ).first()
    return check_frame(
        spark,
        [
            check("count_reconciles", int(s["total"] == clean_rows), 1, "=="),
            check("order_violations", s["order"], 0, "<="),
            check("empty_groups", s["empty"], 0, "<="),
            check("tier_violations", s["tiers"], 0, "<="),
        ],
    )
