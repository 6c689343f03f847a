"""Catalog tables and their partitions.

Tables are Parquet data-source tables (``USING parquet``), so every function
works with or without Hive support in the session.  Values that end up in
partition specs are always bound as query parameters, never pasted into SQL
text.  Inserts bind columns by name: a source whose columns are in another
order still lands every value under the column it came from.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_DYNAMIC_PARTITIONS = 2000


def quote(identifier: str) -> str:
    """Back-quote one identifier part."""
    return "`" + identifier.replace("`", "``") + "`"


def qualified(table: str) -> str:
    """Back-quote every part of a possibly qualified table name."""
    return ".".join(quote(p) for p in table.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it is missing."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION :loc", args={"loc": location})
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")


def use_database(spark: SparkSession, name: str) -> str:
    """Make ``name`` the database for unqualified table names; returns the previous one."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    return previous


def list_databases(spark: SparkSession) -> DataFrame:
    """Databases of the current catalog, as column ``database_name``."""
    return spark.sql("SHOW DATABASES").withColumnRenamed("namespace", "database_name")


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Create an empty managed Parquet table with an explicit schema.

    Partition columns move to the end of the table, as in any partitioned
    Spark table.  Does nothing if the table exists.
    """
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    sql = f"CREATE TABLE IF NOT EXISTS {qualified(table)} ({cols}) USING parquet"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(quote(c) for c in partition_by) + ")"
    sql += f" OPTIONS (compression '{_codec(compression)}')"
    spark.sql(sql)


def _codec(name: str) -> str:
    allowed = {"snappy", "gzip", "zstd", "lz4", "none", "uncompressed", "brotli", "lzo"}
    if name not in allowed:
        raise ValueError(f"unknown Parquet codec: {name}")
    return name


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Partition columns of a table, in declaration order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def align_by_name(df: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Reorder and cast ``df``'s columns to the target schema, matching names.

    Raises when a target column is missing from ``df`` or ``df`` has a column
    the target lacks.
    """
    source = {c.lower(): c for c in df.columns}
    missing = [f.name for f in target_schema.fields if f.name.lower() not in source]
    extra = sorted(set(source) - {f.name.lower() for f in target_schema.fields})
    if missing or extra:
        raise ValueError(f"columns do not match the target: missing {missing}, extra {extra}")
    return df.select(
        *[F.col(quote(source[f.name.lower()])).cast(f.dataType).alias(f.name) for f in target_schema.fields]
    )


def check_partition_count(df: DataFrame, keys: Sequence[str], limit: int) -> int:
    """Count distinct partition keys in ``df`` (at most ``limit + 1``); raise above ``limit``.

    The count runs on the key columns only, with a partial aggregation per
    task, and stops at ``limit + 1`` distinct values.
    """
    n = df.select(*keys).distinct().limit(limit + 1).count()
    if n > limit:
        raise ValueError(f"insert would create more than {limit} partitions")
    return n


def insert_by_name(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    *,
    overwrite: bool = False,
    max_partitions: int | None = None,
) -> None:
    """Append (or overwrite) ``df`` into an existing table, binding columns by name.

    For a partitioned table each row's key values choose its partition, and
    rows are rebalanced on the keys first, so a task writes few partitions
    while adaptive execution still splits a hot key over several tasks.
    Raises when rows fall into more than ``max_partitions``, if that is given.
    """
    target = spark.table(table).schema
    keys = partition_columns(spark, table)
    aligned = align_by_name(df, target)
    if keys:
        if max_partitions is not None:
            check_partition_count(aligned, keys, max_partitions)
        aligned = aligned.hint("rebalance", *keys)
    aligned.write.insertInto(table, overwrite=overwrite)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace the partitions that ``df`` has rows for; all others keep their files.

    Columns are bound by name, and rows are written as they are distributed.
    """
    aligned = align_by_name(df, spark.table(table).schema)
    mode = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        aligned.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, previous)
    spark.catalog.refreshTable(table)


def insert_partition(
    spark: SparkSession,
    table: str,
    partition: Mapping[str, object],
    rows: Iterable[Sequence[object]],
) -> None:
    """Append literal rows to one named partition, creating it if needed.

    ``rows`` hold the non-partition columns in table order.  Values and
    partition keys travel as typed data, not as SQL text.
    """
    schema = spark.table(table).schema
    keys = partition_columns(spark, table)
    if sorted(partition) != sorted(keys):
        raise ValueError(f"partition must name exactly the keys {keys}")
    data_fields = [f for f in schema.fields if f.name not in keys]
    df = spark.createDataFrame([tuple(r) for r in rows], T.StructType(data_fields))
    for f in schema.fields:
        if f.name in keys:
            df = df.withColumn(f.name, F.lit(partition[f.name]).cast(f.dataType))
    df.select(*[f.name for f in schema.fields]).write.insertInto(table)


def read_partition(spark: SparkSession, table: str, partition: Mapping[str, object]) -> DataFrame:
    """Rows of one partition; the key filter is planned as a partition filter."""
    df = spark.table(table)
    for k, v in partition.items():
        df = df.filter(F.col(k).isNull() if v is None else F.col(k) == F.lit(v))
    return df


def drop_partition(
    spark: SparkSession,
    table: str,
    partition: Mapping[str, object],
    *,
    if_exists: bool = False,
) -> None:
    """Drop one partition of a managed table, removing its files.

    Partition values are bound as parameters; a null value names the
    default (null) partition, which also holds empty strings.
    """
    spec = ", ".join(f"{quote(k)} = :p{i}" for i, k in enumerate(partition))
    args = {f"p{i}": None if v == "" else v for i, v in enumerate(partition.values())}
    clause = "DROP IF EXISTS" if if_exists else "DROP"
    spark.sql(f"ALTER TABLE {qualified(table)} {clause} PARTITION ({spec})", args=args)


def _decode(c):
    # Partition directory names escape special characters as %XX; a literal
    # '+' is not escaped, so protect it before URL-decoding.
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Partitions of a table as typed, unescaped key columns.

    The default partition (null and empty values) becomes null.
    """
    schema = {f.name: f.dataType for f in spark.table(table).schema.fields}
    keys = partition_columns(spark, table)
    parts = spark.sql(f"SHOW PARTITIONS {qualified(table)}").select(
        F.split("partition", "/").alias("_parts")
    )
    cols = []
    for i, k in enumerate(keys):
        value = F.regexp_extract(F.col("_parts")[i], r"^[^=]*=(.*)$", 1)
        decoded = F.when(value == DEFAULT_PARTITION, F.lit(None)).otherwise(_decode(value))
        cols.append(decoded.cast(schema[k]).alias(k))
    return parts.select(*cols)


def partition_row_counts(spark: SparkSession, table: str) -> DataFrame:
    """Every listed partition with the number of table rows in it (0 if empty)."""
    keys = partition_columns(spark, table)
    listed = list_partitions(spark, table)
    counts = spark.table(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    cond = None
    for k in keys:
        c = listed[k].eqNullSafe(counts[k])
        cond = c if cond is None else cond & c
    return listed.join(counts, cond, "left").select(
        *[listed[k] for k in keys], F.coalesce(counts["rows"], F.lit(0)).cast("bigint").alias("rows")
    )


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a table in order, with type, partition flag and table type."""
    table_type = spark.catalog.getTable(table).tableType
    rows = [
        (i, c.name, c.dataType, bool(c.isPartition), table_type)
        for i, c in enumerate(spark.catalog.listColumns(table), start=1)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, is_partition boolean, table_type string"
    )


def scanned_partitions(df: DataFrame) -> int:
    """Number of distinct partition folders whose files a read opens.

    Uses the files Spark's planner kept after partition pruning.
    """
    return len({f.rsplit("/", 1)[0] for f in df.inputFiles()})


def publish(
    df: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    mode: str = "overwrite",
    compression: str = "snappy",
    rebalance: bool = False,
    tasks: int | None = None,
) -> None:
    """Save a DataFrame as a managed Parquet table.

    ``partition_by`` declares partition columns (one folder per value).
    ``cluster_by`` hash-repartitions rows so that each write task holds all
    rows of the keys it holds; with ``rebalance`` the keys are only grouped
    and adaptive execution may split a hot key into several evenly sized
    tasks instead.  ``tasks`` fixes the number of write tasks for hash
    clustering; use it for small, bounded results (aggregates), where
    adaptive execution would otherwise merge everything into one task that
    writes every partition folder in turn.
    """
    if mode not in {"overwrite", "append", "error", "errorifexists", "ignore"}:
        raise ValueError(f"unknown save mode: {mode}")
    out = df
    if cluster_by:
        if rebalance:
            out = out.hint("rebalance", *cluster_by)
        elif tasks:
            out = out.repartition(tasks, *cluster_by)
        else:
            out = out.repartition(*cluster_by)
    writer = out.write.mode(mode).format("parquet").option("compression", _codec(compression))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
