"""Rewriting partitions of a table in place: fewer files, without some rows, or as another table has them.

Replaced files are removed by the overwrite itself.  Before that, the new rows
are written to the shared scratch folder, so that they are not lost if the
overwrite stops half-way; running the job again then completes it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators.contents import content_digest, same_contents
from partwise.session import scratch_path
from partwise.sources.tables import drop_partition, list_partitions, overwrite_partitions, partition_columns

# Files up to this size are worth merging.
FILE_BYTES = 128 * 1024 * 1024


def partition_key(spark: SparkSession, table: str) -> str:
    """The only partition column of a table."""
    keys = partition_columns(spark, table)
    if len(keys) != 1:
        raise ValueError(f"{table} must have one partition column, not {keys}")
    return keys[0]


def in_partitions(key: str, values: Iterable[object]) -> Column:
    """A partition filter on any of the values; null names the default partition."""
    values = list(values)
    named = F.col(key).isin([v for v in values if v is not None])
    return named | F.col(key).isNull() if None in values else named


def data_files(spark: SparkSession, table: str) -> DataFrame:
    """The files that a read of a partitioned table opens: partition, path, size and rows.

    Only file metadata is read.
    """
    key = partition_key(spark, table)
    found = spark.table(table).select(key, "_metadata.file_path", "_metadata.file_size")
    return found.groupBy(key, "file_path", "file_size").agg(F.count(F.lit(1)).alias("row_count"))


def files_per_partition(spark: SparkSession, table: str) -> DataFrame:
    """Number, total size and rows of the files of each partition."""
    key = partition_key(spark, table)
    return data_files(spark, table).groupBy(key).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.sum("row_count").alias("row_count")
    )


class TableChanged(RuntimeError):
    """Rows of a table changed while it was being rewritten."""


def deal_files(
    partitions: Iterable[tuple[object, int, int]], file_bytes: int, parallelism: int
) -> tuple[list[tuple[object, int, int]], int]:
    """Choose the tasks that write the files of each partition, given as value, files and bytes.

    Each file of a partition with several gets a task of its own.  The other
    partitions share tasks: the largest come first, each going to the task with
    the least to write.  The number of tasks grows with the bytes, so that none
    writes much more than one full file, however large the table is.  Returns
    value, files and first task of each partition, and the number of tasks.
    """
    partitions = list(partitions)
    dealt, tasks = [], 0
    for value, files, _ in partitions:
        if files > 1:
            dealt.append((value, files, tasks))
            tasks += files
    # Creating a file takes time too, about as much as writing a 32nd of a full one.
    single = sorted(((size + file_bytes // 32, value) for value, files, size in partitions if files == 1), key=lambda s: -s[0])
    shared = min(len(single), max(parallelism, -(-2 * sum(cost for cost, _ in single) // file_bytes)))
    loads = [(0, tasks + number) for number in range(shared)]
    for cost, value in single:
        load, task = loads[0]
        heapq.heapreplace(loads, (load + cost, task))
        dealt.append((value, 1, task))
    return dealt, tasks + shared


def compact_partitions(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of partitions that have more than their size needs.

    A partition gets one file for each ``file_bytes`` it holds, and never more
    than before; partitions that are fine already keep their files.  The rows
    are copied first, and nothing is replaced unless the copy equals what the
    table holds at that time.  Returns, for each partition, ``row_count``
    after the job and its number of files before and after.
    """
    key = partition_key(spark, table)
    # One row for each partition, kept from before the rewrite.
    before = [tuple(r) for r in files_per_partition(spark, table).select(key, "files", "bytes").collect()]
    wanted = [(value, max(1, -(-size // file_bytes)), size) for value, _, size in before]
    small = [w for w, (_, files, _) in zip(wanted, before) if w[1] < files]
    kind = spark.table(table).schema[key].dataType.simpleString()
    if small:
        rows = spark.table(table).where(in_partitions(key, [value for value, _, _ in small]))
        path = scratch_path(spark, "compaction")
        rows.write.parquet(path)
        copy = spark.read.schema(rows.schema).parquet(path)
        if not same_contents(rows, copy):
            raise TableChanged(f"{table} changed during its compaction; nothing was replaced")
        dealt, tasks = deal_files(small, file_bytes, spark.sparkContext.defaultParallelism)
        plan = F.broadcast(spark.createDataFrame(dealt, f"_key {kind}, _files int, _first int"))
        # Rows of a large partition are dealt to as many tasks as it gets files.
        file = F.when(F.col("_files") > 1, F.pmod(F.xxhash64(*rows.columns), F.col("_files"))).otherwise(0)
        placed = copy.join(plan, F.col(key).eqNullSafe(F.col("_key"))).select(
            *rows.columns, (F.col("_first") + file).cast("int").alias("_task")
        )
        overwrite_partitions(spark, placed.repartitionById(tasks, "_task").drop("_task"), table)
    after = files_per_partition(spark, table).select(key, "row_count", F.col("files").alias("files_after"))
    counted = spark.createDataFrame([r[:2] for r in before], f"_key {kind}, files_before bigint")
    return after.join(counted, F.col(key).eqNullSafe(F.col("_key"))).select(key, "row_count", "files_before", "files_after")


@dataclass(frozen=True)
class Survivors:
    """The rows that partitions keep after an erasure, copied but not yet put in place."""

    #: Number of rows to erase for each partition concerned.
    erased: dict[object, int]
    rows: DataFrame


def copy_without(spark: SparkSession, table: str, listed: DataFrame) -> Survivors:
    """Copy what is left of a table's partitions without the rows that match ``listed``.

    Rows match if they equal a row of ``listed`` in its columns; nulls match
    nothing.  The list may be of any length.  Only partitions with matching
    rows are read, and the table itself does not change.
    """
    key, columns = partition_key(spark, table), listed.columns
    matches = spark.table(table).join(listed, columns, "left_semi").groupBy(key).agg(F.count(F.lit(1))).collect()
    erased = {value: n for value, n in matches}
    concerned = spark.table(table).where(in_partitions(key, erased))
    path = scratch_path(spark, "erasure")
    concerned.join(listed, columns, "left_anti").select(*concerned.columns).write.parquet(path)
    return Survivors(erased, spark.read.schema(concerned.schema).parquet(path))


def replace_by(spark: SparkSession, table: str, rows: DataFrame, partitions: Iterable[object]) -> None:
    """Let ``rows`` be all that the given partitions hold; those without rows are dropped."""
    key = partition_key(spark, table)
    kept = {None if value == "" else value for (value,) in rows.select(key).distinct().collect()}
    if kept:
        overwrite_partitions(spark, rows.hint("rebalance", key), table)
    gone = set(partitions) - kept
    if gone:
        gone &= {value for (value,) in list_partitions(spark, table).collect()}
    for value in gone:
        drop_partition(spark, table, {key: value})


def compare_partitions(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Compare two tables partition by partition, over the contents of all columns.

    ``status`` is ``same`` if both hold the same rows equally often,
    ``missing`` or ``extra`` if only the source or only the copy has the
    partition, else ``changed``.  Each table is read once, and only one small
    row for each partition and task is shuffled.
    """
    mine = content_digest(source, key).select(F.col(key), F.col("row_count").alias("source_rows"), F.col("digest").alias("_mine"))
    theirs = content_digest(copy.select(*source.columns), key).select(
        F.col(key).alias("_key"), F.col("row_count").alias("copy_rows"), F.col("digest").alias("_theirs")
    )
    status = (
        F.when(F.col("copy_rows").isNull(), "missing")
        .when(F.col("source_rows").isNull(), "extra")
        .when((F.col("source_rows") == F.col("copy_rows")) & (F.col("_mine") == F.col("_theirs")), "same")
        .otherwise("changed")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("source_rows", "copy_rows")]
    both = mine.join(theirs, F.col(key).eqNullSafe(F.col("_key")), "full")
    return both.select(F.coalesce(key, "_key").alias(key), *counts, status.alias("status"))


def sync_copy(spark: SparkSession, source: str, copy: str) -> DataFrame:
    """Bring a copy of a partitioned table back in line with its source.

    Only partitions that differ are rewritten, or dropped if the source lacks
    them; the others keep their files.  What was rewritten is compared again,
    and a difference raises ``TableChanged``.  Returns the comparison from
    before, one row for each partition.
    """
    key = partition_key(spark, source)
    compared = compare_partitions(spark.table(source), spark.table(copy), key)
    found = compared.collect()
    differing = [r[key] for r in found if r["status"] in ("missing", "changed")]
    if differing:
        overwrite_partitions(spark, spark.table(source).where(in_partitions(key, differing)).hint("rebalance", key), copy)
    extra = [r[key] for r in found if r["status"] == "extra"]
    for value in extra:
        drop_partition(spark, copy, {key: value})
    if differing or extra:
        rewritten = in_partitions(key, differing + extra)
        again = compare_partitions(spark.table(source).where(rewritten), spark.table(copy).where(rewritten), key)
        if not again.where("status != 'same'").isEmpty():
            raise TableChanged(f"{source} or {copy} changed while the copy was mended")
    return spark.createDataFrame(found, compared.schema)
