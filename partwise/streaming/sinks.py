"""Exactly-once sinks for micro-batches and their read-back.

``versioned_writer`` stores each micro-batch's output under
``<root>/batch_id=<n>``, replacing that folder if the batch is replayed
after a failure.  For stateful aggregations in update mode each batch holds
the new values of the groups it changed, so the current table is the row
with the highest batch id per key (``read_current``).
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(batch_folder(root, batch_id))


def write_columns(df: DataFrame, root: str) -> None:
    """Write an empty batch, unless there is one, so that readers know the columns before any row arrives."""
    empty = df.sparkSession.createDataFrame([], df.schema)
    empty.write.mode("ignore").parquet(batch_folder(root, -1))


def versioned_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder under ``root``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)

    return write


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Every row written by ``versioned_writer``, with its ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + f", {BATCH_COLUMN} bigint")
    return reader.option("basePath", root).parquet(posixpath.join(root, f"{BATCH_COLUMN}=*"))


def read_current(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The latest version of each key among update-mode batches.

    A maximum of ``(batch_id, row)`` per key: a plain aggregate with partial
    aggregation, so no key's history is gathered into one task.
    """
    rows = read_batches(spark, root)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """Rows written by ``versioned_writer`` in append fashion (each batch's rows once)."""
    return read_batches(spark, root).drop(BATCH_COLUMN)
